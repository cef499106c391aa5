"""Quality classifier: nearest-neighbour voting in a latent-semantic space.

A document's terms are pairs of neighbouring character classes (letter cases,
digits, single punctuation marks) and repeated words, so the space describes
how a text is written, in any language.  A truncated singular value
decomposition of a bounded sample of labelled documents gives the latent space;
the sample's vectors are broadcast, and every document is compared with all of
them by exact cosine products, block by block.  Its score is the mean label of
its nearest neighbours, weighted by similarity.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxatlas.llm.shared import text_chunks

#: Characters that are a class of their own; other characters share one of the
#: classes lower case, upper case, digit, non-ASCII byte and other.
OWN_CLASS = b" \n.,!?|#*$%&<>-_/:;\"'=+@()"
WIDTH = 5 + len(OWN_CLASS)
PAIRS = WIDTH * WIDTH
TERMS = PAIRS + 3  # word equal to the one before, word seen before, word
SLICE = 1 << 20

#: Default bound on the labelled documents that the model keeps.
SAMPLE_ROWS = 4000


def _classes() -> bytes:
    table = bytearray(256)
    table[ord("a") : ord("z") + 1] = bytes([1]) * 26
    table[ord("A") : ord("Z") + 1] = bytes([2]) * 26
    table[ord("0") : ord("9") + 1] = bytes([3]) * 10
    table[128:] = bytes([4]) * 128
    for i, c in enumerate(OWN_CLASS):
        table[c] = 5 + i
    return bytes(table)


CLASSES = _classes()


def term_vector(text: bytes) -> np.ndarray:
    """Square roots of the text's term frequencies; zeros for an empty text."""
    counts = np.zeros(TERMS, np.float64)
    for at in range(0, len(text), SLICE):
        codes = np.frombuffer(text[at : at + SLICE + 1].translate(CLASSES), np.uint8).astype(np.intp)
        counts[:PAIRS] += np.bincount(codes[:-1] * WIDTH + codes[1:], minlength=PAIRS)
    words = text.split()
    counts[PAIRS:] = sum(map(operator.eq, words, words[1:])), len(words) - len(set(words)), len(words)
    return np.sqrt(counts / max(1, len(text))).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class LatentNeighbours:
    """Labelled documents as unit vectors of the latent space."""

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 10
    sharpness: int = 8

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Similarity-weighted mean label of each row's nearest neighbours.

        A row without terms is like no neighbour and gets the labels' mean;
        without labelled documents every score is 0.5.
        """
        if not len(self.labels):
            return np.full(len(terms), 0.5)
        near = _unit(terms @ self.basis) @ self.vectors.T
        k = min(self.neighbours, near.shape[1])
        nearest = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weights = np.clip(np.take_along_axis(near, nearest, 1), 0, 1).astype(np.float64) ** self.sharpness
        total = weights.sum(1)
        votes = (weights * self.labels[nearest]).sum(1)
        return np.where(total > 1e-9, votes / np.maximum(total, 1e-9), self.labels.mean()).clip(0, 1)


def fit(labelled: DataFrame, rank: int = 16, **options) -> LatentNeighbours:
    """Fit on ``labelled`` (text, label), a table the caller has bounded in size.

    Each row costs the Spark driver about 4 KB.  Rows with a NULL label are
    left out.
    """

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [term_vector(x).tobytes() for _, texts in text_chunks(batch) for x in texts]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(terms, pa.binary())], ["label", "terms"])

    rows = (
        labelled.where("label IS NOT NULL")
        .select("text", F.col("label").cast("double").alias("label"))
        .mapInArrow(vectors, "label double, terms binary")
        .collect()
    )
    terms = np.array([np.frombuffer(r.terms, np.float32) for r in rows], np.float32).reshape(-1, TERMS)
    values, axes = np.linalg.eigh(terms.T @ terms)  # right singular vectors of the term matrix
    basis = np.ascontiguousarray(axes[:, np.argsort(-values)[:rank]], np.float32)
    return LatentNeighbours(basis, _unit(terms @ basis), np.array([r.label for r in rows]), **options)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` labelled documents (text, label), picked by a hash of
    their id.  Only the picked ids are sent to the documents."""
    picked = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .select(F.col("doc_id").alias("picked"), F.col(label).alias("label"))
        .orderBy(F.xxhash64("picked"), "picked", "label")
        .limit(rows)
    )
    texts = documents.select(F.col("doc_id").alias("picked"), "text")
    return texts.join(F.broadcast(picked), "picked").select("text", "label")


def score_quality(documents: DataFrame, model: LatentNeighbours) -> DataFrame:
    """(doc_id, score) for every row of ``documents`` (doc_id, text, ...).

    The score lies in 0..1, higher for texts written like those labelled 1.
    NULL and empty texts get the labels' mean.  Repeated rows are scored each,
    and other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(np.array([term_vector(x) for x in texts])) for _, texts in text_chunks(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate([*scores, np.zeros(0)]))], ["doc_id", "score"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def filter_documents(documents: DataFrame, model: LatentNeighbours, least: float) -> DataFrame:
    """The rows of ``documents`` whose text scores at least ``least``, with all
    their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_chunks(batch):
                good = shared.value.scores(np.array([term_vector(x) for x in texts])) >= least
                yield batch.slice(at, len(texts)).filter(pa.array(good))

    return documents.mapInArrow(keep, documents.schema)
