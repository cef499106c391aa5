"""Token ids of a corpus as compact binary files, in the order of the documents.

A file is a row of blocks.  Each block can be read without the others: it starts
its model afresh and carries a checksum.  Its parts, all little-endian:

* 4 bytes ``TOK1``; the lengths in bytes of the table and of the ids; the number of
  ids; one more than the largest id; the CRC-32 of table and ids (5 x 4 bytes);
* the table: for each document with ids in the block its id (8 bytes), how many of
  them are its own (4 bytes) and marks (1 byte): 1 if the document began in an
  earlier block, 2 if it has no id;
* the ids, range-coded (``vaxatlas.llm.range_coder``), and a line feed.

Spark's text writer puts the blocks into files, so a lost executor's file is written
again, and any file system that Spark knows will do.  Files end where documents do.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxatlas.llm import range_coder
from vaxatlas.llm.bpe import byte_letters
from vaxatlas.llm.shared import text_chunks
from vaxatlas.sources.storage import saved

MAGIC = b"TOK1"
HEAD = struct.Struct("<4s5I")
TABLE = np.dtype([("doc_id", "<i8"), ("n", "<u4"), ("marks", "u1")])
CONTINUED, NAMELESS = 1, 2
#: Ids in a block, and in a run of blocks before a file may end.
BLOCK, RUN = 1 << 22, 1 << 22
RUNS_PER_FILE = 8
#: Ends every document.
END = 2
#: Words that a worker remembers at most, about 200 bytes each.
KNOWN = 1_000_000
#: Letters below this one have no other form that means the same.
PLAIN = "\u0250"


class Words(dict):
    """Ids (4 bytes each) of every word met so far, by its UTF-8 bytes.

    It starts again when full, so memory is bounded.
    """

    def __init__(self, vocabulary: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        plain = word.rstrip(b".,;:!?")
        if plain != word and plain[-1:].isalpha():  # punctuation after a letter is a token of its own
            return self[plain] + self[word[len(plain) :]]
        if len(self) >= KNOWN:
            self.clear()
        text = word.decode()
        lower = text.lower()
        if lower.isalpha() and (lower.isascii() or max(lower) < PLAIN):  # one run of letters goes to the model as it is
            spelt = lower if lower.isascii() else "".join([self.letters[b] for b in lower.encode()])
            found = [token.id for token in self.model.tokenize(spelt)]
        else:
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
        ids = self[word] = struct.pack(f"<{len(found)}I", *found)
        return ids


@lru_cache(maxsize=1)
def _words(vocabulary: str) -> Words:
    return Words(vocabulary)


def _block(ids: np.ndarray, table: list[tuple[int, int, int]]) -> bytes:
    rows, coded = np.array(table, TABLE).tobytes(), range_coder.encode(ids)
    size = int(ids.max()) + 1 if len(ids) else 0
    return HEAD.pack(MAGIC, len(rows), len(coded), len(ids), size, zlib.crc32(rows + coded)) + rows + coded + b"\n"


def pack_blocks(documents: Iterator[tuple[int | None, np.ndarray]], block: int = BLOCK, run: int = RUN) -> Iterator[bytes]:
    """Runs of blocks with the ids of all ``documents``; each ends with a document."""
    blocks: list[bytes] = []
    ids: list[np.ndarray] = []
    table: list[tuple[int, int, int]] = []
    held = 0
    for doc_id, new in documents:
        marks = NAMELESS if doc_id is None else 0
        while True:
            part, new = new[: block - held], new[block - held :]
            ids.append(part)
            table.append((doc_id or 0, len(part), marks))
            held += len(part)
            marks |= CONTINUED
            if held == block:
                blocks.append(_block(np.concatenate(ids), table))
                ids, table, held = [], [], 0
            if not len(new):
                break
        if len(blocks) * block >= run:
            if table:
                blocks.append(_block(np.concatenate(ids), table))
                ids, table, held = [], [], 0
            yield b"".join(blocks)[:-1]
            blocks = []
    if table:
        blocks.append(_block(np.concatenate(ids), table))
    if blocks:
        yield b"".join(blocks)[:-1]  # the writer adds the last line feed


def write_tokens(documents: DataFrame, folder: str, vocabulary: str) -> None:
    """Encode every row of ``documents`` (doc_id, text, ...) and write the ids to
    ``folder``, which must not exist yet.

    ``vocabulary`` is the path of a ``tokenizers`` file that lower-cases and drops
    white space.  Strings of special tokens in a text become those tokens, none are
    added but ``END`` after each document, also after a NULL or empty text.
    Documents stand in ascending order of ``doc_id``, a whole number, NULL first;
    repeated rows are written each.  Other columns are ignored.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(spark.read.text(vocabulary, wholetext=True).first()[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = _words(shared.value), np.array([END], "<u4").tobytes()

        def encoded() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                doc_ids = batch.column("doc_id").to_pylist()
                for at, texts in text_chunks(batch):
                    for doc_id, text in zip(doc_ids[at:], texts):
                        # In lower case, fewer words are new; but only lower-case strings are special tokens.
                        plain = text if b"<|" in text else text.lower()
                        words = b"".join([*map(known.__getitem__, plain.split()), end])
                        yield doc_id, np.frombuffer(words, "<u4").astype(np.int64)

        for blocks in pack_blocks(encoded()):
            yield pa.RecordBatch.from_arrays([pa.array([blocks], pa.binary())], ["blocks"])

    rows = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = rows.mapInArrow(run, "blocks binary").select(F.col("blocks").cast("string").alias("value"))
    blocks.write.option("lineSep", "\n").option("maxRecordsPerFile", RUNS_PER_FILE).text(folder)


def unpack_blocks(data: memoryview, decoded: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray | int]]:
    """(table, ids) of each block of a file, or (table, number of ids)."""
    at = 0
    while at < len(data):
        if len(data) < at + HEAD.size:
            raise ValueError(f"the block at byte {at} is cut off")
        magic, table, coded, n, size, checksum = HEAD.unpack_from(data, at)
        start = at + HEAD.size
        end = start + table + coded
        if magic != MAGIC or end >= len(data) or zlib.crc32(data[start:end]) != checksum:
            raise ValueError(f"the block at byte {at} is damaged")
        rows = np.frombuffer(data[start : start + table], TABLE)
        yield rows, range_coder.decode(data[start + table : end], n, size) if decoded else n
        at = end + 1


def _documents(data: memoryview) -> Iterator[tuple[int | None, np.ndarray]]:
    doc_id, parts = None, []
    for table, ids in unpack_blocks(data):
        at = 0
        for row, n, marks in table.tolist():
            if parts and not marks & CONTINUED:
                yield doc_id, np.concatenate(parts)
                parts = []
            doc_id = None if marks & NAMELESS else row
            parts.append(ids[at : at + n].astype("<u4"))
            at += n
    if parts:
        yield doc_id, np.concatenate(parts)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the files that ``write_tokens`` wrote.

    ``ids`` are little-endian 32-bit numbers, ``END`` included, and ``start`` is the
    number of ids of all documents before it.  A damaged block raises an error.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).where("length > 0").select("path", "content")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                blocks = list(unpack_blocks(memoryview(content.as_buffer()), decoded=False))
                first = blocks[0][0][0]
                doc_id = None if first["marks"] & NAMELESS else int(first["doc_id"])
                columns = [pa.array([path]), pa.array([doc_id], pa.int64()), pa.array([sum(n for _, n in blocks)], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["path", "first", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, content in zip(batch.column("start").to_pylist(), batch.column("content"), strict=True):
                for doc_id, ids in _documents(memoryview(content.as_buffer())):
                    columns = [pa.array([doc_id], pa.int64()), pa.array([start], pa.int64()), pa.array([ids.tobytes()], pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])
                    start += len(ids)

    sizes = saved(files.mapInArrow(measure, "path string, first long, n long"), "token-files")  # one row per file
    before = F.sum("n").over(Window.orderBy("first", "path").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("path", F.coalesce(before, F.lit(0)).alias("start"))
    return files.join(F.broadcast(starts), "path").select("start", "content").mapInArrow(run, "doc_id long, start long, ids binary")
