"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
and read again before the next one; all but the last return the columns of
``docs``.  ``folder`` holds the table of labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxatlas.llm import bpe, line_dedup, mixing, near_duplicates, quality, queries
from vaxatlas.sources.storage import saved
from vaxatlas.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit(queries.quality_sample(spark, folder, quality.SAMPLE_ROWS))
    return quality.filter_documents(docs, model, queries.GOOD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat earlier ones, and documents that had no others."""
    out = line_dedup.drop_repeated_lines(docs)
    return out.where((F.col("n_lines_removed") == 0) | F.col("text").rlike("\\S")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    dropped = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Read small sources again until the mix meets its repetition limit."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids, decoded) of every document."""
    vocabulary = bpe.Vocabulary.read(spark, queries.tokenizer_file())
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
