"""The text operators over whole stored tables.

Each function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxatlas.llm import bpe, licenses, line_dedup, line_labels, mixing, near_duplicates, quality, secrets, token_files, warc
from vaxatlas.sources.storage import new_folder
from vaxatlas.sources.tables import read_table

#: Documents with this score or more count as good.
GOOD = 0.3
HOLD_OUT = 5


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: Column) -> Column:
    """One document in five is never learned from."""
    return F.crc32(doc_id.cast("string")) % HOLD_OUT == 0


def quality_sample(spark: SparkSession, folder: str, rows: int) -> DataFrame:
    """At most ``rows`` texts with their quality label, none of them held out."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return quality.labelled_sample(read_table(spark, folder, "documents"), labels, "quality", rows)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Line-based quality verdict of every document."""
    model = line_labels.train_on(quality_sample(spark, folder, line_labels.SAMPLE_ROWS))
    return line_labels.judge_lines(read_table(spark, folder, "documents"), model)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, scanned through a new ledger."""
    versions = read_table(spark, folder, "documents").select(F.col("doc_id").alias("path"), "text")
    found = secrets.scan_versions(versions, new_folder(spark, "secret-ledger"))
    base = [r.kind for r in secrets.BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["until"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("path").alias("doc_id"),
        *map(count, base),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix of sources reads every document."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that repeat earlier ones."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents")).select("doc_id", "text", "n_lines_removed")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    vocabulary = bpe.Vocabulary.read(spark, tokenizer_file())
    tokens = bpe.decode(bpe.encode(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    model = quality.fit(quality_sample(spark, folder, quality.SAMPLE_ROWS))
    scored = quality.score_quality(read_table(spark, folder, "documents"), model)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four-word shingles to 80 % or more."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), size=4)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as the deduplicated archives hold it, written and read back."""
    archives = new_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archives, date="2024-01-01T00:00:00Z")
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return warc.read_archives(spark, archives).select(*columns)


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, written to files and read back."""
    files = new_folder(spark, "token-files")
    token_files.write_tokens(read_table(spark, folder, "documents"), files, tokenizer_file())
    tokens = token_files.read_tokens(spark, files)
    return tokens.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
