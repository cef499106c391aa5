"""Delivered text files as lines: file name, 1-based line number and text.

Spark's text source splits large files into blocks read by different tasks,
so a line's number within its file is not known to the task that reads it.
It is derived without gathering any file in one place:

1. every row gets ``monotonically_increasing_id()``, which is contiguous and
   in file order within one block of one file;
2. a small aggregate gives each block its first id and its line count;
3. a running sum of the line counts over a file's blocks (ordered by the
   block's byte offset) gives the number of lines before each block;
4. ``line_no = lines before the block + (id - first id of the block) + 1``.

The per-block table has one row per block (file size / split size), so it is
tiny next to the lines; adaptive execution measures it and broadcasts it for
the join back to the lines.  The files are read twice (to count, then to
number), and must not change between the two reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def text_lines(text: DataFrame) -> DataFrame:
    """A text-source DataFrame (batch or stream) as lines with their file and block."""
    return text.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add each line's 1-based number within its file to ``text_lines`` output.

    ``lines`` must be a batch DataFrame read straight from the files (ids are
    assigned in the order the reader returns the lines).  Of several files with
    the same name, in different folders, only the newest counts.
    """
    raw = lines.withColumn("_id", F.monotonically_increasing_id())
    blocks = raw.groupBy("file_name", "_file", "_block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    same_name = Window.partitionBy("file_name")
    earlier = Window.partitionBy("file_name", "_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file_name",
        "_file",
        "_block",
        "_first",
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"),
        F.max("_file").over(same_name).alias("_newest"),
    )
    newest = offsets.where(F.col("_file") == F.col("_newest")).drop("_newest")
    numbered = raw.join(newest, ["file_name", "_file", "_block"], "inner")
    return numbered.select(
        "file_name",
        (F.col("_before") + (F.col("_id") - F.col("_first")) + F.lit(1)).alias("line_no"),
        "line",
    )


def read_delivered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``, numbered within its file.

    Blank lines are kept (as empty strings) so that numbering matches the
    file; the parsers skip them.  Line breaks are ``\\n`` or ``\\r\\n``.
    """
    return number_lines(text_lines(spark.read.text(path)))
