"""Readers for stored input tables.

Inputs are Parquet tables named after the table (``county_pop.parquet`` and so
on) inside one folder.  Reading them with an explicit schema keeps the column
types fixed whatever the files say, and lets Catalyst prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaxatlas.schemas import INPUTS, LINES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``name`` from ``folder``; known inputs get their declared schema."""
    reader = spark.read
    if name in INPUTS:
        reader = reader.schema(INPUTS[name])
    elif name.endswith("_lines"):
        reader = reader.schema(LINES)
    return reader.parquet(table_path(folder, name))


def read_population(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "county_pop")


def read_survey(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vaccine_hesitancy")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "state_deaths_cases")


def read_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Raw delivered lines of one input: ``county_pop``, ``vaccine_hesitancy``
    or ``state_deaths_cases``."""
    return read_table(spark, folder, f"{name}_lines")
