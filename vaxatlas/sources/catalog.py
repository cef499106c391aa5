"""Named tables and views.

A table is replaced whole, never half-written: its rows are first written to a
new version folder, and only when that write has committed is the table name
pointed at the new folder (one catalog operation).  A load that stops part way
leaves an unreferenced folder behind and the table unchanged, so rerunning the
load from the beginning gives the same result as one clean run.  Folders of
earlier versions are never deleted by the library.

Views are session views over DataFrames or SQL text; re-registering a name
replaces its definition.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vaxatlas.sources.storage import record_created


def _quoted(name: str, database: str | None) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def create_database(spark: SparkSession, database: str, location: str) -> str:
    """Create ``database`` with its default location under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    return database


def stage_table(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> str:
    """Write ``df`` as Parquet into a new version folder of table ``name``.

    ``partition_by`` lays the files out in one folder per value, so filters
    on those columns skip whole folders.  ``cluster_by`` sorts rows within
    each written file (a local sort, no shuffle), so Parquet row-group
    statistics let range filters on those columns skip row groups.
    Returns the folder; the table itself is unchanged until ``commit_table``.
    """
    version = f"{root.rstrip('/')}/{name}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    record_created(version)
    if cluster_by:
        df = df.sortWithinPartitions(*partition_by, *cluster_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def _same_columns(spark: SparkSession, qualified: str, schema: T.StructType) -> bool:
    """True when the unpartitioned table has just these columns and types."""
    columns = spark.catalog.listColumns(qualified)
    same = [(c.name, c.dataType) for c in columns] == [(f.name, f.dataType.simpleString()) for f in schema]
    return same and not any(c.isPartition for c in columns)


def commit_table(
    spark: SparkSession,
    name: str,
    version: str,
    schema=None,
    database: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Point table ``name`` at a committed version folder and return the table.

    Only the location changes while columns and types stay as they are.  A table
    whose columns, types or partitioning differ is created again over the new
    folder.  So is every partitioned one: its partitions are discovered from the
    folder (``MSCK REPAIR TABLE``).
    """
    qualified = _quoted(name, database)
    exists = spark.catalog.tableExists(f"{database}.{name}" if database else name)
    schema = schema or spark.read.parquet(version).schema
    if exists and not partition_by and _same_columns(spark, qualified, schema):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{version}'")
        spark.catalog.refreshTable(qualified)
        return spark.table(qualified)
    if exists:
        spark.sql(f"DROP TABLE {qualified}")
    if not partition_by:
        spark.catalog.createTable(qualified, path=version, source="parquet", schema=schema)
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = ", ".join(f"`{c}`" for c in partition_by)
        spark.sql(
            f"CREATE TABLE {qualified} ({columns}) USING parquet "
            f"PARTITIONED BY ({parts}) LOCATION '{version}'"
        )
        spark.sql(f"MSCK REPAIR TABLE {qualified}")
    return spark.table(qualified)


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    root: str,
    database: str | None = None,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as table ``name``, replacing (never appending to) its rows.

    The table keeps ``df``'s column order; see ``stage_table`` for the layout
    options.
    """
    version = stage_table(df, root, name, partition_by, cluster_by)
    table = commit_table(spark, name, version, df.schema, database, partition_by)
    return table.select(*df.columns)


def replace_view(
    spark: SparkSession,
    name: str,
    definition: DataFrame | str,
    database: str | None = None,
) -> DataFrame:
    """Define view ``name`` from a DataFrame or a SQL query, replacing any earlier one.

    Without ``database`` the view lives in the session; a SQL definition is
    resolved each time the view is read, so views defined by SQL on top of
    this name see its latest definition.  With ``database`` the view is stored
    in the catalog (``CREATE OR REPLACE VIEW``); its SQL may read only saved
    tables and other stored views.
    """
    if database is not None:
        if not isinstance(definition, str):
            raise TypeError("a stored view needs a SQL definition")
        spark.sql(f"CREATE OR REPLACE VIEW {_quoted(name, database)} AS {definition}")
        return spark.table(_quoted(name, database))
    if isinstance(definition, str):
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {definition}")
    else:
        definition.createOrReplaceTempView(name)
    return spark.table(name)


def ensure_view(
    spark: SparkSession,
    name: str,
    definition: DataFrame | str,
    database: str | None = None,
) -> DataFrame:
    """Define view ``name`` only when no table or view of that name exists."""
    if database is not None:
        if not isinstance(definition, str):
            raise TypeError("a stored view needs a SQL definition")
        spark.sql(f"CREATE VIEW IF NOT EXISTS {_quoted(name, database)} AS {definition}")
        return spark.table(_quoted(name, database))
    if not spark.catalog.tableExists(name):
        replace_view(spark, name, definition)
    return spark.table(name)
