"""Where jobs write, and which folders they may replace.

Jobs that write tables, exports or stream checkpoints put them in a fresh
folder under the cluster's shared checkpoint location (``spark.checkpoint.dir``,
read from the session), never in a machine-local temporary folder.

Replacing a folder deletes what it held, so the library only ever replaces
folders it created itself in this process: each folder it allocates or first
writes is recorded, and a request to replace any other existing folder is
refused with ``FileExistsError``.
"""

from __future__ import annotations

import posixpath
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCK = threading.Lock()
_CREATED: set[str] = set()


def _norm(path: str) -> str:
    """Compare local paths with or without a ``file:`` scheme alike, and
    resolve ``..`` first."""
    for scheme in ("file://", "file:"):
        path = path.removeprefix(scheme)
    scheme, mark, rest = path.rpartition("://")
    return scheme + mark + posixpath.normpath(rest)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job output.

    Taken from ``spark.checkpoint.dir``; failing that, from a checkpoint
    directory set on the SparkContext.  Raises when neither is set.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
    )


def record_created(path: str) -> str:
    """Remember that this process created ``path``; returns it unchanged."""
    with _LOCK:
        _CREATED.add(_norm(path))
    return path


def created_here(path: str) -> bool:
    """True when ``path`` is, or lies under, a folder this process created."""
    p = _norm(path)
    with _LOCK:
        return any(p == c or p.startswith(c + "/") for c in _CREATED)


def new_folder(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """A new, unique folder path for one job's output (created on first write)."""
    base = parent.rstrip("/") if parent else shared_dir(spark)
    return record_created(f"{base}/{label}-{uuid.uuid4().hex}")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared location and read it back.

    This cuts the lineage, survives lost executors, and tells the planner the
    rows' real size, so that it broadcasts them only if they are small.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the session's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def replace_mode(spark: SparkSession, path: str) -> str:
    """Save mode that writes ``path`` whole, replacing only our own output.

    A folder this process created may be overwritten; a missing folder is
    written fresh, and the caller records it once the write has succeeded; any
    other existing folder is refused.
    """
    if created_here(path):
        return "overwrite"
    if not path_exists(spark, path):
        return "errorifexists"
    raise FileExistsError(
        f"{path} exists and was not written by this process; refusing to replace it"
    )
