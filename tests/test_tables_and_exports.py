"""Tables replaced whole, views redefined, exports replaced and read back."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F
from vaxatlas.sources import catalog
from vaxatlas.sources.storage import new_folder, replace_mode


def _db(spark, scratch):
    name = f"t_{uuid.uuid4().hex[:10]}"
    catalog.create_database(spark, name, f"{scratch}/{name}.db")
    return name


def test_replace_table_never_appends(spark, scratch):
    db = _db(spark, scratch)
    a = spark.range(5).withColumn("x", F.lit("a"))
    b = spark.range(3).withColumn("x", F.lit("b"))
    assert catalog.replace_table(spark, a, "t", scratch, db).count() == 5
    assert catalog.replace_table(spark, a, "t", scratch, db).count() == 5
    after = catalog.replace_table(spark, b, "t", scratch, db)
    assert sorted(tuple(r) for r in after.collect()) == [(0, "b"), (1, "b"), (2, "b")]


def test_staged_but_uncommitted_rows_stay_invisible(spark, scratch):
    db = _db(spark, scratch)
    catalog.replace_table(spark, spark.range(4), "t", scratch, db)
    catalog.stage_table(spark.range(100), scratch, "t")
    assert spark.table(f"{db}.t").count() == 4


def test_replace_view_and_views_on_views(spark, scratch):
    name = f"v_{uuid.uuid4().hex[:8]}"
    catalog.replace_view(spark, name, "SELECT 1 AS a")
    catalog.replace_view(spark, f"{name}_top", f"SELECT * FROM {name}")
    catalog.replace_view(spark, name, "SELECT 2 AS a")
    assert [r.a for r in spark.table(f"{name}_top").collect()] == [2]


def test_ensure_view_keeps_the_existing_definition(spark):
    name = f"v_{uuid.uuid4().hex[:8]}"
    catalog.ensure_view(spark, name, "SELECT 1 AS a")
    assert [r.a for r in catalog.ensure_view(spark, name, "SELECT 2 AS a").collect()] == [1]


def test_export_refuses_a_foreign_folder(spark, scratch):
    foreign = os.path.join(scratch, "not-ours")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "keep.txt"), "w") as fh:
        fh.write("older file")
    with pytest.raises(FileExistsError):
        replace_mode(spark, foreign)
    assert os.path.exists(os.path.join(foreign, "keep.txt"))


def test_partitioned_and_clustered_tables_replace_whole(spark, scratch):
    db = _db(spark, scratch)
    a = spark.range(6).select(F.col("id"), (F.col("id") % 2).alias("part"), (-F.col("id")).alias("k"))
    t = catalog.replace_table(spark, a, "p", scratch, db, partition_by=("part",), cluster_by=("k",))
    assert t.columns == ["id", "part", "k"]
    assert sorted(tuple(r) for r in t.collect()) == sorted(tuple(r) for r in a.collect())
    b = a.where(F.col("id") < 3)
    t = catalog.replace_table(spark, b, "p", scratch, db, partition_by=("part",))
    assert sorted(tuple(r) for r in t.collect()) == sorted(tuple(r) for r in b.collect())
    assert spark.table(f"{db}.p").where(F.col("part") == 1).count() == 1


def test_only_folders_made_here_count_as_ours(spark):
    from vaxatlas.sources.storage import created_here

    made = new_folder(spark, "owned")
    assert created_here(made) and created_here(f"{made}/part") and created_here(f"file://{made}")
    assert not created_here(made + "x")
    assert not created_here("/tmp")


def test_stored_views_over_saved_tables(spark, scratch):
    db = _db(spark, scratch)
    catalog.replace_table(spark, spark.range(5), "t", scratch, db)
    catalog.replace_view(spark, "small", f"SELECT id FROM {db}.t WHERE id < 2", database=db)
    assert sorted(r.id for r in spark.table(f"{db}.small").collect()) == [0, 1]
    catalog.replace_view(spark, "small", f"SELECT id FROM {db}.t WHERE id < 3", database=db)
    kept = catalog.ensure_view(spark, "small", f"SELECT id FROM {db}.t", database=db)
    assert sorted(r.id for r in kept.collect()) == [0, 1, 2]
    catalog.replace_table(spark, spark.range(1), "t", scratch, db)
    assert [r.id for r in spark.table(f"{db}.small").collect()] == [0]


def test_tables_replace_whole_when_their_layout_changes(spark, scratch):
    db = _db(spark, scratch)
    plain = spark.range(4).select("id", (F.col("id") % 2).alias("part"))
    layouts = [
        (plain, ()),
        (plain.withColumn("added", F.lit("x")), ()),
        (plain.withColumn("id", F.col("id").cast("string")), ()),
        (plain, ("part",)),
        (plain.where("id < 2"), ()),
    ]
    for rows, parts in layouts:
        table = catalog.replace_table(spark, rows, "changing", scratch, db, partition_by=parts)
        assert table.dtypes == rows.dtypes
        assert sorted(map(tuple, table.collect())) == sorted(map(tuple, rows.collect()))
        assert spark.table(f"{db}.changing").count() == rows.count()
