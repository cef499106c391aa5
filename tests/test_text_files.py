"""Delivered text files read as numbered lines, with files split into many blocks."""

from __future__ import annotations

import os
import random

from vaxatlas.schemas import FEED
from vaxatlas.sources.delimited import scan_delimited
from vaxatlas.sources.text_files import read_delivered_lines


def test_lines_are_numbered_within_each_file(spark, scratch):
    rnd = random.Random(7)
    want = []
    for f in range(4):
        # Invented comma-separated lines of random width, some blank.
        lines = [
            "" if rnd.random() < 0.05 else ",".join(str(rnd.randint(0, 10**6)) for _ in range(rnd.randint(1, 8)))
            for _ in range(rnd.randint(0, 2500))
        ]
        name = f"case_feed_{f}.csv"
        with open(os.path.join(scratch, name), "w", newline="") as fh:
            fh.write(("\r\n" if f % 2 else "\n").join(lines) + ("\n" if lines else ""))
        want += [(name, i + 1, line) for i, line in enumerate(lines)]
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_delivered_lines(spark, scratch)
        assert got.rdd.getNumPartitions() > 4
        assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_read_lines_feed_the_parser(spark, scratch):
    with open(os.path.join(scratch, "day.csv"), "w") as fh:
        fh.write("submission_date,state_name,tot_cases,conf_cases,tot_death,conf_death,created_at\n")
        fh.write("2021-06-08,Alder,10,,1,\\N,2021-06-09\n\n2021-06-09,Alder,12,,1,,2021-06-10\n")
    rows = scan_delimited(read_delivered_lines(spark, scratch), FEED).orderBy("line_no").collect()
    assert [(r.line_no, r.state_name, r.tot_cases) for r in rows] == [
        (1, "state_name", None),
        (2, "Alder", 10),
        (4, "Alder", 12),
    ]


def test_last_line_without_a_break_and_trailing_blank_lines(spark, scratch):
    with open(os.path.join(scratch, "no_break.csv"), "w") as fh:
        fh.write("a,1\nb,2")
    with open(os.path.join(scratch, "blank_end.csv"), "w") as fh:
        fh.write("c,3\n\n")
    got = sorted(tuple(r) for r in read_delivered_lines(spark, scratch).collect())
    assert got == [
        ("blank_end.csv", 1, "c,3"),
        ("blank_end.csv", 2, ""),
        ("no_break.csv", 1, "a,1"),
        ("no_break.csv", 2, "b,2"),
    ]
