"""Every job against SQL that states its expected result, run by DuckDB.

The expected-result SQL of a query lives beside the jobs (``vaxatlas/plans/sql``).
Rows are compared as multisets; doubles within a relative 1e-9, because sums
of doubles depend on the order the engines add them in.  Dates are compared as
text, since positional parsing can yield years Python's ``datetime`` cannot
hold.  Jobs whose order is part of the result are also checked for order.
"""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

import vaxatlas
from vaxatlas.plans import jobs

SQL_DIR = Path(vaxatlas.__file__).resolve().parent / "plans" / "sql"
TABLES = [
    "county_pop",
    "vaccine_hesitancy",
    "state_deaths_cases",
    "county_pop_lines",
    "vaccine_hesitancy_lines",
    "state_deaths_cases_lines",
]
ORDERED = {
    "county_hesitancy": ["fips"],
    "sort_by_key": ["fips"],
    "state_rates": ["percent_strong_hesitant", "state"],
    "sort_by_rate": ["percent_strong_hesitant", "state"],
    "top_k": None,
    "bottom_k": None,
    "strong_greatest": None,
    "strong_least": None,
    "unsure_greatest": None,
    "unsure_least": None,
    "unsure_export": None,
    "vaccination_vs_outcomes": None,
}
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(jobs, p.stem))


def _key(row):
    return tuple(
        (0, 0.0, "") if v is None else (1, round(v, 6), "") if isinstance(v, float) else (2, 0.0, str(v))
        for v in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _rows_equal(got, want, keep_order: bool) -> bool:
    if len(got) != len(want):
        return False
    if not keep_order:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    return all(all(_close(a, b) for a, b in zip(x, y)) for x, y in zip(got, want))


def _spark_rows(df):
    cols = [
        F.regexp_replace(F.col(f.name).cast("string"), "^[+]", "").alias(f.name)
        if f.dataType.simpleString() == "date"
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return [tuple(r) for r in df.select(cols).collect()]


def _duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cast = ", ".join(
        f'CAST("{c}" AS VARCHAR) AS "{c}"' if str(t) == "DATE" else f'"{c}"'
        for c, t in zip(rel.columns, rel.types)
    )
    return [tuple(r) for r in con.sql(f"SELECT {cast} FROM ({sql})").fetchall()], rel.columns


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql(spark, data_root, dataset, name):
    folder = str(data_root / dataset)
    df = getattr(jobs, name)(spark, folder)
    want, columns = _duck_rows(folder, (SQL_DIR / f"{name}.sql").read_text())
    assert df.columns == list(columns)
    got = _spark_rows(df)
    keep_order = name in ORDERED and ORDERED[name] is None
    assert _rows_equal(got, want, keep_order), (got[:5], want[:5])
    if name in ORDERED and ORDERED[name]:
        lead = ORDERED[name][0]
        index = df.columns.index(lead)
        values = [r[index] for r in got]
        present = [v for v in values if v is not None]
        assert values[: len(values) - len(present)] == [None] * (len(values) - len(present))
        assert present == sorted(present)
