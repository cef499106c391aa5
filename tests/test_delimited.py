"""Positional text parsing against a plain-Python parser of the same rules.

The lines below are made up for the test; they cover header lines, quoted
commas (quotes mean nothing), NULL markers, missing and extra fields, blank
lines and every kind of malformed number and date the rules name.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxatlas.schemas import FEED, POPULATION, SURVEY
from vaxatlas.sources.delimited import scan_delimited, validate_lines

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _present(s):
    return s is not None and s != "" and s != "\\N"


def py_int(s):
    if not _present(s) or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if INT_MIN <= v <= INT_MAX else None


def py_double(s):
    if not _present(s) or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    return float(s)


def _days_in(year, month):
    if month == 2:
        leap = year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)
        return 29 if leap else 28
    return 30 if month in (4, 6, 9, 11) else 31


def py_date(s):
    """The date as 'yyyy-mm-dd' text (years may exceed four digits)."""
    if not _present(s):
        return None
    m = re.fullmatch(r"([0-9]{4,7})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?", s, re.S)
    if not m:
        return None
    year, month, day = int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1)
    if not (1 <= month <= 12 and 1 <= day <= _days_in(year, month)):
        return None
    return f"{year:04d}-{month:02d}-{day:02d}"


def py_text(s):
    return s if _present(s) else None


def py_value(s, dtype):
    if isinstance(dtype, T.IntegerType):
        return py_int(s)
    if isinstance(dtype, T.DoubleType):
        return py_double(s)
    if isinstance(dtype, T.DateType):
        return py_date(s)
    return py_text(s)


def py_parse(line, schema):
    fields = line.split(",")
    return tuple(
        py_value(fields[i] if i < len(fields) else None, f.dataType) for i, f in enumerate(schema.fields)
    )


def py_problem(line, schema):
    fields = line.split(",")
    if len(fields) != len(schema.fields):
        return "field_count"
    for raw, f in zip(fields, schema.fields):
        if isinstance(f.dataType, T.StringType):
            continue
        if _present(raw) and py_value(raw, f.dataType) is None:
            return "bad_value"
    return None


def spark_parse(spark, lines, schema):
    df = spark.createDataFrame(
        [("f.csv", i + 1, line) for i, line in enumerate(lines)],
        "file_name string, line_no bigint, line string",
    )
    parsed = scan_delimited(df, schema)
    cols = [
        F.regexp_replace(F.col(f.name).cast("string"), "^[+]", "").alias(f.name)
        if isinstance(f.dataType, T.DateType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return {r[0]: tuple(r[1:]) for r in parsed.select("line_no", *cols).collect()}, df


def check(spark, lines, schema):
    got, df = spark_parse(spark, lines, schema)
    want = {i + 1: py_parse(line, schema) for i, line in enumerate(lines) if line != ""}
    assert got == want
    problems = {r.line_no: r.reason for r in validate_lines(df, schema, "x").collect()}
    expected = {
        i + 1: py_problem(line, schema)
        for i, line in enumerate(lines)
        if line != "" and py_problem(line, schema) is not None
    }
    assert problems == expected


FEED_LINES = [
    "submission_date,state_name,tot_cases,conf_cases,tot_death,conf_death,created_at",
    "2021-06-08,Alder,1000,\\N,10,,2021-06-09",
    "",
    "2021-6-8,Alder, 7,12.0,+5,-0,2021-06-09 10:00:00",
    '2022-06-21,Estoria Grande,4729899,4257989,"45,185",40406,2022-06-25',
    "11/02/2021,Birch,2147483647,2147483648,-2147483648,-2147483649,2020",
    "2020-02-30,Cedar,1,2,3,4,2020-02-29",
    "2021-02-29,Dune ,1,2,3",
    "2020-01,Ember,1,2,3,4,2020-01 x",
    " 2020-01-02,Fjord,1,2,3,4,2020-1-2-3",
    "1234567-12-31,Peña,0007,0,0,0,2020-01-02T1",
    "12345678,short",
    "2020-01-02,long,1,2,3,4,2020-01-03,extra,fields",
    "\\N,\\N,\\N,\\N,\\N,\\N,\\N",
    ",,,,,,",
    "2020-01-02x,Lövmark,1e3,\"1,2\",3,4,2020-01-02\r",
]

SURVEY_LINES = [
    "FIPS,County Name,State,Estimated hesitant,Estimated strongly hesitant,a,b,c,d,e,State Code",
    "01001,Ash County,Alder,0.25,0.125,0.5,0.1,0.1,0.2,0.6,AD",
    "1005,Cove,Alder,.5,1.,-0.25,1e-3,+2E5,0.2%,NaN,AD",
    "02001,Dale,Birch,Infinity,1d,0x10,\\N,,23.5,7,BI",
    "03001,\"Elm, County\",Cedar,0.5,0.25,0.5,0.1,0.1,0.2,0.6,CE",
]

POPULATION_LINES = [
    "STATE,COUNTY,STNAME,CTYNAME,POPESTIMATE2020",
    "01,000,Alder,Alder,5000",
    "6,037,Estoria Grande,Wilmoor County,41620",
    '16,019,Merrowdale,Wilcrest County,"2,224"',
    "01,001,Alder,\"Ash, County\",12",
    "01,003,Alder,Bay County,",
]


def test_feed_lines(spark):
    check(spark, FEED_LINES, FEED)


def test_survey_lines(spark):
    check(spark, SURVEY_LINES, SURVEY)


def test_population_lines(spark):
    check(spark, POPULATION_LINES, POPULATION)


def test_blank_lines_give_no_row_and_text_is_verbatim(spark):
    got, _ = spark_parse(spark, ["", " 01 ,  x  ,,,", ""], POPULATION)
    assert got == {2: (" 01 ", "  x  ", None, None, None)}


TOKENS = st.sampled_from(
    ["", "\\N", "0", "12", "-3", "+4", " 5", "6.0", "1e2", ".5", "2021-06-08", "2021-6-8", "2020",
     "2021-02-29", "2021-13-01", "2021-06-08 10:00", "99999999999", "x", "\"a", "b\"", "Peña"]
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(TOKENS, min_size=0, max_size=9).map(",".join), min_size=1, max_size=30))
def test_random_feed_lines(spark, lines):
    check(spark, lines, FEED)


def test_malformed_lines_have_known_results(spark):
    schema = T.StructType(
        [
            T.StructField("k", T.StringType()),
            T.StructField("s", T.StringType()),
            T.StructField("n", T.IntegerType()),
            T.StructField("d", T.DateType()),
        ]
    )
    lines = [
        "k,s,n,d",
        '01,"x,y",3,2020-01-02',
        "02,,4,01/02/2020",
        "03,\\N,12.7,2020-1-2",
        "04,short",
        "05,long,5,2020-01-02,extra",
        "",
        "06,sp, 7,2020-01-02 10:00:00",
        "07,big,99999999999,2020",
    ]
    got, _ = spark_parse(spark, lines, schema)
    assert got == {
        1: ("k", "s", None, None),
        2: ("01", '"x', None, None),
        3: ("02", None, 4, None),
        4: ("03", None, None, "2020-01-02"),
        5: ("04", "short", None, None),
        6: ("05", "long", 5, "2020-01-02"),
        8: ("06", "sp", None, "2020-01-02"),
        9: ("07", "big", None, "2020-01-01"),
    }
