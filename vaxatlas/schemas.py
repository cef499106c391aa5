"""Schemas of the inputs, applied by position.

Every column is nullable and no key is enforced: the delivered files are dirty
(header rows read as data, unparseable numbers, repeated rows), and the
datasets built on them define how such rows flow through.
"""

from __future__ import annotations

from pyspark.sql import types as T

# County population estimates; county "000" is the state's total row.
POPULATION = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("stname", T.StringType()),
        T.StructField("ctyname", T.StringType()),
        T.StructField("popestimate2020", T.IntegerType()),
    ]
)

# County survey rates; the rates are fractions in 0..1 as delivered.
SURVEY = T.StructType(
    [
        T.StructField("fips", T.StringType()),
        T.StructField("county_name", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("percent_hesitant", T.DoubleType()),
        T.StructField("percent_strong_hesitant", T.DoubleType()),
        T.StructField("percent_vax", T.DoubleType()),
        T.StructField("percent_hispanic", T.DoubleType()),
        T.StructField("percent_asian", T.DoubleType()),
        T.StructField("percent_black", T.DoubleType()),
        T.StructField("percent_white", T.DoubleType()),
        T.StructField("state_code", T.StringType()),
    ]
)

# Cumulative case and death counters per state and day, every submission kept.
FEED = T.StructType(
    [
        T.StructField("submission_date", T.DateType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("tot_cases", T.IntegerType()),
        T.StructField("conf_cases", T.IntegerType()),
        T.StructField("tot_death", T.IntegerType()),
        T.StructField("conf_death", T.IntegerType()),
        T.StructField("created_at", T.DateType()),
    ]
)

# Raw deliveries: one row per line of a delivered file.
LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Input tables by the name they are stored and registered under.
INPUTS = {
    "county_pop": POPULATION,
    "vaccine_hesitancy": SURVEY,
    "state_deaths_cases": FEED,
}
