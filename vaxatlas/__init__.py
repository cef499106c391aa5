"""vaxatlas: regional vaccine-hesitancy and outcome analytics on Spark.

The library loads three public-health inputs (county population estimates,
county survey rates and a cumulative case/death feed per state and day),
rolls county survey rates up to states by population weight, measures growth
after a cutoff date per 100,000 residents and answers the lookups and rankings
an analyst asks for.  Every step is a Spark DataFrame transformation, so the
same code runs on a laptop and on a cluster, and no table passes through the
Spark driver.

Layout:

* ``vaxatlas.schemas``      typed schemas of the three inputs and of raw lines
* ``vaxatlas.functions``    column expressions (keys, ratios, rounding)
* ``vaxatlas.operators``    filters, aggregations and orderings
* ``vaxatlas.sources``      readers, positional text parsing, tables, exports
* ``vaxatlas.plans``        the derived datasets, reports and jobs
* ``vaxatlas.streaming``    Structured Streaming versions of the feed jobs
* ``python -m vaxatlas``    run any job by name from a shell or ``spark-submit``
"""

__version__ = "0.1.0"
