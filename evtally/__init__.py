"""evtally: vehicle-registration analytics on Apache Spark.

The package loads raw registration snapshots (CSV or Parquet text exports)
into a typed table, parses well-known-text locations into points, and
answers the office's reporting questions with DataFrame plans that Spark
distributes: counts per city, postal code, model year and district, top
vehicles overall and per area, data-quality checks, snapshot merges, the
transaction-feed history, streaming loads and a few estimators.

Layout:

- ``evtally.schema``      column names and Spark types of the three tables
- ``evtally.functions``   column expressions (casts, point parsing, text keys)
- ``evtally.sources``     readers, stored tables, staging and exports
- ``evtally.operators``   reusable DataFrame operators (counting, ranking,
                          exact quantiles, ordered neighbours, sketches)
- ``evtally.plans``       the named jobs, each a function of DataFrames
- ``evtally.streaming``   Structured Streaming jobs
"""

__version__ = "0.1.0"
