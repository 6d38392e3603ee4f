"""The size of the batches in which texts reach Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROWS, BYTES = 1000, 2 << 20


def small_batches(spark: SparkSession) -> None:
    """Let Python workers get at most 1,000 rows or about 2 MB at a time.

    Spark's own limit counts rows only, so long texts would fill a worker's
    memory.  The session keeps these limits; smaller ones stay as they are.
    """
    for name, most in (("maxRecordsPerBatch", ROWS), ("maxBytesPerBatch", BYTES)):
        key = f"spark.sql.execution.arrow.{name}"
        now = (spark.conf.get(key) or "").rstrip("b")
        if not now.isdigit() or not 0 < int(now) <= most:
            spark.conf.set(key, str(most))
