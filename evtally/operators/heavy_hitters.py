"""Heavy hitters in one pass with bounded memory (mergeable Misra-Gries).

Each task keeps at most ``capacity`` counters for the values it reads.  When
the counters overflow, all of them drop by the (capacity+1)-th largest
count, which is added to the task's ``slack``.  Every value's true count in
the task then lies in ``[counter, counter + slack]``, and the slack is at
most ``rows / (capacity + 1)``.

Task summaries are merged with a group-by: a value's estimate is the sum of
its counters plus the slack of every task, so it never understates and
overstates by at most ``N / (capacity + 1)``.  A value absent from every
summary has a true count of at most that bound.  With
``capacity >= k * k`` the ``k`` values with the largest estimates contain
every value whose true count exceeds ``N / k``: any value that outranks one
of them has a true count above ``N / k - N / k**2``, and ``k`` such values
plus it would add up to more than ``N``.

Task memory is ``O(capacity)`` whatever the data size; Arrow batches move
the values to Python, and only summaries are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evtally.sources.storage import materialize

_SUMMARY = "value string, counter long, slack long, kind string"


def _summaries(column: str, capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        slack = 0
        for batch in batches:
            values = batch[column].dropna()
            if values.empty:
                continue
            merged = counters.add(values.value_counts(), fill_value=0).astype("int64")
            if len(merged) > capacity:
                cut = int(merged.nlargest(capacity + 1).iloc[-1])
                slack += cut
                merged = merged - cut
                merged = merged[merged > 0]
            counters = merged
        out = pd.DataFrame(
            {"value": counters.index.astype(str), "counter": counters.values.astype("int64")}
        )
        out["slack"] = 0
        out["kind"] = "counter"
        yield pd.concat(
            [out, pd.DataFrame({"value": [None], "counter": [0], "slack": [slack], "kind": ["slack"]})],
            ignore_index=True,
        )

    return summarize


def heavy_hitters(df: DataFrame, column: str, k: int) -> DataFrame:
    """At most ``k`` rows ``(value, est_count)`` of the non-NULL string
    ``column``: every value whose count exceeds N / k appears, and each
    estimate lies in ``[count, count + N / k)``."""
    capacity = k * k + 1
    summaries = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _summaries(column, capacity), _SUMMARY
    )
    # Summaries are small (at most capacity + 1 rows per task); keeping them
    # lets the total slack be read once as a number.
    summaries = materialize(summaries, "heavy-hitter-summaries")
    total_slack = summaries.where(F.col("kind") == "slack").agg(F.sum("slack")).first()[0] or 0
    counters = summaries.where(F.col("kind") == "counter").groupBy("value").agg(
        F.sum("counter").cast("bigint").alias("_c")
    )
    estimated = counters.select(
        F.col("value"), (F.col("_c") + F.lit(int(total_slack))).alias("est_count")
    )
    return estimated.orderBy(F.desc("est_count"), F.asc("value")).limit(k)
