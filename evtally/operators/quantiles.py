"""Exact order statistics per group that stay balanced under skew.

Spark's exact ``percentile``/``median`` aggregates buffer every value of a
group in one task, so a group holding a third of all rows would land on one
executor.  ``kth_smallest`` finds the exact k-th smallest value of every
group without that:

1. one partially aggregated group-by gives each group's count, minimum
   and maximum (a small table, written to shared storage);
2. groups with at most ``finish_rows`` values are ranked directly with a
   window, which never holds more than ``finish_rows`` rows of a group;
3. larger groups are narrowed in rounds: each round splits every open
   group's current range into ``buckets`` equal slices, counts rows per
   (group, slice) with a partially aggregated group-by, and keeps the slice
   holding the wanted rank (its exact min and max become the new range).
   A group is resolved when its range holds a single value, or finished
   with the window once few enough rows remain.

Only per-group state moves between rounds; raw rows are never gathered per
group, and every round is a scan plus a partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evtally.sources.storage import materialize

# State tables with at most this many groups are broadcast to the scan of
# each round (their row count is measured first); larger ones are joined
# with a shuffle.
BROADCAST_STATE_ROWS = 2_000_000


def _join_state(rows: DataFrame, state: DataFrame, keys: Sequence[str], state_rows: int, how="inner") -> DataFrame:
    renamed = state.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
        *[c for c in state.columns if c not in keys],
    )
    side = F.broadcast(renamed) if state_rows <= BROADCAST_STATE_ROWS else renamed
    cond = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    joined = rows.join(side, cond, how)
    return joined.drop(*[f"_key{i}" for i in range(len(keys))]) if how != "left_anti" else joined


def _rank_by_window(rows: DataFrame, keys: Sequence[str], rank: Column, value: str) -> DataFrame:
    """k-th smallest per group by a window; for groups of bounded size."""
    by_group = Window.partitionBy(*keys)
    with_n = rows.withColumn("n", F.count(F.lit(1)).over(by_group))
    ranked = with_n.withColumn("_pos", F.row_number().over(by_group.orderBy("_v")))
    picked = ranked.where(F.col("_pos") == rank.cast("bigint"))
    return picked.select(*keys, "n", F.col("_v").alias(value))


def kth_smallest(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    rank: Column,
    buckets: int = 1024,
    finish_rows: int = 1_000_000,
    max_rounds: int = 64,
) -> DataFrame:
    """Per group of ``keys``, the exact value at 1-based position ``rank``
    in ascending order of ``value`` (NULL values ignored).

    ``rank`` is an expression over ``n`` (the group's non-NULL count), for
    example ``F.ceil(F.col("n") / 2)`` for the lower median.  Returns
    ``keys``, ``n`` and ``value`` (in the column's own type).  Groups
    without non-NULL values are left out.
    """
    keys = list(keys)
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    vtype = rows.schema["_v"].dataType
    stats = materialize(
        rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")),
        "quantile-state",
    )
    large = stats.where(F.col("n") > finish_rows)
    large_groups = large.count()
    if large_groups == 0:
        return _rank_by_window(rows, keys, rank, value).select(*keys, "n", F.col(value).cast(vtype).alias(value))

    light_rows = _join_state(rows, large.select(*keys), keys, large_groups, "left_anti").select(*keys, "_v")
    resolved = [_rank_by_window(light_rows, keys, rank, value)]
    state = materialize(
        large.select(*keys, "n", "_lo", "_hi", rank.cast("bigint").alias("_r"), F.col("n").alias("_c")),
        "quantile-state",
    )
    state_rows = large_groups
    for _ in range(max_rounds):
        resolved.append(state.where(F.col("_lo") == F.col("_hi")).select(*keys, "n", F.col("_lo").alias(value)))
        open_state = state.where(F.col("_lo") != F.col("_hi"))
        small = open_state.where(F.col("_c") <= finish_rows)
        if small.count():
            inside = _join_state(rows, small, keys, state_rows).where(
                (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
            )
            w = Window.partitionBy(*keys).orderBy("_v")
            picked = inside.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == F.col("_r"))
            resolved.append(picked.select(*keys, "n", F.col("_v").alias(value)))
        still_open = open_state.where(F.col("_c") > finish_rows)
        state_rows = still_open.count()
        if state_rows == 0:
            break
        state = materialize(_narrow(rows, still_open, keys, buckets, state_rows), "quantile-state")
    else:
        raise RuntimeError("kth_smallest did not converge")

    out = resolved[0]
    for part in resolved[1:]:
        out = out.unionByName(part)
    return out.select(*keys, "n", F.col(value).cast(vtype).alias(value))


def _narrow(rows, state, keys, buckets, state_rows):
    inside = _join_state(rows, state, keys, state_rows).where(
        (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    )
    width = (F.col("_hi").cast("double") - F.col("_lo").cast("double")) / buckets
    raw_slice = F.floor((F.col("_v").cast("double") - F.col("_lo").cast("double")) / width)
    slice_ = F.least(F.greatest(raw_slice, F.lit(0)), F.lit(buckets - 1)).cast("int")
    per_slice = inside.groupBy(*keys, "n", "_r", slice_.alias("_s")).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    # At most ``buckets`` rows per group.
    w = Window.partitionBy(*keys).orderBy("_s").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_slice.withColumn("_cum", F.sum("_cnt").over(w))
    hit = cum.where((F.col("_cum") - F.col("_cnt") < F.col("_r")) & (F.col("_r") <= F.col("_cum")))
    return hit.select(
        *keys,
        "n",
        "_lo",
        "_hi",
        (F.col("_r") - (F.col("_cum") - F.col("_cnt"))).alias("_r"),
        F.col("_cnt").alias("_c"),
    )


def lower_median(df: DataFrame, keys: Sequence[str], value: str, **kwargs) -> DataFrame:
    """Per group, the value at position ceil(n / 2) in ascending order."""
    return kth_smallest(df, keys, value, F.ceil(F.col("n") / 2), **kwargs)
