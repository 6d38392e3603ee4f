"""The previous or next row of each row within its key, in a given order.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task, so a key with a third of all rows would leave one executor doing a
third of the work.  ``neighbor`` instead sorts all rows by key and order into
slices of about equal size, whatever keys they hold.  The rows are stored once
with the number of their slice.  Each slice finds neighbours inside itself, and
its first (or last) row takes its neighbour from the slice before (or after),
read from a table with one row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evtally.sources.storage import materialize


def neighbor(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    cols: Sequence[str],
    direction: str = "previous",
    name: str = "neighbor",
) -> DataFrame:
    """``df`` plus a struct column ``name`` holding ``cols`` of the row
    just before (``direction='previous'``) or after (``'next'``) in
    ``order`` among rows of the same ``keys``; NULL when there is none.

    ``order`` should make rows of one key unique (add a tie-breaking id),
    or the neighbour among equal rows is arbitrary.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(slices, *[F.col(k) for k in keys], *order_cols).sortWithinPartitions(*keys, *order_cols)
    # Slice limits are sampled anew each time a range partitioning runs, so
    # both sides below read the slices from one stored copy.
    tagged = materialize(
        ordered.withColumn("_slice", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id()), "neighbor-slices"
    )
    packed = F.struct(*[F.col(k).alias(f"_key_{k}") for k in keys], *[F.col(c) for c in cols])
    inside, across = Window.partitionBy("_slice").orderBy("_pos"), Window.orderBy("_slice")
    if direction == "previous":
        near, edge, beyond = F.lag(packed, 1).over(inside), F.max_by(packed, "_pos"), F.lag("_edge", 1).over(across)
    else:
        near, edge, beyond = F.lead(packed, 1).over(inside), F.min_by(packed, "_pos"), F.lead("_edge", 1).over(across)
    edges = tagged.groupBy("_slice").agg(edge.alias("_edge")).withColumn("_other", beyond)
    # One row per slice: a proven, small size.
    joined = tagged.withColumn("_nb", near).join(F.broadcast(edges.select("_slice", "_other")), "_slice")
    nb = F.coalesce(F.col("_nb"), F.col("_other"))
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & nb[f"_key_{k}"].eqNullSafe(F.col(k))
    value = F.struct(*[nb[c].alias(c) for c in cols])
    return joined.withColumn(name, F.when(nb.isNotNull() & same_key, value)).drop("_slice", "_pos", "_nb", "_other")
