"""Mix sources to target weights by weighted fair queueing.

Each source's documents stand in a shuffled queue, passed through up to
``repeats`` times.  A document's virtual finish time is the number of words
its source has sent by then, divided by the source's weight; a document counts
as sent with its middle word, so that a source strays from its target by half a
document at most.
Sorting all copies by that time interleaves the sources in proportion to their
weights, and cutting the order at the word budget gives the mix.  A source
that has sent all it has leaves its share to the others.

Defined cases: null texts have size 0 and take nothing.  A null source is a
source like any other, last in order.  Repeated rows are separate documents.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evtally.sources.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str):
    """Number of words between ASCII white space, 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[float, ...], budget_share: float, repeats: int) -> DataFrame:
    """The words to take from each source: its share of the budget by weight,
    at most ``repeats`` times its size, with the excess shared again.

    ``totals`` has one row for each source (``source``, ``source_size``).
    Sources in code-point order, null last, take the weights in turn.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    weighed = totals.withColumn("weight", table[F.pmod(place, F.lit(len(weights)))]).withColumn("most", F.col("source_size") * float(repeats))
    # Sources fill up in the order of most / weight.  ``level`` is the words per
    # unit of weight if all before this one are full and all others share the rest.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * budget_share
    level = (budget - before) / sharing
    return (
        weighed.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))).over(everything))
        .withColumn("target", F.coalesce(F.least("most", F.col("level") * F.col("weight")), F.col("most")))
        .select("source", "source_size", "weight", "target")
    )


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: tuple[float, ...] = (3, 1, 2),
    budget_share: float = 1.5,
    repeats: int = 2,
    seed: int = 7,
    slice_rows: int = 20000,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``key``, ``source``, ``size``, ``source_size``, ``target`` and
    ``copies`` (0 to ``repeats``).  Running totals are taken within slices of
    about ``slice_rows`` rows and joined by the totals of the slices before,
    so no source or range of the order needs one task.
    """
    sized = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size"))
    sized = materialize(sized.withColumn("place", F.xxhash64(F.lit(seed), "key")), "mix_sizes")
    slices = max(1, math.ceil(sized.count() / slice_rows))
    # The place is spread evenly over 64 bits, so equal ranges hold like numbers of rows.
    sized = sized.withColumn("slice", F.floor((F.col("place") / float(2**64) + 0.5) * slices))
    by_slice = sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    by_slice = materialize(by_slice, "mix_slices")
    targets = materialize(
        source_targets(by_slice.groupBy("source").agg(F.sum("words").alias("source_size")), weights, budget_share, repeats), "mix_targets"
    )
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_slice.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).alias("o")
    offsets = offsets.join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source"))).select(
        F.col("o.source").alias("of"), F.col("slice").alias("part"), "before", "source_size", "weight", "target"
    )
    queue = Window.partitionBy("source", "slice").orderBy("place", "key", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = materialize(
        sized.withColumn("sent", F.sum("size").over(queue))
        .join(materialize(offsets, "mix_offsets"), F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))
        .select("key", "source", "size", "place", "source_size", "weight", "target", (F.col("sent") + F.col("before")).alias("sent")),
        "mix_queue",
    )

    def finish(turn):
        return (F.col("sent") - F.col("size") / 2 + turn * F.col("source_size")) / F.col("weight")

    def order(turn):
        return F.struct(finish(turn).alias("finish"), F.col("place").alias("place"), F.lit(turn).cast("int").alias("turn"))

    copies = queued.select("size", F.explode(F.array(*[order(k) for k in range(repeats)])).alias("at"))
    ranged = materialize(
        copies.repartitionByRange(max(1, math.ceil(slices * repeats)), "at").withColumn("part", F.spark_partition_id()), "mix_order"
    )
    parts = ranged.groupBy("part").agg(F.sum("size").alias("words"))
    budget = F.sum("words").over(Window.partitionBy()) * budget_share / repeats
    parts = parts.select(
        F.col("part").alias("of"),
        budget.alias("budget"),
        F.coalesce(F.sum("words").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
    )
    running = F.sum("size").over(Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    last = (
        ranged.withColumn("running", running)
        .join(materialize(parts, "mix_parts"), F.col("part") == F.col("of"))
        .where(F.col("running") + F.col("before") <= F.col("budget"))
        .agg(F.max("at").alias("at"))
        .first()["at"]
    )
    if last is None:
        taken = F.lit(0)
    else:
        cut = F.struct(F.lit(last["finish"]).alias("finish"), F.lit(last["place"]).cast("long").alias("place"), F.lit(last["turn"]).cast("int").alias("turn"))
        taken = sum((F.when(order(k) <= cut, 1).otherwise(0) for k in range(repeats)), F.lit(0))
    out = queued.select(F.col("key").alias(key), "source", "size", "source_size", "target", taken.alias("copies"))
    return out
