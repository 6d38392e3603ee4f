"""Operators against brute-force answers on rows the tests build."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from evtally.operators.heavy_hitters import heavy_hitters
from evtally.operators.quantiles import kth_smallest, lower_median
from evtally.operators.sequence import neighbor


def _skewed_values(seed=1):
    rnd = random.Random(seed)
    rows = []
    # One hot group with a third of the rows, repeated values, negatives.
    for _ in range(3000):
        rows.append(("hot", float(rnd.randint(-500, 500))))
    for g in range(40):
        for _ in range(rnd.randint(1, 120)):
            rows.append((f"g{g}", rnd.uniform(-1e3, 1e3)))
    rows += [("same", 7.0)] * 50 + [("one", 3.5)] + [(None, 1.0), (None, 2.0)] + [("nulls", None)]
    return rows


@pytest.mark.parametrize("buckets,finish", [(4, 3), (1024, 1_000_000), (2, 1)])
def test_lower_median_matches_brute_force(spark, buckets, finish):
    rows = _skewed_values()
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: (r["n"], r["v"]) for r in lower_median(df, ["k"], "v", buckets=buckets, finish_rows=finish).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "v"]).dropna(subset=["v"])
    want = {}
    for k, grp in pdf.groupby("k", dropna=False):
        vals = sorted(grp["v"])
        want[None if (isinstance(k, float) and math.isnan(k)) else k] = (len(vals), vals[math.ceil(len(vals) / 2) - 1])
    assert got == want


def test_kth_smallest_integer_values(spark):
    rows = [("a", i % 17) for i in range(1000)] + [("b", 5)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r["k"]: r["v"] for r in kth_smallest(df, ["k"], "v", F.lit(1000), buckets=3, finish_rows=2).collect() if r["k"] == "a"}
    assert got == {"a": sorted(v for _, v in rows[:1000])[999]}


def test_neighbor_equals_window(spark):
    # Few keys over many slices, so most slice edges lie inside a key.
    df = spark.range(400_000).selectExpr("id % 3 AS k", "pmod(hash(id), 5000) AS ts", "id", "pmod(hash(id, 7), 100) AS v")
    for direction, plain in (("previous", F.lag), ("next", F.lead)):
        expected = plain(F.struct("id", "v"), 1).over(Window.partitionBy("k").orderBy("ts", "id"))
        got = neighbor(df, ["k"], ["ts", "id"], ["id", "v"], direction, "nb").select("id", "nb")
        both = got.join(df.select("id", expected.alias("want")), "id")
        assert both.count() == 400_000
        assert both.where(~F.col("nb").eqNullSafe(F.col("want"))).count() == 0



def test_heavy_hitters_bounds(spark):
    rnd = random.Random(5)
    values = ["hot"] * 4000 + ["warm"] * 1500 + [f"v{rnd.randint(0, 3000)}" for _ in range(6000)]
    rnd.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "c string").repartition(7)
    k = 5
    got = {r["value"]: r["est_count"] for r in heavy_hitters(df, "c", k).collect()}
    exact = pd.Series(values).value_counts()
    n = len(values)
    assert len(got) <= k
    for v, c in exact.items():
        if c > n / k:
            assert v in got
    for v, est in got.items():
        assert exact[v] <= est <= exact[v] + n / k
