"""Location text under the lenient and strict grammars."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from evtally.functions.points import haversine_km, lenient_numbers, parse_point, strict_numbers, strict_ok

CASES = [
    # text, lenient (x, y), strict (x, y) or "error"
    ("POINT (-122.5 47.25)", (-122.5, 47.25), (-122.5, 47.25)),
    ("POINT(-122.5 47.25)", None, (-122.5, 47.25)),
    ("POINT (-122.5  47.25)", None, (-122.5, 47.25)),
    ("POINT (1e2 3)", None, (100.0, 3.0)),
    ("POINT (1.2.3 4)", None, "error"),
    ("POINT (1 2 3)", None, "error"),
    ("POINT EMPTY", None, "error"),
    ("point (1 2)", None, "error"),
    ("SRID=4326;POINT (1 2)", (1.0, 2.0), "error"),
    ("", None, None),
    (None, None, None),
    ("POINT (-120.12345.7 47.1)", None, "error"),
    ("POINT (- 1)", None, "error"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "i int, t string")
    lx, ly = lenient_numbers(F.col("t"))
    sx, sy = strict_numbers(F.col("t"))
    out = df.select(
        "i", lx.alias("lx"), ly.alias("ly"), strict_ok(F.col("t")).alias("ok"), sx.alias("sx"), sy.alias("sy"),
        parse_point(F.col("t")).alias("p"), parse_point(F.col("t"), "strict", swap_axes=True).alias("q"),
    )
    return {r["i"]: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_grammars(parsed, i):
    text, lenient, strict = CASES[i]
    r = parsed[i]
    assert (None if r["lx"] is None else (r["lx"], r["ly"])) == lenient
    if lenient is None:
        assert r["lx"] is None and r["ly"] is None and r["p"] is None
    else:
        assert (r["p"]["x"], r["p"]["y"]) == lenient
    if strict is None:
        assert r["ok"] is None and r["q"] is None
    elif strict == "error":
        assert r["ok"] is False and r["sx"] is None and r["q"] is None
    else:
        assert r["ok"] is True and (r["sx"], r["sy"]) == strict
        assert (r["q"]["x"], r["q"]["y"]) == (strict[1], strict[0])


def test_haversine_known_distance(spark):
    # One degree of latitude is about 111.19 km on this sphere.
    row = spark.range(1).select(
        haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("d")
    ).first()
    assert abs(row["d"] - 111.195) < 0.01
