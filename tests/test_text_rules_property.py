"""The integer-text rule and both location grammars against plain-Python
statements of the same rules, on generated strings."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from evtally.functions.casts import integer_value
from evtally.functions.points import lenient_numbers, strict_numbers, strict_ok

SMALLINT = (-(2**15), 2**15 - 1)


def py_integer(text):
    if text is None or text == "":
        return None
    m = re.fullmatch(r"\s*([+-]?[0-9]+)(\.0*)?\s*", text)
    if not m:
        return None
    v = int(m.group(1))
    return v if SMALLINT[0] <= v <= SMALLINT[1] else None


def py_number(s):
    if not re.fullmatch(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", s):
        return None
    return float(s)


def py_lenient(text):
    if text is None:
        return None
    m = re.search(r"POINT \(([-.0-9]+) ([-.0-9]+)\)", text)
    if not m:
        return None
    a, b = py_number(m.group(1)), py_number(m.group(2))
    return None if a is None or b is None else (a, b)


def py_strict(text):
    if text is None or text == "":
        return None, None
    parts = text.strip("POINT ()").split()
    if len(parts) != 2:
        return False, None
    a, b = py_number(parts[0]), py_number(parts[1])
    if a is None or b is None:
        return False, None
    return True, (a, b)


integer_texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.+- e\t", max_size=8),
    st.integers(-40000, 40000).map(str),
    st.integers(-40000, 40000).map(lambda i: f"{i}.0"),
)
numbers = st.one_of(
    st.floats(-200, 200, allow_nan=False).map(lambda f: f"{f:.5f}"),
    st.text(alphabet="0123456789.-", min_size=1, max_size=6),
)
location_texts = st.one_of(
    st.none(),
    st.text(alphabet="POINT() 0123456789.-eE", max_size=20),
    st.tuples(st.sampled_from(["POINT (", "POINT(", "point (", "POINT  ("]), numbers, st.sampled_from([" ", "  ", "\t"]), numbers, st.sampled_from([")", ") ", ""])).map("".join),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(integer_texts, min_size=1, max_size=40))
def test_integer_text_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(integer_value(F.col("t"), "smallint")).collect()]
    assert got == [py_integer(v) for v in values]


@settings(max_examples=60, deadline=None)
@given(st.lists(location_texts, min_size=1, max_size=40))
def test_location_grammars(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    lx, ly = lenient_numbers(F.col("t"))
    sx, sy = strict_numbers(F.col("t"))
    rows = df.select(lx, ly, strict_ok(F.col("t")), sx, sy).collect()
    for v, r in zip(values, rows):
        want = py_lenient(v)
        assert (None if r[0] is None else (r[0], r[1])) == want, v
        ok, pair = py_strict(v)
        assert r[2] == ok, v
        got_pair = None if r[3] is None else (r[3], r[4])
        if pair is None:
            assert got_pair is None, v
        else:
            assert all(math.isclose(g, w) for g, w in zip(got_pair, pair)), v
