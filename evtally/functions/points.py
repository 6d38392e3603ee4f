"""Location points from well-known text, and distances between points.

Two grammars are supported because exports differ:

- lenient: the first ``POINT (a b)`` anywhere in the text, upper case, one
  space after ``POINT`` and one between the numbers, numbers written with
  digits, ``.`` and ``-`` only.  Anything else is "no location".
- strict: the characters ``P O I N T``, blank and brackets are stripped from
  both ends and the rest must be exactly two decimal numbers separated by
  white space (exponents allowed).  Anything else is an error.

A point is a struct of doubles ``x`` (longitude) and ``y`` (latitude).  A
missing coordinate gives a NULL point, never a struct of NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from evtally.functions.casts import empty_to_null

LENIENT_POINT = r"POINT \(([-.0-9]+) ([-.0-9]+)\)"
# The same grammar, capturing both numbers together.
LENIENT_PAIR = r"POINT \(([-.0-9]+ [-.0-9]+)\)"

# Characters the strict grammar strips from both ends.
STRICT_STRIP = "POINT ()"
DECIMAL_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
STRICT_BODY = rf"^\s*({DECIMAL_NUMBER})\s+({DECIMAL_NUMBER})\s*$"

EARTH_RADIUS_KM = 6371.0


def make_point(x: Column, y: Column) -> Column:
    """Point struct from two coordinates; NULL when either is NULL."""
    return F.when(x.isNotNull() & y.isNotNull(), F.struct(x.alias("x"), y.alias("y")))


def lenient_coordinates(text: Column) -> tuple[Column, Column]:
    """The two numbers of the first lenient ``POINT (a b)`` match as
    doubles, each NULL when missing or invalid (independently).

    The regular expression captures ``a b`` once; the numbers are the two
    blank-separated parts, so the expression tree stays small even where
    Catalyst copies it into pushed-down filters.
    """
    pair = F.regexp_extract(text, LENIENT_PAIR, 1)
    a = F.split_part(pair, F.lit(" "), F.lit(1)).try_cast("double")
    b = F.split_part(pair, F.lit(" "), F.lit(2)).try_cast("double")
    return a, b


def lenient_numbers(text: Column) -> tuple[Column, Column]:
    """Like :func:`lenient_coordinates`, but both are NULL unless both are
    valid numbers."""
    a, b = lenient_coordinates(text)
    both = a.isNotNull() & b.isNotNull()
    return F.when(both, a), F.when(both, b)


def strict_body(text: Column) -> Column:
    """The text left after stripping the strict grammar's characters."""
    return F.btrim(text, F.lit(STRICT_STRIP))


def strict_ok(text: Column) -> Column:
    """NULL for NULL or empty text; else whether the strict grammar accepts it."""
    present = empty_to_null(text)
    return F.when(present.isNotNull(), strict_body(present).rlike(STRICT_BODY))


def strict_numbers(text: Column) -> tuple[Column, Column]:
    """The two numbers the strict grammar reads, in written order; NULL when
    the text is missing or not accepted."""
    body = strict_body(empty_to_null(text))
    ok = body.rlike(STRICT_BODY)
    a = F.when(ok, F.regexp_extract(body, STRICT_BODY, 1).try_cast("double"))
    b = F.when(ok, F.regexp_extract(body, STRICT_BODY, 2).try_cast("double"))
    return a, b


def parse_point(text: Column, grammar: str = "lenient", swap_axes: bool = False) -> Column:
    """Point from location text.  ``swap_axes`` stores the second number as
    ``x``.  The strict grammar yields NULL for unaccepted text here; loads
    reject it (see ``evtally.operators.conform.to_typed``)."""
    if grammar == "lenient":
        a, b = lenient_coordinates(text)
    elif grammar == "strict":
        a, b = strict_numbers(text)
    else:
        raise ValueError(f"unknown location grammar: {grammar!r}")
    return make_point(b, a) if swap_axes else make_point(a, b)


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))
