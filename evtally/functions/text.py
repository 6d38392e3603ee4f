"""Text keys that merge spelling variants.

City names arrive in several spellings of one place: different case,
surrounding or doubled blanks, composed or decomposed accents and straight
or curly apostrophes.  ``city_key`` maps all of them to one key.

Spark has no Unicode normalization function, so NFC runs in an Arrow-batched
pandas UDF.  Callers apply it after a partial aggregation, so Python sees
each distinct spelling a handful of times instead of every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space in the Unicode sense, for Java regular expressions.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"
CURLY_APOSTROPHE = "’"


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each value; NULL stays NULL."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def trim_space(col: Column) -> Column:
    """Text with white space removed at both ends."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def city_key(col: Column) -> Column:
    """NFC, trimmed, inner blanks collapsed, curly apostrophe made straight,
    lower case; NULL when nothing is left."""
    key = F.regexp_replace(trim_space(nfc(col)), _INNER_SPACE, " ")
    key = F.lower(F.regexp_replace(key, CURLY_APOSTROPHE, "'"))
    return F.when(key != F.lit(""), key)


def split_list(col: Column, separator_regex: str) -> Column:
    """Array of the trimmed, non-empty, distinct parts of a delimited list."""
    parts = F.transform(F.split(col, separator_regex), trim_space)
    return F.array_distinct(F.filter(parts, lambda p: p != F.lit("")))
