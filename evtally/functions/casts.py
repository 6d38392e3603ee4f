"""Text-to-type conversions used when raw exports are loaded.

Raw exports carry every value as text.  Empty text means "missing".
Integer columns accept plain integer text and text with a zero fraction
(``14.0``), which spreadsheet round trips produce.  Anything else is not an
integer: the load either fails on it or, in validation jobs, reports it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Integer text with an optional zero fraction, surrounding blanks allowed.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+(\.0*)?\s*$"
_INTEGER_PART = r"^\s*([+-]?[0-9]+)"


def empty_to_null(col: Column) -> Column:
    """NULL for empty text; any other text is kept exactly, without trimming."""
    return F.when(col != F.lit(""), col)


def integer_value(col: Column, target: T.DataType | str) -> Column:
    """The integer in ``col`` as ``target``, or NULL when it is missing,
    not integer text, or out of the target's range.

    Plain integer text takes Spark's direct cast; only text that fails it
    (a zero fraction such as ``14.0``) goes through the regular expression.
    """
    text = empty_to_null(col)
    digits = F.regexp_extract(text, _INTEGER_PART, 1)
    return F.coalesce(text.try_cast(target), F.when(text.rlike(INTEGER_TEXT), digits.try_cast(target)))


def is_invalid_integer(col: Column, target: T.DataType = T.LongType()) -> Column:
    """True for non-empty text that is not an integer of ``target``."""
    text = empty_to_null(col)
    return F.coalesce(text.isNotNull() & integer_value(col, target).isNull(), F.lit(False))


def fail_unless_converted(text: Column, value: Column, name: str, what: str) -> Column:
    """``value``, or an error naming the column and the text when ``text``
    is non-empty but ``value`` is NULL.

    Pass columns computed in an earlier projection, so the conversion is
    evaluated once per row rather than once per reference.
    """
    message = F.concat(F.lit(f"column {name}: not {what}: '"), text, F.lit("'"))
    bad = (text != F.lit("")) & value.isNull()
    return F.when(bad, F.raise_error(message)).otherwise(value)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time
    zone (days since the epoch, from epoch seconds)."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))
