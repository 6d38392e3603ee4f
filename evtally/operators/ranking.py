"""Counting, ordering and ranking of groups.

Every count starts with a hash aggregate that Spark splits into a partial
(map-side) and a final step, so a hot key (one postal code with a tenth of
all rows, one make with half of them) is reduced to one row per task
before the shuffle.  Rankings then run over those group counts, never over
raw rows.

Ties are broken by the group keys in ascending order with NULLs last, so
repeated runs and other engines give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """One row per distinct key tuple (NULL is a value) with its row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_rows(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row with the number of rows, repeats and NULLs included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def tie_break(keys: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(k) for k in keys]


def by_count_desc(count_col: str, keys: Sequence[str]) -> list[Column]:
    """Sort order: larger counts first, then keys ascending, NULLs last."""
    return [F.desc(count_col), *tie_break(keys)]


def top_k(counted: DataFrame, keys: Sequence[str], count_col: str, k: int) -> DataFrame:
    """The ``k`` groups with the largest counts, in that order.

    Spark plans this as a take-ordered: each task keeps its own best ``k``
    and only those are merged, so no full sort happens.
    """
    return counted.orderBy(*by_count_desc(count_col, keys)).limit(k)


def rank_within(
    counted: DataFrame,
    group: Sequence[str],
    keys: Sequence[str],
    count_col: str,
    rank_col: str = "rank",
) -> DataFrame:
    """Number the groups of each ``group`` value 1, 2, 3, ... by descending
    count, without gaps or repeats."""
    w = Window.partitionBy(*group).orderBy(*by_count_desc(count_col, keys))
    return counted.withColumn(rank_col, F.row_number().over(w))


def top_per_group(
    counted: DataFrame,
    group: Sequence[str],
    keys: Sequence[str],
    count_col: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` best-counted groups within each ``group`` value.

    The rank filter lets Spark insert a window group limit on both sides of
    the shuffle, so each task forwards at most ``k`` rows per group.
    """
    ranked = rank_within(counted, group, keys, count_col, rank_col)
    return ranked.where(F.col(rank_col) <= k)
