"""Data-quality jobs over raw registration exports.

Rules follow the bulk load: empty text is missing, integer columns need
integer text (a zero fraction allowed), and a location needs a lenient
``POINT (a b)`` with two valid numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evtally.functions.casts import empty_to_null, integer_value, is_invalid_integer
from evtally.functions.points import lenient_numbers
from evtally.operators.conform import to_typed
from evtally.plans.typed_sql import lenient_coordinate_sql
from evtally.schema import INTEGER_COLUMNS, LOCATION_COLUMN, RAW_COLUMNS, field_type

YEAR_RANGE = (1990, 2030)

# Reason codes, in the order they are listed.
REASONS = ["bad_integer", "bad_year", "bad_location", "missing_id"]


def _bad_location(col) -> F.Column:
    x, _ = lenient_numbers(col)
    return empty_to_null(col).isNotNull() & x.isNull()


def column_profile(raw: DataFrame) -> DataFrame:
    """One row per raw column: NULL, empty, blank-only and distinct value
    counts, values that fail the column's typed conversion, and the longest
    value.

    Each column becomes (value, invalid) pairs with ``unpivot``; one
    aggregation grouped by column name then does all counts, the distinct
    count as a partially aggregated second stage.
    """
    cells = []
    for c in RAW_COLUMNS:
        if c in INTEGER_COLUMNS:
            invalid = is_invalid_integer(F.col(c), field_type(c))
        elif c == LOCATION_COLUMN:
            invalid = _bad_location(F.col(c))
        else:
            invalid = F.lit(False)
        cells.append(F.struct(F.col(c).alias("v"), invalid.alias("bad")).alias(c))
    wide = raw.select(*cells)
    long = wide.unpivot([], RAW_COLUMNS, "column_name", "cell")
    v = F.col("cell.v")
    profile = long.groupBy("column_name").agg(
        F.count(F.when(v.isNull(), 1)).alias("null_count"),
        F.count(F.when(v == "", 1)).alias("empty_count"),
        F.count(F.when((v != "") & v.rlike(r"(?U)^\s+$"), 1)).alias("blank_count"),
        F.countDistinct(v).alias("distinct_count"),
        F.count(F.when(F.col("cell.bad"), 1)).alias("invalid_count"),
        F.max(F.length(v)).cast("int").alias("max_length"),
    )
    return profile


def _reasons(raw: DataFrame) -> F.Column:
    bad_integer = F.lit(False)
    for c in INTEGER_COLUMNS:
        bad_integer = bad_integer | is_invalid_integer(F.col(c), "bigint" if c == "model_year" else field_type(c))
    # A year beyond the stored type is a bad year, not bad integer text.
    year = integer_value(F.col("model_year"), "bigint")
    bad_year = F.coalesce(~year.between(*YEAR_RANGE), F.lit(False))
    missing_id = empty_to_null(F.col("dol_vehicle_id")).isNull()
    flags = [bad_integer, bad_year, _bad_location(F.col(LOCATION_COLUMN)), missing_id]
    codes = [F.when(flag, F.lit(code)) for flag, code in zip(flags, REASONS)]
    return F.filter(F.array(*codes), lambda c: c.isNotNull())


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable typed rows, quarantined raw rows with ``reasons``).

    Every input row lands in exactly one of the two.
    """
    tagged = raw.select(*RAW_COLUMNS, _reasons(raw).alias("reasons"))
    good = tagged.where(F.size("reasons") == 0).drop("reasons")
    bad = tagged.where(F.size("reasons") > 0)
    return to_typed(good, "lenient", check="row"), bad


QUARANTINE_COLUMNS = ["dol_vehicle_id", "vehicle_location", "model_year", "reasons"]


def quarantine_load(spark, raw: DataFrame, table: str, location: str, quarantine: str, quarantine_location: str) -> DataFrame:
    """Load the rows that pass every rule into the typed ``table`` and the
    others, with all 17 raw columns and their reasons, into ``quarantine``.
    Returns the quarantined rows' id, location, year and reasons."""
    from pyspark.sql import types as T

    from evtally.schema import RAW_SCHEMA, TYPED_SCHEMA
    from evtally.sources.tables import append, create_table

    good, bad = split_valid(raw)
    create_table(spark, table, TYPED_SCHEMA, location)
    bad_schema = T.StructType(RAW_SCHEMA.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))])
    create_table(spark, quarantine, bad_schema, quarantine_location)
    append(bad, quarantine)
    append(good, table)
    return spark.table(quarantine).select(*QUARANTINE_COLUMNS)


_INT_TEXT_SQL = r"'^\s*[+-]?[0-9]+(\.0*)?\s*$'"
_SQL_TYPES = {"smallint": "SMALLINT", "bigint": "BIGINT", "int": "INTEGER"}


def _invalid_integer_sql(c: str, t: str | None = None) -> str:
    t = t or _SQL_TYPES[field_type(c).simpleString()]
    value = f"TRY_CAST(regexp_extract({c}, '^\\s*([+-]?[0-9]+)', 1) AS {t})"
    return (
        f"(nullif({c}, '') IS NOT NULL AND (NOT regexp_matches({c}, {_INT_TEXT_SQL}) OR {value} IS NULL))"
    )


_LENIENT_X_SQL = lenient_coordinate_sql(1)
_LENIENT_Y_SQL = lenient_coordinate_sql(2)
_BAD_LOCATION_SQL = (
    f"(nullif(vehicle_location, '') IS NOT NULL AND ({_LENIENT_X_SQL} IS NULL OR {_LENIENT_Y_SQL} IS NULL))"
)


def _column_profile_sql() -> str:
    parts = []
    for c in RAW_COLUMNS:
        if c in INTEGER_COLUMNS:
            invalid = _invalid_integer_sql(c)
        elif c == LOCATION_COLUMN:
            invalid = _BAD_LOCATION_SQL
        else:
            invalid = "FALSE"
        parts.append(
            f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, "
            f"COUNT(*) FILTER (WHERE {c} = '') AS empty_count, "
            f"COUNT(*) FILTER (WHERE {c} <> '' AND regexp_matches({c}, '^\\s+$')) AS blank_count, "
            f"COUNT(DISTINCT {c}) AS distinct_count, COUNT(*) FILTER (WHERE {invalid}) AS invalid_count, "
            f"CAST(MAX(length({c})) AS INTEGER) AS max_length FROM registrations"
        )
    return " UNION ALL ".join(parts)


# Per-column profile of the raw table (DuckDB).
COLUMN_PROFILE_SQL = _column_profile_sql()


def _quarantine_sql() -> str:
    bad_integer = " OR ".join(_invalid_integer_sql(c, "BIGINT" if c == "model_year" else None) for c in INTEGER_COLUMNS)
    year = "TRY_CAST(regexp_extract(model_year, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT)"
    year_ok = f"(regexp_matches(model_year, {_INT_TEXT_SQL}) AND {year} IS NOT NULL)"
    bad_year = f"(COALESCE({year_ok}, FALSE) AND {year} NOT BETWEEN {YEAR_RANGE[0]} AND {YEAR_RANGE[1]})"
    reasons = (
        f"list_filter([CASE WHEN {bad_integer} THEN 'bad_integer' END, "
        f"CASE WHEN {bad_year} THEN 'bad_year' END, "
        f"CASE WHEN {_BAD_LOCATION_SQL} THEN 'bad_location' END, "
        f"CASE WHEN nullif(dol_vehicle_id, '') IS NULL THEN 'missing_id' END], lambda x: x IS NOT NULL)"
    )
    return (
        f"SELECT dol_vehicle_id, vehicle_location, model_year, reasons FROM ("
        f"SELECT *, {reasons} AS reasons FROM registrations) WHERE len(reasons) > 0"
    )


# The quarantined rows with their reasons (DuckDB).
QUARANTINED_ROWS_SQL = _quarantine_sql()
