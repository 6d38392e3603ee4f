"""Loading raw registration exports into the stored typed table.

Three load paths exist because exports have been loaded three ways:

- bulk (the default): lenient location grammar, x = longitude.
- text: strict location grammar; any malformed location or integer fails
  the whole load and the table keeps its earlier rows.  The point is
  stored with the axes swapped (x = the second number), as this path
  always has.
- staged: the raw file is first converted to a Parquet stage with separate
  numeric latitude and longitude columns, then loaded from the stage; the
  point is stored with the axes swapped, as this path always has.

Every path binds columns by name, creates the table if it is absent
(keeping existing rows) and appends.  The append is one Spark job that
writes every row, so every cast is checked; a failed job commits nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evtally.functions.points import lenient_numbers, make_point
from evtally.operators.conform import to_typed
from evtally.plans.typed_sql import typed_sql
from evtally.schema import LOCATION_COLUMN, RAW_COLUMNS, TYPED_COLUMNS, TYPED_SCHEMA
from evtally.sources.raw import read_raw
from evtally.sources.storage import fresh_folder, remove_own_folder
from evtally.sources.tables import append, create_table, describe_table


def create_typed_table(
    spark: SparkSession, table: str, location: str, id_buckets: int | None = None
) -> DataFrame:
    """Create the typed registration table unless it exists; return its
    column names and types.  ``id_buckets`` buckets it by vehicle id, which
    lets merges by id and deduplication skip shuffling the stored rows."""
    buckets = ("dol_vehicle_id", id_buckets) if id_buckets else None
    create_table(spark, table, TYPED_SCHEMA, location, buckets=buckets)
    return describe_table(spark, table)


def append_typed(typed: DataFrame, table: str) -> None:
    """Append typed rows to the stored table."""
    append(typed, table)


def load_bulk(
    spark: SparkSession,
    source: str | Sequence[str],
    table: str,
    location: str,
    fmt: str | None = None,
    id_buckets: int | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """The bulk load path; returns the stored table.  ``id_buckets`` is used
    when the table is created (see :func:`create_typed_table`), ``multi_line``
    when the source is CSV (see :func:`evtally.sources.raw.read_raw_csv`)."""
    create_typed_table(spark, table, location, id_buckets)
    append(to_typed(read_raw(spark, source, fmt, multi_line), "lenient", check="row"), table)
    return spark.table(table)


def load_text(
    spark: SparkSession,
    source: str | Sequence[str],
    table: str,
    location: str,
    fmt: str | None = None,
) -> DataFrame:
    """The text load path: strict locations, all or nothing."""
    create_table(spark, table, TYPED_SCHEMA, location)
    typed = to_typed(read_raw(spark, source, fmt), "strict", swap_axes=True, check="row")
    append(typed, table)
    return spark.table(table)


def stage_rows(raw: DataFrame) -> DataFrame:
    """The stage: the 16 other raw columns plus numeric ``lat`` and ``lon``
    from the lenient grammar (latitude is the second number)."""
    lon, lat = lenient_numbers(F.col(LOCATION_COLUMN))
    others = [F.col(c) for c in RAW_COLUMNS if c != LOCATION_COLUMN]
    return raw.select(*others, lat.alias("lat"), lon.alias("lon"))


def typed_from_stage(stage: DataFrame) -> DataFrame:
    """Typed rows from the stage; the point is built as (lat, lon)."""
    as_raw = stage.withColumn(LOCATION_COLUMN, F.lit(None).cast("string"))
    typed = to_typed(as_raw, "lenient", keep=("lat", "lon"), check="row")
    return typed.withColumn(LOCATION_COLUMN, make_point(F.col("lat"), F.col("lon"))).select(*TYPED_COLUMNS)


def load_staged(
    spark: SparkSession,
    source: str | Sequence[str],
    table: str,
    location: str,
    fmt: str | None = None,
) -> DataFrame:
    """The staged load path.  The stage goes to a fresh folder under the
    shared storage root, never next to (or over) the source, and is removed
    once the append has committed."""
    create_table(spark, table, TYPED_SCHEMA, location)
    stage_path = fresh_folder(spark, "stage")
    stage_rows(read_raw(spark, source, fmt)).write.mode("errorifexists").parquet(stage_path)
    try:
        append(typed_from_stage(spark.read.parquet(stage_path)), table)
    finally:
        remove_own_folder(spark, stage_path)
    return spark.table(table)


def load_files_in_turn(
    spark: SparkSession,
    sources: Sequence[str],
    table: str,
    location: str,
    fmt: str | None = None,
) -> DataFrame:
    """Load several exports into one table, one append per file, in order.
    Nothing is deduplicated: the table holds every row of every file."""
    create_table(spark, table, TYPED_SCHEMA, location)
    for source in sources:
        append(to_typed(read_raw(spark, source, fmt), "lenient", check="row"), table)
    return spark.table(table).select(*TYPED_COLUMNS)


# The bulk load's rows (DuckDB).
BULK_LOADED_SQL = typed_sql("registrations")

# The staged load's rows: the point's axes swapped (DuckDB).
STAGED_LOADED_SQL = typed_sql("registrations", swap_axes=True)

# Both snapshots loaded one after the other (DuckDB).
BOTH_SNAPSHOTS_LOADED_SQL = f"{typed_sql('registrations')} UNION ALL {typed_sql('registration_updates')}"

# The distinct typed rows (DuckDB).
DISTINCT_LOADED_SQL = f"SELECT DISTINCT * FROM ({typed_sql('registrations')})"

# Cars per model year over both snapshots (DuckDB).
YEAR_COUNTS_BOTH_SNAPSHOTS_SQL = (
    f"SELECT model_year, COUNT(*) AS electric_car_count FROM ({BOTH_SNAPSHOTS_LOADED_SQL}) GROUP BY model_year"
)
