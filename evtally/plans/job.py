"""The office's whole reporting job and its year-count export.

``run_vehicle_report`` creates the typed table if needed, loads the raw
export into it (one job that writes and so validates every row), and only
then computes the reports and the export from the stored table, so no
report ever sees a partial load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evtally.operators.conform import to_typed
from evtally.operators.ranking import count_by
from evtally.plans import reports
from evtally.plans.loading import load_bulk
from evtally.plans.typed_sql import over_typed
from evtally.sources.export import export_partitioned, read_export, refresh_partitions
from evtally.sources.raw import read_raw
from evtally.sources.tables import append

YEAR_COUNTS_SCHEMA = T.StructType(
    [T.StructField("model_year", T.ShortType()), T.StructField("electric_car_count", T.LongType())]
)

REPORT_COLUMNS = ["report", "city", "make", "model", "postal_code", "model_year", "count"]


def export_year_counts(spark: SparkSession, typed: DataFrame, path: str) -> DataFrame:
    """Write cars per model year to ``path`` partitioned by model year,
    replacing earlier output; return the export read back."""
    export_partitioned(reports.cars_per_model_year(typed), path, ["model_year"])
    return read_export(spark, path, YEAR_COUNTS_SCHEMA)


def incremental_year_counts(
    spark: SparkSession,
    first_source: str,
    new_source: str,
    table: str,
    location: str,
    export_path: str,
    fmt: str | None = "parquet",
) -> DataFrame:
    """Export year counts of the first file, append the new file to the
    table, then rewrite only the year partitions the new rows touch.

    Touched years are counted again from the stored table, so a repeated or
    resumed refresh gives the same counts.
    """
    typed_table = load_bulk(spark, first_source, table, location, fmt)
    export_year_counts(spark, typed_table, export_path)
    new_rows = to_typed(read_raw(spark, new_source, fmt), "lenient", check="row")
    append(new_rows, table)
    return refresh_year_counts(spark, export_path, spark.table(table), new_rows)


def refresh_year_counts(spark: SparkSession, export_path: str, stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Count the years that occur in ``new_rows`` again over the ``stored``
    table and rewrite only their partitions of an existing export."""
    touched = new_rows.select(F.col("model_year").alias("_year")).distinct()
    again = stored.join(touched, F.col("model_year").eqNullSafe(F.col("_year")), "left_semi")
    refresh_partitions(reports.cars_per_model_year(again), export_path, ["model_year"])
    return read_export(spark, export_path, YEAR_COUNTS_SCHEMA)


def _long(df: DataFrame, report: str, count_col: str) -> DataFrame:
    """One report in the long layout: its name, its key columns where the
    layout has them (NULL elsewhere) and its count."""
    cols = []
    for c in REPORT_COLUMNS:
        if c == "report":
            cols.append(F.lit(report).alias("report"))
        elif c == "count":
            cols.append(F.col(count_col).cast("bigint").alias("count"))
        elif c in df.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast("smallint" if c == "model_year" else "string").alias(c))
    return df.select(*cols)


def run_vehicle_report(
    spark: SparkSession,
    source: str,
    table: str,
    location: str,
    export_path: str,
    fmt: str | None = None,
) -> DataFrame:
    """Create and load the table, export year counts, and return the four
    reports in one frame: ``report`` names each, unused columns are NULL."""
    typed = load_bulk(spark, source, table, location, fmt)
    export_year_counts(spark, typed, export_path)
    parts = [
        # Unordered here: the long frame has no order, so no global sort.
        _long(count_by(typed, ["city"], "electric_car_count"), "cars_per_city", "electric_car_count"),
        _long(reports.top_vehicles(typed, 3), "top_vehicles", "vehicle_count"),
        _long(reports.top_vehicle_per_postal_code(typed), "top_vehicle_per_postal_code", "vehicle_count"),
        _long(reports.cars_per_model_year(typed), "cars_per_model_year", "electric_car_count"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


VEHICLE_REPORT_SQL = over_typed(
    "SELECT 'cars_per_city' AS report, city, NULL AS make, NULL AS model, NULL AS postal_code, "
    "CAST(NULL AS SMALLINT) AS model_year, COUNT(*) AS count FROM typed GROUP BY city "
    "UNION ALL SELECT * FROM (SELECT 'top_vehicles', NULL, make, model, NULL, CAST(NULL AS SMALLINT), c FROM "
    "(SELECT make, model, COUNT(*) AS c FROM typed GROUP BY make, model) "
    "ORDER BY c DESC, make ASC NULLS LAST, model ASC NULLS LAST LIMIT 3) "
    "UNION ALL SELECT 'top_vehicle_per_postal_code', NULL, make, model, postal_code, CAST(NULL AS SMALLINT), c FROM ("
    "SELECT postal_code, make, model, COUNT(*) AS c, ROW_NUMBER() OVER (PARTITION BY postal_code ORDER BY COUNT(*) DESC, "
    "make ASC NULLS LAST, model ASC NULLS LAST) AS rn FROM typed GROUP BY postal_code, make, model) WHERE rn = 1 "
    "UNION ALL SELECT 'cars_per_model_year', NULL, NULL, NULL, NULL, model_year, COUNT(*) FROM typed GROUP BY model_year"
)
