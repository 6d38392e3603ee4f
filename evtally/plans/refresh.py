"""Take in the next snapshot: table, year counts and reports, all up to date together.

The year counts stand beside the table's current version, under a name that
follows from its location.  So one change of the catalog entry brings the new
rows and the new counts at once, and a run that stops earlier leaves both as they were.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evtally.operators.ranking import top_k, top_per_group
from evtally.plans import reports
from evtally.plans.breakdowns import distinct_rows
from evtally.plans.job import REPORT_COLUMNS, YEAR_COUNTS_SCHEMA
from evtally.plans.snapshots import UPSERT_SNAPSHOT_SQL, merge_by_id
from evtally.plans.typed_sql import TYPED_REGISTRATIONS_SQL
from evtally.schema import TYPED_SCHEMA
from evtally.sources.export import export_partitioned, read_export
from evtally.sources.storage import materialize
from evtally.sources.tables import replace_contents, table_location

VEHICLE = ["make", "model"]
REPORT_KEYS = ["city", "postal_code", *VEHICLE, "model_year"]


def year_counts_path(location: str) -> str:
    """Where the year counts of the table version at ``location`` are."""
    return f"{location.rstrip('/')}.year-counts"


def current_year_counts(spark: SparkSession, table: str) -> DataFrame:
    """Cars per model year of the table's current version, as exported."""
    return read_export(spark, year_counts_path(table_location(spark, table)), YEAR_COUNTS_SCHEMA)


def refresh_reports(spark: SparkSession, table: str, updates: DataFrame) -> DataFrame:
    """Merge the typed ``updates`` into ``table`` by vehicle id, export its year
    counts, and return the four reports with the counts from before."""
    # Counted before the merge: the table's buckets keep equal rows together, its files alone don't.
    earlier = materialize(distinct_rows(spark.table(table)).groupBy(*REPORT_KEYS).agg(F.count("*").alias("before")), "report-counts")

    def export(location: str) -> None:
        merged = spark.read.schema(TYPED_SCHEMA).parquet(location)
        export_partitioned(reports.cars_per_model_year(merged), year_counts_path(location), ["model_year"])

    replace_contents(merge_by_id(spark.table(table), updates), table, export)
    return compare_reports(earlier, spark.table(table))


def compare_reports(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The four reports over the rows of ``later``, each count beside that from before;
    ``earlier`` has the number of rows ``before`` for each combination of the keys."""
    keys = REPORT_KEYS
    both = later.select(*keys, F.lit(1).alias("now"), F.lit(0).alias("before")).unionAll(earlier.select(*keys, F.lit(0), "before"))

    def summed(rows: DataFrame, names: list[str]) -> DataFrame:
        return rows.groupBy(*names).agg(F.sum("now").alias("now"), F.sum("before").alias("before"))

    # All reports are sums of these counts, which are far fewer than the rows.
    counts = materialize(summed(both, keys), "report-counts")

    def groups(names: list[str]) -> DataFrame:
        return summed(counts, names).where("now > 0")

    parts = {
        "cars_per_city": groups(["city"]),
        "top_vehicles": top_k(groups(VEHICLE), VEHICLE, "now", 3),
        "top_vehicle_per_postal_code": top_per_group(groups(["postal_code", *VEHICLE]), ["postal_code"], VEHICLE, "now", 1),
        "cars_per_model_year": groups(["model_year"]),
    }

    def named(report: str, rows: DataFrame) -> DataFrame:
        used = {"report": F.lit(report), "count": F.col("now")} | {c: F.col(c) for c in keys if c in rows.columns}
        types = {"model_year": "smallint", "count": "bigint"}
        columns = [used.get(c, F.lit(None)).cast(types.get(c, "string")).alias(c) for c in REPORT_COLUMNS]
        return rows.select(*columns, F.col("before").alias("previous_count"))

    return reduce(DataFrame.unionAll, [named(report, rows) for report, rows in parts.items()])


REFRESHED_REPORTS_SQL = f"""
WITH both_states AS (
  SELECT city, postal_code, make, model, model_year, 1 AS now, 0 AS before FROM ({UPSERT_SNAPSHOT_SQL})
  UNION ALL
  SELECT city, postal_code, make, model, model_year, 0, 1 FROM (SELECT DISTINCT * FROM ({TYPED_REGISTRATIONS_SQL}))
), counted AS (
  SELECT grouping(city) AS c, grouping(postal_code) AS p, grouping(make) AS m, city, make, model, postal_code, model_year,
    CAST(sum(now) AS BIGINT) AS count, CAST(sum(before) AS BIGINT) AS previous_count
  FROM both_states GROUP BY GROUPING SETS ((city), (make, model), (postal_code, make, model), (model_year)) HAVING sum(now) > 0
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY c, p, m, CASE WHEN p = 0 THEN postal_code END
    ORDER BY count DESC, make NULLS LAST, model NULLS LAST) AS place FROM counted
)
SELECT CASE WHEN c = 0 THEN 'cars_per_city' WHEN p = 0 THEN 'top_vehicle_per_postal_code' WHEN m = 0 THEN 'top_vehicles'
    ELSE 'cars_per_model_year' END AS report, city, make, model, postal_code, model_year, count, previous_count
FROM placed WHERE m = 1 OR (p = 0 AND place = 1) OR (p = 1 AND place <= 3)
"""
