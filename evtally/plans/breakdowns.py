"""Breakdowns of the registration table by area, vehicle and utility.

All of these are group counts: Spark aggregates partially in every task
before the shuffle, so hot keys (the busiest postal code or make) cost one
row per task, not one row per car.  Distinct counts are exact; Spark plans
them as a second aggregation over (group, value) pairs, which is also
partially aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evtally.functions.text import city_key, split_list, trim_space
from evtally.plans.typed_sql import over_typed
from evtally.schema import BEV, PHEV, TYPED_COLUMNS

_LEVELS = {0: "city", 1: "county", 3: "state", 7: "total"}


def rollup_state_county_city(typed: DataFrame) -> DataFrame:
    """Cars per (state, county, city) with subtotals per state and county
    and a grand total.  ``level`` tells a subtotal's NULL from a NULL in the
    data."""
    rolled = typed.rollup("state", "county", "city").agg(
        F.count(F.lit(1)).alias("electric_car_count"),
        F.grouping_id().alias("_gid"),
    )
    level = F.lit(None).cast("string")
    for gid, name in _LEVELS.items():
        level = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(level)
    return rolled.select(level.alias("level"), "state", "county", "city", "electric_car_count")


ROLLUP_STATE_COUNTY_CITY_SQL = over_typed(
    "SELECT CASE GROUPING(state, county, city) WHEN 0 THEN 'city' WHEN 1 THEN 'county' "
    "WHEN 3 THEN 'state' ELSE 'total' END AS level, state, county, city, "
    "COUNT(*) AS electric_car_count FROM typed GROUP BY ROLLUP (state, county, city)"
)


def ev_type_share_by_postal_code(typed: DataFrame) -> DataFrame:
    """Battery-electric and plug-in hybrid cars per postal code and the
    battery-electric share of all cars there."""
    counts = typed.groupBy("postal_code").agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("ev_type") == BEV, 1)).alias("bev"),
        F.count(F.when(F.col("ev_type") == PHEV, 1)).alias("phev"),
    )
    return counts.withColumn("bev_share", F.col("bev") / F.col("total"))


EV_TYPE_SHARE_BY_POSTAL_CODE_SQL = over_typed(
    f"SELECT postal_code, COUNT(*) AS total, COUNT(*) FILTER (WHERE ev_type = '{BEV}') AS bev, "
    f"COUNT(*) FILTER (WHERE ev_type = '{PHEV}') AS phev, "
    f"COUNT(*) FILTER (WHERE ev_type = '{BEV}') / COUNT(*) AS bev_share "
    "FROM typed GROUP BY postal_code"
)

UTILITY_SEPARATOR = r"\|\|"


def utility_vehicle_counts(typed: DataFrame) -> DataFrame:
    """Cars served per electric utility.  A row may list several utilities
    separated by ``||``; each listed utility counts the row once.

    Utility lists repeat a lot, so rows are first counted per distinct list
    text; only those counts are split and exploded.
    """
    per_list = typed.where(F.col("electric_utility").isNotNull()).groupBy("electric_utility").agg(
        F.count(F.lit(1)).alias("n")
    )
    names = per_list.select(
        "n", split_list(F.col("electric_utility"), UTILITY_SEPARATOR).alias("names")
    )
    exploded = names.select(
        "n", F.size("names").alias("k"), F.explode("names").alias("utility")
    )
    return exploded.groupBy("utility").agg(
        F.sum("n").alias("vehicle_rows"),
        F.coalesce(F.sum(F.when(F.col("k") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("shared_rows"),
    )


UTILITY_VEHICLE_COUNTS_SQL = over_typed(
    "SELECT utility, COUNT(*) AS vehicle_rows, COUNT(*) FILTER (WHERE k > 1) AS shared_rows FROM ("
    "  SELECT rid, len(names) AS k, unnest(names) AS utility FROM ("
    "    SELECT rid, list_distinct(list_filter(list_transform(string_split(electric_utility, '||'), "
    "      lambda p: trim(p)), lambda p: p <> '')) AS names"
    "    FROM (SELECT row_number() OVER () AS rid, electric_utility FROM typed "
    "          WHERE electric_utility IS NOT NULL)))"
    " GROUP BY utility"
)


def range_stats_by_make_model(typed: DataFrame) -> DataFrame:
    """Electric range per make and model: cars, cars with unknown range
    (0 or NULL), and min, max and mean of the researched ranges."""
    researched = F.when(F.col("electric_range") > 0, F.col("electric_range"))
    return typed.groupBy("make", "model").agg(
        F.count(F.lit(1)).alias("cars"),
        F.count(F.when(researched.isNull(), 1)).alias("unknown"),
        F.min(researched).alias("min_range"),
        F.max(researched).alias("max_range"),
        F.avg(researched).alias("avg_range"),
    )


RANGE_STATS_BY_MAKE_MODEL_SQL = over_typed(
    "SELECT make, model, COUNT(*) AS cars, "
    "COUNT(*) FILTER (WHERE electric_range IS NULL OR electric_range = 0) AS unknown, "
    "MIN(electric_range) FILTER (WHERE electric_range > 0) AS min_range, "
    "MAX(electric_range) FILTER (WHERE electric_range > 0) AS max_range, "
    "AVG(electric_range) FILTER (WHERE electric_range > 0) AS avg_range "
    "FROM typed GROUP BY make, model"
)


def year_over_year_by_make(typed: DataFrame) -> DataFrame:
    """Cars per make and model year with the make's count in the year
    before and the growth from it.  Joins the small (make, year) count
    table with itself shifted by one year."""
    counts = (
        typed.where(F.col("model_year").isNotNull())
        .groupBy("make", "model_year")
        .agg(F.count(F.lit(1)).alias("cars"))
    )
    previous = counts.select(
        F.col("make").alias("p_make"),
        (F.col("model_year") + 1).cast("smallint").alias("p_year"),
        F.col("cars").alias("previous_cars"),
    )
    joined = counts.join(
        previous,
        F.col("make").eqNullSafe(F.col("p_make")) & (F.col("model_year") == F.col("p_year")),
        "left",
    )
    prev = F.coalesce(F.col("previous_cars"), F.lit(0)).cast("bigint")
    return joined.select(
        "make",
        "model_year",
        "cars",
        prev.alias("previous_cars"),
        F.when(prev != 0, (F.col("cars") - prev) / prev).alias("growth"),
    )


YEAR_OVER_YEAR_BY_MAKE_SQL = over_typed(
    "SELECT c.make, c.model_year, c.cars, COALESCE(p.cars, 0) AS previous_cars, "
    "CASE WHEN COALESCE(p.cars, 0) <> 0 THEN (c.cars - p.cars) / p.cars END AS growth "
    "FROM (SELECT make, model_year, COUNT(*) AS cars FROM typed WHERE model_year IS NOT NULL "
    "GROUP BY make, model_year) c LEFT JOIN (SELECT make, model_year, COUNT(*) AS cars FROM typed "
    "WHERE model_year IS NOT NULL GROUP BY make, model_year) p "
    "ON c.make IS NOT DISTINCT FROM p.make AND c.model_year - 1 = p.model_year"
)


def count_by_legislative_district(typed: DataFrame) -> DataFrame:
    """Cars and distinct vehicles per legislative district."""
    return typed.groupBy("legislative_district").agg(
        F.count(F.lit(1)).alias("car_count"),
        F.countDistinct("dol_vehicle_id").alias("vehicle_count"),
    )


COUNT_BY_LEGISLATIVE_DISTRICT_SQL = over_typed(
    "SELECT legislative_district, COUNT(*) AS car_count, COUNT(DISTINCT dol_vehicle_id) "
    "AS vehicle_count FROM typed GROUP BY legislative_district"
)


def distinct_vehicle_count(typed: DataFrame) -> DataFrame:
    """One row: all rows, distinct rows (all 17 columns, NULL equal to
    NULL) and distinct vehicle ids."""
    per_row = typed.groupBy(*TYPED_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("dol_vehicle_id").alias("distinct_vehicles"),
    )


DISTINCT_VEHICLE_COUNT_SQL = over_typed(
    "SELECT (SELECT COUNT(*) FROM typed) AS row_count, "
    "(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM typed)) AS distinct_rows, "
    "(SELECT COUNT(DISTINCT dol_vehicle_id) FROM typed) AS distinct_vehicles"
)


def distinct_rows(typed: DataFrame) -> DataFrame:
    """The distinct typed rows; rows that share an id but differ anywhere
    are all kept.  Copies collapse in the partial aggregation of each task,
    so even a row repeated millions of times costs one row per task."""
    return typed.select(*TYPED_COLUMNS).distinct()


def duplicate_vehicle_ids(typed: DataFrame) -> DataFrame:
    """Vehicle ids on two or more distinct rows, with their row count,
    number of distinct versions and distinct postal codes."""
    versions = typed.groupBy(*TYPED_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("dol_vehicle_id").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("version_count"),
        F.countDistinct("postal_code").alias("distinct_postal_codes"),
    )
    return per_id.where(F.col("version_count") >= 2)


DUPLICATE_VEHICLE_IDS_SQL = over_typed(
    "SELECT dol_vehicle_id, SUM(n)::BIGINT AS row_count, COUNT(*) AS version_count, "
    "COUNT(DISTINCT postal_code) AS distinct_postal_codes FROM ("
    "SELECT *, COUNT(*) AS n FROM typed GROUP BY ALL) GROUP BY dol_vehicle_id HAVING COUNT(*) >= 2"
)


def _keyed_city_counts(typed: DataFrame, group: list[str]) -> DataFrame:
    """Row counts per ``group`` and city key.  Rows are first counted per
    spelling as written; the key (which needs Unicode normalization in
    Python) is computed once per spelling, then counts merge per key."""
    spelled = typed.groupBy(*group, "city").agg(F.count(F.lit(1)).alias("n"))
    keyed = spelled.select(*group, city_key(F.col("city")).alias("city_key"), "n")
    return keyed.groupBy(*group, "city_key").agg(F.sum("n").cast("bigint").alias("n"))


def cars_per_normalized_city(typed: DataFrame) -> DataFrame:
    """Cars per state and city key, so spelling variants of a city (case,
    blanks, accent form, apostrophe style) count as one city."""
    counts = _keyed_city_counts(typed, ["state"])
    return counts.select("state", "city_key", F.col("n").alias("electric_car_count"))


CITY_KEY_SQL = (
    "CASE WHEN lower(replace(regexp_replace(trim(nfc_normalize(city), ' \t\n\r\x0b\x0c'), "
    "'\\s+', ' ', 'g'), '’', '''')) = '' THEN NULL ELSE lower(replace(regexp_replace("
    "trim(nfc_normalize(city), ' \t\n\r\x0b\x0c'), '\\s+', ' ', 'g'), '’', '''')) END"
)

CARS_PER_NORMALIZED_CITY_SQL = over_typed(
    f"SELECT state, {CITY_KEY_SQL} AS city_key, COUNT(*) AS electric_car_count "
    "FROM typed GROUP BY ALL"
)


def postal_code_city_conflicts(typed: DataFrame) -> DataFrame:
    """Postal codes written with two or more different cities once spelling
    variants are merged, with the sorted city keys and their row count."""
    known = typed.where(F.col("postal_code").isNotNull())
    counts = _keyed_city_counts(known, ["postal_code"]).where(F.col("city_key").isNotNull())
    per_code = counts.groupBy("postal_code").agg(
        F.sort_array(F.collect_list("city_key")).alias("city_keys"),
        F.sum("n").cast("bigint").alias("rows"),
    )
    return per_code.where(F.size("city_keys") >= 2)


POSTAL_CODE_CITY_CONFLICTS_SQL = over_typed(
    f"SELECT postal_code, list_sort(list(DISTINCT city_key)) AS city_keys, COUNT(*) AS rows "
    f"FROM (SELECT postal_code, {CITY_KEY_SQL} AS city_key FROM typed WHERE postal_code IS NOT NULL) "
    "WHERE city_key IS NOT NULL GROUP BY postal_code HAVING COUNT(DISTINCT city_key) >= 2"
)


def vin_prefix_make_conflicts(typed: DataFrame) -> DataFrame:
    """Manufacturer codes (first three VIN characters) seen with two or
    more makes, blanks around the make ignored."""
    keyed = typed.where(F.col("make").isNotNull()).select(
        F.substring("vin_prefix", 1, 3).alias("wmi"), trim_space(F.col("make")).alias("make_key")
    )
    pairs = keyed.groupBy("wmi", "make_key").agg(F.count(F.lit(1)).alias("n"))
    per_wmi = pairs.groupBy("wmi").agg(
        F.sort_array(F.collect_list("make_key")).alias("makes"),
        F.sum("n").cast("bigint").alias("rows"),
    )
    return per_wmi.where(F.size("makes") >= 2)


VIN_PREFIX_MAKE_CONFLICTS_SQL = over_typed(
    "SELECT wmi, list_sort(list(DISTINCT make_key)) AS makes, COUNT(*) AS rows FROM ("
    "SELECT substring(vin_prefix, 1, 3) AS wmi, trim(make) AS make_key FROM typed "
    "WHERE make IS NOT NULL) GROUP BY wmi HAVING COUNT(DISTINCT make_key) >= 2"
)


def utility_service_areas(typed: DataFrame) -> DataFrame:
    """Cars per electric utility and county: where each utility serves.
    Lists of utilities split as in :func:`utility_vehicle_counts`; rows are
    first counted per (list text, county), so only those counts explode."""
    per_list = (
        typed.where(F.col("electric_utility").isNotNull())
        .groupBy("electric_utility", "county")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    exploded = per_list.select(
        "county", "n", F.explode(split_list(F.col("electric_utility"), UTILITY_SEPARATOR)).alias("utility")
    )
    return exploded.groupBy("utility", "county").agg(F.sum("n").cast("bigint").alias("cars"))


UTILITY_SERVICE_AREAS_SQL = over_typed(
    "SELECT utility, county, COUNT(*) AS cars FROM ("
    "  SELECT county, unnest(list_distinct(list_filter(list_transform(string_split(electric_utility, '||'), "
    "    lambda p: trim(p)), lambda p: p <> ''))) AS utility"
    "  FROM typed WHERE electric_utility IS NOT NULL) GROUP BY utility, county"
)
