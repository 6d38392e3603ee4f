"""The registration office's standing reports.

Each report is a function of the typed registration table (see
``evtally.operators.conform.to_typed``) and returns a lazy DataFrame.  Counts
include repeated rows, a NULL key is a group of its own, and text keys are
compared exactly as written: case, blanks and Unicode form all matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evtally.functions.casts import integer_value
from evtally.functions.points import lenient_numbers, strict_numbers, strict_ok
from evtally.operators.ranking import (
    by_count_desc,
    count_by,
    count_rows,
    rank_within,
    top_k,
    top_per_group,
)
from evtally.plans.typed_sql import lenient_coordinate_sql, over_typed
from evtally.schema import TYPED_COLUMNS

VEHICLE = ["make", "model"]


def cars_per_city(typed: DataFrame) -> DataFrame:
    """Cars per city name, most cars first.  Cities of one name in several
    states form one group."""
    counted = count_by(typed, ["city"], "electric_car_count")
    return counted.orderBy(*by_count_desc("electric_car_count", ["city"]))


CARS_PER_CITY_SQL = over_typed(
    "SELECT city, COUNT(*) AS electric_car_count FROM typed GROUP BY city "
    "ORDER BY electric_car_count DESC, city ASC NULLS LAST"
)


def cars_per_vehicle(typed: DataFrame) -> DataFrame:
    """Cars per make and model, every group, unordered."""
    return count_by(typed, VEHICLE, "vehicle_count")


CARS_PER_VEHICLE_SQL = over_typed(
    "SELECT make, model, COUNT(*) AS vehicle_count FROM typed GROUP BY make, model"
)


def cars_per_postal_vehicle(typed: DataFrame) -> DataFrame:
    """Cars per postal code, make and model."""
    return count_by(typed, ["postal_code", *VEHICLE], "vehicle_count")


CARS_PER_POSTAL_VEHICLE_SQL = over_typed(
    "SELECT postal_code, make, model, COUNT(*) AS vehicle_count FROM typed "
    "GROUP BY postal_code, make, model"
)


def cars_per_model_year(typed: DataFrame) -> DataFrame:
    """Cars per model year (a number, so '2021' and '2021.0' are one year)."""
    return count_by(typed, ["model_year"], "electric_car_count")


CARS_PER_MODEL_YEAR_SQL = over_typed(
    "SELECT model_year, COUNT(*) AS electric_car_count FROM typed GROUP BY model_year"
)


def row_count(typed: DataFrame) -> DataFrame:
    """One row: the number of rows in the table."""
    return count_rows(typed, "row_count")


ROW_COUNT_SQL = over_typed("SELECT COUNT(*) AS row_count FROM typed")


def top_vehicles(typed: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most registered make-and-model pairs, most first.  A tie at
    the cut never adds a row."""
    return top_k(cars_per_vehicle(typed), VEHICLE, "vehicle_count", k)


TOP_3_VEHICLES_SQL = over_typed(
    "SELECT make, model, COUNT(*) AS vehicle_count FROM typed GROUP BY make, model "
    "ORDER BY vehicle_count DESC, make ASC NULLS LAST, model ASC NULLS LAST LIMIT 3"
)


def ranked_vehicles_in_postal_code(typed: DataFrame) -> DataFrame:
    """Every (postal code, make, model) group numbered 1, 2, ... within its
    postal code by descending count."""
    ranked = rank_within(cars_per_postal_vehicle(typed), ["postal_code"], VEHICLE, "vehicle_count")
    return ranked.withColumn("rank", F.col("rank").cast("bigint"))


_RANKED_POSTAL_SQL = (
    "SELECT postal_code, make, model, COUNT(*) AS vehicle_count, "
    "CAST(ROW_NUMBER() OVER (PARTITION BY postal_code ORDER BY COUNT(*) DESC, "
    "make ASC NULLS LAST, model ASC NULLS LAST) AS BIGINT) AS rank "
    "FROM typed GROUP BY postal_code, make, model"
)
RANKED_VEHICLES_IN_POSTAL_CODE_SQL = over_typed(_RANKED_POSTAL_SQL)


def top_vehicle_per_postal_code(typed: DataFrame) -> DataFrame:
    """The most registered make and model of each postal code (NULL code
    included), exactly one row per code."""
    best = top_per_group(cars_per_postal_vehicle(typed), ["postal_code"], VEHICLE, "vehicle_count", 1)
    return best.drop("rank")


TOP_VEHICLE_PER_POSTAL_CODE_SQL = over_typed(
    f"SELECT postal_code, make, model, vehicle_count FROM ({_RANKED_POSTAL_SQL}) WHERE rank = 1"
)


def top_vehicles_per_city(typed: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most registered make-and-model pairs of each city."""
    counted = count_by(typed, ["city", *VEHICLE], "vehicle_count")
    return top_per_group(counted, ["city"], VEHICLE, "vehicle_count", k)


TOP_3_VEHICLES_PER_CITY_SQL = over_typed(
    "SELECT * FROM (SELECT city, make, model, COUNT(*) AS vehicle_count, "
    "CAST(ROW_NUMBER() OVER (PARTITION BY city ORDER BY COUNT(*) DESC, make ASC NULLS LAST, "
    "model ASC NULLS LAST) AS INTEGER) AS rank FROM typed GROUP BY city, make, model) WHERE rank <= 3"
)


def top_vehicle_per_county(typed: DataFrame) -> DataFrame:
    """The most registered make and model of each county."""
    counted = count_by(typed, ["county", *VEHICLE], "vehicle_count")
    return top_per_group(counted, ["county"], VEHICLE, "vehicle_count", 1).drop("rank")


TOP_VEHICLE_PER_COUNTY_SQL = over_typed(
    "SELECT county, make, model, vehicle_count FROM (SELECT county, make, model, "
    "COUNT(*) AS vehicle_count, ROW_NUMBER() OVER (PARTITION BY county ORDER BY COUNT(*) DESC, "
    "make ASC NULLS LAST, model ASC NULLS LAST) AS rank FROM typed GROUP BY county, make, model) "
    "WHERE rank = 1"
)


def vehicles_in_city(typed: DataFrame, city: str = "Cedarholm") -> DataFrame:
    """All registrations of one city, compared exactly (NULL never matches).

    On a stored typed table the equality reaches the Parquet scan as a
    pushed filter, so row groups without the city are skipped."""
    return typed.where(F.col("city") == F.lit(city)).select(*TYPED_COLUMNS)


VEHICLES_IN_CEDARHOLM_SQL = over_typed("SELECT * FROM typed WHERE city = 'Cedarholm'")


def location_parses(raw: DataFrame) -> DataFrame:
    """Each raw location under both grammars, side by side, never failing."""
    text = F.col("vehicle_location")
    lx, ly = lenient_numbers(text)
    sx, sy = strict_numbers(text)
    return raw.select(
        integer_value(F.col("dol_vehicle_id"), "bigint").alias("dol_vehicle_id"),
        text.alias("raw"),
        lx.alias("lenient_x"),
        ly.alias("lenient_y"),
        strict_ok(text).alias("strict_ok"),
        sx.alias("strict_x"),
        sy.alias("strict_y"),
    )


_STRICT_SQL_BODY = r"'^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s+([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$'"


def _lenient_sql(i: int) -> str:
    a, b = lenient_coordinate_sql(1), lenient_coordinate_sql(2)
    return f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN {a if i == 1 else b} END"


_STRICT_BODY = "trim(vehicle_location, 'POINT ()')"
_STRICT_OK = (
    f"CASE WHEN nullif(vehicle_location, '') IS NOT NULL "
    f"THEN regexp_matches({_STRICT_BODY}, {_STRICT_SQL_BODY}) END"
)

LOCATION_PARSES_SQL = (
    "SELECT TRY_CAST(CAST(nullif(dol_vehicle_id, '') AS DECIMAL(38, 6)) AS BIGINT) AS dol_vehicle_id, "
    f"vehicle_location AS raw, {_lenient_sql(1)} AS lenient_x, {_lenient_sql(2)} AS lenient_y, "
    f"{_STRICT_OK} AS strict_ok, "
    f"CASE WHEN {_STRICT_OK} THEN TRY_CAST(regexp_extract({_STRICT_BODY}, {_STRICT_SQL_BODY}, 1) AS DOUBLE) END AS strict_x, "
    f"CASE WHEN {_STRICT_OK} THEN TRY_CAST(regexp_extract({_STRICT_BODY}, {_STRICT_SQL_BODY}, 2) AS DOUBLE) END AS strict_y "
    "FROM registrations"
)
