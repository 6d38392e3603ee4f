"""Location jobs over the typed table's points (x longitude, y latitude).

Distances are great-circle distances on a sphere of radius 6371 km.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evtally.functions.points import EARTH_RADIUS_KM, haversine_km
from evtally.operators.quantiles import BROADCAST_STATE_ROWS, lower_median
from evtally.plans.typed_sql import over_typed
from evtally.sources.storage import materialize


def _x():
    return F.col("vehicle_location.x")


def _y():
    return F.col("vehicle_location.y")


_HAVERSINE_SQL = (
    "2 * 6371.0 * asin(sqrt(pow(sin(radians({y2} - {y1}) / 2), 2) + cos(radians({y1})) * "
    "cos(radians({y2})) * pow(sin(radians({x2} - {x1}) / 2), 2)))"
)


def grid_density(typed: DataFrame, cell: float = 0.1) -> DataFrame:
    """Cars and distinct vehicles per grid cell of ``cell`` degrees."""
    located = typed.where(F.col("vehicle_location").isNotNull())
    cells = located.select(
        F.floor(_x() / F.lit(cell)).cast("bigint").alias("cell_x"),
        F.floor(_y() / F.lit(cell)).cast("bigint").alias("cell_y"),
        "dol_vehicle_id",
    )
    return cells.groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("cars"), F.countDistinct("dol_vehicle_id").alias("vehicles")
    )


GRID_DENSITY_SQL = over_typed(
    "SELECT CAST(floor(vehicle_location.x / 0.1) AS BIGINT) AS cell_x, "
    "CAST(floor(vehicle_location.y / 0.1) AS BIGINT) AS cell_y, COUNT(*) AS cars, "
    "COUNT(DISTINCT dol_vehicle_id) AS vehicles FROM typed WHERE vehicle_location IS NOT NULL "
    "GROUP BY ALL"
)


def vehicles_near_point(
    typed: DataFrame, lon: float = -122.0, lat: float = 47.5, radius_km: float = 10.0
) -> DataFrame:
    """Registrations within ``radius_km`` (inclusive) of (lon, lat).

    A latitude band (and, away from the poles, a longitude band) that
    contains the circle is tested first, so the trigonometry runs only on
    nearby rows.
    """
    dlat = math.degrees(radius_km / EARTH_RADIUS_KM) * 1.01 + 1e-9
    located = typed.where(F.col("vehicle_location").isNotNull())
    near = located.where(_y().between(lat - dlat, lat + dlat))
    coslat = math.cos(math.radians(min(89.0, abs(lat) + dlat)))
    if abs(lat) + dlat < 89.0 and coslat > 0:
        dlon = dlat / coslat
        if dlon < 180:
            # The difference in longitude, the short way round the globe.
            apart = F.abs(F.pmod(_x() - F.lit(lon) + 180.0, F.lit(360.0)) - 180.0)
            near = near.where(apart <= dlon)
    dist = haversine_km(F.lit(lon), F.lit(lat), _x(), _y())
    out = near.select(
        "dol_vehicle_id", "make", "model", _x().alias("x"), _y().alias("y"), dist.alias("distance_km")
    )
    return out.where(F.col("distance_km") <= F.lit(radius_km))


VEHICLES_NEAR_POINT_SQL = over_typed(
    "SELECT * FROM (SELECT dol_vehicle_id, make, model, vehicle_location.x AS x, vehicle_location.y AS y, "
    + _HAVERSINE_SQL.format(x1="-122.0", y1="47.5", x2="vehicle_location.x", y2="vehicle_location.y")
    + " AS distance_km FROM typed WHERE vehicle_location IS NOT NULL) WHERE distance_km <= 10.0"
)


def postal_code_centroids(typed: DataFrame) -> DataFrame:
    """Mean location and car count of each postal code."""
    located = typed.where(F.col("postal_code").isNotNull() & F.col("vehicle_location").isNotNull())
    return located.groupBy("postal_code").agg(
        F.count(F.lit(1)).alias("cars"), F.avg(_x()).alias("mean_x"), F.avg(_y()).alias("mean_y")
    )


POSTAL_CODE_CENTROIDS_SQL = over_typed(
    "SELECT postal_code, COUNT(*) AS cars, AVG(vehicle_location.x) AS mean_x, "
    "AVG(vehicle_location.y) AS mean_y FROM typed WHERE postal_code IS NOT NULL "
    "AND vehicle_location IS NOT NULL GROUP BY postal_code"
)


def postal_code_medians(typed: DataFrame) -> DataFrame:
    """The lower-median x and y of each postal code's located rows, exact,
    without gathering a code's rows in one task.  Both coordinates are
    stacked as (postal code, axis, value) so one pass finds both medians."""
    located = typed.where(F.col("postal_code").isNotNull() & F.col("vehicle_location").isNotNull())
    stacked = located.select(
        "postal_code",
        F.explode(
            F.array(
                F.struct(F.lit("x").alias("axis"), _x().alias("v")),
                F.struct(F.lit("y").alias("axis"), _y().alias("v")),
            )
        ).alias("p"),
    ).select("postal_code", "p.axis", "p.v")
    medians = lower_median(stacked, ["postal_code", "axis"], "v")
    return medians.groupBy("postal_code").agg(
        F.max("n").alias("n"),
        F.max(F.when(F.col("axis") == "x", F.col("v"))).alias("center_x"),
        F.max(F.when(F.col("axis") == "y", F.col("v"))).alias("center_y"),
    )


def location_outliers(typed: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Registrations farther than ``max_km`` from their postal code's median
    location.

    The centre table has one row per postal code; it is broadcast when its
    measured size is small and joined with a shuffle otherwise.
    """
    centers = materialize(postal_code_medians(typed), "postal-code-centers")
    n_centers = centers.count()
    side = F.broadcast(centers) if n_centers <= BROADCAST_STATE_ROWS else centers
    located = typed.where(F.col("postal_code").isNotNull() & F.col("vehicle_location").isNotNull())
    joined = located.select("dol_vehicle_id", "postal_code", _x().alias("x"), _y().alias("y")).join(
        side.select("postal_code", "center_x", "center_y"), "postal_code"
    )
    dist = haversine_km(F.col("center_x"), F.col("center_y"), F.col("x"), F.col("y"))
    out = joined.select("dol_vehicle_id", "postal_code", "x", "y", dist.alias("distance_km"))
    return out.where(F.col("distance_km") > F.lit(max_km))


LOCATION_OUTLIERS_SQL = over_typed(
    "SELECT * FROM (SELECT t.dol_vehicle_id, t.postal_code, t.vehicle_location.x AS x, "
    "t.vehicle_location.y AS y, "
    + _HAVERSINE_SQL.format(x1="c.cx", y1="c.cy", x2="t.vehicle_location.x", y2="t.vehicle_location.y")
    + " AS distance_km FROM typed t JOIN (SELECT postal_code, quantile_disc(vehicle_location.x, 0.5) AS cx, "
    "quantile_disc(vehicle_location.y, 0.5) AS cy FROM typed WHERE postal_code IS NOT NULL AND "
    "vehicle_location IS NOT NULL GROUP BY postal_code) c USING (postal_code) "
    "WHERE t.vehicle_location IS NOT NULL) WHERE distance_km > 50.0"
)
