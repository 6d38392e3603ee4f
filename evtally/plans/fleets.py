"""Electric vehicles by county over time, from the transaction feed.

``fleet_sizes`` follows every vehicle from county to county, ``county_moves``
counts where they go, and ``new_registration_forecast`` looks some months ahead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evtally.functions.casts import utc_date
from evtally.operators.sequence import neighbor
from evtally.plans.activity import DEDUPED_ACTIVITY_SQL, EVENT_ORDER, distinct_transactions
from evtally.schema import DEREGISTER, NEW

COUNTY = ["state", "county"]
#: Numbers of latest months whose mean a forecast can be.
RECENT = (3, 6, 12)


def _month(ts: str = "transaction_ts") -> Column:
    """The first day of a timestamp's UTC month."""
    return F.trunc(utc_date(F.col(ts)), "month")


def _months(feed: DataFrame) -> tuple[Column, Column]:
    """The feed's first and last month; NULL for an empty feed."""
    span = feed.agg(F.min("transaction_ts").alias("first"), F.max("transaction_ts").alias("last"))
    first, last = span.select(*[_month(c) for c in ("first", "last")]).first()
    return F.lit(first).cast("date"), F.lit(last).cast("date")


def _by_month(counted: DataFrame, value: str) -> DataFrame:
    """One row per county with a map from month to ``value``.  It has at most as many
    entries as the feed has months."""
    return counted.groupBy(*COUNTY).agg(F.map_from_entries(F.collect_list(F.struct("month", value))).alias("by_month"))


def _every_month(first: Column, last: Column) -> Column:
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def _following(feed: DataFrame) -> DataFrame:
    """Each transaction of a vehicle with the one just before it as ``before``."""
    once = distinct_transactions(feed, ["dol_vehicle_id", "transaction_type", "transaction_ts", *COUNTY])
    return neighbor(once.where("dol_vehicle_id IS NOT NULL"), ["dol_vehicle_id"], EVENT_ORDER, ["transaction_type", *COUNTY], name="before")


def county_moves(feed: DataFrame) -> DataFrame:
    """Moves of vehicles from one county to another, per UTC month."""
    before = [F.col(f"before.{c}") for c in COUNTY]
    changed = ~(before[0].eqNullSafe(F.col("state")) & before[1].eqNullSafe(F.col("county")))
    moved = _following(feed).where(F.col("before").isNotNull() & changed)
    ends = [c.alias(f"from_{name}") for c, name in zip(before, COUNTY, strict=True)] + [F.col(c).alias(f"to_{c}") for c in COUNTY]
    return moved.groupBy(_month().alias("month"), *ends).agg(F.count("*").alias("moves"), F.countDistinct("dol_vehicle_id").alias("vehicles"))


COUNTY_MOVES_SQL = f"""
WITH feed AS ({DEDUPED_ACTIVITY_SQL}), following AS (
  SELECT *, row_number() OVER vehicle AS place, lag(state) OVER vehicle AS from_state, lag(county) OVER vehicle AS from_county
  FROM feed WINDOW vehicle AS (PARTITION BY dol_vehicle_id ORDER BY transaction_ts, activity_id)
)
SELECT CAST(date_trunc('month', transaction_ts AT TIME ZONE 'UTC') AS DATE) AS month, from_state, from_county, state, county,
  count(*) AS moves, count(DISTINCT dol_vehicle_id) AS vehicles
FROM following WHERE place > 1 AND (from_state, from_county) IS DISTINCT FROM (state, county) GROUP BY ALL
"""


def fleet_sizes(feed: DataFrame) -> DataFrame:
    """Vehicles registered in each county at the end of each month of the feed.

    Every transaction takes its vehicle out of the county where it was and puts it
    into the one it names, unless it deregisters it.  A vehicle whose first
    transaction isn't a new registration was there from the start.  The sizes
    are running sums of these changes.
    """
    first, last = _months(feed)
    place = [F.col(c).alias(c) for c in COUNTY]
    earlier = F.col("before").isNull() & (F.col("transaction_type") != NEW)
    was_held = F.coalesce(F.col("before.transaction_type") != DEREGISTER, earlier)
    left = [F.when(earlier, F.col(c)).otherwise(F.col(f"before.{c}")).alias(c) for c in COUNTY]
    changes = F.array(
        F.struct(*place, _month().alias("month"), F.when(F.col("transaction_type") == DEREGISTER, 0).otherwise(1).alias("change")),
        F.when(was_held, F.struct(*left, _month().alias("month"), F.lit(-1).alias("change"))),
        F.when(earlier, F.struct(*place, first.alias("month"), F.lit(1).alias("change"))),
    )
    changed = _following(feed).select(F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("c")).select("c.*")
    counties = _by_month(changed.groupBy(*COUNTY, "month").agg(F.sum("change").alias("change")), "change")
    monthly = counties.select(*COUNTY, "by_month", F.explode(_every_month(first, last)).alias("month"))
    so_far = Window.partitionBy(*COUNTY).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    change = F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0))
    return monthly.select(*COUNTY, "month", F.sum(change).over(so_far).cast("long").alias("vehicles"))


FLEET_SIZES_SQL = f"""
WITH feed AS (SELECT * REPLACE (transaction_ts AT TIME ZONE 'UTC' AS transaction_ts) FROM ({DEDUPED_ACTIVITY_SQL})), ordered AS (
  SELECT *, row_number() OVER vehicle AS place, lead(transaction_ts) OVER vehicle AS until
  FROM feed WINDOW vehicle AS (PARTITION BY dol_vehicle_id ORDER BY transaction_ts, activity_id)
), held AS (
  SELECT state, county, CASE WHEN place = 1 AND transaction_type <> 'NEW' THEN TIMESTAMP '-infinity' ELSE transaction_ts END AS since, until
  FROM ordered WHERE transaction_type <> 'DEREGISTER'
  UNION ALL
  SELECT state, county, TIMESTAMP '-infinity', transaction_ts FROM ordered WHERE transaction_type = 'DEREGISTER' AND place = 1
), months AS (
  SELECT unnest(generate_series(date_trunc('month', min(transaction_ts)), date_trunc('month', max(transaction_ts)), INTERVAL 1 MONTH)) AS month FROM feed
), grid AS (SELECT * FROM (SELECT DISTINCT state, county FROM feed), months)
SELECT grid.state, grid.county, CAST(month AS DATE) AS month, count(held.since) AS vehicles
FROM grid LEFT JOIN held ON held.state = grid.state AND held.county = grid.county
  AND since < month + INTERVAL 1 MONTH AND (until IS NULL OR until >= month + INTERVAL 1 MONTH)
GROUP BY ALL
"""


def _mean(values: Column) -> Column:
    """The mean of an array; 0 if it is empty."""
    total = F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    return total / F.greatest(F.size(values), F.lit(1))


def _latest(values: Column, n: int | None, until: Column) -> Column:
    """The last ``n`` of the first ``until`` values, or all of these."""
    start = F.lit(1) if n is None else F.greatest(until - n + 1, F.lit(1))
    return F.slice(values, start, until - start + 1)


def _forecast(values: Column, known: Column, horizon: int) -> Column:
    """The mean of the latest months, of as many as have suited this county best.

    Each choice is tried on the known months, at ``horizon`` months' distance.  The mean
    of all months stands unless another was nearer by a tenth.
    """

    def error(n: int | None) -> Column:
        tried = F.filter(F.sequence(F.lit(1), F.greatest(known, F.lit(1))), lambda k: (k > known / 2) & (k > horizon) & (k <= known))
        return _mean(F.transform(tried, lambda k: F.abs(F.element_at(values, k) - _mean(_latest(values, n, k - horizon)))))

    choices = [
        F.struct((error(n) * (1.0 if n else 0.9)).alias("error"), F.lit(place).alias("place"), _mean(_latest(values, n, known)).alias("forecast"))
        for place, n in enumerate((None, *RECENT))
    ]
    return F.when(known > 0, F.array_min(F.array(*choices))["forecast"]).otherwise(0.0)


def new_registration_forecast(feed: DataFrame, horizon: int = 3) -> DataFrame:
    """Each county's new registrations in the last ``horizon`` months, beside what
    was to be expected from the months before, and a forecast for as many months ahead.

    Counties without new registrations in a month have 0 there.
    """
    first, last = _months(feed)
    once = distinct_transactions(feed, ["transaction_type", "transaction_ts", *COUNTY])
    counted = once.groupBy(*COUNTY, _month().alias("month")).agg(F.count_if(F.col("transaction_type") == NEW).alias("new"))
    series = F.transform(_every_month(first, last), lambda m: F.coalesce(F.try_element_at("by_month", m), F.lit(0).cast("long")))
    counties = _by_month(counted, "new").select(*COUNTY, series.alias("series"))
    before = F.greatest(F.size("series") - horizon, F.lit(0))
    forecasts = counties.select("*", _forecast(F.col("series"), before, horizon).alias("test"), _forecast(F.col("series"), F.size("series"), horizon).alias("future"))
    ahead = F.explode(F.sequence(before + 1, F.size("series") + horizon)).alias("place")
    known = F.col("place") <= F.size("series")
    return forecasts.select("*", ahead).select(
        *COUNTY,
        F.add_months(first, F.col("place") - 1).alias("month"),
        F.when(known, F.try_element_at("series", F.col("place"))).alias("actual"),
        F.when(known, F.col("test")).otherwise(F.col("future")).alias("forecast"),
    )
