"""Reports that join the registration snapshot with the transaction feed.

``snapshot_conflicts`` lists the vehicles on which both disagree, so that the
office can correct its register.  ``vehicle_histories`` tells a buyer what a
vehicle is and what happened to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evtally.functions.text import trim_space
from evtally.plans.activity import DEDUPED_ACTIVITY_SQL, distinct_transactions
from evtally.plans.typed_sql import typed_sql
from evtally.schema import DEREGISTER, TRANSFER


def _area(postal_code: Column) -> Column:
    """The five-digit postal code; NULL if it is missing."""
    return F.nullif(F.left(postal_code, F.lit(5)), F.lit(""))


def snapshot_conflicts(registrations: DataFrame, feed: DataFrame) -> DataFrame:
    """Vehicles whose last transaction contradicts the typed snapshot.

    ``deregistered``: the snapshot still holds the vehicle.  ``not_in_snapshot``:
    it lacks one that is registered.  ``other_postal_code``: it has the vehicle at
    other postal codes only.
    """
    last = F.max(F.struct("transaction_ts", "activity_id", "transaction_type", "postal_code")).alias("last")
    latest = feed.where("dol_vehicle_id IS NOT NULL").groupBy("dol_vehicle_id").agg(last).select("dol_vehicle_id", "last.*")
    codes = F.sort_array(F.collect_set(_area(F.col("postal_code")))).alias("snapshot_postal_codes")
    held = registrations.where("dol_vehicle_id IS NOT NULL").groupBy("dol_vehicle_id").agg(codes).withColumn("held", F.lit(True))
    both = latest.join(held, "dol_vehicle_id", "left")
    area, gone = _area(F.col("postal_code")), F.col("transaction_type") == DEREGISTER
    elsewhere = area.isNotNull() & (F.size("snapshot_postal_codes") > 0) & ~F.array_contains("snapshot_postal_codes", area)
    finding = (
        F.when(gone & F.col("held").isNotNull(), "deregistered")
        .when(~gone & F.col("held").isNull(), "not_in_snapshot")
        .when(~gone & elsewhere, "other_postal_code")
    )
    return both.withColumn("finding", finding).where("finding IS NOT NULL").select(
        "dol_vehicle_id",
        "finding",
        "activity_id",
        "transaction_ts",
        F.col("postal_code").alias("feed_postal_code"),
        F.coalesce("snapshot_postal_codes", F.array().cast("array<string>")).alias("snapshot_postal_codes"),
    )


SNAPSHOT_CONFLICTS_SQL = f"""
WITH latest AS (
  SELECT * FROM ({DEDUPED_ACTIVITY_SQL})
  QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY transaction_ts DESC, activity_id DESC) = 1
), held AS (
  SELECT dol_vehicle_id, coalesce(list_sort(list(DISTINCT left(postal_code, 5)) FILTER (postal_code IS NOT NULL)), []) AS codes
  FROM ({typed_sql()}) GROUP BY dol_vehicle_id
), judged AS (
  SELECT latest.*, coalesce(codes, []) AS codes, CASE
    WHEN transaction_type = 'DEREGISTER' THEN CASE WHEN held.dol_vehicle_id IS NOT NULL THEN 'deregistered' END
    WHEN held.dol_vehicle_id IS NULL THEN 'not_in_snapshot'
    WHEN coalesce(postal_code, '') <> '' AND len(codes) > 0 AND NOT list_contains(codes, left(postal_code, 5)) THEN 'other_postal_code'
  END AS finding
  FROM latest LEFT JOIN held USING (dol_vehicle_id)
)
SELECT dol_vehicle_id, finding, activity_id, transaction_ts, postal_code, codes FROM judged WHERE finding IS NOT NULL
"""

TRANSACTION_FIELDS = ["activity_id", "transaction_ts", "transaction_type", "postal_code", "odometer", "sale_price"]


def _only(column: Column) -> Column:
    """A group's only distinct value, NULLs aside; NULL if it has several."""
    return F.when(F.min(column) == F.max(column), F.min(column))


def vehicle_histories(registrations: DataFrame, feed: DataFrame) -> DataFrame:
    """What each vehicle of the typed snapshot or the feed is, and its
    transactions in order of event time."""
    described = registrations.where("dol_vehicle_id IS NOT NULL").groupBy("dol_vehicle_id").agg(
        _only(trim_space(F.col("make"))).alias("make"),
        _only(trim_space(F.col("model"))).alias("model"),
        _only(F.col("model_year")).alias("model_year"),
    )
    once = distinct_transactions(feed, ["dol_vehicle_id", *TRANSACTION_FIELDS[1:]]).where("dol_vehicle_id IS NOT NULL")
    in_order = F.sort_array(F.collect_list(F.struct("transaction_ts", "activity_id", *TRANSACTION_FIELDS[2:])))
    listed = once.groupBy("dol_vehicle_id").agg(in_order.alias("listed"))
    transactions = F.transform("listed", lambda t: F.struct(*[t[c].alias(c) for c in TRANSACTION_FIELDS]))
    readings = F.filter(F.transform("transactions", lambda t: t["odometer"]), lambda x: x.isNotNull())
    later, earlier = F.slice("readings", F.lit(2), F.size("readings")), F.slice("readings", F.lit(1), F.greatest(F.size("readings") - 1, F.lit(0)))
    out = described.join(listed, "dol_vehicle_id", "full")
    empty = F.array().cast("array<struct<activity_id:bigint,transaction_ts:timestamp,transaction_type:string,postal_code:string,odometer:bigint,sale_price:bigint>>")
    out = out.withColumn("transactions", F.coalesce(transactions, empty)).withColumn("readings", readings)
    return out.select(
        "dol_vehicle_id",
        "make",
        "model",
        "model_year",
        F.size(F.filter("transactions", lambda t: t["transaction_type"] == TRANSFER)).cast("long").alias("transfers"),
        F.try_element_at("readings", F.lit(-1)).alias("last_odometer"),
        F.exists(F.zip_with(later, earlier, lambda x, y: x < y), lambda lower: lower).alias("odometer_rollback"),
        "transactions",
    )


VEHICLE_HISTORIES_SQL = f"""
WITH feed AS ({DEDUPED_ACTIVITY_SQL}), described AS (
  SELECT dol_vehicle_id,
    CASE WHEN count(DISTINCT trim(make)) = 1 THEN min(trim(make)) END AS make,
    CASE WHEN count(DISTINCT trim(model)) = 1 THEN min(trim(model)) END AS model,
    CASE WHEN count(DISTINCT model_year) = 1 THEN min(model_year) END AS model_year
  FROM ({typed_sql()}) WHERE dol_vehicle_id IS NOT NULL GROUP BY dol_vehicle_id
), readings AS (
  SELECT *, lag(odometer) OVER (PARTITION BY dol_vehicle_id ORDER BY transaction_ts, activity_id) AS previous
  FROM feed WHERE odometer IS NOT NULL
), odometers AS (
  SELECT dol_vehicle_id, arg_max(odometer, (transaction_ts, activity_id)) AS last_odometer, bool_or(coalesce(odometer < previous, false)) AS fell
  FROM readings GROUP BY dol_vehicle_id
), listed AS (
  SELECT dol_vehicle_id, count(*) FILTER (transaction_type = 'TRANSFER') AS transfers,
    list((activity_id, transaction_ts, transaction_type, postal_code, odometer, sale_price) ORDER BY transaction_ts, activity_id) AS transactions
  FROM feed GROUP BY dol_vehicle_id
)
SELECT dol_vehicle_id, make, model, model_year, coalesce(transfers, 0), last_odometer, coalesce(fell, false), coalesce(transactions, [])
FROM described FULL JOIN listed USING (dol_vehicle_id) LEFT JOIN odometers USING (dol_vehicle_id)
"""
