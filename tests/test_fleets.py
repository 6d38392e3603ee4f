"""Fleet sizes, moves, forecasts and the report refresh on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from evtally import jobs
from evtally.operators.conform import to_typed
from evtally.plans import refresh
from evtally.plans.fleets import county_moves, fleet_sizes, new_registration_forecast
from evtally.plans.loading import append_typed, create_typed_table
from evtally.schema import ACTIVITY_COLUMNS, ACTIVITY_SCHEMA, RAW_SCHEMA
from evtally.sources.storage import fresh_folder, fresh_name, list_files
from evtally.sources.tables import table_location
from tests.rows import raw_row


def _feed(spark, rows):
    """Transactions of (id, vehicle, type, month, day, county)."""
    full = []
    for a, vehicle, kind, month, day, county in rows:
        at = dt.datetime(2023 + (month - 1) // 12, (month - 1) % 12 + 1, day, 23, 59, tzinfo=dt.timezone.utc)
        full.append({"activity_id": a, "dol_vehicle_id": vehicle, "transaction_type": kind, "transaction_ts": at, "received_ts": at, "state": "WA", "county": county})
    return spark.createDataFrame([tuple(r.get(c) for c in ACTIVITY_COLUMNS) for r in full], ACTIVITY_SCHEMA)


def test_vehicles_are_followed_between_counties(spark):
    rows = [
        (1, 1, "NEW", 1, 31, "A"),
        (2, 1, "RENEWAL", 3, 1, "B"),  # moves
        (3, 1, "RENEWAL", 4, 1, "A"),  # comes back
        (4, 2, "TRANSFER", 2, 5, "A"),  # was there before its first transaction
        (5, 2, "DEREGISTER", 3, 5, "A"),
        (6, 3, "DEREGISTER", 2, 1, "C"),  # was there until then
        (7, 2, "NEW", 4, 30, "B"),  # returns
    ]
    feed = _feed(spark, rows + rows[:3])
    sizes = {(r["county"], r["month"].month): r["vehicles"] for r in fleet_sizes(feed).collect()}
    wanted = {"A": [2, 2, 0, 1], "B": [0, 0, 1, 1], "C": [1, 0, 0, 0]}
    assert sizes == {(county, m + 1): n for county, held in wanted.items() for m, n in enumerate(held)}
    moves = [(r["month"].month, r["from_county"], r["to_county"], r["moves"], r["vehicles"]) for r in county_moves(feed).collect()]
    assert sorted(moves) == [(3, "A", "B", 1, 1), (4, "A", "B", 1, 1), (4, "B", "A", 1, 1)]
    assert fleet_sizes(feed.limit(0)).count() == county_moves(feed.limit(0)).count() == 0


def test_forecast_follows_each_county(spark):
    rows, rnd = [], random.Random(3)
    for month in range(1, 25):
        for county, n in (("steady", 20 + rnd.randint(-5, 5)), ("growing", 3 * month), ("gone", 9 if month < 12 else 0)):
            rows += [(len(rows) + k, len(rows) + k, "NEW", month, 1 + k % 28, county) for k in range(n)]
    rows += [(90000, 1, "RENEWAL", 20, 1, "none new")]
    found = new_registration_forecast(_feed(spark, rows)).orderBy("county", "month").collect()
    by_county = {c: [r for r in found if r["county"] == c] for c in ("steady", "growing", "gone", "none new")}
    assert all(len(r) == 6 and [x["actual"] is None for x in r] == [False] * 3 + [True] * 3 for r in by_county.values())
    assert [r["month"] for r in by_county["steady"]] == [dt.date(2024, 10, 1), dt.date(2024, 11, 1), dt.date(2024, 12, 1), *[dt.date(2025, m, 1) for m in (1, 2, 3)]]
    assert [r["actual"] for r in by_county["growing"][:3]] == [66, 69, 72]
    assert all(r["forecast"] >= 55 for r in by_county["growing"]) and all(15 <= r["forecast"] <= 25 for r in by_county["steady"])
    assert {r["forecast"] for r in by_county["gone"] + by_county["none new"]} == {0.0}
    # The months to be forecast have no part in their own forecast.
    without = new_registration_forecast(_feed(spark, [r for r in rows if r[3] < 22 or r[0] % 2])).orderBy("county", "month").collect()
    assert [r["forecast"] for r in without if r["actual"] is not None] == [r["forecast"] for r in found if r["actual"] is not None]
    assert new_registration_forecast(_feed(spark, rows[:3])).count() == 4
    assert new_registration_forecast(_feed(spark, [])).count() == 0


def test_forecast_is_not_worse_than_the_mean(spark, sf001):
    feed = jobs.feed(spark, sf001)
    month = F.trunc(F.to_date("transaction_ts"), "month")
    tested = new_registration_forecast(feed).where("actual IS NOT NULL")
    start = tested.agg(F.min("month")).first()[0]
    earlier = feed.dropDuplicates(["activity_id"]).where((month < F.lit(start)) & (F.col("transaction_type") == "NEW")).groupBy("state", "county").count()
    first = feed.agg(F.min(month)).first()[0]
    months = (start.year - first.year) * 12 + start.month - first.month
    joined = tested.join(earlier, ["state", "county"], "left").withColumn("mean", F.coalesce("count", F.lit(0)) / months)
    ours, means = joined.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum(F.abs(F.col("mean") - F.col("actual")))).first()
    assert ours <= 1.25 * means


def _typed(spark, *rows):
    return to_typed(spark.createDataFrame([raw_row(**r) for r in rows], RAW_SCHEMA), "lenient")


def test_refresh_brings_table_and_counts_together(spark, monkeypatch):
    name = fresh_name("registrations")
    create_typed_table(spark, name, fresh_folder(spark, "registrations"), id_buckets=4)
    append_typed(_typed(spark, *[{"dol_vehicle_id": str(k), "city": "Old", "model_year": "2020"} for k in range(6)]).repartition(3), name)
    assert len(list_files(spark, table_location(spark, name), "*.parquet")) <= 4  # one for each bucket
    updates = _typed(spark, {"dol_vehicle_id": "1", "city": "New", "model_year": "2021"}, {"dol_vehicle_id": "9", "city": "New", "model_year": "2020"})

    def years():
        return {r["model_year"]: r["electric_car_count"] for r in refresh.current_year_counts(spark, name).collect()}

    for previous in ({"Old": 6, "New": 0}, {"Old": 5, "New": 2}):
        found = refresh.refresh_reports(spark, name, updates).collect()
        cities = {r["city"]: (r["count"], r["previous_count"]) for r in found if r["report"] == "cars_per_city"}
        assert cities == {"Old": (5, previous["Old"]), "New": (2, previous["New"])}
        assert years() == {2020: 6, 2021: 1}

    def fails(*_):
        raise OSError("no space left")

    monkeypatch.setattr(refresh, "export_partitioned", fails)
    with pytest.raises(OSError, match="no space"):
        refresh.refresh_reports(spark, name, _typed(spark, {"dol_vehicle_id": "2", "city": "Lost", "model_year": "2022"}))
    assert spark.table(name).where("city = 'Lost'").count() == 0 and years() == {2020: 6, 2021: 1}


def test_refresh_counts_earlier_rows_without_shuffling_them(spark, monkeypatch):
    name = fresh_name("registrations")
    create_typed_table(spark, name, fresh_folder(spark, "registrations"), id_buckets=8)
    stored = [{"dol_vehicle_id": "1", "city": "Old"}] * 2 + [{"dol_vehicle_id": None, "city": None}] * 2 + [{"dol_vehicle_id": "1", "city": "Other"}]
    append_typed(_typed(spark, *stored), name)
    plans, materialize = [], refresh.materialize
    monkeypatch.setattr(refresh, "materialize", lambda df, purpose: plans.append(df._jdf.queryExecution().executedPlan().toString()) or materialize(df, purpose))
    found = refresh.refresh_reports(spark, name, _typed(spark, {"dol_vehicle_id": "2", "city": "Old"})).collect()
    assert {r["city"]: (r["count"], r["previous_count"]) for r in found if r["report"] == "cars_per_city"} == {"Old": (2, 1), None: (1, 1), "Other": (1, 1)}
    # Only the counts by key are shuffled, not the rows with all their columns.
    shuffles = [line for line in plans[0].splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1 and "dol_vehicle_id" not in shuffles[0]
