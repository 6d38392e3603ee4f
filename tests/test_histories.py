"""Reports over snapshot and feed on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from evtally.operators.conform import to_typed
from evtally.plans.histories import snapshot_conflicts, vehicle_histories
from evtally.plans.loading import load_bulk
from evtally.schema import ACTIVITY_COLUMNS, ACTIVITY_SCHEMA, RAW_SCHEMA
from evtally.sources.raw import write_raw_csv
from evtally.sources.storage import fresh_folder, fresh_name
from tests.rows import raw_row


def _day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)


def _feed(spark, rows):
    """Transactions of (id, vehicle, type, day, postal code, odometer)."""
    full = [
        {"activity_id": a, "dol_vehicle_id": v, "transaction_type": t, "transaction_ts": _day(d), "received_ts": _day(d), "postal_code": p, "odometer": o}
        for a, v, t, d, p, o in rows
    ]
    return spark.createDataFrame([tuple(r.get(c) for c in ACTIVITY_COLUMNS) for r in full], ACTIVITY_SCHEMA)


def _snapshot(spark, *rows):
    return to_typed(spark.createDataFrame([raw_row(**r) for r in rows], RAW_SCHEMA), "lenient")


def test_conflicts_are_found_once(spark):
    snapshot = _snapshot(
        spark,
        {"dol_vehicle_id": "1", "postal_code": "41207"},
        {"dol_vehicle_id": "2", "postal_code": "41207-0001"},
        {"dol_vehicle_id": "3", "postal_code": "41207"},
        {"dol_vehicle_id": "3", "postal_code": "41933"},
        {"dol_vehicle_id": "4", "postal_code": ""},
        {"dol_vehicle_id": "9"},
    )
    rows = [
        (10, 1, "NEW", 1, "41207", None),
        (11, 1, "DEREGISTER", 2, "41207", None),
        (12, 2, "RENEWAL", 2, "41207", None),
        (13, 3, "RENEWAL", 3, "50000-1234", None),
        (14, 4, "RENEWAL", 3, "50000", None),
        (15, 5, "NEW", 3, None, None),
        (16, 6, "DEREGISTER", 3, None, None),
    ]
    found = {r[0]: (r[1], r[2], r[4], r[5]) for r in snapshot_conflicts(snapshot, _feed(spark, rows + rows[:3])).collect()}
    assert found == {
        1: ("deregistered", 11, "41207", ["41207"]),
        3: ("other_postal_code", 13, "50000-1234", ["41207", "41933"]),
        5: ("not_in_snapshot", 15, None, []),
    }


def test_histories_are_in_order(spark):
    snapshot = _snapshot(spark, {"dol_vehicle_id": "1", "make": "OSTRA "}, {"dol_vehicle_id": "1"}, {"dol_vehicle_id": "2", "model": "B7"}, {"dol_vehicle_id": "2"})
    rows = [
        (22, 1, "TRANSFER", 5, None, 90),
        (21, 1, "TRANSFER", 5, None, None),
        (20, 1, "NEW", 1, None, 100),
        (23, 3, "NEW", 1, None, 7),
    ]
    found = {r["dol_vehicle_id"]: r for r in vehicle_histories(snapshot, _feed(spark, rows + rows)).collect()}
    assert sorted(found) == [1, 2, 3]
    assert [t["activity_id"] for t in found[1]["transactions"]] == [20, 21, 22]
    assert found[1][1:7] == ("OSTRA", "LARK", 2020, 2, 90, True)
    assert found[2][1:8] == ("OSTRA", None, 2020, 0, None, False, [])
    assert found[3][1:7] == (None, None, None, 0, 7, False)


def test_csv_values_arrive_exactly(spark):
    odd = ['line\nbreak, "quoted"', "carriage\r\nreturn", " outer spaces ", "back\\slash\\", '"', "a,b\r"]
    path = fresh_folder(spark, "csv")
    write_raw_csv(spark.createDataFrame([raw_row(dol_vehicle_id=str(k), electric_utility=v) for k, v in enumerate(odd)], RAW_SCHEMA), path)
    loaded = load_bulk(spark, path, fresh_name("registrations"), fresh_folder(spark, "registrations"), "csv")
    assert [r[0] for r in loaded.orderBy("dol_vehicle_id").select("electric_utility").collect()] == odd
