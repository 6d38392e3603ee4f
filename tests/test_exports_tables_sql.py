"""Exports, stored-table merges and ad-hoc SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from evtally import jobs
from evtally.plans import snapshots
from evtally.plans.job import YEAR_COUNTS_SCHEMA, export_year_counts, refresh_year_counts
from evtally.plans.sql import run_sql
from evtally.schema import RAW_SCHEMA, TYPED_SCHEMA
from evtally.operators.conform import to_typed
from evtally.sources.export import read_export
from evtally.sources.tables import create_table, merge_by_key, replace_contents
from tests.rows import raw_row


def _typed(spark, rows):
    return to_typed(spark.createDataFrame(rows, RAW_SCHEMA))


def _partitions(path):
    return sorted(d for d in os.listdir(path) if d.startswith("model_year="))


def test_export_replaces_earlier_years(spark, scratch_dir):
    out = os.path.join(scratch_dir, "year_counts")
    first = _typed(spark, [raw_row(model_year=y) for y in ["2019", "2020", "2020.0", None]])
    got = export_year_counts(spark, first, out)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([(2019, 1), (2020, 2), (None, 1)], key=repr)
    assert len(_partitions(out)) == 3
    second = _typed(spark, [raw_row(model_year="2021")])
    got = export_year_counts(spark, second, out)
    assert [tuple(r) for r in got.collect()] == [(2021, 1)]
    assert _partitions(out) == ["model_year=2021"]


def test_failed_export_keeps_previous_output(spark, scratch_dir):
    out = os.path.join(scratch_dir, "year_counts")
    export_year_counts(spark, _typed(spark, [raw_row(model_year="2019")]), out)
    bad = _typed(spark, [raw_row(model_year="20x1")])
    with pytest.raises(Exception, match="model_year"):
        export_year_counts(spark, bad, out)
    assert [tuple(r) for r in read_export(spark, out, YEAR_COUNTS_SCHEMA).collect()] == [(2019, 1)]


def test_incremental_refresh_rewrites_only_touched_years(spark, scratch_dir):
    out = os.path.join(scratch_dir, "year_counts")
    export_year_counts(spark, _typed(spark, [raw_row(model_year=y) for y in ["2019", "2020", "2021"]]), out)
    untouched = {d: sorted(os.listdir(os.path.join(out, d))) for d in _partitions(out) if d != "model_year=2020"}
    new = _typed(spark, [raw_row(model_year="2020"), raw_row(model_year="2020")])
    stored = _typed(spark, [raw_row(model_year=y) for y in ["2019", "2020", "2021"]]).union(new)
    refresh_year_counts(spark, out, stored, new)
    got = refresh_year_counts(spark, out, stored, new)  # once more, as after a restart
    assert sorted(map(tuple, got.collect())) == [(2019, 1), (2020, 3), (2021, 1)]
    for d, files in untouched.items():
        assert sorted(os.listdir(os.path.join(out, d))) == files


def test_double_quoted_identifiers(spark):
    df = _typed(spark, [raw_row(make="A"), raw_row(make="B"), raw_row(make="B")])
    before = spark.conf.get("spark.sql.ansi.doubleQuotedIdentifiers", None)
    got = run_sql(spark, 'SELECT "make", COUNT(*) AS n FROM cars GROUP BY "make"', {"cars": df})
    assert sorted(map(tuple, got.collect())) == [("A", 1), ("B", 2)]
    assert spark.conf.get("spark.sql.ansi.doubleQuotedIdentifiers", None) == before


def test_merge_by_key_handles_null_keys_and_is_idempotent(spark, scratch_dir):
    create_table(spark, "counts_t", spark.createDataFrame([], "city string, n long").schema, os.path.join(scratch_dir, "c"))
    upd = spark.createDataFrame([("A", 1), (None, 2)], "city string, n long")
    merge_by_key(spark, "counts_t", upd, upd, ["city"])
    upd2 = spark.createDataFrame([(None, 5)], "city string, n long")
    merge_by_key(spark, "counts_t", upd2, upd2, ["city"])
    merge_by_key(spark, "counts_t", upd2, upd2, ["city"])
    assert sorted(map(tuple, spark.table("counts_t").collect()), key=repr) == sorted([("A", 1), (None, 5)], key=repr)


def test_replace_contents_is_all_or_nothing(spark, scratch_dir):
    create_table(spark, "swap_t", TYPED_SCHEMA, os.path.join(scratch_dir, "s"))
    spark.table("swap_t").unionByName(_typed(spark, [raw_row()])).write.insertInto("swap_t")
    bad = _typed(spark, [raw_row(model_year="x")])
    with pytest.raises(Exception):
        replace_contents(bad, "swap_t")
    assert spark.table("swap_t").count() == 1


def test_upsert_is_idempotent(spark, scratch_dir):
    stored = _typed(spark, [raw_row(dol_vehicle_id="1"), raw_row(dol_vehicle_id="1"), raw_row(dol_vehicle_id="2")])
    updates = _typed(spark, [raw_row(dol_vehicle_id="2", city="Moved"), raw_row(dol_vehicle_id="3")])
    create_table(spark, "upsert_t", TYPED_SCHEMA, os.path.join(scratch_dir, "u"))
    stored.write.insertInto("upsert_t")
    replace_contents(snapshots.merge_by_id(spark.table("upsert_t"), updates), "upsert_t")
    once = sorted(map(tuple, spark.table("upsert_t").collect()), key=repr)
    replace_contents(snapshots.merge_by_id(spark.table("upsert_t"), updates), "upsert_t")
    assert sorted(map(tuple, spark.table("upsert_t").collect()), key=repr) == once
    assert sorted((r[13], r[2]) for r in once) == [(1, "Fernhollow"), (2, "Moved"), (3, "Fernhollow")]


def test_snapshot_diff_statuses(spark):
    a = _typed(spark, [raw_row(dol_vehicle_id="1"), raw_row(dol_vehicle_id="2"), raw_row(dol_vehicle_id="4"), raw_row(dol_vehicle_id="4", city="X")])
    b = _typed(spark, [raw_row(dol_vehicle_id="1"), raw_row(dol_vehicle_id="2", city="Moved", postal_code="1"), raw_row(dol_vehicle_id="3"), raw_row(dol_vehicle_id="4", city="X")])
    got = {r["dol_vehicle_id"]: (r["status"], r["changed_columns"]) for r in snapshots.snapshot_diff(a, b).collect()}
    assert got == {1: ("unchanged", None), 2: ("changed", ["city", "postal_code"]), 3: ("new", None), 4: ("changed", None)}


def test_vehicle_report_reports(spark, sf0001):
    df = jobs.vehicle_report(spark, sf0001)
    counts = {r["report"]: r["n"] for r in df.groupBy("report").agg(F.count("*").alias("n")).collect()}
    assert counts["top_vehicles"] == 3
    total = jobs.typed_registrations(spark, sf0001).count()
    sums = {r["report"]: r["s"] for r in df.groupBy("report").agg(F.sum("count").alias("s")).collect()}
    assert sums["cars_per_city"] == sums["cars_per_model_year"] == total


def test_upsert_keeps_rows_without_id_from_both_sides_once(spark):
    stored = _typed(spark, [raw_row(dol_vehicle_id=""), raw_row(dol_vehicle_id="", city="A"), raw_row(dol_vehicle_id="7")])
    updates = _typed(spark, [raw_row(dol_vehicle_id=""), raw_row(dol_vehicle_id="", city="B")])
    merged = snapshots.merge_by_id(stored, updates)
    got = sorted(((r["dol_vehicle_id"], r["city"]) for r in merged.collect()), key=repr)
    assert got == sorted([(None, "Fernhollow"), (None, "A"), (None, "B"), (7, "Fernhollow")], key=repr)


def test_new_session_finds_the_newest_version(spark, scratch_dir):
    location = os.path.join(scratch_dir, "versioned")
    create_table(spark, "versioned_t", TYPED_SCHEMA, location)
    _typed(spark, [raw_row(dol_vehicle_id="1")]).write.insertInto("versioned_t")
    replace_contents(_typed(spark, [raw_row(dol_vehicle_id="2"), raw_row(dol_vehicle_id="3")]), "versioned_t")
    # A session without the catalog entry (dropping an external table keeps its files).
    spark.sql("DROP TABLE versioned_t")
    create_table(spark, "versioned_t", TYPED_SCHEMA, location)
    assert sorted(r["dol_vehicle_id"] for r in spark.table("versioned_t").collect()) == [2, 3]


def test_bucketed_table_stays_bucketed_after_replacement(spark, scratch_dir):
    from evtally.plans import loading
    from evtally.plans.breakdowns import distinct_rows

    rows = [raw_row(dol_vehicle_id=str(i % 7)) for i in range(40)]
    loading.create_typed_table(spark, "bucketed_t", os.path.join(scratch_dir, "b"), id_buckets=4)
    _typed(spark, rows).write.insertInto("bucketed_t")
    replace_contents(distinct_rows(spark.table("bucketed_t")), "bucketed_t")
    table = spark.table("bucketed_t")
    assert sorted(r["dol_vehicle_id"] for r in table.collect()) == list(range(7))
    plan = distinct_rows(table)._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan or "SelectedBucketsCount" in plan
