"""The three load paths on rows the tests build."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from evtally.operators.conform import to_typed
from evtally.plans import loading
from evtally.plans.folder_load import load_folder
from evtally.plans.quality import split_valid
from evtally.plans.spatial import vehicles_near_point
from evtally.schema import RAW_SCHEMA, SOURCE_HEADER, TYPED_COLUMNS
from evtally.sources import raw as raw_files
from evtally.sources.raw import read_raw_csv, write_raw_csv
from evtally.sources.storage import list_files, storage_root
from evtally.sources.tables import table_location
from tests.rows import raw_row, sample_rows


WRITE = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _csv(spark, rows, folder, name="export"):
    path = os.path.join(folder, name)
    write_raw_csv(spark.createDataFrame(rows, RAW_SCHEMA), path)
    return path


def _by_id(df):
    return {r["dol_vehicle_id"]: r for r in df.collect()}


def test_bulk_load_from_csv_keeps_text_and_casts(spark, scratch_dir):
    path = _csv(spark, sample_rows(), scratch_dir)
    table = loading.load_bulk(spark, path, "bulk_csv", os.path.join(scratch_dir, "t"), "csv")
    assert table.columns == TYPED_COLUMNS
    rows = _by_id(table)
    assert len(rows) == 5
    assert rows[700100302]["postal_code"] == "01234"
    assert rows[700100302]["model_year"] == 2019
    assert rows[700100302]["legislative_district"] is None
    assert rows[700100302]["census_tract_2020"] == 7002003102
    assert rows[700100302]["electric_utility"] is None
    assert rows[3]["city"] == "NA"
    assert rows[3]["legislative_district"] == 14
    assert rows[3]["electric_utility"] == 'CITY OF "STONEMERE", OR||RIVERBEND POWER'
    assert rows[3]["vehicle_location"] is None  # no space after POINT
    assert rows[700100201]["vehicle_location"] == (-101.20304, 41.50607)
    assert rows[4]["vehicle_location"] is None and rows[4]["city"] == " "
    assert rows[5]["model_year"] is None


def test_load_twice_doubles_and_create_keeps_rows(spark, scratch_dir):
    path = _csv(spark, sample_rows(), scratch_dir)
    location = os.path.join(scratch_dir, "t")
    loading.load_bulk(spark, path, "twice", location, "csv")
    loading.load_bulk(spark, path, "twice", location, "csv")
    assert spark.table("twice").count() == 10
    loading.create_typed_table(spark, "twice", location)
    assert spark.table("twice").count() == 10


def test_header_only_file_loads_nothing(spark, scratch_dir):
    path = _csv(spark, [], scratch_dir)
    table = loading.load_bulk(spark, path, "empty_load", os.path.join(scratch_dir, "t"), "csv")
    assert table.count() == 0


def test_binding_by_name(spark, scratch_dir):
    rows = spark.createDataFrame(sample_rows(), RAW_SCHEMA)
    names = {v: k for k, v in SOURCE_HEADER.items()}
    shuffled = rows.select(
        F.lit("x").alias("Extra"), *[F.col(c).alias(names[c]) for c in reversed(rows.columns)]
    )
    path = os.path.join(scratch_dir, "reordered")
    shuffled.write.options(**WRITE).csv(path)
    loaded = read_raw_csv(spark, path)
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(
        map(tuple, read_raw_csv(spark, _csv(spark, sample_rows(), scratch_dir)).collect()), key=repr
    )

    no_location = rows.drop("vehicle_location").select(*[F.col(c).alias(names[c]) for c in rows.columns if c != "vehicle_location"])
    p2 = os.path.join(scratch_dir, "no_location")
    no_location.write.options(**WRITE).csv(p2)
    assert read_raw_csv(spark, p2).where(F.col("vehicle_location").isNotNull()).count() == 0

    p3 = os.path.join(scratch_dir, "no_city")
    rows.drop("city").write.option("header", "true").csv(p3)
    with pytest.raises(ValueError, match="city"):
        read_raw_csv(spark, p3)


def test_text_load_swaps_axes_and_accepts_any_spacing(spark, scratch_dir):
    rows = [
        raw_row(dol_vehicle_id="1", vehicle_location="POINT(41.50607 -101.20304)"),
        raw_row(dol_vehicle_id="2", vehicle_location="POINT (1  2)"),
        raw_row(dol_vehicle_id="3", vehicle_location=""),
    ]
    path = _csv(spark, rows, scratch_dir)
    table = loading.load_text(spark, path, "text_ok", os.path.join(scratch_dir, "t"), "csv")
    got = _by_id(table)
    assert got[1]["vehicle_location"] == (-101.20304, 41.50607)
    assert got[2]["vehicle_location"] == (2.0, 1.0)
    assert got[3]["vehicle_location"] is None


def test_text_load_is_all_or_nothing(spark, scratch_dir):
    location = os.path.join(scratch_dir, "t")
    good = _csv(spark, [raw_row(dol_vehicle_id="1")], scratch_dir, "good")
    loading.load_text(spark, good, "text_atomic", location, "csv")
    bad = _csv(
        spark,
        [raw_row(dol_vehicle_id=str(i)) for i in range(2, 50)] + [raw_row(dol_vehicle_id="99", vehicle_location="POINT EMPTY")],
        scratch_dir,
        "bad",
    )
    with pytest.raises(Exception, match="POINT EMPTY"):
        loading.load_text(spark, bad, "text_atomic", location, "csv")
    assert [r["dol_vehicle_id"] for r in spark.table("text_atomic").collect()] == [1]


def test_invalid_integer_fails_bulk_load(spark, scratch_dir):
    path = _csv(spark, [raw_row(model_year="abc")], scratch_dir)
    with pytest.raises(Exception, match="model_year"):
        loading.load_bulk(spark, path, "bad_int", os.path.join(scratch_dir, "t"), "csv")
    path2 = _csv(spark, [raw_row(model_year="2021.5")], scratch_dir, "frac")
    with pytest.raises(Exception, match="model_year"):
        loading.load_bulk(spark, path2, "bad_frac", os.path.join(scratch_dir, "t2"), "csv")
    path3 = _csv(spark, [raw_row(model_year="40000")], scratch_dir, "big")
    with pytest.raises(Exception, match="model_year"):
        loading.load_bulk(spark, path3, "bad_big", os.path.join(scratch_dir, "t3"), "csv")


def test_staged_load_swaps_axes_removes_stage_keeps_source(spark, scratch_dir):
    path = _csv(spark, sample_rows(), scratch_dir)
    before = sorted(os.listdir(path))
    table = loading.load_staged(spark, path, "staged", os.path.join(scratch_dir, "t"), "csv")
    got = _by_id(table)
    assert got[700100201]["vehicle_location"] == (41.50607, -101.20304)
    assert got[3]["vehicle_location"] is None
    assert sorted(os.listdir(path)) == before
    assert list_files(spark, f"{storage_root(spark)}/evtally", "stage-*") == []
    assert table_location(spark, "staged")


def test_additional_file_appends_both(spark, scratch_dir):
    a = _csv(spark, sample_rows(), scratch_dir, "a")
    b = _csv(spark, sample_rows()[:2], scratch_dir, "b")
    table = loading.load_files_in_turn(spark, [a, b], "two_files", os.path.join(scratch_dir, "t"), "csv")
    assert table.count() == 7


def test_each_csv_file_is_bound_by_its_own_header(spark, scratch_dir):
    names = {v: k for k, v in SOURCE_HEADER.items()}
    folder = os.path.join(scratch_dir, "mixed")
    for number, order in enumerate([RAW_SCHEMA.names, RAW_SCHEMA.names[::-1]]):
        rows = spark.createDataFrame([raw_row(dol_vehicle_id=str(number), county="Ashmark", city="Dunby")], RAW_SCHEMA)
        rows.select(*[F.col(c).alias(names[c]) for c in order]).coalesce(1).write.options(**WRITE).csv(f"{folder}/{number}")
    read = read_raw_csv(spark, f"{folder}/*").select("dol_vehicle_id", "county", "city")
    assert sorted(map(tuple, read.collect())) == [("0", "Ashmark", "Dunby"), ("1", "Ashmark", "Dunby")]
    loaded = load_folder(spark, f"{folder}/1", f"{scratch_dir}/t", f"{scratch_dir}/m", "*.csv", "csv")
    assert [(r["county"], r["city"]) for r in loaded.collect()] == [("Ashmark", "Dunby")]


def test_quarantine_reasons(spark):
    # Expected by the rules: any integer is integer text, years lie in 1990 to 2030.
    cases = {"40000": ["bad_year"], "1989": ["bad_year"], "2030.0": [], "x": ["bad_integer"], "2021.5": ["bad_integer"], "": []}
    raw = spark.createDataFrame([raw_row(model_year=y, city=y) for y in cases], RAW_SCHEMA)
    good, bad = split_valid(raw)
    assert {r["city"]: r["reasons"] for r in bad.collect()} == {y: r for y, r in cases.items() if r}
    assert good.count() == 2


def test_points_across_the_180th_meridian(spark):
    raw = spark.createDataFrame([raw_row(dol_vehicle_id=str(k), vehicle_location=f"POINT ({x} 10.0)") for k, x in enumerate(["179.99", "-179.99", "170.0"])], RAW_SCHEMA)
    assert sorted(r["dol_vehicle_id"] for r in vehicles_near_point(to_typed(raw), 179.99, 10.0, 5.0).collect()) == [0, 1]


def test_large_exports_get_several_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(raw_files, "FILE_ROWS", 2)
    rows = [raw_row(dol_vehicle_id=str(k), city="line\nbreak") for k in range(5)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1)
    path = os.path.join(scratch_dir, "export")
    write_raw_csv(raw, path)
    assert len(list_files(spark, path, "*.csv")) == 3
    assert sorted(read_raw_csv(spark, path).collect()) == sorted(raw.collect())
