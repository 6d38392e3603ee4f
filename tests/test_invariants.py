"""Invariants of the reports and loads."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from evtally import jobs
from evtally.operators.conform import to_typed
from evtally.plans import loading, reports
from evtally.schema import RAW_SCHEMA, TYPED_COLUMNS
from evtally.sources.raw import write_raw_csv
from tests.compare import rows_of_spark
from tests.rows import raw_row


@pytest.fixture(scope="module")
def typed(spark, sf001):
    return jobs.typed_registrations(spark, sf001)


@pytest.mark.parametrize(
    "report,count_col",
    [
        (reports.cars_per_city, "electric_car_count"),
        (reports.cars_per_vehicle, "vehicle_count"),
        (reports.cars_per_postal_vehicle, "vehicle_count"),
        (reports.cars_per_model_year, "electric_car_count"),
    ],
)
def test_group_counts_sum_to_row_count(typed, report, count_col):
    total = typed.count()
    assert report(typed).agg(F.sum(count_col)).first()[0] == total


def test_one_winner_per_postal_code(typed):
    winners = reports.top_vehicle_per_postal_code(typed)
    codes = typed.select("postal_code").distinct().count()
    assert winners.count() == codes == winners.select("postal_code").distinct().count()
    best = reports.cars_per_postal_vehicle(typed).groupBy("postal_code").agg(F.max("vehicle_count").alias("m"))
    joined = winners.join(best, winners.postal_code.eqNullSafe(best.postal_code))
    assert joined.where(F.col("vehicle_count") != F.col("m")).count() == 0


def test_ranks_have_no_gaps(typed):
    ranked = reports.ranked_vehicles_in_postal_code(typed)
    per_code = ranked.groupBy("postal_code").agg(F.count("*").alias("n"), F.max("rank").alias("r"), F.min("rank").alias("lo"))
    assert per_code.where((F.col("n") != F.col("r")) | (F.col("lo") != 1)).count() == 0


@pytest.mark.parametrize(
    "report",
    [reports.cars_per_city, reports.top_vehicles, reports.top_vehicle_per_postal_code, reports.top_vehicles_per_city],
)
def test_repartitioning_changes_no_answer(typed, report):
    assert rows_of_spark(report(typed)) == rows_of_spark(report(typed.repartition(13, "make")))


def test_load_paths_agree_on_clean_input(spark, scratch_dir):
    rows = [raw_row(dol_vehicle_id=str(i), vehicle_location=f"POINT (-12{i % 3}.5 4{i % 5}.25)") for i in range(30)]
    path = os.path.join(scratch_dir, "clean")
    write_raw_csv(spark.createDataFrame(rows, RAW_SCHEMA), path)
    text = loading.load_text(spark, path, "agree_text", os.path.join(scratch_dir, "a"), "csv")
    staged = loading.load_staged(spark, path, "agree_staged", os.path.join(scratch_dir, "b"), "csv")
    bulk = loading.load_bulk(spark, path, "agree_bulk", os.path.join(scratch_dir, "c"), "csv")
    assert rows_of_spark(text) == rows_of_spark(staged)
    swapped = bulk.withColumn(
        "vehicle_location", F.struct(F.col("vehicle_location.y").alias("x"), F.col("vehicle_location.x").alias("y"))
    ).select(*TYPED_COLUMNS)
    assert rows_of_spark(swapped) == rows_of_spark(text)


def test_unspaced_points_load_only_by_the_text_path(spark, scratch_dir):
    # Made-up rows whose locations lack the space after POINT.
    rows = [raw_row(dol_vehicle_id=str(i), city=f"Town {i % 2}", vehicle_location=f"POINT({40 + i} -{100 + i})") for i in range(6)]
    path = os.path.join(scratch_dir, "unspaced")
    write_raw_csv(spark.createDataFrame(rows, RAW_SCHEMA), path)
    table = loading.load_text(spark, path, "unspaced", os.path.join(scratch_dir, "t"), "csv")
    found = reports.vehicles_in_city(table, "Town 1").collect()
    assert sorted(r["vehicle_location"] for r in found) == [(-105.0, 45.0), (-103.0, 43.0), (-101.0, 41.0)]
    lenient = to_typed(spark.createDataFrame(rows, RAW_SCHEMA))
    assert lenient.where(F.col("vehicle_location").isNotNull()).count() == 0
