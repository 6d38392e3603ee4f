"""Streaming jobs and the folder load across stops and restarts.

Input files are built by splitting the sf0.01 tables into several files in
a folder of the test's own.
"""

from __future__ import annotations

import os
import shutil
import subprocess
import sys

from pyspark.sql import functions as F

from evtally import jobs
from evtally.plans.folder_load import load_folder
from evtally.plans.reports import cars_per_city
from evtally.sources.tables import create_table
from evtally.streaming import feeds


def _split(df, folder, parts, prefix):
    tmp = folder + "-parts"
    df.repartition(parts).write.parquet(tmp)
    names = sorted(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    out = []
    for i, name in enumerate(names):
        target = os.path.join(folder, f"{prefix}-{i:03d}.parquet")
        shutil.copy(os.path.join(tmp, name), target)
        out.append(target)
    return out


def test_activity_ingest_survives_restart_and_late_redelivery(spark, sf001, scratch_dir):
    feed = jobs.feed(spark, sf001)
    src = os.path.join(scratch_dir, "in")
    files = _split(feed, src + "-all", 4, "feed")
    os.makedirs(src)
    sink, cp = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "cp")
    for f in files[:2]:
        shutil.copy(f, src)
    feeds.ingest_activity(spark, src, sink, cp, max_files_per_trigger=1)
    for f in files[2:]:
        shutil.copy(f, src)
    # A redelivery of the first file, arriving after everything else.
    shutil.copy(files[0], os.path.join(src, "zz-redelivered.parquet"))
    out = feeds.ingest_activity(spark, src, sink, cp, max_files_per_trigger=1)
    assert out.count() == feed.select("activity_id").distinct().count()
    assert out.select("activity_id").distinct().count() == out.count()
    again = feeds.ingest_activity(spark, src, sink, cp)
    assert again.count() == out.count()


def test_registration_stream_and_city_counts_across_restarts(spark, sf001, scratch_dir):
    raw = jobs.raw_registrations(spark, sf001)
    src = os.path.join(scratch_dir, "in")
    files = _split(raw, src + "-all", 3, "reg")
    os.makedirs(src)
    table = os.path.join(scratch_dir, "typed")
    cp = os.path.join(scratch_dir, "cp")
    name = "stream_city_counts_t"
    create_table(spark, name, cars_per_city(jobs.typed_registrations(spark, sf001)).schema, os.path.join(scratch_dir, "counts"))
    for f in files:
        shutil.copy(f, src)
        loaded = feeds.load_registration_stream(spark, src, table, cp, max_files_per_trigger=1)
        counts = feeds.running_city_counts(spark, src, name, cp + "-counts", max_files_per_trigger=1)
    assert loaded.count() == raw.count()
    want = sorted(map(tuple, cars_per_city(jobs.typed_registrations(spark, sf001)).collect()), key=repr)
    assert sorted(map(tuple, counts.collect()), key=repr) == want


def test_folder_load_loads_each_file_once(spark, sf001, scratch_dir):
    raw = jobs.raw_registrations(spark, sf001)
    src = os.path.join(scratch_dir, "in")
    files = _split(raw, src + "-all", 3, "reg")
    os.makedirs(src)
    for f in files[:2]:
        shutil.copy(f, src)
    table, manifest = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "m")
    first = load_folder(spark, src, table, manifest).count()
    # A stop after the write but before the manifest: forget the manifest.
    shutil.rmtree(manifest)
    assert load_folder(spark, src, table, manifest).count() == first
    shutil.copy(files[2], src)
    assert load_folder(spark, src, table, manifest).count() == raw.count()
    assert load_folder(spark, src, table, manifest).count() == raw.count()


def test_daily_counts_ignore_late_rows(spark, sf001, scratch_dir):
    feed = jobs.feed(spark, sf001)
    src = os.path.join(scratch_dir, "in")
    _split(feed.orderBy("received_ts"), src, 3, "feed")
    base = os.path.join(scratch_dir, "daily")
    got = feeds.daily_activity_counts(spark, src, f"{base}/rows", f"{base}/counts", f"{base}/cp", max_files_per_trigger=1)
    on_time = feed.dropDuplicates(["activity_id"]).where(
        F.unix_micros("received_ts") - F.unix_micros("transaction_ts") <= 7 * 86400 * 1_000_000
    )
    want = on_time.groupBy(F.to_date("transaction_ts").alias("day"), "transaction_type").agg(
        F.countDistinct("activity_id"), F.countDistinct("dol_vehicle_id")
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_ingest_keeps_first_deliveries_of_an_older_file(spark, sf001, scratch_dir):
    feed = jobs.feed(spark, sf001)
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    middle = F.lit("2024-01-01").cast("timestamp")
    checkpoint, sink = os.path.join(scratch_dir, "cp"), os.path.join(scratch_dir, "sink")
    for number, part in enumerate([feed.where(F.col("received_ts") >= middle), feed.where(F.col("received_ts") < middle)]):
        part.coalesce(1).write.parquet(os.path.join(src, f"feed-{number}"))
        out = feeds.ingest_activity(spark, os.path.join(src, "feed-*"), sink, checkpoint)
    assert out.count() == out.select("activity_id").distinct().count() == feed.select("activity_id").distinct().count()


def test_streamed_exports_may_be_folders_of_files(spark, sf001, scratch_dir):
    # The same rows as one file each and as folders of several files.
    folder = os.path.join(scratch_dir, "in")
    for name in ("registrations", "registration_updates", "registration_activity"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (jobs.activity_daily_counts, jobs.streaming_city_counts, jobs.streaming_registration_load):
        expected, got = job(spark, sf001), job(spark, folder)
        assert got.count() == expected.count() > 0
        assert got.exceptAll(expected).isEmpty()
    ingested = jobs.activity_stream_ingest(spark, folder)
    assert ingested.count() == jobs.feed(spark, sf001).select("activity_id").distinct().count()


LOAD_WITH_LOG = """
import sys
from pyspark.sql import SparkSession
from evtally.plans.folder_load import load_folder
source, out, log = sys.argv[1:]
settings = {"spark.ui.enabled": "false", "spark.eventLog.enabled": "true", "spark.eventLog.dir": log, "spark.eventLog.rolling.enabled": "false", "spark.eventLog.compress": "false"}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
assert load_folder(spark, source, out + "/table", out + "/manifest").count() > 0
spark.stop()
"""


def test_folder_load_does_not_sort_whole_files(spark, sf001, scratch_dir):
    # A sort by source file would hold all rows of a task in memory.
    src, log = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "log")
    _split(jobs.raw_registrations(spark, sf001), src, 2, "reg")
    os.makedirs(log)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", LOAD_WITH_LOG, src, scratch_dir, log], cwd=root, env=os.environ | {"PYTHONPATH": root}, check=True)
    with open(os.path.join(log, os.listdir(log)[0])) as events:
        text = events.read()
    assert '"nodeName":"WriteFiles"' in text
    assert '"nodeName":"Sort"' not in text
