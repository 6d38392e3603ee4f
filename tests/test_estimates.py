"""Error bounds of the estimates, on the sf0.01 tables."""

from __future__ import annotations

import math

from evtally import jobs


def test_sample_is_reproducible_and_independent_of_partitioning(spark, sf001):
    a = jobs.stratified_sample_by_make(spark, sf001)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        b = jobs.stratified_sample_by_make(spark, sf001)
        rows_b = sorted(map(tuple, b.collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, a.collect()), key=repr) == rows_b
    total = jobs.typed_registrations(spark, sf001).count()
    assert 0.5 * 0.01 * total < len(rows_b) < 1.5 * 0.01 * total
