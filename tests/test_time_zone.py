"""Day and month buckets are UTC whatever the session's time zone."""

from __future__ import annotations

from evtally import jobs
from tests.compare import rows_of_spark


def test_monthly_counts_ignore_session_time_zone(spark, sf001):
    utc = rows_of_spark(jobs.monthly_transactions_cumulative(spark, sf001))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        local = rows_of_spark(jobs.monthly_transactions_cumulative(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert local == utc
