"""Physical-plan shape: pruning, partial aggregation, group limits, and no
Python evaluation in the core reports."""

from __future__ import annotations

import pytest

from evtally import jobs
from evtally.plans import activity


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_count_by_city_reads_one_column_and_aggregates_partially(spark, sf001):
    plan = plan_of(jobs.count_by_city(spark, sf001))
    assert "ReadSchema: struct<city:string>" in plan
    assert "partial_count" in plan


def test_top_vehicle_per_postal_code_limits_groups_before_shuffle(spark, sf001):
    plan = plan_of(jobs.top_vehicle_per_postal_code(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert "ReadSchema: struct<postal_code:string,make:string,model:string>" in plan


def test_top_vehicles_uses_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(jobs.top_vehicles(spark, sf001))


def test_vehicles_in_city_pushes_filter_to_scan(spark, sf001):
    plan = plan_of(jobs.vehicles_in_city(spark, sf001))
    assert "PushedFilters: [IsNotNull(city), EqualTo(city,Cedarholm)]" in plan


@pytest.mark.parametrize(
    "name,unread",
    [
        ("late_arrivals_report", "odometer"),
        ("monthly_transactions_cumulative", "postal_code"),
        ("net_registrations_by_postal_code_quarter", "county"),
    ],
)
def test_feed_reports_read_their_columns_and_hash(spark, sf001, name, unread):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "transaction_type" in plan and unread not in plan
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "count_by_city", "count_by_vehicle", "count_by_postal_vehicle", "count_by_model_year",
        "top_vehicles", "top_vehicle_per_postal_code", "rank_vehicles_in_postal_code",
        "count_rollup_state_county_city", "utility_vehicle_counts", "location_grid_density",
        "odometer_rollbacks", "monthly_transactions_cumulative",
    ],
)
def test_no_python_in_core_reports(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_normalized_city_runs_python_only_after_partial_aggregation(spark, sf001):
    plan = plan_of(jobs.count_by_city_normalized(spark, sf001))
    assert "ArrowEvalPython" in plan
    python_at = plan.index("ArrowEvalPython")
    # The tree prints parents first: the first aggregate over raw rows sits
    # below (after) the Python node.
    assert "HashAggregate" in plan[python_at:]


def test_address_history_is_computed_once(spark, sf0001, monkeypatch):
    computed, history = [], activity.address_history

    def counted(*args, **kwargs):
        computed.append(history(*args, **kwargs))
        return computed[-1]

    monkeypatch.setattr(activity, "address_history", counted)
    table = jobs.registration_history_scd2(spark, sf0001)
    assert len(computed) == 1
    assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in computed[0].schema]
