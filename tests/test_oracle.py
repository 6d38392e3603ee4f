"""Each job with an exact answer against its DuckDB statement.

Both engines read the same raw Parquet tables; rows are compared as
multisets after normalising floats, structs and timestamps.
"""

from __future__ import annotations

import pytest

from evtally import jobs
from evtally.plans import activity, breakdowns, fleets, histories, loading, quality, refresh, reports, snapshots, spatial
from evtally.plans.job import VEHICLE_REPORT_SQL
from evtally.streaming import feeds
from tests.compare import assert_same_rows, rows_of_duckdb, rows_of_spark

CASES = {
    "count_by_city": (jobs.count_by_city, reports.CARS_PER_CITY_SQL),
    "count_by_vehicle": (jobs.count_by_vehicle, reports.CARS_PER_VEHICLE_SQL),
    "count_by_postal_vehicle": (jobs.count_by_postal_vehicle, reports.CARS_PER_POSTAL_VEHICLE_SQL),
    "count_by_model_year": (jobs.count_by_model_year, reports.CARS_PER_MODEL_YEAR_SQL),
    "count_rows": (jobs.count_rows, reports.ROW_COUNT_SQL),
    "top_vehicles": (jobs.top_vehicles, reports.TOP_3_VEHICLES_SQL),
    "top_vehicle_per_postal_code": (jobs.top_vehicle_per_postal_code, reports.TOP_VEHICLE_PER_POSTAL_CODE_SQL),
    "rank_vehicles_in_postal_code": (jobs.rank_vehicles_in_postal_code, reports.RANKED_VEHICLES_IN_POSTAL_CODE_SQL),
    "top_vehicles_per_city": (jobs.top_vehicles_per_city, reports.TOP_3_VEHICLES_PER_CITY_SQL),
    "top_vehicle_per_county": (jobs.top_vehicle_per_county, reports.TOP_VEHICLE_PER_COUNTY_SQL),
    "vehicles_in_city": (jobs.vehicles_in_city, reports.VEHICLES_IN_CEDARHOLM_SQL),
    "rollup": (jobs.count_rollup_state_county_city, breakdowns.ROLLUP_STATE_COUNTY_CITY_SQL),
    "ev_share": (jobs.ev_type_share_by_postal_code, breakdowns.EV_TYPE_SHARE_BY_POSTAL_CODE_SQL),
    "utilities": (jobs.utility_vehicle_counts, breakdowns.UTILITY_VEHICLE_COUNTS_SQL),
    "range_stats": (jobs.range_stats_by_make_model, breakdowns.RANGE_STATS_BY_MAKE_MODEL_SQL),
    "year_over_year": (jobs.year_over_year_by_make, breakdowns.YEAR_OVER_YEAR_BY_MAKE_SQL),
    "districts": (jobs.count_by_legislative_district, breakdowns.COUNT_BY_LEGISLATIVE_DISTRICT_SQL),
    "distinct_counts": (jobs.distinct_vehicle_count, breakdowns.DISTINCT_VEHICLE_COUNT_SQL),
    "duplicate_ids": (jobs.duplicate_vehicle_ids, breakdowns.DUPLICATE_VEHICLE_IDS_SQL),
    "normalized_city": (jobs.count_by_city_normalized, breakdowns.CARS_PER_NORMALIZED_CITY_SQL),
    "postal_city_conflicts": (jobs.postal_code_city_conflicts, breakdowns.POSTAL_CODE_CITY_CONFLICTS_SQL),
    "wmi_conflicts": (jobs.vin_prefix_make_conflicts, breakdowns.VIN_PREFIX_MAKE_CONFLICTS_SQL),
    "grid": (jobs.location_grid_density, spatial.GRID_DENSITY_SQL),
    "near_point": (jobs.vehicles_near_point, spatial.VEHICLES_NEAR_POINT_SQL),
    "centroids": (jobs.postal_code_centroids, spatial.POSTAL_CODE_CENTROIDS_SQL),
    "outliers": (jobs.location_outliers, spatial.LOCATION_OUTLIERS_SQL),
    "odometer": (jobs.odometer_rollbacks, activity.ODOMETER_ROLLBACKS_SQL),
    "ownership": (jobs.ownership_durations, activity.OWNERSHIP_DURATIONS_SQL),
    "late": (jobs.late_arrivals_report, activity.LATE_ARRIVALS_SQL),
    "monthly": (jobs.monthly_transactions_cumulative, activity.MONTHLY_REGISTRATIONS_CUMULATIVE_SQL),
    "transfer_price": (jobs.transfer_price_by_make, activity.TRANSFER_PRICE_BY_MAKE_SQL),
    "current_state": (jobs.apply_activity_current_state, activity.CURRENT_STATE_SQL),
    "history": (jobs.registration_history_scd2, activity.ADDRESS_HISTORY_SQL),
    "conflicts": (jobs.reconcile_snapshot_with_feed, histories.SNAPSHOT_CONFLICTS_SQL),
    "vehicle_histories": (jobs.vehicle_history_report, histories.VEHICLE_HISTORIES_SQL),
    "fleet_sizes": (jobs.fleet_size_history_by_county, fleets.FLEET_SIZES_SQL),
    "county_moves": (jobs.county_moves_by_month, fleets.COUNTY_MOVES_SQL),
    "refreshed_reports": (jobs.refresh_vehicle_report, refresh.REFRESHED_REPORTS_SQL),
    "snapshot_diff": (jobs.snapshot_diff, snapshots.SNAPSHOT_DIFF_SQL),
    "upsert": (jobs.upsert_snapshot_updates, snapshots.UPSERT_SNAPSHOT_SQL),
    "vehicle_report": (jobs.vehicle_report, VEHICLE_REPORT_SQL),
    "parse_location": (jobs.parse_vehicle_location, reports.LOCATION_PARSES_SQL),
    "column_profile": (jobs.column_quality_profile, quality.COLUMN_PROFILE_SQL),
    "quarantine": (jobs.validate_and_quarantine, quality.QUARANTINED_ROWS_SQL),
    "load_bulk": (jobs.load_csv_bulk, loading.BULK_LOADED_SQL),
    "load_staged": (jobs.load_csv_via_parquet, loading.STAGED_LOADED_SQL),
    "load_two_files": (jobs.load_additional_file, loading.BOTH_SNAPSHOTS_LOADED_SQL),
    "dedupe": (jobs.dedupe_registrations, loading.DISTINCT_LOADED_SQL),
    "export_year_counts": (jobs.export_year_counts, reports.CARS_PER_MODEL_YEAR_SQL),
    "incremental_export": (jobs.incremental_year_counts_export, loading.YEAR_COUNTS_BOTH_SNAPSHOTS_SQL),
    "folder_load": (jobs.idempotent_file_load, loading.BOTH_SNAPSHOTS_LOADED_SQL),
    "stream_load": (jobs.streaming_registration_load, loading.BOTH_SNAPSHOTS_LOADED_SQL),
    "stream_city_counts": (jobs.streaming_city_counts, reports.CARS_PER_CITY_SQL),
    "stream_ingest": (jobs.activity_stream_ingest, feeds.INGESTED_ACTIVITY_SQL),
    "stream_daily_counts": (jobs.activity_daily_counts, feeds.DAILY_ACTIVITY_COUNTS_SQL),
    "adhoc_example": (jobs.adhoc_sql, reports.CARS_PER_POSTAL_VEHICLE_SQL),
    "utility_areas": (jobs.utility_service_areas, breakdowns.UTILITY_SERVICE_AREAS_SQL),
    "net_by_quarter": (jobs.net_registrations_by_postal_code_quarter, activity.NET_REGISTRATIONS_BY_POSTAL_CODE_QUARTER_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_matches_duckdb(spark, case, folder_name):
    from tests.conftest import data_root
    import os

    folder = os.path.join(data_root(), folder_name)
    job, sql = CASES[case]
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duckdb(sql, folder))
