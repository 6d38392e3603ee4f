"""The named jobs, each a function of a Spark session and a data folder.

The folder holds the office's exports as Parquet files of the same name:
``registrations.parquet`` (the registration snapshot, 17 text columns),
``registration_updates.parquet`` (a later snapshot in the same layout) and
``registration_activity.parquet`` (the transaction feed).  Jobs that keep
tables or write exports put them in a fresh folder under the shared storage
root (``spark.checkpoint.dir``) and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evtally.operators.conform import to_typed
from evtally.plans import activity, breakdowns, estimates, fleets, histories, loading, models, quality, refresh, reports, snapshots, spatial
from evtally.plans.job import export_year_counts as _export_year_counts
from evtally.plans.job import incremental_year_counts, run_vehicle_report
from evtally.plans.folder_load import load_folder
from evtally.plans.sql import run_sql
from evtally.schema import ACTIVITY_SCHEMA, ADDRESS_HISTORY_SCHEMA
from evtally.sources.raw import read_raw, read_raw_parquet_with_position
from evtally.sources.storage import fresh_folder, fresh_name, materialize
from evtally.sources.tables import create_table, replace_contents
from evtally.streaming import feeds


def registrations_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/registrations.parquet"


def updates_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/registration_updates.parquet"


def activity_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/registration_activity.parquet"


def raw_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, registrations_path(folder), "parquet")


def typed_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot typed as the bulk load types it (lenient locations)."""
    return to_typed(raw_registrations(spark, folder), "lenient")


def typed_updates(spark: SparkSession, folder: str) -> DataFrame:
    return to_typed(read_raw(spark, updates_path(folder), "parquet"), "lenient")


def feed(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction feed with its declared column types."""
    df = spark.read.parquet(activity_path(folder))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ACTIVITY_SCHEMA.fields])


def _new_table(spark: SparkSession, purpose: str) -> tuple[str, str]:
    return fresh_name(purpose), fresh_folder(spark, purpose)


# --- standing reports -------------------------------------------------------

def count_by_city(spark, folder):
    """Cars per city as written (NULL a city), most first."""
    return reports.cars_per_city(typed_registrations(spark, folder))


def count_by_vehicle(spark, folder):
    """Cars per make and model, every pair."""
    return reports.cars_per_vehicle(typed_registrations(spark, folder))


def count_by_postal_vehicle(spark, folder):
    """Cars per postal code, make and model."""
    return reports.cars_per_postal_vehicle(typed_registrations(spark, folder))


def count_by_model_year(spark, folder):
    """Cars per model year (``2021`` and ``2021.0`` are one year)."""
    return reports.cars_per_model_year(typed_registrations(spark, folder))


def count_rows(spark, folder):
    """Row count of the loaded table, to check a load."""
    return reports.row_count(typed_registrations(spark, folder))


def top_vehicles(spark, folder):
    """The three most registered make-and-model pairs."""
    return reports.top_vehicles(typed_registrations(spark, folder), 3)


def top_vehicle_per_postal_code(spark, folder):
    """The most registered pair in each postal code, one row per code."""
    return reports.top_vehicle_per_postal_code(typed_registrations(spark, folder))


def rank_vehicles_in_postal_code(spark, folder):
    """Every pair of a postal code numbered 1, 2, ... by descending count."""
    return reports.ranked_vehicles_in_postal_code(typed_registrations(spark, folder))


def top_vehicles_per_city(spark, folder):
    """The three most registered pairs in each city, ranked."""
    return reports.top_vehicles_per_city(typed_registrations(spark, folder), 3)


def top_vehicle_per_county(spark, folder):
    """The most registered pair in each county."""
    return reports.top_vehicle_per_county(typed_registrations(spark, folder))


def vehicles_in_city(spark, folder, city: str = "Cedarholm"):
    """Registrations of one city.  Equality with a non-empty name does not
    depend on the empty-to-NULL rule, so the filter is applied to the raw
    text, where Parquet can skip row groups without the city."""
    raw = raw_registrations(spark, folder)
    if city != "":
        raw = raw.where(F.col("city") == F.lit(city))
    return reports.vehicles_in_city(to_typed(raw, "lenient"), city)


def parse_vehicle_location(spark, folder):
    """Each raw location under the lenient and strict grammars side by side."""
    return reports.location_parses(raw_registrations(spark, folder))


# --- breakdowns ---------------------------------------------------------------

def count_rollup_state_county_city(spark, folder):
    """Cars per state, county and city with subtotals and a grand total."""
    return breakdowns.rollup_state_county_city(typed_registrations(spark, folder))


def ev_type_share_by_postal_code(spark, folder):
    """Battery-electric and plug-in hybrid cars per postal code and the battery-electric share."""
    return breakdowns.ev_type_share_by_postal_code(typed_registrations(spark, folder))


def utility_vehicle_counts(spark, folder):
    """Cars per electric utility, a row counting once for each utility it lists."""
    return breakdowns.utility_vehicle_counts(typed_registrations(spark, folder))


def range_stats_by_make_model(spark, folder):
    """Researched electric range (min, max, mean) and unknown-range cars per make and model."""
    return breakdowns.range_stats_by_make_model(typed_registrations(spark, folder))


def year_over_year_by_make(spark, folder):
    """Cars per make and model year with the change from the year before."""
    return breakdowns.year_over_year_by_make(typed_registrations(spark, folder))


def count_by_legislative_district(spark, folder):
    """Cars and distinct vehicles per legislative district."""
    return breakdowns.count_by_legislative_district(typed_registrations(spark, folder))


def distinct_vehicle_count(spark, folder):
    """Rows, distinct rows and distinct vehicle ids."""
    return breakdowns.distinct_vehicle_count(typed_registrations(spark, folder))


def duplicate_vehicle_ids(spark, folder):
    """Vehicle ids with two or more distinct rows."""
    return breakdowns.duplicate_vehicle_ids(typed_registrations(spark, folder))


def count_by_city_normalized(spark, folder):
    """Cars per state and city with spelling variants merged."""
    return breakdowns.cars_per_normalized_city(typed_registrations(spark, folder))


def postal_code_city_conflicts(spark, folder):
    """Postal codes written with two or more cities after merging spellings."""
    return breakdowns.postal_code_city_conflicts(typed_registrations(spark, folder))


def utility_service_areas(spark, folder):
    """Cars per electric utility and county."""
    return breakdowns.utility_service_areas(typed_registrations(spark, folder))


def net_registrations_by_postal_code_quarter(spark, folder):
    """New, deregistered and net vehicles per postal code and quarter."""
    return activity.net_registrations_by_postal_code_quarter(feed(spark, folder))


def vin_prefix_make_conflicts(spark, folder):
    """Manufacturer codes (first three VIN characters) seen with several makes."""
    return breakdowns.vin_prefix_make_conflicts(typed_registrations(spark, folder))


# --- snapshot and feed together -------------------------------------------------

def reconcile_snapshot_with_feed(spark, folder):
    """Vehicles on which the snapshot and the transaction feed disagree."""
    return histories.snapshot_conflicts(typed_registrations(spark, folder), feed(spark, folder))


def vehicle_history_report(spark, folder):
    """Every vehicle's description, transactions, last odometer reading and rollbacks."""
    return histories.vehicle_histories(typed_registrations(spark, folder), feed(spark, folder))


# --- locations ----------------------------------------------------------------

def location_grid_density(spark, folder):
    """Cars and vehicles per 0.1-degree grid cell."""
    return spatial.grid_density(typed_registrations(spark, folder), 0.1)


def vehicles_near_point(spark, folder):
    """Cars within 10 km of a point."""
    return spatial.vehicles_near_point(typed_registrations(spark, folder), -122.0, 47.5, 10.0)


def postal_code_centroids(spark, folder):
    """Mean location and car count per postal code."""
    return spatial.postal_code_centroids(typed_registrations(spark, folder))


def location_outliers(spark, folder):
    """Cars more than 50 km from their postal code's median location."""
    return spatial.location_outliers(typed_registrations(spark, folder), 50.0)


def location_clusters(spark, folder):
    """k-means clusters of vehicle locations with centres and car counts."""
    return models.location_clusters(typed_registrations(spark, folder), k=8)


# --- estimates ----------------------------------------------------------------

def approx_distinct_vehicles_by_county(spark, folder):
    """Distinct vehicles per county by HyperLogLog++ (1% standard error)."""
    return estimates.approx_distinct_vehicles_by_county(typed_registrations(spark, folder))


def approx_range_percentiles_by_make(spark, folder):
    """Quartiles of researched range per make from a bounded sketch."""
    return estimates.approx_range_quartiles_by_make(typed_registrations(spark, folder))


def approx_top_postal_codes(spark, folder):
    """The heaviest postal codes in one bounded-memory pass, with upper-bound counts."""
    return estimates.approx_top_postal_codes(typed_registrations(spark, folder), 20)


def stratified_sample_by_make(spark, folder):
    """A reproducible 1% Bernoulli sample, the same fraction in every make."""
    raw = read_raw_parquet_with_position(spark, registrations_path(folder))
    typed = to_typed(raw, "lenient", keep=("_file", "_row"))
    return estimates.stratified_sample_by_make(typed, 0.01, 42)


def impute_electric_range(spark, folder):
    """Predicted range for cars whose range is unknown, from a stored median model."""
    typed = typed_registrations(spark, folder)
    model = models.RangeImputer.fit(typed)
    model_path = fresh_folder(spark, "range-model")
    model.save(model_path)
    return models.RangeImputer.load(spark, model_path).predict(typed)


# --- the transaction feed -------------------------------------------------------

def stored_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The feed with one row per transaction, written once to shared
    storage for jobs that read it several times."""
    return materialize(activity.distinct_transactions(feed(spark, folder)), "transactions")


def odometer_rollbacks(spark, folder):
    """Transactions whose odometer is below the vehicle's previous reading."""
    return activity.odometer_rollbacks(stored_transactions(spark, folder), deduplicated=True)


def ownership_durations(spark, folder):
    """Days between consecutive ownership starts of each vehicle."""
    return activity.ownership_durations(stored_transactions(spark, folder), deduplicated=True)


def late_arrivals_report(spark, folder):
    """Feed rows per transaction type and delay band, with the largest delay."""
    return activity.late_arrivals(feed(spark, folder))


def monthly_transactions_cumulative(spark, folder):
    """New registrations and deregistrations per county and month with running totals."""
    return activity.monthly_registrations_cumulative(feed(spark, folder))


def forecast_new_registrations(spark, folder):
    """New registrations per county: the last three months, as forecast before, and the next three."""
    return fleets.new_registration_forecast(feed(spark, folder))


def fleet_size_history_by_county(spark, folder):
    """Vehicles registered in each county at the end of every month."""
    return fleets.fleet_sizes(feed(spark, folder))


def county_moves_by_month(spark, folder):
    """Moves of vehicles between counties per month."""
    return fleets.county_moves(feed(spark, folder))


def transfer_price_by_make(spark, folder):
    """Ownership transfers with a price and their exact median price per make."""
    return activity.transfer_price_by_make(feed(spark, folder), typed_registrations(spark, folder))


def apply_activity_current_state(spark, folder):
    """Apply the whole feed to a new stored current-state table."""
    name, location = _new_table(spark, "current_state")
    transactions = stored_transactions(spark, folder)
    create_table(spark, name, activity.current_state(transactions, deduplicated=True).schema, location)
    activity.refresh_current_state(spark, name, transactions)
    return spark.table(name)


def registration_history_scd2(spark, folder):
    """Build the address history table from the whole feed by merge."""
    name, location = _new_table(spark, "address_history")
    transactions = stored_transactions(spark, folder)
    create_table(spark, name, ADDRESS_HISTORY_SCHEMA, location)
    activity.refresh_address_history(spark, name, transactions)
    return spark.table(name)


# --- loads and stored tables ------------------------------------------------------

def load_csv_bulk(spark, folder):
    """The bulk load path into a stored typed table."""
    name, location = _new_table(spark, "registrations")
    return loading.load_bulk(spark, registrations_path(folder), name, location, "parquet")


def load_csv_text(spark, folder):
    """The text load path: strict locations, all or nothing (fails on the snapshot)."""
    name, location = _new_table(spark, "registrations")
    return loading.load_text(spark, registrations_path(folder), name, location, "parquet")


def load_csv_via_parquet(spark, folder):
    """The staged load path through a Parquet stage."""
    name, location = _new_table(spark, "registrations")
    return loading.load_staged(spark, registrations_path(folder), name, location, "parquet")


def load_additional_file(spark, folder):
    """Two exports appended in turn to one table."""
    name, location = _new_table(spark, "registrations")
    return loading.load_files_in_turn(
        spark, [registrations_path(folder), updates_path(folder)], name, location, "parquet"
    )


def export_year_counts(spark, folder):
    """Cars per model year written as Parquet partitioned by year, replacing earlier output."""
    name, location = _new_table(spark, "registrations")
    table = loading.load_bulk(spark, registrations_path(folder), name, location, "parquet")
    return _export_year_counts(spark, table, fresh_folder(spark, "year-counts"))


def incremental_year_counts_export(spark, folder):
    """After appending a file, rewrite only the year partitions it touches."""
    name, location = _new_table(spark, "registrations")
    return incremental_year_counts(
        spark, registrations_path(folder), updates_path(folder), name, location,
        fresh_folder(spark, "year-counts"),
    )


def vehicle_report(spark, folder):
    """The whole job: load, three reports, year-count export, answers in one frame."""
    name, location = _new_table(spark, "registrations")
    return run_vehicle_report(
        spark, registrations_path(folder), name, location, fresh_folder(spark, "year-counts"), "parquet"
    )


ADHOC_SQL_EXAMPLE = (
    'SELECT "postal_code", "make", "model", COUNT(*) AS vehicle_count '
    'FROM registrations GROUP BY "postal_code", "make", "model" '
    'ORDER BY vehicle_count DESC, "postal_code", "make", "model"'
)


def adhoc_sql(spark, folder, sql_text: str = ADHOC_SQL_EXAMPLE):
    """A caller's SQL with double-quoted column names over the typed table."""
    return run_sql(spark, sql_text, {"registrations": typed_registrations(spark, folder)})


def validate_and_quarantine(spark, folder):
    """Clean rows to the typed table, bad rows with reasons to a quarantine table."""
    good_name, good_location = _new_table(spark, "registrations")
    bad_name, bad_location = _new_table(spark, "quarantine")
    return quality.quarantine_load(
        spark, raw_registrations(spark, folder), good_name, good_location, bad_name, bad_location
    )


def column_quality_profile(spark, folder):
    """Missing, empty, blank, distinct and invalid values and longest value per raw column."""
    return quality.column_profile(raw_registrations(spark, folder))


def _id_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def dedupe_registrations(spark, folder):
    """The stored table reduced to distinct rows."""
    name, location = _new_table(spark, "registrations")
    loading.load_bulk(spark, registrations_path(folder), name, location, "parquet", _id_buckets(spark))
    replace_contents(breakdowns.distinct_rows(spark.table(name)), name)
    return spark.table(name)


def snapshot_diff(spark, folder):
    """Per vehicle of the later snapshot: new, changed (with columns) or unchanged."""
    return snapshots.snapshot_diff(typed_registrations(spark, folder), typed_updates(spark, folder))


def upsert_snapshot_updates(spark, folder):
    """The later snapshot merged into the stored table by vehicle id."""
    name, location = _new_table(spark, "registrations")
    loading.load_bulk(spark, registrations_path(folder), name, location, "parquet", _id_buckets(spark))
    replace_contents(snapshots.merge_by_id(spark.table(name), typed_updates(spark, folder)), name)
    return spark.table(name)


def refresh_vehicle_report(spark, folder):
    """The later snapshot merged into the stored table, its year counts exported, and
    the four reports with their counts from before."""
    name, location = _new_table(spark, "registrations")
    loading.load_bulk(spark, registrations_path(folder), name, location, "parquet", _id_buckets(spark))
    return refresh.refresh_reports(spark, name, typed_updates(spark, folder))


# --- arriving files and streams ---------------------------------------------------

SNAPSHOT_FILES = "registration{s,_updates}.parquet"


def idempotent_file_load(spark, folder):
    """Load the snapshot and the later snapshot from the data folder into a
    new per-file-partitioned table, recording each file once loaded."""
    base = fresh_folder(spark, "folder-load")
    return load_folder(spark, folder, f"{base}/table", f"{base}/manifest", SNAPSHOT_FILES, "parquet")


def activity_stream_ingest(spark, folder):
    """The feed streamed into a table, one row per transaction, restart-safe."""
    base = fresh_folder(spark, "activity-ingest")
    return feeds.ingest_activity(
        spark, folder, f"{base}/table", f"{base}/checkpoint", glob="registration_activity.parquet"
    )


def streaming_registration_load(spark, folder):
    """Exports streamed into the typed table as they arrive."""
    base = fresh_folder(spark, "registration-stream")
    return feeds.load_registration_stream(
        spark, folder, f"{base}/table", f"{base}/checkpoint", "parquet",
        glob=SNAPSHOT_FILES, max_files_per_trigger=1,
    )


def streaming_city_counts(spark, folder):
    """Running cars per city kept in a stored table while exports stream in."""
    name, location = _new_table(spark, "city_counts")
    create_table(spark, name, reports.cars_per_city(typed_registrations(spark, folder)).schema, location)
    return feeds.running_city_counts(
        spark, folder, name, f"{location}-checkpoint", "parquet", glob="registrations.parquet"
    )


def activity_daily_counts(spark, folder):
    """Transactions and vehicles per UTC day and type from the stream, late rows ignored."""
    base = fresh_folder(spark, "daily-activity")
    return feeds.daily_activity_counts(
        spark, folder, f"{base}/rows", f"{base}/counts", f"{base}/checkpoint",
        glob="registration_activity.parquet",
    )
