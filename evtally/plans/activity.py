"""Jobs over the registration transaction feed.

The feed redelivers some transactions (exact copies with the same
``activity_id``) and delivers rows out of order, so every job first keeps
one row per ``activity_id`` and orders a vehicle's transactions by
``transaction_ts`` and then ``activity_id`` (event time, not arrival).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evtally.functions.casts import utc_date
from evtally.operators.quantiles import lower_median
from evtally.operators.sequence import neighbor
from evtally.functions.text import trim_space
from evtally.schema import ACTIVITY_COLUMNS, DEREGISTER, NEW, TRANSFER

EVENT_ORDER = ["transaction_ts", "activity_id"]
ADDRESS = ["postal_code", "city", "county", "state"]

# Oracle statements use this deduplicated feed.
DEDUPED_ACTIVITY_SQL = "SELECT DISTINCT ON (activity_id) * FROM registration_activity ORDER BY activity_id, received_ts"


def _over_feed(body: str) -> str:
    return f"WITH feed AS ({DEDUPED_ACTIVITY_SQL})\n{body}"


def distinct_transactions(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``activity_id``, with the given columns (all by default).

    Redeliveries are copies, so distinct rows are distinct transactions.  The
    aggregate is partial: a transaction redelivered many times costs one row
    per task, and only the named columns are read.
    """
    wanted = ACTIVITY_COLUMNS if columns is None else ["activity_id", *columns]
    return feed.select(*wanted).distinct()


def _once(feed: DataFrame, deduplicated: bool) -> DataFrame:
    """The feed with one row per transaction; ``deduplicated`` says the
    caller already passes such a table (e.g. the stored ingest table)."""
    return feed if deduplicated else distinct_transactions(feed)


def odometer_rollbacks(feed: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Transactions whose odometer is below the vehicle's previous reading."""
    readings = _once(feed, deduplicated).where(F.col("odometer").isNotNull())
    with_prev = neighbor(
        readings, ["dol_vehicle_id"], EVENT_ORDER, ["activity_id", "odometer"], "previous", "prev"
    )
    drops = with_prev.where(F.col("odometer") < F.col("prev.odometer"))
    return drops.select(
        "activity_id",
        "dol_vehicle_id",
        "transaction_ts",
        "odometer",
        F.col("prev.activity_id").alias("previous_activity_id"),
        F.col("prev.odometer").alias("previous_odometer"),
        (F.col("prev.odometer") - F.col("odometer")).alias("drop"),
    )


ODOMETER_ROLLBACKS_SQL = _over_feed(
    "SELECT activity_id, dol_vehicle_id, transaction_ts, odometer, previous_activity_id, "
    "previous_odometer, previous_odometer - odometer AS drop FROM ("
    "SELECT *, lag(activity_id) OVER w AS previous_activity_id, lag(odometer) OVER w AS previous_odometer "
    "FROM feed WHERE odometer IS NOT NULL "
    "WINDOW w AS (PARTITION BY dol_vehicle_id ORDER BY transaction_ts, activity_id)) "
    "WHERE odometer < previous_odometer"
)


def ownership_durations(feed: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Days between consecutive ownership starts (new registration or
    transfer) of each vehicle."""
    owners = _once(feed, deduplicated).where(F.col("transaction_type").isin(NEW, TRANSFER))
    with_next = neighbor(
        owners, ["dol_vehicle_id"], EVENT_ORDER, ["activity_id", "transaction_ts"], "next", "nxt"
    )
    held = with_next.where(F.col("nxt").isNotNull())
    seconds = F.unix_micros(F.col("nxt.transaction_ts")) - F.unix_micros(F.col("transaction_ts"))
    return held.select(
        "dol_vehicle_id",
        "activity_id",
        F.col("nxt.activity_id").alias("next_activity_id"),
        (seconds / F.lit(86_400_000_000.0)).alias("held_days"),
    )


OWNERSHIP_DURATIONS_SQL = _over_feed(
    "SELECT dol_vehicle_id, activity_id, next_activity_id, "
    "(epoch_us(next_ts) - epoch_us(transaction_ts)) / 86400000000.0 AS held_days FROM ("
    "SELECT *, lead(activity_id) OVER w AS next_activity_id, lead(transaction_ts) OVER w AS next_ts "
    "FROM feed WHERE transaction_type IN ('NEW', 'TRANSFER') "
    "WINDOW w AS (PARTITION BY dol_vehicle_id ORDER BY transaction_ts, activity_id)) "
    "WHERE next_activity_id IS NOT NULL"
)

DELAY_BANDS = [("under_1h", 3600), ("under_1d", 86400), ("under_7d", 7 * 86400), ("under_30d", 30 * 86400)]


def late_arrivals(feed: DataFrame) -> DataFrame:
    """How late transactions arrive, per type and delay band."""
    rows = distinct_transactions(feed, ["transaction_type", "transaction_ts", "received_ts"])
    delay_us = F.unix_micros("received_ts") - F.unix_micros("transaction_ts")
    band = F.lit("later")
    for label, seconds in reversed(DELAY_BANDS):
        band = F.when(delay_us < F.lit(seconds * 1_000_000), F.lit(label)).otherwise(band)
    banded = rows.select("transaction_type", band.alias("band"), delay_us.alias("_d"))
    return banded.groupBy("transaction_type", "band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.floor(F.max("_d") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


LATE_ARRIVALS_SQL = _over_feed(
    "SELECT transaction_type, band, COUNT(*) AS rows, floor(MAX(d) / 1000000)::BIGINT AS max_delay_seconds "
    "FROM (SELECT transaction_type, epoch_us(received_ts) - epoch_us(transaction_ts) AS d, "
    "CASE WHEN epoch_us(received_ts) - epoch_us(transaction_ts) < 3600000000 THEN 'under_1h' "
    "WHEN epoch_us(received_ts) - epoch_us(transaction_ts) < 86400000000 THEN 'under_1d' "
    "WHEN epoch_us(received_ts) - epoch_us(transaction_ts) < 604800000000 THEN 'under_7d' "
    "WHEN epoch_us(received_ts) - epoch_us(transaction_ts) < 2592000000000 THEN 'under_30d' "
    "ELSE 'later' END AS band FROM feed) GROUP BY transaction_type, band"
)


def monthly_registrations_cumulative(feed: DataFrame) -> DataFrame:
    """New registrations and deregistrations per county and UTC month, with
    the running net total per county.  The running sum is a window over the
    monthly counts, a few dozen rows per county."""
    changes = feed.where(F.col("transaction_type").isin(NEW, DEREGISTER))
    rows = distinct_transactions(changes, ["county", "transaction_type", "transaction_ts"])
    month = F.trunc(utc_date(F.col("transaction_ts")), "month")
    monthly = rows.groupBy("county", month.alias("month")).agg(
        F.count(F.when(F.col("transaction_type") == NEW, 1)).alias("new"),
        F.count(F.when(F.col("transaction_type") == DEREGISTER, 1)).alias("deregistered"),
    )
    w = Window.partitionBy("county").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn(
        "net_cumulative", F.sum(F.col("new") - F.col("deregistered")).over(w).cast("bigint")
    )


MONTHLY_REGISTRATIONS_CUMULATIVE_SQL = _over_feed(
    "SELECT county, month, new, deregistered, "
    "SUM(new - deregistered) OVER (PARTITION BY county ORDER BY month)::BIGINT AS net_cumulative FROM ("
    "SELECT county, CAST(date_trunc('month', CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month, "
    "COUNT(*) FILTER (WHERE transaction_type = 'NEW') AS new, "
    "COUNT(*) FILTER (WHERE transaction_type = 'DEREGISTER') AS deregistered "
    "FROM feed WHERE transaction_type IN ('NEW', 'DEREGISTER') GROUP BY ALL)"
)


def current_state(feed: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Each vehicle's last transaction (greatest event time, then id) and
    its transaction count; vehicles whose last transaction deregistered them
    are left out.  ``max_by`` is a partial aggregate, so no vehicle's rows
    are ever gathered in one place."""
    rows = _once(feed, deduplicated)
    keep = ["activity_id", "transaction_type", "transaction_ts", *ADDRESS, "location"]
    last = rows.groupBy("dol_vehicle_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in keep]), F.struct(*[F.col(c) for c in EVENT_ORDER])).alias("_last"),
        F.count(F.lit(1)).alias("transaction_count"),
    )
    flat = last.select("dol_vehicle_id", *[F.col(f"_last.{c}").alias(c) for c in keep], "transaction_count")
    return flat.where(F.col("transaction_type") != DEREGISTER)


CURRENT_STATE_SQL = _over_feed(
    "SELECT dol_vehicle_id, activity_id, transaction_type, transaction_ts, postal_code, city, county, "
    "state, location, transaction_count FROM (SELECT *, COUNT(*) OVER (PARTITION BY dol_vehicle_id) "
    "AS transaction_count, ROW_NUMBER() OVER (PARTITION BY dol_vehicle_id ORDER BY transaction_ts DESC, "
    "activity_id DESC) AS rn FROM feed) WHERE rn = 1 AND transaction_type <> 'DEREGISTER'"
)


def address_history(feed: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One row per address version of each vehicle: a version starts at the
    first transaction and wherever the address (postal code, city, county,
    state; NULL equal to NULL) differs from the previous transaction's.
    ``valid_to`` is the next version's start; the last version is current
    unless the vehicle's last transaction deregistered it."""
    rows = _once(feed, deduplicated)
    with_prev = neighbor(rows, ["dol_vehicle_id"], EVENT_ORDER, ADDRESS, "previous", "prev")
    changed = F.col("prev").isNull()
    for c in ADDRESS:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"prev.{c}"))
    starts = with_prev.where(changed).select("dol_vehicle_id", "activity_id", "transaction_ts", *ADDRESS)
    with_next = neighbor(starts, ["dol_vehicle_id"], EVENT_ORDER, ["transaction_ts"], "next", "nxt")
    last_type = rows.groupBy("dol_vehicle_id").agg(
        F.max_by("transaction_type", F.struct(*[F.col(c) for c in EVENT_ORDER])).alias("_last_type")
    )
    versions = with_next.join(last_type, "dol_vehicle_id")
    valid_to = F.col("nxt.transaction_ts")
    return versions.select(
        "dol_vehicle_id",
        *ADDRESS,
        F.col("transaction_ts").alias("valid_from"),
        valid_to.alias("valid_to"),
        (valid_to.isNull() & (F.col("_last_type") != DEREGISTER)).alias("is_current"),
    )


ADDRESS_HISTORY_SQL = _over_feed(
    "SELECT dol_vehicle_id, postal_code, city, county, state, transaction_ts AS valid_from, "
    "lead(transaction_ts) OVER (PARTITION BY dol_vehicle_id ORDER BY transaction_ts, activity_id) AS valid_to, "
    "(lead(transaction_ts) OVER (PARTITION BY dol_vehicle_id ORDER BY transaction_ts, activity_id) IS NULL "
    " AND last_type <> 'DEREGISTER') AS is_current FROM ("
    "SELECT *, lag(postal_code) OVER w AS p_pc, lag(city) OVER w AS p_city, lag(county) OVER w AS p_county, "
    "lag(state) OVER w AS p_state, lag(activity_id) OVER w AS p_id, "
    "last_value(transaction_type) OVER (PARTITION BY dol_vehicle_id ORDER BY transaction_ts, activity_id "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_type FROM feed "
    "WINDOW w AS (PARTITION BY dol_vehicle_id ORDER BY transaction_ts, activity_id)) "
    "WHERE p_id IS NULL OR postal_code IS DISTINCT FROM p_pc OR city IS DISTINCT FROM p_city "
    "OR county IS DISTINCT FROM p_county OR state IS DISTINCT FROM p_state"
)


def vehicle_makes(typed: DataFrame) -> DataFrame:
    """Each vehicle id with a single make (blanks trimmed) across its
    registration rows; ids with several makes are left out."""
    keyed = typed.where(F.col("make").isNotNull()).select(
        "dol_vehicle_id", trim_space(F.col("make")).alias("make")
    )
    per_id = keyed.groupBy("dol_vehicle_id").agg(F.min("make").alias("_lo"), F.max("make").alias("_hi"))
    return per_id.where(F.col("_lo") == F.col("_hi")).select("dol_vehicle_id", F.col("_lo").alias("make"))


def transfer_price_by_make(feed: DataFrame, typed: DataFrame) -> DataFrame:
    """Number of ownership transfers with a price, and their lower median
    price, per make.  The median is exact and computed without gathering a
    make's prices in one task (see ``evtally.operators.quantiles``)."""
    priced_transfers = feed.where((F.col("transaction_type") == TRANSFER) & F.col("sale_price").isNotNull())
    transfers = distinct_transactions(priced_transfers, ["dol_vehicle_id", "sale_price"])
    priced = transfers.select("dol_vehicle_id", "sale_price").join(vehicle_makes(typed), "dol_vehicle_id")
    medians = lower_median(priced, ["make"], "sale_price")
    return medians.select("make", F.col("n").alias("transfers"), F.col("sale_price").alias("median_price"))


def _typed_and_feed(body: str) -> str:
    from evtally.plans.typed_sql import TYPED_REGISTRATIONS_SQL

    return f"WITH typed AS ({TYPED_REGISTRATIONS_SQL}), feed AS ({DEDUPED_ACTIVITY_SQL})\n{body}"


TRANSFER_PRICE_BY_MAKE_SQL = _typed_and_feed(
    "SELECT make, COUNT(*) AS transfers, quantile_disc(sale_price, 0.5) AS median_price FROM feed "
    "JOIN (SELECT dol_vehicle_id, MIN(trim(make)) AS make FROM typed WHERE make IS NOT NULL "
    "GROUP BY dol_vehicle_id HAVING COUNT(DISTINCT trim(make)) = 1) m USING (dol_vehicle_id) "
    "WHERE transaction_type = 'TRANSFER' AND sale_price IS NOT NULL GROUP BY make"
)


def _relevant(transactions: DataFrame, touched: DataFrame | None):
    """The touched vehicle ids and their transactions (all when ``touched``
    is None)."""
    if touched is None:
        return transactions.select("dol_vehicle_id").distinct(), transactions
    ids = touched.select("dol_vehicle_id").distinct()
    return ids, transactions.join(ids, "dol_vehicle_id", "left_semi")


def refresh_current_state(spark, table: str, transactions: DataFrame, touched: DataFrame | None = None) -> None:
    """Upsert the stored current-state ``table`` for the vehicles in
    ``touched`` (all vehicles when None): their rows are recomputed from
    ``transactions`` (the distinct transactions) and replace the stored
    ones; vehicles now deregistered are deleted.  One atomic switch."""
    from evtally.sources.tables import merge_by_key

    ids, relevant = _relevant(transactions, touched)
    merge_by_key(spark, table, current_state(relevant, deduplicated=True), ids, ["dol_vehicle_id"])


def refresh_address_history(spark, table: str, transactions: DataFrame, touched: DataFrame | None = None) -> None:
    """Merge recomputed address versions of the vehicles in ``touched``
    (all when None) into the stored history ``table``, replacing their
    earlier versions."""
    from evtally.sources.tables import merge_by_key

    ids, relevant = _relevant(transactions, touched)
    merge_by_key(spark, table, address_history(relevant, deduplicated=True), ids, ["dol_vehicle_id"])


def net_registrations_by_postal_code_quarter(feed: DataFrame) -> DataFrame:
    """New registrations, deregistrations and their difference per postal
    code and UTC quarter (first day of the quarter), from the feed with
    redeliveries counted once: where the fleet grows or shrinks."""
    changes = feed.where(F.col("transaction_type").isin(NEW, DEREGISTER))
    rows = distinct_transactions(changes, ["postal_code", "transaction_type", "transaction_ts"])
    quarter = F.trunc(utc_date(F.col("transaction_ts")), "quarter")
    counts = rows.groupBy("postal_code", quarter.alias("quarter")).agg(
        F.count(F.when(F.col("transaction_type") == NEW, 1)).alias("new"),
        F.count(F.when(F.col("transaction_type") == DEREGISTER, 1)).alias("deregistered"),
    )
    return counts.withColumn("net", F.col("new") - F.col("deregistered"))


NET_REGISTRATIONS_BY_POSTAL_CODE_QUARTER_SQL = _over_feed(
    "SELECT postal_code, CAST(date_trunc('quarter', CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS quarter, "
    "COUNT(*) FILTER (WHERE transaction_type = 'NEW') AS new, "
    "COUNT(*) FILTER (WHERE transaction_type = 'DEREGISTER') AS deregistered, "
    "COUNT(*) FILTER (WHERE transaction_type = 'NEW') - COUNT(*) FILTER (WHERE transaction_type = 'DEREGISTER') AS net "
    "FROM feed WHERE transaction_type IN ('NEW', 'DEREGISTER') GROUP BY ALL"
)
