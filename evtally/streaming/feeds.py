"""Structured Streaming jobs over arriving files.

Every job reads a folder as a file stream with a fixed schema (no
inference), keeps its progress in a checkpoint folder, and can be stopped
and started again at any point: the file source remembers which files it
has read, and the sinks commit each micro-batch exactly once.

``run_until_caught_up`` processes everything available and stops, which
is how scheduled runs use these jobs; a long-running deployment would pass
a processing-time trigger instead.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evtally.functions.casts import utc_date
from evtally.operators.conform import to_typed
from evtally.schema import ACTIVITY_SCHEMA, RAW_SCHEMA, SOURCE_HEADER
from evtally.sources.tables import merge_by_key

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the rows of files arriving in ``folder``, oldest first.

    ``glob`` selects the exports by name.  Each is a file, or a folder that holds
    its rows in several files.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        reader = reader.option("header", "true").option("escape", '"').option("enforceSchema", "false")
    if not glob:
        return reader.load(folder)
    if not set(glob) & set("*?[{"):
        glob = f"{{{glob}}}"  # a path without a pattern must be a folder
    return reader.load(f"{folder.rstrip('/')}/{glob}")


def raw_registration_stream(spark: SparkSession, folder: str, fmt: str = "parquet", **kwargs) -> DataFrame:
    """Raw registration rows from arriving exports.  CSV exports must carry
    the export's header, which is checked against the fixed schema."""
    if fmt == "csv":
        from pyspark.sql import types as T

        schema = T.StructType([T.StructField(h, T.StringType()) for h in SOURCE_HEADER])
        stream = read_file_stream(spark, folder, schema, "csv", **kwargs)
        return stream.select(*[F.col(f"`{h}`").alias(n) for h, n in SOURCE_HEADER.items()])
    return read_file_stream(spark, folder, RAW_SCHEMA, fmt, **kwargs)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, surfacing its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def _state_store(spark: SparkSession):
    """Start queries with the RocksDB state store (state on local disk,
    snapshots in the checkpoint on shared storage) unless the session
    already chose a provider.  The choice is recorded in each query's
    checkpoint, so the session setting is restored once the query started."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if current not in (None, default):
        yield
        return
    spark.conf.set(key, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if current is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, current)


def ingest_activity(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest the transaction feed into the Parquet table at ``sink``, one
    row per ``activity_id`` however late a redelivery arrives.

    Deduplication keeps every seen id in the streaming state store, so a
    redelivery months later is still recognised and no first delivery is
    taken for late.  The file sink's commit log makes
    each micro-batch's output appear exactly once.  Returns the sink table
    as readers see it.
    """
    stream = read_file_stream(spark, source, ACTIVITY_SCHEMA, "parquet", glob, max_files_per_trigger)
    deduped = stream.dropDuplicates(["activity_id"])
    with _state_store(spark):
        query = (
            deduped.writeStream.format("parquet")
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start(sink)
        )
    run_until_caught_up(query)
    return spark.read.schema(ACTIVITY_SCHEMA).parquet(sink)


def load_registration_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Convert raw exports arriving in ``source`` (bulk-load rules) and
    append them to the typed Parquet table at ``sink``.  A file is loaded
    once, also across restarts; every row of it is kept."""
    raw = raw_registration_stream(
        spark, source, fmt, glob=glob, max_files_per_trigger=max_files_per_trigger
    )
    query = (
        to_typed(raw, "lenient", check="row")
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    run_until_caught_up(query)
    from evtally.schema import TYPED_SCHEMA

    return spark.read.schema(TYPED_SCHEMA).parquet(sink)


def running_city_counts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep cars per city (exact text, NULL a city) in the stored ``table``
    while exports arrive.

    The running counts live in the streaming state; each micro-batch emits
    the cities it changed (update mode) and merges them into ``table`` by
    city, so replaying a batch after a failure writes the same values.
    """
    raw = raw_registration_stream(
        spark, source, fmt, glob=glob, max_files_per_trigger=max_files_per_trigger
    )
    counts = to_typed(raw, "lenient").groupBy("city").agg(F.count(F.lit(1)).alias("electric_car_count"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(batch.sparkSession, table, batch, batch, ["city"])

    with _state_store(spark):
        query = (
            counts.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(merge)
            .trigger(availableNow=True)
            .start()
        )
    run_until_caught_up(query)
    # The micro-batches moved the table to new versions from the stream's
    # own session; drop this session's cached view of it.
    spark.catalog.refreshTable(table)
    return spark.table(table)


def daily_activity_counts(
    spark: SparkSession,
    source: str,
    rows_path: str,
    counts_path: str,
    checkpoint: str,
    max_delay: dt.timedelta = dt.timedelta(days=7),
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Transactions and distinct vehicles per UTC day and type, by event
    time, counting a transaction only if it arrived within ``max_delay``.

    The stream itself keeps no state: a row counts or not by its own two
    timestamps, so a day's counts are final once ``max_delay`` has passed
    after it, whatever order files arrive in.  Redeliveries are absorbed by
    counting distinct ids.  Each micro-batch appends its rows under ``rows_path`` (one partition per
    month and batch, overwritten if the batch is replayed) and recounts only
    the months it touched into ``counts_path`` (one partition per month).
    Returns the counts.
    """
    delay_us = int(max_delay.total_seconds() * 1_000_000)
    stream = read_file_stream(spark, source, ACTIVITY_SCHEMA, "parquet", glob, max_files_per_trigger)
    on_time = stream.where(
        F.unix_micros("received_ts") - F.unix_micros("transaction_ts") <= F.lit(delay_us)
    )
    rows = on_time.select(
        "activity_id", "dol_vehicle_id", "transaction_type", utc_date(F.col("transaction_ts")).alias("day")
    )

    def recount(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        tagged = batch.withColumn("month", F.trunc("day", "month")).withColumn("batch_id", F.lit(batch_id))
        (
            tagged.repartition("month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month", "batch_id")
            .parquet(rows_path)
        )
        # The distinct months of one batch: bounded by the feed's time span.
        months = [r["month"] for r in tagged.select("month").distinct().collect()]
        if not months:
            return
        stored = session.read.parquet(rows_path).where(F.col("month").isin(months))
        counts = stored.groupBy("month", "day", "transaction_type").agg(
            F.countDistinct("activity_id").alias("transactions"),
            F.countDistinct("dol_vehicle_id").alias("vehicles"),
        )
        (
            counts.repartition("month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month")
            .parquet(counts_path)
        )

    query = (
        rows.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(recount)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("day", T.DateType()),
            T.StructField("transaction_type", T.StringType()),
            T.StructField("transactions", T.LongType()),
            T.StructField("vehicles", T.LongType()),
            T.StructField("month", T.DateType()),
        ]
    )
    return spark.read.schema(schema).parquet(counts_path).select("day", "transaction_type", "transactions", "vehicles")


# Oracle statements (DuckDB) for the streaming jobs' final results.
INGESTED_ACTIVITY_SQL = "SELECT DISTINCT ON (activity_id) * FROM registration_activity"

DAILY_ACTIVITY_COUNTS_SQL = (
    "SELECT CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) AS day, transaction_type, "
    "COUNT(DISTINCT activity_id) AS transactions, COUNT(DISTINCT dol_vehicle_id) AS vehicles "
    "FROM registration_activity WHERE epoch_us(received_ts) - epoch_us(transaction_ts) <= 604800000000 "
    "GROUP BY ALL"
)
