"""Stored tables in the session catalog.

Tables are Parquet data-source tables at an explicit location, so their
rows outlive the session and a later ``create_table`` finds them again.

Replacing a table's contents (merges, deduplication, current-state tables)
never rewrites files in place: the new version is written to a new folder
and the catalog entry is then pointed at it.  Readers see the old version
or the new one, never a half-written mix, and a failed write leaves the
table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evtally.schema import ddl
from evtally.sources.storage import read_note, write_note


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    partition_by: list[str] | None = None,
    buckets: tuple[str, int] | None = None,
) -> None:
    """Create table ``name`` at ``location`` unless it exists.

    ``buckets`` = (column, count) stores rows hash-bucketed by that column,
    so later joins and groupings on it (merges by vehicle id, row
    deduplication) read the table without shuffling it.

    An existing table keeps its rows; files already at ``location`` become
    the table's rows.  If the table's contents were replaced before (see
    :func:`replace_contents`), the newest version recorded at ``location``
    is used, so a new session finds it without a shared metastore.
    """
    location = current_version(spark, location)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    if buckets:
        parts += f" CLUSTERED BY ({buckets[0]}) INTO {int(buckets[1])} BUCKETS"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING parquet{parts} "
        f"LOCATION '{location}'"
    )
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` visible to SQL as the temporary view ``name``."""
    df.createOrReplaceTempView(name)
    return df


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet, optionally one folder per partition value."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def table_schema(spark: SparkSession, name: str) -> T.StructType:
    return spark.table(name).schema


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """The table's column names and types, in order."""
    rows = [(f.name, f.dataType.simpleString()) for f in table_schema(spark, name).fields]
    return spark.createDataFrame(rows, "column_name string, data_type string")


def append(df: DataFrame, name: str) -> None:
    """Append rows to ``name``, binding columns by name.

    The write commits as one job: if any task fails (for example on a value
    that cannot be cast), no file of this append becomes visible.
    """
    spark = df.sparkSession
    columns = table_schema(spark, name).fieldNames()
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"append to {name}: missing column(s) {missing}")
    (
        _by_bucket(df.select(*columns), _bucket_spec(spark, name))
        .write.option("mapreduce.fileoutputcommitter.algorithm.version", "1")
        .insertInto(name)
    )


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def _by_bucket(df: DataFrame, buckets: tuple[list[str], int] | None) -> DataFrame:
    """Rows of one bucket in one task, so that each write adds one file to a bucket,
    not one for every task."""
    return df.repartition(buckets[1], *buckets[0]) if buckets else df


def replace_contents(df: DataFrame, name: str, before_switch: Callable[[str], None] | None = None) -> str:
    """Replace the rows of ``name`` with ``df`` as one atomic switch.

    ``df`` may read the table itself (a merge): it is written in full to a
    new version folder beside the current one (``<location>.v-<id>``), and
    only then does the catalog entry move there.  Earlier versions stay for
    readers that are still on them.  Returns the new location.

    ``before_switch`` gets that location once all rows are there, to write what
    must appear together with them; if it fails, the table stays as it was.
    """
    spark = df.sparkSession
    current = table_location(spark, name).rstrip("/")
    base = current.split(".v-", 1)[0]
    new_location = f"{base}.v-{uuid.uuid4().hex[:12]}"
    columns = table_schema(spark, name).fieldNames()
    partitions = _partition_columns(spark, name)
    bucket_spec = _bucket_spec(spark, name)
    writer = _by_bucket(df.select(*columns), bucket_spec).write.mode("errorifexists")
    if partitions:
        writer = writer.partitionBy(*partitions)
    if bucket_spec:
        # Bucketed files are only written through a catalog table: write one
        # at the new location, then drop its entry (the files stay).
        staging = f"{name}_v{uuid.uuid4().hex[:12]}"
        writer.format("parquet").option("path", new_location).bucketBy(
            bucket_spec[1], *bucket_spec[0]
        ).saveAsTable(staging)
        spark.sql(f"DROP TABLE {staging}")
    else:
        writer.parquet(new_location)
    if before_switch:
        before_switch(new_location)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{new_location}'")
    write_note(spark, f"{base}/{POINTER_FILE}", new_location)
    if partitions:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.catalog.refreshTable(name)
    return new_location


# Numbered files in a table's base folder name its version folders.  Parquet
# readers skip names starting with an underscore.
POINTER_FILE = "_current_version"


def current_version(spark: SparkSession, location: str) -> str:
    """The newest version folder of the table based at ``location``."""
    base = location.rstrip("/").split(".v-", 1)[0]
    return read_note(spark, f"{base}/{POINTER_FILE}") or location


def _bucket_spec(spark: SparkSession, name: str) -> tuple[list[str], int] | None:
    """(bucket columns, bucket count) of a bucketed table, else None."""
    info = {
        r["col_name"]: r["data_type"]
        for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        if r["col_name"] in ("Num Buckets", "Bucket Columns")
    }
    if "Num Buckets" not in info:
        return None
    cols = [c.strip().strip("`") for c in info["Bucket Columns"].strip("[]").split(",")]
    return cols, int(info["Num Buckets"])


def _partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def merge_by_key(spark: SparkSession, name: str, replacement: DataFrame, touched: DataFrame, keys: list[str]) -> str:
    """Replace, in one atomic switch, all stored rows whose ``keys`` appear
    in ``touched`` by ``replacement`` (which may hold fewer rows for them,
    deleting those keys).  Keys match NULL-safely, so a NULL key is a key
    like any other.  Other rows stay.  Rerunning with the same input gives
    the same table."""
    stored = spark.table(name)
    touched_keys = touched.select(*[F.col(k).alias(f"_t_{k}") for k in keys]).distinct()
    cond = [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in keys]
    kept = stored.join(touched_keys, cond, "left_anti")
    return replace_contents(kept.unionByName(replacement.select(*stored.columns)), name)
