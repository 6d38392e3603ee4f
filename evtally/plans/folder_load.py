"""Restart-safe loading of a folder of raw exports.

Each file's rows go to their own partition of the typed table (named by a
hash of the file's path), written with dynamic partition overwrite, and a
manifest records every committed file.  A run loads only files missing
from the manifest.  If a run stops after writing a file's partition but
before recording it, the next run rewrites that same partition, so a file
is never loaded twice and never half-loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evtally.operators.conform import to_typed
from evtally.schema import TYPED_COLUMNS, TYPED_SCHEMA
from evtally.sources.raw import CSV_OPTIONS, bind_by_name, bind_csv_files
from evtally.sources.storage import ROW_GROUP_BYTES, list_files, path_exists

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: Source files whose rows one task writes side by side, without sorting them by file.
#: Each holds a row group in memory.
SIDE_BY_SIDE = 16

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def _source_id(path_col):
    return F.substring(F.sha2(path_col, 256), 1, 20)


def committed_files(spark: SparkSession, manifest: str) -> set[str]:
    """Files recorded as loaded (the manifest holds one row per file)."""
    if not path_exists(spark, manifest):
        return set()
    rows = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest).select("source_file").collect()
    return {r["source_file"] for r in rows}


def load_folder(
    spark: SparkSession,
    folder: str,
    table_path: str,
    manifest: str,
    glob: str = "*",
    fmt: str = "parquet",
) -> DataFrame:
    """Load every raw export in ``folder`` matching ``glob`` that is not yet
    in the manifest, then return the table's rows (17 typed columns)."""
    files = list_files(spark, folder, glob)
    committed = committed_files(spark, manifest)
    pending = [f for f in files if f not in committed]
    if pending:
        tagged = _tag_source(spark, pending, fmt)
        typed = to_typed(tagged, "lenient", keep=("source_id",), check="row")
        _write_by_source(typed, table_path)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        records = spark.createDataFrame([(f, now) for f in pending], MANIFEST_SCHEMA)
        records.write.mode("append").parquet(manifest)
    return read_loaded(spark, table_path)


def _write_by_source(typed: DataFrame, table_path: str) -> None:
    """Replace the partitions of the files that ``typed`` holds."""
    spark = typed.sparkSession
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(SIDE_BY_SIDE))
    try:
        (
            typed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("parquet.block.size", ROW_GROUP_BYTES)
            .partitionBy("source_id")
            .parquet(table_path)
        )
    finally:
        spark.conf.set(OPEN_FILES, before)


def _tag_source(spark: SparkSession, files: list[str], fmt: str) -> DataFrame:
    """Raw rows of ``files`` with the hash of their file's path."""
    source_id = _source_id(F.col("_metadata.file_path")).alias("source_id")
    if fmt == "csv":
        return bind_csv_files(spark, files, CSV_OPTIONS, [source_id])
    return bind_by_name(spark.read.parquet(*files), ", ".join(files), [source_id])


def read_loaded(spark: SparkSession, table_path: str) -> DataFrame:
    """The table's typed rows, without the partition column."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], TYPED_SCHEMA)
    schema = T.StructType(TYPED_SCHEMA.fields + [T.StructField("source_id", T.StringType())])
    return spark.read.schema(schema).parquet(table_path).select(*TYPED_COLUMNS)
