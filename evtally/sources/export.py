"""Partitioned Parquet exports of report results.

An export is a folder with one sub-folder per partition value, e.g.
``model_year=2023``; a NULL value goes to Hive's default partition folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evtally.sources.storage import materialize, switch_folder


def export_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` to ``path``, replacing everything there.

    The new export is written in full beside the old one and then takes its
    place, so a failure while computing or writing leaves the old one as it
    is.  The earlier export stays as ``<path>.previous-<id>`` until its owner
    removes it.
    """
    spark = df.sparkSession
    new = f"{path.rstrip('/')}.new-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(new)
    switch_folder(spark, new, path)
    spark.catalog.refreshByPath(path)


def refresh_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Rewrite only the partitions that ``df`` has rows for.

    Dynamic overwrite mode replaces those partition folders and leaves all
    others, files included, as they are.
    """
    ready = materialize(df, "export-stage")
    (
        ready.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its declared schema and column order.

    Passing the schema keeps partition columns at their declared type (they
    would otherwise be inferred from folder names) and lets an export with
    no rows be read.
    """
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(path)
        .select(*[F.col(f.name) for f in schema.fields])
    )
