"""Ad-hoc SQL over the registration tables.

Callers write SQL with double-quoted column names (``"make"``), as in the
office's existing reports.  Spark reads a double-quoted name as a string
literal unless ANSI mode and double-quoted identifiers are both on, so
both are switched on while the statement is parsed and analysed, then
restored.  The result is a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evtally.sources.tables import register_view

_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}


def run_sql(spark: SparkSession, sql_text: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run ``sql_text`` with each DataFrame of ``tables`` visible under its
    key as a temporary view."""
    for name, df in tables.items():
        register_view(df, name)
    previous = {k: spark.conf.get(k, None) for k in _SETTINGS}
    try:
        for k, v in _SETTINGS.items():
            spark.conf.set(k, v)
        return spark.sql(sql_text)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
