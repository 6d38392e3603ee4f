"""Readers for raw registration exports.

A raw export is the office's comma-separated file: a header row and 17 text
fields per row.  The same rows may also arrive as a Parquet file of text
columns.  Either way the reader returns the 17 raw columns, all strings,
bound by header name: columns may come in any order, extra columns are
ignored, a missing location column reads as NULL, and any other missing
column is an error.  Nothing is trimmed, cast or inferred here.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evtally.schema import LOCATION_COLUMN, RAW_COLUMNS, SOURCE_HEADER
from evtally.sources.storage import first_line

CSV_OPTIONS = {
    "header": "true",
    # A doubled quote inside a quoted field is a literal quote.
    "escape": '"',
    "inferSchema": "false",
    # Values may hold line breaks.  Files are then read whole, one task each.
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: Most rows in one file of an export, some 100 MB, as one task reads a file whole.
FILE_ROWS = 250_000


def bind_by_name(df: DataFrame, source: str, extra: Sequence = ()) -> DataFrame:
    """Select the 17 raw columns by name, accepting the export's header
    names or the package's column names."""
    present = {}
    for col in df.columns:
        name = SOURCE_HEADER.get(col, col)
        if name in RAW_COLUMNS and name not in present:
            present[name] = col
    missing = [c for c in RAW_COLUMNS if c not in present and c != LOCATION_COLUMN]
    if missing:
        raise ValueError(f"{source}: missing required column(s): {', '.join(missing)}")
    cols = []
    for name in RAW_COLUMNS:
        if name in present:
            cols.append(F.col(f"`{present[name]}`").cast("string").alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return df.select(*cols, *extra)


def read_raw_csv(
    spark: SparkSession, paths: str | Sequence[str], multi_line: bool = True, **options: str
) -> DataFrame:
    """Raw rows of one or more CSV exports (files, folders or globs).

    Every field is read as text.  An empty field is read as NULL by Spark's
    CSV reader; other text, including ``NA`` or ``NULL``, is kept.  Set
    ``multi_line`` to false for exports whose values are known to hold no line
    breaks: large files are then split across tasks.
    """
    opts = dict(CSV_OPTIONS, multiLine=str(multi_line).lower(), **options)
    path_list = [paths] if isinstance(paths, str) else list(paths)
    return bind_csv_files(spark, path_list, opts)


def bind_csv_files(spark: SparkSession, paths: Sequence[str], options: dict[str, str], extra: Sequence = ()) -> DataFrame:
    """The raw columns of CSV files, each file bound by its own header.

    Spark takes the columns of one file for all it reads together, so files
    are read in groups of equal headers.  Only the first lines reach the
    session; files without one are empty and add nothing.
    """
    jvm = spark.sparkContext._jvm
    listed = spark.read.text(list(paths)).inputFiles()
    files = sorted(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)).toString() for f in listed)
    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        for path, header in zip(files, pool.map(lambda f: first_line(spark, f), files)):
            if header:
                groups.setdefault(header, []).append(path)
    if not groups:
        return bind_by_name(spark.read.options(**options).csv(list(paths)), ", ".join(paths), extra)
    frames = [bind_by_name(spark.read.options(**options).csv(g), ", ".join(g), extra) for g in groups.values()]
    return reduce(DataFrame.unionByName, frames)


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """A CSV export with column types inferred from the data (an extra pass
    over the file).  Inference turns postal codes such as ``01234`` into
    numbers and loses the zero, so loads never use it; it is kept for
    exploring unfamiliar files."""
    path_list = [paths] if isinstance(paths, str) else list(paths)
    opts = dict(CSV_OPTIONS, inferSchema="true")
    return spark.read.options(**opts).csv(path_list)


def read_raw_parquet(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw rows of one or more Parquet exports whose columns are text."""
    path_list = [paths] if isinstance(paths, str) else list(paths)
    return bind_by_name(spark.read.parquet(*path_list), ", ".join(path_list))


def read_raw_parquet_with_position(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw Parquet rows plus ``_file`` (file name) and ``_row`` (row index in
    the file), a position that does not depend on how files are split."""
    path_list = [paths] if isinstance(paths, str) else list(paths)
    position = [
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    ]
    return bind_by_name(spark.read.parquet(*path_list), ", ".join(path_list), position)


def read_raw(
    spark: SparkSession, paths: str | Sequence[str], fmt: str | None = None, multi_line: bool = True
) -> DataFrame:
    """Raw rows of an export in ``fmt`` ('csv' or 'parquet'); by default the
    format follows the first path's extension, CSV otherwise.  ``multi_line``
    is that of :func:`read_raw_csv`."""
    first = paths if isinstance(paths, str) else paths[0]
    fmt = fmt or ("parquet" if first.rstrip("/").endswith(".parquet") else "csv")
    if fmt == "csv":
        return read_raw_csv(spark, paths, multi_line)
    if fmt == "parquet":
        return read_raw_parquet(spark, paths)
    raise ValueError(f"unsupported raw format: {fmt!r}")


def write_raw_csv(raw: DataFrame, path: str, source_header: bool = True) -> None:
    """Write raw rows as a CSV export with a header, quoting as the reader
    expects.  ``source_header`` writes the export's original header names.
    Large exports get several files, each with the header."""
    names = {v: k for k, v in SOURCE_HEADER.items()}
    out = raw.select(
        *[F.col(c).alias(names[c] if source_header else c) for c in RAW_COLUMNS]
    )
    (
        out.write.mode("errorifexists")
        .option("maxRecordsPerFile", FILE_ROWS)
        .option("header", "true")
        .option("escape", '"')
        # Quotes keep line breaks of any kind inside a value.
        .option("quoteAll", "true")
        .option("emptyValue", "")
        # Spark's writer trims blanks by default; exports keep them.
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )

