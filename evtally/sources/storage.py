"""Where jobs keep their tables, stages and checkpoints.

Everything a job writes goes under the folder the cluster names in
``spark.checkpoint.dir`` (storage every executor shares).  Each run takes a
fresh sub-folder, so concurrent runs never touch each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Row groups of stored stages.  Every writing task holds one in memory.
ROW_GROUP_BYTES = 16 << 20


def storage_root(spark: SparkSession) -> str:
    """The shared folder for this package's tables, stages and checkpoints.

    It is ``spark.checkpoint.dir`` (or the checkpoint folder already set on
    the Spark context).  Only when the session names none does the package
    pick one itself: a folder inside the SQL warehouse, which a cluster
    keeps on shared storage.  The context's checkpoint folder is set to the
    result when it had none, so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if not root:
        root = current
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_evtally"
    if not current:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the storage root for ``purpose``."""
    return f"{storage_root(spark)}/evtally/{purpose}-{uuid.uuid4().hex[:12]}"


def fresh_name(purpose: str) -> str:
    """A new catalog table name for ``purpose``."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> list[str]:
    """Full paths of the data files in ``folder`` matching ``glob``, sorted.

    Only names are listed; hidden and underscore-prefixed entries are skipped.
    """
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    jvm = spark.sparkContext._jvm
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{glob}"))
    out = []
    for st in statuses or []:
        name = st.getPath().getName()
        if name.startswith((".", "_")):
            continue
        out.append(st.getPath().toString())
    return sorted(out)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself in the same run (a stage)."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def _stored(df: DataFrame, path: str, bucketed: tuple[str, str] | None = None) -> DataFrame:
    """``df`` written to ``path`` and read back; ``bucketed`` = (table, column)
    buckets it by that column, under that name in the catalog.

    Its shuffle files are of no more use then, so Spark removes them at once,
    not when the session ends.
    """
    spark = df.sparkSession
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        writer = df.write.mode("errorifexists").option("parquet.block.size", ROW_GROUP_BYTES)
        if bucketed:
            name, column = bucketed
            buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
            writer.format("parquet").option("path", path).bucketBy(buckets, column).saveAsTable(name)
            return spark.table(name)
        writer.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str = "materialized") -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the storage root and
    read it back.

    This cuts the lineage like a reliable checkpoint, survives the loss of
    executors, and computes ``df`` exactly once.
    """
    return _stored(df, fresh_folder(df.sparkSession, purpose))


class Stages:
    """Stored intermediate tables that live until the job no longer reads them.

    ``store`` works like ``materialize``.  ``store_by`` also buckets the rows by
    a column, so that joins on it read them without a shuffle.  ``remove`` deletes
    tables whose successors are stored; leaving the ``with`` block deletes all but
    those handed to ``keep``, also after an error.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: list[tuple[DataFrame, str]] = []
        self._names: dict[str, str] = {}

    def store(self, df: DataFrame, purpose: str) -> DataFrame:
        path = fresh_folder(self._spark, purpose)
        self._paths.append((df, path))
        stored = _stored(df, path)
        self._paths[-1] = stored, path
        return stored

    def store_by(self, df: DataFrame, column: str, purpose: str) -> DataFrame:
        path, name = fresh_folder(self._spark, purpose), fresh_name(purpose)
        self._paths.append((df, path))
        self._names[path] = name
        stored = _stored(df, path, (name, column))
        self._paths[-1] = stored, path
        return stored

    def remove(self, *tables: DataFrame) -> None:
        for held in [x for x in self._paths if any(x[0] is t for t in tables)]:
            if held[1] in self._names:
                self._spark.sql(f"DROP TABLE IF EXISTS {self._names.pop(held[1])}")
            remove_own_folder(self._spark, held[1])
            self._paths.remove(held)

    def keep(self, table: DataFrame) -> DataFrame:
        """Leave ``table`` in place for the job's result to read."""
        self._paths = [x for x in self._paths if x[0] is not table]
        return table

    def __enter__(self) -> Stages:
        return self

    def __exit__(self, *error: object) -> None:
        self.remove(*[table for table, _ in self._paths])


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, compressed or not; None if it is empty."""
    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(jpath)
        plain = stream if codec is None else codec.createInputStream(stream)
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(plain, "UTF-8")).readLine()
    finally:
        stream.close()


def _numbered(spark: SparkSession, prefix: str) -> list[str]:
    """The complete notes of ``write_note`` under ``prefix``, oldest first."""
    fs, pattern = _fs(spark, f"{prefix}-{'[0-9]' * 9}")
    return sorted(st.getPath().toString() for st in fs.globStatus(pattern) or [])


def read_note(spark: SparkSession, prefix: str) -> str | None:
    """The newest note under ``prefix``, or None when there is none."""
    notes = _numbered(spark, prefix)
    return first_line(spark, notes[-1]) if notes else None


def write_note(spark: SparkSession, prefix: str, text: str) -> None:
    """Add a one-line note that readers of ``prefix`` see from now on.

    Each note is a new numbered file, complete before it gets its name, so
    readers find the note before or this one at any moment.
    """
    fs, written = _fs(spark, f"{prefix}.{uuid.uuid4().hex[:12]}.tmp")
    out = fs.create(written, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    while True:
        notes = _numbered(spark, prefix)
        number = int(notes[-1].rsplit("-", 1)[1]) + 1 if notes else 1
        target = f"{prefix}-{number:09d}"
        if not path_exists(spark, target) and fs.rename(written, _fs(spark, target)[1]):
            return


def switch_folder(spark: SparkSession, new: str, path: str) -> None:
    """Put the complete folder ``new`` in the place of ``path``.

    What was there stays beside it as ``<path>.previous-<id>``; if the second
    of the two renames fails, it moves back.
    """
    fs, target = _fs(spark, path)
    earlier = _fs(spark, f"{path.rstrip('/')}.previous-{uuid.uuid4().hex[:12]}")[1] if fs.exists(target) else None
    if earlier is not None and not fs.rename(target, earlier):
        raise OSError(f"{path} can't be moved aside")
    if not fs.rename(_fs(spark, new)[1], target):
        if earlier is not None:
            fs.rename(earlier, target)
        raise OSError(f"{new} can't be moved to {path}")
