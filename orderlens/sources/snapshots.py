"""Versioned output folders with an atomic switch, and the order-line snapshot.

A job writes each refresh into a new version folder ``<root>/v-<millis>-<id>``
and, only after every table of that version is complete, writes a small commit
marker ``<version>/_COMMITTED``.  Readers resolve the newest committed version,
so they see either the previous output or the new one, never a mix, and a run
that stopped part-way leaves an uncommitted version that nobody reads.  Only
the DataFrame reader and writer are used, so this works on any file system
Spark can write.  Superseded versions are kept; removing them is left to the
storage retention policy (a job never deletes output it did not make).
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.measures import month_label
from orderlens.session import new_run_id

MARKER = "_COMMITTED"
#: The order-line snapshot is mostly text that repeats from line to line: its files are about a quarter smaller than with Parquet's usual codec.
LINE_FILES = {"compression": "zstd"}
_MARKER_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("created_ms", T.LongType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
    ]
)


@dataclass(frozen=True)
class Version:
    root: str
    name: str
    created_ms: int

    @property
    def path(self) -> str:
        return f"{self.root.rstrip('/')}/{self.name}"

    def table_path(self, table: str) -> str:
        return f"{self.path}/{table}"


def new_version(root: str) -> Version:
    now = int(time.time() * 1000)
    return Version(root, f"v-{now:015d}-{new_run_id()}", now)


def commit(spark: SparkSession, version: Version, tables: list[str]) -> None:
    """Mark ``version`` complete; from now on readers resolve to it and count its age."""
    marker = spark.range(1).select(
        F.lit(version.name).alias("version"),
        F.lit(int(time.time() * 1000)).cast("long").alias("created_ms"),
        F.array(*[F.lit(t) for t in tables]).cast("array<string>").alias("tables"),
    )
    marker.write.mode("errorifexists").json(f"{version.path}/{MARKER}")


def latest_committed(spark: SparkSession, root: str) -> Version | None:
    """The newest committed version under ``root``, or ``None``."""
    try:
        markers = spark.read.schema(_MARKER_SCHEMA).json(f"{root.rstrip('/')}/v-*/{MARKER}")
        row = markers.orderBy(F.col("created_ms").desc(), F.col("version").desc()).select("version", "created_ms").first()
    except AnalysisException:
        return None
    if row is None:
        return None
    return Version(root, row["version"], int(row["created_ms"]))


def committed_versions(spark: SparkSession, root: str, whole: str | None = None) -> list[Version]:
    """Committed versions under ``root``, oldest first; from the last one on that is marked ``whole``, if any is."""
    try:
        markers = spark.read.schema(_MARKER_SCHEMA).json(f"{root.rstrip('/')}/v-*/{MARKER}")
        rows = markers.orderBy("created_ms", "version").collect()
    except AnalysisException:
        return []
    start = max((i for i, row in enumerate(rows) if whole in row["tables"]), default=0)
    return [Version(root, row["version"], int(row["created_ms"])) for row in rows[start:]]


def committed_tables(spark: SparkSession, version: Version) -> list[str]:
    row = spark.read.schema(_MARKER_SCHEMA).json(f"{version.path}/{MARKER}").first()
    return list(row["tables"]) if row is not None else []


def with_order_month(view: DataFrame) -> DataFrame:
    """The view plus ``order_month`` (``yyyy-MM`` of the order date, NULL without one)."""
    return view.withColumn("order_month", month_label("order_date"))


def write_month_partitioned(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` partitioned by ``order_month``.

    Rows are rebalanced on ``order_month`` before the write: adaptive
    execution sizes the writer tasks from measured shuffle statistics,
    splitting a month that holds a third of all lines across many tasks and
    merging small months, so files stay few and of even size.  Unlike a range
    partitioning, this needs no sampling pass over the input.
    """
    df.hint("rebalance", "order_month").write.mode(mode).partitionBy("order_month").parquet(path)


def fact_snapshot(
    spark: SparkSession,
    view: DataFrame,
    root: str,
    lifetime_seconds: float = 300,
) -> DataFrame:
    """The stored order-line snapshot, rebuilt when missing or older than its lifetime.

    Returns the rows of the newest committed snapshot: the view's columns plus
    ``order_month``, read back with the same types.  A view that has this
    column is taken to be grouped by it already.
    """
    grouped = "order_month" in view.columns
    schema = (view if grouped else with_order_month(view)).schema
    current = latest_committed(spark, root)
    now_ms = int(time.time() * 1000)
    if current is None or now_ms - current.created_ms > lifetime_seconds * 1000:
        version = new_version(root)
        if grouped:
            view.write.options(**LINE_FILES).partitionBy("order_month").parquet(version.table_path("data"))
        else:
            write_month_partitioned(with_order_month(view), version.table_path("data"))
        commit(spark, version, ["data"])
        current = version
    return read_snapshot(spark, current.table_path("data"), schema)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def unread_files(snapshot: DataFrame, taken: DataFrame | None) -> list[str]:
    """Data files under ``snapshot`` whose ``path`` is not among the ``taken`` ones.

    Files are told apart by partition folder and name, since the start of a path can be written in several ways.
    Spark's driver lists the files of every scan anyway; no more than that list is held here.
    """

    def ending(path: str) -> tuple[str, ...]:
        return tuple(path.rsplit("/", 2)[1:])

    known = {ending(row["path"]) for row in taken.collect()} if taken is not None else set()
    return [path for path in snapshot.inputFiles() if ending(path) not in known]


def read_files(spark: SparkSession, folder: str, files: list[str], schema: T.StructType) -> DataFrame:
    """The rows of some ``files`` of a partitioned ``folder``."""
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*map(unquote, files))
