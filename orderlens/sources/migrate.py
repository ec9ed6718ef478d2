"""Migration of the source tables into typed target tables, and the two views.

Each table is read with its declared schema and written in full as a Parquet
table of its own in a target database.  The target's name is a view of the
latest complete load, replaced in one statement, so its readers always find one.
No earlier load is deleted (removing them is left to storage retention).
Rows read are
counted by an observation on the write itself (no second scan of the source);
rows written are counted from the target afterwards, and the audit compares
the two.  Rerunning the job - also after a stop part-way - overwrites every
target, so it leaves the same tables as one clean run.

The two order tables are bucketed on ``order_id`` with the same bucket count,
so the order-line view over the targets joins lines to headers without a
shuffle; each writer task holds one bucket, which keeps the file count at one
file per bucket.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.views import order_details_sql, product_view_sql
from orderlens.session import new_run_id
from orderlens.sources.readers import SourceTables, conform, read_catalog_tables
from orderlens.sources.schemas import MANIFEST, SPECS, TableSpec

BUCKETED_TABLES = ("order_headers", "order_details")
BUCKET_ROWS = 1_000_000  # one task sorts a bucket, both to write it and to join it
MOST_BUCKETS = 65_536


@dataclass(frozen=True)
class TargetDatabase:
    """A Spark database whose tables live under ``location``."""

    name: str
    location: str
    order_buckets: int = 0  # 0: chosen from the number of rows

    def table(self, table_name: str) -> str:
        return f"`{self.name}`.`{table_name}`"

    def path(self, table_name: str) -> str:
        return f"{self.location.rstrip('/')}/{table_name}"

    def buckets(self, rows: DataFrame) -> int:
        return self.order_buckets or buckets_for(rows.count())


def buckets_for(rows: int) -> int:
    """Buckets for a table of ``rows`` rows: a power of two from 8 on, with at most ``BUCKET_ROWS`` rows each.

    It ends at ``MOST_BUCKETS``, as Spark allows no more than 100,000 buckets.
    """
    return min(MOST_BUCKETS, max(8, 1 << max(0, (rows - 1) // BUCKET_ROWS).bit_length()))


def ensure_database(spark: SparkSession, target: TargetDatabase) -> None:
    """Create the target namespace if it is absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{target.name}` LOCATION '{target.location}'")


def _write_table(spark: SparkSession, df: DataFrame, spec: TableSpec, target: TargetDatabase, buckets: int) -> None:
    """Write a fresh copy as table ``<table>_load_<id>`` and publish it under the table's name.

    A load that fails leaves the earlier rows readable.  The view keeps the
    buckets of the table under it, so joins on ``order_id`` need no shuffle.
    """
    run = new_run_id()
    path = f"{target.path(spec.name)}/load-{run}"
    load = target.table(f"{spec.name}_load_{run}")
    if buckets:
        writer = df.repartition(buckets, "order_id").write.bucketBy(buckets, "order_id").sortBy("order_id")
    else:
        writer = df.write
    writer.mode("overwrite").format("parquet").option("path", path).saveAsTable(load)
    _publish(spark, target, spec.name, load)


def _publish(spark: SparkSession, target: TargetDatabase, name: str, rows: str) -> None:
    """Let ``name`` stand for the table ``rows``; an external table that still holds the name gives way, its files stay."""
    if spark.catalog.tableExists(f"{target.name}.{name}") and spark.catalog.getTable(f"{target.name}.{name}").tableType != "VIEW":
        spark.sql(f"DROP TABLE {target.table(name)}")
    spark.sql(f"CREATE OR REPLACE VIEW {target.table(name)} AS SELECT * FROM {rows}")


def typed_table_load(spark: SparkSession, source: DataFrame, spec: TableSpec, target: TargetDatabase) -> tuple[int, int]:
    """Write ``source`` as the typed target table of ``spec``; return (rows read, rows written).

    Values, NULLs and repeated rows are kept exactly; an empty source leaves
    an empty table with the declared schema.
    """
    ensure_database(spark, target)
    observation = Observation(f"load_{spec.name}")
    typed = conform(source, spec).observe(observation, F.count(F.lit(1)).alias("rows"))
    _write_table(spark, typed, spec, target, target.buckets(source) if spec.name in BUCKETED_TABLES else 0)
    rows_read = int(observation.get.get("rows", 0))
    rows_written = spark.table(target.table(spec.name)).count()
    return rows_read, rows_written


def publish_views(spark: SparkSession, target: TargetDatabase) -> None:
    """Create or replace ``order_details_view`` and ``product_view`` over the targets."""
    db = f"`{target.name}`"
    spark.sql(f"CREATE OR REPLACE VIEW {db}.order_details_view AS {order_details_sql(f'{db}.')}")
    spark.sql(f"CREATE OR REPLACE VIEW {db}.product_view AS {product_view_sql(f'{db}.')}")


def audit_frame(spark: SparkSession, audit: list[tuple[str, int, int, str]]) -> DataFrame:
    """The audit rows as a DataFrame, built on the JVM side (no Python worker)."""
    rows = [
        F.struct(F.lit(t).alias("table_name"), F.lit(r).cast("long").alias("rows_read"),
                 F.lit(w).cast("long").alias("rows_written"), F.lit(s).alias("status"))
        for t, r, w, s in audit
    ]
    return spark.range(1).select(F.explode(F.array(*rows)).alias("a")).select("a.*")


def migrate_tables(
    spark: SparkSession, sources: SourceTables, target: TargetDatabase, writers: int = 4
) -> DataFrame:
    """Copy all manifest tables into ``target``, publish the views, return the audit.

    Tables are loaded by up to ``writers`` concurrent jobs.  The audit has one
    row per table: rows read, rows written and ``OK`` when they are equal,
    else ``MISMATCH``.  Only these eight counts reach the driver.
    """
    ensure_database(spark, target)
    target = replace(target, order_buckets=target.buckets(sources["order_details"]))  # the same for both order tables
    with ThreadPoolExecutor(max_workers=max(1, writers)) as pool:
        futures = [(spec, pool.submit(typed_table_load, spark, sources[spec.name], spec, target)) for spec in MANIFEST]
        audit = []
        for spec, future in futures:
            rows_read, rows_written = future.result()
            audit.append((spec.name, rows_read, rows_written, "OK" if rows_read == rows_written else "MISMATCH"))
    publish_views(spark, target)
    return audit_frame(spark, audit)


def read_targets(spark: SparkSession, target: TargetDatabase) -> dict[str, DataFrame | None]:
    """Target tables by name; ``None`` for a table that does not exist."""
    out: dict[str, DataFrame | None] = {}
    for spec in MANIFEST:
        name = target.table(spec.name)
        out[spec.name] = spark.table(name) if spark.catalog.tableExists(f"{target.name}.{spec.name}") else None
    return out


def published_view(spark: SparkSession, target: TargetDatabase, name: str) -> DataFrame | None:
    """A published view as its users read it; ``None`` if it or a table under it is missing."""
    try:
        view = spark.table(target.table(name))
        view.schema  # resolves the tables under the view
        return view
    except AnalysisException:
        return None


def published_lines(spark: SparkSession, target: TargetDatabase) -> DataFrame:
    """The published order-line view; empty if it is missing."""
    lines = published_view(spark, target, "order_details_view")
    return lines if lines is not None else spark.createDataFrame(
        [], "order_id long, quantity int, gross_revenue decimal(23,2), discount_amount decimal(29,6), net_revenue decimal(30,6)"
    )


def store_verdict(spark: SparkSession, verdict: DataFrame, target: TargetDatabase) -> None:
    """Keep the latest verdict of a migration check as table ``migration_verdict``."""
    run = new_run_id()
    check = target.table(f"migration_verdict_check_{run}")
    verdict.write.format("parquet").option("path", f"{target.path('migration_verdict')}/check-{run}").saveAsTable(check)
    _publish(spark, target, "migration_verdict", check)


def target_tables(spark: SparkSession, target: TargetDatabase) -> SourceTables:
    """The migrated tables as typed frames (for views and reports over the target)."""
    return read_catalog_tables(spark, target.name)
