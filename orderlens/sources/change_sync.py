"""Stored copies of the order tables, kept current by applying only what changed.

A copy is split into buckets by a hash of ``order_id``.  Each sync compares
source and copy by one digest per order, and writes only buckets with a
changed order, into a new version folder: their unchanged orders from the
copy, the changed ones from the source.  A version lists which folder holds
each bucket now and counts once it is committed, so readers see the state
before or after a sync, and one that stopped part-way can be run again.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.digests import DIGEST, with_digest
from orderlens.sources import snapshots
from orderlens.sources.schemas import SPECS

TABLES = ("order_headers", "order_details")
BUCKETS = 64


def bucket_of(order_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(order_id), F.lit(buckets)).cast("int")


@dataclass(frozen=True)
class StoredOrders:
    """Copies of both order tables under ``root``; the number of buckets must stay the same."""

    root: str
    buckets: int = BUCKETS

    def places(self, spark: SparkSession) -> dict[str, list[int]]:
        """Version folders and the buckets that are current in each; one entry per bucket reaches the caller."""
        latest = snapshots.latest_committed(spark, self.root)
        if latest is None:
            return {}
        made: dict[str, list[int]] = {}
        for row in spark.read.parquet(latest.table_path("places")).collect():
            made.setdefault(row.version, []).append(row.bucket)
        return made

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """The copy of a table as it is now, with its ``bucket``."""
        schema = f"{SPECS[table].schema.toDDL()}, bucket int"
        parts = [
            spark.read.schema(schema).parquet(f"{self.root}/{version}/{table}").where(F.col("bucket").isin(buckets))
            for version, buckets in self.places(spark).items()
        ]
        return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)

    def write(self, spark: SparkSession, tables: Mapping[str, DataFrame], buckets: list[int]) -> None:
        """Replace ``buckets`` by the rows of ``tables`` in one committed step."""
        places = {bucket: version for version, held in self.places(spark).items() for bucket in held}
        version = snapshots.new_version(self.root)
        for name, df in tables.items():
            df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(version.table_path(name))
        places |= {bucket: version.name for bucket in buckets}
        rows = F.array(*(F.struct(F.lit(bucket).alias("bucket"), F.lit(name).alias("version")) for bucket, name in places.items()))
        spark.range(1).select(F.inline(rows)).write.parquet(version.table_path("places"))
        snapshots.commit(spark, version, [*tables, "places"])

    def load(self, spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
        """Store full copies of both tables."""
        full = {name: tables[name].withColumn("bucket", bucket_of(F.col("order_id"), self.buckets)) for name in TABLES}
        self.write(spark, full, list(range(self.buckets)))


def changed_orders(sources: Mapping[str, DataFrame], copies: Mapping[str, DataFrame]) -> DataFrame:
    """Orders whose header or lines differ between source and copy.

    ``change`` is ``insert``, ``delete`` or ``update`` of the header (NULL if
    neither side has one), ``lines_added`` the lines that the copy gains.
    Only one digest per row is moved, summed per order before the shuffle.
    """

    def side(name: str, df: DataFrame, sign: int) -> DataFrame:
        # 40 bits of each digest: their sums fit a long for eight million rows of one order.
        numbers = [(F.shiftright(d, 24) * sign).alias(d) for d in DIGEST]
        counts = [F.lit(1 if (name, sign) == key else 0).alias(c) for c, key in COUNTS.items()]
        rows = with_digest(df.select(*SPECS[name].columns, F.lit(name).alias("table")))
        return rows.select("order_id", *numbers, *counts)

    parts = [side(name, df, sign) for tables, sign in ((sources, 1), (copies, -1)) for name, df in tables.items()]
    sums = reduce(DataFrame.unionByName, parts).groupBy("order_id").agg(*(F.sum(c).alias(c) for c in [*DIGEST, *COUNTS]))
    same = (F.col(DIGEST[0]) == 0) & (F.col(DIGEST[1]) == 0)
    orders = sums.where(~same | (F.col("headers") != F.col("old_headers")) | (F.col("lines") != F.col("old_lines")))
    change = F.when((F.col("headers") > 0) & (F.col("old_headers") == 0), "insert").when(
        (F.col("headers") == 0) & (F.col("old_headers") > 0), "delete"
    ).when(F.col("headers") > 0, "update")
    added = F.greatest(F.col("lines") - F.col("old_lines"), F.lit(0))
    return orders.select("order_id", change.alias("change"), added.cast("bigint").alias("lines_added"))


COUNTS = {"headers": ("order_headers", 1), "old_headers": ("order_headers", -1), "lines": ("order_details", 1), "old_lines": ("order_details", -1)}


def sync_orders(spark: SparkSession, sources: Mapping[str, DataFrame], store: StoredOrders) -> DataFrame:
    """Make the stored copies equal to the sources; return the changed orders.

    The changes are stored beside the version that applied them.  Without any,
    nothing is written.
    """
    copies = {name: store.read(spark, name) for name in TABLES}
    sources = {name: sources[name].select(*SPECS[name].columns) for name in TABLES}
    found = changed_orders(sources, copies).withColumn("bucket", bucket_of(F.col("order_id"), store.buckets))
    log = snapshots.new_version(f"{store.root}/changes").path
    found.write.parquet(log)
    changes = spark.read.schema(found.schema).parquet(log)
    touched = [row.bucket for row in changes.select("bucket").distinct().collect()]
    if touched:
        ids = changes.select(F.col("order_id").alias("changed"))
        merged = {}
        for name in TABLES:
            fresh = sources[name].withColumn("bucket", bucket_of(F.col("order_id"), store.buckets))
            same = F.col("order_id").eqNullSafe(F.col("changed"))
            kept = copies[name].where(F.col("bucket").isin(touched)).join(ids, same, "left_anti")
            merged[name] = kept.unionByName(fresh.join(ids, same, "left_semi"))
        store.write(spark, merged, touched)
    return changes.where("change is not null").select("order_id", "change", "lines_added")
