"""Rolling monthly measures from partial results, which arriving lines extend.

Each run reads only the files that have joined the streamed order-line
snapshot since the last one, and stores three small tables as one committed
version: sums per month and filter values, and the distinct orders and
customers behind them.  Distinct counts cannot be added up, so their members
are kept; repeats within a version are gone.  Questions are answered from these tables alone.

A version also names the files it covers.  A run that stops part-way commits
nothing and its files are read again by the next, so no line is lost or
counted twice.  One run at a time may extend a store.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import AMOUNT_SUM, GROSS_SUM, month_label
from orderlens.sources import snapshots

FILTERS = ("category_name", "customer_country", "employee_name")
SUMS = {"quantity": "bigint", "gross_revenue": GROSS_SUM, "net_revenue": AMOUNT_SUM}
MEMBERS = {"orders": "order_id", "customers": "customer_id"}
MEASURES = {"orders": "bigint", "customers": "bigint", **SUMS}

_KEYS = "month int, " + ", ".join(f"{name} string" for name in FILTERS)
SCHEMAS = {
    "sums": f"{_KEYS}, " + ", ".join(f"{name} {kind}" for name, kind in SUMS.items()),
    "orders": f"{_KEYS}, id bigint",
    "customers": f"{_KEYS}, id string",
    "files": "path string",
}

#: Versions that are read side by side; one more and they are merged into one.
MOST_VERSIONS = 24


def combined(table: str, rows: DataFrame) -> DataFrame:
    """Rows of a partial table with repeats of its key added up or dropped."""
    if table != "sums":
        return rows.distinct()
    return rows.groupBy("month", *FILTERS).agg(*(F.sum(name).cast(kind).alias(name) for name, kind in SUMS.items()))


def partial_results(lines: DataFrame) -> dict[str, DataFrame]:
    """The partial tables of some lines; ``month`` counts months since year 0."""
    dated = lines.where("order_date is not null").withColumn("month", F.year("order_date") * 12 + F.month("order_date") - 1)
    members = {
        table: dated.where(F.col(column).isNotNull()).select("month", *FILTERS, F.col(column).alias("id"))
        for table, column in MEMBERS.items()
    }
    return {table: combined(table, rows) for table, rows in {"sums": dated.select("month", *FILTERS, *SUMS), **members}.items()}


@dataclass(frozen=True)
class PartialResults:
    """Partial results stored under ``root``."""

    root: str

    def versions(self, spark: SparkSession) -> list[snapshots.Version]:
        """The versions that together cover every line once: the last merged one and all after it."""
        return snapshots.committed_versions(spark, self.root, whole="merged")

    def read(self, spark: SparkSession, table: str, versions: list[snapshots.Version] | None = None) -> DataFrame:
        paths = [version.table_path(table) for version in (self.versions(spark) if versions is None else versions)]
        return spark.read.schema(SCHEMAS[table]).parquet(*paths) if paths else spark.createDataFrame([], SCHEMAS[table])

    def extend(self, spark: SparkSession, snapshot: DataFrame, folder: str) -> int:
        """Add the lines of those files of ``snapshot``, stored in ``folder``, that are new; return how many files."""
        versions = self.versions(spark)
        files = snapshots.unread_files(snapshot, self.read(spark, "files", versions))
        if not files:
            return 0
        tables = partial_results(snapshots.read_files(spark, folder, files, snapshot.schema))
        tables["files"] = spark.createDataFrame([(path,) for path in files], SCHEMAS["files"])
        merge = len(versions) >= MOST_VERSIONS
        version = snapshots.new_version(self.root)
        for table, rows in tables.items():
            if merge:
                rows = self.read(spark, table, versions).unionByName(rows)
                rows = rows if table == "files" else combined(table, rows)
            rows.write.parquet(version.table_path(table))
        snapshots.commit(spark, version, [*tables, *(["merged"] if merge else [])])
        return len(files)


def _changes(rows: DataFrame, since: Column, until: Column, values: dict[str, Column]) -> DataFrame:
    """Each row as a rise of the measures in month ``since`` and an equal fall in month ``until``."""

    def step(month: Column, sign: int) -> Column:
        steps = [(F.coalesce(values[name], F.lit(0)) * sign if name in values else F.lit(0)).cast(kind).alias(name) for name, kind in MEASURES.items()]
        return F.struct(month.cast("int").alias("month"), *steps)

    return rows.select(F.inline(F.array(step(since, 1), step(until, -1))))


def rolling_measures(
    spark: SparkSession,
    partials: PartialResults,
    months: int = 12,
    categories: Sequence[str] | None = None,
    countries: Sequence[str] | None = None,
    employees: Sequence[str] | None = None,
) -> DataFrame:
    """Distinct orders and customers, quantity and revenue of the ``months`` months that end with each month.

    A list keeps the lines with one of its values (exact text; an empty list
    keeps none).  Every month from the first to the last kept line has a row.
    A member counts from a month it is seen in until its next one or the end of the
    window, whichever comes first.  Running sums of these rises and falls give all windows in one pass.
    """
    if months < 1:
        raise ValueError(f"months must be at least 1, not {months}")
    versions = partials.versions(spark)

    def kept(table: str) -> DataFrame:
        rows = partials.read(spark, table, versions)
        for column, values in zip(FILTERS, (categories, countries, employees)):
            if values is not None:
                rows = rows.where(F.col(column).isin(list(values)))
        return rows

    month, leaves = F.col("month"), F.col("month") + months
    sums = kept("sums")
    changes = [_changes(sums, month, leaves, {name: F.col(name) for name in SUMS})]
    for table in MEMBERS:
        again = F.lead("month").over(Window.partitionBy("id").orderBy("month"))
        seen = kept(table).select("id", "month").distinct().withColumn("until", F.least(again, leaves))
        changes.append(_changes(seen, month, F.col("until"), {table: F.lit(1)}))
    by_month = reduce(DataFrame.unionByName, changes).groupBy("month").agg(*(F.sum(name).alias(name) for name in MEASURES))
    calendar = sums.agg(F.sequence(F.min("month"), F.max("month")).alias("all")).select(F.explode("all").alias("month"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar month
    first_day = F.make_date((month / 12).cast("int"), month % 12 + 1, F.lit(1))
    return calendar.join(by_month, "month", "left").select(
        month_label(first_day).alias("order_month"),
        *(F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast(kind).alias(name) for name, kind in MEASURES.items()),
    )
