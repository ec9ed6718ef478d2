"""Reconciliation of a migration: row counts and five business totals.

Source totals are recomputed from the raw order lines without any join;
target totals come from the joined order-line view over the targets, so lines
lost by the join (unknown orders) or multiplied by repeated lookup keys show
up as mismatches even when every table copied cleanly.  All counts for both
sides run as one job (a union of per-table counts); only a handful of numbers
are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.measures import AMOUNT_SUM, GROSS_SUM
from orderlens.operators.joins import attach_single_row
from orderlens.operators.summarize import summarize_stored
from orderlens.sources.schemas import TABLE_NAMES

DEFAULT_TOLERANCE = 0.01


def _counts(spark: SparkSession, frames: dict[str, DataFrame | None], column: str) -> DataFrame:
    parts = [
        frames[name].agg(F.count(F.lit(1)).alias(column)).select(F.lit(name).alias("table_name"), column)
        for name in TABLE_NAMES
        if frames.get(name) is not None
    ]
    if parts:
        return reduce(DataFrame.unionByName, parts)
    return spark.range(0).select(F.lit("").alias("table_name"), F.lit(0).cast("long").alias(column))


def reconcile_row_counts(
    spark: SparkSession, sources: dict[str, DataFrame], targets: dict[str, DataFrame | None]
) -> DataFrame:
    """Eight rows: source and target row counts per table and ``OK``/``MISMATCH``.

    A missing target counts 0 rows.
    """
    names = spark.range(1).select(F.explode(F.array(*[F.lit(n) for n in TABLE_NAMES])).alias("table_name"))
    src = _counts(spark, sources, "source_rows")
    tgt = _counts(spark, targets, "target_rows")
    joined = F.broadcast(names).join(src, "table_name", "left").join(tgt, "table_name", "left")
    return joined.select(
        "table_name",
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"),
    ).withColumn("status", F.when(F.col("source_rows") == F.col("target_rows"), "OK").otherwise("MISMATCH"))


def source_control_totals(order_details: DataFrame) -> DataFrame:
    """Gross, discount, net, distinct orders and quantity over every raw order line."""
    gross = F.col("unit_price") * F.col("quantity")
    discount = gross * F.col("discount")
    sums = [
        F.coalesce(F.sum(gross), F.lit(0)).cast(GROSS_SUM).alias("gross_revenue"),
        F.coalesce(F.sum(discount), F.lit(0)).cast(AMOUNT_SUM).alias("discount_amount"),
        F.coalesce(F.sum(gross - discount), F.lit(0)).cast(AMOUNT_SUM).alias("net_revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
    ]
    totals = summarize_stored(order_details, [], [F.countDistinct("order_id").alias("orders")], sums)
    return totals.select("gross_revenue", "discount_amount", "net_revenue", "orders", "quantity")


SOURCE_CONTROL_TOTALS_SQL = """
SELECT CAST(coalesce(sum(unit_price * quantity), 0) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(coalesce(sum(unit_price * quantity * discount), 0) AS DECIMAL(38,6)) AS discount_amount,
       CAST(coalesce(sum(unit_price * quantity - unit_price * quantity * discount), 0) AS DECIMAL(38,6)) AS net_revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM order_details
"""


def target_control_totals(view: DataFrame) -> DataFrame:
    """The same five totals over every row of the order-line view (no filter)."""
    return view.agg(
        F.coalesce(F.sum("gross_revenue"), F.lit(0)).cast(GROSS_SUM).alias("gross_revenue"),
        F.coalesce(F.sum("discount_amount"), F.lit(0)).cast(AMOUNT_SUM).alias("discount_amount"),
        F.coalesce(F.sum("net_revenue"), F.lit(0)).cast(AMOUNT_SUM).alias("net_revenue"),
        F.countDistinct("order_id").alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
    )


TARGET_CONTROL_TOTALS_SQL = """
SELECT CAST(coalesce(sum(gross_revenue), 0) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(coalesce(sum(discount_amount), 0) AS DECIMAL(38,6)) AS discount_amount,
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)) AS net_revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM order_details_view
"""


def _long_totals(totals: DataFrame, value_name: str) -> DataFrame:
    columns = {
        "gross_revenue": "gross_revenue",
        "discount": "discount_amount",
        "net_revenue": "net_revenue",
        "orders": "orders",
        "quantity": "quantity",
    }
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(value_name))
                    for m, c in columns.items()
                ]
            )
        ).alias("m")
    ).select("m.metric", f"m.{value_name}")


def reconcile_metrics(source_totals: DataFrame, target_totals: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Five rows comparing source and target totals; a match differs by strictly less than ``tolerance``."""
    src = _long_totals(source_totals, "source_value")
    tgt = _long_totals(target_totals, "target_value")
    return src.join(tgt, "metric").withColumn(
        "status",
        F.when(F.abs(F.col("source_value") - F.col("target_value")) < F.lit(tolerance), "OK").otherwise("MISMATCH"),
    ).select("metric", "source_value", "target_value", "status")


def reconcile_verdict(row_counts: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row: ``counts_match`` and ``metrics_match``, each judged on its own checks."""
    counts_ok = row_counts.agg(F.coalesce(F.bool_and(F.col("status") == "OK"), F.lit(True)).alias("counts_match"))
    metrics_ok = metrics.agg(F.coalesce(F.bool_and(F.col("status") == "OK"), F.lit(True)).alias("metrics_match"))
    return attach_single_row(counts_ok, metrics_ok)


def verification_checks(row_counts: DataFrame, metrics: DataFrame) -> DataFrame:
    """Row-count checks then metric checks in one long table (13 rows)."""
    counts = row_counts.select(
        F.lit("row_count").alias("check_kind"),
        F.col("table_name").alias("name"),
        F.col("source_rows").cast("double").alias("source_value"),
        F.col("target_rows").cast("double").alias("target_value"),
        "status",
    )
    metric_rows = metrics.select(
        F.lit("metric").alias("check_kind"), F.col("metric").alias("name"), "source_value", "target_value", "status"
    )
    return counts.unionByName(metric_rows)
