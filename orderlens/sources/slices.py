"""Key ranges for a parallel read of source tables, cut by row counts instead of by key distance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators.joins import bounded_broadcast
from orderlens.operators.ranking import distributed_running_sum


def slice_plan(tables: dict[str, DataFrame], n: int = 16) -> DataFrame:
    """At most ``n`` ranges of each table's first column that together hold every row once.

    A key belongs to the range in which its first row falls when all rows are
    counted in key order, so a range holds at most 1/n of the rows plus those
    of one key.  Integer keys compare as numbers, text keys by their bytes.
    Rows are counted per key before they are sorted, and all tables are sorted
    together over many tasks.  An empty table has no range.
    """

    def keys(name: str, df: DataFrame) -> DataFrame:
        key, text = F.col(df.columns[0]), isinstance(df.schema[0].dataType, T.StringType)
        return df.select(
            F.lit(name).alias("table_name"),
            (F.lit(None) if text else key).cast("bigint").alias("number"),
            (key if text else F.lit(None)).cast("string").alias("text"),
        )

    counted = reduce(DataFrame.unionByName, [keys(name, df) for name, df in tables.items()])
    counted = counted.groupBy("table_name", "number", "text").agg(F.count(F.lit(1)).alias("rows"))
    running = distributed_running_sum(counted, [F.col("table_name"), F.col("number"), F.col("text")], "rows", "upto")
    before = F.col("upto") - F.col("rows")
    totals = running.groupBy("table_name").agg(F.min(before).alias("start"), F.sum("rows").alias("total"))
    part = F.floor((before - F.col("start")) * n / F.col("total"))
    ranges = (
        running.join(bounded_broadcast(totals), "table_name")
        .groupBy("table_name", part.alias("part"))
        .agg(
            F.coalesce(F.min("number").cast("string"), F.min("text")).alias("first_key"),
            F.coalesce(F.max("number").cast("string"), F.max("text")).alias("last_key"),
            F.sum("rows").alias("row_count"),
        )
    )
    number = F.row_number().over(Window.partitionBy("table_name").orderBy("part"))
    return ranges.select("table_name", number.alias("slice"), "first_key", "last_key", "row_count")
