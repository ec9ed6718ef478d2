"""Join helpers: broadcast only behind a proven bound of rows and bytes.

A lookup table is broadcast only when a bounded check proves it holds at most
``max_rows`` rows and ``MOST_BROADCAST_BYTES`` bytes.  Otherwise it is joined by a shuffle (sort-merge) join, so
a file-size estimate can never ship a large table to every executor; hot keys
in that join are split by adaptive execution's skew handling.

Several lookups are measured together in one job, which reads at most
``max_rows + 1`` rows of each, so the check stays cheap however large a table becomes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup table (rows after projection) shipped to every executor.
DEFAULT_BROADCAST_ROWS = 200_000

# Largest lookup table by the size of its values, whatever its number of rows.
MOST_BROADCAST_BYTES = 128 * 1024 * 1024

_BROADCAST_MARK = "__proven_small"

# Orders, with their lines, that one task of a join on ``order_id`` sorts in memory.
TASK_ORDERS = 250_000


def _row_bytes(df: DataFrame) -> Column:
    """Bytes of a row in memory: its texts, and 16 for each column."""
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind in ("string", "binary")]
    return reduce(Column.__add__, texts, F.lit(16 * len(df.columns))).cast("bigint")


def _decide(df: DataFrame, small: bool) -> DataFrame:
    if small:
        marked = F.broadcast(df)
        setattr(marked, _BROADCAST_MARK, True)
        return marked
    return df.hint("merge")


def is_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` came out of a bounded check marked for broadcast."""
    return bool(getattr(df, _BROADCAST_MARK, False))


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it provably has at most ``max_rows`` rows, else a merge-join hint."""
    return bounded_broadcast_all([df], max_rows)[0]


def bounded_broadcast_all(dfs: list[DataFrame], max_rows: int = DEFAULT_BROADCAST_ROWS) -> list[DataFrame]:
    """``bounded_broadcast`` for several small tables with one bounded counting job.

    The tables are counted anew for each plan, so a table that has grown since
    is never broadcast on an old verdict.  Only the sizes reach the driver.
    """
    sizes = [
        df.select(_row_bytes(df).alias("bytes")).limit(max_rows + 1)
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")).withColumn("i", F.lit(i))
        for i, df in enumerate(dfs)
    ]
    found = reduce(DataFrame.unionByName, sizes).collect() if sizes else []
    small = {row["i"]: row["n"] <= max_rows and row["bytes"] <= MOST_BROADCAST_BYTES for row in found}
    return [_decide(df, small[i]) for i, df in enumerate(dfs)]


def by_order(df: DataFrame, orders: int) -> DataFrame:
    """``df`` dealt out by ``order_id`` for joins and groups, with at most about ``TASK_ORDERS`` of ``orders`` in a task.

    Spark sizes tasks by compressed bytes or a fixed number, so without this their memory would grow with the tables.
    """
    tasks = -(-orders // TASK_ORDERS)
    if tasks > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "order_id")
    return df.repartition("order_id")


def attach_single_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row by construction),
    so broadcasting it is bounded.  The join is an equi-join on a constant key.
    """
    key = "__one_row_key"
    left = df.withColumn(key, F.lit(1))
    right = F.broadcast(one_row.withColumn(key, F.lit(1)))
    return left.join(right, key, "inner").drop(key)
