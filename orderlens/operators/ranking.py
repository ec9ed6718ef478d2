"""Top-k, positions and running totals over aggregated results.

Three tools, chosen by how large the ranked set can grow:

* ``top_k`` - the first k rows by an order: partial top-k per partition, then
  a merge of k rows per partition (``TakeOrderedAndProject``).
* ``small_positions`` - a window over a result bounded by a lookup table of
  fixed size (shippers, job titles, employee names).  It runs in one task, so
  it is never used on sets that grow with order volume.
* ``distributed_positions`` / ``distributed_running_sum`` - positions and
  running sums over sets that grow with the data (product or customer names).
  The set is range-partitioned and sorted, checkpointed so its partitioning is
  fixed, numbered inside each partition, and shifted by the row counts (or
  sums) of the partitions before it.  Only one row per partition reaches a
  single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.joins import bounded_broadcast
from orderlens.session import checkpoint_dir

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1..k in ``rank_col``."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_columns: Sequence[str] = (),
    buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k.

    Rows are first spread over ``buckets`` salt buckets per group (by a hash
    of ``salt_columns``), the top k are kept per (group, bucket), and the top
    k of each group are then picked from at most ``buckets * k`` rows.  A group
    holding a third of all rows is thus ranked by many tasks, not one.
    ``order`` must be a total order (end it with a unique column).
    """
    group = list(group)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in (salt_columns or df.columns)]), F.lit(buckets))
    local = Window.partitionBy(*group, "_bucket").orderBy(*order)
    survivors = (
        df.withColumn("_bucket", salt)
        .withColumn("_local_rank", F.row_number().over(local))
        .where(F.col("_local_rank") <= k)
        .drop("_bucket", "_local_rank")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def small_positions(
    df: DataFrame, order: Sequence[Column], name: str = "position", partition: Sequence[str] = ()
) -> DataFrame:
    """Number rows 1.. in ``order`` (within ``partition``) with a window.

    For results whose size is bounded by a small lookup table only.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def _sorted_with_ids(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Globally sorted, checkpointed ``df`` with partition id and in-partition index."""
    checkpoint_dir(df.sparkSession)
    fixed = df.orderBy(*order).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    return (
        fixed.withColumn("_mid", mid)
        .withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK)))
        .drop("_mid")
    )


def _exclusive_offsets(per_partition: DataFrame, value: str, out: str) -> DataFrame:
    # One row per partition: bounded by the partition count, so one task is fine.
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return per_partition.select("_pid", F.coalesce(F.sum(value).over(w), F.lit(0)).alias(out))


def distributed_positions(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    group: Sequence[str] = (),
) -> DataFrame:
    """Number rows 1.. in ``order`` within each ``group`` without a single-task sort.

    ``group`` columns must be non-NULL.  Positions are consecutive and unique
    (ties in ``order`` are numbered in an arbitrary but fixed way).
    """
    group = list(group)
    full_order = [F.col(g).asc() for g in group] + list(order)
    ids = _sorted_with_ids(df, full_order)
    counts = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _exclusive_offsets(counts, "_n", "_off")
    numbered = ids.join(F.broadcast(offsets), "_pid").withColumn("_g", F.col("_off") + F.col("_local"))
    if group:
        # One row per group: broadcast once its size is proven, so a group
        # holding a third of the rows is never routed to a single task.
        firsts = bounded_broadcast(numbered.groupBy(*group).agg(F.min("_g").alias("_first")))
        numbered = numbered.join(firsts, group).withColumn(
            name, (F.col("_g") - F.col("_first") + 1).cast("int")
        ).drop("_first")
    else:
        numbered = numbered.withColumn(name, (F.col("_g") + 1).cast("int"))
    return numbered.drop("_pid", "_local", "_off", "_g")


def distributed_running_sum(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    sum_name: str,
    position_name: str = "position",
) -> DataFrame:
    """Add a 1-based position and the running sum of ``value`` in ``order``.

    Each partition's running sum starts from the total of the partitions
    before it; only one row per partition is combined in a single task.
    """
    ids = _sorted_with_ids(df, order)
    per_part = ids.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum(value), F.lit(0)).alias("_s")
    )
    w_prev = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid",
        F.coalesce(F.sum("_n").over(w_prev), F.lit(0)).alias("_off"),
        F.coalesce(F.sum("_s").over(w_prev), F.lit(0)).alias("_soff"),
    )
    w_local = Window.partitionBy("_pid").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    value_type = dict(df.dtypes)[value]
    return (
        ids.join(F.broadcast(offsets), "_pid")
        .withColumn(position_name, (F.col("_off") + F.col("_local") + 1).cast("int"))
        .withColumn(
            sum_name,
            (F.col("_soff") + F.coalesce(F.sum(value).over(w_local), F.lit(0))).cast(value_type),
        )
        .drop("_pid", "_local", "_off", "_soff")
    )
