"""Grouped summaries, Total rows and rollups.

``summarize`` owns two rules every breakdown follows: lines whose group key is
NULL belong to no group (they still count in headline measures), and sums over
nothing are 0 rather than NULL (the measure columns coalesce themselves).
Aggregation is partial then final, so a hot key (one product or customer with a
third of all lines) is pre-combined on the map side before the shuffle, and a
distinct count shuffles on (key, order_id) before it shuffles on the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.joins import attach_single_row


def _keys(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def not_null(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def summarize(df: DataFrame, by: str | Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """One row per distinct non-NULL key combination with the given aggregates."""
    keys = _keys(by)
    return df.where(not_null(keys)).groupBy(*keys).agg(*aggs)


def summarize_stored(df: DataFrame, by: str | Sequence[str], counts: Sequence[Column], sums: Sequence[Column]) -> DataFrame:
    """``summarize`` for stored rows, with the distinct ``counts`` made apart from the ``sums``.

    Made together, every counted value would take its own partial sums through
    the exchange.  This way only keys and counted values cross it.  Stored rows
    are cheap to read twice; rows that come out of a join are not.  Without
    keys the result is one row over everything.
    """
    keys = _keys(by)
    if not keys:
        return attach_single_row(df.agg(*counts), df.agg(*sums))
    return summarize(df, keys, counts).join(summarize(df, keys, sums), keys)


def append_total_row(
    grouped: DataFrame,
    label_col: str,
    sum_cols: Sequence[str],
    label: str = "Total",
    flag_col: str = "is_total",
) -> DataFrame:
    """Rows of ``grouped`` flagged ``False`` followed by one ``label`` row flagged ``True``.

    The Total holds the sum of each column over the group rows, so a distinct
    count that spans two groups is counted twice, and an empty input still gets
    an all-zero Total.  Column types are kept (counts stay integral).
    """
    types = dict(grouped.dtypes)
    rows = grouped.select(F.col(label_col), F.lit(False).alias(flag_col), *[F.col(c) for c in sum_cols])
    total = grouped.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(types[c]).alias(c) for c in sum_cols]
    ).select(F.lit(label).alias(label_col), F.lit(True).alias(flag_col), *sum_cols)
    return rows.unionByName(total)


def with_empty_row(df: DataFrame) -> DataFrame:
    """``df`` plus one row of NULLs, so that a grand total exists even for an empty input."""
    return df.unionByName(
        df.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields])
    )


def rollup_levels(
    df: DataFrame,
    outer: str,
    inner: str,
    aggs: Sequence[Column],
    level_names: tuple[str, str, str],
) -> DataFrame:
    """Aggregates at (outer, inner), outer and grand level in one pass.

    Only rows with a non-NULL ``outer`` take part.  Each level recomputes its
    aggregates from the lines (distinct counts are true at every level, not
    sums of lower rows).  The inner level drops rows whose ``inner`` is NULL;
    the outer level still includes those lines.  The grand row is always
    present: the input gets one row of NULLs, which ``aggs`` must not count.

    ``level_names`` names the (inner, outer, grand) levels.
    """
    inner_level, outer_level, grand_level = level_names
    rolled = (
        with_empty_row(df.where(F.col(outer).isNotNull()))
        .rollup(outer, inner)
        .agg(*aggs, F.grouping_id().alias("_gid"))
    )
    of_outer = F.col(outer).isNotNull() & ((F.col("_gid") == 1) | (F.col("_gid") == 0) & F.col(inner).isNotNull())
    names = F.when(F.col("_gid") == 0, inner_level).when(F.col("_gid") == 1, outer_level).otherwise(grand_level)
    return rolled.where(of_outer | (F.col("_gid") == 3)).withColumn("level", names).drop("_gid")


def rollup_with_orders(
    lines: DataFrame, outer: str, inner: str, sums: Sequence[str], aggs: Sequence[Column], level_names: tuple[str, str, str]
) -> DataFrame:
    """``rollup_levels`` of order lines, with the true number of distinct ``orders`` at every level.

    Lines become one row per order and group first.  The row that is an order's
    first one in its group, in its ``outer`` value or at all counts it there, so
    distinct counts turn into sums: only one row per group is rolled up, and
    after a join on ``order_id`` no order is shuffled again.  ``sums`` names
    the columns that ``aggs`` add up.
    """
    counts = [f"_orders_{level}" for level in level_names]
    in_order = Window.partitionBy("order_id").orderBy(outer, inner)
    before = F.lag(outer).over(in_order)
    firsts = [F.lit(True), before.isNull() | (before != F.col(outer)), F.row_number().over(in_order) == 1]
    per_order = lines.where(F.col(outer).isNotNull()).groupBy("order_id", outer, inner).agg(*(F.sum(c).alias(c) for c in sums))
    counted = per_order.withColumns({name: first.cast("bigint") for name, first in zip(counts, firsts)})
    groups = counted.groupBy(outer, inner).agg(*(F.sum(c).alias(c) for c in [*sums, *counts]))
    rolled = rollup_levels(groups, outer, inner, [*aggs, *(F.sum(c).alias(c) for c in counts)], level_names)
    of_level = [F.when(F.col("level") == level, F.col(name)) for level, name in zip(level_names, counts)]
    return rolled.withColumn("orders", F.coalesce(*of_level, F.lit(0)).cast("bigint")).drop(*counts)


def cube_with_orders(lines: DataFrame, columns: Sequence[str], per_order: Sequence[Column], aggs: Sequence[Column]) -> DataFrame:
    """Aggregates for every choice of ``columns``, with the true number of distinct ``orders`` in each row.

    As in ``rollup_with_orders``, the first row of an order with the same values
    of some columns counts it for these.  Lines are thus summed to one row per
    group before the cube multiplies rows.  ``per_order`` sums lines into named
    columns and ``aggs`` sums these.  ``grouping_id`` tells which columns are open.
    """
    columns = list(columns)
    bits = {column: 1 << i for i, column in enumerate(reversed(columns))}
    counted = lines.groupBy("order_id", *columns).agg(*per_order)
    sums, counts = [name for name in counted.columns if name not in ("order_id", *columns)], {}
    for chosen in (subset for n in range(len(columns) + 1) for subset in combinations(columns, n)):
        open_columns = [column for column in columns if column not in chosen]
        level = sum(bits[column] for column in open_columns)
        counts[level] = f"_orders_{level}"
        within = Window.partitionBy("order_id", *chosen).orderBy(*open_columns or columns)
        counted = counted.withColumn(counts[level], (F.row_number().over(within) == 1).cast("bigint"))
    groups = counted.groupBy(*columns).agg(*(F.sum(name).alias(name) for name in [*sums, *counts.values()]))
    cube = with_empty_row(groups).cube(*columns).agg(*aggs, *(F.sum(name).alias(name) for name in counts.values()), F.grouping_id().alias("grouping_id"))
    of_level = [F.when(F.col("grouping_id") == level, F.col(name)) for level, name in counts.items()]
    return cube.withColumn("orders", F.coalesce(*of_level, F.lit(0)).cast("bigint")).drop(*counts.values())
