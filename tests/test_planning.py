"""Slices of a parallel read, grand totals of empty inputs, bucket counts and hot months."""

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans import planning, reports
from orderlens.sources.migrate import buckets_for
from orderlens.sources.schemas import TABLE_NAMES
from orderlens.sources.slices import slice_plan

from fixtures import edge_tables


@pytest.mark.parametrize("n", [1, 5, 16])
def test_slices_hold_every_row_once(spark, sf_small, n):
    tables = jobs.source_tables(spark, sf_small)
    plan = jobs.extract_slice_plan(spark, sf_small, n).collect()
    assert {r.table_name for r in plan} == set(TABLE_NAMES)
    for name in TABLE_NAMES:
        keys = [r[0] for r in tables[name].select(tables[name].columns[0]).collect()]
        kind = type(keys[0])
        parts = sorted((r for r in plan if r.table_name == name), key=lambda r: r.slice)
        assert [r.slice for r in parts] == list(range(1, len(parts) + 1)) and len(parts) <= n
        bounds = [kind(k) for r in parts for k in (r.first_key, r.last_key)]
        assert bounds == sorted(bounds) and len({r.first_key for r in parts}) == len(parts)
        counts = [sum(kind(r.first_key) <= k <= kind(r.last_key) for k in keys) for r in parts]
        assert counts == [r.row_count for r in parts] and sum(counts) == len(keys)
        most_frequent = max(keys.count(k) for k in set(keys)) if len(keys) < 2000 else 50
        assert max(counts) <= 2 * len(keys) / n + most_frequent


def test_slices_of_empty_and_repeated_keys(spark):
    one_key = spark.createDataFrame([("a", 1)] * 9, "code string, v int")
    plan = slice_plan({"same": one_key, "none": one_key.where("v > 1")}, 4).collect()
    assert [tuple(r) for r in plan] == [("same", 1, "a", "a", 9)]


def test_grand_rows_of_empty_input(spark):
    lines = jobs.views.order_details_view(edge_tables(spark)).where("order_id < 0")
    assert [tuple(r) for r in reports.category_product_rollup(lines).collect()] == [("grand", None, None, 0, 0, 0, 0, 0)]
    assert [tuple(r) for r in planning.overview_of_all_filters(lines).collect()] == [(None, None, None, 0, 0, 0, 0, 0, 0.0)]


def test_retention_by_hand(spark):
    lines = jobs.views.order_details_view(edge_tables(spark))
    rows = {(r.cohort_month, r.months_since): (r.cohort_customers, r.active_customers) for r in planning.customer_retention(lines).collect()}
    # Customer A orders in January and April, B in February, the unknown Z in April.
    assert rows == {("2024-01", 0): (1, 1), ("2024-01", 3): (1, 1), ("2024-02", 0): (1, 1), ("2024-04", 0): (1, 1)}


def test_buckets_grow_with_the_table():
    assert [buckets_for(n) for n in (0, 1, 8_000_000, 80_000_000, 10**13)] == [8, 8, 8, 128, 65_536]


def test_hot_month_is_written_by_several_tasks(spark, sf_small, tmp_path):
    """All orders fall into one month; small target sizes stand in for a large batch."""
    names = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    old = {k: spark.conf.get(k) for k in names}
    source = tmp_path / "source"
    tables = jobs.source_tables(spark, sf_small)
    for name in TABLE_NAMES:
        df = tables[name]
        if name == "order_headers":
            df = df.withColumn("order_date", F.to_date(F.lit("2024-05-01")))
        df.write.parquet(str(source / f"{name}.parquet"))
    try:
        for k, v in names.items():
            spark.conf.set(k, v)
        rows = jobs.incremental_fact_snapshot(spark, str(source))
        assert rows.select("order_month").distinct().count() == 1
        assert rows.select(F.input_file_name()).distinct().count() > 1
        assert rows.count() == jobs.order_details_view(spark, str(source)).count()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
