"""Rows that cross exchanges, and the size of tasks, as tables grow."""

import re

import pytest
from fixtures import edge_tables

from orderlens import jobs
from orderlens.operators import joins
from orderlens.plans import planning, reconcile, repair, reports, views
from orderlens.sources.change_sync import changed_orders


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_more_orders_get_more_tasks(spark):
    orders = spark.range(100).withColumnRenamed("id", "order_id")
    assert joins.by_order(orders, 1_000 * joins.TASK_ORDERS).rdd.getNumPartitions() == 1_000


def test_lines_stay_dealt_out_by_order_when_products_are_many(spark):
    tables = edge_tables(spark)
    products = tables.products.select("product_id", "product_name", "category_id").join(
        tables.categories.select("category_id", "category_name"), "category_id", "left"
    )
    lines = views.join_order_lines(tables.order_details.select(*views.LINE_COLUMNS), views.enriched_orders(tables), products.hint("merge"))
    assert planned(lines.groupBy("order_id").count()).count("hashpartitioning(order_id") == 2


@pytest.mark.parametrize("totals", [
    lambda tables, lines: reconcile.source_control_totals(tables.order_details),
    lambda tables, lines: reports.overview_kpis(lines, stored=True),
    lambda tables, lines: reports.monthly_orders_revenue(lines, stored=True),
    lambda tables, lines: reports.category_totals(lines),
])
def test_order_ids_cross_exchanges_without_sums(spark, scratch, totals):
    tables, path = edge_tables(spark), str(scratch / "stored_lines")
    views.order_details_view(tables).write.mode("overwrite").parquet(path)
    plan = planned(totals(tables, spark.read.parquet(path)))
    sent = re.findall(r"Exchange hashpartitioning\(.*order_id.*\n.*HashAggregate\(keys=\[.*?\], functions=\[(.*?)\]", plan)
    assert sent == [""]


def test_migration_checks_read_the_tables_once(spark, sf_small):
    checks = jobs.verify_migration(spark, sf_small)
    assert "FileScan" not in planned(checks) and checks.count() == 13
    verdict = spark.table(jobs.target_database(spark, sf_small).table("migration_verdict")).first()
    for kind, match in (("row_count", verdict.counts_match), ("metric", verdict.metrics_match)):
        assert match == (checks.where(f"check_kind = '{kind}' and status <> 'OK'").count() == 0)


def test_overview_counts_orders_before_the_cube(spark):
    lines = views.order_details_view(edge_tables(spark))
    assert "count(distinct" not in optimized(planning.overview_of_all_filters(lines))


def test_changed_orders_are_summed_once(spark):
    tables = edge_tables(spark)
    both = {name: tables[name] for name in ("order_headers", "order_details")}
    found = changed_orders(both, both)
    assert optimized(found).count("Aggregate") == 1 and found.count() == 0


def test_repaired_lines_cross_one_exchange(spark):
    loaded, _ = repair.repaired_lines(edge_tables(spark))
    assert "hashpartitioning(order_id" in planned(loaded)
    assert not any("hashpartitioning(order_id" in line and "product_id" in line.split("[plan_id")[0] for line in planned(loaded).splitlines())


def test_companions_get_more_tasks_with_more_orders(spark, sf_small, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ORDERS", 20)
    tasks = -(-jobs.source_tables(spark, sf_small).order_headers.count() // 20)
    assert tasks > spark.sparkContext.defaultParallelism
    sent = re.findall(r"Exchange hashpartitioning\(order_id#\d+L, (\d+)\)", planned(jobs.product_companions(spark, sf_small)))
    assert set(sent) == {str(tasks)}
