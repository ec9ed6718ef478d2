"""Invariants that hold for any data, and the shape of the physical plans."""

from decimal import Decimal

from orderlens import jobs
from orderlens.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_breakdowns_balance_to_the_headline(spark, odd_dir):
    rows = jobs.breakdown_coverage(spark, odd_dir).collect()
    total = jobs.overview_kpis(spark, odd_dir).first().net_revenue
    assert len(rows) == 7
    for r in rows:
        assert r.balanced and r.total_net_revenue == total
        assert r.grouped_net_revenue + r.null_key_net_revenue == total


def test_country_breakdown_plus_null_lines_equals_headline(spark, odd_dir):
    lines = jobs.kept_lines(spark, odd_dir)
    grouped = sum((r.net_revenue for r in reports.revenue_by_country(lines).collect()), Decimal(0))
    null_part = lines.where("customer_country IS NULL AND net_revenue IS NOT NULL").groupBy().sum("net_revenue").first()[0]
    assert grouped + (null_part or 0) == reports.overview_kpis(lines).first().net_revenue


def test_waterfall_closes_at_its_total(spark, odd_dir):
    steps = jobs.revenue_waterfall(spark, odd_dir).orderBy("step").collect()
    *titles, total = steps
    assert total.is_total and total.start_value == 0
    assert titles[-1].end_value == total.end_value == total.amount
    for before, after in zip(titles, titles[1:]):
        assert after.start_value == before.end_value


def test_running_total_ends_at_the_headline(spark, odd_dir):
    months = jobs.running_monthly_revenue(spark, odd_dir).orderBy("order_month").collect()
    assert months[-1].cumulative_net_revenue == jobs.overview_kpis(spark, odd_dir).first().net_revenue


def test_lines_and_headers_join_by_sort_merge(spark, sf_small):
    """Walk up from the scan of the order lines: it feeds a merge join and no broadcast."""
    plan = _plan(jobs.overview_kpis(spark, sf_small)).splitlines()
    depth = [len(line) - len(line.lstrip(" :+-*")) for line in plan]
    (scan,) = (i for i, line in enumerate(plan) if "FileScan" in line and "discount#" in line)
    above, level = [], depth[scan]
    for i in range(scan - 1, -1, -1):
        if depth[i] < level:
            above.append(plan[i])
            level = depth[i]
    assert any("SortMergeJoin" in line for line in above)
    assert not any("BroadcastExchange" in line for line in above)


def test_report_queries_stay_in_the_jvm(spark, sf_small):
    for name in ("category_performance", "ship_days_percentiles", "product_rank_in_category", "pareto_products"):
        plan = _plan(getattr(jobs, name)(spark, sf_small))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name


def test_migration_targets_join_without_shuffling_lines(spark, sf_small):
    from orderlens.sources import migrate
    from orderlens.plans import views

    target = jobs.target_database(spark, sf_small)
    migrate.migrate_tables(spark, jobs.source_tables(spark, sf_small), target)
    lines = spark.table(target.table("order_details"))
    headers = spark.table(target.table("order_headers"))
    plan = _plan(lines.join(headers, "order_id"))
    assert "Exchange hashpartitioning(order_id" not in plan
    view_rows = views.order_details_view(migrate.target_tables(spark, target)).count()
    assert view_rows == jobs.order_details_view(spark, sf_small).count()


def test_ranked_results_come_out_in_rank_order(spark, odd_dir):
    def column(df, name):
        return [r[name] for r in df.collect()]

    for name, col in (
        ("ship_days_by_shipper", "position"),
        ("revenue_by_title", "position"),
        ("revenue_per_order_by_employee", "position"),
        ("top_products", "rank"),
        ("bottom_employees", "rank"),
        ("customer_revenue_ranking", "rank"),
        ("revenue_waterfall", "step"),
    ):
        got = column(getattr(jobs, name)(spark, odd_dir), col)
        assert got == list(range(1, len(got) + 1)), name


def test_reports_over_the_snapshot_match_and_prune_months(spark, odd_dir):
    from orderlens.plans.filters import FilterContext

    ctx = FilterContext(date_range=("2021-03-15", "2021-06-10"), category="Drinks")
    from_snapshot = jobs.kept_lines_from_snapshot(spark, odd_dir, ctx)
    from_source = jobs.kept_lines(spark, odd_dir, ctx)
    assert sorted(map(tuple, reports.category_performance(from_snapshot).collect())) == sorted(
        map(tuple, reports.category_performance(from_source).collect())
    )
    assert sorted(map(tuple, reports.overview_kpis(from_snapshot).collect())) == sorted(
        map(tuple, reports.overview_kpis(from_source).collect())
    )
    plan = _plan(reports.overview_kpis(from_snapshot))
    assert "PartitionFilters: [isnotnull(order_month" in plan and "2021-03" in plan
    default = jobs.kept_lines_from_snapshot(spark, odd_dir)
    assert reports.overview_kpis(default).first() == jobs.overview_kpis(spark, odd_dir).first()
