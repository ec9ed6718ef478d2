"""Queries that SQL cannot state exactly: checked by round trips, brute force or bounds."""

import math
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.functions.labels import compact_label
from orderlens.plans import filters, pages, reports, views
from orderlens.sources import migrate, snapshots
from orderlens.sources.readers import read_parquet_tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def label_of(spark, value) -> str:
    """The label of one number; its rule is tested by itself."""
    return spark.range(1).select(compact_label(F.lit(float(value)))).first()[0]


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_kpi_labels(spark, odd_dir):
    kpis = jobs.overview_kpis(spark, odd_dir).first()
    got = {r.metric: (r.value, r.label) for r in jobs.kpi_labels(spark, odd_dir).collect()}
    assert got["orders"] == (float(kpis.orders), f"{kpis.orders:,}")
    assert got["avg_days_to_ship"][1] == f"{kpis.avg_days_to_ship:.2f}"
    for m in ("gross_revenue", "discount_amount", "net_revenue", "quantity"):
        assert got[m] == (float(kpis[m]), label_of(spark, kpis[m]))


def test_compact_number_labels(spark, odd_dir):
    perf = {r.category_name: r.net_revenue for r in jobs.category_performance(spark, odd_dir).collect()}
    got = {r.category_name: (r.net_revenue, r.label) for r in jobs.compact_number_labels(spark, odd_dir).collect()}
    assert got == {k: (v, label_of(spark, v)) for k, v in perf.items()}


def test_approx_distinct_within_bound(spark, odd_dir):
    exact = {r.product_name: r.orders for r in jobs.orders_by_product(spark, odd_dir).collect()}
    est = {r.product_name: r.orders_estimate for r in jobs.approx_orders_by_product(spark, odd_dir).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.1 * exact[k] and est[k] >= 1 for k in exact)
    lines = jobs.kept_lines(spark, odd_dir)
    exact_c = {
        r.customer_country: r.n
        for r in lines.where("customer_country IS NOT NULL").groupBy("customer_country")
        .agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    est_c = {r.customer_country: r.customers_estimate for r in jobs.approx_distinct_customers_by_country(spark, odd_dir).collect()}
    assert set(est_c) == set(exact_c)
    assert all(abs(est_c[k] - exact_c[k]) <= 0.1 * exact_c[k] for k in exact_c)


def test_approx_quantiles_rank_error(spark, odd_dir):
    lines = jobs.kept_lines(spark, odd_dir).where("shipping_company IS NOT NULL AND days_to_ship IS NOT NULL")
    values = {}
    for r in lines.select("shipping_company", "days_to_ship").collect():
        values.setdefault(r.shipping_company, []).append(r.days_to_ship)
    got = {r.shipping_company: r for r in jobs.approx_ship_days_quantiles(spark, odd_dir).collect()}
    assert set(got) == set(values)
    for company, vals in values.items():
        n = len(vals)
        assert got[company].shipped_lines == n
        for q, v in ((0.5, got[company].p50_days), (0.9, got[company].p90_days)):
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x >= v for x in vals) >= (1 - q - 0.01) * n


def _landing(spark, source_dir: str, parts: int) -> tuple[str, list]:
    """Split the order lines into ``parts`` files, returned as frames to drop in one by one."""
    lines = spark.read.parquet(f"{source_dir}/order_details.parquet")
    pieces = lines.randomSplit([1.0] * parts, seed=1)
    return fresh_dir(), pieces


def test_streaming_jobs_match_batch(spark, odd_dir):
    assert _rows(jobs.streaming_overview_kpis(spark, odd_dir)) == _rows(jobs.overview_kpis(spark, odd_dir))
    assert _rows(jobs.streaming_monthly_revenue(spark, odd_dir)) == _rows(jobs.monthly_orders_revenue(spark, odd_dir))


def test_fact_snapshots(spark, odd_dir):
    view_rows = _rows(snapshots.with_order_month(jobs.order_details_view(spark, odd_dir)))
    root = fresh_dir()
    first = jobs.fact_snapshot(spark, odd_dir, 300, output=root)
    assert _rows(first) == view_rows
    v1 = snapshots.latest_committed(spark, root)
    jobs.fact_snapshot(spark, odd_dir, 300, output=root)
    assert snapshots.latest_committed(spark, root) == v1
    jobs.fact_snapshot(spark, odd_dir, 0, output=root)
    assert snapshots.latest_committed(spark, root).name != v1.name
    assert _rows(jobs.incremental_fact_snapshot(spark, odd_dir)) == view_rows


def test_pages_match_single_queries(spark, sf_small):
    long = jobs.overview_report(spark, sf_small)
    got = {(r.section, r.label, r.measure): r.value for r in long.collect()}
    kpis = jobs.overview_kpis(spark, sf_small).first()
    assert got[("kpis", None, "net_revenue")] == float(kpis.net_revenue)
    for r in jobs.ship_days_by_shipper(spark, sf_small).collect():
        assert got[("ship_days", r.shipping_company, "avg_days_to_ship")] == r.avg_days_to_ship
    emp = jobs.employee_report(spark, sf_small)
    sections = {r.section for r in emp.collect()}
    assert sections == {"top_employees", "bottom_employees", "title_performance", "waterfall", "revenue_per_order"}


def test_report_refresh_counts(spark, sf_small):
    root = fresh_dir()
    out = {r.table_name: r.row_count for r in jobs.report_refresh(spark, sf_small, output=root).collect()}
    assert out["filter_options"] == jobs.filter_options(spark, sf_small).count()
    assert out["kpis"] == 1 and out["date_bounds"] == 1
    assert out["category_performance"] == jobs.category_performance(spark, sf_small).count()
    assert out["waterfall"] == jobs.revenue_waterfall(spark, sf_small).count()
    stored = pages.read_report_table(spark, root, "top_products")
    assert _rows(stored) == _rows(jobs.top_products(spark, sf_small))


def test_migration_is_rerunnable_and_empty_source_gives_empty_target(spark, sf_small):
    tables = read_parquet_tables(spark, sf_small)
    target = migrate.TargetDatabase("orderlens_test_target", f"{fresh_dir()}/db")
    audit1 = _rows(migrate.migrate_tables(spark, tables, target))
    audit2 = _rows(migrate.migrate_tables(spark, tables, target))
    assert audit1 == audit2 and all(r[3] == "OK" for r in audit1)
    assert _rows(spark.table(target.table("order_details"))) == _rows(tables.order_details)
    view = spark.table(f"{target.name}.order_details_view")
    assert _rows(view) == _rows(views.order_details_view(tables))
    empty = tables.order_details.limit(0)
    read, written = migrate.typed_table_load(spark, empty, migrate.SPECS["order_details"], target)
    assert (read, written) == (0, 0)
    assert spark.table(target.table("order_details")).schema == tables.order_details.schema


def test_reconcile_notices_faults(spark, sf_small):
    from orderlens.plans import reconcile

    tables = read_parquet_tables(spark, sf_small)
    src = tables.frames
    # Drop one line, duplicate one product row and change one price on the target side.
    one = tables.order_details.limit(1)
    faulty = dict(src)
    faulty["order_details"] = tables.order_details.exceptAll(one)
    faulty["products"] = tables.products.unionAll(tables.products.where("product_id = 1"))
    counts = reconcile.reconcile_row_counts(spark, src, faulty)
    status = {r.table_name: r.status for r in counts.collect()}
    assert status["products"] == status["order_details"] == "MISMATCH" and status["shippers"] == "OK"
    ft = tables.replace(**{"products": faulty["products"]})
    metrics = reconcile.reconcile_metrics(
        reconcile.source_control_totals(tables.order_details),
        reconcile.target_control_totals(views.order_details_view(ft)),
    )
    verdict = reconcile.reconcile_verdict(counts, metrics).first()
    assert verdict.counts_match is False and verdict.metrics_match is False
    priced = tables.order_details.withColumn(
        "unit_price", F.when(F.col("product_id") == 2, F.col("unit_price") + 1).otherwise(F.col("unit_price"))
    )
    m2 = {r.metric: r.status for r in reconcile.reconcile_metrics(
        reconcile.source_control_totals(tables.order_details), reconcile.source_control_totals(priced)
    ).collect()}
    assert m2["gross_revenue"] == "MISMATCH" and m2["orders"] == "OK"


def test_hierarchy_revenue_sums_each_member_once(spark, odd_dir):
    team = {r.employee_id: r for r in jobs.employee_hierarchy_revenue(spark, odd_dir).collect()}
    depth = {r.employee_id: r for r in jobs.employee_reporting_depth(spark, odd_dir).collect()}
    employees = spark.read.parquet(f"{odd_dir}/employees.parquet").select("employee_id", "reports_to").collect()
    parent = {r.employee_id: r.reports_to for r in employees}
    members = {e: set() for e in parent}
    for e in parent:
        cur, seen = e, set()
        while cur in parent and cur not in seen:
            seen.add(cur)
            members[cur].add(e)
            cur = parent[cur]
    own = {e: team[e].own_net_revenue for e in parent}
    for e in parent:
        assert team[e].team_size == len(members[e])
        assert team[e].team_net_revenue == sum(own[m] for m in members[e])
    heads = [e for e in parent if depth[e].depth == 0]
    assert all(depth[e].top_id == e for e in heads)
    assert math.isclose(
        float(sum(own.values())),
        float(sum(r.net_revenue for r in jobs.overview_kpis(spark, odd_dir).collect())) - float(
            jobs.kept_lines(spark, odd_dir).where(
                ~F.col("employee_id").isin(list(parent)) | F.col("employee_id").isNull()
            ).agg(F.coalesce(F.sum("net_revenue"), F.lit(0))).first()[0]
        ),
        rel_tol=1e-12,
    )


def test_filter_context_pushes_predicates_to_scans(spark, sf_small):
    ctx = filters.FilterContext(country="Germany", date_range=("2020-01-01", "2020-12-31"))
    plan = reports.overview_kpis(jobs.kept_lines(spark, sf_small, ctx))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan
    assert "EqualTo(country,Germany)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("partitions", ["3", "11"])
def test_results_do_not_depend_on_partition_count(spark, sf_small, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    base = _rows(jobs.category_product_rollup(spark, sf_small))
    options = _rows(jobs.filter_options(spark, sf_small))
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert _rows(jobs.category_product_rollup(spark, sf_small)) == base
        assert _rows(jobs.filter_options(spark, sf_small)) == options
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_lost_target_table_is_reported(spark, sf_small):
    jobs.migrate_tables(spark, sf_small)
    assert {r.status for r in jobs.reconcile_row_counts(spark, sf_small).collect()} == {"OK"}
    target = jobs.target_database(spark, sf_small)
    spark.sql(f"DROP VIEW {target.table('shippers')}")
    found = {r.table_name: (r.target_rows, r.status) for r in jobs.reconcile_row_counts(spark, sf_small).collect()}
    assert found["shippers"] == (0, "MISMATCH")
    jobs.verify_migration(spark, sf_small).collect()
    verdict = spark.table(target.table("migration_verdict")).first()
    assert (verdict.counts_match, verdict.metrics_match) == (False, False)
    jobs.migrate_tables(spark, sf_small)


def test_stream_state_outlives_the_checkpoint_folder(spark, sf_small):
    """A later session has another checkpoint folder and must go on where the stream stopped."""
    before = spark.sparkContext.getCheckpointDir()
    first = jobs._stream_locations(spark, sf_small, "kept_lines")
    spark.sparkContext.setCheckpointDir(fresh_dir())
    assert jobs._stream_locations(spark, sf_small, "kept_lines") == first
    spark.sparkContext.setCheckpointDir(before)


@pytest.mark.parametrize(
    "job, column",
    [
        (jobs.filter_category, "category_name"),
        (jobs.filter_product, "product_name"),
        (jobs.filter_country, "customer_country"),
        (jobs.filter_employee, "employee_name"),
    ],
)
def test_single_filters_take_a_value(spark, sf_small, job, column):
    dated = jobs.order_details_view(spark, sf_small).where("order_date is not null")  # others lie in no date range
    counts = {row[column]: row["count"] for row in dated.groupBy(column).count().collect()}
    value = max(v for v in counts if v is not None)
    kept = job(spark, sf_small, value).groupBy(column).count().collect()
    assert [tuple(row) for row in kept] == [(value, counts[value])]
