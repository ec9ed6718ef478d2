"""Known answers on the hand-built edge tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.plans import filters, pages, reconcile, reports, views
from orderlens.plans.filters import FilterContext
from orderlens.sources import readers

from fixtures import edge_tables


@pytest.fixture(scope="module")
def tables(spark):
    return edge_tables(spark)


@pytest.fixture(scope="module")
def lines(tables):
    return filters.apply_filters(views.order_details_view(tables))


def _map(df, key, *values):
    return {r[key]: tuple(r[v] for v in values) for r in df.collect()}


def test_view_drops_orphans_and_keeps_null_lookups(tables):
    view = views.order_details_view(tables)
    assert view.count() == 6
    row = view.where("order_id = 102").first()
    assert row.customer_country is None and row.shipping_company == "Slow" and row.days_to_ship is None


def test_overview_kpis(lines):
    r = reports.overview_kpis(lines).first()
    assert (r.gross_revenue, r.discount_amount, r.net_revenue) == (Decimal("180"), Decimal("27"), Decimal("153"))
    assert (r.orders, r.quantity, r.avg_days_to_ship) == (4, 25, 3.0)


def test_overview_kpis_date_range_and_empty(tables):
    view = views.order_details_view(tables)
    r = reports.overview_kpis(filters.apply_filters(view, FilterContext(date_range=("2024-02-01", "2024-04-15")))).first()
    assert (r.gross_revenue, r.discount_amount, r.net_revenue, r.orders, r.quantity, r.avg_days_to_ship) == (
        80, 0, 80, 2, 13, 10.0
    )
    empty = reports.overview_kpis(filters.apply_filters(view, FilterContext(category="None such"))).first()
    assert tuple(empty) == (0, 0, 0, 0, 0, 0.0)


def test_breakdowns(lines):
    assert _map(reports.revenue_by_country(lines), "customer_country", "net_revenue") == {
        "Aland": (Decimal("73"),),
        "Bland": (Decimal("30"),),
    }
    assert _map(reports.monthly_orders_revenue(lines), "order_month", "orders", "gross_revenue") == {
        "2024-01": (1, 60), "2024-02": (1, 30), "2024-04": (2, 90),
    }
    ship = reports.ship_days_by_shipper(lines).orderBy("position").collect()
    assert [(r.shipping_company, r.avg_days_to_ship) for r in ship] == [("Fast", 4.0), ("Slow", None)]
    assert _map(reports.orders_by_product(lines), "product_name", "orders") == {
        "Juice": (1,), "Mystery": (1,), "Nuts": (2,), "Tea": (2,),
    }
    assert [r.product_name for r in reports.top_products(lines, 1).collect()] == ["Nuts"]
    assert [r.product_name for r in reports.bottom_products(lines, 1).collect()] == ["Juice"]


def test_category_performance_total_counts_orders_per_group(lines):
    got = {(r.category_name, r.is_total): tuple(r)[2:] for r in reports.category_performance(lines).collect()}
    assert got[("Drinks", False)] == (2, 6, 70, 2, 68)
    assert got[("Snacks", False)] == (2, 14, 70, 5, 65)
    assert got[("Total", True)] == (4, 20, 140, 7, 133)


def test_inventory_ignores_filters(tables):
    got = {(r.category_name, r.is_total): (r.units_in_stock, r.units_on_order)
           for r in reports.inventory_by_category(views.product_view(tables)).collect()}
    assert got == {("Drinks", False): (15, 10), ("Snacks", False): (0, 0), ("Total", True): (15, 10)}


def test_employee_results(lines):
    assert _map(reports.orders_by_employee(lines), "employee_name", "orders") == {"Kim": (1,), "Sam": (2,)}
    titles = {(r.employee_title, r.is_total): tuple(r)[2:] for r in reports.title_performance(lines).collect()}
    assert titles[("Lead", False)] == (1, 3, 30, 0, 30)
    assert titles[("Rep", False)] == (2, 17, 110, 7, 103)
    assert titles[("Total", True)] == (3, 20, 140, 7, 133)
    per_order = reports.revenue_per_order_by_employee(lines).orderBy("position").collect()
    assert [(r.employee_name, r.revenue_per_order) for r in per_order] == [("Kim", 50.0), ("Sam", 41.5)]
    steps = reports.revenue_waterfall(lines).orderBy("step").collect()
    assert [(r.label, r.start_value, r.end_value, r.is_total) for r in steps] == [
        ("Lead", 0, 30, False), ("Rep", 30, 133, False), ("Total", 0, 133, True),
    ]


def test_reconcile_metrics_notice_orphan_line(tables):
    src = reconcile.source_control_totals(tables.order_details)
    tgt = reconcile.target_control_totals(views.order_details_view(tables))
    got = {r.metric: (r.source_value, r.target_value, r.status) for r in reconcile.reconcile_metrics(src, tgt).collect()}
    assert got["gross_revenue"] == (190.0, 180.0, "MISMATCH")
    assert got["net_revenue"] == (163.0, 153.0, "MISMATCH")
    assert got["orders"] == (5.0, 4.0, "MISMATCH")
    assert got["quantity"] == (26.0, 25.0, "MISMATCH")
    assert got["discount"] == (27.0, 27.0, "OK")


def test_tolerance_is_strict(spark):
    a = spark.createDataFrame([(1.00, 0.0, 0.0, 0, 0)], "gross_revenue double, discount_amount double, net_revenue double, orders long, quantity long")
    b = spark.createDataFrame([(1.01, 0.0, 0.0, 0, 0)], a.schema)
    got = {r.metric: r.status for r in reconcile.reconcile_metrics(a, b).collect()}
    assert got["gross_revenue"] == "MISMATCH"
    c = spark.createDataFrame([(1.005, 0.0, 0.0, 0, 0)], a.schema)
    assert {r.metric: r.status for r in reconcile.reconcile_metrics(a, c).collect()}["gross_revenue"] == "OK"


def test_rollup_distinct_orders_are_true(lines):
    got = {(r.level, r.category_name, r.product_name): r.orders for r in reports.category_product_rollup(lines).collect()}
    assert got[("grand", None, None)] == 3
    assert got[("category", "Drinks", None)] == 2
    assert got[("product", "Snacks", "Nuts")] == 2


def test_rollup_grand_row_on_empty_input(tables):
    empty = filters.apply_filters(views.order_details_view(tables), FilterContext(country="Nowhere"))
    rows = reports.category_product_rollup(empty).collect()
    assert [(r.level, r.orders, r.net_revenue) for r in rows] == [("grand", 0, 0)]


def test_waterfall_on_empty_input_is_total_only(tables):
    empty = filters.apply_filters(views.order_details_view(tables), FilterContext(country="Nowhere"))
    rows = reports.revenue_waterfall(empty).collect()
    assert [(r.step, r.label, r.amount, r.is_total) for r in rows] == [(1, "Total", 0, True)]


def test_all_is_an_ordinary_value(tables):
    view = views.order_details_view(tables)
    assert filters.apply_filters(view, FilterContext(category="All")).count() == 0


def test_city_and_title_filters(tables):
    view = views.order_details_view(tables)
    assert {r.order_id for r in filters.filter_city_title(view, "Port").collect()} == {100, 101, 103}
    assert [r.order_id for r in filters.filter_city_title(view, "Port", "Rep").collect()] == [100] * 3
    assert filters.filter_city_title(view, "port").count() == 0


def test_product_choices_of_a_category(tables):
    view = views.order_details_view(tables)
    assert [tuple(r) for r in filters.cascading_options(view, "Drinks").orderBy("position").collect()] == [("Juice", 1), ("Tea", 2)]
    assert filters.cascading_options(view, "Empty").count() == 0


def test_measures_by_shipped_and_hire_month(lines):
    shipped = {r.month: tuple(r)[1:] for r in reports.measures_by_date_role(lines, "shipped").collect()}
    assert shipped == {"2024-02": (2, 10, 90, 7, 83), "2024-04": (1, 5, 40, 20, 20)}
    hired = lines.withColumn("hire_date", F.when(F.col("employee_id") == 3, F.to_date(F.lit("2020-03-09"))))
    assert [tuple(r) for r in reports.measures_by_date_role(hired, "hire").collect()] == [("2020-03", 1, 10, 50, 0, 50)]


def test_category_page_values(spark, tables, lines, tmp_path):
    page = pages.write_page(spark, "category_product", lines, views.product_view(tables), str(tmp_path))
    got = {(r.section, r.label, r.measure): float(r.value) for r in page.collect()}
    assert got["category_performance", "Drinks", "net_revenue"] == 68
    assert got["category_performance", "Total", "net_revenue"] == 133
    assert got["top_products", "Nuts", "orders"] == got["top_products", "Tea", "orders"] == 2
    assert got["inventory", "Drinks", "units_in_stock"] == 15


def test_upper_case_names_and_text_dates(spark):
    raw = spark.createDataFrame([(1, "2024-02-29"), (2, None)], "ORDER_ID long, Order_Date string")
    typed = readers.coerce_dates(readers.normalize_columns(raw))
    assert typed.dtypes == [("order_id", "bigint"), ("order_date", "date")]
    assert [r.order_date for r in typed.orderBy("order_id").collect()] == [dt.date(2024, 2, 29), None]
