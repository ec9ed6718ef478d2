"""Reference SQL of the queries whose result SQL can state, as one statement each.

Every statement runs over the raw tables registered under their names
(``order_details``, ``order_headers``, ``customers``, ...).  The order-line
view, the product view and the kept lines of a filter context are supplied
as common table expressions, so a query body can read ``order_details_view``,
``product_view`` or ``kept_lines``.  Tests run these statements in DuckDB and
compare them with the DataFrame plans.
"""

from __future__ import annotations

from orderlens.plans import filters, movements, planning, profile, quality, reconcile, repair, reports, views
from orderlens.plans.filters import FilterContext

# Query name -> SQL body over the raw tables and the three named results.
QUERY_SQL: dict[str, str] = {
    "order_details_view": "SELECT * FROM order_details_view",
    "product_view": "SELECT * FROM product_view",
    "revenue_change_drivers": movements.REVENUE_CHANGE_DRIVERS_SQL,
    "order_backlog": movements.ORDER_BACKLOG_SQL,
    "source_profile": profile.SOURCE_PROFILE_SQL,
    "repaired_fact_load": repair.REPAIRED_FACT_LOAD_SQL,
    "product_supplier_view": views.PRODUCT_SUPPLIER_VIEW_SQL,
    "apply_filters": "SELECT * FROM kept_lines",
    "filter_options": filters.FILTER_OPTIONS_SQL,
    "cascading_options": filters.CASCADING_OPTIONS_SQL,
    "date_bounds": filters.DATE_BOUNDS_SQL,
    "overview_kpis": reports.OVERVIEW_KPIS_SQL,
    "revenue_by_country": reports.REVENUE_BY_COUNTRY_SQL,
    "revenue_by_country_city": reports.REVENUE_BY_COUNTRY_CITY_SQL,
    "monthly_orders_revenue": reports.MONTHLY_ORDERS_REVENUE_SQL,
    "ship_days_by_shipper": reports.SHIP_DAYS_BY_SHIPPER_SQL,
    "ship_days_gauge": reports.SHIP_DAYS_GAUGE_SQL,
    "orders_by_product": reports.ORDERS_BY_PRODUCT_SQL,
    "orders_by_employee": reports.ORDERS_BY_EMPLOYEE_SQL,
    "category_performance": reports.CATEGORY_PERFORMANCE_SQL,
    "title_performance": reports.TITLE_PERFORMANCE_SQL,
    "revenue_by_title": reports.REVENUE_BY_TITLE_SQL,
    "revenue_per_order_by_employee": reports.REVENUE_PER_ORDER_BY_EMPLOYEE_SQL,
    "revenue_waterfall": reports.REVENUE_WATERFALL_SQL,
    "inventory_by_category": reports.INVENTORY_BY_CATEGORY_SQL,
    "stock_by_category": reports.STOCK_BY_CATEGORY_SQL,
    "inventory_rollup": reports.INVENTORY_ROLLUP_SQL,
    "top_products": reports.TOP_PRODUCTS_SQL,
    "bottom_products": reports.BOTTOM_PRODUCTS_SQL,
    "top_employees": reports.TOP_EMPLOYEES_SQL,
    "bottom_employees": reports.BOTTOM_EMPLOYEES_SQL,
    "customer_revenue_ranking": reports.CUSTOMER_REVENUE_RANKING_SQL,
    "product_rank_in_category": reports.PRODUCT_RANK_IN_CATEGORY_SQL,
    "pareto_products": reports.PARETO_PRODUCTS_SQL,
    "discount_share_by_category": reports.DISCOUNT_SHARE_BY_CATEGORY_SQL,
    "category_share_of_revenue": reports.CATEGORY_SHARE_OF_REVENUE_SQL,
    "category_product_rollup": reports.CATEGORY_PRODUCT_ROLLUP_SQL,
    "title_employee_rollup": reports.TITLE_EMPLOYEE_ROLLUP_SQL,
    "measures_by_date_role": reports.MEASURES_BY_DATE_ROLE_SQL,
    "monthly_category_revenue": reports.MONTHLY_CATEGORY_REVENUE_SQL,
    "running_monthly_revenue": reports.RUNNING_MONTHLY_REVENUE_SQL,
    "month_over_month_growth": reports.MONTH_OVER_MONTH_GROWTH_SQL,
    "shipper_monthly_ship_days": reports.SHIPPER_MONTHLY_SHIP_DAYS_SQL,
    "employee_monthly_performance": reports.EMPLOYEE_MONTHLY_PERFORMANCE_SQL,
    "ship_days_percentiles": reports.SHIP_DAYS_PERCENTILES_SQL,
    "breakdown_coverage": reports.BREAKDOWN_COVERAGE_SQL,
    "revenue_by_supplier": reports.REVENUE_BY_SUPPLIER_SQL,
    "orphan_order_lines": quality.ORPHAN_ORDER_LINES_SQL,
    "orders_without_lines": quality.ORDERS_WITHOUT_LINES_SQL,
    "unmatched_dimension_keys": quality.UNMATCHED_DIMENSION_KEYS_SQL,
    "duplicate_dimension_keys": quality.DUPLICATE_DIMENSION_KEYS_SQL,
    "duplicate_line_report": quality.DUPLICATE_LINE_REPORT_SQL,
    "line_quality_checks": quality.LINE_QUALITY_CHECKS_SQL,
    "source_control_totals": reconcile.SOURCE_CONTROL_TOTALS_SQL,
    "target_control_totals": reconcile.TARGET_CONTROL_TOTALS_SQL,
    "top_customers_by_country": reports.TOP_CUSTOMERS_BY_COUNTRY_SQL,
    "ship_days_by_country": reports.SHIP_DAYS_BY_COUNTRY_SQL,
    "average_order_value_by_month": reports.AVERAGE_ORDER_VALUE_BY_MONTH_SQL,
    "customer_order_frequency": reports.CUSTOMER_ORDER_FREQUENCY_SQL,
    "revenue_by_discount_band": reports.REVENUE_BY_DISCOUNT_BAND_SQL,
    "typed_table_load": "SELECT order_id, product_id, unit_price, quantity, discount FROM order_details",
    "stock_cover": planning.STOCK_COVER_SQL,
    "product_companions": planning.PRODUCT_COMPANIONS_SQL,
    "customer_retention": planning.CUSTOMER_RETENTION_SQL,
    "late_entry_report": planning.LATE_ENTRY_REPORT_SQL,
    "prebuilt_overview": planning.PREBUILT_OVERVIEW_SQL,
    # Building blocks of the views and reports.
    "source_table_scan": "SELECT * FROM order_details",
    "load_audit": (
        "SELECT 'order_details' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, "
        "CAST(count(*) AS BIGINT) AS rows_written, 'OK' AS status FROM order_details"
    ),
    "publish_views": "SELECT * FROM order_details_view",
    "view_scan": "SELECT * FROM product_view",
    "normalize_columns": "SELECT * FROM order_headers",
    "coerce_dates": "SELECT * FROM order_headers",
    "project_rename": (
        "SELECT customer_id, company_name AS customer_company, contact_name AS customer_contact, "
        "contact_title AS customer_title, city AS customer_city, country AS customer_country FROM customers"
    ),
    "filter_category": "SELECT * FROM kept_lines WHERE category_name = (SELECT min(category_name) FROM categories)",
    "filter_product": "SELECT * FROM kept_lines WHERE product_name = (SELECT min(product_name) FROM products)",
    "filter_country": (
        "SELECT * FROM kept_lines WHERE customer_country = (SELECT min(country) FROM customers)"
    ),
    "filter_employee": "SELECT * FROM kept_lines WHERE employee_name = (SELECT min(first_name) FROM employees)",
    "filter_date_range": (
        "SELECT * FROM order_details_view WHERE order_date BETWEEN (SELECT min(order_date) FROM order_headers) "
        "AND (SELECT min(order_date) FROM order_headers) + 365"
    ),
    "lines_join_orders": (
        "SELECT d.*, h.order_date, h.shipped_date, h.customer_id, h.employee_id, h.ship_via "
        "FROM order_details d JOIN order_headers h ON d.order_id = h.order_id"
    ),
    "order_dimension_lookup": (
        "SELECT h.order_id, h.order_date, h.shipped_date, h.customer_id, h.employee_id, h.ship_via, "
        "c.company_name AS customer_company, c.contact_name AS customer_contact, c.contact_title AS customer_title, "
        "c.city AS customer_city, c.country AS customer_country, e.last_name AS employee_last_name, "
        "e.first_name AS employee_name, e.title AS employee_title, e.hire_date, e.city AS employee_city, "
        "s.company_name AS shipping_company FROM order_headers h "
        "LEFT JOIN customers c ON h.customer_id = c.customer_id "
        "LEFT JOIN employees e ON h.employee_id = e.employee_id "
        "LEFT JOIN shippers s ON h.ship_via = s.shipper_id"
    ),
    "product_category_lookup": (
        "SELECT p.product_id, p.product_name, p.category_id, g.category_name "
        "FROM products p LEFT JOIN categories g ON p.category_id = g.category_id"
    ),
    "gross_revenue": "SELECT order_id, product_id, gross_revenue FROM order_details_view",
    "discount_amount": "SELECT order_id, product_id, discount_amount FROM order_details_view",
    "net_revenue": "SELECT order_id, product_id, net_revenue FROM order_details_view",
    "days_to_ship": "SELECT order_id, product_id, days_to_ship FROM order_details_view",
    "order_month": "SELECT order_id, product_id, strftime(order_date, '%Y-%m') AS order_month FROM order_details_view",
    "safe_ratio": reports.NET_REVENUE_PER_ORDER_BY_CATEGORY_SQL,
    "sort_by_measure": reports.REVENUE_BY_COUNTRY_SQL,
    "append_total_row": (
        "WITH g AS (" + reports.REVENUE_BY_COUNTRY_SQL + ") "
        "SELECT customer_country, false AS is_total, net_revenue FROM g UNION ALL "
        "SELECT 'Total', true, CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)) FROM g"
    ),
}


def standalone_sql(name: str, ctx: FilterContext | None = None) -> str:
    """One self-contained statement for query ``name`` under filter context ``ctx``."""
    predicate = (ctx or FilterContext()).sql_predicate()
    return (
        f"WITH order_details_view AS ({views.ORDER_DETAILS_VIEW_SQL}),\n"
        f"product_view AS ({views.PRODUCT_VIEW_SQL}),\n"
        f"kept_lines AS (SELECT * FROM order_details_view WHERE {predicate})\n"
        f"SELECT * FROM ({QUERY_SQL[name]}) AS result"
    )
