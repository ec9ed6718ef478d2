"""Report results over the kept order lines of a filter context.

Every function takes ``lines`` - the order-line view after ``apply_filters`` -
and returns a lazy DataFrame.  Breakdowns drop lines whose group key is NULL;
headline measures count every kept line.  Sums skip NULLs and are 0 over
nothing; distinct order counts are exact.

Each ``*_SQL`` constant states the same result in SQL over ``kept_lines`` (the
filtered view) and, for inventory, ``product_view``; tests run them in DuckDB.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.labels import compact_label, thousands_label, two_decimals_label
from orderlens.functions.measures import (
    AMOUNT_SUM,
    FIVE_MEASURE_NAMES,
    discount_measure,
    five_measures,
    gross_measure,
    month_label,
    net_measure,
    orders_measure,
    quantity_measure,
    safe_ratio,
)
from orderlens.operators.joins import attach_single_row, bounded_broadcast
from orderlens.operators.ranking import (
    distributed_positions,
    distributed_running_sum,
    small_positions,
    top_k,
    top_k_per_group,
)
from orderlens.operators.summarize import append_total_row, rollup_levels, rollup_with_orders, summarize, summarize_stored

# ---------------------------------------------------------------- headline


def headline_measures() -> list[Column]:
    """The five measures and mean days to ship, which is 0.0 when no line is shipped."""
    return [*five_measures(), F.coalesce(F.avg("days_to_ship"), F.lit(0.0)).alias("avg_days_to_ship")]


def overview_kpis(lines: DataFrame, stored: bool = False) -> DataFrame:
    """Exactly one row: orders, quantity, gross, discount, net and mean days to ship.

    Mean days to ship is weighted per line (not per order) over shipped lines.
    ``stored`` lines are read from files (see ``summarize_stored``).
    """
    orders, *sums = headline_measures()
    return summarize_stored(lines, [], [orders], sums) if stored else lines.agg(orders, *sums)


OVERVIEW_KPIS_SQL = """
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(gross_revenue), 0) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(coalesce(sum(discount_amount), 0) AS DECIMAL(38,6)) AS discount_amount,
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)) AS net_revenue,
       coalesce(avg(days_to_ship), 0.0) AS avg_days_to_ship
FROM kept_lines
"""


def kpi_labels(lines: DataFrame) -> DataFrame:
    """The six headline measures as (metric, value, label) display rows."""
    kpis = overview_kpis(lines)
    long = kpis.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                    for m in ("gross_revenue", "discount_amount", "net_revenue", "quantity", "orders", "avg_days_to_ship")
                ]
            )
        ).alias("kv")
    ).select("kv.metric", "kv.value")
    return long.withColumn(
        "label",
        F.when(F.col("metric") == "orders", thousands_label(F.col("value")))
        .when(F.col("metric") == "avg_days_to_ship", two_decimals_label(F.col("value")))
        .otherwise(compact_label(F.col("value"))),
    )


# ---------------------------------------------------------------- breakdowns


def revenue_by_country(lines: DataFrame) -> DataFrame:
    return summarize(lines, "customer_country", [net_measure()])


REVENUE_BY_COUNTRY_SQL = """
SELECT customer_country, CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)) AS net_revenue
FROM kept_lines WHERE customer_country IS NOT NULL GROUP BY customer_country
"""


def revenue_by_country_city(lines: DataFrame) -> DataFrame:
    return summarize(lines, ["customer_country", "customer_city"], [net_measure()])


REVENUE_BY_COUNTRY_CITY_SQL = """
SELECT customer_country, customer_city, CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)) AS net_revenue
FROM kept_lines WHERE customer_country IS NOT NULL AND customer_city IS NOT NULL
GROUP BY customer_country, customer_city
"""


def monthly_orders_revenue(lines: DataFrame, stored: bool = False) -> DataFrame:
    """Distinct orders and gross revenue per ``yyyy-MM`` order month with lines."""
    dated = lines.withColumn("order_month", month_label("order_date"))
    if stored:
        return summarize_stored(dated, "order_month", [orders_measure()], [gross_measure()])
    return summarize(dated, "order_month", [orders_measure(), gross_measure()])


MONTHLY_ORDERS_REVENUE_SQL = """
SELECT strftime(order_date, '%Y-%m') AS order_month,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(coalesce(sum(gross_revenue), 0) AS DECIMAL(38,2)) AS gross_revenue
FROM kept_lines WHERE order_date IS NOT NULL GROUP BY 1
"""


def ship_days_by_shipper(lines: DataFrame) -> DataFrame:
    """Mean days to ship per shipping company, fastest first (unshipped: NULL, last)."""
    per = summarize(lines, "shipping_company", [F.avg("days_to_ship").alias("avg_days_to_ship")])
    return small_positions(per, [F.col("avg_days_to_ship").asc_nulls_last(), F.col("shipping_company").asc()])


SHIP_DAYS_BY_SHIPPER_SQL = """
SELECT shipping_company, avg_days_to_ship,
       CAST(row_number() OVER (ORDER BY avg_days_to_ship ASC NULLS LAST, shipping_company) AS INTEGER) AS position
FROM (SELECT shipping_company, avg(days_to_ship) AS avg_days_to_ship
      FROM kept_lines WHERE shipping_company IS NOT NULL GROUP BY shipping_company) t
"""


def ship_days_gauge(lines: DataFrame) -> DataFrame:
    """Mean, minimum and maximum days to ship over shipped kept lines."""
    return lines.agg(
        F.avg("days_to_ship").alias("avg_days_to_ship"),
        F.min("days_to_ship").alias("min_days"),
        F.max("days_to_ship").alias("max_days"),
    )


SHIP_DAYS_GAUGE_SQL = """
SELECT avg(days_to_ship) AS avg_days_to_ship, min(days_to_ship) AS min_days, max(days_to_ship) AS max_days
FROM kept_lines
"""


def orders_by_product(lines: DataFrame) -> DataFrame:
    return summarize(lines, "product_name", [orders_measure()])


ORDERS_BY_PRODUCT_SQL = """
SELECT product_name, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM kept_lines WHERE product_name IS NOT NULL GROUP BY product_name
"""


def orders_by_employee(lines: DataFrame) -> DataFrame:
    return summarize(lines, "employee_name", [orders_measure()])


ORDERS_BY_EMPLOYEE_SQL = """
SELECT employee_name, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM kept_lines WHERE employee_name IS NOT NULL GROUP BY employee_name
"""

_FIVE_SQL = """CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(gross_revenue), 0) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(coalesce(sum(discount_amount), 0) AS DECIMAL(38,6)) AS discount_amount,
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)) AS net_revenue"""


def _performance_sql(key: str) -> str:
    return f"""
WITH g AS (
  SELECT {key}, {_FIVE_SQL}
  FROM kept_lines WHERE {key} IS NOT NULL GROUP BY {key}
)
SELECT {key}, false AS is_total, orders, quantity, gross_revenue, discount_amount, net_revenue FROM g
UNION ALL
SELECT 'Total', true, CAST(coalesce(sum(orders), 0) AS BIGINT), CAST(coalesce(sum(quantity), 0) AS BIGINT),
       CAST(coalesce(sum(gross_revenue), 0) AS DECIMAL(38,2)), CAST(coalesce(sum(discount_amount), 0) AS DECIMAL(38,6)),
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6))
FROM g
"""


def category_performance(lines: DataFrame) -> DataFrame:
    """Five measures per category, then a Total row that sums the category rows."""
    return category_performance_from(summarize(lines, "category_name", five_measures()))


CATEGORY_PERFORMANCE_SQL = _performance_sql("category_name")


def title_performance(lines: DataFrame) -> DataFrame:
    """Five measures per employee job title, then a Total row of their sums."""
    return append_total_row(summarize(lines, "employee_title", five_measures()), "employee_title", FIVE_MEASURE_NAMES)


TITLE_PERFORMANCE_SQL = _performance_sql("employee_title")


def revenue_by_title(lines: DataFrame) -> DataFrame:
    """Net revenue per job title, smallest first."""
    per = summarize(lines, "employee_title", [net_measure()])
    return small_positions(per, [F.col("net_revenue").asc(), F.col("employee_title").asc()])


REVENUE_BY_TITLE_SQL = """
SELECT employee_title, net_revenue,
       CAST(row_number() OVER (ORDER BY net_revenue, employee_title) AS INTEGER) AS position
FROM (SELECT employee_title, CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)) AS net_revenue
      FROM kept_lines WHERE employee_title IS NOT NULL GROUP BY employee_title) t
"""


def revenue_per_order_by_employee(lines: DataFrame) -> DataFrame:
    """Net revenue divided by distinct orders per employee first name, largest first."""
    per = summarize(lines, "employee_name", [orders_measure(), net_measure()]).withColumn(
        "revenue_per_order", safe_ratio(F.col("net_revenue"), F.col("orders"))
    )
    return small_positions(per, [F.col("revenue_per_order").desc_nulls_last(), F.col("employee_name").asc()])


REVENUE_PER_ORDER_BY_EMPLOYEE_SQL = """
SELECT employee_name, orders, net_revenue, revenue_per_order,
       CAST(row_number() OVER (ORDER BY revenue_per_order DESC NULLS LAST, employee_name) AS INTEGER) AS position
FROM (SELECT employee_name, orders, net_revenue,
             CASE WHEN orders = 0 THEN NULL ELSE CAST(net_revenue AS DOUBLE) / CAST(orders AS DOUBLE) END AS revenue_per_order
      FROM (SELECT employee_name, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
                   CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)) AS net_revenue
            FROM kept_lines WHERE employee_name IS NOT NULL GROUP BY employee_name) a) b
"""


def revenue_waterfall(lines: DataFrame) -> DataFrame:
    """Waterfall of net revenue by job title, closed by a Total step from 0 to the sum.

    Titles are few (bounded by the employees table), so the running level is a
    single window over the per-title rows.
    """
    return _waterfall_steps(revenue_by_title(lines))


def _waterfall_steps(titles: DataFrame) -> DataFrame:
    """Waterfall steps from (employee_title, net_revenue, position) rows."""
    w = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    steps = titles.select(
        F.col("position").alias("step"),
        F.col("employee_title").alias("label"),
        F.col("net_revenue").alias("amount"),
        F.coalesce(F.sum("net_revenue").over(w), F.lit(0)).cast(AMOUNT_SUM).alias("start_value"),
        F.lit(False).alias("is_total"),
    ).withColumn("end_value", (F.col("start_value") + F.col("amount")).cast(AMOUNT_SUM))
    total = titles.agg(
        (F.count(F.lit(1)) + 1).cast("int").alias("step"),
        F.coalesce(F.sum("net_revenue"), F.lit(0)).cast(AMOUNT_SUM).alias("amount"),
    ).select(
        "step",
        F.lit("Total").alias("label"),
        "amount",
        F.lit(0).cast(AMOUNT_SUM).alias("start_value"),
        F.col("amount").alias("end_value"),
        F.lit(True).alias("is_total"),
    )
    cols = ["step", "label", "amount", "start_value", "end_value", "is_total"]
    return steps.select(*cols).unionByName(total.select(*cols))


REVENUE_WATERFALL_SQL = f"""
WITH t AS ({REVENUE_BY_TITLE_SQL})
SELECT position AS step, employee_title AS label, net_revenue AS amount,
       CAST(coalesce(sum(net_revenue) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DECIMAL(38,6)) AS start_value,
       CAST(sum(net_revenue) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6)) AS end_value,
       false AS is_total
FROM t
UNION ALL
SELECT CAST(count(*) + 1 AS INTEGER), 'Total', CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)),
       CAST(0 AS DECIMAL(38,6)), CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)), true
FROM t
"""


# ---------------------------------------------------------------- inventory (product view, no filter)


def inventory_by_category(products: DataFrame) -> DataFrame:
    """Units in stock and on order per category over all products, with a Total row."""
    per = summarize(
        products,
        "category_name",
        [
            F.coalesce(F.sum("units_in_stock"), F.lit(0)).cast("bigint").alias("units_in_stock"),
            F.coalesce(F.sum("units_on_order"), F.lit(0)).cast("bigint").alias("units_on_order"),
        ],
    )
    return append_total_row(per, "category_name", ["units_in_stock", "units_on_order"])


INVENTORY_BY_CATEGORY_SQL = """
WITH g AS (
  SELECT category_name, CAST(coalesce(sum(units_in_stock), 0) AS BIGINT) AS units_in_stock,
         CAST(coalesce(sum(units_on_order), 0) AS BIGINT) AS units_on_order
  FROM product_view WHERE category_name IS NOT NULL GROUP BY category_name
)
SELECT category_name, false AS is_total, units_in_stock, units_on_order FROM g
UNION ALL
SELECT 'Total', true, CAST(coalesce(sum(units_in_stock), 0) AS BIGINT), CAST(coalesce(sum(units_on_order), 0) AS BIGINT) FROM g
"""


def stock_by_category(products: DataFrame) -> DataFrame:
    return summarize(
        products, "category_name", [F.coalesce(F.sum("units_in_stock"), F.lit(0)).cast("bigint").alias("units_in_stock")]
    )


STOCK_BY_CATEGORY_SQL = """
SELECT category_name, CAST(coalesce(sum(units_in_stock), 0) AS BIGINT) AS units_in_stock
FROM product_view WHERE category_name IS NOT NULL GROUP BY category_name
"""


def inventory_rollup(products: DataFrame) -> DataFrame:
    """Stock and on-order units at product-name, category and grand level."""
    aggs = [
        F.coalesce(F.sum("units_in_stock"), F.lit(0)).cast("bigint").alias("units_in_stock"),
        F.coalesce(F.sum("units_on_order"), F.lit(0)).cast("bigint").alias("units_on_order"),
    ]
    return rollup_levels(products, "category_name", "product_name", aggs, ("product", "category", "grand")).select(
        "level", "category_name", "product_name", "units_in_stock", "units_on_order"
    )


INVENTORY_ROLLUP_SQL = """
WITH p AS (SELECT * FROM product_view WHERE category_name IS NOT NULL)
SELECT 'product' AS level, category_name, product_name,
       CAST(coalesce(sum(units_in_stock), 0) AS BIGINT) AS units_in_stock,
       CAST(coalesce(sum(units_on_order), 0) AS BIGINT) AS units_on_order
FROM p WHERE product_name IS NOT NULL GROUP BY category_name, product_name
UNION ALL
SELECT 'category', category_name, NULL, CAST(coalesce(sum(units_in_stock), 0) AS BIGINT),
       CAST(coalesce(sum(units_on_order), 0) AS BIGINT)
FROM p GROUP BY category_name
UNION ALL
SELECT 'grand', NULL, NULL, CAST(coalesce(sum(units_in_stock), 0) AS BIGINT), CAST(coalesce(sum(units_on_order), 0) AS BIGINT)
FROM p
"""


# ---------------------------------------------------------------- rankings


def top_products(lines: DataFrame, k: int = 5) -> DataFrame:
    return top_k(orders_by_product(lines), [F.col("orders").desc(), F.col("product_name").asc()], k).select(
        "rank", "product_name", "orders"
    )


def bottom_products(lines: DataFrame, k: int = 5) -> DataFrame:
    return top_k(orders_by_product(lines), [F.col("orders").asc(), F.col("product_name").asc()], k).select(
        "rank", "product_name", "orders"
    )


def top_employees(lines: DataFrame, k: int = 5) -> DataFrame:
    return top_k(orders_by_employee(lines), [F.col("orders").desc(), F.col("employee_name").asc()], k).select(
        "rank", "employee_name", "orders"
    )


def bottom_employees(lines: DataFrame, k: int = 5) -> DataFrame:
    return top_k(orders_by_employee(lines), [F.col("orders").asc(), F.col("employee_name").asc()], k).select(
        "rank", "employee_name", "orders"
    )


def _top_sql(base: str, key: str, direction: str, k: int) -> str:
    return f"""
SELECT CAST(rn AS INTEGER) AS rank, {key}, orders FROM (
  SELECT {key}, orders, row_number() OVER (ORDER BY orders {direction}, {key}) AS rn FROM ({base}) b
) r WHERE rn <= {k}
"""


TOP_PRODUCTS_SQL = _top_sql(ORDERS_BY_PRODUCT_SQL, "product_name", "DESC", 5)
BOTTOM_PRODUCTS_SQL = _top_sql(ORDERS_BY_PRODUCT_SQL, "product_name", "ASC", 5)
TOP_EMPLOYEES_SQL = _top_sql(ORDERS_BY_EMPLOYEE_SQL, "employee_name", "DESC", 5)
BOTTOM_EMPLOYEES_SQL = _top_sql(ORDERS_BY_EMPLOYEE_SQL, "employee_name", "ASC", 5)


def customer_revenue_ranking(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k customers (by the order's exact customer code) with the highest net revenue."""
    per = summarize(
        lines,
        "customer_id",
        [F.max("customer_company").alias("customer_company"), orders_measure(), net_measure()],
    )
    return top_k(per, [F.col("net_revenue").desc(), F.col("customer_id").asc()], k).select(
        "rank", "customer_id", "customer_company", "orders", "net_revenue"
    )


CUSTOMER_REVENUE_RANKING_SQL = """
SELECT CAST(rn AS INTEGER) AS rank, customer_id, customer_company, orders, net_revenue FROM (
  SELECT *, row_number() OVER (ORDER BY net_revenue DESC, customer_id) AS rn FROM (
    SELECT customer_id, max(customer_company) AS customer_company,
           CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
           CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)) AS net_revenue
    FROM kept_lines WHERE customer_id IS NOT NULL GROUP BY customer_id) a) b
WHERE rn <= 10
"""


def product_rank_in_category(lines: DataFrame) -> DataFrame:
    """Rank of each product name by net revenue within its category, with its share."""
    per = summarize(lines, ["category_name", "product_name"], [net_measure()])
    ranked = distributed_positions(
        per, [F.col("net_revenue").desc(), F.col("product_name").asc()], "rank", group=["category_name"]
    )
    # Totals come from the ranked rows, which are checkpointed: the order lines are joined once.
    totals = bounded_broadcast(ranked.groupBy("category_name").agg(F.sum("net_revenue").alias("_category_net")))
    return ranked.join(totals, "category_name").select(
        "category_name",
        "product_name",
        "net_revenue",
        "rank",
        F.when(F.col("_category_net") != 0, F.col("net_revenue").cast("double") / F.col("_category_net").cast("double")).alias(
            "share"
        ),
    )


PRODUCT_RANK_IN_CATEGORY_SQL = """
WITH p AS (
  SELECT category_name, product_name, CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)) AS net_revenue
  FROM kept_lines WHERE category_name IS NOT NULL AND product_name IS NOT NULL
  GROUP BY category_name, product_name
)
SELECT category_name, product_name, net_revenue,
       CAST(row_number() OVER (PARTITION BY category_name ORDER BY net_revenue DESC, product_name) AS INTEGER) AS rank,
       CASE WHEN sum(net_revenue) OVER (PARTITION BY category_name) = 0 THEN NULL
            ELSE CAST(net_revenue AS DOUBLE) / CAST(sum(net_revenue) OVER (PARTITION BY category_name) AS DOUBLE) END AS share
FROM p
"""


def pareto_products(lines: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The top-earning product names that together first reach ``threshold`` of net revenue."""
    per = summarize(lines, "product_name", [net_measure()])
    running = distributed_running_sum(
        per, [F.col("net_revenue").desc(), F.col("product_name").asc()], "net_revenue", "_cum"
    )
    total = running.agg(F.sum("net_revenue").alias("_total"))
    with_total = attach_single_row(running, total)
    share_before = (F.col("_cum") - F.col("net_revenue")).cast("double") / F.col("_total").cast("double")
    return with_total.where((F.col("_total") > 0) & (share_before < F.lit(threshold))).select(
        "position",
        "product_name",
        "net_revenue",
        (F.col("_cum").cast("double") / F.col("_total").cast("double")).alias("cumulative_share"),
    )


PARETO_PRODUCTS_SQL = """
WITH p AS (
  SELECT product_name, CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)) AS net_revenue
  FROM kept_lines WHERE product_name IS NOT NULL GROUP BY product_name
), r AS (
  SELECT product_name, net_revenue,
         row_number() OVER (ORDER BY net_revenue DESC, product_name) AS position,
         sum(net_revenue) OVER (ORDER BY net_revenue DESC, product_name ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(net_revenue) OVER () AS total
  FROM p
)
SELECT CAST(position AS INTEGER) AS position, product_name, net_revenue,
       CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share
FROM r WHERE total > 0 AND CAST(cum - net_revenue AS DOUBLE) / CAST(total AS DOUBLE) < 0.8
"""


# ---------------------------------------------------------------- shares


def discount_share_by_category(lines: DataFrame) -> DataFrame:
    per = summarize(lines, "category_name", [gross_measure(), discount_measure()])
    return per.withColumn(
        "discount_share",
        F.when(F.col("gross_revenue") != 0, F.col("discount_amount").cast("double") / F.col("gross_revenue").cast("double")),
    )


DISCOUNT_SHARE_BY_CATEGORY_SQL = """
SELECT category_name, gross_revenue, discount_amount,
       CASE WHEN gross_revenue = 0 THEN NULL ELSE CAST(discount_amount AS DOUBLE) / CAST(gross_revenue AS DOUBLE) END AS discount_share
FROM (SELECT category_name, CAST(coalesce(sum(gross_revenue), 0) AS DECIMAL(38,2)) AS gross_revenue,
             CAST(coalesce(sum(discount_amount), 0) AS DECIMAL(38,6)) AS discount_amount
      FROM kept_lines WHERE category_name IS NOT NULL GROUP BY category_name) t
"""


def category_share_of_revenue(lines: DataFrame) -> DataFrame:
    per = summarize(lines, "category_name", [net_measure()])
    total = per.agg(F.sum("net_revenue").alias("_total"))
    return attach_single_row(per, total).select(
        "category_name",
        "net_revenue",
        F.when(F.col("_total") != 0, F.col("net_revenue").cast("double") / F.col("_total").cast("double")).alias("share"),
    )


CATEGORY_SHARE_OF_REVENUE_SQL = """
SELECT category_name, net_revenue,
       CASE WHEN sum(net_revenue) OVER () = 0 THEN NULL
            ELSE CAST(net_revenue AS DOUBLE) / CAST(sum(net_revenue) OVER () AS DOUBLE) END AS share
FROM (SELECT category_name, CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)) AS net_revenue
      FROM kept_lines WHERE category_name IS NOT NULL GROUP BY category_name) t
"""


def compact_number_labels(lines: DataFrame) -> DataFrame:
    """Net revenue per category (Total included) with its compact display label."""
    return category_performance(lines).select(
        "category_name", "net_revenue", compact_label(F.col("net_revenue")).alias("label")
    )


# ---------------------------------------------------------------- rollups


def category_product_rollup(lines: DataFrame) -> DataFrame:
    """Five measures at product, category and grand level; distinct orders true at each."""
    return rollup_with_orders(
        lines, "category_name", "product_name", FIVE_MEASURE_NAMES[1:], five_measures()[1:], ("product", "category", "grand")
    ).select("level", "category_name", "product_name", *FIVE_MEASURE_NAMES)


def title_employee_rollup(lines: DataFrame) -> DataFrame:
    """Five measures at employee-name, job-title and grand level."""
    return rollup_with_orders(
        lines, "employee_title", "employee_name", FIVE_MEASURE_NAMES[1:], five_measures()[1:], ("employee", "title", "grand")
    ).select("level", "employee_title", "employee_name", *FIVE_MEASURE_NAMES)


def _rollup_sql(outer: str, inner: str, names: tuple[str, str, str]) -> str:
    return f"""
WITH l AS (SELECT * FROM kept_lines WHERE {outer} IS NOT NULL)
SELECT '{names[0]}' AS level, {outer}, {inner}, {_FIVE_SQL}
FROM l WHERE {inner} IS NOT NULL GROUP BY {outer}, {inner}
UNION ALL
SELECT '{names[1]}', {outer}, NULL, {_FIVE_SQL} FROM l GROUP BY {outer}
UNION ALL
SELECT '{names[2]}', NULL, NULL, {_FIVE_SQL} FROM l
"""


CATEGORY_PRODUCT_ROLLUP_SQL = _rollup_sql("category_name", "product_name", ("product", "category", "grand"))
TITLE_EMPLOYEE_ROLLUP_SQL = _rollup_sql("employee_title", "employee_name", ("employee", "title", "grand"))


# ---------------------------------------------------------------- time series

DATE_ROLES = {"order": "order_date", "shipped": "shipped_date", "hire": "hire_date"}


def measures_by_date_role(lines: DataFrame, role: str = "order") -> DataFrame:
    """Five measures per calendar month of the order, shipped or hire date."""
    if role not in DATE_ROLES:
        raise ValueError(f"role must be one of {sorted(DATE_ROLES)}, not {role!r}")
    return summarize(lines.withColumn("month", month_label(DATE_ROLES[role])), "month", five_measures())


MEASURES_BY_DATE_ROLE_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS month, {_FIVE_SQL}
FROM kept_lines WHERE order_date IS NOT NULL GROUP BY 1
"""


def monthly_category_revenue(lines: DataFrame) -> DataFrame:
    return summarize(
        lines.withColumn("order_month", month_label("order_date")),
        ["order_month", "category_name"],
        [orders_measure(), net_measure()],
    )


MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT strftime(order_date, '%Y-%m') AS order_month, category_name,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)) AS net_revenue
FROM kept_lines WHERE order_date IS NOT NULL AND category_name IS NOT NULL GROUP BY 1, 2
"""


def _monthly_net(lines: DataFrame) -> DataFrame:
    return summarize(lines.withColumn("order_month", month_label("order_date")), "order_month", [net_measure()])


def running_monthly_revenue(lines: DataFrame) -> DataFrame:
    """Net revenue per month and its running total since the first month.

    Months grow with the calendar, not with order volume, so one window over
    the monthly rows is bounded.
    """
    w = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    return _monthly_net(lines).withColumn("cumulative_net_revenue", F.sum("net_revenue").over(w).cast(AMOUNT_SUM))


RUNNING_MONTHLY_REVENUE_SQL = """
SELECT order_month, net_revenue,
       CAST(sum(net_revenue) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6)) AS cumulative_net_revenue
FROM (SELECT strftime(order_date, '%Y-%m') AS order_month, CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)) AS net_revenue
      FROM kept_lines WHERE order_date IS NOT NULL GROUP BY 1) t
"""


def month_over_month_growth(lines: DataFrame) -> DataFrame:
    """Net revenue per month against the calendar month just before it.

    A month without the one before it has no previous value.  The window runs
    over one row per month, which the calendar bounds.
    """
    w = Window.orderBy("order_month")
    month_before = F.date_format(F.add_months(F.to_date(F.concat(F.col("order_month"), F.lit("-01"))), -1), "yyyy-MM")
    joined = _monthly_net(lines).withColumn(
        "previous_net_revenue", F.when(F.lag("order_month").over(w) == month_before, F.lag("net_revenue").over(w))
    )
    growth = F.when(
        F.col("previous_net_revenue") != 0,
        (F.col("net_revenue") - F.col("previous_net_revenue")).cast("double") / F.col("previous_net_revenue").cast("double"),
    )
    return joined.select("order_month", "net_revenue", "previous_net_revenue", growth.alias("growth"))


MONTH_OVER_MONTH_GROWTH_SQL = """
WITH m AS (
  SELECT strftime(order_date, '%Y-%m') AS order_month, CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)) AS net_revenue
  FROM kept_lines WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT a.order_month, a.net_revenue, b.net_revenue AS previous_net_revenue,
       CASE WHEN b.net_revenue IS NULL OR b.net_revenue = 0 THEN NULL
            ELSE CAST(a.net_revenue - b.net_revenue AS DOUBLE) / CAST(b.net_revenue AS DOUBLE) END AS growth
FROM m a LEFT JOIN m b
  ON b.order_month = strftime(CAST(a.order_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""


def shipper_monthly_ship_days(lines: DataFrame) -> DataFrame:
    shipped = lines.where(F.col("days_to_ship").isNotNull()).withColumn("order_month", month_label("order_date"))
    return summarize(
        shipped,
        ["shipping_company", "order_month"],
        [F.count(F.lit(1)).alias("shipped_lines"), F.avg("days_to_ship").alias("avg_days_to_ship")],
    )


SHIPPER_MONTHLY_SHIP_DAYS_SQL = """
SELECT shipping_company, strftime(order_date, '%Y-%m') AS order_month,
       CAST(count(*) AS BIGINT) AS shipped_lines, avg(days_to_ship) AS avg_days_to_ship
FROM kept_lines
WHERE days_to_ship IS NOT NULL AND shipping_company IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1, 2
"""


def employee_monthly_performance(lines: DataFrame) -> DataFrame:
    return summarize(
        lines.withColumn("order_month", month_label("order_date")),
        ["employee_name", "order_month"],
        [orders_measure(), net_measure()],
    )


EMPLOYEE_MONTHLY_PERFORMANCE_SQL = """
SELECT employee_name, strftime(order_date, '%Y-%m') AS order_month,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)) AS net_revenue
FROM kept_lines WHERE employee_name IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
"""


# ---------------------------------------------------------------- shipping-time distribution


def ship_days_percentiles(lines: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of days to ship per shipper.

    The values are first counted per (company, days) - a histogram whose size
    is bounded by the span of shipping days, not by the number of lines - and
    the percentiles are read off its cumulative counts.  A hot company is
    pre-combined on the map side like any other aggregate.
    """
    hist = (
        lines.where(F.col("shipping_company").isNotNull() & F.col("days_to_ship").isNotNull())
        .groupBy("shipping_company", "days_to_ship")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w_cum = Window.partitionBy("shipping_company").orderBy("days_to_ship").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy("shipping_company")
    cum = hist.withColumn("_cum", F.sum("_c").over(w_cum)).withColumn("_n", F.sum("_c").over(w_all))

    def nearest_rank(q: float) -> Column:
        # Integer arithmetic for ceil(q * n): q is given in hundredths.
        hundredths = int(round(q * 100))
        need = F.floor((F.col("_n") * hundredths + 99) / 100)
        return F.min(F.when(F.col("_cum") >= need, F.col("days_to_ship")))

    return cum.groupBy("shipping_company").agg(
        F.max("_n").cast("bigint").alias("shipped_lines"),
        nearest_rank(0.5).cast("int").alias("p50_days"),
        nearest_rank(0.9).cast("int").alias("p90_days"),
    )


SHIP_DAYS_PERCENTILES_SQL = """
WITH v AS (
  SELECT shipping_company, days_to_ship,
         row_number() OVER (PARTITION BY shipping_company ORDER BY days_to_ship) AS rn,
         count(*) OVER (PARTITION BY shipping_company) AS n
  FROM kept_lines WHERE shipping_company IS NOT NULL AND days_to_ship IS NOT NULL
)
SELECT shipping_company, CAST(max(n) AS BIGINT) AS shipped_lines,
       CAST(min(CASE WHEN rn >= ceil(0.5 * n) THEN days_to_ship END) AS INTEGER) AS p50_days,
       CAST(min(CASE WHEN rn >= ceil(0.9 * n) THEN days_to_ship END) AS INTEGER) AS p90_days
FROM v GROUP BY shipping_company
"""


def approx_ship_days_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per shipper (rank error about 1/accuracy)."""
    shipped = lines.where(F.col("shipping_company").isNotNull() & F.col("days_to_ship").isNotNull())
    return shipped.groupBy("shipping_company").agg(
        F.count(F.lit(1)).alias("shipped_lines"),
        F.percentile_approx("days_to_ship", [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "shipping_company",
        "shipped_lines",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    )


def estimated_distinct(column: str, lg_registers: int = 12) -> Column:
    """Estimated distinct values: 2^12 registers err by 1.6%, so 10% is six deviations.

    The sketch of a group with few values stays a short list, which makes it exact and small.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_registers)).cast("double")


def approx_orders_by_product(lines: DataFrame) -> DataFrame:
    """Estimated distinct orders per product name."""
    return summarize(lines, "product_name", [estimated_distinct("order_id").alias("orders_estimate")])


def approx_distinct_customers_by_country(lines: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per customer country."""
    return summarize(lines, "customer_country", [estimated_distinct("customer_id").alias("customers_estimate")])


# ---------------------------------------------------------------- coverage


COVERAGE_DIMENSIONS = (
    "customer_country", "customer_city", "category_name", "product_name",
    "employee_name", "employee_title", "shipping_company",
)


def breakdown_coverage(lines: DataFrame) -> DataFrame:
    """Per breakdown dimension: grouped net revenue, the part on NULL keys, and the total.

    One pass over the kept lines computes all seven splits.
    """
    aggs: list[Column] = [F.coalesce(F.sum("net_revenue"), F.lit(0)).cast(AMOUNT_SUM).alias("_total")]
    for d in COVERAGE_DIMENSIONS:
        aggs += [
            F.coalesce(F.sum(F.when(F.col(d).isNotNull(), F.col("net_revenue"))), F.lit(0)).cast(AMOUNT_SUM).alias(f"{d}__g"),
            F.coalesce(F.sum(F.when(F.col(d).isNull(), F.col("net_revenue"))), F.lit(0)).cast(AMOUNT_SUM).alias(f"{d}__n"),
            F.count(F.when(F.col(d).isNull(), F.lit(1))).cast("bigint").alias(f"{d}__c"),
        ]
    wide = lines.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(d).alias("dimension"),
                    F.col(f"{d}__g").alias("grouped_net_revenue"),
                    F.col(f"{d}__n").alias("null_key_net_revenue"),
                    F.col(f"{d}__c").alias("null_key_lines"),
                )
                for d in COVERAGE_DIMENSIONS
            ]
        )
    )
    return wide.select(rows.alias("r"), "_total").select(
        "r.dimension",
        "r.grouped_net_revenue",
        "r.null_key_net_revenue",
        "r.null_key_lines",
        F.col("_total").alias("total_net_revenue"),
        ((F.col("r.grouped_net_revenue") + F.col("r.null_key_net_revenue")) == F.col("_total")).alias("balanced"),
    )


BREAKDOWN_COVERAGE_SQL = " UNION ALL ".join(
    f"""
SELECT '{d}' AS dimension,
       CAST(coalesce(sum(CASE WHEN {d} IS NOT NULL THEN net_revenue END), 0) AS DECIMAL(38,6)) AS grouped_net_revenue,
       CAST(coalesce(sum(CASE WHEN {d} IS NULL THEN net_revenue END), 0) AS DECIMAL(38,6)) AS null_key_net_revenue,
       CAST(count(CASE WHEN {d} IS NULL THEN 1 END) AS BIGINT) AS null_key_lines,
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)) AS total_net_revenue,
       true AS balanced
FROM kept_lines"""
    for d in COVERAGE_DIMENSIONS
)


# ---------------------------------------------------------------- suppliers


def revenue_by_supplier(lines_with_supplier: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Net revenue and distinct orders per supplier of the products sold.

    ``lines_with_supplier`` is the kept lines with the product's ``supplier_id``.
    """
    per = summarize(lines_with_supplier, "supplier_id", [orders_measure(), net_measure()])
    sup = suppliers.select(
        "supplier_id", F.col("company_name").alias("supplier_company"), F.col("country").alias("supplier_country")
    )
    return per.join(sup, "supplier_id", "left").select(
        "supplier_id", "supplier_company", "supplier_country", "orders", "net_revenue"
    )


REVENUE_BY_SUPPLIER_SQL = """
SELECT l.supplier_id, s.company_name AS supplier_company, s.country AS supplier_country, l.orders, l.net_revenue
FROM (SELECT p.supplier_id, CAST(count(DISTINCT k.order_id) AS BIGINT) AS orders,
             CAST(coalesce(sum(k.net_revenue), 0) AS DECIMAL(38,6)) AS net_revenue
      FROM kept_lines k JOIN products p ON k.product_id = p.product_id
      WHERE p.supplier_id IS NOT NULL GROUP BY p.supplier_id) l
LEFT JOIN suppliers s ON l.supplier_id = s.supplier_id
"""


# ---------------------------------------------------------------- reporting tree


def employee_reporting_depth(employees: DataFrame) -> DataFrame:
    """Management levels above each employee and the head of its reporting chain."""
    from orderlens.operators.hierarchy import reporting_depth

    return reporting_depth(employees)


def employee_hierarchy_revenue(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """Net revenue of each employee (by id) and of the whole team below them.

    A team is the employee plus everyone whose chain of ``reports_to`` links
    reaches them; each member counts once, also when links form a cycle.
    """
    from orderlens.operators.hierarchy import team_members

    ids = employees.where(F.col("employee_id").isNotNull()).select("employee_id").distinct()
    own = summarize(lines, "employee_id", [net_measure("own_net_revenue")])
    own_all = ids.join(own, "employee_id", "left").select(
        "employee_id", F.coalesce("own_net_revenue", F.lit(0)).cast(AMOUNT_SUM).alias("own_net_revenue")
    )
    members = team_members(employees)
    team = (
        members.join(own_all.withColumnRenamed("employee_id", "member_id"), "member_id")
        .groupBy(F.col("manager_id").alias("employee_id"))
        .agg(
            F.countDistinct("member_id").alias("team_size"),
            F.coalesce(F.sum("own_net_revenue"), F.lit(0)).cast(AMOUNT_SUM).alias("team_net_revenue"),
        )
    )
    return own_all.join(team, "employee_id", "left").select(
        "employee_id",
        F.coalesce("team_size", F.lit(1)).cast("bigint").alias("team_size"),
        "own_net_revenue",
        F.coalesce("team_net_revenue", "own_net_revenue").cast(AMOUNT_SUM).alias("team_net_revenue"),
    )


# ---------------------------------------------------------------- per-country views


def top_customers_by_country(lines: DataFrame, k: int = 3) -> DataFrame:
    """The k customers with the highest net revenue within each customer country.

    Ranked by a salted two-step top-k, so a country holding a third of all
    customers is not ranked in one task.
    """
    per = summarize(
        lines,
        ["customer_country", "customer_id"],
        [F.max("customer_company").alias("customer_company"), orders_measure(), net_measure()],
    )
    ranked = top_k_per_group(
        per, ["customer_country"], [F.col("net_revenue").desc(), F.col("customer_id").asc()], k,
        salt_columns=["customer_id"],
    )
    return ranked.select(
        "customer_country", "rank", "customer_id", "customer_company", "orders", "net_revenue"
    )


TOP_CUSTOMERS_BY_COUNTRY_SQL = """
SELECT customer_country, CAST(rn AS INTEGER) AS rank, customer_id, customer_company, orders, net_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_country ORDER BY net_revenue DESC, customer_id) AS rn FROM (
    SELECT customer_country, customer_id, max(customer_company) AS customer_company,
           CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
           CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)) AS net_revenue
    FROM kept_lines WHERE customer_country IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY customer_country, customer_id) a) b
WHERE rn <= 3
"""


def ship_days_by_country(lines: DataFrame) -> DataFrame:
    """Shipped lines, mean and nearest-rank 90th percentile of days to ship per customer country.

    The percentile is read from a (country, days) histogram, whose size is
    bounded by the span of shipping days rather than by the number of lines.
    """
    shipped = lines.where(F.col("customer_country").isNotNull() & F.col("days_to_ship").isNotNull())
    hist = shipped.groupBy("customer_country", "days_to_ship").agg(F.count(F.lit(1)).alias("_c"))
    w_cum = Window.partitionBy("customer_country").orderBy("days_to_ship").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy("customer_country")
    cum = (
        hist.withColumn("_cum", F.sum("_c").over(w_cum))
        .withColumn("_n", F.sum("_c").over(w_all))
        .withColumn("_days_sum", F.sum(F.col("days_to_ship") * F.col("_c")).over(w_all))
    )
    need90 = F.floor((F.col("_n") * 90 + 99) / 100)
    return cum.groupBy("customer_country").agg(
        F.max("_n").cast("bigint").alias("shipped_lines"),
        (F.max("_days_sum").cast("double") / F.max("_n").cast("double")).alias("avg_days_to_ship"),
        F.min(F.when(F.col("_cum") >= need90, F.col("days_to_ship"))).cast("int").alias("p90_days"),
    )


SHIP_DAYS_BY_COUNTRY_SQL = """
WITH v AS (
  SELECT customer_country, days_to_ship,
         row_number() OVER (PARTITION BY customer_country ORDER BY days_to_ship) AS rn,
         count(*) OVER (PARTITION BY customer_country) AS n
  FROM kept_lines WHERE customer_country IS NOT NULL AND days_to_ship IS NOT NULL
)
SELECT customer_country, CAST(max(n) AS BIGINT) AS shipped_lines, avg(days_to_ship) AS avg_days_to_ship,
       CAST(min(CASE WHEN rn >= ceil(0.9 * n) THEN days_to_ship END) AS INTEGER) AS p90_days
FROM v GROUP BY customer_country
"""


def net_revenue_per_order_by_category(lines: DataFrame) -> DataFrame:
    """Net revenue divided by distinct orders per category (NULL when there are no orders)."""
    per = summarize(lines, "category_name", [orders_measure(), net_measure()])
    return per.withColumn("net_revenue_per_order", safe_ratio(F.col("net_revenue"), F.col("orders")))


NET_REVENUE_PER_ORDER_BY_CATEGORY_SQL = """
SELECT category_name, orders, net_revenue,
       CASE WHEN orders = 0 THEN NULL ELSE CAST(net_revenue AS DOUBLE) / CAST(orders AS DOUBLE) END AS net_revenue_per_order
FROM (SELECT category_name, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
             CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)) AS net_revenue
      FROM kept_lines WHERE category_name IS NOT NULL GROUP BY category_name) t
"""


# ---------------------------------------------------------------- results from shared aggregates
#
# Several page sections are different views of one aggregate (top and bottom
# products both rank orders per product; the employee page reads per-name and
# per-title totals four times).  These functions take that aggregate, so a
# page computes it once.  Pages read stored lines.


def employee_totals(lines: DataFrame) -> DataFrame:
    """Distinct orders and net revenue per employee first name."""
    return summarize_stored(lines, "employee_name", [orders_measure()], [net_measure()])


def title_totals(lines: DataFrame) -> DataFrame:
    """The five measures per job title (the group rows of ``title_performance``)."""
    return summarize_stored(lines, "employee_title", five_measures()[:1], five_measures()[1:])


def category_totals(lines: DataFrame) -> DataFrame:
    """The five measures per category (the group rows of ``category_performance``)."""
    return summarize_stored(lines, "category_name", five_measures()[:1], five_measures()[1:])


def top_by_orders(per: DataFrame, key: str, k: int = 5, largest: bool = True) -> DataFrame:
    """The k rows of a per-name orders table with the most (or fewest) orders."""
    first = F.col("orders").desc() if largest else F.col("orders").asc()
    return top_k(per.select(key, "orders"), [first, F.col(key).asc()], k).select("rank", key, "orders")


def category_performance_from(categories: DataFrame) -> DataFrame:
    return append_total_row(categories, "category_name", FIVE_MEASURE_NAMES)


def title_performance_from(titles: DataFrame) -> DataFrame:
    return append_total_row(titles, "employee_title", FIVE_MEASURE_NAMES)


def revenue_per_order_from(employees: DataFrame) -> DataFrame:
    per = employees.withColumn("revenue_per_order", safe_ratio(F.col("net_revenue"), F.col("orders")))
    return small_positions(per, [F.col("revenue_per_order").desc_nulls_last(), F.col("employee_name").asc()])


def revenue_waterfall_from(titles: DataFrame) -> DataFrame:
    """The waterfall of ``revenue_waterfall`` from per-title totals."""
    per = titles.select("employee_title", "net_revenue")
    ordered = small_positions(per, [F.col("net_revenue").asc(), F.col("employee_title").asc()])
    return _waterfall_steps(ordered)


# ---------------------------------------------------------------- order value and frequency


def average_order_value_by_month(lines: DataFrame) -> DataFrame:
    """Net revenue per distinct order in each order month: a ratio of totals, not a mean of lines."""
    per = summarize(
        lines.withColumn("order_month", month_label("order_date")), "order_month", [orders_measure(), net_measure()]
    )
    return per.withColumn("average_order_value", safe_ratio(F.col("net_revenue"), F.col("orders")))


AVERAGE_ORDER_VALUE_BY_MONTH_SQL = """
SELECT order_month, orders, net_revenue,
       CASE WHEN orders = 0 THEN NULL ELSE CAST(net_revenue AS DOUBLE) / CAST(orders AS DOUBLE) END AS average_order_value
FROM (SELECT strftime(order_date, '%Y-%m') AS order_month, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
             CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)) AS net_revenue
      FROM kept_lines WHERE order_date IS NOT NULL GROUP BY 1) t
"""


def customer_order_frequency(lines: DataFrame) -> DataFrame:
    """How many customers placed 1, 2, 3, ... distinct orders among the kept lines.

    Orders are counted per customer code first (a hot key account is combined
    on the map side), then customers are counted per order count.
    """
    per_customer = summarize(lines, "customer_id", [orders_measure("orders_placed")])
    return per_customer.groupBy("orders_placed").agg(F.count(F.lit(1)).alias("customers"))


CUSTOMER_ORDER_FREQUENCY_SQL = """
SELECT orders_placed, CAST(count(*) AS BIGINT) AS customers
FROM (SELECT customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders_placed
      FROM kept_lines WHERE customer_id IS NOT NULL GROUP BY customer_id) t
GROUP BY orders_placed
"""


# ---------------------------------------------------------------- discount levels

# Discount bands (lower bound exclusive, upper bound inclusive), in order.
DISCOUNT_BANDS = (
    ("none", None, "0"),
    ("up to 5%", "0", "0.05"),
    ("5-10%", "0.05", "0.10"),
    ("10-20%", "0.10", "0.20"),
    ("over 20%", "0.20", "1"),
)


def discount_band() -> Column:
    """The band of a line's discount; 'invalid' outside [0, 1], 'unknown' when NULL."""
    d = F.col("discount")
    expr = F.when(d.isNull(), F.lit("unknown")).when((d < 0) | (d > 1), F.lit("invalid"))
    for name, low, high in DISCOUNT_BANDS:
        upper = d <= F.lit(Decimal(high))
        cond = upper if low is None else (d > F.lit(Decimal(low))) & upper
        expr = expr.when(cond, F.lit(name))
    return expr


def revenue_by_discount_band(lines: DataFrame) -> DataFrame:
    """Lines, distinct orders, gross, discount and net revenue per discount band."""
    return summarize(
        lines.withColumn("discount_band", discount_band()),
        "discount_band",
        [F.count(F.lit(1)).alias("lines"), orders_measure(), gross_measure(), discount_measure(), net_measure()],
    )


REVENUE_BY_DISCOUNT_BAND_SQL = """
SELECT discount_band, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(coalesce(sum(gross_revenue), 0) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(coalesce(sum(discount_amount), 0) AS DECIMAL(38,6)) AS discount_amount,
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)) AS net_revenue
FROM (SELECT *, CASE WHEN discount IS NULL THEN 'unknown'
                     WHEN discount < 0 OR discount > 1 THEN 'invalid'
                     WHEN discount <= 0 THEN 'none'
                     WHEN discount <= 0.05 THEN 'up to 5%'
                     WHEN discount <= 0.10 THEN '5-10%'
                     WHEN discount <= 0.20 THEN '10-20%'
                     ELSE 'over 20%' END AS discount_band
      FROM kept_lines) t
GROUP BY discount_band
"""
