"""Results for planning: stock cover, products bought together, returning customers, late entries.

Each ``*_SQL`` constant states the same result in SQL over the raw tables or
``kept_lines``; tests run them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import AMOUNT_SUM, FIVE_MEASURE_NAMES, five_measures, month_label, net_measure, orders_measure, zero_if_null
from orderlens.operators.joins import bounded_broadcast, by_order
from orderlens.operators.ranking import top_k_per_group
from orderlens.operators.summarize import cube_with_orders
from orderlens.sources.readers import SourceTables

# ---------------------------------------------------------------- stock


def stock_cover(tables: SourceTables, days: int = 90) -> DataFrame:
    """How long each product's stock lasts at its recent rate of sale, and whether to reorder it.

    The rate is measured over the ``days`` calendar days that end with the
    latest date of any order with lines.  Discontinued products are left out.
    """
    lines = tables.order_details.select("order_id", "product_id", "quantity")
    orders = tables.order_headers.select("order_id", "order_date").hint("merge")
    latest = orders.join(lines.select("order_id"), "order_id", "left_semi").agg(F.max("order_date"))
    recent = orders.where(F.col("order_date") > F.date_sub(latest.scalar(), days))
    sold = lines.join(recent, "order_id").groupBy("product_id").agg(F.sum("quantity").alias("units_sold"))
    suppliers = tables.suppliers.select("supplier_id", F.col("company_name").alias("supplier_company"))
    available = F.col("units_in_stock").cast("bigint") + F.col("units_on_order")
    products = tables.products.where(F.coalesce("discontinued", F.lit(0)) != 1).withColumn("units_available", available)
    return (
        products.join(sold, "product_id", "left")
        .join(bounded_broadcast(suppliers), "supplier_id", "left")
        .withColumn("units_sold", zero_if_null(F.col("units_sold"), "bigint"))
        .select(
            "product_id",
            "product_name",
            "supplier_company",
            "units_available",
            "units_sold",
            F.when(F.col("units_sold") > 0, (F.col("units_available") * days).cast("double") / F.col("units_sold")).alias("days_of_cover"),
            (F.col("units_available") <= F.col("reorder_level")).alias("reorder"),
        )
    )


STOCK_COVER_SQL = """
WITH dated AS (SELECT d.product_id, d.quantity, h.order_date FROM order_details d JOIN order_headers h USING (order_id)),
sold AS (
  SELECT product_id, sum(quantity) AS units FROM dated
  WHERE order_date > (SELECT max(order_date) FROM dated) - 90 GROUP BY product_id
), p AS (
  SELECT *, CAST(units_in_stock AS BIGINT) + units_on_order AS available FROM products WHERE discontinued IS DISTINCT FROM 1
)
SELECT p.product_id, p.product_name, s.company_name AS supplier_company, p.available AS units_available,
       CAST(coalesce(sold.units, 0) AS BIGINT) AS units_sold,
       CASE WHEN sold.units > 0 THEN CAST(p.available * 90 AS DOUBLE) / CAST(sold.units AS DOUBLE) END AS days_of_cover,
       p.available <= p.reorder_level AS reorder
FROM p LEFT JOIN sold USING (product_id) LEFT JOIN suppliers s ON p.supplier_id = s.supplier_id
"""


# ---------------------------------------------------------------- products bought together


def product_companions(tables: SourceTables, k: int = 3) -> DataFrame:
    """The ``k`` products most often bought in the same order as each product.

    A product counts once per order.  Each pair is counted once, after a
    partial count on every task, and then read in both directions.  All joins
    run on ``order_id``, so the pairs need no shuffle before they are counted.
    """
    names = tables.products.select("product_id", "product_name")
    known = bounded_broadcast(names.select("product_id"))
    bought = tables.order_details.select("order_id", "product_id").join(known, "product_id", "left_semi")
    # A semi join moves below the exchange of its left side, so the right side decides how many tasks there are.
    orders = by_order(tables.order_headers.select("order_id"), tables.order_headers.count())
    baskets = bought.join(orders.hint("merge"), "order_id", "left_semi").distinct()
    other = baskets.select("order_id", F.col("product_id").alias("companion_id")).hint("merge")
    pairs = (
        baskets.join(other, "order_id")
        .where(F.col("product_id") < F.col("companion_id"))
        .groupBy("product_id", "companion_id")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    ends = F.array(
        F.struct("product_id", "companion_id"),
        F.struct(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id")),
    )
    both = pairs.select(F.explode(ends).alias("pair"), "orders_together").select("pair.*", "orders_together")
    order = [F.col("orders_together").desc(), F.col("companion_id").asc()]
    best = top_k_per_group(both, ["product_id"], order, k, salt_columns=["companion_id"])
    totals = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).join(names, "product_id")
    companions = totals.select(
        F.col("product_id").alias("companion_id"), F.col("product_name").alias("companion_name"), F.col("orders").alias("companion_orders")
    )
    share = F.col("orders_together").cast("double") / F.col("orders")
    all_orders = baskets.agg(F.countDistinct("order_id")).scalar()
    return (
        best.join(totals, "product_id")
        .join(companions, "companion_id")
        .select(
            "product_id",
            "rank",
            "companion_id",
            "product_name",
            "companion_name",
            "orders_together",
            share.alias("share"),
            (share / (F.col("companion_orders").cast("double") / all_orders)).alias("lift"),
        )
    )


PRODUCT_COMPANIONS_SQL = """
WITH b AS (
  SELECT DISTINCT d.order_id, d.product_id FROM order_details d
  WHERE d.order_id IN (SELECT order_id FROM order_headers) AND d.product_id IN (SELECT product_id FROM products)
), n AS (
  SELECT product_id, any_value(product_name) AS product_name, CAST(count(*) AS DOUBLE) AS orders
  FROM b JOIN products USING (product_id) GROUP BY product_id
), c AS (
  SELECT x.product_id, y.product_id AS companion_id, count(*) AS together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY together DESC, companion_id) AS rn FROM c)
SELECT r.product_id, CAST(rn AS INTEGER) AS rank, companion_id, n.product_name, m.product_name AS companion_name,
       together AS orders_together, together / n.orders AS share,
       together / n.orders / (m.orders / (SELECT count(DISTINCT order_id) FROM b)) AS lift
FROM r JOIN n ON r.product_id = n.product_id JOIN n m ON companion_id = m.product_id WHERE rn <= 3
"""


# ---------------------------------------------------------------- returning customers


def customer_retention(lines: DataFrame) -> DataFrame:
    """Per month of first order: how many customers order again in each later month, and their revenue.

    Lines are reduced to one row per customer and month first, so the window
    over a customer holds no more rows than the calendar has months.
    """
    month = F.trunc("order_date", "month")
    active = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id", month.alias("month")).agg(net_measure())
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "first").cast("int")
    cells = (
        active.withColumn("first", first)
        .groupBy(month_label("first").alias("cohort_month"), since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("net_revenue").cast(AMOUNT_SUM).alias("net_revenue"))
    )
    # Every customer of a cohort is active in month 0.
    cohort = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_customers", cohort).select(
        "cohort_month",
        "months_since",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers").cast("double") / F.col("cohort_customers")).alias("retention"),
        "net_revenue",
    )


CUSTOMER_RETENTION_SQL = """
WITH l AS (
  SELECT customer_id, net_revenue, date_trunc('month', order_date) AS m,
         date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS f
  FROM kept_lines WHERE customer_id IS NOT NULL
), s AS (SELECT f, count(DISTINCT customer_id) AS customers FROM l GROUP BY f)
SELECT strftime(f, '%Y-%m') AS cohort_month, CAST(date_diff('month', f, m) AS INTEGER) AS months_since,
       any_value(customers) AS cohort_customers, count(DISTINCT customer_id) AS active_customers,
       CAST(count(DISTINCT customer_id) AS DOUBLE) / any_value(customers) AS retention,
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)) AS net_revenue
FROM l JOIN s USING (f) GROUP BY f, m
"""


# ---------------------------------------------------------------- late entries


def late_orders(headers: DataFrame, entries: DataFrame, details: DataFrame, min_days: int = 14) -> DataFrame:
    """Orders keyed in at least ``min_days`` after their order date, with the revenue moved into an ended month."""
    late = (
        headers.select("order_id", "order_date")
        .hint("merge")
        .join(entries.select("order_id", "entered_on"), "order_id")
        .withColumn("days_late", F.datediff("entered_on", "order_date"))
        .where(F.col("days_late") >= min_days)
    )
    gross = F.col("unit_price") * F.col("quantity")
    lines = details.select("order_id", (gross - gross * F.col("discount")).alias("net_revenue"))
    moved = F.when(F.col("entry_month") > F.col("order_month"), F.col("net_revenue")).otherwise(F.lit(0)).cast(AMOUNT_SUM)
    return (
        late.join(lines, "order_id", "left")
        .groupBy("order_id", "order_date", "entered_on", "days_late")
        .agg(net_measure())
        .select(
            "order_id", "order_date", "entered_on", "days_late",
            month_label("order_date").alias("order_month"), month_label("entered_on").alias("entry_month"), "net_revenue",
        )
        .withColumn("moved_revenue", moved)
    )


def late_orders_by_month(late: DataFrame) -> DataFrame:
    """Late orders and their moved revenue per order month."""
    return late.groupBy("order_month").agg(orders_measure("late_orders"), F.sum("moved_revenue").cast(AMOUNT_SUM).alias("moved_revenue"))


LATE_ENTRY_REPORT_SQL = """
WITH n AS (
  SELECT order_id, sum(CAST(unit_price * quantity - unit_price * quantity * discount AS DECIMAL(30,6))) AS net
  FROM order_details GROUP BY order_id
), l AS (
  SELECT order_id, order_date, entered_on, CAST(entered_on - order_date AS INTEGER) AS days_late,
         strftime(order_date, '%Y-%m') AS order_month, strftime(entered_on, '%Y-%m') AS entry_month,
         CAST(coalesce(net, 0) AS DECIMAL(38,6)) AS net_revenue
  FROM order_headers JOIN order_entries USING (order_id) LEFT JOIN n USING (order_id) WHERE entered_on - order_date >= 14
)
SELECT *, CAST(CASE WHEN entry_month > order_month THEN net_revenue ELSE 0 END AS DECIMAL(38,6)) AS moved_revenue FROM l
"""


# ---------------------------------------------------------------- headline measures in advance

OVERVIEW_FILTERS = ("category_name", "customer_country", "employee_name")


def overview_of_all_filters(lines: DataFrame) -> DataFrame:
    """Headline measures for every combination of the category, country and employee filters.

    A filter that is not set is NULL and covers all lines.  Distinct orders are
    true in every row.  The row without any filter is always present.
    """
    gid = F.col("grouping_id")
    chosen = F.lit(True)
    for i, column in enumerate(reversed(OVERVIEW_FILTERS)):
        chosen &= (gid.bitwiseAND(F.lit(1 << i)) != 0) | F.col(column).isNotNull()
    sums = [F.sum(name).alias(name) for name in (*FIVE_MEASURE_NAMES[1:], "days_to_ship")]
    shipped = F.count("days_to_ship").alias("shipped_lines")
    mean = F.coalesce(F.try_divide(F.sum("days_to_ship").cast("double"), F.sum("shipped_lines")), F.lit(0.0))
    cube = cube_with_orders(lines, OVERVIEW_FILTERS, [*sums, shipped], [*five_measures()[1:], mean.alias("avg_days_to_ship")])
    return cube.where(chosen).select(*OVERVIEW_FILTERS, *FIVE_MEASURE_NAMES, "avg_days_to_ship")


PREBUILT_OVERVIEW_SQL = """
SELECT category_name, customer_country, employee_name, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(gross_revenue), 0) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(coalesce(sum(discount_amount), 0) AS DECIMAL(38,6)) AS discount_amount,
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,6)) AS net_revenue,
       coalesce(avg(days_to_ship), 0.0) AS avg_days_to_ship
FROM kept_lines GROUP BY CUBE (category_name, customer_country, employee_name)
HAVING (grouping(category_name) = 1 OR category_name IS NOT NULL)
   AND (grouping(customer_country) = 1 OR customer_country IS NOT NULL)
   AND (grouping(employee_name) = 1 OR employee_name IS NOT NULL)
"""
