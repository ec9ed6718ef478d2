"""How revenue changed between two periods, and how many orders waited for shipment.

Each ``*_SQL`` constant states the same result in SQL over the raw tables or
the order-line view; tests run them in DuckDB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import AMOUNT_SUM, zero_if_null
from orderlens.operators.joins import attach_single_row

Period = tuple[dt.date, dt.date]


def month_and_year_before(latest: dt.date) -> tuple[Period, Period]:
    """The calendar month of a date, and the same month a year earlier."""

    def month(year: int, number: int) -> Period:
        first = dt.date(year, number, 1)
        following = dt.date(year + number // 12, number % 12 + 1, 1)
        return first, following - dt.timedelta(days=1)

    return month(latest.year, latest.month), month(latest.year - 1, latest.month)


def revenue_change_drivers(view: DataFrame, current: Period, previous: Period) -> DataFrame:
    """Split each category's change in net revenue into volume, mix, price and range.

    Products sold in both periods share the common growth in quantity
    (volume), differ from it (mix) and change their revenue per piece (price);
    the revenue of all others is range.  The parts add up to the change.
    """

    def inside(period: Period) -> Column:
        return F.col("order_date").between(*map(F.lit, period))

    lines = view.where(F.col("category_name").isNotNull() & F.col("net_revenue").isNotNull() & (inside(current) | inside(previous)))
    sums = {
        f"{letter}{i}": F.coalesce(F.sum(F.when(inside(period), F.col(column))), F.lit(0))
        for i, period in enumerate((previous, current))
        for letter, column in (("r", "net_revenue"), ("q", "quantity"))
    }
    products = lines.groupBy("category_name", "product_id").agg(*(value.alias(name) for name, value in sums.items()))
    stays = (F.col("q0") > 0) & (F.col("q1") > 0)
    growth = products.where(stays).agg(F.try_divide(F.sum("q1").cast("double"), F.sum("q0")).alias("growth"))
    r0, r1 = F.col("r0").cast("double"), F.col("r1").cast("double")
    own = F.try_divide(F.col("q1").cast("double"), F.col("q0"))
    effects = {
        "volume_effect": F.when(stays, r0 * (F.col("growth") - 1)),
        "mix_effect": F.when(stays, r0 * (own - F.col("growth"))),
        "price_effect": F.when(stays, r1 - r0 * own),
        "range_effect": F.when(~stays, r1 - r0),
    }
    return attach_single_row(products, growth).groupBy("category_name").agg(
        F.sum("r0").cast(AMOUNT_SUM).alias("previous_revenue"),
        F.sum("r1").cast(AMOUNT_SUM).alias("revenue"),
        *(F.coalesce(F.sum(effect), F.lit(0.0)).alias(name) for name, effect in effects.items()),
    )


REVENUE_CHANGE_DRIVERS_SQL = """
WITH latest AS (SELECT date_trunc('month', max(order_date)) AS m FROM order_details_view),
lines AS (
  SELECT v.*, date_trunc('month', order_date) = m AS now FROM order_details_view v, latest
  WHERE date_trunc('month', order_date) IN (m, m - INTERVAL 1 YEAR) AND category_name IS NOT NULL AND net_revenue IS NOT NULL
), p AS (
  SELECT category_name, product_id,
         coalesce(sum(net_revenue) FILTER (NOT now), 0) AS r0, coalesce(sum(net_revenue) FILTER (now), 0) AS r1,
         coalesce(sum(quantity) FILTER (NOT now), 0)::DOUBLE AS q0, coalesce(sum(quantity) FILTER (now), 0)::DOUBLE AS q1
  FROM lines GROUP BY ALL
), g AS (SELECT sum(q1) / sum(q0) AS g FROM p WHERE q0 > 0 AND q1 > 0)
SELECT category_name, CAST(sum(r0) AS DECIMAL(38,6)) AS previous_revenue, CAST(sum(r1) AS DECIMAL(38,6)) AS revenue,
       coalesce(sum(r0::DOUBLE * (g - 1)) FILTER (q0 > 0 AND q1 > 0), 0) AS volume_effect,
       coalesce(sum(r0::DOUBLE * (q1 / q0 - g)) FILTER (q0 > 0 AND q1 > 0), 0) AS mix_effect,
       coalesce(sum(r1::DOUBLE - r0::DOUBLE * q1 / q0) FILTER (q0 > 0 AND q1 > 0), 0) AS price_effect,
       coalesce(sum(r1::DOUBLE - r0::DOUBLE) FILTER (NOT (q0 > 0 AND q1 > 0)), 0) AS range_effect
FROM p, g GROUP BY category_name
"""


def order_backlog(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Unshipped orders at the end of each month, those overdue, and the revenue they hold.

    An order counts once when it opens and once when it closes, and running
    sums over the calendar months give the state at each month's end, so an
    order that waits for years costs no more than others.
    """

    def number(date: str) -> Column:
        return F.year(date) * 12 + F.month(date) - 1

    orders = lines.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"), F.min("shipped_date").alias("shipped_date"), zero_if_null(F.sum("net_revenue"), AMOUNT_SUM).alias("revenue")
    )
    orders = orders.join(headers.select("order_id", "required_date").hint("merge"), "order_id")
    orders = orders.select(number("order_date").alias("opens"), number("shipped_date").alias("closes"), number("required_date").alias("due"), "revenue")
    late = F.greatest("opens", "due")

    def step(month: Column, opened: int, overdue: int, happens: Column) -> Column:
        revenue = F.col("revenue") * opened
        return F.when(happens, F.struct(month.alias("number"), F.lit(opened).alias("o"), F.lit(overdue).alias("d"), revenue.cast(AMOUNT_SUM).alias("r")))

    open_, overdue = F.col("closes").isNull() | (F.col("closes") > F.col("opens")), F.col("due").isNotNull() & (F.col("closes").isNull() | (F.col("closes") > late))
    closed = F.col("closes").isNotNull()
    steps = F.array(
        step(F.col("opens"), 1, 0, open_), step(F.col("closes"), -1, 0, open_ & closed), step(late, 0, 1, overdue), step(F.col("closes"), 0, -1, overdue & closed)
    )
    changes = orders.select(F.inline(F.array_compact(steps))).groupBy("number").agg(F.sum("o").alias("o"), F.sum("d").alias("d"), F.sum("r").alias("r"))
    span = orders.agg(F.min("opens").alias("first"), F.max("opens").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("number"))
    so_far = Window.orderBy("number")  # one row per calendar month
    return calendar.join(changes, "number", "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("number") / 12), F.col("number") % 12 + 1).alias("month"),
        zero_if_null(F.sum("o").over(so_far), "bigint").alias("open_orders"),
        zero_if_null(F.sum("d").over(so_far), "bigint").alias("overdue_orders"),
        zero_if_null(F.sum("r").over(so_far), AMOUNT_SUM).alias("open_revenue"),
    )


ORDER_BACKLOG_SQL = """
WITH o AS (
  SELECT k.order_id, min(k.order_date) AS opened, min(k.shipped_date) AS shipped, min(h.required_date) AS due, sum(k.net_revenue) AS revenue
  FROM kept_lines k JOIN (SELECT order_id, required_date FROM order_headers) h USING (order_id) GROUP BY k.order_id
), m AS (
  SELECT last_day(unnest(generate_series(date_trunc('month', min(opened)), date_trunc('month', max(opened)), INTERVAL 1 MONTH))::DATE) AS e FROM o
)
SELECT strftime(e, '%Y-%m') AS month, count(order_id) AS open_orders, count(*) FILTER (due <= e) AS overdue_orders,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,6)) AS open_revenue
FROM m LEFT JOIN o ON opened <= e AND (shipped IS NULL OR shipped > e) GROUP BY e
"""
