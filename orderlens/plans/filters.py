"""Filter context, filter choices and the default date range.

A filter context keeps order lines by exact match on category, product,
customer country, employee first name (and optionally customer city and job
title) and by an order-date range that includes both ends.  Matching is exact:
case, blanks and accent forms matter, NULL matches nothing, and a value such
as ``"All"`` is an ordinary value.  Without a range every line with an order
date is kept, which is the range from the earliest to the latest date without
scanning for the bounds.  The whole context compiles to one predicate, which
Catalyst pushes into the scans of the tables holding the filtered columns.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ranking import distributed_positions
from orderlens.sources.readers import SourceTables


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


@dataclass(frozen=True)
class FilterContext:
    """Selections of one report request; ``None`` means no filter on that field."""

    category: str | None = None
    product: str | None = None
    country: str | None = None
    employee: str | None = None
    date_range: tuple[dt.date | str, dt.date | str] | None = None
    city: str | None = None
    title: str | None = None

    def _equalities(self) -> list[tuple[str, str]]:
        pairs = [
            ("category_name", self.category),
            ("product_name", self.product),
            ("customer_country", self.country),
            ("employee_name", self.employee),
            ("customer_city", self.city),
            ("employee_title", self.title),
        ]
        return [(c, v) for c, v in pairs if v is not None]

    def _bounds(self) -> tuple[dt.date, dt.date] | None:
        if self.date_range is None:
            return None
        start, end = self.date_range
        if start is None or end is None:
            return None
        return _as_date(start), _as_date(end)

    def predicate(self) -> Column:
        """The context as one boolean column over the order-line view."""
        bounds = self._bounds()
        if bounds is None:
            cond = F.col("order_date").isNotNull()
        else:
            cond = F.col("order_date").between(F.lit(bounds[0]), F.lit(bounds[1]))
        for column, value in self._equalities():
            cond = cond & (F.col(column) == F.lit(value))
        return cond

    def sql_predicate(self) -> str:
        """The same predicate as SQL text (for reference queries)."""
        bounds = self._bounds()
        if bounds is None:
            parts = ["order_date IS NOT NULL"]
        else:
            parts = [f"order_date BETWEEN DATE '{bounds[0].isoformat()}' AND DATE '{bounds[1].isoformat()}'"]
        parts += [f"{column} = {_sql_text(value)}" for column, value in self._equalities()]
        return " AND ".join(parts)


DEFAULT_CONTEXT = FilterContext()


def apply_filters(view: DataFrame, ctx: FilterContext | None = None) -> DataFrame:
    """Keep the order lines matching ``ctx``; all 28 view columns, repeats kept."""
    return view.where((ctx or DEFAULT_CONTEXT).predicate())


def filter_city_title(
    view: DataFrame, city: str | None = None, title: str | None = None, ctx: FilterContext | None = None
) -> DataFrame:
    """``apply_filters`` plus exact customer-city and job-title filters."""
    base = ctx or DEFAULT_CONTEXT
    merged = FilterContext(
        base.category, base.product, base.country, base.employee, base.date_range,
        city if city is not None else base.city, title if title is not None else base.title,
    )
    return apply_filters(view, merged)


FILTER_DIMENSIONS = (
    ("category", "category_name"),
    ("product", "product_name"),
    ("country", "customer_country"),
    ("employee", "employee_name"),
)


def _choices(rows: DataFrame) -> DataFrame:
    """``dimension`` and ``value`` of the filter columns that ``rows`` has."""
    present = [(dim, src) for dim, src in FILTER_DIMENSIONS if src in rows.columns]
    return rows.select(*[F.col(src).alias(dim) for dim, src in present]).unpivot([], [dim for dim, _ in present], "dimension", "value")


def filter_options(view: DataFrame) -> DataFrame:
    """Distinct non-NULL choices per filter dimension of the unfiltered view.

    One row per (dimension, value) with ``position`` counting each
    dimension's values from 1 in byte order.  The view is read once.  Use
    ``filter_options_of_tables`` where the source tables are at hand.
    """
    return _numbered(_choices(view))


def filter_options_of_tables(tables: SourceTables) -> DataFrame:
    """``filter_options`` from the source tables: distinct keys first, then their names.

    Only products on a line with a header count, and only orders with a line.
    """
    lines = tables.order_details.select("order_id", "product_id")
    headers = tables.order_headers.select("order_id", "customer_id", "employee_id")
    sold = lines.join(headers.hint("merge"), "order_id", "left_semi").select("product_id").distinct()
    placed = headers.join(lines.hint("merge"), "order_id", "left_semi").select("customer_id", "employee_id").distinct()
    products = tables.products.select("product_id", "product_name", "category_id")
    categories = tables.categories.select("category_id", "category_name")
    customers = tables.customers.select("customer_id", F.col("country").alias("customer_country"))
    employees = tables.employees.select("employee_id", F.col("first_name").alias("employee_name"))
    named = [
        sold.join(products.hint("merge"), "product_id").join(categories.hint("merge"), "category_id", "left"),
        placed.select("customer_id").distinct().join(customers.hint("merge"), "customer_id"),
        placed.select("employee_id").distinct().join(employees.hint("merge"), "employee_id"),
    ]
    return _numbered(reduce(DataFrame.unionByName, map(_choices, named)))


def _numbered(values: DataFrame) -> DataFrame:
    """Distinct choices with their positions, without gathering a dimension in one task."""
    distinct = values.where(F.col("value").isNotNull()).distinct()
    return distributed_positions(distinct, [F.col("value").asc()], "position", group=["dimension"]).select(
        "dimension", "value", "position"
    )


def cascading_options(view: DataFrame, category: str | None = None) -> DataFrame:
    """Product names sold in ``category`` (all names when ``None``), numbered in byte order."""
    lines = view if category is None else view.where(F.col("category_name") == F.lit(category))
    names = lines.select("product_name").where(F.col("product_name").isNotNull()).distinct()
    return distributed_positions(names, [F.col("product_name").asc()], "position").select(
        "product_name", "position"
    )


def date_bounds(tables: SourceTables) -> DataFrame:
    """Earliest and latest order date among lines of the order-line view.

    The view's set of order dates is that of the headers having at least one
    line (lookups only repeat lines), so a semi-join of headers with line
    order ids gives the same bounds without the lookup joins.
    """
    headers = tables.order_headers.select("order_id", "order_date")
    with_lines = headers.join(tables.order_details.select("order_id").hint("merge"), "order_id", "left_semi")
    return with_lines.agg(F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date"))


def date_bounds_of_view(view: DataFrame) -> DataFrame:
    return view.agg(F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date"))


# Reference SQL over ``order_details_view`` (DuckDB dialect).
FILTER_OPTIONS_SQL = """
WITH vals AS (
  SELECT 'category' AS dimension, category_name AS value FROM order_details_view
  UNION SELECT 'product', product_name FROM order_details_view
  UNION SELECT 'country', customer_country FROM order_details_view
  UNION SELECT 'employee', employee_name FROM order_details_view
)
SELECT dimension, value,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position
FROM vals WHERE value IS NOT NULL
"""

CASCADING_OPTIONS_SQL = """
SELECT product_name, CAST(row_number() OVER (ORDER BY product_name) AS INTEGER) AS position
FROM (SELECT DISTINCT product_name FROM order_details_view WHERE product_name IS NOT NULL) t
"""

DATE_BOUNDS_SQL = """
SELECT min(order_date) AS min_date, max(order_date) AS max_date FROM order_details_view
"""


def apply_filters_to_snapshot(snapshot: DataFrame, ctx: FilterContext | None = None) -> DataFrame:
    """``apply_filters`` on the month-partitioned snapshot, reading only the months in range.

    The date range is also stated on ``order_month`` (the partition column),
    so the scan skips whole month folders; the exact date test still applies.
    """
    context = ctx or DEFAULT_CONTEXT
    kept = snapshot.where(context.predicate())
    bounds = context._bounds()
    if bounds is not None:
        kept = kept.where(
            F.col("order_month").between(F.lit(bounds[0].strftime("%Y-%m")), F.lit(bounds[1].strftime("%Y-%m")))
        )
    else:
        kept = kept.where(F.col("order_month").isNotNull())
    return kept
