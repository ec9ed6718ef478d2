"""Per-line calculated columns and the standard aggregate measures.

All arithmetic is exact decimal arithmetic on the declared types: a line's
gross is ``decimal(23,2)``, its discount amount ``decimal(29,6)`` and its net
``decimal(30,6)``; sums are widened to ``decimal(38, s)``.  A NULL input makes
the derived value NULL (a NULL discount leaves gross set but discount and net
NULL); nothing is rounded per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GROSS_SUM = "decimal(38,2)"
AMOUNT_SUM = "decimal(38,6)"


def days_to_ship(order_date: str = "order_date", shipped_date: str = "shipped_date") -> Column:
    """Calendar days from order to shipment; NULL when unshipped, negatives kept."""
    return F.datediff(F.col(shipped_date), F.col(order_date))


def month_label(date_col: str | Column) -> Column:
    """Calendar month of a date as ``yyyy-MM`` (NULL for a NULL date)."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(c, "yyyy-MM")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def zero_if_null(c: Column, dtype: str) -> Column:
    return F.coalesce(c, F.lit(0)).cast(dtype)


def orders_measure(name: str = "orders") -> Column:
    """Exact number of distinct orders."""
    return F.countDistinct("order_id").alias(name)


def quantity_measure(name: str = "quantity") -> Column:
    return zero_if_null(F.sum("quantity"), "bigint").alias(name)


def gross_measure(name: str = "gross_revenue") -> Column:
    return zero_if_null(F.sum("gross_revenue"), GROSS_SUM).alias(name)


def discount_measure(name: str = "discount_amount") -> Column:
    return zero_if_null(F.sum("discount_amount"), AMOUNT_SUM).alias(name)


def net_measure(name: str = "net_revenue") -> Column:
    return zero_if_null(F.sum("net_revenue"), AMOUNT_SUM).alias(name)


def five_measures() -> list[Column]:
    """Distinct orders and the sums of quantity, gross, discount and net."""
    return [orders_measure(), quantity_measure(), gross_measure(), discount_measure(), net_measure()]


FIVE_MEASURE_NAMES = ("orders", "quantity", "gross_revenue", "discount_amount", "net_revenue")
