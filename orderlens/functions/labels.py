"""Display labels for measures: ``2.3M``, ``48.2K``, ``612``, ``12,345``, ``7.25``.

The suffix is chosen on the unrounded value (999,950 gives ``1000.0K``) and
negative values never get one.  Rounding is to the nearest decimal of the
exact binary double, ties to even, as Python's ``%`` formatting does.  SQL
``format_number`` with a pattern (``'0.0'``) rounds the same way and adds no
thousands separators, so labels are plain JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pattern(value: Column, pattern: str) -> Column:
    return F.call_function("format_number", value, F.lit(pattern))


def compact_label(value: Column) -> Column:
    """``2.3M`` / ``48.2K`` / ``612`` label of a numeric column (taken as a double)."""
    x = value.cast("double")
    return (
        F.when(x >= 1_000_000, F.concat(_pattern(x / 1_000_000, "0.0"), F.lit("M")))
        .when(x >= 1_000, F.concat(_pattern(x / 1_000, "0.0"), F.lit("K")))
        .otherwise(_pattern(x, "0"))
    )


def two_decimals_label(value: Column) -> Column:
    """A number with exactly two decimals, e.g. ``7.25``."""
    return _pattern(value.cast("double"), "0.00")


def thousands_label(value: Column) -> Column:
    """An integer in digits with a comma every three digits, e.g. ``12,345``."""
    return F.format_number(value.cast("bigint"), 0)
