"""Forecast of monthly revenue per category, tested on a year it has not seen.

Several simple seasonal forecasts compete for each category.  Each is tried on
the years before the one to be forecast, and the one that was closest there is
used.  The same procedure forecasts the latest year from the lines before it,
which shows how far to trust the forecast of the coming one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import net_measure
from orderlens.operators.joins import attach_single_row

YEAR = 12
#: Years on which the forecasts compete.
TRIALS = 3


def _years(history: np.ndarray, count: int) -> np.ndarray:
    """The last ``count`` years as rows, or as many as there are; a shorter history is filled up with its mean."""
    if len(history) < YEAR:
        fill = history.mean() if len(history) else 0.0
        history = np.concatenate([np.full(YEAR - len(history), fill), history])
    count = min(count, len(history) // YEAR)
    return history[len(history) - count * YEAR :].reshape(count, YEAR)


def last_year(history: np.ndarray) -> np.ndarray:
    return _years(history, 1)[0]


def mean_of_years(count: int) -> Callable[[np.ndarray], np.ndarray]:
    return lambda history: _years(history, count).mean(axis=0)


def season_at_level(history: np.ndarray) -> np.ndarray:
    """The usual course of a year at the level of the last one."""
    years = _years(history, 4)
    usual = years.mean(axis=0)
    return usual * (years[-1].sum() / usual.sum()) if usual.sum() else usual


def level(history: np.ndarray) -> np.ndarray:
    return np.full(YEAR, _years(history, 1).mean())


FORECASTS = (last_year, mean_of_years(2), mean_of_years(4), season_at_level, level)


def next_year(history: np.ndarray) -> np.ndarray:
    """Forecast of the twelve months after ``history`` by the method that did best on the years before."""
    ends = [len(history) - k * YEAR for k in range(1, TRIALS + 1) if len(history) - k * YEAR >= YEAR]
    errors = [sum(np.abs(method(history[:end]) - history[end : end + YEAR]).sum() for end in ends) for method in FORECASTS]
    return FORECASTS[int(np.argmin(errors))](history)


def category_revenue_forecast(lines: DataFrame) -> DataFrame:
    """24 months per category: the last twelve with actual and forecast revenue, then the twelve to come.

    The forecast of the last twelve months rests on lines from before them.
    """
    number = F.year("order_date") * YEAR + F.month("order_date") - 1
    months = lines.groupBy("category_name", number.alias("number")).agg(net_measure())
    span = months.agg(F.min("number").alias("first"), F.max("number").alias("last"))

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        first, last = int(rows["first"].iloc[0]), int(rows["last"].iloc[0])
        dated = rows[rows["number"].notna()]
        series = np.zeros(last - first + 1)
        series[dated["number"].to_numpy(int) - first] = dated["net_revenue"].to_numpy(float)
        made = np.concatenate([next_year(series[:-YEAR]), next_year(series)])
        return pd.DataFrame({"category_name": rows["category_name"].iloc[0], "number": np.arange(last - YEAR + 1, last + YEAR + 1), "forecast_revenue": made, "last": last})

    named = attach_single_row(months.where("category_name is not null"), span)
    made = named.withColumn("net_revenue", F.col("net_revenue").cast("double")).groupBy("category_name").applyInPandas(
        forecast, "category_name string, number int, forecast_revenue double, last int"
    )
    actual = F.when(F.col("number") <= F.col("last"), F.coalesce("net_revenue", F.lit(0))).cast("decimal(38,6)")
    month = F.format_string("%04d-%02d", F.floor(F.col("number") / YEAR), F.col("number") % YEAR + 1)
    return made.join(months, ["category_name", "number"], "left").select(
        "category_name", month.alias("month"), actual.alias("actual_revenue"), "forecast_revenue"
    )
