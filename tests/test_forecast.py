"""The revenue forecast: closer than repeating last year, and blind to the year it is tested on."""

from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans.forecast import category_revenue_forecast


def test_forecast_of_the_past_year(spark, sf_small):
    lines = jobs.kept_lines(spark, sf_small).select("category_name", "order_date", "net_revenue").cache()
    rows = category_revenue_forecast(lines).collect()
    names = {r.category_name for r in lines.select("category_name").distinct().collect()} - {None}
    assert len(rows) == 24 * len(names) and {r.month for r in rows} == {f"{y}-{m:02d}" for y in (2025, 2026) for m in range(1, 13)}

    month = F.date_format("order_date", "yyyy-MM")
    sums = {(r[0], r[1]): float(r[2] or 0) for r in lines.groupBy("category_name", month).agg(F.sum("net_revenue")).collect()}
    past = [r for r in rows if r.actual_revenue is not None]
    assert len(past) == 12 * len(names)
    assert all(abs(float(r.actual_revenue) - sums.get((r.category_name, r.month), 0)) < 1e-6 for r in past)
    error = sum(abs(float(r.actual_revenue) - r.forecast_revenue) for r in past)
    repeated = sum(abs(float(r.actual_revenue) - sums.get((r.category_name, f"2024{r.month[4:]}"), 0)) for r in past)
    assert error <= repeated

    changed = lines.withColumn("net_revenue", F.when(F.year("order_date") == 2025, F.col("net_revenue") * 7).otherwise(F.col("net_revenue")))
    again = {(r.category_name, r.month): r.forecast_revenue for r in category_revenue_forecast(changed).collect()}
    assert all(again[r.category_name, r.month] == r.forecast_revenue for r in past)


def test_short_histories(spark):
    rows = [("Tea", "2024-03-05", 10.0), ("Tea", "2024-04-01", 30.0), (None, "2024-05-01", 5.0)]
    lines = spark.createDataFrame(rows, "category_name string, order_date string, net_revenue double")
    lines = lines.select("category_name", F.to_date("order_date").alias("order_date"), F.col("net_revenue").cast("decimal(30,6)").alias("net_revenue"))
    found = {r.month: (r.actual_revenue, r.forecast_revenue) for r in category_revenue_forecast(lines).collect()}
    assert len(found) == 24 and found["2024-04"][0] == 30 and found["2025-05"][0] is None
    assert all(forecast == 0 for actual, forecast in found.values() if actual is not None)
    assert category_revenue_forecast(lines.where("false")).count() == 0
