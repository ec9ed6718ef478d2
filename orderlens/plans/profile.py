"""A profile of every column of the source tables, to choose target types and find odd values."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources.schemas import MANIFEST


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """One row per column: rows, NULLs, distinct values, smallest and largest value, longest text.

    One aggregation gives everything but the distinct values.  Those are
    counted exactly by grouping (column, value) pairs, which spreads even a
    constant column over all tasks before it is combined.
    """
    fields = df.schema.fields

    def about(field: T.StructField):
        text = isinstance(field.dataType, T.StringType)
        return F.struct(
            F.lit(field.name.lower()).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(field.name).isNull()).alias("null_count"),
            F.min(field.name).cast("string").alias("min_value"),
            F.max(field.name).cast("string").alias("max_value"),
            (F.max(F.length(field.name)) if text else F.lit(None).cast("int")).alias("max_length"),
        )

    facts = df.agg(F.array(*map(about, fields)).alias("facts")).select(F.inline("facts"))
    pairs = F.array(*(F.struct(F.lit(f.name.lower()).alias("column_name"), F.col(f.name).cast("string").alias("value")) for f in fields))
    values = df.select(F.inline(pairs)).where("value is not null").distinct().groupBy("column_name").agg(F.count("*").alias("distinct_count"))
    return facts.join(values, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name", "row_count", "null_count",
        F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"), "min_value", "max_value", "max_length",
    )


def source_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, (table_profile(name, df) for name, df in tables.items()))


SOURCE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count, count(*) - count({field.name}) AS null_count, "
    f"count(DISTINCT {field.name}) AS distinct_count, CAST(min({field.name}) AS VARCHAR) AS min_value, CAST(max({field.name}) AS VARCHAR) AS max_value, "
    + (f"CAST(max(length({field.name})) AS INTEGER)" if isinstance(field.dataType, T.StringType) else "CAST(NULL AS INTEGER)")
    + f" AS max_length FROM {spec.name}"
    for spec in MANIFEST
    for field in spec.schema.fields
)
