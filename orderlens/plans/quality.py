"""Data-quality checks on the raw tables, before loading or reporting.

Each check is a join or a grouping on the raw tables: no row is collected, and
every aggregate is partial-then-final, so a hot key (one product with a third
of all lines) is combined on the map side.  Joins between the two order tables
(both grow with order volume) are sort-merge joins on ``order_id``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import GROSS_SUM
from orderlens.sources.readers import SourceTables
from orderlens.sources.schemas import KEY_COLUMNS

LINE_COLUMNS = ["order_id", "product_id", "unit_price", "quantity", "discount"]


def orphan_order_lines(tables: SourceTables) -> DataFrame:
    """Per order id used by lines but missing from the headers: lines, quantity, gross."""
    lines = tables.order_details.where(F.col("order_id").isNotNull())
    orphans = lines.join(tables.order_headers.select("order_id").hint("merge"), "order_id", "left_anti")
    return orphans.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce(F.sum(F.col("unit_price") * F.col("quantity")), F.lit(0)).cast(GROSS_SUM).alias("gross_revenue"),
    )


ORPHAN_ORDER_LINES_SQL = """
SELECT d.order_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(d.quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(d.unit_price * d.quantity), 0) AS DECIMAL(38,2)) AS gross_revenue
FROM order_details d
WHERE d.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = d.order_id)
GROUP BY d.order_id
"""


def orders_without_lines(tables: SourceTables) -> DataFrame:
    """Order headers whose order id occurs in no order line."""
    headers = tables.order_headers.select("order_id", "customer_id", "order_date", "shipped_date")
    return headers.join(tables.order_details.select("order_id").hint("merge"), "order_id", "left_anti")


ORDERS_WITHOUT_LINES_SQL = """
SELECT h.order_id, h.customer_id, h.order_date, h.shipped_date
FROM order_headers h
WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.order_id = h.order_id)
"""

# (lookup, referring table, referring column, lookup table, lookup key)
LOOKUPS = (
    ("customer", "order_headers", "customer_id", "customers", "customer_id"),
    ("employee", "order_headers", "employee_id", "employees", "employee_id"),
    ("shipper", "order_headers", "ship_via", "shippers", "shipper_id"),
    ("product", "order_details", "product_id", "products", "product_id"),
    ("category", "products", "category_id", "categories", "category_id"),
)


def unmatched_dimension_keys(tables: SourceTables) -> DataFrame:
    """Key values used by orders, lines or products that find no lookup row.

    References are counted per key first (partial aggregation), so only one
    row per distinct key reaches the anti-join with the lookup table.
    """
    parts = []
    for lookup, ref_table, ref_col, dim_table, dim_key in LOOKUPS:
        refs = (
            tables[ref_table]
            .where(F.col(ref_col).isNotNull())
            .groupBy(F.col(ref_col).alias("_k"))
            .agg(F.count(F.lit(1)).alias("referring_rows"))
        )
        keys = tables[dim_table].select(F.col(dim_key).alias("_k"))
        missing = refs.join(keys, "_k", "left_anti")
        parts.append(
            missing.select(F.lit(lookup).alias("lookup"), F.col("_k").cast("string").alias("key_value"), "referring_rows")
        )
    return reduce(DataFrame.unionByName, parts)


UNMATCHED_DIMENSION_KEYS_SQL = " UNION ALL ".join(
    f"""
SELECT '{lookup}' AS lookup, CAST(r.{ref_col} AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS referring_rows
FROM {ref_table} r
WHERE r.{ref_col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim_table} d WHERE d.{dim_key} = r.{ref_col})
GROUP BY r.{ref_col}"""
    for lookup, ref_table, ref_col, dim_table, dim_key in LOOKUPS
)

DIMENSION_TABLES = ("customers", "employees", "shippers", "products", "categories")


def duplicate_dimension_keys(tables: SourceTables) -> DataFrame:
    """Lookup keys present in more than one row, and whether those rows are identical.

    Rows are first grouped on all columns (NULLs equal), then on the key: a
    key with one distinct full row but several copies is an identical repeat.
    """
    parts = []
    for table in DIMENSION_TABLES:
        key = KEY_COLUMNS[table]
        df = tables[table]
        variants = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = variants.groupBy(key).agg(
            F.sum("_copies").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("_variants")
        )
        parts.append(
            per_key.where(F.col("copies") > 1).select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
                "copies",
                (F.col("_variants") == 1).alias("identical_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


DUPLICATE_DIMENSION_KEYS_SQL = " UNION ALL ".join(
    f"""
SELECT '{t}' AS table_name, CAST(k AS VARCHAR) AS key_value, CAST(sum(c) AS BIGINT) AS copies, count(*) = 1 AS identical_rows
FROM (SELECT {KEY_COLUMNS[t]} AS k, count(*) AS c FROM {t} x WHERE {KEY_COLUMNS[t]} IS NOT NULL GROUP BY ALL) v
GROUP BY k HAVING sum(c) > 1"""
    for t in DIMENSION_TABLES
)


def duplicate_line_report(tables: SourceTables) -> DataFrame:
    """Order-detail rows occurring more than once with identical values."""
    return (
        tables.order_details.groupBy(*LINE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


DUPLICATE_LINE_REPORT_SQL = """
SELECT order_id, product_id, unit_price, quantity, discount, CAST(count(*) AS BIGINT) AS copies
FROM order_details GROUP BY ALL HAVING count(*) >= 2
"""

# Validity rules of an order line, in the order they are checked, as SQL
# conditions that hold for a failing line.  A NULL value fails only its null
# rule (the comparisons are NULL, hence not true, on NULL input).
LINE_RULES: tuple[tuple[str, str], ...] = (
    ("null_order_id", "order_id IS NULL"),
    ("null_product_id", "product_id IS NULL"),
    ("null_unit_price", "unit_price IS NULL"),
    ("null_quantity", "quantity IS NULL"),
    ("null_discount", "discount IS NULL"),
    ("nonpositive_quantity", "quantity <= 0"),
    ("negative_price", "unit_price < 0"),
    ("discount_out_of_range", "discount < 0 OR discount > 1"),
)


def rule_condition(condition: str) -> Column:
    return F.coalesce(F.expr(condition), F.lit(False))


def first_failed_rule() -> Column:
    """Name of the first rule a line fails, NULL for a valid line."""
    expr = None
    for name, cond in reversed(LINE_RULES):
        step = F.when(rule_condition(cond), F.lit(name))
        expr = step if expr is None else step.otherwise(expr)
    return expr


def line_quality_checks(tables: SourceTables) -> DataFrame:
    """Number of raw order lines failing each validity rule (all eleven rules listed).

    The eight row rules and the two lookup rules are counted in one pass over
    the lines joined to the distinct header and product keys; repeated rows
    come from one grouping on all five columns.
    """
    order_keys = tables.order_headers.select(F.col("order_id").alias("_o")).distinct().withColumn("_has_order", F.lit(True))
    product_keys = (
        tables.products.select(F.col("product_id").alias("_p")).distinct().withColumn("_has_product", F.lit(True))
    )
    lines = tables.order_details
    marked = lines.join(order_keys.hint("merge"), lines.order_id == order_keys._o, "left").join(
        product_keys, lines.product_id == product_keys._p, "left"
    )
    counts = [F.count(F.when(rule_condition(cond), F.lit(1))).alias(name) for name, cond in LINE_RULES]
    counts += [
        F.count(F.when(F.col("order_id").isNotNull() & F.col("_has_order").isNull(), F.lit(1))).alias("unknown_order"),
        F.count(F.when(F.col("product_id").isNotNull() & F.col("_has_product").isNull(), F.lit(1))).alias(
            "unknown_product"
        ),
    ]
    per_rule = marked.agg(*counts)
    repeats = (
        lines.groupBy(*LINE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_c"))
        .agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("repeated_row"))
    )
    names = [name for name, _ in LINE_RULES] + ["unknown_order", "unknown_product"]
    long_rules = per_rule.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("failing_rows")) for n in names])).alias("r")
    ).select("r.rule", "r.failing_rows")
    long_repeat = repeats.select(F.lit("repeated_row").alias("rule"), F.col("repeated_row").cast("bigint").alias("failing_rows"))
    return long_rules.unionByName(long_repeat)


LINE_QUALITY_CHECKS_SQL = """
WITH d AS (SELECT * FROM order_details)
SELECT 'null_order_id' AS rule, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failing_rows FROM d
UNION ALL SELECT 'null_product_id', CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) FROM d
UNION ALL SELECT 'null_unit_price', CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) FROM d
UNION ALL SELECT 'null_quantity', CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) FROM d
UNION ALL SELECT 'null_discount', CAST(count(*) FILTER (WHERE discount IS NULL) AS BIGINT) FROM d
UNION ALL SELECT 'nonpositive_quantity', CAST(count(*) FILTER (WHERE quantity <= 0) AS BIGINT) FROM d
UNION ALL SELECT 'negative_price', CAST(count(*) FILTER (WHERE unit_price < 0) AS BIGINT) FROM d
UNION ALL SELECT 'discount_out_of_range', CAST(count(*) FILTER (WHERE discount < 0 OR discount > 1) AS BIGINT) FROM d
UNION ALL SELECT 'unknown_order', CAST(count(*) AS BIGINT) FROM d
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = d.order_id)
UNION ALL SELECT 'unknown_product', CAST(count(*) AS BIGINT) FROM d
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = d.product_id)
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(c - 1), 0) AS BIGINT)
  FROM (SELECT count(*) AS c FROM d GROUP BY order_id, product_id, unit_price, quantity, discount) g
"""
