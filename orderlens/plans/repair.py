"""Order lines with repaired customer codes and country names.

A header's customer code that is not on file finds its customer if the codes
differ only in outer spaces or the case of A-Z, and only one customer fits.
Spellings of a country that differ in the same way are replaced by the one
that most customers have.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.joins import bounded_broadcast, by_order
from orderlens.sources.readers import SourceTables

LINE_COLUMNS = ["order_id", "product_id", "unit_price", "quantity", "discount"]


def plain(text: Column) -> Column:
    """Text without outer spaces and with A-Z in lower case; other letters stay."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def agreed_spelling(df: DataFrame, column: str, voter: str) -> DataFrame:
    """``key`` (the plain text) and ``spelling``, the one that most distinct ``voter`` values have.

    Ties go to the lowest bytes.
    """
    votes = df.where(F.col(column).isNotNull()).select(plain(F.col(column)).alias("key"), F.trim(column).alias("spelling"), F.col(voter).alias("voter"))
    counts = votes.groupBy("key", "spelling").agg(F.countDistinct("voter").alias("votes"))
    best = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("votes"), "spelling"))
    return counts.withColumn("best", best).where("best = 1").select("key", "spelling")


def repaired_customers(customers: DataFrame) -> DataFrame:
    """One row per customer code: its company and the agreed spelling of its country."""
    spellings = bounded_broadcast(agreed_spelling(customers, "country", "customer_id"))
    known = customers.select("customer_id", F.struct("company_name", "country").alias("about")).groupBy("customer_id").agg(F.min("about").alias("about"))
    return known.join(spellings, plain(F.col("about.country")) == F.col("key"), "left").select(
        "customer_id", F.col("about.company_name").alias("customer_company"), F.col("spelling").alias("customer_country")
    )


def match_customers(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Headers with the customer they mean: ``customer_match`` is ``exact``, ``repaired`` or ``none``."""
    about = F.struct(F.col("customer_id").alias("code"), "customer_company", "customer_country")
    exact = customers.select(F.col("customer_id"), about.alias("found"))
    near = customers.groupBy(plain(F.col("customer_id")).alias("key")).agg(F.count("*").alias("n"), F.first(about).alias("guess")).where("n = 1").drop("n")
    joined = headers.join(bounded_broadcast(exact), "customer_id", "left").join(bounded_broadcast(near), plain(F.col("customer_id")) == F.col("key"), "left")
    match = F.when(F.col("found").isNotNull(), "exact").when(F.col("guess").isNotNull(), "repaired").otherwise("none")
    customer = F.coalesce("found", "guess")
    return joined.select(
        "order_id",
        "order_date",
        F.coalesce(customer["code"], F.col("customer_id")).alias("customer_id"),
        match.alias("customer_match"),
        customer["customer_company"].alias("customer_company"),
        customer["customer_country"].alias("customer_country"),
    )


def repaired_lines(tables: SourceTables) -> tuple[DataFrame, DataFrame]:
    """The order lines to load, and those whose order is unknown; rows equal in all columns count once."""
    # Copies of a line share its order_id: one exchange serves both finding them and the join.
    lines = by_order(tables.order_details.select(*LINE_COLUMNS), tables.order_headers.count()).distinct()
    headers = match_customers(tables.order_headers.select("order_id", "order_date", "customer_id"), repaired_customers(tables.customers))
    gross = F.col("unit_price") * F.col("quantity")
    loaded = lines.join(headers.hint("merge"), "order_id").withColumn("net_revenue", gross - gross * F.col("discount"))
    unknown = lines.join(tables.order_headers.select("order_id").hint("merge"), "order_id", "left_anti")
    return loaded, unknown


REPAIRED_FACT_LOAD_SQL = """
WITH c AS (
  SELECT customer_id, min(company_name) AS company, min(country) AS country FROM customers GROUP BY customer_id
), votes AS (
  SELECT translate(trim(country), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key, trim(country) AS spelling,
         count(DISTINCT customer_id) AS n FROM customers WHERE country IS NOT NULL GROUP BY ALL
), agreed AS (
  SELECT key, spelling FROM votes QUALIFY row_number() OVER (PARTITION BY key ORDER BY n DESC, spelling) = 1
), k AS (
  SELECT c.customer_id, c.company, a.spelling AS country,
         translate(trim(c.customer_id), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
  FROM c LEFT JOIN agreed a ON translate(trim(c.country), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = a.key
), one AS (SELECT * FROM k QUALIFY count(*) OVER (PARTITION BY plain) = 1)
SELECT d.order_id, d.product_id, d.unit_price, d.quantity, d.discount, h.order_date,
       coalesce(e.customer_id, r.customer_id, h.customer_id) AS customer_id,
       CASE WHEN e.customer_id IS NOT NULL THEN 'exact' WHEN r.customer_id IS NOT NULL THEN 'repaired' ELSE 'none' END AS customer_match,
       CASE WHEN e.customer_id IS NOT NULL THEN e.company ELSE r.company END AS customer_company,
       CASE WHEN e.customer_id IS NOT NULL THEN e.country ELSE r.country END AS customer_country,
       CAST(d.unit_price * d.quantity - d.unit_price * d.quantity * d.discount AS DECIMAL(30,6)) AS net_revenue
FROM (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_details) d
JOIN order_headers h USING (order_id)
LEFT JOIN k e ON h.customer_id = e.customer_id
LEFT JOIN one r ON translate(trim(h.customer_id), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = r.plain
"""
