"""The order-line fact view and the product views.

``order_details_view`` holds one row per order line that has an order header:
lines of unknown orders and orders without lines are absent, repeated lines
stay repeated.  Each line looks up its customer (exact ``customer_id``), the
employee, the shipper (``ship_via``), the product and the product's category;
a miss keeps the line with NULLs, and a lookup key present k times yields k
rows.  Price comes from the line, not the product's list price.

Plan shape: the order headers are enriched with customer, employee and shipper
first (fewer rows than lines), then joined to the lines on ``order_id`` by a
sort-merge join (both sides grow with order volume).  Lines look up products
with their category after that join, or before it if these are too many for a
broadcast.  A lookup is broadcast only when a bounded check proves it
small (see :mod:`orderlens.operators.joins`); otherwise it is joined by a
shuffle join whose hot-key partitions adaptive execution splits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import days_to_ship, month_label
from orderlens.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast, bounded_broadcast_all, by_order, is_broadcast
from orderlens.sources.readers import SourceTables

ORDER_LINE_COLUMNS = [
    "order_id", "product_id", "unit_price", "quantity", "discount",
    "order_date", "shipped_date", "customer_id", "employee_id", "ship_via",
    "customer_company", "customer_contact", "customer_title", "customer_city", "customer_country",
    "employee_last_name", "employee_name", "employee_title", "hire_date", "employee_city",
    "shipping_company", "product_name", "category_id", "category_name",
    "gross_revenue", "discount_amount", "net_revenue", "days_to_ship",
]

LINE_COLUMNS = ["order_id", "product_id", "unit_price", "quantity", "discount"]

ENRICHED_ORDER_COLUMNS = [
    "order_id", "order_date", "shipped_date", "customer_id", "employee_id", "ship_via",
    "customer_company", "customer_contact", "customer_title", "customer_city", "customer_country",
    "employee_last_name", "employee_name", "employee_title", "hire_date", "employee_city",
    "shipping_company",
]

PRODUCT_VIEW_COLUMNS = [
    "product_id", "product_name", "supplier_id", "category_id", "unit_price",
    "units_in_stock", "units_on_order", "category_name", "category_description",
]


# The lookups as the order-line view uses them: (source column, view column).
CUSTOMER_ROLE_NAMES = (
    ("customer_id", "customer_id"),
    ("company_name", "customer_company"),
    ("contact_name", "customer_contact"),
    ("contact_title", "customer_title"),
    ("city", "customer_city"),
    ("country", "customer_country"),
)
EMPLOYEE_ROLE_NAMES = (
    ("employee_id", "employee_id"),
    ("last_name", "employee_last_name"),
    ("first_name", "employee_name"),
    ("title", "employee_title"),
    ("hire_date", "hire_date"),
    ("city", "employee_city"),
)
SHIPPER_ROLE_NAMES = (("shipper_id", "ship_via"), ("company_name", "shipping_company"))
CATEGORY_ROLE_NAMES = (
    ("category_id", "category_id"),
    ("category_name", "category_name"),
    ("description", "category_description"),
)


def role_columns(names: tuple[tuple[str, str], ...]) -> list:
    return [F.col(src).alias(dst) for src, dst in names]


def customer_role_columns() -> list:
    return role_columns(CUSTOMER_ROLE_NAMES)


@dataclass(frozen=True)
class OrderLookups:
    """Order headers with their customers, dealt out by ``order_id``, and the lookups that follow."""

    orders: DataFrame
    employees: DataFrame
    shippers: DataFrame

    @classmethod
    def of(cls, tables: SourceTables, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> OrderLookups:
        headers = tables.order_headers.select(
            "order_id", "order_date", "shipped_date", "customer_id", "employee_id", "ship_via"
        )
        customers = tables.customers.select(*customer_role_columns())
        employees = tables.employees.select(*role_columns(EMPLOYEE_ROLE_NAMES))
        shippers = tables.shippers.select(*role_columns(SHIPPER_ROLE_NAMES))
        employees, shippers = bounded_broadcast_all([employees, shippers], broadcast_rows)
        customers = bounded_broadcast(customers, broadcast_rows)
        # The exchange on order_id that the join with the lines needs happens here:
        # before the lookups that are broadcast, which keep it and add no bytes to it,
        # and after the customers only if these need an exchange of their own.
        count = tables.order_headers.count()
        if is_broadcast(customers):
            return cls(by_order(headers, count).join(customers, "customer_id", "left"), employees, shippers)
        return cls(by_order(headers.join(customers, "customer_id", "left"), count), employees, shippers)

    def add(self, orders: DataFrame) -> DataFrame:
        """``orders``, or lines joined to them, with employee and shipper columns."""
        return orders.join(self.employees, "employee_id", "left").join(self.shippers, "ship_via", "left")


def enriched_orders(tables: SourceTables, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Order headers with their customer, employee and shipper columns."""
    lookups = OrderLookups.of(tables, broadcast_rows)
    return lookups.add(lookups.orders)


def products_with_category(
    tables: SourceTables, broadcast_rows: int = DEFAULT_BROADCAST_ROWS, extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Products (id, name, category id and ``extra_columns``) with their category name.

    The result is marked for broadcast when it provably has at most
    ``broadcast_rows`` rows, otherwise for a shuffle join.
    """
    products = tables.products.select("product_id", "product_name", "category_id", *extra_columns)
    (categories,) = bounded_broadcast_all(
        [tables.categories.select("category_id", "category_name")], broadcast_rows
    )
    return bounded_broadcast(products.join(categories, "category_id", "left"), broadcast_rows)


def with_line_measures(lines: DataFrame) -> DataFrame:
    """Add gross, discount amount, net and shipping days to joined lines."""
    gross = F.col("unit_price") * F.col("quantity")
    discount = gross * F.col("discount")
    return lines.withColumns(
        {
            "gross_revenue": gross,
            "discount_amount": discount,
            "net_revenue": gross - discount,
            "days_to_ship": days_to_ship(),
        }
    )


def join_order_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame, extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Lines (order_id, product_id, price, quantity, discount) -> the 28 view columns.

    Lines and order headers both grow with order volume, so their join is
    always a sort-merge join on ``order_id``: neither side is ever shipped
    whole to every executor, whatever a file-size estimate suggests, and the
    joined rows are spread over all shuffle partitions.  Products that are too
    many for a broadcast are joined first, while lines are narrow.  The result
    thus stays dealt out by ``order_id``, and counts of distinct orders need no
    exchange of lines.
    """
    if is_broadcast(products):
        joined = lines.join(orders.hint("merge"), "order_id", "inner").join(products, "product_id", "left")
    else:
        joined = lines.join(products, "product_id", "left").join(orders.hint("merge"), "order_id", "inner")
    return with_line_measures(joined).select(*ORDER_LINE_COLUMNS, *extra_columns)


def order_lines_by_month(lines: DataFrame, lookups: OrderLookups, products: DataFrame) -> DataFrame:
    """The order-line view of ``lines`` plus ``order_month``, grouped by month for a partitioned write.

    Adaptive execution sizes the writing tasks from measured bytes: a month
    that holds a third of all lines is split and small ones are merged, so
    files stay few and even.  Only keys, line values and customers cross this
    exchange; broadcast lookups, the measures and the month's label are added after it.
    """
    early = not is_broadcast(products)
    joined = (lines.join(products, "product_id", "left") if early else lines).join(lookups.orders.hint("merge"), "order_id")
    grouped = joined.withColumn("first_day", F.trunc("order_date", "month")).hint("rebalance", "first_day")
    named = lookups.add(grouped if early else grouped.join(products, "product_id", "left"))
    return with_line_measures(named).withColumn("order_month", month_label("order_date")).select(*ORDER_LINE_COLUMNS, "order_month")


def order_details_view(
    tables: SourceTables,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    extra_product_columns: tuple[str, ...] = (),
) -> DataFrame:
    """The denormalized order-line view (28 columns), as a lazy DataFrame.

    ``extra_product_columns`` carries more product columns (e.g. ``supplier_id``)
    through the same product lookup, after the 28 view columns.
    """
    return join_order_lines(
        tables.order_details.select(*LINE_COLUMNS),
        enriched_orders(tables, broadcast_rows),
        products_with_category(tables, broadcast_rows, extra_product_columns),
        extra_product_columns,
    )


def product_view(tables: SourceTables, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every product, sold or not, with its category name and description."""
    (categories,) = bounded_broadcast_all(
        [
            tables.categories.select(
                "category_id", "category_name", F.col("description").alias("category_description")
            )
        ],
        broadcast_rows,
    )
    return tables.products.join(categories, "category_id", "left").select(*PRODUCT_VIEW_COLUMNS)


def product_supplier_view(tables: SourceTables, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The product view plus the supplier's company name and country."""
    (suppliers,) = bounded_broadcast_all(
        [
            tables.suppliers.select(
                "supplier_id",
                F.col("company_name").alias("supplier_company"),
                F.col("country").alias("supplier_country"),
            )
        ],
        broadcast_rows,
    )
    return product_view(tables, broadcast_rows).join(suppliers, "supplier_id", "left").select(
        *PRODUCT_VIEW_COLUMNS, "supplier_company", "supplier_country"
    )


def _lookup(table: str, key: str, names: tuple[tuple[str, str], ...]) -> str:
    columns = ", ".join(src if src == dst else f"{src} AS {dst}" for src, dst in names)
    return f"LEFT JOIN (SELECT {columns} FROM {table}) USING ({key})"


def order_details_sql(table_prefix: str = "", exact_types: bool = False) -> str:
    """The order-line view as SQL over tables named ``<table_prefix><table>``.

    Built from the same lookups and columns as the DataFrame plan.  With
    ``exact_types`` the measures are cast to the types that Spark derives,
    for engines with other rules for decimals.
    """
    gross = "unit_price * quantity"
    measures = {
        "gross_revenue": (gross, "DECIMAL(23,2)"),
        "discount_amount": (f"{gross} * discount", "DECIMAL(29,6)"),
        "net_revenue": (f"{gross} - {gross} * discount", "DECIMAL(30,6)"),
        "days_to_ship": ("date_diff(DAY, order_date, shipped_date)", "INTEGER"),
    }
    if exact_types:
        measures["days_to_ship"] = ("date_diff('day', order_date, shipped_date)", "INTEGER")
    columns = [
        f"CAST({measures[c][0]} AS {measures[c][1]}) AS {c}" if c in measures and (exact_types or c == "days_to_ship")
        else f"{measures[c][0]} AS {c}" if c in measures
        else c
        for c in ORDER_LINE_COLUMNS
    ]
    headers = "order_id, order_date, shipped_date, customer_id, employee_id, ship_via"
    lines = "order_id, product_id, unit_price, quantity, discount"
    product = (("product_id", "product_id"), ("product_name", "product_name"), ("category_id", "category_id"))
    parts = [
        f"SELECT {', '.join(columns)}",
        f"FROM (SELECT {lines} FROM {table_prefix}order_details)",
        f"JOIN (SELECT * FROM (SELECT {headers} FROM {table_prefix}order_headers)",
        _lookup(f"{table_prefix}customers", "customer_id", CUSTOMER_ROLE_NAMES),
        _lookup(f"{table_prefix}employees", "employee_id", EMPLOYEE_ROLE_NAMES),
        _lookup(f"{table_prefix}shippers", "ship_via", SHIPPER_ROLE_NAMES) + ") USING (order_id)",
        _lookup(f"{table_prefix}products", "product_id", product),
        _lookup(f"{table_prefix}categories", "category_id", CATEGORY_ROLE_NAMES[:2]),
    ]
    return "\n".join(parts)


def product_view_sql(table_prefix: str = "") -> str:
    """The product view as SQL over tables named ``<table_prefix><table>``."""
    categories = _lookup(f"{table_prefix}categories", "category_id", CATEGORY_ROLE_NAMES)
    return f"SELECT {', '.join(PRODUCT_VIEW_COLUMNS)}\nFROM {table_prefix}products\n{categories}"


# Reference SQL (DuckDB dialect) of the views over the raw tables, used to
# check the DataFrame plans.
ORDER_DETAILS_VIEW_SQL = order_details_sql(exact_types=True)
PRODUCT_VIEW_SQL = product_view_sql()

PRODUCT_SUPPLIER_VIEW_SQL = f"""
SELECT v.*, s.company_name AS supplier_company, s.country AS supplier_country
FROM ({PRODUCT_VIEW_SQL}) v
LEFT JOIN suppliers s ON v.supplier_id = s.supplier_id
"""
