"""Declared schemas of the eight order-management tables.

Every column is nullable and no key is enforced: the model only relies on what
a table promises (see ``KEY_COLUMNS``).  Money is ``decimal(12,2)``, the
discount a ``decimal(5,4)`` fraction of a line's gross, dates are ``date``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
MONEY = T.DecimalType(12, 2)
FRACTION = T.DecimalType(5, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CATEGORIES = _struct(("category_id", _L), ("category_name", _S), ("description", _S))

CUSTOMERS = _struct(
    ("customer_id", _S), ("company_name", _S), ("contact_name", _S), ("contact_title", _S),
    ("address", _S), ("city", _S), ("region", _S), ("postal_code", _S), ("country", _S),
    ("phone", _S), ("fax", _S),
)

EMPLOYEES = _struct(
    ("employee_id", _L), ("last_name", _S), ("first_name", _S), ("title", _S),
    ("title_of_courtesy", _S), ("birth_date", _D), ("hire_date", _D), ("address", _S),
    ("city", _S), ("region", _S), ("postal_code", _S), ("country", _S), ("home_phone", _S),
    ("extension", _S), ("notes", _S), ("reports_to", _L), ("photo_path", _S),
)

SUPPLIERS = _struct(
    ("supplier_id", _L), ("company_name", _S), ("contact_name", _S), ("contact_title", _S),
    ("address", _S), ("city", _S), ("region", _S), ("postal_code", _S), ("country", _S),
    ("phone", _S), ("fax", _S), ("homepage", _S),
)

SHIPPERS = _struct(("shipper_id", _L), ("company_name", _S), ("phone", _S))

PRODUCTS = _struct(
    ("product_id", _L), ("product_name", _S), ("supplier_id", _L), ("category_id", _L),
    ("quantity_per_unit", _S), ("unit_price", MONEY), ("units_in_stock", _I),
    ("units_on_order", _I), ("reorder_level", _I), ("discontinued", _I),
)

ORDER_HEADERS = _struct(
    ("order_id", _L), ("customer_id", _S), ("employee_id", _L), ("order_date", _D),
    ("required_date", _D), ("shipped_date", _D), ("ship_via", _L), ("freight", MONEY),
    ("ship_name", _S), ("ship_address", _S), ("ship_city", _S), ("ship_region", _S),
    ("ship_postal_code", _S), ("ship_country", _S),
)

ORDER_DETAILS = _struct(
    ("order_id", _L), ("product_id", _L), ("unit_price", MONEY), ("quantity", _I),
    ("discount", FRACTION),
)

# When each order was keyed into the system; kept by the entry desk, not part of the migrated tables.
ORDER_ENTRIES = _struct(("order_id", _L), ("entered_on", _D))


@dataclass(frozen=True)
class TableSpec:
    """One table of the manifest: its name, schema and the key it is looked up by.

    ``partition_column`` is an integral column whose range splits a parallel
    database read into slices (``None`` reads the table in one slice).
    ``fixed_size`` marks lookup tables whose size does not grow with order
    volume; they are candidates for broadcast joins after a row-count check.
    """

    name: str
    schema: T.StructType
    key: str
    partition_column: str | None = None
    fixed_size: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# The manifest, in load order: lookup tables first, the two order tables last.
MANIFEST: tuple[TableSpec, ...] = (
    TableSpec("categories", CATEGORIES, "category_id", "category_id", fixed_size=True),
    TableSpec("customers", CUSTOMERS, "customer_id"),
    TableSpec("employees", EMPLOYEES, "employee_id", "employee_id", fixed_size=True),
    TableSpec("suppliers", SUPPLIERS, "supplier_id", "supplier_id", fixed_size=True),
    TableSpec("shippers", SHIPPERS, "shipper_id", "shipper_id", fixed_size=True),
    TableSpec("products", PRODUCTS, "product_id", "product_id"),
    TableSpec("order_headers", ORDER_HEADERS, "order_id", "order_id"),
    TableSpec("order_details", ORDER_DETAILS, "order_id", "order_id"),
)

SPECS: dict[str, TableSpec] = {spec.name: spec for spec in MANIFEST}
TABLE_NAMES: tuple[str, ...] = tuple(spec.name for spec in MANIFEST)

# The key column each table is looked up by.
KEY_COLUMNS: dict[str, str] = {spec.name: spec.key for spec in MANIFEST}
