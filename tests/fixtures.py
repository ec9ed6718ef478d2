"""Small hand-built tables with known answers (names and values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from orderlens.sources.readers import SourceTables
from orderlens.sources.schemas import SPECS

D = Decimal


def _frame(spark: SparkSession, table: str, rows: list[dict]):
    spec = SPECS[table]
    full = [tuple(r.get(c) for c in spec.columns) for r in rows]
    return spark.createDataFrame(full, spec.schema)


def edge_tables(spark: SparkSession) -> SourceTables:
    """Namesakes, NULL keys, an orphan line, an unknown category, an unsold product."""
    date = dt.date.fromisoformat
    rows = {
        "categories": [
            {"category_id": 1, "category_name": "Drinks"},
            {"category_id": 2, "category_name": "Snacks"},
            {"category_id": 3, "category_name": "Empty"},
        ],
        "customers": [
            {"customer_id": "A", "country": "Aland", "city": "Port", "company_name": "Alpha"},
            {"customer_id": "B", "country": "Bland", "city": "Port", "company_name": "Beta"},
        ],
        "employees": [
            {"employee_id": 1, "first_name": "Sam", "title": "Rep", "reports_to": 2},
            {"employee_id": 2, "first_name": "Sam", "title": "Lead", "reports_to": None},
            {"employee_id": 3, "first_name": "Kim", "title": "Rep", "reports_to": 2},
        ],
        "suppliers": [{"supplier_id": 1, "company_name": "S1", "country": "Aland"}],
        "shippers": [
            {"shipper_id": 1, "company_name": "Fast"},
            {"shipper_id": 2, "company_name": "Slow"},
            {"shipper_id": 3, "company_name": "Idle"},
        ],
        "products": [
            {"product_id": 10, "product_name": "Tea", "supplier_id": 1, "category_id": 1, "units_in_stock": 5, "units_on_order": 0},
            {"product_id": 11, "product_name": "Juice", "supplier_id": 1, "category_id": 1, "units_in_stock": 7, "units_on_order": 10},
            {"product_id": 12, "product_name": "Nuts", "supplier_id": 2, "category_id": 2},
            {"product_id": 13, "product_name": "Mystery", "supplier_id": 9, "category_id": 99, "units_in_stock": 4, "units_on_order": 1},
            {"product_id": 14, "product_name": "Unsold", "supplier_id": 2, "category_id": 1, "units_in_stock": 3, "units_on_order": 0},
        ],
        "order_headers": [
            {"order_id": 100, "customer_id": "A", "employee_id": 1, "order_date": date("2024-01-31"), "shipped_date": date("2024-02-02"), "ship_via": 1},
            {"order_id": 101, "customer_id": "B", "employee_id": 2, "order_date": date("2024-02-01"), "shipped_date": date("2024-02-11"), "ship_via": 1},
            {"order_id": 102, "customer_id": "Z", "employee_id": 3, "order_date": date("2024-04-15"), "shipped_date": None, "ship_via": 2},
            {"order_id": 103, "customer_id": "A", "employee_id": None, "order_date": date("2024-04-30"), "shipped_date": date("2024-04-29"), "ship_via": None},
            {"order_id": 104, "customer_id": "B", "employee_id": 1, "order_date": date("2024-05-01"), "shipped_date": date("2024-05-02"), "ship_via": 1},
        ],
        "order_details": [
            {"order_id": 100, "product_id": 10, "unit_price": D("10.00"), "quantity": 2, "discount": D("0.00")},
            {"order_id": 100, "product_id": 11, "unit_price": D("20.00"), "quantity": 1, "discount": D("0.10")},
            {"order_id": 100, "product_id": 12, "unit_price": D("5.00"), "quantity": 4, "discount": D("0.25")},
            {"order_id": 101, "product_id": 10, "unit_price": D("10.00"), "quantity": 3, "discount": D("0.00")},
            {"order_id": 102, "product_id": 12, "unit_price": D("5.00"), "quantity": 10, "discount": D("0.00")},
            {"order_id": 103, "product_id": 13, "unit_price": D("8.00"), "quantity": 5, "discount": D("0.50")},
            {"order_id": 999, "product_id": 10, "unit_price": D("10.00"), "quantity": 1, "discount": D("0.00")},
        ],
    }
    return SourceTables({name: _frame(spark, name, r) for name, r in rows.items()})
