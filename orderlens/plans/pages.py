"""The three dashboard pages as batch jobs, and the full report refresh.

A page applies one filter context and produces several sections (headline
measures, breakdowns, rankings...).  Each section is written as its own
Parquet table; the page is also returned in long form, one row per value:
``(section, label, measure, value)``.

All sections of a page read the same kept lines.  These are projected to the
columns the pages use and written once, as a table beside the sections, so the
joins behind the order-line view run once per page, each section reads only
its own columns, and a lost executor costs no repeated join.
Every write goes into a new version folder that becomes visible only when its
commit marker is written (see :mod:`orderlens.sources.snapshots`).
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.measures import FIVE_MEASURE_NAMES
from orderlens.plans import filters, reports
from orderlens.sources import snapshots

# Columns of the kept lines that any page section reads.
PAGE_COLUMNS = [
    "order_id", "order_date", "quantity", "gross_revenue", "discount_amount", "net_revenue",
    "days_to_ship", "customer_country", "customer_city", "shipping_company", "product_name",
    "category_name", "employee_name", "employee_title",
]


class PageInput:
    """The kept lines and product view of one page, with shared aggregates.

    Aggregates that several sections read are computed once and cached (they
    hold one row per product name, employee name or job title).
    """

    def __init__(self, lines: DataFrame, products: DataFrame | None):
        self.lines = lines
        self.products = products
        self._shared: dict[str, DataFrame] = {}

    def shared(self, name: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
        if name not in self._shared:
            self._shared[name] = build(self.lines).persist(StorageLevel.MEMORY_AND_DISK)
        return self._shared[name]

    def product_view(self) -> DataFrame:
        if self.products is None:
            raise ValueError("this section needs the product view")
        return self.products

    def release(self) -> None:
        for df in self._shared.values():
            df.unpersist()
        self._shared.clear()


@dataclass(frozen=True)
class Section:
    """One section of a page: how to compute it and how to lay it out long."""

    name: str
    build: Callable[[PageInput], DataFrame]
    label: str | None
    measures: tuple[str, ...]


def to_long(df: DataFrame, section: str, label: str | None, measures: tuple[str, ...]) -> DataFrame:
    """One row per (row, measure) of ``df``: the section, its label, measure name and value."""
    label_col = F.col(label).cast("string") if label else F.lit(None).cast("string")
    values = F.explode(
        F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    )
    return df.select(label_col.alias("label"), values.alias("mv")).select(
        F.lit(section).alias("section"), "label", "mv.measure", "mv.value"
    )


def _products(p: PageInput) -> DataFrame:
    return p.shared("orders_by_product", reports.orders_by_product)


def _employees(p: PageInput) -> DataFrame:
    return p.shared("employee_totals", reports.employee_totals)


def _categories(p: PageInput) -> DataFrame:
    return p.shared("category_totals", reports.category_totals)


def _titles(p: PageInput) -> DataFrame:
    return p.shared("title_totals", reports.title_totals)


OVERVIEW_SECTIONS = (
    Section("kpis", lambda p: reports.overview_kpis(p.lines, stored=True), None,
            ("orders", "quantity", "gross_revenue", "discount_amount", "net_revenue", "avg_days_to_ship")),
    Section("revenue_by_country", lambda p: reports.revenue_by_country(p.lines), "customer_country", ("net_revenue",)),
    Section("monthly", lambda p: reports.monthly_orders_revenue(p.lines, stored=True), "order_month", ("orders", "gross_revenue")),
    Section("ship_days", lambda p: reports.ship_days_by_shipper(p.lines), "shipping_company", ("avg_days_to_ship",)),
)

CATEGORY_PRODUCT_SECTIONS = (
    Section("top_products", lambda p: reports.top_by_orders(_products(p), "product_name"), "product_name", ("orders",)),
    Section("bottom_products", lambda p: reports.top_by_orders(_products(p), "product_name", largest=False),
            "product_name", ("orders",)),
    Section("category_performance", lambda p: reports.category_performance_from(_categories(p)), "category_name", FIVE_MEASURE_NAMES),
    Section("inventory", lambda p: reports.inventory_by_category(p.product_view()), "category_name",
            ("units_in_stock", "units_on_order")),
    Section("stock", lambda p: reports.stock_by_category(p.product_view()), "category_name", ("units_in_stock",)),
)

EMPLOYEE_SECTIONS = (
    Section("top_employees", lambda p: reports.top_by_orders(_employees(p), "employee_name"), "employee_name", ("orders",)),
    Section("bottom_employees", lambda p: reports.top_by_orders(_employees(p), "employee_name", largest=False),
            "employee_name", ("orders",)),
    Section("title_performance", lambda p: reports.title_performance_from(_titles(p)), "employee_title", FIVE_MEASURE_NAMES),
    Section("waterfall", lambda p: reports.revenue_waterfall_from(_titles(p)), "label", ("start_value", "end_value")),
    Section("revenue_per_order", lambda p: reports.revenue_per_order_from(_employees(p)), "employee_name",
            ("orders", "net_revenue", "revenue_per_order")),
)

PAGES = {
    "overview": OVERVIEW_SECTIONS,
    "category_product": CATEGORY_PRODUCT_SECTIONS,
    "employee": EMPLOYEE_SECTIONS,
}


def _write_counted(df: DataFrame, path: str) -> int:
    observation = Observation()
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return int(observation.get.get("rows", 0))


# Section tables are small and independent, so several are written at once:
# concurrent jobs overlap their scheduling and commit latency.
SECTION_WRITERS = 4


def write_tables(tables: dict[str, DataFrame], version: snapshots.Version, writers: int = SECTION_WRITERS) -> dict[str, int]:
    """Write each frame as table ``name`` of ``version`` with concurrent jobs; return row counts."""
    with ThreadPoolExecutor(max_workers=max(1, writers)) as pool:
        futures = {name: pool.submit(_write_counted, df, version.table_path(name)) for name, df in tables.items()}
        return {name: future.result() for name, future in futures.items()}


def stored_lines(spark: SparkSession, lines: DataFrame, version: snapshots.Version) -> DataFrame:
    """The page columns of ``lines``, written to ``version`` and read back."""
    path = version.table_path("page_lines")
    lines.select(*PAGE_COLUMNS).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def write_sections(
    spark: SparkSession,
    version: snapshots.Version,
    sections: tuple[Section, ...],
    lines: DataFrame,
    products: DataFrame | None,
) -> dict[str, int]:
    """Write each section's table into ``version``; return rows written per table."""
    page = PageInput(stored_lines(spark, lines, version), products)
    try:
        return write_tables({s.name: s.build(page) for s in sections}, version)
    finally:
        page.release()


def read_page_long(spark: SparkSession, version: snapshots.Version, sections: tuple[Section, ...]) -> DataFrame:
    """The long form of a written page, read back from its section tables."""
    parts = [
        to_long(spark.read.parquet(version.table_path(s.name)), s.name, s.label, s.measures) for s in sections
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_page(
    spark: SparkSession,
    page: str,
    lines: DataFrame,
    products: DataFrame | None,
    output_root: str,
) -> DataFrame:
    """Write one page's sections as a new committed version; return the page in long form."""
    sections = PAGES[page]
    version = snapshots.new_version(output_root)
    write_sections(spark, version, sections, lines, products)
    snapshots.commit(spark, version, [s.name for s in sections])
    return read_page_long(spark, version, sections)


def report_refresh(
    spark: SparkSession,
    view: DataFrame,
    products: DataFrame,
    ctx: filters.FilterContext | None,
    output_root: str,
) -> DataFrame:
    """Write filter choices, date bounds and all three pages for one context.

    Filter choices and bounds come from the unfiltered view.  The view is
    projected to the columns the pages read and stored once; choices, bounds
    and every section are derived from that copy.  The
    whole set of tables becomes visible at once, when the version's commit
    marker is written; a stopped run leaves an uncommitted version that
    readers skip.  Returns one row per written table with its row count.
    """
    version = snapshots.new_version(output_root)
    base = stored_lines(spark, view, version)
    page = PageInput(filters.apply_filters(base, ctx), products)
    try:
        tables = {"filter_options": filters.filter_options(base), "date_bounds": filters.date_bounds_of_view(base)}
        for sections in PAGES.values():
            tables.update({s.name: s.build(page) for s in sections})
        counts = write_tables(tables, version)
    finally:
        page.release()
    snapshots.commit(spark, version, list(counts))
    rows = [F.struct(F.lit(n).alias("table_name"), F.lit(c).cast("long").alias("row_count")) for n, c in sorted(counts.items())]
    return spark.range(1).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def read_report_table(spark: SparkSession, output_root: str, table: str) -> DataFrame:
    """A table of the newest committed refresh under ``output_root``."""
    version = snapshots.latest_committed(spark, output_root)
    if version is None:
        raise FileNotFoundError(f"no committed report under {output_root}")
    return spark.read.parquet(version.table_path(table))
