"""One function per named query: ``fn(spark, source_dir, ...) -> DataFrame``.

``source_dir`` is a folder holding one Parquet file (or folder) per source
table, named ``<table>.parquet``.  Each function reads the tables it needs
with their declared schemas, builds the views, applies the filter context
(default: every line with an order date) and returns a lazy result.  Jobs
that write (migration, snapshots, report pages, streams) keep their output
under the session's work folder (see :func:`orderlens.session.work_dir`).
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.measures import month_label
from orderlens.plans import filters, forecast, movements, pages, planning, profile, quality, reconcile, repair, reports, row_audit, views
from orderlens.plans.filters import FilterContext
from orderlens.session import checkpoint_dir, work_dir
from orderlens.sources import change_sync, compaction, migrate, slices, snapshots
from orderlens.streaming import lines as stream_lines
from orderlens.streaming import rolling
from orderlens.sources.readers import SourceTables, conform, read_parquet_tables
from orderlens.sources.schemas import ORDER_ENTRIES, SPECS, TABLE_NAMES


def source_tables(spark: SparkSession, source_dir: str) -> SourceTables:
    return read_parquet_tables(spark, source_dir)


def kept_lines(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    """The order-line view of ``source_dir`` after the filter context."""
    return filters.apply_filters(views.order_details_view(source_tables(spark, source_dir)), ctx)


# ---------------------------------------------------------------- views and filters


def order_details_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-line view, also published under its name for this session's SQL."""
    view = views.order_details_view(source_tables(spark, source_dir))
    view.createOrReplaceTempView("order_details_view")
    return view


def product_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product view, also published under its name for this session's SQL."""
    view = views.product_view(source_tables(spark, source_dir))
    view.createOrReplaceTempView("product_view")
    return view


def product_supplier_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.product_supplier_view(source_tables(spark, source_dir))


def apply_filters(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return kept_lines(spark, source_dir, ctx)


def filter_city_title(
    spark: SparkSession, source_dir: str, city: str | None = None, title: str | None = None,
    ctx: FilterContext | None = None,
) -> DataFrame:
    view = views.order_details_view(source_tables(spark, source_dir))
    return filters.filter_city_title(view, city, title, ctx)


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return filters.filter_options_of_tables(source_tables(spark, source_dir))


def cascading_options(spark: SparkSession, source_dir: str, category: str | None = None) -> DataFrame:
    return filters.cascading_options(views.order_details_view(source_tables(spark, source_dir)), category)


def date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return filters.date_bounds(source_tables(spark, source_dir))


# ---------------------------------------------------------------- reports over kept lines


def overview_kpis(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.overview_kpis(kept_lines(spark, source_dir, ctx))


def kpi_labels(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.kpi_labels(kept_lines(spark, source_dir, ctx))


def revenue_by_country(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.revenue_by_country(kept_lines(spark, source_dir, ctx))


def revenue_by_country_city(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.revenue_by_country_city(kept_lines(spark, source_dir, ctx))


def monthly_orders_revenue(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.monthly_orders_revenue(kept_lines(spark, source_dir, ctx))


def ship_days_by_shipper(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.ship_days_by_shipper(kept_lines(spark, source_dir, ctx))


def ship_days_gauge(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.ship_days_gauge(kept_lines(spark, source_dir, ctx))


def orders_by_product(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.orders_by_product(kept_lines(spark, source_dir, ctx))


def orders_by_employee(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.orders_by_employee(kept_lines(spark, source_dir, ctx))


def category_performance(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.category_performance(kept_lines(spark, source_dir, ctx))


def title_performance(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.title_performance(kept_lines(spark, source_dir, ctx))


def revenue_by_title(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.revenue_by_title(kept_lines(spark, source_dir, ctx))


def revenue_per_order_by_employee(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.revenue_per_order_by_employee(kept_lines(spark, source_dir, ctx))


def revenue_waterfall(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.revenue_waterfall(kept_lines(spark, source_dir, ctx))


def compact_number_labels(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.compact_number_labels(kept_lines(spark, source_dir, ctx))


def top_products(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None, k: int = 5) -> DataFrame:
    return reports.top_products(kept_lines(spark, source_dir, ctx), k)


def bottom_products(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None, k: int = 5) -> DataFrame:
    return reports.bottom_products(kept_lines(spark, source_dir, ctx), k)


def top_employees(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None, k: int = 5) -> DataFrame:
    return reports.top_employees(kept_lines(spark, source_dir, ctx), k)


def bottom_employees(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None, k: int = 5) -> DataFrame:
    return reports.bottom_employees(kept_lines(spark, source_dir, ctx), k)


def customer_revenue_ranking(
    spark: SparkSession, source_dir: str, ctx: FilterContext | None = None, k: int = 10
) -> DataFrame:
    return reports.customer_revenue_ranking(kept_lines(spark, source_dir, ctx), k)


def product_rank_in_category(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.product_rank_in_category(kept_lines(spark, source_dir, ctx))


def pareto_products(
    spark: SparkSession, source_dir: str, ctx: FilterContext | None = None, threshold: float = 0.8
) -> DataFrame:
    return reports.pareto_products(kept_lines(spark, source_dir, ctx), threshold)


def discount_share_by_category(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.discount_share_by_category(kept_lines(spark, source_dir, ctx))


def category_share_of_revenue(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.category_share_of_revenue(kept_lines(spark, source_dir, ctx))


def category_product_rollup(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.category_product_rollup(kept_lines(spark, source_dir, ctx))


def title_employee_rollup(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.title_employee_rollup(kept_lines(spark, source_dir, ctx))


def measures_by_date_role(
    spark: SparkSession, source_dir: str, ctx: FilterContext | None = None, role: str = "order"
) -> DataFrame:
    return reports.measures_by_date_role(kept_lines(spark, source_dir, ctx), role)


def monthly_category_revenue(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.monthly_category_revenue(kept_lines(spark, source_dir, ctx))


def running_monthly_revenue(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.running_monthly_revenue(kept_lines(spark, source_dir, ctx))


def month_over_month_growth(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.month_over_month_growth(kept_lines(spark, source_dir, ctx))


def shipper_monthly_ship_days(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.shipper_monthly_ship_days(kept_lines(spark, source_dir, ctx))


def employee_monthly_performance(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.employee_monthly_performance(kept_lines(spark, source_dir, ctx))


def ship_days_percentiles(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.ship_days_percentiles(kept_lines(spark, source_dir, ctx))


def approx_ship_days_quantiles(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.approx_ship_days_quantiles(kept_lines(spark, source_dir, ctx))


def approx_orders_by_product(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.approx_orders_by_product(kept_lines(spark, source_dir, ctx))


def approx_distinct_customers_by_country(
    spark: SparkSession, source_dir: str, ctx: FilterContext | None = None
) -> DataFrame:
    return reports.approx_distinct_customers_by_country(kept_lines(spark, source_dir, ctx))


def breakdown_coverage(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    return reports.breakdown_coverage(kept_lines(spark, source_dir, ctx))


def revenue_by_supplier(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    tables = source_tables(spark, source_dir)
    lines = filters.apply_filters(views.order_details_view(tables, extra_product_columns=("supplier_id",)), ctx)
    return reports.revenue_by_supplier(lines, tables.suppliers)


# ---------------------------------------------------------------- inventory (ignores filters)


def inventory_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.inventory_by_category(views.product_view(source_tables(spark, source_dir)))


def stock_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stock_by_category(views.product_view(source_tables(spark, source_dir)))


def inventory_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.inventory_rollup(views.product_view(source_tables(spark, source_dir)))


# ---------------------------------------------------------------- data quality


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_order_lines(source_tables(spark, source_dir))


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orders_without_lines(source_tables(spark, source_dir))


def unmatched_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unmatched_dimension_keys(source_tables(spark, source_dir))


def duplicate_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_dimension_keys(source_tables(spark, source_dir))


def duplicate_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_line_report(source_tables(spark, source_dir))


def line_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.line_quality_checks(source_tables(spark, source_dir))


# ---------------------------------------------------------------- migration and reconciliation


def target_database(spark: SparkSession, source_dir: str) -> migrate.TargetDatabase:
    """The target database a source folder migrates into (one per source folder)."""
    tag = _source_tag(source_dir)
    name = f"orderlens_target_{tag}"
    return migrate.TargetDatabase(name, f"{work_dir(spark)}/targets/{name}.db")


def migrate_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the eight tables into their target database and publish the views."""
    return migrate.migrate_tables(spark, source_tables(spark, source_dir), target_database(spark, source_dir))


def typed_table_load(spark: SparkSession, source_dir: str, table: str = "order_details") -> DataFrame:
    """Load one table into its typed target table and return the target's rows."""
    target = target_database(spark, source_dir)
    migrate.typed_table_load(spark, source_tables(spark, source_dir)[table], SPECS[table], target)
    return spark.table(target.table(table))


def _migrated_targets(spark: SparkSession, source_dir: str) -> migrate.TargetDatabase:
    target = target_database(spark, source_dir)
    # The views are published last: with them, a missing table is a fault to report, not a copy still to be made.
    if not spark.catalog.tableExists(f"{target.name}.order_details_view"):
        migrate.migrate_tables(spark, source_tables(spark, source_dir), target)
    return target


def reconcile_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    target = _migrated_targets(spark, source_dir)
    return reconcile.reconcile_row_counts(
        spark, source_tables(spark, source_dir).frames, migrate.read_targets(spark, target)
    )


def source_control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile.source_control_totals(source_tables(spark, source_dir).order_details)


def target_control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    target = _migrated_targets(spark, source_dir)
    return reconcile.target_control_totals(migrate.published_lines(spark, target))


def reconcile_metrics(spark: SparkSession, source_dir: str, tolerance: float = reconcile.DEFAULT_TOLERANCE) -> DataFrame:
    return reconcile.reconcile_metrics(
        source_control_totals(spark, source_dir), target_control_totals(spark, source_dir), tolerance
    )


def reconcile_verdict(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile.reconcile_verdict(reconcile_row_counts(spark, source_dir), reconcile_metrics(spark, source_dir))


def verify_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row-count and business-total checks of the migrated copy, 13 rows.

    The two verdicts, ``counts_match`` and ``metrics_match``, are written as a
    table of their own, ``migration_verdict``, in the target database.
    """
    found = reconcile.verification_checks(reconcile_row_counts(spark, source_dir), reconcile_metrics(spark, source_dir))
    checkpoint_dir(spark)
    checks = found.checkpoint()  # both results come from these 13 rows: no table is read again for the second
    counts, metrics = (checks.where(F.col("check_kind") == kind) for kind in ("row_count", "metric"))
    migrate.store_verdict(spark, reconcile.reconcile_verdict(counts, metrics), target_database(spark, source_dir))
    return checks


def migration_row_audit(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Compare every migrated table and both published views with the source, row by row.

    The missing and extra rows are stored as table ``differences`` of a new
    version under ``output``.  Only if nothing was ever migrated is it done now.
    """
    tables, target = source_tables(spark, source_dir), target_database(spark, source_dir)
    if not spark.catalog.databaseExists(target.name) or not spark.catalog.listTables(target.name):
        migrate.migrate_tables(spark, tables, target)
    expected = {**tables.frames, "order_details_view": views.order_details_view(tables), "product_view": views.product_view(tables)}
    stored = {name: conform(df, SPECS[name]) if df is not None else None for name, df in migrate.read_targets(spark, target).items()}
    stored |= {name: migrate.published_view(spark, target, name) for name in ("order_details_view", "product_view")}
    version = snapshots.new_version(output or output_root(spark, source_dir, "migration_row_audit"))
    row_audit.audit_rows(expected, stored).coalesce(1).write.parquet(version.table_path("audit"))
    audit = spark.read.parquet(version.table_path("audit"))
    wrong = [row.object_name for row in audit.where("status <> 'OK'").collect()]  # at most ten names
    differences = [row_audit.differing_rows(name, expected[name], stored[name]) for name in wrong]
    empty = spark.createDataFrame([], row_audit.DIFFERENCE_SCHEMA)
    reduce(DataFrame.unionByName, differences, empty).write.parquet(version.table_path("differences"))
    snapshots.commit(spark, version, ["audit", "differences"])
    return audit


def order_change_sync(spark: SparkSession, source_dir: str, store: change_sync.StoredOrders) -> DataFrame:
    """Bring stored copies of both order tables up to date; return the changed orders."""
    tables = source_tables(spark, source_dir)
    return change_sync.sync_orders(spark, {name: tables[name] for name in change_sync.TABLES}, store)


def repaired_fact_load(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Store the order lines with repaired customers as ``lines``, and those of unknown orders as ``quarantine``."""
    loaded, unknown = repair.repaired_lines(source_tables(spark, source_dir))
    version = snapshots.new_version(output or output_root(spark, source_dir, "repaired_fact_load"))
    loaded.write.parquet(version.table_path("lines"))
    unknown.write.parquet(version.table_path("quarantine"))
    snapshots.commit(spark, version, ["lines", "quarantine"])
    return spark.read.schema(loaded.schema).parquet(version.table_path("lines"))


# ---------------------------------------------------------------- reporting tree


def employee_reporting_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.employee_reporting_depth(source_tables(spark, source_dir).employees)


def employee_hierarchy_revenue(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    tables = source_tables(spark, source_dir)
    lines = filters.apply_filters(views.order_details_view(tables), ctx)
    return reports.employee_hierarchy_revenue(lines, tables.employees)


# ---------------------------------------------------------------- written reports and snapshots


def _source_tag(source_dir: str) -> str:
    return hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]


def output_root(spark: SparkSession, source_dir: str, job: str) -> str:
    """Folder under the work folder where ``job`` keeps its output for ``source_dir``."""
    return f"{work_dir(spark)}/{job}/{_source_tag(source_dir)}"


def _page(spark: SparkSession, source_dir: str, page: str, ctx: FilterContext | None) -> DataFrame:
    tables = source_tables(spark, source_dir)
    lines = filters.apply_filters(views.order_details_view(tables), ctx)
    products = views.product_view(tables)
    return pages.write_page(spark, page, lines, products, output_root(spark, source_dir, f"{page}_report"))


def overview_report(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    """Overview page: headline measures, revenue by country, monthly trend, ship days."""
    return _page(spark, source_dir, "overview", ctx)


def category_product_report(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    """Category and product page: top and bottom products, category totals, inventory."""
    return _page(spark, source_dir, "category_product", ctx)


def employee_report(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    """Employee page: top and bottom employees, titles, waterfall, revenue per order."""
    return _page(spark, source_dir, "employee", ctx)


def report_refresh(
    spark: SparkSession, source_dir: str, ctx: FilterContext | None = None, output: str | None = None
) -> DataFrame:
    """Write filter choices, date bounds and all report sections; one row per table."""
    tables = source_tables(spark, source_dir)
    view = views.order_details_view(tables)
    products = views.product_view(tables)
    return pages.report_refresh(
        spark, view, products, ctx, output or output_root(spark, source_dir, "report_refresh")
    )


def fact_snapshot(
    spark: SparkSession, source_dir: str, lifetime_seconds: float = 300, output: str | None = None
) -> DataFrame:
    """The month-partitioned order-line snapshot, rebuilt when older than its lifetime."""
    tables = source_tables(spark, source_dir)
    view = stream_lines.StaticLookups.of(tables).join_by_month(tables.order_details)
    return snapshots.fact_snapshot(
        spark, view, output or output_root(spark, source_dir, "fact_snapshot"), lifetime_seconds
    )


# ---------------------------------------------------------------- streams


def line_stream_path(source_dir: str) -> str:
    """The arriving order lines of ``source_dir``: a file or folder named order_details.parquet."""
    return f"{source_dir.rstrip('/')}/order_details.parquet*"


def _stream_locations(spark: SparkSession, source_dir: str, job: str) -> stream_lines.StreamLocations:
    tag = _source_tag(source_dir)
    return stream_lines.StreamLocations(
        checkpoint=f"{work_dir(spark)}/stream_state/{job}/{tag}",  # fixed, so that every later session goes on from it
        output=f"{work_dir(spark)}/streams/{job}/{tag}",
    )


def _kept_line_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    where = _stream_locations(spark, source_dir, "kept_lines")
    stream_lines.append_kept_lines(spark, line_stream_path(source_dir), source_tables(spark, source_dir), where)
    return stream_lines.read_sink(spark, where.output, stream_lines.KEPT_LINE_COLUMNS)


def streaming_overview_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline measures kept current from arriving order lines."""
    return reports.overview_kpis(_kept_line_stream(spark, source_dir), stored=True)


def streaming_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders and gross revenue per order month, kept current from arriving lines."""
    return reports.monthly_orders_revenue(_kept_line_stream(spark, source_dir), stored=True)


def streaming_line_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate arriving lines into clean and quarantine tables; return the quarantine."""
    where = _stream_locations(spark, source_dir, "line_validation")
    clean = stream_lines.StreamLocations(f"{where.checkpoint}/clean", f"{where.output}/clean")
    quarantine = stream_lines.StreamLocations(f"{where.checkpoint}/quarantine", f"{where.output}/quarantine")
    stream_lines.validate_lines(spark, line_stream_path(source_dir), clean, quarantine)
    return stream_lines.read_sink(spark, quarantine.output, [*stream_lines.LINE_COLUMNS, "reason"])


def incremental_fact_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append arriving lines to the month-partitioned snapshot; return the snapshot."""
    where = _stream_locations(spark, source_dir, "incremental_fact_snapshot")
    tables = source_tables(spark, source_dir)
    stream_lines.append_fact_lines(spark, line_stream_path(source_dir), tables, where)
    schema = snapshots.with_order_month(views.order_details_view(tables)).schema
    return snapshots.read_snapshot(spark, where.output, schema)


def snapshot_compaction(spark: SparkSession, source_dir: str, target_bytes: int = compaction.TARGET_BYTES) -> DataFrame:
    """Merge the small files of the streamed order-line snapshot, after adding what has arrived."""
    rows = incremental_fact_snapshot(spark, source_dir)
    return streamed_snapshot(spark, source_dir).compact(spark, rows, target_bytes)


def streamed_snapshot(spark: SparkSession, source_dir: str) -> compaction.CompactedSnapshot:
    """Where ``incremental_fact_snapshot`` keeps its files, and the months merged from them."""
    where = _stream_locations(spark, source_dir, "incremental_fact_snapshot")
    return compaction.CompactedSnapshot(where.output, output_root(spark, source_dir, "snapshot_compaction"))


def streaming_rolling_measures(
    spark: SparkSession, source_dir: str, months: int = 12, categories: Sequence[str] | None = None,
    countries: Sequence[str] | None = None, employees: Sequence[str] | None = None,
) -> DataFrame:
    """Orders, customers and revenue of the twelve months up to each month, from partial results of the arriving lines."""
    lines = incremental_fact_snapshot(spark, source_dir)
    partials = rolling.PartialResults(output_root(spark, source_dir, "rolling_measures"))
    partials.extend(spark, lines, _stream_locations(spark, source_dir, "incremental_fact_snapshot").output)
    return rolling.rolling_measures(spark, partials, months, categories, countries, employees)


# ---------------------------------------------------------------- per-country views


def top_customers_by_country(
    spark: SparkSession, source_dir: str, ctx: FilterContext | None = None, k: int = 3
) -> DataFrame:
    """The k customers with the highest net revenue in each customer country."""
    return reports.top_customers_by_country(kept_lines(spark, source_dir, ctx), k)


def ship_days_by_country(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    """Mean and 90th-percentile days to ship per customer country."""
    return reports.ship_days_by_country(kept_lines(spark, source_dir, ctx))


# ---------------------------------------------------------------- planning


def stock_cover(spark: SparkSession, source_dir: str, days: int = 90) -> DataFrame:
    """Days that each product's stock lasts at its recent rate of sale, and whether to reorder it."""
    return planning.stock_cover(source_tables(spark, source_dir), days)


def product_companions(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The k products most often bought in the same order as each product."""
    return planning.product_companions(source_tables(spark, source_dir), k)


def customer_retention(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    """How many customers of each first-order month order again in later months."""
    return planning.customer_retention(kept_lines(spark, source_dir, ctx))


def late_entry_report(spark: SparkSession, source_dir: str, min_days: int = 14) -> DataFrame:
    """Orders keyed in late; also stores them and their monthly totals (``orders``, ``months``)."""
    tables = source_tables(spark, source_dir)
    entries = spark.read.schema(ORDER_ENTRIES).parquet(f"{source_dir.rstrip('/')}/order_entries.parquet")
    late = planning.late_orders(tables.order_headers, entries, tables.order_details, min_days)
    version = snapshots.new_version(output_root(spark, source_dir, "late_entry_report"))
    late.write.parquet(version.table_path("orders"))
    stored = spark.read.schema(late.schema).parquet(version.table_path("orders"))
    planning.late_orders_by_month(stored).write.parquet(version.table_path("months"))
    snapshots.commit(spark, version, ["orders", "months"])
    return stored


def category_revenue_forecast(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    """Monthly net revenue per category for the past and the coming year, actual and forecast."""
    return forecast.category_revenue_forecast(kept_lines(spark, source_dir, ctx))


def revenue_change_drivers(
    spark: SparkSession, source_dir: str, current: movements.Period | None = None, previous: movements.Period | None = None
) -> DataFrame:
    """What changed each category's revenue, by default from the latest month's to that of the year before."""
    tables = source_tables(spark, source_dir)
    if current is None or previous is None:
        latest = filters.date_bounds(tables).first()["max_date"] or dt.date.today()
        month, before = movements.month_and_year_before(latest)
        current, previous = current or month, previous or before
    return movements.revenue_change_drivers(views.order_details_view(tables), current, previous)


def order_backlog(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    """Unshipped and overdue orders at the end of each month, with their revenue."""
    return movements.order_backlog(kept_lines(spark, source_dir, ctx), source_tables(spark, source_dir).order_headers)


def prebuilt_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline measures for every filter combination, stored as a table for lookups."""
    measures = planning.overview_of_all_filters(kept_lines(spark, source_dir))
    version = snapshots.new_version(output_root(spark, source_dir, "prebuilt_overview"))
    measures.write.parquet(version.table_path("overview"))
    snapshots.commit(spark, version, ["overview"])
    return spark.read.schema(measures.schema).parquet(version.table_path("overview"))


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs, distinct values, range and length of every column of the source tables."""
    return profile.source_profile(source_tables(spark, source_dir).frames)


def extract_slice_plan(spark: SparkSession, source_dir: str, n: int = 16) -> DataFrame:
    """Key ranges of similar size for a parallel read of each source table."""
    tables = source_tables(spark, source_dir)
    return slices.slice_plan({name: tables[name] for name in TABLE_NAMES}, n)


# ---------------------------------------------------------------- building blocks as queries
#
# Each building block of the views and reports also runs on its own over the
# source tables, so it can be inspected and checked in isolation.  Single-field
# filters without a value take the first name of the lookup table in byte order.


def source_table_scan(spark: SparkSession, source_dir: str, table: str = "order_details") -> DataFrame:
    """One source table read in full with its declared columns and types."""
    return source_tables(spark, source_dir)[table]


def load_audit(spark: SparkSession, source_dir: str, table: str = "order_details") -> DataFrame:
    """Rows read and rows found in the target after loading one table, with a status."""
    target = target_database(spark, source_dir)
    read, written = migrate.typed_table_load(spark, source_tables(spark, source_dir)[table], SPECS[table], target)
    return migrate.audit_frame(spark, [(table, read, written, "OK" if read == written else "MISMATCH")])


def publish_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish both views over the migrated tables; return the published order-line view."""
    target = _migrated_targets(spark, source_dir)
    migrate.publish_views(spark, target)
    return spark.table(f"{target.name}.order_details_view")


def view_scan(spark: SparkSession, source_dir: str, view: str = "product_view") -> DataFrame:
    """Read a published view by its qualified name."""
    target = _migrated_targets(spark, source_dir)
    if not spark.catalog.tableExists(f"{target.name}.{view}"):
        migrate.publish_views(spark, target)
    return spark.table(f"{target.name}.{view}")


def normalize_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers with every column name lower-cased."""
    from orderlens.sources.readers import normalize_columns as lower_names

    return lower_names(source_tables(spark, source_dir).order_headers)


def coerce_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers with the order and shipped dates as ``date`` values."""
    from orderlens.sources.readers import coerce_dates as to_dates

    return to_dates(source_tables(spark, source_dir).order_headers)


def project_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer lookup projected and renamed with its role prefix, as the view uses it."""
    return source_tables(spark, source_dir).customers.select(*views.customer_role_columns())


def _single_filter(spark: SparkSession, source_dir: str, field: str, table: str, column: str, value: str | None) -> DataFrame:
    """Lines with ``value``, by default the first in ``column`` of the lookup ``table``; none if that has no value."""
    tables = source_tables(spark, source_dir)
    view = views.order_details_view(tables)
    if value is None:
        value = tables[table].agg(F.min(column)).first()[0]
    return view.where(F.lit(False)) if value is None else filters.apply_filters(view, FilterContext(**{field: value}))


def filter_category(spark: SparkSession, source_dir: str, category: str | None = None) -> DataFrame:
    """Lines of one category (by default the first category name in byte order)."""
    return _single_filter(spark, source_dir, "category", "categories", "category_name", category)


def filter_product(spark: SparkSession, source_dir: str, product: str | None = None) -> DataFrame:
    """Lines of one product name (by default the first in byte order)."""
    return _single_filter(spark, source_dir, "product", "products", "product_name", product)


def filter_country(spark: SparkSession, source_dir: str, country: str | None = None) -> DataFrame:
    """Lines of one customer country (by default the first in byte order)."""
    return _single_filter(spark, source_dir, "country", "customers", "country", country)


def filter_employee(spark: SparkSession, source_dir: str, employee: str | None = None) -> DataFrame:
    """Lines of one employee first name (by default the first in byte order)."""
    return _single_filter(spark, source_dir, "employee", "employees", "first_name", employee)


def filter_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines ordered in the first year of data: from the headers' earliest order date, 365 days on."""
    tables = source_tables(spark, source_dir)
    start = tables.order_headers.agg(F.min("order_date")).first()[0]
    view = views.order_details_view(tables)
    if start is None:
        return view.where(F.lit(False))
    return filters.apply_filters(view, FilterContext(date_range=(start, start + dt.timedelta(days=365))))


def lines_join_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with their order header; orphan lines and orders without lines drop out."""
    tables = source_tables(spark, source_dir)
    headers = tables.order_headers.select("order_id", "order_date", "shipped_date", "customer_id", "employee_id", "ship_via")
    return tables.order_details.join(headers.hint("merge"), "order_id", "inner")


def order_dimension_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers with customer, employee and shipper columns; misses keep NULLs."""
    return views.enriched_orders(source_tables(spark, source_dir)).select(*views.ENRICHED_ORDER_COLUMNS)


def product_category_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with their category name; a missing category keeps NULL."""
    return views.products_with_category(source_tables(spark, source_dir)).select(
        "product_id", "product_name", "category_id", "category_name"
    )


def _line_column(spark: SparkSession, source_dir: str, column: str) -> DataFrame:
    view = views.order_details_view(source_tables(spark, source_dir))
    return view.select("order_id", "product_id", column)


def gross_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price times quantity per order line of the view."""
    return _line_column(spark, source_dir, "gross_revenue")


def discount_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross times the discount fraction per order line."""
    return _line_column(spark, source_dir, "discount_amount")


def net_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross minus the discount amount per order line."""
    return _line_column(spark, source_dir, "net_revenue")


def days_to_ship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar days from order to shipment per order line (NULL when unshipped)."""
    return _line_column(spark, source_dir, "days_to_ship")


def order_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``yyyy-MM`` order month of every order line."""
    view = views.order_details_view(source_tables(spark, source_dir))
    return view.select("order_id", "product_id", month_label("order_date").alias("order_month"))


def safe_ratio(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    """Net revenue per distinct order for each category: a ratio of totals, NULL on no orders."""
    return reports.net_revenue_per_order_by_category(kept_lines(spark, source_dir, ctx))


def sort_by_measure(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    """Net revenue per customer country, largest first, missing values last."""
    return reports.revenue_by_country(kept_lines(spark, source_dir, ctx)).orderBy(
        F.col("net_revenue").desc_nulls_last(), F.col("customer_country").asc()
    )


def append_total_row(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    """Net revenue per customer country followed by a Total row of their sum."""
    from orderlens.operators.summarize import append_total_row as with_total

    per = reports.revenue_by_country(kept_lines(spark, source_dir, ctx))
    return with_total(per, "customer_country", ["net_revenue"])


# ---------------------------------------------------------------- order value and frequency


def average_order_value_by_month(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    """Net revenue per distinct order in each order month."""
    return reports.average_order_value_by_month(kept_lines(spark, source_dir, ctx))


def customer_order_frequency(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    """Number of customers per number of distinct orders placed."""
    return reports.customer_order_frequency(kept_lines(spark, source_dir, ctx))


# ---------------------------------------------------------------- reports over the stored snapshot


def kept_lines_from_snapshot(
    spark: SparkSession, source_dir: str, ctx: FilterContext | None = None, lifetime_seconds: float = 300
) -> DataFrame:
    """Kept lines read from the order-line snapshot of ``source_dir`` (rebuilt when stale).

    Every report function accepts these in place of :func:`kept_lines`; a date
    range then reads only the month folders it covers.
    """
    snapshot = fact_snapshot(spark, source_dir, lifetime_seconds)
    return filters.apply_filters_to_snapshot(snapshot, ctx)


def revenue_by_discount_band(spark: SparkSession, source_dir: str, ctx: FilterContext | None = None) -> DataFrame:
    """Lines, orders and revenue per discount band (none, up to 5%, ..., invalid, unknown)."""
    return reports.revenue_by_discount_band(kept_lines(spark, source_dir, ctx))
