"""orderlens: sales analytics over an order-management database, on Spark.

The library loads the eight order-management tables (categories, customers,
employees, suppliers, shippers, products, order headers and order lines) into
typed DataFrames, joins them into an order-line fact view and a product view,
and computes filterable KPIs, breakdowns, rankings, rollups and reconciliation
checks as lazy DataFrames.  Migration, snapshots and streaming jobs persist
those results.

Entry points:

* :mod:`orderlens.sources`   - table schemas, readers, migration and snapshots
* :mod:`orderlens.functions` - column expressions (revenue, shipping days, labels)
* :mod:`orderlens.operators` - reusable operators (summaries, totals, rankings...)
* :mod:`orderlens.plans`     - views, filters, reports, reconciliation, quality
* :mod:`orderlens.streaming` - incremental jobs over arriving order lines
* :mod:`orderlens.jobs`      - one function per named query, ``(spark, source_dir)``
"""

from orderlens.plans.filters import FilterContext

__all__ = ["FilterContext"]
