"""Run one named query from the command line (also under ``spark-submit``).

    python -m orderlens QUERY --source DIR [--output DIR] [--format parquet]
                        [--category C] [--product P] [--country C] [--employee E]
                        [--start YYYY-MM-DD --end YYYY-MM-DD] [--show N]

``QUERY`` is any function of :mod:`orderlens.jobs` that takes
``(spark, source_dir)``, such as ``overview_kpis``, ``report_refresh`` or
``migrate_tables``.  With ``--output`` the result is written there (a new
folder; an existing one is an error), otherwise the first ``--show`` rows are
printed.  Filter options apply to queries that take a filter context.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderlens import jobs
from orderlens.plans.filters import FilterContext
from orderlens.session import build_session


def _query_names() -> list[str]:
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            names.append(name)
    return sorted(names)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", choices=_query_names(), metavar="QUERY")
    parser.add_argument("--source", required=True, help="folder with <table>.parquet for the eight tables")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20)
    for field in ("category", "product", "country", "employee", "city", "title"):
        parser.add_argument(f"--{field}")
    parser.add_argument("--start", help="first order date of the range (with --end)")
    parser.add_argument("--end", help="last order date of the range (with --start)")
    return parser


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if bool(args.start) != bool(args.end):
        parser.error("--start and --end belong together")
    ctx = FilterContext(
        category=args.category, product=args.product, country=args.country, employee=args.employee,
        date_range=(args.start, args.end) if args.start else None,
        city=args.city, title=args.title,
    )
    spark = build_session(app_name=f"orderlens-{args.query}")
    fn = getattr(jobs, args.query)
    kwargs = {"ctx": ctx} if "ctx" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.source, **kwargs)
    if args.output:
        result.write.mode("errorifexists").format(args.format).option("header", "true").save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
