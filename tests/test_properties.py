"""Random small tables (made up for the test): Spark results equal a pure-Python brute force."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlens.plans import filters, reports, views
from orderlens.sources.readers import SourceTables
from orderlens.sources.schemas import SPECS

CATEGORIES = [(1, "Drinks"), (2, "Snacks"), (2, "Snacks"), (3, None)]  # a repeated key and a NULL name
PRODUCTS = [(10, 1), (11, 2), (12, 3), (13, 99), (14, None)]  # unknown and NULL categories

line = st.tuples(
    st.sampled_from([100, 101, 102, 103, 999]),  # 999 is not on file
    st.sampled_from([10, 11, 12, 13, 14, 77, None]),  # 77 is not on file
    st.one_of(st.none(), st.decimals(min_value=-5, max_value=500, places=2)),
    st.one_of(st.none(), st.integers(min_value=-3, max_value=40)),
    st.one_of(st.none(), st.sampled_from([Decimal("0"), Decimal("0.05"), Decimal("0.25"), Decimal("1.5")])),
)
header_dates = st.lists(st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2021, 12, 31))), min_size=4, max_size=4)


def _frame(spark, table, rows):
    spec = SPECS[table]
    return spark.createDataFrame([tuple(r.get(c) for c in spec.columns) for r in rows], spec.schema)


def _tables(spark, lines, dates):
    headers = [{"order_id": 100 + i, "order_date": d, "shipped_date": None if d is None else d + dt.timedelta(days=i)}
               for i, d in enumerate(dates)]
    return SourceTables({
        "categories": _frame(spark, "categories", [{"category_id": c, "category_name": n} for c, n in CATEGORIES]),
        "products": _frame(spark, "products", [{"product_id": p, "product_name": f"P{p}", "category_id": c} for p, c in PRODUCTS]),
        "order_headers": _frame(spark, "order_headers", headers),
        "order_details": _frame(spark, "order_details", [
            {"order_id": o, "product_id": p, "unit_price": u, "quantity": q, "discount": d} for o, p, u, q, d in lines
        ]),
        "customers": _frame(spark, "customers", []),
        "employees": _frame(spark, "employees", []),
        "shippers": _frame(spark, "shippers", []),
    })


def _brute(lines, dates):
    date_of = {100 + i: d for i, d in enumerate(dates)}
    cats = {}
    for c, n in CATEGORIES:
        cats.setdefault(c, []).append(n)
    prod_cat = dict(PRODUCTS)
    kept = []
    for o, p, u, q, d in lines:
        if o not in date_of or date_of[o] is None:
            continue
        names = cats.get(prod_cat.get(p), [None]) if p in prod_cat else [None]
        for name in names:
            gross = None if u is None or q is None else u * q
            disc = None if gross is None or d is None else gross * d
            net = None if disc is None else gross - disc
            days = o - 100  # each header ships (order_id - 100) days after its order date
            kept.append((o, q, gross, disc, net, days, name))
    shipped = [k[5] for k in kept if k[5] is not None]

    def total(i):
        return sum((k[i] for k in kept if k[i] is not None), Decimal(0))

    kpis = (len({k[0] for k in kept}), int(sum(k[1] for k in kept if k[1] is not None)),
            total(2), total(3), total(4), (sum(shipped) / len(shipped)) if shipped else 0.0)
    per_cat = {}
    for k in kept:
        if k[6] is None:
            continue
        g = per_cat.setdefault(k[6], [set(), 0, Decimal(0), Decimal(0), Decimal(0)])
        g[0].add(k[0])
        g[1] += k[1] or 0
        g[2] += k[2] if k[2] is not None else 0
        g[3] += k[3] if k[3] is not None else 0
        g[4] += k[4] if k[4] is not None else 0
    cats_out = {n: (len(v[0]), v[1], v[2], v[3], v[4]) for n, v in per_cat.items()}
    return kpis, cats_out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line, max_size=25), dates=header_dates)
def test_kpis_and_category_totals_match_brute_force(spark, lines, dates):
    tables = _tables(spark, lines, dates)
    kept = filters.apply_filters(views.order_details_view(tables))
    want_kpis, want_cats = _brute(lines, dates)
    got = reports.overview_kpis(kept).first()
    assert tuple(got)[:5] == want_kpis[:5]
    assert abs(got.avg_days_to_ship - want_kpis[5]) < 1e-9
    perf = {r.category_name: tuple(r)[2:] for r in reports.category_performance(kept).collect() if not r.is_total}
    assert perf == want_cats
