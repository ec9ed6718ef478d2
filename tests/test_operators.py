"""Operators checked against brute-force Python versions on test-built rows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.functions.labels import compact_label
from orderlens.operators import joins
from orderlens.operators.hierarchy import reporting_depth, team_members
from orderlens.operators.ranking import distributed_positions, distributed_running_sum
from orderlens.sources.schemas import EMPLOYEES


def test_compact_labels_documented_examples(spark):
    values = [830.0, 999.5, 1150.0, 1250.0, 999950.0, 1354458.59, -2500000.0, 2345678.9, 0.0, 612.4]
    expected = ["830", "1000", "1.1K", "1.2K", "1000.0K", "1.4M", "-2500000", "2.3M", "0", "612"]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.label for r in df.select(compact_label(F.col("x")).alias("label")).collect()]
    assert got == expected


def test_compact_labels_read_back_close_to_their_value(spark):
    """The shown number, times its suffix, is within half a unit of its last digit."""
    rng = random.Random(7)
    values = [round(rng.uniform(-5e6, 5e7), rng.choice([0, 1, 2, 3])) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    for row in df.select("x", compact_label(F.col("x")).alias("label")).collect():
        unit = {"M": 1e6, "K": 1e3}.get(row.label[-1], 1)
        assert unit == (1 if row.x < 1e3 else 1e3 if row.x < 1e6 else 1e6)
        half = unit * (0.05 if unit > 1 else 0.5)
        assert abs(float(row.label.rstrip("MK")) * unit - row.x) <= half * 1.000001


def _employees(spark, links):
    rows = [(eid, f"E{eid}", parent) for eid, parent in links]
    df = spark.createDataFrame(rows, "employee_id long, first_name string, reports_to long")
    return df.select(*[
        F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in EMPLOYEES.fields
    ])


# A tree, a link to an id not on file, a 2-cycle, and a chain leading into a cycle.
LINKS = [(1, None), (2, 1), (3, 1), (4, 2), (5, 4), (6, 99), (7, 8), (8, 7), (9, 7), (10, 9)]


def _brute_depth(links):
    parent = {e: p for e, p in links}
    out = {}
    for e in parent:
        seen, cur, depth = {e}, e, 0
        while parent.get(cur) in parent:
            cur = parent[cur]
            depth += 1
            if cur in seen:
                cur, depth = None, None
                break
            seen.add(cur)
        out[e] = (depth, cur)
    return out


def test_reporting_depth_matches_brute_force(spark):
    got = {r.employee_id: (r.depth, r.top_id) for r in reporting_depth(_employees(spark, LINKS)).collect()}
    assert got == _brute_depth(LINKS)


def _brute_teams(links):
    parent = {e: p for e, p in links}
    teams = {e: set() for e in parent}
    for e in parent:
        cur, seen = e, set()
        while cur is not None and cur in parent and cur not in seen:
            seen.add(cur)
            teams[cur].add(e)
            cur = parent.get(cur)
    return teams


def test_team_members_match_brute_force(spark):
    pairs = team_members(_employees(spark, LINKS)).collect()
    got = {}
    for r in pairs:
        got.setdefault(r.manager_id, set()).add(r.member_id)
    assert got == _brute_teams(LINKS)


def test_distributed_positions_match_window(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), f"n{rng.randint(0, 10_000):05d}", rng.randint(-50, 50)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, name string, v int").dropDuplicates(["g", "name"]).repartition(7)
    order = [F.col("v").desc(), F.col("name").asc()]
    got = distributed_positions(df, order, "pos", group=["g"])
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.select("g", "name", "pos").collect())) == sorted(
        map(tuple, want.select("g", "name", "pos").collect())
    )


def test_distributed_running_sum_matches_window(spark):
    rng = random.Random(5)
    rows = [(f"n{i:05d}", rng.randint(-100, 1000)) for i in range(2500)]
    df = spark.createDataFrame(rows, "name string, v long").repartition(6)
    order = [F.col("v").desc(), F.col("name").asc()]
    got = distributed_running_sum(df, order, "v", "cum", "pos")
    w = Window.orderBy(*order)
    want = df.withColumn("pos", F.row_number().over(w)).withColumn(
        "cum", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    assert sorted(map(tuple, got.select("name", "pos", "cum").collect())) == sorted(
        map(tuple, want.select("name", "pos", "cum").collect())
    )


@pytest.mark.parametrize("q", [0.5, 0.9])
def test_nearest_rank_percentile_definition(spark, q):
    from orderlens.plans.reports import ship_days_percentiles

    rng = random.Random(11)
    rows = [(rng.choice(["X", "Y"]), rng.randint(-3, 40)) for _ in range(999)] + [("Z", 5)]
    df = spark.createDataFrame(rows, "shipping_company string, days_to_ship int")
    got = {r.shipping_company: (r.p50_days if q == 0.5 else r.p90_days) for r in ship_days_percentiles(df).collect()}
    import math

    for company in ["X", "Y", "Z"]:
        vals = sorted(v for c, v in rows if c == company)
        need = math.ceil(q * len(vals))
        assert got[company] == vals[need - 1]


def test_two_decimal_labels_match_python(spark):
    from orderlens.functions.labels import two_decimals_label

    rng = random.Random(13)
    values = [rng.uniform(-40, 400) for _ in range(1500)] + [k / 8 for k in range(-80, 800)] + [0.005, 0.015, 2.675, 7.125]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {(r.x, r.label) for r in df.select("x", two_decimals_label(F.col("x")).alias("label")).collect()}
    assert got == {(v, f"{v:.2f}") for v in values}


def test_top_k_per_group_matches_window(spark):
    from orderlens.operators.ranking import top_k_per_group

    rng = random.Random(17)
    # One hot group with most of the rows, several small ones.
    rows = [(rng.choice("hhhhhhab c"), f"id{i:05d}", rng.randint(0, 200)) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, id string, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = top_k_per_group(df, ["g"], order, 4, salt_columns=["id"], buckets=8)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("rank <= 4")
    assert sorted(map(tuple, got.select("g", "id", "v", "rank").collect())) == sorted(
        map(tuple, want.select("g", "id", "v", "rank").collect())
    )


def test_lookups_with_long_texts_are_not_broadcast(spark, monkeypatch):
    """The number of rows alone does not bound what every executor receives."""
    rows = spark.range(100).select("id", F.repeat(F.lit("x"), 1000).alias("description"))
    assert joins.is_broadcast(joins.bounded_broadcast(rows))
    assert not joins.is_broadcast(joins.bounded_broadcast(rows, max_rows=99))
    monkeypatch.setattr(joins, "MOST_BROADCAST_BYTES", 100_000)
    assert not joins.is_broadcast(joins.bounded_broadcast(rows))
    assert joins.is_broadcast(joins.bounded_broadcast(rows.select("id")))
