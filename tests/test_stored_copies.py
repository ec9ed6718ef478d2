"""Comparing and synchronising stored tables, on hand-built rows with planted differences."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from orderlens.sources.change_sync import TABLES, StoredOrders, sync_orders

from fixtures import edge_tables

ROWS = [(1, "a", None), (1, "a", None), (2, None, "a"), (3, "b", "b"), (None, None, None)]


def table(spark, rows):
    return spark.createDataFrame(rows, "id long, x string, y string")


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def check_copies(spark, store, sources):
    for name in TABLES:
        assert rows_of(store.read(spark, name).drop("bucket").select(sources[name].columns)) == rows_of(sources[name]), name


def test_sync_applies_inserts_updates_and_deletes(spark, scratch):
    tables = edge_tables(spark)
    old = {name: tables[name] for name in TABLES}
    store = StoredOrders(str(scratch / "order_copies"), buckets=5)
    store.load(spark, old)
    check_copies(spark, store, old)
    assert sync_orders(spark, old, store).count() == 0

    shipped = F.when(F.col("order_id") == 102, F.col("order_date")).otherwise(F.col("shipped_date"))
    headers = old["order_headers"].where("order_id <> 100").withColumn("shipped_date", shipped)
    moved = headers.where("order_id = 101").withColumn("order_id", F.lit(105).cast("long"))
    extra = old["order_details"].where("order_id = 101").withColumn("order_id", F.lit(105).cast("long"))
    new = {"order_headers": headers.unionByName(moved), "order_details": old["order_details"].unionByName(extra).unionByName(extra)}
    before = store.places(spark)
    changes = {r.order_id: (r.change, r.lines_added) for r in sync_orders(spark, new, store).collect()}
    assert changes == {100: ("delete", 0), 102: ("update", 0), 105: ("insert", 2)}
    check_copies(spark, store, new)
    after = store.places(spark)
    assert sum(map(len, after.values())) == 5 and set(before) & set(after), "buckets without a change stay where they were"
    assert sync_orders(spark, new, store).count() == 0


def test_a_stopped_sync_can_be_repeated(spark, scratch, monkeypatch):
    tables = edge_tables(spark)
    new = {name: tables[name] for name in TABLES}
    store = StoredOrders(str(scratch / "stopped_copies"), buckets=3)
    old = {"order_headers": new["order_headers"].where("order_id > 101"), "order_details": new["order_details"]}
    store.load(spark, old)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr("orderlens.sources.snapshots.commit", stop)
        with pytest.raises(RuntimeError):
            sync_orders(spark, new, store)
    check_copies(spark, store, old)
    assert {r.change for r in sync_orders(spark, new, store).collect()} == {"insert"}
    check_copies(spark, store, new)
