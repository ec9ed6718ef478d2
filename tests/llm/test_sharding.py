"""Shards of nearly equal bytes on rows that the test makes up, odd rows included."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from orderlens.llm import sharding

SCHEMA = "doc_id long, text string, size string, shard string, document string"


def shards_of(docs, shards):
    rows = sharding.shard(docs, shards).collect()
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        data = (row.document.text or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data)) and row.document.doc_id == row.doc_id
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    return rows, sizes


@pytest.mark.parametrize("shards", [4, 16])
def test_shards_hold_equal_bytes(spark, shards):
    rng = random.Random(8)
    texts = ["é" * rng.randint(1, 300) for _ in range(2000)] + ["one text that a third of all rows share " * 4] * 1000 + [None, "", ""]
    rows = [(i, text, "x", "y", "z") for i, text in enumerate(texts)] + [(None, "no id", "", "", ""), (5, texts[5], "x", "y", "z")]
    found, sizes = shards_of(spark.createDataFrame(rows, SCHEMA).repartition(5), shards)
    assert Counter(row.doc_id for row in found) == Counter(row[0] for row in rows)
    mean = sum(sizes.values()) / shards
    assert len(sizes) == shards and all(abs(size - mean) < 0.05 * mean for size in sizes.values())
    # Groups of equal texts are cut by borders only.
    homes = defaultdict(set)
    for row in found:
        homes[row.document.text or ""].add(row.shard)
    assert sum(len(home) - 1 for home in homes.values()) < shards


def test_one_large_text_and_few_rows(spark):
    rows = [(i, "z" * (100_000 if i == 3 else i), "", "", "") for i in range(40)]
    found, sizes = shards_of(spark.createDataFrame(rows, SCHEMA), 4)
    assert len(found) == 40 and max(sizes.values()) < 101_000
    assert [row.shard for row in shards_of(spark.createDataFrame(rows[:1], SCHEMA), 4)[0]] in ([0], [1], [2], [3])
    assert shards_of(spark.createDataFrame([], SCHEMA), 4)[0] == []
