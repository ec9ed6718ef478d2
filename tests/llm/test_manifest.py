"""The collection's Merkle tree against a plain version that hashes it level by level."""

import hashlib

import pytest
from pyspark.sql import functions as F

from orderlens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, root string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes):
    """Root of a list of nodes, and the siblings of each, level by level."""
    siblings, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for start in range(0, len(nodes), 16):
            for k in range(start, min(start + 16, len(nodes))):
                for member in groups[k]:
                    siblings[member] += nodes[start:k] + nodes[k + 1 : start + 16]
        groups = [sum(groups[i : i + 16], []) for i in range(0, len(nodes), 16)]
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], siblings


def plain(rows):
    """(leaf, subroot, root, witness hash) of every row, in order of source and id."""
    order = lambda value: (value is not None, value.encode() if isinstance(value, str) else value or 0)
    rows = sorted(rows, key=lambda row: (order(row[1]), order(row[0]), leaf(row)))
    sources = sorted({row[1] for row in rows}, key=order)
    parts = [[leaf(row) for row in rows if row[1] == source] for source in sources]
    grown = [tree(part) for part in parts]
    root, above = tree([subroot for subroot, _ in grown])
    return [
        (node, subroot, root, digest(*own, *higher))
        for part, (subroot, siblings), higher in zip(parts, grown, above)
        for node, own in zip(part, siblings)
    ]


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_matches_the_plain_tree(spark, levels):
    rows = [(i, None if i % 50 == 0 else f"s{i % 3}" if i % 7 else "é", "en", i, f"Text {i}", "x", "y") for i in range(0, 1500, 3)]
    rows += [(1, "one", None, None, None, "x", "y"), (None, "s1", "", 0, "", "x", "y"), (2, "s2", "en", 5, "Ünï ZZ", "x", "y"), rows[7]]
    rows += [(5000 + i, f"small {i}", "en", 1, "A", "x", "y") for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    changed = docs.withColumn("back", F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text")))
    found = manifest.check_copies(changed, "back", levels=levels).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == sorted(plain(rows))
    assert all(r.verified == (r.doc_id is None or r.doc_id % 5 != 0) for r in found)
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_manifest_of_few_rows(spark):
    for rows in ([], [(1, None, None, None, None, "x", "y")]):
        docs = spark.createDataFrame(rows, SCHEMA)
        made = manifest.build(docs).collect()
        assert [(r.leaf, r.root, r.witness) for r in made] == [(leaf(row), leaf(row), []) for row in rows]
