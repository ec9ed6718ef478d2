"""A Merkle tree over a whole collection, with a witness for every document.

A manifest commits to each document: whoever holds the root can check one
document with its witness alone.  Documents are the leaves of one tree per
source, and the roots of the sources are the leaves of the last tree.

Trees grow by streaming append.  Each level has one open run of nodes, and a
leaf carries a partial witness: what its subtree needs to be hashed further.
When a run closes, its nodes are siblings, and the witnesses below each of them
are extended by the others.  Appends start at multiples of a power of the run's
length, so blocks of leaves are appended by different tasks.  The root of a
block is appended to the tree above it like any leaf, and its witness extends
those of the whole block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.rows import numbered, stored, stream_rows

#: Nodes that are hashed together.
RUN = 16
#: Levels of the tree that one task builds: blocks of 4,096 leaves.
BLOCK_LEVELS = 3
#: The columns that a leaf covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: At each level, the hashes before and after a node in its run.
WITNESS = "array<struct<left: string, right: string>>"


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of values written one after the other: each with its length in bytes, NULL as ``-``."""
    texts = [value.cast("string") for value in values]
    written = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*written), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and a witness lead to."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def witness_hash(witness: Column) -> Column:
    """SHA-256 of a witness's hashes, from the lowest level up and from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["left"], step["right"])), ""), 256)


class OpenTree:
    """A tree under append, of a known number of levels; ``root`` is set once it is finished."""

    def __init__(self, levels: int):
        self.runs: list[list[tuple[str, list[list]]]] = [[] for _ in range(levels)]
        self.root = ""

    def append(self, node: str, witnesses: list[list], level: int = 0) -> None:
        """Add a node; ``witnesses`` are the partial ones of all leaves below it."""
        if level == len(self.runs):
            self.root = node
            return
        self.runs[level].append((node, witnesses))
        if len(self.runs[level]) == RUN:
            self.close(level)

    def close(self, level: int) -> None:
        """Hash an open run, which extends the witnesses below each of its nodes by the other nodes."""
        run, self.runs[level] = self.runs[level], []
        nodes = [node for node, _ in run]
        for i, (_, witnesses) in enumerate(run):
            step = {"left": "".join(nodes[:i]), "right": "".join(nodes[i + 1 :])} if witnesses else None
            for witness in witnesses:
                witness.append(step)
        joined = hashlib.sha256("".join(nodes).encode()).hexdigest()
        self.append(joined, [witness for _, witnesses in run for witness in witnesses], level + 1)

    def finish(self) -> str:
        for level, run in enumerate(self.runs):
            if run:
                self.close(level)
        return self.root


def levels_of(size: int, most: int) -> int:
    """Levels above the leaves of a tree of ``size`` leaves, or above a block of a larger one."""
    levels = 0
    while levels < most and RUN**levels < size:
        levels += 1
    return levels


def _block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    """The nodes one block higher: one row per block of each tree."""

    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        at, grown, size = None, OpenTree(0), 0
        for tree, block, total, node in found:
            if (tree, block) != at:
                if at:
                    yield *at, size, grown.finish()
                at, size = (tree, block), -(-total // RUN**levels)
                grown = OpenTree(levels_of(total, levels))
            grown.append(node, [])
        if at:
            yield *at, size, grown.finish()

    dealt = nodes.withColumn("block", F.floor(F.col("at") / RUN**levels)).repartition("tree", "block")
    dealt = dealt.sortWithinPartitions("tree", "block", "at").select("tree", "block", "size", "node")
    return stream_rows(dealt, rows, "tree long, at long, size long, node string")


def attach_witnesses(nodes: DataFrame, above: Callable[[DataFrame], DataFrame], levels: int = BLOCK_LEVELS) -> DataFrame:
    """Grow trees over ``nodes`` and return each node's complete witness.

    ``nodes`` has ``tree``, ``at`` (place in the tree, from 0), ``size`` (of the
    tree), ``node`` and any columns ``id`` and ``received``, which are kept.
    ``above`` takes the finished trees' roots as such nodes and returns
    ``tree``, ``at``, ``witness``, ``subroot`` and ``root`` for each.
    """
    roots = stored(_block_roots(nodes, levels))
    if roots.where("size > 1").take(1):
        numbers = roots.select("*", F.col("at").alias("id"), F.lit(None).cast("string").alias("received"))
        higher = attach_witnesses(numbers, above, levels).select("tree", F.col("id").alias("at"), "witness", "subroot", "root")
    else:
        higher = above(roots)
    kind = nodes.schema["id"].dataType.simpleString()

    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        known, leaves, grown = None, [], OpenTree(0)

        def complete() -> Iterator[tuple]:
            grown.finish()
            for tree, key, node, received, witness in leaves:
                yield tree, key, node, received, witness + known[0], known[1], known[2]

        for tree, _, total, node, key, received, witness, subroot, root in found:
            if total is None:  # what lies above a block comes before its nodes
                yield from complete()
                known, leaves = (witness, subroot, root), []
                continue
            if not leaves:
                grown = OpenTree(levels_of(total, levels))
            leaves.append((tree, key, node, received, []))
            grown.append(node, [leaves[-1][4]])
        yield from complete()

    first = higher.withColumnRenamed("at", "block")
    dealt = nodes.withColumn("block", F.floor(F.col("at") / RUN**levels)).unionByName(first, allowMissingColumns=True)
    dealt = dealt.repartition("tree", "block").sortWithinPartitions("tree", "block", F.col("at").asc_nulls_first())
    dealt = dealt.select("tree", "block", "size", "node", "id", "received", "witness", "subroot", "root")
    return stream_rows(dealt, rows, f"tree long, id {kind}, node string, received string, witness {WITNESS}, subroot string, root string")


def _whole(roots: DataFrame) -> DataFrame:
    """Nothing lies above the last tree."""
    return roots.select("tree", "at", F.array().cast(WITNESS).alias("witness"), F.col("node").alias("subroot"), F.col("node").alias("root"))


def build(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    id_column: str = "doc_id",
    source: str = "source",
    received: str | None = None,
    levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """One row per document: ``leaf``, its source's ``subroot``, the ``root`` and its ``witness``.

    Sources and documents are in ascending order, NULL first; rows that repeat
    an id are in order of their leaves.  With ``received``, a column with a
    copy of the documents' ``text`` field as it came back from elsewhere,
    ``received_leaf`` is the hash of the document with that text, to be folded
    with the witness; else it is NULL.
    """
    returned = leaf_hash(*(F.col(received if field == "text" else field) for field in fields)) if received else F.lit(None).cast("string")
    hashed = stored(
        docs.select(F.col(source).alias("source"), F.col(id_column).alias("id"), leaf_hash(*map(F.col, fields)).alias("node"), returned.alias("received"))
    )
    order = [F.col(c).asc_nulls_first() for c in ("source", "id", "node")]
    placed = numbered(hashed, *order)
    trees = placed.groupBy("source").agg(F.min("place").alias("tree"), F.count("*").alias("size"))
    placed = placed.alias("p").join(trees.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
    nodes = stored(placed.select("tree", (F.col("place") - F.col("tree")).alias("at"), "size", "node", "id", "received"))

    def over_sources(subroots: DataFrame) -> DataFrame:
        ordered = numbered(subroots.select("node", F.col("tree").alias("id")), F.col("id"))
        total = subroots.count()
        last = ordered.select(
            F.lit(0).cast("long").alias("tree"), F.col("place").alias("at"), F.lit(total).cast("long").alias("size"), "node", "id", F.lit(None).cast("string").alias("received")
        )
        joined = attach_witnesses(last, _whole, levels)
        return joined.select(F.col("id").alias("tree"), F.lit(0).cast("long").alias("at"), "witness", F.col("node").alias("subroot"), "root")

    made = attach_witnesses(nodes, over_sources, levels)
    return made.select(F.col("id").alias(id_column), F.col("node").alias("leaf"), "subroot", "root", "witness", F.col("received").alias("received_leaf"))


def check_copies(docs: DataFrame, received: str, id_column: str = "doc_id", **options) -> DataFrame:
    """Check texts that came back from elsewhere against the manifest of the recorded ones.

    One row per document: its manifest entry, ``proof_sha256`` (hash of its
    witness), ``folded_root`` (where the received text leads with that
    witness) and ``verified``, whether that is the root.  An empty collection has no rows.
    """
    made = build(docs, id_column=id_column, received=received, **options)
    made = made.select(id_column, "leaf", "subroot", "root", witness_hash(F.col("witness")).alias("proof_sha256"), folded(F.col("received_leaf"), F.col("witness")).alias("folded_root"))
    return made.withColumn("verified", F.col("folded_root") == F.col("root"))
