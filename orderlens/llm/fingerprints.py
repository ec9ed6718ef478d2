"""Merkle fingerprints of documents.

The tree of a text has four levels: the root, sections, paragraphs (lines) and
leaves.  A leaf is a sentence, or a 64-byte part of a longer one.  A section
ends at a blank line or at a paragraph whose hash says so, so that an edit
moves no section border far from it.  Equal roots mean equal texts; where
roots differ, the branches that differ show where.

A fingerprint is the tree as text: 32 hex digits of the root, ``/``, and the
sections with ``;`` between them.  A section is its hash, ``:`` and its
paragraphs with ``,`` between them, and a paragraph is its hash, ``=`` and the
hashes of its leaves.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.rows import stream_rows

LEAF_BYTES = 64
#: Hex digits that a fingerprint keeps of a leaf, and of a section or paragraph.
LEAF_DIGITS, BRANCH_DIGITS = 6, 10
SECTION_PARAGRAPHS = 8


def _parent(children: Iterable[bytes]) -> bytes:
    return hashlib.blake2b(b"".join(children), digest_size=16).digest()


def fingerprint(data: bytes) -> str:
    """The tree of a text.

    Parents hash the full digests of their children.  A paragraph also covers
    the length of each sentence, so no two texts share a tree.
    """
    sections: list[str] = []
    top: list[bytes] = []
    written: list[str] = []
    hashes: list[bytes] = []

    def close() -> None:
        top.append(_parent(hashes))
        sections.append(f"{top[-1].hex()[:BRANCH_DIGITS]}:{','.join(written)}")
        written.clear()
        hashes.clear()

    for line in data.split(b"\n"):
        nodes, leaves = [], []
        for sentence in line.split(b". "):
            nodes.append(len(sentence).to_bytes(8, "little"))
            for i in range(0, len(sentence) or 1, LEAF_BYTES):
                nodes.append(xxhash.xxh3_128_digest(sentence[i : i + LEAF_BYTES]))
                leaves.append(nodes[-1].hex()[:LEAF_DIGITS])
        paragraph = _parent(nodes)
        hashes.append(paragraph)
        written.append(f"{paragraph.hex()[:BRANCH_DIGITS]}={''.join(leaves)}")
        if not line.strip() or paragraph[0] % SECTION_PARAGRAPHS == 0:
            close()
    close()
    return f"{_parent(top).hex()}/{';'.join(sections)}"


class Paragraph(NamedTuple):
    place: int
    hash: str
    leaves: str


def sections_of(tree: str) -> list[tuple[str, list[Paragraph]]]:
    """The sections of a fingerprint: their hashes and numbered paragraphs."""
    made, place = [], 0
    for section in tree[33:].split(";"):
        name, _, written = section.partition(":")
        paragraphs = [Paragraph(place + i, *one.split("=")) for i, one in enumerate(written.split(",") if written else ())]
        place += len(paragraphs)
        made.append((name, paragraphs))
    return made


def _leaves(tree: str) -> list[str]:
    flat = "".join([part.partition("=")[2] for part in tree[33:].replace(";", ",").split(",")])
    return [flat[i : i + LEAF_DIGITS] for i in range(0, len(flat), LEAF_DIGITS)]


def likeness(a: str, b: str) -> float:
    """Share of equal nodes among the leaves and roots of two fingerprints: 1 only for equal roots."""
    if a[:32] == b[:32]:
        return 1.0
    left, right = Counter(_leaves(a)), Counter(_leaves(b))
    return 2 * (left & right).total() / (left.total() + right.total() + 2)


def _paired(left: Sequence[tuple], right: Sequence[tuple], name: int) -> tuple[list[tuple], list, list]:
    """Branches of equal hash, first come first served, and those of both sides that have no partner."""
    waiting = defaultdict(deque)
    for branch in right:
        waiting[branch[name]].append(branch)
    pairs, alone = [], []
    for branch in left:
        if waiting[branch[name]]:
            pairs.append((branch, waiting[branch[name]].popleft()))
        else:
            alone.append(branch)
    return pairs, alone, [branch for left_over in waiting.values() for branch in left_over]


def _in_order(places: Sequence[int]) -> set[int]:
    """A longest ascending part of distinct numbers."""
    ends, chain, before = [], [], {}
    for place in places:
        at = bisect_left(ends, place)
        before[place] = chain[at - 1] if at else None
        ends[at:] = [place]
        chain[at:] = [place]
    kept, place = set(), chain[-1] if chain else None
    while place is not None:
        kept.add(place)
        place = before[place]
    return kept


def differences(a: str, b: str) -> list[tuple[str, int | None, int | None]]:
    """What turns the paragraphs of ``a`` into those of ``b``: (kind, paragraph of a, paragraph of b), from 0.

    Descends from the root to sections and paragraphs, following only branches
    whose hashes differ.  A paragraph is ``moved`` if it left the order of the
    others, ``changed`` if another one stands in its place, else ``added`` or
    ``removed``.
    """
    if a[:32] == b[:32]:
        return []
    sections, left, right = _paired(sections_of(a), sections_of(b), 0)
    paragraphs, gone, new = _paired([p for _, part in left for p in part], [p for _, part in right for p in part], 1)
    pairs = [(x.place, y.place) for (_, one), (_, other) in sections for x, y in zip(one, other)]
    pairs = sorted(pairs + [(x.place, y.place) for x, y in paragraphs])
    steady = _in_order([y for _, y in pairs])
    made: list[tuple[str, int | None, int | None]] = [("moved", x, y) for x, y in pairs if y not in steady]
    # Paragraphs without a partner that follow the same steady one replace each other.
    anchors = [(-1, -1)] + [pair for pair in pairs if pair[1] in steady]
    replaced = defaultdict(deque)
    for y in sorted(new):
        replaced[bisect_left(anchors, y.place, key=lambda pair: pair[1])].append(y.place)
    for x in gone:
        at = replaced[bisect_left(anchors, x.place, key=lambda pair: pair[0])]
        made.append(("changed", x.place, at.popleft()) if at else ("removed", x.place, None))
    made += [("added", None, y) for rest in replaced.values() for y in rest]
    return sorted(made, key=lambda one: (one[1] if one[1] is not None else one[2], one[0]))


def compare(texts: DataFrame, others: Sequence[str], text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Fingerprint a column of texts and compare it with other versions of the same row.

    One row per row of ``texts``: the id and ``fingerprint``, and for each
    column of ``others`` a struct of that name with its ``fingerprint``, their
    ``likeness`` (0 to 1) and the ``differences`` in paragraphs.  NULL texts
    count as empty.
    """

    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        for key, value, *versions in found:
            tree = fingerprint((value or "").encode())
            made = []
            for version in versions:
                other = fingerprint((version or "").encode())
                edits = [{"kind": kind, "place": place, "other": there} for kind, place, there in differences(tree, other)]
                made.append({"fingerprint": other, "likeness": likeness(tree, other), "differences": edits})
            yield key, tree, *made

    kind = texts.schema[id_column].dataType.simpleString()
    result = "struct<fingerprint: string, likeness: double, differences: array<struct<kind: string, place: int, other: int>>>"
    return stream_rows(texts.select(id_column, text, *others), rows, ", ".join([f"{id_column} {kind}, fingerprint string", *(f"{other} {result}" for other in others)]))
