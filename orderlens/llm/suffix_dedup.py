"""Remove text that repeats anywhere in the collection, by sorting suffixes.

Text is removed where a string of ``length`` bytes also starts at another
place.  Sorting every suffix would cost many times the collection, so only
anchored ones are sorted: of the short strings in each window of ``length``
bytes, the one with the smallest hash is its anchor.  Equal windows have equal
anchors at equal places, and anchors that occur once need no further look.

The places that share an anchor are ordered twice, by the text that follows
and by the reversed text before it, with deep-shallow sorting: a multikey
quicksort orders them to a shallow depth, and a blind trie orders those that
agree further.  Neighbours in both orders tell how far the longest matches
around each anchor reach.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.rows import stored, stream_rows

LENGTH = 400
#: Bytes in an anchor string.
ANCHOR = 128
#: Multikey quicksort compares so many bytes at a time, and up to this depth.
KEY_BYTES, SHALLOW = 4, 16
#: Bytes of a text that are hashed at a time.
SLICE = 1 << 19
#: Different surroundings of one anchor that a task sorts; more are counted window by window.
SORTED_PLACES = 50_000
#: Different surroundings of one anchor whose longest matches are found by walking through both orders.
WALKED_PLACES = 64
#: Rows of one anchor that may meet in a task; those of more common anchors stay where they are.
COMMON_ROWS = 10_000

_PLACE_BITS = np.uint64((1 << 21) - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64)


def _powers(factor: int, count: int) -> np.ndarray:
    made = np.full(count, factor, np.uint64)
    made[0] = 1
    return np.multiply.accumulate(made)


class Hasher:
    """Rolling hashes of the strings in a text, modulo 2^64."""

    def __init__(self, length: int):
        size = SLICE + 4 * length
        self.up = _powers(int(_STEP), size)
        self.down = _powers(pow(int(_STEP), -1, 1 << 64), size)

    def sums(self, data: bytes) -> np.ndarray:
        made = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[np.frombuffer(data, np.uint8)] * self.up[: len(data)], out=made[1:])
        return made

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (sums[end] - sums[start]) * self.down[start]
        x = (x ^ (x >> np.uint64(32))) * _STEP
        return x ^ (x >> np.uint64(29))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def anchors(data: bytes, hasher: Hasher, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, hash and hash of the surroundings of each anchor in a text."""
    places, hashes, around, last = [], [], [], -1
    for begin in range(0, len(data) - length + 1, SLICE):
        low, high = max(0, begin - length), min(len(data), begin + SLICE + 2 * length)
        part = data[low:high]
        sums = hasher.sums(part)
        starts = np.arange(begin - low, min(begin + SLICE + length - 1, len(data)) - low - anchor + 1)
        found = hasher.between(sums, starts, starts + anchor)
        least = sliding_minimum((found & ~_PLACE_BITS) | starts.astype(np.uint64), length - anchor + 1)
        at = (least & _PLACE_BITS).astype(np.int64)
        at = at[np.concatenate(([True], at[1:] != at[:-1]))]
        at = at[at + low > last]
        if not len(at):
            continue
        last = int(at[-1]) + low
        left, right = np.maximum(at - (length - anchor), 0), np.minimum(at + length, len(part))
        places.append(at + low)
        hashes.append(found[at - starts[0]])
        around.append(hasher.between(sums, left, right) + (at - left).astype(np.uint64) * _STEP + (right - at).astype(np.uint64))
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(places), np.concatenate(hashes).view(np.int64), np.concatenate(around).view(np.int64)


def by_surroundings(places: np.ndarray, hashes: np.ndarray, around: np.ndarray) -> tuple[list[list[int]], list[int], list[int]]:
    """The anchors of a text, those with equal surroundings as one with all its places."""
    order = np.lexsort((around, hashes))
    places, hashes, around = places[order], hashes[order], around[order]
    first = np.ones(len(order), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (around[1:] != around[:-1])
    if first.all():
        return places.reshape(-1, 1).tolist(), hashes.tolist(), around.tolist()
    same = np.split(places, np.flatnonzero(first)[1:])
    return [part.tolist() for part in same], hashes[first].tolist(), around[first].tolist()


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


def blind_trie_order(strings: Sequence[bytes], items: Sequence[int]) -> list[int]:
    """Order strings with long common prefixes.

    An inner node is [depth, {byte at that depth: child}] and a leaf a list of
    equal strings.  A new string runs down by the branching bytes alone, is
    compared once with the leaf it meets, and branches off at their first
    difference.
    """

    def byte(item: int, depth: int) -> int:
        string = strings[item]
        return string[depth] if depth < len(string) else -1

    root: tuple | list[int] = [items[0]]
    for item in items[1:]:
        node = root
        while isinstance(node, tuple):
            node = node[1].get(byte(item, node[0])) or next(iter(node[1].values()))
        if strings[node[0]] == strings[item]:
            node.append(item)
            continue
        depth = common_prefix(strings[node[0]], strings[item])
        other, above, node = byte(node[0], depth), None, root
        while isinstance(node, tuple) and node[0] < depth:
            above, node = node, node[1][byte(item, node[0])]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][byte(item, depth)] = [item]
            continue
        made = (depth, {other: node, byte(item, depth): [item]})
        if above is None:
            root = made
        else:
            above[1][byte(item, above[0])] = made
    order, todo = [], [root]
    while todo:
        node = todo.pop()
        if isinstance(node, tuple):
            todo += [node[1][b] for b in sorted(node[1], reverse=True)]
        else:
            order += node
    return order


def deep_shallow_order(strings: Sequence[bytes]) -> list[int]:
    """Indexes of ``strings`` in order: multikey quicksort first, blind tries for what agrees to ``SHALLOW`` bytes."""
    order: list[int] = []
    todo = [(list(range(len(strings))), 0)]
    while todo:
        items, depth = todo.pop()
        if len(items) == 1:
            order += items
        elif depth >= SHALLOW:
            order += blind_trie_order(strings, items)
        elif items:
            keys = [strings[i][depth : depth + KEY_BYTES] for i in items]
            pivot = keys[len(keys) // 2]
            less = [i for i, key in zip(items, keys) if key < pivot]
            same = [i for i, key in zip(items, keys) if key == pivot]
            more = [i for i, key in zip(items, keys) if key > pivot]
            todo += [(more, depth), (same, depth + KEY_BYTES if len(pivot) == KEY_BYTES else SHALLOW), (less, depth)]
    return order


def _nearest_fit(order: list[int], shared: list[int], place: int, own: list[bytes], other: list[bytes], need: int) -> int:
    """Longest common prefix in ``own`` with a string whose common prefix in ``other`` makes up for ``need``, or -1.

    Walks outward from ``place`` in sorted order, the longer prefix first, so
    the first fit is the longest.
    """
    item = order[place]
    most = len(other[item])
    low, high = place, place + 1
    before = shared[low] if low > 0 else -1
    after = shared[high] if high < len(order) else -1
    while (reach := max(before, after)) >= 0 and reach + most >= need:
        if before >= after:
            low -= 1
            partner = order[low]
            before = min(before, shared[low]) if low > 0 else -1
        else:
            partner = order[high]
            high += 1
            after = min(after, shared[high]) if high < len(order) else -1
        if reach + common_prefix(other[item], other[partner]) >= need:
            return reach
    return -1


def _counted_fits(left: tuple, right: tuple, need: int) -> list[tuple[int, int] | None]:
    """The longest fits on both sides of each place, by counting places that agree in ``need`` bytes.

    Strings with a common prefix are neighbours in their order, so at each
    depth a number tells which ones agree so far.  The time does not depend on
    how many places almost fit.
    """
    left_shared, left_rank, left_best = map(np.array, left[1:])
    right_shared, right_rank, right_best = map(np.array, right[1:])
    hopeful = np.flatnonzero(left_best + right_best >= need)
    left_rank, right_rank = left_rank[hopeful], right_rank[hopeful]
    least, most = np.full(len(left_best), need), np.full(len(left_best), -1)
    for before in range(need + 1):
        agree = np.cumsum(left_shared < before)[left_rank] * (len(left_best) + 1) + np.cumsum(right_shared < need - before)[right_rank]
        _, kind, count = np.unique(agree, return_inverse=True, return_counts=True)
        found = hopeful[count[kind] > 1]
        least[found] = np.minimum(least[found], before)
        most[found] = before
    return [None if m < 0 else (m, need - l) for l, m in zip(least.tolist(), most.tolist())]


def matches(lefts: list[bytes], rights: list[bytes], need: int) -> list[tuple[int, int] | None]:
    """How far matches of ``need`` bytes reach before and after each place, or None where there is none.

    ``lefts`` hold the text before the anchor, reversed; ``rights`` the text after it.
    """
    sides = []
    for strings in (lefts, rights):
        order = deep_shallow_order(strings)
        shared = [0] + [common_prefix(strings[a], strings[b]) for a, b in zip(order, order[1:])]
        rank = [0] * len(order)
        for place, item in enumerate(order):
            rank[item] = place
        best = [max(shared[rank[i]] if rank[i] else 0, shared[rank[i] + 1] if rank[i] + 1 < len(order) else 0) for i in range(len(order))]
        sides.append((order, shared, rank, best))
    if len(lefts) > WALKED_PLACES:
        return _counted_fits(*sides, need)
    (lo, ls, lr, lb), (ro, rs, rr, rb) = sides
    found: list[tuple[int, int] | None] = []
    for i in range(len(lefts)):
        before = _nearest_fit(lo, ls, lr[i], lefts, rights, need) if lb[i] + rb[i] >= need else -1
        found.append(None if before < 0 else (before, _nearest_fit(ro, rs, rr[i], rights, lefts, need)))
    return found


def _join_spread(rows: DataFrame, common: DataFrame, others: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined with both tables of distinct keys.

    The keys in ``common`` are few and have very many rows each, which would
    all meet in one task; so these keys go to the rows.
    """
    rare = rows.join(F.broadcast(common.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(common), keys).unionByName(rare.join(others, keys))


def repeated_spans(
    docs: DataFrame,
    length: int = LENGTH,
    anchor: int = ANCHOR,
    id_column: str = "doc_id",
    text: str = "text",
    sorted_places: int = SORTED_PLACES,
    common_rows: int = COMMON_ROWS,
) -> DataFrame:
    """(id, ``spans``): the byte ranges around anchors that lie in repeated strings of ``length`` bytes.

    Only documents with such ranges have a row.  Ranges may overlap.  Ids name
    documents; copies of a row count as another place.
    """
    before = length - anchor
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).cast("binary").alias("text")).where(F.length("text") >= length)
    kind = docs.schema[id_column].dataType.simpleString()

    def find(found: Iterator[tuple]) -> Iterator[tuple]:
        hasher = Hasher(length)
        for key, value in found:
            data = bytes(value)
            yield key, len(data), *by_surroundings(*anchors(data, hasher, length, anchor))

    described = stored(stream_rows(texts, find, f"id {kind}, n long, at array<array<long>>, h array<long>, c array<long>"))
    places = described.select("id", "n", F.explode(F.arrays_zip("at", "h", "c")).alias("x")).select("id", "n", "x.*")
    shared = places.groupBy("h").agg(
        F.count("*").alias("rows"), F.sum(F.size("at")).alias("places"), F.min("c").alias("c0"), F.max("c").alias("c1")
    )
    shared = stored(shared.where("places > 1").select("h", "rows", (F.col("c0") != F.col("c1")).alias("mixed")))
    common, others = shared.where(F.col("rows") > common_rows), shared.where(F.col("rows") <= common_rows)
    places = stored(_join_spread(places, common.drop("rows"), others.drop("rows"), ["h"]))
    kinds = places.groupBy("h", "c").agg(
        F.count("*").alias("rows"),
        F.sum(F.size("at")).alias("copies"),
        F.first("mixed").alias("mixed"),
        F.min(F.struct("id", F.col("at")[0].alias("at"))).alias("one"),
    )
    kinds = stored(kinds)
    crowded = kinds.where("mixed").groupBy("h").agg(F.count("*").alias("kinds")).where(F.col("kinds") > sorted_places)
    crowded = stored(crowded.select("h", F.lit(True).alias("many")))
    wanted = kinds.where("mixed").join(F.broadcast(crowded), "h", "left")
    wanted = wanted.select("one.id", F.struct("h", "c", "one.at", F.coalesce("many", F.lit(False)).alias("many")).alias("x"))
    wanted = wanted.groupBy("id").agg(F.collect_list("x").alias("wanted"))

    def cut(found: Iterator[tuple]) -> Iterator[tuple]:
        for value, asked in found:
            data = bytes(value)
            for x in asked:
                at = x["at"]
                yield x["h"], x["c"], x["many"], data[max(0, at - before) : at][::-1], data[at + anchor : at + length]

    around = stream_rows(texts.join(wanted, "id").select("text", "wanted"), cut, "h long, c long, many boolean, l binary, r binary")

    def sort(found: Iterator[tuple]) -> Iterator[tuple]:
        group, names, lefts, rights = None, [], [], []

        def solved() -> Iterator[tuple]:
            for name, match in zip(names, matches(lefts, rights, before) if len(names) > 1 else ()):
                if match:
                    yield group, name, match[0], match[1] + anchor

        for h, c, left, right in found:
            if h != group:
                yield from solved()
                group, names, lefts, rights = h, [], [], []
            names.append(c)
            lefts.append(left)
            rights.append(right)
        yield from solved()

    def windows(found: Iterator[tuple]) -> Iterator[tuple]:
        for h, c, left, right in found:
            for l in range(max(0, before - len(right)), len(left) + 1):
                yield h, c, l, xxhash.xxh3_128_digest(left[:l][::-1] + b"|" + right[: before - l])

    around = stored(around)
    few = around.where("not many").select("h", "c", "l", "r").repartition("h").sortWithinPartitions("h", "c")
    reach = stream_rows(few, sort, "h long, c long, l long, r long")
    if crowded.take(1):
        each = stored(stream_rows(around.where("many").select("h", "c", "l", "r"), windows, "h long, c long, l long, w binary"))
        twice = each.groupBy("h", "w").agg(F.count("*").alias("n")).where("n > 1").drop("n")
        more = each.join(twice, ["h", "w"]).groupBy("h", "c").agg(F.max("l").alias("l"), (length - F.min("l")).alias("r"))
        reach = reach.unionByName(more)
    copies = kinds.where("copies > 1").select("h", "c", F.lit(before).cast("long").alias("l"), F.lit(length).cast("long").alias("r"), "rows")
    common, others = copies.where(F.col("rows") > common_rows), copies.where(F.col("rows") <= common_rows)
    single = reach.join(kinds.where("copies = 1").select("h", "c"), ["h", "c"])
    found = _join_spread(places.drop("mixed"), common.drop("rows"), others.drop("rows").unionByName(single), ["h", "c"])

    def span(at: Column) -> Column:
        return F.struct(F.greatest(at - F.col("l"), F.lit(0)).alias("start"), F.least(at + F.col("r"), F.col("n")).alias("end"))

    spans = found.select(F.col("id").alias(id_column), F.filter(F.transform("at", span), lambda x: x["end"] - x["start"] >= length).alias("spans"))
    return spans.where(F.size("spans") > 0).groupBy(id_column).agg(F.flatten(F.collect_list("spans")).alias("spans"))


def merged(spans: Sequence[dict]) -> list[tuple[int, int]]:
    """Spans joined where they touch or overlap, in order."""
    made: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if made and start <= made[-1][1]:
            made[-1] = (made[-1][0], max(end, made[-1][1]))
        else:
            made.append((start, end))
    return made


def _with_spans(docs: DataFrame, id_column: str, text: str, options: dict[str, int]) -> DataFrame:
    """``row``, the whole document, and ``spans``; rows are told apart by id and text, so an id may be NULL or repeated."""
    keyed = docs.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("hash")).alias("key"), F.struct("*").alias("row"))
    spans = repeated_spans(keyed.select("key", F.col(f"row.{text}").alias("text")), id_column="key", text="text", **options)
    return keyed.join(spans, "key", "left").select("row", "spans")


def cut_out(data: bytes, gone: Sequence[tuple[int, int]]) -> bytes:
    ends = [0, *(end for _, end in gone)]
    return b"".join([data[a:b] for a, b in zip(ends, [*(start for start, _ in gone), len(data)])])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """One row per document: ``n_bytes``, the removed ranges ``removed`` and the bytes that are left, ``kept``.

    NULL texts count as empty.  Matches never cross documents.
    """
    rows = _with_spans(docs.select(id_column, text), id_column, text, options)
    rows = rows.select(f"row.{id_column}", F.col(f"row.{text}").cast("binary").alias("text"), "spans")
    kind = docs.schema[id_column].dataType.simpleString()

    def cut(found: Iterator[tuple]) -> Iterator[tuple]:
        for key, value, asked in found:
            data, gone = bytes(value or b""), merged(asked or ())
            yield key, len(data), [{"start": a, "end": b} for a, b in gone], cut_out(data, gone)

    return stream_rows(rows, cut, f"{id_column} {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """The documents, all columns kept, with repeated strings cut from their texts.

    Characters of which a cut leaves a part are dropped, and so are documents
    of which nothing is left.
    """
    rows = _with_spans(docs, id_column, text, options)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        made = [t if s is None else cut_out(t.encode(), merged(s)).decode("utf-8", "ignore") for t, s in zip(texts, spans)]
        return pd.Series(made, dtype=object)

    left = rows.select("row", "spans", cut(f"row.{text}", "spans").alias("left")).where(F.col("spans").isNull() | (F.trim("left") != ""))
    return left.select(*(F.col("left").alias(text) if c == text else F.col(f"row.{c}") for c in docs.columns))
