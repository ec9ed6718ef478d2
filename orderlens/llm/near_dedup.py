"""Near-duplicate documents by MinHash bands, verified with odd sketches and full shingle sets.

Every document becomes a set of word shingles.  MinHash samples of the set
give band keys, and documents that share a key are candidates.  The samples
are also folded into a parity bitmap (odd sketch): the number of differing
bits of two sketches estimates a high similarity closely, so that only likely
pairs are compared on their full sets, which decide.

Equal sets are joined into one representative first.  Candidates are gathered
by connected component, and a component is searched outward from one document
at a time over those not yet reached, so copies cost one comparison each and
no pairs are written.  Components too large for one task are searched in parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.rows import stored, stream_rows

#: A pair with similarity 0.8 shares none of the bands with probability (1 - 0.8^6)^40 = 5e-6.
BANDS, BAND_ROWS = 40, 6
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 512
#: Differing sketch bits from which a pair is surely under 0.8: about 80 are expected at 0.8, with deviation 11.
MOST_BITS = 150
#: Shingles that a task compares at a time.
GROUP_SHINGLES = 4_000_000
#: Members of an oversized component that every part of it sees.
HUBS = 64
REMEMBERED_WORDS = 250_000

_TO_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_RANDOM = np.random.default_rng(20)
_FACTORS = (_RANDOM.integers(0, 1 << 31, SAMPLES, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
_BAND_FACTORS = _RANDOM.integers(0, 1 << 62, BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SAMPLE_SEEDS = _RANDOM.integers(0, 1 << 63, SAMPLES, dtype=np.uint64)
_BAND_SEEDS = _RANDOM.integers(0, 1 << 63, BANDS, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _scattered(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _STEP
    return x ^ (x >> np.uint64(29))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(data: bytes, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the word shingles; a shorter text is one shingle, an empty one none."""
    if len(hashes) > REMEMBERED_WORDS:
        hashes.clear()
    words = data.translate(_TO_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    length = min(size, len(words))
    made = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        made = made * _STEP + values[i : len(values) - length + 1 + i]
    return np.unique(_scattered(made))


def samples(shingles: np.ndarray) -> np.ndarray:
    """MinHash samples of a set: its smallest product with each of many odd factors, modulo 2^32."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    found = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 1024):
        np.minimum(found, (_FACTORS[:, None] * short[None, start : start + 1024]).min(axis=1), out=found)
    return found


def band_keys(sampled: np.ndarray) -> np.ndarray:
    rows = sampled.astype(np.uint64).reshape(BANDS, BAND_ROWS)
    return _scattered((rows * _BAND_FACTORS).sum(axis=1, dtype=np.uint64) + _BAND_SEEDS).view(np.int64)


def odd_sketch(sampled: np.ndarray) -> np.ndarray:
    """Parity bitmap: each sample flips one bit."""
    places = _scattered(sampled.astype(np.uint64) * _STEP + _SAMPLE_SEEDS) % np.uint64(SKETCH_BITS)
    parity = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.uint64)


def linked(sets: list[np.ndarray], sketches: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """(member, first member) of each group of sets joined by links of at least ``percent`` similarity."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(flat), bool)
    left, found = np.arange(len(sets)), []
    while len(left):
        first, left = int(left[0]), left[1:]
        todo = [first]
        while todo and len(left):
            x = todo.pop()
            own = flat[starts[x] : starts[x + 1]]
            fits = 100 * np.minimum(sizes[left], sizes[x]) >= percent * np.maximum(sizes[left], sizes[x])
            fits &= np.bitwise_count(sketches[left] ^ sketches[x]).sum(axis=1, dtype=np.int64) <= MOST_BITS
            near = left[fits]
            if not len(near):
                continue
            marked[own] = True
            lengths = sizes[near]
            ends = np.cumsum(lengths)
            places = np.repeat(starts[near] - ends + lengths, lengths) + np.arange(ends[-1])
            common = np.add.reduceat(marked[flat[places]].astype(np.int64), ends - lengths)
            marked[own] = False
            reached = near[100 * common >= percent * (lengths + sizes[x] - common)]
            todo += reached.tolist()
            found += [(y, first) for y in reached.tolist()]
            left = np.setdiff1d(left, reached, assume_unique=True)
    return found


def describe(docs: DataFrame, shingle_words: int, id_column: str, text: str) -> DataFrame:
    """(id, n_shingles, set_key, bands, sketch) of every row; equal sets have equal keys, empty ones NULL."""

    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        hashes = WordHashes()
        for key, value in found:
            shingles = shingle_set(bytes(value or b""), shingle_words, hashes)
            if not len(shingles):
                yield key, 0, None, None, None
                continue
            sampled = samples(shingles)
            yield key, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), band_keys(sampled).tolist(), odd_sketch(sampled).tobytes()

    return stream_rows(
        docs.select(F.col(id_column), F.col(text).cast("binary")),
        rows,
        "id long, n_shingles long, set_key binary, bands array<long>, sketch binary",
    )


def compare_groups(members: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between members (group, id, shingles, sketch) of the same group."""

    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        group, ids, sets, sketches = None, [], [], []

        def links() -> list[tuple]:
            if len(ids) < 2:
                return []
            return [(ids[a], ids[b]) for a, b in linked(sets, np.array(sketches), percent)]

        for new, key, shingles, sketch in found:
            if new != group:
                yield from links()
                group, ids, sets, sketches = new, [], [], []
            ids.append(key)
            sets.append(np.frombuffer(shingles, np.uint64))
            sketches.append(np.frombuffer(sketch, np.uint64))
        yield from links()

    dealt = members.select("group", "id", "shingles", "sketch").repartition("group").sortWithinPartitions("group", "id")
    return stream_rows(dealt, rows, "a long, b long")


def find_links(sets: DataFrame, percent: int, group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """Links that join all similar sets of each candidate component: ``sets`` has component, id, shingles, sketch.

    A component of up to ``group_shingles`` is one group.  A larger one is
    dealt into parts that share some hubs.  What these links leave outside
    its largest group is then compared with every part, so no similar pair
    stays apart.
    """
    size = F.length("shingles") / 8
    totals = sets.groupBy("component").agg(F.sum(size).alias("total"), F.count("*").alias("members"))
    totals = totals.select("component", "members", F.ceil(F.col("total") / group_shingles).alias("parts"))
    sets = sets.join(totals, "component")
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    hub = (F.col("parts") > 1) & (F.pmod(F.xxhash64("id", F.lit(1)), F.ceil(F.col("members") / HUBS)) == 0)
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    dealt = sets.withColumn("part", F.explode(F.when(hub, everywhere).otherwise(F.array(part))))
    links = stored(compare_groups(dealt.withColumn("group", F.concat_ws("/", "component", "part")), percent))
    large = sets.where("parts > 1")
    if not totals.where("parts > 1").take(1):
        return links
    roots = connected_components(links)
    large = large.join(roots, large["id"] == roots["node"], "left").withColumn("root", F.coalesce("root", "id")).drop("node")
    counts = large.groupBy("component", "root").agg(F.count("*").alias("n"))
    main = counts.groupBy("component").agg(F.max(F.struct("n", "root"))["root"].alias("main"))
    large = large.join(main, "component").withColumn("part", part).withColumn("outside", F.col("root") != F.col("main"))
    blocks = large.where("outside").groupBy("component").agg(F.ceil(F.sum(size) / group_shingles).alias("blocks"))
    large = large.join(blocks, "component")
    block = F.pmod(F.xxhash64("id", F.lit(2)), F.col("blocks"))
    cells = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: F.struct(F.col("part").alias("p"), b.alias("b")))
    also = F.when(F.col("outside"), F.transform(everywhere, lambda p: F.struct(p.alias("p"), block.alias("b"))))
    places = F.array_distinct(F.concat(cells, F.coalesce(also, F.slice(cells, 1, 0))))
    dealt = large.withColumn("cell", F.explode(places)).withColumn("group", F.concat_ws("/", "component", "cell.p", "cell.b"))
    return stored(links.unionByName(compare_groups(dealt, percent)))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text: str = "text",
    group_shingles: int = GROUP_SHINGLES,
) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``shingle_words``-word shingles
    have a Jaccard similarity of at least ``percent`` (80 or more).  The
    component id is the smallest id reachable over links, and the document
    with that id is kept.  NULL texts and texts without words are linked with
    nothing.  Rows that repeat an id belong together.
    """
    if percent < 80:
        raise ValueError("bands and sketches are set for similarities of 80 percent or more")
    kind = docs.schema[id_column].dataType
    described = stored(describe(docs, shingle_words, id_column, text))
    keys = described.where("set_key is not null")
    sets = stored(keys.groupBy("set_key").agg(F.min("id").alias("id"), F.first("bands").alias("bands")))
    buckets = sets.select("id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    edges = buckets.join(shared, "band").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    candidates = connected_components(edges)
    candidates = stored(candidates.unionByName(candidates.select(F.col("root").alias("node"), "root").distinct()))

    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        hashes = WordHashes()
        for component, key, value in found:
            shingles = shingle_set(bytes(value or b""), shingle_words, hashes)
            if len(shingles):
                yield component, key, shingles.tobytes(), odd_sketch(samples(shingles)).tobytes()

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    wanted = texts.join(candidates, F.col("id") == F.col("node")).select("root", "id", "text")
    full = stored(stream_rows(wanted, rows, "component long, id long, shingles binary, sketch binary"))
    roots = connected_components(find_links(full, percent, group_shingles))
    classes = sets.select("set_key", "id").join(roots, F.col("id") == F.col("node"), "left")
    classes = classes.select("set_key", F.coalesce("root", "id").alias("component_id"))
    result = described.select("id", "n_shingles", "set_key").join(classes, "set_key", "left")
    component = F.coalesce("component_id", "id")
    return result.select(F.col("id").cast(kind).alias(id_column), "n_shingles", component.cast(kind).alias("component_id"), (component == F.col("id")).alias("kept"))
