"""Deal a collection into shards of nearly equal size by histogram sort.

Documents are ordered by a key made of a hash of their text and one of their
id, so equal texts lie together, and a large group of them can still be cut.
The borders between parts are found without sorting: every round counts the
exact number of bytes below some candidate keys, and draws new candidates from
between the two that enclose a border, until each border is as close as asked
or no other document could be.  Then the rows are exchanged once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.rows import stored

#: A border may be off by this part of the bytes of an exchanged part.
TOLERANCE = 0.005
#: Candidates drawn for a border in a round.
CANDIDATES = 12
KEY = "S16"


def keys_of(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Two 64-bit numbers a row as one string of 16 bytes, which sorts like the pair."""
    pair = np.empty((len(high), 2), ">u8")
    pair[:, 0], pair[:, 1] = high.view(np.uint64), low.view(np.uint64)
    return pair.view(KEY).ravel()


def _numbers(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    high, low, size = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
    return keys_of(high, low), size


def count_below(keyed: DataFrame, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes below each candidate key, and bytes between it and the next one, its own rows left out.

    Each task adds up its rows by the interval they fall into; one row per
    interval reaches the caller.
    """
    count = len(candidates) + 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, between = np.zeros(count), np.zeros(count)
        for batch in batches:
            keys, sizes = _numbers(batch)
            place = np.searchsorted(candidates, keys, "right")
            sums += np.bincount(place, sizes, count)
            between += np.bincount(place, np.where(candidates[np.maximum(place - 1, 0)] != keys, sizes, 0), count)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(n[used].astype(np.int64)) for n in (sums, between))], ["at", "bytes", "between"])

    found = keyed.mapInArrow(rows, "at long, bytes long, between long").groupBy("at").agg(F.sum("bytes").alias("bytes"), F.sum("between").alias("between"))
    sums, between = np.zeros(count, np.int64), np.zeros(count, np.int64)
    for row in found.collect():
        sums[row.at], between[row.at] = row.bytes, row.between
    return np.cumsum(sums)[:-1], between[1:]


def draw(keyed: DataFrame, low: np.ndarray, high: np.ndarray, rates: np.ndarray, seed: int) -> np.ndarray:
    """Keys of rows drawn from disjoint intervals (``low`` to ``high``, both left out), more likely the larger they are.

    ``rates`` holds the number of draws per byte, chosen so that each interval yields about as many as it needs.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes = _numbers(batch)
            place = np.searchsorted(low, keys, "right") - 1
            inside = (place >= 0) & (keys > low[place]) & (keys < high[place])
            # A key's own bytes decide, so that a task that is repeated draws the same.
            chance = keys.view(">u8").reshape(-1, 2) @ np.array([0x9E3779B97F4A7C15, 2 * seed + 1], np.uint64)
            chance = ((chance ^ (chance >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(11)) / 2.0**53
            taken = keys[inside & (chance < sizes * rates[place])]
            yield pa.RecordBatch.from_arrays([pa.array(taken.view(">u8")[i::2].astype(np.uint64).view(np.int64)) for i in (0, 1)], ["high", "low"])

    found = keyed.mapInArrow(rows, "high long, low long").toPandas()
    return np.unique(keys_of(found["high"].to_numpy(np.int64), found["low"].to_numpy(np.int64)))


def find_borders(keyed: DataFrame, parts: int, tolerance: float = TOLERANCE) -> np.ndarray:
    """The first keys of all parts but the first, so that the parts hold nearly equal bytes.

    ``keyed`` has two hashes and a size per row.  The number of candidates is
    bounded by that of the parts, whatever the number of rows.
    """
    total = keyed.agg(F.sum(keyed.columns[2])).first()[0] or 0
    wanted = total * np.arange(1, parts) / parts
    # What is known of each border: the closest keys around it, the bytes below them and between them.
    low, high = np.full(parts - 1, b"", KEY), np.full(parts - 1, b"\xff" * 16, KEY)
    below, above = np.zeros(parts - 1), np.full(parts - 1, float(total))
    between = above.copy()
    seed = 0
    while (open_ := (np.minimum(wanted - below, above - wanted) > tolerance * total / parts) & (between > 0)).any():
        starts, first, counts = np.unique(low[open_], return_index=True, return_counts=True)
        ends = high[open_][first]
        drawn = draw(keyed, starts, ends, CANDIDATES * counts / between[open_][first], seed)
        candidates = np.unique(np.concatenate([drawn, starts, ends]))
        bytes_below, bytes_between = count_below(keyed, candidates)
        at = np.searchsorted(bytes_below, wanted[open_], "right") - 1
        low[open_], high[open_] = candidates[at], candidates[at + 1]
        below[open_], above[open_], between[open_] = bytes_below[at], bytes_below[at + 1], bytes_between[at]
        seed += 1
    return np.sort(np.where(wanted - below <= above - wanted, low, high))


def place_of(high: Column, low: Column, borders: np.ndarray) -> Column:
    """Number of the part that a key belongs to."""

    @F.pandas_udf("int")
    def place(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, keys_of(a.to_numpy(np.int64), b.to_numpy(np.int64)), "right").astype(np.int32))

    return place(high, low)


def shard(docs: DataFrame, shards: int = 16, tolerance: float = TOLERANCE, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with its shard and its slot there.

    Columns: the id, ``size`` (UTF-8 bytes of the text and 1; NULL has no
    bytes), ``text_crc32``, ``shard`` (from 0), ``slot`` (from 0 without gaps)
    and ``document``, the whole row.  Shards hold nearly equal bytes.  Equal
    texts have neighbouring slots and share a shard unless a border has to cut
    their group.  Rows come in parts that follow
    ``spark.sql.shuffle.partitions``, several to a shard, so that no task
    takes a whole shard.
    """
    spark = docs.sparkSession
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    parts = shards * -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    rows = docs.select(
        F.col(id_column),
        (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.xxhash64(data).alias("_high"),
        F.xxhash64(F.col(id_column).cast("string"), F.lit(1)).alias("_low"),
        F.struct("*").alias("document"),
    )
    keyed = stored(rows.select("_high", "_low", "size"))
    borders = find_borders(keyed, parts, tolerance)
    part = place_of(F.col("_high"), F.col("_low"), borders)
    in_shard = Window.partitionBy(F.floor(F.col("_part") / (parts // shards))).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy(part.alias("_part")).count().select("_part", F.coalesce(F.sum("count").over(in_shard), F.lit(0)).alias("_start"))
    placed = rows.withColumn("_part", part).repartitionById(parts, F.col("_part"))
    number = F.row_number().over(Window.partitionBy("_part").orderBy("_high", "_low"))
    placed = placed.withColumn("_number", number).join(F.broadcast(starts), "_part", "left")  # one row per part
    number_of_shard = F.floor(F.col("_part") / (parts // shards)).cast("int")
    slot = F.col("_start") + F.col("_number") - 1
    return placed.select(id_column, "size", "text_crc32", number_of_shard.alias("shard"), slot.alias("slot"), "document")
