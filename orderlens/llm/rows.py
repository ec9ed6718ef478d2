"""Helpers shared by the text operators: reading columns, streaming rows, stored steps."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from orderlens.session import checkpoint_dir

#: Rows turned into Python objects at a time, and rows in an output batch.
READ_ROWS, WRITE_ROWS = 256, 4096


def release_memory() -> None:
    """Give freed memory back to the system: worker processes wait for further tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def stream_rows(df: DataFrame, rows: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``rows`` to the rows of each partition, as tuples in column order.

    Rows are read and written in small Arrow batches, so a task holds a few
    texts at a time whatever the size of its partition.
    """
    parsed: StructType = _parse_datatype_string(schema)
    target = to_arrow_schema(parsed)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, READ_ROWS):
                part = batch.slice(start, READ_ROWS)
                yield from zip(*(column.to_pylist() for column in part.columns))

    def write(made: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(zip(*made), target)], schema=target
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: list[tuple] = []
        for row in rows(read(batches)):
            made.append(row)
            if len(made) >= WRITE_ROWS:
                yield write(made)
                made = []
        if made:
            yield write(made)
        release_memory()

    return df.mapInArrow(run, parsed)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    Later steps read the files, so a lost executor costs no recomputation of
    what came before.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` in the given order with ``place``, each row's number from 0.

    Rows are sorted by range and stored, so that partitions are fixed, and are
    numbered within them; one row per partition meets in one task.
    """
    marked = stored(df.orderBy(*order)).withColumn("_at", F.monotonically_increasing_id())
    part = F.shiftright("_at", 33)
    counts = marked.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    placed = marked.join(F.broadcast(offsets), part == F.col("_part"))
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn("place", place).drop("_at", "_part", "_before")
