"""Readers for the eight source tables: Parquet folders, catalog tables, JDBC.

Every reader applies the declared schema (no inference) and returns lazy
DataFrames, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.schemas import SPECS, TABLE_NAMES, TableSpec


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns of ``spec`` with their declared types.

    Column names are matched case-insensitively and lower-cased; a column the
    input lacks becomes a typed NULL.  Casts follow the session's ANSI setting,
    so text that is not a valid value raises instead of silently turning NULL.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for fld in spec.schema.fields:
        src = by_lower.get(fld.name)
        if src is None:
            cols.append(F.lit(None).cast(fld.dataType).alias(fld.name))
        elif df.schema[src].dataType == fld.dataType:
            cols.append(F.col(f"`{src}`").alias(fld.name))
        else:
            cols.append(F.col(f"`{src}`").cast(fld.dataType).alias(fld.name))
    return df.select(*cols)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name (a database may report upper-case names)."""
    return df.toDF(*[c.lower() for c in df.columns])


def coerce_dates(df: DataFrame, columns: Iterable[str] = ("order_date", "shipped_date", "hire_date")) -> DataFrame:
    """Turn the listed date columns into ``date``, skipping columns that are absent."""
    present = {c: F.to_date(F.col(c)) for c in columns if c in df.columns}
    return df.withColumns(present) if present else df


class SourceTables:
    """The eight order-management tables as typed DataFrames, keyed by table name.

    Tables given as frames are used as they are; tables given by a loader are
    opened on first use, so a query never touches a table it does not read.
    """

    def __init__(
        self,
        frames: dict[str, DataFrame] | None = None,
        loaders: dict[str, Callable[[], DataFrame]] | None = None,
    ):
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._loaders: dict[str, Callable[[], DataFrame]] = dict(loaders or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in self._loaders:
                raise KeyError(name)
            self._frames[name] = self._loaders[name]()
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError:
            raise AttributeError(name) from None

    def __contains__(self, name: str) -> bool:
        return name in self._frames or name in self._loaders

    @property
    def names(self) -> list[str]:
        return list(dict.fromkeys([*self._frames, *self._loaders]))

    @property
    def frames(self) -> dict[str, DataFrame]:
        """Every table, opening the ones not opened yet."""
        return {name: self[name] for name in self.names}

    def items(self):
        return self.frames.items()

    def replace(self, **frames: DataFrame) -> SourceTables:
        """A copy with some tables swapped, e.g. for fault injection or streams."""
        return SourceTables({**self._frames, **frames}, {k: v for k, v in self._loaders.items() if k not in frames})


def read_parquet_tables(
    spark: SparkSession, folder: str, names: Iterable[str] = TABLE_NAMES
) -> SourceTables:
    """The tables ``<folder>/<name>.parquet`` with their declared schemas, opened on first use.

    The path may be a single Parquet file or a folder of part files.
    """
    folder = folder.rstrip("/")

    def loader(name: str) -> Callable[[], DataFrame]:
        return lambda: spark.read.schema(SPECS[name].schema).parquet(f"{folder}/{name}.parquet")

    return SourceTables(loaders={name: loader(name) for name in names})


def read_catalog_tables(
    spark: SparkSession, database: str, names: Iterable[str] = TABLE_NAMES
) -> SourceTables:
    """The tables of a Spark database (for example migrated targets), opened on first use."""

    def loader(name: str) -> Callable[[], DataFrame]:
        return lambda: conform(spark.table(f"{database}.{name}"), SPECS[name])

    return SourceTables(loaders={name: loader(name) for name in names})


@dataclass(frozen=True)
class JdbcSource:
    """Connection settings for a relational source database.

    ``properties`` carries driver, user and password.  ``num_partitions``
    splits each table with an integral key into that many parallel range
    slices; the bounds are read from the table with one small query.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    schema_prefix: str = ""
    num_partitions: int = 8
    fetch_size: int = 10_000

    def table_ref(self, name: str) -> str:
        return f"{self.schema_prefix}.{name}" if self.schema_prefix else name


def jdbc_options(source: JdbcSource, **wanted: object) -> dict[str, str]:
    """The options of one read: the connection's, and either ``query`` or ``dbtable``."""
    if ("query" in wanted) == ("dbtable" in wanted):
        raise ValueError("a read names either a query or a table")
    options = {"url": source.url, "fetchsize": source.fetch_size, **source.properties, **wanted}
    return {name: str(value) for name, value in options.items()}


def letter_slices(column: str, count: int) -> list[str]:
    """Predicates that split a text key by first letter; together they hold for every row once."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    cuts = sorted({letters[i * len(letters) // count] for i in range(1, min(count, len(letters)))})
    if not cuts:
        return [f"{column} IS NULL OR {column} IS NOT NULL"]
    inner = [f"{column} >= '{low}' AND {column} < '{high}'" for low, high in zip(cuts, cuts[1:])]
    return [f"{column} IS NULL OR {column} < '{cuts[0]}'", *inner, f"{column} >= '{cuts[-1]}'"]


def read_jdbc_table(spark: SparkSession, source: JdbcSource, spec: TableSpec) -> DataFrame:
    """Read one table from a database in parallel slices of its key.

    Only the declared columns are selected.  The bounds of a numeric key come
    from an aggregate pushed to the database; customers, whose key is text,
    are sliced by first letter.  Each slice is one query.
    """

    def load(**wanted: object) -> DataFrame:
        return spark.read.format("jdbc").options(**jdbc_options(source, **wanted)).load()

    table = source.table_ref(spec.name)
    rows = f"(SELECT {', '.join(spec.columns)} FROM {table}) src"
    key = spec.partition_column
    if spec.name == "customers" and source.num_partitions > 1:
        properties = {"fetchsize": str(source.fetch_size), **source.properties}
        df = spark.read.jdbc(source.url, rows, predicates=letter_slices("customer_id", source.num_partitions), properties=properties)
        return conform(normalize_columns(df), spec)
    if key and source.num_partitions > 1:
        bounds = load(query=f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}").first()
        if bounds is not None and bounds[0] is not None and bounds[1] > bounds[0]:
            slices = {"partitionColumn": key, "lowerBound": int(bounds[0]), "upperBound": int(bounds[1]) + 1}
            return conform(normalize_columns(load(dbtable=rows, numPartitions=source.num_partitions, **slices)), spec)
    return conform(normalize_columns(load(dbtable=rows)), spec)


def read_jdbc_tables(
    spark: SparkSession, source: JdbcSource, names: Iterable[str] = TABLE_NAMES
) -> SourceTables:
    """The listed tables of a database, each read in parallel slices when first used."""

    def loader(name: str) -> Callable[[], DataFrame]:
        return lambda: read_jdbc_table(spark, source, SPECS[name])

    return SourceTables(loaders={name: loader(name) for name in names})
