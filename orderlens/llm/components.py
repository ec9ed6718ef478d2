"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.rows import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``edges`` (``a``, ``b``) except the roots themselves.

    The root is the smallest node of a component.  Two steps alternate until
    nothing changes: every node's larger neighbours, then its smaller ones,
    are tied to the smallest node it knows.  Both keep components whole and
    flatten them to stars in a logarithmic number of rounds.  Each round is
    written to the shared checkpoint folder.
    """
    down = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        new = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not new[0] or new == state:
            return down.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            smallest.where("m < a").select("a", F.col("m").alias("b"))
        )
        large = large.distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = stored(small.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct())
