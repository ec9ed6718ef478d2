"""Mix sources to target weights along a time-varying curriculum.

Each source's weight is a schedule over training time.  Its integral gives
the source's share of all tokens; inverting the cumulative demand gives every
document the time at which the source has been asked for that many tokens.
Sorting by that time yields the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.rows import stored

WORD = r"[^\x20\x09-\x0D]+"
#: (weight at the start, weight at the end) of training, dealt to the sources in order of name.
#: Their means are 5, 2 and 1: the first kind fades out, the last one fades in.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
#: No source is repeated more often than this.
MOST_REPEATS = 3
#: Documents in a step of the running sums.
STEP_ROWS = 4096


def count_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES) -> DataFrame:
    """Words to take from each source: (source, source_size) gains ``begin``, ``end`` and ``target``.

    The targets share all words by the integral of the schedules.  A target
    stops at ``MOST_REPEATS`` times its source's size, and the excess is shared
    again among the others: with the sources sorted by the level at which
    they stop, one running sum finds the common level.  Sources are ranked by
    code point, NULL last; there is one row per source.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedules)
    pairs = F.array(*(F.struct(F.lit(float(a)).alias("begin"), F.lit(float(b)).alias("end")) for a, b in schedules))
    ranked = sizes.select("source", "source_size", F.get(pairs, place).alias("plan"))
    ranked = ranked.select("source", "source_size", "plan.*", ((F.col("plan.begin") + F.col("plan.end")) / 2).alias("weight"))
    most = F.col("source_size") * F.lit(float(MOST_REPEATS))
    ranked = ranked.withColumn("most", most).withColumn("stops_at", most / F.col("weight"))
    order = Window.orderBy("stops_at", F.col("source").asc_nulls_last())
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    ranked = ranked.withColumn("level", level)
    common = F.min(F.when(F.col("stops_at") >= F.col("level"), F.struct("stops_at", "level"))).over(everyone)["level"]
    return ranked.select(
        "source", "source_size", "begin", "end", F.least(F.col("most"), common * F.col("weight")).alias("target")
    )


def training_time(demand: Column, begin: Column, end: Column) -> Column:
    """Time (0 to 1) at which a linear schedule has asked for the share ``demand`` of its integral."""
    a, slope = 2 * begin / (begin + end), 2 * (end - begin) / (begin + end)
    return F.when(slope == 0, demand).otherwise((F.sqrt(F.greatest(a * a + 2 * slope * demand, F.lit(0.0))) - a) / slope)


def mix(
    docs: DataFrame,
    schedules: Sequence[tuple[float, float]] = SCHEDULES,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How much of each document the mix takes, and when.

    One row per document: ``size`` in words, its source's ``source_size`` and
    ``target``, ``taken`` (words, repeats counted) and ``uses``, an array of
    (position, words) with one entry per use.  Every source is used in a fixed
    pseudo-random order, in full as often as its target allows; of the last
    round the mix takes documents until the target is met, the last one in
    part.  Documents without words have no uses, even if their source has no
    others.  Repeated rows are used one by one.  Rows come sorted by the
    position of their first use.
    """
    key = F.xxhash64(F.col(id_column).cast("string"))
    table = stored(docs.select(F.col(id_column).alias("id"), F.col(source).alias("source"), count_words(text).alias("size"), key.alias("key")))
    targets = stored(source_targets(table.groupBy("source").agg(F.sum("size").alias("source_size")), schedules))
    steps = max(1, table.count() // STEP_ROWS)
    table = table.withColumn("step", F.floor((F.shiftright("key", 32) + F.lit(1 << 31)) * F.lit(steps) / F.lit(1 << 32)))
    sums = table.groupBy("source", "step").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source", "step", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("earlier"))
    sums = sums.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select("s.*", "source_size", "begin", "end", "target")
    within = Window.partitionBy("source", "step").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    table = table.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    on = F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.step") == F.col("s.step"))
    rows = table.alias("d").join(sums.alias("s"), on).select(
        "d.id", "d.size", "source_size", "target", "begin", "end", (F.col("earlier") + F.col("within")).alias("start")
    )
    total = F.round("target").cast("long")

    def use(n: Column) -> Column:
        words = F.least(F.col("size"), F.greatest(total - n * F.col("source_size") - F.col("start"), F.lit(0)))
        demand = F.try_divide(n * F.col("source_size") + F.col("start") + words / 2, total)
        return F.struct(training_time(demand, F.col("begin"), F.col("end")).alias("position"), words.alias("words"))

    uses = F.transform(F.sequence(F.lit(0), F.lit(MOST_REPEATS)), use)
    rows = rows.withColumn("uses", F.filter(uses, lambda use: use["words"] > 0))
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda total_so_far, use: total_so_far + use["words"])
    return rows.select(
        F.col("id").alias(id_column), "size", "source_size", "target", taken.alias("taken"), "uses"
    ).orderBy(F.get("uses", F.lit(0))["position"], id_column)


def training_order(docs: DataFrame, mixed: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents as the mix uses them, in training order: one row per use, partial uses cut after their last word."""
    uses = mixed.where(F.size("uses") > 0).groupBy(F.col(id_column).alias("_id")).agg(F.first(F.struct("size", "uses")).alias("_use"))
    uses = uses.select("_id", F.col("_use.size").alias("_size"), F.explode("_use.uses").alias("_use"))
    rows = docs.join(uses, F.col(id_column) == F.col("_id"))
    cut = F.array_join(F.slice(F.regexp_extract_all(F.col(text), F.lit(f"({WORD})"), F.lit(1)), 1, F.col("_use.words").cast("int")), " ")
    used = F.when(F.col("_use.words") < F.col("_size"), cut).otherwise(F.col(text))
    return rows.orderBy("_use.position", "_id").select(*(used.alias(c) if c == text else F.col(c) for c in docs.columns))
