"""Turn a document collection into packed training sequences.

The stages run in order.  Each takes ``(spark, docs, sf_dir)``, and its result
is written as Parquet and read again as the next one's ``docs``.  All but the
last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import mixing, near_dedup, packing, quality_rules, suffix_dedup
from orderlens.session import new_run_id, work_dir


#: Bytes of a passage that is cut where it repeats, about 45 words, and of the strings by which repeats are found.
PASSAGE, ANCHOR = 240, 80


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or unlike every language."""
    return quality_rules.keep_good(docs, quality_rules.language_references(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of those that repeat its id and text.

    Rows without an id cannot be named by a group, so only equal ones go.
    """
    judged = near_dedup.near_duplicates(docs)
    return docs.join(judged.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def with_lengths(docs: DataFrame) -> DataFrame:
    """``n_chars``, where there is such a column, brought up to date after texts have changed."""
    return docs.withColumns({c: F.length("text").cast(docs.schema[c].dataType) for c in docs.columns if c == "n_chars"})


def remove_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that repeat anywhere; a character cut in two goes whole, and so does a document of which nothing is left."""
    return with_lengths(suffix_dedup.without_repeats(docs, length=PASSAGE, anchor=ANCHOR))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight asks for, in training order."""
    return with_lengths(mixing.training_order(docs, mixing.mix(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in token sequences, in training order."""
    return packing.pack(docs, packing.default_tokenizer(), in_order=True)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", remove_repeated_text),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    folder = f"{work_dir(spark)}/corpus/{new_run_id()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
