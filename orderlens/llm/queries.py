"""The operators applied to the tables of a folder: each function takes ``(spark, sf_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import licenses, mixing, near_dedup, packing, quality_model, quality_rules, sharding, suffix_dedup, toxicity, url_templates


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's counts and whether its histograms are close to a language's."""
    docs = documents(spark, sf_dir)
    return quality_rules.judge(docs, quality_rules.language_references(docs))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices in every document, with their labels."""
    found = licenses.scan(documents(spark, sf_dir))
    starts = F.transform("phrase_places", lambda place: place["start"])
    phrases = F.transform("phrase_places", lambda place: place["label"])
    notices = F.transform("notice_places", lambda place: place["label"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(phrases)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(phrases, notices)), ",").alias("labels"),
        F.col("coverage").alias("score"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, in training order."""
    return mixing.mix(documents(spark, sf_dir)).drop("uses")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of up to 4096 tokens."""
    return packing.pack(documents(spark, sf_dir), packing.default_tokenizer())


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL.

    A quality model learned from labelled documents tells good from bad pages
    by their visible text; doubtful ones are no examples.
    """
    model = quality_model.learn(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    scored = pages.select("page_id", "url", quality_model.quality_of(url_templates.visible_text(F.col("html")), model).alias("score"))
    bad = F.when(F.col("score") < 0.3, True).when(F.col("score") > 0.7, False)
    return url_templates.judge(scored.select("page_id", "url", bad.alias("bad")), bad="bad")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate component of every document, on four-word shingles."""
    return near_dedup.near_duplicates(documents(spark, sf_dir), shingle_words=4)


def repeated_text_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that repeat anywhere."""
    rows = suffix_dedup.remove_repeats(documents(spark, sf_dir))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return rows.select(
        "doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def _in_part(parts: int, part: int) -> Column:
    """Whether a checksum of the document's id falls in one of ``parts`` equal parts."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def _with_verdict(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out for evaluation."""
    held_out = _in_part(3, 1)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _with_verdict(toxicity.score_toxicity(documents(spark, sf_dir), labels, ~held_out), held_out)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out for evaluation."""
    held_out = _in_part(4, 2)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _with_verdict(quality_model.score_quality(documents(spark, sf_dir), labels, ~held_out), held_out)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document, in 16 shards of nearly equal bytes."""
    placed = sharding.shard(documents(spark, sf_dir), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
