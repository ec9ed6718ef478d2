"""The corpus pipeline on a small table that the test makes up, odd rows included."""

import random
from collections import Counter

import corpus_pipeline
from orderlens.llm.quality_rules import COMMON_WORDS

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, count: int = 160) -> str:
    """Made-up text with the usual share of common words."""
    rng = random.Random(seed)
    rare = lambda: "".join(rng.choice("aeioulnrst") for _ in range(rng.randint(3, 9)))
    return " ".join(rng.choice(COMMON_WORDS["en"]) if rng.random() < 0.4 else rare() for _ in range(count))


def test_stages_keep_clean_documents_and_drop_the_rest(spark, scratch):
    shared = prose(999, 55)
    texts = {i: prose(i) for i in range(30)}
    texts |= {30: prose(3), 31: prose(4) + " end", 32: "too short", 33: None, 34: "", 35: "x### y*** " * 60}
    texts |= {36: prose(36) + " " + shared, 37: shared + " " + prose(37)}
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()]
    rows.append(rows[5])  # a repeated row
    folder = str(scratch / "corpus")
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")

    docs = stage_result = spark.read.parquet(f"{folder}/documents.parquet")
    seen = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage_result = stage(spark, stage_result, folder)
        assert stage_result.columns == docs.columns, name
        stage_result.write.parquet(f"{folder}/{name}")
        stage_result = spark.read.parquet(f"{folder}/{name}")
        seen.append({row.doc_id: row.text for row in stage_result.collect()})
        if name != "quality rules":
            assert stage_result.count() == len(seen[-1])
    good, single, cut = seen
    assert set(good) == set(range(32)) | {36, 37}
    assert set(single) == set(range(30)) | {36, 37}
    assert all(cut[i] == texts[i] for i in range(30))
    assert all(shared not in cut[i] and len(cut[i]) >= len(prose(i)) - 2 for i in (36, 37))

    pieces = corpus_pipeline.run(spark, folder).collect()
    filled = Counter()
    for piece in pieces:
        filled[piece.sequence_id] += piece.length
    assert pieces and all(n <= 4096 and n & (n - 1) == 0 for n in filled.values())


def test_rows_without_an_id_and_with_a_shared_id(spark, scratch):
    passage = prose(7, 60)
    rows = [(None, prose(1) + " " + passage, "a"), (5, prose(2), "b"), (5, passage + " " + prose(3), "b"), (6, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    found = sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
    assert len(found) == 3 and (5, prose(2)) in found
    assert all(passage not in text and len(text) > 500 for _, text in found)


def test_empty_collection(spark, scratch):
    folder = str(scratch / "no_documents")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
