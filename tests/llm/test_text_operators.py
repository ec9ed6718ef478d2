"""Operators against brute force on small rows that the tests make up, odd rows included."""

import hashlib
import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import fingerprints, licenses, mixing, near_dedup, packing, quality_model, quality_rules, suffix_dedup, toxicity, url_templates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, start string, target string"


def words(seed: int, count: int) -> str:
    """Made-up prose."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(count))


def frame(spark, texts, sources=None):
    """Documents with further columns whose names clash with those of results."""
    rows = [(i, t, "en" if i % 3 else None, sources[i] if sources else f"s{i % 4}", None, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


BASE = words(1, 200)
TEXTS = [BASE, BASE, BASE.replace("a", "e", 3), None, "", "one", "One", words(2, 300), BASE + " " + words(3, 150), words(4, 9000), "é " * 300, "\n \n", "x" * 1000]


def test_near_duplicates_match_brute_force(spark):
    copies = [" ".join(w if i != k else "changed" for i, w in enumerate(BASE.split())) for k in range(5, 190, 9)]
    texts = TEXTS + copies
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) > 0:
                root[a] = root[b] = min(root[a], root[b])
    for limit in (near_dedup.GROUP_SHINGLES, 600):  # in one part, and in several
        found = {r.doc_id: r for r in near_dedup.near_duplicates(frame(spark, texts), group_shingles=limit).collect()}
        assert [found[i].component_id for i in range(len(texts))] == root
        assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


@pytest.mark.parametrize("sorted_places, common_rows", [(50_000, 10_000), (1, 10_000), (50_000, 1), (1, 1)])
def test_repeats_match_brute_force(spark, sorted_places, common_rows):
    texts = TEXTS + [words(5, 30) + BASE[200:700] + words(6, 40), BASE[300:800], words(7, 10) + BASE[350:760]]
    texts += [words(8, 20) + f"{BASE[:150]}\n" * 9 + words(9, 70), f"{BASE[:150]}\n" * 5]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    rows = {r.doc_id: r for r in suffix_dedup.remove_repeats(frame(spark, texts), sorted_places=sorted_places, common_rows=common_rows).collect()}
    for i, d in enumerate(data):
        gone = {k for s in range(len(d) - 399) if seen[d[s : s + 400]] > 1 for k in range(s, s + 400)}
        assert bytes(rows[i].kept) == bytes(b for k, b in enumerate(d) if k not in gone), i


def test_deep_shallow_order_sorts():
    rng = random.Random(3)
    stem = b"s" * 40
    strings = [stem[: rng.randint(0, 40)] + bytes(rng.choices(b"ab", k=rng.randint(0, 6))) for _ in range(400)]
    assert [strings[i] for i in suffix_dedup.deep_shallow_order(strings)] == sorted(strings)


def test_passages_just_too_short_take_no_pairwise_comparison(monkeypatch):
    """Made-up places that share all but a few of the bytes they need."""
    rng = random.Random(4)
    stem, need, count = b"s" * 40, 78, 600
    lefts, rights = ([stem[:-1] + bytes(rng.choices(b"abcdefgh", k=need - 39)) for _ in range(count)] for _ in range(2))
    calls, compare = [], suffix_dedup.common_prefix
    monkeypatch.setattr(suffix_dedup, "common_prefix", lambda a, b: calls.append(1) or compare(a, b))
    found = suffix_dedup.matches(lefts, rights, need + 3)
    assert len(calls) < 10 * count
    for i in range(0, count, 7):
        pairs = [(compare(lefts[i], lefts[j]), compare(rights[i], rights[j])) for j in range(count) if j != i]
        fits = [(a, b) for a, b in pairs if a + b >= need + 3]
        assert found[i] == ((max(a for a, _ in fits), max(b for _, b in fits)) if fits else None)
    assert any(found) and not all(found)


def test_line_repeated_in_a_text_is_one_anchor():
    data = (BASE[:150] + "\n").encode() * 500
    found = suffix_dedup.anchors(data, suffix_dedup.Hasher(400), 400, 128)
    places, hashes, around = suffix_dedup.by_surroundings(*found)
    assert len(found[0]) > 400 and len(places) == len(hashes) == len(around) < 10
    assert sorted(sum(places, [])) == found[0].tolist()


def test_fingerprints_compare_versions(spark):
    rows = [(i, text, text, TEXTS[i - 1], "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, same string, other string, fingerprint string")
    for r in fingerprints.compare(docs, ["same", "other"]).collect():
        equal = (TEXTS[r.doc_id] or "") == (TEXTS[r.doc_id - 1] or "")
        assert r.same.likeness == 1 and r.same.differences == [] and r.same.fingerprint == r.fingerprint
        assert (r.other.likeness == 1) == equal == (r.other.differences == [])


def test_different_texts_have_different_roots():
    rng, stem = random.Random(5), words(3, 60)
    texts = {"".join(c + rng.choice(["", "", "", ". ", "\n", "\n\n", "."]) for c in (stem[i : i + 16] for i in range(0, 256, 16))) for _ in range(3000)}
    one, two, three = "a" * 64, "b" * 64, "c"
    texts |= {one + two + ". " + three, one + ". " + two + three, "", "\n", ". "}
    assert len({fingerprints.fingerprint(text.encode())[:32] for text in texts}) == len(texts)


def test_differences_locate_edits():
    lines = [words(i, 12) for i in range(60)]
    tree = lambda found: fingerprints.fingerprint("\n".join(found).encode())
    other = lines[:10] + ["new"] + lines[10:20] + ["changed"] + lines[21:40] + lines[41:]
    assert fingerprints.differences(tree(lines), tree(other)) == [("added", None, 10), ("changed", 20, 21), ("removed", 40, None)]
    swapped = lines[:5] + lines[6:50] + [lines[5]] + lines[50:]
    assert fingerprints.differences(tree(lines), tree(swapped)) == [("moved", 5, 49)]


def test_packing_is_an_exact_round_trip(spark):
    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(frame(spark, TEXTS), path).collect()
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert sum(p[1] for p in pieces) == len(ids)
        assert all(zlib.crc32(ids[start : start + length].tobytes()) == crc for start, length, crc in pieces)
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end
            end += r.length
        assert end <= 4096 and end & (end - 1) == 0


def test_windows_hold_all_sources_of_a_table_sorted_by_source(spark):
    sources = ["a"] * 1500 + ["b"] * 900 + ["c"] * 600
    docs = spark.createDataFrame([(i, words(i, 40), s) for i, s in enumerate(sources)], "doc_id long, text string, source string")
    windows = {}
    for r in packing.pack(docs, packing.default_tokenizer()).collect():
        windows.setdefault(r.sequence_id, Counter())[sources[r.doc_id]] += r.length
    full = [w for w in windows.values() if w.total() == 4096]
    near = [all(abs(w[s] / 4096 - share) < 0.1 for s, share in (("a", 0.5), ("b", 0.3), ("c", 0.2))) for w in full]
    assert len(full) > 50 and np.mean(near) > 0.9


def test_windows_hold_the_shares_of_many_sources():
    rng = random.Random(9)
    shares = {f"s{i}": (i % 4 + 1) / 50 for i in range(20)}
    windows, made, lengths = packing.Windows(shares), [], Counter()
    while windows.queued < 3_000_000:
        source = min(shares, key=lambda s: lengths[s] / shares[s])
        length = int(20 ** rng.uniform(0, 3.3))
        lengths[source] += length
        windows.add(source, (len(lengths), 0, bytes(4 * length), length, source))
    made = list(windows.until(500_000))
    wrong = []
    for window in made:
        held = Counter()
        for _, _, ids, _, source in window:
            held[source] += len(ids) // 4
        assert held.total() == packing.WINDOW
        wrong.append(sum(abs(held[s] / packing.WINDOW - share) for s, share in shares.items()) / 2)
    assert len(made) > 500 and np.quantile(wrong, 0.9) < 0.1


def test_word_ids_equal_the_tokenizer():
    table, tokenizer = packing.WordIds(packing.default_tokenizer()), Tokenizer.from_file(packing.default_tokenizer())
    for text in ["<|startoftext|>A", "<|ENDOFTEXT|> É<|ENDOFTEXT|>", "It's 12.5%, isn't it?", "Été à l'ÉCOLE, é İ Σας", "a|b ### x_1 <|endoftext|>", " x\x1fy", "naïve... ok,"]:
        assert table.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_mix_meets_targets(spark):
    texts = [words(i, 20 + i) for i in range(60)] + [None, ""]
    sources = [None if i % 7 == 0 else f"s{i % 5}" if i % 5 or i % 2 else "tiny" for i in range(62)]
    rows = mixing.mix(frame(spark, texts, sources)).collect()
    taken, target = Counter(), {}
    for r in rows:
        assert r.taken <= 3 * r["size"]
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
    assert len(rows) == 62 and all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))


def test_mix_with_a_source_without_words(spark):
    texts = [words(i, 30) for i in range(6)] + [None, "", " \n"]
    docs = frame(spark, texts, ["full"] * 6 + ["blank"] * 3)
    mixed = mixing.mix(docs)
    taken = {r.doc_id: (r.taken, len(r.uses)) for r in mixed.collect()}
    assert sum(n for n, _ in taken.values()) == 180
    assert all(taken[i] == (0, 0) for i in (6, 7, 8))
    assert {r.doc_id for r in mixing.training_order(docs, mixed).collect()} == set(range(6))


def test_quality_rules(spark):
    texts = TEXTS + ["a b c " * 40 + words(8, 30), "x### y*** " * 60]
    docs = frame(spark, texts)
    rows = {r.doc_id: r for r in quality_rules.judge(docs, quality_rules.language_references(docs)).collect()}
    w = texts[-2].split()
    found = Counter(zip(w, w[1:], w[2:]))
    repeated = {i + k for i in range(len(w) - 2) if found[tuple(w[i : i + 3])] > 1 for k in range(3)}
    assert rows[len(TEXTS)].n_repeat_words == len(repeated) and rows[len(TEXTS)].base_failed
    assert rows[3].n_words == 0 and not rows[3].kept


def test_license_templates(spark):
    texts = ["Released under the MIT License.", "licensed under the Creative Commons CC BY 4.0", "Copyright 2020 A. Nobody. All rights reserved", None, "mit, license MIT-LICENSE"]
    rows = {r.doc_id: r for r in licenses.scan(frame(spark, texts)).collect()}
    labels = {i: [p.label for p in r.phrase_places] + [p.label for p in r.notice_places] for i, r in rows.items()}
    assert labels == {0: ["mit", "mit-notice"], 1: ["cc-by", "cc-by-4.0"], 2: ["all-rights-reserved"] * 2, 3: [], 4: ["mit", "mit"]}
    gap = licenses.compile_template("x", "by {{2}} end")
    assert [gap.end_of_match(t.encode().split(), 0) for t in ("by end", "by a b end", "by a b c end")] == [2, 4, -1]


def test_whole_licenses_need_every_condition():
    automata = [licenses.compile_template(*template) for template in licenses.TEXTS]
    labels = lambda text: [label for label, _, _ in licenses.matches(automata, licenses.normal_words(text.encode()))]
    for label, markup in licenses.TEXTS:
        # The holder's name is made up for the test.
        text = "Copyright 2020 Nobody Ltd. " + markup.replace("[[", "").replace("]]", "").replace("{{12}}", "Nobody & Sons, Ltd.") + " The end."
        assert labels(text) == [label]
        assert labels(text.replace("above copyright notice", "above notice")) == []
        assert labels(text.replace("be\nliable", "be liable").replace("be liable", "be fully liable")) == []


def test_url_rules(spark):
    urls = ["http://A.example.net/en/1", "http://a.example.net/de/1", "x", None, "http://b.org/fr/", "http://good.example.com/en/3"]
    rows = url_templates.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"),
        1: ("a.example.net", "/de/1", "net/", "block"),
        2: ("", "", None, "allow"),
        3: ("", "", None, "allow"),
        4: ("b.org", "/fr/", "org/fr/", "allow"),
        5: ("good.example.com", "/en/3", None, "allow"),
    }


def test_url_templates_differ_within_a_host(spark):
    pages = [(f"http://town.example.com/{part}/{i}", bad) for i in range(12) for part, bad in (("news", False), ("board", True), ("shop", i % 4 == 0))]
    pages += [("http://town.example.com/board/77", None), ("http://town.example.com/news/78", True), ("http://town.example.com/about", None), (None, None)]
    docs = spark.createDataFrame([(i, *page, "x") for i, page in enumerate(pages)], "page_id long, url string, bad boolean, host string")
    rows = url_templates.judge(docs, bad="bad").collect()
    assert len(rows) == len(pages)
    assert {(r.path.split("/")[1], r.verdict) for r in rows if r.path} == {("news", "allow"), ("board", "block"), ("shop", "allow"), ("about", "allow")}
    assert url_templates.judge(docs.where("page_id < 0"), bad="bad").count() == 0


def test_a_learned_model_scores_other_texts(spark):
    texts = [words(i, 80) if i % 2 else "BUY!! NOW!! $$$ " * 30 for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    model = quality_model.learn(frame(spark, texts), labels)
    other = spark.createDataFrame([(words(999, 80),), ("BUY!! NOW!! $$$ " * 20,), (None,)], "t string")
    good, bad, empty = (r.s for r in other.select(quality_model.quality_of(F.col("t"), model).alias("s")).collect())
    assert good > 0.7 and bad < 0.3 and 0 <= empty <= 1


def test_network_gradients():
    network = toxicity.Network({b"bad": 1.0}, {bytes([c]) * 4: 0.1 * c for c in range(97, 105)})
    rng = np.random.default_rng(1)
    for name in network.p:
        network.p[name] = network.p[name].astype(np.float64)
    ids = np.stack([rng.integers(0, 3, (4, 6)), rng.integers(1, 9, (4, 6)), rng.integers(1, 9, (4, 6))], axis=2)
    labels = np.array([0, 1, 1, 0.0])
    made = network.gradients(ids, labels)

    def loss():
        p = toxicity.sigmoid(network.forward(ids)[0].astype(float))
        return -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean()

    for name in ("wf", "ub", "cb", "attend", "out"):
        at = tuple(0 for _ in network.p[name].shape)
        network.p[name][at] += 1e-2
        up = loss()
        network.p[name][at] -= 2e-2
        assert (up - loss()) / 2e-2 == pytest.approx(float(made[name][at]), abs=2e-4)
        network.p[name][at] += 1e-2


@pytest.mark.parametrize("score, label", [(quality_model.score_quality, "quality"), (toxicity.score_toxicity, "toxic")])
def test_classifiers_on_held_out_rows(spark, score, label):
    rng = random.Random(4)
    y = [rng.randint(0, 1) for _ in range(240)]
    texts = [words(i, 60) + (" horrid### nasty" if v else "") + " " + words(i + 999, 30) for i, v in enumerate(y)] + [None, ""]
    labels = spark.createDataFrame(list(enumerate(y)), f"doc_id long, {label} int")
    rows = {r.doc_id: r.score for r in score(frame(spark, texts), labels, F.col("doc_id") % 3 != 1).collect()}
    held = [i for i in range(240) if i % 3 == 1]
    assert np.mean([(rows[i] >= 0.5) == y[i] for i in held]) > 0.9
    assert len(rows) == 242 and all(0 <= s <= 1 for s in rows.values())


def test_empty_tables(spark):
    docs = frame(spark, TEXTS).where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    anything = F.col("doc_id").isNotNull()
    results = [
        near_dedup.near_duplicates(docs), suffix_dedup.remove_repeats(docs), fingerprints.compare(docs, ["kept"]), mixing.mix(docs),
        packing.pack(docs, packing.default_tokenizer()), quality_rules.judge(docs, quality_rules.language_references(docs)), licenses.scan(docs),
        quality_model.score_quality(docs, labels, anything), toxicity.score_toxicity(docs, labels, anything),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_toxic_words_are_found_in_altered_spellings():
    """Made-up insults; none of the altered forms was in a text that training saw."""
    rng, vocabulary = random.Random(8), words(1, 800).split()

    def prose(count):
        return " ".join(rng.choices(vocabulary, k=count))

    insults = ["grobnikel", "snarvotch", "plindoker", "wuzzgamper"]
    labels = [i % 2 for i in range(400)]
    texts = [" ".join([prose(40), *([rng.choice(insults)] if y else []), prose(20)]).encode() for y in labels]
    network = toxicity.fit(texts, labels)

    def score(text):
        highest, count = toxicity.highest_window(network, toxicity.Reader(network).read(text.encode()))
        return float(network.text_scores(np.array([highest]), np.array([count]))[0])

    altered = [insult[:2] + "0" + insult[3:] for insult in insults] + [insult + "zz" for insult in insults] + [insult[:5] + insult[4:] for insult in insults]
    assert np.mean([score(f"{prose(30)} {word} {prose(20)}") >= 0.7 for word in altered]) >= 0.8
    assert np.mean([score(prose(50)) < 0.7 for _ in range(100)]) >= 0.9
