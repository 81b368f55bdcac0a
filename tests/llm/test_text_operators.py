"""The text operators against brute force on small made-up tables with odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.decontaminate import with_benchmark_overlap
from tripyard.llm.licenses import TEMPLATES, compile_template, license_notices, word_hashes
from tripyard.llm.mixture import leaf_budgets
from tripyard.llm.nearest import nearest_vectors
from tripyard.llm.repeated_bytes import _suffixes, without_repeated_bytes
from tripyard.llm.sentence_spans import without_repeated_spans
from tripyard.llm.simhash import keep_one_of_each_group, near_duplicates
from tripyard.llm.token_files import Codec, frequencies
from tripyard.llm.toxicity import toxicity, train_toxicity

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: random words, copies, near copies, shared passages, and odd rows."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(80)]

    def prose(n):
        return " ".join(w + rng.choice(["", "", ",", ".", "\n"]) for w in rng.choices(vocabulary, k=n))

    passage, out = prose(70), [prose(rng.randint(1, 200)) for _ in range(30)]
    out += [f"{prose(20)}.\n{passage}\n{prose(20)}" for _ in range(4)]
    return [*out, out[0], out[1], out[2] + " end", None, "", " \n", "x" * 120, "x" * 300, "a b", "A  b", passage]


@pytest.fixture(scope="module")
def documents(spark, texts):
    # The extra columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, _spans string, n_words int").repartition(3)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("block", [1_000_000, 40])
def test_benchmark_overlap_equals_a_search_for_every_window(spark, documents, texts, block):
    items = [(0, " ".join(WORD.findall(lower(texts[-1]))[5:40])), (1, "a b"), (2, None), (3, ""), (4, texts[3])]
    windows: dict[tuple, set] = {}
    for item, text in items:
        own = WORD.findall(lower(text))
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(str(item))
    found = with_benchmark_overlap(documents, spark.createDataFrame(items, "item_id long, text string"), "o", block_windows=block)
    for row in found.collect():
        own, hit, held = WORD.findall(lower(row.text)), set(), set()
        for window, names in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    held |= names
        assert row.o.n_words == len(own) and row.o["items"] == sorted(held)
        assert {i for span in row.o.hits for i in range(span.start, span.end)} == hit


def test_near_duplicates_equal_all_pairs(documents, texts):
    prints = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(own[i:i + 3]).encode(), 42) for i in range(max(1, len(own) - 2) if own else 0)]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    found = {r.doc_id: r for r in near_duplicates(documents).collect()}
    assert [found[i].fp % 2 ** 64 for i in range(len(texts))] == prints
    assert [found[i].component for i in range(len(texts))] == group
    assert sorted(r.doc_id for r in keep_one_of_each_group(documents).collect()) == sorted(set(group))


def check_repeated_bytes(documents):
    first: dict[bytes, int] = {}
    for row in sorted(without_repeated_bytes(documents, "k").collect(), key=lambda r: r.doc_id):
        data = (row.text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first.setdefault(data[i:i + 50], row.doc_id) < row.doc_id:
                gone[i:i + 50] = b"\1" * 50
        assert bytes(row.k.kept) == bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert (row.k.n_removed, row.k.n_spans) == (sum(gone), len(re.findall(b"\1+", bytes(gone))))


def test_repeated_bytes_equal_a_search_for_every_string(documents):
    check_repeated_bytes(documents)


def test_repeated_bytes_of_texts_that_go_on_repeating_themselves(spark):
    # Made-up texts: rules of one sign, repeated lines and syllables of every period around the threshold, between random letters.
    rng = random.Random(8)

    def letters(n):
        return "".join(rng.choices("abcdefgh", k=n))

    units = ["=", "-", "ab", "-----\n", *(letters(n) for n in (19, 20, 21, 30, 31, 32, 49, 50, 51, 80))]
    texts = [letters(rng.randrange(60)) + unit * rng.randint(2, 400 // len(unit) + 2) + letters(rng.randrange(60))
             + rng.choice(units) * rng.randint(1, 30) for unit in units * 5]
    check_repeated_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5))


def test_a_long_rule_of_one_sign_enters_as_a_few_rows():
    batch = pa.record_batch([pa.array([1, 2]), pa.array(["=" * 100_000, "x" + "ab" * 50_000]), pa.array([0, 0])], names=["doc", "text", "digest"])
    assert sum(found.num_rows for found in _suffixes(50, 20)([batch])) < 200


def test_sentence_spans_remove_a_shared_passage_once(documents, texts):
    kept = {r.doc_id: r.k for r in without_repeated_spans(documents, "k").collect()}
    assert kept[30].n_removed == 0 and all(kept[i].n_removed > 0 for i in (31, 32, 33))
    assert kept[texts.index(None)].text is None and kept[texts.index("")].text == ""


def test_sentence_spans_find_a_passage_without_punctuation_at_any_offset(spark):
    # Made-up words; the passage has no full stop or line break.
    rng = random.Random(9)
    passage = " ".join(f"p{rng.randrange(10**6)}" for _ in range(50))
    rows = [(i, " ".join([*(f"a{i}x{j}" for j in range(i)), passage, *(f"b{i}x{j}" for j in range(20 - i))])) for i in range(20)]
    kept = {r.doc_id: r.k for r in without_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    assert kept[0].text == rows[0][1]
    for i, text in rows[1:]:
        assert len(kept[i].text.split()) <= len(text.split()) - 30


def test_license_automata_accept_exact_wording_only(spark):
    # Made-up notices.
    rows = ["Released under the MIT License.", "Released under a MIT License.", None, "",
            "x Licensed under the Apache License, Version 2.0. All rights reserved"]
    found = spark.createDataFrame([(t,) for t in rows], "t string").select(license_notices(F.col("t")).alias("l")).collect()
    assert [r.l["labels"] for r in found] == [["mit"], [], [], [], ["apache", "apache-2.0", "reserved"]]
    assert found[4].l.first_word == found[4].l.last_word == 9 and found[0].l.score == 1


def test_a_licence_needs_every_mandatory_word():
    for label, texts in TEMPLATES.items():
        for template in texts:
            automaton = compile_template(template)
            for text in (re.sub(r"\[.*?\]|\{\d+\}", " ", template), re.sub(r"\{\d+\}", "acme", re.sub(r"[\[\]]", "", template))):
                own = word_hashes(text).tolist()
                assert automaton.longest(own) == len(own), label
            plain = word_hashes(re.sub(r"\[.*?\]|\{\d+\}", " ", template)).tolist()
            for at in range(2, len(plain)):
                assert automaton.longest([*plain[:at], 1, *plain[at + 1:]]) < len(plain) - 1, (label, at)


def test_a_changed_licence_is_not_accepted(spark):
    # A real licence's first sentence with a made-up restriction, and the whole licence.
    full = re.sub(r"\[.*?\]|\{\d+\}", "", TEMPLATES["mit"][1])
    rows = [full.replace("free of charge", "free of charge,").upper(), full[:200] + " except that commercial use is forbidden"]
    found = spark.createDataFrame([(t,) for t in rows], "t string").select(license_notices(F.col("t"))["labels"].alias("l")).collect()
    assert [r.l for r in found] == [["mit"], []]


def test_budgets_go_to_siblings_before_other_branches(spark):
    supply = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 100.0), ("b", "z", 100.0)], "p string, q string, supply double")
    budgets = {r.q: r.budget for r in leaf_budgets(supply, ["p", "q"], {("a",): 1.0}, budget=100, max_epochs=1).collect()}
    assert budgets == pytest.approx({"x": 10, "y": 40, "z": 50})


def test_token_codes_round_trip_from_any_place():
    ids = np.random.default_rng(1).zipf(1.4, 200_000) % 30_000
    codec = Codec(frequencies(np.bincount(ids)))
    coded = codec.encode(ids)
    assert (codec.decode(*coded, 0, len(ids)) == ids).all()
    assert (codec.decode(*coded, 150_001, 150_777) == ids[150_001:150_777]).all()


def test_nearest_vectors_rank_copies_by_id(spark):
    # Made-up vectors: copies, a zero, a null component and a null.
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, None), (6, [0.0, 1.0])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 1, 3)
    assert [(r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [(0, 1.0), (2, 1.0), (6, 0.0)]


def test_repeated_rows_and_stray_lengths_change_no_neighbours(spark):
    # Made-up vectors: one row eight times, and one vector of another length.
    rows = [(1, [1.0, 0.0])] * 8 + [(i, [1.0, 0.0]) for i in (2, 3, 4)] + [(5, [0.0, 1.0, 0.0])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int").coalesce(1)
    found = nearest_vectors(vectors, F.col("vec_id").isin(4, 5), 3)
    assert [(r.query_id, r.vec_id) for r in found.orderBy("rank").collect()] == [(4, 1), (4, 2), (4, 3)]


def test_most_true_neighbours_are_found(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 16)) * 0.4
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_vectors(df, F.col("vec_id") % 30 == 0, 5).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = unit[::30] @ unit.T
    scores[np.arange(100), np.arange(0, 3000, 30)] = -2
    true = {(30 * q, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:5]}
    assert len(found) == 500 and len(found & true) >= 0.9 * len(true)


def test_vectors_are_not_broadcast(spark, monkeypatch, tmp_path):
    # Made-up vectors in files so small that any join would be broadcast, if it may be.
    rng, plans, store = np.random.default_rng(4), [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda self, *args: (store(self, *args), plans.append(self._jdf.queryExecution()))[0])
    spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(200, 8)))],
                          "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "vectors"))
    df = spark.read.parquet(str(tmp_path / "vectors"))
    found = nearest_vectors(df, F.col("vec_id") % 20 == 0, 3)
    assert found.count() == 30
    text = "".join(q.executedPlan().toString() for q in [*plans, found._jdf.queryExecution()])
    assert "SortMergeJoin" in text and "Broadcast" not in text


def test_toxicity_without_examples_scores_zero(spark, documents):
    model = train_toxicity(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.s for r in documents.select(toxicity(F.col("text"), model)["score"].alias("s")).collect()} == {0.0}


def test_toxicity_learns_from_few_labels_and_counts_rare_words(spark):
    # Made-up words stand for insults.
    rng = random.Random(7)

    def plain():
        return " ".join(f"w{rng.randrange(300)}" for _ in range(20))

    def scores(examples, insults):
        """Scores of 40 unseen texts, each without and with an insult."""
        rows = [(i, i % 2, plain() + f" zorg{i // 2 % insults}" * (i % 2)) for i in range(examples)]
        for i, text in enumerate(plain() for _ in range(40)):
            rows += [(examples + 2 * i, None, text), (examples + 2 * i + 1, None, f"{text} zorg{i % insults}")]
        docs = spark.createDataFrame(rows, "doc_id long, toxic int, text string")
        model = train_toxicity(docs, docs.where("toxic is not null").select("doc_id", "toxic"))
        found = docs.where("toxic is null").select("doc_id", toxicity(F.col("text"), model)["score"].alias("s")).collect()
        return np.array([r.s for r in sorted(found)]).reshape(-1, 2).T

    without, with_insult = scores(20, 1)
    assert np.mean(np.append(without < 0.5, with_insult >= 0.5)) >= 0.9
    # Each insult is in 5 of 200 toxic examples.
    without, with_insult = scores(400, 40)
    assert np.mean(with_insult > without) >= 0.8
