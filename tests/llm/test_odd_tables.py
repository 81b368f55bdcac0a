"""Every text operator on empty tables, null and repeated rows, and columns named like its own; models against brute force."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tripyard.llm.decontaminate import with_benchmark_overlap
from tripyard.llm.licenses import license_notices
from tripyard.llm.mixture import mix_sources
from tripyard.llm.nearest import nearest_vectors
from tripyard.llm.quality import quality, train_quality
from tripyard.llm.repeated_bytes import without_repeated_bytes
from tripyard.llm.sentence_spans import without_repeated_spans
from tripyard.llm.simhash import keep_one_of_each_group, near_duplicates
from tripyard.llm.text import word_count
from tripyard.llm.token_files import CachedEncoder, read_token_files, write_token_files
from tripyard.llm.toxicity import BlockMaxIndex, toxicity, train_toxicity
from tripyard.session import shared_folder

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, _marks string, _digest int, _level0 int, "
          "fp long, copies int")


def table(spark, rows):
    """Documents of (doc_id, text), with further columns named like those that the operators add."""
    return spark.createDataFrame([(i, t, None, "web", None, "x", 1, 2, 3, 4) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def prose() -> list[str]:
    """Made-up texts of random words, all different."""
    rng = random.Random(8)
    names = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    return [" ".join(rng.choices(names, k=60)) + "." for _ in range(12)]


@pytest.fixture(scope="module")
def odd(spark, prose):
    """No ids, one id twice with different texts, one row twice, a null, an empty and a very long text."""
    return table(spark, [(None, prose[0]), (None, prose[1]), (5, prose[2]), (5, prose[3]), (6, prose[4]), (6, prose[4]),
                         (7, prose[3] + " end"), (8, None), (9, ""), (10, "word " * 200_000)])


@pytest.fixture(scope="module")
def tokenizer() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def operators(spark, docs):
    labels = spark.createDataFrame([(5, 1, 0), (6, 0, 1), (6, 1, 1), (None, 1, 1), (7, None, None)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(None, None), (1, "")], "item_id long, text string")
    yield with_benchmark_overlap(docs, benchmark, "out")
    yield docs.withColumn("out", license_notices(F.col("text")))
    yield docs.withColumn("out", toxicity(F.col("text"), train_toxicity(docs, labels)))
    yield docs.withColumn("out", quality(F.col("text"), train_quality(docs, labels)))
    yield without_repeated_spans(docs, "out")
    yield without_repeated_bytes(docs, "out")
    yield near_duplicates(docs).withColumn("out", F.col("fp"))


def test_every_row_gets_a_result(spark, odd):
    for result in operators(spark, odd):
        rows = result.collect()
        assert len(rows) == odd.count() and all(r.out is not None for r in rows)


def test_empty_tables_give_empty_results(spark, odd):
    none = odd.where("false")
    for result in operators(spark, none):
        assert "out" in result.columns and result.count() == 0
    assert keep_one_of_each_group(none).count() == 0
    assert mix_sources(none, {"source": F.col("source")}, {}, "drawn", tokens=F.length("text")).count() == 0
    assert nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_different_texts_without_or_under_one_id_all_stay(odd, prose):
    kept = keep_one_of_each_group(odd)
    assert kept.columns == odd.columns
    found = sorted(((r.doc_id or 0, r.text) for r in kept.collect()), key=lambda x: (x[0], x[1] or ""))
    # Texts 3 and 3 + " end" are near copies only if their fingerprints are; either way the first of them stays.
    assert [t for i, t in found if i == 0] == sorted(prose[:2])
    assert [t for i, t in found if i == 5] == sorted(prose[2:4])
    assert [t for i, t in found if i == 6] == [prose[4]]
    assert [t for i, t in found if i in (8, 9)] == [None]


def test_different_texts_under_one_id_lose_only_their_own_repeats(spark, prose):
    own = [prose[2], " ".join(prose[3:6])]
    docs = table(spark, [(1, prose[0]), (1, prose[1]), (5, f"{own[0]}\n{prose[0]}"), (5, f"{prose[1]}\n{own[1]}"), (5, "short")])
    spans = {r.text: r.out.text for r in without_repeated_spans(docs, "out").collect()}
    found = {r.text: bytes(r.out.kept).decode() for r in without_repeated_bytes(docs, "out").collect()}
    for kept in (spans, found):
        assert [kept[t].strip() for t in (prose[0], prose[1], f"{own[0]}\n{prose[0]}", f"{prose[1]}\n{own[1]}", "short")] == [
            prose[0], prose[1], own[0], own[1], "short"]


def test_a_mixture_meets_the_budget_of_every_source(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice("aab"), rng.randint(1, 30)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int")

    def draw():
        return {r.doc_id: r.drawn for r in mix_sources(docs, {"s": F.col("source")}, {("a",): 1.0, ("b",): 2.0}, "drawn",
                                                       tokens=F.col("size"), budget=9000).collect()}
    drawn, total = draw(), defaultdict(int)
    for i, source, size in rows:
        total[source] += size * drawn.get(i, 0)
    assert abs(total["a"] - 3000) <= 15 and abs(total["b"] - 6000) <= 15
    assert drawn == draw()
    for source in "ab":
        copies = {drawn.get(i, 0) for i, s, _ in rows if s == source}
        assert max(copies) - min(copies) <= 1


@pytest.mark.parametrize("terms", [40, 30_000])
def test_block_index_finds_what_a_full_comparison_finds(terms):
    # Made-up vectors; the larger vocabulary has terms that every vector has, and mostly rare ones.
    rng = np.random.default_rng(2)
    share = np.minimum(1, 4 / np.arange(1, terms + 1)) if terms > 40 else np.full(terms, 0.1)
    dense = rng.random((500, terms)) * (rng.random((500, terms)) < share)
    dense = dense[dense.any(1)]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    vectors = [(np.flatnonzero(x), x[x > 0]) for x in dense]
    index = BlockMaxIndex.build(vectors, terms)
    for x, (rows, scores) in zip(dense, index.nearest(vectors[:100], 7), strict=False):
        every = np.round(dense @ x, 12)
        expected = [r for r in np.lexsort((np.arange(len(dense)), -every))[:7] if every[r] > 0]
        assert rows.tolist() == expected and scores == pytest.approx(every[expected])


def test_models_tell_unseen_texts_apart(spark):
    # Made-up words stand for insults and for junk.
    rng = random.Random(5)
    plain = [f"w{i}" for i in range(200)]

    def text(label):
        own = rng.choices(plain, k=40)
        return " ".join(w if not label or rng.random() < 0.7 else rng.choice(["zorg!!", "blarf!!", "quux!!"]) for w in own)

    rows = [(i, i % 2, text(i % 2)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, label int, text string")
    labels = docs.where("doc_id < 600").select("doc_id", "label")
    scored = docs.where("doc_id >= 600").select(
        "label", toxicity(F.col("text"), train_toxicity(docs, labels, label="label"))["score"].alias("t"),
        quality(F.col("text"), train_quality(docs, labels, label="label")).alias("q")).collect()
    for name in "tq":
        assert np.mean([(r[name] >= 0.5) == r.label for r in scored]) >= 0.98


def test_remembered_pieces_give_the_ids_of_the_tokenizer(tokenizer):
    rng, plain, cached = random.Random(6), Tokenizer.from_str(tokenizer), CachedEncoder(tokenizer)
    parts = ["It's", "THE", "naïve", "Straße", "ÉCOLE", "1234", "3.14", "don't", "'tis", "…", "—", "\n\n", "\t", " ", "  ", "x_y", "日本",
             "<|endoftext|>", "İ", "é", " ", "a,b;c", "(", "'S", "ŒUVRE", "​", "🙂", "½", "µ", "ª"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(0, 12)))
        assert cached.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_words_with_punctuation_are_cut_into_pieces_once(tokenizer):
    cached, long = CachedEncoder(tokenizer), "a," * 50
    ids = cached.encode(f"Stop, stop, {long}")
    assert "stop," in cached and long not in cached
    assert ids.tolist() == Tokenizer.from_str(tokenizer).encode(f"Stop, stop, {long}", add_special_tokens=False).ids


def test_words_are_remembered_once_their_pieces_are_known(tokenizer):
    cached, plain = CachedEncoder(tokenizer), Tokenizer.from_str(tokenizer)
    pieces = {"café", "naïve", "straße", ",", ".", "?", "¿"}
    for text, words in (("café, naïve. ¿straße?", set()), ("naïve, café. straße?", {"naïve,", "café.", "straße?"})):
        assert cached.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
        assert set(cached) == pieces | words


def test_token_files_hold_every_document_in_order(spark, odd, tokenizer):
    plain, path = Tokenizer.from_str(tokenizer), shared_folder(spark, "test-tokens")
    write_token_files(odd, path, tokenizer, end_id=2)
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, None, 5, 5, 6, 6, 7, 8, 9, 10]
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in found]
    assert [r.start for r in found] == np.append(0, np.cumsum([len(x) for x in ids])[:-1]).tolist()
    expected = [plain.encode(r.text or "", add_special_tokens=False).ids + [2] for r in odd.collect()]
    assert sorted(ids) == sorted(expected)


@pytest.mark.parametrize("rows", ["all", "none"])
def test_the_pipeline_takes_odd_and_empty_tables(spark, odd, tokenizer, tmp_path, rows):
    docs = odd if rows == "all" else odd.where("false")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(5, 0, 0), (6, 1, 1), (7, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(None, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(found) == (rows == "all")
    assert all(r.n_tokens > 0 for r in found)
