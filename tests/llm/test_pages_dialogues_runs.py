"""Main text of pages, repair of conversations and repeated phrases on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from tripyard.llm import jobs
from tripyard.llm.dialogue import Audits, repair_conversations
from tripyard.llm.main_text import extract, main_text
from tripyard.llm.word_runs import lyndon_lengths, repeated_phrases

STORY = "<p>It was a long way to the harbour, and nobody spoke.<p>The ferry had left &amp; the next one was&nbsp;late,<br>very late."
TEXT = "It was a long way to the harbour, and nobody spoke.\nThe ferry had left & the next one was late, very late."


def test_only_the_story_of_a_page_is_left():
    # Made-up pages around one story.
    menu, end = "<ul class='top-menu'><li><a href=/>Home</a><li><a href=/n>News</a></ul>", "<div id=footer>All rights reserved, 2023.</div>"
    comment = "<section id=comments><article><p>What a story, I have waited for that ferry myself more than once!</article></section>"
    pages = [f"<article><h1>Late</h1>{STORY}</article>", f"<div><div class=text><h1>Late</h1>{STORY}</div></div>",
             f"<form id=all><div class='page with-sidebar'><header><h1>Late</h1></header><main>{STORY}</main></div></form>"]
    for page in pages:
        html = f"<html><head><title>x</title></head><body>{menu}<script>var a = '<p>no</p>';</script>{page}{comment}{end}<!-- end"
        assert extract(html) in (f"Late\n{TEXT}", TEXT)
        assert extract(html).startswith("Late") or "<main>" in page


def test_odd_pages_have_a_defined_text(spark):
    rows = [None, "", " \n ", "plain words", "<p>a<p>b", "<div>" * 5000 + "deep", "<script>no", "a <b", "x" * 300_000, "&#xD800;&lt;p&gt;"]
    found = spark.createDataFrame([(r,) for r in rows], "text string").select(main_text(F.col("text")).alias("t")).collect()
    assert [r.t for r in found] == ["", "", "", "plain words", "a\nb", "deep", "", "a", "x" * 300_000, "�<p>"]


def test_page_texts_count_code_points(spark, tmp_path):
    spark.createDataFrame([(1, "u", "<p>é🙂</p>", 7), (2, None, None, 7)], "page_id long, url string, html string, text int").write.parquet(
        str(tmp_path / "pages.parquet"))
    assert sorted(map(tuple, jobs.page_texts(spark, str(tmp_path)).collect())) == [(1, "u", "é🙂", 2), (2, None, "", 0)]


def test_audit_strings_compare_like_strings():
    rng, audits = random.Random(1), Audits()
    texts = ["".join(rng.choices("DIKR", k=rng.randint(0, 40))) for _ in range(60)]
    texts += [t[:20] + u[20:] for t, u in itertools.pairwise(texts)]
    nodes = []
    for text in texts:
        node = 0
        for letter in text:
            node = audits.add(node, letter)
        nodes.append(node)
    assert [audits.text(n) for n in nodes] == texts
    for (a, x), (b, y) in itertools.product(zip(texts, nodes, strict=True), repeat=2):
        assert audits.before(x, y) == (a < b) and (x == y) == (a == b)


def test_conversations_are_repaired(spark):
    # Made-up turns: a good conversation, one with every fault, one without an id, one with nothing to keep.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            (2, 1, "user", "Where is it?"), (2, 1, "user", "Where is it?"), (2, 2, "user", "Here."), (2, 4, "assistant", None), (2, 5, "user", "Thanks"),
            (None, None, "tool", "One."), (None, 3, "tool", "Two."), (3, 0, None, " ")]
    turns = spark.createDataFrame([(*r, 9, "x") for r in rows], "conv_id long, turn int, role string, text string, part int, letters string")
    report, repaired = repair_conversations(turns)
    assert {r.conv_id: tuple(r)[1:] for r in report.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (1, 1, 1, 1, 2, 7, "KDRDD"), None: (0, 0, 0, 0, 1, 2, "RR"), 3: (0, 1, 0, 0, 0, 2, "D")}
    kept = [(r.conv_id, r.role, r.text) for r in repaired.orderBy("conv_id", "part", "place", "nth").collect()]
    assert kept == [(None, "user", "One."), (None, "assistant", "Two."), *[(c, r, t) for c, _, r, t in rows[:3]],
                    (2, "user", "Where is it?"), (2, "assistant", "Here.")]
    found = {r.conv_id: r for r in jobs.conversation_repair(turns.where("conv_id > 1"), turns).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert found.keys() == {None, 1, 2, 3} and tuple(found[1])[1:] == (0, 0, 0, 0, 0, 0, "", empty) and found[3].repaired_sha256 == empty
    assert found[2].repaired_sha256 == hashlib.sha256(b"user:Where is it?\nassistant:Here.").hexdigest()
    assert all(df.count() == 0 for df in repair_conversations(turns.where("false")))


def test_a_long_conversation_of_copies_is_repaired(spark):
    # 20,000 made-up turns, half of them one text.
    turns = spark.range(20_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"),
                                       F.when(F.col("id") % 2 == 0, "ok.").otherwise(F.concat("id", F.lit("."))).alias("text"))
    report, repaired = repair_conversations(turns)
    row = report.collect()[0]
    # One "ok." and 10,000 other turns stay but for one; every second one is given to the assistant.
    assert (row.duplicate, row.cost, len(row.audit)) == (9_999, 2 * 10_000 + 5_000, 20_000)
    assert repaired.count() == 10_000


def test_lyndon_lengths_equal_a_comparison_of_suffixes():
    rng = random.Random(2)
    for _ in range(500):
        codes = rng.choices(range(rng.randint(1, 4)), k=rng.randint(0, 20))
        for i, length in enumerate(lyndon_lengths(codes)):
            assert length == next((j for j in range(1, len(codes) - i) if codes[i + j:] < codes[i:]), len(codes) - i)


def test_repeated_phrases_collapse(spark):
    rows = ["a b " * 5 + "a c", "so so so so so so", "no no no no no", None, "", " \n", "word " * 50_000, "a a a a a a\tb b b b b b b", "x"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(rows)], "doc_id long, text string, runs int")
    found = [(r.r.n_words, [tuple(x) for x in r.r.runs], r.r.collapsed) for r in docs.select(repeated_phrases(F.col("text")).alias("r")).collect()]
    assert found == [(12, [(0, 11, 2)], "a b c"), (6, [(0, 6, 1)], "so"), (5, [], "no no no no no"), (0, [], ""), (0, [], ""), (0, [], ""),
                     (50_000, [(0, 50_000, 1)], "word"), (13, [(0, 6, 1), (6, 7, 1)], "a b"), (1, [], "x")]
    report = {r.doc_id: r for r in jobs.repeated_phrase_report(docs).collect()}
    assert tuple(report[0])[1:6] == (1, 0, 11, 2, 5500) and tuple(report[3])[1:6] == (0, None, None, None, None)
    assert report[7].runs_sha256 == hashlib.sha256(b"0,6,1\n6,7,1\n").hexdigest()
    assert report[7].collapsed_sha256 == hashlib.sha256(b"a b").hexdigest()
    assert np.all([report[i].collapsed_sha256 == hashlib.sha256(b"").hexdigest() for i in (3, 4, 5)])
