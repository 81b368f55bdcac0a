"""What each text job returns, column by column, against plain Python on a small made-up corpus."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tripyard.llm import jobs


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(12)
    names = ["".join(rng.choices("abcdefghé", k=5)) for _ in range(300)]
    out = {i: " ".join(rng.choices(names, k=rng.randint(3, 90))) for i in range(1, 41)}
    passage = " ".join(rng.choices(names, k=30))
    return out | {41: f"{out[1]} {passage}", 42: f"{passage} {out[2]}", 43: out[3], 44: None, 45: "", 46: "CC BY; all rights  reserved. cc, by!"}


@pytest.fixture(scope="module")
def items(texts):
    return {"b2": texts[5], "b10": " ".join(texts[42].split()[:12]), "none": "zz yy xx"}


@pytest.fixture(scope="module")
def folder(spark, texts, items, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(i, t, "en", f"s{i % 3}") for i, t in texts.items()], "doc_id long, text string, lang string, source string").write.parquet(
        f"{root}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, (i + 1) % 2) for i in range(1, 40)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    vectors = np.random.default_rng(1).normal(size=(200, 8))
    spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").write.parquet(f"{root}/embeddings.parquet")
    return str(root)


def by_id(df) -> dict[int, tuple]:
    rows = df.collect()
    out = {r.doc_id: tuple(r)[1:] for r in rows}
    assert len(out) == len(rows)
    return out


def test_benchmark_overlap(spark, folder, texts, items):
    found = by_id(jobs.benchmark_overlap(spark, folder))
    for i, text in texts.items():
        own, hit, held = words(text), set(), set()
        for item, content in items.items():
            w = words(content)
            for window in {tuple(w[j:j + 10]) for j in range(max(1, len(w) - 9))}:
                for at in range(len(own) - len(window) + 1):
                    if tuple(own[at:at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        held.add(item)
        assert found[i][:5] == (len(own), len(hit), len(held), sha(",".join(sorted(held)).encode()), bool(hit))


def test_near_duplicates(spark, folder, texts):
    prints = {}
    for i, text in texts.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(own[j:j + 3]).encode(), 42) for j in range(max(1, len(own) - 2) if own else 0)]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in texts}
    for _ in texts:
        group = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3) for i in texts}
    assert by_id(jobs.near_duplicate_documents(spark, folder)) == {i: (f"{prints[i]:016x}", group[i]) for i in texts}


def test_repeated_bytes(spark, folder, texts):
    found, first = by_id(jobs.repeated_bytes(spark, folder)), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first.setdefault(data[at:at + 50], i) < i:
                gone[at:at + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert found[i][:4] == (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), sha(kept))


def test_license_scan(spark, folder, texts):
    found = by_id(jobs.license_scan(spark, folder))
    assert found[46][:5] == (7, 3, 0, 5, "cc-by,reserved") and found[44][:6] == (0, 0, None, None, "", "")
    assert all(0 <= r[6] <= 1 and r[0] == len(words(texts[i])) for i, r in found.items())


def test_scores_hold_out_a_fold(spark, folder, texts):
    for job, folds, fold, least in ((jobs.toxicity_scores, 5, 0, 0.5), (jobs.quality_scores, 4, 2, 0.7)):
        rows = {r.doc_id: r for r in job(spark, folder).collect()}
        assert rows.keys() == texts.keys()
        for i, r in rows.items():
            assert r.held_out == (zlib.crc32(str(i).encode()) % folds == fold)
            assert 0 <= r.score <= 1 and r.predicted == int(r.score >= least)


def test_token_output(spark, folder, texts):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    tokenizer = Tokenizer.from_str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8"))
    found, start = by_id(jobs.token_output(spark, folder)), 0
    for i, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert found[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_nearest_neighbours(spark, folder):
    vectors = np.random.default_rng(1).normal(size=(200, 8))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = sorted(tuple(r) for r in jobs.nearest_neighbours(spark, folder).collect())
    assert [(q, rank) for q, rank, _, _ in rows] == [(q, rank) for q in range(0, 200, 50) for rank in range(1, 6)]
    assert all(score == pytest.approx(unit[q] @ unit[v], abs=1e-12) and q != v for q, _, v, score in rows)


def test_sentence_spans_keep_first_texts_and_mixtures_draw_by_source(spark, folder, texts):
    kept = {r.doc_id: r for r in jobs.sentence_span_dedup(spark, folder).collect()}
    assert kept.keys() == texts.keys() and kept[3].text == texts[3] and not (kept[43].text or "").strip()
    # What is left of a text are pieces of it, and whatever went stands in an earlier text too.
    for i, r in kept.items():
        assert set((r.text or "").split()) <= set((texts[i] or "").split())
        assert r.n_removed == 0 or i in (41, 42, 43)
    drawn = jobs.source_mixture(spark, folder).collect()
    assert {r.doc_id for r in drawn} <= texts.keys() and all(r.copies > 0 for r in drawn)
