"""One function per job over a folder of text tables.

Each job takes a ``SparkSession`` and the folder that holds ``documents``
(doc_id, text, lang, source), ``benchmark`` (item_id, text), ``labels`` (doc_id,
quality, toxic) and ``embeddings`` (vec_id, embedding) as Parquet, applies one
operator of this package to the whole table and returns one row per document,
query or pair.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.decontaminate import with_benchmark_overlap
from tripyard.llm.dialogue import conversation_hashes, repair_conversations
from tripyard.llm.licenses import license_notices
from tripyard.llm.main_text import main_text
from tripyard.llm.mixture import mix_sources
from tripyard.llm.nearest import nearest_vectors
from tripyard.llm.quality import quality, train_quality
from tripyard.llm.repeated_bytes import without_repeated_bytes
from tripyard.llm.sentence_spans import without_repeated_spans
from tripyard.llm.simhash import near_duplicates
from tripyard.llm.text import free_name, word_count
from tripyard.llm.token_files import read_token_files, write_token_files
from tripyard.llm.toxicity import toxicity, train_toxicity
from tripyard.llm.word_runs import repeated_phrases
from tripyard.session import shared_folder
from tripyard.sources.tables import read_table


def _fold(column: str, folds: int) -> Column:
    """Which of ``folds`` folds an id is in: the CRC-32 of its text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string")) % folds


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie inside a ten-word window of a benchmark item, and which items."""
    documents = read_table(spark, source_dir, "documents")
    found = free_name(documents, "overlap")
    return (with_benchmark_overlap(documents, read_table(spark, source_dir, "benchmark"), found)
            .select("doc_id", F.col(found).alias("o"))
            .select("doc_id", "o.n_words",
                    F.aggregate("o.hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"]).alias("n_hit"),
                    F.size("o.items").cast("long").alias("n_items"), F.sha2(F.array_join("o.items", ","), 256).alias("items_sha256"),
                    (F.size("o.hits") > 0).alias("contaminated")))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash in hexadecimal and the smallest document id linked to it."""
    return near_duplicates(read_table(spark, source_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fifth."""
    documents = read_table(spark, source_dir, "documents")
    model = train_toxicity(documents, read_table(spark, source_dir, "labels").where(_fold("doc_id", 5) != 0))
    return (documents.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), toxicity(F.col("text"), model).alias("t"))
            .select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.evidence"))


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return (read_table(spark, source_dir, "documents").select("doc_id", license_notices(F.col("text")).alias("l"))
            .select("doc_id", "l.n_words", "l.n_base", "l.first_word", "l.last_word",
                    F.array_join("l.base_labels", ",").alias("base_labels"), F.array_join("l.labels", ",").alias("labels"),
                    "l.score"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out quarter."""
    documents = read_table(spark, source_dir, "documents")
    model = train_quality(documents, read_table(spark, source_dir, "labels").where(_fold("doc_id", 4) != 2))
    return (documents.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), quality(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


# The mixture to draw: long texts before short ones, the languages by these shares, all sources of a language alike.
MIXTURE_WEIGHTS = {("long",): 3.0, ("short",): 1.0,
                   **{(kind, lang): weight for kind in ("long", "short")
                      for lang, weight in (("en", 5.0), ("de", 2.0), ("fr", 2.0), ("es", 2.0))}}


def mixture_levels() -> dict[str, Column]:
    """Domain, language and source of a document; texts from 2,000 characters on are the long domain."""
    return {"domain": F.when(F.length("text") >= 2000, "long").otherwise("short"), "lang": F.col("lang"), "source": F.col("source")}


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document is drawn for a mixture as large as the corpus, if at all."""
    documents = read_table(spark, source_dir, "documents")
    drawn = free_name(documents, "copies")
    return (mix_sources(documents, mixture_levels(), MIXTURE_WEIGHTS, drawn, tokens=word_count(F.col("text")))
            .select("doc_id", *[c.alias(name) for name, c in mixture_levels().items()], F.col(drawn).alias("copies")))


def sentence_span_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the sentences that an earlier document, or itself before, has in the same run."""
    documents = read_table(spark, source_dir, "documents")
    kept = free_name(documents, "kept")
    return (without_repeated_spans(documents, kept).select("doc_id", F.col(kept).alias("k"))
            .select("doc_id", "k.n_sentences", "k.n_removed", "k.text"))


def written_tokens(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Write the documents' token ids to compressed files and sum them up from what the files hold."""
    path = shared_folder(spark, "token-files")
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    write_token_files(documents, path, definition, end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_output(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token files of every document, as :func:`written_tokens` sums them up."""
    return written_tokens(spark, read_table(spark, source_dir, "documents"))


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return nearest_vectors(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document lies in strings of 50 bytes that an earlier one has, and the hash of the rest."""
    documents = read_table(spark, source_dir, "documents")
    kept = free_name(documents, "kept")
    return (without_repeated_bytes(documents, kept).select("doc_id", F.col(kept).alias("k"))
            .select("doc_id", "k.n_bytes", "k.n_removed", "k.n_spans", F.sha2("k.kept", 256).alias("kept_sha256")))


def conversation_repair(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and the hash of the repaired turns for every id in ``conversations``, also those without turns."""
    report, repaired = repair_conversations(turns)
    hashes = conversation_hashes(repaired)
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (ids.join(report, F.col("id").eqNullSafe(report["conv_id"]), "left").drop("conv_id")
            .join(hashes, F.col("id").eqNullSafe(hashes["conv_id"]), "left")
            .select(F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))


def repeated_phrase_report(documents: DataFrame) -> DataFrame:
    """The runs of repeated words in every document: their number, the longest one, and hashes of all and of the text without them."""
    longest = F.array_max(F.transform("r.runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("r.runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (documents.select("doc_id", repeated_phrases(F.col("text")).alias("r")).withColumn("longest", longest)
            .select("doc_id", F.size("r.runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
                    (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("r.collapsed", 256).alias("collapsed_sha256")))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return (read_table(spark, source_dir, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
