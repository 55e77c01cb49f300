"""The document operators applied to the tables of a folder.

Each function takes ``(spark, folder)``, runs one operator over a whole table
(``documents``, or ``pages`` for licences) with production parameters and
returns one row for each of its rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm import (alignment, decontamination, language, language_model, licences, minhash, mixing, quality,
                            repeats, resampling, rules, sharding)
from ticketflow.llm import near_duplicates as duplicates
from ticketflow.llm.common import held_out, read

SHARDS = 16
#: Documents that score lower are rejected.
GOOD = 0.3


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document; row counts of shards are at most one apart."""
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = sharding.assign_shards(read(spark, folder, "documents"), SHARDS, keep={
        "doc_id": F.col("doc_id"), "size": F.octet_length(text).cast("long") + 1,
        "text_crc32": F.crc32(text.cast("binary"))})
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the weighted mix takes."""
    plan = mixing.plan_mix(read(spark, folder, "documents"), keep={"doc_id": F.col("doc_id")})
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    found = decontamination.find_overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    hits = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (hits > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near duplicates."""
    found = duplicates.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("first.doc_id").alias("component_id"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a reader would call each document good."""
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    scores = quality.score_documents(read(spark, folder, "documents"), labels, ~held_out(5, 0))
    return scores.select("doc_id", held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, judged by its text."""
    found = language.identify(read(spark, folder, "documents"), ~held_out(4, 2))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the fixed rules and lie in the normal range of their language and source."""
    return rules.judge(read(spark, folder, "documents")).select("doc_id", *rules.COUNTS, "base_failed", "kept", "distance")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of the corpus."""
    scores = language_model.score_texts(read(spark, folder, "documents"), ~held_out(7, 2))
    return scores.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left without it."""
    return repeats.remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence of every web page, from its own notice or the nearest licence page above it in the site."""
    path = F.regexp_replace("url", r"^\w+://|[?#].*$", "")
    text = F.regexp_replace("html", "<[^>]*>", "\n")
    return licences.scan_licences(read(spark, folder, "pages").select("page_id", path.alias("path"), text.alias("text"))).select(
        "page_id", "path", "licence", "similarity", "declared_by")


def token_alignment(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document.

    ``vocabularies`` is the folder of the vocabulary files, by default that of
    the environment variable TOKENIZER_DIR.
    """
    where = vocabularies or os.environ["TOKENIZER_DIR"]
    return alignment.link_report(read(spark, folder, "documents"), f"{where}/byte_bpe_50k.json", f"{where}/piece_bpe_32k.model")


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest id among the documents that share most word shingles with each document."""
    found = minhash.similar_texts(read(spark, folder, "documents"))
    return found.select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"),
                        (F.col("doc_id") == F.col("first.doc_id")).alias("kept"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts, with their ranks."""
    drawn = resampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))
