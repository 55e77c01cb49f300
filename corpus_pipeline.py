"""From raw documents to training shards, stage by stage.

Every stage takes ``(spark, docs, folder)``, where ``folder`` holds the other
tables, and returns the documents that go on; each result is written before
the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm import decontamination, mixing, near_duplicates, quality, sharding
from ticketflow.llm.common import ROW_KEY, held_out, read, row_key, save, stored
from ticketflow.llm.queries import GOOD, SHARDS


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    docs = stored(docs)
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    scores = quality.score_documents(docs, labels, ~held_out(5, 0), keep=dict(zip(ROW_KEY, row_key())))
    bad = scores.where(F.col("score") < GOOD).select(*ROW_KEY)
    return docs.select("*", *row_key()).join(bad, ROW_KEY, "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take benchmark passages out of the texts."""
    return decontamination.remove_overlaps(docs, read(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw every source up to its share of words."""
    return mixing.mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every row a shard and a slot in it."""
    return sharding.shard_documents(docs, SHARDS)


STAGES = [("quality", keep_good), ("near_duplicates", drop_near_duplicates), ("decontamination", decontaminate),
          ("mix", mix_sources), ("shards", shard)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs
