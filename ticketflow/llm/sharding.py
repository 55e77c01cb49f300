"""Shards that each hold the same mixture of sources.

Rows are shuffled by a seeded hash within their source and ranked; the
fraction of its source that lies before a row is the row's place in one common
order.  Cutting that order into equal runs gives every shard each source in
its overall proportion, and row counts at most one apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.common import ROW_KEY, row_key, running_totals, stored


def assign_shards(docs: DataFrame, shards: int, seed: int = 0, keep: dict[str, Column] | None = None) -> DataFrame:
    """The shard and the slot in it for every row: row key, ``keep`` columns, shard, slot.

    ``docs`` needs ``doc_id`` and ``source``; null sources form a source of
    their own, null or repeated ids and equal texts are rows like any other,
    and an empty table gives no rows.  ``keep`` names further expressions over
    ``docs`` to carry along; other columns are not read.
    """
    keep = keep or {}
    rows = stored(docs).select(
        *row_key(), *[c.alias(name) for name, c in keep.items()], F.col("source").alias("__source"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("__key"), F.lit(1).alias("__one"))
    ranked = running_totals(rows, ["__source"], ["__key", "__row", "__file"], "__one", "__rank", "__rows")
    placed = ranked.withColumn("__place", (F.col("__rank") + 0.5) / F.col("__rows")).drop("__rank", "__rows")
    placed = running_totals(placed, [], ["__place", "__key", "__row", "__file"], "__one", "__at", "__all")
    shard = F.expr(f"(__at * {shards}L) div __all")
    first = F.expr(f"(shard * __all + {shards - 1}L) div {shards}L")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("__at") - first)
            .select(*ROW_KEY, *keep, F.col("shard").cast("int").alias("shard"), "slot"))


def shard_documents(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``docs`` with the columns ``shard`` and ``slot``, which replace columns of these names."""
    docs = stored(docs)
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    return (docs.select(*columns, *row_key()).join(assign_shards(docs, shards, seed), ROW_KEY)
            .select(*columns, "shard", "slot"))
