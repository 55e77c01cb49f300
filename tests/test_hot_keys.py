"""Joins on a key that most rows share are split over several tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ticketflow.operators import documents, validation
from ticketflow.operators.common import existing_ids
from ticketflow.sources.tables import load_store, write_table


@pytest.fixture
def splitting(spark):
    """Small tables are joined and split as large ones are."""
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
           "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in low}
    for k, v in low.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def is_split(df) -> bool:
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def hot(column, value):
    """Seven rows of ten carry ``value``."""
    return F.when(F.col("id") % 10 < 7, F.lit(value)).otherwise(column)


@pytest.fixture
def store(spark, sf01, tmp_path):
    """The store with one ticket owning most of its child rows, written as several files."""
    tables = load_store(spark, sf01)
    busy = {n: write_table(getattr(tables, n).withColumn("ticket_id", hot(F.col("ticket_id"), 100)).repartition(8),
                           str(tmp_path), n) for n in ("history", "comments", "attachments")}
    return tables.with_(**busy)


def test_children_of_a_hot_ticket(splitting, store):
    assert is_split(store.history.join(existing_ids(store.tickets), "ticket_id", "left_semi"))
    assert is_split(documents.visible_comments_for_owners(store.tickets, store.comments))
    kept, orphans = validation.purge_orphans(store.tickets, {"history": store.history})
    assert is_split(kept["history"]) and is_split(orphans["history"])
