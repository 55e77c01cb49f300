"""Jobs that write: seeding, ingest and orphan purge."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ticketflow import schemas as S
from ticketflow.plans import checks
from ticketflow.sources import ingest
from ticketflow.sources.tables import read_table


def _new_folder():
    return tempfile.mkdtemp(prefix="store-", dir="/tmp") + "/out"


def test_seed_inserts_only_absent_codes(spark, sf01):
    # Made-up seed list: an existing code, a padded variant of it and a new code.
    seeds = {"statuses": [("pendiente", "Pendiente", None, 1), ("Pendiente ", "Otra", None, 9),
                          ("en_revision", "En revisión", None, 8)]}
    out = _new_folder()
    rows = checks.seed_catalogs(spark, sf01, target=out, seeds=seeds)
    statuses = rows.where(F.col("catalog") == "statuses")
    added = statuses.where(F.col("code").isin("Pendiente ", "en_revision")).orderBy("id").collect()
    assert [(r["id"], r["code"]) for r in added] == [(8, "Pendiente "), (9, "en_revision")]
    stored = read_table(spark, sf01, "statuses").count()
    assert statuses.count() == stored + 2
    assert read_table(spark, out, "statuses").where("code = 'en_revision'").first()["active"]


def test_seed_twice_equals_once(spark, sf01):
    once = _new_folder()
    first = checks.seed_catalogs(spark, sf01, target=once)
    twice = _new_folder()
    second = checks.seed_catalogs(spark, once, target=twice)
    assert sorted(first.collect()) == sorted(second.collect())


def test_seed_creates_missing_catalogs(spark):
    empty = tempfile.mkdtemp(prefix="empty-", dir="/tmp")
    rows = checks.seed_catalogs(spark, empty, target=_new_folder())
    counts = {r["catalog"]: r["count"] for r in rows.groupBy("catalog").count().collect()}
    assert counts == {"statuses": 6, "priorities": 4, "categories": 6, "locations": 8}
    ids = rows.where("catalog = 'locations'").orderBy("id").select("id").collect()
    assert [r["id"] for r in ids] == list(range(1, 9))


def test_ingest_counts_add_up(spark, odd):
    out = _new_folder()
    report = {r["table"]: r for r in checks.ingest_snapshot(spark, odd, target=out).collect()}
    assert set(report) == set(S.ALL)
    for name, r in report.items():
        df = read_table(spark, odd, name)
        assert r["rows_read"] == df.count()
        assert r["rows_kept"] + r["rows_quarantined"] == df.distinct().count()
    kept = read_table(spark, out, "tickets")
    assert kept.groupBy("id").count().where("count > 1").count() == 0
    assert kept.where(F.length("title") > 200).count() == 0


def test_purge_keeps_every_non_orphan_row(spark, odd):
    out = _new_folder()
    report = {r["table"]: r for r in checks.purge_orphan_children(spark, odd, target=out).collect()}
    ids = read_table(spark, odd, "tickets").select(F.col("id").alias("ticket_id")).distinct()
    for name in ("history", "comments", "attachments"):
        df = read_table(spark, odd, name)
        assert report[name]["rows_removed"] + report[name]["rows_left"] == df.count()
        cleaned = read_table(spark, out, name)
        assert cleaned.join(ids, "ticket_id", "left_anti").count() == 0
        assert cleaned.count() == df.join(ids, "ticket_id", "left_semi").count()


def test_create_missing_tables_leaves_existing_ones(spark, sf001):
    from ticketflow.sources.tables import create_missing_tables

    folder = tempfile.mkdtemp(prefix="partial-", dir="/tmp")
    read_table(spark, sf001, "statuses").write.parquet(f"{folder}/statuses.parquet")
    made = create_missing_tables(spark, folder)
    assert "statuses" not in made and set(made) == set(S.ALL) - {"statuses"}
    assert read_table(spark, folder, "statuses").count() == read_table(spark, sf001, "statuses").count()
    assert read_table(spark, folder, "tickets").count() == 0
    assert create_missing_tables(spark, folder) == []


def test_single_ticket_read_filters_at_the_scan(spark, sf01, capsys):
    from ticketflow.plans import reads

    # Made-up admin claims reading one stored ticket.
    df = reads.ticket_history(spark, sf01, claims='{"user_id": "x", "role": "admin"}',
                              ticket_id=100)
    capsys.readouterr()
    df.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(ticket_id,100)" in plan
    assert df.where("outcome = 'ok'").count() == read_table(spark, sf01, "history").where(
        "ticket_id = 100").count()


def test_only_rows_with_repeated_keys_move_on_ingest(spark):
    """Rows with a key of their own keep their stored order; the others are still labelled right."""
    ids = list(range(300, 0, -1))
    known = {"id": "bigint", "ticket_id": "bigint", "action": "string"}
    made_up = [(i, i % 5, "a") for i in ids] + [(400, 1, "a"), (400, 1, "a"), (500, 1, "a"), (500, 1, "b"), (None, 1, "a"), (None, 1, "a"), (None, None, "a")]
    rows = spark.createDataFrame(made_up, ", ".join(map(" ".join, known.items()))).select(
        *[F.col(f.name) if f.name in known else F.lit(None).cast(f.dataType).alias(f.name) for f in S.HISTORY.schema.fields])
    found = ingest.label_rows("history", rows, {"tickets": spark.range(1, 5)}).collect()
    assert [r.id for r in found if r.id and r.id <= 300] == ids
    assert sorted((r.id or 0, r.action) for r in found if not r.id or r.id > 300) == [(0, "a"), (0, "a"), (400, "a"), (500, "a"), (500, "b")]
    assert {r.id for r in found if "duplicate_key" in r["_rules"]} == {500}
    assert {r.id for r in found if "ticket_id_dangling" in r["_rules"]} == {i for i in ids if i % 5 == 0}
