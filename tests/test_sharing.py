"""Archiving loses no row; a pseudonymous copy keeps who is who and names nobody."""

from __future__ import annotations

import hashlib
import hmac
import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ticketflow import schemas as S
from ticketflow.operators import pseudonyms
from ticketflow.plans import sharing
from ticketflow.sources.tables import read_table

from compare import canon

ARCHIVED = ("tickets", "history", "comments", "attachments")


def rows(df):
    return Counter(tuple(canon(v) for v in r) for r in df.collect())


def test_archive_splits_every_row_once(spark, odd, tmp_path):
    as_of = datetime(2031, 1, 1)
    moved = {r.ticket_id for r in sharing.archive_finished_tickets(spark, odd, str(tmp_path / "a"), as_of).collect()}
    assert moved
    for name in ARCHIVED:
        live, kept = (read_table(spark, str(tmp_path / "a" / side), name) for side in ("live", "archive"))
        assert rows(live) + rows(kept) == rows(read_table(spark, odd, name))
        key = "id" if name == "tickets" else "ticket_id"
        assert {r[0] for r in kept.select(key).collect()} <= moved and not {r[0] for r in live.select(key).collect()} & moved
    read_table(spark, odd, "statuses").write.parquet(str(tmp_path / "a" / "live" / "statuses.parquet"))
    assert sharing.archive_finished_tickets(spark, str(tmp_path / "a" / "live"), str(tmp_path / "b"), as_of).count() == 0


@pytest.mark.parametrize("names_in_a_pass", [200_000, 40])
def test_shared_store_names_nobody(spark, odd, tmp_path, monkeypatch, names_in_a_pass):
    monkeypatch.setattr(pseudonyms, "NAMES", names_in_a_pass)
    key = {r.person_id: r for r in sharing.pseudonymize_store(spark, odd, str(tmp_path), "made up for the test").collect()}
    assert len({r.pseudonym for r in key.values()}) == len(key)
    seen = Counter()
    names = {(u.full_name or "").strip() for u in read_table(spark, odd, "users").collect()}
    names = [n for n in names if len(n.split()) > 1]
    named = re.compile(r"(?i)(?<!\w)(?:%s)(?!\w)" % "|".join(map(re.escape, names)))
    changed = 0
    for name, people in pseudonyms.PERSON_COLUMNS.items():
        kept = [c for c in S.ALL[name].columns if c not in pseudonyms.LEFT_OUT.get(name, ())]
        before = read_table(spark, odd, name).select(*kept).collect()
        after = spark.read.parquet(f"{tmp_path}/{name}.parquet")
        assert after.columns == kept
        expected = Counter()
        for r in before:
            row = r.asDict()
            for c in people:
                seen[row[c]] += 1
                row[c] = row[c] if row[c] is None else key[row[c]].pseudonym
            for c in pseudonyms.TEXT_COLUMNS[name]:
                if row[c] and (named.search(row[c]) or re.search(r"\w@\w", row[c])):
                    changed += 1
                    row[c] = "masked"
            expected[tuple(map(canon, row.values()))] += 1
        got = Counter()
        for r in after.collect():
            row = r.asDict()
            for c in pseudonyms.TEXT_COLUMNS[name]:
                assert not row[c] or not (named.search(row[c]) or re.search(r"\w@\w", row[c]))
                if row[c] and ("[persona]" in row[c] or "[correo]" in row[c]):
                    row[c] = "masked"
            got[tuple(map(canon, row.values()))] += 1
        assert got == expected
    del seen[None]
    assert {p: r.occurrences for p, r in key.items()} == seen and changed


def test_masks(spark):
    # Made-up people and texts.
    people = ["ana ruiz", "ruiz gil", "león äs", "o. o'hara jr."]
    texts = ["Ana Ruiz Gil llamó a ANA RUIZ.", "Susana Ruiz, ana ruizo", "mail: x.y@uni.example, LEÓN ÄS!", None, "", "İİ o. O'Hara Jr. @ aula", "a@b@c.d"]
    df = spark.createDataFrame([(t, t) for t in texts], "text string, other string")
    got = pseudonyms.mask_texts(df, ("text",), people).collect()
    assert [r.other for r in got] == texts
    assert [r.text for r in got] == ["[persona] llamó a [persona].", "Susana Ruiz, ana ruizo", "mail: [correo], [persona]!", None, "",
                                     "İİ [persona] @ aula", "[correo]"]


def test_pseudonyms_are_keyed_hashes(spark):
    row = spark.sql("select 'est-1' id, cast(null as string) none").select(
        pseudonyms.pseudonym(F.col("id"), "k"), pseudonyms.pseudonym(F.col("none"), "k")).first()
    assert tuple(row) == (hmac.new(b"k", b"est-1", hashlib.sha256).hexdigest(), None)


def test_personal_data_shows_nobody_else(spark, odd, tmp_path):
    found = sharing.export_personal_data(spark, odd, str(tmp_path)).collect()
    assert {r.relation for r in found} == {"self", "reporter", "assignee", "author"}
    for name, columns in pseudonyms.PERSON_COLUMNS.items():
        written = spark.read.parquet(str(tmp_path / f"{name}.parquet"))
        assert written.count() == sum(r.source == name for r in found) and "storage_path" not in written.columns
        for c in columns:
            assert not written.where(F.col(c) != F.col("person_id")).count()
        kept = [c for c in read_table(spark, odd, name).columns if c not in (*columns, "storage_path")]
        assert rows(written.select(*kept).distinct()) == rows(read_table(spark, odd, name).select(*kept).distinct())
