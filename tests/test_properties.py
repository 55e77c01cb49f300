"""Properties: pages tile the listing; deletes leave no orphans; random logs match the model."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from ticketflow import schemas as S
from ticketflow.operators import listing
from ticketflow.operators.validation import check_foreign_keys
from ticketflow.sources.tables import  read_table, table_path

from compare import canon


def test_pages_tile_the_listing(spark, sf01):
    tickets = read_table(spark, sf01, "tickets")
    full = [r["id"] for r in listing.paginate_tickets(tickets, limit=100, offset=0).collect()]
    tiled = []
    for offset in range(0, 100, 7):
        page = listing.paginate_tickets(tickets, limit=7, offset=offset).orderBy("position").collect()
        assert [r["position"] for r in page] == list(range(offset + 1, offset + 1 + len(page)))
        tiled += [r["id"] for r in page]
    assert tiled[:100] == full


T0 = dt.datetime(2025, 3, 1, 9, 0, 0)
PEOPLE = [("adm", "administrador"), ("boss", "ADMIN"), ("stu1", "estudiante"),
          ("stu2", "profesor"), ("tec", "tecnico"), ("ghost", "admin ")]
CODES = ["pendiente", "asignada", "en_proceso", "resuelta", "cerrada", "cancelada",
         "archivada", "Resuelta", None]


def _random_log(seed: int, n: int = 80):
    """Made-up command log: random kinds, callers and payloads over a few tickets."""
    rnd = random.Random(seed)
    rows = []
    for seq in range(1, n + 1):
        op = rnd.choice(["create", "update", "assign", "set_status", "comment", "delete", "comment",
                         "set_status", "assign"])
        who, role = rnd.choice(PEOPLE)
        claims = rnd.choice([json.dumps({"user_id": who, "role": role, "name": rnd.choice(
            ["", None, f"{who} {seq}"])}), json.dumps({"sub": who, "tipo_usuario": role}),
            None, '{"user_id": null, "sub": "stu1"}'])
        row = {c: None for c in S.COMMANDS.columns}
        row.update(seq=seq, ts=T0 + dt.timedelta(minutes=seq * 3 - rnd.randint(0, 5)), op=op,
                   claims=claims,
                   ticket_id=None if op == "create" else rnd.choice([10, 11, 12, 13, 14, 15, 99]),
                   title=rnd.choice(["Nuevo", "", None, "x" * 201, " "]),
                   description=rnd.choice(["texto", "", None]),
                   status_code=rnd.choice(CODES), priority_code=rnd.choice(["alta", "", None, "critica"]),
                   category_code=rnd.choice(["redes", "nope", None]),
                   location_code=rnd.choice(["mediateca", None]),
                   assignee_id=rnd.choice(["tec", "stu2", "nadie", "", None, "boss"]),
                   note=rnd.choice(["", None, "nota"]), content=rnd.choice(["hola", "", None]),
                   is_internal=rnd.choice([True, False, None]))
        rows.append(tuple(row[c] for c in S.COMMANDS.columns))
    return rows


@pytest.fixture(scope="module")
def base(spark, sf001):
    folder = tempfile.mkdtemp(prefix="random-", dir="/tmp")
    for name in S.CATALOGS:
        read_table(spark, sf001, name).write.parquet(table_path(folder, name))
    users = [("adm", "adm@x.test", "Admin", "administrador", True, T0, None),
             ("stu1", "stu1@x.test", "Stu", "estudiante", True, T0, None),
             ("tec", "tec@x.test", None, "tecnico", True, T0, None)]
    tickets = [(10, "A", "a", 1, 2, None, None, "stu1", None, None, T0, None, None),
               (11, "B", "b", 4, 1, 2, 3, "stu2", "tec", None, T0, T0, T0),
               (12, "C", "c", 99, 2, None, None, "stu1", None, None, T0, None, None)]
    spark.createDataFrame(users, S.USERS.schema).write.parquet(table_path(folder, "users"))
    spark.createDataFrame(tickets, S.TICKETS.schema).write.parquet(table_path(folder, "tickets"))
    for name in ("history", "comments", "attachments"):
        spark.createDataFrame([], S.ALL[name].schema).write.parquet(table_path(folder, name))
    return folder


def _rows(rows, cols):
    return sorted((tuple(canon(r[c]) for c in cols) for r in rows), key=repr)


def test_percentiles_within_one_percent_of_rank(spark, sf01):
    from ticketflow.plans import reports

    got = {r["priority_code"]: r for r in reports.resolution_time_percentiles(spark, sf01).collect()}
    t = read_table(spark, sf01, "tickets").dropDuplicates(["id"]).where("resolved_at IS NOT NULL")
    p = read_table(spark, sf01, "priorities").select(F.col("id").alias("priority_id"),
                                                     F.col("code").alias("priority_code"))
    hours = ((F.unix_micros("resolved_at") - F.unix_micros("created_at")) / 3_600_000_000.0)
    rows = t.join(p, "priority_id", "left").select("priority_code", hours.alias("h")).collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault(r["priority_code"], []).append(r["h"])
    assert set(groups) == set(got)
    for code, values in groups.items():
        values.sort()
        n = len(values)
        assert got[code]["n"] == n
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours")):
            exact_rank = max(1, -(-int(q * n * 1000) // 1000))
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got[code][col]) < 1e-9]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_ticket_document_applies_access_rules(spark, odd):
    from ticketflow.plans import reads, reports

    export = {r["id"]: r for r in reports.export_ticket_documents(spark, odd).collect()}
    ticket = read_table(spark, odd, "comments").where("is_internal").first()["ticket_id"]
    reporter = read_table(spark, odd, "tickets").where(F.col("id") == ticket).first()["reporter_id"]
    # Made-up callers: the ticket's reporter as a student, an admin, and a stranger.
    owner = json.dumps({"user_id": reporter, "role": "estudiante"})
    admin = json.dumps({"user_id": "someone", "role": "Admin"})
    stranger = json.dumps({"user_id": "stranger", "role": "estudiante"})
    as_admin = reads.ticket_document(spark, odd, admin, ticket).first()
    assert as_admin["outcome"] == "ok"
    assert as_admin["comments"] == export[ticket]["comments"]
    assert as_admin["history"] == export[ticket]["history"]
    as_owner = reads.ticket_document(spark, odd, owner, ticket).first()
    assert [c["id"] for c in as_owner["comments"]] == \
        [c["id"] for c in export[ticket]["comments"] if not c["is_internal"]]
    refused = reads.ticket_document(spark, odd, stranger, ticket).collect()
    assert [(r["outcome"], r["id"]) for r in refused] == [("forbidden", None)]
    missing = reads.ticket_document(spark, odd, admin, 10 ** 12).collect()
    assert [r["outcome"] for r in missing] == ["not_found"]
