"""Planned assignments equal giving out the tickets one by one."""

from __future__ import annotations

import heapq
from datetime import datetime, timezone

import pytest

from ticketflow import schemas as S
from ticketflow.operators.planning import plan_assignments

OPEN = ("pendiente", "asignada", "en_proceso")


def one_by_one(tickets, statuses, priorities, users):
    codes = {s["id"]: s["code"] for s in statuses}
    levels = {p["id"]: p["level"] for p in priorities}
    waiting = [t for t in {t["id"]: t for t in tickets}.values() if codes.get(t["status_id"]) in OPEN]
    load = {u["id"]: 0 for u in users if u["active"] and u["role"] in ("tecnico", "administrador")}
    for t in waiting:
        if t["assignee_id"] in load:
            load[t["assignee_id"]] += 1
    people = [(n, u) for u, n in load.items()]
    heapq.heapify(people)
    plan = {}
    for t in sorted((t for t in waiting if t["assignee_id"] is None),
                    key=lambda t: (-levels.get(t["priority_id"], -1), t["created_at"], t["id"])):
        if people:
            n, who = heapq.heappop(people)
            heapq.heappush(people, (n + 1, who))
            plan[t["id"]] = (who, n + 1)
    return plan


def made_up(spark, name, rows):
    """Rows of one table with only some columns given."""
    empty = {f.name: None for f in S.ALL[name].schema.fields}
    return spark.createDataFrame([tuple({**empty, **r}.values()) for r in rows], S.ALL[name].schema)


@pytest.mark.parametrize("held, free", [([0, 7, 7, 3], 2), ([0, 7, 7, 3], 12), ([5], 4), ([], 3), ([1, 2], 0), ([2, 2, 2], 7)])
def test_uneven_loads_fill_up(spark, monkeypatch, many_ranges, held, free):
    monkeypatch.setattr("ticketflow.operators.planning.BLOCK", 2)
    at = datetime(2024, 1, 1)
    people = [{"id": f"t{k}", "role": "tecnico", "active": True} for k in range(len(held))]
    people += [{"id": "a", "role": "Tecnico", "active": True}, {"id": "b", "role": "tecnico", "active": False}]
    given = [f"t{k}" for k, n in enumerate(held) for _ in range(n)] + ["gone"] + [None] * free
    tickets = [{"id": k, "status_id": 1, "priority_id": k % 3, "created_at": at, "assignee_id": who} for k, who in enumerate(given)]
    tickets.append({"id": 999, "status_id": 2, "created_at": at})
    tables = [("tickets", tickets + tickets[-3:]), ("statuses", [{"id": 1, "code": "asignada"}, {"id": 2, "code": "resuelta"}]),
              ("priorities", [{"id": 1, "level": 1}, {"id": 2, "level": 4}]), ("users", people)]
    got = plan_assignments(*[made_up(spark, name, rows) for name, rows in tables]).collect()
    assert {r.ticket_id: (r.assignee_id, r.load_after) for r in got} == one_by_one(
        *[[{**{f.name: None for f in S.ALL[name].schema.fields}, **r} for r in rows] for name, rows in tables])
