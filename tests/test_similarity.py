"""Similar titles equal those found by comparing every pair of tickets."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from ticketflow import schemas as S
from ticketflow.operators import similarity
from ticketflow.plans import reports
from ticketflow.sources.tables import read_table


def words(title):
    return {w.lower() for w in re.findall(r"[^\W_]+", title or "")}


def sharing(a, b):
    return len(a & b) / len(a | b) if a and b else 0


def incidents(tickets):
    """ticket id -> (incident, reports), from all pairs of tickets of one place."""
    root = {t["id"]: t["id"] for t in tickets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    places = defaultdict(list)
    for t in tickets:
        places[t["location_id"]].append((t["created_at"], t["id"], words(t["title"])))
    for found in places.values():
        found.sort(key=lambda x: x[:2])
        for k, (at, a, own) in enumerate(found):
            for later, b, other in found[k + 1:]:
                if later - at > timedelta(hours=72):
                    break
                if sharing(own, other) >= 0.75:
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
    sizes = Counter(map(find, root))
    return {x: (find(x), sizes[find(x)]) for x in root if sizes[find(x)] > 1}


def once(df):
    return list({r["id"]: r for r in df.collect()}.values())


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_repeat_reports_equal_all_pairs(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {r.ticket_id: (r.incident_id, r.reports) for r in reports.group_repeat_reports(spark, path).collect()}
    assert got == incidents(once(read_table(spark, path, "tickets")))


def test_repeat_reports_chain_over_time_and_wording(spark, many_ranges):
    # Made-up reports: one title repeated every two days, a reworded one beside it, and others too far away.
    start = datetime(2024, 1, 1)
    rows = [(k, "No hay luz en el aula", start + timedelta(days=2 * k), 3) for k in range(1, 30)]
    rows += [(40, "luz, el AULA: no hay en", start + timedelta(days=10), 3), (41, "no hay luz en el aula 7", start + timedelta(days=61), 3),
             (42, "No hay luz en el aula", start + timedelta(days=90), 3), (43, "No hay luz en el aula", start + timedelta(days=10), None),
             (44, "No hay luz en el aula", start + timedelta(days=13), None), (45, " ", start, 3), (46, None, start, 3)]
    empty = {f.name: None for f in S.ALL["tickets"].schema.fields}
    tickets = spark.createDataFrame([tuple({**empty, "id": i, "title": t, "created_at": at, "location_id": at_place}.values())
                                     for i, t, at, at_place in rows], S.ALL["tickets"].schema)
    got = {r.ticket_id: (r.incident_id, r.reports) for r in similarity.repeat_reports(tickets).collect()}
    assert got == {**{k: (1, 31) for k in [*range(1, 30), 40, 41]}, 43: (43, 2), 44: (43, 2)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_solved_tickets_equal_all_pairs(spark, request, folder):
    path = request.getfixturevalue(folder)
    codes = {r.id: r.code for r in read_table(spark, path, "statuses").collect()}
    tickets = once(read_table(spark, path, "tickets"))
    notes = {}
    for r in sorted(read_table(spark, path, "history").collect(), key=lambda r: (r.changed_at, r.id)):
        if r.action == "estado_cambiado" and r.new_value == "Resuelta":
            notes[r.ticket_id] = r.description
    solved = [(t, words(t.title)) for t in tickets if codes.get(t.status_id) in ("resuelta", "cerrada")]
    expected = set()
    for t in tickets:
        if codes.get(t.status_id) in ("pendiente", "asignada", "en_proceso"):
            own = words(t.title)
            best = sorted(((sharing(own, other), s.created_at, s.id) for s, other in solved if sharing(own, other) >= 0.5), reverse=True)
            expected |= {(t.id, k + 1, i, round(score, 9), notes.get(i)) for k, (score, _, i) in enumerate(best[:3])}
    got = [(r.ticket_id, r.position, r.solved_id, round(r.score, 9), r.solution)
           for r in reports.similar_solved_tickets(spark, path).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
