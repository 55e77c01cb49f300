"""Shards and source mixes: exact counts, proportions and budgets."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ticketflow.llm import mixing, sharding


def test_shards_are_even_in_every_source(odd_docs, odd_rows):
    rows = sharding.shard_documents(odd_docs, 4).collect()
    assert sorted(str(r.text) for r in rows) == sorted(str(r[1]) for r in odd_rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source in {r[3] for r in odd_rows}:
        held = Counter(r.shard for r in rows if r.source == source)
        assert max(held.values()) - min(held[k] for k in range(4)) <= 2


def test_mix_takes_each_budget_exactly(odd_docs):
    plan = mixing.plan_mix(odd_docs, keep={"source": F.col("source"), "doc_id": F.col("doc_id")}).collect()
    by = defaultdict(list)
    for r in plan:
        by[r.source].append(r)
    for rows in by.values():
        assert sum(r["size"] for r in rows) == rows[0].source_size
        assert sum(r.taken for r in rows) == int(rows[0].target)
        assert all(r.taken <= 2 * r["size"] for r in rows)
    expected, order = {}, sorted(by, key=lambda s: (s is None, s))
    room = {s: 2.0 * by[s][0].source_size for s in order}
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    left, free = 1.5 * sum(room.values()) / 2, set(order)
    while full := [s for s in free if room[s] <= left * weight[s] / sum(weight[t] for t in free)]:
        expected |= {s: room[s] for s in full}
        left -= sum(room[s] for s in full)
        free -= set(full)
    expected |= {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
    assert all(abs(by[s][0].target - expected[s]) < 1e-6 for s in order)


def test_mixed_rows_hold_the_planned_words(odd_docs, odd_rows):
    mixed = mixing.mix_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    texts = [r.text for r in mixed.select("text").collect()]
    plan = mixing.plan_mix(odd_docs).agg(F.sum("taken")).first()[0]
    assert sum(len(t.split()) for t in texts) == plan
    originals = [r[1] or "" for r in odd_rows]
    assert all(any(o.startswith(t) for o in originals) for t in texts)


def test_empty_tables(no_docs):
    assert sharding.shard_documents(no_docs, 4).count() == 0
    assert mixing.mix_documents(no_docs).count() == 0
