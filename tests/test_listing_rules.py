"""Listing rules: dropped code filters, reporter scope, page windows, unauthenticated callers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ticketflow.operators.listing import ListingRequest, count_tickets, list_tickets_page
from ticketflow.sources.tables import read_table

# Made-up claims for the tests.
ADMIN = '{"user_id": "someone", "role": "Administrador"}'


@pytest.fixture(scope="module")
def store(spark, sf01):
    return {n: read_table(spark, sf01, n) for n in ("tickets", "statuses", "priorities",
                                                    "categories", "users")}


def _count(store, req):
    return count_tickets(store["tickets"], store["statuses"], store["priorities"],
                         store["categories"], req).first()["total"]


def _page(store, req):
    return list_tickets_page(store["tickets"], store["statuses"], store["priorities"],
                             store["categories"], store["users"], req).orderBy("position").collect()


def test_unknown_or_inactive_codes_drop_the_filter(store):
    everything = store["tickets"].select("id").distinct().count()
    for code in ("nope", "archivada", "", "Pendiente", " pendiente"):
        assert _count(store, ListingRequest(claims=ADMIN, status_code=code)) == everything
    pending = store["tickets"].where("status_id = 1").select("id").distinct().count()
    assert _count(store, ListingRequest(claims=ADMIN, status_code="pendiente")) == pending


def test_non_admin_sees_only_own_tickets(store):
    reporter = store["tickets"].groupBy("reporter_id").count().orderBy(F.desc("count")).first()
    other = store["tickets"].where(F.col("reporter_id") != reporter["reporter_id"]).first()
    own = store["tickets"].where(F.col("reporter_id") == reporter["reporter_id"]) \
        .select("id").distinct().count()
    claims = '{"sub": "%s", "role": "estudiante"}' % reporter["reporter_id"]
    asked_other = ListingRequest(claims=claims, reporter_id=other["reporter_id"])
    assert _count(store, asked_other) == own
    # Being an assignee grants nothing: a technician with no reports sees nothing.
    tech = '{"user_id": "tec-0001", "role": "tecnico"}'
    tech_own = store["tickets"].where(F.col("reporter_id") == "tec-0001").select("id").distinct().count()
    assert _count(store, ListingRequest(claims=tech)) == tech_own


@pytest.mark.parametrize("claims", ['{"user_id": null, "sub": "est-00000001", "role": "admin"}',
                                    None, "{}", '{"sub": "est-'])
def test_no_actor_id_sees_nothing_unless_admin_scope_applies(store, claims):
    total = _count(store, ListingRequest(claims=claims))
    if claims and '"role": "admin"' in claims:
        # An admin role without an id still lists everything (the role decides scope).
        assert total == store["tickets"].select("id").distinct().count()
    else:
        assert total == 0


def test_page_windows(store):
    req = ListingRequest(claims=ADMIN, status_code="pendiente", priority_code="urgente")
    total = _count(store, req)
    assert total > 12
    for offset, expected in ((0, 10), (total - 10, 10), (total - 3, 3), (total, 0), (total + 5, 0)):
        page = _page(store, ListingRequest(claims=ADMIN, status_code="pendiente",
                                           priority_code="urgente", offset=offset))
        assert len(page) == expected
        assert [r["position"] for r in page] == list(range(offset + 1, offset + 1 + expected))
        assert all(r["total"] == total for r in page)
        assert all(r["has_more"] == (offset + 10 < total) for r in page)


def test_limits_are_rejected_not_clamped():
    for bad in ({"limit": 0}, {"limit": 101}, {"offset": -1}):
        with pytest.raises(ValueError):
            ListingRequest(claims=ADMIN, **bad)
