"""Read jobs over a small made-up store, against results written out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from ticketflow import schemas as S
from ticketflow.plans import checks, reads, reports
from ticketflow.sources.tables import table_path

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)
HOUR = dt.timedelta(hours=1)


def _ticket(i, reporter, assignee=None):
    """Tickets 2 and 3, 4 and 5, ... share a creation time; larger ids are older."""
    return (i, f"t{i}", "d", 1, 1, None, None, reporter, assignee, None, T0 - i // 2 * HOUR, None, None)


@pytest.fixture(scope="module")
def store(spark):
    folder = tempfile.mkdtemp(prefix="expected-", dir="/tmp")
    # Made-up people, tickets, comments and files for these tests.
    rows = {
        "statuses": [(1, "open", "Open", None, 1, True, T0), (2, "done", "Done", None, 2, True, T0),
                     (3, "done", "Done too", None, 3, True, T0)],
        "priorities": [(1, "low", "Low", None, 1, None, True, T0)],
        "categories": [(1, "net", "Network", None, True, T0)],
        "locations": [(1, "hall", None, None, None, None, True, T0)],
        "users": [("adm", "adm@campus.test", "Adm", "Admin", True, T0, None),
                  ("ana", "ana@campus.test", "Ana", "estudiante", True, T0, None),
                  ("pad", None, "Pad", " admin", True, T0, None),
                  ("old", "old@campus.test", "Old", "administrador", False, T0, None)],
        "tickets": [_ticket(1, "ana"), _ticket(2, "ana"), _ticket(3, "ana"), _ticket(3, "ana"),
                    _ticket(4, "pad"), _ticket(5, "ANA"), _ticket(6, "old", "ana"),
                    *[_ticket(i, "old") for i in range(7, 13)]],
        "history": [(1, 1, "creada", "x", "ana", None, None, T0)],
        "comments": [(i, ticket, user, text, False, T0 + i * HOUR, None) for i, ticket, user, text in [
            (1, 1, "ana", "a"), (2, 1, "ana", "b"), (3, 5, "ana", "c"), (4, 6, "ana", "d"), (5, 5, "adm", "e"),
            (6, 1, "pad", None), (7, 12, "ghost", "g"), (8, 99, "ana", "h"), (9, 99, "adm", "i"),
            (10, 1, "adm", "j")]],
        "attachments": [(1, 2, "b.png", "image/png", 10, "s/1", "ana", T0 + HOUR),
                        (2, 2, None, None, None, "s/2", "ghost", T0),
                        (3, 2, "c.txt", "text/plain", 0, "s/3", "pad", T0 + HOUR),
                        (4, 99, "lost.txt", "text/plain", 1, "s/4", "ana", T0)],
    }
    for name, table in rows.items():
        spark.createDataFrame(table, S.ALL[name].schema).write.parquet(table_path(folder, name))
    return folder


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_first_pages(spark, store):
    got = {}
    for user, position, ticket, total in sorted(map(tuple, reads.first_page_for_all_users(spark, store).collect())):
        got.setdefault((user, total), []).append((position, ticket))
    assert got == {
        ("adm", 12): [(1, 1), (2, 3), (3, 2), (4, 5), (5, 4), (6, 7), (7, 6), (8, 9), (9, 8), (10, 11)],
        ("ana", 3): [(1, 1), (2, 3), (3, 2)],
        ("pad", 1): [(1, 4)],
    }


def test_constraint_violations(spark, store):
    assert _sorted(checks.check_constraints(spark, store)) == [
        ("attachments", "not_null", "file_name", 1),
        ("comments", "not_null", "content", 1),
        ("locations", "not_null", "name", 1),
        ("statuses", "unique_code", "done", 2),
        ("tickets", "primary_key", "3", 2),
        ("users", "not_null", "email", 1),
    ]


def test_attachments(spark, store):
    assert _sorted(reads.ticket_attachments(spark, store)) == [
        (2, 1, 2, None, None, None, "ghost", None, None, T0),
        (2, 2, 1, "b.png", "image/png", 10, "ana", "Ana", "ana@campus.test", T0 + HOUR),
        (2, 3, 3, "c.txt", "text/plain", 0, "pad", "Pad", None, T0 + HOUR),
    ]


def test_detail_requests(spark, store):
    assert _sorted(reads.ticket_detail_requests(spark, store)) == [
        ("adm", 1, "ok"), ("adm", 5, "ok"), ("adm", 99, "not_found"),
        ("ana", 1, "ok"), ("ana", 5, "forbidden"), ("ana", 6, "forbidden"), ("ana", 99, "not_found"),
        ("ghost", 12, "forbidden"), ("pad", 1, "forbidden"),
    ]


def test_first_responses(spark, store):
    """Ticket 1 is answered by two people; the reporter's own comments don't count."""
    assert _sorted(reports.first_response_times(spark, store)) == [
        (1, "pad", T0 + 6 * HOUR, 6 * 3600),
        (12, "ghost", T0 + 7 * HOUR, 13 * 3600),
        (5, "ana", T0 + 3 * HOUR, 5 * 3600),
        (6, "ana", T0 + 4 * HOUR, 7 * 3600),
    ]


def test_most_commented(spark, store):
    assert _sorted(reports.top_commented_tickets(spark, store, k=3)) == [(1, 1, 4), (2, 5, 2), (3, 6, 1)]
