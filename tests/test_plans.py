"""Physical plans: no Python in the hot path, pruned scans, no single-task windows on facts."""

from __future__ import annotations

import pytest

from ticketflow.plans import reads, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [reads.list_tickets_page, reads.first_page_for_all_users,
                                 reads.ticket_list_items, reads.nest_children,
                                 reads.ticket_history, reports.status_durations,
                                 reports.first_response_times, reports.suggest_category])
def test_no_python_nodes(spark, sf01, capsys, job):
    plan = _plan(job(spark, sf01), capsys)
    assert not [n for n in PYTHON_NODES if n in plan]


def test_listing_reads_only_needed_ticket_columns(spark, sf01, capsys):
    plan = _plan(reads.list_tickets_page(spark, sf01), capsys)
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "reporter_id" in line]
    assert scans
    assert all("description" not in s and "resolved_at" not in s for s in scans)


def test_reporter_filter_reaches_the_scan(spark, sf01, capsys):
    from ticketflow.operators.listing import ListingRequest

    # Made-up claims of a student; a non-admin listing filters on the reporter id.
    req = ListingRequest(claims='{"sub": "est-00000001", "role": "estudiante"}')
    plan = _plan(reads.list_tickets_page(spark, sf01, request=req), capsys)
    assert "PushedFilters: [IsNotNull(reporter_id), EqualTo(reporter_id,est-00000001)]" in plan


def test_catalog_joins_are_broadcast(spark, sf01, capsys):
    plan = _plan(reads.ticket_list_items(spark, sf01), capsys)
    assert "BroadcastHashJoin" in plan
