"""Every query with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from ticketflow import plans
from ticketflow.plans import sql as reference

from compare import assert_same


@pytest.mark.parametrize("name", ["ticket_versions", "detect_ticket_probing"])
def test_matches_reference_sql_in_many_ranges(spark, many_ranges, odd, name):
    got = plans.job(name)(spark, odd)
    assert got.count() > 0
    assert_same(got, odd, reference.load(name))
