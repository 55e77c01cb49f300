"""Fixtures: an odd document table and an empty one."""

from __future__ import annotations

import pytest

from samples import prose, table


@pytest.fixture(scope="session")
def odd_rows():
    long = prose(1, 20_000)
    rows = [(i, prose(i, 30 + i), "en" if i % 2 else "de", f"s{i % 3}") for i in range(10, 40)]
    return rows + [
        (1, None, "en", "s0"), (2, "", None, None), (3, " \t\n ", "en", "s1"), (4, long, "en", "s0"),
        (5, long + " tail", "en", "s0"), (6, "one", "de", "s2"), (None, "no id here", None, "s0"),
        (7, rows[0][1], "en", "s1"), (7, rows[0][1], "en", "s1"), (8, "ñandú É|# ümlaut", "es", "")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return table(spark, odd_rows)


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [])
