"""Claims that are no JSON object leave a command unauthenticated."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ticketflow.functions.claims import actor, with_actor

# Made-up claims for this test.
CASES = [
    ('{"user_id": "u1", "role": "Admin"}', True), (' {"sub": "u2"} ', True), ('{"id": 7}', True),
    ('{"user_id": "u1"} junk', False), ('{"user_id": "u1"}, {"id": "u2"}', False), ("{'user_id': 'u1', 'role': 'admin'}", False),
    ('[{"user_id": "u1"}]', False), ('{"user_id": "u1"', False), ('"u1"', False), ("", False), (None, False), ("{}", False),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(CASES)], "i int, claims string")
    return {r.i: r.a for r in rows.select("i", actor(F.col("claims")).alias("a")).collect()}


@pytest.mark.parametrize("case", range(len(CASES)))
def test_only_json_objects_authenticate(parsed, case):
    assert parsed[case].authenticated == CASES[case][1]
    if not CASES[case][1]:
        assert not parsed[case].role


def test_actor_columns_parse_each_text_once(spark, parsed):
    rows = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(CASES)], "i int, claims string")
    actors = with_actor(rows)
    assert actors._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    for r in actors.collect():
        assert (r.actor_id, r.role, r.email, r.full_name, r.authenticated) == tuple(parsed[r.i])
