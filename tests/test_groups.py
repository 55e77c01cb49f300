"""Connected groups equal those of a plain union-find."""

from __future__ import annotations

import random

import pytest

from ticketflow.operators.groups import connected_groups


def plain_groups(links):
    root = {x: x for link in links for x in link}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in root}


def a_chain():
    nodes = random.Random(3).sample(range(-40, 40), 60)
    return list(zip(nodes, nodes[1:]))


@pytest.mark.parametrize("links", [
    a_chain(),
    [(7, n) for n in range(8, 60)] + [(7, 1), (100, 101)],
    [(a, b) for r in [random.Random(5)] for a, b in [(r.randrange(90), r.randrange(90)) for _ in range(70)] if a != b],
    [(1, 2), (2, 1), (1, 2)],
], ids=["chain", "star", "random", "repeated"])
def test_groups_equal_union_find(spark, links):
    got = {r.node: r.root for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == plain_groups(links)


def test_links_that_join_nothing(spark):
    assert connected_groups(spark.createDataFrame([(4, 4)], "a long, b long")).count() == 0
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0
