"""Connected components against a direct search."""

import random

import pytest

from fieldcount.llm.components import linked_groups

_random = random.Random(11)


def _groups(links):
    root = {n: n for pair in links for n in pair}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        root[find(a)] = find(b)
    groups = {}
    for n in root:
        groups.setdefault(find(n), set()).add(n)
    return {frozenset(g) for g in groups.values()}


_chain = _random.sample(range(10_000, 1 << 40), 60)
CHAIN = list(zip(_chain, _chain[1:]))
STAR = [(1000, n) for n in range(100, 160)]
SPARSE = [tuple(_random.sample(range(2000, 2300), 2)) for _ in range(140)]


@pytest.mark.parametrize("links", [[], [(-5, 7)], [(7, -5), (-5, 7), (7, 8)], CHAIN + STAR + SPARSE])
def test_linked_groups(spark, links):
    rows = linked_groups(spark.createDataFrame(links, "src long, dst long")).collect()
    found = {}
    for node, group in rows:
        found.setdefault(group, set()).add(node)
    assert {frozenset(g) for g in found.values()} == _groups(links)
    assert all(group in nodes for group, nodes in found.items())
    assert len(rows) == sum(map(len, found.values()))
