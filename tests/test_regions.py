"""Regions of made-up link graphs, against reachability worked out pair by pair."""

import random

import pytest

from crawlframe.operators import regions


def by_hand(links):
    nodes = sorted({n for link in links for n in link})

    def reach(start, pairs):
        seen, todo = {start}, [start]
        while todo:
            here = todo.pop()
            new = {b for a, b in pairs if a == here} - seen
            seen |= new
            todo += new
        return seen

    ahead = {n: reach(n, links) for n in nodes}
    either = {n: reach(n, links | {(b, a) for a, b in links}) for n in nodes}
    component = {n: sorted(m for m in ahead[n] if n in ahead[m]) for n in nodes}
    core = min(component.values(), key=lambda c: (-len(c), c[0]))

    def region(n):
        if n in core:
            return "core"
        if core[0] in ahead[n]:
            return "in"
        if n in ahead[core[0]]:
            return "out"
        return "attached" if n in either[core[0]] else "apart"

    return {(n, component[n][0], len(component[n]), region(n)) for n in nodes}


def found(spark, links):
    table = spark.createDataFrame(sorted(links) * 2, "a string, b string")
    return {tuple(r) for r in regions.regions(table, "a", "b").collect()}


@pytest.mark.parametrize("size, n_links", [(12, 14), (40, 48)])
def test_random_graphs_and_their_reverse(spark, size, n_links):
    rng = random.Random(size)
    links = {(f"h{rng.randrange(size)}", f"h{rng.randrange(size)}") for _ in range(n_links)} | {("loner", "loner"), ("é", "z")}
    assert found(spark, links) == by_hand(links)
    swapped = {(n, c, k, {"in": "out", "out": "in"}.get(r, r)) for n, c, k, r in by_hand(links)}
    assert found(spark, {(b, a) for a, b in links}) == swapped


def test_every_region(spark):
    links = {("b", "c"), ("c", "b"), ("a", "b"), ("c", "d"), ("a", "side"), ("x", "y")}
    assert {n: r for n, _, _, r in found(spark, links)} == {
        "a": "in", "b": "core", "c": "core", "d": "out", "side": "attached", "x": "apart", "y": "apart"}


def test_no_links(spark):
    assert regions.regions(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0
