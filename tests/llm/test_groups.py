"""Connected components of made-up link tables."""

import random

from learnflow.llm import groups


def _components(spark, links):
    found = groups.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len({r.node for r in found}) == len(found)
    return {r.node: r.component for r in found}


def test_components_of_odd_links(spark):
    star = [(50, n) for n in range(40, 60)]  # has a link from 50 to itself
    assert _components(spark, [*star, (2, 1), (1, 2), (2, 3), (7, 7)]) == {1: 1, 2: 1, 3: 1} | {n: 40 for n in range(40, 60)}
    assert _components(spark, []) == {}


def test_long_chains_take_few_steps(spark, monkeypatch):
    steps = []
    write = groups.materialize
    monkeypatch.setattr(groups, "materialize", lambda df, path: steps.append(path) or write(df, path))
    assert _components(spark, [(n, n + 1) for n in range(1000)]) == dict.fromkeys(range(1001), 0)
    assert len(steps) < 30


def test_components_equal_union_find(spark):
    pick = random.Random(5)
    links = [(pick.randrange(600), pick.randrange(600)) for _ in range(280)]
    known = groups.Links(600)
    for a, b in links:
        known.join(a, b)
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert _components(spark, links) == {n: known.root(n) for n in linked}
