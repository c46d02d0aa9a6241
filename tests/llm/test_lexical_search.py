"""Ranked search against a brute-force version on small made-up tables with odd rows."""

import math
import random
import re
from collections import Counter

import pytest

from learnflow.llm import lexical_search as lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def _ranked(docs, items, k):
    held = [(i, _terms(t)) for i, t in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    N, L, df = len(held), sum(n for *_, n in held), Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c, n in held:
            m = 100 - 25 + (25 * n * N) // L
            add = lambda t: math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * ((1_000_000_000 * c[t]) // (1000 * c[t] + 12 * m))
            if (s := sum(r * add(t) for t, r in _terms(text).items() if t in c)) > 0:
                scored.append((-s, doc is None, doc or 0, doc))
        out += [(item, r + 1, d, -s) for r, (s, _, _, d) in enumerate(sorted(scored)[:k])]
    return out


@pytest.mark.parametrize("together", [1_000, 7])
def test_equals_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(lexical, "SHARD", 50)
    monkeypatch.setattr(lexical, "PIECE", 40)
    monkeypatch.setattr(lexical, "ITEMS_TOGETHER", together)
    pick = random.Random(1)
    word = lambda: f"W{int(pick.paretovariate(0.6)) % 900}" + pick.choice(["", "", "é", "_", "日"])
    text = lambda n: pick.choice([" ", ", ", "\x7f"]).join(word() for _ in range(n))
    docs = [(i, text(pick.randrange(1, 60))) for i in range(900)]
    copies = [(1000 + i, docs[5][1]) for i in range(200)]  # more equal scores than places
    odd = [(None, docs[5][1]), (None, None), (2000, ""), (2001, " ,.- "), (2002, text(20_000)), (3, "W1 W2"), (3, "W1 W2")]
    items = [(i, text(30)) for i in range(20)] + [(20, docs[5][1]), (21, None), (22, "..."), (23, "unseen"), (None, "w1 W1 w3")]
    table = spark.createDataFrame([(*d, 1, 2) for d in docs + copies + odd], "doc_id long, text string, term int, shard int")
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, score int")
    got = [tuple(r) for r in lexical.lexical_search(table.repartition(5), asked).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(got, key=key) == sorted(_ranked(docs + copies + odd, items, 20), key=key)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert lexical.lexical_search(docs.where("false"), items).count() == 0
    assert lexical.lexical_search(docs, items.where("false")).count() == 0
