"""Sessions, failure sequences and chances of finishing against brute-force versions on small made-up logs."""

import itertools
import random

import numpy as np
import pytest

from learnflow.operators import paths, sessions

EVENT = "user_id long, step_id long, timestamp long, action string"
ANSWER = "user_id long, step_id long, timestamp long, submission_status string"


def test_sessions(spark):
    pick = random.Random(2)
    rows = [(u, pick.choice([None, 1, 2, 3]), 86_400 * 10 - 2_000 + pick.randrange(40_000), None) for u in range(6) for _ in range(30)]
    rows += [(9, 1, 100, "a"), (9, 2, 1_900, "a"), (9, 2, 1_900, "a"), (9, 3, 3_701, "a"), (8, None, -5, "a")]  # exactly idle, a copy, one second more
    want = []
    for u in {r[0] for r in rows}:
        own, held = sorted(((r[2], r[1]) for r in rows if r[0] == u), key=lambda r: r[0]), []
        for t, step in own:
            if held and t - held[-1][0] > 1_800:
                want.append((u, held))
                held = []
            held.append((t, step))
        want.append((u, held))
    want = [(u, h[0][0], h[-1][0], h[-1][0] - h[0][0], len(h), len({s for _, s in h} - {None})) for u, h in want]
    got = sessions.learner_sessions(spark.createDataFrame(rows, EVENT).repartition(7))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    # A session over midnight stays whole.
    night = spark.createDataFrame([(1, 1, 86_399, "a"), (1, 2, 86_401, "a")], EVENT)
    assert [tuple(r) for r in sessions.learner_sessions(night).collect()] == [(1, 86_399, 86_401, 2, 2, 2)]


def test_dropout_paths(spark):
    pick = random.Random(4)
    labels = {u: int(u % 5 == 0) for u in range(60)}
    rows = [(u, pick.randrange(6), 10 * pick.randrange(12), pick.choice(["wrong", "wrong", "correct", " wrong"])) for u in range(70) for _ in range(7)]
    first = {}
    for u, step, t, status in rows:
        if status == "wrong" and u in labels:
            first[u, step] = min(t, first.get((u, step), t))
    follows = lambda u, seq: all((u, s) in first for s in seq) and all(first[u, a] < first[u, b] for a, b in zip(seq, seq[1:]))
    leavers = sum(v == 0 for v in labels.values())
    want = set()
    for n in range(1, 7):
        for seq in itertools.permutations(range(6), n):
            left, done = (sum(follows(u, seq) for u, v in labels.items() if v == label) for label in (0, 1))
            if left and left * 20 >= leavers:
                want.add((seq, left, round(left / leavers, 9), done, round(done / 12, 9)))
    got = paths.dropout_paths(spark.createDataFrame(rows + rows[:50], ANSWER), spark.createDataFrame(list(labels.items()), "user_id long, label int"))
    assert {(tuple(r[0]), r[1], round(r[2], 9), r[3], round(r[4], 9)) for r in got.collect()} == want and any(len(w[0]) > 2 for w in want)
    alone = paths.dropout_paths(spark.createDataFrame(rows, ANSWER), spark.createDataFrame([(1, 0)], "user_id long, label int")).collect()
    assert alone and all(r["finisher_share"] is None for r in alone)


def test_chances_of_finishing_equal_a_direct_solution(spark):
    pick = random.Random(6)
    labels = [(u, int(u % 3 == 0)) for u in range(80)]
    rows = [(u, pick.choice([None, *range(5), 2**60]), pick.randrange(50), "viewed") for u in range(80) for _ in range(pick.randrange(1, 9))]
    moves = paths.step_moves(spark.createDataFrame(rows, EVENT), spark.createDataFrame(labels, "user_id long, label int"))
    got = {(r[0], r[1]): r for r in paths.finish_chances(moves).collect()}
    held, order = {}, {}
    for u, step, t, _ in rows:
        if step is not None:
            order.setdefault(u, {})
            order[u][step] = min(t, order[u].get(step, t))
    index = {p: i for i, p in enumerate(got)}
    a, b = np.eye(len(got)), np.zeros(len(got))
    for u, steps in order.items():
        path = [None, *sorted(steps, key=lambda s: (steps[s], s))]
        pairs = list(zip(path, path[1:]))
        for p, after in itertools.zip_longest(pairs, pairs[1:]):
            held[p] = held.get(p, 0) + 1
            if after is None:
                b[index[p]] += dict(labels)[u]
            else:
                a[index[p], index[after]] -= 1 / got[p]["users"]
    assert held == {p: r["users"] for p, r in got.items()}
    exact = np.linalg.solve(a, b / [held[p] for p in index])
    assert [got[p]["finish_chance"] for p in index] == pytest.approx(list(exact), rel=1e-6, abs=1e-12)
    assert sum(r["users"] * r["finish_chance"] for p, r in got.items() if p[0] is None) == pytest.approx(sum(v for u, v in labels if u in order))
    assert paths.finish_chances(moves.where("false")).count() == 0
