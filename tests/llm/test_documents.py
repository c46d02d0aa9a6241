"""Document operators against brute-force versions on small made-up tables with odd rows."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from learnflow.llm import exact_duplicates as exact
from learnflow.llm import near_duplicates as near
from learnflow.llm import personal_data as personal
from learnflow.llm import secret_ownership as secrets
from learnflow.llm import source_mix as mix
from learnflow.llm import toxicity as toxic

SCHEMA = "doc_id long, text string, source string, lang string, kept string, rows long, n long"


def _docs(spark, texts, first=0):
    """Made-up documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(first + i, t, f"s{i % 3}" if i % 7 else None, "en", "x", 1, 2) for i, t in enumerate(texts)], SCHEMA)


def _words(n, seed=0):
    return " ".join(f"w{(i * 7919 + seed * 104729) % 10007}" for i in range(n))


@pytest.fixture(scope="module")
def texts():
    base = _words(120)
    edited = [base.replace(f" w{(k * 7919) % 10007} ", " changed ", 1) for k in (3, 60, 110)]
    far = " ".join(base.split()[:60]) + " " + _words(60, 5)
    return [None, "", "  \n", "one two", "One TWO", "é É", "É é", base, base.upper(), base + " ", *edited, far, _words(30_000, 2), _words(30_000, 2) + " end", "five words are just enough"]


def test_near_duplicates(spark, texts):
    got = {r["doc_id"]: r for r in near.near_duplicates(_docs(spark, texts)).collect()}
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:  # spread the smallest id over links until nothing moves
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = min(group[i], group[j])
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)
    }


def test_large_groups_meet_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near, "SIGNATURE_BLOCK", 5)
    monkeypatch.setattr(near, "SET_BLOCK", 4)
    words = _words(200).split()
    docs = _docs(spark, [" ".join([*words[:k], f"new{k}", *words[k + 1 :]]) for k in range(0, 180, 6)])
    assert {r["component_id"] for r in near.near_duplicates(docs).collect()} == {0}


def test_exact_duplicates(spark, texts):
    low = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    got = {r["doc_id"]: r for r in exact.exact_duplicates(_docs(spark, texts)).collect()}
    for i, t in enumerate(low):
        same = [j for j, u in enumerate(low) if u == t]
        r = got[i]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), max(same) == i)
        assert r["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()


def test_equal_fingerprints_of_different_texts(spark, monkeypatch):
    # Every text of the same length collides, so only the comparison tells them apart.
    monkeypatch.setattr(exact, "PRIMES", (1, 1))
    docs = _docs(spark, ["aa", "ab", "aa", "b", "b"])
    from_tasks = exact.exact_duplicates(docs).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in from_tasks) == [(0, 2, 2), (1, 1, 1), (2, 2, 2), (3, 4, 2), (4, 4, 2)]


def test_chunk_hashes_combine():
    data = exact.np.frombuffer(_words(40_000).encode(), exact.np.uint8)
    whole = exact.fingerprint(data)
    slow = [0, 0]
    for b in data[:1000].tolist():
        slow = [(h * r + b + 1) % p for h, r, p in zip(slow, exact.BASES, exact.PRIMES)]
    assert exact.chunk_hash(data[:1000]) == tuple(slow)
    left, right = exact.chunk_hash(data[:50_000]), exact.fingerprint(data[50_000:])
    assert exact.combine(left, (right >> 31, right & (2**31 - 1)), len(data) - 50_000) == (whole >> 31, whole & (2**31 - 1))


def test_source_mix(spark, texts):
    docs = _docs(spark, [*texts, *[_words(5 + i % 40, i) for i in range(300)]])
    rows = mix.source_mix(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix.source_mix(docs.repartition(5)).collect()))
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    size, taken, target = {}, {}, {}
    for r in rows:
        s = source[r["doc_id"]]
        size[s], taken[s], target[s] = size.get(s, 0) + r["size"], taken.get(s, 0) + r["taken"], r["target"]
        assert r["taken"] <= 3 * r["size"]
    order = sorted(size, key=lambda s: (s is None, s))
    weight, total, full = {s: i % 3 + 1 for i, s in enumerate(order)}, sum(size.values()), set()
    while True:  # share by weight; sources over three times their size are cut there and the rest is shared again
        left = total - sum(3 * size[s] for s in full)
        want = {s: 3 * size[s] if s in full else left * weight[s] / sum(weight[o] for o in order if o not in full) for s in order}
        over = {s for s in order if want[s] > 3 * size[s]}
        if not over:
            break
        full |= over
    assert target == pytest.approx(want)
    # A source with a document of 30,000 words can miss by half of it at most.
    longest = {s: max(r["size"] for r in rows if source[r["doc_id"]] == s) for s in order}
    assert all(abs(taken[s] - want[s]) <= (5 if longest[s] < 1000 else longest[s] / 2) for s in order)
    assert min(longest.values()) < 1000


def test_knapsack_is_exact():
    assert sum(k * v for k, v in mix.knapsack(23, [(9, 2), (7, 1), (5, 5)]).items()) == 23
    assert mix.knapsack(4, [(5, 3)]) == {5: 1} and mix.knapsack(2, [(5, 3)]) == {}


def test_secrets(spark):
    # Made-up credentials; the first is shared by three owners.
    shared = "AKIA" + "A1B2C3D4E5F6G7H8"
    rows = [
        (1, f"𝒳 Token: \"abcdefghijkl\" secret=password:abcdefghijklm {shared}", "a"), (2, shared, "b"), (3, shared, "c"),
        (4, None, None), (5, "ghp_" + "a1B2" * 9 + " 0123456789abcdef", "d"), (5, "API_KEY = 'AAAAAAAAAAAA'", "d"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, owner string")
    got = secrets.secret_ownership(docs, F.col("owner"), F.col("owner")).orderBy("doc_id", "spans").collect()
    assert [r["spans"] for r in got] == [
        "assign:2:22,access:54:74", "access:0:20", "access:0:20", "", "assign:0:23", "service:0:40,hex:41:57",
    ]
    assert [(r["n_live"], r["n_example"], r["most_owners"]) for r in got[:2]] == [(1, 1, 3), (0, 1, 3)]
    assert got[3]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_personal_data(spark):
    # Made-up addresses and numbers.
    text = "é a.b@c.example.org@x 1.2.3.4.5.6.7.300 x 4111 1111 1111 1111 +1 (555) 010-9999. phone 555-010-1234 order 555-010-1234"
    got = personal.personal_data(_docs(spark, [text, None])).orderBy("doc_id").collect()
    assert got[0]["spans"].split(",")[:4] == ["email:2:19", "ip:22:29", "card:42:61", "phone:62:79"]
    assert got[0]["spans"].split(",")[4:] == ["local_phone:87:99"] and got[1]["spans"] == ""


def test_chosen_spans_never_overlap(monkeypatch):
    rng = personal.np.random.default_rng(3)
    spans = [(0, int(a), int(a + n)) for a, n in zip(rng.integers(0, 900, 300), rng.integers(1, 30, 300))]
    fixed = [(1, 100, 140), (2, 130, 150), (0, 400, 410)]
    scores = rng.random(300)
    monkeypatch.setattr(personal, "candidates", lambda text: spans)
    monkeypatch.setattr(personal, "features", lambda text, *r: r)
    monkeypatch.setattr(personal.boosting, "probability", lambda margins: scores)
    trees = personal.boosting.BoostedTrees(*[personal.np.zeros((0, 1))] * 3)
    taken, want = [(a, b) for _, a, b in fixed], []
    for _, (kind, a, b) in sorted(zip(-scores, spans)):
        if all(b <= c or d <= a for c, d in taken):
            taken.append((a, b))
            want.append((len(personal.BASE) + kind, a, b))
    assert personal.select("", fixed, trees, (0.0,)) == sorted(want)


def test_selection_on_unseen_examples():
    trees, least = personal.model()
    rows = personal.examples(1500, seed=99)
    picked = [personal.boosting.probability(trees.margins(personal.np.array([personal.features(*r[:4])], float)))[0] >= least[r[1]] for r in rows]
    right = sum(p == bool(r[4]) for p, r in zip(picked, rows)) / len(rows)
    assert right > 0.9


def test_toxicity_on_unseen_documents(spark):
    # Made-up texts: those with an insult in them are labelled toxic.
    marks = toxic.CATEGORIES["insult"] + toxic.CATEGORIES["contempt"]
    docs = _docs(spark, [_words(40, i) + (f" {marks[i % 10]} and {marks[(i * 3) % 10]}!" if i % 4 == 0 else "") for i in range(600)] + [None, ""])
    labels = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    got = {r["doc_id"]: r["is_toxic"] for r in toxic.toxicity(docs, labels).collect()}
    assert sum(got[i] == (i % 4 == 0) for i in range(300, 600)) >= 297 and not got[600] and not got[601]
    assert not any(r["is_toxic"] for r in toxic.toxicity(docs, labels.where("toxic = 0")).collect())


def test_few_toxic_labels_leave_clean_documents_alone(spark):
    # Made-up texts of common words; a dozen of those with an insult are labelled toxic.
    rng = toxic.np.random.default_rng(5)
    text = lambda i: " ".join(f"w{k}" for k in rng.zipf(1.3, 150) % 3000) + (" you idiot" if i % 8 == 0 else "")
    docs = _docs(spark, [text(i) for i in range(800)])
    labels = spark.range(96).select(F.col("id").alias("doc_id"), (F.col("id") % 8 == 0).cast("int").alias("toxic"))
    got = {r["doc_id"]: r["is_toxic"] for r in toxic.toxicity(docs, labels).collect()}
    assert sum(not got[i] for i in range(800) if i % 8) >= 0.95 * 700


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    rng = toxic.np.random.default_rng(7)
    data = rng.integers(97, 123, 5_000, dtype=toxic.np.uint8)
    data[rng.random(5_000) < 0.01] = 32
    offsets = toxic.np.array([0, 1_700, 1_700, 5_000])
    whole = toxic.texts.word_hashes(data, offsets)
    monkeypatch.setattr(toxic.texts, "PIECE_BYTES", 64)  # shorter than many words
    parts = toxic.texts.word_hashes(data, offsets)
    assert (whole[0] == parts[0]).all() and (whole[1] == parts[1]).all()


def test_empty_tables(spark):
    none = _docs(spark, ["x"]).where("false")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for out in (
        near.near_duplicates(none), exact.exact_duplicates(none), mix.source_mix(none), personal.personal_data(none),
        secrets.secret_ownership(none, F.col("source"), F.col("lang")), toxic.toxicity(none, labels),
    ):
        assert out.count() == 0
