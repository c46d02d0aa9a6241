"""Line duplicates and fill-in-middle against brute-force versions on small made-up tables with odd rows."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from learnflow.llm import fill_in_middle as middle
from learnflow.llm import line_duplicates as lines

SCHEMA = "doc_id long, text string, place int, print string, keeper long, n long"


def _docs(spark, rows):
    """Made-up documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x", 2, 3) for i, t in rows], SCHEMA)


def _dropped(rows):
    """The lines of each row and which of them are dropped, worked out one by one."""
    low = lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s).strip(" \t\n\x0b\x0c\r")
    held = {}
    for i, t in rows:
        for line in (t or "").split("\n"):
            held.setdefault(low(line), set()).add(i)
    out = []
    for i, t in rows:
        own = (t or "").split("\n")
        last = lambda k: max((d for d in held[k] if d is not None), default=None)
        out.append((i, own, [len(low(x)) >= 40 and len(held[low(x)]) >= 5 and last(low(x)) != i for x in own]))
    return out


def test_shared_lines_stay_in_the_last_document(spark):
    shared, accents, short = "This Line Is Shared By A Great Many Documents", "É" * 39 + "Z", "x" * 39
    rows = [(i, f"own {i}\n {shared.upper() if i % 2 else shared}\t\r\n{accents}\n{short}\n\n{shared}\n") for i in range(8)]
    rows += [(100, accents.replace("É", "é")), (None, shared), (None, shared + "\nx"), (20, None), (21, ""), (22, "\n"), (7, rows[7][1]), (30, "a" * 50 + "\n" + "a" * 50)]
    rows += [(40 + i, "b" * 41) for i in range(4)] + [(43, "b" * 41 + "\n" + "b" * 41), (50, "\n".join([shared, *map(str, range(20_000)), shared]))]
    got = lines.line_duplicates(_docs(spark, rows)).collect()
    want = [(i, len(own), sum(out), "\n".join(x for x, o in zip(own, out) if not o)) for i, own, out in _dropped(rows)]
    key = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_many_shared_lines_are_joined_by_shuffle(spark, monkeypatch):
    monkeypatch.setattr(lines.attach, "__defaults__", ("left", 3))
    rows = [(i, "\n".join(f"line {k} is long enough to be counted as shared" for k in range(i % 5, 12))) for i in range(60)]
    got = {r["doc_id"]: r["n_dropped"] for r in lines.line_duplicates(_docs(spark, rows)).collect()}
    assert got == {i: sum(out) for i, _, out in _dropped(rows)}


def test_cuts_select_code_points():
    pick = random.Random(3)
    texts = ["", "a", "é" * 70_000, "a" * 200_000, "".join(pick.choice("aé日🙂") for _ in range(90_000)), "a" * 65_535 + "🙂" * 20_000 + "b", "日" * 100]
    kinds = set()
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        cuts = middle.Boundaries(data)
        kinds |= {type(c) for c in cuts.containers}
        assert cuts.code_points == len(text)
        for k in {0, len(text), *(pick.randrange(len(text) + 1) for _ in range(40))}:
            assert cuts.select(k) == len(text[:k].encode())
    assert {middle.Runs, middle.Sorted, middle.Bitmap} <= kinds


def test_rearranged_texts_are_restored(spark):
    rows = [(i, f"Tëxt {i} 🙂 <P <S> " * (i % 3) if i % 50 == 0 else f"Tëxt {i} 🙂 <P <S M> " * (1 + i % 4)) for i in range(300)]
    rows += [(None, "no id"), (7, None), (8, ""), (9, "x"), (9, "x"), (10, "long 日本 " * 40_000)]
    found = middle.fill_in_middle(_docs(spark, rows))
    got = found.withColumn("again", middle.restored(F.col("output"), F.col("form"))).collect()
    forms = set()
    for (i, text), r in zip(rows, got, strict=True):
        text = text or ""
        h = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(h[k : k + 8], 16) for k in (0, 8, 16, 24))
        a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
        plain = not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90
        form = "plain" if plain else "spm" if h4 % 100 < 20 else "psm"
        p, m, s = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
        output = {"plain": text, "spm": s + p + m, "psm": p + s + m}[form]
        forms.add(form)
        assert (r["doc_id"], r["n"], r["form"], r["output"], r["again"]) == (i, len(text), form, output, text)
        assert (r["prefix_chars"], r["middle_chars"]) == ((None, None) if plain else (a, b - a))
    assert forms == {"plain", "spm", "psm"}


def test_empty_tables(spark):
    none = _docs(spark, [(1, "x")]).where("false")
    assert lines.line_duplicates(none).count() == 0 and middle.fill_in_middle(none).count() == 0
