"""Round trips of token ids, token files, archives and neighbour search, with damaged input."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from learnflow.llm import blobs, bpe, curve_neighbours, packed_tokens, web_archive
from learnflow.session import run_dir

TEXTS = ["", "I'll've  don't\n\n x ", "a" * 3000, "<|endoftext|> a<|endoftext|>", "日本語 Ԙ ֋ 🙂👩‍👧 \x85 \x1c", "The Éléphant 12³ ½ — naïve", "hello hello worldly worlds"]


def test_ids_and_text_as_the_library(spark):
    library = Tokenizer.from_str(bpe.tokenizer_file())
    docs = spark.createDataFrame(list(enumerate([*TEXTS, None])), "doc_id long, text string")
    for r in bpe.token_ids(docs, bpe.tokenizer_file()).collect():
        text = [*TEXTS, ""][r["doc_id"]]
        assert r["ids"] == library.encode(text, add_special_tokens=False).ids and r["decoded"] == text


def test_packing_round_trip():
    rng = np.random.default_rng(0)
    for n in [0, 1, 59, 60, 61, *rng.integers(2, 500, 100)]:
        ids = (rng.integers(0, 1 << 63, n) >> rng.integers(0, 63, n)).astype(np.uint64)  # some need the escape
        words, firsts = packed_tokens.pack(ids)
        assert (packed_tokens.unpack(words, n) == ids).all() and len(firsts) == len(words)


def test_token_files(spark, monkeypatch):
    monkeypatch.setattr(packed_tokens, "BLOCK_DOCUMENTS", 2)
    monkeypatch.setattr(packed_tokens, "FILE_BLOCKS", 2)
    docs = spark.createDataFrame([(100 - i, t) for i, t in enumerate(TEXTS * 3)], "doc_id long, text string")
    path = run_dir(spark, "tokens")
    packed_tokens.write_tokens(docs, path, bpe.tokenizer_file(), 2)
    library, start = Tokenizer.from_str(bpe.tokenizer_file()), 0
    got = packed_tokens.read_tokens(spark, path).orderBy("doc_id").collect()
    for r, (doc_id, text) in zip(got, sorted((d.doc_id, d.text) for d in docs.collect()), strict=True):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (r["doc_id"], r["start"], r["n_tokens"], r["ids_crc32"]) == (doc_id, start, len(ids), packed_tokens.zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_files_are_numbered_by_their_counter(spark, tmp_path):
    # The random middle of the made-up names has a part that looks like a counter.
    for k in range(3):
        (tmp_path / f"part-00002-5d6f0a1e-c12f-4c3a-9b1c-c7aa00000000-c{k:03}.txt").write_bytes(b"%d" % k)
    got = {bytes(r["content"]): r["part"] for r in blobs.read(spark, str(tmp_path)).collect()}
    assert got == {b"0": 2_000_000, b"1": 2_000_001, b"2": 2_000_002}


def test_damaged_token_file():
    block = packed_tokens.to_block([7, 8], [[1, 2, 3], []]) + packed_tokens.END
    assert [(i, v.tolist()) for i, v in packed_tokens.blocks(block)] == [(7, [1, 2, 3]), (8, [])]
    with pytest.raises(ValueError):
        list(packed_tokens.blocks(block[:-8] + b"\0" * 8))


def test_archive_round_trip(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "GROUP_BYTES", 500)
    monkeypatch.setattr(web_archive, "GROUPS_PER_FILE", 2)
    long = "<p>é</p>" * 30
    rows = [(5, "http://a/ b\n", long), (3, None, long), (9, "u", None), (1, "u", "short"), (2, "u", "short"), (7, "u", long + "x"), (8, "u", long), (None, "v", long)]
    path = run_dir(spark, "archive")
    web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r["page_id"]: r for r in web_archive.read_archive(spark, path).collect()}
    assert {p: r["refers_to"] for p, r in got.items()} == {5: 3, 3: None, 9: None, 1: None, 2: None, 7: None, 8: 3, None: 3}
    assert {p: r["payload_bytes"] for p, r in got.items()} == {p: len((h or "").encode()) for p, _, h in rows}
    assert {p: r["payload_digest"] for p, r in got.items()} == {p: hashlib.sha256((h or "").encode()).hexdigest() for p, _, h in rows}
    assert {p: r["record_type"] for p, r in got.items()} == {p: "revisit" if p in (5, 8, None) else "response" for p in got}
    assert got[5]["url"] == "http://a/%20b%0A" and got[3]["url"] is None


def test_archives_start_anew_after_some_groups(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "GROUP_BYTES", 2_000)
    monkeypatch.setattr(web_archive, "GROUPS_PER_FILE", 3)
    rng = np.random.default_rng(1)
    rows = [(i, "u", " ".join(map(str, rng.integers(0, 1 << 30, 60)))) for i in range(200)]
    path = run_dir(spark, "archive")
    web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2), path)
    files = [bytes(r["content"]) for r in blobs.read(spark, path).collect()]
    assert len(files) > 8 and max(map(len, files)) < 3 * 3_000 + web_archive.DICTIONARY_BYTES + 100
    assert sorted(r["page_id"] for r in web_archive.read_archive(spark, path).collect()) == list(range(200))


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (-1, "c"), (None, "")], "doc_id long, text string")
    for rows, want in ((docs, [None, None, -1]), (docs.where("false"), [])):
        path = run_dir(spark, "tokens")
        packed_tokens.write_tokens(rows, path, bpe.tokenizer_file(), 2)
        assert [r["doc_id"] for r in packed_tokens.read_tokens(spark, path).orderBy("start").collect()] == want
        assert bpe.token_ids(rows, bpe.tokenizer_file()).count() == len(want)
    path = run_dir(spark, "archive")
    web_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert web_archive.read_archive(spark, path).count() == 0


def test_damaged_record():
    good = web_archive.record(1, "u", b"body", None, "1970-01-01T00:00:00Z")
    assert web_archive.parse(good)[0]["warc-type"] == "response"
    for bad in (good[:-1], good.replace(b"Content-Length: ", b"Content-Length: 9", 2), good.replace(b"WARC-Date", b"Date")):
        with pytest.raises(ValueError):
            web_archive.parse(bad)


def test_curve_visits_every_cell_in_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = curve_neighbours.hilbert_keys(cells, 3)
    path = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(curve_neighbours, "WINDOW", 40)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 8))
    x[200:260] = x[200]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(400, None), (450, [0.0] * 8), (500, [float("nan")] * 8), (550, [None] * 8), (600, [1.0])]
    got = curve_neighbours.curve_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = []
    for q in range(0, 400, 50):
        s = np.round(unit @ unit[q], 10)
        s[q] = -9
        want += [(q, n + 1, int(i)) for n, i in enumerate(np.lexsort((np.arange(400), -s))[:5])]
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in got.collect()) == want
    assert curve_neighbours.curve_neighbours(spark.createDataFrame(odd, "vec_id long, embedding array<double>")).count() == 0
