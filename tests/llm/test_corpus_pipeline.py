"""Stages of the corpus pipeline on small made-up tables."""

import corpus_pipeline
from learnflow.llm import near_duplicates as near

SCHEMA = "doc_id long, text string, source string"


def test_near_copies_from_four_fifths_on_are_dropped(spark):
    words = [f"w{i}" for i in range(120)]
    close, far = words.copy(), words.copy()
    for k in (30, 80):
        close[k] = "new"  # 106 of 126 shingles are shared
    for k in (20, 50, 80):
        far[k] = "other"  # 101 of 131
    docs = spark.createDataFrame([(i, " ".join(w), "s") for i, w in enumerate((words, close, far))], SCHEMA)
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {0, 2}


def test_pairs_at_the_threshold_share_a_band():
    for threshold in (0.7, 0.8, 0.85, 0.9):
        rows = near.band_rows(threshold)
        assert (1 - threshold**rows) ** (near.MINIMA // rows) < 1e-6


def test_rows_without_an_id_of_their_own_are_judged_alone(spark, tmp_path):
    # Made-up texts: those that hold "idiot" or "scum" are labelled toxic.
    text = lambda i: " ".join(f"w{i}x{k}" for k in range(12))
    rows = [(i, text(i) + (" you idiot scum" if i % 4 == 0 else ""), "s") for i in range(200)]
    odd = [(None, "null id one two three", "s"), (None, "bad idiot scum", "s"), (500, "shared id first text", "s"), (500, "shared id other words", "s"), (500, "vile idiot scum", "s")]
    spark.range(200).selectExpr("id as doc_id", "int(id % 4 = 0) as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(rows + odd + [(None, text(1), "s"), (500, text(2), "s")], SCHEMA)
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources):
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
    want = [(i, text(i)) for i in range(200) if i % 4 and i != 2] + [(500, text(2)), *[odd[k][:2] for k in (0, 2, 3)]]
    assert sorted((r["text"], r["doc_id"]) for r in docs.collect()) == sorted((t, i) for i, t in want)


def test_columns_named_like_the_row_numbers_stay(spark, tmp_path):
    text = lambda i: " ".join(f"w{i}x{k}" for k in range(12))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(i, text(i // 2), "s", 7, 7, None) for i in range(20)], f"{SCHEMA}, _row int, _group int, _best string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources):
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
    assert sorted((r["doc_id"], r["_row"], r["_group"], r["_best"]) for r in docs.collect()) == [(i, 7, 7, None) for i in range(1, 20, 2)]
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in encoded) == list(range(1, 20, 2)) and all(r["n_tokens"] == len(r["ids"]) > 0 for r in encoded)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
