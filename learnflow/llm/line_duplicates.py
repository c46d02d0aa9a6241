"""Drop lines that many documents share, such as menus, licence notes and other boilerplate.

Every line is normalised and hashed where its text is read; only hashes and
places travel. Documents are counted per hash, the places of lines to drop
are gathered per document, and the lines left are put together again by
position. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnflow.operators.joins import attach, small_side
from learnflow.session import materialize, run_dir

#: Lines shorter than this many code points are left alone, however common.
LEAST_CHARACTERS = 40
#: A line in this many documents stays in one of them only.
LEAST_DOCUMENTS = 5
WHITE_SPACE = " \t\n\x0b\x0c\r"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _keys(text: Column) -> Column:
    """Each line in lower case (A to Z only), without white space at its ends."""
    # lower() is faster than translate(), and the same where all characters are ASCII.
    low = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _CAPITALS, _SMALL))
    return F.transform(_lines(low), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))


def line_duplicates(docs: DataFrame, least_characters: int = LEAST_CHARACTERS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_lines`` before dropping, ``n_dropped`` and the ``kept`` text.

    Lines are the same if they are equal in lower case (A to Z only) without
    white space at their ends. Those of ``least_characters`` or more that
    ``least_documents`` or more documents hold are dropped from all but the
    one with the largest doc_id, which keeps each of its copies. NULL and empty texts are one empty line.
    Documents are told apart by doc_id, and all rows without one count as a single document, the smallest.
    Repeated rows each get a row. Extra columns are ignored, and an empty
    table gives an empty result. The lines of one document are held together, so a text must fit a task.
    """
    folder = run_dir(docs.sparkSession, "line-duplicates")
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    # What is dropped depends on doc_id and text alone, so these identify a row.
    row = {"id": F.coalesce("doc_id", F.lit(0).cast("long")), "print": F.xxhash64("text", F.col("doc_id").isNull())}
    each = read.select("doc_id", *[c.alias(n) for n, c in row.items()], F.posexplode(_keys(F.col("text"))).alias("place", "line"))
    # Two hashes with seeds of their own make 128 bits.
    hashes = [F.xxhash64(F.lit(seed), "line").alias(f"hash_{seed}") for seed in (1, 2)]
    hashed = each.where(F.length("line") >= least_characters).select("doc_id", "id", "print", "place", *hashes)
    key = ["hash_1", "hash_2"]
    # Tasks fold the copies of a line before the shuffle. Few lines have so many rows that their documents must be told apart.
    rows = hashed.groupBy(*key).agg(F.count("*").alias("rows"), F.max("doc_id").alias("keeper"))
    common = materialize(rows.where(F.col("rows") >= least_documents), f"{folder}/common")
    found = materialize(attach(hashed, common, key, "rows", "inner"), f"{folder}/found")
    spread = found.groupBy(*key, "doc_id").agg(F.count("*").alias("rows")).groupBy(*key)
    shared = spread.agg(F.count("*").alias("documents"), F.sum("rows").alias("rows")).where(F.col("documents") >= least_documents)
    shared = materialize(shared.select(*key, "rows"), f"{folder}/shared")
    dropped = attach(found.where(~F.col("doc_id").eqNullSafe(F.col("keeper"))), shared.withColumn("shared", F.lit(True)), key, "rows", "inner")
    places = materialize(dropped.groupBy("id", "print").agg(F.collect_set("place").alias("places")), f"{folder}/places")

    lines = _lines(F.col("text"))
    last = F.size(lines) - 1
    left = F.transform(F.array_except(F.sequence(F.lit(0), last), F.col("places")), lambda n: F.get(F.col("lines"), n))
    marked = read.select("doc_id", "text", *[c.alias(n) for n, c in row.items()]).join(small_side(places), ["id", "print"], "left")
    split = marked.select("doc_id", "text", "places", lines.alias("lines"))
    return split.select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"), F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("long").alias("n_dropped"),
        F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("kept"),
    )
