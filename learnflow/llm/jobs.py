"""Corpus jobs ``(spark, data_dir) -> DataFrame`` over the whole ``documents``, ``pages`` and ``embeddings`` tables."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnflow.llm import bpe, curve_neighbours as curves, packed_tokens, web_archive as archive
from learnflow.llm import exact_duplicates as exact
from learnflow.llm import fill_in_middle as middle
from learnflow.llm import lexical_search as lexical
from learnflow.llm import line_duplicates as lines
from learnflow.llm import near_duplicates as near
from learnflow.llm import personal_data as personal
from learnflow.llm import secret_ownership as secrets
from learnflow.llm import source_mix as mix
from learnflow.llm import toxicity as toxic
from learnflow.session import run_dir

#: The id that ends each document in a token file.
END_ID = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secret_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document, and whether many owners share them. A source owns one repository per language."""
    return secrets.secret_ownership(_table(spark, data_dir, "documents"), F.col("source"), F.concat_ws("/", "source", "lang"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document."""
    return personal.personal_data(_table(spark, data_dir, "documents"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity by category of each document, learned from the labels."""
    return toxic.toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def curve_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return curves.curve_neighbours(_table(spark, data_dir, "embeddings"))


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, and report what the archives hold once read back."""
    path = run_dir(spark, "web-archive")
    archive.write_archive(_table(spark, data_dir, "pages"), path)
    return archive.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of every document to packed files, and index what the files hold."""
    path = run_dir(spark, "packed-tokens")
    packed_tokens.write_tokens(_table(spark, data_dir, "documents"), path, bpe.tokenizer_file(), END_ID)
    return packed_tokens.read_tokens(spark, path)


def _digests(ids: np.ndarray, decode: bpe.Decoder) -> tuple[int, str, str]:
    text = decode(ids)
    return len(ids), hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the text that comes back."""
    columns = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return bpe.encode(_table(spark, data_dir, "documents"), bpe.tokenizer_file(), columns, _digests)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mix.source_mix(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and which of them stays."""
    return near.near_duplicates(_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for each document's text."""
    return exact.exact_duplicates(_table(spark, data_dir, "documents"))


def line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because many documents share them, and a digest of what is left."""
    found = lines.line_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange every document for fill-in-middle training and restore it; digests of both texts."""
    found = middle.fill_in_middle(_table(spark, data_dir, "documents"))
    again = middle.restored(F.col("output"), F.col("form"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(again, 256).alias("restored_sha256")]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical.lexical_search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
