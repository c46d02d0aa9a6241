"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

Each document becomes the set of its distinct five-word shingles. Equal sets
fold into one node first, so copies never meet each other. A node keeps 128
minima; runs of a few full minima are its band keys, and the lowest two bits
of each minimum are packed into four words. Nodes that share a band key are
compared by counting equal bit pairs: with two bits a quarter of unrelated
minima agree by chance, so the similarity is ``(m - 1/4) / (3/4)`` for a
matching share ``m``. Chains of nodes whose estimate is not clearly too low
form loose clusters, and inside those the whole sets decide.

The runs are as long as they can be while a pair at the threshold misses every
band with a chance below one in a million: five minima at 0.85, four at 0.8. A
busy band key or a large cluster is split into blocks that meet in pairs
(``groups.block_pairs``), and each task returns one link per node at most,
never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnflow.llm import texts
from learnflow.llm.groups import Links, block_pairs, components, map_groups
from learnflow.operators.joins import attach, small_side
from learnflow.session import materialize, run_dir

MINIMA = 128
#: Minima per band key at most, and how likely a pair at the threshold may share no band key.
BAND_ROWS = 5
MISSED = 1e-6
#: How many standard deviations an estimate may fall below the threshold.
ESTIMATE_DEVIATIONS = 5.65
#: Nodes per block when signatures are compared, and nodes and set bytes per block when sets are.
SIGNATURE_BLOCK = 2_000
SET_BLOCK = 1_000
SET_BLOCK_BYTES = 16 << 20

_rng = np.random.default_rng(128)
_FACTORS = _rng.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
_BAND_MIX = _rng.integers(0, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PAIR_BITS = np.uint64(2) * np.arange(32, dtype=np.uint64)

SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bits binary, bands array<long>"


def band_rows(threshold: float) -> int:
    """How many minima make up a band key."""
    return max((r for r in range(1, BAND_ROWS + 1) if (1 - threshold**r) ** (MINIMA // r) < MISSED), default=1)


def least_estimate(threshold: float) -> float:
    """The smallest estimate with which a pair can still be at the threshold."""
    same = 0.25 + 0.75 * threshold
    return threshold - ESTIMATE_DEVIATIONS * (same * (1 - same) / MINIMA) ** 0.5 / 0.75


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of the 128 hash functions."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(x), 1024):
        part = _FACTORS[:, None] * x[None, k : k + 1024]
        part += _SHIFTS[:, None]
        np.minimum(low, part.min(axis=1), out=low)
    return low


def sketches(rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From (doc_id, text) batches to set size, a 128-bit name of the set, packed low bits and keys of bands of ``rows`` minima."""
    bands = MINIMA // rows
    mix = _BAND_MIX[: bands * rows].reshape(bands, rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, data, offsets in texts.pieces(batch):
                sizes, names, low = [], [], np.zeros((piece.num_rows, MINIMA), np.uint32)
                for i, s in enumerate(texts.shingle_sets(data, offsets)):
                    sizes.append(len(s))
                    names.append((int(s.sum()), int(texts.mixed(s + np.uint64(1)).sum())))
                    low[i] = minima(s)
                bits = ((low & np.uint32(3)).astype(np.uint64).reshape(-1, MINIMA // 32, 32) << _PAIR_BITS).sum(axis=2)
                runs = low[:, : bands * rows].astype(np.uint64).reshape(-1, bands, rows) + np.uint64(1)
                keys = texts.mixed((runs * mix).sum(axis=2)).view(np.int64)
                names_a, names_b = np.array(names, np.uint64).reshape(-1, 2).T.copy().view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column(piece.schema.get_field_index("doc_id")), pa.array(sizes, pa.int64()), pa.array(names_a), pa.array(names_b),
                        pa.array([r.tobytes() for r in bits], pa.binary()),
                        pa.ListArray.from_arrays(np.arange(piece.num_rows + 1, dtype=np.int32) * bands, pa.array(keys.ravel())),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bits", "bands"],
                )

    return run


def estimates(bits: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Estimated similarity of packed signatures ``bits`` to the signature ``one``, freed of chance matches."""
    differ = bits ^ one
    differ = (differ | (differ >> np.uint64(1))) & np.uint64(0x5555555555555555)
    same = 1.0 - np.bitwise_count(differ).sum(axis=-1) / MINIMA
    return (same - 0.25) / 0.75


def _signatures(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(table.num_rows, -1)


def near_duplicates(docs: DataFrame, threshold: float = 0.85, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when the sets of their shingles have a Jaccard
    similarity of at least ``threshold``; ``component_id`` is the smallest
    doc_id reachable over links, and the document of that id is kept. NULL
    and empty texts have no shingles and stay alone. Rows that repeat a
    doc_id count as one document: they share its component. Extra columns
    are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")
    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    docs_sets = materialize(narrow.mapInArrow(sketches(band_rows(threshold)), SKETCH), f"{folder}/sketches")
    nodes = materialize(
        docs_sets.where("n_shingles > 0")
        .groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("bits").alias("bits"), F.first("bands").alias("bands")),
        f"{folder}/nodes",
    )
    loose = components(_estimated_links(nodes, least_estimate(threshold), folder))
    linked = components(_confirmed_links(narrow, nodes, loose, threshold, folder))
    # Only sets with copies or links have a component other than their own document.
    members = (
        nodes.join(small_side(linked), "node", "left")
        .where("copies > 1 or component is not null")
        .select("set_a", "set_b", F.coalesce("component", "node").alias("component"), "copies")
    )
    found = attach(docs_sets.drop("bits", "bands"), materialize(members, f"{folder}/members"), ["set_a", "set_b"], "copies")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def _estimated_links(nodes: DataFrame, least: float, folder: str) -> DataFrame:
    """Links within band keys whose estimated similarity is at least ``least``, one per node and key at most."""
    keyed = nodes.select("node", F.explode("bands").alias("band"))
    shared = materialize(keyed.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), f"{folder}/shared-bands")
    met = attach(keyed, shared.withColumn("size", F.col("n")), ["band"], "n", "inner")
    met = materialize(met, f"{folder}/band-members")
    involved = met.select("node").distinct()
    signed = met.join(small_side(nodes.join(small_side(involved), "node").select("node", "bits")), "node")

    def compare(group: pa.Table) -> pa.Table | None:
        ids, bits = group.column("node").to_numpy(), _signatures(group)
        links = Links(len(ids))
        alone = np.ones(len(ids), bool)
        # Each search takes in all that a row reaches, so a row already reached is never compared anew.
        for i in range(len(ids)):
            if not alone[i]:
                continue
            alone[i] = False
            queue = [i]
            while queue and alone.any():
                rest = np.flatnonzero(alone)
                near = rest[estimates(bits[rest], bits[queue.pop()]) >= least]
                alone[near] = False
                for j in near.tolist():
                    links.join(i, j)
                queue += near.tolist()
        return links.edges(ids)

    blocks = block_pairs(signed, "band", F.ceil(F.col("size") / SIGNATURE_BLOCK), "node")
    return map_groups(blocks.select("band", "block_a", "block_b", "node", "bits"), ["band", "block_a", "block_b"], compare, "a long, b long")


def _confirmed_links(narrow: DataFrame, nodes: DataFrame, loose: DataFrame, threshold: float, folder: str) -> DataFrame:
    """Links inside loose clusters whose whole shingle sets reach ``threshold``."""
    chosen = small_side(loose.withColumnRenamed("node", "doc_id"))
    rows = narrow.join(chosen, "doc_id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, data, offsets in texts.pieces(batch):
                whole = list(texts.shingle_sets(data, offsets))
                bits = (np.array([minima(s) for s in whole]) & np.uint32(3)).astype(np.uint64).reshape(-1, MINIMA // 32, 32)
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column(piece.schema.get_field_index("doc_id")), piece.column(piece.schema.get_field_index("component")),
                        pa.array([r.tobytes() for r in (bits << _PAIR_BITS).sum(axis=2)], pa.binary()),
                        pa.array([s.tobytes() for s in whole], pa.binary()),
                    ],
                    names=["node", "cluster", "bits", "shingles"],
                )

    whole = materialize(
        rows.select("doc_id", "component", "text").mapInArrow(sets, "node long, cluster long, bits binary, shingles binary"), f"{folder}/sets"
    )
    sizes = materialize(
        whole.groupBy("cluster").agg(F.count("*").alias("n"), F.count("*").alias("rows"), F.sum(F.length("shingles")).alias("bytes")),
        f"{folder}/clusters",
    )

    def confirm(group: pa.Table) -> pa.Table | None:
        ids, bits = group.column("node").to_numpy(), _signatures(group)
        own = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        size = np.array([len(s) for s in own])
        links = Links(len(ids))
        unsure = []
        for i in range(len(ids) - 1):
            near = estimates(bits[i + 1 :], bits[i])
            fits = np.minimum(size[i + 1 :], size[i]) >= threshold * np.maximum(size[i + 1 :], size[i]) - 1e-9
            js = np.flatnonzero(fits & (near >= least_estimate(threshold)))
            # Likely links first: most others then join rows that are connected already, and need no look at their sets.
            likely = js[near[js] >= threshold]
            for j in (likely + i + 1).tolist():
                if links.root(i) != links.root(j) and _similar(own[i], own[j], threshold):
                    links.join(i, j)
            unsure.append(np.setdiff1d(js, likely, assume_unique=True) + i + 1)
        for i, js in enumerate(unsure):
            for j in js.tolist():
                if links.root(i) != links.root(j) and _similar(own[i], own[j], threshold):
                    links.join(i, j)
        return links.edges(ids)

    sized = attach(whole, sizes, ["cluster"], "n", "inner")
    count = F.greatest(F.ceil(F.col("rows") / SET_BLOCK), F.ceil(F.col("bytes") / SET_BLOCK_BYTES), F.lit(1))
    blocks = block_pairs(sized, "cluster", count, "node").select("cluster", "block_a", "block_b", "node", "bits", "shingles")
    return map_groups(blocks, ["cluster", "block_a", "block_b"], confirm, "a long, b long")


def _similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    # Whole hundredths, so that a pair exactly at the threshold counts.
    return 100 * both >= round(100 * threshold) * (len(a) + len(b) - both)
