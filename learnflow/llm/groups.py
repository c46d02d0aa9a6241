"""Groups of rows in bounded blocks, and connected components of a link table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnflow.operators.joins import attach
from learnflow.session import materialize, run_dir


def block_pairs(rows: DataFrame, key: str, blocks: Column, by: str) -> DataFrame:
    """Deal each group ``key`` into ``blocks`` blocks and repeat its rows for every pair of blocks.

    Any two rows of a group meet in at least one pair (``block_a``,
    ``block_b``), while no pair holds more than two blocks. ``by`` names the
    column whose hash picks a row's block.
    """
    dealt = rows.withColumn("_n", blocks.cast("long")).withColumn("_own", F.pmod(F.xxhash64(by), F.col("_n")))
    met = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)))
    # With several blocks, the pair (own, own) is covered by every pair that has the block.
    met = met.where((F.col("_n") == 1) | (F.col("_own") != F.col("_other")))
    return met.withColumns({"block_a": F.least("_own", "_other"), "block_b": F.greatest("_own", "_other")}).drop(
        "_n", "_own", "_other"
    )


def map_groups(rows: DataFrame, keys: list[str], work: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each distinct ``keys``, streaming over sorted partitions.

    Many small groups cost little, as one Python call serves a whole
    partition. A group is held in memory while it is worked on, so groups
    must be bounded (see ``block_pairs``).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(held: pa.Table) -> Iterator[pa.RecordBatch]:
            marks = np.zeros(held.num_rows, bool)
            for k in keys:
                v = held.column(k).to_numpy()
                marks[1:] |= v[1:] != v[:-1]
            cuts = [0, *np.flatnonzero(marks).tolist(), held.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b > a and (out := work(held.slice(a, b - a))) is not None:
                    yield from out.to_batches()

        open_rows: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            last = [batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False) for k in keys]
            differs = np.zeros(batch.num_rows, bool)
            for v in last:
                differs |= v != v[-1]
            cut = int(np.flatnonzero(differs)[-1]) + 1 if differs.any() else 0
            if open_rows:
                first = [open_rows[-1].column(open_rows[-1].schema.get_field_index(k))[-1].as_py() for k in keys]
                if cut == 0 and first != [v[0].item() for v in last]:
                    yield from done(pa.Table.from_batches(open_rows))
                    open_rows = []
            if cut:
                yield from done(pa.Table.from_batches([*open_rows, batch.slice(0, cut)]))
                open_rows = []
            open_rows.append(batch.slice(cut))
        if open_rows:
            yield from done(pa.Table.from_batches(open_rows))

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


class Links:
    """Union-find over the rows of one block, with the smallest index as each set's root."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return i

    def join(self, i: int, j: int) -> None:
        a, b = sorted((self.root(i), self.root(j)))
        self.up[b] = a

    def edges(self, ids: np.ndarray) -> pa.Table:
        """One link (``a``, ``b``) from each set's first row to each other row."""
        roots = [self.root(i) for i in range(len(ids))]
        pairs = [(ids[r], ids[i]) for i, r in enumerate(roots) if r != i and ids[r] != ids[i]]
        return pa.table({"a": pa.array([int(p[0]) for p in pairs], pa.int64()), "b": pa.array([int(p[1]) for p in pairs], pa.int64())})


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links (``a``, ``b``): ``node`` and ``component``, its smallest node.

    Each pass points every node at its smallest neighbour, follows those
    pointers to their ends, and redraws the links between the ends until none
    is left. At most half of the nodes are ends, and following a chain doubles
    the distance each time, so long chains take few jobs. Every step is a
    written table, so a lost executor repeats one step only.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")
    links = materialize(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), f"{folder}/links-0")
    label, step = None, 0
    while not links.isEmpty():
        step += 1
        both = links.union(links.select("b", "a"))
        up = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("up"), F.count("*").alias("links"))
        up = _followed(materialize(up, f"{folder}/up-{step}"), f"{folder}/up-{step}")
        moved = attach(links, up.select(F.col("node").alias("a"), F.col("up").alias("x"), "links"), ["a"], "links")
        moved = attach(moved, up.select(F.col("node").alias("b"), F.col("up").alias("y"), "links"), ["b"], "links")
        links = materialize(
            moved.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), f"{folder}/links-{step}"
        )
        if label is None:
            label = up.select("node", F.col("up").alias("component"))
        else:
            label = _moved(label, "component", up.select("node", "up"), f"{folder}/label-{step}") or label
    return label if label is not None else spark.createDataFrame([], "node long, component long")


def _followed(up: DataFrame, path: str) -> DataFrame:
    """``up`` with each node pointing at the end of its chain of pointers."""
    step = 0
    while (further := _moved(up, "up", up.select("node", "up"), f"{path}-followed-{step}")) is not None:
        up, step = further, step + 1
    return up


def _moved(rows: DataFrame, column: str, up: DataFrame, path: str) -> DataFrame | None:
    """``rows`` with the nodes in ``column`` replaced by what they point at; None if all of them point at themselves."""
    ahead = up.where("node <> up").select(F.col("node").alias(column), F.col("up").alias("_next"))
    ahead = materialize(rows.groupBy(column).agg(F.count("*").alias("_rows")).join(ahead, column), f"{path}-ahead")
    if ahead.isEmpty():
        return None
    found = attach(rows, ahead, [column], "_rows").withColumn(column, F.coalesce("_next", column))
    return materialize(found.select(rows.columns), path)
