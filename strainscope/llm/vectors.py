"""Near-duplicate vectors: every pair with a cosine of at least 0.9, by tiles of ordered vectors.

Vectors are turned so that their leading dimensions hold most of their variance, and dealt into
blocks by halving the table along one leading dimension after the other. Linked vectors lie close
together, so a block only meets vectors that lie near its box. Blocks are compared by tiles, a few
leading dimensions at a time: by Cauchy and Schwarz, the dimensions still to come add at most the
product of the two vectors' remaining lengths. Pairs that can't reach the threshold any more are
left out, and a tile ends once none is left. Pairs that remain are decided in double precision.

The turn is learned from a bounded sample. It decides how much is left out early, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainscope.llm.components import components
from strainscope.session import reliable_checkpoint, ship_library
from strainscope.sources.tables import read_table

THRESHOLD = 0.9
# vectors that the turn is learned from
SAMPLE = 20_000
# vectors in a block, and in a tile of it
BLOCK, TILE = 32_768, 2048
# fewer blocks than this leave cores idle
FEWEST_BLOCKS = 4
# dimensions that are added at a time
STEP = 16
# spreads ids over the blocks of one part, also if they are all multiples of a number
MIX = np.uint64(0x9E3779B97F4A7C15)
# more than single precision can lose
SLACK = 1e-4


def unit_rows(values: pa.Array, size: int) -> np.ndarray:
    """Vectors of length 1 in double precision; shorter lists are filled up with zeros."""
    lengths = np.diff(values.offsets.to_numpy())
    rows = np.zeros((len(values), size))
    rows[np.arange(size) < lengths[:, None]] = values.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass
class Order:
    """``turn``: principal directions, the leading one first. ``cuts[k][i]``: where the i-th part of
    the k-th halving is cut along dimension k."""

    turn: np.ndarray
    cuts: list[np.ndarray]

    @classmethod
    def learn(cls, sample: np.ndarray, blocks: int) -> Order:
        values, turn = np.linalg.eigh(sample.T @ sample)
        turn = turn[:, np.argsort(-values)]
        halvings = min(math.ceil(math.log2(blocks)), sample.shape[1])
        order = cls(turn, [])
        for k in range(halvings):
            part, along = order.parts(sample @ turn), sample @ turn[:, k]
            order.cuts.append(np.array([np.median(along[part == i]) if (part == i).any() else 0.0 for i in range(1 << k)]))
        return order

    def parts(self, turned: np.ndarray) -> np.ndarray:
        """The part of each vector."""
        part = np.zeros(len(turned), int)
        for k, cut in enumerate(self.cuts):
            part = 2 * part + (turned[:, k] > cut[part])
        return part

    def gaps(self, turned: np.ndarray) -> np.ndarray:
        """Squared distance of each vector from the box of each part."""
        gaps = np.zeros((len(turned), 1))
        for k, cut in enumerate(self.cuts):
            beyond = turned[:, k, None] - cut
            gaps = np.stack([gaps + np.maximum(beyond, 0) ** 2, gaps + np.maximum(-beyond, 0) ** 2], axis=2)
            gaps = gaps.reshape(len(turned), -1)
        return gaps


def linked(x: np.ndarray, y: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``x`` and rows of ``y`` that have links, and the table of links between them."""
    at_x, at_y = np.arange(len(x)), np.arange(len(y))
    tx, ty = (x @ turn).astype(np.float32), (y @ turn).astype(np.float32)
    so_far = np.float32(0)
    for start in range(0, turn.shape[1], STEP):
        so_far = so_far + tx[:, start:start + STEP] @ ty[:, start:start + STEP].T
        rest_x, rest_y = (np.linalg.norm(t[:, start + STEP:], axis=1) for t in (tx, ty))
        alive = so_far >= THRESHOLD - SLACK - rest_x[:, None] * rest_y
        rows, columns = alive.any(axis=1), alive.any(axis=0)
        if not rows.any():
            return at_x[:0], at_y[:0], np.zeros((0, 0), bool)
        if rows.mean() * columns.mean() < 0.5:
            at_x, at_y, tx, ty, so_far = at_x[rows], at_y[columns], tx[rows], ty[columns], so_far[np.ix_(rows, columns)]
    links = x[at_x] @ y[at_y].T >= THRESHOLD
    rows, columns = links.any(axis=1), links.any(axis=0)
    return at_x[rows], at_y[columns], links[np.ix_(rows, columns)]


def smallest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1, the smallest that is reached by the edges ``a`` to ``b``."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label != label[label]).any():
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


def spanning(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A few links (row, column) that reach whatever all of them reach."""
    rows, columns = np.arange(len(links)), np.arange(links.shape[1])
    a, b = np.append(rows, links.argmax(axis=0)), np.append(links.argmax(axis=1), columns)
    label = smallest_reached(sum(links.shape), a, b + len(rows))
    more = np.nonzero(links & (label[:len(rows), None] != label[None, len(rows):]))
    return np.append(a, more[0]), np.append(b, more[1])


def compare(ids: np.ndarray, x: np.ndarray, second: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector in a pair of blocks, and the smallest id that it reaches there.
    ``second`` marks the vectors of the second block; without any, a block meets itself."""
    links, edges = np.zeros(len(x), np.int64), []
    order = np.lexsort((ids, second))
    halves = [order[~second[order]], order[second[order]]]
    itself = not len(halves[1])
    tiles = [[half[i:i + TILE] for i in range(0, len(half), TILE)] for half in halves]
    for i, own in enumerate(tiles[0]):
        for j, other in enumerate(tiles[0][i:] if itself else tiles[1]):
            rows, columns, found = linked(x[own], x[other], turn)
            same_tile = itself and j == 0
            if same_tile:
                found = found & (rows[:, None] != columns)
            if found.any():
                links[own[rows]] += found.sum(axis=1)
                if not same_tile:
                    links[other[columns]] += found.sum(axis=0)
                keep_r, keep_c = found.any(axis=1), found.any(axis=0)
                a, b = spanning(found[np.ix_(keep_r, keep_c)])
                edges.append((own[rows[keep_r][a]], other[columns[keep_c][b]]))
    rank = np.argsort(np.argsort(ids, kind="stable"), kind="stable")
    a, b = (np.concatenate([e[k] for e in edges]) if edges else np.zeros(0, int) for k in (0, 1))
    return links, np.sort(ids)[smallest_reached(len(ids), rank[a], rank[b])[rank]]


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` (a whole number), ``n_links``, how many other vectors are linked with it,
    ``component_id``, the smallest id that links lead to, and ``kept``, whether that is its own.

    Vectors that are null, zero, or hold a component that is null or not finite have no links.
    Shorter vectors count as followed by zeros. Rows with the same id count as one vector, the
    greatest of theirs. Other columns are not read.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    whole = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = reliable_checkpoint(vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max("embedding").alias("embedding"))
                               .withColumn("usable", F.coalesce(whole & F.exists("embedding", lambda v: v != 0), F.lit(False))),
                               "vectors")
    usable = rows.where("usable").select("vec_id", "embedding")
    n, size = usable.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    blocks = max(FEWEST_BLOCKS, math.ceil(n / BLOCK))
    sample = (usable.where((F.abs(F.xxhash64("vec_id")) % 1_000_000) < 1_000_000 * SAMPLE / max(n, SAMPLE))
              .select("embedding").toArrow().column(0).combine_chunks())
    order = Order.learn(unit_rows(sample, size), blocks)
    found = reliable_checkpoint(_links(usable, order, size), "links")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    reached = components(found.select(F.col("vec_id").alias("a"), F.col("reached").alias("b"))).withColumnRenamed("node", "vec_id")
    own = F.coalesce("component", "vec_id")
    return (rows.select("vec_id").join(counts, "vec_id", "left").join(reached, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"),
                    (own == F.col("vec_id")).alias("kept")))


def _links(usable: DataFrame, order: Order, size: int) -> DataFrame:
    """``vec_id``, ``n_links`` and ``reached`` for each pair of blocks in which a vector has links."""

    def turned(batch: pa.RecordBatch) -> np.ndarray:
        return unit_rows(batch.column("embedding"), size) @ order.turn

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(order.parts(turned(batch)))], names=["part"])

    sizes = {r["part"]: r["count"] for r in usable.mapInArrow(count, "part long").groupBy("part").count().collect()}
    # a part that holds many equal vectors can't be halved, so it has several blocks
    blocks = np.array([math.ceil(sizes.get(part, 0) / BLOCK) for part in range(1 << len(order.cuts))])
    part_of = np.repeat(np.arange(len(blocks)), blocks)
    first_of = np.cumsum(blocks) - blocks

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = turned(batch)
            part, ids = order.parts(at), batch.column("vec_id").to_numpy()
            own = first_of[part] + (ids.astype(np.uint64) * MIX >> np.uint64(33)).astype(np.int64) % blocks[part]
            near = order.gaps(at)[:, part_of] <= 2 - 2 * THRESHOLD + SLACK
            row, other = np.nonzero(near)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(own[row], other)), pa.array(np.maximum(own[row], other)), pa.array(own[row] > other),
                 *(c.take(pa.array(row)) for c in batch.columns)], names=["one", "two", "second", "vec_id", "embedding"])

    def meet(group: pa.Table) -> pa.Table:
        ids = group.column("vec_id").to_numpy()
        second = group.column("second").to_numpy()
        if second.all() or (group.column("one")[0] != group.column("two")[0] and not second.any()):
            return pa.table({"vec_id": ids[:0], "n_links": ids[:0], "reached": ids[:0]})
        links, reached = compare(ids, unit_rows(group.column("embedding").combine_chunks(), size), second, order.turn)
        some = links > 0
        return pa.table({"vec_id": ids[some], "n_links": links[some], "reached": reached[some]})

    kind = usable.schema["embedding"].dataType.simpleString()
    return (usable.mapInArrow(deal, f"one long, two long, second boolean, vec_id long, embedding {kind}")
            .groupBy("one", "two").applyInArrow(meet, "vec_id long, n_links long, reached long"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings, whatever their labels."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
