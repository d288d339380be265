"""Near-duplicate documents by a chosen-path join on word shingles.

Every text is a set of shingles. In each of several runs a text walks from the run's root to
the nodes of a few of its shingles, picked by a hash that all texts share, so similar texts
meet in a node. Nodes with too many texts are split further on more shingles; small ones are
compared pair by pair. The runs are as many as make a pair at the threshold meet with the
target recall.

Texts with the same shingles stand for one another from the start. In a node, sketches of 64
bytes first tell who may have a partner there, and only their sets are then brought together
and compared exactly. A pair that meets in several nodes counts in the first. Nodes hand on
counts and a link to one partner per text, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainscope.llm.batches import text_slices, utf8
from strainscope.llm.components import components
from strainscope.llm.shingles import mixed, shingle_sets
from strainscope.session import reliable_checkpoint, ship_library
from strainscope.sources.tables import read_table

THRESHOLD = 0.8
RECALL = 0.9999
# shingles a text walks to: on average from a run's root, and from a node that is split
CHOSEN, CHOSEN_AGAIN = 1 / THRESHOLD, 4.0
# a pair at the threshold shares THRESHOLD of the larger set's shingles or more
RUNS = int(np.ceil(-np.log(1 - RECALL) / (CHOSEN * THRESHOLD)))
NODE_TEXTS = 2048
SPLITS = 2
# texts in a node up to which its pairs are compared along with those of other nodes
FEW = 32
SKETCH = 64


def walk(node: np.ndarray, shingles: np.ndarray, size: np.ndarray, chosen: float) -> tuple[np.ndarray, np.ndarray]:
    """Which shingles a text of so many shingles walks to from a node, and the nodes there."""
    step = mixed(shingles ^ mixed(node))
    taken = np.flatnonzero(step < np.minimum(chosen / size, 1.0 - 2**-53) * 2.0**64)
    return taken, mixed(step[taken] + np.uint64(1)).astype(np.int64)


def sketches(shingles: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """A byte for each of 64 ranges of hashes, from the smallest shingle there; 0: none."""
    out = np.zeros((n, SKETCH), np.uint8)
    part = (shingles >> np.uint64(58)).astype(np.int64)
    first = np.flatnonzero(np.diff(owner * SKETCH + part, prepend=-1))
    out[owner[first], part[first]] = shingles[first] % np.uint64(255) + np.uint64(1)
    return out


def _lists(owner: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """Values as one list per owner."""
    order = np.argsort(owner, kind="stable")
    offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=n))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[order]))


def text_sets(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, hashes ``a`` and ``b`` of its shingles, their number ``n``, its
    ``sketch`` and the ``nodes`` it reaches from the runs' roots."""
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                shingles, offsets = shingle_sets(*utf8(part.column("text")))
                size, n = np.diff(offsets), part.num_rows
                owner = np.repeat(np.arange(n), size)
                full = np.flatnonzero(size)
                whole = np.zeros((2, n), np.uint64)
                if len(full):
                    whole[0, full] = np.add.reduceat(mixed(shingles), offsets[full])
                    whole[1, full] = np.bitwise_xor.reduceat(mixed(shingles + np.uint64(7)), offsets[full])
                walks = [walk(np.array([r], np.uint64), shingles, size[owner], CHOSEN) for r in range(RUNS)]
                nodes = _lists(owner[np.concatenate([w[0] for w in walks])], np.concatenate([w[1] for w in walks]), n)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, whole.astype(np.int64)), pa.array(size),
                     pa.array([s.tobytes() for s in sketches(shingles, owner, n)], pa.binary()), nodes],
                    names=["doc_id", "a", "b", "n", "sketch", "nodes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, a long, b long, n long, sketch binary, nodes array<long>")


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Texts dealt out and sorted by ``doc_id`` once and kept on the executors' disks, since each
    split and the comparison join them by that column. Lost parts are made again."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = (docs.select("doc_id", "text").repartition(n, "doc_id").sortWithinPartitions("doc_id")
             .persist(StorageLevel.DISK_ONLY))
    texts.count()  # joins only see how the rows are dealt out once they are there
    return texts


def _sets_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Texts of ``places`` (``doc_id``, hashes ``a`` and ``b``, ...) as rows for ``_each_set``. The
    hashes tell rows of one id apart."""
    return docs.select("doc_id", "text").join(places.hint("merge"), "doc_id")


def split_nodes(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Let texts walk on from the ``node`` of each row of ``places``; ``doc_id`` and new ``node``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                shingles, offsets = shingle_sets(*utf8(part.column("text")))
                size = np.diff(offsets)
                owner = np.repeat(np.arange(part.num_rows), size)
                node = part.column("node").to_numpy(zero_copy_only=False).astype(np.uint64)[owner]
                taken, nodes = walk(node, shingles, size[owner], CHOSEN_AGAIN)
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(owner[taken])), pa.array(nodes)],
                                                 names=["doc_id", "node"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _sets_at(docs, places).select("doc_id", "text", "node").mapInArrow(run, f"doc_id {kind}, node long").distinct()


def whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join sorted batches so that no ``node`` (with its ``block``) is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("node", "block")])
        ends = np.flatnonzero((np.diff(key) != 0).any(axis=0))
        if held and (key[:, 0] != [held[-1].column(c)[-1].as_py() for c in ("node", "block")]).any():
            yield pa.Table.from_batches(held)
            held = []
        if len(ends):
            yield pa.Table.from_batches([*held, batch.slice(0, ends[-1] + 1)])
            held = []
            batch = batch.slice(ends[-1] + 1)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


class Members:
    """Texts in nodes, sorted by node, with the nodes up to this one that each of them is in."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks()
        self.node = table["node"].to_numpy()
        self.block = table["block"].to_numpy()
        self.side = table["side"].to_numpy()
        lists = table["nodes"].combine_chunks()
        counts = lists.value_lengths().to_numpy()
        self.nodes = np.zeros((len(self.node), counts.max(initial=1)), np.int64)
        self.filled = np.arange(self.nodes.shape[1]) < counts[:, None]
        self.nodes[self.filled] = lists.flatten().to_numpy()

    def counted_here(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether this node is the smallest that both texts are in; and for nodes dealt out in
        blocks, whether the pair belongs to this one."""
        out = np.zeros(len(i), bool)
        step = max(1, 8_000_000 // self.nodes.shape[1] ** 2)
        for start in range(0, len(i), step):
            a, b = i[start:start + step], j[start:start + step]
            common = ((self.nodes[a][:, :, None] == self.nodes[b][:, None, :])
                      & self.filled[a][:, :, None] & self.filled[b][:, None, :]).any(axis=2)
            first = np.where(common, self.nodes[a], np.iinfo(np.int64).max).min(axis=1)
            out[start:start + step] = first == self.node[a]
        return out & self._apart(i, j)

    def all_counted_here(self, start: int, end: int) -> np.ndarray:
        """The same for all pairs of one node's texts, as a matrix."""
        smaller = self.filled[start:end] & (self.nodes[start:end] < self.node[start])
        shared = _common([n[f] for n, f in zip(self.nodes[start:end], smaller)])
        at = np.arange(start, end)
        return (shared == 0) & self._apart(at[:, None], at[None, :])

    def _apart(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        return (self.block[i] < 0) | (self.side[i] != self.side[j]) | (self.side[i] == 2)

    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each node's texts begin and end."""
        starts = np.flatnonzero(np.append(True, (np.diff(self.node) != 0) | (np.diff(self.block) != 0)))
        return starts, np.append(starts[1:], len(self.node))


def hopeful(members: DataFrame) -> DataFrame:
    """Of texts in nodes, those whose sketch is like that of another text there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_nodes(batches):
            at = Members(table)
            sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)
            size = table["n"].to_numpy()
            found = np.zeros(len(sketch), bool)
            starts, ends = at.groups()
            many = np.repeat(ends - starts > FEW, ends - starts)
            for start, end in zip(starts, ends):
                if end - start > FEW:
                    found[start:end] = _alike(sketch[start:end], size[start:end], at.all_counted_here(start, end))
            for apart in range(1, min(FEW, len(sketch))):
                i = np.flatnonzero((at.node[apart:] == at.node[:-apart]) & (at.block[apart:] == at.block[:-apart])
                                   & ~many[apart:])
                if not len(i):
                    break
                j = i + apart
                near = np.minimum(size[i], size[j]) >= THRESHOLD * np.maximum(size[i], size[j])
                i, j = i[near], j[near]
                x, y = sketch[i], sketch[j]
                near = 2 * ((x == y) & (x > 0)).sum(axis=1) >= ((x > 0) | (y > 0)).sum(axis=1)
                i, j = i[near], j[near]
                here = at.counted_here(i, j)
                found[i[here]] = found[j[here]] = True
            yield pa.RecordBatch.from_arrays(
                [table[c].combine_chunks().filter(pa.array(found)) for c in ("doc_id", "node", "block", "side")],
                names=["doc_id", "node", "block", "side"])

    kind = members.schema["doc_id"].dataType.simpleString()
    return members.mapInArrow(run, f"doc_id {kind}, node long, block long, side int")


def _alike(sketch: np.ndarray, size: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """Which of one node's texts have a sketch like another's, among the pairs that count there."""
    near = counted & (np.minimum.outer(size, size) >= THRESHOLD * np.maximum.outer(size, size))
    same, either = np.zeros(near.shape, np.int16), np.zeros(near.shape, np.int16)
    for column in sketch.T:
        some = column > 0
        same += (column[:, None] == column) & some
        either += some[:, None] | some
    near &= 2 * same >= either
    np.fill_diagonal(near, False)
    return near.any(axis=1)


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of sets, from products of their incidence matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[number] > 1
    owner, number = owner[shared], (np.cumsum(count > 1) - 1)[number[shared]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    width = max(64, 4_000_000 // len(sets))
    for start in range(0, int(number.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(number, [start, start + width])
        part = np.zeros((len(sets), min(width, number[-1] + 1 - start)), np.float32)
        part[owner[a:b], number[a:b] - start] = 1
        out += part @ part.T
    return out


def compared(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Compare the sets of all texts in a node. Per text and node: ``links``, the documents it is
    linked with there, and ``partner``, the smallest id that links in the node lead to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_nodes(batches):
            every: list[np.ndarray] = []
            for batch in table.select(["text"]).to_batches():
                for part in text_slices(batch):
                    shingles, offsets = shingle_sets(*utf8(part.column("text")))
                    every += [shingles[a:b] for a, b in zip(offsets, offsets[1:])]
            keep = np.array([bool(len(s)) and int(mixed(s).sum().astype(np.int64)) == a for s, a in zip(every, table["a"].to_pylist())])
            # a row that the documents repeat stands here once; "copies" tells how often there
            keep[keep] = ~table.select(["node", "block", "doc_id", "a"]).to_pandas()[keep].duplicated().to_numpy()
            every = [s for s, kept in zip(every, keep) if kept]
            table = table.drop_columns(["text", "a"]).filter(pa.array(keep, pa.bool_()))
            if not every:
                continue
            at = Members(table)
            ids, weight = table["doc_id"].to_numpy(), table["copies"].to_numpy()
            links, partner = np.zeros(len(ids), np.int64), ids.copy()
            for start, end in zip(*at.groups()):
                own = every[start:end]
                size = np.array([len(s) for s in own])
                common = _common(own)
                near = common >= THRESHOLD * (size[:, None] + size - common) - 1e-3
                i, j = np.nonzero(np.triu(near & at.all_counted_here(start, end), 1))
                i, j = i + start, j + start
                np.add.at(links, i, weight[j])
                np.add.at(links, j, weight[i])
                moved = len(i) > 0
                while moved:  # until the smallest id has reached all that links join here
                    before = partner[start:end].copy()
                    np.minimum.at(partner, i, partner[j])
                    np.minimum.at(partner, j, partner[i])
                    moved = (partner[start:end] != before).any()
            found = pa.array(links > 0)
            yield pa.RecordBatch.from_arrays([pa.array(x).filter(found) for x in (ids, links, partner)],
                                             names=["doc_id", "links", "partner"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    # texts travel, not their sets: hashes are larger than the words and can't be compressed
    rows = _sets_at(docs, places).select("doc_id", "text", "a", "node", "block", "side", "copies", "nodes")
    return (rows.repartition("node", "block").sortWithinPartitions("node", "block")
            .mapInArrow(run, f"doc_id {kind}, links long, partner {kind}"))


def blocks(places: DataFrame, sizes: DataFrame) -> DataFrame:
    """Deal nodes that stayed too large out to pairs of blocks, so that every pair of texts meets
    and no task gets more than ``NODE_TEXTS``. ``block`` is -1 for other nodes; ``side`` tells a
    pair's two blocks apart and is 2 where a block meets itself."""
    half = NODE_TEXTS // 4
    n = F.ceil(F.col("texts") / half).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), n).cast("int")
    dealt = F.expr("transform(sequence(0, n - 1), k -> struct(cast(least(k, own) as long) * n + greatest(k, own) as block, "
                   "case when k = own then 2 when own < k then 0 else 1 end as side))")
    alone = F.array(F.struct(F.lit(-1).cast("long").alias("block"), F.lit(0).alias("side")))
    return (places.join(sizes, "node").withColumns({"n": n, "own": own})
            .withColumn("to", F.explode(F.when(F.col("texts") > NODE_TEXTS, dealt).otherwise(alone)))
            .select("doc_id", "node", "to.block", "to.side"))


def _up_to_here(rows: DataFrame) -> DataFrame:
    """Leave out of ``nodes`` those after the row's own ``node``; a pair counts in the first it shares."""
    return rows.withColumn("nodes", F.filter("nodes", lambda other: other <= F.col("node")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``class_id`` and ``n_links``.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of
    0.8 or more. ``n_links`` is the number of other documents a document is linked with, copies
    included; ``class_id`` is the smallest id that links lead to. Texts of one to four words have
    one shingle; null, empty and blank texts have none and no links. Ids must be whole numbers;
    repeated rows count as documents of their own, but rows that repeat an id with other texts
    share links. Other columns are not read.
    """
    every = reliable_checkpoint(text_sets(docs), "sets")
    same = every.where("n > 0").groupBy("a", "b", "n")
    texts = reliable_checkpoint(same.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
                                         F.first("sketch").alias("sketch"), F.first("nodes").alias("nodes")), "texts")
    places = texts.select("doc_id", F.explode(F.array_distinct("nodes")).alias("node"))
    by_id = texts_by_id(docs)
    settled = None
    for turn in range(SPLITS + 1):
        sizes = places.groupBy("node").agg(F.count("*").alias("texts")).where("texts > 1")
        large = reliable_checkpoint(sizes.where(F.col("texts") > NODE_TEXTS), "large")
        if turn == SPLITS or large.isEmpty():
            break
        rest = places.join(large, "node", "left_anti")
        settled = rest if settled is None else settled.unionByName(rest)
        places = reliable_checkpoint(split_nodes(by_id, places.join(large, "node", "left_semi")), "places")
    if settled is not None:
        places = places.unionByName(settled).distinct()
        sizes = places.groupBy("node").agg(F.count("*").alias("texts")).where("texts > 1")
    placed = reliable_checkpoint(blocks(places, sizes), "placed")
    nodes = placed.groupBy("doc_id").agg(F.collect_set("node").alias("nodes"))
    about = texts.select("doc_id", "a", "n", "copies", "sketch").join(nodes, "doc_id")
    members = (_up_to_here(placed.join(about.select("doc_id", "n", "sketch", "nodes"), "doc_id"))
               .repartition("node", "block").sortWithinPartitions("node", "block"))
    chosen = reliable_checkpoint(hopeful(members), "hopeful")
    links = reliable_checkpoint(compared(by_id, _up_to_here(chosen.join(about.select("doc_id", "a", "copies", "nodes"), "doc_id"))), "links")
    by_id.unpersist()
    classes = components(links.select(F.col("doc_id").alias("a"), F.col("partner").alias("b")))
    counted = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    result = (texts.select("a", "b", "n", "doc_id", "copies").join(counted, "doc_id", "left")
              .join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("a", "b", "n", F.coalesce("component", "doc_id").alias("class_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return every.select("doc_id", "a", "b", "n").join(result, ["a", "b", "n"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
