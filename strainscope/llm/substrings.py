"""Removal of long byte strings that stand more than once in a collection.

Sorting every suffix of a large collection is out of reach, so suffixes are sampled such that
equal strings are sampled alike: in every window of ``SPAN`` bytes the ``GRAM`` bytes of
smallest hash are an anchor. Two equal windows have the same anchor at the same place, so
only places whose anchor also stands elsewhere can hold a repeat. Where all that surrounds
two such anchors is equal too, it is a repeat as a whole. The others stand near a repeat's
end; there, all windows around the anchors of one kind are sorted by their hashes and
neighbours compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainscope.llm.batches import text_slices, utf8
from strainscope.llm.shingles import mixed
from strainscope.session import reliable_checkpoint, ship_library
from strainscope.sources.tables import read_table

SPAN = 400
GRAM = 100
REACH = SPAN - GRAM
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
# surroundings of one anchor that are compared in one task; of more, each window is a row
TOGETHER = 20_000


class Rolling:
    """Hashes of any stretch of some bytes, equal for equal stretches."""

    def __init__(self, data: np.ndarray):
        size = len(data) + 1
        powers = np.full((2, size), BASE, np.uint64)
        powers[1], powers[:, 0] = INVERSE, 1
        forward, self.back = np.cumprod(powers, axis=1)
        self.sums = np.zeros(size, np.uint64)
        np.cumsum((data + np.uint64(1)) * forward[:-1], out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])


def anchors(rolling: Rolling, offsets: np.ndarray) -> np.ndarray:
    """Places in the texts where the ``GRAM`` bytes with the smallest hash of some window start;
    of equals, the leftmost."""
    n, width = int(offsets[-1]), REACH + 1
    if n < SPAN:
        return np.zeros(0, np.int64)
    at = np.arange(n - GRAM + 1)
    key = (rolling.between(at, at + GRAM) >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    rows = -(-len(key) // width) + 1
    padded = np.full(rows * width, np.iinfo(np.uint64).max)
    padded[:len(key)] = key
    padded = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = n - SPAN + 1
    lowest = np.minimum(behind[:starts], ahead[width - 1:width - 1 + starts]) & np.uint64(0xFFFFFFFF)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:starts]
    lowest = lowest[at[:starts] + SPAN <= ends]  # no window goes on beyond its text's end
    return lowest[np.diff(lowest, prepend=np.uint64(2**63)) != 0].astype(np.int64)


def _identified(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a hash ``own`` of the text, which tells rows of one id apart."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("own"))


def find_anchors(docs: DataFrame) -> DataFrame:
    """Anchors of all texts: ``place`` (byte), hash of the ``gram`` there, hash of what is
    ``around`` it, and the bytes of that before (``left``) and from the place on (``right``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = utf8(part.column("text"))
                rolling = Rolling(data)
                at = anchors(rolling, offsets)
                text = np.searchsorted(offsets, at, "right") - 1
                start, end = np.maximum(at - REACH, offsets[text]), np.minimum(at + SPAN, offsets[text + 1])
                around = mixed(rolling.between(start, end) + (at - start).astype(np.uint64) * np.uint64(1024)
                               + (end - at).astype(np.uint64))
                rows = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(rows), part.column("own").take(rows),
                     pa.array((at - offsets[text]).astype(np.int32)),
                     pa.array(rolling.between(at, at + GRAM).astype(np.int64)), pa.array(around.astype(np.int64)),
                     pa.array((at - start).astype(np.int16)), pa.array((end - at).astype(np.int16))],
                    names=["doc_id", "own", "place", "gram", "around", "left", "right"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _identified(docs).mapInArrow(run, f"doc_id {kind}, own long, place int, gram long, around long, "
                                             "left smallint, right smallint")


def surroundings(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Add to ``places`` (one list per document) the bytes around each, as rows ``doc_id``, ``own``,
    ``place``, ``gram``, ``large``, ``left`` and ``bytes``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = utf8(part.column("text"))
                lists = part.column("places")
                rows = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
                flat = lists.flatten()
                place, left, right = (flat.field(c).to_numpy().astype(np.int64) for c in ("place", "left", "right"))
                raw, at = data.tobytes(), place + offsets[rows]
                near = [raw[a:b] for a, b in zip((at - left).tolist(), (at + right).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows)), part.column("own").take(pa.array(rows)), flat.field("place"),
                     flat.field("gram"), flat.field("large"), flat.field("left"), pa.array(near, pa.binary())],
                    names=["doc_id", "own", "place", "gram", "large", "left", "bytes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    lists = places.groupBy("doc_id", "own").agg(F.collect_list(F.struct("place", "gram", "large", "left", "right")).alias("places"))
    return (_identified(docs).join(lists, ["doc_id", "own"])
            .mapInArrow(run, f"doc_id {kind}, own long, place int, gram long, large boolean, left smallint, bytes binary"))


def _windows(part: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows around some anchors: row, bytes before the anchor, and a hash of the window and
    the anchor's place in it. A window with two anchors so doesn't match itself."""
    near = part["bytes"].to_pylist()
    offsets = np.append(0, np.cumsum([len(b) for b in near])).astype(np.int64)
    rolling = Rolling(np.frombuffer(b"".join(near), np.uint8))
    n = np.maximum(np.diff(offsets) - SPAN + 1, 0)
    row = np.repeat(np.arange(len(n)), n)
    step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    start = offsets[row] + step
    before = part["left"].to_numpy().astype(np.int64)[row] - step
    anchor = mixed(part["gram"].to_numpy().astype(np.uint64))[row] + before.astype(np.uint64)
    return row, before, mixed(rolling.between(start, start + SPAN) ^ mixed(anchor))


def near_ends(rows: DataFrame) -> DataFrame:
    """Repeats around anchors whose surroundings differ: ``doc_id``, ``own``, ``start``, ``stop``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def found(table: pa.Table) -> pa.RecordBatch:
            row, before, window = _windows(table)
            order = np.argsort(window, kind="stable")
            same = np.diff(window[order]) == 0
            twice = np.zeros(len(row), bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            row, before = row[twice], before[twice]
            first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(before, prepend=0) != -1))
            last = np.append(first[1:], len(row)) - 1
            last = last[:len(first)]
            place = table["place"].to_numpy().astype(np.int64)[row[first]]
            picked = pa.array(row[first])
            return pa.RecordBatch.from_arrays(
                [table["doc_id"].combine_chunks().take(picked), table["own"].combine_chunks().take(picked),
                 pa.array((place - before[first]).astype(np.int32)), pa.array((place - before[last] + SPAN).astype(np.int32))],
                names=["doc_id", "own", "start", "stop"])

        for batch in batches:
            for small in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                gram = small.column("gram").to_numpy()
                ends = np.flatnonzero(np.diff(gram))
                if held and held[-1].column("gram")[-1].as_py() != gram[0]:
                    yield found(pa.Table.from_batches(held).combine_chunks())
                    held = []
                if len(ends):
                    yield found(pa.Table.from_batches([*held, small.slice(0, ends[-1] + 1)]).combine_chunks())
                    held, small = [], small.slice(ends[-1] + 1)
                held.append(small)
        if held:
            yield found(pa.Table.from_batches(held).combine_chunks())

    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.repartition("gram").sortWithinPartitions("gram")
            .mapInArrow(run, f"doc_id {kind}, own long, start int, stop int"))


def near_ends_apart(rows: DataFrame) -> DataFrame:
    """The same for anchors with very many surroundings, by grouping windows in Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                row, before, window = _windows(part)
                start = part.column("place").to_numpy()[row] - before
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), part.column("own").take(pa.array(row)),
                     pa.array(start.astype(np.int32)), pa.array(window.astype(np.int64))], names=["doc_id", "own", "start", "window"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    windows = rows.mapInArrow(run, f"doc_id {kind}, own long, start int, window long")
    twice = windows.groupBy("window").count().where("count > 1").select("window")
    return windows.join(twice, "window").select("doc_id", "own", "start", (F.col("start") + SPAN).alias("stop"))


def repeats(docs: DataFrame) -> DataFrame:
    """Stretches (``start`` to ``stop``, in bytes) that repeats of ``SPAN`` bytes cover; they overlap."""
    ship_library(docs.sparkSession)
    places = reliable_checkpoint(find_anchors(docs), "anchors")
    kinds = places.groupBy("gram", "around").agg(F.count("*").alias("equal"), F.min(F.struct("doc_id", "own", "place")).alias("one"))
    shared = (kinds.groupBy("gram").agg(F.sum("equal").alias("all"), F.count("*").alias("kinds"), F.min("equal").alias("least"))
              .where("all > 1"))
    kinds = reliable_checkpoint(kinds.join(shared, "gram").select(
        "gram", "around", "equal", "one", (F.col("least") == 1).alias("ends"), (F.col("kinds") > TOGETHER).alias("large")), "kinds")
    placed = reliable_checkpoint(places.join(kinds, ["gram", "around"]).where(
        "equal > 1 or (doc_id <=> one.doc_id and own = one.own and place = one.place)"), "placed")
    whole = (placed.where(f"equal > 1 and left + right >= {SPAN}")
             .select("doc_id", "own", (F.col("place") - F.col("left")).alias("start"), (F.col("place") + F.col("right")).alias("stop")))
    # one of each kind of surroundings stands for all; those of kinds that occur twice are covered
    apart = placed.where("ends and doc_id <=> one.doc_id and own = one.own and place = one.place")
    rows = reliable_checkpoint(surroundings(docs, apart), "surroundings")
    return whole.unionByName(near_ends(rows.where("not large"))).unionByName(near_ends_apart(rows.where("large")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``, what is left without the bytes that a repeat covers: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed), ``kept_sha256`` and ``kept`` (bytes).

    A repeat is a string of ``SPAN`` bytes that also starts elsewhere, in the same or another
    text; all its places are removed. Texts are taken as UTF-8; null is empty. What is kept may
    be cut within a character. Rows that repeat an id are documents of their own.
    """
    spans = repeats(docs).groupBy("doc_id", "own").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = utf8(part.column("text"))
                lists = part.column("spans")
                rows = np.repeat(np.arange(part.num_rows), np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
                flat = lists.flatten()
                edges = np.zeros(len(data) + part.num_rows + 1, np.int64)
                base = offsets + np.arange(part.num_rows + 1)  # a free place after each text keeps runs apart
                np.add.at(edges, base[rows] + flat.field("start").to_numpy(), 1)
                np.add.at(edges, base[rows] + flat.field("stop").to_numpy(), -1)
                gone = np.cumsum(edges) > 0
                begun = np.cumsum(gone & ~np.append(False, gone[:-1]))
                lost = np.cumsum(gone)
                raw, kept = data.tobytes(), []
                removed = np.diff(np.append(0, lost[base[1:] - 1]))
                runs = np.diff(np.append(0, begun[base[1:] - 1]))
                for i, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
                    kept.append(data[a:b][~gone[base[i]:base[i] + b - a]].tobytes() if removed[i] else raw[a:b])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed), pa.array(runs),
                     pa.array([hashlib.sha256(k).hexdigest() for k in kept]), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (_identified(docs).join(spans, ["doc_id", "own"], "left").select("doc_id", "text", "spans")
            .mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without repeats of 400 bytes."""
    return without_repeats(read_table(spark, tables_dir, "documents")).drop("kept")
