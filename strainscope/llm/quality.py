"""Text quality by an interpolated modified Kneser-Ney model of characters.

The model learns from trusted texts. Their n-grams are counted in Spark, and modified
Kneser-Ney smoothing turns the counts into a probability for every character after every
context. Counts and probabilities stay in tables, sharded by n-gram. Documents are taken in
blocks; each block gets the probabilities of the n-grams that occur in it by a join. A text's
perplexity tells how far it is from trusted writing. Texts stay if theirs lies between two
quantiles of the trusted texts of their own language: junk is harder to predict than prose,
and endless repetition easier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainscope.llm.batches import text_slices
from strainscope.session import reliable_checkpoint, ship_library
from strainscope.sources.tables import read_table

ORDER = 4
# bytes of a character in a written n-gram, and how many characters there can be
WIDTH, CHARACTERS = 3, 0x110000
QUANTILES = (0.002, 0.998)
# documents that look up their n-grams together: those with equal id div IDS
IDS = 4096
# trusted ids that are looked up with a broadcast; more are joined by a shuffle
BROADCAST_IDS = 500_000


def _keys(codes: np.ndarray) -> np.ndarray:
    """A 64-bit key of each n-gram, from its code points (a row for each place in it)."""
    keys = np.zeros(codes.shape[1], np.uint64)
    for row in codes:
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + row
    return keys.view(np.int64)


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all n-grams, one for each character of the texts, and the texts' lengths.
    Line breaks are the context of a text's first character."""
    lead = "\n" * (ORDER - 1)
    codes = np.frombuffer("".join([lead + (t or "") for t in texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(t or "") for t in texts], np.int64)
    inside = np.ones(len(codes), bool)
    starts = np.cumsum(lengths + ORDER - 1) - lengths
    for k in range(1, ORDER):
        inside[starts - k] = False
    ends = np.flatnonzero(inside)
    return np.stack([codes[ends - k] for k in range(ORDER - 1, -1, -1)]), lengths


def _written(codes: np.ndarray) -> pa.Array:
    """N-grams as binary values, ``WIDTH`` bytes a character."""
    data = np.ascontiguousarray(codes.T.astype(">u4")).view(np.uint8).reshape(-1, ORDER, 4)[:, :, 4 - WIDTH:]
    offsets = np.arange(codes.shape[1] + 1, dtype=np.int32) * (ORDER * WIDTH)
    return pa.Array.from_buffers(pa.binary(), codes.shape[1], [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def _read(grams: pa.Array) -> np.ndarray:
    """Code points of n-grams that ``_written`` has made."""
    data = np.frombuffer(b"".join(grams.to_pylist()), np.uint8).reshape(-1, ORDER, WIDTH).astype(np.uint32)
    return (data[:, :, 0] << 16 | data[:, :, 1] << 8 | data[:, :, 2]).T


def _block() -> Column:
    """Block of a document. Ids that aren't whole numbers are dealt out by a checksum."""
    name = F.col("doc_id").cast("string")
    return F.floor(F.coalesce(name.try_cast("long"), F.crc32(name), F.lit(0)) / IDS)


def _by_block(part: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of each block in a batch."""
    for block in pc.unique(part.column("block")).to_pylist():
        yield block, part.filter(pc.equal(part.column("block"), block))


def count_grams(docs: DataFrame) -> DataFrame:
    """Each ``gram`` of each ``block`` of documents, and how often it occurs in those ``trusted`` (``n``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                for block, rows in _by_block(part):
                    codes, lengths = _grams(rows.column("text").to_pylist())
                    found = pa.array(_keys(codes)).dictionary_encode()
                    at = found.indices.to_numpy()
                    first = np.zeros(len(found.dictionary), np.int64)
                    first[at[::-1]] = np.arange(len(at))[::-1]
                    trusted = np.repeat(rows.column("trusted").to_numpy(zero_copy_only=False), lengths)
                    n = np.bincount(at[trusted], minlength=len(first))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(first), block)), _written(codes[:, first]), pa.array(n)], names=["block", "gram", "n"])

    return (docs.select("text", "trusted", _block().alias("block")).mapInArrow(run, "block long, gram binary, n long")
            .groupBy("block", "gram").agg(F.sum("n").alias("n")))


def kneser_ney(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """Probability ``p`` of the last character of each ``gram`` after the others.

    ``counts`` has every n-gram once, with 0 as ``n`` if it is only to be looked up. Shorter
    n-grams count in how many contexts they occur. One discount each for n-grams seen once,
    twice and more often, from the numbers of those seen one to four times.
    """
    if order:
        counts = reliable_checkpoint(counts, "counts")
        ending = F.expr(f"substring(gram, {WIDTH + 1})")
        shorter = kneser_ney(counts.groupBy(ending.alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n")), order - 1)
    else:
        return counts.select("gram", F.lit(1 / CHARACTERS).alias("p"))
    n1, n2, n3, n4 = counts.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
    y = n1 / max(n1 + 2 * n2, 1)
    once, twice, more = np.clip([1 - 2 * y * n2 / max(n1, 1), 2 - 3 * y * n3 / max(n2, 1), 3 - 4 * y * n4 / max(n3, 1)],
                                0.1, [1, 2, 3]).tolist()
    n = F.col("n")
    counts = counts.select("gram", "n", F.expr(f"substring(gram, 1, {WIDTH * (order - 1)})").alias("context"), ending.alias("ending"),
                           F.when(n > 2, more).when(n == 2, twice).when(n == 1, once).otherwise(0.0).alias("off"))
    contexts = counts.groupBy("context").agg(F.sum("n").alias("total"), F.sum("off").alias("left"))
    total = F.greatest("total", F.lit(1))
    left = F.when(F.col("total") > 0, F.col("left") / total).otherwise(1.0)
    return (counts.join(contexts, "context").join(shorter.withColumnRenamed("gram", "ending"), "ending")
            .select("gram", ((n - F.col("off")) / total + left * F.col("p")).alias("p")))


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` in compressed parts, each of one ``block``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            for part in text_slices(batch):
                for block, rows in _by_block(part):
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, rows.schema, options=options) as out:
                        out.write_batch(rows)
                    yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                                     names=["block", "docs"])

    return docs.select("doc_id", "text", "lang", _block().alias("block")).mapInArrow(run, "block long, docs binary")


def perplexities(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and ``perplexity`` of every row, by a model of those ``trusted``; null for
    null and empty texts."""
    ship_library(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    grams = reliable_checkpoint(count_grams(docs), "grams")
    model = kneser_ney(grams.groupBy("gram").agg(F.sum("n").alias("n")))
    wanted = grams.select("block", "gram").join(model, "gram").select("block", "gram", F.log("p").cast("float").alias("log"))

    def run(parts: pa.Table, known: pa.Table) -> pa.Table:
        logs = np.concatenate([known.column("log").to_numpy(), np.zeros(1, np.float32)])
        keys = pa.array(_keys(_read(known.column("gram"))))
        ids, langs, found = [], [], []
        for part in parts.column("docs"):
            rows = pa.ipc.open_stream(part.as_buffer()).read_all()
            codes, lengths = _grams(rows.column("text").to_pylist())
            total, full = np.zeros(len(lengths)), np.flatnonzero(lengths)
            if len(full):
                each = logs[pc.index_in(pa.array(_keys(codes)), keys).to_numpy()]
                total[full] = np.add.reduceat(each, (np.cumsum(lengths) - lengths)[full], dtype=float) / lengths[full]
            ids += rows.column("doc_id").chunks
            langs += rows.column("lang").chunks
            found.append(pa.array(np.exp(-total), mask=lengths == 0))
        return pa.table([pa.chunked_array(ids), pa.chunked_array(langs), pa.chunked_array(found)], names=["doc_id", "lang", "perplexity"])

    return (packed(docs).groupBy("block").cogroup(wanted.groupBy("block"))
            .applyInArrow(run, f"doc_id {kind}, lang string, perplexity double"))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``perplexity``, the bounds ``low`` and ``high`` of its language,
    and whether it is ``kept``.

    Trusted are documents with ``quality`` 1 in ``labels``. Languages without trusted texts, and a
    null ``lang``, take the bounds of all trusted texts. Null and empty texts aren't kept; if no
    text is trusted, all others are. Rows that repeat an id are judged by their own texts.
    """
    good = reliable_checkpoint(labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct(), "trusted")
    marked = good.withColumn("trusted", F.lit(True))
    if good.count() <= BROADCAST_IDS:
        marked = F.broadcast(marked)
    known = docs.select("doc_id", "text", "lang").join(marked, "doc_id", "left").withColumn("trusted", F.coalesce("trusted", F.lit(False)))
    scored = reliable_checkpoint(perplexities(known), "perplexities")
    known = scored.join(good, "doc_id", "left_semi").where("perplexity is not null")
    low, high = (F.percentile_approx("perplexity", q, 10_000) for q in QUANTILES)
    bounds = known.where("lang is not null").groupBy("lang").agg(low.alias("own_low"), high.alias("own_high"))
    rest = known.agg(low.alias("all_low"), high.alias("all_high")).first()
    scored = scored.join(bounds, "lang", "left").select(
        "doc_id", "perplexity", F.coalesce("own_low", F.lit(rest["all_low"]).cast("double"), F.lit(0.0)).alias("low"),
        F.coalesce("own_high", F.lit(rest["all_high"]).cast("double"), F.lit(float("inf"))).alias("high"))
    return scored.withColumn("kept", F.coalesce(F.col("perplexity").between(F.col("low"), F.col("high")), F.lit(False)))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, with those labelled good as trusted texts."""
    return classify(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
