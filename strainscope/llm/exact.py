"""Exact duplicates by composable polynomial fingerprints.

Each text is cut into chunks whose polynomial hashes are independent of one another; the hash
of the whole is their sum, each shifted by the bytes before it. Texts of equal hash and length
are then compared chunk by chunk in Spark: a group is equal if the smallest and the largest
chunk at every place are. Partial aggregation does this near the data, so a group of any size
is compared without coming together in one task. Should a group differ, its texts are told
apart by their SHA-256.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainscope.llm.batches import text_slices, utf8
from strainscope.session import reliable_checkpoint, ship_library
from strainscope.sources.tables import read_table

CHUNK = 4096
# two moduli (primes below 2**31), and a base for either
MODULI = ((2_147_483_647, 1_103_515_245), (2_147_483_629, 214_013_897))
COMPARED_BYTES = 65_536


def _powers(base: int, modulus: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a base."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.append(out, out * np.uint64(pow(base, len(out), modulus)) % np.uint64(modulus))
    return out[:n]


def chunk_hashes(data: np.ndarray, starts: np.ndarray, base: int, modulus: int) -> np.ndarray:
    """Hash of each chunk, from its start to the next one's: sum of (byte + 1) * base**place."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    return np.add.reduceat((data + np.uint64(1)) * _powers(base, modulus, CHUNK)[place], starts) % np.uint64(modulus)


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 62-bit fingerprint of each text, combined from those of its chunks."""
    sizes = np.diff(offsets)
    chunks = -(-sizes // CHUNK)
    text = np.repeat(np.arange(len(sizes)), chunks)
    number = np.arange(len(text)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    starts = offsets[text] + number * CHUNK
    out = np.zeros(len(sizes), np.uint64)
    for modulus, base in MODULI:
        shift = _powers(pow(base, CHUNK, modulus), modulus, int(chunks.max(initial=0)) + 1)[number]
        part = chunk_hashes(data, starts, base, modulus) * shift % np.uint64(modulus)
        whole = np.zeros(len(sizes), np.uint64)
        full = np.flatnonzero(chunks)
        if len(full):
            whole[full] = np.add.reduceat(part, (np.cumsum(chunks) - chunks)[full]) % np.uint64(modulus)
        out = (out << np.uint64(31)) | whole
    return out.astype(np.int64)


def text_prints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``print`` (fingerprint), ``n_bytes`` and ``text_sha256`` of every row."""
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = utf8(part.column("text"))
                raw = memoryview(data)
                sha = [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(fingerprints(data, offsets)), pa.array(np.diff(offsets)), pa.array(sha)],
                    names=["doc_id", "print", "n_bytes", "text_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, print long, n_bytes long, text_sha256 string")


def differing_groups(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Groups (``print``, ``n_bytes``) of ``members`` whose texts aren't all equal."""
    chunk = F.posexplode(F.expr(
        f"transform(sequence(0, n_bytes div {COMPARED_BYTES}), "
        f"i -> substring(raw, int(i * {COMPARED_BYTES} + 1), {COMPARED_BYTES}))")).alias("place", "chunk")
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("raw"))
            .join(members, "doc_id").select("print", "n_bytes", chunk)
            .groupBy("print", "n_bytes", "place").agg(F.min("chunk").alias("a"), F.max("chunk").alias("b"))
            .where("a <> b").select("print", "n_bytes").distinct())


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal if all their bytes are; null counts as empty. Of equal texts the largest
    ``doc_id`` stays. Rows that repeat an id count as documents of their own in ``group_size``
    and share its ``kept``. An empty table gives an empty result; other columns aren't read.
    """
    prints = reliable_checkpoint(text_prints(docs), "prints")
    key = ["print", "n_bytes", "apart"]
    prints = prints.withColumn("apart", F.lit(""))
    several = prints.groupBy(key).count().where("count > 1")
    members = prints.join(several, key, "left_semi").select("doc_id", "print", "n_bytes")
    differing = reliable_checkpoint(differing_groups(docs, members), "differing")
    if not differing.isEmpty():
        known = differing.withColumn("differs", F.lit(True))
        prints = (prints.join(known, ["print", "n_bytes"], "left")
                  .withColumn("apart", F.when(F.col("differs"), F.col("text_sha256")).otherwise("")))
    groups = (prints.groupBy(key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1"))
    return prints.join(groups, key, "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


# the same by grouping whole texts
DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
