"""Fill-in-the-middle training texts: a text is cut into prefix, middle and suffix, which are put
in another order with a sentinel before each, so that a model learns to fill the gap.

Texts are handled as UTF-8 bytes. Sentinels are inserted at the cuts, then neighbouring segments
change places within the same buffer by three reversals: each segment is reversed, then both
together. The same rotation undoes the exchange, so the original text comes back exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strainscope.llm.batches import text_slices, utf8
from strainscope.session import ship_library
from strainscope.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN_PERCENT = 10
# of the texts that aren't plain, this share starts with the suffix
SUFFIX_FIRST_PERCENT = 20


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Let ``buffer[start:middle]`` and ``buffer[middle:end]`` change places."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def token_starts(data: np.ndarray) -> np.ndarray:
    """Where tokens of a text start: runs of ASCII letters, and every other character by itself."""
    letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    inside = letter & np.append(False, letter[:-1])
    return np.flatnonzero(~inside & (data & 0xC0 != 0x80))


def draws(key: str) -> list[int]:
    """Four numbers of 32 bits that depend on the key only."""
    digest = sha256(key.encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def rearrange(data: bytes, key: str) -> tuple[int, str, int | None, int | None, bytes]:
    """Tokens, form, characters before the gap and in it, and the text to train on.

    Form ``psm`` gives prefix, suffix and middle, ``spm`` suffix, prefix and middle. Form ``plain``
    leaves the text as it is: empty texts, texts that hold a sentinel, and a share of the others.
    """
    starts = token_starts(np.frombuffer(data, np.uint8))
    n = len(starts)
    *cuts, kind, order = draws(key)
    if not data or kind % 100 >= 100 - PLAIN_PERCENT or any(s in data for s in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, data
    first, second = sorted(int(starts[c % (n + 1)]) if c % (n + 1) < n else len(data) for c in cuts)
    buffer = bytearray(data)
    buffer[second:second] = SUFFIX
    buffer[first:first] = MIDDLE
    buffer[0:0] = PREFIX
    gap, rest = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    form = "spm" if order % 100 < SUFFIX_FIRST_PERCENT else "psm"
    exchange(buffer, 0 if form == "spm" else gap, rest, len(buffer))
    return n, form, len(data[:first].decode()), len(data[first:second].decode()), bytes(buffer)


def restore(data: bytes, form: str) -> bytes:
    """The text that ``rearrange`` made ``data`` of."""
    if form == "plain":
        return data
    buffer = bytearray(data)
    start, middle = (0, buffer.index(PREFIX)) if form == "spm" else (buffer.index(SUFFIX), buffer.index(MIDDLE))
    exchange(buffer, start, middle, len(buffer))
    for sentinel in (PREFIX, MIDDLE, SUFFIX):
        at = buffer.index(sentinel)
        del buffer[at:at + len(sentinel)]
    return bytes(buffer)


def _texts(column: pa.Array) -> list[bytes]:
    data, offsets = utf8(column)
    whole = data.tobytes()
    return [whole[a:b] for a, b in zip(offsets, offsets[1:])]


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, the
    text to train on, of every row.

    Cuts and form depend on the id only, so repeated rows give equal results. A null text counts
    as an empty one, as does a null id. Other columns are not read.
    """
    ship_library(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                keys = [f"1:{'' if i is None else i}" for i in part.column("doc_id").to_pylist()]
                n, form, before, gap, out = zip(*map(rearrange, _texts(part.column("text")), keys))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(before, pa.int64()),
                     pa.array(gap, pa.int64()), pa.array(out, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(rows: DataFrame) -> DataFrame:
    """``rows`` of ``fill_in_middle`` with the original text, made from ``output`` and ``form`` only,
    as the further column ``text``."""
    ship_library(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "output"):
                back = map(restore, _texts(part.column("output")), part.column("form").to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(back), pa.binary()).cast(pa.string())],
                                                 names=[*part.schema.names, "text"])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("text", T.StringType())]))


def gap_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange and restore all documents: form and lengths, with digests of both texts."""
    rows = restored(fill_in_middle(read_table(spark, tables_dir, "documents")))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("restored_sha256"))
