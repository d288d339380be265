"""Texts in Arrow batches: bounded parts, raw bytes, and helpers that outlive a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 4_000_000
_kept: dict[str, Any] = {}


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in a row, and where each text starts, then the end. Null is empty."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts of about ``size`` bytes of text, or of one row if that has more."""
    _, offsets = utf8(batch.column(column))
    cuts = [0, *(np.flatnonzero(np.diff(offsets[:-1] // size)) + 1), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def kept_by_worker(token: str, build: Callable[[], Any]) -> Any:
    """What ``build`` makes, kept for later tasks of the same Python worker that give the same
    token. A new token takes the place of the last, so one model's lookups are kept at a time."""
    if token not in _kept:
        _kept.clear()
        _kept[token] = build()
    return _kept[token]
