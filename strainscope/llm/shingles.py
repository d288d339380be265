"""Sets of word shingles as hashes, for many texts at once."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of texts given as bytes, and the text it stands in. White space is
    U+0020 and U+0009 to U+000D."""
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    data = data[starts[0]:]
    place = np.arange(len(data)) - np.repeat(starts - starts[0], lengths)
    powers = np.cumprod(np.append(np.uint64(1), np.full(lengths.max(), 0x9E3779B97F4A7C15, np.uint64)))
    values = np.where(inside[starts[0]:], data + np.uint64(1), np.uint64(0)) * powers[place]
    return mixed(np.add.reduceat(values, starts - starts[0])), np.searchsorted(offsets, starts, "right") - 1


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in rising order, and where each text's begin, then the
    end. A text of fewer words than a shingle has one shingle of all of them."""
    words, text = word_hashes(data, offsets)
    n_texts = len(offsets) - 1
    counts = np.bincount(text, minlength=n_texts)
    padded = np.append(words, np.zeros(SHINGLE_WORDS - 1, np.uint64))
    owner = np.append(text, np.full(SHINGLE_WORDS - 1, -1))
    rolled = np.zeros(len(words), np.uint64)
    for i in range(SHINGLE_WORDS):
        same = owner[i:i + len(words)] == text
        rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + np.where(same, padded[i:i + len(words)], np.uint64(i))
    begin = np.cumsum(counts) - counts
    shingles = np.maximum(counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    rolled = mixed(rolled)
    sets = [np.unique(rolled[b:b + n]) for b, n in zip(begin.tolist(), shingles.tolist())]
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64),
            np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int64))
