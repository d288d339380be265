"""Words, their character n-grams and per-word values, in bulk with NumPy.

Models that are linear in averaged n-gram vectors give every word a fixed value, whatever
text it stands in. Scoring a text is then a lookup per word, and only words not seen
before by this Python worker are taken apart.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np

def ngram_buckets(words: list[str], sizes: tuple[int, ...], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets (below ``2**bits``) of all character n-grams of the words, written as
    ``<word>``, and beside each the index of its word."""
    codes = np.frombuffer("".join([f"<{w}>" for w in words]).encode("utf-32-le", "surrogatepass"),
                          np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 2)
    buckets, owners = [], []
    rolled = np.zeros(len(codes), np.uint64)
    for n in range(1, max(sizes) + 1):
        if len(codes) < n:
            break
        rolled = rolled[:len(codes) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:] + np.uint64(n)
        if n in sizes:
            inside = owner[:len(rolled)] == owner[n - 1:]
            h = rolled[inside]
            h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            buckets.append((h >> np.uint64(64 - bits)).astype(np.int64))
            owners.append(owner[:len(rolled)][inside])
    return np.concatenate(buckets), np.concatenate(owners)


def word_means(words: list[str], table: np.ndarray, sizes: tuple[int, ...]) -> np.ndarray:
    """Mean of the table's rows over each word's n-grams, a row per word."""
    bits = (len(table) - 1).bit_length()
    buckets, owners = ngram_buckets(words, sizes, bits)
    count = np.maximum(np.bincount(owners, minlength=len(words)), 1)
    return np.stack([np.bincount(owners, table[:, k][buckets], len(words)) / count
                     for k in range(table.shape[1])], axis=1).astype(np.float32)


class WordTable:
    """A value row for each distinct word, computed when the word first occurs.

    It keeps the first ``limit`` words, among which are the frequent ones, and forgets others
    after each call, so its memory is bounded.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], limit: int = 400_000):
        self.compute, self.limit = compute, limit
        self.index: dict[str, int] = {}
        self.values: np.ndarray | None = None

    def rows(self, words: list[str]) -> np.ndarray:
        """The value row of every given word, in order."""
        at = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(at < 0)
        if not len(missing):
            return self.values[at] if self.values is not None else np.zeros((0, 1), np.float32)
        size = len(self.index)
        new = list(dict.fromkeys([words[i] for i in missing]))
        self.index.update(zip(new, range(size, size + len(new))))
        at[missing] = np.fromiter((self.index[words[i]] for i in missing), np.int64, len(missing))
        more = self.compute(new)
        values = more if self.values is None else np.concatenate([self.values, more])
        if size < self.limit:
            self.values = values
        else:
            for word in new:
                del self.index[word]
        return values[at]


class Corpus:
    """Texts of a training sample as word numbers, with the n-grams of each distinct word."""

    def __init__(self, texts: list[str], sizes: tuple[int, ...], bits: int):
        index: dict[str, int] = {}
        words = [np.fromiter((index.setdefault(w, len(index)) for w in text.lower().split()), np.int32)
                 for text in texts]
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.words = np.concatenate(words) if words else np.zeros(0, np.int32)
        self.n_words, self.n_buckets = len(index), 1 << bits
        self.buckets, self.owners = ngram_buckets(list(index), sizes, bits) if index else (np.zeros(0, int),) * 2
        self.buckets, self.owners = self.buckets.astype(np.int32), self.owners.astype(np.int32)
        self.grams = np.maximum(np.bincount(self.owners, minlength=self.n_words), 1)

    def means(self, column: np.ndarray) -> np.ndarray:
        """Per distinct word, the mean of one model column over its n-grams."""
        return np.bincount(self.owners, column[self.buckets], self.n_words) / self.grams

    def spread(self, word_gradient: np.ndarray) -> np.ndarray:
        """The gradient of one model column, given that of the word means."""
        return np.bincount(self.buckets, (word_gradient / self.grams)[self.owners], self.n_buckets)
