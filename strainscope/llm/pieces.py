"""SentencePiece encoding and decoding of whole tables by suffix-array matching.

New words of a batch are written into one text, whose suffixes are sorted. A binary search
finds for every piece of the vocabulary the range of suffixes that start with it, and so all
its places at once. These places, sorted by position, are the edges over which each word is
relaxed: the best-ranked edge that joins two neighbouring symbols is taken until none is
left, as models of the byte-pair kind prescribe. Words seen before are looked up.
"""

from __future__ import annotations

import heapq
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strainscope.llm.batches import kept_by_worker, text_slices
from strainscope.session import ship_library
from strainscope.sources.tables import read_table

SPACE = "▁"
WORD = re.compile(r"\n| *[^ \n]+| +")
# words longer than this are relaxed one by one, with a heap
LONG_WORD = 64
# characters of new words that are indexed together, and encoded words that a worker keeps
INDEX_CHARS = 400_000
KEPT_WORDS = 600_000


@dataclass
class Pieces:
    """A vocabulary: piece texts by id, merge ranks (lower goes first, -1: not matched in
    text), ids of the 256 byte pieces, and the id for what can't be written otherwise."""

    texts: list[str]
    ranks: np.ndarray
    bytes_at: list[int]
    unknown: int


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model of the byte-pair kind that leaves texts as they are."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = [model.id_to_piece(i) for i in range(len(model))]
    plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
             for i in range(len(model))]
    order = {s: r for r, s in enumerate(sorted({-model.get_score(i) for i in range(len(model)) if plain[i]}))}
    ranks = np.array([order[-model.get_score(i)] if plain[i] else -1 for i in range(len(model))])
    if any(SPACE in t.lstrip(SPACE) or "\n" in t for t, p in zip(texts, plain) if p):
        raise ValueError("pieces must not go on beyond the end of a word or line")
    return Pieces(texts, ranks, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], model.unk_id())


class Encoder:
    """Encodes and decodes texts in one Python worker."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.ids = np.flatnonzero(pieces.ranks >= 0).astype(np.int32)
        self.lengths = np.array([len(pieces.texts[i]) for i in self.ids])
        self.longest = int(self.lengths.max(initial=1))
        codes = np.frombuffer("".join([pieces.texts[i] for i in self.ids]).encode("utf-32-le"), np.uint32)
        self.alphabet = np.unique(codes)
        inside = np.arange(self.longest) < self.lengths[:, None]
        padded = np.zeros(inside.shape, np.uint16)
        padded[inside] = np.searchsorted(self.alphabet, codes) + 1
        self.low = self._keys(padded)
        self.high = self._keys(np.where(inside, padded, 0xFFFF))
        self.words: dict[str, bytes] = {}
        byte_of = {piece: bytes([b]) for b, piece in enumerate(pieces.bytes_at)}
        self.written = [byte_of.get(i) or (t.replace(SPACE, " ").encode() if pieces.ranks[i] >= 0 else b"")
                        for i, t in enumerate(pieces.texts)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        known = len(self.words)
        # no piece goes on beyond a word's or line's end, so these are encoded apart
        split = [WORD.findall(" " + text) if text else [] for text in texts]
        new = sorted(set().union(*split) - self.words.keys()) if split else []
        ends = np.cumsum([len(w) + 1 for w in new]) // INDEX_CHARS
        for part in np.split(np.arange(len(new)), np.flatnonzero(np.diff(ends)) + 1 if len(new) else []):
            if len(part):
                self._learn(new[part[0]:part[-1] + 1])
        ids = [np.frombuffer(b"".join([self.words[w] for w in words]), np.int32) for words in split]
        if known > KEPT_WORDS:  # the frequent words are among the first
            for word in new:
                del self.words[word]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text that piece ids stand for, without the space put before every text."""
        text = b"".join([self.written[i] for i in ids]).decode("utf-8", "replace")
        return text.removeprefix(" ")

    @staticmethod
    def _keys(codes: np.ndarray) -> np.ndarray:
        """Rows of character numbers as byte strings, which sort like the rows."""
        return np.ascontiguousarray(codes.astype(">u2")).view(f"S{2 * codes.shape[1]}").ravel()

    def _edges(self, codes: np.ndarray) -> np.ndarray:
        """For every position and length, the piece that stands there (-1: none)."""
        number = np.searchsorted(self.alphabet, codes).clip(max=len(self.alphabet) - 1)
        number = np.where(self.alphabet[number] == codes, number + 1, 0).astype(np.uint16)
        starts = np.flatnonzero(number)
        padded = np.append(number, np.zeros(self.longest, np.uint16))
        suffixes = self._keys(np.lib.stride_tricks.sliding_window_view(padded, self.longest)[starts])
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        first = np.searchsorted(suffixes, self.low, "left")
        found = np.searchsorted(suffixes, self.high, "right") - first
        piece = np.repeat(np.arange(len(self.ids)), found)
        at = np.arange(len(piece)) - np.repeat(np.cumsum(found) - found, found) + np.repeat(first, found)
        edges = np.full((len(codes), self.longest + 1), -1, np.int32)
        edges[starts[order[at]], self.lengths[piece]] = self.ids[piece]
        return edges

    def _learn(self, words: list[str]) -> None:
        """Encode new words and keep their ids."""
        text = "\n".join(words).replace(" ", SPACE) + "\n"
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        edges = self._edges(codes)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        begin = np.cumsum(lengths + 1) - lengths - 1
        short = np.flatnonzero(lengths <= LONG_WORD)
        starts, ends = self._relax(edges, begin[short], lengths[short])
        for w in np.flatnonzero(lengths > LONG_WORD):
            more = self._relax_long(edges, begin[w], begin[w] + lengths[w])
            starts, ends = np.append(starts, more[:-1]), np.append(ends, more[1:])
        order = np.argsort(starts)
        starts, ends = starts[order], ends[order]
        ids = edges[starts, ends - starts]
        unwritten = np.flatnonzero(ids < 0)
        if len(unwritten):  # characters without a piece become the pieces of their bytes
            spelled = [[self.pieces.bytes_at[b] for b in text[starts[i]].encode()] for i in unwritten]
            n = np.ones(len(ids), np.int64)
            n[unwritten] = list(map(len, spelled))
            at = np.repeat(ids < 0, n)
            starts, ids = np.repeat(starts, n), np.repeat(ids, n)
            ids[at] = np.concatenate(spelled)
        cuts = np.append(np.searchsorted(starts, begin), len(starts)) * 4
        raw = ids.astype(np.int32).tobytes()
        self.words.update(zip(words, [raw[a:b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())]))

    def _relax(self, edges: np.ndarray, begin: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join neighbouring symbols of all words at once, in each the best pair per turn, the
        leftmost of equals. Returns where the symbols left over start and end."""
        ranks = np.append(self.pieces.ranks, 1 << 30)  # the last is that of -1, no piece
        word = np.repeat(np.arange(len(begin)), lengths)
        start = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + begin[word]
        stop = begin + lengths
        done = []
        while len(start):
            last = np.append(word[1:] != word[:-1], True)
            end = np.where(last, stop[word], np.append(start[1:], 0))
            joined = np.where(last, 0, np.append(end[1:], 0) - start)
            joined[joined > self.longest] = 0
            key = (ranks[edges[start, joined]] << 32) + np.arange(len(start))
            first = np.flatnonzero(np.append(True, last[:-1]))
            best = np.minimum.reduceat(key, first)
            ready = (best >> 32) == 1 << 30
            settled = np.repeat(ready, np.diff(np.append(first, len(start))))
            done.append((start[settled], end[settled]))
            keep = ~settled
            keep[(best[~ready] & 0xFFFFFFFF) + 1] = False
            start, word = start[keep], word[keep]
        return (np.concatenate([s for s, _ in done]), np.concatenate([e for _, e in done])) if done else (
            np.zeros(0, np.int64), np.zeros(0, np.int64))

    def _relax_long(self, edges: np.ndarray, begin: int, stop: int) -> np.ndarray:
        """The same for one long word. Returns where symbols start, and the word's end."""
        ranks, size = self.pieces.ranks, stop - begin
        after, before = list(range(1, size + 2)), list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i]
            if i >= 0 and j < size and (end := after[j]) - i <= self.longest:
                piece = edges[begin + i, end - i]
                if piece >= 0:
                    heapq.heappush(heap, (int(ranks[piece]), i, end))

        for i in range(size - 1):
            offer(i)
        while heap:
            _, i, end = heapq.heappop(heap)
            j = after[i]
            if j < 0 or j >= size or after[j] != end:
                continue
            after[i], after[j] = end, -1
            before[end if end < size else size] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        starts, i = [], 0
        while i < size:
            starts.append(i)
            i = after[i]
        return np.array([*starts, size]) + begin


def default_model_file() -> str:
    """The byte-pair model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """All columns of ``docs`` and ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` tells whether decoding the ids gives the text again. It does unless the text
    holds the character U+2581, which these models write for a space. Null and empty texts
    have no ids; for null ``round_trip`` is null. Columns of these names are replaced.
    """
    ship_library(docs.sparkSession)
    token = uuid.uuid4().hex
    pieces = load_pieces(model_file or default_model_file())
    docs = docs.drop("token_ids", "n_tokens", "round_trip")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_by_worker(token, lambda: Encoder(pieces))
        for batch in batches:
            for part in text_slices(batch):
                texts = part.column("text").to_pylist()
                ids = encoder.encode([t or "" for t in texts])
                same = [None if t is None else encoder.decode(i.tolist()) == t for t, i in zip(texts, ids)]
                sizes = np.array([len(i) for i in ids], np.int32)
                offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids))),
                     pa.array(sizes), pa.array(same, pa.bool_())],
                    names=[*part.schema.names, "token_ids", "n_tokens", "round_trip"])

    schema = T.StructType([*docs.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("n_tokens", T.IntegerType()), T.StructField("round_trip", T.BooleanType())])
    return docs.mapInArrow(run, schema)


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents with the default model and decode them again."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_texts(docs).drop("text")
