"""Language identification with error-correcting output codes.

Every language gets a codeword of plus and minus ones. One binary classifier over character
n-grams predicts each bit, and a text gets the language whose codeword its predictions miss
least, each bit weighted by how well its classifier does on the training texts. A few wrong
bits are thus corrected; a text nearly as close to a second language is flagged ambiguous.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainscope.llm.batches import kept_by_worker, text_slices
from strainscope.llm.subwords import Corpus, WordTable, word_means
from strainscope.llm.toxicity import held_out
from strainscope.session import ship_library
from strainscope.sources.tables import read_table

NGRAM_SIZES = (1, 2, 3)
BUCKET_BITS = 15
UNKNOWN = "und"
# at most about this many texts of each language are used to fit
SAMPLE_PER_LANGUAGE = 400
# a runner-up whose share of the score reaches this part of the winner's makes a text ambiguous
AMBIGUOUS = 0.5


@dataclass
class LanguageModel:
    """``codes``: a row per language; ``table``: per n-gram bucket, what it adds to each bit's
    margin; ``bias`` and ``weights``: per bit."""

    languages: list[str]
    codes: np.ndarray
    table: np.ndarray
    bias: np.ndarray
    weights: np.ndarray


def codewords(n: int, seed: int = 11) -> np.ndarray:
    """``n`` codewords of 8 bits or more, 4 for each doubling of ``n``. Of many random columns
    it takes, one by one, that which best parts the pairs of languages still closest."""
    bits = max(8, 4 * int(np.ceil(np.log2(max(n, 2)))))
    if n < 2:
        return np.ones((n, bits))
    rng = np.random.default_rng(seed)
    a, b = np.triu_indices(n, 1)
    apart, columns = np.zeros(len(a)), []
    for _ in range(bits):
        drawn = np.where(rng.permuted(np.tile(np.arange(n), (64, 1)), axis=1) < (n + 1) // 2, 1.0, -1.0)
        gain = ((drawn[:, a] != drawn[:, b]) * 4.0 ** -apart).sum(axis=1)
        columns.append(drawn[gain.argmax()])
        apart += columns[-1][a] != columns[-1][b]
    return np.stack(columns, axis=1)


def fit(texts: list[str], languages: list[str], rounds: int = 12) -> LanguageModel:
    """Fit a logistic classifier for every bit of the codewords, all in one go."""
    names = sorted(set(languages))
    codes = codewords(len(names))
    corpus = Corpus(texts, NGRAM_SIZES, BUCKET_BITS)
    label = np.array([names.index(x) for x in languages], int)
    target = codes[label] if len(label) else np.zeros((0, codes.shape[1]))
    weight = (1 / np.maximum(np.bincount(label, minlength=len(names)), 1))[label] / max(len(names), 1)
    length = np.maximum(corpus.lengths, 1)
    text_of = np.repeat(np.arange(len(texts)), corpus.lengths)
    table, bias = np.zeros((1 << BUCKET_BITS, codes.shape[1])), np.zeros(codes.shape[1])
    speed = np.zeros_like(table)
    margin = np.zeros_like(target)
    for _ in range(rounds if len(names) > 1 else 0):
        error = -target / (1 + np.exp(np.clip(target * margin, -30, 30))) * weight[:, None]
        for k in range(len(bias)):
            g = corpus.spread(np.bincount(corpus.words, (error[:, k] / length)[text_of], corpus.n_words))
            speed[:, k] = 0.8 * speed[:, k] + g / max(np.abs(g).max(), 1e-12)
            table[:, k] -= 2.0 * speed[:, k]
            bias[k] -= error[:, k].sum()
            margin[:, k] = bias[k] + np.bincount(text_of, corpus.means(table[:, k])[corpus.words], len(texts)) / length
    right = ((margin * target > 0) * weight[:, None]).sum(axis=0)
    return LanguageModel(names, codes, table.astype(np.float32), bias, np.maximum(right - 0.5, 0.01))


class Identifier:
    """Predicts languages in one Python worker."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.words = WordTable(lambda new: word_means(new, model.table, NGRAM_SIZES))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and ambiguity of each text."""
        m = self.model
        words, lengths = [], np.zeros(len(texts), int)
        for i, text in enumerate(texts):
            own = (text or "").lower().split()
            lengths[i] = len(own)
            words += own
        margin = np.zeros((len(texts), len(m.bias)))
        full = np.flatnonzero(lengths)
        if len(full):
            margin[full] = (np.add.reduceat(self.words.rows(words), (np.cumsum(lengths) - lengths)[full], axis=0)
                            / lengths[full, None])
        known = np.array([bool(m.languages) and text is not None and any(map(str.isalpha, text)) for text in texts], bool)
        if not m.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        loss = (np.logaddexp(0, -(margin + m.bias)[:, None, :] * m.codes) * m.weights).sum(axis=2)
        share = np.exp((loss.min(axis=1, keepdims=True) - loss) * len(m.bias) / m.weights.sum())
        share /= share.sum(axis=1, keepdims=True)
        best = share.argmax(axis=1)
        top = share[np.arange(len(texts)), best]
        second = np.sort(share, axis=1)[:, -2] if len(m.languages) > 1 else np.zeros(len(texts))
        return ([m.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, top, 0.0),
                known & (second >= AMBIGUOUS * top))


def fit_labelled(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on a bounded sample of the rows with a ``lang``, chosen by a hash of their ids."""
    known = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    counts = known.groupBy("lang").count()
    drawn = F.abs(F.xxhash64("doc_id")) % 1_000_000
    rows = (known.join(F.broadcast(counts), "lang") if counts.count() < 10_000 else known.join(counts, "lang"))
    rows = rows.where(drawn * F.col("count") < per_language * 1_000_000).orderBy("doc_id", "text", "lang").toArrow()
    return fit(rows["text"].to_pylist(), rows["lang"].to_pylist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` of every row.

    Texts that are null or have no letter get ``und`` and score 0, as does every text if
    the model has seen no language. Repeated rows each get a row; no other column is read.
    """
    ship_library(docs.sparkSession)
    token = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = kept_by_worker(token, lambda: Identifier(model))
        for batch in batches:
            for part in text_slices(batch):
                lang, score, ambiguous = identifier.predict(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(lang, pa.string()), pa.array(score), pa.array(ambiguous)],
                    names=["doc_id", "lang_pred", "score", "ambiguous"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the language of all documents, learning from two thirds of those with a ``lang``."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_labelled(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
