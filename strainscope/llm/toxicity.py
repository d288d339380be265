"""Toxicity of texts: averaged subword vectors and a linear softmax, trained jointly.

A word is the mean of the vectors of its character n-grams, so a misspelling that was never
seen shares most of them with the word it hides. A passage of a few words is the mean of its
words; a linear softmax turns that mean into a probability, and a text is as toxic as its
most toxic passage. Vectors and softmax are trained together with NumPy on a bounded sample
of labelled texts. Scoring reads every text once and shuffles nothing.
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
from strainscope.session import ship_library
from strainscope.sources.tables import read_table

NGRAM_SIZES = (3, 4, 5)
BUCKET_BITS = 18
VECTOR_SIZE = 4
PASSAGE_WORDS = 4
THRESHOLD = 0.7
# largest step of any vector and softmax weight, and the step per unit of error of the bias
RATES = (1.0, 0.05, 2.0)
# at most about this many labelled texts of either class are used to fit, none longer than this
SAMPLE_PER_CLASS = 3000
SAMPLE_TEXT_BYTES = 16_384


@dataclass
class ToxicityModel:
    """``scores``: what a word's n-grams add to the log-odds of its passage; ``bias``: the rest."""

    scores: np.ndarray
    bias: float


def fit(texts: list[str], toxic: list[int], rounds: int = 30, seed: int = 7) -> ToxicityModel:
    """Fit vectors and softmax. The first third of the rounds averages whole texts, which finds
    the telling n-grams; the others follow each text's most toxic passage."""
    corpus = Corpus(texts, NGRAM_SIZES, BUCKET_BITS)
    y = np.asarray(toxic, float)
    if not len(corpus.words) or y.min(initial=1) == y.max(initial=0):
        return ToxicityModel(np.zeros((1 << BUCKET_BITS, 1), np.float32),
                             4.0 if len(y) and y.min() == 1 else -4.0)
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.05, (1 << BUCKET_BITS, VECTOR_SIZE))
    out = rng.normal(0, 0.5, VECTOR_SIZE)
    bias = 0.0
    speed: list = [0.0, 0.0]
    text_of = np.repeat(np.arange(len(texts)), corpus.lengths)
    first, size, owner = passages(corpus.lengths)
    nonempty = np.flatnonzero(corpus.lengths)
    for step in range(rounds):
        means = np.stack([corpus.means(vectors[:, k]) for k in range(VECTOR_SIZE)], axis=1)
        value = means @ out
        if step < rounds // 3:
            logit = np.bincount(text_of, value[corpus.words], len(texts)) / np.maximum(corpus.lengths, 1)
            error = weight * (1 / (1 + np.exp(-np.clip(logit + bias, -30, 30))) - y)
            g = np.bincount(corpus.words, (error / np.maximum(corpus.lengths, 1))[text_of], corpus.n_words)
        else:
            each = passage_means(value[corpus.words], first, size)
            best = np.zeros(len(texts))
            best[nonempty] = np.maximum.reduceat(each, np.searchsorted(owner, nonempty))
            hits = np.flatnonzero(each == best[owner])
            top = hits[np.diff(owner[hits], prepend=-1) > 0]
            error = np.zeros(len(texts))
            error[nonempty] = weight[nonempty] * (1 / (1 + np.exp(-np.clip(each[top] + bias, -30, 30))) - y[nonempty])
            within = np.arange(size[top].sum()) - np.repeat(np.cumsum(size[top]) - size[top], size[top])
            words = corpus.words[np.repeat(first[top], size[top]) + within]
            g = np.bincount(words, np.repeat(error[nonempty] / size[top], size[top]), corpus.n_words)
        steps = (np.stack([corpus.spread(g * out[k]) for k in range(VECTOR_SIZE)], axis=1), g @ means, error.sum())
        for i, (value, gradient) in enumerate(zip((vectors, out), steps)):
            # one scale for all n-grams: those that few texts bear out move little
            speed[i] = 0.8 * speed[i] + gradient / max(np.abs(gradient).max(), 1e-12)
            value -= RATES[i] * speed[i]
        bias -= RATES[2] * steps[2]
    return ToxicityModel((vectors @ out)[:, None].astype(np.float32), float(bias))


def passages(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and text of every run of ``PASSAGE_WORDS`` words; a shorter text
    is one passage."""
    runs = np.where(lengths, np.maximum(lengths - PASSAGE_WORDS + 1, 1), 0)
    owner = np.repeat(np.arange(len(lengths)), runs)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs) + (np.cumsum(lengths) - lengths)[owner]
    return first, np.minimum(lengths, PASSAGE_WORDS)[owner], owner


def passage_means(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Mean of the words' values in each passage."""
    total = np.append(0.0, np.cumsum(values, dtype=float))
    return (total[first + size] - total[first]) / size


class Scorer:
    """Scores texts in one Python worker."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.words = WordTable(lambda new: word_means(new, model.scores, NGRAM_SIZES))

    def score(self, texts: list[str | None]) -> np.ndarray:
        words, lengths = [], np.zeros(len(texts), int)
        for i, text in enumerate(texts):
            own = (text or "").lower().split()
            lengths[i] = len(own)
            words += own
        top = np.zeros(len(texts))
        if words:
            first, size, owner = passages(lengths)
            each = passage_means(self.words.rows(words)[:, 0], first, size)
            full = np.flatnonzero(lengths)
            top[full] = np.maximum.reduceat(each, np.searchsorted(owner, full))
        return 1 / (1 + np.exp(-np.clip(top + self.model.bias, -30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> list[tuple]:
    """``(text, toxic)`` of at most about ``per_class`` labelled documents of either class, chosen
    by a hash of their ids. Texts above ``SAMPLE_TEXT_BYTES`` are left out of the sample."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for label, n in counts.items():
        share = F.when(F.col("toxic") == label, min(1.0, per_class / n)).otherwise(share)
    chosen = known.where((F.abs(F.xxhash64("doc_id")) % 1_000_000) < share * 1_000_000)
    # the chosen ids are few whatever the table's size, so no text is shuffled to find them
    rows = (docs.select("doc_id", "text").where(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
            .join(F.broadcast(chosen), "doc_id").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    return list(zip(rows["text"].to_pylist(), rows["toxic"].to_pylist()))


def fit_labelled(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of ``docs`` that ``labels`` marks; labels other than 0 and 1
    are ignored, and a document labelled twice counts as toxic if either label says so."""
    sample = labelled_sample(docs, labels)
    return fit([t for t, _ in sample], [y for _, y in sample])


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD``) of every row.

    Null and empty texts get the score of a text without any word; repeated rows each get a
    row. Other columns are not read.
    """
    ship_library(docs.sparkSession)
    token = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = kept_by_worker(token, lambda: Scorer(model))
        for batch in batches:
            for part in text_slices(batch):
                score = scorer.score(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))],
                    names=["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")


def keep_clean(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` whose text isn't predicted toxic, all columns unchanged."""
    ship_library(docs.sparkSession)
    token = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = kept_by_worker(token, lambda: Scorer(model))
        for batch in batches:
            for part in text_slices(batch):
                yield part.filter(pa.array(scorer.score(part.column("text").to_pylist()) < THRESHOLD))

    return docs.mapInArrow(run, docs.schema)


def held_out() -> F.Column:
    """True for the third of the documents that no model of this package learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model that learns from two thirds of the labelled ones."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = fit_labelled(docs.where(~held_out()), labels.where(~held_out()))
    return score_texts(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
