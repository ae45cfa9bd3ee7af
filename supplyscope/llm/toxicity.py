"""Toxic documents and the sentences that make them so.

A document is a bag of sentences: its label says whether at least one of them is
toxic, not which. The model scores each sentence from its words (whole word and
word beginnings, so that inflected forms share evidence) and joins the sentence
probabilities by noisy-or, ``P(doc) = 1 - prod(1 - p(sentence))``. Fitting that
joint probability to document labels teaches the sentence scores, which then
point at the offending sentences. A sentence without any telling word is as good as
clean, so that a document isn't suspect for its length; labels that no word explains
are put down to a small leak in the noisy-or while fitting.

Defined cases: a null or empty text has no sentence and scores 0; repeated rows
are scored alike; a document without a label, or with a null one, is scored but
never learnt from; an id that occurs with both labels counts as toxic; without
labels of both kinds every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, written

SENTENCE_END = re.compile(r"[.!?\n]+")
EDGE = " \t\r\f\v,;:()[]{}<>\"'*#%&$|-_=+/\\"
STEMS = (4, 5, 6, 7)
WORDS_KEPT = 200_000
#: A feature enters the model when its rates in toxic and clean documents differ by this many standard errors.
LEAST_Z = 3.0
#: Log-odds of a sentence without telling words, and evidence that every document has while fitting.
NEUTRAL, LEAK = -10.0, 0.05


@dataclass
class SentenceModel:
    """Weights of word features and the score of a sentence without any."""

    bias: float = -30.0
    weights: dict[str, float] = field(default_factory=dict)


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings."""
    word = word.strip(EDGE).lower()
    return ["=" + word] + [word[:n] for n in STEMS if len(word) >= n] if word else []


def sentences(text: str | None) -> list[str]:
    return [s for s in SENTENCE_END.split(text or "") if s.strip()]


def document_features(text: str | None) -> set[str]:
    return {f for word in {w for s in sentences(text) for w in s.split()} for f in word_features(word)}


def telling(toxic, clean, n_toxic: int, n_clean: int):
    """Whether a feature's rates in toxic and clean documents differ enough; its counts are numbers or columns."""
    pooled = (toxic + clean + 1) / (n_toxic + n_clean + 2)
    apart = toxic / n_toxic - clean / n_clean
    return (apart * apart >= LEAST_Z**2 * pooled * (1 - pooled) * (1 / n_toxic + 1 / n_clean)) & (toxic + clean >= 3)


def sentence_counter(features: list[str]) -> Callable[[str | None], tuple[list[int], list[int], list[int]]]:
    """A function that sums a text up: how often each kind of sentence occurs, the number of telling
    features in it, and their places in ``features``. Sentences with the same ones are of one kind."""
    place = {f: i for i, f in enumerate(features)}
    of_word = lru_cache(WORDS_KEPT)(lambda word: [place[f] for f in word_features(word) if f in place])

    def count(text: str | None) -> tuple[list[int], list[int], list[int]]:
        kinds = Counter(tuple(sorted(i for word in s.split() for i in of_word(word))) for s in sentences(text))
        return list(kinds.values()), [len(k) for k in kinds], [i for k in kinds for i in k]

    return count


def fit_weights(features: list[str], counted: pa.Table, steps: int = 400, l2: float = 1e-3) -> SentenceModel:
    """Fit the noisy-or of sentence scores to document labels by gradient descent (Adam).

    ``counted`` has a row for each document: its label ``toxic`` and the lists of ``sentence_counter``.
    """
    flat = lambda name: counted.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    y, times, sizes, cols = counted.column("toxic").to_numpy().astype(float), flat("times"), flat("sizes"), flat("features")
    doc_of = np.repeat(np.arange(len(y)), pc.list_value_length(counted.column("times")).to_numpy())
    rows = np.repeat(np.arange(len(sizes)), sizes)
    theta = np.zeros(len(features))
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    share = np.where(y > 0, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    for step in range(1, steps + 1):
        score = NEUTRAL + np.bincount(rows, weights=theta[cols], minlength=len(sizes))
        p = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        evidence = LEAK + np.bincount(doc_of, weights=times * np.logaddexp(0, score), minlength=len(y))
        slope = share * ((1 - y) - y / np.expm1(np.minimum(evidence, 50)))
        g = slope[doc_of] * times * p
        grad = np.bincount(cols, weights=g[rows], minlength=len(theta)) + l2 * theta / (len(theta) + 1)
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad * grad
        theta -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return SentenceModel(NEUTRAL, dict(zip(features, theta.tolist())))


class SentenceScorer:
    """Scores sentences; remembers the sums of words already met, within a bound."""

    def __init__(self, model: SentenceModel):
        self.model, self.known = model, {}

    def word(self, word: str) -> float:
        get = self.model.weights.get
        value = sum(get(f, 0.0) for f in word_features(word))
        if len(self.known) >= WORDS_KEPT:
            self.known.clear()
        self.known[word] = value
        return value

    def __call__(self, text: str | None) -> np.ndarray:
        """The probability of each sentence of the text."""
        known, word, bias = self.known, self.word, self.model.bias
        scores = [bias + sum([known[w] if w in known else word(w) for w in s.split()]) for s in sentences(text)]
        return 1 / (1 + np.exp(-np.clip(np.array(scores, dtype=float), -30, 30)))


def noisy_or(p: np.ndarray) -> float:
    return float(-np.expm1(np.log1p(-np.minimum(p, 1 - 1e-12)).sum()))


def offending(scorer: SentenceScorer, text: str | None, threshold: float) -> list[dict]:
    """Place and score of the sentences that reach the threshold."""
    at, found = 0, []
    for p, sentence in zip(scorer(text), sentences(text)):
        start = text.index(sentence, at)
        at = start + len(sentence)
        if p >= threshold:
            found.append({"start": start, "length": len(sentence), "score": float(p)})
    return found


def train_toxicity(documents: DataFrame, labels: DataFrame, rows_per_class: int = 2000) -> SentenceModel:
    """Fit the model to at most ``rows_per_class`` toxic and as many clean documents,
    taken in the order of a hash of their ids.

    Tasks read the texts; the driver only gets the telling features and how often each kind of sentence occurs.
    """
    marked = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    of = lambda toxic: marked.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
    chosen = of(1).unionByName(of(0)).withColumn("toxic", F.col("toxic").cast("int"))
    sample = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")))  # two texts per id at most count once
    return fit_sentence_model(written(sample, "toxicity_sample"))


def fit_sentence_model(sample: DataFrame) -> SentenceModel:
    """Fit to all rows of a table (doc_id, toxic, text), which is read twice."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter((f, t) for text, t in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()) for f in document_features(text))
            yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in found], pa.string()), pa.array([t for _, t in found], pa.int32()),
                                              pa.array(list(found.values()), pa.int64())], names=["feature", "toxic", "n"])

    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return SentenceModel()
    of = lambda toxic: F.sum(F.when(F.col("toxic") == toxic, F.col("n")).otherwise(0))
    counts = sample.select("text", "toxic").mapInArrow(features, "feature string, toxic int, n long").groupBy("feature").agg(of(1).alias("toxic"), of(0).alias("clean"))
    kept = [r.feature for r in counts.where(telling(F.col("toxic"), F.col("clean"), sizes[1], sizes[0])).orderBy("feature").select("feature").collect()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = sentence_counter(kept)
        for batch in batches:
            lists = list(zip(*map(counted, batch.column("text").to_pylist()))) or [[], [], []]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), *[pa.array(c, pa.list_(pa.int32())) for c in lists]],
                                             names=["doc_id", "toxic", "times", "sizes", "features"])

    rows = sample.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic", "text").mapInArrow(
        count, "doc_id long, toxic int, times array<int>, sizes array<int>, features array<int>")
    return fit_weights(kept, rows.orderBy("doc_id").toArrow())


def score_toxicity(documents: DataFrame, model: SentenceModel, threshold: float = 0.5) -> DataFrame:
    """(doc_id, score, offending) for each row; the offending sentences of documents at or over the threshold."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = SentenceScorer(model)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            scores = [noisy_or(scorer(t)) for t in texts]
            found = [offending(scorer, t, threshold) if s >= threshold else [] for t, s in zip(texts, scores)]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(found, kind)],
                                             names=["doc_id", "score", "offending"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double, offending array<struct<start:int,length:int,score:double>>")


def without_toxic(documents: DataFrame, model: SentenceModel, threshold: float = 0.5) -> DataFrame:
    """The rows whose document scores below the threshold, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = SentenceScorer(model)
        for batch in batches:
            yield batch.filter(pa.array([noisy_or(scorer(t)) < threshold for t in batch.column("text").to_pylist()], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def held_out(doc_id: str = "doc_id"):
    """One in five ids, by checksum: never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its score, learnt from labels of the ids that aren't held out."""
    documents = read(spark, data_dir, "documents")
    model = train_toxicity(documents, read(spark, data_dir, "labels").where(~held_out()))
    return score_toxicity(documents, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
