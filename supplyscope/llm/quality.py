"""Document quality from the text, its site and its section of the site.

A logistic model of text statistics, fitted to a bounded sample of labelled
documents, gives each document a probability. Sites and their sections then get
posterior rates from the probabilities of all their documents: a section is shrunk
toward its site and a site toward the whole corpus, the more the fewer documents
it has. How strongly is estimated from how much the sites differ (empirical
Bayes). The final score adds the section's evidence to the document's own.

``source`` names the site and ``lang`` its section. Defined cases: a null site or
section is one of its own; a null or empty text is scored by the statistics of an
empty text; rows are scored one by one; without labels of both kinds every text is
as likely good as not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, written

LETTERS = b"abcdefghijklmnopqrstuvwxyz"
DIGITS, BLANKS, STOPS = b"0123456789", b" \t\r\n\x0b\x0c", b".,;:?'\"-()"


def statistics(text: str | None) -> list[float]:
    """Shares that tell prose from tables, shouting, symbols and repetition."""
    data = (text or "").encode()
    words, lines, size = data.split(), data.split(b"\n"), max(1, len(data))
    n = max(1, len(words))
    left = data.translate(None, LETTERS)
    capitals = len(left) - len(left.translate(None, LETTERS.upper()))
    odd = sum(x < 128 for x in left.translate(None, LETTERS.upper() + DIGITS + BLANKS + STOPS))
    digits = len(left) - len(left.translate(None, DIGITS))
    return [np.log1p(len(words)), np.log1p(n / len(lines)), capitals / size, digits / size, min(odd / n, 2.0), size / n / 10,
            len(set(words)) / n ** 0.85, len(set(lines)) / len(lines), data.count(b".") / n, data.count(b"|") / n, float(not words)]


def fit(rows: np.ndarray, good: np.ndarray, steps: int = 40, l2: float = 1.0) -> np.ndarray:
    """Logistic regression with squares, by Newton steps; mean, scale and weights."""
    y = np.asarray(good, dtype=float)
    if not len(y) or y.min() == y.max():
        return np.zeros((3, 1))
    mean, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-6
    x = _expanded(rows, mean, scale)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + l2 * np.eye(len(w)), x.T @ (y - p) - l2 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return np.array([mean, scale, w], dtype=object)


def _expanded(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    z = np.clip((rows - mean) / scale, -8, 8)
    return np.concatenate([z, z * z, np.ones((len(z), 1))], axis=1)


def log_odds(rows: np.ndarray, model: np.ndarray) -> np.ndarray:
    mean, scale, w = model
    return np.clip(_expanded(rows, mean, scale) @ w, -12, 12) if len(w) > 1 else np.zeros(len(rows))


def train_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> np.ndarray:
    """Fit to at most ``sample_rows`` labelled documents, in the order of a hash of their ids."""
    chosen = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))

    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("quality").cast(pa.int32()), pa.array([statistics(t) for t in batch.column("text").to_pylist()], pa.list_(pa.float64()))],
                                             names=["quality", "x"])

    rows = sample.orderBy("doc_id").select("quality", "text").mapInArrow(measure, "quality int, x array<double>").collect()
    return fit(np.array([r.x for r in rows]), np.array([r.quality for r in rows]))


def shrunk(groups: DataFrame, parent: str, spread: float) -> DataFrame:
    """``rate`` of each group (n, good), drawn toward the column ``parent`` as ``spread`` documents would."""
    return groups.withColumn("rate", (F.col("good") + spread * F.col(parent)) / (F.col("n") + spread))


def prior_weight(groups: DataFrame, rate: str) -> float:
    """By the method of moments: how many documents the parent's rate is worth."""
    p = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), F.col(rate)))
    m = groups.agg(F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col(rate), 2)).alias("between"), F.count("*").alias("groups"),
                   F.avg(p * (1 - p)).alias("within"), F.sum("n").alias("n")).first()
    if not m.n:
        return 1.0
    variance = max((m.between - m.groups * m.within) / m.n, 1e-6)  # beyond what chance explains
    return float(min(max(m.within / variance - 1, 1.0), 1e6))


def score_quality(documents: DataFrame, model: np.ndarray, site: str = "source", section: str = "lang", threshold: float = 0.5) -> DataFrame:
    """(doc_id, site, section, text_score, section_rate, score, keep) for each row."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics(t) for t in batch.column("text").to_pylist()]).reshape(batch.num_rows, -1)
            odds = log_odds(x, model) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("site"), batch.column("section"), pa.array(odds)], names=["doc_id", "site", "section", "odds"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(site).cast("string").alias("site"), F.col(section).cast("string").alias("section"), "text")
    rows = written(rows.mapInArrow(measure, "doc_id long, site string, section string, odds double"), "text_odds").withColumn("text_score", 1 / (1 + F.exp(-F.col("odds"))))
    sections = written(rows.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("text_score").alias("good")), "sections")
    total = sections.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("all", F.lit(float(total)))
    sites = shrunk(sites, "all", prior_weight(sites, "all")).select(F.col("site").alias("of"), F.col("rate").alias("site_rate"))
    sections = sections.join(sites, F.col("site").eqNullSafe(F.col("of")))
    rates = shrunk(sections, "site_rate", prior_weight(sections, "site_rate")).select(F.col("site").alias("in_site"), F.col("section").alias("in_section"), F.col("rate").alias("section_rate"))
    odds = lambda p: F.log(p / (1 - p))
    bounded = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), F.col("section_rate")))
    score = 1 / (1 + F.exp(-(F.col("odds") + odds(bounded) - float(np.log(max(total, 1e-4) / max(1 - total, 1e-4))))))
    return (rows.join(written(rates, "rates"), F.col("site").eqNullSafe(F.col("in_site")) & F.col("section").eqNullSafe(F.col("in_section")))
            .select("doc_id", "site", "section", "text_score", "section_rate", score.alias("score")).withColumn("keep", F.col("score") >= threshold))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality score and whether to keep it."""
    documents = read(spark, data_dir, "documents")
    return score_quality(documents, train_quality(documents, read(spark, data_dir, "labels")))
