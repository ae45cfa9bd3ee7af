"""Passages that repeat across a corpus stay only where they come first.

A passage is any ``min_words`` words in a row (in lower case, whatever blanks and
line breaks lie between them). Of equal passages the one with the smallest
(document id, text hash, offset) is kept; every word that lies in another one is
cut. Shorter repeats are common phrases and stay. The places of what was cut are
returned as offsets into the original text.

A passage begins at nearly every word, too many to shuffle. So each is first known
by its anchor, the smallest hash among its runs of half as many words. Neighbours
mostly share their anchor, and equal passages always do: only those whose anchor
occurs again are then compared by a hash of all their words.

Defined cases: a null or empty text has no passages and stays as it is; rows that
repeat both id and text are the same occurrence, and are cut alike; a null id
comes after all others; of words that repeat without a break, one round stays.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import id_or_last, read, written

#: An odd factor, so that it has an inverse modulo 2 ** 64.
FACTOR = 0x9E3779B97F4A7C15
#: Words whose hashes are remembered.
WORDS_KEPT = 800_000


class WordHashes(dict):
    """64-bit hashes of words, each computed when it is first met."""

    def __missing__(self, word: str) -> int:
        self[word] = out = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return out

    def of(self, text: str) -> np.ndarray:
        if len(self) > WORDS_KEPT:
            self.clear()
        words = text.lower().split()
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` words in a row: a polynomial of their hashes."""
    if len(words) < size:
        return words[:0]
    powers, inverse = (np.cumprod(np.full(len(words), f, dtype=np.uint64)) for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))
    sums = np.append(np.uint64(0), np.cumsum(words * powers))
    return (sums[size:] - sums[:-size]) * inverse[: len(words) - size + 1]


def anchors(words: np.ndarray, min_words: int) -> np.ndarray:
    """The anchor of the passage that begins at each word."""
    least, span, runs = run_hashes(words, (min_words + 1) // 2), 1, min_words // 2 + 1
    if len(words) < min_words:
        return words[:0]
    while span < runs:
        step = min(span, runs - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    return least


def repeatable(found: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct anchors of a text, and whether a passage of each occurs again in the same text."""
    distinct, ordered = np.unique(found), np.sort(whole)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    return distinct, np.isin(distinct, found[np.isin(whole, again)]) if len(again) else np.zeros(len(distinct), dtype=bool)


def repeated_here(occurrence: list[np.ndarray], at: np.ndarray, passage: list[np.ndarray]) -> np.ndarray:
    """Which places hold a passage that has a smaller place (occurrence, at) among these already."""
    order = np.lexsort([at, *reversed(occurrence), *passage])
    differs = lambda columns: np.any([c[order][1:] != c[order][:-1] for c in columns], axis=0)
    if not len(order):
        return np.zeros(0, dtype=bool)
    starts = np.append(True, differs(passage))
    number = np.cumsum(np.append(True, differs([*passage, *occurrence, at])))  # of the different places
    out = np.empty(len(order), dtype=bool)
    out[order] = number > number[starts][np.cumsum(starts) - 1]
    return out


def places_of(text: str, begins: np.ndarray, min_words: int) -> list[dict]:
    """Where the passages that begin at these words lie in the text, joined where they touch."""
    at = np.unique(begins)
    breaks = np.flatnonzero(np.diff(at) > min_words)
    spans = [m.span() for m in re.finditer(r"\S+", text)]
    ends = [(spans[a][0], spans[b + min_words - 1][1]) for a, b in zip(at[np.append(0, breaks + 1)], at[np.append(breaks, len(at) - 1)])]
    return [{"start": a, "length": b - a} for a, b in ends]


def without(text: str, places: list[dict]) -> str:
    """The text without these places and the blank or line break after each."""
    kept, at = [], 0
    for place in places:
        kept.append(text[at : place["start"]])
        at = place["start"] + place["length"] + 1
    kept.append(text[at:])
    return "".join(kept) if at <= len(text) or len(kept) == 1 else "".join(kept).removesuffix("\n")


def without_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """The documents with ``text`` cut and ``removed``, an array of (start, length)."""
    signed = lambda values: pa.array((np.concatenate(values) if values else np.zeros(0, dtype=np.uint64)).view(np.int64))

    def list_anchors(batches):
        hashes = WordHashes()
        for batch in batches:
            words = map(hashes.of, batch.column("text").to_pylist())
            found = [repeatable(anchors(w, min_words), run_hashes(w, min_words)) for w in words]
            row = pa.array(np.repeat(np.arange(len(found)), [len(a) for a, _ in found]), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id").take(row), batch.column("text_hash").take(row), signed([a for a, _ in found]),
                                              pa.array(np.concatenate([s for _, s in found] or [np.zeros(0, dtype=bool)]))], names=["id", "text_hash", "anchor", "several"])

    def list_passages(batches):
        hashes = WordHashes()
        for batch in batches:
            begins, anchor, whole = [], [], []
            for text, wanted in zip(batch.column("text").to_pylist(), batch.column("anchors")):
                words = hashes.of(text)
                own = anchors(words, min_words)
                begins.append(np.flatnonzero(np.isin(own, wanted.values.to_numpy().view(np.uint64))))
                anchor.append(own[begins[-1]])
                whole.append(run_hashes(words, min_words)[begins[-1]])
            row = pa.array(np.repeat(np.arange(len(begins)), list(map(len, begins))), pa.int64())
            ids, hashed = (batch.column(c).take(row) for c in ("__id", "__hash"))
            at, *passage = (np.concatenate(x) if x else np.zeros(0, np.uint64) for x in (begins, anchor, whole))
            known = repeated_here([ids.to_numpy(), hashed.to_numpy()], at, passage)
            # These need no comparison with other documents: a number of their own spreads them over all tasks.
            apart = np.where(known, np.arange(1, len(known) + 1), 0)
            yield pa.RecordBatch.from_arrays([ids, hashed, pa.array(at.astype(np.int32)), signed(anchor), signed(whole), pa.array(apart.astype(np.int32))],
                                             names=["__id", "__hash", "at", "anchor", "whole", "apart"])

    keyed = documents.select(id_or_last().alias("id"), F.xxhash64("text").alias("text_hash"), "text").where(F.length("text") > 0)
    listed = written(keyed.mapInArrow(list_anchors, "id long, text_hash long, anchor long, several boolean"), "anchors")
    again = written(listed.groupBy("anchor").agg(F.count("*").alias("n"), F.max("several").alias("several")).where("n > 1 or several").select("anchor"), "anchors_again")
    occurrence = ["__id", "__hash"]
    wanted = listed.join(again, "anchor").groupBy(F.col("id").alias("__id"), F.col("text_hash").alias("__hash")).agg(F.collect_set("anchor").alias("anchors"))
    # Texts are dealt out once: the search for passages and the cutting read the same exchange.
    rest = [c for c in documents.columns if c not in ("text", "removed")]
    dealt = documents.select(*rest, "text", id_or_last().alias("__id"), F.xxhash64("text").alias("__hash")).repartition(*occurrence)
    passages = dealt.join(wanted, occurrence).mapInArrow(list_passages, "__id long, __hash long, at int, anchor long, whole long, apart int")
    # A sorted pass that holds no group in memory: equal places, of repeated rows, are all the first.
    order = Window.partitionBy("anchor", "whole", "apart").orderBy(*occurrence, "at")
    repeated = passages.withColumn("rank", F.rank().over(order)).where("rank > 1 or apart > 0").groupBy(*occurrence).agg(F.collect_list("at").alias("__begins"))
    joined = dealt.join(repeated, occurrence, "left").select(*rest, "text", "__begins")
    kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))

    def cut(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            places = [places_of(t, b.values.to_numpy(), min_words) if b.is_valid else [] for t, b in zip(texts, batch.column("__begins"))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array([without(t, p) if p else t for t, p in zip(texts, places)], pa.string()),
                                              pa.array(places, kind)], names=[*rest, "text", "removed"])

    schema = joined.select(*rest, "text", F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("length"))).alias("removed")).schema
    return joined.mapInArrow(cut, schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document holds, and where they were."""
    return without_repeated_passages(read(spark, data_dir, "documents").select("doc_id", "text"))
