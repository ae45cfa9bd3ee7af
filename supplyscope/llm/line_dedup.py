"""Lines that occur in several documents stay only in the first of them.

Each distinct line is known by a 128-bit digest. The digests are dealt to shards;
a shard numbers its digests with a minimal perfect hash and keeps three compact
arrays by that number: a fingerprint, the number of documents (one, or more) and
the smallest document id. Documents then send their digests, never their lines,
to the shards and probe the arrays there. A shard with a very common line gets as
many copies of its arrays as its probes call for, so no task takes them all.

Defined cases: a null or empty text is one empty line, and stays so (a null text
becomes empty); a line shorter than ``min_chars`` always stays; rows that repeat
a document id are the same document; a null id comes after all others; line
breaks other than \\n belong to the line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import line_index
from .common import id_or_last, read, shard_count, written

BLANKS = b" \t\n\x0b\x0c\r"
#: Lines that a task gathers before it sends them on.
GATHERED = 400_000


def line_digests(text: str, min_chars: int) -> tuple[list[int], list[bytes]]:
    """Number and digest of each line whose key is long enough. The key is the
    line without blanks at its ends and with A-Z in lower case."""
    numbers, digests = [], []
    for number, line in enumerate(text.encode().lower().split(b"\n")):
        key = line.strip(BLANKS)
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
            numbers.append(number)
            digests.append(xxhash.xxh3_128_digest(key))
    return numbers, digests


def _gather(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays (high, low, id, text hash, line number) of many lines at a time."""
    counts, ids, hashes, numbers, digests = [], [], [], [], []

    def arrays():
        pair = np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 2)
        repeat = lambda x: np.repeat(np.array(x, dtype=np.int64), counts)
        return pair[:, 0], pair[:, 1], repeat(ids), repeat(hashes), np.array(numbers, dtype=np.int64)

    for batch in batches:
        for i, h, text in zip(*(batch.column(c).to_pylist() for c in ("id", "text_hash", "text"))):
            n, d = line_digests(text, min_chars)
            counts.append(len(n))
            ids.append(i)
            hashes.append(h)
            numbers += n
            digests += d
            if len(numbers) >= GATHERED:
                yield arrays()
                counts, ids, hashes, numbers, digests = [], [], [], [], []
    if numbers:
        yield arrays()


def _by_group(group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(group, kind="stable")
    values, starts = np.unique(group[order], return_index=True)
    yield from zip(values.tolist(), np.split(order, starts[1:]))


def _merged(high, low, first, last, uses):
    """One entry for each digest: smallest and largest document id, and uses."""
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    start = np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])))
    return (high[start], low[start], np.minimum.reduceat(first[order], start),
            np.maximum.reduceat(last[order], start), np.add.reduceat(uses[order], start))


def build_line_index(lines: DataFrame, shards: int, min_chars: int) -> DataFrame:
    """One row for each shard: its perfect hash and arrays, and how many probes to expect."""
    def summarise(batches):
        for high, low, ids, _, _ in _gather(batches, min_chars):
            merged = _merged(high, low, ids, ids, np.ones(len(ids), dtype=np.int64))
            rows = [(shard, *(a[at].tobytes() for a in merged)) for shard, at in _by_group((merged[0] % shards).astype(np.int64))]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), *(pa.array([r[k] for r in rows], pa.binary()) for k in range(1, 6))],
                                             names=["shard", "high", "low", "first", "last", "uses"])

    def index(table: pa.Table) -> pa.Table:
        column = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)
        high, low, first, last, uses = _merged(column("high", "<u8"), column("low", "<u8"), *(column(c, "<i8") for c in ("first", "last", "uses")))
        sizes, bits = line_index.build(high, low)
        slot = line_index.slots(sizes, bits, high, low)
        by_slot = lambda a: a[np.argsort(slot)].tobytes()
        return pa.table({"shard": pa.array([table.column("shard")[0].as_py()], pa.int32()), "probes": pa.array([int(uses.sum())], pa.int64()),
                         "sizes": pa.array([sizes], pa.list_(pa.int64())), "bits": pa.array([bits], pa.binary()),
                         "fingerprints": pa.array([by_slot(low.astype(np.uint32))], pa.binary()),
                         "repeated": pa.array([by_slot((first != last).astype(np.uint8))], pa.binary()), "keeper": pa.array([by_slot(first)], pa.binary())})

    parts = lines.mapInArrow(summarise, "shard int, high binary, low binary, first binary, last binary, uses binary")
    return parts.groupBy("shard").applyInArrow(
        index, "shard int, probes long, sizes array<long>, bits binary, fingerprints binary, repeated binary, keeper binary")


def _probe(asked: pa.Table, index: pa.Table) -> pa.Table:
    """Numbers of the lines that another document keeps, by document."""
    none = pa.table({"id": pa.array([], pa.int64()), "text_hash": pa.array([], pa.int64()), "dropped": pa.array([], pa.list_(pa.int32()))})
    if not asked.num_rows or not index.num_rows:
        return none
    high, low, ids, hashes, numbers = (np.frombuffer(b"".join(asked.column(c).to_pylist()), dtype=k)
                                       for c, k in (("high", "<u8"), ("low", "<u8"), ("ids", "<i8"), ("hashes", "<i8"), ("numbers", "<i8")))
    array = lambda name, kind: np.frombuffer(index.column(name)[0].as_py(), dtype=kind)
    slot = line_index.slots(index.column("sizes")[0].as_py(), index.column("bits")[0].as_py(), high, low)
    at = np.flatnonzero((slot >= 0) & (array("fingerprints", "<u4")[slot] == low.astype(np.uint32)) & (array("repeated", "u1")[slot] == 1) & (array("keeper", "<i8")[slot] != ids))
    if not len(at):
        return none
    at = at[np.lexsort((numbers[at], hashes[at], ids[at]))]
    i, h = ids[at], hashes[at]
    start = np.flatnonzero(np.append(True, (i[1:] != i[:-1]) | (h[1:] != h[:-1])))
    dropped = pa.ListArray.from_arrays(pa.array(np.append(start, len(at)), pa.int32()), pa.array(numbers[at], pa.int32()))
    return pa.table({"id": pa.array(i[start]), "text_hash": pa.array(h[start]), "dropped": dropped})


def repeated_line_numbers(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """(id, text_hash, dropped): the numbers of the lines that each document loses."""
    spark = documents.sparkSession
    shards = shard_count(spark)
    lines = (documents.where(F.length("text") >= min_chars)
             .select(id_or_last().alias("id"), F.xxhash64("text").alias("text_hash"), "text"))
    index = written(build_line_index(lines, shards, min_chars), "line_index")
    load = {r.shard: r.probes for r in index.select("shard", "probes").collect()}  # one number for each shard
    fair = max(1, 2 * sum(load.values()) // shards)
    copies = np.ones(shards, dtype=np.int64)
    for shard, probes in load.items():
        copies[shard] = -(-probes // fair)

    def ask(batches):
        for n, (high, low, ids, hashes, numbers) in enumerate(_gather(batches, min_chars)):
            shard = (high % shards).astype(np.int64)
            turn = (np.arange(len(shard)) + n) % copies[shard]
            rows = [(group, *(a[at].tobytes() for a in (high, low, ids, hashes, numbers))) for group, at in _by_group(shard * (1 << 31) + turn)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] >> 31 for r in rows], pa.int32()), pa.array([r[0] & ((1 << 31) - 1) for r in rows], pa.int32()),
                 *(pa.array([r[k] for r in rows], pa.binary()) for k in range(1, 6))],
                names=["shard", "turn", "high", "low", "ids", "hashes", "numbers"])

    asked = lines.mapInArrow(ask, "shard int, turn int, high binary, low binary, ids binary, hashes binary, numbers binary")
    turns = F.explode(F.sequence(F.lit(0), F.ceil(F.col("probes") / F.lit(fair)).cast("int") - 1))
    answers = (asked.groupBy("shard", "turn").cogroup(index.withColumn("turn", turns).groupBy("shard", "turn"))
               .applyInArrow(_probe, "id long, text_hash long, dropped array<int>"))
    return answers.groupBy("id", "text_hash").agg(F.flatten(F.collect_list("dropped")).alias("dropped"))


def without_repeated_lines(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """The documents with their ``text`` cut; ``n_lines`` and ``n_dropped`` tell how."""
    dropped = repeated_line_numbers(documents, min_chars)
    rest = [c for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    rows = documents.select(*rest, F.coalesce("text", F.lit("")).alias("text"), id_or_last().alias("__id"), F.xxhash64("text").alias("__hash"))
    joined = rows.join(dropped.select(F.col("id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("dropped").alias("__dropped")),
                       ["__id", "__hash"], "left")
    split = joined.withColumn("__lines", F.split("text", "\n")).withColumn("n_lines", F.size("__lines").cast("long"))
    kept = F.array_except(F.sequence(F.lit(0), F.col("n_lines").cast("int") - 1), F.col("__dropped"))
    text = F.when(F.col("__dropped").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get("__lines", i)), "\n"))
    return split.select(*rest, text.alias("text"), "n_lines", F.coalesce(F.size("__dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document: lines before, lines dropped and the digest of the text that stays."""
    kept = without_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
