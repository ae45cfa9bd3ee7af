"""Near-copies by SimHash: documents whose 64-bit fingerprints differ in few bits.

A fingerprint bit is set where over half of the document's word shingles have it
set in their hash. To find fingerprints within an odd radius ``r`` without
comparing pairs, both ends meet in the middle: the 64 bits are cut into three
blocks, and since two different fingerprints differ in at least one block, the
other two blocks hold at most ``r - 1`` differing bits. For each choice of two
blocks a fingerprint emits all variants within half of that distance; the
variants are shuffled, and fingerprints that share one are verified on all bits.
An even radius needs no blocks. Copies collapse to one fingerprint beforehand,
and a variant that many fingerprints share yields a spanning set of links, not
all pairs.

Defined cases: a text with fewer words than a shingle is one shingle; a null or
empty text has the fingerprint zero and is linked like any other; repeated rows
fall into one component; a null id comes after all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import NO_ID, id_or_last, read, shard_count, written
from .components import connected_components

BLOCKS = (range(0, 22), range(22, 43), range(43, 64))
#: Shingles whose bits are counted at a time.
COUNTED = 200_000
#: Bytes of variants that one task verifies, about.
SHARD_BYTES = 64_000_000
_TOP = np.uint64(1 << 63)


def shingle_hashes(text: str | None, words: int) -> list[int]:
    found = (text or "").encode().lower().split()
    if not found:
        return []
    shingles = map(b" ".join, zip(*(found[k:] for k in range(words)))) if len(found) >= words else [b" ".join(found)]
    digest = xxhash.xxh64_intdigest
    return [digest(s, 42) for s in shingles]


def fingerprints(texts: list[str | None], words: int) -> np.ndarray:
    """The fingerprint of each text, as uint64."""
    out = np.zeros(len(texts), dtype=np.uint64)
    pending, counts, first = [], [], 0

    def close(upto: int):
        nonlocal pending, counts, first
        n = np.array(counts)
        bits = np.unpackbits(np.array(pending, dtype=">u8").view(np.uint8)).reshape(-1, 64)
        some = np.flatnonzero(n)
        if len(some):
            start = (np.cumsum(n) - n)[some]
            sums = np.add.reduceat(bits, start, axis=0, dtype=np.int32)
            out[first + some] = np.packbits(2 * sums > n[some, None], axis=1).view(">u8").ravel()
        pending, counts, first = [], [], upto

    for i, text in enumerate(texts):
        hashes = shingle_hashes(text, words)
        pending += hashes
        counts.append(len(hashes))
        if len(pending) >= COUNTED:
            close(i + 1)
    if counts:
        close(len(texts))
    return out


def with_fingerprints(documents: DataFrame, words: int = 3) -> DataFrame:
    """(id, text_hash, fingerprint) for each row."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = fingerprints(batch.column("text").to_pylist(), words)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_hash"), pa.array(prints.view(np.int64))], names=["id", "text_hash", "fingerprint"])

    rows = documents.select(id_or_last().alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(add, "id long, text_hash long, fingerprint long")


def _ball(bits: range, radius: int) -> np.ndarray:
    """Masks that flip up to ``radius`` of the bits."""
    return np.array([sum(1 << b for b in flips) for k in range(radius + 1) for flips in combinations(bits, k)], dtype=np.uint64)


def variant_masks(radius: int) -> list[tuple[np.uint64, np.ndarray]]:
    """For each choice of bits: the bits kept, and the flips."""
    if radius % 2 == 0:
        return [(np.uint64((1 << 64) - 1), _ball(range(64), radius // 2))]
    chosen = [[b for block in pair for b in block] for pair in combinations(BLOCKS, 2)]
    return [(np.uint64(sum(1 << b for b in bits)), _ball(bits, radius // 2)) for bits in chosen]


def _spanning_links(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints which chains of near ones connect."""
    left = prints
    while len(left) > 1:
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            one, reached = reached[0], reached[1:]
            near = np.bitwise_count(left ^ one) <= radius
            if near.any():
                yield np.full(near.sum(), one), left[near]
                reached, left = np.concatenate([reached, left[near]]), left[~near]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """(a, b): links between distinct fingerprints, enough to connect all within the radius."""
    masks = variant_masks(radius)
    each = sum(len(flips) for _, flips in masks)
    shards = max(shard_count(prints.sparkSession), -(-prints.count() * each * 16 // SHARD_BYTES))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            for part in np.array_split(own, len(own) * each // 4_000_000 + 1):
                key = np.concatenate([((part & kept)[:, None] ^ flips[None, :]).ravel() for kept, flips in masks])
                value = np.concatenate([np.repeat(part, len(flips)) for _, flips in masks])
                shard = ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(shards)
                order = np.argsort(shard, kind="stable")
                at, start = np.unique(shard[order], return_index=True)
                pieces = np.split(order, start[1:])
                yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array([key[p].tobytes() for p in pieces], pa.binary()),
                                                  pa.array([value[p].tobytes() for p in pieces], pa.binary())], names=["shard", "keys", "prints"])

    def verify(table: pa.Table) -> pa.Table:
        key, value = (np.frombuffer(b"".join(table.column(c).to_pylist()), dtype=np.uint64) for c in ("keys", "prints"))
        order = np.argsort(key)
        key, value = key[order], value[order]
        start = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        size = np.diff(np.append(start, len(key)))
        two = start[size == 2]
        a, b = value[two], value[two + 1]
        near = np.bitwise_count(a ^ b) <= radius
        links = [(a[near], b[near])]
        for s, n in zip(start[size > 2], size[size > 2]):
            links += _spanning_links(np.unique(value[s : s + n]), radius)
        a, b = (np.concatenate(x) for x in zip(*links))
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1)[a != b], axis=0)
        return pa.table({"a": pa.array(np.ascontiguousarray(pairs[:, 0]).view(np.int64)), "b": pa.array(np.ascontiguousarray(pairs[:, 1]).view(np.int64))})

    spread = prints.repartition(shards // 2)  # few bytes, but many variants each: adaptive execution would leave them to a few tasks
    return spread.mapInArrow(emit, "shard int, keys binary, prints binary").groupBy("shard").applyInArrow(verify, "a long, b long")


def simhash_components(documents: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """(id, text_hash, fingerprint, root, component_id) for each row; the component is
    named by its smallest id, which others may share, and known by its root fingerprint."""
    rows = written(with_fingerprints(documents, words), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("id").alias("least"))
    roots = connected_components(near_links(distinct.select("fingerprint"), radius))
    named = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = written(named, "roots")
    names = named.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(named.join(names, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def one_of_each(documents: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """One document of each component, the one with the smallest id, as it was."""
    rows = simhash_components(documents, words, radius)
    first = rows.groupBy("root").agg(F.min(F.struct("id", "text_hash")).alias("first")).select(F.col("first.id").alias("__id"), F.col("first.text_hash").alias("__hash"))
    keyed = documents.withColumns({"__id": id_or_last(), "__hash": F.xxhash64("text")})
    return keyed.join(first, ["__id", "__hash"], "left_semi").dropDuplicates(["__id", "__hash"]).select(*documents.columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id that chains of near fingerprints reach."""
    rows = simhash_components(read(spark, data_dir, "documents"))
    real = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    return rows.select(real("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), real("component_id").alias("component_id"))
