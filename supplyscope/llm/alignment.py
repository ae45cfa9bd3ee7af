"""Align the tokens of two tokenizers over the same texts.

Each document is tokenised by a byte-level tokenizer A and a piece tokenizer B. The
ends of their tokens, in bytes, are merged in lockstep: one NumPy state holds a pointer
into A and one into B for every document of a batch, and each step advances, for all of
them, the pointer whose token ends first. Where both tokens end together the step emits a
link and a cut between groups. Finished documents leave the state. A long document
takes several places in it, so that it doesn't keep a state of its own running.

Linked tokens end at the same byte, so one is a suffix of the other. Hence the different
linked pairs of a corpus are at most as many as the vocabularies have bytes, whatever
its size: their counts fit on the driver and in a broadcast.

Defined cases: a text that is null, empty, or that a tokenizer changes (its tokens don't
spell the text after one space) has no tokens; repeated rows count each time; no rows
give no rows.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, written

#: Bytes of text or links handled at a time, and tokens of A that one place in the state takes.
BYTES_TOGETHER, TOKENS_A_PLACE = 1_000_000, 256
#: How byte-level tokenizers cut texts before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ALIGNED = "doc_id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"


class ByteTokenizer:
    """A byte-level BPE file: the token bytes by id, and ids of texts after a space."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        # Printable Latin-1 characters stand for their own byte, the others follow from 256 on.
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in own} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in own)}
        special = {token["content"] for token in content["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.tokens = [b""] * (1 + max(content["model"]["vocab"].values()))
        for token, i in ranks.items():
            self.tokens[i] = token
        self.table = pa.array(self.tokens, pa.large_binary())
        self._encode = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return [self._encode(" " + text) for text in texts]


class PieceTokenizer:
    """A piece model that falls back to bytes and puts a space before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        self.tokens = [bytes([int(self._model.id_to_piece(i)[3:5], 16)]) if self._model.is_byte(i) else self._model.id_to_piece(i).replace("▁", " ").encode()
                       for i in range(self._model.get_piece_size())]
        self.table = pa.array(self.tokens, pa.large_binary())

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


@lru_cache(maxsize=4)
def byte_tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


@lru_cache(maxsize=4)
def piece_tokenizer(path: str) -> PieceTokenizer:
    return PieceTokenizer(path)


def joined(table: pa.Array, codes: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The entries of a table of strings at ``codes``, one after the other, and where each starts (and the last ends)."""
    taken = table.take(pa.array(codes))
    return memoryview(taken.buffers()[2] or b""), np.frombuffer(taken.buffers()[1], dtype=np.int64)[: len(codes) + 1]


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, starts_a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in A and B of the tokens that end together, in order.

    The ends ascend over all documents, which both tokenizers cover in full; pointers
    start at each document's first token, or within it at the places ``starts_a``."""
    before = np.append(0, ends_a)[starts_a]
    starts_b = np.searchsorted(ends_b, before, side="right")
    state = np.array([starts_a, starts_b, np.append(starts_a[1:], len(ends_a)), np.append(starts_b[1:], len(ends_b))])
    state = state[:, (state[0] < state[2]) & (state[1] < state[3])]
    links = [np.zeros((2, 0), dtype=np.int64)]
    while state.size:
        a, b = ends_a[state[0]], ends_b[state[1]]
        links.append(state[:2, a == b])
        state[0] += a <= b
        state[1] += b <= a
        going = (state[0] < state[2]) & (state[1] < state[3])
        if not going.all():
            state = state[:, going]
    linked = np.concatenate(links, axis=1)
    linked.sort(axis=1)
    return linked[0], linked[1]


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values, pa.int32()))


def parts_of(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows in parts of at most BYTES_TOGETHER bytes in a column, or of a single row."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + BYTES_TOGETHER, side="right")))
            yield batch.slice(at, end - at)
            at = end


@dataclass
class Aligned:
    """Token ids of a batch of documents in A and B, each document's number of them, and how
    many of each every group between two cuts holds."""
    a_ids: np.ndarray
    b_ids: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    groups: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the tokens that end together: the last two of each group."""
        return self.a_ids[np.cumsum(self.a_sizes) - 1], self.b_ids[np.cumsum(self.b_sizes) - 1]

    def group_texts(self) -> Iterator[memoryview]:
        """Each document's groups as text, ``a1,a2|b1;a3|b2``: A ids, B ids, next group."""
        table, width = _id_texts(1 << int(max(self.a_ids.max(initial=0), self.b_ids.max(initial=0))).bit_length())
        codes = np.empty(len(self.a_ids) + len(self.b_ids), dtype=np.int64)
        a_ends, b_ends = np.cumsum(self.a_sizes), np.cumsum(self.b_sizes)
        place_a = np.arange(len(self.a_ids)) + np.repeat(b_ends - self.b_sizes, self.a_sizes)
        place_b = np.arange(len(self.b_ids)) + np.repeat(a_ends, self.b_sizes)
        codes[place_a], codes[place_b] = self.a_ids, self.b_ids
        codes[place_a[a_ends - 1]] += width
        codes[place_b[b_ends - 1]] += 2 * width
        last = np.cumsum(self.groups)[self.groups > 0] - 1
        codes[place_b[b_ends[last] - 1]] += width
        data, at = joined(table, codes)
        ends = at[np.append(0, a_ends + b_ends)[np.append(0, np.cumsum(self.groups))]].tolist()
        return (data[x:y] for x, y in zip(ends, ends[1:]))


@lru_cache(maxsize=2)
def _id_texts(width: int) -> tuple[pa.Array, int]:
    """All ids below ``width`` with each of the characters that may follow."""
    return pa.array([f"{i}{after}" for after in (",", "|", ";", "") for i in range(width)], pa.large_string()), width


def align_texts(texts: list[str], byte_file: str, piece_file: str) -> Aligned:
    tokenizers = byte_tokenizer(byte_file), piece_tokenizer(piece_file)
    spelt, ids, counts, ends = [b" " + t.encode() if t else b"" for t in texts], [], [], []
    whole = np.array([t != "" for t in texts], dtype=bool)
    for tokenizer in tokenizers:
        lists = tokenizer(texts)
        n = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
        flat = np.fromiter(chain.from_iterable(lists), dtype=np.int32, count=n.sum())
        data, at = joined(tokenizer.table, flat)
        bounds = at[np.append(0, np.cumsum(n))].tolist()
        whole &= [bytes(data[x:y]) == s for x, y, s in zip(bounds, bounds[1:], spelt)]
        ids.append(flat), counts.append(n), ends.append(np.diff(at))
    for k in (0, 1):
        kept = np.repeat(whole, counts[k])
        ids[k], ends[k], counts[k] = ids[k][kept], np.cumsum(ends[k][kept]), counts[k] * whole
    first = np.cumsum(counts[0]) - counts[0]
    at_a, at_b = lockstep(ends[0], ends[1], np.unique(np.append(np.arange(0, len(ids[0]), TOKENS_A_PLACE), first[whole])))
    groups = np.diff(np.searchsorted(at_a, np.append(0, np.cumsum(counts[0]))))
    return Aligned(*ids, *counts, np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1), groups)


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [text or "" for text in batch.column("text").to_pylist()]


def align(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Each document's token ids in A and B, and how many of each every group holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = lambda values, counts: pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values, pa.int32()))
        for batch in parts_of(batches, "text"):
            x = align_texts(_texts(batch), byte_file, piece_file)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists(x.a_ids, x.n_a), lists(x.b_ids, x.n_b), lists(x.a_sizes, x.groups), lists(x.b_sizes, x.groups)],
                                             names=["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, ALIGNED)


def link_documents(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Each document's numbers of tokens and links, a digest of its groups, and its links as
    whole numbers (A id, then B id) of 4 bytes, or of 8 where a vocabulary has over 65,536 ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = 16 if max(len(t.tokens) for t in (byte_tokenizer(byte_file), piece_tokenizer(piece_file))) <= 1 << 16 else 32
        for batch in parts_of(batches, "text"):
            x = align_texts(_texts(batch), byte_file, piece_file)
            a, b = x.links()
            links = (a.astype(np.uint64) << half | b.astype(np.uint64)).astype(f"<u{half // 4}").tobytes()
            ends = (np.append(0, np.cumsum(x.groups)) * (half // 4)).tolist()
            digests = [sha256(text).hexdigest() if len(text) else "" for text in x.group_texts()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(n, pa.int64()) for n in (x.n_a, x.n_b, x.groups)), pa.array(digests, pa.string()),
                                              pa.array([links[i:j] for i, j in zip(ends, ends[1:])], pa.binary())],
                                             names=["doc_id", "n_a", "n_b", "n_links", "groups_sha256", "links"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, n_a long, n_b long, n_links long, groups_sha256 string, links binary"))


def _pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different linked pairs (A id << 32 | B id) of a batch, for each link its place among them, and each document's number of links."""
    n = batch.column("n_links").to_numpy()
    links = b"".join(batch.column("links").to_pylist())
    half = 4 * len(links) // max(1, int(n.sum()))
    coded = pa.array(np.frombuffer(links, dtype=f"<u{half // 4}") if links else np.zeros(0, np.uint32)).dictionary_encode()
    codes = coded.dictionary.to_numpy().astype(np.int64)
    return (codes >> half << 32 | codes & ((1 << half) - 1)) if links else codes, coded.indices.to_numpy(), n


def count_links(linked: DataFrame) -> DataFrame:
    """(pair, n): how many links of all documents hold each pair of ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in parts_of(batches, "links"):
            pairs, at, _ = _pairs(batch)
            counts.update(dict(zip(pairs.tolist(), np.bincount(at, minlength=len(pairs)).tolist())))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())], names=["pair", "n"])

    return linked.select("n_links", "links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def describe_alignment(linked: DataFrame) -> DataFrame:
    """Figures of each linked document: its tokens, groups and links, how many links are the
    most frequent in the corpus for their B token, the links' counts, and the digest of its groups."""
    known = count_links(linked).orderBy("pair").toArrow()  # bounded by the vocabularies, see above
    pairs, counts = known.column("pair").to_numpy(), known.column("n").to_numpy()
    b_ids = pairs & 0xFFFFFFFF
    highest = np.zeros(1 + int(b_ids.max(initial=0)), dtype=np.int64)
    np.maximum.at(highest, b_ids, counts)
    shared = linked.sparkSession.sparkContext.broadcast((pairs, counts, counts == highest[b_ids]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        for batch in parts_of(batches, "links"):
            different, at, n = _pairs(batch)
            at = np.searchsorted(pairs, different)[at]
            bounds = np.append(0, np.cumsum(n))
            total = lambda values: pa.array(np.diff(np.append(0, np.cumsum(values))[bounds]), pa.int64())
            same = {name: batch.column(name) for name in ("doc_id", "n_a", "n_b")}
            yield pa.RecordBatch.from_pydict(same | {"n_groups": batch.column("n_links"), "n_links": batch.column("n_links"), "n_best": total(best[at]),
                                                     "count_sum": total(counts[at]), "groups_sha256": batch.column("groups_sha256")})

    return linked.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer meet in every document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return describe_alignment(written(link_documents(read(spark, data_dir, "documents"), *files), "linked_tokens"))
