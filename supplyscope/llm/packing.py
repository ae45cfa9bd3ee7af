"""Pack tokenised documents into training sequences of several lengths.

Documents go to the shortest window that holds them (512, 1,024 or 2,048 tokens;
longer ones first give whole windows of 2,048). Windows are packed from the
longest document down: what a document leaves open is filled by the largest
shorter documents that fit, and the last gap by cutting one. Every window is so
filled to a power of two, and only the last one of a task may need padding.
Sequences of one window length form step groups of equal tokens.

A task tokenises and packs its own part of the documents, in pools of a bounded
size: nothing is shuffled, and a lost task is simply run again. Where documents
come in an order of training, the sequences of a pool are numbered by where their
tokens come on average, so ``sequence_id`` follows that order across the table.

Defined cases: a null or empty text is the closing token alone; repeated rows are
packed one by one; no rows give no sequences.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_right, insort
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from .common import read

WINDOWS = (512, 1024, 2048)
CLOSING = (1).to_bytes(4, "little")
STEP_TOKENS = 32 * WINDOWS[-1]
#: Tokens that wait to be packed, documents tokenised at a time, and words whose ids are remembered.
POOL_TOKENS, TOGETHER, WORDS_KEPT = 2_000_000, 2_000, 800_000


class WordTokenizer:
    """Token ids of whole texts as little-endian 32-bit integers.

    A tokenizer of this kind never joins letters across blanks, so a text's ids are
    those of its words. Arrow finds the distinct words of many texts; those met
    before are looked up, the others are cut into pieces by the tokenizer's own
    pattern and the new pieces tokenised together.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.whole, self.pieces_only = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.pieces_only.normalizer = normalizers.Sequence([])
        self.pieces_only.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.cut = regex.compile(json.loads(self.whole.to_str())["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        vocabulary = self.whole.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _whole(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words in lower case (as far as ASCII goes)."""
        known = self.known
        simple = {w for w in words if w.isalpha() and (w.isascii() or max(w) < "\u0250" and w.islower())}
        cut = {w: self.cut(w.lower()) for w in words if w not in simple and w.isprintable() and (w.isascii() or max(w) < "\u0250")}
        new = list(simple.union(p for ps in cut.values() for p in ps if p not in known))
        ids = np.array([i for k in range(0, len(new), 200)
                        for i in self.pieces_only.encode(" ".join(new[k : k + 200]), add_special_tokens=False).ids], dtype="<u4")
        ends, data = (4 * (np.flatnonzero(self.closes[ids]) + 1)).tolist(), ids.tobytes()
        known.update(zip(new, map(data.__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))
        for word in words:
            if word not in known:
                known[word] = b"".join([known[p] for p in cut[word]]) if word in cut else self._whole(word)

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text."""
        if len(self.known) > WORDS_KEPT:
            self.known = {"": b""}
        texts = pc.fill_null(texts, "")
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        coded = words.flatten().dictionary_encode()
        distinct, at = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
        self._learn([w for w in distinct if w not in self.known])
        ids = list(map(self.known.__getitem__, distinct))
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        count = sizes[at]
        ends = np.cumsum(count)
        first = (np.cumsum(sizes) - sizes)[at] - (ends - count)
        tokens = np.frombuffer(b"".join(ids), dtype="<u4")[np.repeat(first, count) + np.arange(count.sum())].tobytes()
        bounds = words.offsets.to_numpy()
        bounds = (4 * np.append(0, ends)[bounds - bounds[0]]).tolist()
        out = [tokens[a:b] for a, b in zip(bounds, bounds[1:])]
        for i in np.flatnonzero(pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False)):  # may hold special tokens, which keep their case
            out[i] = self._whole(texts[i].as_py())
        return out


def fill_windows(pieces: list[tuple], last: bool) -> tuple[list[tuple[int, list[tuple]]], list[tuple]]:
    """Windows (length, pieces) from pieces (tokens, document, start), and the pieces
    that are left for later; none if this is the last call."""
    rest, full = sorted(pieces), []
    while rest:
        longest = rest.pop()
        window = next(w for w in WINDOWS if w >= longest[0])
        inside, gap = [longest], window - longest[0]
        while gap and rest:
            at = bisect_right(rest, gap, key=lambda p: p[0])
            if at:
                inside.append(rest.pop(at - 1))
            else:
                tokens, document, start = rest.pop(0)
                inside.append((gap, document, start))
                insort(rest, (tokens - gap, document, start + gap))
            gap -= inside[-1][0]
        if gap and not last:
            return full, inside
        full.append((window, inside))
    return full, []


def mean_place(window: tuple[int, list[tuple]]) -> float:
    """Where the tokens of a window come in the order of documents, on average."""
    return sum(tokens * document for tokens, document, _ in window[1]) / sum(tokens for tokens, _, _ in window[1])


def pack(documents: DataFrame, tokenizer_file: str, with_ids: bool = False, in_order: bool = False) -> DataFrame:
    """One row for each piece of a document: where it lies in its document and in
    its sequence; ``ids`` holds its tokens if asked for. With ``in_order``, sequences
    are numbered in the order of the documents."""
    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, window int, step_group long"
              + ", ids array<int>" * with_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, base = WordTokenizer(tokenizer_file), TaskContext.get().partitionId() << 40
        names = [part.split()[0] for part in schema.split(", ")]
        pool, docs, sequence, used = [], {}, 0, dict.fromkeys(WINDOWS, 0)

        def rows(full) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for window, inside in sorted(full, key=mean_place) if in_order else full:
                group = base | used[window] * window // STEP_TOKENS << 2 | WINDOWS.index(window)
                used[window] += 1
                offset = 0
                for tokens, key, start in inside:
                    doc_id, ids = docs[key]
                    part = ids[4 * start : 4 * (start + tokens)]
                    out.append((doc_id, start, tokens, crc32(part), len(ids) // 4, base | sequence, offset, window, group, part))
                    offset += tokens
                sequence += 1
            columns = [list(c) for c in zip(*out)] or [[] for _ in range(10)]
            kinds = [pa.int64()] * 7 + [pa.int32(), pa.int64()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            if with_ids:
                ends = np.cumsum([0, *columns[2]])
                arrays.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(columns[9]), dtype="<i4"))))
            return pa.RecordBatch.from_arrays(arrays, names=names)

        pooled = number = 0
        for batch in batches:
            parts = (batch.slice(k, TOGETHER) for k in range(0, batch.num_rows, TOGETHER))
            for doc_id, ids in (row for part in parts for row in zip(part.column("doc_id").to_pylist(), tokenizer(part.column("text")))):
                ids += CLOSING
                docs[number] = (doc_id, ids)
                length = len(ids) // 4
                pool += [(min(WINDOWS[-1], length - start), number, start) for start in range(0, length, WINDOWS[-1])]
                number, pooled = number + 1, pooled + length
                if pooled >= POOL_TOKENS:
                    full, pool = fill_windows(pool, last=False)
                    yield rows(full)
                    docs = {key: docs[key] for _, key, _ in pool}
                    pooled = sum(p[0] for p in pool)
        yield rows(fill_windows(pool, last=True)[0])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, schema)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document, with its place in a sequence of up to 2,048 tokens."""
    return pack(read(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
