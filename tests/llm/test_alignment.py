"""Aligned tokens against a plain merge of both tokenizers' own tokens, on texts made up for the tests."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from supplyscope.llm import alignment

TEXTS = [
    (1, "Plain words, and some more."), (1, "Plain words, and some more."), (2, None), (3, ""), (4, " "), (5, "été ß 日本語 🙂\n\ttabs\x00"),
    (6, "▁ isn't a space"), (7, "<|endoftext|></s><s><0x0A>"), (None, "no id"), (8, "a long text of many words " * 3_000), (9, "x" * 5_000), (10, "é"),
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in TEXTS], "doc_id long, text string, n_a int")


def groups_of(text, files):
    """Groups (A ids, B ids) between the bytes where both tokenizers end a token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    if not text or "▁" in text:
        return []
    whole, ids = (" " + text).encode(), (a.encode(" " + text, add_special_tokens=False), b.encode(text))
    ends = [np.array([end for _, end in ids[0].offsets]), None]
    if not text.isascii():  # offsets count characters, and a character may be several tokens
        ends[0] = np.cumsum([len(alignment.byte_tokenizer(files[0]).tokens[i]) for i in ids[0].ids])
    ends[1] = np.cumsum([1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids[1]])
    assert ByteLevel().decode(ids[0].tokens) == " " + text and ends[0][-1] == ends[1][-1] == len(whole)
    out, start = [], 0
    for end in sorted(set(ends[0].tolist()) & set(ends[1].tolist())):
        out.append(tuple([i for i, e in zip(own, at) if start < e <= end] for own, at in ((ids[0].ids, ends[0]), (ids[1], ends[1]))))
        start = end
    return out


def test_figures_match_a_plain_merge(docs, files):
    expected, counts = [], Counter()
    known = {text: groups_of(text, files) for _, text in TEXTS if text is None or len(text) < 10_000}
    rows = [(i, t) for i, t in TEXTS if t in known]
    for _, text in rows:
        counts.update((a[-1], b[-1]) for a, b in known[text])
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for i, text in rows:
        groups = known[text]
        links = [(a[-1], b[-1]) for a, b in groups]
        spelt = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        expected.append((i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                         sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), sha256(spelt.encode()).hexdigest() if groups else ""))
    short = docs.where("text is null or length(text) < 10000")
    got = alignment.describe_alignment(alignment.link_documents(short, *files)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_long_text_is_whole_and_in_step(docs, files):
    row = alignment.align(docs.where("doc_id = 8"), *files).first()
    tables = [t.tokens for t in (alignment.byte_tokenizer(files[0]), alignment.piece_tokenizer(files[1]))]
    at_a = at_b = 0
    for a, b in zip(row.a_sizes, row.b_sizes, strict=True):
        spelt = [b"".join(table[i] for i in ids) for table, ids in zip(tables, (row.a_ids[at_a : at_a + a], row.b_ids[at_b : at_b + b]))]
        assert spelt[0] == spelt[1]
        at_a, at_b = at_a + a, at_b + b
    assert (at_a, at_b) == (len(row.a_ids), len(row.b_ids))


def test_places_in_the_state_do_not_matter():
    rng = np.random.default_rng(1)
    a, b = (np.unique(np.append(rng.integers(1, 5_000, 2_000), 5_000)) for _ in range(2))
    both = np.intersect1d(a, b)
    for every in (1, 7, 10_000):
        got = alignment.lockstep(a, b, np.arange(0, len(a), every))
        assert (a[got[0]] == both).all() and (b[got[1]] == both).all()


def test_no_documents(docs, files):
    assert alignment.describe_alignment(alignment.link_documents(docs.limit(0), *files)).count() == 0
