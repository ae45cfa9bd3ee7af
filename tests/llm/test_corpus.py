"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import os
import re
import time
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
import xxhash

from supplyscope.llm import (inner_product, line_dedup, mixing, neighbours, packing, pages, passages, quality, simhash,
                             toxicity)

LONG = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    (1, "A common line here\nonly one has this line\nshort"), (2, "  a COMMON line here \n\nshort\nanother line of text"),
    (2, "  a COMMON line here \n\nshort\nanother line of text"), (3, None), (4, ""), (5, " \t\n"), (6, LONG + "\nend of the sixth"),
    (7, "start\n" + LONG), (8, LONG.replace("word7 ", "word8 ")), (None, "a common line here\nÄÖÜ äöü ß"), (9, "x" * 30_000 + " y. " * 3_000),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{n % 2}" if n % 5 else None, 0, "mine") for n, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_lines int, score string")


def test_lines_stay_in_the_first_document(docs):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
    last, holders = 1 << 63, defaultdict(set)
    for i, t in TEXTS:
        for line in (t or "").split("\n"):
            holders[key(line)].add(last if i is None else i)
    stays = lambda i, k: len(k) < 10 or len(holders[k]) == 1 or min(holders[k]) == (last if i is None else i)
    expected = [(i, "\n".join(x for x in (t or "").split("\n") if stays(i, key(x)))) for i, t in TEXTS]
    got = [(r.doc_id, r.text) for r in line_dedup.without_repeated_lines(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_near_copies_are_linked_at_every_distance(spark):
    rng = np.random.default_rng(3)
    own = [int(x) for x in rng.integers(0, 1 << 63, 40)]
    near = [x ^ sum(1 << int(b) for b in rng.choice(64, n % 5, replace=False)) for n, x in enumerate(own)]
    prints = np.array(own + near, dtype=np.uint64)
    df = spark.createDataFrame([(int(x),) for x in np.unique(prints).view(np.int64)], "fingerprint long")
    links = {frozenset((r.a, r.b)) for r in simhash.near_links(df, 3).collect()}
    expected = {frozenset(np.array([a, b], dtype=np.uint64).view(np.int64).tolist()) for n, (a, b) in enumerate(zip(own, near)) if 0 < n % 5 <= 3}
    assert links == expected


def test_fingerprints_and_components(docs):
    rows = simhash.simhash_components(docs).collect()
    assert len(rows) == len(TEXTS)
    by_id = {r.id: r for r in rows}
    assert by_id[3].component_id == by_id[4].component_id == by_id[5].component_id == 3 and by_id[4].fingerprint == 0
    hashes = [xxhash.xxh64_intdigest(" ".join(f"word{j}" for j in range(i, i + 3)), 42) for i in range(58)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprints([LONG], 3)[0] == bits
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()).count(2) == 1


def test_unrelated_documents_stay_without_ids_of_their_own(spark):
    texts = [" ".join(f"{letter}{k}" for k in range(40)) for letter in "abcdef"]
    rows = [*zip([None, None, None, 7, 7, 8], texts), (None, texts[0]), (9, texts[5])]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(rows[:6], key=str)


def test_mix_meets_targets_and_limits(docs):
    rows = mixing.mixed(docs.select("doc_id", "source", mixing.word_count().alias("size"))).collect()
    assert sorted(r["size"] for r in rows) == sorted(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t in TEXTS)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)
        assert all(r.taken <= 3 * r["size"] and all(0 <= p <= 1 for p in r.positions) for r in own)
    assert mixing.share_out([10, 10, 80], [1, 2, 3], 3) == [pytest.approx(100 - 30 - 52.5), 30.0, pytest.approx(52.5)]


def test_packing_holds_every_token_once(docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode, pieces, sequences = Tokenizer.from_file(file).encode, defaultdict(set), defaultdict(list)
    for r in packing.pack(docs, file).collect():
        pieces[r.doc_id].add((r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in TEXTS:
        ids = np.array(encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        if doc_id != 2:  # its two rows may be cut differently
            assert sum(n for _, n, _ in pieces[doc_id]) == len(ids)
        assert all(crc32(ids[a : a + n].tobytes()) == c for a, n, c in pieces[doc_id])
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(n for _, n in parts) <= 2048


@pytest.mark.parametrize("text", ["It's 3.5% — naïve İstanbul ΟΔΟΣ, é x y", "<|endoftext|> <|EndOfText|> a\x1cb", "don't'll ''s 日本語 ½ª 🙂!!"])
def test_tokenizer_agrees_on_odd_texts(text):
    import pyarrow as pa

    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert np.frombuffer(tokenizer(pa.array([text]))[0], dtype="<u4").tolist() == tokenizer.whole.encode(text, add_special_tokens=False).ids


def test_repeated_passage_is_cut_with_its_place(docs):
    rows = {r.doc_id: r for r in passages.without_repeated_passages(docs).collect()}
    assert rows[6].text == TEXTS[6][1] and not rows[6].removed
    assert rows[7].text.strip() == "start" and [(p.start, p.length) for p in rows[7].removed] == [(6, len(LONG))]
    assert rows[3].text is None and rows[2].text == TEXTS[1][1]


def test_repeated_passage_is_cut_wherever_lines_break(spark):
    words = LONG.split()
    broken = " ".join(words[:20]) + "\n\n" + " ".join(words[20:22]) + "\n" + " ".join(words[22:])
    texts = {1: f"Before it {LONG} and after.", 2: f"Here\nwe begin {broken} then end\nthere", 3: " ".join(words[:49]), 4: "so it goes on " * 40, None: LONG + " x"}
    rows = {r.doc_id: r for r in passages.without_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert {i: r.text for i, r in rows.items()} == {1: texts[1], 2: "Here\nwe begin then end\nthere", 3: texts[3], 4: "so it goes on ", None: "x"}
    assert [(p.start, p.length) for p in rows[2].removed] == [(14, len(broken))]


@pytest.mark.parametrize("rounds", [12, 13, 14, 18, 30])
def test_words_that_repeat_without_a_break_stay_once(spark, rounds):
    text = " ".join(["so it goes on"] * rounds)
    row = passages.without_repeated_passages(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.text.strip() == (text if rounds < 14 else "so it goes on")


SAMPLE = "doc_id long, toxic int, text string"


def test_toxic_sentence_is_found(spark):
    rows = [(i, i % 2, "The day was fine. You are a %s person. We left." % ("vile" if i % 2 else "kind")) for i in range(200)]  # made up for the test
    model = toxicity.fit_sentence_model(spark.createDataFrame(rows, SAMPLE))
    scorer, text = toxicity.SentenceScorer(model), "A day. He is vile, we know. Fine."
    assert toxicity.noisy_or(scorer(text)) > 0.5 > toxicity.noisy_or(scorer("The day was fine."))
    assert [x["start"] for x in toxicity.offending(scorer, text, 0.5)] == [6]
    assert toxicity.noisy_or(scorer(None)) == 0
    assert toxicity.noisy_or(scorer("An ordinary sentence. " * 2_000)) < 0.5


def test_toxicity_learns_from_odd_rows(spark):
    """Repeated ids, ids with both labels, null ids, labels and texts; the rows are made up for the test."""
    texts = {i: "A fine day. You %s." % ("rotter" if i % 3 == 0 else "friend") for i in range(90)}
    docs = spark.createDataFrame([*texts.items(), (3, texts[3]), (None, "You friend."), (200, None), (201, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in texts] + [(3, 0), (None, 1), (200, 0), (201, None)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()
    assert len(rows) == 94 and all((r.score >= 0.5) == (r.doc_id is not None and r.doc_id < 90 and r.doc_id % 3 == 0) for r in rows)


def test_toxicity_without_labels_of_both_kinds(spark, docs):
    model = toxicity.fit_sentence_model(spark.createDataFrame([(1, 0, "one"), (2, 0, None)], SAMPLE))
    assert all(r.score < 1e-6 for r in toxicity.score_toxicity(docs, model).collect())


def test_pages_of_an_empty_table(spark):
    assert pages.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_searches_match_brute_force(spark):
    rng = np.random.default_rng(5)
    v = np.round(rng.normal(size=(300, 8)) * 50)
    v[7] = v[9] = v[11]
    table = spark.createDataFrame([(i, [float(x) for x in row], "x") for i, row in enumerate(v)] + [(900, None, "x"), (950, [float("nan")] * 8, "x"), (1000, [1.0], "x")],
                                  "vec_id long, embedding array<double>, rank string")
    vectors = inner_product.usable_vectors(table)
    assert vectors.count() == 300
    got = {(r.query_id, r.rank): r.vec_id for r in inner_product.highest_inner_products(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    close = {(r.query_id, r.rank): r.vec_id for r in neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    for q in range(0, 300, 50):
        others = [i for i in range(300) if i != q]
        assert [got[q, k] for k in range(1, 6)] == sorted(others, key=lambda i: (-(v[i] @ v[q]), i))[:5]
        assert [close[q, k] for k in range(1, 11)] == sorted(others, key=lambda i: (((v[i] - v[q]) ** 2).sum(), i))[:10]


def test_article_without_what_surrounds_it(spark):
    page = ("<html><head><title>t</title></head><body><div class='cookie-notice'>We use cookies</div><nav><a href=x>Home</a></nav><div class='post body3'><h1>Title &amp; more</h1>"
            "<p>First  <b>bold</b>\nparagraph with enough words.<p>Second &lt;one&gt;.</div><div class='comments'><p>I disagree with all of this, at length.</p></div><footer>end</footer>")
    df = spark.createDataFrame([(1, "http://a.example.com/1", page, 1), (2, None, None, 1), (3, "bad", "", 1)], "page_id long, url string, html string, text int")
    texts = {r.page_id: r.text for r in pages.extract_pages(df).collect()}
    assert texts == {1: "Title & more\nFirst bold paragraph with enough words.\nSecond <one>.", 2: "", 3: ""}


@pytest.mark.parametrize("name", ["elementor-widget-container", "container no-sidebar", "post no-comments"])
def test_article_stays_in_a_wrapper_with_a_telling_name(name):
    page = f"<body><p>Site</p><div class='{name}'><div class=text><p>{LONG}</p></div><div class=sidebar><p>Other things</p></div></div></body>"
    assert pages.article(page, ()) == LONG


@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_title_and_lead_beside_the_text_stay(around):
    page = (f"<body><div class=top><a href=x>Home</a></div><{around}><h1>Title</h1><div class=lead><p>What it is about.</p></div><div class=text><p>{LONG}</p></div>"
            f"</{around}><div class=more><a href=y>Another article</a></div></body>")
    assert pages.article(page, ()) == pages.article(page, ("body", around, "div.text")) == f"Title\nWhat it is about.\n{LONG}"


def test_places_that_a_smaller_one_precedes():
    ids, hashed, at, anchor, whole = np.array([(2, 1, 5, 7, 8), (1, 9, 3, 7, 8), (1, 9, 3, 7, 8), (1, 9, 4, 7, 8), (0, 0, 0, 7, 9), (3, 0, 0, 6, 8)]).T
    assert passages.repeated_here([ids, hashed], at, [anchor, whole]).tolist() == [True, False, False, True, False, False]


BESIDE = [  # parts of an article, as blogs mark them up, and whether they are text of it
    ("<header class='entry-header'><h1>A title</h1><p>And a lead.</p></header>", "A title\nAnd a lead."),
    ("<div class='article-header'><h1>A title</h1></div>", "A title"),
    ("<div class='market share'><p>It sells half of all there is.</p></div>", "It sells half of all there is."),
    ("<p><a href=x>The whole report is here</a></p>", "The whole report is here"),
    ("<ol class=commentlist><li>I disagree with all of this.</li></ol>", ""),
    ("<div class='share'><a href=x>One</a> <a href=y>Two</a></div>", ""),
    ("<div class='newsletter-signup'><p>Get it by mail.</p></div>", ""),
    ("<ul><li><a href=x>One</a></li><li><a href=y>Two</a></li></ul>", ""),
    ("<p title='unclosed>Still text.</p>", "Still text."),
]


@pytest.mark.parametrize("part,text", BESIDE)
def test_parts_of_an_article(part, text):
    page = f"<body><nav>Home</nav><main>{part}<div class=text><p>{LONG}</p></div></main></body>"
    if "article-header" in part:
        page = page.replace("main>", "div>")
    for path in ((), ("body", "main", "div.text")):
        assert pages.article(page, path) == f"{text}\n{LONG}".strip()


def test_deep_nesting_takes_no_time():
    started = time.perf_counter()
    assert pages.article("<div>word" * 20_000, ("div",)).count("word") == 20_000 and pages.article("<ul><li>word" * 20_000, ())
    assert time.perf_counter() - started < 10


def test_quality_shrinks_small_sites(spark, docs):
    rows = np.array([quality.statistics("Plain words make a sentence." if i % 2 else "a | b | c | d") for i in range(60)])
    assert (quality.log_odds(rows, quality.fit(rows, np.arange(60) % 2)) > 0).tolist() == [bool(i % 2) for i in range(60)]
    groups = spark.createDataFrame([(1, 1.0, 0.5), (1000, 1000.0, 0.5)], "n long, good double, all double")
    small, large = (r.rate for r in quality.shrunk(groups, "all", 10.0).orderBy("n").collect())
    assert small < 0.6 and large > 0.99
    assert quality.score_quality(docs, quality.fit(rows, np.arange(60) % 2)).count() == len(TEXTS)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, vector array<double>")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (line_dedup.without_repeated_lines(none), simhash.one_of_each(none), mixing.in_training_order(none), packing.pack(none, file),
                   passages.without_repeated_passages(none), toxicity.score_toxicity(none, toxicity.SentenceModel()), neighbours.nearest(vectors, vectors),
                   inner_product.highest_inner_products(vectors, vectors), quality.score_quality(none, quality.fit(np.zeros((0, 1)), np.zeros(0)))):
        assert result.count() == 0
