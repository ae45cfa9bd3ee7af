"""Main text of web pages, found by what the pages of a host agree on.

Each page proposes the container that holds most of its prose; its path of tags
and classes, with digits generalised, is a vote. Votes are summed for each host
in Spark. Every page is then read again at its host's winning path, so that a page
whose own proposal was wrong still yields its article; a page without that path
falls back to its own proposal. The text is that of the whole article around the path.

Defined cases: a null or empty page, or one without text, has an empty text;
repeated rows vote and are extracted one by one; a null or unreadable address
belongs to a host of its own; unclosed elements end with their parent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, written

#: A comment, a declaration, or a tag; a tag with an unclosed quote ends at its next ">".
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CLASS = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements without content, elements whose content is not text, and elements inside a line of text.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "title", "textarea", "noscript", "template", "svg", "iframe", "select", "button", "object", "canvas"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements and names around the article rather than in it.
AROUND = {"nav", "footer", "aside", "form", "menu", "dialog"}
AROUND_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav\w*|newsletter|notice|"
                          r"popup|promo\w*|related|replies|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)


#: Of these, names of readers' answers, which may well be longer than the article, and of what is no part of an article wherever it stands.
ANSWERS = re.compile(r"(?:^|[\s_-])(?:comment\w*|disqus|replies)(?:$|[\s_-])", re.I)
ADVERTS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|consent|cookies?|modal|newsletter|notice|popup|promo\w*|signup|sponsor\w*|subscribe)(?:$|[\s_-])", re.I)
#: Names of an article's own header and the like.
OF_ARTICLE = re.compile(r"(?:^|[\s_-])(?:article|content|entry|post|story)[_-]", re.I)
#: Elements that only shape text.
LEAVES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "pre", "blockquote", "td", "th", "tr", "tbody", "thead", "table", "dl", "dt", "dd", "figure", "figcaption"}


class Block(NamedTuple):
    """A block of text: the number of its path, the length of its linked text, and the innermost element named like something around the article."""
    path: int
    linked: int
    text: str
    named: int


class Page:
    """The blocks of a page that aren't around its article, in page order.

    Paths of block elements form a tree: each has a number above its parent's, so sums
    over all that lies below a path take one pass, however deeply elements are nested."""

    def __init__(self, html: str):
        self.parent, self.tag, self.step, self.container = [0], [""], [""], [0]
        self._number: dict[tuple[int, str], int] = {}
        self._named: list[tuple[int, str, bool]] = [(0, "", False)]  # the next one outside, kind, part of an article
        found = list(self._read(html))
        self.blocks = self._of_article(found) or found

    def _path(self, parent: int, tag: str, step: str) -> int:
        number = self._number.setdefault((parent, step), len(self.parent))
        if number == len(self.parent):
            self.parent.append(parent), self.tag.append(tag), self.step.append(step)
            self.container.append(self.container[parent] if tag in LEAVES else number)
        return number

    def _read(self, html: str) -> Iterator[Block]:
        stack = [("", 0, False, False, 0)]  # tag, path, around the article, inside of it, innermost named element
        opened: Counter[str] = Counter()
        text, linked, in_link, at = [], 0, 0, 0

        def close() -> Iterator[Block]:
            nonlocal text, linked
            joined = " ".join(unescape("".join(text)).split())
            if joined and not stack[-1][2]:
                yield Block(stack[-1][1], linked, joined, stack[-1][4])
            text, linked = [], 0

        while found := TOKEN.search(html, at):
            if found.start() > at:
                text.append(html[at : found.start()])
                linked += in_link and found.start() - at
            at = found.end()
            end, tag, attributes = found.groups()[:3] if found[2] else found.groups()[3:]
            if tag is None:
                continue
            tag = tag.lower()
            if tag in RAW and not end:
                closing = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = closing.end() if closing else len(html)
            elif tag in INLINE:
                if tag == "a":
                    in_link = int(not end)
                elif tag == "br":
                    text.append(" ")
            elif tag not in RAW:
                yield from close()
                in_link = 0
                if end:
                    while opened[tag]:
                        last = stack.pop()[0]
                        opened[last] -= 1
                        if last == tag:
                            break
                elif tag not in VOID:
                    while stack[-1][0] == "p" or stack[-1][0] == tag and tag in ("li", "td", "th", "tr", "dt", "dd", "option"):
                        opened[stack.pop()[0]] -= 1
                    _, path, around, inside, named = stack[-1]
                    names = " ".join("".join(n) for n in NAMES.findall(attributes)) if attributes else ""
                    if tag not in ("html", "body", "article", "main") and names and (AROUND_NAMES.search(names) or ANSWERS.search(names)):
                        kind = "answers" if ANSWERS.search(names) else "advert" if ADVERTS.search(names) else ""
                        self._named.append((named, kind, inside or bool(OF_ARTICLE.search(names))))
                        named = len(self._named) - 1
                    own = CLASS.search(attributes) if attributes else None
                    kind = re.sub(r"\d+", "#", ".".join(sorted("".join(filter(None, own.groups())).split()))) if own else ""
                    around = around or tag in AROUND or tag == "header" and not inside
                    stack.append((tag, self._path(path, tag, f"{tag}.{kind}" if kind else tag), around, inside or tag in ("article", "main"), named))
                    opened[tag] += 1
        text.append(html[at:])
        yield from close()

    def _of_article(self, found: list[Block]) -> list[Block]:
        """The blocks outside of elements that are named like a menu, an advert and so on. A name alone
        doesn't tell: what holds most of the page's prose is kept whatever its name, and within an
        article only adverts, readers' answers and lists of links go."""
        prose, links, title = ([0] * len(self._named) for _ in range(3))
        for block in found:
            prose[block.named] += max(0, len(block.text) - block.linked)
            links[block.named] += block.linked
            title[block.named] |= self.tag[block.path] == "h1"
        for k in range(len(self._named) - 1, 0, -1):
            outside = self._named[k][0]
            prose[outside] += prose[k]
            links[outside] += links[k]
            title[outside] |= title[k]
        gone = [False] * len(self._named)
        for k, (outside, kind, inside) in enumerate(self._named[1:], 1):
            small = prose[k] <= prose[0] * (0.9 if kind == "answers" else 0.5)
            gone[k] = gone[outside] or small and (bool(kind) or not inside or not title[k] and links[k] > prose[k])
        return [b for b in found if not gone[b.named]]

    def steps(self, path: int) -> tuple[str, ...]:
        out = []
        while path:
            out.append(self.step[path])
            path = self.parent[path]
        return tuple(reversed(out))

    def find(self, steps: tuple[str, ...]) -> int:
        """The number of a path, or 0."""
        path = 0
        for step in steps:
            path = self._number.get((path, step), 0)
            if not path:
                return 0
        return path

    def below(self, path: int) -> list[bool]:
        """For each path, whether it is this one or lies below it."""
        out = [path == 0] * len(self.parent)
        for k in range(max(path, 1), len(out)):
            out[k] = k == path or out[self.parent[k]]
        return out

    def proposal(self) -> tuple[int, float]:
        """The container with most prose, and how much: linked text doesn't count, and a
        container gets three quarters of what its children hold, so the closest one wins."""
        scores: dict[int, float] = {}
        for block in self.blocks:
            path, worth = self.container[block.path], max(0.0, len(block.text) - 2.0 * block.linked)
            for _ in range(4):
                if not path:
                    break
                scores[path] = scores.get(path, 0.0) + worth
                path, worth = self.parent[path], worth * 0.75
        best = max(scores, key=lambda p: (scores[p], -p), default=0)
        return best, scores.get(best, 0.0)

    def widened(self, path: int) -> int:
        """The path of the whole article, whose title and lead may lie beside the container
        with most prose: the enclosing article or main element, or else the parents whose
        other blocks are prose rather than links. Of the page's body only a direct child widens."""
        wide = path
        while wide:
            if self.tag[wide] in ("article", "main"):
                return wide
            wide = self.parent[wide]
        length, linked = [0] * len(self.parent), [0] * len(self.parent)
        for block in self.blocks:
            length[block.path] += len(block.text)
            linked[block.path] += block.linked
        for k in range(len(length) - 1, 0, -1):
            length[self.parent[k]] += length[k]
            linked[self.parent[k]] += linked[k]
        wide = path
        while parent := self.parent[wide]:
            frame = self.tag[parent] in ("html", "body")
            if frame and wide != path or 2 * (linked[parent] - linked[wide]) > length[parent] - length[wide]:
                break
            wide = parent
            if frame:
                break
        return wide

    def article(self, steps: tuple[str, ...]) -> str:
        """The text of the article around a path; around the page's own proposal where it has
        none. Lists of links beside the path are left out, a single link is not."""
        path = self.find(steps)
        inside = self.below(path)
        if not path or not any(inside[b.path] for b in self.blocks):
            path = self.proposal()[0]
            inside = self.below(path)
        around = self.below(self.widened(path))
        links = Counter(self.parent[b.path] for b in self.blocks if 2 * b.linked > len(b.text))
        return "\n".join(b.text for b in self.blocks if inside[b.path] or around[b.path] and (
            2 * b.linked <= len(b.text) or self.tag[b.path] == "h1" or self.tag[b.path] == "p" and links[self.parent[b.path]] == 1))


def article(html: str | None, path: tuple[str, ...]) -> str:
    """The text of a page's article, at the path its host's pages agree on."""
    return Page(html or "").article(path)


def proposed_path(html: str | None) -> tuple[tuple[str, ...], float]:
    page = Page(html or "")
    best, worth = page.proposal()
    return page.steps(best), worth


def host(url: str = "url"):
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/@?#]*@)?([^/?#:]+)", 1))


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row."""
    def vote(batches):
        for batch in batches:
            found = [proposed_path(h) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array([list(p) for p, _ in found], pa.list_(pa.string())), pa.array([w for _, w in found], pa.float64())],
                                             names=["host", "path", "worth"])

    votes = pages.select(host().alias("host"), "html").mapInArrow(vote, "host string, path array<string>, worth double")
    votes = votes.where(F.size("path") > 0).groupBy("host", "path").agg(F.count("*").alias("pages"), F.sum("worth").alias("worth"))
    winners = written(votes.groupBy("host").agg(F.max(F.struct("pages", "worth", "path")).alias("w")).select(F.col("host").alias("of"), "w.path"), "paths")

    def read_again(batches):
        for batch in batches:
            texts = [article(h, tuple(p or ())) for h, p in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    joined = pages.select("page_id", "url", "html", host().alias("host")).join(winners, F.col("host") == F.col("of"), "left")
    return joined.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", "path").mapInArrow(read_again, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read(spark, data_dir, "pages"))
