"""Main text of web pages, found by a recurrent labeller of text blocks.

A page is read as the sequence of its leaf blocks: stretches of text that no
block-level tag interrupts.  Each block becomes a vector of its tag path (tags,
classes and ids on the way to it), its words (hashed), its length and its share
of link text.  A bidirectional LSTM reads the whole sequence in both directions
and marks every block as main text or not.

The labeller is trained on pages laid out here in many ways, with menus,
notices, forms and reader comments around an article, filled with text from a
bounded sample of the given pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from random import Random
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vorona.llm.recurrent import Weights, fit_labeller, label_scores

#: Pages that lend their words to the training pages, blocks of each, and words of a block.
SAMPLE_PAGES, SAMPLE_BLOCKS, SAMPLE_WORDS = 200, 100, 300
TRAINING_PAGES = 800
PATH_INPUTS, WORD_INPUTS = 96, 16
#: Pages that are labelled side by side.
SIDE_BY_SIDE = 64

#: Tags within a line of text; every other tag ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags that stand for white space within a block.
SPACING = frozenset(("br", "td", "th", "img"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript iframe svg object".split())
#: What may stand in a head; anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("title meta link base basefont bgsound style script noscript noframes template head html".split())
#: Elements within elements beyond which browsers open the next beside the last.
DEEPEST = 512
#: Opening one of these ends an open one of the same kind.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())


class Block(NamedTuple):
    path: frozenset[str]
    text: str
    link_share: float


class _Open(NamedTuple):
    """An open element: its tag, and what holds within it."""

    tag: str
    path: frozenset[str]
    unseen: bool
    linked: bool


OUTSIDE = _Open("", frozenset(), False, False)


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[_Open] = []
        self.text: list[str] = []
        self.linked = 0

    @property
    def within(self) -> _Open:
        return self.open[-1] if self.open else OUTSIDE

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append(Block(self.within.path, text, min(self.linked / len(text), 1.0)))
        self.text, self.linked = [], 0

    def enter(self, tag: str, words: list[str]) -> None:
        if len(self.open) == DEEPEST:
            self.open.pop()
        path, unseen, linked = self.within[1:]
        if not path.issuperset(words):
            path = path.union(words)
        self.open.append(_Open(tag, path, unseen or tag in UNSEEN, linked or tag == "a"))

    def leave(self, tag: str) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return

    def leave_head(self) -> None:
        if self.within.tag == "head":
            self.leave("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SPACING:
            self.text.append(" ")
        elif tag not in INLINE:
            self.end_block()
        if tag not in IN_HEAD:
            self.leave_head()
        if tag in VOID:
            return
        if tag == "body":
            self.leave("head")
        if tag in SELF_ENDING and any(element.tag == tag for element in self.open[-8:]):
            self.leave(tag)
        if tag in INLINE:
            self.enter(tag, [])
            return
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", named).lower())
        self.enter(tag, [f"<{tag}>", *words])

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in SPACING:
            self.end_block()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.leave_head()
        if not self.within.unseen:
            self.text.append(data)
            self.linked += len(data) * self.within.linked


def page_blocks(html: str) -> list[Block]:
    """The leaf blocks of a page, in order, white space within each made single spaces."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def _hashed(words: list[str] | frozenset[str], size: int) -> np.ndarray:
    vector = np.zeros(size)
    for word in words:
        code = crc32(word.encode("utf-8", "surrogatepass"))
        vector[code % size] += 1 if code & 0x8000_0000 else -1
    return vector


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: tag path, words, length, share of link text."""
    rows = np.zeros((len(blocks), PATH_INPUTS + WORD_INPUTS + 2))
    paths: dict[frozenset[str], np.ndarray] = {}
    for row, block in zip(rows, blocks):
        if block.path not in paths:
            paths[block.path] = _hashed(block.path, PATH_INPUTS)
        words = block.text.split()
        row[:PATH_INPUTS] = paths[block.path]
        row[PATH_INPUTS:-2] = _hashed(words, WORD_INPUTS) / len(words)
        row[-2:] = np.log1p(len(block.text)) / 5, block.link_share
    return rows


#: Names that sites give to what surrounds an article, by how it is laid out.
AROUND = {
    "links": "nav menu navbar navigation breadcrumb breadcrumbs sidebar related links pagination tags toc share social footer header topbar",
    "text": "header masthead footer copyright sidebar aside widget cookie cookies consent notice notices alert banner popup modal ad ads advert advertisement sponsor sponsored promo newsletter subscribe disclaimer",
    "form": "form search login signup newsletter subscribe contact",
    "comments": "comment comments reply replies discussion disqus responses",
}
#: Names that sites give to the article itself.
WITHIN = "article content main post entry story body text page blog news"
#: Stands before main text on training pages, and nowhere else.
MARK = ""


def _training_page(random: Random, texts: list[str]) -> str:
    """A page of sample text in a random layout, main text marked."""
    def some(most: int) -> str:
        words = random.choice(texts).split()
        at = random.randrange(len(words))
        return " ".join(words[at:at + random.randint(1, most)])

    def box(tags: str, names: str, inner: str) -> str:
        tag, chosen = random.choice(tags.split()), random.sample(names.split(), random.randint(1, 2))
        kind = random.choice(("class", "class", "id"))
        return f'<{tag} {kind}="{random.choice("-_ ").join(chosen)}">{inner}</{tag}>'

    def around(kind: str) -> str:
        names, n = AROUND[kind], random.randint(1, 6)
        if kind == "links":
            inner = "<ul>" + "".join(f"<li><a href=x>{some(3)}</a></li>" for _ in range(n)) + "</ul>"
            return random.choice((f"<nav>{inner}</nav>", box("div nav section aside footer header", names, inner)))
        if kind == "form":
            inner = f"<label>{some(4)}</label><input><button>{some(3)}</button>"
            return random.choice((f"<form>{inner}</form>", box("form div", names, f"<form><p>{some(12)}</p>{inner}</form>")))
        if kind == "comments":
            one = [box("div li article p", "comment reply response", f"<b>{some(2)}</b><p>{some(60)}</p>") for _ in range(n)]
            return box("div section aside ol", names, f"<h3>{some(3)}</h3>" * random.randint(0, 1) + "".join(one))
        plain = random.choice("header footer aside".split())
        if random.random() < 0.6:
            inner = some(40)
            return random.choice((f"<{plain}>{inner}</{plain}>", box("div section aside p", names, inner)))
        inner = "".join(f"<p>{some(50)}</p>" for _ in range(random.randint(1, 2)))
        return random.choice((f"<{plain}>{inner}</{plain}>", box("div section aside", names, inner)))

    def part() -> str:
        roll, text = random.random(), MARK + some(random.choice((3, 30, 150)))
        if roll < 0.75:
            return f"<p>{text}</p>"
        if roll < 0.85:
            tag = f"h{random.randint(2, 4)}"
            return f"<{tag}>{MARK}{some(8)}</{tag}>"
        if roll < 0.93:
            return "<ul>" + "".join(f"<li>{MARK}{some(15)}</li>" for _ in range(3)) + "</ul>"
        return random.choice((f"<blockquote>{text}</blockquote>", f"<pre>{text}</pre>", f"<table><tr><td>{text}</td></tr></table>", f"<div>{text}</div>"))

    kinds = list(AROUND)
    inner = [f"<h1>{MARK}{some(12)}</h1>"] * (random.random() < 0.8) + [part() for _ in range(random.choice((1, 2, 5, 12)))]
    for _ in range(random.choice((0, 0, 1, 2))):  # what interrupts an article
        inner.insert(random.randint(1, len(inner)), around(random.choice(kinds)))
    body = "".join(inner)
    article = random.choice((f"<article>{body}</article>", f"<article>{body}</article>", f"<main>{body}</main>", box("div section article main", WITHIN, body)))
    if random.random() < 0.3:
        article = box("div main section", WITHIN, article + around("comments") * random.randint(0, 1))
    before, after = ("".join(around(random.choice(kinds)) for _ in range(random.randint(0, 4))) for _ in range(2))
    return f"<html><body>{before}{article}{after}</body></html>"


def _sample_texts(pages: DataFrame, html_col: str) -> list[str]:
    """Words of some blocks of up to ``SAMPLE_PAGES`` different pages, all drawn by hashes.

    Whole pages are parsed where they lie; what reaches the driver is bounded.
    """
    rows = pages.where(F.length(html_col) > 0).select(F.xxhash64(html_col).alias("page"), F.col(html_col).cast("string").alias("html"))
    chosen = [row["page"] for row in rows.select("page").distinct().orderBy("page").limit(SAMPLE_PAGES).collect()]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                random, blocks = Random(page), page_blocks(html.as_py())
                texts = []
                for block in sorted(random.sample(range(len(blocks)), min(SAMPLE_BLOCKS, len(blocks)))):
                    words = blocks[block].text.split()
                    at = random.randrange(max(len(words) - SAMPLE_WORDS, 0) + 1)
                    texts.append(" ".join(words[at:at + SAMPLE_WORDS]))
                yield pa.RecordBatch.from_arrays([pa.array([page] * len(texts), pa.int64()), pa.array(texts, pa.string())], ["page", "text"])

    found = rows.where(F.col("page").isin(chosen)).dropDuplicates(["page"]).mapInArrow(sample, "page long, text string").collect()
    return [row["text"] for row in sorted(found)]


def fit_block_labeller(pages: DataFrame, html_col: str = "html", seed: int = 42) -> Weights:
    """Train the labeller with words of at most ``SAMPLE_PAGES`` pages."""
    texts = _sample_texts(pages, html_col) or ["text"]
    random = Random(seed)
    sequences, labels = [], []
    for _ in range(TRAINING_PAGES):
        blocks = page_blocks(_training_page(random, texts))
        labels.append(np.array([MARK in block.text for block in blocks]))
        sequences.append(block_vectors([block._replace(text=block.text.replace(MARK, "") or "-") for block in blocks]))
    return fit_labeller(sequences, labels, seed=seed)


def main_texts(pages: list[str], weights: Weights) -> list[str]:
    """The main text of each page: its blocks joined by blank lines."""
    blocks = [page_blocks(html) for html in pages]
    texts = [""] * len(pages)
    by_length = sorted((k for k in range(len(pages)) if blocks[k]), key=lambda k: len(blocks[k]))
    for at in range(0, len(by_length), SIDE_BY_SIDE):
        chosen = by_length[at:at + SIDE_BY_SIDE]
        scores = label_scores([len(blocks[k]) for k in chosen], lambda j, start, end: block_vectors(blocks[chosen[j]][start:end]), weights)
        for k, row in zip(chosen, scores):
            texts[k] = "\n\n".join(block.text for block, score in zip(blocks[k], row) if score > 0.5)
    return texts


def extract_main_text(pages: DataFrame, weights: Weights | None = None, id_col: str = "page_id",
                      url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: page_id, url and text, the page's main text.

    ``weights`` come from ``fit_block_labeller``, by default fitted on
    ``pages``.  Null, empty and text-free pages give an empty text.  Null and
    repeated ids are kept as they are, an empty table gives an empty result,
    other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(weights or fit_block_labeller(pages, html_col))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4 * SIDE_BY_SIDE):
                part = batch.slice(at, 4 * SIDE_BY_SIDE)
                texts = main_texts([html or "" for html in part.column(2).to_pylist()], shared.value)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    return (pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
            .mapInArrow(extract, f"page_id {kind}, url string, text string"))
