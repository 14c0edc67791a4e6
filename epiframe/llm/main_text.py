"""Main text of web pages by a linear-chain conditional random field.

A page is read as its leaf blocks: runs of text between block-level tags. Each
block is main text or not, judged by the tags, class names and ids around it,
by its length, links and closing mark, and by the judgement of the block
before it. The field is trained on labelled page layouts and decoded by the
Viterbi algorithm.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from epiframe.llm.frames import map_texts, read_table

SKIPPED = frozenset("script style noscript template head svg iframe object select textarea button".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr br img input".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Labelled pages, a line each: blocks of the page from top to bottom, with the
# tags, classes (.) and ids (#) around them, the kind of text (link, short,
# long) and the label after the colon (1: main text).
LAYOUTS = """
nav>ul>li link:0 | nav>ul>li link:0 | div.ad long:0 | div.ad short:0 | article>h1 short:1 | article>p long:1 | article>p short:1 | article>p long:1 | footer short:0
header.site-header>p short:0 | nav>a link:0 | main>article>header>h1 short:1 | main>article>p long:1 | main>article>h2 short:1 | main>article>p long:1 | main>article>ul>li short:1 | main>article>section.comments>h3 short:0 | main>article>section.comments>p long:0 | main>article>section.comments>p short:0 | footer>p long:0
div#header short:0 | div.menu>ul>li link:0 | div#content>h1 short:1 | div#content>p long:1 | div#content>p long:1 | div#content>blockquote>p long:1 | div.sidebar>h3 short:0 | div.sidebar>p long:0 | div.sidebar>ul>li link:0 | div#footer short:0
div.cookie-notice>p long:0 | div.banner short:0 | div.post>div.entry-content>p long:1 | div.post>div.entry-content>p short:1 | div.post>div.share link:0 | div#comments>div.comment>p long:0 | div#comments>div.comment>p short:0 | form>p short:0
header>h1 short:0 | nav>ul>li link:0 | aside>p long:0 | main>h1 short:1 | main>p long:1 | main>table>tr>td short:1 | main>pre long:1 | main>div.advert>p long:0 | main>p long:1 | aside.related>ul>li link:0 | form.newsletter>p long:0 | footer>ul>li link:0
div.notice>p long:0 | div.article-body>h2 short:1 | div.article-body>p long:1 | div.article-body>aside>p short:0 | div.article-body>p long:1 | div.promo>p long:0 | div.comments-area>ol>li>p long:0 | div.copyright short:0
section.breadcrumb link:0 | article.story>h1 short:1 | article.story>p long:1 | article.story>div.ads short:0 | article.story>figure>figcaption short:1 | article.story>p short:1 | article.story>form>p short:0 | article.story>footer short:0 | article.story>nav>a link:0
p long:1 | p long:1 | p short:1 | h2 short:1 | p long:1 | footer long:0
h1 short:1 | div>p long:1 | div>p short:1 | div.text>p long:1 | div.popup>p long:0 | div.subscribe>p short:0 | div.navigation link:0
article>h1 short:1 | article>p long:1 | article>p long:1 | div.sponsored>p long:0 | div.sponsor short:0 | ol.commentlist>li>p long:0 | ol.commentlist>li short:0 | div.gdpr-consent>p long:0
div.consent short:0 | main>p long:1 | main>div.advertisement>p long:0 | main>p short:1 | main>div.promoted short:0 | div#disqus_thread>p long:0 | div.disqus>p short:0 | div.privacy>p long:0
div.gdpr short:0 | div.post>p long:1 | div.post>p short:1 | div.post>p long:1 | section.responses>p long:0 | section.responses>h3 short:0 | div.replies>p long:0 | div.discussion>p long:0 | div.advertising>p short:0
body>nav>a link:0 | body>div.cookies short:0 | body>article>h1 short:1 | body>article>p long:1 | body>article>div.comment-list>div.reply short:0 | body>aside.widget>p long:0 | body>footer.page-footer>p short:0
"""


class Block(NamedTuple):
    around: tuple[str, ...]  # features of the enclosing tags
    text: str
    linked: int  # characters in links


class _Reader(HTMLParser):
    """Collects the leaf blocks of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.skipping = self.in_link = 0

    def finish_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(tuple(f for _, own in self.open for f in own), text, self.linked))
        self.parts, self.linked = [], 0

    def leave_head(self) -> None:
        if self.open and self.open[-1][0] == "head":  # its end tag may be left out
            self.handle_endtag("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.leave_head()
        if tag in SKIPPED:
            self.finish_block()
            self.open.append((tag, ()))
            self.skipping += 1
        elif tag in INLINE:
            self.in_link += tag == "a"
            if tag == "br":
                self.parts.append(" ")
        else:
            self.finish_block()
            if self.open and self.open[-1][0] == "p" or tag in ("li", "td", "tr") and self.open and self.open[-1][0] == tag:
                self.open.pop()  # its end tag may be left out
            if tag not in VOID:
                names = [v for k, v in attrs if k in ("class", "id", "role") and v]
                words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", " ".join(names)).lower()) if names else []
                self.open.append((tag, (tag, *("." + w.removesuffix("s") for w in words))))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link -= tag == "a" and self.in_link > 0
            return
        self.finish_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self.skipping -= sum(name in SKIPPED for name, _ in self.open[k:])
                del self.open[k:]
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.leave_head()
        if not self.skipping:
            self.parts.append(data)
            self.linked += len(data) * (self.in_link > 0)


def leaf_blocks(html: str) -> list[Block]:
    """Text blocks of a page in order, with references decoded and white space joined."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.finish_block()
    return reader.blocks


def _features(around: tuple[str, ...], long: bool, linked: bool) -> list[str]:
    return ["bias", "long" if long else "short", *(["link"] if linked else []), *dict.fromkeys(around),
            *(["last " + around[-1]] if around else [])]


class TextField(NamedTuple):
    """Weight of each feature for main text, and of keeping the last label."""

    weights: dict[str, float]
    keep: float


def _read_layouts(layouts: str) -> list[list[tuple[list[str], int]]]:
    pages = []
    for line in layouts.strip().splitlines():
        page = []
        for block in line.split("|"):
            path, kind = block.split()
            kind, label = kind.split(":")
            around = tuple(w if k == 0 and w else "." + w.removesuffix("s") for step in path.split(">")
                           for k, w in enumerate(re.split("[.#-]", step)) if w)
            page.append((_features(around, kind == "long", kind == "link"), int(label)))
        pages.append(page)
    return pages


def train(layouts: str = LAYOUTS, passes: int = 400, rate: float = 0.3, shrink: float = 0.002) -> TextField:
    """Fit the field by gradient ascent on the labels' likelihood."""
    pages = _read_layouts(layouts)
    names = sorted({f for page in pages for fs, _ in page for f in fs})
    number = {f: k for k, f in enumerate(names)}
    weights, keep = np.zeros(len(names)), 0.0
    coded = [(np.array([[f in fs for f in names] for fs, _ in page], float), np.array([y for _, y in page]))
             for page in pages]
    for _ in range(passes):
        push, push_keep = -shrink * len(pages) * weights, -shrink * len(pages) * keep
        for x, y in coded:
            node = np.stack([np.zeros(len(x)), x @ weights], axis=1)
            step = np.array([[keep, 0.0], [0.0, keep]])
            ahead, behind = node.copy(), np.zeros_like(node)
            for i in range(1, len(x)):
                ahead[i] += np.logaddexp.reduce(ahead[i - 1][:, None] + step, axis=0)
            for i in range(len(x) - 2, -1, -1):
                behind[i] = np.logaddexp.reduce(step + node[i + 1] + behind[i + 1], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            push += x.T @ (y - np.exp(ahead[:, 1] + behind[:, 1] - total))
            both = np.exp(ahead[:-1, :, None] + step + (node + behind)[1:, None, :] - total)
            push_keep += (y[1:] == y[:-1]).sum() - both[:, 0, 0].sum() - both[:, 1, 1].sum()
        weights, keep = weights + rate * push / len(pages), keep + rate * push_keep / len(pages)
    return TextField({f: float(weights[k]) for f, k in number.items()}, float(keep))


def main_text(field: TextField, html: str | None) -> str:
    """Main text of one page: its blocks joined by an empty line."""
    blocks = leaf_blocks(html or "")
    scores = [_block_score(field, b) for b in blocks]
    no, yes, came = 0.0, 0.0, []
    for score in scores:  # Viterbi: best score of either label, and where it came from
        came.append((yes > no + field.keep, yes + field.keep >= no))
        no, yes = max(no + field.keep, yes), max(no, yes + field.keep) + score
    label, chosen = yes > no, []
    for block, back in zip(reversed(blocks), reversed(came), strict=True):
        if label:
            chosen.append(block.text)
        label = back[label]
    return "\n\n".join(reversed(chosen))


def _block_score(field: TextField, block: Block) -> float:
    names = _features(block.around, len(block.text) >= 60, 2 * block.linked > len(block.text))
    return sum(field.weights.get(name, 0.0) for name in names)


def extract(df: DataFrame, keep: list[str], html: str = "html", field: TextField | None = None) -> DataFrame:
    """Columns `keep`, text (main text, empty if none) and n_chars, its code points."""
    field = field or train()

    def compute(pages: pa.Array) -> list[pa.Array]:
        texts = [main_text(field, page) for page in pages.to_pylist()]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return map_texts(df, html, keep, "text string, n_chars long", compute)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract(read_table(spark, tables_dir, "pages"), ["page_id", "url"])
