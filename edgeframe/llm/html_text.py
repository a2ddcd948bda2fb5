"""Main text of web pages by a maximum-scoring run of words and tags.

A page is read as a sequence of words and tags.  Words score positive and tags
negative; words in menus, adverts and the like score negative too.  One linear scan finds
the contiguous run with the highest sum; its text, without any boxes of the negative
kind, is the article.  An advert or other box inside a box that holds an article
counts nothing, however long: its text goes, and the article goes on after it.

All scores are learned from pages that mark their article themselves (with
``article`` or ``main``).  They are logarithms of how much more often something is found inside
the article than outside: words of a box of some name, and tags of some kind.  Pages without
such marks are then read by the same scores.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.llm.texts import bounded_sample, slices, strings, with_columns
from edgeframe.tables import read_table

#: Comments, elements whose content is no text, declarations, and tags, with quoted attributes first.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*/>"
    r"|<(?P<hidden>script|style|noscript|template|svg|iframe|title|textarea|select)(?=[\s/>]).*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<(?P<end2>/?)(?P<tag2>[a-z][^\s/>]*)(?P<more2>[^>]*)>",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that do not end a block of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
#: Elements without content.
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
ARTICLE = frozenset(["article", "main"])
#: Elements that hold no article text whatever a sample of pages shows; a form may also wrap a whole page.
NEVER = frozenset("aside dialog footer form header menu nav".split())
NEVER_NAMED = re.compile(
    r"(?:^|[-_])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disclaimer|disqus|footer|header|menu|modal|nav\w*|"
    r"newsletter|notices?|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar)(?:$|[-_])",
    re.I,
)
#: Parts of names that say what else a page has, as in "content with-sidebar".
BESIDE = re.compile(r"(?:^|[-_])(?:has|no|not|with|without)[-_][^-_]+", re.I)
#: Score of a word in a box of the NEVER kinds, and limit of all learned scores.
MOST = 4.0
#: From this score on, about 20 words of articles to one other, a box holds articles.
HOLDS_ARTICLE = 3.0
#: Of a word that stands in no box known for anything.
WORD = 1.0
#: A tag's score lies between these, so that a block of a single word is still worth its two tags.
LEAST_TAG, TAG = -0.4, -0.2


class Box:
    """An open element: where it stands, and what its element and its classes, ids and roles say about it."""

    __slots__ = ("element", "parent", "keys", "wraps", "never", "in_article", "words", "holds", "score")

    def __init__(self, element: str, parent: "Box | None", names: list[str]):
        self.element, self.parent = element, parent
        self.keys = [element] if element in ARTICLE or element in NEVER else []
        self.wraps = self.holds = False
        self.words, self.score = 0, None
        named = [] if element in ("html", "body") else names
        self.keys += [f"{element}.{n}" for n in named]
        self.never = element in NEVER or any(NEVER_NAMED.search(BESIDE.sub("", n)) for n in named)
        self.in_article = not self.never and (element in ARTICLE or (parent is not None and parent.in_article))


def read_page(page: str) -> tuple[list[tuple[str, Box, str]], list[Box]]:
    """Every stretch of text with its innermost box and the tag that ends it, if any; and all boxes, outer ones first.

    A closing tag also closes what is still open inside, and the next block closes a paragraph.
    """
    box = Box("html", None, [])
    boxes, stretches, at, depth = [box], [], 0, defaultdict(int)

    for found in MARKUP.finditer(page):
        text, at = page[at : found.start()], found.end()
        tag = (found["tag"] or found["tag2"] or "").lower()
        stretches.append((text, box, tag))
        if not tag or tag in INLINE or tag in EMPTY:
            continue
        if found["end"] or found["end2"]:
            if depth[tag]:
                while True:
                    closed, box = box, box.parent
                    depth[closed.element] -= 1
                    if closed.element == tag:
                        break
            continue
        if box.element == "p" or (box.element == tag == "li"):
            depth[box.element] -= 1
            box = box.parent
        attributes = found["more"] or found["more2"] or ""
        box = Box(tag, box, [n for m in NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()])
        depth[tag] += 1
        boxes.append(box)
        if tag == "h1" or tag == "main" or tag == "article":
            outer = box.parent
            while outer is not None and not outer.wraps:
                outer.wraps, outer = True, outer.parent
    stretches.append((page[at:], box, ""))
    return stretches, boxes


def count_marks(pages: Iterable[str]) -> dict[str, tuple[int, int]]:
    """For every name of a box its words, and for every ``<tag`` its number, inside articles and outside, of pages that mark theirs."""
    counts: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for page in pages:
        stretches, boxes = read_page(page)
        if not any(b.element in ARTICLE for b in boxes):
            continue
        for text, box, tag in stretches:
            box.words += len(text.split())
            if tag:
                counts[f"<{tag}"][not box.in_article] += 1
        inside = {id(b): b.words if b.in_article else 0 for b in boxes}
        for box in reversed(boxes):
            for key in box.keys:
                counts[key][0] += inside[id(box)]
                counts[key][1] += box.words - inside[id(box)]
            if box.parent is not None:
                box.parent.words += box.words
                inside[id(box.parent)] += inside[id(box)]
    return {k: tuple(v) for k, v in counts.items()}


def weigh(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """The score of everything counted: how much more often it is found inside articles, as a logarithm."""
    return {k: max(-MOST, min(MOST, math.log((inside + 1) / (outside + 1)))) for k, (inside, outside) in counts.items()}


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Scores of boxes and tags from pages that mark their article."""
    return weigh(count_marks(pages))


def _score_boxes(boxes: list[Box], weights: dict[str, float]) -> None:
    """The score of a word in each box: 0 for a box to leave out inside one that holds an article."""
    for box in boxes:
        outer = box.parent
        if outer is None:
            box.score = WORD
            continue
        own = [weights.get(k, 0.0) for k in box.keys]
        wrapper = box.element == "form" and box.wraps
        if outer.score <= 0:
            box.score = outer.score
        elif (box.never and not wrapper) or (min(own, default=0.0) < -1 and not wrapper):
            box.score = 0.0 if outer.holds else min([-WORD, *own])
        else:
            box.holds = outer.holds or box.element in ARTICLE or max(own, default=0.0) >= HOLDS_ARTICLE
            box.score = max([outer.score, *own])


def best_run(scores: list[float]) -> tuple[int, int]:
    """Where the contiguous run with the highest sum begins and ends; the first of equals, empty if no sum is above 0."""
    best, found, total, begin = 0.0, (0, 0), 0.0, 0
    for k, score in enumerate(scores):
        if total <= 0:
            total, begin = 0.0, k
        total += score
        if total > best:
            best, found = total, (begin, k + 1)
    return found


def main_text(page: str, weights: dict[str, float]) -> str:
    """The article's blocks, one a line, with character references decoded and white space made single spaces."""
    stretches, boxes = read_page(page)
    _score_boxes(boxes, weights)
    blocks, scores = [], []  # a block ends at every tag that is not inline
    parts: list[str] = []
    tags = 0.0
    for text, box, tag in [*stretches, ("", boxes[0], "html")]:
        if text:
            parts.append(text)
            weight = box.score
        if tag:
            tags += max(LEAST_TAG, min(TAG, weights.get(f"<{tag}", TAG)))
        if tag == "br":
            parts.append(" ")
        elif tag and tag not in INLINE:
            joined = " ".join(html.unescape("".join(parts)).split()) if parts else ""
            weight = weight if joined else box.score
            scores.append(weight * (joined.count(" ") + 1 if joined else 0) + tags if weight else 0.0)
            blocks.append(joined if weight > 0 else "")
            parts, tags = [], 0.0
    return "\n".join(text for text in blocks[slice(*best_run(scores))] if text)


def extract_texts(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """(page_id, url, text, n_chars), one row per row of ``pages``.

    Reads only ``page_id``, ``url`` and ``html``.  A page that is null, empty or
    without an article has an empty text.  Of equally good runs the first counts.
    Repeated rows are read each; an empty table gives no rows.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(p, weights) for p in strings(batch, "html")]
            lengths = pa.array([len(t) for t in texts], pa.int64())
            yield with_columns(batch, ["page_id", "url"], text=pa.array(texts, pa.string()), n_chars=lengths)

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    schema = f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long"
    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)


def train(pages: DataFrame, sample: int = 1000) -> dict[str, float]:
    """Scores from about ``sample`` pages that mark their article; tasks count, and only the counts reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            counts = count_marks(strings(batch, "html"))
            inside, outside = ([n[k] for n in counts.values()] for k in (0, 1))
            columns = [pa.array(list(counts), pa.string()), pa.array(inside, pa.int64()), pa.array(outside, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "inside", "outside"])

    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    counted = bounded_sample(marked, "page_id", sample).select("html").mapInArrow(count, "key string, inside long, outside long")
    sums = counted.groupBy("key").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    return weigh({r["key"]: (r["inside"], r["outside"]) for r in sums.collect()})


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page, with scores learned from pages that mark theirs."""
    pages = read_table(spark, tables_dir, "pages")
    return extract_texts(pages, train(pages))
