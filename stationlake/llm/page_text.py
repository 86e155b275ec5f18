"""Main text of web pages: flat text blocks judged by a decision tree.

A page is cut into the blocks of text between block-level tags.  Each block is
described by its own word count and link density, those of its neighbours, and
the elements around it.  A decision tree trained on the small labelled table
below tells article text from everything else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import tables

#: Elements whose text belongs to the surrounding block; every other tag ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter nobr output progress q rp "
    "rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold visible article text.
UNSEEN = frozenset(
    "script style template noscript svg math iframe object canvas select textarea button form head title".split()
)
RAW = frozenset("script style textarea title iframe noscript template".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be left out: the next one of their kind ends them.
OPEN_ENDED = frozenset("li dt dd tr td th option".split())
#: Elements that surround an article's text.
AROUND = frozenset("nav footer aside menu dialog".split())
ARTICLE = frozenset("article main".split())
#: Words in a class, id or role that mark menus, notices, adverts, comments and the like.
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|byline|comments?|consent|cookies?|copyright|disclaimer|disqus|"
    r"footer|gdpr|header|hidden|links|login|masthead|menu|meta|modal|nav\w*|newsletter|notice|overlay|pagination|pager|"
    r"popup|promo\w*|recommended|related|replies|reply|respond|search|share|sharing|sidebar|signup|skip|social|sponsor\w*|"
    r"subscribe|tags|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
#: Class names such as has-sidebar tell what a wrapper holds, not what it is.
_HOLDS = re.compile(r"(?:^|(?<=\s))(?:with|without|has|no|is)[_-]\S*", re.I)
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:\"[^\"]*(?:\"|$)|'[^']*(?:'|$))?)*)(?:>|$)", re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

FEATURES = ["words", "link_density", "words_before", "links_before", "words_after", "links_after", "in_aside", "in_article"]

#: Labelled blocks: the FEATURES of a block, and whether it is article text.
LABELLED_BLOCKS = [
    # paragraphs of articles, long and short, with and without an article element
    (58, 0.00, 44, 0.00, 61, 0.00, 0, 1, 1), (35, 0.06, 12, 0.00, 80, 0.03, 0, 1, 1), (3, 0.00, 40, 0.00, 52, 0.00, 0, 1, 1),
    (1, 0.00, 1, 0.00, 30, 0.00, 0, 1, 1), (1, 0.00, 25, 0.00, 0, 0.00, 0, 1, 1), (8, 0.00, 4, 0.00, 35, 0.00, 0, 1, 1),
    (90, 0.02, 60, 0.00, 75, 0.01, 0, 0, 1), (22, 0.00, 48, 0.00, 33, 0.00, 0, 0, 1), (4, 0.00, 55, 0.00, 47, 0.00, 0, 0, 1),
    (41, 0.10, 3, 1.00, 66, 0.00, 0, 0, 1), (16, 0.00, 90, 0.00, 4, 0.50, 0, 0, 1), (120, 0.00, 2, 1.00, 6, 0.40, 0, 0, 1),
    (12, 0.00, 1, 1.00, 20, 0.00, 0, 1, 1), (2, 0.00, 9, 0.00, 10, 0.20, 0, 1, 1), (5, 1.00, 60, 0.00, 44, 0.00, 0, 1, 1),
    (14, 0.20, 14, 0.10, 18, 0.00, 0, 0, 1), (6, 0.00, 1, 1.00, 70, 0.00, 0, 0, 1), (30, 0.00, 0, 0.00, 0, 0.00, 0, 0, 1),
    (2, 0.00, 3, 0.00, 2, 0.00, 0, 1, 1), (1, 1.00, 30, 0.00, 28, 0.00, 0, 1, 1), (11, 0.00, 11, 0.00, 12, 0.00, 0, 0, 1),
    # headings, captions and link-rich paragraphs of articles
    (2, 0.00, 1, 1.00, 4, 0.25, 0, 1, 1), (1, 0.00, 1, 1.00, 1, 1.00, 0, 1, 1), (3, 0.00, 2, 1.00, 1, 0.00, 0, 1, 1),
    (20, 0.90, 40, 0.00, 30, 0.00, 0, 1, 1), (1, 0.00, 30, 0.00, 1, 1.00, 0, 1, 1), (4, 0.00, 1, 1.00, 0, 0.00, 0, 1, 1),
    (6, 0.80, 5, 1.00, 7, 0.90, 0, 1, 1), (2, 1.00, 2, 1.00, 2, 1.00, 0, 1, 1),
    # menus and link lists, marked and unmarked
    (1, 1.00, 1, 1.00, 1, 1.00, 1, 0, 0), (2, 1.00, 1, 1.00, 2, 1.00, 1, 0, 0), (1, 1.00, 0, 0.00, 1, 1.00, 1, 0, 0),
    (1, 1.00, 1, 1.00, 1, 1.00, 0, 0, 0), (3, 1.00, 2, 1.00, 4, 1.00, 0, 0, 0), (2, 1.00, 0, 0.00, 2, 1.00, 0, 0, 0),
    (7, 0.90, 6, 1.00, 5, 1.00, 0, 0, 0), (1, 1.00, 1, 1.00, 40, 0.00, 0, 0, 0), (5, 0.80, 50, 0.00, 4, 1.00, 0, 0, 0),
    # adverts, notices, sidebars, footers and comments in marked elements, some inside the article
    (9, 0.00, 1, 1.00, 12, 0.00, 1, 0, 0), (8, 0.00, 2, 1.00, 60, 0.00, 1, 0, 0), (14, 0.10, 55, 0.00, 0, 0.00, 1, 0, 0),
    (40, 0.00, 38, 0.00, 45, 0.00, 1, 0, 0), (65, 0.02, 20, 0.00, 30, 0.00, 1, 1, 0), (10, 0.00, 50, 0.00, 48, 0.00, 1, 1, 0),
    (2, 0.00, 50, 0.00, 48, 0.00, 1, 1, 0), (25, 0.30, 10, 0.50, 12, 0.40, 1, 0, 0), (3, 1.00, 40, 0.00, 3, 1.00, 1, 1, 0),
    # short unmarked lines away from running text: copyright lines, dates, buttons
    (4, 0.00, 3, 1.00, 0, 0.00, 0, 0, 0), (5, 0.20, 2, 1.00, 0, 0.00, 0, 0, 0), (3, 0.00, 1, 1.00, 2, 1.00, 0, 0, 0),
    (6, 0.50, 4, 1.00, 3, 0.70, 0, 0, 0), (2, 0.00, 2, 0.50, 1, 1.00, 0, 0, 0), (4, 0.00, 0, 0.00, 1, 1.00, 0, 0, 0),
]


def train_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """Grow a decision tree by lowest Gini impurity: (feature, threshold, at most, above), or the verdict."""
    if labels.all() or not labels.any():
        return bool(labels[0])
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= threshold
            impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            best = min(best, (round(float(impurity), 9), feature, float(threshold)))
    impurity, feature, threshold = best
    if impurity == np.inf:
        return bool(labels.mean() >= 0.5)
    low = rows[:, feature] <= threshold
    return feature, threshold, train_tree(rows[low], labels[low]), train_tree(rows[~low], labels[~low])


def text_blocks(html: str) -> list[tuple[str, int, float, int, int]]:
    """Cut a page into blocks in page order: text, words, link density, in an aside, in an article.

    Unclosed and stray tags are tolerated: an end tag closes up to the nearest
    open element of its kind, and is passed over if there is none.
    """
    blocks: list[tuple[str, int, float, int, int]] = []
    parts: list[str] = []
    linked: list[str] = []
    stack: list[tuple[str, bool, bool, bool]] = []  # element, unseen, aside, article: each holds for all inside
    unseen = aside = article = False
    links = 0

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            in_links = len(unescape("".join(linked)).split())
            blocks.append((text, words, min(1.0, in_links / words), int(aside), int(article)))
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        if text and not unseen:
            parts.append(text)
            if links:
                linked.append(text + " ")

    at = 0
    while token := _TOKEN.search(html, at):
        add(html[at : token.start()])
        at = token.end()
        if not token[2]:
            continue
        name, closing = token[2].lower(), bool(token[1])
        if name == "a":
            links = 0 if closing else 1
        if name in INLINE:
            continue
        end_block()
        if closing:
            if any(name == element[0] for element in stack):
                while stack.pop()[0] != name:
                    pass
                _, unseen, aside, article = stack[-1] if stack else ("", False, False, False)
            links = 0
            continue
        if name in EMPTY:
            continue
        if name in RAW:
            close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = close.end() if close else len(html)
            continue
        if stack and (stack[-1][0] == "p" or (stack[-1][0] == name and name in OPEN_ENDED)):
            stack.pop()
            _, unseen, aside, article = stack[-1] if stack else ("", False, False, False)
        names = " ".join("".join(m) for m in _NAMES.findall(token[3])) if token[3] else ""
        names = _HOLDS.sub("", names)
        within_page = name not in ("html", "body", "article", "main")
        unseen = unseen or name in UNSEEN
        aside = (aside and name != "main") or name in AROUND or (name == "header" and not article) or bool(within_page and names and ASIDE_WORDS.search(names))
        article = article or name in ARTICLE
        stack.append((name, unseen, aside, article))
    add(html[at:])
    end_block()
    return blocks


def main_text(html: str, tree: tuple | bool) -> str:
    """The blocks that the tree takes for article text, joined by spaces."""
    blocks = text_blocks(html)
    sizes = [(0, 0.0), *((words, links) for _, words, links, _, _ in blocks), (0, 0.0)]
    kept = []
    for i, (text, words, links, aside, article) in enumerate(blocks):
        features = (words, links, *sizes[i], *sizes[i + 2], aside, article)
        node = tree
        while not isinstance(node, bool):
            node = node[2] if features[node[0]] <= node[1] else node[3]
        if node:
            kept.append(text)
    return " ".join(kept)


def extract_text(pages: DataFrame, labelled_blocks: list[tuple] = LABELLED_BLOCKS) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars, its code points.

    A null or empty page gives an empty text; repeated rows give repeated results.
    """
    table = np.array(labelled_blocks, float)
    tree = train_tree(table[:, :-1], table[:, -1] == 1)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                texts = pa.array([main_text(page.as_py() or "", tree) for page in part.column("html")], pa.string())
                lengths = pc.utf8_length(texts).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts, lengths], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_text(tables.read(spark, tables_dir, "pages"))
