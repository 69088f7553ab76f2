"""HTML extraction: the main text of web pages from flat text blocks.

Markup is cut into blocks of running text. A block is described by its number of words and its
share of linked words, by those of its two neighbours, and by where it stands; a decision tree,
grown from a small labelled table, tells article text from the rest of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.tables import read_input

#: Elements whose content is never page text.
RAW = "script|style|noscript|template|textarea|select|title|svg|iframe|object|canvas"
#: Elements that stand within a line of text, and so do not end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold page furniture.
FURNITURE = frozenset("nav footer aside form menu dialog button head".split())
#: Words that name furniture in a class, an id or a role, and words that only say where or in what
#: shape it stands. A name is one of furniture if it has a word of the first kind and no other words
#: than these, so ``share-buttons`` is one, and ``share-price`` is not.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer login "
    "masthead menu modal nav navbar navigation newsletter notice popup promo promos promotion related respond share sharing sidebar social "
    "sponsor sponsored sponsors subscribe toolbar widget widgets".split()
)
PLACE_WORDS = frozenset(
    "area articles bar block bottom box button buttons col column container content footer form global group header icon icons inner item items "
    "left link links list main message middle mobile outer overlay page panel posts primary reader readers right row secondary section site slot "
    "small stories text thread top unit user wrap wrapper".split()
)
#: Names of readers' comments, which may well be longer than the article.
COMMENT_WORDS = frozenset("comment comments disqus respond".split())
#: A sentence that asks readers to accept cookies, in the languages of the pages.
COOKIE_NOTICE = re.compile(r"\bcookies?\b.*\b(?:accept\w*|agree|consent|akzeptier\w*|zustimm\w*|einverstanden|aceptar?|acepta[sn]?|acepto|accord|acceptez)\b|\b(?:use[sd]?|using|verwende[tn]?|nutz(?:en|t)|utilis(?:e|ons|ant)|utiliza(?:mos)?|usamos)\b.{0,30}\bcookies?\b", re.IGNORECASE | re.DOTALL)
NOTICE_WORDS = 60
ARTICLE = frozenset(["article", "main"])
#: Elements for the lines of a text, unlike those of lists and tables.
LINES = frozenset("h1 h2 h3 h4 h5 h6 p blockquote".split())
#: Number of features that tell of a block's own words and links.
TEXT_FEATURES = 2

#: What stands in a tag after its name. Quotes count only after an equals sign, and a tag that is
#: not closed ends where the next one begins, so that broken markup is read only once.
_ATTRIBUTES = r"(?:[^<>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"
_TOKENS = re.compile(rf"<!--.*?(?:-->|$)|<({RAW})\b{_ATTRIBUTES}(?:>.*?(?:</\1\s*>|$)|(?=<)|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][\w:-]*+)({_ATTRIBUTES})(?:>|(?=<)|$)", re.DOTALL | re.IGNORECASE)
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)

#: Labelled blocks: words, share of linked words, the same of the block before and after,
#: 1 in page furniture, 1 outside the page's article element; then 1 for article text.
_EXAMPLES = np.array([
    [6, 1.00, 0, 0.00, 1, 1.00, 1, 1, 0], [1, 1.00, 1, 1.00, 1, 1.00, 1, 1, 0], [1, 1.00, 1, 1.00, 9, 0.00, 1, 1, 0],
    [9, 0.00, 1, 1.00, 8, 0.00, 1, 1, 0], [40, 0.00, 1, 1.00, 8, 0.00, 1, 1, 0], [14, 0.10, 90, 0.00, 0, 0.00, 1, 1, 0],
    [25, 0.00, 60, 0.00, 5, 0.20, 1, 0, 0], [60, 0.02, 80, 0.00, 40, 0.00, 1, 0, 0], [12, 0.00, 70, 0.00, 55, 0.00, 1, 0, 0],
    [3, 0.00, 45, 0.00, 30, 0.00, 1, 0, 0], [30, 0.00, 12, 0.00, 90, 0.00, 0, 1, 0], [8, 0.00, 1, 1.00, 9, 0.00, 0, 1, 0],
    [5, 0.20, 120, 0.00, 0, 0.00, 0, 1, 0], [70, 0.00, 3, 0.30, 60, 0.00, 0, 1, 0], [2, 1.00, 2, 1.00, 2, 1.00, 0, 0, 0],
    [4, 1.00, 60, 0.05, 3, 1.00, 0, 0, 0], [9, 0.90, 8, 0.90, 7, 1.00, 0, 0, 0], [12, 0.80, 90, 0.00, 9, 0.90, 0, 0, 0],
    [4, 0.00, 2, 1.00, 3, 1.00, 0, 0, 0], [7, 0.10, 4, 1.00, 5, 0.90, 0, 0, 0], [3, 0.00, 5, 1.00, 2, 1.00, 0, 0, 0],
    [2, 1.00, 2, 1.00, 40, 0.00, 0, 0, 0], [1, 1.00, 3, 1.00, 8, 0.00, 0, 0, 0], [5, 1.00, 50, 0.00, 60, 0.00, 0, 0, 0],
    [2, 0.00, 1, 1.00, 40, 0.00, 0, 0, 1], [3, 0.00, 2, 1.00, 9, 0.00, 0, 0, 1], [5, 0.00, 1, 1.00, 25, 0.05, 0, 0, 1],
    [30, 0.00, 45, 0.00, 2, 1.00, 0, 0, 1], [6, 0.20, 3, 0.00, 1, 1.00, 0, 0, 1], [80, 0.02, 2, 1.00, 3, 1.00, 0, 0, 1],
    [9, 0.00, 8, 0.00, 45, 0.00, 0, 0, 1], [8, 0.00, 9, 0.00, 12, 0.00, 0, 0, 1], [2, 0.00, 80, 0.00, 60, 0.00, 0, 0, 1],
    [1, 0.00, 12, 0.00, 3, 0.00, 0, 0, 1], [5, 0.00, 30, 0.00, 10, 0.10, 0, 0, 1], [45, 0.00, 9, 0.00, 80, 0.00, 0, 0, 1],
    [90, 0.05, 45, 0.00, 70, 0.02, 0, 0, 1], [120, 0.10, 90, 0.00, 14, 0.10, 0, 0, 1], [35, 0.30, 60, 0.00, 50, 0.10, 0, 0, 1],
    [20, 0.40, 75, 0.00, 40, 0.00, 0, 0, 1], [6, 0.00, 1, 1.00, 60, 0.00, 0, 0, 1], [15, 0.00, 0, 0.00, 0, 0.00, 0, 0, 1],
])
#: First and last lines of an article, beside the links around it.
_EDGE_LINES = np.array([
    [7, 0.00, 30, 0.00, 2, 1.00, 0, 0, 1], [3, 0.00, 60, 0.00, 1, 1.00, 0, 0, 1], [21, 0.00, 9, 0.00, 4, 1.00, 0, 0, 1],
    [12, 0.10, 45, 0.05, 3, 1.00, 0, 0, 1], [7, 0.00, 0, 0.00, 2, 1.00, 0, 0, 1], [15, 0.00, 0, 0.00, 3, 1.00, 0, 0, 1],
    [36, 0.00, 2, 1.00, 3, 1.00, 0, 0, 1], [25, 0.00, 1, 1.00, 2, 1.00, 0, 0, 1], [36, 0.00, 6, 1.00, 0, 0.00, 0, 0, 1], [40, 0.05, 4, 1.00, 7, 1.00, 0, 0, 1],
    [3, 0.00, 2, 1.00, 4, 0.00, 0, 0, 1], [2, 0.00, 1, 1.00, 3, 0.00, 0, 0, 1], [6, 0.00, 4, 1.00, 6, 0.05, 0, 0, 1],
])
#: The same for headings and paragraphs that are links: those of an article, and those in lists of other pages.
_LINKED_LINES = np.array([
    [5, 1.00, 50, 0.00, 60, 0.00, 0, 0, 1], [3, 1.00, 80, 0.02, 30, 0.00, 0, 0, 1], [8, 0.90, 12, 0.00, 45, 0.00, 0, 0, 1],
    [1, 1.00, 9, 0.00, 12, 0.00, 0, 0, 1], [6, 1.00, 1, 1.00, 40, 0.00, 0, 0, 1], [2, 1.00, 0, 0.00, 8, 0.00, 0, 0, 1],
    [5, 1.00, 6, 1.00, 5, 1.00, 0, 0, 0], [6, 1.00, 70, 0.00, 4, 1.00, 0, 0, 0], [9, 1.00, 2, 1.00, 7, 0.90, 0, 0, 0],
])


def labelled_blocks() -> np.ndarray:
    """The examples, with 1 for a linked heading or paragraph before the label, and each article text among
    them again where it would not be one: in page furniture, and outside the article element."""
    rows = np.concatenate([np.insert(np.concatenate([_EXAMPLES, _EDGE_LINES]), 8, 0, axis=1), np.insert(_LINKED_LINES, 8, 1, axis=1)])
    article = rows[rows[:, -1] == 1]
    return np.concatenate([rows, article + [0, 0, 0, 0, 0, 0, 1, 0, 0, -1], article + [0, 0, 0, 0, 0, 0, 0, 1, 0, -1]])


@dataclass
class Block:
    text: str
    words: int
    linked: float
    furniture: bool
    in_article: bool
    linked_line: bool


def names_furniture(value: str) -> list[str]:
    """The names of a class, id or role value that call an element page furniture; an empty one for
    readers' comments."""
    found = []
    for name in value.split():
        words = set(re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name))
        words = {w.lower() for w in words}
        if words & FURNITURE_WORDS and words <= FURNITURE_WORDS | PLACE_WORDS:
            found.append("" if words & COMMENT_WORDS else name.lower())
    return found


def grow_tree(rows: np.ndarray, features: int = TEXT_FEATURES) -> tuple | bool:
    """A tree of (feature, limit, at most, above) with the least Gini impurity at each split;
    a leaf says whether most of its rows are article text. The first split looks at the first
    ``features`` only, which are those of its own words and links."""
    labels = rows[:, -1] == 1
    if labels.all() or not labels.any():
        return bool(labels.any())
    best = None
    for feature in range(features):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, float(limit), low)
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, limit, low = best
    return feature, limit, *(grow_tree(rows[part], rows.shape[1] - 1) for part in (low, ~low))


def _mark_furniture(blocks: list[Block], marks: list[tuple[str, ...]], ranks: list[int]) -> None:
    """Set ``furniture`` of the blocks. ``marks`` are the names that call a block furniture; an empty
    one always holds. A name that most of the page's own text bears, as a layout's wrapper does, says
    nothing. That text is in the elements of the highest rank, without its links."""
    held = Counter()
    total = 0.0
    top = max((rank for names, rank in zip(marks, ranks) if "" not in names), default=0)
    for block, names, rank in zip(blocks, marks, ranks):
        if rank == top and "" not in names:
            unlinked = block.words * (1 - block.linked)
            total += unlinked
            for name in set(names):
                held[name] += unlinked
    telling = {name for names in marks for name in names if not name or 2 * held[name] <= total}
    for block, names in zip(blocks, marks):
        block.furniture = not telling.isdisjoint(names)


def text_blocks(page: str) -> tuple[list[Block], bool]:
    """The page's blocks in order, and whether it has an article element."""
    blocks: list[Block] = []
    pieces: list[str] = []
    linked: list[str] = []
    open_elements: list[tuple[str, int]] = []
    open_marks: list[str] = []
    marks: list[tuple[str, ...]] = []
    ranks: list[int] = []
    depth = Counter()
    has_article = False
    at = 0

    def close_block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            words = text.count(" ") + 1
            links = len(unescape("".join(linked)).split())
            blocks.append(Block(text, words, min(links / words, 1.0), False, depth["article"] + depth["main"] > 0, 2 * links > words and any(depth[x] for x in LINES) and not depth["li"]))
            notice = words <= NOTICE_WORDS and not depth["article"] and COOKIE_NOTICE.search(text)
            marks.append((*open_marks, "") if notice else tuple(open_marks))
            ranks.append(2 if depth["article"] else int(depth["main"] > 0))
        pieces.clear()
        linked.clear()

    def close_element(name: str) -> None:
        last = ""
        while last != name:
            last, named = open_elements.pop()
            depth[last] -= 1
            del open_marks[len(open_marks) - named :]

    def add(text: str) -> None:
        pieces.append(text)
        if depth["a"]:
            linked.append(text)

    for token in _TOKENS.finditer(page):
        if token.start() > at:
            add(page[at : token.start()])
        at = token.end()
        name = token[3]
        if name is None:
            continue
        name = name.lower()
        if name not in INLINE:
            close_block()
        elif name == "br":
            add(" ")
        if name in VOID:
            continue
        if not token[2]:
            if depth["head"]:
                # Its end tag may be missing; what may stand in a head never gets here.
                close_element("head")
            names = []
            if name in FURNITURE and name != "form" or (name == "header" and not depth["article"] + depth["main"]):
                names.append("")
            elif name == "form":
                names.append("<form>")
            if token[4] and name not in ARTICLE and name not in ("html", "body"):
                for value in _NAMED.findall(token[4]):
                    names += names_furniture(value.strip("\"'"))
            open_elements.append((name, len(names)))
            open_marks += names
            depth[name] += 1
            has_article |= name in ARTICLE
        elif depth[name]:
            close_element(name)
    add(page[at:])
    close_block()
    _mark_furniture(blocks, marks, ranks)
    return blocks, has_article


def main_text(page: str, tree: tuple | bool) -> str:
    """The blocks that the tree takes for article text, in page order, one a line."""
    blocks, has_article = text_blocks(page)
    edge = Block("", 0, 0.0, False, False, False)
    kept = []
    for before, block, after in zip([edge, *blocks], blocks, [*blocks[1:], edge]):
        row = (block.words, block.linked, before.words, before.linked, after.words, after.linked, block.furniture, has_article and not block.in_article, block.linked_line)
        node = tree
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node:
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, html_col: str = "html", result: str = "text") -> DataFrame:
    """``pages`` with the column ``html_col`` replaced by ``result``, the page's main text.

    Character references are decoded and white space inside a block becomes one space. A null
    or empty page, and one without article text, gives an empty text. Broken markup is read as
    far as it goes. Other columns pass through; one named ``result`` is replaced.
    """
    tree = grow_tree(labelled_blocks())
    others = [c for c in pages.columns if c not in (html_col, result)]
    chosen = pages.select(*others, F.col(html_col).cast("string").alias(result))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", tree) for page in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=batch.schema.names)

    return chosen.mapInArrow(run, chosen.schema)


def html_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its main text and the number of characters in it."""
    pages = read_input(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
