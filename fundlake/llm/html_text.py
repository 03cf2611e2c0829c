"""Main text of web pages by minimum-cut labelling of their blocks.

A classifier gives every block of text a cost for being called boilerplate or
content.  Blocks next to each other, and blocks close in the document tree, pay
for different labels.  The cheapest labelling overall is a minimum cut, so a
short paragraph stays with its article and a wordy advert with its sidebar.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.min_cut import cheapest_labels

# Elements whose content is never text of the page.
SILENT = "script|style|noscript|template|iframe|object|svg|math|canvas|title|textarea|select|button|datalist|audio|video"
# Elements that do not end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements and parts of class, id and role names that tell where a page keeps what.
ASIDE = frozenset("nav header footer aside dialog menu".split())
MAIN = frozenset("article main".split())
ASIDE_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisement|adsense|banner|breadcrumbs?|comments?|cookies?|consent|copyright|disclaimer|disqus|"
    r"footer|header|legal|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|outbrain|pagination|popup|promo|"
    r"recommended|related|replies|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|taboola|teaser|toolbar|widget)(?![a-z])"
)
# Names that say what a page's layout has beside the element, not what the element is.
LAYOUT_NAMES = re.compile(r"(?<!\S)(?:has|with|without|no|show|hide)[-_ ]\S+")
MAIN_NAMES = re.compile(r"(?<![a-z])(?:article|content|entry|main|post|story|text)(?![a-z])")

# Log-odds that a block's place in the page adds to its text's own.
IN_ASIDE, IN_MAIN, BESIDE_MAIN = -9.0, 5.0, -4.0
# An element that only its names call an aside may wrap the whole page, and so may a form.
NAMED_ASIDE, IN_FORM = -8.0, -1.5
# Characters of a sentence, outside links, from which a block is running text.
RUNNING_CHARS = 80
# Cost of different labels for neighbours, and for the next block of the same parent, before distance.
NEXT_COST, SIBLING_COST = 1.5, 1.0

# Pages used to train the classifier, and the longest of them in characters.
FIT_ROWS = 1_000
FIT_CHARS = 50_000
FEATURES = ("one", "characters, log", "share in links", "sentence ends", "signs and digits", "heading")
# Weights that training starts from and is drawn to; they stand alone where no page tells its main part.
START_WEIGHTS = np.array([-2.0, 0.5, -4.0, 1.0, -1.0, 1.0])

_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<silent>{SILENT})(?=[\s/>]).*?(?:</(?P=silent)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)/?(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|<[a-z][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_SIGN = re.compile(r"[\d_]|[^\w .,]")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


@dataclass
class Block:
    """A run of text without a block element's edge inside it."""

    text: str
    linked: int
    heading: bool
    place: float
    parents: tuple[int, ...]


def _place(name: str, rest: str, above: float) -> float:
    """Evidence of an element's kind and names; what lies inside an aside stays there, but for a ``main`` in a named one."""
    if above == IN_ASIDE or name in ASIDE:
        return IN_ASIDE
    if above == NAMED_ASIDE and name != "main":
        return above
    names = " ".join(_CAMEL.sub("-", a or b or c).lower() for a, b, c in _NAMES.findall(rest)) if "=" in rest else ""
    names = LAYOUT_NAMES.sub("", names)
    if names and ASIDE_NAMES.search(names) and name not in ("body", "html", "article", "main"):
        return NAMED_ASIDE
    if name == "form":
        return IN_FORM
    return IN_MAIN if name in MAIN or names and MAIN_NAMES.search(names) else above


def blocks_of(page: str) -> list[Block]:
    """Blocks of a page in order; broken and cut-off mark-up ends where the page does."""
    blocks: list[Block] = []
    # name, number, evidence of the open elements
    path: list[tuple[str, int, float]] = [("", 0, 0.0)]
    depth_of: dict[str, int] = {}
    parts: list[str] = []
    linked, number, last = 0, 0, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            heading = any(name in ("h1", "h2", "h3", "h4", "h5", "h6") for name, _, _ in path[-3:])
            # the nearest ten parents tell how far apart two blocks are
            parents = tuple(at for name, at, _ in path[-10:] if name not in INLINE)
            blocks.append(Block(text, min(linked, len(text)), heading, path[-1][2], parents))
        linked = 0

    def pop(name: str) -> None:
        while len(path) > 1:
            gone = path.pop()[0]
            depth_of[gone] -= 1
            if gone == name:
                return

    for tag in _TAG.finditer(page):
        if tag.start() > last:
            text = page[last : tag.start()]
            parts.append(text)
            if depth_of.get("a"):
                linked += len(text.strip())
        last = tag.end()
        name = tag["name"]
        if not name:
            continue
        name = name.lower()
        if name in INLINE:
            if name in ("br", "img", "wbr"):
                parts.append(" " if name == "br" else "")
            elif name == "a":
                if depth_of.get("a"):
                    pop("a")
                if not tag["end"]:
                    number += 1
                    path.append((name, number, path[-1][2]))
                    depth_of["a"] = depth_of.get("a", 0) + 1
            continue
        close_block()
        if tag["end"]:
            if depth_of.get(name):
                pop(name)
        elif name not in VOID:
            # a new paragraph or list item ends the one before it
            if depth_of.get("p") and path[-1][0] == "p" or name in ("li", "tr", "td", "dt", "dd") and path[-1][0] == name:
                pop(path[-1][0])
            number += 1
            path.append((name, number, _place(name, tag["rest"], path[-1][2])))
            depth_of[name] = depth_of.get(name, 0) + 1
    parts.append(page[last:])
    close_block()
    return blocks


def features(blocks: list[Block]) -> np.ndarray:
    """``FEATURES`` of every block, from its text alone."""
    rows = []
    for block in blocks:
        size = len(block.text)
        ends = sum(map(block.text.count, ".!?。")) > 0
        signs = len(_SIGN.findall(block.text)) / size
        rows.append((1.0, np.log1p(size), block.linked / size, float(ends), signs, float(block.heading)))
    return np.array(rows).reshape(-1, len(FEATURES))


def _running(block: Block) -> bool:
    return len(block.text) - block.linked >= RUNNING_CHARS and any(end in block.text for end in ".!?。")


def main_blocks(blocks: list[Block], weights: np.ndarray) -> list[bool]:
    """True for the blocks on the content side of the minimum cut."""
    has_main = any(block.place > 0 for block in blocks)
    beside = BESIDE_MAIN if has_main else 0.0
    # where all running text lies in named asides or forms, they wrap the page and say nothing about its parts
    wrapped = not any(block.place in (0.0, IN_MAIN) and _running(block) for block in blocks)
    wrappers = (NAMED_ASIDE, IN_FORM) if wrapped else ()
    place = [0.0 if block.place in wrappers and _running(block) else block.place or beside for block in blocks]
    # text speaks with a limited voice: no block is long enough to leave its place on its own
    gains = (np.clip(features(blocks) @ weights, -3, 3) + place).tolist()
    ties, latest = [], {}
    for i, block in enumerate(blocks):
        if i:
            before = blocks[i - 1].parents
            shared = len(set(before) & set(block.parents))
            ties.append((i - 1, i, NEXT_COST / (1 + len(before) + len(block.parents) - 2 * shared)))
        # text directly in an element is its own parent's child; a paragraph is the child of what holds it
        parent = block.parents[-2] if len(block.parents) > 1 else block.parents[-1]
        if parent in latest and latest[parent] != i - 1:
            ties.append((latest[parent], i, SIBLING_COST))
        latest[parent] = i
    return cheapest_labels(gains, ties)


def main_text(page: str | None, weights: np.ndarray = START_WEIGHTS) -> str:
    """The main text of one page: its content blocks, with an empty line between them."""
    blocks = blocks_of(page or "")
    return "\n\n".join(block.text for block, main in zip(blocks, main_blocks(blocks, weights)) if main) if blocks else ""


def fit_weights(pages: list[str], rounds: int = 200, rate: float = 0.5, decay: float = 0.01) -> np.ndarray:
    """Logistic weights of ``FEATURES``, learnt from pages that name their main part and their asides."""
    blocks = [block for page in pages for block in blocks_of(page) if block.place not in (0.0, IN_FORM)]
    if not blocks:
        return START_WEIGHTS
    x, y = features(blocks), np.array([block.place > 0 for block in blocks], float)
    weights, seen = START_WEIGHTS.copy(), np.full(len(FEATURES), 1e-8)
    for _ in range(rounds):
        miss = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - y
        slope = x.T @ miss / len(y) + decay * (weights - START_WEIGHTS)
        seen += slope**2
        weights = weights - rate * slope / np.sqrt(seen)
    return weights


def extract_main_text(pages: DataFrame, rows: int = FIT_ROWS, chars: int = FIT_CHARS) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    The classifier is trained on at most ``rows`` pages of at most ``chars``
    characters, chosen by a hash of ``page_id``; every page is then read whole.
    Null and empty pages, and pages without content, have an empty text;
    repeated rows stay; an empty table gives no rows; other columns are ignored.
    """
    rows_in = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    short = rows_in.where(F.length("html") <= chars)
    chosen = short.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(rows).distinct()
    sample = short.join(F.broadcast(chosen), "page_id").select("html").limit(rows).toArrow()
    weights = fit_weights(sample["html"].to_pylist())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), weights) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return rows_in.mapInArrow(run, "page_id long, url string, text string")
