"""The main text of web pages, chosen by the ratio of text to nodes on each tag path."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Comments, declarations and tags. A quoted value may hold anything; a quote that no other one closes before a space or
#: the tag's end is a letter like others. A tag that another one interrupts ends there, so each is read once.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^\"'<>]++|\"[^\"]*+\"(?=[\s/<>])|'[^']*+'(?=[\s/<>])|[\"'])*+)>?",
    re.S,
)
#: Elements whose content is not text. Without an end tag, the first ones take the rest of the page with them.
RAW = frozenset("script style".split())
SKIPPED = RAW | frozenset("noscript template textarea select iframe svg math title".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
FRAME = frozenset("aside button dialog footer head header menu nav".split())
#: Words in an element's class, id or role that mark it as something other than main text.
HINTS = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|header|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|respond|search|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|toolbar|widget)(?![a-z])",
    re.I,
)
#: Words on layout. Inside an article, a label marks a part as frame only if it has no other words beside those above.
LAYOUT = frozenset(
    "area articles bar block bottom box button buttons container content form inner item items left link links list outer panel post posts "
    "right section slot stories text top wrap wrapper".split()
)
LABELS = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.I)
PUNCTUATION = re.compile(r"[.,;:!?،。、，！？]")


def _hints(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's name or labels hint at something other than main text."""
    if name == "form":
        return True
    labels = " ".join("".join(x) for x in LABELS.findall(attributes)) if attributes else ""
    if not in_article or not labels:
        return bool(HINTS.search(labels))
    words = (re.findall("[a-z]+", label.lower()) for label in labels.split())
    return any(any(map(HINTS.fullmatch, own)) and all(w in LAYOUT or HINTS.fullmatch(w) for w in own) for own in words)


class Page:
    """The elements of a page in order of their start tags, as lists, and its blocks of text with the element of each.

    ``frame`` says which elements surely hold no main text, ``hinted`` whose labels hint at it. A parent comes before
    its children, so one pass forwards or backwards carries values down or up the tree.
    """

    def __init__(self, html: str) -> None:
        self.names, self.parents, self.paths, self.frame, self.hinted, self.in_article = [""], [0], [0], [False], [False], [False]
        self.blocks: list[tuple[str, int]] = []
        self.path_ids: dict[tuple[int, str], int] = {}
        self._block_of, self._open = [0], Counter()
        self._read(html)

    def _start(self, name: str, attributes: str, parent: int) -> int:
        inside = self.in_article[parent]
        hidden = name not in ("html", "body", "article", "main") and bool(HIDDEN.search(attributes))
        self.frame.append(self.frame[parent] or hidden or name in FRAME and not (name == "header" and inside))
        self.hinted.append(_hints(name, attributes, inside))
        self.in_article.append(inside or name in ("article", "main"))
        self.paths.append(self.path_ids.setdefault((self.paths[parent], name), len(self.path_ids) + 1))
        self._block_of.append(len(self.names) if name in BLOCKS else self._block_of[parent])
        self.names.append(name)
        self.parents.append(parent)
        self._open[name] += 1
        return len(self.names) - 1

    def _end(self, element: int, here: int) -> int:
        """Closes ``element`` and what is open inside it; returns its parent."""
        while True:
            self._open[self.names[here]] -= 1
            if here == element:
                return self.parents[here]
            here = self.parents[here]

    def _read(self, html: str) -> None:
        here, held, at, pieces, unclosed = 0, 0, 0, [], set()

        def close() -> None:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                self.blocks.append((text, held))
            pieces.clear()

        while tag := MARKUP.search(html, at):
            pieces.append(html[at : tag.start()])
            at = tag.end()
            name, attributes = (tag[2] or "").lower(), tag[3] or ""
            if name in SKIPPED and not tag[1] and not attributes.endswith("/"):
                end = None if name in unclosed else re.compile(rf"</{name}\s*>", re.I).search(html, at)
                if end or name in RAW:
                    at = end.end() if end else len(html)
                    continue
                unclosed.add(name)
            if name in BLOCKS:
                close()
            elif name == "br":
                pieces.append(" ")
            if not name or name in EMPTY or name in SKIPPED:
                continue
            if tag[1]:
                if self._open[name] > 0:
                    up = here
                    while self.names[up] != name:
                        up = self.parents[up]
                    here = self._end(up, here)
            else:
                if name in BLOCKS:  # a new block ends an open paragraph, with what is open inside it
                    up = self._block_of[here]
                    if self.names[up] == "p" or self.names[up] == name == "li":
                        here = self._end(up, here)
                here = self._start(name, attributes, here)
            if name in BLOCKS:
                held = here
        pieces.append(html[at:])
        close()

    def sums(self, sizes: list[tuple[int, int]]) -> list[int]:
        """For each element, the sum of the ``sizes`` (element, number) in it."""
        total = [0] * len(self.names)
        for element, size in sizes:
            total[element] += size
        for element in range(len(total) - 1, 0, -1):
            total[self.parents[element]] += total[element]
        return total

    def below(self, marked: list[bool]) -> list[bool]:
        """Which elements are marked or stand in a marked one."""
        found = list(marked)
        for element in range(1, len(found)):
            found[element] = found[element] or found[self.parents[element]]
        return found

    def upwards(self, element: int) -> Iterator[int]:
        while element:
            yield element
            element = self.parents[element]
        yield 0


def content_scores(page: Page, blocks: list[tuple[str, int]]) -> np.ndarray:
    """For each block, the fused and smoothed ratios of text and of punctuation to nodes on its tag path."""
    _, of = np.unique([page.paths[e] for _, e in blocks], return_inverse=True)
    nodes = np.bincount(of)
    length = np.bincount(of, [len(t) for t, _ in blocks]) / nodes
    marks = np.bincount(of, [len(PUNCTUATION.findall(t)) for t, _ in blocks]) / nodes
    kernel = np.exp(-np.arange(-1, 2) ** 2 / 2.0)
    weight = np.convolve(np.ones(len(of)), kernel, "same") if len(of) > 2 else np.ones(len(of))
    smooth = [np.convolve(r[of], kernel, "same") / weight if len(of) > 2 else r[of] for r in (length, marks + 1)]
    fused = smooth[0] * smooth[1]
    return np.bincount(of, fused)[of] / nodes[of]


def without_frame(page: Page) -> list[tuple[str, int]]:
    """The blocks outside the page's frame.

    A label such as "has-sidebar" can also stand on a wrapper around the main text. So an element is not judged by its
    label if it holds the longest article or main element or, on pages without article, most of the text.
    """
    blocks = [(t, e) for t, e in page.blocks if not page.frame[e]]
    sizes = page.sums([(e, len(t)) for t, e in blocks])
    held = [e for e, size in enumerate(sizes) if size]
    kept = {e for e in held if page.names[e] in ("html", "body", "article", "main")}
    for name in ("article", "main"):
        named = [e for e in held if page.names[e] == name]
        if named:
            kept.update(page.upwards(max(named, key=lambda e: (not page.hinted[e], sizes[e]))))
    if not any(page.names[e] == "article" for e in held):
        kept.update(e for e in held if 2 * sizes[e] > sizes[0])
    out = page.below([hinted and e not in kept for e, hinted in enumerate(page.hinted)])
    return [(t, e) for t, e in blocks if not out[e]]


def main_text(html: str | None, least: float = 0.5) -> str:
    """The blocks of the page's main article, joined by an empty line.

    Menus, headers, footers and the like are left out by element and label. Of the remaining tag paths, those are
    content whose score reaches ``least`` times the mean over all text, and so are first-level headings. The ``article``
    or ``main`` element around nearly all text of these paths is the article, or else the smallest element that holds
    them all, and all its blocks are kept, however short. An article's own header belongs to it.
    """
    page = Page(html or "")
    blocks = without_frame(page)
    if not blocks:
        return ""
    sizes, scores = np.array([len(t) for t, _ in blocks]), content_scores(page, blocks)
    chosen = sizes * ((scores >= least * np.average(scores, weights=sizes)) | np.array([page.names[e] == "h1" for _, e in blocks]))
    inside = page.sums([(e, int(size)) for (_, e), size in zip(blocks, chosen)])
    first = list(page.upwards(blocks[int(np.argmax(chosen))][1]))
    root = next(e for e in first if inside[e] >= 0.9 * inside[0])
    around = next((e for e in page.upwards(root) if page.names[e] in ("article", "main")), None)
    around = next(e for e in first if inside[e] == inside[0]) if around is None else around
    within = page.below([e == around for e in range(len(page.names))])
    return "\n\n".join(t for t, e in blocks if within[e])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars`` (code points).

    Pages without main text, also null and empty ones, have an empty text. Repeated rows are treated one by one.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(html=[main_text(x) for x in batch["html"]])

    chosen = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    types = dict(chosen.dtypes)
    texts = chosen.mapInPandas(extract, f"page_id {types['page_id']}, url string, html string")
    return texts.select("page_id", "url", F.col("html").alias("text"), F.length("html").cast("long").alias("n_chars"))
