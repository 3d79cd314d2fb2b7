"""Main text of web pages by tag-path ratios.

Article text lies under few tag paths with much text and punctuation; menus, adverts and
footers lie under paths with short, unpunctuated pieces. Text length and punctuation are
averaged per root-to-leaf path, smoothed along the page and fused to one score per block.
Containers with a block that has a fair share of the best container's mean are content, and so
is the whole article around the best one. What pages mark as something
else by tag, role or class (navigation, notices, comments and so on) does not count, unless a mere
name or a form encloses the article itself.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from math import sqrt
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SHARE = 0.25          # of the mean score in the best container
SMOOTHING = (0.25, 0.5, 0.25)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset("script style template noscript iframe object svg math canvas select textarea button title".split())
HEAD = frozenset("base link meta noscript script style template title".split())   # any other tag ends a head
ASIDE = frozenset("nav footer header aside form menu dialog".split())
BLOCKS = frozenset("""address article blockquote body caption center dd details dir div dl dt fieldset figcaption figure h1 h2
    h3 h4 h5 h6 hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul""".split()) | ASIDE
CONTAINERS = frozenset("article body div main section td".split())
CONTENT = frozenset("article main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Start tags that end an open paragraph, and the tags that end an open one of their own kind.
CLOSES_P = BLOCKS - frozenset("body html tbody td tfoot th thead tr caption legend summary".split())
CLOSES_SAME = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
               "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("ul ol dl table article section main div body blockquote".split())
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())
# Words that name surroundings, and words that such names add to them. A name with any other word,
# as share-price or notice-period, may well be that of an article's part.
SIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies
    consent gdpr notice popup modal newsletter subscribe signup login nav navbar navigation menu breadcrumb breadcrumbs sidebar
    footer header masthead comment comments disqus replies respond related recommended recommendations share sharing social
    widget toolbar pagination pager skiplink""".split())
LAYOUT_WORDS = frozenset("""area articles bar block bottom box btn button buttons column container content form global group has icons
    inline inner item items left link links list main media message mobile no outer overlay page panel posts primary
    right row secondary section side site skip slot stories sticky the top unit with wrap wrapper""".split())
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")
SPACES = re.compile(r"\s+")


def names_surroundings(names: str) -> bool:
    """Whether one of the class names or ids says that an element stands beside the content."""
    for name in names.split():
        words = [w.lower() for w in NAME_WORD.findall(name)]
        if "".join(words) in SIDE_WORDS or (SIDE_WORDS.intersection(words) and (SIDE_WORDS | LAYOUT_WORDS).issuperset(words)):
            return True
    return False


class Block(NamedTuple):
    tags: int        # the tags around its first text, root to leaf, as numbered by the reader
    container: int   # the path down to its innermost container
    inside: bool     # within an article or main element
    mark: int        # the innermost element around it with a name of surroundings, or 0
    heading: bool
    text: str


class _Open(NamedTuple):
    tag: str
    path: int
    tags: int
    container: int
    inside: bool
    in_article: bool
    aside: bool
    mark: int
    heading: bool


class BlockReader(HTMLParser):
    """Collects a page's text blocks that are not marked as something beside the content.

    Layout wrappers often carry names like ``has-sidebar``, and some pages are one large form. So
    a name or a form excludes nothing if it holds an article or most of the page's text.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents = [0]                       # per path, the path around it
        self.path_tags = [""]
        self._numbers: dict[tuple[int, str], int] = {}
        self.outer_marks = [0]                   # per mark, the mark around it
        self.mark_in_article = [False]
        self._holds_article = [True]
        self._root = _Open("", 0, 0, 0, False, False, False, 0, False)
        self._open: list[_Open] = []
        self._unread = 0
        self._in_head = False
        self._parts: list[tuple[_Open, str]] = []
        self._ended: list[list[tuple[_Open, str]]] = []

    def _end_block(self) -> None:
        if self._parts:
            self._ended.append(self._parts)
            self._parts = []

    def _number(self, parent: int, label: str, tag: str) -> int:
        number = self._numbers.setdefault((parent, label), len(self.parents))
        if number == len(self.parents):
            self.parents.append(parent)
            self.path_tags.append(tag)
        return number

    def _excluded_marks(self) -> list[bool]:
        """Per mark, whether it or one around it holds neither an article nor most of the text."""
        held = [0] * len(self.outer_marks)
        if len(held) > 1:
            for place, text in (part for parts in self._ended for part in parts):
                held[place.mark] += len(text.strip())
            for mark in range(len(held) - 1, 0, -1):
                held[self.outer_marks[mark]] += held[mark]
        excluded = [False]
        for mark in range(1, len(held)):
            excluded.append(excluded[self.outer_marks[mark]] or not (self._holds_article[mark] or 2 * held[mark] > held[0]))
        return excluded

    def blocks(self) -> list[Block]:
        self._end_block()
        excluded, found = self._excluded_marks(), []
        for parts in self._ended:
            parts = [(place, text) for place, text in parts if not excluded[place.mark]]
            if text := SPACES.sub(" ", "".join([t for _, t in parts])).strip():
                at = next(place for place, t in parts if t and not t.isspace())
                found.append(Block(at.tags, at.container, at.inside, at.mark, at.heading, text))
        return found

    def _close(self, tags: tuple[str, ...], scopes: frozenset[str]) -> None:
        """Close the innermost open one of the tags, unless a scope lies between."""
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at].tag in tags:
                if any(o.tag in BLOCKS for o in self._open[at:]):
                    self._end_block()
                del self._open[at:]
                return
            if self._open[at].tag in scopes:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self._unread = 0  # whatever the head left open ends here
        if tag == "head" or not (self._unread or tag in HEAD):
            self._in_head = tag == "head"
        if tag in UNREAD:
            self._unread += 1
        if self._unread or self._in_head:
            return
        if tag in BLOCKS:
            self._end_block()
        if tag in CLOSES_P:
            self._close(("p",), SCOPES - {"p"})
        if tag in CLOSES_SAME:
            self._close(CLOSES_SAME[tag], SCOPES)
        around = self._open[-1] if self._open else self._root
        if tag in VOID:
            if self._parts:
                self._parts.append((around, " "))
            return
        given = dict(attrs)
        names = f"{given.get('class') or ''} {given.get('id') or ''}".strip()
        inside = around.inside  # an article's own header holds its title
        hints = names.replace("header", "") if inside else names
        aside = around.aside or "hidden" in given \
            or (tag in ASIDE and tag != "form" and not (inside and tag == "header")) \
            or (given.get("role") or "").lower() in SIDE_ROLES
        mark = around.mark
        if not aside and (tag == "form" or (hints and tag not in ("html", "body", *CONTENT) and names_surroundings(hints))):
            mark = len(self.outer_marks)
            self.outer_marks.append(around.mark)
            self.mark_in_article.append(around.in_article)
            self._holds_article.append(False)
        # Articles within articles are comments or teasers, and so are those named as comments.
        if tag in CONTENT and not (aside or around.in_article or names.lower().startswith("comment")):
            holder = mark
            while not self._holds_article[holder]:
                self._holds_article[holder] = True
                holder = self.outer_marks[holder]
        path = self._number(around.path, f"{tag}.{names}" if names else tag, tag)
        tags = self._number(around.tags, tag, tag)
        self._open.append(_Open(tag, path, tags, path if tag in CONTAINERS else around.container, inside or tag in CONTENT,
                                around.in_article or tag == "article", aside, mark, around.heading or tag in HEADINGS))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID or tag not in UNREAD:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in UNREAD:
            self._unread = max(0, self._unread - 1)
        elif tag == "head":
            self._in_head = False
        elif not self._unread and tag not in VOID:
            self._close((tag,), frozenset() if tag in BLOCKS else SCOPES)

    def handle_data(self, data: str) -> None:
        around = self._open[-1] if self._open else self._root
        if self._in_head and not (self._unread or data.isspace()):
            self._in_head = False  # as does text
        if not (self._unread or self._in_head or around.aside) and (self._parts or not data.isspace()):
            self._parts.append((around, data))


def read_page(html: str) -> BlockReader:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    return reader


def _beneath(parents: list[int], roots: set[int]) -> set[int]:
    """The roots and all paths that lead through them."""
    found = set(roots)
    for path in range(1, len(parents)):  # numbered after the path around it
        if parents[path] in found:
            found.add(path)
    return found


def _block_scores(blocks: list[Block]) -> list[float]:
    """Per block: text length times punctuation, each per block, of all blocks under its tags.

    Headings are short and lead to the text after them, so they score at least as much.
    """
    length, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for b in blocks:
        length[b.tags] += len(b.text)
        marks[b.tags] += len(PUNCTUATION.findall(b.text))
        count[b.tags] += 1
    scores = [length[b.tags] / count[b.tags] * (1 + marks[b.tags] / count[b.tags]) for b in blocks]
    for k in range(len(blocks) - 2, -1, -1):
        if blocks[k].heading:
            scores[k] = max(scores[k], scores[k + 1])
    return scores


def main_text(html: str) -> str:
    """The content blocks in page order, one a line; empty if the page has none."""
    page = read_page(html)
    blocks = page.blocks()
    if any(b.inside and not b.mark for b in blocks):
        blocks = [b for b in blocks if b.inside]
    if not blocks:
        return ""
    scores = _block_scores(blocks)
    padded = [scores[0], *scores, scores[-1]]
    # Both a block's own path and its surroundings must hold text.
    fused = [sqrt(s * sum(w * x for w, x in zip(SMOOTHING, padded[k:k + 3]))) for k, s in enumerate(scores)]
    total, count = defaultdict(float), defaultdict(int)
    for b, s in zip(blocks, fused):
        total[b.container] += s
        count[b.container] += 1
    best = max(total, key=total.get)
    # Shares are of the mean score, so a long text does not push out short parts beside it.
    fair = {b.container for b, s in zip(blocks, fused) if s >= MIN_SHARE * total[best] / count[best]}
    around = [best]
    while around[-1]:
        around.append(page.parents[around[-1]])
    article = next((p for tag in ("article", "main") for p in reversed(around) if page.path_tags[p] == tag), best)
    whole = _beneath(page.parents, {article})
    kept = fair | _beneath(page.parents, {best} | fair.difference(around))
    return "\n".join(b.text for b in blocks if b.container in kept
                     or (b.container in whole and not page.mark_in_article[b.mark]))


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(html=batch["html"].map(main_text)).rename(columns={"html": "text"})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text and n_chars (code points).

    A null page is an empty one and has an empty text; repeated rows each keep a row.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).mapInPandas(
        _extract, f"page_id {id_type}, url string, text string").withColumn("n_chars", F.length("text").cast("bigint"))
