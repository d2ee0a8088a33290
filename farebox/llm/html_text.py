"""Main text of web pages, by comparison with their neighbours and by mark-up.

A page becomes lines, one per block element. Elements that never hold the
article (menus, footers, forms, scripts and such, by tag or by the words of
their class, id and role) are left out. Page differencing then finds the
template: pages of a host lie next to each other by URL path, each is aligned
with the nearest one by the longest common subsequence of their lines, and the
lines they share are deleted if most pages around have them too.

Pages that share most of their text are copies or have a long template. Pages
around that are less alike tell which: they have the template's lines, but not
those of a copied article.

Mark-up checks the result: a line inside the article only goes if all pages
around have it, two at least, and if the article holds most of what is left, the
lines outside it go.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from html.parser import HTMLParser
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.columns import free_name, map_texts, without

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr img".split())
#: Elements that are never part of an article.
SKIPPED = frozenset("head title script style noscript template svg canvas iframe object nav footer aside button select textarea dialog menu".split())
ARTICLE = frozenset(("article", "main"))
#: Pages before and after each that it is compared with.
AROUND = 3
#: Names of such elements, as a class, an id or a role; also joined with each other or
#: with the words below, as in "cookie-notice" or "site-footer". Any other word makes it
#: a different name: a "post no-comments" is a post.
SKIPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies consent "
    "footer masthead menu modal nav navbar navigation newsletter notice notices popup promo related reply replies respond search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
NEUTRAL_WORDS = frozenset(
    "area bar block bottom box buttons container form global group inner item items left links list main mobile page panel post posts primary right "
    "secondary section site stories top wrapper".split()
)
#: Elements whose end tag may be missing: the tags that end them, and the elements
#: beyond which these have no effect.
_BLOCKS = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main "
    "menu nav ol p pre section table ul".split()
)
_CELLS = frozenset("td th tr tbody tfoot thead".split())
_TABLE = frozenset(("table",))
ENDED_BY = {
    "p": (_BLOCKS, frozenset("button caption object td th".split())),
    "li": (frozenset(("li",)), frozenset("menu ol ul".split())),
    "dt": (frozenset(("dd", "dt")), frozenset(("dl",))),
    "dd": (frozenset(("dd", "dt")), frozenset(("dl",))),
    "td": (_CELLS, _TABLE),
    "th": (_CELLS, _TABLE),
    "tr": (_CELLS - {"td", "th"}, _TABLE),
}
#: What may stand in a page's head.
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: A form around one of these is around the page, not a part of it.
_PAGE_PARTS = frozenset("article footer h1 header main nav".split())


def _is_apart(names: str) -> bool:
    """Whether a class, id or role says that an element is not part of an article."""
    for name in names.split():
        words = {word for word in re.split(r"[^a-z]+", name) if word}
        if words & SKIPPED_WORDS and words <= SKIPPED_WORDS | NEUTRAL_WORDS:
            return True
    return False


class _Lines(HTMLParser):
    """Collects (text, whether it is inside the article) for each block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []  # tag, skipped, in the article
        self.lines: list[tuple[str, bool]] = []
        self.text: list[str] = []
        self.form: int | None = None  # lines before the form that is open

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            self.lines.append((line, bool(self.open) and self.open[-1][2]))
        self.text = []

    def end_missing(self, tag: str) -> None:
        """End the open elements that can't go on at this start tag."""
        if self.open and self.open[-1][0] == "head" and tag not in _IN_HEAD:
            self.open.pop()
        ended, beyond = None, set()
        for at in range(len(self.open) - 1, -1, -1):
            name = self.open[at][0]
            by, limit = ENDED_BY.get(name, ((), ()))
            if tag in by and name not in beyond:
                ended = at
            beyond.update(other for other, (_, limits) in ENDED_BY.items() if name in limits)
        if ended is not None:
            del self.open[ended:]

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_line()
            self.end_missing(tag)
        if tag in VOID:
            return
        if tag == "form" and self.form is None:
            self.form = len(self.lines)
        elif tag in _PAGE_PARTS:
            self.form = None
        skipped, inside = self.open[-1][1:] if self.open else (False, False)
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        apart = tag in SKIPPED or (tag == "header" and not inside)
        apart = apart or (tag not in ("html", "body", "main") and _is_apart(named))
        if apart and not skipped and tag in INLINE:
            self.text.append(" ")
        self.open.append((tag, skipped or apart, inside or tag in ARTICLE or "main" in named.split()))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_line()
        if tag == "form" and self.form is not None:
            del self.lines[self.form :]
            self.form = None
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            # A stray end tag of a line or a phrase closes no larger element.
            if (tag in INLINE or tag == "p") and self.open[at][0] not in INLINE and self.open[at][0] != "p":
                return

    def handle_data(self, data):
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.open.pop()
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def page_lines(html: str | None) -> list[tuple[str, bool]]:
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return parser.lines


def common_lines(lines: Sequence[str], other: Sequence[str]) -> set[int]:
    """Positions in ``lines`` of a longest common subsequence with ``other``.

    Works on the pairs of equal lines only: the longest chain that rises in both
    is a longest increasing subsequence of their positions.
    """
    places: dict[str, list[int]] = {}
    for at, line in enumerate(other):
        places.setdefault(line, []).append(at)
    tails: list[int] = []
    last: list[tuple[int, tuple | None]] = []
    for at, line in enumerate(lines):
        for place in reversed(places.get(line, ())):
            length = bisect_left(tails, place)
            link = (at, last[length - 1] if length else None)
            if length == len(tails):
                tails.append(place)
                last.append(link)
            else:
                tails[length], last[length] = place, link
    shared, link = set(), last[-1] if last else None
    while link:
        shared.add(link[0])
        link = link[1]
    return shared


class Page(NamedTuple):
    host: str
    lines: list[tuple[str, bool]]
    texts: frozenset[str]


def template_lines(page: Page, around: Sequence[Page]) -> set[int]:
    """Positions of the page's lines that belong to the template of its host.

    ``around`` has other pages of the host, the nearest first.
    """
    others = list({other.texts: other for other in around if other.texts and other.texts != page.texts}.values())
    size = sum(len(text) for text, _ in page.lines)
    shared = [sum(len(text) for text, _ in page.lines if text in other.texts) for other in others]
    judges = [other for other, n in zip(others, shared) if 2 * n <= size]
    if len(judges) < 2 and all(page.texts.isdisjoint(judge.texts) for judge in judges):
        # All pages of this layout are alike; a single one could be a copy.
        judges = [other for other, n in zip(others, shared) if n]
        if len(judges) < 2:
            return set()
    nearest = next((judge for judge in judges if not page.texts.isdisjoint(judge.texts)), None)
    if not nearest:
        return set()
    found = set()
    for at in common_lines([text for text, _ in page.lines], [text for text, _ in nearest.lines]):
        text, inside = page.lines[at]
        times = sum(text in judge.texts for judge in judges)
        if times == len(judges) > 1 if inside else 2 * times > len(judges):
            found.add(at)
    return found


def main_text(page: Page, around: Sequence[Page]) -> str:
    """Join what is left of a page's lines without its template."""
    template = template_lines(page, around)
    left = [line for at, line in enumerate(page.lines) if at not in template]
    article = [text for text, inside in left if inside]
    if 2 * sum(map(len, article)) >= sum(len(text) for text, _ in left):
        return " ".join(article)
    return " ".join(text for text, _ in left)


def _main_texts(pages: Iterable[Page]) -> Iterator[str]:
    """The main text of each page, given the pages before and after it."""
    held: deque[Page | None] = deque([None] * (2 * AROUND + 1), 2 * AROUND + 1)
    for page in chain(pages, [None] * AROUND):
        held.append(page)
        own = held[AROUND]
        if own:
            near = (held[AROUND + step] for n in range(1, AROUND + 1) for step in (-n, n))
            yield main_text(own, [other for other in near if other and other.host == own.host])


def extract_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``pages`` with the column ``text`` in place of the page's source.

    A NULL or empty page gives the empty text. The neighbours of a page are those
    before and after it in the order of host and path, within its partition. A
    host of any size is dealt over many partitions.
    """
    host, path = free_name(pages, "host"), free_name(pages, "path")
    address = F.coalesce(F.regexp_replace(url, r"^[a-zA-Z]+://", ""), F.lit(""))
    ordered = without(pages, "text").withColumns({host: F.lower(F.substring_index(address, "/", 1)), path: F.regexp_extract(address, r"^[^/]*([^?#]*)", 1)})
    tie = F.xxhash64(*(F.col(f"`{c}`") for c in pages.columns if c != html))
    ordered = ordered.repartitionByRange(host, path, tie).sortWithinPartitions(host, path, tie)
    schema = ordered.drop(html, host, path).withColumn("text", F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: deque[pa.RecordBatch] = deque()

        def pages() -> Iterator[Page]:
            for batch in batches:
                waiting.append(batch.select([c for c in batch.schema.names if c not in (html, host, path)]))
                for name, source in zip(batch.column(host).to_pylist(), batch.column(html)):
                    lines = page_lines(source.as_py())
                    yield Page(name, lines, frozenset(text for text, _ in lines))

        texts: list[str] = []
        for text in _main_texts(pages()):
            texts.append(text)
            # The last pages of a batch wait for the first of the next.
            if len(texts) == len(waiting[0]):
                batch = waiting.popleft()
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])
                texts = []

    return map_texts(ordered, run, schema)
