"""The main text of web pages, by wrapper induction.

Pages of one host share a template. Their element trees are aligned by simple tree matching
and merged into a wrapper, a tree that knows for each node whether its text stays the same
from page to page (template) or varies (a slot), and how much of it is link text. A page's
own tree is then aligned with its host's wrapper: template nodes and slots full of links go,
as do elements that name themselves as menus, adverts, notices and the like, unless they hold
most of the text that is left. Readers' comments go even if they are longer than the article.
Paragraphs that are the same on all pages of a host go too, except inside a marked article.

Class names and ids tell elements apart only if a good part of the host's pages have them, so
a wrapper stays as small as the template even where every heading has an id of its own.

Every task merges its own pages into one wrapper for each host, and these are merged in two
steps, so no task sees all pages of a large host.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import Any
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored

SKIPPED = frozenset("script style noscript template title iframe svg object audio video canvas".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var".split()
)
BOILERPLATE = frozenset("nav footer aside form button select textarea fieldset dialog menu".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
COMMENTS = frozenset("comment comments disqus respond".split())
# Words in class names and ids that mark an element as no part of the article.
NAMED = frozenset(
    "ad ads adv advert adverts advertisement sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent gdpr notice popup modal overlay newsletter "
    "subscribe subscription signup login share sharing social related recommended comment comments disqus respond "
    "widget skip pagination pager".split()
)
P_ENDS_AT = frozenset(
    "address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr main menu nav ol p pre section table ul".split()
)
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDS = frozenset("ul ol dl table div section article main body".split())  # an implied end does not reach past these
PARAGRAPHS = frozenset("p blockquote pre li".split())
FLOW = PARAGRAPHS | frozenset("h1 h2 h3 h4 h5 h6".split())

DEEPEST = 150  # levels of a tree; as in browsers, elements further down lie side by side
MIN_PAGES = 5  # pages on which a text must stay the same to count as template
MAX_LINK_SHARE = 0.5
LABEL_PAGES, LABEL_SHARE = 2, 0.05  # a host's pages, at least, that have a name that counts
KEPT, LINKS, TEMPLATE = range(3)


class Element:
    """An element with its texts and child elements in order. Inline markup leaves no element."""

    __slots__ = ("tag", "label", "noise", "comments", "main", "items", "links", "weight")

    def __init__(self, tag: str, label: str = "", noise: bool = False, comments: bool = False):
        self.tag, self.label, self.noise, self.comments = tag, label or tag, noise, comments
        self.main = False
        self.items: list[Any] = []
        self.links = self.weight = 0

    def kind(self) -> str:
        """The label under which the element is aligned: headings, paragraphs and the like share one."""
        return "p" if self.tag in FLOW and self.leaf() else self.label

    def runs(self) -> list[list[Element]]:
        """Child elements, with neighbours of one kind that hold no elements taken together."""
        runs: list[list[Element]] = []
        for child in self.items:
            if isinstance(child, Element):
                if runs and child.leaf() and runs[-1][0].leaf() and runs[-1][0].kind() == child.kind():
                    runs[-1].append(child)
                else:
                    runs.append([child])
        return runs

    def leaf(self) -> bool:
        return not any(isinstance(x, Element) for x in self.items)

    def text(self) -> str:
        return " ".join(x.text() if isinstance(x, Element) else x for x in self.items)

    def digest(self) -> int:
        return _digest(self.text())

    def link_chars(self) -> int:
        return self.links + sum(x.link_chars() for x in self.items if isinstance(x, Element))


def _digest(text: str) -> int:
    """A number for a text, whatever its white space; never 0."""
    return crc32(" ".join(text.split()).encode("utf-8", "replace")) or 1


class TreeBuilder(HTMLParser):
    """Builds an element tree from any text, with the end tags that authors leave out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.skipped: str | None = None
        self.in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped or tag in ("html", "head", "body"):
            return
        if tag in SKIPPED:
            self.skipped = tag
            return
        if tag in VOID:
            if tag in ("br", "hr"):
                self._top().items.append(" ")
            return
        names = " ".join(v for k, v in attrs if v and k in ("class", "id")) if attrs else ""
        words = re.split(r"[^a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", names).lower()) if names else ()
        noise = tag in BOILERPLATE or not NAMED.isdisjoint(words)
        noise = noise or any(k == "role" and v in ROLES for k, v in attrs)
        if tag == "a":
            self.in_link = True
        if tag in INLINE and not noise:
            return
        if tag in P_ENDS_AT:
            self._close({"p"})
        elif tag in CLOSES:
            self._close(CLOSES[tag])
        label = f"{tag}.{re.sub('[0-9]+', '', names)}" if names else tag
        element = Element(tag, label, noise, not COMMENTS.isdisjoint(words))
        if len(self.open) >= DEEPEST:
            element.noise |= len(self.open) > DEEPEST and self.open[-1].noise
            self.open[DEEPEST - 1].items.append(element)
        else:
            self.open[-1].items.append(element)
        self.open.append(element)

    def _top(self) -> Element:
        """The element that the next text belongs to."""
        top = self.open[-1]
        if len(self.open) > DEEPEST and self.open[DEEPEST - 1].items[-1] is not top:
            # Text after an inner element that now lies beside this one: go on in a new one.
            top = self.open[-1] = Element(top.tag, top.label, top.noise, top.comments)
            self.open[DEEPEST - 1].items.append(top)
        return top

    def _close(self, tags: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in HOLDS:
                return

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag == self.skipped:
                self.skipped = None
            return
        if tag == "a":
            self.in_link = False
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            top = self._top()
            top.items.append(data)
            if self.in_link:
                top.links += len(data)


def parse(html: str) -> Element:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _names(element: Element) -> Iterator[str]:
    """The labels in a tree that are more than a tag."""
    for x in element.items:
        if isinstance(x, Element):
            if x.label != x.tag:
                yield x.label
            yield from _names(x)


def _relabel(element: Element, known: frozenset[str]) -> Element:
    """The tree with the tag alone as label where the label is not in ``known``."""
    for x in element.items:
        if isinstance(x, Element):
            if x.label not in known:
                x.label = x.tag
            _relabel(x, known)
    return element


# A wrapper node: [label, pages, text digest (0: it varies), characters, link characters, children,
# digests of the paragraphs that all pages have].
Node = list[Any]


def page_wrapper(run: list[Element]) -> Node:
    """The wrapper of a single page, from neighbouring elements of one label."""
    text = " ".join(" ".join(e.text() for e in run).split())
    children = [page_wrapper(r) for e in run for r in e.runs()]
    same = sorted({e.digest() for e in run if e.tag in PARAGRAPHS})
    return [run[0].kind(), 1, _digest(text), len(text), sum(e.link_chars() for e in run), children, same]


def _skeleton(node: Node) -> tuple:
    return (node[0], tuple(map(_skeleton, node[5])))


@lru_cache(maxsize=50_000)
def matching(a: tuple, b: tuple) -> int:
    """Simple tree matching: the most node pairs of two skeletons in equal order and depth."""
    if a[0] != b[0]:
        return 0
    start, end = _same_ends(a[1], b[1])
    ends = a[1][:start] + a[1][len(a[1]) - end :]
    return 1 + sum(matching(x, x) for x in ends) + _table(a[1][start : len(a[1]) - end], b[1][start : len(b[1]) - end])[-1][-1]


def _same_ends(a: tuple, b: tuple) -> tuple[int, int]:
    """How many equal trees both start with and, after these, end with: a best matching pairs them."""
    most, start, end = min(len(a), len(b)), 0, 0
    while start < most and a[start] == b[start]:
        start += 1
    while end < most - start and a[-1 - end] == b[-1 - end]:
        end += 1
    return start, end


def _table(a: tuple, b: tuple) -> list[list[int]]:
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + matching(x, y))
    return best


@lru_cache(maxsize=50_000)
def alignment(a: tuple, b: tuple) -> list[tuple[int | None, int | None]]:
    """Children of two skeletons in a common order: matched ones together, others alone."""
    start, end = _same_ends(a[1], b[1])
    x, y = a[1][start : len(a[1]) - end], b[1][start : len(b[1]) - end]
    best, pairs, i, j = _table(x, y), [], len(x), len(y)
    while i or j:
        if i and j and (m := matching(x[i - 1], y[j - 1])) and best[i][j] == best[i - 1][j - 1] + m:
            i, j = i - 1, j - 1
            pairs.append((start + i, start + j))
        elif j and (not i or best[i][j] == best[i][j - 1]):
            j -= 1
            pairs.append((None, start + j))
        else:
            i -= 1
            pairs.append((start + i, None))
    last = [(len(a[1]) - k, len(b[1]) - k) for k in range(end, 0, -1)]
    return [(k, k) for k in range(start)] + pairs[::-1] + last


def merge(a: Node, b: Node) -> Node:
    """One wrapper for the pages of both."""
    children = [
        merge(a[5][i], b[5][j]) if i is not None and j is not None else a[5][i] if i is not None else b[5][j]
        for i, j in alignment(_skeleton(a), _skeleton(b))
    ]
    same = sorted(set(a[6]).intersection(b[6]))
    return [a[0], a[1] + b[1], a[2] if a[2] == b[2] else 0, a[3] + b[3], a[4] + b[4], children, same]


def judged(node: Node, varies: bool = False, marked: bool = False) -> tuple:
    """The wrapper as it is applied: (label, TEMPLATE, LINKS or KEPT, children, template paragraphs).

    ``marked`` is whether the node lies in an element that marks the article.
    """
    label, pages, digest, chars, links, children, same = node
    tag = label.partition(".")[0]
    marked = marked or tag in ("article", "main")
    constant = bool(digest) and varies and pages >= MIN_PAGES
    verdict = TEMPLATE if constant else LINKS if links > MAX_LINK_SHARE * chars else KEPT
    if tag in ("article", "main", "html") or tag in FLOW and (marked or verdict == LINKS):
        verdict = KEPT
    repeated = frozenset(same) if tag in FLOW and not digest and not marked and pages >= MIN_PAGES else frozenset()
    return (label, verdict, tuple(judged(c, not digest, marked) for c in children), repeated)


@lru_cache(maxsize=20_000)
def _verdicts(wrapper: str, skeleton: tuple) -> tuple:
    return _apply(_judged(wrapper), skeleton)


@lru_cache(maxsize=2_000)
def _judged(wrapper: str) -> tuple:
    return judged(json.loads(wrapper))


@lru_cache(maxsize=2_000)
def _labels(wrapper: str) -> frozenset[str]:
    """All labels of a wrapper."""
    found, left = set(), [_judged(wrapper)]
    while left:
        label, _, children, _ = left.pop()
        found.add(label)
        left += children
    return frozenset(found)


def _plain(node: tuple) -> tuple:
    return (node[0], tuple(map(_plain, node[2])))


def _apply(node: tuple | None, skeleton: tuple) -> tuple:
    """(verdict, the same for each run of children, template paragraphs) for a page's skeleton."""
    if node is None:
        return (KEPT, tuple(_apply(None, c) for c in skeleton[1]), frozenset())
    pairs = alignment(_plain(node), skeleton)
    inner = tuple(_apply(None if i is None else node[2][i], skeleton[1][j]) for i, j in pairs if j is not None)
    return (node[1], inner, node[3])


def _weigh(element: Element, verdict: tuple) -> int:
    """Sets and returns the characters that are neither template nor links."""
    if verdict[0] != TEMPLATE:
        own = sum(len(x.strip()) for x in element.items if isinstance(x, str)) - element.links
        element.weight = max(0, own) + sum(_weigh(x, v) for run, v in zip(element.runs(), verdict[1]) for x in run)
    return element.weight


def _unmark(root: Element) -> None:
    """Marks the elements that hold most of the page's own text as main.

    Layout may be named after its parts ('has-sidebar'), be a form around the whole page or
    hold a menu with more text than a short article: such elements are no boilerplate.
    """
    element: Element | None = root
    total = root.weight
    while element:
        element.noise, element.main = False, True
        inner = sorted((x for x in element.items if isinstance(x, Element)), key=lambda x: -x.weight)
        element = None
        for x in inner:
            if 2 * x.weight <= total:
                break
            if not (x.noise and x.comments) or _holds_article(x, root):
                element = x
                break
            total -= x.weight


def _holds_article(element: Element, root: Element) -> bool:
    """Whether an element named after comments is the article with its comments, not these alone."""
    if element.tag in ("article", "main"):
        return not _articles(root, element.tag)
    return _any(element, lambda x: x.tag == "h1") or not _any(root, lambda x: x.tag in FLOW and x.weight > 0, marked=False)


def _any(element: Element, wanted: Callable[[Element], bool], marked: bool = True) -> bool:
    """Whether an element inside is ``wanted``; without ``marked``, boilerplate is left out."""
    return any(isinstance(x, Element) and (marked or not x.noise) and (wanted(x) or _any(x, wanted, marked)) for x in element.items)


def _articles(element: Element, tag: str) -> bool:
    """Whether the page marks its article with ``tag``."""
    return any(
        isinstance(x, Element) and not x.noise and (x.tag == tag and x.text().strip() != "" or _articles(x, tag))
        for x in element.items
    )


def _blocks(element: Element, verdict: tuple, within: str | None, inside: bool = False) -> Iterator[str]:
    """Texts of the blocks in the article, or in the whole page where ``within`` is None."""
    inside = inside or element.tag == within
    texts: list[str] = []
    runs = iter(zip(element.runs(), verdict[1]))
    run, own = next(runs, ([], None))
    left = len(run)
    for x in element.items:
        if not isinstance(x, Element):
            if inside or within is None:
                texts.append(x)
            continue
        if texts and not (x.noise and x.tag in INLINE):
            yield "".join(texts)
            texts = []
        # Inside the article, a list of links is part of the text.
        links = own[0] == LINKS and not x.main
        template = own[0] == TEMPLATE or own[2] and x.digest() in own[2]
        if not (x.noise or template or not inside and (links or x.tag == "header")):
            yield from _blocks(x, own, within, inside)
        left -= 1
        if not left:
            run, own = next(runs, ([], None))
            left = len(run)
    yield "".join(texts)


def page_text(html: str, wrapper: str) -> str:
    """The text of a page's article: blocks joined by an empty line, white space as one space."""
    root = _relabel(parse(html), _labels(wrapper))
    verdict = _verdicts(wrapper, _skeleton_of(root))
    _weigh(root, verdict)
    _unmark(root)
    within = next((tag for tag in ("article", "main") if _articles(root, tag)), None)
    blocks = (" ".join(b.split()) for b in _blocks(root, verdict, within))
    return "\n\n".join(b for b in blocks if b)


def _skeleton_of(element: Element) -> tuple:
    return (element.kind(), tuple(_skeleton_of(run[0]) for run in element.runs()))


def _label_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """host, label and the number of pages that have it; the empty label counts all pages."""
    for batch in batches:
        counts: Counter[tuple[str, str]] = Counter()
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts.update((host, label) for label in {"", *_names(parse(html or ""))})
        hosts, labels = zip(*counts) if counts else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(labels, pa.string()), pa.array(counts.values(), pa.int64())], ["host", "label", "n"]
        )


def _partial_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str, Node] = {}
    for batch in batches:
        for host, html, labels in zip(*(c.to_pylist() for c in batch.columns)):
            page = page_wrapper([_relabel(parse(html or ""), frozenset(labels))])
            known[host] = merge(known[host], page) if host in known else page
    texts = [json.dumps(w, separators=(",", ":")) for w in known.values()]
    yield pa.RecordBatch.from_arrays([pa.array(known, pa.string()), pa.array(texts, pa.string())], ["host", "wrapper"])


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    whole = None
    for text in rows["wrapper"]:
        whole = merge(whole, json.loads(text)) if whole else json.loads(text)
    return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [json.dumps(whole, separators=(",", ":"))]})


def host_wrappers(pages: DataFrame) -> DataFrame:
    """host and wrapper (JSON) of every host in ``pages`` (host, html)."""
    counts = pages.select("host", "html").mapInArrow(_label_counts, "host string, label string, n long")
    counts = stored(counts.groupBy("host", "label").agg(F.sum("n").alias("n")), "labels")
    whole = counts.where("label = ''").select("host", F.col("n").alias("pages"))
    usual = (F.col("label") != "") & (F.col("n") >= F.greatest(F.lit(LABEL_PAGES), F.col("pages") * LABEL_SHARE))
    labels = counts.join(whole, "host").groupBy("host").agg(F.collect_list(F.when(usual, F.col("label"))).alias("labels"))
    parts = pages.join(labels, "host").select("host", "html", "labels").mapInArrow(_partial_wrappers, "host string, wrapper string")
    some = parts.withColumn("part", F.spark_partition_id() % 64).groupBy("host", "part").applyInPandas(_merged, "host string, wrapper string")
    return some.groupBy("host").applyInPandas(_merged, "host string, wrapper string")


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    The text is empty where the page has none or its html is null. Pages without a host in
    their url form a host of their own. Repeated rows each give a row; other columns are not
    read.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    wrappers = stored(host_wrappers(hosted), "wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(html or "", w) for html, w in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    joined = hosted.join(wrappers, "host").select("page_id", "url", "html", "wrapper")
    return joined.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
