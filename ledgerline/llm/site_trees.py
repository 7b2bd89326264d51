"""Main text of web pages, with a style tree per site.

All pages of a host are merged into one tree. Its nodes are the paths of block elements, by tag and
class. A node is important if what it holds varies between the pages that have it: the entropy of its
text, or of the sequence of elements in it. Menus, notices and footers look the same on every page.
Their branches are removed from each page, also inside articles. Headings in an article stay with it, as all
articles of a site may have the same ones.

What a page declares comes first: an ``article`` or ``main`` element holds the main text, unless it is
empty or, as with teasers, much more text lies beside it. Elements such as ``nav`` or those of a class
such as ``ad`` are left out, unless the main text lies in them. The site's tree then judges what is left
on every page. If it leaves less than a quarter of a page's text, as for one article under many addresses,
all of it stays.

A null page is empty. A page without a host is judged by its declarations alone. Repeated rows each
get their text.
"""

from __future__ import annotations

import html as references
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.storage import stored
from ledgerline.llm.text import slices

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|iframe|svg|template)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul head".split()
)
EMPTY = frozenset("hr area base br col embed img input link meta source track wbr".split())
#: An element of these ends where another one of its kind begins.
ENDS_ITSELF = frozenset("p li dt dd tr td th".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NOISE_TAGS = frozenset("nav aside footer menu dialog select button head".split())
NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer"
    " masthead menu modal nav navbar navigation newsletter notice notices popup promo related reviews share sharing sidebar social"
    " sponsor sponsored subscribe toolbar widget".split()
)
#: Of these, the ones that may well hold more text than the article above them.
COMMENTS = frozenset("comment comments disqus reviews".split())
#: Names that begin or end so, as in ``no-sidebar`` and ``ad-free``, tell what is beside or inside an element, not what it is.
STATES = frozenset("has no with without".split()), frozenset("free open closed enabled disabled".split())


@dataclass(slots=True)
class Element:
    tag: str
    names: list[str]
    #: Index of the element around this one.
    above: int
    #: Index of its node in the page's tree.
    node: int


@dataclass(slots=True)
class Node:
    """All elements of a page with the same tags and classes from the top down."""

    #: Hash of the path, equal on all pages.
    path: int
    #: Index of the node above.
    above: int
    #: Hashes of the text held, and tags of the elements right below.
    texts: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)


@dataclass(slots=True)
class Page:
    elements: list[Element]
    nodes: list[Node]
    #: Texts between two borders of block elements, each with the index of its element.
    blocks: list[tuple[str, int]]


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - 2**63


def parse(page: str) -> Page:
    """The block elements of a page in order, and its text. Takes time in proportion to the page's length."""
    elements, nodes, blocks = [Element("", [], 0, 0)], [Node(0, 0)], []
    below: dict[tuple[int, str], int] = {}
    open_, depths, text = [0], {}, []  # depths: where elements of each tag lie in open_

    def close_text() -> None:
        joined = " ".join(references.unescape("".join(text)).split())
        if joined:
            blocks.append((joined, open_[-1]))
        text.clear()

    def leave(depth: int) -> None:
        while len(open_) > depth:
            depths[elements[open_.pop()].tag].pop()

    at = 0
    for m in TOKEN.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        if tag not in BLOCKS:
            continue
        close_text()
        if m["end"]:
            if depths.get(tag):
                leave(depths[tag][-1])
            continue
        last = elements[open_[-1]].tag
        if tag in ENDS_ITSELF and last == tag or last == "p":
            leave(len(open_) - 1)
        if tag == "body":  # ends a head that was left open
            leave(2 if len(open_) > 1 and elements[open_[1]].tag == "html" else 1)
        above = open_[-1]
        up = elements[above].node
        nodes[up].tags.append(tag)
        if tag in EMPTY:
            continue
        names = [x.lower() for found in NAMES.findall(m["attributes"]) for x in "".join(found).split()] if m["attributes"] else []
        # Numbers in names count things, as in ``post-17``; they do not make another kind of element.
        label = re.sub(r"\d+", "0", ".".join([tag, *sorted(names)])) if names else tag
        if (up, label) not in below:
            below[up, label] = len(nodes)
            nodes.append(Node(_hash(f"{nodes[up].path}/{label}"), up))
        depths.setdefault(tag, []).append(len(open_))
        open_.append(len(elements))
        elements.append(Element(tag, names, above, below[up, label]))
    text.append(page[at:])
    close_text()
    return Page(elements, nodes, blocks)


def _noise_names(e: Element) -> set[str]:
    """What the names of an element say that it is, as far as that is noise. An article's must say just that:
    they often hold the names of its topics."""
    split = [(x, re.split(r"[-_]", x)) for x in e.names]
    said = {x for x, _ in split} if e.tag == "article" else {y for x, parts in split if parts[0] not in STATES[0] and parts[-1] not in STATES[1] for y in (x, *parts)}
    return said & NOISE_NAMES


def main_blocks(page: Page) -> list[tuple[str, int]]:
    """The blocks of the main text as far as the page tells."""
    elements, blocks = page.elements, page.blocks
    n = len(elements)
    # What lies around each element: noise by its tag, the outermost article, a main element, the nearest of both.
    noise, article, main, inside = [False] * n, [0] * n, [False] * n, [0] * n
    for i, e in enumerate(elements[1:], 1):
        up = e.above
        article[i] = article[up] or (i if e.tag == "article" else 0)
        main[i] = main[up] or e.tag == "main" or "main" in e.names
        inside[i] = up if elements[up].tag in ("article", "main") else inside[up]
        noise[i] = noise[up] or e.tag in NOISE_TAGS or e.tag == "header" and not article[i]

    def held(counts) -> list[int]:
        """Characters in each element, of the blocks whose element counts."""
        size = [0] * n
        for text, at in blocks:
            if counts(at):
                size[at] += len(text)
        for i in range(n - 1, 0, -1):
            size[elements[i].above] += size[i]
        return size

    size = held(lambda i: not noise[i])
    told = held(lambda i: not noise[i] and (article[i] or main[i] or elements[i].tag == "p"))
    named = [False] * n
    for i, e in enumerate(elements[1:], 1):
        # Some sites wrap the whole page in a form.
        noise[i] = noise[i] or noise[e.above] or e.tag == "form" and (bool(article[i]) or 2 * told[i] <= size[0])
        if e.names and e.tag not in ("html", "body", "main"):
            found, most = _noise_names(e), 2 * size[i] > size[inside[i]]
            if article[i] == i:
                named[i] = bool(found) and not most
            else:
                named[i] = bool(found) and not (most and inside[i] and found.isdisjoint(COMMENTS))

    around = set()

    def spare(i: int) -> None:
        while i and i not in around:
            around.add(i)
            i = elements[i].above

    def clean() -> list[tuple[str, int]]:
        bad = noise[:]
        for i in range(1, n):
            bad[i] = bad[i] or bad[elements[i].above] or named[i] and i not in around
        return [x for x in blocks if not bad[x[1]]]

    total = lambda found: sum(len(text) for text, _ in found)
    for i, e in enumerate(elements):
        if e.tag == "main":
            spare(i)
    kept = clean()
    if not any(article[at] for _, at in kept):
        # The page's one large article may lie in an element whose class sounds like noise.
        bad = noise[:]
        for i in range(1, n):
            bad[i] = bad[i] or named[i] or bool(article[i]) and article[i] != i and bad[elements[i].above]
        size = held(lambda i: article[i] and not bad[i])
        largest = max((i for i in range(1, n) if article[i] == i), key=size.__getitem__, default=0)
        if largest and size[largest] > total(kept):
            spare(largest)
            kept = clean()
    declared = [x for x in kept if main[x[1]]]
    if declared and total(declared) >= total([x for x in kept if article[x[1]] and not main[x[1]]]):
        kept = declared
    articles = [x for x in kept if article[x[1]]]
    return articles if articles and 4 * total(articles) >= total(kept) else kept


def _joined(texts: list[str]) -> str:
    return "\n".join(texts)


def main_text(page: str | None) -> str:
    """The main text as far as the page itself tells where it is, one block on a line."""
    return _joined([text for text, _ in main_blocks(parse(page or ""))])


def features(page: Page) -> list[tuple[int, int, int, int]]:
    """(path, above, content, style) of each node: hashes of the text and of the sequence of elements in it.

    A node holds what its branches hold."""
    for text, at in page.blocks:
        page.nodes[page.elements[at].node].texts.append(_hash(text))
    out = []
    for i in range(len(page.nodes) - 1, -1, -1):
        node = page.nodes[i]
        content = _hash(repr(node.texts)) if node.texts else 0
        if i and content:
            page.nodes[node.above].texts.append(content)
        style = [x for j, x in enumerate(node.tags) if not j or node.tags[j - 1] != x]
        out.append((node.path, node.above, content, _hash(" ".join(style))))
    return out[::-1]


def without_dull(texts: list[str], at: list[int], paths: list[int], above: list[int], dull: Collection[int]) -> str:
    """The texts that lie in no dull node; all of them if hardly anything would be left."""
    gone = [False] * len(paths)
    for i, path in enumerate(paths):
        gone[i] = i > 0 and (gone[above[i]] or path in dull)
    kept = [x for x, i in zip(texts, at) if not gone[i]]
    return _joined(kept if 4 * sum(map(len, kept)) >= sum(map(len, texts)) else texts)


PARSED = "page long, texts array<string>, at array<int>, around array<long>, paths array<long>, above array<int>, contents array<long>, styles array<long>"


def _judged_nodes(page: Page) -> list[int]:
    """The node that decides about the text right in each element: its own, or the article's for a heading in one."""
    article, nodes = [0] * len(page.elements), []
    for i, e in enumerate(page.elements):
        article[i] = article[e.above] or (i if e.tag == "article" else 0)
        nodes.append(page.elements[article[i] if article[i] and e.tag in HEADINGS else i].node)
    return nodes


def _around(page: Page, at: list[int]) -> list[int]:
    """The paths of the nodes ``at`` and of all nodes above them."""
    seen = set()
    for i in at:
        while i and i not in seen:
            seen.add(i)
            i = page.nodes[i].above
    return [page.nodes[i].path for i in seen]


def _parsed(html: str | None) -> tuple:
    """The columns of PARSED: the blocks that the site's tree has to judge, and the page's part of that tree."""
    page = parse(html or "")
    blocks, nodes = main_blocks(page), _judged_nodes(page)
    at = [nodes[i] for _, i in blocks]
    return (_hash(html or ""), [x for x, _ in blocks], at, _around(page, at), *(list(x) for x in zip(*features(page))))


def importance(parsed: DataFrame) -> DataFrame:
    """(host, path, importance) of each node of each host's tree: from 0, if all pages that have it hold the
    same, to 1, if each holds something else. Equal pages count once."""
    pages = parsed.where("host IS NOT NULL").select("host", "page", F.arrays_zip("paths", "contents", "styles").alias("nodes")).dropDuplicates(["host", "page"])
    nodes = pages.select("host", F.explode("nodes").alias("x")).where("x.contents != 0 AND x.paths != 0")
    held = nodes.select("host", F.col("x.paths").alias("path"), F.posexplode(F.array("x.contents", "x.styles")).alias("kind", "hash"))
    counts = held.groupBy("host", "path", "kind", "hash").count()
    n = F.sum("count")
    entropy = F.log(n) - F.sum(F.col("count") * F.log("count")) / n
    kinds = counts.groupBy("host", "path", "kind").agg(F.when(n > 1, entropy / F.log(n)).otherwise(1.0).alias("varies"))
    return kinds.groupBy("host", "path").agg(F.max("varies").alias("importance"))


def extract(pages: DataFrame, url: str = "url", html: str = "html", least: float = 0.3) -> DataFrame:
    """(row, text): the main text of each page, empty if it has none; ``row`` holds the other columns.

    ``least``: the importance under which a node's branches are removed."""
    host = F.lower(F.regexp_extract(F.col(f"`{url}`"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    carried = F.struct(*(F.col(f"`{c}`") for c in pages.columns if c != html)).alias("row")
    rows = pages.select(carried, F.when(host != "", host).alias("host"), F.col(f"`{html}`").alias("html"))
    found = T.StructType([*rows.schema.fields[:2], *T.StructType.fromDDL(PARSED).fields])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html", 8 << 20):
            columns = zip(*(_parsed(x.as_py()) for x in batch["html"]))
            yield pa.RecordBatch.from_arrays([batch["row"], batch["host"], *(pa.array(x, t) for x, t in zip(columns, types))], names)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [without_dull(x["texts"], x["at"], x["paths"], x["above"], set(x["dull"] or ())) for x in batch.drop_columns(["row"]).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "text"])

    longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
    types, names = [pa.int64(), pa.list_(pa.string()), ints, longs, longs, ints, longs, longs], found.names
    # Each page is parsed once. What follows reads its text and hashes of its nodes.
    parsed = stored(rows.mapInArrow(read, found), "pages")
    low = importance(parsed).where(F.col("importance") < least).select("host", "path")
    there = parsed.where("host IS NOT NULL").select("host", "page", F.explode("around").alias("path")).distinct()
    # Few pages still have text in a dull node. Stored, their list can be broadcast, so that no text is shuffled.
    dull = stored(there.join(low, ["host", "path"]).groupBy("host", "page").agg(F.collect_list("path").alias("dull")), "dull")
    judged = parsed.join(dull, ["host", "page"], "left").select("row", "texts", "at", "paths", "above", "dull")
    return judged.mapInArrow(judge, T.StructType([rows.schema["row"], T.StructField("text", T.StringType())]))
