"""Main text of web pages by wrapper induction.

Pages of one host come from a few templates. Every page is parsed into a tree of blocks, in which
siblings of one kind, such as paragraphs, share a path, however many a page has. Pages whose trees
have the same paths are one layout.

Texts are counted by path over all pages of a host. One that stands on most pages with its path is
part of the template; the others fill slots. A layout's wrapper names the smallest path that holds
most of what its slots say outside links, and the template's texts. A page's text is what stands
below that path without the template. A heading that many pages share, such as "Introduction", stays
where text of its own section follows it.

Adverts, comments and footers vary too, so elements with such names are left out. A name never decides
against an element that holds most of the slots' text, unless an article element holds the rest.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsmith.llm.staging import stage

#: Part of the pages with a path that a text of the template stands on, and how many at least.
TEMPLATE_SHARE = 0.5
TEMPLATE_PAGES = 3
#: Part of the slots' text that the content node must hold.
MAIN_SHARE = 0.6

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_SILENT = frozenset("script style template noscript svg head title iframe object select textarea button".split())
_FURNITURE = frozenset("nav footer aside form header menu dialog".split())
_CONTENT = frozenset(("article", "main"))
_HEADING = frozenset("h1 h2 h3 h4 h5 h6".split())
#: What may stand in a page's head; anything else begins its body.
_HEAD = frozenset("title meta link script style base noscript template".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_FURNITURE_CLASS = re.compile(r"(^|[\s_-])(ad|ads|advert\w*|banner|breadcrumbs?|comments?|cookies?|footer|header|menu|nav\w*|newsletter|notice|popup|promo|related|share|sidebar|social|sponsor\w*|subscribe)($|[\s_-])", re.I)
#: Elements that a new one of the kind, or of those named, closes.
_CLOSES = {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "tr": {"p", "tr", "td", "th"}, "td": {"p", "td", "th"}, "th": {"p", "td", "th"}, "option": {"option"}}
_SPACE = re.compile(r"\s+")


#: What an element's name says of it. Headers are furniture too, but those of articles have titles.
PLAIN, CONTENT, HEADER, FURNITURE = range(4)


class Node:
    """An element with its children and texts in page order."""

    __slots__ = ("tag", "kind", "parts", "role")

    def __init__(self, tag: str, name: str = ""):
        self.tag, self.kind, self.parts = tag, f"{tag}.{name}" if name else tag, []
        named = _FURNITURE_CLASS.search(name)
        if tag in _CONTENT:
            self.role = CONTENT
        elif tag == "header" or (tag not in _FURNITURE and named and named[2].lower() == "header"):
            self.role = HEADER
        else:
            self.role = FURNITURE if named or tag in _FURNITURE else PLAIN


class _Builder(HTMLParser):
    """Keeps the open elements, the places of those that are blocks, and how many have each tag."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open, self.blocks, self.tags = [Node("")], [0], Counter()

    def close_from(self, k: int) -> None:
        self.tags.subtract(node.tag for node in self.open[k:])
        del self.open[k:]
        while self.blocks[-1] >= k:
            self.blocks.pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.open[-1].tag == "head" and tag not in _HEAD:
            self.close_from(len(self.open) - 1)
        closes = _CLOSES.get(tag, set() if tag in _INLINE else {"p"})
        while self.open[self.blocks[-1]].tag in closes:
            self.close_from(self.blocks[-1])
        known = dict(attrs)
        node = Node(tag, " ".join(filter(None, (known.get("class"), known.get("id"), known.get("role")))))
        self.open[-1].parts.append(node)
        if tag not in _VOID:
            self.tags[tag] += 1
            if tag not in _INLINE:
                self.blocks.append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.tags[tag]:
            k = len(self.open) - 1
            while self.open[k].tag != tag:
                k -= 1
            self.close_from(k)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and not data.isspace():
            self.close_from(len(self.open) - 1)
        self.open[-1].parts.append(data)


def parse(html: str) -> Node:
    """The page's tree; unclosed and stray tags are mended as browsers do."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.open[0]


def _hash(*parts: object) -> int:
    return int.from_bytes(hashlib.blake2b(repr(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def outline(html: str) -> dict:
    """The page's blocks and lines, in page order.

    Lists with an entry for each block: ``path``, ``parent`` (its place in the lists), ``role`` (as
    its name has it), ``open`` (may hold a whole text), ``heading``, ``said`` (a hash of its own text, 0 without
    any) and ``words`` outside links. ``line`` has the texts and ``owner`` their blocks. ``layout``
    is a hash of all paths, ``page`` one of paths and texts.
    """
    found: dict = {k: [] for k in ("path", "parent", "role", "open", "heading", "said", "words", "line", "owner")}
    texts: list[list[str]] = []
    line: list[str] = []

    def block(node: Node, parent: int) -> int:
        found["path"].append(_hash(found["path"][parent] if texts else 0, re.sub(r"\d+", "0", node.kind)))
        found["parent"].append(parent), found["role"].append(node.role), found["open"].append(node.tag != "p" and node.tag not in _HEADING)
        found["heading"].append(node.tag in _HEADING), found["words"].append(0), texts.append([])
        return len(texts) - 1

    def end(at: int) -> None:
        text = _SPACE.sub(" ", "".join(line)).strip()
        if text:
            found["line"].append(text), found["owner"].append(at), texts[at].append(text)
        line.clear()

    root = parse(html)
    # A stack, as trees may be deeper than Python's recursion. None ends a block.
    block(root, 0)
    todo: list = [(x, 0, False) for x in reversed(root.parts)]
    while todo:
        part, at, link = todo.pop()
        if part is None:
            end(at)
        elif isinstance(part, str):
            line.append(part)
            found["words"][at] += 0 if link else len(part.split())
        elif part.tag == "br":
            line.append(" ")
        elif part.tag not in _SILENT:
            link = link or part.tag == "a"
            inner = at
            if part.tag not in _INLINE:
                end(at)
                inner = block(part, at)
                todo.append((None, inner, link))
            todo.extend((x, inner, link) for x in reversed(part.parts))
    end(0)
    found["said"] = [_hash(*t) if t else 0 for t in texts]
    layout = _hash(*sorted(set(found["path"])))
    return found | {"layout": layout, "page": _hash(layout, *found["line"])}


def induce(blocks: list[dict]) -> tuple[int, list[int], list[int]]:
    """A layout's wrapper: its main path, paths to leave out, and hashes of the template's texts.

    ``blocks`` has each path once, after its parent, with the ``pages`` that have it, the ``words`` on
    all of them, and the template's texts (``fixed``) with their words (``fixed_words``).
    """
    place = {b["path"]: k for k, b in enumerate(blocks)}
    own = [(b["words"] - b["fixed_words"]) / b["pages"] for b in blocks]
    fixed = [f for b in blocks for f in b["fixed"]]
    if not any(own):
        # Nothing varies, so nothing tells the template from the text.
        own, fixed = [b["words"] / b["pages"] for b in blocks], []
    slots, weight = own.copy(), own.copy()
    for k in range(len(blocks) - 1, 0, -1):
        slots[place[blocks[k]["parent"]]] += slots[k]
    # Which blocks stand in an article, and how much text the articles hold.
    within = [b["role"] == CONTENT for b in blocks]
    holds = [0.0] * len(blocks)
    for k in range(1, len(blocks)):
        inside = within[place[blocks[k]["parent"]]]
        holds[k] = slots[k] if within[k] and not inside else 0.0
        within[k] = within[k] or inside
    for k in range(len(blocks) - 1, 0, -1):
        holds[place[blocks[k]["parent"]]] += holds[k]
    minor = [b["role"] >= HEADER and (2 * slots[k] <= slots[0] or (holds[0] > 0 and not within[k] and not holds[k])) for k, b in enumerate(blocks)]
    for k in range(len(blocks) - 1, 0, -1):
        weight[k] = 0 if minor[k] else weight[k]
        weight[place[blocks[k]["parent"]]] += weight[k]
    main, whole = 0, weight[0]
    # A path stands after its parent, so one walk goes down the tree.
    for k in range(1, len(blocks)):
        if whole and blocks[k]["open"] and weight[k] >= MAIN_SHARE * whole and place[blocks[k]["parent"]] == main:
            main = k
    left_out = [b["path"] for k, b in enumerate(blocks) if minor[k] and (b["role"] == FURNITURE or (b["pages"] < TEMPLATE_PAGES and not within[k]))]
    return blocks[main]["path"], left_out, fixed


def extract(page: dict, main: int, left_out: set[int], fixed: set[int]) -> str:
    """The lines of the page's blocks at and below the main path, without the template."""
    inside: list[bool] = []
    for k, (path, parent) in enumerate(zip(page["path"], page["parent"])):
        inside.append((path == main or (k > 0 and inside[parent])) and path not in left_out)
    kept: list[str] = []
    below = 0
    # From the last line to the first, as a heading depends on what follows it.
    for text, k in zip(reversed(page["line"]), reversed(page["owner"])):
        # A text is fixed at its path only.
        stays = inside[k] and page["path"][k] ^ page["said"][k] not in fixed
        if inside[k] and not stays and page["heading"][k]:
            while below > page["parent"][k]:
                below = page["parent"][below]
            stays = below == page["parent"][k] and bool(kept)
        if stays:
            kept.append(text)
        below = k if stays else -1
    return "\n".join(reversed(kept))


_LISTS = {"path": pa.int64(), "parent": pa.int32(), "role": pa.int32(), "open": pa.bool_(), "heading": pa.bool_(), "said": pa.int64(), "words": pa.int32(), "line": pa.string(), "owner": pa.int32()}
_OUTLINE = (
    "layout long, page long, path array<long>, parent array<int>, role array<int>, open array<boolean>, "
    "heading array<boolean>, said array<long>, words array<int>, line array<string>, owner array<int>"
)


def extract_pages(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """For each page ``key``, ``url`` and ``text``: the blocks of its main text, one on a line.

    A null or empty page has an empty text; pages without a host count as one host's; repeated rows
    get equal results and count once; an empty table gives an empty one. Other columns are not read.
    """
    host = F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z]+://([^/:?#]+)", 1), F.lit(""))
    rows = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"), host.alias("_host"), F.coalesce(F.col(html).cast("string"), F.lit("")).alias("_html"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                found = [outline(page) for page in part.column(3).to_pylist()]
                columns = [pa.array([f[k] for f in found], pa.int64()) for k in ("layout", "page")]
                columns += [pa.array([f[k] for f in found], pa.list_(t)) for k, t in _LISTS.items()]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *columns], names=["_key", "_url", "_host", "layout", "page", *_LISTS])

    kept = rows.select("_key", "_url", "_host").schema
    outlines = stage(rows.mapInArrow(describe, StructType(kept.fields + StructType.fromDDL(_OUTLINE).fields)), "outlines")

    # Each text counts once for a page and path. What a path holds in all is its entry without text.
    once = outlines.select("_host", "page", "path", "said", "words").dropDuplicates(["_host", "page"])
    blocks = once.select("_host", "page", F.explode(F.arrays_zip("path", "said", "words")).alias("b")).select("_host", "page", "b.*")
    texts = blocks.groupBy("_host", "path", "said", "page").agg(F.sum("words").alias("words")).groupBy("_host", "path", "said").agg(F.count("*").alias("n"), F.sum("words").alias("words"))
    texts = stage(texts, "block-texts")
    having = blocks.groupBy("_host", "path", "page").agg(F.sum("words").alias("words")).groupBy("_host", "path").agg(F.count("*").alias("pages"), F.sum("words").alias("words"))
    having = stage(having, "paths")
    fixed = (
        texts.where((F.col("said") != 0) & (F.col("n") >= TEMPLATE_PAGES)).withColumnRenamed("words", "fixed_words").join(having, ["_host", "path"])
        .where(F.col("n") > TEMPLATE_SHARE * F.col("pages"))
        .groupBy("_host", "path").agg(F.sum("fixed_words").alias("fixed_words"), F.collect_list(F.col("path").bitwiseXOR(F.col("said"))).alias("fixed"))
    )
    known = stage(having.join(fixed, ["_host", "path"], "left"), "host-paths")

    trees = outlines.select("_host", "layout", "path", "parent", "role", "open").dropDuplicates(["_host", "layout"])
    places = trees.select("_host", "layout", F.col("path").alias("_all"), F.posexplode(F.arrays_zip("path", "parent", "role", "open")).alias("k", "b"))
    places = places.select("_host", "layout", "k", "b.path", F.expr("_all[b.parent]").alias("parent"), "b.role", "b.open")
    places = places.groupBy("_host", "layout", "path").agg(F.min("k").alias("k"), *[F.first(c).alias(c) for c in ("parent", "role", "open")])
    entry = F.struct("k", "path", "parent", "role", "open", "pages", "words", F.coalesce("fixed_words", F.lit(0)).alias("fixed_words"), F.coalesce("fixed", F.array().cast("array<long>")).alias("fixed"))
    layouts = places.join(known, ["_host", "path"]).groupBy("_host", "layout").agg(F.sort_array(F.collect_list(entry)).alias("blocks"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [induce(b) for b in batch.column(2).to_pylist()]
            columns = [pa.array([f[0] for f in found], pa.int64()), *[pa.array([f[k] for f in found], pa.list_(pa.int64())) for k in (1, 2)]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["_host", "layout", "main", "left_out", "fixed"])

    wrappers = stage(layouts.mapInArrow(learn, "_host string, layout long, main long, left_out array<long>, fixed array<long>"), "wrappers")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(r, r["main"], set(r["left_out"]), set(r["fixed"])) for first in range(0, len(batch), 500) for r in batch.slice(first, 500).select(names).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=[key, url, "text"])

    names = ["path", "parent", "heading", "said", "line", "owner", "main", "left_out", "fixed"]
    schema = pages.select(key, url).withColumn("text", F.lit("")).schema
    return outlines.join(wrappers, ["_host", "layout"]).select("_key", "_url", *names).mapInArrow(read, schema)
