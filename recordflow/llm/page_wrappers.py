"""Main text of web pages, found with wrappers that are inferred for each host.

The pages of a host come from few templates.  A page is read as nested streams of block elements and texts.  Streams of the
same host are aligned one after another: what differs between two texts makes a slot, what is missing in one page becomes
optional, and what recurs in a row becomes a repeated group.  The result is a regular expression without alternatives, the
host's wrapper.  It shows which part holds the texts that change from page to page: there stands the main text.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.session import new_run_dir
from recordflow.sinks.tables import materialize

#: Comments, elements whose content is no text, tags, and texts.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|object|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<[!?][^>]*>|<(/?)([a-z][a-z0-9-]*)((?:"[^"]*"|'[^']*'|[^'"<>])*+)>|[^<]+|<""",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements inside a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small "
    "span strike strong sub sup time tt u var wbr input".split()
)
VOID = set("area base col embed hr link meta param source track".split())
#: A page may leave out the end of its head, so the head is no element; its title and scripts are dropped by themselves.
HEAD = {"head"}
#: An opening tag ends an open element of the same row.
ENDS = {k: set(v.split()) for k, v in {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}.items()}

#: Elements, and words in their classes, ids and roles, that are no part of an article.
OTHER_TAGS = set("nav header footer aside form menu dialog button fieldset".split())
OTHER_WORDS = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent notice notices alert "
    "comment comments disqus replies reply sidebar aside nav navigation navbar menu breadcrumb breadcrumbs header footer masthead "
    "share sharing social related recommended newsletter subscribe subscription login signup search widget popup modal complementary contentinfo".split()
)
#: In a name, words that tell how a page is laid out (no-sidebar, comments-open) instead of what the element is.
STATE_WORDS = set("no not has have with without open closed enabled disabled".split())
MAIN_TAGS = {"article", "main"}
#: Elements that hold the article, whatever their names.
KEPT_TAGS = {"page", "html", "body", *MAIN_TAGS}
TEXT = "#text"
GROUP = "()"
# Elements nested deeper stand beside each other in the one at this depth.
DEEPEST = 150
# Names of elements count if this share of a host's pages has them.
COMMON_NAME = 0.1
# Wrappers under construction that a task holds at a time.
HELD_HOSTS = 5_000


@dataclass
class Item:
    """A part of a wrapper: a text, an element with its content, or a group whose members come in any number and order."""

    label: str
    inner: list[Item] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    chars: int = 0
    constant: str | None = None  # a hash of the text, while it has been the same everywhere


class Element:
    """A block element of a page: its label, and the texts and elements in it."""

    __slots__ = ("label", "tag", "inner")

    def __init__(self, tag: str, label: str):
        self.tag, self.label, self.inner = tag, label, []


@lru_cache(maxsize=50_000)
def is_other_name(name: str) -> bool:
    """Whether a class, id or role names a menu, advert or the like: by its first or last word, unless it tells of a layout."""
    words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
    return bool(words) and STATE_WORDS.isdisjoint(words) and not OTHER_WORDS.isdisjoint((words[0], words[-1]))


def label_of(tag: str, attributes: str, names: frozenset[str] | None) -> str:
    """An element's tag and its names: those in ``names`` (None: all), and those of menus, adverts and the like."""
    if not attributes:
        return tag
    own = {n for m in NAMED.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").split()}
    return " ".join([tag, *sorted(n for n in own if names is None or n in names or is_other_name(n))])


def parse(page: str | None, names: frozenset[str] | None = None) -> Element:
    """The block elements of a page with their texts; open elements end where HTML ends them, or with the page.

    ``names`` are the classes, ids and roles that tell elements apart.
    """
    stack = [Element("page", "page")]

    def put(part: str | Element) -> None:
        """Add ``part`` to the innermost open element, or beside it where that is nested too deep."""
        if len(stack) <= DEEPEST:
            stack[-1].inner.append(part)
            return
        around = stack[DEEPEST - 1].inner
        if isinstance(part, Element):
            if is_other(stack[-1].label):
                part.label = stack[-1].label
            around.append(part)
            return
        if around[-1] is not stack[-1]:
            stack[-1] = Element(stack[-1].tag, stack[-1].label)
            around.append(stack[-1])
        stack[-1].inner.append(part)

    for m in TOKEN.finditer(page or ""):
        token, tag = m[0], m[3]
        if tag is None:
            if token[0] != "<" or token == "<":
                put(token)
            continue
        tag = tag.lower()
        if tag in HEAD:
            continue
        if tag in INLINE:
            if tag in ("br", "img", "input"):
                put(" ")
        elif m[2]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if at:
                del stack[at:]
        elif tag not in VOID:
            if stack[-1].tag == "p" or stack[-1].tag in ENDS.get(tag, ()):
                stack.pop()
            element = Element(tag, label_of(tag, m[4], names))
            put(element)
            if not m[4].endswith("/"):
                stack.append(element)
        else:
            put(Element(tag, tag))
    return stack[0]


def texts(element: Element) -> Iterator[str | Element]:
    """What stands in ``element``: its elements, and the text runs between them with references decoded and white space joined."""
    run: list[str] = []
    for part in [*element.inner, None]:
        if isinstance(part, str):
            run.append(part)
            continue
        if run and (text := " ".join(html.unescape("".join(run)).split())):
            yield text
        run = []
        if part is not None:
            yield part


@lru_cache(maxsize=50_000)
def is_other(label: str) -> bool:
    """Whether an element is a menu, advert, form or the like by its tag or names."""
    tag, *names = label.split(" ")
    return tag in OTHER_TAGS or tag not in KEPT_TAGS and any(map(is_other_name, names))


def text_hash(text: str) -> str:
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def wrapper_of(element: Element) -> Item:
    """The wrapper of one page: neighbours alike become repeated groups."""
    inner = [
        Item(TEXT, chars=len(part), constant=text_hash(part)) if isinstance(part, str) else wrapper_of(part)
        for part in texts(element)
    ]
    return Item(element.label, grouped(inner))


def grouped(items: list[Item]) -> list[Item]:
    """``items`` with everything from the first to the last recurring label as repeated items or one repeated group."""
    row: list[Item] = []
    for item in items:
        if row and row[-1].label == item.label != GROUP:
            row[-1] = merged(row[-1], item)
            row[-1].repeated |= item.label != TEXT
        else:
            row.append(item)
    where: dict[str, list[int]] = {}
    for k, item in enumerate(row):
        for label in {x.label for x in item.inner} if item.label == GROUP else {item.label}:
            where.setdefault(label, []).append(k)
    again = [k for places in where.values() if len(places) > 1 for k in places]
    if not again:
        return row
    begin, end = min(again), max(again) + 1
    members: dict[str, Item] = {}
    for item in row[begin:end]:
        for x in item.inner if item.label == GROUP else [item]:
            members[x.label] = merged(members[x.label], x) if x.label in members else x
            members[x.label].optional = True
    return [*row[:begin], Item(GROUP, list(members.values()), repeated=True), *row[end:]]


def merged(a: Item, b: Item) -> Item:
    """The wrapper item that covers both items of the same label."""
    return Item(
        a.label, aligned(a.inner, b.inner), a.optional or b.optional, a.repeated or b.repeated, a.chars + b.chars,
        a.constant if a.constant == b.constant else None,
    )


def aligned(a: list[Item], b: list[Item]) -> list[Item]:
    """One stream for both: equal labels are merged, and at a mismatch what only one stream has becomes optional."""
    out, i, j = [], 0, 0
    labels_a, labels_b = [x.label for x in a], [x.label for x in b]
    while i < len(a) and j < len(b):
        if labels_a[i] == labels_b[j]:
            both = merged(a[i], b[j])
            if both.label == GROUP:
                both.inner = grouped([*a[i].inner, *b[j].inner])
                both = both.inner[0] if len(both.inner) == 1 and both.inner[0].label == GROUP else both
            out.append(both)
            i, j = i + 1, j + 1
        elif labels_b[j] in labels_a[i + 1 :]:
            out.append(a[i])
            out[-1].optional, i = True, i + 1
        else:
            out.append(b[j])
            out[-1].optional, j = True, j + 1
    for item in [*a[i:], *b[j:]]:
        item.optional = True
        out.append(item)
    return grouped(out)


def changing(item: Item, alone: bool) -> int:
    """Characters in slots under ``item``, without menus and the like; all texts if the page is ``alone``."""
    if item.label == TEXT:
        return item.chars if alone or item.constant is None else 0
    return 0 if item.label != GROUP and is_other(item.label) else sum(changing(x, alone) for x in item.inner)


def main_path(wrapper: Item, pages: int) -> list[str]:
    """Labels from the page down to the element that holds the main text."""
    alone = pages < 2 or not changing(wrapper, False)
    best: tuple[int, list[str]] = (0, [])

    def articles(item: Item, path: list[str]) -> None:
        nonlocal best
        for x in item.inner:
            if x.label == GROUP:
                articles(x, path)
            elif x.label != TEXT and not is_other(x.label):
                tag, *names = x.label.split(" ")
                if tag in MAIN_TAGS or "main" in names:
                    best = max(best, (changing(x, True), [*path, x.label]), key=lambda b: (b[0], len(b[1])))
                articles(x, [*path, x.label])

    articles(wrapper, [])
    if best[0]:
        return best[1]
    path, here = [], wrapper
    while True:
        inner = [y for x in here.inner for y in (x.inner if x.label == GROUP else [x])]
        inner = [x for x in inner if x.label != TEXT and not x.repeated]
        most = max(inner, key=lambda x: changing(x, alone), default=None)
        # What changes beside the largest part, such as a title, belongs to the text as well.
        if most is None or not changing(most, alone) or changing(most, alone) < changing(here, alone):
            return path
        path, here = [*path, most.label], most


def main_text(page: str | None, path: list[str] | None = None, names: frozenset[str] | None = None) -> str:
    """The text blocks of ``page`` under ``path``, or where a wrapper of this page alone has them, joined by empty lines."""
    tree = parse(page, names)

    def at(element: Element, path: list[str]) -> Iterator[Element]:
        if not path:
            yield element
        for x in element.inner if path else ():
            if isinstance(x, Element) and x.label == path[0]:
                yield from at(x, path[1:])

    def blocks(element: Element) -> Iterator[str]:
        for part in texts(element):
            if isinstance(part, str):
                yield part
            elif not is_other(part.label):
                yield from blocks(part)

    found = "\n\n".join(b for x in at(tree, path) for b in blocks(x)) if path else ""
    if not found:
        found = "\n\n".join(b for x in at(tree, main_path(wrapper_of(tree), 1)) for b in blocks(x))
    return found


def _packed(item: Item) -> list:
    return [item.label, [_packed(x) for x in item.inner], item.optional, item.repeated, item.chars, item.constant]


def _unpacked(data: list) -> Item:
    return Item(data[0], [_unpacked(x) for x in data[1]], *data[2:])


def _rows(held: dict[str, tuple[Item, int]]) -> pa.RecordBatch:
    columns = [pa.array(list(held), pa.string()), pa.array([json.dumps(_packed(w)) for w, _ in held.values()], pa.string()), pa.array([n for _, n in held.values()], pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["host", "wrapper", "pages"])


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A wrapper for each host of the task's pages."""
    held: dict[str, tuple[Item, int]] = {}
    for batch in batches:
        names = [frozenset(n or ()) for n in batch.column("names").to_pylist()]
        for host, page, known in zip(batch.column("host").to_pylist(), batch.column("html"), names, strict=True):
            new = wrapper_of(parse(page.as_py(), known))
            old, n = held.get(host, (None, 0))
            held[host] = (merged(old, new) if old else new, n + 1)
        if len(held) > HELD_HOSTS:
            yield _rows(held)
            held = {}
    yield _rows(held)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Wrappers of the same host merged into one; rows come sorted by host, and one wrapper is held at a time."""
    host, wrapper, pages = None, None, 0
    for batch in batches:
        done = {}
        for row in batch.to_pylist():
            new = _unpacked(json.loads(row["wrapper"]))
            if wrapper is not None and row["host"] == host:
                wrapper, pages = merged(wrapper, new), pages + row["pages"]
                continue
            if wrapper is not None:
                done[host] = (wrapper, pages)
            host, wrapper, pages = row["host"], new, row["pages"]
        yield _rows(done)
    if wrapper is not None:
        yield _rows({host: (wrapper, pages)})


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        paths = [main_path(_unpacked(json.loads(r["wrapper"])), r["pages"]) for r in rows]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.list_(pa.string()))], ["host", "path"])


def host_names(pages: DataFrame) -> DataFrame:
    """``host`` and the ``names`` (classes, ids and roles) that a tenth of its pages or more have.

    Names that are made for one page or topic would make a host's wrapper grow with its pages.  A page has few names, so the list is short.
    """
    value = r"""(?i)\b(?:class|id|role)\s*=\s*["']?([^"'>]+)"""
    found = F.array_distinct(F.flatten(F.transform(F.regexp_extract_all("html", F.lit(value), F.lit(1)), lambda x: F.split(x, r"\s+"))))
    total = pages.groupBy("host").agg(F.count("*").alias("pages"))
    often = pages.select("host", F.explode(found).alias("name")).groupBy("host", "name").agg(F.count("*").alias("n"))
    often = often.join(total, "host").where(F.col("n") >= COMMON_NAME * F.col("pages"))
    return often.groupBy("host").agg(F.collect_list("name").alias("names"))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``wrapper`` (as JSON) and number of ``pages`` for every host of ``pages`` (``host``, ``html``, ``names``).

    Each task merges what it has read before anything is shuffled, and the tasks' wrappers of a host
    are merged in two steps, so that a host with very many pages has no task to itself.
    """
    kinds = "host string, wrapper string, pages long"
    parts = pages.select("host", "html", "names").mapInArrow(_infer, kinds)
    for key in ([F.col("host"), F.pmod(F.xxhash64("wrapper"), F.lit(16))], [F.col("host")]):
        parts = parts.repartition(*key).sortWithinPartitions("host", "wrapper").mapInArrow(_combine, kinds)
    return parts


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length ``n_chars`` for every row of ``pages``.

    Null and empty pages have an empty text.  Rows without a URL count as one host; repeated rows repeat.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    known, folder = pages.select("page_id", "url", "html", host.alias("host")), new_run_dir(pages.sparkSession, "pages")
    known = known.join(materialize(host_names(known), "names", folder), "host", "left")
    paths = materialize(host_wrappers(known).mapInArrow(_paths, "host string, path array<string>"), "paths", folder)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts = zip(batch.column("html"), batch.column("path").to_pylist(), batch.column("names").to_pylist(), strict=True)
            found = [main_text(page.as_py(), path, frozenset(names or ())) for page, path, names in hosts]
            columns = [batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return known.join(paths, "host", "left").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return page_texts(spark.read.parquet(f"{root}/pages.parquet"))
