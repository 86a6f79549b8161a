"""Find benchmark items inside documents, allowing for small edits.

An item that may differ by ``k`` edits is cut into ``k + 1`` pieces: wherever the item stands with at most ``k``
edits, one piece at least stands there unchanged.  One automaton finds all pieces of a block of items in a
single pass over a text, and a bit-parallel edit distance verifies the place around each hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from recordflow.session import new_run_dir
from recordflow.sinks.tables import materialize

# One edit is allowed for each so many characters of an item.
CHARS_PER_EDIT = 20
# Shorter items may stand in any text by chance: a report has those that stand there word for word, but they remove no document
# that holds more than them.
MIN_CHARS = 30
# Items are searched in blocks of about this many characters.
BLOCK_CHARS = 4_000_000

_BETWEEN = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


class Piece(NamedTuple):
    """A piece of an item: the item's index, and where the piece begins in it."""

    item: int
    at: int


def plain(text: str | None) -> str:
    """``text`` with A-Z in lower case, and one space for everything between words."""
    return _BETWEEN.sub(" ", (text or "").translate(_LOWER)).strip()


def edits_allowed(item: str) -> int:
    return len(item) // CHARS_PER_EDIT if len(item) >= MIN_CHARS else 0


def edit_distance_inside(item: str, text: str) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into a part of ``text``, and where the first such part ends.

    Each bit of the integers is one row of the distance matrix; a character of ``text`` moves all rows one column on.
    """
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    up, down, distance, best = full, 0, size, (size, 0)
    for end, c in enumerate(text, 1):
        equal = where.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right, left = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(right & top) - bool(left & top)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | (full & ~(diagonal | right)), right & diagonal
        if distance < best[0]:
            best = distance, end
    return best


class ItemFinder:
    """Finds a block of benchmark items in texts; those shorter than ``least`` only as a whole text."""

    def __init__(self, items: list[tuple[int | None, str]], least: int = 0):
        self.items = items
        self.whole: dict[str, list[int | None]] = {}
        pieces: dict[str, list[Piece]] = {}
        for n, (item_id, text) in enumerate(items):
            if 0 < len(text) < least:
                self.whole.setdefault(text, []).append(item_id)
            elif text:
                parts = edits_allowed(text) + 1
                cuts = [len(text) * i // parts for i in range(parts + 1)]
                for a, b in zip(cuts, cuts[1:], strict=False):
                    pieces.setdefault(text[a:b], []).append(Piece(n, a))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str) -> dict[int | None, int]:
        """Ids of the items that ``text`` (made plain) holds, with the fewest edits found for each."""
        found = dict.fromkeys(self.whole.get(text, ()), 0)
        if not len(self.automaton):
            return found
        tried = set()
        for last, (size, places) in self.automaton.iter(text):
            for n, at in places:
                item_id, item = self.items[n]
                begin = last + 1 - size - at
                if found.get(item_id) == 0 or (n, begin) in tried:
                    continue
                tried.add((n, begin))
                if len(item) < MIN_CHARS:
                    # Short items have no edits, and have to begin and end with a word.
                    if f" {text[max(0, begin - 1) : begin + len(item) + 1].strip()} " == f" {item} ":
                        found[item_id] = 0
                    continue
                if text.startswith(item, max(begin, 0)):
                    found[item_id] = 0
                    continue
                most = edits_allowed(item)
                edits, _ = edit_distance_inside(item, text[max(0, begin - most) : begin + len(item) + most])
                if edits <= min(most, found.get(item_id, most)):
                    found[item_id] = edits
        return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """The items in blocks of bounded size; repeated texts stay, as each has its own id."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], plain(row["text"])))
        size += len(block[-1][1]) + 50
        if size > BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits`` for every benchmark item found in a document.

    Case and punctuation don't count, and one edit is allowed for each 20 characters; items under 30 characters must stand there word for
    word.  Null and empty texts and items hold nothing, and items without an id aren't reported.  Repeated rows repeat their results.
    Documents are read once for each block of items.  What a block finds is written before the next one is sent to the executors.
    """
    found, folder = None, new_run_dir(docs.sparkSession, "leaks")
    for k, items in enumerate(_blocks(benchmark.where("item_id is not null"))):
        if found is not None:
            found = materialize(found, f"blocks={k}", folder)
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(shared.value)
            for batch in batches:
                rows = [
                    (doc.as_py(), item, edits)
                    for doc, text in zip(batch.column("doc_id"), batch.column("text"), strict=True)
                    for item, edits in finder.find(plain(text.as_py())).items()
                ]
                columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits"])

        part = docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, edits long")
        found = part if found is None else found.union(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, in all their columns.

    Items shorter than ``least`` characters only remove texts that equal them.  Items need no id.
    """
    folder = new_run_dir(docs.sparkSession, "clean")
    for k, items in enumerate(_blocks(benchmark)):
        if k:
            docs = materialize(docs, f"blocks={k}", folder)
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(shared.value, least)
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index("text"))
                yield batch.filter(pa.array([not finder.find(plain(t.as_py())) for t in texts], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return leaked_items(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
