"""Licence notices in texts, also with small misspellings.

A notice's phrase that may hold ``k`` errors is split into ``k + 1`` seeds, of which one at least stands in the text
unchanged.  Seeds are found with plain substring search; around each hit, a regular expression with bounded errors
verifies the phrase and gives its span.  Words that tell one licence from another must be exact.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from recordflow.llm.words import FOLD

# One error is allowed for each so many characters of a phrase, and this many at most.
CHARS_PER_ERROR = 10
MOST_ERRORS = 3

#: Each phrase as words, its label, and the words that must be exact.
BASE = [
    ("under the mit license", "mit", "mit"),
    ("apache license version 2", "apache-2", "2"),
    ("cc by nc", "cc-by-nc", "cc by nc"),
]
MORE = [
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit", "permission granted"),
    ("gnu general public license as published by the free software foundation either version 2", "gpl-2", "general 2"),
    ("gnu general public license as published by the free software foundation either version 3", "gpl-3", "general 3"),
    ("gnu general public license version 2", "gpl-2", "general 2"),
    ("gnu general public license version 3", "gpl-3", "general 3"),
    ("gnu lesser general public license", "lgpl", "lesser"),
    ("gnu affero general public license", "agpl", "affero"),
    ("mozilla public license", "mpl", "public"),
    ("redistribution and use in source and binary forms", "bsd", "source binary"),
    ("creative commons attribution", "cc-by", "creative commons"),
    ("creative commons attribution noncommercial", "cc-by-nc", "creative commons noncommercial"),
    ("creative commons attribution non commercial", "cc-by-nc", "creative commons non commercial"),
    ("creative commons attribution sharealike", "cc-by-sa", "creative commons sharealike"),
    ("creative commons attribution share alike", "cc-by-sa", "creative commons share alike"),
    ("creative commons attribution noderivatives", "cc-by-nd", "creative commons noderivatives"),
    ("creative commons attribution noderivs", "cc-by-nd", "creative commons noderivs"),
    ("all rights reserved", "all-rights-reserved", "all rights"),
]
#: Identifiers of the line that names a file's licence, and their labels; all words must be exact.
SPDX = [
    ("mit", "mit"), ("apache 2", "apache-2"), ("gpl 2", "gpl-2"), ("gpl 3", "gpl-3"), ("lgpl", "lgpl"), ("agpl", "agpl"), ("mpl", "mpl"),
    ("bsd", "bsd"), ("cc by", "cc-by"), ("cc by nc", "cc-by-nc"), ("cc by sa", "cc-by-sa"), ("cc by nd", "cc-by-nd"),
]
MORE += [(f"spdx license identifier {name}", label, f"spdx license identifier {name}") for name, label in SPDX]

#: Bytes of words in lower case; all others become spaces.
TO_WORDS = bytes(int(b) or 32 for b in FOLD)


class Notice(NamedTuple):
    """A place where a notice stands: its label, first word, number of words and errors, and whether a base phrase is exact."""

    label: str
    word: int
    words: int
    errors: int
    base: bool


class Phrase:
    """Finds one phrase in a text of words between single spaces."""

    def __init__(self, phrase: str, label: str, exact: str, base: bool):
        self.phrase, self.label, self.exact, self.base = phrase.encode(), label, set(exact.encode().split()), base
        self.errors = 0 if self.exact == set(self.phrase.split()) else min(MOST_ERRORS, len(phrase) // CHARS_PER_ERROR)
        cuts = [len(phrase) * i // (self.errors + 1) for i in range(self.errors + 2)]
        self.seeds = [(a, self.phrase[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        self.near = regex.compile(rb"(?b)(?<= )(?:%s){e<=%d}(?= )" % (self.phrase, self.errors))

    def find(self, line: bytes, spaces: np.ndarray) -> Iterator[Notice]:
        """The phrase's places in ``line``, in which ``spaces`` are the places of all spaces."""
        begins = set()
        for at, seed in self.seeds:
            hit = line.find(seed)
            while hit >= 0:
                begins.add(hit - at)
                hit = line.find(seed, hit + 1)
        size, last = len(self.phrase), -1
        exact = sorted(b for b in begins if b > 0 and line[b - 1 : b + size + 1] == b" %s " % self.phrase)
        for begin in sorted(begins):
            nearest = bisect_left(exact, begin)
            near = exact[max(0, nearest - 1) : nearest + 1]
            if begin in near:
                span, errors = (begin, begin + size), 0
            elif self.errors and not any(abs(begin - b) < size for b in near):
                found = self.near.search(line, max(0, begin - self.errors - 1), begin + size + self.errors + 1)
                if not found or found.start() < last or not self.exact <= set(found[0].split()):
                    continue
                span, errors = found.span(), sum(found.fuzzy_counts)
            else:
                continue
            last = span[1]
            first, after = np.searchsorted(spaces, span)
            yield Notice(self.label, int(first) - 1, int(after - first) + 1, errors, self.base and not errors)


PHRASES = [Phrase(*p, True) for p in BASE] + [Phrase(*p, False) for p in MORE]


def notices(text: str | None, phrases: list[Phrase] = PHRASES) -> tuple[int, list[Notice]]:
    """The number of words in ``text``, and the notices in it by place.

    A notice inside a longer one is left out, as the longer one says more (a licence for non-commercial use only); base phrases stay.
    """
    words = (text or "").encode().translate(TO_WORDS).split()
    line = b" %s " % b" ".join(words)
    likely = [p for p in phrases if any(s in line for _, s in p.seeds)]
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32) if likely else None
    found = sorted((n for p in likely for n in p.find(line, spaces)), key=lambda n: (n.word, -n.words, n.label))
    kept, end = [], 0
    for n in found:
        if n.base or n.word + n.words > end:
            kept.append(n)
        end = max(end, n.word + n.words)
    return len(words), kept


def license_notices(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: its words, the places of base phrases, the labels found, and all notices.

    ``score`` is 1 when a phrase is exact, less the more errors the best one has, and 0 without any notice.  Null and empty
    texts have no words.  Repeated rows repeat.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                n, found = notices(text.as_py())
                base = [x for x in found if x.base]
                rows.append({
                    "doc_id": doc.as_py(), "n_words": n, "n_base": len(base),
                    "first_word": base[0].word if base else None, "last_word": base[-1].word if base else None,
                    "base_labels": ",".join(sorted({x.label for x in base})), "labels": ",".join(sorted({x.label for x in found})),
                    "score": max((1 - x.errors / 10 for x in found), default=0.0),
                    "notices": [{"label": x.label, "word": x.word, "words": x.words, "errors": x.errors} for x in found],
                })
            yield pa.RecordBatch.from_pylist(rows, kinds)

    found = pa.struct([("label", pa.string()), ("word", pa.int64()), ("words", pa.int64()), ("errors", pa.int64())])
    kinds = pa.schema([
        *((c, pa.int64()) for c in ("doc_id", "n_words", "n_base", "first_word", "last_word")),
        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("notices", pa.list_(found)),
    ])
    return docs.select("doc_id", "text").mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, notices array<struct<label:string,word:long,words:long,errors:long>>",
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices of every document."""
    return license_notices(spark.read.parquet(f"{root}/documents.parquet"))
