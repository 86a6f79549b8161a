"""Secrets in texts: fixed patterns, and a conditional random field that tags tokens.

The field labels each token as outside, beginning or continuing a secret, from its shape, the words around it
and what else its text holds; the best labels are found with the Viterbi algorithm.  It learns from a bounded sample of
the documents themselves, where the patterns supply the labels, while its features never say whether a pattern matched.
Tokens that look like plain words can be secrets only near a word that names one.  All others are outside, so a text falls apart into
short runs that are decoded alone.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The fixed patterns, in the order in which kinds are listed; group "value" is the secret.
PATTERNS = {
    "assign": re.compile(
        r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
        r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)"""
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}
#: The fewest characters of a secret of each kind.
LEAST = {"assign": 6, "access": 20, "hex": 24}
#: A text has no match of a kind without one of these.
HINTS = {
    "assign": re.compile(r"[:=]"),
    "access": re.compile(r"AKIA"),
    "hex": re.compile(r"[0-9a-f]{24}"),
}
LEARNED = "tagged"

#: A token: characters that secrets are made of.
TOKEN = re.compile(r"[A-Za-z0-9+/_.=@-]+|[^\sA-Za-z0-9+/_.=@-]")
#: A token that may belong to a secret: eight or more characters, letters and digits among them.
SUSPECT = re.compile(r"(?<![A-Za-z0-9+/_.=@-])(?=[A-Za-z0-9+/_.=@-]{8})(?=[+/_.=@0-9-]*[A-Za-z])(?=[A-Za-z+/_.=@-]*[0-9])[A-Za-z0-9+/_.=@-]+")
#: Words that name a secret.
NAMES = re.compile(r"(?i)pass|secret|token|key|auth|credential|pwd|bearer")
#: The next few tokens after such a word; each may belong to a secret, whatever it looks like.
NAMED = re.compile(
    r"(?i)(?<![a-z])(?:pass(?:word|wd|phrase|code)?|secret|token|key|auth|credentials?|pwd|bearer)(?![a-z])"
    r"""(?P<next>(?:[\s:="']{1,5}[A-Za-z0-9+/_.=@-]+){1,4})"""
)
WORD = re.compile(r"(?=[+/_.=@-]*[A-Za-z0-9])[A-Za-z0-9+/_.=@-]+")

#: A word as texts have it: in one case, or with a capital at its beginning.
PLAIN = re.compile(r"[A-Z]?[a-z]*[.-]?|[A-Z]+")

OUTSIDE, BEGIN, INSIDE = range(3)
FEATURES = 1 << 12
# At most this many documents are learned from.
SAMPLE = 4_000
CONTEXT = 60
#: What may stand between a secret and its name.
VARIANTS = (" ", " is ", ": ", " was ")


class Field(NamedTuple):
    """Weights of the random field: for each hashed feature and label, and for each pair of neighbouring labels."""

    features: np.ndarray
    pairs: np.ndarray


class Run(NamedTuple):
    """Neighbouring suspect tokens: where each begins and ends, and the features of each."""

    spans: list[tuple[int, int]]
    features: list[list[int]]


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of every secret that a fixed pattern finds, by start and then in the order of kinds."""
    found = []
    for kind, pattern in PATTERNS.items():
        if HINTS[kind].search(text):
            for m in pattern.finditer(text):
                value = m["value"] if kind == "assign" else m[0]
                if len(value) >= LEAST[kind]:
                    found.append((m.start(), kind, m.end()))
    order = list(PATTERNS)
    return sorted(found, key=lambda x: (x[0], order.index(x[1])))


def pattern_values(text: str) -> list[tuple[int, int]]:
    """Where the secrets themselves stand that the fixed patterns find, without the words that name them."""
    found = []
    for kind, pattern in PATTERNS.items():
        group = "value" if kind == "assign" else 0
        found += [m.span(group) for m in pattern.finditer(text) if len(m[group]) >= LEAST[kind]] if HINTS[kind].search(text) else []
    return found


def _number(name: str) -> int:
    return int.from_bytes(hashlib.blake2b(name.encode("utf-8", "replace"), digest_size=4).digest(), "little") % FEATURES


def _shape(token: str) -> list[str]:
    kinds = re.sub(r"[a-f]+", "h", re.sub(r"[g-z]+", "a", re.sub(r"[A-Z]+", "A", re.sub(r"[0-9]+", "0", token))))
    digits = sum(c.isdigit() for c in token) / len(token)
    return [
        f"length {min(len(token).bit_length(), 8)}", f"long {len(token) >= 16}", f"classes {''.join(sorted(set(kinds)))}",
        f"digits {int(digits * 4)}", f"changes {min(len(kinds) // 3, 6)}", f"variety {min(len(set(token)) // 4, 5)}",
    ]


def runs(text: str) -> Iterator[Run]:
    """The runs of suspect tokens in ``text``, each with the features that its labels depend on."""
    run, last = Run([], []), -1
    spans = {m.span() for m in SUSPECT.finditer(text)}
    for named in NAMED.finditer(text):
        spans |= {m.span() for m in WORD.finditer(text, *named.span("next"))}
    if not spans:
        return
    file = [f"file names secrets {bool(NAMES.search(text))}", f"file has code {'{' in text or ';' in text}"]
    for start, end in sorted(spans):
        token = text[start:end]
        if run.spans and (start - last > 3 or text[last:start].strip()):
            yield run
            run = Run([], [])
        before = [t for t in TOKEN.findall(text[max(0, start - CONTEXT) : start])[-4:]]
        after = TOKEN.findall(text[end : end + CONTEXT])[:1]
        named = bool(NAMES.search(" ".join(before)))
        words = [
            f"names {named}", f"names {named}, plain word {bool(PLAIN.fullmatch(token))}", f"named inside {bool(NAMES.search(token))}",
            f"before {before[-1] if before and len(before[-1]) == 1 else 'word'}", f"after {after[0] if after and len(after[0]) == 1 else 'word'}",
        ]
        run.spans.append((start, end))
        run.features.append([_number(f) for f in ("any", *_shape(token), *words, *file)])
        last = end
    if run.spans:
        yield run


def viterbi(scores: np.ndarray, pairs: np.ndarray) -> list[int]:
    """The best labels for a run, given each token's ``scores`` and those of neighbouring labels; a run starts after "outside"."""
    best, back = scores[0] + pairs[OUTSIDE], []
    for row in scores[1:]:
        total = best[:, None] + pairs
        back.append(total.argmax(0))
        best = total.max(0) + row
    labels = [int(best.argmax())]
    for b in reversed(back):
        labels.append(int(b[labels[-1]]))
    return labels[::-1]


def _expected(scores: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each token's label and expected number of each pair of labels, by forward and backward sums."""
    sums = lambda x, axis: np.log(np.exp(x - (m := x.max(axis, keepdims=True))).sum(axis)) + m.squeeze(axis)
    n = len(scores)
    ahead, behind = np.zeros((n, 3)), np.zeros((n, 3))
    ahead[0] = scores[0] + pairs[OUTSIDE]
    for i in range(1, n):
        ahead[i] = sums(ahead[i - 1][:, None] + pairs, 0) + scores[i]
    for i in range(n - 2, -1, -1):
        behind[i] = sums(pairs + (scores[i + 1] + behind[i + 1])[None], 1)
    whole = sums(ahead[-1], 0)
    each = np.exp(ahead + behind - whole)
    both = np.zeros((3, 3))
    both[OUTSIDE] += each[0]
    for i in range(1, n):
        both += np.exp(ahead[i - 1][:, None] + pairs + (scores[i] + behind[i])[None] - whole)
    return each, both


def train(examples: list[tuple[Run, list[int]]], rounds: int = 6, rate: float = 0.3, decay: float = 1e-3) -> Field:
    """The field under which the labels of ``examples`` are likely; each step follows one run's gradient."""
    weights, pairs = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    pairs[OUTSIDE, INSIDE] = -20.0  # nothing continues what hasn't begun
    seen, seen_pairs = np.full((FEATURES, 3), 1e-2), np.full((3, 3), 1e-2)
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for k in order.permutation(len(examples)):
            run, labels = examples[k]
            each, both = _expected(np.stack([weights[f].sum(0) for f in run.features]), pairs)
            both, each = -both, -each
            for i, label in enumerate(labels):
                each[i, label] += 1
                both[labels[i - 1] if i else OUTSIDE, label] += 1
            for f, step in zip(run.features, each, strict=True):
                step = step - decay * weights[f]
                seen[f] += step**2
                weights[f] += rate * step / np.sqrt(seen[f])
            seen_pairs += both**2
            pairs += rate * both / np.sqrt(seen_pairs)
    return Field(weights, pairs)


def made_up(rng: random.Random) -> str:
    """A secret of some kind: a word with digits, letters in mixed case, letters and digits, or groups of them."""
    if rng.random() < 0.25:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)) + rng.choices(string.digits, k=rng.randint(1, 4)))
    letters = rng.choice([string.ascii_letters, string.ascii_letters + string.digits, string.ascii_lowercase + string.digits, string.hexdigits])
    value = "".join(rng.choices(letters, k=rng.randint(7, 40)))
    return "-".join(value[i : i + 5] for i in range(0, len(value), 5)) if rng.random() < 0.2 else value


def with_labels(text: str, secrets: list[tuple[int, int]]) -> list[tuple[Run, list[int]]]:
    """The runs of ``text`` with their labels, given where secrets stand."""
    out = []
    for run in runs(text):
        labels: list[int] = []
        owners = [next((i for i, (s, e) in enumerate(secrets) if s < b and a < e), None) for a, b in run.spans]
        for k, owner in enumerate(owners):
            labels.append(OUTSIDE if owner is None else INSIDE if k and owners[k - 1] == owner else BEGIN)
        out.append((run, labels))
    return out


def labelled(text: str) -> list[tuple[Run, list[int]]]:
    """The runs of ``text`` with the labels that the fixed patterns imply.

    So that the field learns more than the patterns know, each named secret comes again with made-up values of other kinds in its place, behind other
    signs and words, and with plain words of the text, which are no secrets.
    """
    values, rng = pattern_values(text), random.Random(text)
    out = with_labels(text, values)
    plain = [w for w in text.split() if PLAIN.fullmatch(w)]
    for start, end in values:
        lead, after = text[max(0, start - CONTEXT) : start].rstrip(" :=\"'"), text[end : end + CONTEXT] * rng.randint(0, 1)
        if not NAMES.search(lead[-10:]):
            continue
        for sign in VARIANTS:
            at = len(lead) + len(sign)
            value = made_up(rng)
            out += with_labels(lead + sign + value + after, [(at, at + len(value))])
            out += with_labels(lead + sign + " ".join(rng.choices(plain or ["none"], k=3)) + after, [])
    return out


def learned_spans(text: str, field: Field) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of every secret that the random field finds."""
    found: list[tuple[int, str, int]] = []
    for run in runs(text):
        labels = viterbi(np.stack([field.features[f].sum(0) for f in run.features]), field.pairs)
        for (start, end), label in zip(run.spans, labels, strict=True):
            if label == INSIDE and found:
                found[-1] = found[-1][0], LEARNED, end
            elif label != OUTSIDE:
                found.append((start, LEARNED, end))
    return found


def all_spans(text: str, field: Field) -> list[tuple[int, str, int]]:
    """Secrets that patterns find, and those that only the field finds (touching none of the first), by start."""
    base = pattern_spans(text)
    more = [x for x in learned_spans(text, field) if not any(s < x[2] and x[0] < e for s, _, e in base)]
    return sorted(base + more, key=lambda x: x[0]) if more else base


def fit(docs: DataFrame, sample: int = SAMPLE) -> Field:
    """A field learned from at most ``sample`` documents that hold suspect tokens: those with the smallest hashes."""
    place = F.xxhash64("text")
    texts = docs.where(F.col("text").rlike(r"[0-9][A-Za-z]|[A-Za-z][0-9]")).select("text", place.alias("place"))
    last = texts.select("place").orderBy("place").limit(sample).agg(F.max("place")).first()[0]
    chosen = texts.where(F.col("place") <= last).limit(sample).select("text")
    rows = chosen.mapInArrow(_examples, "start long, features array<array<int>>, labels array<int>")
    examples = [(Run([], r["features"]), r["labels"]) for r in rows.orderBy(F.xxhash64("features", "labels")).collect()]
    return train(examples)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [x for text in batch.column("text") for x in labelled(text.as_py())]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([run.spans[0][0] for run, _ in found], pa.int64()),
                pa.array([run.features for run, _ in found], pa.list_(pa.list_(pa.int32()))),
                pa.array([labels for _, labels in found], pa.list_(pa.int32())),
            ],
            ["start", "features", "labels"],
        )


def joined(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def secret_spans(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """For every row of ``docs``: its secrets as ``kind:start:end`` (``spans``), and counts and digest of the pattern ones.

    Places count characters; an end is exclusive.  Null and empty texts hold no secrets.  Repeated rows repeat.
    """
    field = field or fit(docs)
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, spans = [], [], []
            for text in batch.column("text"):
                found = all_spans(text.as_py() or "", shared.value)
                base = [x for x in found if x[1] != LEARNED]
                counts.append([sum(x[1] == kind for x in base) for kind in PATTERNS])
                digests.append(hashlib.sha256(joined(base).encode()).hexdigest())
                spans.append(joined(found))
            columns = [pa.array([c[k] for c in counts], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *columns, pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def redacted(docs: DataFrame, field: Field | None = None, mask: str = "[secret]") -> DataFrame:
    """``docs`` with ``mask`` in place of every secret in ``text``; all other columns and all documents stay."""
    shared = docs.sparkSession.sparkContext.broadcast(field or fit(docs))

    def clean(text: str | None) -> str | None:
        spans = all_spans(text, shared.value) if text else []
        parts, at = [], 0
        for start, _, end in spans:
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if spans else text

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k = batch.schema.get_field_index("text")
            texts = pa.array([clean(t.as_py()) for t in batch.column(k)], batch.schema.field(k).type)
            yield batch.set_column(k, batch.schema.field(k), texts)

    return docs.mapInArrow(scan, docs.schema)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document."""
    return secret_spans(spark.read.parquet(f"{root}/documents.parquet"))
