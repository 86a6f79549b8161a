"""Conversations as training text: turns between control strings, with the assistant's words marked for the loss."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.chat_template import compile_template

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
TEMPLATE = (
    "{% for m in messages %}" + BEGIN + "{{ m.role | name }}\n"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}{% else %}{{ m.text | escape }}{% endif %}"
    + END + "{% endfor %}"
)


def escape(text: str | None) -> str:
    r"""``text`` with a backslash more in each ``<|``, ``<\|``, ``<\\|`` ..., so that it holds no control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text or "")


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_name(name: str | None) -> str:
    """``name`` in one line and without control strings."""
    return escape((name or "").replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_name(text: str) -> str:
    """What ``escape_name`` was given."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


FILTERS = {"escape": escape, "name": escape_name}
PIECES = "conv_id long, piece long, text string, loss boolean"


def formatted(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Conversations rendered with ``template``: rows of ``conv_id``, ``piece`` (from 0), ``text`` and ``loss``.

    A conversation's pieces in order make its text; those with ``loss`` are what a model learns to say.  Each
    conversation's turns (``turn``, ``role``, ``text``) are ordered by turn, then role and text; null roles and texts are empty.
    They are read and rendered one at a time, so a conversation may be longer than memory.  Its pieces stay together.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output = compile_template(template, FILTERS)
        turns = (row for batch in batches for row in batch.to_pylist())
        rows: list[tuple] = []
        for conv_id, messages in groupby(turns, itemgetter("conv_id")):
            pieces = groupby(output(messages), itemgetter(1))
            size = 0
            for k, (loss, part) in enumerate((m, t) for m, group in pieces for t in _joined(group)):
                rows.append((conv_id, k, part, loss))
                size += len(part)
                if size > 1 << 22 or len(rows) >= 5_000:
                    yield _batch(rows)
                    rows, size = [], 0
        yield _batch(rows)

    turns = conversations.select("conv_id", "turn", "role", "text")
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(render, PIECES)


def _joined(pieces: Iterator[tuple[str, bool]]) -> Iterator[str]:
    """Neighbouring pieces as one."""
    yield "".join(text for text, _ in pieces)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"conv_id": pa.int64(), "piece": pa.int64(), "text": pa.string(), "loss": pa.bool_()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], list(kinds))


class Reader:
    """Reads a conversation back from its formatted pieces, a turn at a time, and sums up what it finds."""

    def __init__(self) -> None:
        self.turns, self.said = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.rest = ""

    def feed(self, text: str, loss: bool) -> None:
        self.formatted_chars += len(text)
        if loss:
            said = unescape(text)
            self.loss_chars += len(said)
            self.said.update(said.encode())
        self.rest += text
        while END in self.rest:
            turn, _, self.rest = self.rest.partition(END)
            role, _, words = turn.removeprefix(BEGIN).partition("\n")
            self.turns.update(f"{unescape_name(role)}\n{unescape(words)}\n".encode())
            self.n_turns += 1


def read_back(pieces: DataFrame) -> DataFrame:
    """Counts and digests of turns and of the words under the loss, read from what ``formatted`` returns with its own template."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        done: list[tuple] = []
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            reader = Reader()
            for part in parts:
                reader.feed(part["text"], part["loss"])
            done.append((conv_id, reader.n_turns, reader.turns.hexdigest(), reader.loss_chars, reader.said.hexdigest(), reader.formatted_chars))
            if len(done) >= 5_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names)
                done = []
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names)

    return pieces.select(F.col("conv_id"), "piece", "text", "loss").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
