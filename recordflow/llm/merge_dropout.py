"""Varied subword segmentations: byte-pair merging that skips merges by a keyed hash.

A SentencePiece BPE model merges the adjacent pair with the best score until none is left.  Here each
merge taken from that agenda is skipped with a small probability, decided by a hash of seed, document, place in the
text and piece.  The same seed gives the same ids on any cluster, and every segmentation decodes to the same text.

Pieces never cross the start of a word, so words are merged independently.  Each distinct word of a slice is first merged
without skips; occurrences that would skip none of these merges share the result, and all others are merged
on their own.  Short words are merged side by side with array operations.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from recordflow.llm.words import mix, slices

DROPOUT = 0.1
MODEL = "piece_bpe_32k.model"

_SLICE_BYTES = 6 << 20
_SHORT = (8, 16, 40)
_NONE = np.int32(2**31 - 1)
_WORD = re.compile(r"\n| *[^ \n]+| +")
_SPACE = "▁"


class MergeDropout:
    """Encodes and decodes with the BPE model in ``model_file``, whose pieces must hold spaces only in front."""

    def __init__(self, model_file: str, dropout: float = DROPOUT, seed: int = 0):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.limit, self.seed = np.uint64(int(dropout * 2**32)), np.uint64(seed)
        count = model.get_piece_size()
        usable = [i for i in range(count) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        pieces = {model.id_to_piece(i).replace(_SPACE, " "): i for i in usable}
        if any(" " in p.lstrip(" ") for p in pieces):
            raise ValueError("the model has pieces that cross the start of a word")
        self.byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.surface = [b""] * count
        for b, i in enumerate(self.byte):
            self.surface[i] = bytes([b])
        for p, i in pieces.items():
            self.surface[i] = p.encode()
        # Characters without a piece keep a negative number until they are spelled out in bytes.
        self.char = -10 - np.arange(0x110000, dtype=np.int32)
        self.char[:128] = self.byte[:128]
        for p, i in pieces.items():
            if len(p) == 1:
                self.char[ord(p)] = i
        order = {s: r for r, s in enumerate(sorted({model.get_score(i) for i in usable}, reverse=True))}
        merges = {
            pieces[p[:k]] * count + pieces[p[k:]]: (order[model.get_score(i)], i)
            for p, i in pieces.items() for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces
        }
        self.count, self.merges = count, merges
        self._hash_merges()

    def _hash_merges(self) -> None:
        """An open-addressing table of the merges, for lookups of many pairs at once."""
        keys = np.fromiter(self.merges, np.int64, len(self.merges))
        values = np.array(list(self.merges.values()), np.int32).reshape(-1, 2)
        self.bits = max(4, len(keys).bit_length() + 2)
        self.keys = np.full(1 << self.bits, -1)
        self.values = np.full((1 << self.bits, 2), _NONE, np.int32)
        slot, left, self.probes = self._slot(keys), np.arange(len(keys)), 0
        while len(left):
            free = self.keys[slot[left]] < 0
            taken, first = np.unique(slot[left[free]], return_index=True)
            placed = left[free][first]
            self.keys[taken], self.values[taken] = keys[placed], values[placed]
            left = np.setdiff1d(left, placed, assume_unique=True)
            slot[left] = (slot[left] + 1) & ((1 << self.bits) - 1)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and piece of each pair's merge; the largest number where there is none."""
        keys = np.where((left >= 0) & (right >= 0), left.astype(np.int64) * self.count + right, -2)
        slot = self._slot(keys)
        out = self.values[slot]
        wrong = np.flatnonzero(self.keys[slot] != keys)
        out[wrong] = _NONE
        for _ in range(self.probes):
            wrong = wrong[self.keys[slot[wrong]] >= 0]
            if not len(wrong):
                break
            slot[wrong] = (slot[wrong] + 1) & ((1 << self.bits) - 1)
            hit = wrong[self.keys[slot[wrong]] == keys[wrong]]
            out[hit] = self.values[slot[hit]]
            wrong = wrong[self.keys[slot[wrong]] != keys[wrong]]
        return out

    def _skips(self, word: np.ndarray, at: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether the merge into ``piece`` at place ``at`` of each word is skipped."""
        draw = mix(word + (at.astype(np.uint64) << np.uint64(32)) + piece.astype(np.uint64))
        return (draw >> np.uint64(32)) < self.limit

    def _merge_long(self, symbols: np.ndarray, word: np.uint64 | None, made: list[tuple]) -> np.ndarray:
        """The agenda for one long word, as a heap.  Without a key nothing is skipped, and merges are added to ``made``."""
        places, pieces = [], []
        n = len(symbols)
        now, after, before = symbols.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        agenda: list[tuple[int, int, int, int, int]] = []

        def add(i: int, j: int) -> None:
            if i >= 0 and j < n and now[i] >= 0 and now[j] >= 0 and (m := self.merges.get(now[i] * self.count + now[j])):
                heapq.heappush(agenda, (m[0], i, m[1], now[i], now[j]))

        for i in range(n - 1):
            add(i, i + 1)
        while agenda:
            _, i, piece, left, right = heapq.heappop(agenda)
            j = after[i]
            if now[i] != left or j >= n or now[j] != right:
                continue
            if word is None:
                places.append(i)
                pieces.append(piece)
            elif self._skips(np.array([word]), np.array([i]), np.array([piece]))[0]:
                continue
            now[i], now[j], after[i] = piece, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            add(before[i], i)
            add(i, after[i])
        made.append((np.zeros(len(places), np.int64), np.array(places, np.int64), np.array(pieces, np.int64)))
        return np.array([s for s in now if s != -1], np.int32)

    def _merge_short(self, symbols: np.ndarray, words: np.ndarray | None, merges: list[tuple]) -> None:
        """The agendas of many words at once: ``symbols`` has a row for each, filled up with -1, as is what merges consume.

        Without keys nothing is skipped, and the row, place and piece of all merges are added to ``merges``.
        """
        n, width = symbols.shape
        rank, piece = np.full((n, width + 1), _NONE), np.full((n, width + 1), _NONE)
        found = self._lookup(symbols[:, :-1].ravel(), symbols[:, 1:].ravel()).reshape(n, width - 1, 2)
        rank[:, : width - 1], piece[:, : width - 1] = found[..., 0], found[..., 1]
        rows = np.arange(n)
        now = np.concatenate([symbols, np.full((n, 2), -1, np.int32)], axis=1)  # two places that never merge: after the end, before the start
        after = np.tile(np.arange(1, width + 3, dtype=np.int16), (n, 1))
        before = np.tile(np.arange(-1, width + 1, dtype=np.int16), (n, 1))
        before[:, 0] = width + 1
        rank = np.concatenate([rank, np.full((n, 1), _NONE)], axis=1)
        piece = np.concatenate([piece, np.full((n, 1), _NONE)], axis=1)
        while True:
            at = rank.argmin(1)
            live = rank[np.arange(len(at)), at] != _NONE
            if live.sum() < 0.7 * len(live):
                symbols[rows[~live]] = now[~live, :width]
                rows, at = rows[live], at[live]
                words = None if words is None else words[live]
                now, after, before, rank, piece = (x[live] for x in (now, after, before, rank, piece))
                live = np.ones(len(rows), bool)
            if not len(rows):
                return
            r = np.flatnonzero(live)
            i = at[r]
            made = piece[r, i]
            rank[r, i] = _NONE
            if words is None:
                merges.append((rows[r], i, made))
            else:
                kept = ~self._skips(words[r], i, made)
                r, i, made = r[kept], i[kept], made[kept]
            j = after[r, i]
            k, h = after[r, j], before[r, i]
            now[r, i], now[r, j], rank[r, j] = made, -1, _NONE
            after[r, i], before[r, k] = k, i
            right, left = self._lookup(made, now[r, k]), self._lookup(now[r, h], made)
            rank[r, i], piece[r, i] = right[:, 0], right[:, 1]
            rank[r, h], piece[r, h] = left[:, 0], left[:, 1]

    def _segment(self, words: list[str], keys: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
        """The pieces of each word one after another, and how many each has.

        Without ``keys`` no merge is skipped, and word, place and piece of all merges are returned as well.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        first = np.concatenate([[0], np.cumsum(sizes)])
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.char[codes]
        counts, parts, merges = np.zeros(len(words), np.int64), [], []
        least = 0
        for width in _SHORT:
            pick = np.flatnonzero((sizes > least) & (sizes <= width))
            least = width
            for chosen in np.array_split(pick, len(pick) // 50_000 + 1) if len(pick) else []:
                place = first[chosen, None] + np.arange(width)
                table = np.where(np.arange(width) < sizes[chosen, None], symbols[np.minimum(place, len(symbols) - 1)], -1)
                made: list[tuple] = []
                self._merge_short(table, None if keys is None else keys[chosen], made)
                merges += [(chosen[r], i, p) for r, i, p in made]
                counts[chosen] = (table != -1).sum(1)
                parts.append((chosen, table[table != -1]))
        for i in np.flatnonzero(sizes > least):
            made = []
            merged = self._merge_long(symbols[first[i] : first[i + 1]], None if keys is None else keys[i], made)
            merges += [(r + i, at, p) for r, at, p in made]
            counts[i] = len(merged)
            parts.append((np.array([i]), merged))
        begins = np.cumsum(counts) - counts
        out = np.empty(counts.sum(), np.int32)
        for chosen, merged in parts:
            out[_spans(begins[chosen], counts[chosen])] = merged
        return *self._spelled(out, counts), merges

    def _skipping(self, code: np.ndarray, keys: np.ndarray, merges: list[tuple]) -> np.ndarray:
        """The occurrences (words ``code`` with ``keys``) that skip at least one of their word's ``merges``."""
        if not self.limit or not merges:
            return np.zeros(0, np.int64)
        word, place, piece = (np.concatenate([m[k] for m in merges]).astype(np.int64) for k in range(3))
        order = np.argsort(word, kind="stable")
        place, piece = place[order], piece[order]
        size = np.bincount(word, minlength=code.max() + 1)
        first = np.cumsum(size) - size
        found = []
        for part in np.array_split(np.arange(len(code)), len(code) // 200_000 + 1):
            each = size[code[part]]
            of, at = np.repeat(part, each), _spans(first[code[part]], each)
            found.append(np.unique(of[self._skips(keys[of], place[at], piece[at])]))
        return np.concatenate(found)

    def _spelled(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters that have no piece become the pieces of their bytes."""
        unknown = np.flatnonzero(symbols < 0)
        if not len(unknown):
            return symbols, counts
        spelled = [self.byte[list(chr(-10 - c).encode("utf-8", "surrogatepass"))] for c in symbols[unknown].tolist()]
        extra = np.array([len(s) for s in spelled]) - 1
        size = np.ones(len(symbols), np.int64)
        size[unknown] += extra
        out = np.repeat(symbols, size)
        out[_spans((np.cumsum(size) - size)[unknown], extra + 1)] = np.concatenate(spelled)
        word = np.repeat(np.arange(len(counts)), counts)[unknown]
        return out, counts + np.bincount(word, extra, len(counts)).astype(np.int64)

    def encode(self, texts: list[str], keys: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's begin.

        ``keys`` (an integer for each text) make equal texts draw different segmentations.
        """
        words, sizes = [], np.zeros(len(texts), np.int64)
        for n, text in enumerate(texts):
            if text:
                if text[0] == " " or "  " in text or "\0" in text:
                    own = _WORD.findall(" " + text)
                else:
                    own = (" " + text).replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")
                words += own
                sizes[n] = len(own)
        if not words:
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        coded = pa.array(words, pa.large_string()).dictionary_encode()
        code, distinct = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
        owner = np.repeat(np.arange(len(texts)), sizes)
        nth = (np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.uint64)
        keys = np.zeros(len(texts), np.int64) if keys is None else keys
        drawn = mix(mix(keys.view(np.uint64) + self.seed)[owner] + nth)
        ids, counts, merges = self._segment(distinct)
        own = self._skipping(code, drawn, merges)
        if len(own):
            more, sizes_of_own, _ = self._segment([distinct[i] for i in code[own].tolist()], drawn[own])
            code[own] = len(distinct) + np.arange(len(own))
            ids, counts = np.concatenate([ids, more]), np.concatenate([counts, sizes_of_own])
        begins = np.cumsum(counts) - counts
        total = np.concatenate([[0], np.cumsum(counts[code])])
        return ids[_spans(begins[code], counts[code])], total[np.concatenate([[0], np.cumsum(sizes)])]

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text that ``ids`` encode."""
        data = b"".join(map(self.surface.__getitem__, np.asarray(ids).tolist()))
        return data[1:].decode("utf-8", "surrogatepass")


def _spans(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices ``begin`` to ``begin + size`` of every span, one span after another."""
    total = np.cumsum(sizes)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(begins - (total - sizes), sizes)


def segmented(docs: DataFrame, model_file: str, dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """``doc_id``, the number of tokens, the ``ids`` of a varied segmentation, and whether they decode to the text.

    The text of a document is encoded whole; null and empty texts have no ids.  Rows that repeat an id and text
    get the same ids.  The model is sent to all executors.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = MergeDropout(SparkFiles.get(name), dropout, seed)
        for batch in batches:
            begin = 0
            for part in slices(batch.column("text"), _SLICE_BYTES):
                doc_ids = batch.column("doc_id")[begin : begin + len(part)].cast(pa.int64())
                begin += len(part)
                texts = [t or "" for t in part.to_pylist()]
                ids, first = coder.encode(texts, doc_ids.fill_null(-1).to_numpy())
                same = [coder.decode(ids[a:b]) == t for t, a, b in zip(texts, first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(np.diff(first)), pa.ListArray.from_arrays(first.astype(np.int32), ids), pa.array(same)],
                    ["doc_id", "n_tokens", "ids", "lossless"],
                )

    schema = "doc_id long, n_tokens long, ids array<int>, lossless boolean"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def document_segmentations(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """A varied segmentation of every document; ``tokenizers`` is the folder of the model (default: TOKENIZER_DIR)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return segmented(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, MODEL))
