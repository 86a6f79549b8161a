"""Token ids in a compact file format: fixed-size blocks, transposed into planes and compressed.

A table of tokens is a folder of Parquet files.  Each row is a chunk: a run of whole documents in ascending order of
id, with an index (the ids and lengths of its documents, and how many ids precede it in its part) and its token ids.
The ids are cut into blocks of fixed size.  In a block, the first bits (or bytes) of all ids stand together, then the
second ones, and so on; each such plane is compressed by itself.  High planes hardly vary and nearly vanish.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from recordflow.session import new_run_dir

TOKENIZER = "byte_bpe_50k.json"
END = 0
BLOCK_IDS = 65_536
# A chunk ends with the document that brings it to this many ids.
CHUNK_IDS = 1_000_000
# A generation of remembered words ends when it holds this many; the one before it is still known.
REMEMBERED = 500_000

CHUNKS = T.StructType([
    T.StructField("part", T.IntegerType()),
    T.StructField("before", T.LongType()),
    T.StructField("n_ids", T.LongType()),
    T.StructField("doc_ids", T.ArrayType(T.LongType())),
    T.StructField("lengths", T.ArrayType(T.LongType())),
    T.StructField("bits", T.BooleanType()),
    T.StructField("planes", T.ArrayType(T.BinaryType())),
])

#: The tokenizer's own split of a text: contractions, words, numbers, signs, white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space around a space, where a cut before the space would not be one of the tokenizer's.
UNCUT = regex.compile(r"\s (?:\s|\Z)")


class WordEncoder(dict):
    """Encodes texts with a byte-level BPE tokenizer, each different word once.

    Maps a word, with the space before it, to its ids as little-endian unsigned 32-bit integers.  The tokenizer
    splits a text before it merges anything, so the ids of the parts are the ids of the text.  Texts that hold one of
    the tokenizer's added tokens, which it looks for before the split, are encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            parts = SPLIT.findall(word)
            if len(parts) > 1:
                ids = b"".join([self[p] for p in parts])
            else:
                ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) < 40:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(t in text for t in self.added):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        if UNCUT.search(text) or "\0" in text:
            return b"".join([self[p] for p in SPLIT.findall(text)])
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0")))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that later tasks know the words of earlier ones."""
    return WordEncoder(tokenizer_file)


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The compressed planes of unsigned 32-bit ``ids``: 4 byte planes, or 32 bit planes, for each block."""
    pack, out = zstandard.ZstdCompressor(level=3), []
    for begin in range(0, len(ids), BLOCK_IDS):
        rows = np.ascontiguousarray(ids[begin : begin + BLOCK_IDS], "<u4").view(np.uint8).reshape(-1, 4)
        planes = np.packbits(np.unpackbits(rows, axis=1, bitorder="little").T, axis=1) if bits else rows.T
        out += [pack.compress(p.tobytes()) for p in planes]
    return out


def from_planes(planes: list[bytes], count: int, bits: bool = False) -> np.ndarray:
    """The ``count`` ids that ``to_planes`` was given."""
    unpack, out, each = zstandard.ZstdDecompressor(), np.empty(count, "<u4"), 32 if bits else 4
    for k, begin in enumerate(range(0, count, BLOCK_IDS)):
        size = min(BLOCK_IDS, count - begin)
        rows = np.stack([np.frombuffer(unpack.decompress(p), np.uint8) for p in planes[k * each : (k + 1) * each]])
        rows = np.packbits(np.unpackbits(rows, axis=1)[:, :size].T, axis=1, bitorder="little") if bits else rows.T
        out[begin : begin + size] = np.ascontiguousarray(rows).view("<u4").ravel()
    return out


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, bits: bool = False) -> None:
    """Encode every text of ``docs`` and write the ids to ``path`` in ascending order of ``doc_id``.

    An end id follows each document; null and empty texts have nothing else.  Rows without an id come first; rows
    that share an id, or have none, are ordered by a hash of their text.  Each part is a range of this order, written
    by one task as it reads.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = word_encoder(SparkFiles.get(name)), TaskContext.get().partitionId(), 0
        end = np.array([END], "<u4").tobytes()
        doc_ids, found, size = [], [], 0

        def chunk() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(found), "<u4")
            row = [part, before, len(ids), doc_ids, [len(f) // 4 for f in found], bits, to_planes(ids, bits)]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.bool_(), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], CHUNKS.names)

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                doc_ids.append(doc)
                found.append(encoder.encode(text.as_py() or "") + end)
                size += len(found[-1]) // 4
                if size >= CHUNK_IDS:
                    yield chunk()
                    before, size = before + size, 0
                    doc_ids, found = [], []
        if doc_ids:
            yield chunk()

    place = ["doc_id", F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*place).sortWithinPartitions(*place)
    ordered.mapInArrow(chunks, CHUNKS).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers) of every document in ``path``.

    ``start`` counts the ids of all documents before it.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = {c: batch.column(c)[row].as_py() for c in CHUNKS.names}
                data = from_planes(one["planes"], one["n_ids"], one["bits"]).tobytes()
                ends = np.cumsum(one["lengths"])
                starts = ends - one["lengths"]
                columns = [
                    pa.array([one["part"]] * len(ends), pa.int32()),
                    pa.array(one["doc_ids"], pa.int64()),
                    pa.array(starts + one["before"]),
                    pa.array(one["lengths"], pa.int64()),
                    pa.array([data[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "at", "n_tokens", "ids"])

    stored = spark.read.schema(CHUNKS).parquet(path)
    # A row for each part, whose number doesn't depend on the documents'.
    sizes = stored.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()
    total, offsets = 0, []
    for part, n in sorted(sizes):
        offsets.append((part, total))
        total += n
    offsets = spark.createDataFrame(offsets, "part int, offset long")
    found = stored.mapInArrow(documents, "part int, doc_id long, at long, n_tokens long, ids binary")
    return found.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("at")).alias("start"), "n_tokens", "ids"
    )


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document's ids stand in the token files of all documents, how many they are, and their checksum.

    ``tokenizers`` is the folder of the tokenizer file (default: TOKENIZER_DIR).
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    path = new_run_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, TOKENIZER), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
