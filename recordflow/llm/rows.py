"""Rows of a documents table, named by id and text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark's bitmap functions make parts of this many bits (4 KB).
PART_BITS = 32_768
BITS_PER_ID, MOST_PARTS = 16, 4096


def without_rows(docs: DataFrame, named: DataFrame, how: str = "left_anti") -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` and text hash stand in ``named`` (with "left_semi": only those).

    ``named`` has ``doc_id`` and ``text_hash``, which is ``xxhash64`` of the text.  A null id equals a null id, and
    rows that share an id but not the text are told apart.
    """
    left, right = docs.alias("docs"), named.select("doc_id", "text_hash").alias("named")
    same = F.col("docs.doc_id").eqNullSafe(F.col("named.doc_id")) & (F.xxhash64("docs.text") == F.col("named.text_hash"))
    return left.join(right, same, how).select(docs.columns)


def with_likely_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with every row whose ``doc_id`` stands in ``ids``, and few of the others (about 6 %).

    Put before a join with ``ids``, it saves moving texts that the join would drop.  Every task gets a bitmap of hashed ids.
    This takes 2 bytes for each id and never more than 16 MB; beyond 8 million ids more of the other rows stay.
    ``ids`` is read more than once, so it should be a written table.
    """
    parts = min(ids.count() * BITS_PER_ID // PART_BITS + 1, MOST_PARTS)
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(parts * PART_BITS))
    bitmap = (
        ids.select(place.alias("place"))
        .groupBy(F.bitmap_bucket_number("place").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    )
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(bitmap["bits"], (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    marked = F.getbit(byte, (bit % 8).cast("int")) == 1
    return docs.join(F.broadcast(bitmap), (F.bitmap_bucket_number(place) == bitmap["part"]) & marked, "left_semi")
