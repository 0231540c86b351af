"""Intermediate tables in the shared folder, and joins that pick rows by key."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import job_dir

#: A table of a few numbers a row is sent to every executor if it has so many rows at most.
BROADCAST_ROWS = 500_000
#: Rows of one key that a join leaves together.
TOGETHER = 20_000
#: Bits of a filter for keys; 16 MB, whatever the number of keys.
FILTER_BITS = 1 << 27


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it from there.

    This cuts the lineage: a lost executor costs a re-read of files.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_short(small: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``small``, a stored table of a few numbers a row, to be broadcast in
    joins if it is short; a longer one is joined by a shuffle."""
    short = small.limit(broadcast_rows + 1).count() <= broadcast_rows
    return F.broadcast(small) if short else small


def rows_with_keys(df: DataFrame, keys: DataFrame, key: str, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in ``keys``, a stored table.

    Where the keys are few enough to be broadcast, long texts stay where they are.
    """
    return df.join(sent_if_short(keys, broadcast_rows), key, "left_semi")


def join_counted(rows: DataFrame, keys: DataFrame, key: str, broadcast_rows: int = BROADCAST_ROWS, together: int = TOGETHER) -> DataFrame:
    """``rows`` (with a doc_id) joined with ``keys``, a stored table with one row
    for each key and the number of ``rows`` that have it, ``size``.

    A short table of keys is broadcast. Beyond that both sides are shuffled, and
    the rows of a frequent key are dealt over several tasks by their doc_id. Only
    the frequent keys are broadcast for this; they are few, since each has so
    many rows.
    """
    if keys.limit(broadcast_rows + 1).count() <= broadcast_rows:
        return rows.join(F.broadcast(keys), key)
    total = keys.agg(F.sum("size")).first()[0]
    share = max(together, total // broadcast_rows)
    parts = F.ceil(F.col("size") / share).cast("int")
    frequent = keys.where(F.col("size") > share).select(key, parts.alias("_parts"))
    dealt = rows.join(F.broadcast(frequent), key, "left").withColumn("_part", F.coalesce(F.pmod(F.xxhash64("doc_id"), "_parts").cast("int"), F.lit(0))).drop("_parts")
    copies = keys.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.join(copies, [key, "_part"]).drop("_part")


def key_filter(keys: DataFrame, key: str, n_bits: int = FILTER_BITS) -> np.ndarray:
    """A bit for each remainder of a 64-bit key: ``passes`` is true for every key
    of ``keys`` and, as long as they are fewer than the bits, for few others."""
    place = (F.pmod(F.col(key), F.lit(n_bits)) + 1).alias("place")
    bitmaps = keys.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit")).groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    out = np.zeros(n_bits // 8, np.uint8)
    for row in bitmaps.toLocalIterator():
        part = np.frombuffer(row["bits"], np.uint8)
        out[(row["bucket"] - 1) * 4096 :][: len(part)] = part[: max(len(out) - (row["bucket"] - 1) * 4096, 0)]
    return out


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which 64-bit integers a filter lets pass."""
    place = keys & np.int64(len(bits) * 8 - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
