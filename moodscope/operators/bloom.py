"""Drops rows that cannot find a partner before a join shuffles them.

The keys of the side that is too large to broadcast are noted in a Bloom filter, a
table of small bitmaps. The filter itself is broadcast: it takes about ten bits a key
and never more than ``MAX_BITS``. Nearly all rows of the other side whose key is not
among them are dropped where they are; the few that remain by chance are dropped by the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 10
MAX_BITS = 1 << 29  # 64 MB
BITMAP_BITS = 32768  # the size of Spark's bitmap aggregates
_PROBES = 3
MAX_FLAGS = 1 << 20


def _places(key: Column) -> list[Column]:
    """The bits of a bitmap that stand for a key."""
    h = F.xxhash64(key, F.lit(1))
    return [F.shiftright(h, 15 * k).bitwiseAND(F.lit(BITMAP_BITS - 1)) for k in range(_PROBES)]


def _bitmap(key: Column, bitmaps: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(bitmaps))


def _is_set(bits: Column, place: Column) -> Column:
    byte = F.substring(bits, F.shiftright(place, 3).cast("int") + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("bigint"), place.bitwiseAND(F.lit(7)).cast("int")) == 1


def drop_unmatched(rows: DataFrame, keys: DataFrame, on: str, key_count: int) -> DataFrame:
    """``rows`` without most of those whose ``on`` is not in the ``key_count`` rows of ``keys``; none with a match is lost."""
    bitmaps = max(1, min(MAX_BITS, BITS_PER_KEY * key_count) // BITMAP_BITS)
    key = F.col(on)
    noted = (
        keys.select(_bitmap(key, bitmaps).alias("_bitmap"), F.explode(F.array(*_places(key))).alias("_place"))
        .groupBy("_bitmap")
        .agg(F.bitmap_construct_agg("_place").alias("_bits"))
    )
    may_match = [_is_set(F.col("_bits"), place) for place in _places(key)]
    met = rows.withColumn("_bitmap", _bitmap(key, bitmaps)).join(F.broadcast(noted), "_bitmap")
    for found in may_match:
        met = met.where(found)
    return met.select(*rows.columns)


def key_flags(keys: DataFrame, on: str, key_count: int) -> bytes:
    """One byte for each hash value, set if a key has it: a filter small enough to be part of an expression.

    It has 16 bytes a key, up to ``MAX_FLAGS``; more keys than that make it less selective.
    """
    flags = bytearray(min(MAX_FLAGS, 1 << max(10, (16 * key_count).bit_length())))
    places = F.crc32(F.col(on).cast("binary")) % len(flags)
    for row in keys.select(places.alias("place")).distinct().toLocalIterator():
        flags[row.place] = 1
    return bytes(flags)


def is_flagged(value: Column, flags: bytes) -> Column:
    """True for every key noted in ``flags``, and for few other values."""
    place = (F.crc32(value.cast("binary")) % len(flags)).cast("int")
    return F.substring(F.lit(flags), place + 1, F.lit(1)) == F.lit(b"\x01")
