"""Keeping rows that a join cannot match out of its shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entwine.session import stored

# One bit for each of 2**26 hash values, in maps of 2**15 bits: 8 MB at most, however many keys there are.
HASH_BITS, MAP_BITS = 26, 15


def split_by_keys(rows: DataFrame, keys: DataFrame, on: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows that may have one of the ``keys`` in their columns ``on``, and the rest, which have none.

    Every task checks its rows against a bitmap of the keys' hashes, so the rest needs no shuffle. A few rows without
    a key have the hash of one and count as possible, so the first table still has to be joined. The columns have the same
    types in both tables.
    """
    place = F.shiftrightunsigned(F.xxhash64(*on), 64 - HASH_BITS)
    number, bit = F.shiftright("_place", MAP_BITS), F.col("_place").bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    maps = stored(keys.select(place.alias("_place")).groupBy(number.alias("_map")).agg(F.bitmap_construct_agg(bit).alias("_bits")), "key-bits")
    checked = rows.withColumn("_place", place).withColumn("_number", number).join(F.broadcast(maps), F.col("_number") == F.col("_map"), "left")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1, F.lit(False))
    return checked.where(marked).select(*rows.columns), checked.where(~marked).select(*rows.columns)
