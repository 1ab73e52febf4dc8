"""A compact filter for rows whose id may be in a set, to keep other rows' texts out of a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Places in the filter; 8 MB as bitmaps, however large the set is.
PLACES = 2**26


def _place(key: Column) -> Column:
    """The place of a long hash, from 1."""
    return F.pmod(key, F.lit(PLACES)) + 1


def _bitmaps(members: DataFrame, key: Column) -> DataFrame:
    """At most PLACES / 32768 rows of 4 KB: the places that members take."""
    return members.groupBy(F.bitmap_bucket_number(_place(key)).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(_place(key))).alias("_bits")
    )


def member_bits(members: DataFrame, key: Column) -> bytes:
    """One bit for each place, set where a member's hash ``key`` falls; the lowest bit of a byte comes first."""
    out = bytearray(PLACES // 8)
    for bucket, bits in _bitmaps(members, key).collect():
        out[(bucket - 1) * len(bits) : bucket * len(bits)] = bits
    return bytes(out)


def split_by_members(rows: DataFrame, id_col: str, members: DataFrame, member_col: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose long ``id_col`` may be among ``members``, and the rows whose id surely is not.

    The first part holds all members and a few other rows; the larger the set,
    the more of them, so an exact join must follow. Rows with a null id are in
    the second part.
    """
    bitmaps = _bitmaps(members.where(F.col(member_col).isNotNull()), F.xxhash64(member_col))
    place = _place(F.xxhash64(id_col))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.col(id_col).isNotNull() & (F.getbit(byte, (at % 8).cast("int")) == 1)
    # The broadcast side is bounded by the number of places.
    marked = rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(place) == F.col("_bucket"), "left").withColumn("_held", F.coalesce(held, F.lit(False)))
    return tuple(marked.where(part).drop("_bucket", "_bits", "_held") for part in (F.col("_held"), ~F.col("_held")))
