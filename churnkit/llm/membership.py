"""Keep the rows that a join will need before they are moved for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that stand for the members, 8 MB whatever their number. The more members, the more other
#: rows pass as well; the join that follows drops them.
PLACES = 1 << 26


def likely_members(rows: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """The rows of ``rows`` whose ``key`` is among ``members`` (same column), and a few others.

    Every task tests its rows where they are, so a join with few members need not move the rest.
    """
    place = F.pmod(F.xxhash64(key), F.lit(PLACES)) + 1
    at = members.select(place.alias("place"))
    bits = at.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(F.col("m.bits"), F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    here = (F.bitmap_bucket_number(place) == F.col("m.part")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    return rows.join(F.broadcast(bits.alias("m")), here).select(*rows.columns)
