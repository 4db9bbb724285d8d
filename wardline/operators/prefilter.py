"""Rows that a join would drop, left out before they are moved for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the map that every task gets, at most 64 in a row.
MAP_BITS = 1 << 24


def _mapped(keys: DataFrame, column: str) -> tuple[DataFrame, Column, Column]:
    """The map of ``keys`` as rows of 64 bits, and the row and bit in which it has ``column``."""
    place = F.xxhash64(column).bitwiseAND(MAP_BITS - 1)
    at, bit = F.shiftright(place, 6).alias("_at"), F.expr(f"shiftleft(1L, cast(xxhash64(`{column}`) & 63 AS int))")
    return keys.select(at, bit.alias("_bit")).groupBy("_at").agg(F.bit_or("_bit").alias("_bits")), at, bit


def likely_in(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """All ``rows`` whose ``column`` is among ``keys``, and a few others.

    The keys are hashed into a map of at most ``MAP_BITS`` bits, which is sent
    to the rows. With n keys, about n / ``MAP_BITS`` of the other rows pass too, so
    a join must follow.
    """
    bits, at, bit = _mapped(keys, column)
    return rows.select("*", at).join(F.broadcast(bits), "_at").where(F.col("_bits").bitwiseAND(bit) != 0).select(*rows.columns)


def without(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` whose ``columns`` are not among ``keys``; a NULL equals nothing.

    Only rows that are likely among the keys are moved to be compared with them.
    """
    marked, keys = rows.withColumn("_key", F.struct(*columns)), keys.withColumn("_key", F.struct(*columns))
    bits, at, bit = _mapped(keys, "_key")
    placed = marked.select("*", at).join(F.broadcast(bits), "_at", "left")
    others = placed.where(F.coalesce("_bits", F.lit(0)).bitwiseAND(bit) == 0).select(*rows.columns)
    # Spark would make an anti join before it picks the likely rows, and so move all.
    compared = likely_in(marked, keys, "_key").join(keys.select(*columns, F.lit(True).alias("_found")), columns, "left")
    return others.unionAll(compared.where("_found IS NULL").select(*rows.columns))
