"""A blocked Bloom filter as a DataFrame of bounded size, for use before an exact join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits; each key sets three bits of one word.
BLOCKS = 1 << 17


def _block(key: Column) -> Column:
    return F.xxhash64(key).bitwiseAND(F.lit(BLOCKS - 1))


def _mask(key: Column) -> Column:
    bits = [F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(F.xxhash64(key), shift).bitwiseAND(F.lit(63)).cast("int"))
            for shift in (58, 50, 42)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])


def block_filter(keys: Column, rows: DataFrame) -> DataFrame:
    """One row per used word of the filter of all ``keys`` in ``rows``: BLOCKS rows at most, however
    many keys there are."""
    return (rows.select(_block(keys).alias("filter_block"), _mask(keys).alias("filter_bits"))
            .groupBy("filter_block").agg(F.bit_or("filter_bits").alias("filter_bits")))


def possible_rows(rows: DataFrame, key: Column, words: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` may be in the filter: all that are, and few others while it is sparse."""
    hit = (_block(key) == F.col("filter_block")) & (F.col("filter_bits").bitwiseAND(_mask(key)) == _mask(key))
    return rows.join(F.broadcast(words), hit, "left_semi")
