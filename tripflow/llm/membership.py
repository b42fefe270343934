"""A fixed-size filter of the keys in a column, to skip rows that a later exact join would drop."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 23
_SHIFTS = (0, 21, 41)


def key_filter(keys: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """A Bloom filter of ``bits`` bits, three for each value of the bigint ``column``.

    Its size, one MiB as it stands, depends on ``bits`` alone and never on the number of keys, so it
    can be broadcast.  With many keys it lets more rows pass; the join that follows decides.
    """
    spots = F.array(*[F.shiftrightunsigned(column, shift).bitwiseAND(F.lit(bits - 1)) for shift in _SHIFTS])
    words = (keys.where(F.col(column).isNotNull()).select(F.explode(spots).alias("spot")).groupBy(F.shiftright("spot", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(spot & 63 as int))")).alias("mask")).toPandas())
    out = np.zeros(bits // 64, np.int64)
    out[words["word"].to_numpy(np.int64)] = words["mask"].to_numpy(np.int64)
    return out


def possible(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which 64-bit ``keys`` may be in the filter; never False for one that is."""
    keys, hit = keys.view(np.uint64), np.ones(len(keys), bool)
    for shift in _SHIFTS:
        spots = ((keys >> np.uint64(shift)) & np.uint64(64 * len(found) - 1)).view(np.int64)
        hit &= (found[spots >> 6] >> (spots & 63)) & 1 == 1
    return hit
