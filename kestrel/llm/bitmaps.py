"""Fixed-size bitmaps of key hashes, to drop most rows without a partner before a join.

A bitmap has the same number of bits however many keys it holds, so it can be
sent to every task. It never drops a row that has a partner; the exact join
that follows removes the rest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 24
_BLOCK = 32_768  # bits in one block of Spark's bitmap functions


def key_bitmap(keys: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """The bits of the non-null 64-bit hashes in ``column``, 2**bits in all, built by a distributed aggregate."""
    slot = F.shiftrightunsigned(F.col(column), 64 - bits) + 1
    blocks = (keys.where(F.col(column).isNotNull()).select(slot.alias("slot"))
              .groupBy(F.bitmap_bucket_number("slot").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    out = np.zeros((2 ** bits // _BLOCK, _BLOCK // 8), np.uint8)
    for row in blocks.collect():  # 2**bits bits at most
        out[row["block"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit hashes may be keys."""
    slot = hashes >> np.uint64(64 - (len(bitmap) * 8).bit_length() + 1)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & np.uint8(1) != 0


def may_match(bitmap: np.ndarray, column: Column) -> Column:
    """The same test as a Spark column over a 64-bit hash."""
    @F.pandas_udf("boolean")
    def test(h: pd.Series) -> pd.Series:
        return pd.Series(in_bitmap(bitmap, h.to_numpy(np.int64).view(np.uint64)))

    return test(column)
