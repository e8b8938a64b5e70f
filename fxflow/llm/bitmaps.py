"""Bitmaps of hashes: small filters for tasks that never miss a hash, but let others pass by chance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKET_BITS = 15  # of a slot, for one of the rows that Spark builds a bitmap from


def bitmap(rows: DataFrame, hash_: Column, bits: int = 27) -> np.ndarray:
    """A bitmap with 2 to the power of ``bits`` places, in which those of all hashes are set."""
    slot = hash_.bitwiseAND(F.lit((1 << bits) - 1))
    filled = (rows.select(F.shiftright(slot, _BUCKET_BITS).alias("bucket"),
                          slot.bitwiseAND(F.lit((1 << _BUCKET_BITS) - 1)).alias("bit"))
              .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    places = np.zeros((1 << (bits - _BUCKET_BITS), 1 << (_BUCKET_BITS - 3)), np.uint8)
    for row in filled:
        places[row.bucket] = np.frombuffer(row.bits, np.uint8)
    return places.reshape(-1)


def marked(places: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit hashes may be in the bitmap."""
    slots = hashes & np.uint64(len(places) * 8 - 1)
    return (places[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)
