"""Bitmaps of frequent keys: a cheap first test whose excess an exact join or count removes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.llm.storage import freed_shuffles

#: Bits of a bitmap: 16 MB, however many keys there are.
BITS = 1 << 27
_BUCKET = 1 << 15


def frequent_keys(keys: DataFrame, least: int) -> np.ndarray:
    """A bitmap of the keys of ``keys (key, n)`` that occur ``least`` times."""
    frequent = keys.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    slot = F.pmod("key", F.lit(BITS))
    parts = frequent.groupBy(F.floor(slot / _BUCKET).alias("bucket")).agg(F.bitmap_construct_agg(slot % _BUCKET).alias("bits"))
    bitmap = np.zeros((BITS // _BUCKET, _BUCKET // 8), np.uint8)
    with freed_shuffles(keys.sparkSession):
        rows = parts.collect()
    for bucket, bits in rows:
        bitmap[bucket] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each of ``keys`` may be in ``bitmap``: true for all that are, and for a few others."""
    slot = keys % BITS
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
