"""A filter of fixed size that knows which hashes of a large table occur more than once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

BITS = 28  # the filter has 2^BITS bits: 32 MB, whatever the size of the data
BUCKET = 1 << 15  # bits in one of Spark's bitmaps


@dataclass
class Repeats:
    """Answers yes for every repeated hash, and wrongly for few others."""

    bytes: np.ndarray

    def hold(self, hashes: np.ndarray) -> np.ndarray:
        out = np.ones(len(hashes), bool)
        for shift in (64 - BITS, 18, 0):
            bit = (hashes >> np.uint64(shift)) & np.uint64((1 << BITS) - 1)
            out &= (self.bytes[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return out


def repeats(hashes: DataFrame) -> Repeats:
    """From rows (hash, n): the hashes whose n add up to more than one."""
    return filter_of(hashes.groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1"))


def filter_of(twice: DataFrame) -> Repeats:
    """From the ``hash`` of each repeated one."""
    bits = [F.shiftrightunsigned("hash", shift).bitwiseAND((1 << BITS) - 1) for shift in (64 - BITS, 18, 0)]
    # Spark's bitmaps count from 1
    maps = (twice.select(F.explode(F.array(*bits)).alias("bit")).select((F.col("bit") + 1).alias("bit"))
            .groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
    table = np.zeros((1 << BITS) // 8, np.uint8)
    for row in maps.toLocalIterator():
        at = (row.bucket - 1) * BUCKET // 8
        table[at:at + BUCKET // 8] = np.frombuffer(row.bits, np.uint8)
    return Repeats(table)
