"""A size-limited bitmap filter that identifies, without a shuffle, rows that cannot match a large table of keys."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    floor,
    getbit,
    lit,
    pmod,
    substring,
    xxhash64,
)

from tremorgrid.execution import materialize

BITS_PER_KEY = 32
# Spark's bitmaps have 32,768 bits, so the filter never exceeds 64 MB.
MAX_PAGES, _PAGE_BITS = 1 << 14, 1 << 15


class BitmapFilter(NamedTuple):
    """A single-hash Bloom filter stored as bitmap pages. It has false positives but no false negatives.

    The false positive rate is about 3% up to 16 million keys and rises beyond that, which only affects performance.
    """

    pages: DataFrame
    bits: int

    @staticmethod
    def is_worthwhile(keys: int) -> bool:
        """Return whether a filter with this many keys would still reject most non-matching rows."""
        return 2 * keys <= MAX_PAGES * _PAGE_BITS

    @classmethod
    def of(cls, rows: DataFrame, key: str, count: int) -> BitmapFilter:
        """Build a filter on the ``key`` column, sized for about ``count`` distinct values."""
        num_bits = (
            min(math.ceil((count + 1) * BITS_PER_KEY / _PAGE_BITS), MAX_PAGES)
            * _PAGE_BITS
        )
        page, bit = _place(key, num_bits)
        return cls(
            materialize(
                rows.groupBy(page.alias("_page")).agg(
                    bitmap_construct_agg(bit).alias("_bits")
                )
            ),
            num_bits,
        )

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose key may be in the filter and those whose key is definitely absent."""
        page, bit = _place(key, self.bits)
        byte = conv(
            F.hex(substring("_bits", (bit / 8).cast("int") + 1, 1)), 16, 10
        ).cast("int")
        might_match = coalesce(getbit(byte, (bit % 8).cast("int")) == 1, lit(False))
        joined = rows.join(broadcast(self.pages), page == col("_page"), "left")
        return joined.where(might_match).select(*rows.columns), joined.where(
            ~might_match
        ).select(*rows.columns)


def _place(key: str, num_bits: int) -> tuple[Column, Column]:
    bit_index = pmod(xxhash64(key), lit(num_bits))
    return floor(bit_index / _PAGE_BITS), bit_index % _PAGE_BITS
