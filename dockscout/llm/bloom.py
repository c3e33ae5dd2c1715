"""A Bloom filter as a table of 64-bit words, built and probed with built-in functions (Putze and others, 2007)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockscout.storage import materialize

# The filter never has more rows than this, so it can always be broadcast. It only grows less sharp.
MAX_WORDS = 1 << 22
_HASHES_PER_WORD = 4


@dataclass(frozen=True)
class BloomFilter:
    """Each hash picks one word and sets three of its bits. Up to 16 million hashes, about 1% of others get through."""

    words: DataFrame
    size: int

    @classmethod
    def build(cls, rows: DataFrame, hashed: str, count: int) -> BloomFilter:
        """The filter of a column of about ``count`` evenly spread 64-bit hashes."""
        size = min(count // _HASHES_PER_WORD + 1, MAX_WORDS)
        words = rows.groupBy(_word_no(hashed, size).alias("_word_no")).agg(
            F.bit_or(_bits(hashed)).alias("_bits")
        )
        return cls(materialize(words), size)

    def sift(self, rows: DataFrame, hashed: str) -> DataFrame:
        """All rows whose hash is in the filter, and a few others. Nothing is shuffled."""
        has_bits = F.col("_bits").bitwiseAND(_bits(hashed)) == _bits(hashed)
        passing = rows.join(
            F.broadcast(self.words),
            (F.col("_word_no") == _word_no(hashed, self.size)) & has_bits,
        )
        return passing.drop(*self.words.columns)


def _word_no(hashed: str, size: int) -> Column:
    return F.shiftrightunsigned(hashed, 18) % size


def _bits(hashed: str) -> Column:
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hashed}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
