"""Tell at the scan which rows of a large table cannot match another, so that they need no shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.sources.checkpoints import checkpoint

# Each key sets three bits in a word of 64. At four keys a word, about 1% of all other keys pass too.
BITS_PER_KEY = 3
KEYS_PER_WORD = 4

# Keeps the filter to 8 MB. With more keys it lets more other rows pass, and still every match.
MAX_WORDS = 1 << 20


class BloomFilter:
    """A Bloom filter of the ``keys`` in ``other``, which is evaluated twice and so should be pinned.

    Null equals null. Rows that are put through it must have keys of the same types.
    """

    def __init__(self, other: DataFrame, keys: Sequence[str]):
        self.keys = keys
        words = min(other.count() // KEYS_PER_WORD + 1, MAX_WORDS)
        word = F.shiftrightunsigned("_digest", 6 * BITS_PER_KEY) % words
        bits = [
            f"shiftleft(1L, int(shiftright(_digest, {6 * n}) & 63))"
            for n in range(BITS_PER_KEY)
        ]
        mask = F.expr(" | ".join(bits))

        marked = self._digested(other).select(word.alias("word"), mask.alias("bits"))
        blank = other.sparkSession.range(words, numPartitions=1).select("id", F.lit(0))
        filled = marked.union(blank).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        in_order = F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
        found = F.get(
            checkpoint(filled.agg(in_order.alias("words"))).scalar(), word.cast("int")
        )
        self._passes = F.bitwise_not(found).bitwiseAND(mask) == 0

    def passed(self, rows: DataFrame) -> DataFrame:
        """Every row that has a match, and a few that have none."""
        return self._digested(rows).filter(self._passes).drop("_digest")

    def held_back(self, rows: DataFrame) -> DataFrame:
        """All other rows. None of them has a match."""
        return self._digested(rows).filter(~self._passes).drop("_digest")

    def _digested(self, rows: DataFrame) -> DataFrame:
        """As a plain column, the hash and its keys would be worked out again for each use in a filter."""
        return rows.withColumn("_digest", F.explode(F.array(F.xxhash64(*self.keys))))


def bloom_prefilter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The ``rows`` that pass a :class:`Sieve` of the pinned ``other``, ahead of an exact join on ``keys``.

    Equal values of different types hash differently, so such keys are left to that join.
    """
    alike = [
        key for key in keys if rows.schema[key].dataType == other.schema[key].dataType
    ]
    return BloomFilter(other, alike).passed(rows) if alike else rows
