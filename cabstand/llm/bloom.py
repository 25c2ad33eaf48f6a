"""A blocked Bloom filter backed by a DataFrame, using only built-in Spark functions.

Each value hashes to one 512-bit block and sets one bit in each of the block's eight words.
Building the filter therefore takes one aggregation, and probing takes one single-row lookup join.
"""

import math
import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.operators.materialize import broadcast_if_small

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]


def _block_index(value: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(n_blocks))


def _bit_masks(value: Column) -> dict[str, Column]:
    """Return a single-bit mask per word, each derived from six bits of a second hash."""
    bit_hash = F.xxhash64(F.lit("bits"), value)
    one = F.lit(1).cast("long")
    shifts = (
        F.shiftright(bit_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(_WORD_COLUMNS))
    )
    return {
        word: F.call_function("shiftleft", one, shift)
        for word, shift in zip(_WORD_COLUMNS, shifts)
    }


class BlockedBloom(NamedTuple):
    """A Bloom filter with one row per non-empty block, broadcast only if it is small enough."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, column: str, bits_per_value: float = 16
    ) -> "BlockedBloom":
        """Build a filter on ``column``. 16 bits per value gives about 0.1% false positives."""
        value = F.col(column)
        n_blocks = max(
            1, math.ceil(df.count() * bits_per_value / (64 * len(_WORD_COLUMNS)))
        )
        blocks = df.groupBy(_block_index(value, n_blocks).alias("block")).agg(
            *(F.bit_or(mask).alias(word) for word, mask in _bit_masks(value).items())
        )
        return cls(broadcast_if_small(blocks), n_blocks)

    def probe(self, df: DataFrame, column: str) -> DataFrame:
        """Add a ``possible`` column that is false only if the value is definitely absent."""
        value, blocks = df[column], self.blocks
        checks = (
            blocks[word].bitwiseAND(mask) != 0
            for word, mask in _bit_masks(value).items()
        )
        might_contain = F.coalesce(
            reduce(operator.and_, checks, value.isNotNull()), F.lit(False)
        )
        joined = df.join(
            blocks, _block_index(value, self.n_blocks) == blocks["block"], "left"
        )
        return joined.select(df["*"], might_contain.alias("possible"))
