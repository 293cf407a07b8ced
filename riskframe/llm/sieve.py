"""A size-bounded Bloom filter implemented entirely with DataFrame functions.

Each key sets three bits in one 64-bit word (Putze, Sanders and Singler, "Cache-, hash- and space-efficient
Bloom filters", 2007). Words are packed into blocks of 64, one block per row, and capped at 32 MB in total, so
the filter can be broadcast regardless of the number of keys. It never produces false negatives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.runtime import materialize

_WORDS_PER_BLOCK = 64
_KEYS_PER_BLOCK = 256
_MOST_BLOCKS = 2**16
# Beyond this many keys, even the largest filter has a false positive rate of about 50%.
MAX_BLOOM_FILTER_KEYS = 2**27


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over the key columns ``on``, stored as at most ``blocks`` rows of 64-bit words."""

    table: DataFrame
    on: Sequence[str]
    blocks: int

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches. Key types must match the filter's."""
        block_index, word_index, bitmask = _locate_key_bits(self.on, self.blocks)
        might_contain = (block_index == F.col("_block")) & (
            F.bitwise_not(F.col("_cells")[word_index]).bitwiseAND(bitmask) == 0
        )
        filter_df = F.broadcast(self.table)
        return rows.join(filter_df, might_contain, "left_semi"), rows.join(
            filter_df, might_contain, "left_anti"
        )


def build_bloom_filter(keys: DataFrame, on: Sequence[str], count: int) -> BloomFilter:
    """Build a filter for about ``count`` keys, including nulls. The false positive rate is 1% up to 16 million keys."""
    num_blocks = min(count // _KEYS_PER_BLOCK + 1, _MOST_BLOCKS)
    block_index, word_index, bitmask = _locate_key_bits(on, num_blocks)
    word_indices = F.sequence(F.lit(0), F.lit(_WORDS_PER_BLOCK - 1))
    words = F.transform(
        word_indices, lambda index: F.coalesce(F.col("filled")[index], F.lit(0))
    )
    filter_df = (
        keys.groupBy(block_index.alias("_block"), word_index.alias("cell"))
        .agg(F.bit_or(bitmask).alias("bits"))
        .groupBy("_block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("cell", "bits"))).alias("filled")
        )
        .select("_block", words.alias("_cells"))
    )
    return BloomFilter(materialize(filter_df), on, num_blocks)


def _locate_key_bits(
    on: Sequence[str], num_blocks: int
) -> tuple[Column, Column, Column]:
    """Derive a key's block index, word index within the block and bitmask from separate bits of its hash."""
    key_hash = F.xxhash64(*on)
    word_index, *bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (34, 40, 46, 52)
    )
    mask1, mask2, mask3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    return (
        key_hash.bitwiseAND(2**32 - 1) % num_blocks,
        word_index,
        mask1.bitwiseOR(mask2).bitwiseOR(mask3),
    )
