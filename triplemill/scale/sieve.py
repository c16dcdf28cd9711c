"""Prefilter join input with a Bloom filter so that most of a large table is never shuffled."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from triplemill.scale.frames import with_column_evaluated_once
from triplemill.scale.pinning import MAX_BROADCAST_ROWS, Pinned, pin

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def split_by_bloom_filter(
    df: DataFrame, table: Pinned, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``table`` and rows whose key definitely is not.

    Each key in ``table`` sets a few bits in one word of a broadcast Bloom filter. The number of words is capped, so
    a very large table only raises the false positive rate. There are no false negatives, provided that the key
    columns have the same types on both sides.
    """
    num_words = min(table.rows // _KEYS_PER_WORD + 1, MAX_BROADCAST_ROWS)
    key_hash = col("_digest")
    bit_positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    single_bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), single_bits)
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(num_words))

    build_df, probe_df = (
        with_column_evaluated_once(side, "_digest", xxhash64(*on))
        for side in (table.frame, df)
    )
    bloom_filter = pin(
        build_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    ).frame
    joined_df = probe_df.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = zeroifnull("_bits").bitwiseAND(mask) == mask
    return joined_df.where(might_match).select(*df.columns), joined_df.where(
        ~might_match
    ).select(*df.columns)
