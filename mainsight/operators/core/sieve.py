"""Bloom filter pre-filtering: separate the rows of a large table that cannot match a set of keys, without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.session import get_broadcast_threshold

_BYTES_PER_WORD = 16


def sieve(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches, comparing null-safely on the columns of `keys_df`.

    Builds a Bloom filter in which each key sets two bits of one word. Its size is capped at the broadcast threshold
    regardless of the key count; more keys only add false positives, which the subsequent exact join removes.
    """
    num_words = get_broadcast_threshold(df.sparkSession) // _BYTES_PER_WORD
    # Equal values of different types have different hashes.
    if num_words < 1 or df.select(keys_df.columns).dtypes != keys_df.dtypes:
        return df, df.limit(0)
    key_hash = F.xxhash64(*keys_df.columns)
    one = F.lit(1).cast("bigint")
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", one, F.pmod(F.shiftright(key_hash, offset), 64).cast("int")
        )
        for offset in (0, 6)
    )
    word_index = F.pmod(F.shiftright(key_hash, 12), num_words)
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi"), df.join(
        F.broadcast(bloom_df), might_contain, "left_anti"
    )
