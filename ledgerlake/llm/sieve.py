"""Prefilter selective joins with a Bloom filter to avoid shuffling large rows that won't match."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    expr,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from ledgerlake.llm.frames import ROW_KEY, join_null_safe, row_key

KEYS_PER_WORD = 6
# The filter is sent to every task, so cap its size at 32 MB.
MAX_WORDS = 1 << 22


def bloom_filter_predicate(key: Iterable[Column | str], keys_df: DataFrame) -> Column:
    """Build a predicate that tests whether `key` is in `keys_df`, with a false positive rate of about 2%.

    `keys_df` is scanned twice. If it has too many rows for a filter, the predicate is always true.
    """
    n_words = 1 + keys_df.count() // KEYS_PER_WORD
    if n_words > MAX_WORDS:
        return lit(True)

    def locate_bits(key_hash: Column) -> tuple[Column, Column]:
        bit1, bit2, bit3 = (
            call_function("shiftleft", expr("1L"), _bit_position(key_hash, i))
            for i in range(3)
        )
        return shiftrightunsigned(key_hash, 18) % n_words, bit1.bitwiseOR(
            bit2
        ).bitwiseOR(bit3)

    zeros = keys_df.sparkSession.range(n_words).selectExpr("id as word", "0L as bits")
    words = (
        zeros.union(keys_df.select(*locate_bits(xxhash64(*keys_df.columns))))
        .groupBy("word")
        .agg(bit_or("bits"))
    )
    bitmap = (
        words.toDF("word", "bits")
        .selectExpr("sort_array(collect_list(struct(word, bits))).bits")
        .scalar()
    )
    word_idx, mask = locate_bits(xxhash64(*key))
    return get(bitmap, word_idx.cast("int")).bitwiseAND(mask) == mask


def _bit_position(key_hash: Column, probe_idx: int) -> Column:
    return shiftright(key_hash, 6 * probe_idx).bitwiseAND(63).cast("int")


def join_affected(documents: DataFrame, affected_df: DataFrame, how: str) -> DataFrame:
    """Apply `join_null_safe` on the row key without shuffling documents that the Bloom filter rules out."""
    might_match = bloom_filter_predicate(
        row_key().values(), affected_df.select(*ROW_KEY)
    )
    joined_df = join_null_safe(
        documents.filter(might_match), row_key(), affected_df, how
    )
    return joined_df.union(
        join_null_safe(
            documents.filter(~might_match), row_key(), affected_df.limit(0), how
        )
    )
