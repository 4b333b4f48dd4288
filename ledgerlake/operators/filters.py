"""Broadcast key filters that isolate the few rows a keyed transformation affects without shuffling the rest."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    xxhash64,
)

from ledgerlake.sources.scratch import Stage

# Maximum rows broadcast per Bloom filter. The false positive rate is about 2% at three million keys and rises beyond.
MAX_WORDS = 1 << 19


@dataclass(frozen=True)
class KeyFilter:
    """A key membership filter backed by a broadcast bitset. Each key sets its `mask` bits at index `word`.

    False positives are possible, but false negatives are not. Rows with the same key always get the same result.
    """

    word: Column
    mask: Column
    words: DataFrame

    @classmethod
    def of(cls, keys: DataFrame) -> "KeyFilter":
        """Build a Bloom filter from the rows of `keys`. Null is treated as a regular value."""
        return cls._of_hashes(_hash(keys), keys.select(_hash(keys).alias("_hash")))

    @classmethod
    def of_groups(cls, df: DataFrame, key: Sequence[str], having: str) -> "KeyFilter":
        """Build a Bloom filter of the keys that satisfy the SQL aggregate condition `having`, grouping by key hash."""
        key_hash = _hash(df.select(*key))
        groups = df.groupBy(key_hash.alias("_hash")).agg(
            expr(having).alias("_is_chosen")
        )
        return cls._of_hashes(key_hash, groups.filter("_is_chosen"))

    @classmethod
    def exactly(cls, df: DataFrame, column: str) -> "KeyFilter":
        """Build an exact bitmap of an integer column; nulls never match. Best for dense values like block heights."""
        word = shiftright(column, 6)
        mask = _bit_mask(col(column))
        return cls(word, mask, _build_filter_words(df, word, mask))

    @classmethod
    def _of_hashes(cls, key_hash: Column, hashes: DataFrame) -> "KeyFilter":
        return cls(
            *_word_index_and_mask(key_hash),
            _build_filter_words(hashes, *_word_index_and_mask(col("_hash"))),
        )

    def staged_by(self, stage: Stage) -> "KeyFilter":
        """Return a copy with its bitset materialized by `stage`, for reuse across jobs."""
        return replace(self, words=stage(self.words))

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the set."""
        return self._rows(df, True)

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the set."""
        return self._rows(df, False)

    def divert(
        self, df: DataFrame, step: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `step` to the rows that pass the filter and union the result with the remaining rows.

        False positives also reach `step`, so it must leave rows with keys outside the set unchanged.
        """
        return self.failing(df).unionByName(step(self.passing(df)))

    def _rows(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        is_match = coalesce(bitwise_not("_bits").bitwiseAND(self.mask), lit(1)) == 0
        joined = df.join(broadcast(self.words), self.word == col("_word"), "left")
        return joined.filter(is_match if keep_matches else ~is_match).drop(
            "_word", "_bits"
        )


def _hash(keys: DataFrame) -> Column:
    """Hash the key columns cast to their types in `keys`, since equal numbers of different types hash differently."""
    return xxhash64(
        *(col(f"`{field.name}`").try_cast(field.dataType) for field in keys.schema)
    )


def _bit_mask(value: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )


def _word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    mask1, mask2, mask3 = (
        _bit_mask(shiftright(key_hash, shift)) for shift in (0, 6, 12)
    )
    return shiftright(key_hash, 18).bitwiseAND(MAX_WORDS - 1), mask1.bitwiseOR(
        mask2
    ).bitwiseOR(mask3)


def _build_filter_words(df: DataFrame, word: Column, mask: Column) -> DataFrame:
    return df.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
