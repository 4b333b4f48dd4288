"""Tests for the Bloom filter used to prefilter join inputs."""

import pytest

from ledgerlake.llm import sieve


@pytest.mark.parametrize(
    "max_words, most_others", [(sieve.MAX_WORDS, 3000), (10, 90_000)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives_within_capacity(
    spark, monkeypatch, max_words, most_others
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    filtered_df = spark.range(100_000).filter(
        sieve.bloom_filter_predicate(["id"], spark.range(0, 100_000, 10))
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 != 0)"
    ).first()
    assert true_positives == 10_000 and false_positives <= most_others
