"""Tests for Kneser-Ney models and language identification."""

from collections import Counter
from math import log2

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm.kneser_ney import CharacterModel, extract_char_ngrams
from ledgerlake.llm.language_id import LanguageIdentifier
from tests.builders import collect_sorted
from tests.llm.corpora import (
    SYLLABLES,
    assert_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)


def fit_character_model(text: str, order: int) -> CharacterModel:
    return CharacterModel.estimate(
        *np.unique(extract_char_ngrams(pa.array([text]), order)[0], return_counts=True),
        order,
    )


def reference_kneser_ney_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 2.0**-16
    backoff_prob = reference_kneser_ney_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return backoff_prob
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            (count_of_counts[1] + 1)
            / (count_of_counts[1] + 2 * count_of_counts[2] + 2),
            0.1,
        ),
        0.9,
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, generate_text(seed, 5 + seed % 60, language), language)
        for seed in range(200)
        for language in SYLLABLES
    ]
    edge_cases = [(1, None, "north"), (2, "zzz", None), (3, "123", "digits")]
    return with_conflicting_columns(table(spark, rows + edge_cases, "lang string"))


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_surprisal_matches_reference_implementation(order):
    def get_ngrams(text: str) -> list[str]:
        padded = " " * (order - 1) + text + " "
        return [padded[start : start + order] for start in range(len(text) + 1)]

    train_text = generate_text(1, 80)
    test_text = generate_text(2, 6) + " zoé"
    expected = [
        -log2(reference_kneser_ney_probability(Counter(get_ngrams(train_text)), ngram))
        for ngram in get_ngrams(test_text)
    ]
    ngrams, offsets = extract_char_ngrams(
        pa.array(["another text", f"12 {test_text.upper().replace(' ', ', ')}!"]), order
    )
    assert fit_character_model(train_text, order).bits(
        ngrams[offsets[1] :]
    ) == pytest.approx(expected, rel=1e-5)


def test_probabilities_sum_to_one_for_each_context():
    model = fit_character_model(generate_text(1, 300), 4)
    for ngram in extract_char_ngrams(pa.array(["kaki mq"]), 4)[0]:
        continuations = (
            ngram & (1 << 48) - 1 | np.arange(1 << 16, dtype=np.uint64) << 48
        )
        assert np.exp2(-model.bits(continuations)).sum() == pytest.approx(1, rel=1e-5)


def test_identifies_unseen_texts_and_rejects_unidentifiable_texts(spark, labelled):
    rows = [
        (1, generate_text(1000, 8), "south"),
        (1, generate_text(1000, 8), "south"),
        (None, generate_text(1001, 8, "south").upper(), None),
        (
            2,
            generate_text(1002, 300) + " " + generate_text(1003, 200_000, "south"),
            None,
        ),
        (3, "Wyzzix phyx qwhyzz " * 20 + "kaki", None),
        (4, None, "north"),
        (5, "", None),
        (6, "12 ́ ?!", None),
    ]
    predictions = LanguageIdentifier.fit(labelled).identify(
        with_conflicting_columns(table(spark, rows, "lang string"))
    )
    assert collect_sorted(
        predictions.filter("doc_id is distinct from 3"),
        "doc_id",
        "lang_pred",
        "rejected",
    ) == [
        (None, "south", False),
        (1, "north", False),
        (1, "north", False),
        (2, "south", False),
        *[(doc_id, "und", True) for doc_id in (4, 5, 6)],
    ]
    unknown_language_row = predictions.filter("doc_id = 3").first()
    assert unknown_language_row.rejected and unknown_language_row.lang_pred in SYLLABLES
    assert predictions.filter(
        "score not between if(lang_pred = 'und', 0, 0.5) and 1"
    ).isEmpty()
    assert_columns_preserved(predictions, "score", "rejected", "lang_pred")


def test_fit_downsamples_texts_when_model_exceeds_max_grams(spark):
    rows = [(doc_id, chr(0x4E00 + doc_id) * 2, "one") for doc_id in range(400)]
    identifier = LanguageIdentifier.fit(
        table(spark, rows, "lang string"), max_grams=600
    )
    assert 0 < len(identifier.models["one"].seen[-1].hashes) <= 600


def test_ties_break_alphabetically_and_empty_training_set_predicts_undetermined(spark):
    duplicates = table(
        spark, [(1, "same words", "b"), (2, "same words", "a")], "lang string"
    )
    assert (
        collect_sorted(
            LanguageIdentifier.fit(duplicates).identify(duplicates),
            "lang_pred",
            "score",
        )
        == [("a", 0.5)] * 2
    )
    empty_identifier = LanguageIdentifier.fit(duplicates.limit(0))
    assert (
        collect_sorted(empty_identifier.identify(duplicates), "lang_pred", "rejected")
        == [("und", True)] * 2
    )
    assert empty_identifier.identify(duplicates.limit(0)).collect() == []
