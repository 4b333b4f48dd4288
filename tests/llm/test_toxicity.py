"""Tests for the subsequence kernel and the toxicity classifier. The insulting sentences are synthetic test data."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm.string_kernel import (
    BIAS,
    DECAY_FACTOR,
    FLOOR,
    MAX_SKIPPED_CHARS,
    Embedding,
    KernelMachine,
)
from ledgerlake.llm.toxicity import ToxicityClassifier, tokenize_normalized
from tests.builders import collect_sorted
from tests.llm.corpora import (
    assert_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)

INSULTS = ("blockhead", "nitwit", "dimwit")
WORDS = [
    "nitwit",
    "nixtwit",
    "a",
    "hahahaha",
    "witness",
    "nitwitnitwit",
    "Ärger",
    "ärger",
]


@pytest.fixture(scope="module")
def classifier(spark):
    benign = ("block", "ahead", "witness", "knit", "dim", "you")
    injected_words = [
        INSULTS[seed % 3] if seed % 4 == 0 else benign[seed % 6] for seed in range(400)
    ]
    rows = [
        (
            seed,
            f"{generate_text(seed, 5)} {word}, {generate_text(-seed, 4)}.",
            int(word in INSULTS),
        )
        for seed, word in enumerate(injected_words)
    ]
    sentences = table(
        spark,
        [*rows, *rows[:9], (None, "kaki", 1), (400, None, 1), (401, "kaki", None)],
        "label int",
    )
    return ToxicityClassifier.fit(
        with_conflicting_columns(sentences.drop("label")), sentences
    )


def test_kernel_matches_brute_force_subsequence_sum():
    def extract_features(word: str) -> Counter:
        padded, weights = f"\n{word.lower()}\n", Counter()
        for first, second, third in combinations(range(len(padded)), 3):
            if third - first - 2 <= MAX_SKIPPED_CHARS:
                weights[
                    padded[first] + padded[second] + padded[third]
                ] += DECAY_FACTOR ** (third - first - 2)
        return weights

    vectors = [extract_features(word) for word in WORDS]
    gram_matrix = np.array(
        [
            [sum(left[key] * right[key] for key in left) for right in vectors]
            for left in vectors
        ]
    )
    embedding = Embedding.of(pa.array(WORDS))
    norms = np.sqrt(gram_matrix.diagonal())
    assert embedding.kernel(embedding) == pytest.approx(
        gram_matrix / np.outer(norms, norms), abs=1e-5
    )


def test_fast_path_for_benign_words_preserves_margins():
    model = KernelMachine.fit(WORDS[:5], np.arange(5) < 2, WORDS[:5], cost=30)
    embedding = Embedding.of(pa.array(WORDS))
    exact_margins = BIAS + np.bincount(
        embedding.words, embedding.values * model.weights[embedding.features]
    )
    assert model.margins(pa.array(WORDS)) == pytest.approx(
        np.maximum(exact_margins, FLOOR)
    )
    assert (exact_margins[:5] > 0).tolist() == [True, True, False, False, False]


def test_flags_obfuscated_insults_but_not_similar_benign_words(spark, classifier):
    obfuscated = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "d i m w i t",
        "block-head",
        "blockxhead",
        "blocckhead",
        "dimmwit",
    ]
    benign = ["blocks", "head", "witnesses", "knitting", "with", "a b c"]
    documents = table(
        spark,
        [
            (seed, f"{generate_text(seed, 6)} {word}")
            for seed, word in enumerate(obfuscated + benign)
        ],
    )
    flagged = [
        score >= 0.5
        for _, score in collect_sorted(classifier.score(documents), "doc_id", "score")
    ]
    assert flagged == [True] * len(obfuscated) + [False] * len(benign)


def test_leetspeak_digits_map_to_letters_only_inside_words(spark, classifier):
    words = tokenize_normalized(pa.array(["N1tw17 1107 ok", None, "30 bl0ckh34d"]))
    assert words.strings().to_pylist() == ["nitwi7", "1107", "ok", "30", "blockhead"]
    documents = table(
        spark,
        enumerate(["n1tw1t", "bl0ckh34d", "d 1 m w 1 t", "bl0cks", "call 555 0117"]),
    )
    assert collect_sorted(
        classifier.score(documents).filter("score >= 0.5"), "doc_id"
    ) == [(0,), (1,), (2,)]


def test_ambiguous_insult_is_flagged_only_with_a_different_insult(spark):
    labelled_phrases = (
        [("turkey donkey", 1)] * 90
        + [("nitwit", 1)] * 40
        + [("turkey", 0), ("donkey", 0)] * 6
        + [("", 0)] * 400
    )
    rows = [
        (seed, f"{generate_text(seed, 8)} {words}", label)
        for seed, (words, label) in enumerate(labelled_phrases)
    ]
    sentences = table(spark, rows, "label int")
    classifier = ToxicityClassifier.fit(sentences, sentences)
    assert classifier.ceilings == {"turk": 2 / 8, "donk": 2 / 8}
    documents = table(
        spark,
        enumerate(["kaki turkey", "turkey turkey", "donkey turkey", "kaki nitwit"]),
    )
    assert collect_sorted(
        classifier.score(documents).filter("score >= 0.5"), "doc_id"
    ) == [(2,), (3,)]


def test_scoring_handles_edge_case_rows(spark, classifier):
    long_text = generate_text(1, 200_000)
    rows = [
        (None, "dimwit"),
        (1, None),
        (2, ""),
        (2, ""),
        (3, long_text),
        (4, long_text + " Nitwit."),
    ]
    scored_df = classifier.score(with_conflicting_columns(table(spark, rows)))
    assert collect_sorted(
        scored_df.selectExpr(
            "doc_id", "score >= 0.5", "if(doc_id = 3, null, worst_word)"
        )
    ) == [
        (None, True, "dimwit"),
        *[(doc_id, False, None) for doc_id in (1, 2, 2, 3)],
        (4, True, "nitwit"),
    ]
    assert_columns_preserved(scored_df, "score")
    assert classifier.score(table(spark, [])).collect() == []


def test_defaults_to_non_toxic_without_labels(spark):
    empty_df = table(spark, [], "label int")
    assert (
        0
        < ToxicityClassifier.fit(empty_df, empty_df)
        .score(table(spark, [(1, "nitwit")]))
        .first()
        .score
        < 0.5
    )
