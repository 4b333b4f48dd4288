"""Tests for SuperMinHash, union-find and near-duplicate grouping."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from ledgerlake.llm import near_dedup
from ledgerlake.llm.arrays import splitmix64
from ledgerlake.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from ledgerlake.llm.superminhash import SIGNATURE_SIZE, ShingleSets
from ledgerlake.llm.union_find import link_to_component_roots
from tests.builders import collect_sorted
from tests.llm.corpora import (
    assert_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)


def test_early_stopping_signature_matches_full_shuffle():
    shingle_sets = ShingleSets.of(
        pa.array([generate_text(size, size) for size in (1, 9, 60, 900)]), 3
    )
    for i, signature in enumerate(shingle_sets.signatures()):
        states = [
            shingle_sets.hashes[shingle_sets.offsets[i] : shingle_sets.offsets[i + 1]]
        ]
        expected = [2**64] * SIGNATURE_SIZE
        for _ in range(SIGNATURE_SIZE):
            states.append(splitmix64(states[-1]))
        for draws in np.stack(states[1:], axis=1).tolist():
            slots = list(range(SIGNATURE_SIZE))
            for rank, draw in enumerate(draws):
                swap_index = rank + ((draw >> 32) * (SIGNATURE_SIZE - rank) >> 32)
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                expected[slots[rank]] = min(
                    expected[slots[rank]], (rank << 32) + draw % 2**32
                )
        assert signature.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    word_ranges = (range(30), range(10, 40))
    texts = [
        " ".join(f"{pair}-{word}" for word in words)
        for pair in range(500)
        for words in word_ranges
    ]
    signatures = ShingleSets.of(pa.array(texts), 1).signatures()
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert (
        abs(estimates.mean() - 0.5) < 0.01
        and estimates.var() < 0.7 * 0.25 / SIGNATURE_SIZE
    )


def test_union_find_merges_forests_across_tasks(spark):
    nodes = random.Random(1).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[2:])]
    roots_df = link_to_component_roots(
        spark.createDataFrame(edges, "high bigint, low bigint"), links_per_forest=60
    )
    components = sorted(nodes[::2]), sorted(nodes[1::2])
    assert collect_sorted(roots_df) == sorted(
        (node, root) for root, *members in components for node in members
    )


def test_groups_match_brute_force_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 30)
    rng, texts = random.Random(7), [
        generate_text(seed, 80).split() for seed in range(3)
    ]
    for i in range(240):
        variant = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            variant[rng.randrange(len(variant))] = f"edit{i}"
        texts.append(variant)
    texts += [
        f"{generate_text(9, 60)} {generate_text(seed, seed % 25, 'south')}".split()
        for seed in range(120)
    ]
    rng.shuffle(texts)

    shingles, component_ids = [
        set(zip(words, words[1:], words[2:])) for words in texts
    ], list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if 100 * len(shingles[left] & shingles[right]) >= 85 * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = [low if root == high else root for root in component_ids]
    result_df = find_near_duplicates(
        table(spark, enumerate(map(" ".join, texts))), shingle_words=3, similarity=0.85
    )
    expected = [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(component_ids)
    ]
    assert (
        collect_sorted(result_df, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )


def test_deduplication_keeps_one_row_per_group_on_edge_cases(spark):
    long_text = generate_text(1, 200_000)
    words = [f"w{i}" for i in range(14)]
    rows = [
        *[(1, "Two words")] * 2,
        (None, "two\tWORDS "),
        (None, "alone without an id"),
        (2, None),
        (3, None),
        (4, ""),
        (5, " "),
        (6, long_text),
        (7, long_text + " more"),
        (8, "Élan"),
        (9, "élan"),
        (10, " ".join(words)),
        (11, " ".join(words[:12])),
        (12, " ".join(words[3:])),
    ]
    documents = with_conflicting_columns(table(spark, rows))
    deduplicated_df = drop_near_duplicates(documents)
    assert [doc_id for (doc_id,) in collect_sorted(deduplicated_df, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        5,
        6,
        8,
        9,
        10,
        12,
    ]
    assert deduplicated_df.columns == documents.columns
    assert_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []
