"""Tests for the positional index and benchmark contamination detection."""

import random

from ledgerlake.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    report_from_index,
)
from ledgerlake.llm.positional_index import PositionalIndex
from tests.builders import collect_sorted
from tests.llm.corpora import (
    assert_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)


def make_benchmark(spark, *items):
    return with_conflicting_columns(
        spark.createDataFrame(list(items), "item_id string, text string")
    )


def brute_force_covered_positions(
    words: list[str], item: list[str], size: int, slop: int
) -> set[int]:
    """Check every span and return the positions covered by minimal spans that contain a window as a subsequence."""

    def contains_window(start: int, end: int, window: list[str]) -> bool:
        span = iter(words[start:end])
        return all(word in span for word in window)

    positions = set()
    for window in (
        item[offset : offset + size] for offset in range(max(len(item) - size + 1, 1))
    ):
        for start in range(len(words)):
            for end in range(
                start + len(window), min(start + len(window) + slop, len(words)) + 1
            ):
                can_shrink = contains_window(start + 1, end, window) or contains_window(
                    start, end - 1, window
                )
                if contains_window(start, end, window) and not can_shrink:
                    positions.update(range(start, end))
    return positions


def test_phrase_and_proximity_search_match_brute_force(spark, tmp_path):
    rng = random.Random(4)
    texts = [
        rng.choices("abcdeé", [9, 5, 3, 2, 1, 1], k=rng.randint(0, 30))
        for _ in range(120)
    ]
    items = {
        f"item{i:02d}": rng.choices("abcdeéz", k=rng.randint(2, 8)) for i in range(12)
    }
    documents = table(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    PositionalIndex.build(documents, str(tmp_path / "index"), segment_bytes=400)
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    benchmark = make_benchmark(
        spark, *((name, " ".join(words)) for name, words in items.items())
    )

    expected = []
    for doc_id, words in enumerate(texts):
        exact, near = (
            {
                name: brute_force_covered_positions(words, item, 4, slop)
                for name, item in items.items()
            }
            for slop in (0, 2)
        )
        counts = (len(set().union(*positions.values())) for positions in (exact, near))
        expected.append(
            (doc_id, len(words), *counts, [name for name in items if exact[name]])
        )
    report = report_from_index(index, benchmark, window=4, slop=2)
    assert (
        collect_sorted(report, "doc_id", "n_words", "n_hit", "n_near", "item_ids")
        == expected
    )
    assert any(0 < n_hit < n_near for _, _, n_hit, n_near, _ in expected)
    assert collect_sorted(
        index.search(benchmark, 4, 2, bytes_per_pass=50)
    ) == collect_sorted(index.search(benchmark, 4, 2))


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "What is 2+2?"),
        *[(1, "so WHAT_IS 2, 2")] * 2,
        (2, None),
        (3, ""),
        (4, generate_text(1, 200_000) + " nameless"),
        (5, "what is"),
        (6, "2 2 Élan"),
    ]
    documents = with_conflicting_columns(table(spark, rows))
    benchmark = make_benchmark(
        spark,
        *[("sum", "what is 2 2")] * 2,
        (None, "Nameless"),
        ("a", None),
        ("b", "?"),
        ("c", "élan"),
    )
    report = contamination_report(documents, benchmark)
    assert collect_sorted(
        report, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == [
        (None, 4, 4, ["sum"], True),
        *[(1, 5, 4, ["sum"], True)] * 2,
        (2, 0, 0, [], False),
        (3, 0, 0, [], False),
        (4, 200_001, 1, [], True),
        (5, 2, 0, [], False),
        (6, 3, 0, [], False),
    ]
    clean_df = drop_contaminated(documents, benchmark)
    assert (
        collect_sorted(clean_df, "doc_id") == [(2,), (3,), (5,), (6,)]
        and clean_df.columns == documents.columns
    )
    assert_columns_preserved(clean_df)


def test_empty_inputs_produce_no_matches(spark):
    assert (
        contamination_report(
            table(spark, []), make_benchmark(spark, ("a", "text"))
        ).collect()
        == []
    )
    assert collect_sorted(
        drop_contaminated(table(spark, [(1, "text"), (2, "")]), make_benchmark(spark)),
        "doc_id",
    ) == [(1,), (2,)]
