"""Tests for removing exact and near-duplicate lines."""

import random

import pytest

from ledgerlake.llm.line_dedup import dedup_lines, is_within_edit_distance
from tests.builders import collect_sorted
from tests.llm.corpora import (
    assert_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.traffic import (
    NO_BROADCAST_CONF,
    measure_shuffle_write_bytes,
    generate_incompressible_text,
)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def generate_near_duplicate_lines(seed: int, count: int) -> list[str]:
    """Generate lines of 0 to 27 characters, each within three edits of one of a few base lines."""
    rng, alphabet = random.Random(seed), "abé😀"
    base_lines = [
        "".join(rng.choices(alphabet, k=length))
        for length in (1, 7, 8, 12, 15, 16, 23, 24)
    ]
    lines = rng.choices(base_lines, k=count)
    for i in range(count):
        for _ in range(rng.randint(0, 3)):
            line = lines[i]
            position = rng.randint(0, len(lines[i]))
            lines[i] = (
                line[:position]
                + rng.choice(["", *alphabet])
                + line[position + rng.randint(0, 1) :]
            )
    return lines


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_dedup_matches_all_pairs_comparison(spark, max_edits):
    lines = generate_near_duplicate_lines(max_edits, 200)
    is_duplicate = [
        bool(line)
        and any(
            edit_distance(line, earlier) <= max_edits
            for earlier in lines[:i]
            if earlier
        )
        for i, line in enumerate(lines)
    ]
    documents = table(
        spark,
        [(start, "\n".join(lines[start : start + 5])) for start in range(195, -1, -5)],
    )
    expected = [
        (
            start,
            "\n".join(lines[i] for i in range(start, start + 5) if not is_duplicate[i]),
        )
        for start in range(0, 200, 5)
    ]
    assert (
        collect_sorted(dedup_lines(documents, max_edits), "doc_id", "text") == expected
    )


def test_is_within_edit_distance_matches_reference_implementation():
    lines = generate_near_duplicate_lines(5, 40)
    assert all(
        is_within_edit_distance(a, b, k) == (edit_distance(a, b) <= k)
        for a in lines
        for b in lines
        for k in range(3)
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 30_000)
    rows = [
        (None, "shared line\nonly without an id"),
        (1, "shared line\n\n \nok\nshared lane\n\nok"),
        (1, "shared line\n\n \nok\nshared lane\n\nok"),
        (2, None),
        (3, ""),
        (4, long_text),
        (5, long_text[:100_000] + long_text[100_001:]),
    ]
    result = dedup_lines(with_conflicting_columns(table(spark, rows)), min_chars=3)
    assert collect_sorted(result, "doc_id", "text", "n_lines", "removed_lines") == [
        (None, "only without an id", 2, [0]),
        *[(1, "shared line\n\n \nok\n\nok", 7, [4])] * 2,
        (2, None, 0, []),
        (3, "", 1, []),
        (4, long_text, 1, []),
        (5, "", 1, [0]),
    ]
    assert_columns_preserved(result, "removed_lines", "n_removed")


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(table(spark, [])).collect() == []


def test_texts_without_duplicate_lines_are_not_shuffled(spark, settings):
    settings(NO_BROADCAST_CONF)
    unique_rows = [
        (doc_id, generate_incompressible_text(doc_id, 20_000))
        for doc_id in range(2, 102)
    ]
    documents = table(
        spark,
        [(0, "a line that comes twice"), (1, "a lane that comes twice"), *unique_rows],
    )
    result = []
    shuffle_bytes = measure_shuffle_write_bytes(
        spark,
        lambda: result.extend(collect_sorted(dedup_lines(documents), "doc_id", "text")),
    )
    assert result == [(0, "a line that comes twice"), (1, ""), *unique_rows]
    assert 0 < shuffle_bytes < 10 * 20_000
