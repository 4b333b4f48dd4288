"""Vectorised phrase and proximity matching over the posting lists of one index segment."""

from dataclasses import dataclass

import numpy as np

from ledgerlake.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)

POSITION_BITS = 32
CANDIDATES_PER_STEP = 500_000


@dataclass(frozen=True)
class Windows:
    """Query phrases, each with a padded row of term IDs, its unpadded length and the index of its source item."""

    terms: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @classmethod
    def over(
        cls, term_ids: np.ndarray, word_counts: np.ndarray, size: int
    ) -> "Windows":
        """Build sliding windows of `size` words over each item. A shorter, non-empty item yields one window."""
        n_windows = np.maximum(word_counts - size + 1, word_counts > 0)
        items = segment_ids(n_windows)
        starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], n_windows)
        terms = np.stack(
            [term_ids.take(starts + offset, mode="clip") for offset in range(size)],
            axis=1,
        )
        return cls(terms, np.minimum(word_counts, size)[items], items)

    def __getitem__(self, index: slice | np.ndarray) -> "Windows":
        return Windows(self.terms[index], self.lengths[index], self.items[index])


@dataclass(frozen=True)
class Postings:
    """Posting lists stored as one sorted array of `term << POSITION_BITS | position`, plus term frequencies."""

    keys: np.ndarray
    frequencies: np.ndarray

    def first_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a sentinel past the segment's end."""
        return self._position_at(
            terms, np.searchsorted(self.keys, _term_base_keys(terms) + positions)
        )

    def last_until(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position at or before the given one, or a sentinel before the segment's start."""
        return self._position_at(
            terms,
            np.searchsorted(self.keys, _term_base_keys(terms) + positions, "right") - 1,
        )

    def _position_at(self, terms: np.ndarray, indices: np.ndarray) -> np.ndarray:
        sentinel = 1 << POSITION_BITS - 1
        positions = np.clip(
            self.keys.take(indices, mode="clip") - _term_base_keys(terms),
            -sentinel,
            sentinel,
        )
        return np.select(
            [indices < 0, indices == len(self.keys)], [-sentinel, sentinel], positions
        )


def _term_base_keys(terms: np.ndarray) -> np.ndarray:
    return terms.astype(np.int64) << POSITION_BITS


def find_matching_spans(
    postings: Postings, boundaries: np.ndarray, windows: Windows, slop: int
) -> tuple[np.ndarray, ...]:
    """Return the item, exact-match flag, start and end of merged matches that don't cross document `boundaries`."""
    for term_idx in range(windows.terms.shape[1]):
        windows = windows[
            (postings.frequencies[windows.terms[:, term_idx]] > 0)
            | (windows.lengths <= term_idx)
        ]
    term_mask = np.arange(windows.terms.shape[1]) < windows.lengths[:, None]
    frequencies = np.where(
        term_mask, postings.frequencies[windows.terms], 1 << POSITION_BITS
    )
    frequency_order = np.argsort(frequencies, axis=1, kind="stable")

    spans = np.zeros((3, 0), np.int64)
    for batch in bounded_slices(frequencies.min(axis=1), CANDIDATES_PER_STEP):
        candidates, anchor_idx, anchors = _intersect_postings(
            postings, windows[batch], frequency_order[batch], slop
        )
        starts, ends = _find_minimal_spans(postings, candidates, anchor_idx, anchors)
        extra_words = ends - starts - candidates.lengths
        in_one_document = np.searchsorted(
            boundaries, starts, "right"
        ) == np.searchsorted(boundaries, ends, "left")
        is_match = (
            (extra_words <= slop)
            & in_one_document
            & (starts >= 0)
            & (ends <= boundaries[-1])
        )
        matches = np.stack((2 * candidates.items + (extra_words == 0), starts, ends))[
            :, is_match
        ]
        spans = _merge_overlapping_spans(np.concatenate((spans, matches), axis=1))
    groups, starts, ends = spans
    return groups // 2, groups % 2 == 1, starts, ends


def _intersect_postings(
    postings: Postings, windows: Windows, frequency_order: np.ndarray, slop: int
) -> tuple[Windows, np.ndarray, np.ndarray]:
    """Find occurrences of each window's rarest term where all other terms are within `slop` of their expected offsets.

    For each occurrence, return the window, the rarest term's index in that window, and its position in the segment.
    """
    rarest_terms = windows.terms[np.arange(len(frequency_order)), frequency_order[:, 0]]
    sizes = postings.frequencies[rarest_terms]
    window_idx = segment_ids(sizes)
    anchors = postings.keys[
        concat_ranges(lengths_to_offsets(postings.frequencies)[rarest_terms], sizes)
    ] & ((1 << POSITION_BITS) - 1)
    for rank in range(1, frequency_order.shape[1]):
        term_idx = frequency_order[window_idx, rank]
        offset = term_idx - frequency_order[window_idx, 0]
        min_positions = anchors + offset - slop * (offset < 0)
        within_slop = (
            postings.first_from(windows.terms[window_idx, term_idx], min_positions)
            <= min_positions + slop
        )
        is_candidate = within_slop | (term_idx >= windows.lengths[window_idx])
        window_idx = window_idx[is_candidate]
        anchors = anchors[is_candidate]
    return windows[window_idx], frequency_order[window_idx, 0], anchors


def _find_minimal_spans(
    postings: Postings, windows: Windows, anchor_idx: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find minimal spans by scanning backward from the anchor, forward to the last term, then back to the first.

    The resulting span contains no shorter match, so it doesn't depend on which term was the rarest.
    """

    def scan_backward(pos: np.ndarray, start_idx: np.ndarray) -> np.ndarray:
        for term_idx in reversed(range(windows.terms.shape[1] - 1)):
            pos = np.where(
                term_idx < start_idx,
                postings.last_until(windows.terms[:, term_idx], pos - 1),
                pos,
            )
        return pos

    last = postings.first_from(
        windows.terms[:, 0], np.maximum(scan_backward(anchors, anchor_idx), 0)
    )
    for term_idx in range(1, windows.terms.shape[1]):
        last = np.where(
            term_idx < windows.lengths,
            postings.first_from(windows.terms[:, term_idx], last + 1),
            last,
        )
    return scan_backward(last, windows.lengths - 1), last + 1


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans within each group. The three rows of `spans` hold groups, starts and ends."""
    groups, starts, ends = spans[:, np.lexsort((spans[1], spans[0]))]
    running_max_end = np.maximum.accumulate(groups << POSITION_BITS | ends)
    is_first = np.ones(len(groups), bool)
    is_first[1:] = (groups << POSITION_BITS | starts)[1:] >= running_max_end[:-1]
    return np.stack(
        (
            groups[is_first],
            starts[is_first],
            np.maximum.reduceat(ends, np.flatnonzero(is_first)),
        )
    )
