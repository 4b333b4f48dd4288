"""Remove lines that duplicate an earlier line in the corpus, exactly or within a small edit distance.

Near duplicates are found with a deletion-neighbourhood join. A variant of a line is the line with characters deleted,
plus the positions of the gaps; a gap may also be empty, representing a deletion in the other line. Two lines are
within k edits if and only if they share a variant with k gaps (Bocek et al., "Fast Similarity Search in Large
Dictionaries", 2007). All lines sharing a variant match each other, so each is compared only with the earliest.

A line has more variants than characters, so two lossless reductions run first: identical lines are deduplicated, and
a line is a candidate only if another shares one of its k + 1 anchor segments, since k edits leave at least one intact.
"""

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    every,
    flatten,
    floor,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from ledgerlake.llm.arrays import splitmix64
from ledgerlake.llm.frames import (
    ROW_KEY,
    select_keyed_texts,
    map_batches,
    stepwise,
    temp_column_name,
    valid_text,
)
from ledgerlake.llm.sieve import join_affected, bloom_filter_predicate
from ledgerlake.operators.joins import join_dimension
from ledgerlake.sources.scratch import materialize

# Anchor widths are rounded down to a multiple of this, so lines of similar length usually get the same width.
WIDTH_STEP = 4
KEYS_PER_BATCH = 500_000

_LINE_KEY = ["line_hash", "line_check"]
# Sentinel value, one past the highest Unicode code point.
_GAP_CODE_POINT = 0x110000


def dedup_lines(
    documents: DataFrame, max_edits: int = 1, min_chars: int = 1
) -> DataFrame:
    """Remove duplicate lines from `text` and add `n_lines`, `n_removed` and `removed_lines` (zero-based indices).

    Lines are split on line feeds and ordered by `doc_id` (nulls last), then by position. A line is removed if any
    earlier line, even a removed one, is within `max_edits` character insertions, deletions or substitutions. Blank
    lines and lines shorter than `min_chars` are kept and excluded from matching. A line of n characters that shares
    an anchor has about (2n) ** max_edits / max_edits! variants, so values above 1 are only practical for short lines.

    A null text stays null and has no lines; a text with all lines removed becomes empty. Rows with the same `doc_id`
    and `text` count as one document and get the same result; other rows sharing an id are ordered by text hash.
    Existing output columns are overwritten, and empty input returns an empty DataFrame.
    """
    if max_edits < 0:
        raise ValueError("The number of edits can't be negative.")
    with stepwise(documents.sparkSession) as stage:
        occurrences = stage(_fingerprint_lines(documents, max_edits, min_chars))
        first_occurrences = stage(_find_first_occurrences(occurrences))
        duplicates = _find_exact_duplicates(occurrences, first_occurrences)
        if max_edits:
            candidates = stage(
                _join_line_text(
                    stage(_find_candidates(first_occurrences, max_edits)), documents
                )
            )
            duplicates = duplicates.union(
                stage(_find_near_duplicates(candidates, max_edits))
            )
        removed_indices = sort_array(collect_set("place")).alias("removed_lines")
        removals = materialize(duplicates.groupBy(*ROW_KEY).agg(removed_indices))
    return _remove_lines(join_affected(documents, removals, "left"))


def _anchor_width(length: Column, max_edits: int) -> Column:
    return (
        floor(greatest(length, lit(0)) / ((max_edits + 1) * WIDTH_STEP)) * WIDTH_STEP
    ).cast("int")


def _anchor_hashes(width: Column, max_edits: int) -> list[Column]:
    """Hash the line's prefix, its suffix, and its interior segments at every shift within `max_edits`."""
    segments = [(0, F.left("line", width)), (max_edits, F.right("line", width))]
    for index in range(1, max_edits):
        starts = (
            greatest(index * width + shift, lit(0))
            for shift in range(-max_edits, max_edits + 1)
        )
        segments += [(index, substring("line", start + 1, width)) for start in starts]
    return [xxhash64(width, lit(index), segment) for index, segment in segments]


def _explode_lines(documents: DataFrame) -> DataFrame:
    indexed_lines = posexplode(split("text", "\n")).alias("place", "line")
    return select_keyed_texts(documents).select("doc_id", *ROW_KEY, indexed_lines)


def _fingerprint_lines(
    documents: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Compute each line's 128-bit hash and anchors. Pairs match at the shorter line's width, so up to two are used."""
    lines = _explode_lines(documents).withColumn("length", F.length("line"))
    lines = lines.filter((col("length") >= min_chars) & col("line").rlike(r"\S"))
    widths = array_distinct(
        array(
            *(
                _anchor_width(col("length") - delta, max_edits)
                for delta in (max_edits, 0)
            )
        )
    )
    anchors = flatten(
        transform(widths, lambda width: array(*_anchor_hashes(width, max_edits)))
    )
    hashes = (
        xxhash64(lit(seed), "line").alias(name) for seed, name in enumerate(_LINE_KEY)
    )
    return lines.select("doc_id", *ROW_KEY, "place", *hashes, anchors.alias("anchors"))


def _corpus_order() -> list[Column]:
    return [
        isnull("doc_id").alias("has_no_id"),
        col("doc_id"),
        col("text_hash"),
        col("place"),
    ]


def _find_first_occurrences(occurrences: DataFrame) -> DataFrame:
    first = F.min(struct(*_corpus_order(), "id_hash", "anchors")).alias("first")
    grouped = occurrences.groupBy(*_LINE_KEY).agg(first, count("*").alias("copies"))
    return grouped.select(*_LINE_KEY, "copies", "first.*")


def _find_exact_duplicates(
    occurrences: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    position = struct(*ROW_KEY, "place")
    duplicated = first_occurrences.filter("copies > 1").select(
        *_LINE_KEY, position.alias("first")
    )
    return (
        join_dimension(occurrences, duplicated, _LINE_KEY, "inner")
        .filter(position != col("first"))
        .select(*ROW_KEY, "place")
    )


def _find_candidates(first_occurrences: DataFrame, max_edits: int) -> DataFrame:
    """Return distinct lines that share an anchor, with a corpus-order `rank` and prefix-only and suffix-only flags."""
    anchors = first_occurrences.select(
        "line_hash", posexplode("anchors").alias("number", "anchor")
    )
    shared_anchors = (
        anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    anchor_index = col("number") % len(_anchor_hashes(lit(0), max_edits))
    matches = join_dimension(anchors, shared_anchors, "anchor", "left_semi").groupBy(
        "line_hash"
    )
    matches = matches.agg(
        every(anchor_index == 0).alias("head_only"),
        every(anchor_index == 1).alias("tail_only"),
    )
    ordered = first_occurrences.join(matches, "line_hash").orderBy(*_corpus_order())
    return ordered.select(
        *ROW_KEY,
        "place",
        "head_only",
        "tail_only",
        monotonically_increasing_id().alias("rank"),
    )


def _join_line_text(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each candidate's `line` text. A Bloom filter drops nearly all other lines before the join."""
    join_keys = [*ROW_KEY, "place"]
    prefiltered = _explode_lines(documents).filter(
        bloom_filter_predicate(join_keys, candidates.select(*join_keys))
    )
    return (
        join_dimension(prefiltered, candidates, join_keys, "inner")
        .select(*candidates.columns, "line")
        .distinct()
    )


def _hash_variants(
    characters: np.ndarray, first: int, stop: int, n_gaps: int
) -> Iterator[np.ndarray]:
    """Yield the hashes of all variants with `n_gaps` gaps between positions `first` and `stop`.

    Each hash sums one term per (character, position), so one cumulative sum gives all single-gap variants.
    """
    if n_gaps > 1:
        for position in range(first, stop + 1):
            with_gap = np.insert(characters, position, _GAP_CODE_POINT)
            yield from _hash_variants(with_gap, position + 1, stop + 1, n_gaps - 1)
            if position < stop:
                yield from _hash_variants(
                    np.delete(with_gap, position + 1), position + 1, stop, n_gaps - 1
                )
        return
    positions = (
        np.arange(len(characters) + 1, dtype=np.uint64) << _GAP_CODE_POINT.bit_length()
    )
    terms = splitmix64(positions[:-1] | characters)
    shifted_terms = splitmix64(positions[1:] | characters)
    gap_terms = splitmix64(positions | _GAP_CODE_POINT)
    deletion_hashes = gap_terms[:-1] - terms + terms.sum()
    gap_terms[1:] += np.cumsum(terms - shifted_terms)
    yield np.concatenate(
        (deletion_hashes[first:stop], gap_terms[first : stop + 1] + shifted_terms.sum())
    )


def _generate_variants(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Generate (`variant`, `rank`) rows per line. A prefix or suffix shared with all its candidates needs no gaps."""

    def generate_batches(batch: pa.RecordBatch) -> Iterator[tuple]:
        keys, ranks, n_keys = [], [], 0
        for rank, line, first, stop in zip(*batch.to_pydict().values(), strict=True):
            characters = np.frombuffer(line.encode("utf-32-le"), np.uint32)
            for hashes in _hash_variants(characters, first, stop, max_edits):
                if n_keys >= KEYS_PER_BATCH:
                    yield _flatten_variant_keys(keys, ranks)
                    keys, ranks, n_keys = [], [], 0
                keys.append(hashes)
                ranks.append(rank)
                n_keys += len(hashes)
        yield _flatten_variant_keys(keys, ranks)

    width = _anchor_width(F.length("line") - max_edits, max_edits)
    first = when(col("head_only"), width).otherwise(0).alias("first")
    stop = (F.length("line") - when(col("tail_only"), width).otherwise(0)).alias("stop")
    schema = "variant bigint not null, rank bigint not null"
    return map_batches(
        candidates.select("rank", "line", first, stop), generate_batches, schema
    )


def _flatten_variant_keys(
    keys: list[np.ndarray], ranks: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(keys).view(np.int64), np.repeat(
        ranks, [len(hashes) for hashes in keys]
    )


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check whether the edit distance is at most `max_edits`. Runs in linear time for a fixed bound."""
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(
            left[prefix_len + i :], right[prefix_len + j :], max_edits - 1
        )
        for i, j in edit_offsets
    )


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Find candidates within `max_edits` of an earlier line.

    Distinct lines sharing a variant differ only at its gaps, so the alphabet size bounds the lines per variant.
    """

    def verify_pairs(batch: pa.RecordBatch) -> Iterator[list]:
        pairs = zip(
            batch["line"].to_pylist(), batch["earlier_line"].to_pylist(), strict=True
        )
        is_match = [
            is_within_edit_distance(line, earlier_line, max_edits)
            for line, earlier_line in pairs
        ]
        yield batch.select([*ROW_KEY, "place"]).filter(is_match).columns

    variants = _generate_variants(candidates, max_edits).repartition("variant")
    rank_bounds = variants.groupBy("variant").agg(
        F.min("rank").alias("earlier"), F.max("rank").alias("latest")
    )
    shared_variants = rank_bounds.filter("earlier < latest")
    pairs = (
        variants.join(shared_variants, "variant")
        .filter("earlier < rank")
        .select("rank", "earlier")
        .distinct()
    )
    pairs = join_dimension(
        pairs,
        candidates.selectExpr("rank as earlier", "line as earlier_line"),
        "earlier",
        "inner",
    )
    return map_batches(
        pairs.join(candidates, "rank"),
        verify_pairs,
        "id_hash bigint, text_hash bigint, place int",
    )


def _remove_lines(documents: DataFrame) -> DataFrame:
    lines_col = temp_column_name()
    lines = col(lines_col)
    removed_indices = coalesce("removed_lines", array().cast("array<int>"))
    retained_indices = array_except(
        sequence(lit(0), array_size(lines) - 1), removed_indices
    )
    output_columns = {
        "text": array_join(
            transform(retained_indices, lambda index: lines[index]), "\n"
        ),
        "n_lines": coalesce(array_size(lines), lit(0)),
        "n_removed": array_size(removed_indices),
        "removed_lines": removed_indices,
    }
    return (
        documents.withColumn(lines_col, split(valid_text(), "\n"))
        .withColumns(output_columns)
        .drop(lines_col)
    )
