"""Detect and remove training documents that contain benchmark passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    size,
    sort_array,
    struct,
)

from ledgerlake.llm.frames import ROW_KEY
from ledgerlake.llm.positional_index import PositionalIndex
from ledgerlake.llm.sieve import join_affected
from ledgerlake.sources.scratch import materialize, create_work_folder

_INDEX_DOC_KEY = ["segment", "number"]


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Report each document's overlap with the benchmark items (`item_id`, `text`).

    A window is `window` consecutive words of an item, or the whole item if it is shorter. Each output row has
    `doc_id`; the row key; `n_words`; `n_hit`, the number of words covered by exact window matches; `n_near`, the
    number covered by matches with up to `slop` inserted words; `item_ids`, the items with an exact match;
    `contaminated`, whether there is any exact match; and all `matches` as word spans.

    Null and empty texts have no words and never match. Items with a null id still match but are left out of
    `item_ids`. Duplicate items count once, while duplicate documents and those with a null id each get their own row.
    Other columns are ignored. An empty corpus gives no rows, and an empty benchmark flags no documents.
    """
    folder = create_work_folder(documents.sparkSession)
    try:
        index = PositionalIndex.build(documents, f"{folder.path}/index")
        return materialize(report_from_index(index, benchmark, window, slop))
    finally:
        folder.discard()


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that match a benchmark window with up to `slop` inserted words, preserving all columns."""
    contaminated = contamination_report(documents, benchmark, window, slop).filter(
        "n_near > 0"
    )
    return join_affected(
        documents, materialize(contaminated.select(*ROW_KEY).distinct()), "left_anti"
    )


def report_from_index(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Build a `contamination_report` from a stored index, which can be reused across benchmarks."""
    matches = sort_array(collect_set(struct("start", "end", "exact", "item_id"))).alias(
        "matches"
    )
    matches_by_doc = (
        index.search(benchmark, window, slop).groupBy(*_INDEX_DOC_KEY).agg(matches)
    )
    joined = index.documents().join(matches_by_doc, _INDEX_DOC_KEY, "left")
    exact_matches = F.filter("matches", lambda match: match["exact"])
    return joined.withColumn("matches", coalesce("matches", array())).select(
        "doc_id",
        *ROW_KEY,
        "n_words",
        _count_covered_words(exact_matches).alias("n_hit"),
        _count_covered_words(col("matches")).alias("n_near"),
        sort_array(array_distinct(array_compact(exact_matches["item_id"]))).alias(
            "item_ids"
        ),
        (size(exact_matches) > 0).alias("contaminated"),
        "matches",
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of `spans`, which must be sorted by start position."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        word_count = acc["words"] + max_end - greatest(acc["reach"], span["start"])
        return struct(max_end.alias("reach"), word_count.alias("words"))

    return aggregate(spans, expr("struct(0 as reach, 0L as words)"), merge_span)[
        "words"
    ]
