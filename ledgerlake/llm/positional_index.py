"""A positional inverted index for phrase search over a corpus, stored as a Parquet table.

The index is partitioned by document: each segment covers a few megabytes of whole texts, with word positions from 0.
Posting lists are bounded by the segment size even for common words, and building the index needs no shuffle. A search
filters the posting lists to the query terms and intersects them within each segment.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)

from ledgerlake.llm.arrays import lengths_to_offsets
from ledgerlake.llm.frames import (
    ROW_KEY,
    select_keyed_texts,
    map_groups,
    map_numbered_chunks,
    get_column_type,
    valid_text,
)
from ledgerlake.llm.phrases import POSITION_BITS, Postings, Windows, find_matching_spans
from ledgerlake.llm.texts import NOT_ALPHANUMERIC, Words, binary_array, buffers
from ledgerlake.operators.joins import union_all

SEGMENT_BYTES = 4 << 20
ITEM_BYTES_PER_PASS = 16 << 20

# Sentinel term for the row that lists a segment's documents. Words are never empty, so it can't collide.
_DIRECTORY_TERM = ""


@dataclass(frozen=True)
class PositionalIndex:
    """Inverted index whose `postings` rows hold a `segment`, a `term` and delta-encoded int32 positions (`gaps`).

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lowercased.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PositionalIndex":
        """Index every word in the `text` column and write to the new directory `path`. Null texts have no words."""
        entry_type = f"struct<doc_id: {get_column_type(documents, 'doc_id')}, id_hash: bigint, text_hash: bigint, n_words: bigint>"
        schema = (
            f"segment bigint, term string, gaps binary, documents array<{entry_type}>"
        )
        map_numbered_chunks(
            select_keyed_texts(documents), _build_inverted_index, schema, segment_bytes
        ).write.parquet(path)
        return cls.open(documents.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return each indexed row's `segment`, index within the segment (`number`), `doc_id`, row key and `n_words`."""
        directories = self.postings.filter(col("term") == _DIRECTORY_TERM)
        entries = directories.select(
            "segment", posexplode("documents").alias("number", "entry")
        )
        return entries.select("segment", "number", "entry.*")

    def search(
        self,
        items: DataFrame,
        window: int,
        slop: int,
        bytes_per_pass: int = ITEM_BYTES_PER_PASS,
    ) -> DataFrame:
        """Find matches for any `window` consecutive words of an item (`item_id`, `text`). Shorter items match in full.

        Returns `segment`, `number`, `item_id`, `exact`, and the zero-based word range [`start`, `end`).
        An inexact match contains the window's words in order, with 1 to `slop` extra words between them, and
        contains no shorter match. Overlapping matches with the same item and `exact` flag are merged.

        Items are broadcast in batches of about `bytes_per_pass`, with one pass over the index per batch.
        """
        if window < 1 or slop < 0:
            raise ValueError(
                "A window needs at least one word, and the slop can't be negative."
            )
        items = (
            items.select("item_id", valid_text()).filter("text is not null").distinct()
        )
        n_passes = (
            1
            + (items.agg(F.sum(octet_length("text"))).first()[0] or 0) // bytes_per_pass
        )
        pass_id = pmod(xxhash64("item_id", "text"), lit(n_passes))
        return union_all(
            self._search_pass(items.filter(pass_id == i), window, slop)
            for i in range(n_passes)
        )

    def _search_pass(self, items: DataFrame, window: int, slop: int) -> DataFrame:
        spark = items.sparkSession
        item_table = items.toArrow()
        words = Words.split(item_table["text"].combine_chunks(), NOT_ALPHANUMERIC)
        encoded = words.strings().cast(pa.string()).dictionary_encode()
        windows = Windows.over(encoded.indices.to_numpy(), words.counts, window)
        query_bc = spark.sparkContext.broadcast(
            (item_table["item_id"].combine_chunks(), encoded.dictionary, windows)
        )

        terms = pa.table(
            {
                "term": pa.concat_arrays(
                    [pa.array([_DIRECTORY_TERM]), encoded.dictionary]
                )
            }
        )
        posting_lists = self.postings.join(
            broadcast(spark.createDataFrame(terms)), "term", "left_semi"
        )
        return map_groups(
            posting_lists.select("segment", "term", "gaps", "documents.n_words"),
            ["segment"],
            lambda segment: _search_segment(segment, *query_bc.value, slop),
            f"segment bigint, number int, item_id {get_column_type(items, 'item_id')}, exact boolean, start int, end int",
        )


def _build_inverted_index(segment: int, batch: pa.RecordBatch) -> Iterator[tuple]:
    words = Words.split(batch["text"], NOT_ALPHANUMERIC)
    entries = batch.select(["doc_id", *ROW_KEY]).append_column(
        "n_words", pa.array(words.counts)
    )
    yield [segment], [_DIRECTORY_TERM], [None], pa.ListArray.from_arrays(
        [0, len(batch)], entries.to_struct_array()
    )

    encoded = words.strings().dictionary_encode()
    terms = encoded.dictionary
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << POSITION_BITS | np.arange(len(term_ids))).astype(
        "<i4"
    )
    offsets = lengths_to_offsets(np.bincount(term_ids))
    gaps = positions - np.roll(positions, 1)
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    yield np.full(len(terms), segment), terms, binary_array(gaps, offsets), pa.nulls(
        len(terms)
    )


def _decode_postings(posting_lists: pa.Table, terms: pa.Array) -> Postings:
    term_ids = pc.index_in(posting_lists["term"], terms).to_numpy().astype(np.int64)
    order = np.argsort(term_ids)
    data, offsets = buffers(posting_lists["gaps"].combine_chunks().take(order))
    prefix_sums = lengths_to_offsets(data.view("<i4"))
    offsets = offsets // 4
    frequencies = np.zeros(len(terms), np.int64)
    frequencies[term_ids[order]] = np.diff(offsets)
    bases = (term_ids[order] << POSITION_BITS) - prefix_sums[offsets[:-1]]
    return Postings(prefix_sums[1:] + np.repeat(bases, np.diff(offsets)), frequencies)


def _search_segment(
    segment: pa.Table, item_ids: pa.Array, terms: pa.Array, windows: Windows, slop: int
) -> tuple:
    is_directory = pc.field("term") == _DIRECTORY_TERM
    boundaries = lengths_to_offsets(
        segment.filter(is_directory)["n_words"][0].values.to_numpy()
    )
    postings = _decode_postings(segment.filter(~is_directory), terms)
    items, exact, starts, ends = find_matching_spans(
        postings, boundaries, windows, slop
    )
    doc_idx = np.searchsorted(boundaries, starts, "right") - 1
    segments = pa.repeat(segment["segment"][0], len(doc_idx))
    return (
        segments,
        doc_idx,
        item_ids.take(items),
        exact,
        starts - boundaries[doc_idx],
        ends - boundaries[doc_idx],
    )
