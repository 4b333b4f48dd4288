"""Tokenise documents and pack them into fixed-length training sequences using best-fit decreasing.

Only documents longer than a sequence are split, and no tokens are dropped; see Ding et al., "Fewer Truncations Improve
Language Modeling" (2024). Each task packs its own partition into size-bounded shards, so no shuffle is needed.
"""

from collections import defaultdict
from itertools import count
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from ledgerlake.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from ledgerlake.llm.frames import (
    map_groups,
    map_numbered_chunks,
    get_column_type,
    valid_text,
)
from ledgerlake.llm.texts import binary_array, buffers
from ledgerlake.llm.tokenizer import Tokenizer, read_ranks

SHARD_BYTES = 4 << 20


class _CapacitySegmentTree:
    """Segment tree over remaining capacities. Each node tracks whether any open sequence falls in its range."""

    def __init__(self, sequence_length: int):
        self._leaves = 1 << sequence_length.bit_length()
        self._occupied = [False] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence_id: int, capacity: int) -> None:
        self._sequences[capacity].append(sequence_id)
        self._refresh(capacity)

    def take_tightest(self, min_capacity: int) -> tuple[int, int] | None:
        """Pop the best-fitting sequence and return its ID and remaining capacity, or None if none has room."""
        node = self._leaves + min_capacity
        while not self._occupied[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._occupied[2 * node] else 2 * node + 1
        capacity = node - self._leaves
        sequence_id = self._sequences[capacity].pop()
        self._refresh(capacity)
        return sequence_id, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        occupied = bool(self._sequences[capacity])
        while node and self._occupied[node] != occupied:
            self._occupied[node] = occupied
            occupied = occupied or self._occupied[node ^ 1]
            node //= 2


def best_fit_decreasing(lengths: np.ndarray, sequence_length: int) -> np.ndarray:
    """Return the sequence ID assigned to each segment. Segments of equal length are placed in input order."""
    tree = _CapacitySegmentTree(sequence_length)
    sequence_counter = count()
    assignments = np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for segment, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        sequence_id, capacity = tree.take_tightest(length) or (
            next(sequence_counter),
            sequence_length,
        )
        assignments[segment] = sequence_id
        if capacity > length:
            tree.add(sequence_id, capacity - length)
    return assignments


def _pack_shard(
    batch: pa.RecordBatch, shard_id: int, tokenizer: Tokenizer, sequence_length: int
) -> tuple:
    token_ids, offsets = tokenizer.encode(batch["text"])
    n_segments = -(-np.diff(offsets) // sequence_length)
    row_indices = segment_ids(n_segments)
    starts = concat_ranges(0, n_segments) * sequence_length
    lengths = np.minimum(np.diff(offsets)[row_indices] - starts, sequence_length)

    seq_ids = best_fit_decreasing(lengths, sequence_length)
    order = np.lexsort((-lengths, seq_ids))
    seq_ids = seq_ids[order]
    row_indices = row_indices[order]
    starts = starts[order]
    lengths = lengths[order]
    seq_offsets = lengths_to_offsets(np.bincount(seq_ids))
    packed_offsets = lengths_to_offsets(lengths)
    n_tokens = np.diff(packed_offsets[seq_offsets])
    ends = packed_offsets[1:] - packed_offsets[seq_offsets][seq_ids]

    input_ids = np.full(
        (len(n_tokens), sequence_length), tokenizer.end_of_text, tokenizer.id_type
    )
    position_ids = np.zeros(
        input_ids.shape, "<u2" if sequence_length <= 1 << 16 else "<u4"
    )
    for seq_id, end, src_start, size in np.column_stack(
        (seq_ids, ends, offsets[row_indices] + starts, lengths)
    ).tolist():
        input_ids[seq_id, end - size : end] = token_ids[src_start : src_start + size]
        position_ids[seq_id, end - size : end] = np.arange(size)

    seq_indices = np.arange(len(seq_offsets))
    return (
        np.full(len(n_tokens), shard_id),
        seq_indices[:-1],
        n_tokens,
        binary_array(input_ids.ravel(), seq_indices * sequence_length),
        binary_array(position_ids.ravel(), seq_indices * sequence_length),
        pa.ListArray.from_arrays(
            seq_offsets + seq_indices, np.insert(ends, seq_offsets[:-1], 0)
        ),
        pa.ListArray.from_arrays(seq_offsets, batch["doc_id"].take(row_indices)),
        pa.ListArray.from_arrays(seq_offsets, row_indices),
        pa.ListArray.from_arrays(seq_offsets, starts),
    )


def pack_documents(
    documents: DataFrame,
    vocabulary_path: str,
    sequence_length: int = 2048,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per packed sequence, keyed by `shard` and `sequence`, with about `shard_bytes` of text per shard.

    `input_ids` and `position_ids` are rows of the shard's matrices: `sequence_length` little-endian uint16 values,
    or uint32 if needed. Positions restart at 0 for each segment. `cu_seqlens` holds the cumulative segment lengths
    from 0 to `n_tokens`; the rest of the sequence is padded with the end-of-text token and position ID 0.
    `doc_ids`, `doc_numbers` (input row index within the shard) and `doc_offsets` (token offset within the document)
    map each segment back to its source text. Shard assignment depends on the input partitioning.

    The end-of-text token is appended to every text, so an empty text yields only that token. Rows with null text
    are dropped. Null IDs are preserved, and duplicate rows are not deduplicated. Other columns are ignored,
    and empty input produces no sequences.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        Tokenizer(read_ranks(vocabulary_path))
    )
    schema = f"""shard bigint, sequence int, n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>,
        doc_ids array<{get_column_type(documents, "doc_id")}>, doc_numbers array<int>, doc_offsets array<bigint>"""
    return map_numbered_chunks(
        documents.filter("text is not null").select("doc_id", valid_text()),
        lambda shard_id, batch: [
            _pack_shard(batch, shard_id, tokenizer.value, sequence_length)
        ],
        schema,
        shard_bytes,
    )


def write_shards(
    sequences: DataFrame, output_dir: str, sequence_length: int = 2048
) -> DataFrame:
    """Write each shard from `pack_documents` as memory-mappable `.npy` files and return the manifest.

    `<shard>.input_ids.npy`, `<shard>.position_ids.npy` and `<shard>.cu_seqlens.npy` have one row per sequence;
    `cu_seqlens` rows are padded with their last value. `output_dir` must be an absolute path or URI that every
    executor can access through PyArrow. Files are written atomically, so task retries are safe. The `manifest` table
    is written last, and the call fails if it already exists. Write `sequences` to storage first unless the documents
    were read directly from files: after a shuffle, a retried task may see them in another order and pack differently.
    """

    def write_shard(shard: pa.Table) -> tuple:
        shard = shard.sort_by("sequence").combine_chunks().to_batches()[0]
        shard_id = shard["shard"][0].as_py()
        n_tokens = shard["n_tokens"].to_numpy()
        for name in ("input_ids", "position_ids"):
            data = buffers(shard[name])[0].reshape(len(shard), -1)
            _save_matrix(
                data.view(f"<u{data.shape[1] // sequence_length}"),
                output_dir,
                f"{shard_id:016x}.{name}.npy",
            )
        widths = shard["cu_seqlens"].value_lengths().to_numpy()
        cu_seqlens = np.repeat(n_tokens[:, None], widths.max(), axis=1)
        cu_seqlens[np.arange(widths.max()) < widths[:, None]] = (
            shard["cu_seqlens"].flatten().to_numpy()
        )
        _save_matrix(cu_seqlens, output_dir, f"{shard_id:016x}.cu_seqlens.npy")
        return [shard_id], [f"{shard_id:016x}"], [len(shard)], [n_tokens.sum()]

    df = sequences.select(
        "shard", "sequence", "n_tokens", "input_ids", "position_ids", "cu_seqlens"
    )
    manifest = map_groups(
        df,
        ["shard"],
        write_shard,
        "shard bigint, file_prefix string, n_sequences int, n_tokens bigint",
    )
    manifest.write.parquet(f"{output_dir}/manifest")
    return sequences.sparkSession.read.parquet(f"{output_dir}/manifest")


def _save_matrix(matrix: np.ndarray, output_dir: str, filename: str) -> None:
    fs, path = FileSystem.from_uri(output_dir)
    temp_path = f"{path}/.{filename}.{uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        np.lib.format.write_array(stream, matrix)
    fs.move(temp_path, f"{path}/{filename}")
