"""Tests for tokenisation, best-fit sequence packing and binary shard output."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm.packing import best_fit_decreasing, pack_documents, write_shards
from ledgerlake.llm.queries import default_vocabulary
from ledgerlake.llm.tokenizer import Tokenizer, read_ranks
from tests.llm.corpora import generate_text, table, with_conflicting_columns


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(read_ranks(default_vocabulary()))


def test_batch_encoding_matches_per_text_encoding(tokenizer):
    rng = random.Random(2)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        " ",
        " ",
        "　",
        "\x1c",
        "the",
        "a",
        "'s",
        "'",
        "12",
        "?",
        "é",
        "語",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(3000)
    ] + ["<|endoftext|>"]
    for batch in (texts, [""], ["", " "]):
        ids, offsets = tokenizer.encode(pa.array(batch))
        expected = [
            [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_of_text]
            for text in batch
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("capacity", [1, 7, 64])
def test_best_fit_decreasing_matches_linear_search(capacity):
    lengths = np.random.default_rng(3).integers(1, capacity + 1, 500)
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bin_loads if load + length <= capacity]
        if candidates:
            bin_loads.remove(max(candidates))
        bin_loads.append(max(candidates, default=0) + length)
    assert sorted(
        np.bincount(best_fit_decreasing(lengths, capacity), lengths)
    ) == sorted(bin_loads)


def test_texts_round_trip_through_written_shards(spark, tokenizer, tmp_path):
    edge_cases = [
        (None, "no id"),
        (1, "twice 😀"),
        (1, "twice 😀"),
        (2, ""),
        (3, generate_text(3, 40_000)),
    ]
    rows = edge_cases + [
        (seed, generate_text(seed, seed % 40)) for seed in range(4, 300)
    ]
    documents = with_conflicting_columns(table(spark, [*rows, (0, None)]))
    sequences = pack_documents(
        documents, default_vocabulary(), sequence_length=64, shard_bytes=8000
    )
    prefixes = dict(
        write_shards(sequences, str(tmp_path), 64)
        .select("shard", "file_prefix")
        .collect()
    )
    names = ("input_ids", "position_ids", "cu_seqlens")
    matrices = {
        shard: [np.load(tmp_path / f"{prefixes[shard]}.{name}.npy") for name in names]
        for shard in prefixes
    }

    chunks = defaultdict(dict)
    packed_rows = sequences.collect()
    for row in packed_rows:
        ids, positions, ends = (matrix[row.sequence] for matrix in matrices[row.shard])
        assert (
            ids.tobytes() == row.input_ids
            and sorted(set(ends)) == row.cu_seqlens
            and ends[-1] == row.n_tokens
        )
        assert set(ids[row.n_tokens :]) <= {tokenizer.end_of_text}
        for segment, (start, end) in enumerate(pairwise(row.cu_seqlens)):
            assert (
                positions[start:end].tolist() == list(range(end - start))
                and row.doc_offsets[segment] % 64 == 0
            )
            chunks[row.shard, row.doc_numbers[segment], row.doc_ids[segment]][
                row.doc_offsets[segment]
            ] = ids[start:end]
    tokens = {
        key: np.concatenate([parts[offset] for offset in sorted(parts)])
        for key, parts in chunks.items()
    }
    decoded = [
        (doc_id, tokenizer.encoding.decode(ids[:-1].tolist()))
        for (*_, doc_id), ids in tokens.items()
    ]
    assert Counter(decoded) == Counter(rows)
    assert sum(row.n_tokens for row in packed_rows) > 0.98 * 64 * len(packed_rows)


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(table(spark, []), default_vocabulary()).collect() == []
