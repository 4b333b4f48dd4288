"""Tests for the predefined queries and the corpus pipeline, using the sample corpus and edge-case rows."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import queries
from ledgerlake.sources.scratch import materialize
from tests.builders import collect_sorted
from tests.expected import assert_matches_sql
from tests.llm.corpora import (
    assert_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "name",
    [
        "deduplicated_lines",
        "nearest_embeddings",
        "benchmark_overlap",
        "near_duplicate_groups",
    ],
)
def test_query_matches_reference_sql(spark, sample_folder, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_folder),
        queries.load_sql(name),
        sample_folder,
    )


@pytest.mark.parametrize(
    "query, truth, is_right",
    [
        (queries.document_languages, "documents", "lang_pred = lang and not rejected"),
        (queries.toxicity_scores, "labels", "predicted = toxic"),
        (queries.quality_scores, "labels", "predicted = quality"),
    ],
)
def test_held_out_accuracy_exceeds_threshold(
    spark, sample_folder, query, truth, is_right
):
    folder = str(Path(sample_folder).with_name("sf0.01"))
    held_out_df = (
        query(spark, folder)
        .filter("held_out")
        .join(queries.read_table(spark, folder, truth), "doc_id")
    )
    assert held_out_df.selectExpr(f"avg(int({is_right}))").first()[0] > 0.95


def test_source_mix_preserves_corpus_size_and_is_deterministic(spark, sample_folder):
    mix = queries.source_mix(spark, sample_folder)
    assert collect_sorted(mix) == collect_sorted(
        queries.source_mix(spark, sample_folder)
    )
    sources = mix.join(
        queries.read_table(spark, sample_folder, "documents"), "doc_id"
    ).groupBy("source", "target")
    sources = sources.agg(F.sum("size"), F.sum("taken"), F.max("size")).collect()
    assert sum(row[1] for row in sources) == pytest.approx(
        sum(row[2] for row in sources)
    )
    for _, target_size, source_size, sampled_size, max_doc_size in sources:
        assert (
            abs(sampled_size - target_size) <= (max_doc_size + 1) / 2
            and target_size <= 3 * source_size
        )


def test_pseudonymisation_changes_only_documents_with_pii(spark, sample_folder):
    def is_pii(value: str) -> bool:
        """Return True unless the value is all digits and fails the Luhn check."""
        luhn_terms = (
            sum(divmod(int(digit) * (2 - i % 2), 10)) for i, digit in enumerate(value)
        )
        return not value.isdigit() or sum(luhn_terms) % 10 == 0

    pii_pattern = r"\S+@\S+com|\d{16}|555-\d{4}|\d+\.\d+\.\d+\.\d+|AKIA\w+|password=\w+|token = \S+"
    originals = dict(
        collect_sorted(
            queries.read_table(spark, sample_folder, "documents"), "doc_id", "text"
        )
    )
    masked = dict(
        collect_sorted(
            queries.pseudonymised_documents(spark, sample_folder), "doc_id", "text"
        )
    )
    assert masked != originals
    for doc_id, original in originals.items():
        values = list(filter(is_pii, re.findall(pii_pattern, original)))
        assert (masked[doc_id] != original) == bool(values) and not any(
            value in masked[doc_id] for value in values
        )


def test_every_document_is_packed(spark, sample_folder):
    packed_ids = (
        queries.packed_sequences(spark, sample_folder)
        .selectExpr("explode(doc_ids)")
        .distinct()
    )
    assert collect_sorted(packed_ids) == collect_sorted(
        queries.read_table(spark, sample_folder, "documents"), "doc_id"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = generate_text(999, 12)
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [
        (seed, generate_text(seed, 50), "north", [None, "a", "a", "b"][seed % 4])
        for seed in range(100)
    ]
    clean += [
        (None, generate_text(100, 50), None, "a"),
        (101, generate_text(101, 60_000), "north", "b"),
    ]
    rejected = [
        (200, None, "north", "a"),
        (201, "", "north", "a"),
        (202, "Wyzzix phyx qwhyzz " * 20, None, "a"),
    ]
    duplicates = [clean[0], (300, generate_text(1, 51), "north", "b")]
    contaminated = [(400, f"{generate_text(400, 30)} {passage}", "north", "a")]
    docs = with_conflicting_columns(
        table(
            spark,
            clean + rejected + duplicates + contaminated,
            "lang string, source string",
        )
    )

    columns, id_counts = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns
        assert_columns_preserved(docs)
        id_counts.append(
            Counter(doc_id for (doc_id,) in collect_sorted(docs, "doc_id"))
        )
    assert id_counts[:3] == [
        Counter(row[0] for row in rows)
        for rows in (clean + duplicates + contaminated, clean + contaminated, clean)
    ]
    assert set(id_counts[3]) <= set(id_counts[2]) and max(id_counts[3].values()) == 3
    sequences = corpus_pipeline.pack_tokens(spark, docs, str(tmp_path))
    segments = sequences.selectExpr("inline(arrays_zip(doc_ids, doc_offsets))")
    assert (
        Counter(doc_id for doc_id, offset in segments.collect() if offset == 0)
        == id_counts[3]
    )


def test_failed_pipeline_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    table(spark, [(doc_id, "kaki") for doc_id in range(6)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def run_with_filters(first: str, second: str):
        stages = [
            ("first", lambda _, docs, __: docs.filter(first)),
            ("second", lambda _, docs, __: docs.filter(second)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path), str(tmp_path / "stages")
        )

    failing_filter = "assert_true(doc_id < 5, 'stopped') is null"
    with pytest.raises(Exception, match="stopped"):
        run_with_filters("doc_id > 1", failing_filter)
    assert collect_sorted(
        run_with_filters(failing_filter, "doc_id != 3"), "doc_id"
    ) == [(2,), (4,), (5,)]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    table(spark, [], "lang string, source string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
