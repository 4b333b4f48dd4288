"""Predefined queries, each applying one operator to the `<name>.parquet` tables in a corpus directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    row_number,
    transform,
    when,
)

from ledgerlake.llm.decontamination import contamination_report
from ledgerlake.llm.language_id import LanguageIdentifier
from ledgerlake.llm.line_dedup import dedup_lines
from ledgerlake.llm.mixing import mix_sources
from ledgerlake.llm.near_dedup import find_near_duplicates
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.pseudonyms import pseudonymise
from ledgerlake.llm.quality import QualityClassifier
from ledgerlake.llm.top_k import PivotTable
from ledgerlake.llm.toxicity import ToxicityClassifier

PSEUDONYM_KEY_SETTING = "spark.ledgerlake.pseudonym.secret"
# Demo key for `pseudonymised_documents`. Anyone can reverse its pseudonyms, so use the setting above for real data.
PUBLIC_DEMO_KEY = "a public key for trials only"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def load_sql(name: str) -> str:
    """Load the named DuckDB statement from the `sql` directory."""
    return Path(__file__).with_name("sql").joinpath(f"{name}.sql").read_text()


def default_vocabulary() -> str:
    """Return the path of the multilingual byte-level BPE vocabulary in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether `doc_id` hashes to `fold`. Null IDs yield null, so they are neither trained on nor held out."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _is_held_out(fold: int, n_folds: int) -> Column:
    return coalesce(_in_fold(fold, n_folds), lit(False)).alias("held_out")


def _read_training_labels(
    spark: SparkSession, corpus_dir: str, column: str
) -> DataFrame:
    return (
        read_table(spark, corpus_dir, "labels")
        .filter(~_in_fold(0, 5))
        .select("doc_id", col(column).alias("label"))
    )


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", _is_held_out(0, 5), "score", predicted)


def assign_round_robin_weights(documents: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to sorted sources, nulls last. The unpartitioned window has one row per source."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        documents.select("source").distinct().withColumn("weight", source_idx % 3 + 1)
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's sampled word count (`taken`) in a corpus-sized mix, capped at three epochs per source."""
    documents = read_table(spark, corpus_dir, "documents")
    mixed_df = mix_sources(
        documents, assign_round_robin_weights(documents), max_epochs=3
    )
    return mixed_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies as taken"
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with models trained on 75% of the documents."""
    documents = read_table(spark, corpus_dir, "documents")
    predictions = LanguageIdentifier.fit(documents.filter(~_in_fold(2, 4))).identify(
        documents
    )
    return predictions.select(
        "doc_id", _is_held_out(2, 4), "lang_pred", "score", "cross_entropy", "rejected"
    )


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from every document."""
    deduplicated_df = dedup_lines(
        read_table(spark, corpus_dir, "documents"), max_edits=1
    )
    return deduplicated_df.select("doc_id", "text", "n_lines", "n_removed")


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 inner products for every 20th vector, with components floored to multiples of 1/64."""

    def quantise(component: Column) -> Column:
        return when(
            F.abs(component) < float("inf"), floor(64 * component.cast("double"))
        )

    vectors = read_table(spark, corpus_dir, "embeddings")
    vectors = vectors.select(
        col("vec_id").cast("bigint"),
        transform("embedding", quantise).alias("embedding"),
    )
    return PivotTable.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words of each document match a 10-word benchmark passage, and which items they match."""
    documents, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(documents, benchmark, window=10, slop=2).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(sort_array(cast(item_ids as array<string>)), ','), 256) as items_sha256",
        "contaminated",
    )


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Tokenise all documents and pack them into sequences of 2,048 tokens."""
    return pack_documents(
        read_table(spark, corpus_dir, "documents"),
        default_vocabulary(),
        sequence_length=2048,
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a string-kernel SVM trained on 80% of the labels."""
    documents = read_table(spark, corpus_dir, "documents")
    classifier = ToxicityClassifier.fit(
        documents, _read_training_labels(spark, corpus_dir, "toxic")
    )
    return _select_predictions(classifier.score(documents), threshold=0.5)


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality with boosted trees trained on 80% of the labels."""
    documents = read_table(spark, corpus_dir, "documents")
    classifier = QualityClassifier.fit(
        documents, _read_training_labels(spark, corpus_dir, "quality")
    )
    return _select_predictions(classifier.score(documents), threshold=0.3)


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking documents that share 85% of their 3-word shingles."""
    groups = find_near_duplicates(
        read_table(spark, corpus_dir, "documents"), shingle_words=3, similarity=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def pseudonymised_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pseudonymise the PII in every document using the key configured in `PSEUDONYM_KEY_SETTING`."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, PUBLIC_DEMO_KEY).encode()
    return pseudonymise(read_table(spark, corpus_dir, "documents"), key).select(
        "doc_id", "text", "n_replaced", "spans"
    )
