"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER [--stages STAGE_FOLDER]

Each stage takes a SparkSession, the previous stage's output, and the corpus folder. All stages except the last
preserve their input columns, regardless of column names. Every stage accepts an empty DataFrame.
"""

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.decontamination import drop_contaminated
from ledgerlake.llm.frames import filter_preserving_columns
from ledgerlake.llm.language_id import LanguageIdentifier
from ledgerlake.llm.mixing import mix_sources, explode_copies
from ledgerlake.llm.near_dedup import drop_near_duplicates
from ledgerlake.llm.packing import pack_documents, write_shards
from ledgerlake.llm.queries import (
    default_vocabulary,
    read_table,
    assign_round_robin_weights,
)
from ledgerlake.session import build_session
from ledgerlake.sources.folders import Folder
from ledgerlake.sources.scratch import make_rolling_materializer

SEQUENCE_LENGTH = 2048


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on rows labelled with `lang`, and drop documents that match no known language.

    Null texts and texts with no letters are dropped; a null or incorrect `lang` alone does not drop a row. If no
    row has a `lang`, there are no known languages and all rows are dropped.
    """
    identifier = LanguageIdentifier.fit(docs)
    return filter_preserving_columns(
        docs, lambda df: identifier.identify(df).filter("not rejected")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical rows and keep the first row per near-duplicate cluster. Blank texts are not clustered."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to three epochs) each source, including null, to its target share of words."""
    return filter_preserving_columns(
        docs,
        lambda df: explode_copies(
            mix_sources(df, assign_round_robin_weights(df), max_epochs=3)
        ),
    )


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row that has text, including duplicates, and pack the tokens into fixed-length sequences."""
    return pack_documents(docs, default_vocabulary(), SEQUENCE_LENGTH)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("source_mixing", mix_to_weights),
    ("token_packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each output to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    materialize = make_rolling_materializer()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Like `run`, but checkpoint each stage's output in `checkpoint_dir` and skip completed stages.

    Each attempt writes a new table, whose name is recorded in `<stage>.done` once the write completes. Changes to
    the corpus do not invalidate checkpoints, so use a new directory for a new corpus.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoints = Folder(spark, checkpoint_dir)
    for name, stage in STAGES:
        marker = f"{name}.done"
        attempt_dir = f"{name}-{uuid4().hex}"
        if not checkpoints.holds(marker):
            stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{attempt_dir}")
            checkpoints.publish_text(marker, attempt_dir)
        docs = spark.read.parquet(f"{checkpoint_dir}/{checkpoints.read_text(marker)}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="a new folder for the .npy shards and their manifest; an absolute path or URI",
    )
    parser.add_argument(
        "--stages",
        help="a shared folder that keeps each stage's result, so that a rerun can resume",
    )
    args, spark = parser.parse_args(), build_session()
    if args.stages:
        sequences = run_with_checkpoints(spark, args.corpus, args.stages)
    else:
        sequences = run(spark, args.corpus)
    manifest = write_shards(sequences, args.output, SEQUENCE_LENGTH)
    manifest.selectExpr(
        "count(*) as shards", "sum(n_sequences) as sequences", "sum(n_tokens) as tokens"
    ).show()


if __name__ == "__main__":
    main()
