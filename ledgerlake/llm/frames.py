"""Spark helpers shared by the operators: Arrow batch processing, row keys, staging and label sampling."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.llm.texts import chunk_slices
from ledgerlake.sources.scratch import staging, create_work_folder

# Identifies a row even when ids are duplicated or null. Rows with the same id and text are the same document.
ROW_KEY = ["id_hash", "text_hash"]

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)
Stage = Callable[[DataFrame], DataFrame]

BATCH_BYTES = 4 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers so it needn't be installed there, and limit their memory use.

    An executor holds several off-heap copies of each Arrow batch, so the batch size limit is set below Spark's
    default unless the session already configures one.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES)
    package = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in sorted(package.rglob("*.py")):
            archive.writestr(
                path.relative_to(package.parent).as_posix(), path.read_bytes()
            )
    folder = create_work_folder(spark)
    name = f"{package.name}-{uuid4().hex}.zip"
    folder.write_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}")


def valid_text() -> Column:
    """Return the `text` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def row_key() -> dict[str, Column]:
    """Return the expressions for the `ROW_KEY` columns, which are never null."""
    return dict(zip(ROW_KEY, (xxhash64("doc_id"), xxhash64("text")), strict=True))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only `doc_id`, valid `text` and the row key, to avoid name collisions with an operator's columns."""
    return documents.select("doc_id", "text").withColumns(
        {**row_key(), "text": valid_text()}
    )


def get_column_type(df: DataFrame, column: str) -> str:
    return df.select(column).schema[0].dataType.simpleString()


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex[:12]}"


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, cast to the schema's types."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _iter_releasing_memory(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield a task's batches, releasing unused memory before each one.

    Workers are reused across tasks. With separate allocators, Arrow and NumPy would each retain their peak memory.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    for batch in batches:
        pa.system_memory_pool().release_unused()
        yield batch


def map_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Iterable[Iterable]],
    schema: str,
) -> DataFrame:
    """Map each Arrow batch to zero or more batches, which `transform` yields as sequences of columns."""
    prepare_workers(df.sparkSession)
    fields = arrow_schema(schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            record_batch(columns, fields)
            for batch in _iter_releasing_memory(batches)
            for columns in transform(batch)
        )

    return df.mapInArrow(transform_partition, schema)


def map_numbered_chunks(
    df: DataFrame,
    transform: Callable[[int, pa.RecordBatch], Iterable[Iterable]],
    schema: str,
    chunk_bytes: int,
) -> DataFrame:
    """Like `map_batches`, but over chunks of about `chunk_bytes` of `text`, each with a globally unique id."""
    prepare_workers(df.sparkSession)
    fields = arrow_schema(schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span]
            for batch in _iter_releasing_memory(batches)
            for span in chunk_slices(batch["text"], chunk_bytes)
        )
        for chunk_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
            yield from (
                record_batch(columns, fields) for columns in transform(chunk_id, chunk)
            )

    return df.mapInArrow(transform_partition, schema)


def map_groups(
    df: DataFrame,
    key: list[str],
    transform: Callable[[pa.Table], Iterable],
    schema: str,
) -> DataFrame:
    """Map each group to the columns that `transform` returns. The caller must keep group sizes bounded."""
    prepare_workers(df.sparkSession)
    fields = arrow_schema(schema)

    def transform_group(group: pa.Table) -> pa.Table:
        return pa.table(record_batch(transform(group), fields))

    return df.groupBy(*key).applyInArrow(transform_group, schema)


def with_computed_columns(
    documents: DataFrame,
    compute: Callable[[pa.Array], Iterable],
    schema: str,
    chunk_bytes: int = 1 << 20,
) -> DataFrame:
    """Add the columns that `compute` derives from each chunk of texts, replacing any of the same name.

    Only `text` is sent to the Python workers, and no shuffle is needed.
    """
    prepare_workers(documents.sparkSession)
    fields = arrow_schema(schema)

    def compute_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_releasing_memory(batches):
            chunks = [
                record_batch(compute(texts[span]), fields)
                for span in chunk_slices(texts, chunk_bytes)
            ]
            yield pa.chunked_array(
                [chunk.to_struct_array() for chunk in chunks], pa.struct(fields)
            ).combine_chunks()

    # Mark the UDF nondeterministic so Spark doesn't evaluate it twice when filtering on its result.
    compute_udf = arrow_udf(
        compute_partition, StructType.fromDDL(schema)
    ).asNondeterministic()
    result_col = temp_column_name()
    return _flatten_struct(
        documents.withColumn(result_col, compute_udf(valid_text())),
        result_col,
        fields.names,
    )


def _flatten_struct(
    df: DataFrame, struct_col: str, field_names: Iterable[str]
) -> DataFrame:
    return df.withColumns({name: col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def join_null_safe(
    documents: DataFrame, key: Mapping[str, Column], other: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `documents` to `other`, which has the `key` expressions as columns, using null-safe equality.

    The non-key columns of `other` are added, replacing any of the same name.
    """
    aliases = {name: (temp_column_name(), temp_column_name()) for name in key}
    value_cols = [name for name in other.columns if name not in key]
    struct_col = temp_column_name()
    left = documents.withColumns({lhs: key[name] for name, (lhs, _) in aliases.items()})
    right = other.select(
        *(col(name).alias(rhs) for name, (_, rhs) in aliases.items()),
        struct(*value_cols).alias(struct_col),
    )
    joined = left.join(
        right, [col(lhs).eqNullSafe(col(rhs)) for lhs, rhs in aliases.values()], how
    )
    return _flatten_struct(joined, struct_col, value_cols).drop(
        *(name for pair in aliases.values() for name in pair)
    )


def filter_preserving_columns(
    documents: DataFrame, filter_rows: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows selected by `filter_rows`, with their original columns and values."""
    original_col = temp_column_name()
    return filter_rows(documents.withColumn(original_col, struct("*"))).select(
        f"{original_col}.*"
    )


@contextmanager
def stepwise(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that stages intermediate results in shared storage until the context exits.

    A staged step's shuffle files are never needed again, so Spark is configured to delete them immediately rather
    than wait for garbage collection. Local disks then hold only one step's shuffle files at a time.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with staging() as stage:
            yield stage
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def binary_labels(labels: DataFrame) -> DataFrame:
    """Return one boolean `label` per `doc_id`, dropping rows with nulls and resolving conflicting labels to true."""
    valid_labels = labels.select(
        "doc_id", col("label").cast("boolean").alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_ids(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by a hash of `doc_id`. The result is deterministic and safe to broadcast."""
    return labels.orderBy(xxhash64("doc_id")).limit(max_rows)
