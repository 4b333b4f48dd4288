"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.folders import TemporaryFolder

Stage = Callable[[DataFrame], DataFrame]

# Zstandard compresses JSON text to about half the size that Snappy does. The row group size is reduced to match,
# so that files still split into moderately sized tasks.
HIGH_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 6,
    "parquet.block.size": 32 << 20,
}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary folder under the shared checkpoint directory."""
    return TemporaryFolder(spark, shared_folder(spark))


def _write_and_read(
    df: DataFrame, folder: TemporaryFolder, dense: bool = False
) -> DataFrame:
    path = f"{folder.path}/rows"
    df.write.options(**(HIGH_COMPRESSION_OPTIONS if dense else {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage. The files are kept until the application exits.

    Uses Parquet rather than `checkpoint()` so that downstream steps benefit from column pruning and
    Spark chooses broadcast joins based on the actual data size.
    """
    return _write_and_read(df, create_work_folder(df.sparkSession))


def make_rolling_materializer() -> Callable[[DataFrame], DataFrame]:
    """Return a variant of `materialize` for iterative jobs that deletes the previous result after each write."""
    folders: list[TemporaryFolder] = []

    def materialize_next(df: DataFrame) -> DataFrame:
        folders.append(create_work_folder(df.sparkSession))
        materialized_df = _write_and_read(df, folders[-1])
        if len(folders) > 1:
            folders.pop(0).discard()
        return materialized_df

    return materialize_next


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage. Faster than `materialize` for narrow DataFrames that are read in full."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


@contextmanager
def staged(df: DataFrame, dense: bool = False) -> Iterator[DataFrame]:
    """Materialize `df` for the duration of the `with` block. Set `dense` for higher compression of large rows."""
    folder = create_work_folder(df.sparkSession)
    try:
        yield _write_and_read(df, folder, dense)
    finally:
        folder.discard()


@contextmanager
def staging(dense: bool = False) -> Iterator[Stage]:
    """Yield a function that stages any number of DataFrames. Their files are deleted when the `with` block exits."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(staged(df, dense))
