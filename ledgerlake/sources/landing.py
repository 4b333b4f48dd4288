"""Read the raw block responses that the fetcher writes as JSON Lines files in partition folders."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract

from ledgerlake import chain
from ledgerlake.functions.times import to_utc_ntz

LINE_SCHEMA = "block_number bigint, payload string"

# Captures the partition key from a file's parent folder, as in `.../partition_key=10000/part-0.json`.
PARTITION_IN_PATH = r"/partition_key=(-?[0-9]+)/[^/]*\z"


def _file_columns() -> dict[str, Column]:
    """Return columns derived from file metadata. Filters on these columns skip files without opening them.

    `file_name` follows the format the bronze layer expects: its fourth path segment starts with the partition key.
    """
    partition_key = regexp_extract("_metadata.file_path", PARTITION_IN_PATH, 1)
    return {
        "file_path": col("_metadata.file_path"),
        "partition_key": partition_key.try_cast("bigint"),
        "file_name": concat(
            lit(f"landing/{chain.NAME}/blocks/"),
            partition_key,
            lit("_"),
            "_metadata.file_path",
        ),
        "last_modified": to_utc_ntz("_metadata.file_modification_time"),
    }


def read_landing_folder(
    spark: SparkSession, folder: str, modified_after: datetime | None = None
) -> DataFrame:
    """Read all records under `folder`, adding the source file's path, partition key and modification time (UTC).

    The partition key is null if the path has no numeric key, and malformed lines produce null columns. If
    `modified_after` is set, older files are not opened. An empty folder produces an empty DataFrame.
    """
    reader = spark.read.schema(LINE_SCHEMA).options(
        recursiveFileLookup=True, timeZone="UTC"
    )
    if modified_after:
        reader = reader.option(
            "modifiedAfter", modified_after.isoformat(timespec="seconds")
        )
    return reader.json(folder).withColumns(_file_columns())


def list_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the files under `folder` without opening them, using each modification time as the registration time."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files_df.withColumns(_file_columns()).selectExpr(
        "file_name", "last_modified", "last_modified as registered_on"
    )
