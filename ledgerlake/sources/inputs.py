"""Read the raw input tables with explicit schemas."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledgerlake.functions.times import timestamp
from ledgerlake.sources.landing import list_landing_folder, read_landing_folder

_VERSION_SCHEMA = "modified_timestamp timestamp_ntz, landed_at timestamp_ntz"
_FEED_VERSION_SCHEMA = (
    f"feed string, inserted_timestamp timestamp_ntz, {_VERSION_SCHEMA}"
)

SCHEMAS = {
    "raw_blocks": "block_number bigint, partition_key bigint, file_name string, payload string",
    "block_files": "file_name string, last_modified timestamp_ntz, registered_on timestamp_ntz",
    "chain_heads": "polled_at timestamp_ntz, response string",
    "provider_prices": f"""
        complete_provider_prices_id string, recorded_hour timestamp_ntz, asset_id string, provider string,
        open_price double, high_price double, low_price double, close_price double, {_FEED_VERSION_SCHEMA}""",
    "token_prices": f"""
        complete_token_prices_id string, price_hour timestamp_ntz, token_address string, asset_id string,
        symbol string, decimals int, blockchain string, blockchain_id string, is_deprecated boolean,
        provider string, price double, is_imputed boolean, {_FEED_VERSION_SCHEMA}""",
    "native_prices": f"""
        complete_native_prices_id string, price_hour timestamp_ntz, asset_id string, symbol string,
        asset_name string, decimals int, blockchain string, is_deprecated boolean, provider string,
        price double, is_imputed boolean, {_FEED_VERSION_SCHEMA}""",
    "provider_asset_metadata": f"""
        complete_provider_asset_metadata_id string, asset_id string, token_address string, asset_name string,
        symbol string, platform string, platform_id string, provider string, {_FEED_VERSION_SCHEMA}""",
    "token_asset_metadata": f"""
        complete_token_asset_metadata_id string, token_address string, asset_id string, symbol string,
        asset_name string, decimals int, blockchain string, blockchain_id string, is_deprecated boolean,
        provider string, {_FEED_VERSION_SCHEMA}""",
    "native_asset_metadata": f"""
        complete_native_asset_metadata_id string, asset_id string, symbol string, asset_name string,
        decimals int, blockchain string, is_deprecated boolean, provider string, {_FEED_VERSION_SCHEMA}""",
    "address_labels": f"""
        address string, blockchain string, creator string, label_type string, label_subtype string,
        address_name string, project_name string, system_created_at timestamp_ntz, insert_date date, {_VERSION_SCHEMA}""",
}

# Columns that record when a row became available to jobs. Raw blocks become available with their source file.
ARRIVAL_COLUMNS = ("registered_on", "landed_at", "polled_at")

_LANDING_READERS = {
    "raw_blocks": read_landing_folder,
    "block_files": list_landing_folder,
}


@dataclass(frozen=True)
class Inputs:
    """Reader for input tables stored in `folder` as `<name>.parquet`, either a single file or a folder of files.

    If `landing_folder` is set, raw blocks and their file registrations come from its JSON Lines files instead.
    """

    spark: SparkSession
    folder: str
    landing_folder: str | None = None
    visible_until: datetime | None = None

    def as_of(self, cutoff_time: datetime) -> "Inputs":
        """Return a point-in-time view of the inputs at `cutoff_time`, so that past runs are reproducible."""
        return replace(self, visible_until=cutoff_time)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if self.landing_folder and name in _LANDING_READERS:
            columns = StructType.fromDDL(SCHEMAS[name]).names
            df = _LANDING_READERS[name](self.spark, self.landing_folder).select(columns)
        else:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        if self.visible_until is None or name == "raw_blocks":
            return df
        (arrival_column,) = [
            column for column in ARRIVAL_COLUMNS if column in df.columns
        ]
        return df.filter(col(arrival_column) <= timestamp(self.visible_until))

    def read_for_parsing(self) -> DataFrame:
        """Read all raw blocks, repartitioning only if at least half of the cores would otherwise be idle."""
        df = self.read("raw_blocks")
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df
            if df.rdd.getNumPartitions() * 2 > parallelism
            else df.repartition(parallelism)
        )

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table's folder as a file stream, oldest files first."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(self.path(name))
