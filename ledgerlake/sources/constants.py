"""Build DataFrames from hard-coded rows, such as the built-in program."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def constant_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame by embedding `rows` as a single literal in the query plan. Omitted columns are null.

    Unlike `createDataFrame`, this needs no Python worker, and Catalyst knows that the result is small.
    """
    row_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_array = from_json(
        lit(json.dumps(list(rows), default=lambda value: value.isoformat())),
        ArrayType(row_schema),
    )
    return spark.range(1, numPartitions=1).select(inline(rows_array))
