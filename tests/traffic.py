"""Test helpers for measuring shuffle write size."""

import base64
import random
from collections.abc import Callable

from pyspark.sql import SparkSession

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def generate_incompressible_text(seed: object, length: int) -> str:
    """Generate seeded random text that resists shuffle compression."""
    return base64.b64encode(random.Random(str(seed)).randbytes(length)).decode()[
        :length
    ]


def measure_shuffle_write_bytes(spark: SparkSession, func: Callable[[], object]) -> int:
    """Return the shuffle bytes written by a local Spark session while `func` runs."""
    executor_source = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    counter = executor_source.metricRegistry().counter("shuffleBytesWritten")
    bytes_before = counter.getCount()
    func()
    return counter.getCount() - bytes_before
