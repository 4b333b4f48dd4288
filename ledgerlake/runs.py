"""Metadata that identifies a single job run."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerlake.functions.times import timestamp

AUDIT_COLUMNS = ("inserted_timestamp", "modified_timestamp", "run_id")


@dataclass(frozen=True)
class Run:
    """A run's logical UTC time, used in place of the current time, and its ID, which must be reused on restart."""

    time: datetime
    id: str

    @classmethod
    def at(cls, run_time: datetime) -> "Run":
        """Create a run whose ID is derived from `run_time`."""
        return cls(run_time, f"run-{run_time.isoformat()}")

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the audit columns, preserving existing timestamp columns such as those on feed records."""
        run_timestamp = timestamp(self.time)
        timestamp_columns = {
            name: run_timestamp
            for name in ("inserted_timestamp", "modified_timestamp")
            if name not in df.columns
        }
        return df.withColumns({**timestamp_columns, "run_id": lit(self.id)})
