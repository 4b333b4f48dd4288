"""Access to a folder of stored tables and the inputs they are built from."""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlake.functions.times import timestamp
from ledgerlake.models import MODELS, Model
from ledgerlake.operators.upsert import Scope, high_water_mark, merge
from ledgerlake.runs import Run
from ledgerlake.sources.inputs import SCHEMAS, Inputs
from ledgerlake.sources.layouts import Layout
from ledgerlake.sources.scratch import materialize, create_work_folder
from ledgerlake.sources.tables import MissingTableError, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """Resolves tables by name, reading stored tables and computing the others from their parents."""

    inputs: Inputs
    folder: str
    held: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, input_folder: str, folder: str) -> "Warehouse":
        return cls(Inputs(spark, input_folder), folder)

    @classmethod
    def temporary(cls, spark: SparkSession, input_folder: str) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared folder for the lifetime of the application."""
        return cls.open(spark, input_folder, create_work_folder(spark).path)

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    def as_of(self, cutoff: datetime) -> "Warehouse":
        """Return a copy with the same tables and only the input received by `cutoff`."""
        return replace(self, inputs=self.inputs.as_of(cutoff))

    def holding(self, *names: str) -> "Warehouse":
        """Return a copy with the given views materialized in order, so repeated reads don't recompute them."""
        warehouse = self
        for name in names:
            warehouse = replace(
                warehouse,
                held={**warehouse.held, name: materialize(warehouse.rows(name))},
            )
        return warehouse

    def table(self, name: str, layout: Layout | None = None) -> Table:
        """Return a handle to a stored table, using its catalog layout unless `layout` is given."""
        layout = layout or (MODELS[name].layout if name in MODELS else None)
        return Table(self.spark, f"{self.folder}/{name}", layout)

    def is_view(self, name: str) -> bool:
        """Return whether the table is computed on read."""
        return (
            name not in SCHEMAS
            and name not in self.held
            and not self.table(name).exists
        )

    def require(self, *names: str) -> None:
        """Raise `MissingTableError` if any of the tables is not stored, to avoid computing it from raw input."""
        if missing := [name for name in names if not self.table(name).exists]:
            raise MissingTableError(
                f"Not stored in {self.folder}: {', '.join(missing)}"
            )

    def rows(self, name: str, dates: Collection[object] | None = None) -> DataFrame:
        """Read a table. If `dates` is given, scan only those partitions of the underlying stored tables."""
        return self._rows(name, lambda table: table.read(dates))

    def derive(self, name: str) -> DataFrame:
        """Compute a table from the current contents of its parents without storing it."""
        return self._derive(name, Table.read)

    def publish(self, name: str) -> DataFrame:
        """Register a table or view as a temporary view of the same name for use in `spark.sql`."""
        df = self.rows(name)
        df.createOrReplaceTempView(name)
        return df

    def rebuild(self, name: str, run: Run) -> None:
        """Overwrite a table with a full rebuild from its parents."""
        sources: list[Table] = []

        def read_source(source: Table) -> DataFrame:
            sources.append(source)
            return source.read()

        table = self.table(name)
        df, clustered = self._derive_for_storage(name, read_source)
        table.replace(run.stamp(df), run.id, sources, clustered=clustered)

    def upsert(
        self,
        name: str,
        run: Run,
        overlap: timedelta | None = None,
        scope: Scope | None = None,
    ) -> None:
        """Merge changes from a table's stored parents. Rebuild the table if it is missing, is empty or has no key.

        With `overlap`, parents are read from the table's high-water mark minus that interval. Upstream runs that
        the table has already processed are always skipped, and the call is a no-op if this run already updated it.
        `scope` restricts which stored rows can match.
        """
        table = self.table(name)
        if table.has_run(run.id):
            log.warning("Skipping %s: run %s has already updated it.", name, run.id)
            return
        if not table.parts or not table.layout.key:
            self.rebuild(name, run)
            return
        if MODELS[name].per_date:
            self._replace_changed_dates(table, run)
            return
        watermark = None if overlap is None else high_water_mark(table, overlap=overlap)
        sources: list[Table] = []

        def read_changes(source: Table) -> DataFrame:
            sources.append(source)
            changes = source.unseen_by(table)
            return (
                changes.filter(col("modified_timestamp") >= timestamp(watermark))
                if watermark
                else changes
            )

        updates, clustered = self._derive_for_storage(name, read_changes)
        options = {
            "scope": scope,
            "rank": MODELS[name].rank,
            "check_keys": False,
            "clustered": clustered,
        }
        merge(table, run.stamp(updates), run_id=run.id, absorbing=sources, **options)

    def _replace_changed_dates(self, table: Table, run: Run) -> None:
        sources = [self.table(name) for name in self._sources_of(table.name)]
        if not all(source.exists for source in sources):
            self.rebuild(table.name, run)
            return
        dates = set().union(*(source.partitions_unseen_by(table) for source in sources))
        load = table.write_load(
            run.stamp(self._derive(table.name, lambda source: source.read(dates)))
        )
        table.commit([load], replacing=dates, run_id=run.id, absorbing=sources)

    def _sources_of(self, name: str) -> set[str]:
        """Return the names of the nearest upstream tables that are not views."""
        parents = self._model(name).parents
        return set().union(
            *(
                self._sources_of(parent) if self.is_view(parent) else {parent}
                for parent in parents
            )
        )

    def _model(self, name: str) -> Model:
        model = MODELS[name]
        if model.shortcut and all(map(self.is_view, model.parents)):
            return model.shortcut
        return model

    def _rows(self, name: str, read: Callable[[Table], DataFrame]) -> DataFrame:
        if name in self.held:
            return self.held[name]
        if name in SCHEMAS:
            return (
                self.inputs.read_for_parsing()
                if name == "raw_blocks"
                else self.inputs.read(name)
            )
        table = self.table(name)
        return (
            read(table)
            if table.exists or name not in MODELS
            else self._derive(name, read)
        )

    def _derive(self, name: str, read: Callable[[Table], DataFrame]) -> DataFrame:
        return self._build(self._model(name), read)

    def _derive_for_storage(
        self, name: str, read: Callable[[Table], DataFrame]
    ) -> tuple[DataFrame, bool]:
        """Compute a table with minimal shuffling. Return its rows and whether they are already clustered for writing."""
        model = MODELS[name]
        if model.for_storage and all(map(self.is_view, model.parents)):
            return self._build(model.for_storage, read), True
        if model.in_place and all(
            self.table(parent).exists for parent in model.parents
        ):
            return self._build(replace(model, build=model.in_place), read), True
        return self._derive(name, read), self._stays_clustered(name)

    def _build(self, model: Model, read: Callable[[Table], DataFrame]) -> DataFrame:
        return model.build(
            *(self._rows(parent, read) for parent in model.parents),
            *map(self.rows, model.lookups),
        )

    def _stays_clustered(self, name: str) -> bool:
        """Return whether the table is derived from stored tables without a shuffle."""
        model = self._model(name)
        return model.row_local and all(
            self.table(p).exists or self._stays_clustered(p) for p in model.parents
        )
