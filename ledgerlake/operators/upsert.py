"""Keyed write operations on stored tables: merge, delete-insert and ranked upsert.

Each operator stages its batch, scans only the key columns to find the files containing the batch's keys, rewrites
only those files, and publishes the result in one commit. Batch rows are written to separate files, so frequently
updated rows soon stop causing rewrites of unchanged rows. New batch columns are added to the table schema;
existing columns keep their types. A batch that changes no rows writes nothing.

Only candidate matches are shuffled for the join. The other stored rows are copied between files without a shuffle,
as are the rows of a `clustered` batch, meaning one in which each task holds only a few table partitions.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    to_date,
)

from ledgerlake.functions.times import timestamp
from ledgerlake.operators.compare import symmetric_difference
from ledgerlake.operators.dedupe import greatest_by
from ledgerlake.operators.filters import KeyFilter
from ledgerlake.operators.joins import (
    hide_partitioning,
    filter_by_keys,
    prefilter_near,
    union_all,
)
from ledgerlake.session import run_concurrently
from ledgerlake.sources.scratch import staged, staging
from ledgerlake.sources.tables import Source, Table

# Date substituted for stored rows with a null timestamp, so that they are always in scope for a merge.
NULL_DATE_SENTINEL = date(2099, 12, 31)

PRESERVED_ON_UPDATE = ("inserted_timestamp",)

# A partition with more folders than this is compacted along with the next change to its table.
FOLDERS_PER_PARTITION = 32

Scope = Callable[[Table, DataFrame], Column]


class DuplicateKeyError(ValueError):
    """Raised when a merge batch contains duplicate keys."""


def high_water_mark(
    table: Table, column: str = "modified_timestamp", overlap: timedelta = timedelta()
) -> datetime | None:
    """Return the maximum stored timestamp minus `overlap`, or None (full load) if the table is missing or empty.

    The mark is persisted with the table's next commit, so only files written since the last call are read.
    """
    if not table.parts:
        return None
    saved_mark, saved_version = table.marks.get(column, (None, 0))
    previous_max = timestamp(saved_mark and datetime.fromisoformat(saved_mark))
    latest = (
        table.read(written_after=saved_version)
        .agg(greatest(F.max(column), previous_max))
        .first()[0]
    )
    table.marks[column] = (latest and latest.isoformat(), table.version)
    return latest - overlap if latest else None


def from_earliest_date(time_column: str) -> Scope:
    """Return a scope that limits matches to stored rows dated on or after the batch's earliest date."""

    def scope(table: Table, batch: DataFrame) -> Column:
        earliest = batch.agg(F.min(time_column)).first()[0]
        return coalesce(
            table.layout.partition_column, lit(NULL_DATE_SENTINEL)
        ) >= to_date(timestamp(earliest))

    return scope


def within_time_range(time_column: str) -> Scope:
    """Return a scope that limits matches to stored rows within the batch's time range, inclusive."""

    def scope(table: Table, batch: DataFrame) -> Column:
        start, end = map(
            timestamp, batch.agg(F.min(time_column), F.max(time_column)).first()
        )
        partition_filter = col(table.layout.partition_column).between(
            to_date(start), to_date(end)
        )
        return partition_filter & col(time_column).between(start, end)

    return scope


def find_duplicate_key_rows(batch: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    duplicate_keys = batch.groupBy(*key_columns).count().filter("count > 1")
    return filter_by_keys(
        batch, hide_partitioning(duplicate_keys.select(*key_columns), key_columns)
    )


def merge(
    table: Table,
    batch: DataFrame,
    *,
    keep: Sequence[str] = PRESERVED_ON_UPDATE,
    scope: Scope | None = None,
    rank: Sequence[str] = (),
    replace_ties: bool = True,
    check_keys: bool = True,
    conflicts: Table | None = None,
    clustered: bool = False,
    run_id: str | None = None,
    absorbing: Sequence[Source] = (),
) -> None:
    """Upsert the batch: update stored rows that match on the table's key and insert the unmatched batch rows.

    A matched row takes the batch's values, except for the `keep` columns and columns missing from the batch. It is
    left unchanged if it ranks higher on the `rank` columns, or ties when `replace_ties` is False. Stored rows
    outside `scope`, if given, are neither read nor matched, so their keys can be inserted again.

    Duplicate keys in the batch raise `DuplicateKeyError` before anything is written to the table, and the
    offending rows are written to `conflicts`. Disable `check_keys` for a batch that is unique by construction.
    """
    key_columns = table.layout.key
    if not table.exists and not check_keys:
        table.replace(batch, run_id, absorbing, clustered=clustered)
        return
    with staging(dense=True) as stage:
        batch = stage(batch)
        if (
            check_keys
            and not batch.groupBy(*key_columns).count().filter("count > 1").isEmpty()
        ):
            if conflicts is not None:
                conflicts.replace(find_duplicate_key_rows(batch, key_columns), run_id)
            raise DuplicateKeyError(
                f"The batch for {table.name} repeats values of {', '.join(key_columns)}."
            )
        if not table.exists:
            table.replace(batch, run_id, absorbing, clustered=clustered)
            return

        supplied_columns = {*batch.columns, *table.layout.partition_by}
        preserved_columns = [
            name
            for name in table.schema.names
            if name in keep or name not in supplied_columns
        ]
        in_scope = scope(table, batch) if scope else lit(True)
        batch = _conform_to_schema(batch, table)
        same_key = _keys_match(key_columns)
        should_update = _outranks(rank, replace_ties)

        stored_candidates = _read_candidate_rows(table, batch).filter(in_scope)
        key_filter = KeyFilter.of(
            KeyFilter.of(batch.select(*key_columns))
            .passing(stored_candidates)
            .select(*key_columns)
        ).staged_by(stage)
        batch_candidates = key_filter.passing(batch).alias("new")
        matches = (
            key_filter.passing(stored_candidates)
            .alias("old")
            .join(batch_candidates, same_key)
        )
        matched_files = dict(
            matches.groupBy("_file").agg(bool_or(should_update)).collect()
        )
        files_to_rewrite = [
            file for file, has_changed_row in matched_files.items() if has_changed_row
        ]

        def drop_superseded_rows(stored: DataFrame) -> DataFrame:
            stored = stored.withColumn("_in_scope", in_scope).alias("old")
            return stored.join(
                batch_candidates,
                same_key & should_update & col("_in_scope"),
                "left_anti",
            ).drop("_in_scope")

        def resolve_batch_matches(df: DataFrame) -> DataFrame:
            return _resolve_matches(
                df,
                key_filter.passing(table.read_files(matched_files).filter(in_scope)),
                key_columns,
                preserved_columns,
                should_update,
            )

        retained = _transform_for_keys(
            table, table.read_files(files_to_rewrite), key_filter, drop_superseded_rows
        )
        incoming = (
            _transform_for_keys(table, batch, key_filter, resolve_batch_matches)
            if matched_files
            else batch
        )
        _rewrite_files(
            table, files_to_rewrite, retained, incoming, clustered, run_id, absorbing
        )


def merge_by_rank(
    table: Table, batch: DataFrame, rank: Sequence[str], *, run_id: str | None = None
) -> None:
    """Upsert the batch, keeping the row with the highest `rank` values per key. Ties keep the stored row.

    The result is independent of batch boundaries, ordering and duplicates.
    """
    deduplicated = greatest_by(batch, table.layout.key, rank)
    merge(
        table,
        deduplicated,
        rank=rank,
        replace_ties=False,
        check_keys=False,
        run_id=run_id,
    )


def delete_insert(
    table: Table,
    batch: DataFrame,
    *,
    also_delete: DataFrame | None = None,
    keep: Sequence[str] = (),
    partitions: Collection[object] | None = None,
    clustered: bool = False,
    run_id: str | None = None,
    absorbing: Sequence[Source] = (),
) -> None:
    """Delete the stored rows whose key is in the batch or in `also_delete`, and insert the batch.

    The key need not be unique: with `block_id` as the key, a block's rows are replaced as a group. The `keep`
    columns take the minimum stored value for each key. If the `partitions` that can contain the keys are known,
    pass them to avoid scanning the others. `also_delete` is read several times, so it should be staged.
    """
    if not table.exists:
        table.replace(batch, run_id, absorbing, clustered=clustered)
        return
    with staged(batch, dense=True) as batch:
        delete_keys = union_all(
            df.select(*table.layout.key)
            for df in (batch, also_delete)
            if df is not None
        )
        _replace_keys(
            table, delete_keys, batch, keep, partitions, clustered, run_id, absorbing
        )


def synchronize(
    table: Table,
    snapshot: DataFrame,
    *,
    among: DataFrame | None = None,
    ignore: Sequence[str] = (),
    keep: Sequence[str] = (),
    run_id: str | None = None,
    absorbing: Sequence[Source] = (),
) -> None:
    """Synchronize the table with `snapshot`: upsert new and changed rows by key and delete missing ones.

    If `among` is given, only stored rows that match it on all of its columns are compared. Rows that differ only
    in the `ignore` columns are left unchanged, as are their files. See `delete_insert` for `keep`.
    """
    if not table.exists:
        table.replace(snapshot, run_id, absorbing)
        return
    with staging(dense=True) as stage:
        snapshot, stored = stage(snapshot), (
            table.read() if among is None else filter_by_keys(table.read(), among)
        )
        compare_columns = [name for name in snapshot.columns if name not in ignore]
        stored = stored.unionByName(snapshot.limit(0), allowMissingColumns=True)
        changed_keys = stage(
            symmetric_difference(stored, snapshot, compare_columns).select(
                *table.layout.key
            )
        )
        _replace_keys(
            table,
            changed_keys,
            filter_by_keys(snapshot, changed_keys),
            keep,
            None,
            False,
            run_id,
            absorbing,
        )


def _replace_keys(
    table: Table,
    keys: DataFrame,
    incoming: DataFrame,
    keep: Sequence[str],
    partitions: Collection[object] | None,
    clustered: bool,
    run_id: str | None,
    absorbing: Sequence[Source],
) -> None:
    incoming = _conform_to_schema(incoming, table)
    key_columns = table.layout.key
    stored_candidates = KeyFilter.of(keys).passing(
        _read_candidate_rows(table, keys, partitions)
    )
    candidate_keys = (
        KeyFilter.of(stored_candidates.select(*key_columns)).passing(keys).distinct()
    )
    with staged(
        filter_by_keys(stored_candidates, candidate_keys).select(
            *key_columns, *keep, "_file"
        ),
        dense=True,
    ) as matches:
        files = [file for (file,) in matches.select("_file").distinct().collect()]
        retained, matched_keys = table.read_files(files), matches.select(*key_columns)
        if files:
            key_filter = KeyFilter.of(matched_keys)
            retained = _transform_for_keys(
                table,
                retained,
                key_filter,
                lambda stored: filter_by_keys(stored, matched_keys, "left_anti"),
            )
            if keep:
                preserved_values = matches.groupBy(*key_columns).agg(
                    *(F.min(name).alias(name) for name in keep)
                )
                incoming = _transform_for_keys(
                    table,
                    incoming,
                    key_filter,
                    lambda df: _resolve_matches(
                        df, preserved_values, key_columns, keep, lit(True)
                    ),
                )
        _rewrite_files(table, files, retained, incoming, clustered, run_id, absorbing)


def _transform_for_keys(
    table: Table,
    df: DataFrame,
    key_filter: KeyFilter,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` only to the rows that pass `key_filter`, preserving any existing clustering."""
    return key_filter.divert(
        df, lambda subset: table.layout.clustered(transform(subset))
    )


def _keys_match(key_columns: Sequence[str]) -> Column:
    """Build a null-safe join condition on the key columns of the DataFrames aliased `new` and `old`."""
    return expr(" and ".join(f"new.`{name}` <=> old.`{name}`" for name in key_columns))


def _outranks(rank: Sequence[str], include_ties: bool) -> Column:
    if not rank:
        return lit(True)
    new, old = (
        struct(*(f"{side}.`{name}`" for name in rank)) for side in ("new", "old")
    )
    return new >= old if include_ties else new > old


def _resolve_matches(
    batch: DataFrame,
    stored: DataFrame,
    key_columns: Sequence[str],
    preserved_columns: Sequence[str],
    should_update: Column,
) -> DataFrame:
    """Return batch rows that are unmatched or satisfy `should_update`; matches keep the stored `preserved_columns`."""
    existing = stored.withColumn("_is_stored", lit(True)).alias("old")
    joined = (
        batch.alias("new")
        .join(existing, _keys_match(key_columns), "left")
        .filter(isnull("_is_stored") | should_update)
    )
    preserved_exprs = {
        name: f"if(_is_stored, old.`{name}`, new.`{name}`) as `{name}`"
        for name in preserved_columns
    }
    return joined.selectExpr(
        *(preserved_exprs.get(name, f"new.`{name}`") for name in batch.columns)
    )


def _conform_to_schema(batch: DataFrame, table: Table) -> DataFrame:
    """Cast the batch to the table's column types, adding missing columns as nulls."""
    batch_types = dict(batch.dtypes)
    casts = {
        column.name: (
            col(column.name) if column.name in batch_types else lit(None)
        ).cast(column.dataType)
        for column in table.schema
        if batch_types.get(column.name) != column.dataType.simpleString()
    }
    return table.layout.with_partitions(batch.withColumns(casts))


def _read_candidate_rows(
    table: Table, keys: DataFrame, partitions: Collection[object] | None = None
) -> DataFrame:
    """Read the stored rows that may match `keys`, with their `_file`, using the table layout to prune the scan."""
    layout = table.layout
    if layout.key_fixes_partition:
        partition_values = (
            keys.selectExpr(layout.partition_by[layout.partition_column])
            .distinct()
            .collect()
        )
        return table.read_with_files([value for (value,) in partition_values])
    stored = table.read_with_files(partitions)
    return (
        prefilter_near(stored, layout.sort_by, keys)
        if layout.sort_by in layout.key
        else stored
    )


def _rewrite_files(
    table: Table,
    files: list[str],
    retained: DataFrame,
    incoming: DataFrame,
    clustered: bool,
    run_id: str | None,
    absorbing: Sequence[Source],
) -> None:
    """Replace `files` in one commit, writing their `retained` rows and the `incoming` rows to separate files."""
    has_new_columns = set(incoming.columns) != set(table.schema.names)
    if files or has_new_columns or not incoming.isEmpty():
        needs_compaction = bool(table.scattered_partitions(FOLDERS_PER_PARTITION))
        incoming = incoming if clustered else table.layout.clustered(incoming)
        write = partial(table.write_load, clustered=True)
        loads = run_concurrently(
            table.spark, write, [retained, incoming] if files else [incoming]
        )
        table.commit(
            loads, replacing=(), dropping=files, run_id=run_id, absorbing=absorbing
        )
        if needs_compaction:
            table.compact(run_id, FOLDERS_PER_PARTITION)
    elif any(table.absorbed.get(source.name) != source.version for source in absorbing):
        table.commit([], replacing=(), run_id=run_id, absorbing=absorbing)
