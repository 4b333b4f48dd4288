"""Fork rollback job: reprocess only the heights whose document changed, so the core tables match a full rebuild.

The scheduled core job only upserts. This job also deletes rows derived from a replaced document, and reassigns an
id to another block if that block also contains it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerlake.jobs.core import DERIVED_LAYERS, FACT_ID_COLUMNS
from ledgerlake.jobs.ingest import read_incremental_input, read_response_partitions
from ledgerlake.models import MODELS
from ledgerlake.operators.filters import KeyFilter
from ledgerlake.operators.joins import join_dimension, prefilter_near, union_all
from ledgerlake.operators.periods import cluster_by_date
from ledgerlake.operators.upsert import (
    PRESERVED_ON_UPDATE,
    delete_insert,
    merge,
    synchronize,
)
from ledgerlake.plans.headers import changed_blocks
from ledgerlake.plans.transactions import inclusions
from ledgerlake.plans.transitions import decoded_from_blocks
from ledgerlake.runs import AUDIT_COLUMNS, Run
from ledgerlake.session import run_concurrently
from ledgerlake.sources.scratch import Stage, staging
from ledgerlake.sources.tables import Table
from ledgerlake.warehouse import Warehouse

# Change log of every document this job has removed or loaded. Each table tracks its own position in the log.
JOURNAL_TABLE = "block_changes"
DIMENSIONS = ("dim_programs", "dim_token_registrations")
# Maps each gold table to its (id column, block height column).
GOLD_COLUMNS = {
    "fact_blocks": ("fact_blocks_id", "block_id"),
    "fact_transactions": ("fact_transactions_id", "block_id"),
    "fact_transitions": ("fact_transitions_id", "block_id"),
    "fact_transfers": ("fact_transfers_id", "block_id"),
    "fact_block_solutions": ("fact_block_solutions_id", "block_id"),
    "fact_block_round_batches": ("fact_block_round_batches_id", "block_id"),
    "dim_programs": ("dim_program_id", "deployment_block_id"),
    "dim_token_registrations": ("dim_token_registrations_id", "block_id_created"),
}

_DOCUMENT_COLUMNS = ("block_id", "block_timestamp", "document")
_ROW_BUILDERS_BY_KEY = {"tx_id": inclusions, "transition_id": decoded_from_blocks}


def roll_back_forks(warehouse: Warehouse, run: Run) -> None:
    """Upsert new or changed block documents and propagate the changes through the core tables.

    Only existing tables are updated, and only files containing an affected row are rewritten. Retained rows keep
    their `inserted_timestamp`. If a run is interrupted, any later run recovers from it.
    """
    warehouse.require("silver_blocks")
    journal = warehouse.table(JOURNAL_TABLE)
    _replace_documents(warehouse, run, journal)
    for layer in DERIVED_LAYERS:
        stale = [
            table
            for table in map(warehouse.table, layer)
            if table.exists and not journal.is_absorbed_by(table)
        ]
        run_concurrently(
            warehouse.spark,
            lambda table: _propagate_changes(warehouse, run, table, journal),
            stale,
        )


def snapshot_gold_heights(warehouse: Warehouse) -> DataFrame:
    """Return a snapshot of the `block_id` of each `row_id` in every gold table, unaffected by later writes."""
    return union_all(
        warehouse.rows(name)
        .select(lit(name), *columns)
        .toDF("table_name", "row_id", "block_id")
        for name, columns in GOLD_COLUMNS.items()
    )


def diff_gold_heights(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows "inserted", "withdrawn" or "moved" to another block between two `snapshot_gold_heights` results."""
    key = ["table_name", "row_id"]
    combined = before.withColumn("is_new", lit(False)).unionByName(
        after.withColumn("is_new", lit(True))
    )
    has_changed = "every(is_new) = any(is_new) or min(block_id) != max(block_id) or any(block_id is null)"
    change_filter = KeyFilter.of_groups(combined, key, has_changed)
    old = change_filter.passing(before).withColumnRenamed("block_id", "old_block_id")
    new = change_filter.passing(after).withColumnRenamed("block_id", "new_block_id")
    changed = old.join(new, key, "full").filter("not old_block_id <=> new_block_id")
    action = "if(old_block_id is null, 'inserted', if(new_block_id is null, 'withdrawn', 'moved')) as action"
    return changed.selectExpr(
        "table_name", "row_id", action, "old_block_id", "new_block_id"
    )


def _replace_documents(warehouse: Warehouse, run: Run, journal: Table) -> None:
    """Upsert changed documents into `silver_blocks`, parsing only files registered since the last rollback.

    The journal is committed before any document is overwritten.
    """
    table = warehouse.table("silver_blocks")
    registrations, progress = read_incremental_input(
        table, warehouse.inputs, "block_files"
    )
    with staging(dense=True) as stage:
        responses = read_response_partitions(warehouse.inputs, registrations)
        new_blocks = stage(
            changed_blocks(responses, registrations, table.read(), stage)
        )
        if not new_blocks.isEmpty():
            changes = (
                _filter_by_heights(table.read(), new_blocks)
                .select(*_DOCUMENT_COLUMNS)
                .union(new_blocks.select(*_DOCUMENT_COLUMNS))
            )
            journal.commit(
                [journal.write_load(run.stamp(changes))], replacing=(), run_id=run.id
            )
        merge(
            table,
            run.stamp(new_blocks),
            check_keys=False,
            clustered=True,
            run_id=run.id,
            absorbing=[progress],
        )


def _filter_by_heights(df: DataFrame, blocks: DataFrame) -> DataFrame:
    return KeyFilter.exactly(blocks, "block_id").passing(
        prefilter_near(df, "block_id", blocks)
    )


def _propagate_changes(
    warehouse: Warehouse, run: Run, table: Table, journal: Table
) -> None:
    """Recompute a table's affected rows from its parent tables and replace the stored rows."""
    options = {"keep": PRESERVED_ON_UPDATE, "run_id": run.id, "absorbing": [journal]}
    if table.name in DIMENSIONS:
        synchronize(
            table,
            run.stamp(warehouse.derive(table.name)),
            ignore=AUDIT_COLUMNS,
            **options,
        )
        return

    changes, dates = journal.unseen_by(table), None
    with staging(dense=True) as stage:
        if id_column := FACT_ID_COLUMNS.get(table.name):
            ids = stage(
                _ROW_BUILDERS_BY_KEY[id_column](changes).select(id_column).distinct()
            )
            old_rows, new_rows = _recompute_rows_by_id(warehouse, table, ids, stage)
        else:
            dates = [
                date
                for (date,) in changes.selectExpr("to_date(block_timestamp)")
                .distinct()
                .collect()
            ]
            height_filter = KeyFilter.exactly(changes, "block_id")
            model = MODELS[table.name]
            old_rows = height_filter.passing(table.read(dates))
            new_rows = model.build(
                *(
                    height_filter.passing(warehouse.rows(parent, dates))
                    for parent in model.parents
                )
            )
        keys = stage(old_rows.select(*table.layout.key))
        delete_insert(
            table,
            run.stamp(new_rows),
            also_delete=keys,
            partitions=dates,
            clustered=True,
            **options,
        )


def _recompute_rows_by_id(
    warehouse: Warehouse, table: Table, ids: DataFrame, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return a fact table's stored rows for `ids` and the rows recomputed from its parents, clustered by date.

    A second filter holds the first filter's false positives, so only rows that pass both need to be joined.
    """
    model = MODELS[table.name]
    id_filter = KeyFilter.of(ids)
    parents = [id_filter.passing(warehouse.rows(parent)) for parent in model.parents]
    false_positives = union_all(df.select(ids.columns) for df in parents).join(
        ids, ids.columns, "left_anti"
    )
    recheck_filter = KeyFilter.of(false_positives).staged_by(stage)
    joined = model.build(
        *(
            join_dimension(recheck_filter.passing(df), ids, ids.columns, "left_semi")
            for df in parents
        )
    )
    new_rows = model.in_place(*map(recheck_filter.failing, parents)).unionByName(
        cluster_by_date(joined)
    )
    return (
        join_dimension(id_filter.passing(table.read()), ids, ids.columns, "left_semi"),
        new_rows,
    )
