"""Tests for data quality checks, suites and completeness audits."""

import json
from datetime import timedelta

import pytest
from pyspark.sql.types import NumericType

from ledgerlake.jobs import audit, checks
from ledgerlake.quality import reconcile, suites
from ledgerlake.quality.checks import (
    AcceptedValues,
    Between,
    HasColumn,
    NotNull,
    Recent,
    SequenceGaps,
    Unique,
)
from ledgerlake.queries.quality import all_declared_checks_run, audit_findings_run
from ledgerlake.runs import Run
from tests.builders import (
    make_block,
    delivery,
    march,
    make_transfer_call,
    collect_sorted,
    transaction,
)

pytestmark = pytest.mark.usefixtures("without_codegen")

RUN = Run.at(march(10))


@pytest.fixture
def warehouse(spark, warehouse_of):
    rows = [
        (1, "a", march(1)),
        (1, None, march(9)),
        (4, None, None),
        (5, "B", march(11)),
    ]
    seeded_warehouse = warehouse_of()
    seeded_warehouse.table("things").replace(
        spark.createDataFrame(rows, "n int, kind string, time timestamp_ntz")
    )
    return seeded_warehouse


def test_suite_runs_all_check_types_and_continues_after_failures_and_errors(warehouse):
    cases = [
        (NotNull("absent"), None, "error"),
        (NotNull("kind"), 2, "fail"),
        (NotNull("kind", where="time < check_time", severity="warn"), 1, "warn"),
        (Between("n", minimum=1, maximum=4), 1, "fail"),
        (Unique("kind"), 0, "pass"),
        (Unique("n"), 1, "fail"),
        (AcceptedValues("kind", ["a", "b"]), 1, "fail"),
        (SequenceGaps("n", tolerance=2), 2, "warn"),
        (SequenceGaps("n", tolerance=1), 2, "fail"),
        (Recent("time", timedelta(days=1)), 0, "pass"),
        (Recent("time", timedelta(hours=23)), 1, "fail"),
        (Recent("time", timedelta(days=9), where="n > 9"), 1, "fail"),
        (HasColumn("n", NumericType), 0, "pass"),
        (HasColumn("kind", NumericType), 1, "fail"),
        (HasColumn("absent"), 1, "fail"),
    ]
    for index, (check, _, _) in enumerate(cases):
        check.name = f"{index:02d}"
    suite = suites.Suite(
        "trial", {"things": [check for check, _, _ in cases], "unknown": [NotNull("n")]}
    )
    results = collect_sorted(
        checks.run_suite(warehouse, RUN, suite), "check_name", "failures", "status"
    )
    assert results == [
        *[(check.name, *expected) for check, *expected in cases],
        ("not_null", None, "error"),
    ]
    failures_df = (
        checks.get_failures_table(warehouse, "trial")
        .read()
        .filter("check_id = 'things.02.kind'")
    )
    assert json.loads(failures_df.first()["failing_row"]) == {
        "n": 1,
        "kind": None,
        "time": "2025-03-09T00:00:00.000",
    }


def test_only_failures_trigger_alerts_and_rerun_overwrites_results(warehouse):
    warning_suite = suites.Suite(
        "mild",
        {
            "things": [
                NotNull("time", severity="warn"),
                NotNull("kind", severity="warn"),
            ]
        },
    )
    for _ in range(2):
        checks.run_suite(warehouse, RUN, warning_suite)
    summary_df = checks.summarize(warehouse, RUN)
    messages = "2 record failure(s) in things.not_null.kind\n1 record failure(s) in things.not_null.time"
    assert collect_sorted(summary_df) == [("mild", 2, 2, 0, "", messages, False)]
    checks.raise_on_alert(summary_df)

    checks.run_suite(
        warehouse, RUN, suites.Suite("strict: a/b", {"things": [Unique("n")]})
    )
    with pytest.raises(checks.ChecksFailedError, match="things.unique.n"):
        checks.raise_on_alert(checks.summarize(warehouse, RUN))


def test_suite_rejects_duplicate_check_ids():
    with pytest.raises(ValueError, match="same id"):
        suites.Suite(
            "trial", {"things": [NotNull("n"), NotNull("n", where="n > 1")]}
        ).targets()


def test_declared_checks_match_table_schemas(spark, sample_folder):
    results_df = all_declared_checks_run(spark, sample_folder)
    declared_checks = [
        *suites.EVERYTHING.whole.values(),
        *suites.EVERYTHING.recent.values(),
    ]
    assert results_df.count() == sum(map(len, declared_checks))
    assert (
        results_df.filter(
            "status = 'error' or (check_name like 'column%' and status != 'pass')"
        ).collect()
        == []
    )


def test_declared_checks_detect_injected_failures(spark, warehouse_of):
    invalid_tx = transaction("tx", make_transfer_call("pay", "alice", ""), type="stray")
    warehouse = warehouse_of(
        delivery(make_block(1, march(1), invalid_tx)), delivery(make_block(4, march(2)))
    )
    failures = dict(
        collect_sorted(
            all_declared_checks_run(spark, warehouse.inputs.folder),
            "check_id",
            "failures",
        )
    )
    expected = {
        "silver_transactions.accepted_values.tx_type": 1,
        "silver_blocks.sequence_gaps.block_id": 1,
        "fact_transfers.not_null.receiver": 1,
        "fact_transfers.not_null.sender": 0,
        "completeness_blocks.recency.max_block_timestamp": 1,
        "completeness_blocks_failures.not_null.gap": 0,
    }
    assert {check_id: failures.get(check_id) for check_id in expected} == expected


def test_blocks_without_transaction_rows_are_reconciled_only_with_include_missing(
    warehouse_of,
):
    warehouse = warehouse_of(
        delivery(make_block(1, march(1), transaction(None))),
        delivery(make_block(2, march(1), transaction("a"), transaction(None))),
    )
    tables = warehouse.rows("silver_blocks"), warehouse.rows("transaction_outcomes")
    assert collect_sorted(reconcile.transaction_count_gaps(*tables)) == [(2, 2, 1)]
    assert collect_sorted(
        reconcile.transaction_count_gaps(*tables, include_missing=True)
    ) == [(1, 1, 0), (2, 2, 1)]


def test_audit_rechecks_from_open_failure_until_resolved(warehouse_of):
    def make_warehouse_without(*missing_heights):
        return warehouse_of(
            *[
                delivery(make_block(day, march(day)))
                for day in range(1, 16)
                if day not in missing_heights
            ]
        )

    audit.run_audit(make_warehouse_without(4, 5, 9), Run.at(march(20)), "blocks")
    audit.run_audit(make_warehouse_without(), Run.at(march(21)), "blocks")
    audit.run_audit(make_warehouse_without(2), Run.at(march(22)), "blocks")
    audit.run_audit(make_warehouse_without(2), Run.at(march(23)), "blocks", full=True)
    history_df = audit.build_audit_report(make_warehouse_without(), "blocks")
    assert collect_sorted(
        history_df, "test_timestamp", "min_block", "blocks_impacted", "failure_details"
    ) == [
        (march(20), 1, "4,5,9", "3-6,8-10"),
        (march(21), 3, "", ""),
        (march(22), 11, "", ""),
        (march(23), 1, "2", "1-3"),
    ]


def test_audit_report_lists_all_missing_heights_in_order_for_large_gap(warehouse_of):
    warehouse = warehouse_of(
        delivery(make_block(7, march(1))), delivery(make_block(123_456, march(2)))
    )
    audit.run_audit(warehouse, RUN, "blocks")
    blocks_impacted = audit.build_audit_report(warehouse, "blocks").first()[
        "blocks_impacted"
    ]
    assert blocks_impacted == ",".join(map(str, range(8, 123_456)))


def test_trillion_block_gap_is_stored_as_single_failure(warehouse_of):
    warehouse = warehouse_of(
        delivery(make_block(0, march(1))), delivery(make_block(10**12 + 1, march(2)))
    )
    assert (
        audit.run_audit(warehouse, RUN, "blocks").first()["blocks_impacted_count"]
        == 10**12
    )
    assert collect_sorted(
        warehouse.rows(audit.failures_table_name("blocks")), "prev_block_id", "block_id"
    ) == [(0, 10**12 + 1)]


def test_audit_findings_are_tracked_across_runs_until_resolved(spark, warehouse_of):
    tx_with_null_call_id = transaction("tx", make_transfer_call(None, "alice", "bob"))
    warehouse = warehouse_of(
        delivery(
            make_block(
                1,
                march(1),
                transaction("whole", make_transfer_call("pay", "alice", "bob")),
            )
        ),
        delivery(make_block(4, march(4), tx_with_null_call_id, transaction(None))),
        delivery(make_block(2, march(2)), march(12)),
    )
    first_run, second_run = march(11), march(13)
    assert collect_sorted(
        audit_findings_run(spark, warehouse.inputs.folder, [first_run, second_run])
    ) == [
        ("blocks", 2, 3, None, first_run, first_run, 1, 2, 0, False),
        ("blocks", 3, 3, None, second_run, second_run, 1, 1, 0, True),
        ("transactions", 4, 4, None, first_run, second_run, 2, 2, 1, True),
        ("transitions", 4, 4, "tx", first_run, second_run, 2, 1, 0, True),
    ]
