"""Tests for key filters and the steps that must return exact results regardless of filter false positives."""

import pytest

from ledgerlake.jobs import core, forks
from ledgerlake.operators import filters
from ledgerlake.operators.filters import KeyFilter
from ledgerlake.plans.transactions import fact_transactions, fact_transactions_in_place
from ledgerlake.runs import Run
from tests.builders import make_block, delivery, march, collect_sorted, transaction

pytestmark = pytest.mark.usefixtures("without_codegen")


def test_key_filter_matches_across_integer_types_and_rejects_other_rows(spark):
    df = spark.range(1000).selectExpr("int(nullif(id, 7)) as id")
    key_filter = KeyFilter.of(
        spark.createDataFrame([(None,), (3,), (3,), (1 << 40,)], "id bigint")
    )
    assert (
        collect_sorted(key_filter.passing(df)) == [(None,), (3,)]
        and key_filter.failing(df).count() == 998
    )


def test_exact_filter_has_no_false_positives(spark):
    expected = [(-65,), (-1,), (0,), (63,), (64,), (1 << 62,)]
    keys = spark.createDataFrame([*expected, (None,)], "id bigint")
    df = spark.range(-200, 200).union(keys).distinct()
    assert collect_sorted(KeyFilter.exactly(keys, "id").passing(df)) == expected


def test_in_place_fact_transactions_match_standard_plan_with_modified_fees(
    warehouse_of,
):
    txs_with_fees = [
        transaction(name, fee=1)
        for name in ("plain", "moved", "missing", "revised", "doubled")
    ]
    warehouse = warehouse_of(
        delivery(make_block(1, march(1), *txs_with_fees, transaction("free"))),
        delivery(make_block(2, march(1, 5), transaction("moved"))),
        delivery(make_block(3, None, transaction("undated", fee=1))),
    ).holding("silver_transactions", "transitions_fee")
    transactions = warehouse.rows("silver_transactions")
    fees = warehouse.rows("transitions_fee")
    revised_fees = (
        fees.filter("tx_id in ('revised', 'doubled')")
        .replace("payer", "other")
        .replace(1, 2, "block_id")
    )
    fees = fees.filter("tx_id not in ('missing', 'revised')").union(revised_fees)
    assert collect_sorted(
        fact_transactions_in_place(transactions, fees)
    ) == collect_sorted(fact_transactions(transactions, fees))


def test_rollback_leaves_false_positives_of_saturated_filter_unchanged(
    warehouse_of, monkeypatch
):
    def make_block_delivery(height, tx_prefix, registered_on):
        return delivery(
            make_block(
                height,
                march(1),
                *[transaction(f"{tx_prefix}{n}", fee=1) for n in range(30)],
            ),
            registered_on,
        )

    monkeypatch.setattr(filters, "MAX_WORDS", 1)
    initial_deliveries = [
        make_block_delivery(1, "kept", march(2)),
        make_block_delivery(2, "lost", march(2)),
    ]
    layers = (["silver_blocks"], ["silver_transactions"], ["fact_transactions"])
    core.rebuild_layers(warehouse_of(*initial_deliveries), Run.at(march(2)), layers)
    warehouse = warehouse_of(
        *initial_deliveries, make_block_delivery(2, "next", march(3))
    )
    forks.roll_back_forks(warehouse, Run.at(march(3)))
    expected = sorted(
        (f"{tx_prefix}{n}", march(day))
        for tx_prefix, day in (("kept", 2), ("next", 3))
        for n in range(30)
    )
    assert (
        collect_sorted(
            warehouse.rows("fact_transactions"), "tx_id", "modified_timestamp"
        )
        == expected
    )
