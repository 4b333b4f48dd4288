"""Tests for analytics without reference SQL: graphs by brute force, estimates by error bounds, models on held-out rows."""

import math
from bisect import bisect_left, bisect_right
from pathlib import Path

import pytest

from ledgerlake.analytics import fee_estimates
from ledgerlake.jobs import learning
from ledgerlake.queries import analytics
from ledgerlake.queries.definitions import expand_subqueries
from ledgerlake.runs import Run
from ledgerlake.warehouse import Warehouse
from tests import brute_force
from tests.builders import (
    make_block,
    delivery,
    march,
    make_transfer_call,
    collect_sorted,
    transaction,
)
from tests.expected import run_sql

RUN = Run.at(march(22))


@pytest.fixture(scope="module")
def large_folder(sample_folder):
    return str(Path(sample_folder).with_name("sf0.1"))


def make_label(address, label_type):
    return {
        "address": address,
        "blockchain": "kelm",
        "label_type": label_type,
        "modified_timestamp": march(1),
    }


@pytest.fixture
def small_network(warehouse_of):
    transfers_by_height = {
        1: [("b", "early"), ("self", "self")],
        2: [("bridge", "a"), ("a", "same-block")],
        3: [("a", "b"), ("a", "b"), ("customer", "cex")],
        4: [("b", "cex"), ("bridge", "b")],
    }
    blocks = [
        make_block(
            height,
            None,
            transaction(
                f"tx{height}",
                *[
                    make_transfer_call(f"{height}-{n}", *pair)
                    for n, pair in enumerate(pairs)
                ],
            ),
        )
        for height, pairs in transfers_by_height.items()
    ]
    rejected_tx = transaction(
        "refused",
        rejected={
            "execution": {"transitions": [make_transfer_call("5-0", "a", "customer")]}
        },
    )
    blocks.append(
        make_block(
            5,
            None,
            rejected_tx,
            transaction(
                "nothing", make_transfer_call("5-1", "bridge", "early", units=0)
            ),
        )
    )
    return warehouse_of(
        *map(delivery, blocks),
        address_labels=[make_label("bridge", "bridge"), make_label("cex", "cex")],
    ).inputs.folder


def test_clusters_do_not_merge_through_hub_addresses(spark, small_network):
    assert collect_sorted(analytics.address_clusters(spark, small_network)) == [
        ("a", "a", 4),
        ("b", "a", 4),
        ("customer", "customer", 1),
        ("early", "a", 4),
        ("same-block", "a", 4),
        ("self", "self", 1),
    ]


def test_fund_tracing_follows_only_transfers_in_later_blocks(spark, small_network):
    assert collect_sorted(analytics.bridge_fund_tracing(spark, small_network)) == [
        ("a", 1, 2),
        ("b", 1, 3),
        ("cex", 3, 4),
    ]


def test_graph_queries_match_brute_force(spark, sample_folder):
    folder = str(Path(sample_folder).with_name("sf0.01"))
    statement = """
        SELECT sender, receiver, block_id, is_native AND amount > 0 FROM ${fact_transfers}
        WHERE tx_succeeded AND sender IS NOT NULL AND receiver IS NOT NULL"""
    transfers = run_sql(expand_subqueries(statement), folder)[1]
    label_types = dict(
        run_sql(
            expand_subqueries("SELECT address, label_type FROM ${dim_labels}"), folder
        )[1]
    )

    non_hub_endpoints = [
        [
            node
            for node in transfer[:2]
            if label_types.get(node) not in ("cex", "bridge")
        ]
        for transfer in transfers
    ]
    clusters = brute_force.components(
        [(nodes[0], nodes[-1]) for nodes in non_hub_endpoints if nodes]
    )
    assert collect_sorted(analytics.address_clusters(spark, folder)) == clusters

    bridges = {
        address for address, label_type in label_types.items() if label_type == "bridge"
    }
    reachable = brute_force.arrivals(
        [transfer[:3] for transfer in transfers if transfer[3]], bridges
    )
    assert (
        collect_sorted(
            analytics.bridge_fund_tracing(spark, folder),
            "address",
            "first_block",
            "min_hops",
        )
        == reachable
    )

    edges = {
        (sender, receiver) for sender, receiver, *_ in transfers if sender != receiver
    }
    ranks = analytics.address_rank(spark, folder)
    assert dict(collect_sorted(ranks, "address", "score")) == pytest.approx(
        brute_force.page_rank(edges), rel=1e-9
    )
    assert collect_sorted(ranks.selectExpr("sum(in_degree)", "sum(out_degree)")) == [
        (len(edges), len(edges))
    ]


@pytest.mark.parametrize("data", ["unruly_folder", "large_folder"])
def test_approx_active_addresses_are_within_five_percent(spark, request, data):
    folder = request.getfixturevalue(data)
    statement = """
        SELECT block_timestamp::DATE, fee_payer FROM ${fact_transactions}
        UNION SELECT block_timestamp::DATE, unnest([sender, receiver]) FROM ${fact_transfers}"""
    activity_rows = [
        row
        for row in run_sql(expand_subqueries(statement), folder)[1]
        if None not in row
    ]
    estimates = collect_sorted(analytics.approx_active_addresses(spark, folder))
    assert [row[0] for row in estimates] == sorted({day for day, _ in activity_rows})
    for window_end, *counts in estimates:
        for window_days, estimate in zip((1, 7, math.inf), counts):
            exact = len(
                {
                    address
                    for day, address in activity_rows
                    if 0 <= (window_end - day).days < window_days
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize("data", ["unruly_folder", "large_folder"])
def test_approx_fee_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, data
):
    folder = request.getfixturevalue(data)
    statement = """
        SELECT block_timestamp::DATE, tx_type, list(fee ORDER BY fee)
        FROM ${fact_transactions} WHERE fee > 0 GROUP BY ALL"""
    groups = {
        (day, tx_type): fees
        for day, tx_type, fees in run_sql(expand_subqueries(statement), folder)[1]
        if None not in (day, tx_type)
    }
    estimates = collect_sorted(analytics.approx_fee_quantiles(spark, folder))
    assert [row[:3] for row in estimates] == sorted(
        (*group, len(fees)) for group, fees in groups.items()
    )
    for day, tx_type, count, *quantiles in estimates:
        for quantile, fee in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(groups[day, tx_type], fee) + 1
            max_rank = bisect_right(groups[day, tx_type], fee)
            assert (
                min_rank <= max_rank
                and min_rank - 0.005 * count - 1
                <= quantile * count
                <= max_rank + 0.005 * count + 1
            )


def test_both_models_beat_their_baselines_on_held_out_rows(
    spark, large_folder, tmp_path
):
    warehouse = Warehouse.open(spark, large_folder, str(tmp_path))
    predictions = learning.predict_address_types(warehouse, RUN).collect()
    estimates = learning.estimate_fees(warehouse, RUN, march(17)).collect()
    reports = {
        row["model_name"]: row
        for row in warehouse.rows(learning.REPORTS_TABLE).collect()
    }
    type_report = reports["address_types"]
    fee_report = reports["fee_estimates"]

    is_correct = [
        row["predicted_type"] == row["known_type"]
        for row in predictions
        if row["data_split"] == "test"
    ]
    assert type_report["model_value"] == pytest.approx(
        sum(is_correct) / len(is_correct)
    )
    assert (
        len(is_correct) >= 200
        and type_report["model_value"] >= type_report["baseline_value"] + 0.2
    )
    assert all(0 <= row["confidence"] <= 1 for row in predictions)

    errors = [abs(row["predicted_fee"] - row["fee"]) for row in estimates]
    assert fee_report["model_value"] == pytest.approx(sum(errors) / len(errors))
    assert fee_report["model_value"] <= 0.7 * fee_report["baseline_value"]


@pytest.mark.parametrize("training_type", [None, "dex"])
def test_held_out_labels_do_not_leak_into_training(warehouse_of, training_type):
    # The hash of "a" starts with 0, which puts it in the test split; the hash of "b" starts with 9.
    block_delivery = delivery(
        make_block(1, None, transaction("tx", make_transfer_call("call", "a", "b")))
    )
    warehouse = warehouse_of(
        block_delivery,
        address_labels=[make_label("a", "cex"), make_label("b", training_type)],
    )
    assert collect_sorted(
        learning.predict_address_types(warehouse, RUN),
        "address",
        "data_split",
        "predicted_type",
    ) == [
        ("a", "test", training_type),
        ("b", "train" if training_type else "unlabelled", training_type),
    ]


@pytest.mark.parametrize("train_before, expected", [(march(1), None), (march(2), 0.5)])
def test_fee_model_trains_only_on_fees_before_cutoff(
    warehouse_of, train_before, expected
):
    warehouse = warehouse_of(
        delivery(make_block(1, march(1), transaction("early", fee=500_000))),
        delivery(
            make_block(
                2,
                march(2),
                transaction(
                    "late", make_transfer_call("unseen", "a", "b"), fee=9_000_000
                ),
            )
        ),
    )
    estimates = learning.estimate_fees(warehouse, RUN, train_before).filter(
        "tx_id = 'late'"
    )
    assert collect_sorted(estimates, "fee", "predicted_fee") == [
        (9.0, pytest.approx(expected))
    ]


def test_prediction_schema_does_not_grow_with_program_count(spark):
    executions = spark.range(0, 1500, numPartitions=2).selectExpr(
        "string(id) as tx_id",
        "int(1 + id % 3) as transition_count",
        "double(1 + 2 * transition_count + id % 100 div 50) as fee",
        "array('program' || id % 100 || '/') as terms",
        "id < 1200 as is_training",
    )
    model = fee_estimates.fit(executions)
    assert len(model.transform(executions).schema.json()) < 5000
    estimates = collect_sorted(
        fee_estimates.estimate(model, executions), "fee", "predicted_fee"
    )
    assert len(estimates) == 300 and all(
        predicted == pytest.approx(fee, abs=0.01) for fee, predicted in estimates
    )
