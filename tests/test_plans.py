"""Tests for chain table transformations on small, hand-checkable documents. Malformed payloads are synthetic."""

from ledgerlake import chain
from ledgerlake.jobs.ingest import quarantine_invalid_responses
from ledgerlake.runs import Run
from tests.builders import (
    make_block,
    make_call,
    delivery,
    march,
    encode_u128,
    make_transfer_call,
    collect_sorted,
    transaction,
)


def test_block_deduplication_orders_by_registration_time_then_file_name_then_document(
    warehouse_of,
):
    def make_version(height, block_hash, day, file_prefix="a"):
        document = make_block(height, march(1), block_hash=block_hash)
        return delivery(
            document,
            march(day),
            file_name=f"lake/kelm/blocks/0_{file_prefix}{day}.json",
        )

    warehouse = warehouse_of(
        make_version(1, "z", 2, "z"),
        make_version(1, "later", 3),
        make_version(2, "z", 2),
        make_version(2, "greater file", 2, "b"),
        make_version(3, "text a", 2),
        make_version(3, "text b", 2),
        delivery(make_block(3, march(1), error=None), march(9)),
    )
    assert collect_sorted(
        warehouse.rows("silver_blocks"), "block_id", "block_hash"
    ) == [
        (1, "later"),
        (2, "greater file"),
        (3, "text b"),
    ]


def test_invalid_responses_are_quarantined_with_first_matching_reason(warehouse_of):
    registered = [
        delivery(make_block(1, march(1))),
        delivery("cut {", block_number=2, partition_key=None),
        delivery("cut {", block_number=1),
        delivery(None, block_number=1),
        delivery({"error": None}, block_number=3),
        delivery('"no block"', block_number=4),
    ]
    warehouse = warehouse_of(
        *registered,
        delivery("cut {", block_number=5, file_name="x"),
        block_files=registered,
    )
    report_df = quarantine_invalid_responses(warehouse, Run.at(march(11)))
    assert collect_sorted(
        report_df, "block_number", "reason", "row_count", "recovered"
    ) == [
        (1, "unreadable", 2, True),
        (2, "partition_mismatch", 1, False),
        (3, "error_response", 1, False),
        (4, "no_height", 1, False),
        (5, "unregistered_file", 1, False),
    ]
    assert ("no_height", '"no block"') in collect_sorted(
        warehouse.rows("quarantine"), "reason", "payload"
    )


def test_rewards_use_only_first_two_ratifications_and_are_zero_for_genesis_block(
    warehouse_of,
):
    ratifications = [
        {"type": "other"},
        {"type": "puzzle_reward", "amount": 5},
        {"type": "block_reward", "amount": 7},
    ]
    warehouse = warehouse_of(
        *[
            delivery(make_block(height, None, ratifications=ratifications))
            for height in (0, 1)
        ]
    )
    assert collect_sorted(
        warehouse.rows("fact_blocks"), "block_id", "block_reward", "puzzle_reward"
    ) == [(0, 0, 0), (1, None, 5)]


def test_reward_shares_are_rounded_to_six_decimals_away_from_zero(warehouse_of):
    def make_mined_block(height, *targets):
        solutions = [
            {"target": target, "partial_solution": {"solution_id": str(target)}}
            for target in targets
        ]
        reward = [{"type": "puzzle_reward", "amount": 3_000_000}]
        return delivery(
            make_block(
                height,
                march(1),
                ratifications=reward,
                solutions={"solutions": {"solutions": solutions}},
            )
        )

    warehouse = warehouse_of(
        make_mined_block(1, 1, 2, None),
        make_mined_block(2, -1, 2_000_001),
        make_mined_block(3, -4, 4),
    )
    assert collect_sorted(
        warehouse.rows("fact_block_solutions"), "target", "reward_raw"
    ) == [
        (None, None),
        (-4, None),
        (-1, -3.0),
        (1, 999_999.0),
        (2, 2_000_001.0),
        (4, None),
        (2_000_001, 3_000_003.0),
    ]


def test_deduplicated_transaction_joins_only_fees_from_same_date(warehouse_of):
    warehouse = warehouse_of(
        delivery(
            make_block(1, march(1, 1), transaction("a", fee=1), transaction("b", fee=2))
        ),
        delivery(make_block(2, march(1, 2), transaction("a", fee=3, payer="second"))),
        delivery(make_block(3, march(1, 3), transaction("a", status=None))),
        delivery(make_block(4, march(2), transaction("b"))),
        delivery(make_block(5, None, transaction("c", fee=4))),
    )
    columns = ("tx_id", "block_id", "tx_succeeded", "fee_raw", "fee_payer")
    expected = [
        ("a", 3, False, 3, "second"),
        ("b", 4, True, 0, None),
        ("c", 5, True, 0, None),
    ]
    assert collect_sorted(warehouse.rows("transaction_outcomes"), *columns) == expected
    assert collect_sorted(warehouse.rows("fact_transactions"), *columns) == expected
    warehouse.rebuild("transitions_fee", Run.at(march(11)))
    assert collect_sorted(warehouse.rows("fact_transactions"), *columns) == expected


def test_extracts_public_sender_and_receiver_for_each_transfer_function(warehouse_of):
    calls = [
        make_transfer_call("1", "from", "to", 2_500_000),
        make_call(
            "2",
            chain.COIN_PROGRAM,
            "transfer_private_to_public",
            arguments=["to", "1u64"],
        ),
        make_call(
            "3",
            chain.TOKEN_PROGRAM,
            "transfer_public",
            arguments=["gold", "from", "3000000u128", "to"],
        ),
        make_call(
            "4",
            chain.TOKEN_PROGRAM,
            "transfer_public_to_private",
            arguments=["gold", "many", "from"],
        ),
        make_call("5", chain.TOKEN_PROGRAM, "transfer_private", arguments=["gold"]),
        make_call(
            "6", "other.kelm", "transfer_public", arguments=["from", "to", "1u64"]
        ),
    ]
    transfers_df = warehouse_of(
        delivery(make_block(1, march(1), transaction("a", *calls)))
    ).rows("fact_transfers")
    assert collect_sorted(
        transfers_df, "transition_id", "sender", "receiver", "amount", "token_address"
    ) == [
        ("1", "from", "to", 2.5, chain.COIN_TOKEN_ID),
        ("2", None, "to", 1e-6, chain.COIN_TOKEN_ID),
        ("3", "from", "to", 3.0, "gold"),
        ("4", "from", None, None, "gold"),
        ("5", None, None, None, None),
    ]


def test_swaps_are_scaled_by_token_decimals_and_registration_cannot_override_native_coin(
    warehouse_of,
):
    def make_registration(token):
        return transaction(
            token,
            make_call(
                token,
                chain.TOKEN_PROGRAM,
                "register_token",
                [token, encode_u128("Gold"), encode_u128("GLD"), "2u8"],
            ),
        )

    def make_report_call(call_id, *tokens):
        return make_call(
            call_id,
            chain.EXCHANGE_REPORT_PROGRAM,
            "report",
            ["7field", "7field", *tokens, "500u128", "500u128"],
        )

    hops = [
        make_report_call("first", chain.COIN_TOKEN_ID, "gold"),
        make_report_call("second", "gold", "unknown"),
    ]
    swap = transaction("swap", *hops, make_call("root", "VORN_pool.kelm", "Swap_exact"))
    warehouse = warehouse_of(
        delivery(
            make_block(
                1,
                march(1),
                make_registration("gold"),
                make_registration(chain.COIN_TOKEN_ID),
                swap,
            )
        )
    )
    columns = ("from_symbol", "from_amount", "to_symbol", "to_amount")
    assert collect_sorted(warehouse.rows("silver_swaps"), *columns) == [
        ("GLD", 5.0, None, None),
        ("KELM", 0.0005, "GLD", 5.0),
    ]
    assert collect_sorted(
        warehouse.rows("fact_swaps"), "swapper", "from_symbol", "root_action"
    ) == [("7", "GLD", "VORN_pool.kelm/Swap_exact")]
