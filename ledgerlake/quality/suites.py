"""Data quality checks for the warehouse tables, grouped into suites."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from ledgerlake import chain
from ledgerlake.quality.checks import (
    AcceptedValues,
    Between,
    Check,
    HasColumn,
    NotNull,
    Recent,
    SequenceGaps,
    Unique,
)

ChecksByTable = Mapping[str, Sequence[Check]]


class Target(NamedTuple):
    """A table, the scope to validate ("whole" or "recent"), and its checks keyed by id."""

    table_name: str
    scope: str
    checks: Mapping[str, Check]


@dataclass(frozen=True)
class Suite:
    """Checks keyed by table name, run against the `whole` table or its `recent` slice.

    A check id consists of the table, check and column names; `short_ids` omits the column names.
    """

    name: str
    whole: ChecksByTable = field(default_factory=dict)
    recent: ChecksByTable = field(default_factory=dict)
    short_ids: bool = False

    def check_id(self, table_name: str, scope: str, check: Check) -> str:
        if self.short_ids:
            return f"{table_name}.{check.name}"
        return f"{'recent_' if scope == 'recent' else ''}{table_name}.{check.name}.{check.column_name}"

    def targets(self) -> list[Target]:
        targets = []
        for scope, checks_by_table in (("whole", self.whole), ("recent", self.recent)):
            for name, checks in checks_by_table.items():
                checks_by_id = {
                    self.check_id(name, scope, check): check for check in checks
                }
                if len(checks_by_id) < len(checks):
                    raise ValueError(
                        f"Two checks on {name} have the same id; give one of them another name."
                    )
                targets.append(Target(name, scope, checks_by_id))
        return targets


def not_null_checks(columns: str) -> list[Check]:
    """Build a not-null check for each of the space-separated columns."""
    return [NotNull(column) for column in columns.split()]


def has_column_checks(columns: str, *expected_types: type[DataType]) -> list[Check]:
    """Build checks that each space-separated column exists and matches one of `expected_types`, if given."""
    return [HasColumn(column, *expected_types) for column in columns.split()]


def freshness_check(column: str = "block_timestamp", **max_age: int) -> Check:
    """Build a check that the latest timestamp is within `max_age`, e.g. `hours=3`."""
    return Recent(column, timedelta(**max_age))


TRANSACTION_TYPES = AcceptedValues("tx_type", ["deploy", "execute", "fee"])
HEIGHT_GAPS = SequenceGaps("block_id", tolerance=10)
SOLUTION_RANGES = [
    Between(column, minimum=0)
    for column in ("block_puzzle_reward", "target", "reward_raw")
]
VERIFYING_KEYS = NotNull(
    "verifying_keys", where=f"program_id != '{chain.COIN_PROGRAM}'"
)

# A transfer's required columns depend on which of its sides are public.
_PUBLIC_TRANSFER_TYPES = "'transfer_public', 'transfer_public_as_signer'"
TRANSFER_VALUES = [
    NotNull(
        "sender",
        where=f"transfer_type in ({_PUBLIC_TRANSFER_TYPES}, 'transfer_public_to_private')",
    ),
    NotNull(
        "receiver",
        where=f"transfer_type in ({_PUBLIC_TRANSFER_TYPES}, 'transfer_private_to_public')",
    ),
    NotNull("amount", where="transfer_type != 'transfer_private'"),
]
TRANSFER_TOKEN = NotNull("token_address", where="not is_native")

_TIMESTAMP_COLUMNS = "inserted_timestamp modified_timestamp"
_TRADE_COLUMNS = "block_timestamp block_id tx_id succeeded root_action"
_SWAP_COLUMNS = f"{_TRADE_COLUMNS} swapper from_amount_unadj from_amount from_symbol from_id to_amount_unadj to_amount to_symbol to_id"
_LIQUIDITY_COLUMNS = f"""{_TRADE_COLUMNS} liquidity_action liquidity_provider token1_id token1_symbol token1_amount_unadj token1_amount
    token2_id token2_symbol token2_amount_unadj token2_amount"""
_SOLUTION_COLUMNS = "block_id block_timestamp block_puzzle_reward address counter epoch_hash solution_id target reward_raw"
_BATCH_COLUMNS = "block_id block_timestamp round batch_id committee_id"
_PROGRAM_COLUMNS = (
    "deployment_block_id deployment_block_timestamp program_id edition program"
)
_BLOCK_NUMERIC_COLUMNS = (
    "block_id tx_count round coinbase_target cumulative_proof_target cumulative_weight"
)
_BLOCK_COLUMNS = f"{_BLOCK_NUMERIC_COLUMNS} block_timestamp block_hash previous_hash"
_TX_COUNT_COLUMNS = "transaction_count transaction_count_success transaction_count_failed unique_from_count"
_HAS_BLOCK_TIMESTAMP = HasColumn("block_timestamp", TimestampNTZType)
_LAST_THREE_HOURS = Recent("block_timestamp", timedelta(hours=3), trust_future=True)

RECENT = Suite(
    "recent",
    short_ids=True,
    recent={
        "fact_blocks": [_LAST_THREE_HOURS, Unique("block_id"), HEIGHT_GAPS],
        "fact_transactions": [
            _LAST_THREE_HOURS,
            Unique("tx_id"),
            NotNull("tx_type", where="tx_succeeded", name="not_null_tx_type"),
        ],
        "fact_transitions": [
            _LAST_THREE_HOURS,
            Unique("transition_id"),
            *[
                NotNull(column, name=f"not_null_{column}")
                for column in ("program_id", "inputs", "outputs")
            ],
        ],
        "fact_transfers": [_LAST_THREE_HOURS, Unique("transition_id")],
        "fact_swaps": [
            Recent("block_timestamp", timedelta(days=7), trust_future=True),
            Unique("tx_id", "swapper", "block_id"),
        ],
    },
)

FULL = Suite(
    "full",
    whole={
        "silver_blocks": [HEIGHT_GAPS],
        "fact_blocks": not_null_checks(
            "block_timestamp network round block_reward puzzle_reward"
        ),
        "silver_transactions": [NotNull("tx_type"), TRANSACTION_TYPES],
        "silver_transitions": [
            *not_null_checks("transition_id program_id function inputs outputs"),
            Unique("transition_id"),
        ],
        "transitions_fee": [Unique("transition_id")],
        "fact_block_solutions": [
            *not_null_checks("target reward_raw"),
            Unique("solution_id"),
            Between("target", minimum=0),
        ],
        "fact_block_round_batches": not_null_checks("author committee_id"),
        "fact_swaps": not_null_checks("from_amount to_amount"),
    },
)

_SILVER_TRANSFERS = [
    Unique("transition_id"),
    *not_null_checks("block_id tx_id transition_id index tx_succeeded transfer_type"),
    NotNull(
        "block_timestamp", where="inserted_timestamp < check_time - interval 1 hour"
    ),
    *TRANSFER_VALUES,
    freshness_check(days=1),
    _HAS_BLOCK_TIMESTAMP,
    *has_column_checks("block_id index amount", NumericType),
    *has_column_checks("tx_id transition_id transfer_type sender receiver", StringType),
    HasColumn("tx_succeeded", BooleanType),
]

_SILVER: ChecksByTable = {
    "silver_blocks": [
        Unique("network_id", "block_id"),
        HEIGHT_GAPS,
        *not_null_checks(f"{_BLOCK_COLUMNS} network_id"),
        freshness_check(days=1),
        _HAS_BLOCK_TIMESTAMP,
        *has_column_checks("block_id tx_count", NumericType),
    ],
    "silver_transactions": [
        Unique("block_id", "tx_id"),
        NotNull("tx_type"),
        TRANSACTION_TYPES,
        HasColumn("tx_type", StringType),
    ],
    "silver_transitions": [
        Unique("transition_id"),
        Unique("transitions_id"),
        *not_null_checks(
            "block_id block_timestamp tx_id index transition_id type program_id function inputs outputs"
        ),
        NotNull("transitions_id"),
        *has_column_checks(
            "transition_id program_id function inputs outputs", StringType
        ),
    ],
    "transitions_fee": [
        Unique("block_id", "tx_id", "transition_id"),
        Unique("transition_id"),
        *not_null_checks(
            "block_id block_timestamp tx_id succeeded transition_id program_id function inputs outputs"
        ),
        HasColumn("transition_id", StringType),
    ],
    "native_transfers": _SILVER_TRANSFERS,
    "nonnative_transfers": _SILVER_TRANSFERS,
    "silver_block_solutions": [
        Unique("block_id", "solution_id"),
        Unique("solution_id"),
        *not_null_checks(_SOLUTION_COLUMNS),
        *SOLUTION_RANGES,
        freshness_check(days=1),
        *has_column_checks("block_puzzle_reward target", NumericType),
    ],
    "silver_block_round_batches": [
        Unique("block_id", "round", "batch_id"),
        *not_null_checks(f"{_BATCH_COLUMNS} author transmission_ids"),
        freshness_check(days=1),
    ],
    "silver_programs": [
        Unique("program_id", "edition"),
        *not_null_checks(_PROGRAM_COLUMNS),
        VERIFYING_KEYS,
    ],
    "silver_swaps": [
        Unique("transition_id"),
        *not_null_checks(f"{_SWAP_COLUMNS} transition_id"),
    ],
    "silver_liquidity_actions": [
        Unique("tx_id", "token1_id", "token2_id"),
        *not_null_checks(_LIQUIDITY_COLUMNS),
    ],
    "tx_metrics_hourly": [
        Unique("block_timestamp_hour"),
        *not_null_checks(f"block_timestamp_hour {_TX_COUNT_COLUMNS} total_fees"),
        freshness_check("block_timestamp_hour", days=1),
        HasColumn("block_timestamp_hour", TimestampNTZType),
        *has_column_checks(f"{_TX_COUNT_COLUMNS} total_fees", NumericType),
    ],
}

_PRICES: ChecksByTable = {
    "silver_native_prices": [
        Unique("complete_native_prices_id"),
        Unique("price_hour", "symbol"),
        *not_null_checks(
            f"price_hour symbol blockchain provider price is_imputed {_TIMESTAMP_COLUMNS}"
        ),
    ],
    "silver_token_prices": [
        Unique("complete_token_prices_id"),
        Unique("price_hour", "token_address", "blockchain"),
        *not_null_checks(
            f"price_hour token_address blockchain blockchain_id provider price is_imputed {_TIMESTAMP_COLUMNS}"
        ),
    ],
    "silver_provider_prices": [
        Unique("complete_provider_prices_id"),
        Unique("asset_id", "recorded_hour", "provider"),
        *not_null_checks("asset_id recorded_hour provider modified_timestamp"),
    ],
    "silver_native_asset_metadata": [
        Unique("complete_native_asset_metadata_id"),
        Unique("symbol"),
        *not_null_checks("symbol blockchain provider modified_timestamp"),
    ],
    "silver_token_asset_metadata": [
        Unique("complete_token_asset_metadata_id"),
        Unique("token_address", "blockchain"),
        *not_null_checks(
            "token_address blockchain blockchain_id provider modified_timestamp"
        ),
    ],
    "silver_provider_asset_metadata": [
        Unique("complete_provider_asset_metadata_id"),
        Unique(
            "asset_id",
            "token_address",
            "asset_name",
            "symbol",
            "platform",
            "platform_id",
            "provider",
        ),
        *not_null_checks("asset_id provider modified_timestamp"),
    ],
}

_GOLD: ChecksByTable = {
    "fact_blocks": [
        Unique("network", "block_id"),
        Unique("fact_blocks_id"),
        *not_null_checks(
            f"{_BLOCK_COLUMNS} network block_reward puzzle_reward fact_blocks_id {_TIMESTAMP_COLUMNS}"
        ),
        freshness_check(days=1),
        _HAS_BLOCK_TIMESTAMP,
        HasColumn("network", StringType),
        *has_column_checks(
            f"{_BLOCK_NUMERIC_COLUMNS} block_reward puzzle_reward", NumericType
        ),
        *has_column_checks(
            f"block_hash previous_hash fact_blocks_id {_TIMESTAMP_COLUMNS}"
        ),
    ],
    "fact_transactions": [
        freshness_check(days=1),
        *has_column_checks(
            "block_id block_timestamp tx_id index tx_succeeded tx_type transition_count fee_raw fee fee_payer"
        ),
        *has_column_checks(
            "execution_msg deployment_msg owner_msg finalize_msg rejected_msg"
        ),
    ],
    "fact_transitions": [
        Unique("transition_id", "tx_id", "block_id"),
        *not_null_checks(
            "block_id block_timestamp tx_id transition_id program_id inputs outputs"
        ),
        freshness_check(days=1),
        _HAS_BLOCK_TIMESTAMP,
        *has_column_checks("block_id index", NumericType),
        *has_column_checks(
            "tx_id transition_id program_id function inputs outputs", StringType
        ),
    ],
    "fact_transfers": [
        Unique("transition_id", "tx_id", "block_id"),
        *not_null_checks(
            "block_id block_timestamp tx_id tx_succeeded transition_id transfer_type is_native"
        ),
        *TRANSFER_VALUES,
        TRANSFER_TOKEN,
        freshness_check(days=1),
        _HAS_BLOCK_TIMESTAMP,
        HasColumn("block_id", NumericType),
        HasColumn("amount", DoubleType),
        *has_column_checks("tx_succeeded is_native", BooleanType),
        *has_column_checks(
            "tx_id transition_id transfer_type sender receiver token_address",
            StringType,
        ),
    ],
    "fact_block_solutions": [
        *not_null_checks(f"{_SOLUTION_COLUMNS} reward"),
        freshness_check(days=1),
        _HAS_BLOCK_TIMESTAMP,
        HasColumn("reward", DoubleType),
        *has_column_checks(
            "block_id block_puzzle_reward target reward_raw", NumericType
        ),
        *has_column_checks("address counter epoch_hash solution_id", StringType),
    ],
    "fact_block_round_batches": [
        *not_null_checks(f"{_BATCH_COLUMNS} author"),
        freshness_check(days=1),
        _HAS_BLOCK_TIMESTAMP,
        HasColumn("block_id", NumericType),
        HasColumn("transmission_ids", ArrayType),
        *has_column_checks("round batch_id author committee_id", StringType),
    ],
    "dim_programs": has_column_checks(f"{_PROGRAM_COLUMNS} verifying_keys"),
    "dim_token_registrations": [
        Unique("token_id"),
        Unique("dim_token_registrations_id"),
        *not_null_checks(f"token_id dim_token_registrations_id {_TIMESTAMP_COLUMNS}"),
        *has_column_checks(
            "tx_id_created block_id_created block_timestamp_created token_id token_name symbol decimals"
        ),
        *has_column_checks(
            "max_supply external_auth_required external_auth_party name_encoded symbol_encoded"
        ),
    ],
    "dim_labels": [
        Unique("blockchain", "address"),
        Unique("dim_labels_id"),
        *not_null_checks(
            f"blockchain creator address address_name label_type label_subtype project_name {_TIMESTAMP_COLUMNS}"
        ),
        NotNull("dim_labels_id"),
    ],
    "fact_swaps": [
        Unique("fact_swaps_id"),
        AcceptedValues("succeeded", [True, False]),
        *not_null_checks(
            f"{_SWAP_COLUMNS} platform fact_swaps_id {_TIMESTAMP_COLUMNS}"
        ),
        *has_column_checks(f"{_SWAP_COLUMNS} platform"),
        *has_column_checks("from_amount to_amount", DoubleType),
    ],
    "fact_liquidity_actions": [
        Unique("fact_liquidity_pool_actions_id"),
        AcceptedValues("succeeded", [True, False]),
        *not_null_checks(
            f"{_LIQUIDITY_COLUMNS} liquidity_pool_protocol fact_liquidity_pool_actions_id {_TIMESTAMP_COLUMNS}"
        ),
        *has_column_checks(f"{_LIQUIDITY_COLUMNS} liquidity_pool_protocol"),
    ],
    "ez_core_metrics_hourly": [
        Unique("block_timestamp_hour"),
        *not_null_checks(
            f"block_timestamp_hour block_id_min block_id_max block_count {_TX_COUNT_COLUMNS} total_fees_native"
        ),
        freshness_check("inserted_timestamp", days=1),
        HasColumn("block_timestamp_hour", TimestampNTZType),
        *has_column_checks(
            f"block_id_min block_id_max block_count {_TX_COUNT_COLUMNS} total_fees_native",
            NumericType,
        ),
    ],
}


def _audit_history_checks(*extra_count_columns: str) -> list[Check]:
    numeric_columns = " ".join(
        [
            "min_block max_block blocks_tested blocks_impacted_count",
            *extra_count_columns,
        ]
    )
    timestamp_columns = "min_block_timestamp max_block_timestamp test_timestamp"
    return [
        Unique("test_timestamp"),
        *not_null_checks(f"{numeric_columns} {timestamp_columns}"),
        NotNull("min_impacted_block", where="blocks_impacted_count > 0"),
        freshness_check("max_block_timestamp", days=2),
        *has_column_checks(numeric_columns, NumericType),
        *has_column_checks(timestamp_columns, TimestampNTZType),
    ]


def _audit_failure_checks(numeric_columns: str, *id_columns: str) -> list[Check]:
    string_columns = " ".join(["test_name", *id_columns])
    return [
        Unique("test_timestamp", "block_id", *id_columns),
        *not_null_checks(f"{string_columns} test_timestamp block_id {numeric_columns}"),
        *has_column_checks(f"block_id {numeric_columns}", NumericType),
        *has_column_checks(string_columns, StringType),
        HasColumn("test_timestamp", TimestampNTZType),
    ]


_AUDITS: ChecksByTable = {
    "completeness_blocks": _audit_history_checks(),
    "completeness_transactions": _audit_history_checks("transactions_impacted_count"),
    "completeness_transitions": _audit_history_checks("transitions_impacted_count"),
    "completeness_blocks_failures": _audit_failure_checks("prev_block_id gap"),
    "completeness_transactions_failures": _audit_failure_checks(
        "declared_count found_count difference"
    ),
    "completeness_transitions_failures": _audit_failure_checks(
        "declared_count found_count difference", "tx_id"
    ),
}

_SLICES: ChecksByTable = {
    "fact_blocks": [
        Unique("block_id"),
        HEIGHT_GAPS,
        *not_null_checks("block_id block_timestamp"),
        freshness_check(hours=3),
    ],
    "fact_transactions": [
        Unique("tx_id", "block_id"),
        Unique("tx_id"),
        *not_null_checks("block_timestamp tx_id tx_succeeded transition_count"),
        NotNull("tx_type", where="tx_succeeded"),
        freshness_check(hours=3),
    ],
    "fact_transitions": [
        Unique("transition_id", "tx_id", "block_id"),
        *not_null_checks(
            "block_timestamp tx_id transition_id program_id inputs outputs"
        ),
        freshness_check(hours=3),
    ],
    "fact_transfers": [
        Unique("transition_id", "tx_id", "block_id"),
        *not_null_checks(
            "block_id block_timestamp tx_id transition_id index tx_succeeded transfer_type is_native"
        ),
        freshness_check(hours=3),
        _HAS_BLOCK_TIMESTAMP,
        HasColumn("amount", DoubleType),
        HasColumn("is_native", BooleanType),
        *has_column_checks("sender receiver token_address", StringType),
    ],
    "fact_block_solutions": [
        Unique("solution_id", "block_id"),
        *not_null_checks(_SOLUTION_COLUMNS),
        freshness_check(hours=3),
    ],
    "fact_block_round_batches": [
        Unique("block_id", "batch_id", "author"),
        *not_null_checks(_BATCH_COLUMNS),
        freshness_check(hours=3),
    ],
    "dim_programs": [*not_null_checks(_PROGRAM_COLUMNS), VERIFYING_KEYS],
    "fact_swaps": [
        Unique("tx_id", "swapper", "block_id"),
        *not_null_checks("block_timestamp block_id"),
        freshness_check(days=7),
    ],
    "fact_liquidity_actions": [
        Unique(
            "tx_id",
            "liquidity_pool_protocol",
            "liquidity_provider",
            "token1_id",
            "token2_id",
        ),
        *not_null_checks("block_timestamp block_id"),
    ],
}

EVERYTHING = Suite(
    "all", whole={**_SILVER, **_PRICES, **_GOLD, **_AUDITS}, recent=_SLICES
)

# Column and type checks for the tables in the full suite. They inspect the schema without reading data.
SCHEMA = Suite(
    "schema",
    whole={
        name: [
            check for check in EVERYTHING.whole[name] if isinstance(check, HasColumn)
        ]
        for name in FULL.whole
    },
)

AUDIT_RECORDS = Suite("audits", whole=_AUDITS)

SUITES = {
    suite.name: suite for suite in (RECENT, FULL, SCHEMA, AUDIT_RECORDS, EVERYTHING)
}
