"""Builders for small test input tables. All hashes, addresses and documents are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ledgerlake import chain
from ledgerlake.sources.inputs import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def march(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2025, 3, day, hour, minute)


def encode_u128(text: str | bytes) -> str:
    """Encode text as an on-chain u128 literal."""
    return f"{int.from_bytes(text.encode() if isinstance(text, str) else text)}u128"


def make_call(
    call_id: str | None,
    program: str,
    function: str,
    inputs: Sequence = (),
    arguments: Sequence = (),
) -> dict:
    future_text = "{\n  arguments: [\n    " + ",\n    ".join(arguments) + "\n  ]\n}"
    return {
        "id": call_id,
        "program": program,
        "function": function,
        "inputs": [{"type": "public", "value": value} for value in inputs],
        "outputs": [{"type": "future", "value": future_text}] if arguments else [],
    }


def make_transfer_call(
    call_id: str, sender: str, receiver: str, units: int = 1_000_000
) -> dict:
    return make_call(
        call_id,
        chain.COIN_PROGRAM,
        "transfer_public",
        arguments=[sender, receiver, f"{units}u64"],
    )


def transaction(
    tx_id: str | None,
    *calls: dict,
    fee: int | None = None,
    payer: str = "payer",
    **overrides,
) -> dict:
    body = {"id": tx_id, "execution": {"transitions": list(calls)}}
    if fee is not None:
        body["fee"] = {
            "transition": make_call(
                f"fee-{tx_id}", chain.COIN_PROGRAM, "fee_public", [f"{fee}u64"], [payer]
            )
        }
    return {
        "index": 0,
        "status": "accepted",
        "type": "execute",
        "transaction": body,
        **overrides,
    }


def make_block(
    height: int, time: datetime | None, *transactions: dict, **overrides
) -> dict:
    epoch_seconds = time and int(time.replace(tzinfo=UTC).timestamp())
    return {
        "block_hash": f"hash{height}",
        "previous_hash": f"hash{height - 1}",
        "header": {
            "metadata": {"height": height, "timestamp": epoch_seconds, "network": 0}
        },
        "transactions": list(transactions),
        **overrides,
    }


def delivery(
    payload: dict | str | None, registration_time: datetime = march(10), **overrides
) -> dict:
    """Build a response with its file registration. Deliveries registered at the same time share a file."""
    return {
        "block_number": 0,
        "partition_key": 0,
        "file_name": f"lake/kelm/blocks/0_{registration_time:%d%H%M}.json",
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        "last_modified": registration_time - timedelta(minutes=1),
        "registered_on": registration_time,
        **overrides,
    }


def write_rows(path: Path, name: str, rows: Iterable[dict]) -> None:
    """Write one Parquet file with an input table's schema. Extra keys are ignored and missing keys become null."""
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_inputs(
    folder: Path, deliveries: Sequence[dict] = (), **tables: Sequence[dict]
) -> str:
    """Write each input table as a folder with one file. Tables that aren't provided are written empty."""
    tables = {"raw_blocks": deliveries, "block_files": deliveries, **tables}
    for name in SCHEMAS:
        write_rows(
            folder / f"{name}.parquet" / "first.parquet", name, tables.get(name, ())
        )
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples in ascending order, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on `df`, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
