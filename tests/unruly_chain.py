"""Generate fuzz test inputs with a high rate of edge cases and malformed data. All corruption is synthetic.

IDs are drawn from small pools to force collisions, block timestamps are out of order, fields are randomly dropped,
and many timestamps fall exactly on run and window boundaries.
"""

import json
import random
from datetime import datetime, timedelta

from ledgerlake import chain
from ledgerlake.plans.transfers import ARGUMENT_POSITIONS
from ledgerlake.queries.common import RUN_TIMES
from tests.builders import make_block, make_call, march, encode_u128

NUM_BLOCK_HEIGHTS = 120
ADDRESSES = [f"kelm1{letter}" for letter in "abcdefghijklmnopqrstuvwxyzé"] + ["KELM1A"]
TOKENS = ["1field", "2field", "3field", "4field", chain.COIN_TOKEN_ID]
BOUNDARY_TIMESTAMPS = [
    *(
        run_time - timedelta(minutes=offset_minutes)
        for run_time in RUN_TIMES
        for offset_minutes in (0, 5, 6, 20, 6 * 60, 12 * 60, 24 * 60, 72 * 60)
    ),
    march(8),
    march(8, 12),
    march(9, 2, 30),
    march(15),
    march(15, 12),
    march(21),
    march(22, 6, 45),
    march(23),
]


class _RandomDataGenerator(random.Random):
    def one_of(self, *values):
        return self.choice(values)

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.8 else self.choice(alternatives)

    def time(self) -> datetime:
        return self.mostly(
            march(1) + timedelta(minutes=self.randrange(21 * 24 * 60)),
            *BOUNDARY_TIMESTAMPS,
        )

    def thinned(self, fields: dict) -> dict:
        """Return a copy of `fields` with a small fraction of entries randomly dropped or set to null."""
        retained_fields = {
            name: value for name, value in fields.items() if self.random() > 0.03
        }
        return {
            name: value if self.random() > 0.03 else None
            for name, value in retained_fields.items()
        }

    def amount(self, int_type: str) -> str:
        max_value = 2 ** int(int_type[1:]) - 1
        return self.mostly(
            f"{self.randrange(10**7)}{int_type}",
            f"0{int_type}",
            f"{max_value}{int_type}",
            f"-5{int_type}",
            "1e3",
            int_type,
            "12",
        )

    def transfer(self, call_id: str) -> dict:
        program = self.mostly(chain.COIN_PROGRAM, chain.TOKEN_PROGRAM)
        function, positions = self.choice(list(ARGUMENT_POSITIONS[program].items()))
        amount = self.amount("u64" if program == chain.COIN_PROGRAM else "u128")
        values_by_position = dict(
            zip(positions, [self.choice(TOKENS), *self.choices(ADDRESSES, k=2), amount])
        )
        arguments = [
            values_by_position.get(position, "")
            for position in range(self.mostly(4, 0, 1, 2))
        ]
        call = make_call(
            call_id,
            program,
            self.mostly(function, function.upper()),
            arguments=arguments,
        )
        for output in call["outputs"]:
            text = output["value"]
            output["value"] = self.mostly(
                text,
                text.replace("]", ""),
                text.replace("[", "[ [\v"),
                text.title(),
                None,
            )
        return call

    def registration(self, call_id: str) -> dict:
        name = self.mostly(
            encode_u128("Gold"),
            encode_u128("žluťoučký 16"),
            encode_u128(b"\xff\x01"),
            "0u128",
            f"{2**128}u128",
            "x",
        )
        symbol = self.mostly(
            encode_u128("GLD"),
            encode_u128("thirteen char"),
            encode_u128("\x01a"),
            "0065u128",
            "u128",
        )
        decimals = self.mostly("2u8", "0u8", "18u8", "-1u8")
        needs_auth = self.one_of("true", "false", "TRUE", "1")
        inputs = [
            self.choice(TOKENS[1:]),
            name,
            symbol,
            decimals,
            self.amount("u128"),
            needs_auth,
            ADDRESSES[0],
        ]
        return make_call(
            call_id,
            chain.TOKEN_PROGRAM,
            "register_token",
            inputs[: self.mostly(7, 0, 2, 3, 5)],
        )

    def trade(self, call_id: str) -> dict:
        if self.random() < 0.5:
            root_functions = (
                "swap_in",
                "SWAP",
                "add_liq",
                "Remove_Liq",
                "liq",
                "add_liq_credits",
                "swap_credits",
            )
            return make_call(
                call_id,
                self.mostly("vorn_pool.kelm", "VORN.kelm", "avorn.kelm"),
                self.choice(root_functions),
            )
        parties = self.choices(["7field", "8field"], k=2)
        amounts = [self.amount("u128"), self.amount("u128")]
        inputs = [*parties, *self.choices(TOKENS, k=2), *amounts][
            : self.mostly(6, 0, 3)
        ]
        return make_call(
            call_id,
            self.mostly(chain.EXCHANGE_REPORT_PROGRAM, "vorn_old.kelm"),
            "report",
            inputs,
        )

    def transaction(self, tx_id: str, index: int, call_ids: list[str]) -> dict:
        def make_execution() -> dict:
            call_factory = self.one_of(
                self.transfer, self.transfer, self.trade, self.trade, self.registration
            )
            return self.thinned(
                {
                    "transitions": [
                        self.thinned(call_factory(call_ids.pop()))
                        for _ in range(self.randrange(5))
                    ]
                }
            )

        payer_args = self.mostly([self.choice(ADDRESSES)], [])
        fee_call = make_call(
            call_ids.pop(),
            chain.COIN_PROGRAM,
            "fee",
            [self.mostly(f"{self.randrange(10**5)}u64", "9u64\n")],
            payer_args,
        )
        fee_call["inputs"].append(
            {"type": self.one_of("public", "private"), "value": "100u64"}
        )
        program_source = self.one_of(
            "program a.kelm;",
            "// é\nprogram  b.kelm;x;",
            "Program c;",
            "program credits.kelm;",
        )
        deployment = self.thinned(
            {
                "edition": self.randrange(2),
                "program": program_source,
                "verifying_keys": [["k", ["v"]]],
            }
        )
        tx_body = {
            "id": tx_id,
            "execution": self.mostly(make_execution(), None),
            "fee": self.mostly(
                self.thinned({"transition": self.thinned(fee_call)}), None
            ),
            "deployment": self.mostly(None, deployment),
            "owner": {"address": ADDRESSES[0], "unknown": [1, None]},
        }
        return self.thinned(
            {
                "index": self.mostly(index, 0, 2**31 - 1, -(2**31)),
                "status": self.mostly("accepted", "rejected", "Accepted"),
                "type": self.mostly("execute", "deploy", "fee", "Execute ", ""),
                "transaction": self.thinned(tx_body),
                "rejected": self.mostly(
                    None, {"execution": make_execution()}, {"deployment": deployment}
                ),
                "finalize": [],
            }
        )

    def document(self, height: int, block_time: datetime) -> dict:
        call_ids = [
            f"call{i}"
            for i in self.sample(range(max(0, height - 9) * 20, height * 20 + 60), 60)
        ]
        tx_ids = [
            f"tx{i}"
            for i in self.sample(
                range(max(0, height - 4) * 4, height * 4 + 5), self.randrange(5)
            )
        ]
        solutions = [
            {
                "target": self.mostly(
                    self.randrange(4), -1, -3, None, 2**63 - 1, 1_999_999
                ),
                "partial_solution": self.thinned(
                    {"address": self.choice(ADDRESSES), "counter": 2**64 - 1}
                )
                | {"solution_id": f"solution{i}"},
            }
            for i in self.sample(range(300), self.randrange(4))
        ]
        subdag = {
            str(round_number): [
                {
                    "batch_header": self.thinned(
                        {"author": author, "transmission_ids": tx_ids}
                    )
                    | {"batch_id": f"{round_number}{author}"},
                }
                for author in self.sample(ADDRESSES[:4], self.randrange(3))
            ]
            for round_number in range(height, height + self.randrange(3))
        }
        ratification_types = self.choices(
            ["block_reward", "puzzle_reward", "genesis"], k=3
        )
        block = make_block(
            height,
            self.mostly(
                block_time,
                self.time(),
                self.time(),
                self.choice(BOUNDARY_TIMESTAMPS),
                None,
            ),
            *(
                self.transaction(tx_id, index, call_ids)
                for index, tx_id in enumerate(tx_ids)
            ),
            ratifications=[
                self.thinned(
                    {"type": kind, "amount": self.mostly(13_000_001, -7, 2**63 - 1)}
                )
                for kind in ratification_types
            ],
            block_hash=self.mostly(f"hash{height}", f"fork{height}"),
            solutions={"solutions": {"solutions": solutions}},
            authority={"subdag": self.thinned({"subdag": subdag})},
        )
        block["header"]["metadata"] |= self.thinned(
            {"network": self.mostly(0, 1), "cumulative_weight": 10**38 - 1}
        )
        return self.thinned(block)

    def deliveries(self) -> tuple[list[dict], list[dict]]:
        responses, registrations = [], []
        for file_index in range(NUM_BLOCK_HEIGHTS):
            file_name = self.mostly(
                f"lake/kelm/blocks/0_{file_index}.json",
                f"a/b/c/00_{file_index}",
                f"{file_index}/b/c/0",
                f"x_{file_index}",
            )
            block_time = march(1) + timedelta(minutes=247 * file_index)
            for _ in range(self.mostly(1, 0, 2, 3)):
                registered_on = self.mostly(
                    block_time + timedelta(minutes=30),
                    self.time(),
                    self.choice(BOUNDARY_TIMESTAMPS),
                )
                registrations.append(
                    {
                        "file_name": file_name,
                        "registered_on": registered_on,
                        "last_modified": self.mostly(registered_on, block_time),
                    }
                )
            for height in (
                0,
                file_index,
                self.mostly(file_index, self.randrange(NUM_BLOCK_HEIGHTS)),
            ):
                block = self.document(height, block_time)
                payload = json.dumps(
                    block, ensure_ascii=self.random() < 0.5, indent=self.mostly(None, 1)
                )
                invalid_payloads = (
                    payload[:-1],
                    f"{payload} x",
                    payload + payload,
                    f"[{payload}]",
                    json.dumps(block | {"error": None}),
                    '"no"',
                    None,
                )
                row = {
                    "block_number": self.mostly(height, 1),
                    "file_name": file_name,
                    "payload": self.mostly(payload, *invalid_payloads),
                }
                responses += [
                    row | {"partition_key": 0 if self.random() < 0.95 else None}
                ] * self.mostly(1, 2)
        return responses, registrations

    def feed(self, id_column: str, ids: list[str], count: int) -> list[dict]:
        """Generate versioned records containing the union of all feeds' columns."""
        versions = {}
        for _ in range(count):
            hour = march(self.one_of(8, 9, 20), self.randrange(8), self.mostly(0, 30))
            modified_at = self.time()
            low_price = self.mostly(1.25, 0.0, -1.0)
            optional_fields = {
                "price": self.uniform(1, 3),
                "open_price": self.uniform(1, 3),
                "high_price": 2.75,
                "low_price": low_price,
                "close_price": self.one_of(low_price, 2.0, 200.0),
                "is_deprecated": self.random() < 0.5,
                "is_imputed": self.random() < 0.5,
                "decimals": 6,
                "blockchain_id": self.one_of("a", "B", None),
                "project_name": self.one_of("p", " é "),
                "label_type": self.mostly(
                    self.one_of("dex", "games"), "bridge", "bridge", "cex"
                ),
            }
            row = self.thinned(optional_fields) | {
                "blockchain": self.mostly("kelm", "Kelm", "other"),
                "asset_id": self.mostly("kelm", "kelm ", "gold"),
                "symbol": self.mostly("KELM", "kelm"),
                "provider": self.one_of("p", "P", "", "a/b=é*"),
                "token_address": self.one_of(
                    "0xAb", "0xab", "", None if "provider" in id_column else "0xc"
                ),
                "price_hour": hour,
                "recorded_hour": hour,
                "inserted_timestamp": hour,
                "modified_timestamp": modified_at,
                "landed_at": self.mostly(modified_at, self.time()),
                id_column: self.choice(ids),
            }
            versions[row[id_column], modified_at] = [row] * self.mostly(1, 2)
        return [row for copies in versions.values() for row in copies]


def generate_fuzz_inputs(seed: int) -> dict[str, list[dict]]:
    """Generate random rows for every input table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    raw_blocks, block_files = generator.deliveries()
    chain_head_responses = [
        f'{{"data":{NUM_BLOCK_HEIGHTS + 3}}}',
        '{"data":900} x',
        '{"data":"901"}',
        '{"data":902.0}',
        '[{"data":903}]',
        None,
    ]
    tables = {
        "raw_blocks": raw_blocks,
        "block_files": block_files,
        "chain_heads": [
            {"polled_at": march(1), "response": response}
            for response in chain_head_responses
        ],
        "address_labels": generator.feed("address", ADDRESSES, 80),
    }
    for source in ("provider", "token", "native"):
        for table_name in (f"{source}_prices", f"{source}_asset_metadata"):
            tables[table_name] = generator.feed(
                f"complete_{table_name}_id", [f"{i:x}" for i in range(80)], 250
            )
    return tables
