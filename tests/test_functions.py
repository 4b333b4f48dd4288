"""Tests for column expressions. The malformed JSON and invalid literals are synthetic."""

import hashlib
import random
from datetime import datetime

from pyspark.sql.functions import col

from ledgerlake.functions.calls import (
    CALL_VALUES_SCHEMA,
    get_argument,
    extract_arguments,
    sum_public_inputs,
)
from ledgerlake.functions.documents import has_json_key, parse_json_object
from ledgerlake.functions.keys import NULL_PLACEHOLDER, surrogate_key
from ledgerlake.functions.literals import (
    to_coins,
    decode_packed_text,
    strip_type_suffix,
)
from ledgerlake.functions.times import (
    from_epoch_seconds,
    truncate_to_hour,
    seconds_between,
    timestamp,
)


def evaluate_expressions(spark, column_type, values, *expressions):
    rows = (
        spark.createDataFrame([(value,) for value in values], f"x {column_type}")
        .select(*expressions)
        .collect()
    )
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def test_parse_json_object_accepts_only_valid_json(spark):
    valid_cases = {
        '{"a": 1}': 1,
        ' {"b": [], "a": 2}\n': 2,
        '{"a": "x"}': None,
        '"text"': None,
        "null": None,
        '[{"a": 1}]': None,
    }
    malformed = [
        None,
        "",
        "plain",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{}',
        '{"a": 1},{}',
        '{"a": 1}]}',
        "{'a': 1}",
    ]
    malformed += [
        '{"a": 1,}',
        '{"a": 1, "b": NaN}',
        '{"a": 1, "b": [tru]}',
        '{"a": 1, "b": "two\nlines"}',
    ]
    actual = evaluate_expressions(
        spark, "string", [*valid_cases, *malformed], parse_json_object("x", "a: int")
    )
    assert [(is_valid, content and content["a"]) for is_valid, content in actual] == [
        *[(True, value) for value in valid_cases.values()],
        *[(False, None)] * len(malformed),
    ]


def test_has_json_key_matches_only_top_level_keys_of_valid_objects(spark):
    matching = ['{"error": null}', '{"a": 1, "error": {}}', '{"\\u0065rror": 1}']
    non_matching = [
        '{"a": {"error": 1}}',
        '{"a": "error"}',
        '{"error": 1',
        '{"error": 1} x',
        '[{"error": 1}]',
        '"error"',
        None,
    ]
    assert (
        evaluate_expressions(
            spark, "string", matching + non_matching, has_json_key("x", "error")
        )
        == [True] * 3 + [False] * 7
    )


def test_decode_packed_text_matches_python_reference(spark):
    def reference_decode(text):
        if not (text.isascii() and text.isdigit() and 0 < int(text) < 2**128):
            return None
        try:
            return int(text).to_bytes((int(text).bit_length() + 7) // 8).decode()
        except UnicodeDecodeError:
            return None

    rng = random.Random(0)
    byte_strings = [
        "".join(rng.choices("aZ \x00\x01\x7fé漢😀", k=rng.randint(1, 16))).encode()
        for _ in range(300)
    ]
    byte_strings += [b"\xed\xa0\x80", b"\xc0\x80", "😀😀😀😀".encode(), b"\x01" * 17]
    numbers = [str(int.from_bytes(byte_string)) for byte_string in byte_strings]
    numbers += [
        "0",
        "",
        "-65",
        "65\n",
        "٦٥",
        "0" * 50 + "65",
        "9" * 39,
        str(2**128 - 1),
        str(2**128),
        str(2**96),
    ]
    assert evaluate_expressions(spark, "string", numbers, decode_packed_text("x")) == [
        reference_decode(number) for number in numbers
    ]


def test_amount_parsing_accepts_only_unsigned_integers_of_any_length(spark):
    literals = [
        "25u128",
        f"{2**128 - 1}u128",
        "25",
        "25u64",
        "-1u128",
        "1e3u128",
        "25u128\n",
        "u128",
        None,
    ]
    amounts_df = spark.createDataFrame([(text,) for text in literals], "x string")
    coins_df = amounts_df.select(
        strip_type_suffix(col("x"), "u128").alias("units")
    ).select(to_coins("units"))
    assert [row[0] for row in coins_df.collect()] == [
        25e-6,
        float(2**128 - 1) / 1e6,
        25e-6,
        *[None] * 6,
    ]


def test_extract_arguments_parses_last_output_up_to_first_closing_bracket(spark):
    cases = {
        "{ ARGUMENTS:\n [\n a ,\tb ] }": ("a", "b"),
        "arguments: [ [a], b ]": ("a", None),
        "arguments: [ , b ]": (None, "b"),
        "arguments: [ a, b": (None, None),
        None: (None, None),
    }
    outputs = [
        [("future", "arguments: [x, y]"), ("future", text)] for text in cases
    ] + [[], None]
    actual = evaluate_expressions(
        spark,
        CALL_VALUES_SCHEMA,
        outputs,
        get_argument(extract_arguments("x"), 0),
        get_argument(extract_arguments("x"), 1),
    )
    assert actual == [*cases.values(), (None, None), (None, None)]


def test_sum_public_inputs_includes_only_public_u64_values(spark):
    max_input = ("public", f"{2**64 - 1}u64")
    ignored = [
        ("private", "5u64"),
        ("Public", "5u64"),
        ("public", "5u128"),
        ("public", "xu64"),
        ("public", None),
    ]
    assert evaluate_expressions(
        spark,
        CALL_VALUES_SCHEMA,
        [[max_input, *ignored, max_input], ignored, None],
        sum_public_inputs("x"),
    ) == [2**65 - 2, None, None]


def test_surrogate_key_replaces_nulls_with_placeholder(spark):
    key = (
        spark.sql("select 7 as a, cast(null as string) as b, 'é' as c")
        .select(surrogate_key("a", "b", "c"))
        .first()[0]
    )
    assert key == hashlib.md5(f"7-{NULL_PLACEHOLDER}-é".encode()).hexdigest()


def test_time_functions_ignore_dst_gap_in_session_time_zone(spark):
    event_time = from_epoch_seconds("x")
    since_midnight = seconds_between(timestamp(datetime(2025, 3, 9)), event_time)
    assert evaluate_expressions(
        spark,
        "bigint",
        [1741487400],
        event_time,
        truncate_to_hour(event_time),
        since_midnight,
    ) == [(datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 2), 9000)]
