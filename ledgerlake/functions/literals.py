"""Parsing of the chain's typed literals, such as `25u64` and `7u128`. Malformed input yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    replace,
    substring_index,
    try_multiply,
    when,
)

from ledgerlake import chain

_LIMB_BASE = 2**48


def digits_or_null(text: Column) -> Column:
    """Return the text if it contains only ASCII digits, otherwise null."""
    return when(text.rlike(r"\A[0-9]+\z"), text)


def strip_type_suffix(literal: Column, suffix: Column | str) -> Column:
    """Remove `suffix` and return the remaining digits as a string."""
    return digits_or_null(replace(literal, lit(suffix)))


def extract_before_type_suffix(literal: Column) -> Column:
    """Return the text before the first "u", regardless of the integer type's width."""
    return substring_index(literal, "u", 1)


def to_coins(base_units: str) -> Column:
    """Convert base units to coins. `base_units` is a SQL expression for a number or a digit string of any length."""
    return expr(f"double({base_units}) / {chain.UNITS_PER_COIN}")


def to_decimal_coins(base_units: Column) -> Column:
    """Convert an integer amount of base units to coins as a 38-digit decimal; return null on overflow."""
    scale_factor = expr(
        f"cast(1e-{chain.COIN_DECIMALS}bd as decimal({chain.COIN_DECIMALS}, {chain.COIN_DECIMALS}))"
    )
    return try_multiply(base_units.cast("decimal(38, 0)"), scale_factor)


def decode_packed_text(packed_col: str) -> Column:
    """Decode text packed into a 128-bit integer by reading its minimal big-endian bytes as UTF-8.

    Returns null unless `packed_col` contains an integer from 1 to 2^128 - 1 whose bytes are valid UTF-8. Such
    integers have up to 39 digits, one more than a Spark decimal, so they are accumulated in three 48-bit limbs.
    """
    digits_sql = (
        rf"nullif(regexp_extract({packed_col}, r'\A0*([1-9][0-9]{{0,38}})\z', 1), '')"
    )
    low = "(limbs[2] * 10 + bigint(digit))"
    middle = f"(limbs[1] * 10 + {low} div {_LIMB_BASE})"
    high = f"(limbs[0] * 10 + {middle} div {_LIMB_BASE})"
    hex_sql = "array_join(transform(limbs, limb -> lpad(hex(limb), 12, '0')), '')"
    bytes_sql = f"""aggregate(
        split({digits_sql}, ''),
        array(0L, 0L, 0L),
        (limbs, digit) -> array({high}, {middle} % {_LIMB_BASE}, {low} % {_LIMB_BASE}),
        limbs -> if(limbs[0] < {2**128 // _LIMB_BASE**2}, unhex(regexp_replace({hex_sql}, '^(00)+', '')), null))"""
    return expr(f"try_validate_utf8(string({bytes_sql}))")
