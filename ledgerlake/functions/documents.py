"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content. To detect trailing garbage, the text is
parsed as the first element of an array whose second element is an end marker.
The parsers also round decimals to doubles when returning nested JSON as a string, so those numbers are quoted first.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Generated randomly at import time so it can't collide with payload data. It never appears in results.
_SENTINEL = f"mark{uuid4().hex}"
_END_MARKER = f'{{"{_SENTINEL}":true}}'
# The first pattern detects a possible float literal; the second captures the text before the next float, and the float.
_FLOAT_HINT_PATTERN = r"[:,\[]\s*+-?\d++[.eE]"
_NEXT_FLOAT_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE])|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
)
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'damage')"


def _parse_strict_json_sql(json_col: str) -> str:
    """Build SQL that parses `json_col` as a VARIANT, or yields null unless it is exactly one valid JSON value."""
    items_sql = f"try_cast(try_parse_json('[' || {json_col} || ',{_END_MARKER}]') as array<variant>)"
    is_valid = f"array_size(found) = 2 and try_variant_get(get(found, 1), '$.{_SENTINEL}', 'boolean')"
    return f"get(get(filter(array({items_sql}), found -> {is_valid}), 0), 0)"


def parse_json_object(json_col: str, fields: str) -> Column:
    """Return a generator expression that yields exactly one row with the columns `readable` and `content`.

    `readable` is true if `json_col` is exactly one valid JSON value. `content` is a struct of the given
    `fields` (such as "a: int, b: string"); it is null unless the input is a valid JSON object.

    The input is parsed once, skipping all other fields; only records that fail are parsed again. Using a generator
    prevents repeated parsing, because Catalyst would inline a plain expression into every filter on its result.
    """
    wrapped_sql = f"""'{{"items":[' || {json_col} || ',{_END_MARKER}]}}'"""
    schema = f"items array<struct<{fields}, {_SENTINEL}: boolean>>, damage string"
    is_valid = f"parsed.damage is null and array_size(parsed.items) = 2 and get(parsed.items, 1).{_SENTINEL}"
    return expr(f"""inline(transform(
            array(from_json({wrapped_sql}, '{schema}', {_STRICT_JSON_OPTIONS})),
            parsed -> if(
                ({is_valid}) or {_parse_strict_json_sql(json_col)} is not null,
                struct(true as readable, get(parsed.items, 0) as content),
                struct(false as readable, null as content))))""")


def has_json_key(json_col: str, key: str) -> Column:
    """Check whether `json_col` is a valid JSON object with this top-level key, even if its value is JSON null.

    Never returns null. Only strings that contain the key or a Unicode escape are parsed.
    """
    may_have_key = (
        rf"""contains({json_col}, '"{key}"') or contains({json_col}, r'\u')"""
    )
    return expr(
        f"if({may_have_key}, try_variant_get({_parse_strict_json_sql(json_col)}, '$.{key}') is not null, false)"
    )


def from_exact_json(json_col: str, schema: str) -> str:
    """Build `from_json` SQL that preserves floats in nested JSON read as strings. Pass those fields to `exact_text`."""
    quoted_sql = f"""regexp_replace({json_col}, r'{_NEXT_FLOAT_PATTERN}', '$1"{_SENTINEL}$2{_SENTINEL}"')"""
    return f"from_json(if({json_col} rlike r'{_FLOAT_HINT_PATTERN}', {quoted_sql}, {json_col}), '{schema}')"


def exact_text(field: str) -> str:
    """Build SQL that restores the original numeric literals in a nested JSON field from `from_exact_json`."""
    return f"""replace(replace({field}, '"{_SENTINEL}'), '{_SENTINEL}"')"""
