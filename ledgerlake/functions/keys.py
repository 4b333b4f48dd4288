"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The separator and null placeholder used to build a key. Published ids depend on both.
SEPARATOR = "-"
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the columns, cast to strings and concatenated. Never returns null."""
    parts = ", ".join(
        f"coalesce(string({name}), '{NULL_PLACEHOLDER}')" for name in columns
    )
    return expr(f"md5(concat_ws('{SEPARATOR}', {parts}))")
