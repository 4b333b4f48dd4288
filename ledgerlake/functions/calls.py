"""Column expressions for the inputs, outputs and arguments of program calls."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, lit, nullif

# Schema of a call's decoded inputs or outputs.
CALL_VALUES_SCHEMA = "array<struct<type: string, value: string>>"

# Matches the arguments of the on-chain step in a call's last output. The first "]" ends the list.
ARGUMENT_LIST_PATTERN = r"(?i)arguments:\s*\[([^\]]*)\]"


def input_value(position: int) -> Column:
    """Return the value at a zero-based position in the decoded `inputs` column, or null if it is missing."""
    return expr(f"get(inputs, {position}).value")


def extract_arguments(outputs_col: str) -> Column:
    """Extract the argument list from the last decoded output, removing whitespace and opening brackets."""
    arguments_sql = f"regexp_extract(try_element_at({outputs_col}, -1).value, r'{ARGUMENT_LIST_PATTERN}', 1)"
    return expr(rf"split(regexp_replace({arguments_sql}, r'[\s\[]+', ''), ',')")


def get_argument(argument_list: Column | str, position: Column | int) -> Column:
    """Return the argument at a zero-based position; null if it is missing or empty, or if the position is null."""
    return nullif(get(argument_list, position), lit(""))


def sum_public_inputs(inputs_col: str) -> Column:
    """Sum the public u64 values in the decoded inputs; return null if there are none."""
    return expr(
        rf"""aggregate(
            filter({inputs_col}, slot -> slot.type = 'public' and slot.value rlike r'\A[0-9]+u64\z'),
            cast(null as decimal(38, 0)),
            (total, slot) -> try_add(coalesce(total, 0), try_cast(replace(slot.value, 'u64') as decimal(38, 0))))"""
    )
