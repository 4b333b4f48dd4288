"""Small synthetic text corpora for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "north": ["ka", "ki", "tu", "ta", "mak", "nuk", "si", "ut"],
    "south": ["lo", "ré", "bel", "do", "ço", "ve", "ler", "go"],
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """
    score Size copies hash bucket budget target weight epochs threshold rejected lang_pred label line lines place
    removed_lines n_removed id_hash text_hash node root count first kept segment term matches n_words spans shard
    word words statistics rank block cell
""".split()


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and any extra columns, coalesced to three partitions."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal "mine" for each conflicting name, plus one whose name needs quoting."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, "odd.name"])
    )


def assert_columns_preserved(result: DataFrame, *overwritten: str) -> None:
    """Assert that column names are unique and `with_conflicting_columns` values are intact, except in `overwritten`."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    preserved = [
        name
        for name in [*CONFLICTING_COLUMNS, "`odd.name`"]
        if name.lower() not in overwritten
    ]
    assert {value for row in result.select(preserved).collect() for value in row} == {
        "mine"
    }
