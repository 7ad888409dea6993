"""Helpers for small test corpora. All text is synthetic, including spam and abusive content."""

from __future__ import annotations

from collections import Counter
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.schemas import INT, LONG, TEXT, build_schema
from tallyhouse.sources.tables import create_local_df

DOCUMENT_SCHEMA = build_schema(doc_id=LONG, text=TEXT)
LABEL = build_schema(doc_id=LONG, quality=INT, toxic=INT)

_SYLLABLES = "ba den fi gor hu jé ka lim mo nü pra qui ros sel ta vun wo 茶".split()
_STOP_WORDS = "the of and to in is for with".split()

# Column names the operators use internally, plus uppercase and dotted edge cases.
_INTERNAL_COLUMN_NAMES = (
    "key",
    "_work_0",
    "_WORK_1",
    "row",
    "words",
    "place",
    "serial",
    "label",
    "a.b",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate `n_words` words of synthetic text, deterministic for a given seed."""
    rng = Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_local_df(spark, rows, DOCUMENT_SCHEMA)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of rows, converting structs and arrays to tuples."""
    return to_multiset(df.select(*columns).toArrow().to_pylist())


def to_multiset(rows) -> Counter:
    def to_hashable(value):
        value = list(value.values()) if isinstance(value, dict) else value
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, rows))


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with an operator's internal and (uppercased) output column names."""
    names = [*_INTERNAL_COLUMN_NAMES, *map(str.upper, output_columns)]
    return df.select("*", *[lit("mine").alias(name) for name in names])


def assert_column_conflicts_resolved(result_df: DataFrame) -> None:
    """Assert that passthrough columns are unchanged and outputs replaced same-named inputs."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    passthrough_values = collect_multiset(
        result_df, *[f"`{name}`" for name in _INTERNAL_COLUMN_NAMES]
    )
    assert set(passthrough_values) == {("mine",) * len(_INTERNAL_COLUMN_NAMES)}
