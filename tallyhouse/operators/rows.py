"""General-purpose DataFrame helpers for deduplication, ranking, projection and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, max_by, min_by, struct


def latest_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row with the highest ``seq`` per key. Hot keys are aggregated map-side."""
    agg_cols = [
        max_by(name, "seq").alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_cols).select(*df.columns)


def earliest_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row with the lowest ``seq`` per key. Hot keys are aggregated map-side."""
    agg_cols = [
        min_by(name, "seq").alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_cols).select(*df.columns)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based row number in ``place``.

    Spark rewrites the filter as a group limit that each task applies before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed JSON, so that they are evaluated once per row.

    With a plain projection, the optimizer inlines the expression into every filter that uses it.
    A generator acts as an optimization barrier.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(values)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
