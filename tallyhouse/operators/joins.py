"""Skew-tolerant lookup, interval and as-of joins that distribute hot keys across tasks."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    unix_millis,
    when,
    xxhash64,
)

from tallyhouse.functions.numbers import floor_div
from tallyhouse.functions.times import to_millis
from tallyhouse.operators.ordered import last_before, ordered_scan
from tallyhouse.operators.rows import evaluate_once
from tallyhouse.sources.scratch import materialize

# Time bucket width as a multiple of the join range, so one in eight right rows spans two buckets.
_RANGES_PER_BUCKET = 8


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` with a plan that lets Spark split skewed partitions of ``left``.

    Adaptive query execution (AQE) only splits joins that read directly from two shuffles. An
    aggregate is already partitioned by its key, so it would be joined in place, sending all rows
    of a hot key to one task. Passing its join keys through a generator forces another shuffle.
    """
    renamed = right.withColumnsRenamed({key: f"_hidden_{key}" for key in keys})
    rekeyed = evaluate_once(renamed, **{key: col(f"_hidden_{key}") for key in keys})
    return left.join(rekeyed.select(*right.columns), list(keys), how)


def lookup_dimension(
    records: DataFrame,
    dimension: DataFrame,
    key: Column | str,
    columns: Mapping[str, Column | str],
    drop_misses: bool = False,
) -> DataFrame:
    """Add ``columns`` from the dimension row whose ``id`` equals ``key`` cast to a string.

    ``columns`` maps each output name to a dimension column or expression. Unmatched records get
    nulls, or are dropped if ``drop_misses`` is set.

    There is no broadcast hint because dimensions grow. Spark broadcasts a dimension if its measured
    size is small, and otherwise shuffles and splits skewed partitions.
    """

    def as_column(value: Column | str) -> Column:
        return col(value) if isinstance(value, str) else value

    lookup = dimension.select(
        col("id").alias("_id"),
        *[as_column(value).alias(name) for name, value in columns.items()],
    )
    keyed = records.withColumn("_id", as_column(key).cast("string"))
    return skew_join(keyed, lookup, ["_id"], "inner" if drop_misses else "left").drop(
        "_id"
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    lower_bound: timedelta,
    upper_bound: timedelta,
    how: str = "inner",
    salts: Sequence[int] = (1, 1),
    crowded: Collection | None = None,
) -> DataFrame:
    """Join on ``key`` where right ``event_time`` minus left ``event_time`` is within the bounds.

    Both bounds are inclusive, and ``how`` is ``inner`` or ``left``. Supports batch inputs and
    watermarked streams, where the bounds let Spark evict state that can no longer match. The output
    ``event_time`` comes from the right side.

    The join key includes a time bucket, so a key that is frequent on both sides is spread across
    tasks and only rows close in time are compared. In batch mode, Spark handles skew within a
    bucket itself. Streams need ``salts``: the number of salt values per key for the left and right
    sides. Salting one side replicates the other by the same factor. If ``crowded`` lists the known
    hot keys, only those are salted and replicated; the result is the same.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"an interval join is inner or left, not {how}")
    if len(salts) != 2 or min(salts) < 1:
        raise ValueError("the salts are two positive numbers, one for each side")
    if how == "left" and salts[1] > 1:
        raise ValueError(
            "a left join cannot repeat its left rows for salted right ones"
        )
    if lower_bound > upper_bound:
        raise ValueError("the join range ends before it starts")
    bucket_ms = _RANGES_PER_BUCKET * max(to_millis(upper_bound - lower_bound), 1)
    ts = unix_millis("event_time")
    candidate_buckets = sequence(
        floor_div(ts - to_millis(upper_bound), bucket_ms),
        floor_div(ts - to_millis(lower_bound), bucket_ms),
    )
    left = left.withColumn("_bucket", floor_div(ts, bucket_ms))
    right = right.withColumn("_bucket", explode(candidate_buckets))
    is_salted = lit(True) if crowded is None else col(key).isin(list(crowded))
    left, right = _salt(left, right, salts[0], is_salted)
    right, left = _salt(right, left, salts[1], is_salted)

    left = left.withColumnRenamed("event_time", "_left_time")
    right = right.withColumnsRenamed({key: "_right_key", "_bucket": "_right_bucket"})
    left_time = col("_left_time")
    condition = [
        col(key) == col("_right_key"),
        col("_bucket") == col("_right_bucket"),
        col("event_time") >= left_time + lit(lower_bound),
        col("event_time") <= left_time + lit(upper_bound),
    ]
    joined = left.join(right, condition, how)
    return joined.drop("_left_time", "_bucket", "_right_key", "_right_bucket")


def _salt(
    salted_side: DataFrame,
    replicated_side: DataFrame,
    num_salts: int,
    is_salted: Column,
) -> tuple[DataFrame, DataFrame]:
    """Salt ``_bucket`` where ``is_salted``: one salt per row on one side, all on the other."""
    if num_salts == 1:
        return salted_side, replicated_side
    # Include the partition ID in the hash so that exact duplicates are also distributed.
    hashed_salt = pmod(
        xxhash64(*salted_side.columns, spark_partition_id()), lit(num_salts)
    )
    row_salt = when(is_salted, hashed_salt).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_salted, num_salts - 1).otherwise(0)))
    bucket = col("_bucket") * num_salts + col("_salt")
    return tuple(
        side.withColumn("_salt", salt).withColumn("_bucket", bucket).drop("_salt")
        for side, salt in ((salted_side, row_salt), (replicated_side, all_salts))
    )


def as_of_join(
    records: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Join each record to the latest version of its key at or before the record's ``time_col``.

    Both sides need ``keys``, ``time_col`` and ``seq``, which is unique among records and breaks
    ties between versions. The version is added as the struct ``output_col``, null if none matches.

    The two sides are unioned and sorted per key, so the cost depends on the sum of their sizes
    rather than the product, however many versions a key has.
    """
    version_structs = versions.dropna(subset=[*keys, time_col]).select(
        *keys,
        time_col,
        "seq",
        struct(*[c for c in versions.columns if c not in keys]).alias(output_col),
    )
    combined = records.unionByName(version_structs, allowMissingColumns=True)
    combined = materialize(
        combined.withColumn("_is_record", col(output_col).isNull()), "as-of"
    )
    scanned = ordered_scan(
        combined,
        keys,
        [time_col, "_is_record", "seq"],
        _version=last_before(col(output_col)),
    )
    return scanned.filter("_is_record").select(
        *records.columns, col("_version").alias(output_col)
    )
