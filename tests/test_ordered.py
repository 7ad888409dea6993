from __future__ import annotations

from collections import Counter
from itertools import groupby

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from tallyhouse.operators import ordered
from tallyhouse.operators.skew import compute_split_points, find_hot_keys
from tallyhouse.schemas import LONG, TEXT, build_schema
from tallyhouse.sources.tables import create_local_df
from tests.compare import collect_sorted_rows

ROW_SCHEMA = build_schema(seq=LONG, key=TEXT, at=LONG, value=LONG)

rows = st.tuples(
    st.sampled_from(["hot", "hot", "hot", "cold", None]),
    st.none() | st.integers(0, 5),
    st.none() | st.none() | st.integers(-9, 9),
)


def compute_sequential_reference(indexed_rows: list[tuple]) -> list[tuple]:
    results = []
    sorted_rows = sorted(
        indexed_rows, key=lambda r: (str(r[1]), r[2] is not None, r[2], r[0])
    )
    for _, group in groupby(sorted_rows, key=lambda row: row[1]):
        seqs, _, _, values = zip(*group)
        for index, seq in enumerate(seqs):
            preceding = [value for value in values[:index] if value is not None]
            following = [value for value in values[index + 1 :] if value is not None]
            adjacent_seqs = ((None, *seqs)[index], (*seqs, None)[index + 1])
            nearest_non_null = ([None, *preceding][-1], [*following, None][0])
            results.append(
                (
                    seq,
                    *adjacent_seqs,
                    *nearest_non_null,
                    max(preceding, default=None),
                    sum(preceding),
                )
            )
    return sorted(results)


@given(st.lists(rows, min_size=30, max_size=90))
@example([])
@example([("hot", 1, 1)] + [("hot", 1, None)] * 80 + [("hot", 1, 2)])
def test_ordered_scan_matches_sequential_reference(spark, slicing, input_rows):
    indexed_rows = [(seq, *row) for seq, row in enumerate(input_rows)]
    seq, value = col("seq"), col("value")
    scan_ops = {
        "previous": ordered.previous_value(seq),
        "following": ordered.next_value(seq),
        "last": ordered.last_before(value),
        "first": ordered.first_after(value),
        "most": ordered.max_before(value),
        "total": ordered.sum_before(value),
    }
    result_df = ordered.ordered_scan(
        create_local_df(spark, indexed_rows, ROW_SCHEMA),
        ["key"],
        ["at", "seq"],
        **scan_ops,
    )
    assert collect_sorted_rows(
        result_df, "seq", *scan_ops
    ) == compute_sequential_reference(indexed_rows)


def make_skewed_df(spark):
    """Return 300,000 rows with the same timestamp, a third of which share one hot key."""
    is_hot = col("id") % 3 == 0
    return spark.range(300_000).select(
        col("id").alias("seq"),
        when(is_hot, -1).otherwise(col("id")).alias("key"),
        lit(0),
    )


def test_ordered_scan_splits_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.tallyhouse.minSliceRows", "1000")
    skewed_df = make_skewed_df(session).toDF("seq", "key", "at")
    result_df = ordered.ordered_scan(
        skewed_df, ["key"], ["at", "seq"], then=ordered.next_value(col("seq"))
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in collect_sorted_rows(
            result_df.select(spark_partition_id(), "then")
        )
    )
    assert max(partition_sizes.values()) < 300_000 / 12


@pytest.mark.parametrize("keys", [[], ["key"], ["seq"]])
@pytest.mark.parametrize("total", [60_000, 300_000])
def test_partition_size_stays_bounded_as_input_grows(spark, keys, total):
    session = spark.newSession()
    session.conf.set("spark.tallyhouse.taskRows", "5000")
    session.conf.set("spark.tallyhouse.minSliceRows", "1000")
    skewed_df = (
        make_skewed_df(session).toDF("seq", "key", "at").filter(col("seq") < total)
    )
    result_df = ordered.ordered_scan(
        skewed_df, keys, ["at", "seq"], place=ordered.sum_before(lit(1))
    )
    partition_stats = collect_sorted_rows(
        result_df.groupBy(spark_partition_id()).agg(count("*"), F.sum("place"))
    )
    _, partition_sizes, rank_sums = zip(*partition_stats)
    assert sum(partition_sizes) == total
    assert max(partition_sizes) < 4 * 5000
    group_counts_df = skewed_df.groupBy(*keys).count()
    assert (
        sum(rank_sums)
        == group_counts_df.selectExpr("sum(count * (count - 1) div 2)").first()[0]
    )


def test_hot_keys_are_detected_and_split_point_count_is_bounded(spark):
    assert find_hot_keys(make_skewed_df(spark), col("key")) == [-1]
    split_points = compute_split_points(make_skewed_df(spark), lit(0), col("seq"))[
        "cuts"
    ].to_pylist()
    assert 0 < sum(map(len, split_points)) <= 16
