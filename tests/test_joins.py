from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, spark_partition_id, timestamp_millis

from tallyhouse.operators.joins import (
    as_of_join,
    interval_join,
    lookup_dimension,
    skew_join,
)
from tallyhouse.operators.orders import (
    enrich_order_lines,
    join_order_lines,
    timed_facts,
)
from tallyhouse.operators.routing import (
    route_changes,
    parse_rule_versions,
    filter_upserts,
)
from tallyhouse.periods import REPORT_TIME
from tallyhouse.plans.sales.baskets import _generate_item_pairs
from tallyhouse.plans.traffic.daily import compute_daily_funnel
from tallyhouse.schemas import LONG, build_schema, build_string_schema
from tallyhouse.session import apply_defaults
from tallyhouse.sources.dimensions import read_dimensions
from tallyhouse.sources.tables import read_table, read_tables, create_local_df
from tests.compare import collect_sorted_rows
from tests.odd_shop import BASE_TIME_MS

events = st.lists(
    st.tuples(st.sampled_from([1, 1, 2, None]), st.integers(-60, 60)),
    min_size=30,
    max_size=60,
)


def table(spark, event_rows, index_col="seq"):
    rows = [(seq, *row) for seq, row in enumerate(event_rows)]
    return create_local_df(
        spark, rows, build_schema(**{index_col: LONG}, key=LONG, at=LONG)
    )


@pytest.mark.parametrize(
    "how, salts", [("left", (1, 1)), ("left", (8, 1)), ("inner", (3, 2))]
)
@settings(max_examples=4)
@given(left=events, right=events)
def test_interval_join_matches_brute_force(spark, how, salts, left, right):
    input_dfs = [
        table(spark, rows, name)
        .withColumn("event_time", timestamp_millis("at"))
        .drop("at")
        for name, rows in (("a", left), ("b", right))
    ]
    bounds = timedelta(milliseconds=-1), timedelta(milliseconds=3)
    joined_df = interval_join(*input_dfs, "key", *bounds, how, salts)
    expected = []
    for a, (key, ts) in enumerate(left):
        matches = [
            b
            for b, (k, t) in enumerate(right)
            if key and k == key and -1 <= t - ts <= 3
        ]
        expected += [(a, b) for b in matches or [None] * (how == "left")]
    assert collect_sorted_rows(joined_df, "a", "b") == expected


@pytest.mark.parametrize("crowded", [[], [1]])
def test_salting_only_hot_keys_matches_unsalted_join(spark, crowded):
    event_rows = [(key, ts) for key in (1, 1, 2, None) for ts in range(-40, 40)]
    input_dfs = [
        table(spark, event_rows, name)
        .withColumn("event_time", timestamp_millis("at"))
        .drop("at")
        for name in ("a", "b")
    ]
    bounds = timedelta(milliseconds=-1), timedelta(milliseconds=3)
    salted_df = interval_join(*input_dfs, "key", *bounds, salts=(3, 2), crowded=crowded)
    assert collect_sorted_rows(salted_df, "a", "b") == collect_sorted_rows(
        interval_join(*input_dfs, "key", *bounds), "a", "b"
    )


def test_interval_join_rejects_invalid_arguments(spark):
    df = spark.range(1)
    one_second = timedelta(seconds=1)
    with pytest.raises(ValueError, match="inner or left"):
        interval_join(df, df, "id", -one_second, one_second, how="full")
    with pytest.raises(ValueError, match="cannot repeat"):
        interval_join(df, df, "id", -one_second, one_second, how="left", salts=(1, 2))
    with pytest.raises(ValueError, match="ends before"):
        interval_join(df, df, "id", one_second, -one_second)


@settings(max_examples=4)
@given(records=events, versions=events)
def test_as_of_join_matches_brute_force(spark, slicing, records, versions):
    joined_df = as_of_join(
        table(spark, records), table(spark, versions), ["key"], "at", "version"
    )
    expected = []
    for seq, (key, ts) in enumerate(records):
        candidates = [
            (t, v) for v, (k, t) in enumerate(versions) if key and k == key and t <= ts
        ]
        expected.append((seq, max(candidates)[1] if candidates else None))
    assert (
        collect_sorted_rows(joined_df.select("seq", col("version.seq").alias("found")))
        == expected
    )


@pytest.fixture
def session(spark):
    """Return a session with auto-broadcast joins disabled and a low skewed-partition threshold."""
    session = spark.newSession()
    for setting, value in {
        "shuffle.partitions": "32",
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }.items():
        session.conf.set(f"spark.sql.{setting}", value)
    return apply_defaults(session)


def test_skew_join_splits_hot_key_when_joined_to_aggregate(session):
    skewed_df = session.range(0, 90_000, 1, 16).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key"
    )
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    partition_sizes = Counter(
        row[0]
        for row in collect_sorted_rows(joined_df.select(spark_partition_id(), "*"))
    )
    assert sum(partition_sizes.values()) == 90_000
    assert max(partition_sizes.values()) < 90_000 / 12


def test_all_funnel_joins_split_skewed_device_partitions(session):
    views_df = session.range(0, 120_000, 1, 16).selectExpr(
        "id AS seq",
        f"{BASE_TIME_MS} + id AS ts",
        "if(id % 3 = 0, 'hot', string(id div 8)) AS mid",
        "array('product', 'cart', 'checkout', 'payment')[id % 4] AS page_id",
    )
    funnel_df = compute_daily_funnel(views_df)
    funnel_df.collect()
    plan = (
        funnel_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("Join") == plan.count("Join(skew=true)") >= 3


def test_item_pairs_for_large_basket_are_spread_across_partitions(session):
    items_df = session.range(600).selectExpr(
        "1 AS order_id", "struct(id AS sku_id) AS item"
    )
    pairs_df = _generate_item_pairs(items_df, ["order_id"], "first", block=50)
    partition_sizes = dict(pairs_df.groupBy(spark_partition_id()).count().collect())
    assert (
        sum(partition_sizes.values())
        == 600 * 599 / 2
        > 8 * max(partition_sizes.values())
    )


def test_lookup_compares_keys_as_strings_and_can_drop_unmatched_rows(spark):
    records_df = create_local_df(
        spark, [(1,), (1,), (2,), (None,)], build_schema(key=LONG)
    )
    dimension_df = create_local_df(
        spark, [("1", "one"), ("02", "padded")], build_string_schema("id", "name")
    )
    enriched_df = lookup_dimension(records_df, dimension_df, "key", {"label": "name"})
    assert collect_sorted_rows(enriched_df) == [
        (None, None),
        (1, "one"),
        (1, "one"),
        (2, None),
    ]
    matched_df = lookup_dimension(
        records_df, dimension_df, col("key"), {"size": length("name")}, drop_misses=True
    )
    assert collect_sorted_rows(matched_df) == [(1, 3), (1, 3)]


def test_enrichment_can_require_all_six_dimensions(spark, odd_dir):
    fact_dfs = read_tables(spark, odd_dir, "dwd_order_info", "dwd_order_detail")
    joined_df = join_order_lines(*map(timed_facts, fact_dfs))
    dimensions = read_dimensions(spark, odd_dir)
    expected_df = enrich_order_lines(joined_df, dimensions, REPORT_TIME).filter(
        "sku_id = 1 AND user_id BETWEEN 1 AND 5 AND province_id IN (1, 2)"
    )
    matched_df = enrich_order_lines(
        joined_df, dimensions, REPORT_TIME, drop_misses=True
    )
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(expected_df) != []


def test_shuffle_routing_matches_broadcast_routing(spark, odd_dir):
    feed_df = read_table(spark, odd_dir, "cdc_feed")
    changes_df = filter_upserts(feed_df)
    versions_df = parse_rule_versions(feed_df)
    broadcast_rows, shuffle_rows = (
        collect_sorted_rows(
            route_changes(changes_df, versions_df, broadcast_limit),
            "seq",
            "route",
            "sink_table",
        )
        for broadcast_limit in (1000, 0)
    )
    assert broadcast_rows == shuffle_rows
