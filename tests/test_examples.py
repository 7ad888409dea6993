"""Test the core business rules on small inputs with hand-calculated expected results."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tallyhouse.operators.logs import parse_lines, route_log_lines
from tallyhouse.operators.orders import (
    enrich_order_lines,
    join_order_lines,
    timed_facts,
)
from tallyhouse.operators.visits import bounces
from tallyhouse.periods import REPORT_TIME
from tallyhouse.plans.orders.wide_tables import freight_shares, merge_duplicate_lines
from tallyhouse.sources.dimensions import read_dimensions
from tests.compare import collect_sorted_rows
from tests.odd_shop import SECOND, BASE_TIME_MS, to_dataframe, fact, make_log_row, view


@pytest.fixture
def orders(spark):
    def make_dataframes(headers: list[dict], lines: list[dict]):
        tables = {"dwd_order_info": headers, "dwd_order_detail": lines}
        return [to_dataframe(spark, rows, name) for name, rows in tables.items()]

    return make_dataframes


def test_routing_keeps_launch_logs_intact_and_explodes_page_impressions(spark):
    displays = [{"sku_id": 1}, {"sku_id": 2, "page_id": "its own"}]
    launch = {"common": {"mid": "a"}, "start": {}, "displays": displays}
    page = {
        "common": {"mid": "a"},
        "start": "",
        "page": {"page_id": "home"},
        "ts": "1",
        "x": None,
    }
    lines = [
        make_log_row(1, launch),
        make_log_row(2, {**page, "displays": displays}),
        make_log_row(3, {}),
    ]
    routed_df = route_log_lines(
        parse_lines(to_dataframe(spark, lines, "ods_base_log")), lit(False)
    )
    messages = collect_sorted_rows(routed_df, "seq", "pos", "_topic", "ts", "value")
    assert [(*message[:-1], json.loads(message[-1])) for message in messages] == [
        (1, -1, "dwd_start_log", None, launch),
        (2, -1, "dwd_page_log", 1, page),
        (2, 0, "dwd_display_log", 1, {"sku_id": 1, "page_id": "home"}),
        (2, 1, "dwd_display_log", 1, {"sku_id": 2, "page_id": "home"}),
        (3, -1, "dirty_log", None, {}),
    ]


def test_bounce_is_determined_by_next_page_view(spark):
    steps_by_device = {
        "just in time": [(0, True), (9999, False)],
        "too slow": [(0, True), (10_000, False)],
        "starts over": [(0, True), (5000, True), (8000, False)],
        "never stays": [(0, True), (3000, True), (6000, True)],
    }
    views = [
        view(ts, ts, mid, is_entry)
        for mid, steps in steps_by_device.items()
        for ts, is_entry in steps
    ]
    assert collect_sorted_rows(
        bounces(to_dataframe(spark, views, "dwd_page_log")), "mid", "ts", "reason"
    ) == [
        ("never stays", 0, "match"),
        ("never stays", 3000, "match"),
        ("never stays", 6000, "timeout"),
        ("starts over", 0, "match"),
        ("too slow", 0, "timeout"),
    ]


def test_lines_join_every_duplicate_header_within_two_seconds(orders):
    headers = [fact(seq, 1, BASE_TIME_MS) for seq in (1, 2)]
    lines = [fact(n, n, BASE_TIME_MS + n * SECOND, order_id=1) for n in (-3, -2, 2, 3)]
    joined_df = join_order_lines(*map(timed_facts, orders(headers, lines)))
    assert collect_sorted_rows(joined_df, "detail_id") == [(-2,), (-2,), (2,), (2,)]


def test_enrichment_overwrites_sku_name_only_when_dimension_matches(
    spark, orders, odd_dir
):
    lines = [
        fact(sku, sku, BASE_TIME_MS, order_id=1, sku_id=sku, sku_name="as sold")
        for sku in (1, 2, 99)
    ]
    joined_df = join_order_lines(
        *map(timed_facts, orders([fact(1, 1, BASE_TIME_MS, user_id=1)], lines))
    )
    enriched_df = enrich_order_lines(
        joined_df, read_dimensions(spark, odd_dir), REPORT_TIME
    )
    assert collect_sorted_rows(
        enriched_df, "sku_id", "sku_name", "spu_name", "tm_name", "user_age"
    ) == [
        (1, "kettle", "kettles", "O'Neil", 24),
        (2, None, None, "old name", 24),
        (99, "as sold", None, None, 24),
    ]


def test_merge_fills_nulls_from_older_versions_except_province(orders):
    headers = [
        fact(1, 1, BASE_TIME_MS, province_id=5, order_status="created"),
        fact(2, 1, BASE_TIME_MS),
    ]
    lines = [
        fact(1, 7, BASE_TIME_MS, order_id=1, sku_name="x", sku_num=2),
        fact(2, 7, BASE_TIME_MS, order_id=1),
    ]
    lines[1]["sku_num"] = 1
    merged_df = merge_duplicate_lines(*orders(headers, lines))
    columns = ("province_id", "order_status", "sku_name", "sku_num", "n_versions")
    assert collect_sorted_rows(merged_df, *columns) == [(None, "created", "x", 1, 4)]


def test_freight_remainder_is_allocated_to_first_line_with_largest_amount(orders):
    weights = {1: 1, 2: 3, 3: 3, 4: -2}
    lines = [
        fact(n, n, BASE_TIME_MS, order_id=1, split_total_amount=w)
        for n, w in weights.items()
    ]
    shares_df = freight_shares(
        *orders([fact(1, 1, BASE_TIME_MS, feight_fee=10)], lines)
    )
    expected = list(zip(weights, map(Decimal, ["1.42", "4.30", "4.28", "0.00"])))
    assert collect_sorted_rows(shares_df, "detail_id", "split_feight_fee") == expected
