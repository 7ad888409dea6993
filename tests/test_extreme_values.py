"""Test that queries preserve precision in unusual number formats and handle extreme timestamps."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tallyhouse import catalog
from tests import odd_shop
from tests.compare import collect_sorted_rows
from tests.odd_shop import DAY, BASE_TIME_MS, change, make_log_row, rule, view

HIGH_PRECISION_NUMBER = "1.234567890123456789e16"
FIRST, LAST = -(2**63), 2**63 - 1


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    sale_json = f'{{"id":1,"create_time":{BASE_TIME_MS},"sku_name":2.50,"subject":1e3,"weight":{HIGH_PRECISION_NUMBER},'
    sale_json += '"total_amount":9.007199254740993e13}'
    tables = ("order_info", "order_detail", "payment_info")
    feed = [
        rule(0, "order_info", "insert", "hbase", "dim_sale", "weight"),
        *[
            change(seq, table, "c", sale_json)
            for seq, table in enumerate(tables, start=1)
        ],
        change(4, "stock", "c", '{"id":1,"n":100}'),
        change(5, "stock", "u", '{"id":1,"n":9007199254740993e0}', '{"id":1,"n":1e2}'),
        change(6, "stock", "d", before='{"id":1,"n":9007199254740992e0}'),
    ]
    line = '{"common":{"mid":"a","app_version":2.10},"page":{"keyword":1e3,"dwell_ms":12.0},'
    line += f'"displays":[{{"bid":{HIGH_PRECISION_NUMBER}}}]}}'
    timestamps = [
        LAST,
        FIRST,
        1000 * BASE_TIME_MS,
        1000 * (BASE_TIME_MS + DAY),
        BASE_TIME_MS - 9 * DAY,
        BASE_TIME_MS,
    ] + [LAST] * 30
    views = [
        view(n, ts, page_id="product", sku_id=n) for n, ts in enumerate(timestamps)
    ]
    views += [
        view(100 + n, BASE_TIME_MS - 9 * DAY + n, "stays", entry=not n)
        for n in range(2)
    ]
    data_dir = odd_shop.write_tables(
        tmp_path_factory.mktemp("extremes"),
        cdc_feed=feed,
        ods_base_log=[make_log_row(1, line)],
        dwd_page_log=views,
    )
    return lambda name: catalog.discover_batch_queries()[name](spark, data_dir)


@pytest.mark.parametrize(
    "name, condition, expected",
    [
        ("order_info_decode", "true", {"total_amount": Decimal("90071992547409.93")}),
        ("order_detail_decode", "true", {"sku_name": "2.50"}),
        ("payment_info_decode", "true", {"subject": "1e3"}),
        (
            "page_log_load",
            "true",
            {"app_version": "2.10", "keyword": "1e3", "dwell_ms": None},
        ),
        (
            "log_split",
            "pos = 0",
            {"payload": f'{{"bid":{HIGH_PRECISION_NUMBER},"page_id":null}}'},
        ),
        (
            "cdc_ingest",
            f"seq = 1 AND contains(after_json, ':{HIGH_PRECISION_NUMBER}')",
            {"row_id": "1"},
        ),
        ("cdc_route", "seq = 1", {"payload": f'{{"weight":{HIGH_PRECISION_NUMBER}}}'}),
        ("cdc_chain_breaks", "true", {"seq": 6, "problem": "gap"}),
        (
            "cdc_column_changes",
            "true",
            {"old_value": "100", "new_value": "9007199254740993"},
        ),
        ("late_data", "seq = 1", {"behind_ms": LAST}),
        ("daily_traffic", "dt = '2024-03-10'", {"n_bounces": 1}),
        ("bounce_late_corrections", "seq = 1", {"full_outcome": "timeout"}),
        ("bounce_backfill", "seq = 1", {"reason": "timeout"}),
        ("bounce_model", "seq = 5", {"bounced": True}),
        ("suspect_devices", "true", {"peak_views": 31, "peak_ts": LAST}),
        (
            "unique_visit_backfill",
            "seq = 3 AND year(visit_date) = 56161",
            {"n_entries": 1},
        ),
        (
            "trending_skus_stream",
            f"unix_millis(window_start) = {1000 * BASE_TIME_MS}",
            {"sku_id": 2},
        ),
    ],
)
def test_query_returns_expected_row_for_extreme_values(
    result, name, condition, expected
):
    assert collect_sorted_rows(result(name).filter(condition), *expected) == [
        tuple(expected.values())
    ]
