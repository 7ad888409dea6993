"""Tests for batch table maintenance: reruns, replays, and preservation of unaffected data."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.operators.changes import filter_by_sources
from tallyhouse.plans.changes.lifecycle import update_order_lifecycle
from tallyhouse.plans.changes.upkeep import compact_log, recover_unrouted
from tallyhouse.plans.dimensions.erasure import (
    DETAIL_TABLES,
    USER_DIMENSION,
    purge_deleted_users,
)
from tallyhouse.plans.dimensions.history import (
    SKU_TABLE,
    SKU_TRACKED_COLUMNS,
    update_scd2_history,
)
from tallyhouse.plans.logs.loads import repair_new_visitor_flags
from tallyhouse.plans.orders.decoding import decode_table
from tallyhouse.plans.orders.wide_tables import (
    backfill_wide_orders,
    backfill_wide_payments,
    refresh_brand_names,
)
from tallyhouse.plans.traffic.daily import backfill_bounces, backfill_unique_visits
from tallyhouse.schemas import ORDER_HEADER_SCHEMA, WIDE_ORDER_SCHEMA
from tallyhouse.sources.dimensions import read_dimensions
from tallyhouse.sources.tables import read_table, overwrite_partitions
from tallyhouse.statements import load_statement
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.odd_shop import (
    DAY,
    HOUR,
    BASE_TIME_MS,
    to_arrow_table,
    to_dataframe,
    change,
    make_log_row,
    view,
)


@pytest.fixture
def feed(spark, odd_dir):
    return read_table(spark, odd_dir, "cdc_feed")


def test_backfill_overwrites_only_input_date_partitions(spark, tmp_path):
    def backfill(*views: dict) -> list[tuple]:
        page_log = to_dataframe(spark, list(views), "dwd_page_log")
        return collect_sorted_rows(
            backfill_unique_visits(page_log, str(tmp_path)), "seq"
        )

    assert backfill(view(1, BASE_TIME_MS), view(2, BASE_TIME_MS + DAY)) == [(1,), (2,)]
    assert backfill(view(3, BASE_TIME_MS + DAY)) == [(1,), (3,)]


def test_backfill_rerun_clears_partition_when_no_bounces_remain(spark, tmp_path):
    def backfill(*views: dict) -> list[tuple]:
        page_log = to_dataframe(spark, list(views), "dwd_page_log")
        return collect_sorted_rows(backfill_bounces(page_log, str(tmp_path)), "seq")

    assert backfill(view(1, BASE_TIME_MS), view(2, BASE_TIME_MS + DAY)) == [(1,), (2,)]
    assert backfill(view(1, BASE_TIME_MS), view(3, BASE_TIME_MS + 1, entry=False)) == [
        (2,)
    ]
    assert backfill(view(4, BASE_TIME_MS)) == [(2,), (4,)]


def test_wide_backfills_parse_local_times_and_quarantine_invalid_rows(
    spark, odd_dir, tmp_path
):
    def make_input_df(table_name: str, create_time: str):
        row = {"seq": 1, "id": 1, "order_id": 1, "create_time": create_time}
        return to_dataframe(
            spark, [row, {**row, "seq": 2, "create_time": "?"}], table_name
        )

    options = {"time_zone": "Asia/Shanghai", "quarantine": f"{tmp_path}/dirty"}
    headers = make_input_df("dwd_order_info", "2024-03-10 07:00:00")
    lines, payments = (
        make_input_df(name, str(BASE_TIME_MS - HOUR))
        for name in ("dwd_order_detail", "dwd_payment_info")
    )
    dimensions = read_dimensions(spark, odd_dir)
    wide_orders = backfill_wide_orders(
        headers, lines, dimensions, f"{tmp_path}/orders", **options
    )
    wide_payments = backfill_wide_payments(
        payments, wide_orders, f"{tmp_path}/payments", **options
    )
    assert collect_sorted_rows(wide_payments, "order_date") == [(date(2024, 3, 10),)]
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/dirty/*"), "create_time")
        == [("?",)] * 3
    )


def test_scd2_history_is_correct_after_incremental_updates_and_replay(
    feed, odd_dir, tmp_path
):
    sku_changes = filter_by_sources(feed, SKU_TABLE)
    for batch_filter in (
        "seq < 1500",
        "seq BETWEEN 1000 AND 3000",
        "seq > 2000",
        "true",
    ):
        history = update_scd2_history(
            sku_changes.filter(batch_filter), str(tmp_path), SKU_TRACKED_COLUMNS
        )
    assert_matches_sql(history, odd_dir, load_statement("sku_history"))


def test_order_lifecycle_handles_out_of_order_batches(feed, odd_dir, tmp_path):
    for batch_filter in ("seq > 2000", "seq < 1000", "seq < 3000"):
        lifecycle = update_order_lifecycle(feed.filter(batch_filter), str(tmp_path))
    assert_matches_sql(lifecycle, odd_dir, load_statement("order_lifecycle"))


def test_recover_unrouted_is_idempotent(feed, odd_dir, tmp_path):
    recover_unrouted(feed, str(tmp_path))
    files_before = sorted(tmp_path.rglob("*"))
    recovered_df = recover_unrouted(feed, str(tmp_path))
    assert sorted(tmp_path.rglob("*")) == files_before
    assert {"dim_user_info", "misnamed"} < {path.name for path in tmp_path.iterdir()}
    assert_matches_sql(
        recovered_df.drop("value"), odd_dir, load_statement("cdc_replay_unrouted")
    )


def test_compaction_accounts_for_all_records_and_fails_if_output_exists(
    spark, feed, tmp_path
):
    paths = str(tmp_path / "log"), str(tmp_path / "skipped")
    compacted_input_count = compact_log(feed, *paths).agg(F.sum("n_records")).first()[0]
    assert (
        compacted_input_count + spark.read.parquet(paths[1]).count()
        == feed.distinct().count()
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        compact_log(feed, *paths)


def test_each_order_record_is_decoded_or_quarantined_unchanged(spark, feed, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")
    decoded_df = decode_table(
        feed, "shop.order_info", ORDER_HEADER_SCHEMA, quarantine_path
    )
    order_upserts = (
        filter_by_sources(feed, "shop.order_info")
        .filter("op IN ('c', 'r', 'u')")
        .distinct()
    )
    quarantined_df = spark.read.parquet(quarantine_path)
    assert collect_sorted_rows(quarantined_df.drop("problem")) == collect_sorted_rows(
        order_upserts.join(decoded_df, "seq", "anti")
    )
    assert set(collect_sorted_rows(quarantined_df, "problem")) == {
        ("not_object",),
        ("bad_number",),
        ("bad_time",),
    }


def test_brand_refresh_rewrites_only_changed_partitions(spark, tmp_path):
    rows = [
        {
            "detail_id": 1,
            "create_date": "2024-03-01",
            "tm_id": 1,
            "tm_name": "old",
            "sku_num": 3,
        },
        {"detail_id": 2, "create_date": "2024-03-01", "tm_id": None},
        {"detail_id": 3, "create_date": "2024-03-02", "tm_id": 2, "tm_name": "same"},
    ]
    wide_orders = spark.createDataFrame(to_arrow_table(rows, WIDE_ORDER_SCHEMA))
    overwrite_partitions(wide_orders, str(tmp_path), "create_date")
    brand_updates = [
        {"id": 1, "tm_name": None},
        {"id": 2, "tm_name": "same"},
        {"id": 1},
    ]
    cdc_records = [
        change(seq, "base_trademark", "u", image)
        for seq, image in enumerate(brand_updates)
    ]

    def refresh() -> list[tuple]:
        report = refresh_brand_names(
            to_dataframe(spark, cdc_records, "cdc_feed"), str(tmp_path)
        )
        return collect_sorted_rows(report, "detail_id", "refreshed")

    files_before = sorted(tmp_path.glob("create_date=2024-03-02/*"))
    assert refresh() == [(1, True), (2, False), (3, False)]
    assert refresh() == [(1, False), (2, False), (3, False)]
    assert sorted(tmp_path.glob("create_date=2024-03-02/*")) == files_before
    stored_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "detail_id", "tm_name", "sku_num"
    )
    assert stored_rows == [(1, None, 3), (2, None, None), (3, "same", None)]


def test_purge_removes_deleted_user_ids_and_preserves_detail_rows(
    spark, feed, odd_dir, tmp_path
):
    tables = {
        name: read_table(spark, odd_dir, name)
        for name in (USER_DIMENSION, *DETAIL_TABLES)
    }
    purged_ids = [
        row[0]
        for row in collect_sorted_rows(purge_deleted_users(feed, tables, str(tmp_path)))
    ]
    assert "2" in purged_ids
    for name, df in tables.items():
        if name == USER_DIMENSION:
            expected_df = df.filter(~col("id").isin(purged_ids))
        else:
            is_retained_user = ~col("user_id").cast("string").isin(purged_ids)
            expected_df = df.withColumn(
                "user_id", when(is_retained_user, col("user_id"))
            )
        assert collect_sorted_rows(
            read_table(spark, str(tmp_path), name)
        ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("keep_first, expected", [(True, "010"), (False, "000")])
def test_repair_optionally_clears_first_new_visitor_flag(spark, keep_first, expected):
    log_rows = [
        make_log_row(seq, {"common": {"mid": "a", "is_new": flag}})
        for seq, flag in enumerate("011")
    ]
    repaired_df = repair_new_visitor_flags(
        to_dataframe(spark, log_rows, "ods_base_log"), keep_first
    )
    assert (
        "".join(flag for _, flag in collect_sorted_rows(repaired_df, "seq", "is_new"))
        == expected
    )
