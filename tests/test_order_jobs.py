from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import create_map, lit

from tallyhouse.operators.orders import decode_facts, sound_facts
from tallyhouse.periods import REPORT_TIME
from tallyhouse.plans.changes.accounting import audit_records
from tallyhouse.schemas import (
    DIMENSION_SCHEMAS,
    TABLE_SCHEMAS,
    WIDE_ORDER_SCHEMA,
    WIDE_PAYMENT_SCHEMA,
)
from tallyhouse.sources.channels import MESSAGE_SCHEMA, open_record_channel
from tallyhouse.sources.dimensions import Dimension, DimensionStore
from tallyhouse.sources.tables import create_local_df
from tallyhouse.statements import load_statement
from tallyhouse.streaming.orders.province_sales import (
    PROVINCE_SALES_TABLE,
    start_province_sales,
)
from tallyhouse.streaming.orders.unpaid import UNPAID_ALERTS_TABLE, start_unpaid_alerts
from tallyhouse.streaming.orders.wide import (
    WIDE_ORDERS_TABLE,
    WIDE_PAYMENTS_TABLE,
    start_wide_orders,
    start_wide_payments,
)
from tallyhouse.streaming.warehouse import (
    FACT_TOPICS,
    start_live_orders,
    start_warehouse,
    warehouse_rebuild,
    warehouse_rebuild_payments,
)
from tests import odd_shop
from tests.compare import assert_matches_sql, connect, collect_sorted_rows, run_sql
from tests.odd_shop import (
    HOUR,
    MINUTE,
    SECOND,
    BASE_TIME_MS,
    to_dataframe,
    change,
    fact,
    ms_to_datetime,
    rule,
)

HEADERS, LINES, PAYMENTS = FACT_TOPICS


def test_wide_orders_join_across_restarts_and_use_updated_dimensions(spark, stage):
    store = DimensionStore.create(spark, stage.dimensions)
    sku_dimension = store.ensure(Dimension("dim_sku_info", ("id", "sku_name")))

    def run_job(seq: int, sku_name: str, *lines: dict):
        cells = create_map(lit("sku_name"), lit(sku_name))
        sku_update = {"row_key": lit("7"), "seq": lit(seq), "cells": cells}
        store.upsert(sku_dimension, spark.range(1).withColumns(sku_update))
        stage.deliver(LINES, list(lines))
        sources = (stage.source(HEADERS), stage.source(LINES), stage.dimensions)
        return start_wide_orders(
            spark, *sources, stage.output, stage.run()
        ).await_termination()

    def make_line(line_id: int, ts: int) -> dict:
        return fact(line_id, line_id, ts, order_id=1, sku_id=7)

    stage.deliver(
        HEADERS, [fact(1, 1, BASE_TIME_MS), {"seq": 2, "id": 2, "create_time": "soon"}]
    )
    run_job(
        1,
        "old",
        make_line(1, BASE_TIME_MS - 3 * SECOND),
        make_line(2, BASE_TIME_MS - 2 * SECOND),
    )
    stage.fail_before_commit()
    stage.deliver(HEADERS, [fact(3, 3, BASE_TIME_MS + HOUR)])
    job = run_job(
        2,
        "new",
        make_line(3, BASE_TIME_MS + 2 * SECOND),
        make_line(4, BASE_TIME_MS + 3 * SECOND),
        make_line(5, BASE_TIME_MS + HOUR),
    )

    assert stage.written(WIDE_ORDERS_TABLE, "detail_id long, sku_name string") == [
        (2, "old"),
        (3, "new"),
    ]
    assert stage.written("quarantine_order_headers", "id long, problem string") == [
        (2, "bad_time")
    ]
    progress_updates = [
        progress for query in job.queries for progress in query.recentProgress
    ]
    assert (
        sum(
            state.numRowsRemoved
            for progress in progress_updates
            for state in progress.stateOperators
        )
        >= 5
    )


def test_hot_order_joins_across_state_partitions_after_restart(spark, stage, odd_dir):
    def run_job(**options):
        sources = (stage.source(HEADERS), stage.source(LINES), odd_dir)
        job = start_wide_orders(spark, *sources, stage.output, stage.run(), **options)
        return job.await_termination()

    stage.deliver(HEADERS, [fact(1, 1, BASE_TIME_MS)])
    run_job()
    stage.deliver(LINES, [fact(n, n, BASE_TIME_MS, order_id=1) for n in range(1000)])
    job = run_job()
    assert stage.written(WIDE_ORDERS_TABLE, "detail_id long") == [
        (n,) for n in range(1000)
    ]
    state_df = spark.read.load(f"{job.folder}/join", "statestore", joinSide="left")
    assert (
        max(
            line_count
            for _, line_count in state_df.groupBy("partition_id").count().collect()
        )
        < 1000
    )
    with pytest.raises(ValueError, match="salts"):
        run_job(salts=(2, 1))


def read_join_state(spark, job, side: str):
    return spark.read.load(f"{job.folder}/join", "statestore", joinSide=side)


def test_final_run_salts_only_hot_orders_and_sizes_state_partitions(
    spark, stage, odd_dir
):
    session = spark.newSession()
    session.conf.set("spark.tallyhouse.taskRows", "1000")
    session.conf.set("spark.tallyhouse.minSliceRows", "100")
    ts = BASE_TIME_MS + HOUR + 8 * SECOND
    run_config = stage.run(final=True)
    stage.deliver(HEADERS, [fact(n, n, ts) for n in range(100)])
    stage.deliver(LINES, [fact(n, n, ts, order_id=min(n, 99)) for n in range(1900)])
    stage.deliver(PAYMENTS, [fact(n, n, ts, order_id=n) for n in range(100)])
    sources = (stage.source(HEADERS), stage.source(LINES), odd_dir)
    orders_job = start_wide_orders(
        session, *sources, stage.output, run_config, allowed_delay=None
    )
    orders_job.await_termination()
    sources = (
        stage.source(PAYMENTS),
        open_record_channel(stage.output, WIDE_ORDERS_TABLE),
    )
    payments_job = start_wide_payments(
        session, *sources, stage.output, run_config, allowed_delay=None
    )
    payments_job.await_termination()

    output_rows = stage.written(WIDE_PAYMENTS_TABLE, "detail_id long, payment_id long")
    assert output_rows == [(n, min(n, 99)) for n in range(1900)]
    for job in (orders_job, payments_job):
        assert read_join_state(spark, job, "right").count() == 99 + 8
        partition_sizes = dict(
            read_join_state(spark, job, "left")
            .groupBy("partition_id")
            .count()
            .collect()
        )
        assert len(partition_sizes) == 4
        assert max(partition_sizes.values()) < 1500


@pytest.mark.parametrize("first_is_final", [False, True])
def test_join_reuses_state_partitioning_from_first_run(
    spark, stage, odd_dir, first_is_final
):
    def run_job(final: bool) -> None:
        paths = (stage.source(HEADERS), stage.source(LINES), odd_dir, stage.output)
        job = start_wide_orders(
            spark, *paths, stage.run(final=final), allowed_delay=None
        )
        job.await_termination()

    stage.deliver(HEADERS, [fact(1, 1, BASE_TIME_MS)])
    stage.deliver(LINES, [fact(n, n, BASE_TIME_MS, order_id=2) for n in range(50)])
    run_job(first_is_final)
    stage.fail_before_commit()
    stage.deliver(HEADERS, [fact(2, 2, BASE_TIME_MS)])
    stage.deliver(LINES, [fact(n, n, BASE_TIME_MS, order_id=1) for n in range(50, 100)])
    run_job(not first_is_final)
    assert stage.written(WIDE_ORDERS_TABLE, "detail_id long") == [
        (n,) for n in range(100)
    ]


def test_live_order_lines_use_current_dimension_values(spark, stage):
    def make_sale_changes(order_id: int, sku_name: str) -> list[dict]:
        after_images = {
            "sku_info": {"id": 7, "sku_name": sku_name},
            "order_info": {"id": order_id, "create_time": BASE_TIME_MS},
            "order_detail": {
                "id": order_id,
                "order_id": order_id,
                "sku_id": 7,
                "create_time": BASE_TIME_MS,
            },
        }
        return [
            change(10 * order_id + n, name, "c", after_images[name])
            for n, name in enumerate(after_images)
        ]

    rules = [
        rule(1, "sku_info", "insert", "hbase", "dim_sku_info", "id,sku_name"),
        rule(2, "order_info", "insert", "kafka", HEADERS),
        rule(3, "order_detail", "insert", "kafka", LINES),
    ]
    run_config = stage.run(interval=timedelta(milliseconds=100))
    job = start_live_orders(
        spark, stage.source("cdc_feed"), stage.dimensions, stage.output, run_config
    )
    try:
        for records in (
            rules + make_sale_changes(1, "old"),
            make_sale_changes(2, "new"),
        ):
            stage.deliver("cdc_feed", records)
            job.process_available()
    finally:
        job.stop()
    assert stage.written(WIDE_ORDERS_TABLE, "order_id long, sku_name string") == [
        (1, "old"),
        (2, "new"),
    ]


def test_local_time_strings_join_with_epoch_timestamps(spark, stage, odd_dir):
    stage.deliver(HEADERS, [{"seq": 1, "id": 1, "create_time": "2024-03-10 07:00:00"}])
    stage.deliver(
        LINES,
        [{"seq": 1, "id": 1, "order_id": 1, "create_time": str(BASE_TIME_MS - HOUR)}],
    )
    sources = (stage.source(HEADERS), stage.source(LINES), odd_dir)
    job = start_wide_orders(
        spark, *sources, stage.output, stage.run(), time_zone="Asia/Shanghai"
    )
    job.await_termination()
    output_rows = stage.written(
        WIDE_ORDERS_TABLE, "create_date string, create_hour string"
    )
    assert output_rows == [("2024-03-10", "07")]


def test_payment_joins_order_received_before_restart(spark, stage, odd_dir):
    stage.deliver(HEADERS, [fact(1, 1, BASE_TIME_MS, total_amount=Decimal(100))])
    stage.deliver(LINES, [fact(n, n, BASE_TIME_MS, order_id=1) for n in (1, 2)])
    sources = (stage.source(HEADERS), stage.source(LINES), odd_dir)
    start_wide_orders(spark, *sources, stage.output, stage.run()).await_termination()

    def process_payment(payment_id: int, offset_seconds: int) -> None:
        ts = BASE_TIME_MS + offset_seconds * SECOND
        stage.deliver(
            PAYMENTS, [fact(payment_id, payment_id, ts, order_id=1, total_amount=90)]
        )
        orders_channel = open_record_channel(stage.output, WIDE_ORDERS_TABLE)
        job = start_wide_payments(
            spark, stage.source(PAYMENTS), orders_channel, stage.output, stage.run()
        )
        job.await_termination()

    process_payment(1, -1)
    process_payment(2, 1800)
    columns = "payment_id long, detail_id long, total_amount decimal(16,2)"
    assert stage.written(WIDE_PAYMENTS_TABLE, columns) == [(2, 1, 90), (2, 2, 90)]


def test_unpaid_alert_is_emitted_once_and_only_after_deadline(spark, stage):
    def run_job(headers: list[dict], payments: list[dict]) -> list[tuple]:
        stage.deliver(HEADERS, headers)
        stage.deliver(PAYMENTS, payments)
        sources = (stage.source(HEADERS), stage.source(PAYMENTS))
        start_unpaid_alerts(
            spark, *sources, stage.output, stage.run()
        ).await_termination()
        return stage.written(UNPAID_ALERTS_TABLE, "order_id long, deadline_ts long")

    assert (
        run_job(
            [fact(1, 1, BASE_TIME_MS), fact(2, 2, BASE_TIME_MS)],
            [fact(1, 1, BASE_TIME_MS - SECOND, order_id=2)],
        )
        == []
    )
    payments = [
        fact(2, 2, BASE_TIME_MS + 30 * MINUTE, order_id=1),
        fact(3, 3, BASE_TIME_MS + HOUR, order_id=2),
    ]
    assert run_job(
        [fact(3, 2, BASE_TIME_MS), fact(4, 3, BASE_TIME_MS + HOUR)], payments
    ) == [(2, BASE_TIME_MS + 30 * MINUTE)]


def test_join_resumes_when_either_input_has_new_data(spark, stage):
    def run_job(final: bool = False):
        sources = (stage.source(HEADERS), stage.source(PAYMENTS))
        job = start_unpaid_alerts(spark, *sources, stage.output, stage.run(final=final))
        return job.await_termination()

    run_job().advance_clock(ms_to_datetime(BASE_TIME_MS - HOUR))
    run_job()
    stage.deliver(HEADERS, [fact(1, 1, BASE_TIME_MS), fact(2, 2, BASE_TIME_MS)])
    run_job()
    stage.deliver(PAYMENTS, [fact(1, 1, BASE_TIME_MS, order_id=1)])
    run_job()
    run_job(final=True)
    assert stage.written(UNPAID_ALERTS_TABLE, "order_id long") == [(2,)]


def test_hourly_sales_deduplicate_ids_and_emit_after_watermark(spark, stage, odd_dir):
    def run_job(seq: int, order_id: int, line_ids: list[int], ts: int) -> list[tuple]:
        stage.deliver(HEADERS, [fact(seq, order_id, ts, province_id=1)])
        line_fields = {"order_id": order_id, "split_total_amount": Decimal(seq)}
        stage.deliver(
            LINES, [fact(10 * seq + n, n, ts, **line_fields) for n in line_ids]
        )
        sources = (stage.source(HEADERS), stage.source(LINES), odd_dir)
        start_province_sales(
            spark, *sources, stage.output, stage.run()
        ).await_termination()
        columns = (
            "province_name string, n_orders long, n_lines long, revenue decimal(26,2)"
        )
        return stage.written(PROVINCE_SALES_TABLE, columns)

    assert run_job(1, 1, [1], BASE_TIME_MS) == []
    assert run_job(2, 1, [1, 2], BASE_TIME_MS) == []
    assert run_job(3, 2, [3], BASE_TIME_MS + 2 * HOUR) == [("North ", 1, 2, 3)]


def write_tables_from_feed(spark, data_dir: str, output_dir) -> str:
    """Route the CDC feed with SQL, write the fact and dimension tables, and return their directory."""
    tables = {name: {} for name in DIMENSION_SCHEMAS}
    cells = connect(data_dir).sql(load_statement("cdc_dimension_sync")).fetchall()
    for name, key, column, value in cells:
        tables.setdefault(name, {}).setdefault(key, {"id": key})[column] = value
    tables = {name: list(rows.values()) for name, rows in tables.items()}
    for name in FACT_TOPICS:
        query = f"""SELECT seq, after_image FROM routed
                    WHERE route = 'fact' AND sink_table = '{name}'"""
        messages_df = create_local_df(spark, run_sql(data_dir, query), MESSAGE_SCHEMA)
        tables[name] = (
            sound_facts(decode_facts(messages_df, TABLE_SCHEMAS[name]))
            .toArrow()
            .to_pylist()
        )
    return odd_shop.write_tables(output_dir, **tables)


@pytest.mark.parametrize(
    "rebuild, name",
    [(warehouse_rebuild, "order_wide"), (warehouse_rebuild_payments, "payment_wide")],
)
def test_rebuild_matches_running_jobs_sequentially(
    spark, data_root, tmp_path, rebuild, name
):
    data_dir = f"{data_root}/sf0.001"
    reference_dir = write_tables_from_feed(spark, data_dir, tmp_path)
    assert assert_matches_sql(
        rebuild(spark, data_dir), reference_dir, load_statement(name)
    )


def test_interrupted_rebuild_writes_no_duplicates(spark, stage, odd_dir, tmp_path):
    def run_job() -> None:
        paths = (f"{odd_dir}/cdc_feed.parquet", stage.dimensions, stage.output)
        job = start_warehouse(
            spark, *paths, stage.run(final=True), None, None, REPORT_TIME
        )
        job.await_termination()

    run_job()
    stage.fail_before_commit()
    run_job()
    reference_dir = write_tables_from_feed(spark, odd_dir, tmp_path)
    orders_df = open_record_channel(stage.output, WIDE_ORDERS_TABLE).read(
        spark, WIDE_ORDER_SCHEMA
    )
    assert assert_matches_sql(orders_df, reference_dir, load_statement("order_wide"))
    payments_df = open_record_channel(stage.output, WIDE_PAYMENTS_TABLE).read(
        spark, WIDE_PAYMENT_SCHEMA
    )
    assert assert_matches_sql(
        payments_df, reference_dir, load_statement("payment_wide")
    )


def test_audit_classifies_record_outcomes_and_detects_lost_records(
    spark, stage, tmp_path
):
    def make_insert(seq: int, table: str, order_id: int, **extra_fields) -> dict:
        return change(
            seq,
            table,
            "c",
            {"id": order_id, "order_id": order_id, "create_time": BASE_TIME_MS},
            **extra_fields,
        )

    tables = ("order_info", "order_detail", "payment_info")
    rules = [
        rule(n, table, "insert", "kafka", f"dwd_{table}")
        for n, table in enumerate(tables)
    ]
    # The truncated before/after images are synthetic test data.
    records_by_outcome = {
        "ignored": rules,
        "joined": [
            make_insert(10 + n, table, 1, before='{"id')
            for n, table in enumerate(tables)
        ],
        "unmatched": [make_insert(20, "order_info", 2)],
        "dirty": [change(21, "order_info", "c", {})],
        "dropped": [
            change(22, "order_info", "c"),
            change(23, "cart", "d", before={"id": 1}),
        ],
        "quarantined": [change(24, "order_info", "c", '{"id')],
        "unrouted": [change(25, "cart", "c", {"id": 1})],
    }
    feed = [record for records in records_by_outcome.values() for record in records]
    stage.deliver("cdc_feed", feed)
    paths = (stage.source("cdc_feed"), stage.dimensions, stage.output)
    start_warehouse(spark, *paths, stage.run()).await_termination()

    def run_audit(records: list[dict], name: str) -> list[tuple]:
        feed_df = to_dataframe(spark, records, "cdc_feed")
        audit_df = audit_records(feed_df, stage.output, f"{tmp_path}/{name}")
        return collect_sorted_rows(
            audit_df.groupBy("fate").sum("n_records", "n_repeats")
        )

    assert run_audit(feed * 2, "none") == sorted(
        (outcome, len(rows), len(rows)) for outcome, rows in records_by_outcome.items()
    )
    # The line never reached the warehouse, so its header is missing from the wide table too.
    assert ("lost", 2, 0) in run_audit(
        [*feed, make_insert(30, "order_detail", 2)], "lost"
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/lost"), "seq") == [
        (20,),
        (30,),
    ]
