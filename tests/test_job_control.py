from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tallyhouse import catalog, cli
from tallyhouse.functions.times import parse_time
from tallyhouse.schemas import PAYMENT_SCHEMA
from tallyhouse.sources.channels import open_record_channel, open_topic
from tallyhouse.streaming.job import Job, RunConfig
from tallyhouse.streaming.relay import start_consumer, start_relay
from tests.odd_shop import DAY, BASE_TIME_MS, fact, view

PAYMENT_TABLE = "dwd_payment_info"


def test_final_run_rejects_trigger_interval():
    with pytest.raises(ValueError, match="final run"):
        RunConfig("checkpoint", interval=timedelta(seconds=1), final=True)


def test_query_failure_stops_all_queries_in_job(spark, stage):
    def failing_sink(batch_df, batch):
        raise OSError("sink unreachable")

    job = Job(spark, "fragile", stage.run(interval=timedelta(milliseconds=100)))
    job.write(
        "idle", job.read(stage.source("dwd_order_info"), PAYMENT_SCHEMA), failing_sink
    )
    job.write(
        "failing", job.read(stage.source(PAYMENT_TABLE), PAYMENT_SCHEMA), failing_sink
    )
    stage.deliver(PAYMENT_TABLE, [fact(1, 1, BASE_TIME_MS)])
    with pytest.raises(StreamingQueryException, match="sink unreachable"):
        job.await_termination()
    assert not any(query.isActive for query in job.queries)


def test_consumer_groups_track_offsets_independently(spark, stage):
    def consume(group: str) -> list[tuple]:
        target = open_record_channel(stage.output, group)
        job = start_consumer(
            spark, stage.output, "paid", target, PAYMENT_SCHEMA, stage.run(), group
        )
        job.await_termination()
        return stage.written(group, "id long, n_fields int")

    for seq in (1, 2):
        stage.deliver(PAYMENT_TABLE, [fact(seq, seq, BASE_TIME_MS)])
        topic = open_topic(stage.output, "paid")
        start_relay(
            spark, stage.source(PAYMENT_TABLE), topic, PAYMENT_SCHEMA, stage.run()
        ).await_termination()
        assert len(consume("eager")) == seq
    assert consume("tardy") == consume("eager") == [(1, 3), (2, 3)]


def test_dedup_state_expires_by_event_time_without_dropping_late_rows(spark, stage):
    def run_job(*payments: dict) -> list[int]:
        stage.deliver(PAYMENT_TABLE, list(payments))
        job = Job(spark, "first", stage.run())
        payments_df = job.read(stage.source(PAYMENT_TABLE), PAYMENT_SCHEMA)
        event_time_ms = parse_time(col("create_time"))
        state_ttl = timedelta(milliseconds=200)
        job.write_once(
            "rows",
            payments_df,
            ["id"],
            event_time_ms,
            state_ttl,
            job.sink(stage.output, "first"),
        )
        job.await_termination()
        return [seq for (seq,) in stage.written("first", "seq long")]

    assert run_job(
        fact(2, 1, BASE_TIME_MS), fact(1, 1, BASE_TIME_MS), {"seq": 3, "id": 2}
    ) == [1, 3]
    assert run_job(fact(4, 1, BASE_TIME_MS), fact(5, 3, BASE_TIME_MS + DAY)) == [
        1,
        3,
        5,
    ]
    expired_key_row = fact(6, 1, BASE_TIME_MS)
    late_new_key_row = fact(7, 4, BASE_TIME_MS - DAY)
    null_time_row = {"seq": 8, "id": 2}
    assert run_job(
        expired_key_row, late_new_key_row, null_time_row, fact(9, 3, BASE_TIME_MS + DAY)
    ) == [1, 3, 5, 6, 7]


def test_cli_runs_streaming_job_and_prints_tapped_output(spark, stage, capsys):
    stage.deliver(
        "dwd_page_log",
        [view(1, BASE_TIME_MS), view(2, BASE_TIME_MS + 5000, entry=False)],
    )
    path_args = ["--source", stage.source("dwd_page_log"), "--output", stage.output]
    options = [
        "--window",
        "5s",
        "--allowed-delay",
        "unlimited",
        "--final",
        "--tap",
        "seen",
    ]
    cli.main(
        [
            "stream",
            "bounces",
            *path_args,
            *options,
            "--checkpoint",
            stage.run().checkpoint,
        ]
    )
    assert stage.written("dwm_user_jump_detail", "seq long, reason string") == [
        (1, "timeout")
    ]
    assert 'seen dwm_user_jump_detail> {"seq":1,' in capsys.readouterr().out


def test_cli_runs_batch_query(spark, stage, odd_dir):
    cli.main(
        [
            "compute",
            "route_rules_latest",
            "--data-dir",
            odd_dir,
            "--output",
            stage.output,
        ]
    )
    assert spark.read.parquet(stage.output).count() == 10


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    for mode, names in (
        ("stream", catalog.discover_streaming_jobs()),
        ("compute", catalog.discover_batch_queries()),
    ):
        for name in names:
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([mode, name, "--help"])
            assert f"tallyhouse {mode} {name}" in capsys.readouterr().out
