from __future__ import annotations

import json
from datetime import date

from tallyhouse.sources.channels import open_topic
from tallyhouse.statements import load_statement
from tallyhouse.streaming.logs.archive import read_archive, start_log_archive
from tallyhouse.streaming.logs.split import read_log_topics, start_log_split
from tests import odd_shop
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.odd_shop import DAY, BASE_TIME_MS, make_log_row

LOG_TABLE = "ods_base_log"


def page(seq: int, mid: str, is_new="1", ts=BASE_TIME_MS, **extra_fields) -> dict:
    record = {
        "common": {"mid": mid, "is_new": is_new},
        "page": {"page_id": "home"},
        "ts": ts,
    }
    return make_log_row(seq, {**record, **extra_fields})


def test_archive_and_topic_writes_are_exactly_once_after_failure(spark, stage):
    archive_path = f"{stage.output}/archive"

    def run_job() -> None:
        job = start_log_archive(
            spark, stage.source(LOG_TABLE), archive_path, stage.output, stage.run()
        )
        job.await_termination()

    # The malformed lines are synthetic test data.
    stage.deliver(
        LOG_TABLE,
        [make_log_row(1, " {bad "), make_log_row(2, ""), make_log_row(3, None)],
    )
    run_job()
    stage.fail_before_commit()
    stage.deliver(LOG_TABLE, [make_log_row(4, "\ufeff{bad\r", BASE_TIME_MS + DAY)])
    run_job()
    first_day = date(2024, 3, 10)
    second_day = date(2024, 3, 11)
    expected_archive = [
        (first_day, ""),
        (first_day, " {bad "),
        (second_day, "\ufeff{bad\r"),
    ]
    assert collect_sorted_rows(read_archive(spark, archive_path)) == expected_archive

    topic = open_topic(stage.output, LOG_TABLE)
    start_log_split(spark, topic, stage.output, stage.run()).await_termination()
    expected_malformed = [(1, " {bad "), (2, ""), (4, "\ufeff{bad\r")]
    assert stage.written("dirty_log", "seq long, value string") == expected_malformed


def test_new_visitor_state_survives_restarts_and_batch_replays(spark, stage):
    def run_job() -> str:
        start_log_split(
            spark, stage.source(LOG_TABLE), stage.output, stage.run()
        ).await_termination()
        return "".join(
            flag for _, flag in stage.written("dwd_page_log", "seq long, is_new string")
        )

    stage.deliver(LOG_TABLE, [page(2, "a"), page(1, "a", 1), page(3, "b", "0")])
    assert run_job() == "100"
    stage.deliver(LOG_TABLE, [page(4, "a"), page(5, "b"), page(6, "b")])
    assert run_job() == "100010"
    stage.fail_before_commit()
    stage.deliver(LOG_TABLE, [page(7, "b"), page(8, "c")])
    assert run_job() == "10001001"


def test_log_split_is_independent_of_batch_size(spark, stage, odd_dir):
    stage.deliver_in_parts(LOG_TABLE, odd_shop.make_log_rows(), 3)
    job = start_log_split(
        spark, stage.source(LOG_TABLE), stage.output, stage.run(batch_size=1)
    )
    job.await_termination()
    assert_matches_sql(
        read_log_topics(spark, stage.output), odd_dir, load_statement("log_split")
    )
