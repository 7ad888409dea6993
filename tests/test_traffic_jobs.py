from __future__ import annotations

import time
from datetime import timedelta

import pytest

from tallyhouse.sources.channels import open_record_channel
from tallyhouse.streaming.traffic import sessions
from tallyhouse.streaming.traffic.resends import start_page_dedup
from tests.odd_shop import HOUR, MINUTE, BASE_TIME_MS, ms_to_datetime, view

PAGE_LOG_TABLE = "dwd_page_log"


@pytest.fixture
def run(spark, stage):
    """Return a helper that publishes page views and runs a job until all input is processed."""

    def publish_and_run(start_job, rows=(), final=False, batch_size=None, **options):
        if rows:
            stage.deliver(PAGE_LOG_TABLE, rows)
        settings = stage.run(final=final, batch_size=batch_size)
        job = start_job(
            spark, stage.source(PAGE_LOG_TABLE), stage.output, settings, **options
        )
        return job.await_termination()

    return publish_and_run


def test_removes_duplicates_across_restarts(stage, run):
    run(
        start_page_dedup,
        [
            view(2, BASE_TIME_MS),
            view(1, BASE_TIME_MS),
            view(3, BASE_TIME_MS, keyword=""),
        ],
    )
    run(start_page_dedup, [view(4, BASE_TIME_MS), view(5, BASE_TIME_MS, dwell_ms=1)])
    assert stage.written("dwd_page_log_clean", "seq long") == [(1,), (3,), (5,)]


def test_allowed_delay_boundary_is_inclusive(stage, run):
    delay = timedelta(seconds=2)
    run(start_page_dedup, [view(1, BASE_TIME_MS)], allowed_delay=delay)
    run(
        start_page_dedup,
        [view(2, BASE_TIME_MS - 2000), view(3, BASE_TIME_MS - 2001)],
        allowed_delay=delay,
    )
    assert stage.written("dwd_page_log_clean", "seq long") == [(1,), (2,)]


def test_late_view_merges_two_sessions(stage, run):
    delay = timedelta(hours=2)
    run(
        sessions.start_device_sessions,
        [view(1, BASE_TIME_MS), view(2, BASE_TIME_MS + HOUR)],
        allowed_delay=delay,
    )
    second_batch = [
        view(3, BASE_TIME_MS + 30 * MINUTE, entry=False),
        view(4, BASE_TIME_MS + 4 * HOUR),
    ]
    run(sessions.start_device_sessions, second_batch, allowed_delay=delay)
    session_rows = stage.written(
        sessions.SESSIONS_TABLE, "start_ts long, end_ts long, n_views long"
    )
    assert session_rows == [(BASE_TIME_MS, BASE_TIME_MS + HOUR, 3)]
