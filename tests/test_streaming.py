"""Test streaming jobs with late, duplicate and replayed input."""

import random
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from airledger.schemas import PROVINCES, READINGS, RESPONSES, RUN_LOG
from airledger.sinks.warehouse import Warehouse
from airledger.sources.service import RemoteService
from airledger.sources.transport import HttpTransport
from airledger.streaming.alerts import ALERTS, PollutionAlerts
from airledger.streaming.episodes import PollutionEpisodes
from airledger.streaming.monitoring import OverdueRunMonitor, ServiceHealthMonitor
from airledger.streaming.polling import LivePollSource, Poller, replay_recorded_polls
from airledger.streaming.queries import poll_live_service
from tests.support.metrics import rows_read_by_stage
from tests.support.service import ACCESS_KEY, SERVICE_URL, flaky_service
from tests.support.tables import (
    parse_timestamp,
    body,
    make_feed_record,
    element,
    epoch,
    make_df,
    make_response,
    collect_sorted_tuples,
)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that appends rows to the landing directory and runs a job.

    With ``crash``, the job first fails after writing its tables, so Spark replays the micro-batch.
    """

    def run_job(job, *rows, crash=False):
        landing_dir = str(tmp_path / "landing")
        make_df(spark, job.source, rows).write.mode("append").parquet(landing_dir)
        if crash:

            def apply_then_fail(batch_df):
                type(job).apply(job, batch_df)
                raise OSError("Power cut")

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="Power cut"
            ):
                patch.setattr(job, "apply", apply_then_fail)
                job.catch_up(landing_dir)
        job.catch_up(landing_dir)
        return job.result()

    return run_job


@pytest.mark.parametrize(
    "job_type", [PollutionAlerts, PollutionEpisodes, OverdueRunMonitor]
)
def test_single_record_batch_does_not_scan_unrelated_history(spark, job_type):
    def make_record(record_id, timestamp):
        if job_type is OverdueRunMonitor:
            return ("job", record_id, str(timestamp), "start")
        return make_feed_record(
            record_id, record_id % 40, str(timestamp), aqi=5, pm2_5=90.0
        )

    job = job_type(Warehouse.scratch(spark))
    history_hours = range(1, 3001)
    history_df = make_df(
        spark,
        job.source,
        [
            make_record(hour, parse_timestamp("2023-01-01") + timedelta(hours=hour))
            for hour in history_hours
        ],
    )
    job.apply(job.transform(history_df))
    for timestamp in ("2022-10-15", "2023-10-15"):
        batch_df = job.transform(
            make_df(spark, job.source, [make_record(0, parse_timestamp(timestamp))])
        )
        assert sum(rows_read_by_stage(spark, partial(job.apply, batch_df))) < 100


def test_alert_is_raised_updated_and_retracted(warehouse, deliver):
    job = PollutionAlerts(warehouse)
    window_starts = [parse_timestamp("2022-12-31 18:00"), parse_timestamp("2023-01-01")]
    exceedance_records = [
        make_feed_record(hour, 1, f"2023-01-01 {hour:02d}:00", pm2_5=30.0)
        for hour in range(18)
    ]

    assert collect_sorted_tuples(
        deliver(job, *exceedance_records), "window_start", "avg_pm2_5"
    ) == [(start, 30.0) for start in window_starts]
    assert collect_sorted_tuples(
        deliver(job, make_feed_record(20, 1, "2023-01-01", pm2_5=48.0)), "avg_pm2_5"
    ) == [(31.0,), (31.0,)]
    assert deliver(
        job, make_feed_record(21, 1, "2023-01-01", pm2_5=-9999.0), crash=True
    ).isEmpty()
    assert collect_sorted_tuples(
        warehouse.table(ALERTS).read(), "window_start", "standing"
    ) == [(start, False) for start in window_starts]


def test_late_record_merges_two_episodes(warehouse, deliver):
    job = PollutionEpisodes(warehouse)
    times = [
        "2022-12-31 20:00",
        "2022-12-31 22:00",
        "2023-01-01 01:00",
        "2023-01-01 04:00",
    ]
    assert (
        deliver(
            job,
            *(
                make_feed_record(record_id, 1, time, aqi=4)
                for record_id, time in enumerate(times)
            ),
        ).count()
        == 3
    )

    episodes_df = deliver(
        job,
        make_feed_record(8, 1, "2023-01-01 00:00", aqi=5),
        make_feed_record(9, 1, times[2], aqi=4),
        crash=True,
    )
    assert collect_sorted_tuples(episodes_df) == [
        (1, parse_timestamp(times[0]), parse_timestamp(times[2]), 4, 5),
        (1, parse_timestamp(times[3]), parse_timestamp(times[3]), 1, 4),
    ]


def test_responses_are_deduplicated_across_batches(warehouse, deliver):
    job = ServiceHealthMonitor(warehouse)
    ok_response = make_response(1, body(element("2023-01-01"), {}), "2024-06-01 08:10")
    deliver(job, ok_response)
    health_df = deliver(
        job,
        ok_response,
        make_response(2, None, "2024-06-01 08:59", status_code=None),
        crash=True,
    )
    assert collect_sorted_tuples(health_df) == [
        (parse_timestamp("2024-06-01 08:00"), "history", 2, 1, 0, 1, 0, 2)
    ]


def test_run_start_and_end_events_match_in_any_arrival_order(warehouse, deliver):
    job = OverdueRunMonitor(warehouse)
    start = "2020-01-01 10:00:00"
    deadline = "2020-01-01 10:30:00"
    runs_df = deliver(job, ("a", 1, start, "start"), ("b", 1, deadline, "fail"))
    assert collect_sorted_tuples(runs_df, "job_name", "outcome") == [("a", "overdue")]

    runs_df = deliver(
        job, ("a", 1, deadline, "success"), ("b", 1, start, "start"), crash=True
    )
    assert collect_sorted_tuples(runs_df, "job_name", "outcome") == [
        ("a", "success"),
        ("b", "fail"),
    ]


def make_live_poller(spark, warehouse, open_url, **options):
    warehouse.table(PROVINCES).insert(
        make_df(spark, PROVINCES, [(1, "Alpha", 10.0, 100.0)])
    )
    service = RemoteService(
        HttpTransport(SERVICE_URL, 1, 1e6, open_url=open_url), ACCESS_KEY
    )
    return Poller(
        warehouse,
        LivePollSource(service, warehouse.rejects),
        look_back_seconds=7_200,
        **options,
    )


def test_truncated_response_is_quarantined_and_retried(spark, warehouse, tmp_path):
    # Both requests in the first run get six truncated responses each; one request in the second run gets one.
    (tmp_path / "faults").write_text("13")
    poller = make_live_poller(
        spark, warehouse, partial(flaky_service, tmp_path / "faults")
    )
    poll = partial(
        poller.catch_up,
        since=epoch("2024-06-01 01:00"),
        until=epoch("2024-06-01 01:30"),
    )
    with pytest.raises(StreamingQueryException, match="malformed answers"):
        poll()
    poll()

    assert collect_sorted_tuples(warehouse.table(READINGS).read(), "date_time") == [
        (parse_timestamp("2024-06-01"),),
        (parse_timestamp("2024-06-03 12:00"),),
    ]
    assert collect_sorted_tuples(
        warehouse.rejects.read("responses").groupBy("reason").count()
    ) == [("malformed", 13)]
    end_events_df = warehouse.table(RUN_LOG).read().filter("status <> 'start'")
    assert collect_sorted_tuples(end_events_df, "run_id", "status") == [
        (1, "fail"),
        (2, "success"),
    ]


def test_recorded_polling_applies_corrections_within_lookback_window(
    spark, data_folder
):
    data_dir = data_folder(
        province=[(7, "Alpha", 10.0, 100.0)],
        live_responses=[
            make_response(
                1,
                body(element("2024-05-01", co=1), element("2020-01-01", co=1)),
                "2024-05-01 06:00",
            ),
            make_response(
                2, body(element("2024-05-07", co=1)), "2024-05-07", endpoint="current"
            ),
            make_response(
                3,
                body(element("2024-05-01", co=2), element("2024-05-07", co=2)),
                "2024-05-08 00:30",
            ),
            make_response(4, body(element("2024-05-07", co=3)), "2024-05-08 00:30:01"),
        ],
    )
    readings = collect_sorted_tuples(
        poll_live_service(spark, data_dir), "province_id", "date_time", "co"
    )
    assert readings == [
        (7, parse_timestamp("2024-05-01"), 1.0),
        (7, parse_timestamp("2024-05-07"), 2.0),
    ]


@pytest.mark.parametrize("batches", [1, 4])
def test_replay_matches_half_hourly_polling_for_any_batch_count(
    spark, warehouse, batches
):
    rng = random.Random(2)
    start = epoch("2024-06-01")
    records = []
    for response_id in range(500):
        fetched_at, endpoint = start + rng.randrange(0, 3 * 86_400, 600), rng.choice(
            ["history", "current"]
        )
        hour = fetched_at - fetched_at % 3600 + 3600 * rng.randint(-28, 2)
        records.append(
            (
                fetched_at,
                response_id,
                endpoint,
                hour if endpoint == "history" else fetched_at - 600,
            )
        )

    polled_records = set()
    for poll_time in range(start, max(records)[0] + 1800, 1800):
        available = sorted(record for record in records if record[0] <= poll_time)
        history = {
            r[3]: r
            for r in available
            if r[2] == "history" and poll_time - 1800 - 86_400 <= r[3] <= poll_time
        }
        polled_records.update(
            history.values(),
            [record for record in available if record[2] == "current"][-1:],
        )

    responses = [
        make_response(
            response_id,
            body({"dt": dt, "main": {"aqi": response_id}}),
            endpoint=endpoint_name,
            fetched_at=fetched_at * 1_000_000,
        )
        for fetched_at, response_id, endpoint_name, dt in records
    ]
    warehouse.table(PROVINCES).insert(
        make_df(spark, PROVINCES, [(1, "Alpha", 10.0, 100.0)])
    )
    replay_recorded_polls(
        warehouse, make_df(spark, RESPONSES, responses), batches=batches
    )
    latest_by_time = {
        dt: (response_id,) for _, response_id, _, dt in sorted(polled_records)
    }
    assert collect_sorted_tuples(
        warehouse.table(READINGS).read(), "air_quality_index"
    ) == sorted(latest_by_time.values())
