"""Test that polling waits only as long as the rate limit requires and keeps requests distributed across the cluster."""

from types import SimpleNamespace

import pyarrow as pa

from airledger.plans.fetching import PollSchedule, select_locations
from airledger.schemas import PROVINCES, RESPONSES
from airledger.sinks.rejects import RejectStore
from airledger.sources import transport
from airledger.streaming.polling import RecordedPollSource
from tests.support.tables import (
    body,
    element,
    epoch,
    make_df,
    make_response,
    collect_sorted_tuples,
)


def test_throttle_deducts_processing_time_without_allowing_bursts(monkeypatch):
    durations, release_times = [], []
    monkeypatch.setattr(
        transport,
        "time",
        SimpleNamespace(monotonic=lambda: sum(durations), sleep=durations.append),
    )
    batches = transport._throttle_batches(
        1.0, [pa.record_batch({"request_id": list(range(10))})] * 4
    )
    for _, processing_seconds in zip(batches, (4, 35, 0, 0), strict=True):
        release_times.append(sum(durations))
        durations.append(processing_seconds)
    assert release_times == [10, 20, 55, 65]


def test_recorded_poll_requests_are_not_broadcast(spark, capsys):
    locations_df = select_locations(
        make_df(spark, PROVINCES, [(1, "Alpha", 10.0, 100.0)])
    )
    responses_df = make_df(
        spark,
        RESPONSES,
        [make_response(1, body(element("2024-06-01", co=3)), "2024-06-01 00:10")],
    )
    source = RecordedPollSource.of(
        responses_df, locations_df, 1_800, RejectStore.scratch(spark)
    )
    readings_df = source.readings(
        locations_df,
        PollSchedule(epoch("2024-06-01"), epoch("2024-06-02"), 1_800, 3_600),
    )
    readings_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert collect_sorted_tuples(readings_df, "asked_at", "co") == [
        (epoch("2024-06-01 00:30"), 3.0)
    ]
