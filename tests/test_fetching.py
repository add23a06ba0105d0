"""Tests for planning and sending API requests. No test opens a network connection."""

import time
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from airledger.plans.fetching import FetchWindow, fetch_records, select_locations
from airledger.plans.queries import fetch_history, plan_fetch_requests
from airledger.schemas import PROVINCES
from airledger.sources.service import RemoteService, ServiceError
from airledger.sources.transport import (
    HttpChannel,
    HttpTransport,
    send_requests,
    send_with_retries,
)
from tests.support.service import (
    ACCESS_KEY,
    SERVICE_URL,
    ScriptedService,
    daily_service,
)
from tests.support.tables import epoch, make_df, collect_sorted_tuples

NOON = datetime(2024, 6, 3, 12, tzinfo=UTC)
REQUEST = {
    "endpoint": "history",
    "lat": 1.5,
    "long": 2.5,
    "start_epoch": 10,
    "end_epoch": 20,
}
PROVINCE_ROWS = [(1, "Alpha", 10.0, 100.0), (2, "Beta", 11.0, 100.0)]
TRANSPORT = HttpTransport(
    SERVICE_URL,
    max_concurrent_requests=2,
    max_requests_per_second=1e6,
    open_url=daily_service,
)


@pytest.fixture
def pauses(monkeypatch):
    delays = []
    monkeypatch.setattr(
        time, "sleep", lambda seconds: seconds and delays.append(seconds)
    )
    return delays


def test_window_with_past_end_date_ends_at_local_midnight():
    window = FetchWindow.between(
        "01/02/2024", "02/06/2024", "%d/%m/%Y", "Asia/Bangkok", NOON
    )
    assert window == FetchWindow(
        epoch("2024-01-31 17:00"), epoch("2024-06-01 17:00"), with_current=False
    )


def test_window_ending_today_ends_now_and_includes_current_reading():
    window = FetchWindow.between("2024-06-01", "2024-06-03", now=NOON)
    assert window == FetchWindow(
        epoch("2024-06-01"), epoch("2024-06-03 12:00"), with_current=True
    )


@pytest.mark.parametrize(
    "end_date", ["2024-06-04", "2022-12-31", "2024-02-30", "3 June"]
)
def test_invalid_end_dates_are_rejected(end_date):
    with pytest.raises(ValueError):
        FetchWindow.between("2023-01-01", end_date, now=NOON)


def test_plan_splits_date_range_for_selected_provinces(spark, data_folder):
    plan = plan_fetch_requests(
        spark,
        data_folder(province=PROVINCE_ROWS),
        "2023-01-01",
        "2023-03-02",
        province_ids=[2],
    )
    assert collect_sorted_tuples(plan) == [
        (2, 0, 11.0, 100.0, epoch("2023-01-01"), epoch("2023-01-31")),
        (2, 1, 11.0, 100.0, epoch("2023-01-31"), epoch("2023-03-02")),
    ]


@pytest.mark.parametrize(
    ("statuses", "waits"),
    [
        ([200], []),
        ([401], []),
        ([503, None, 200], [1, 2]),
        ([502, 503, 504, None, 502, 504], [1, 2, 4, 8, 16]),
    ],
)
def test_retries_use_exponential_backoff_and_redact_access_key(pauses, statuses, waits):
    service = ScriptedService(statuses)
    attempts, response = send_with_retries(
        HttpChannel(SERVICE_URL, 0, 1, service), REQUEST, ACCESS_KEY
    )

    assert (attempts, response.status_code, pauses) == (
        len(statuses),
        statuses[-1],
        waits,
    )
    assert "made-up" not in response.body
    assert set(service.urls) == {
        f"{SERVICE_URL}/history?lat=1.5&lon=2.5&start=10&end=20&appid=made-up%2Fkey"
    }


def test_requests_require_access_key_and_https(spark):
    with pytest.raises(ValueError, match="access key"):
        send_requests(spark.range(1).toDF("request_id"), TRANSPORT, None)
    with pytest.raises(ValueError, match="https"):
        HttpTransport("http://service.invalid")


def test_history_is_tagged_with_province_and_deduplicated_across_slices(
    spark, data_folder
):
    records = fetch_history(
        spark, data_folder(province=PROVINCE_ROWS), RemoteService(TRANSPORT, ACCESS_KEY)
    )

    midnight_epochs = range(epoch("2023-01-01"), epoch("2024-06-03") + 1, 86_400)
    assert collect_sorted_tuples(records, "province_id", "dt", "pm2_5") == [
        (province_id, dt, lat)
        for province_id, _, lat, _ in PROVINCE_ROWS
        for dt in midnight_epochs
    ]


def test_auth_error_fails_fetch_without_leaking_access_key(spark):
    # This is a dummy access key, not a real credential.
    service = RemoteService(TRANSPORT, "wrong-key")
    with pytest.raises(ServiceError, match="401") as exc_info:
        fetch_records(
            service,
            select_locations(make_df(spark, PROVINCES, PROVINCE_ROWS)),
            FetchWindow(0, 10),
        )
    assert "wrong-key" not in f"{exc_info.value} {service}"
