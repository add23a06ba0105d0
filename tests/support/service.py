"""Fake URL openers that simulate the readings API, for testing HTTP code without network access."""

import io
import json
import urllib.error
from collections.abc import Iterable
from pathlib import Path
from urllib.parse import parse_qsl, urlparse

from airledger.workspace import register_module_by_value

register_module_by_value(__name__)

SERVICE_URL = "https://service.invalid/air"
# Dummy credential for tests.
ACCESS_KEY = "made-up/key"


class FakeHttpResponse(io.BytesIO):
    """An in-memory HTTP 200 response."""

    status = 200


def daily_service(url: str, timeout: float) -> FakeHttpResponse:
    """Return a history of midnight readings or a current reading at 2024-06-03 12:00 UTC, with latitude as pm2_5."""
    query = dict(parse_qsl(urlparse(url).query))
    if query["appid"] != ACCESS_KEY:
        raise make_http_error(url, 401)
    if urlparse(url).path.endswith("/history"):
        times = range(
            -(-int(query["start"]) // 86_400) * 86_400, int(query["end"]) + 1, 86_400
        )
    else:
        times = [1_717_416_000]
    elements = [
        {"dt": time, "main": {"aqi": 2}, "components": {"pm2_5": float(query["lat"])}}
        for time in times
    ]
    return FakeHttpResponse(json.dumps({"list": elements}).encode())


def flaky_service(faults: Path, url: str, timeout: float) -> FakeHttpResponse:
    """Wrap :func:`daily_service`, truncating responses until the counter in the ``faults`` file reaches zero."""
    response = daily_service(url, timeout)
    remaining_faults = int(faults.read_text())
    faults.write_text(str(remaining_faults - 1))
    return FakeHttpResponse(response.read()[:-5]) if remaining_faults > 0 else response


def make_http_error(url: str, status: int) -> urllib.error.HTTPError:
    """Build an HTTP error whose body echoes the full URL, including the access key."""
    return urllib.error.HTTPError(
        url, status, "refused", None, io.BytesIO(f"Cannot serve {url}".encode())
    )


class ScriptedService:
    """Fake service that responds with the given status codes in order; ``None`` simulates a connection failure."""

    def __init__(self, statuses: Iterable[int | None]) -> None:
        self.statuses = iter(statuses)
        self.urls: list[str] = []

    def __call__(self, url: str, timeout: float) -> FakeHttpResponse:
        self.urls.append(url)
        status = next(self.statuses)
        if status is None:
            raise urllib.error.URLError(f"No route to {url}")
        if status != 200:
            raise make_http_error(url, status)
        return FakeHttpResponse(b'{"list": []}')
