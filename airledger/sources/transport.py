"""Transports that send requests to the readings service from Spark tasks, with retries."""

import http.client
import math
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any, NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.operators.latest import keep_first
from airledger.sources.responses import OK_STATUS, RETRY_STATUSES
from airledger.workspace import register_module_by_value

register_module_by_value(__name__)

# The service's retry policy: five retries with exponential backoff of 1, 2, 4, 8 and 16 times the factor, in seconds.
MAX_RETRIES = 5
BACKOFF_FACTOR = 1.0
MAX_ATTEMPTS = MAX_RETRIES + 1

_LAST_ATTEMPT_SCHEMA = (
    "attempt int, fetched_at timestamp_ntz, status_code int, body string"
)
# A response can be several megabytes, so limit how many a task holds in memory.
_RESPONSES_PER_BATCH = 64

Request = dict[str, Any]


class Response(NamedTuple):
    """The result of one attempt. A connection failure has no status code."""

    status_code: int | None = None
    body: str | None = None


@dataclass(frozen=True)
class RequestLimits:
    """Cluster-wide limits on concurrent requests and requests per second."""

    concurrent: int = 8
    per_second: float = math.inf

    @property
    def seconds_apart(self) -> float:
        """The minimum interval between consecutive requests from one task."""
        return self.concurrent / self.per_second

    def deal(self, requests_df: DataFrame) -> DataFrame:
        """Repartition the requests so that the task count equals the concurrency limit."""
        return requests_df.repartition(self.concurrent, "request_id")

    def release(self, requests_df: DataFrame) -> DataFrame:
        """Apply the concurrency and rate limits, for a service that has no channel to throttle its requests."""
        partitioned_df = self.deal(requests_df)
        return (
            partitioned_df.mapInArrow(
                partial(_throttle_batches, self.seconds_apart), partitioned_df.schema
            )
            if self.seconds_apart
            else partitioned_df
        )


def _throttle_batches(
    seconds_apart: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Delay each batch by ``seconds_apart`` per row. Time elapsed since the last batch reduces only the next delay."""
    last_emitted_at = time.monotonic()
    for batch in batches:
        time.sleep(
            max(
                0.0, last_emitted_at + seconds_apart * batch.num_rows - time.monotonic()
            )
        )
        last_emitted_at = time.monotonic()
        yield batch


class Channel(Protocol):
    """The part of a transport that runs inside a task. Each task gets its own copy."""

    def send(self, request: Request, attempt: int, access_key: str) -> Response:
        """Send the request once."""

    def wait(self, seconds: float) -> None:
        """Back off before a retry."""


class Transport(Protocol):
    """Interface for sending requests to the live service or a substitute."""

    def dispatch(self, requests_df: DataFrame) -> tuple[DataFrame, Channel]:
        """Partition the requests across tasks and return them with the channel each task uses to send them."""


def send_requests(
    requests_df: DataFrame, transport: Transport, access_key: str | None
) -> DataFrame:
    """Send each request until it gets a non-retryable status or runs out of retries; add the last attempt to its row.

    Evaluating the result sends the requests, so materialize it before using it more than once.
    """
    if not access_key:
        raise ValueError("An access key for the readings service is required")
    schema = StructType(
        requests_df.schema.fields + StructType.fromDDL(_LAST_ATTEMPT_SCHEMA).fields
    )
    partitioned_df, channel = transport.dispatch(requests_df)
    return partitioned_df.mapInArrow(
        partial(_send_batches, channel, access_key, to_arrow_schema(schema)), schema
    )


def send_with_retries(
    channel: Channel, request: Request, access_key: str
) -> tuple[int, Response]:
    """Send a request, retrying with exponential backoff, and return the attempt count and the last response."""
    for attempt in range(1, MAX_ATTEMPTS):
        response = channel.send(request, attempt, access_key)
        if (
            response.status_code is not None
            and response.status_code not in RETRY_STATUSES
        ):
            return attempt, response
        channel.wait(BACKOFF_FACTOR * 2 ** (attempt - 1))
    return MAX_ATTEMPTS, channel.send(request, MAX_ATTEMPTS, access_key)


def _send_batches(
    channel: Channel,
    access_key: str,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
            requests = batch.slice(offset, _RESPONSES_PER_BATCH).to_pylist()
            for request in requests:
                attempt, response = send_with_retries(channel, request, access_key)
                request.update(
                    response._asdict(),
                    attempt=attempt,
                    fetched_at=datetime.now(UTC).replace(tzinfo=None),
                )
            yield pa.RecordBatch.from_pylist(requests, schema)


@dataclass
class HttpChannel:
    """A channel that sends HTTP requests sequentially, at most once every ``seconds_apart`` seconds."""

    base_url: str
    seconds_apart: float
    timeout_seconds: float
    open_url: Callable = urllib.request.urlopen
    next_slot: float = float("-inf")

    def send(self, request: Request, attempt: int, access_key: str) -> Response:
        """Send the request once. Connection error messages are discarded, as they can leak the key in the URL."""
        self.wait(max(0.0, self.next_slot - time.monotonic()))
        self.next_slot = time.monotonic() + self.seconds_apart
        try:
            status, body = self._get(self._url(request, access_key))
        except (OSError, http.client.HTTPException):
            return Response()
        if status != OK_STATUS:
            body = body.replace(access_key, "***").replace(
                urllib.parse.quote_plus(access_key), "***"
            )
        return Response(status, body)

    def wait(self, seconds: float) -> None:
        """Sleep for the given number of seconds."""
        time.sleep(seconds)

    def _url(self, request: Request, access_key: str) -> str:
        path = ""
        query = {"lat": request["lat"], "lon": request["long"]}
        if request["endpoint"] == "history":
            path = "/history"
            query.update(start=request["start_epoch"], end=request["end_epoch"])
        return f"{self.base_url.rstrip('/')}{path}?{urllib.parse.urlencode(query | {'appid': access_key})}"

    def _get(self, url: str) -> tuple[int, str]:
        try:
            response = self.open_url(url, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", "replace")


@dataclass(frozen=True)
class HttpTransport:
    """A transport for the live service. Concurrency and rate limits are split across tasks, so are cluster-wide."""

    base_url: str
    max_concurrent_requests: int = 8
    max_requests_per_second: float = 10.0
    timeout_seconds: float = 30.0
    open_url: Callable = urllib.request.urlopen

    def __post_init__(self) -> None:
        if urllib.parse.urlparse(self.base_url).scheme != "https":
            raise ValueError(
                "The service's address must use https, because requests carry the access key"
            )

    def dispatch(self, requests_df: DataFrame) -> tuple[DataFrame, Channel]:
        """Repartition into one task per allowed concurrent request, each with an equal share of the rate limit."""
        limits = RequestLimits(
            self.max_concurrent_requests, self.max_requests_per_second
        )
        channel = HttpChannel(
            self.base_url, limits.seconds_apart, self.timeout_seconds, self.open_url
        )
        return limits.deal(requests_df), channel


class RecordedChannel:
    """A channel that replays the recorded attempts joined to each request."""

    def send(self, request: Request, attempt: int, access_key: str) -> Response:
        """Return the recorded response for this attempt, or a connection failure if there is none."""
        for recorded in request["recorded_tries"] or ():
            if recorded["attempt"] == attempt:
                return Response(recorded["status_code"], recorded["body"])
        return Response()

    def wait(self, seconds: float) -> None:
        """Do nothing, since replayed responses need no backoff."""


@dataclass(frozen=True)
class RecordedTransport:
    """A transport that replays recorded responses, matched by ``request_id`` and attempt."""

    responses: DataFrame

    def dispatch(self, requests_df: DataFrame) -> tuple[DataFrame, Channel]:
        """Join each request with its recorded attempts, up to :data:`MAX_ATTEMPTS`."""
        replayable_df = self.responses.where(F.col("attempt").between(1, MAX_ATTEMPTS))
        attempts_df = (
            keep_first(replayable_df, ["request_id", "attempt"], ["response_id"])
            .groupBy("request_id")
            .agg(
                F.collect_list(F.struct("attempt", "status_code", "body")).alias(
                    "recorded_tries"
                )
            )
        )
        return requests_df.join(attempts_df, "request_id", "left"), RecordedChannel()
