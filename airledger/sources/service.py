"""Clients for the readings service that map a DataFrame of requests to a DataFrame of records."""

from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.times import SECONDS_PER_DAY, floor_div
from airledger.operators.latest import keep_last
from airledger.schemas import POLLUTANTS, RESPONSES, ROW_VERSION
from airledger.settings import SLICE_DAYS
from airledger.sinks.rejects import RejectStore
from airledger.sources.responses import (
    OK_STATUS,
    parse_bodies,
    explode_response_records,
)
from airledger.sources.transport import (
    MAX_ATTEMPTS,
    RequestLimits,
    Transport,
    send_requests,
)
from airledger.workspace import checkpoint, spread

RECORD_COLUMNS = (
    "province_id",
    "endpoint",
    "dt",
    "aqi",
    *POLLUTANTS,
    "fetched_at",
    ROW_VERSION,
)


class ServiceError(RuntimeError):
    """The service rejected a request or remained unreachable after retries."""


class ReadingsService(Protocol):
    """Interface for fetching a location's ``history`` over a time range or its ``current`` reading."""

    def records(self, requests_df: DataFrame) -> DataFrame:
        """Return the response records with :data:`RECORD_COLUMNS`, each tagged with its request's province."""


@dataclass(frozen=True)
class RemoteService:
    """A client that calls the service through a transport, which also limits request concurrency."""

    transport: Transport
    access_key: str | None = field(repr=False)

    def responses(
        self, requests_df: DataFrame, rejects: RejectStore | None = None
    ) -> DataFrame:
        """Send the requests and return one valid, checkpointed response for each.

        Malformed responses are written to ``rejects`` and retried. Raises :class:`ServiceError` if a request ends
        without a success status, or if all its responses are malformed.
        """
        valid_dfs = []
        for _ in range(MAX_ATTEMPTS):
            responses_df = self._land(requests_df)
            valid_dfs.append(responses_df.filter("reason = 'ok'").drop("reason"))
            malformed_df = responses_df.filter("reason <> 'ok'")
            if not (malformed_row := malformed_df.select("province_id").first()):
                return reduce(DataFrame.union, valid_dfs)
            if rejects:
                rejects.add("responses", malformed_df)
            requests_df = malformed_df.select(*requests_df.columns)
        raise ServiceError(
            f"Service kept giving malformed answers for place {malformed_row.province_id}"
        )

    def records(self, requests_df: DataFrame) -> DataFrame:
        """Send the requests and return the records parsed from the responses."""
        return explode_response_records(
            parse_bodies(self.responses(requests_df))
        ).select(*RECORD_COLUMNS)

    def _land(self, requests_df: DataFrame) -> DataFrame:
        parsed_df = parse_bodies(
            send_requests(requests_df, self.transport, self.access_key)
        )
        with_id_df = parsed_df.withColumn("response_id", F.col("request_id"))
        responses_df = checkpoint(
            with_id_df.select(*RESPONSES.columns, F.col("outcome").alias("reason"))
        )
        failed_row = (
            responses_df.filter(~F.col("status_code").eqNullSafe(OK_STATUS))
            .select("province_id", "status_code")
            .first()
        )
        if failed_row:
            raise ServiceError(
                f"Service answered {failed_row.status_code or 'nothing'} for place {failed_row.province_id}"
            )
        return responses_df


@dataclass(frozen=True)
class RecordedService:
    """A service that replays recorded responses, so that a fetch can be repeated offline.

    It can serve any record stored for a location, regardless of the province or time range originally requested.
    """

    responses: DataFrame
    limits: RequestLimits = RequestLimits()

    def records(self, requests_df: DataFrame) -> DataFrame:
        """Return each location's latest record per timestamp in the requested range, or its latest current record."""
        successful_df = self.responses.filter(F.col("status_code") == OK_STATUS).select(
            "response_id",
            "lat",
            "long",
            "endpoint",
            "fetched_at",
            "status_code",
            "body",
        )
        is_history = F.col("endpoint") == "history"
        records_df = explode_response_records(
            parse_bodies(spread(successful_df, "response_id"))
        )
        keyed_df = records_df.withColumn("slot", F.when(is_history, F.col("dt")))
        latest_df = keep_last(
            keyed_df, ["lat", "long", "endpoint", "slot"], [ROW_VERSION]
        )
        start_bucket, end_bucket = (
            _time_bucket(F.col(name)) for name in ("start_epoch", "end_epoch")
        )
        request_buckets_df = self.limits.release(requests_df).withColumn(
            "stretch", F.explode(F.sequence(start_bucket, end_bucket))
        )
        return (
            latest_df.withColumn("stretch", _time_bucket(F.col("slot")))
            .join(request_buckets_df, ["lat", "long", "endpoint", "stretch"])
            .filter(
                ~is_history
                | F.col("dt").between(F.col("start_epoch"), F.col("end_epoch"))
            )
            .select(*RECORD_COLUMNS)
        )


def _time_bucket(epoch: Column) -> Column:
    """Return the ``SLICE_DAYS``-long bucket of ``epoch``. As a join key, it matches records only to nearby requests."""
    return F.coalesce(floor_div(epoch, SLICE_DAYS * SECONDS_PER_DAY), F.lit(0))
