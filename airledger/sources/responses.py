"""Parsing of raw responses from the readings service: one status code and JSON body per attempt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.evaluation import evaluate_once
from airledger.functions.text import parse_json_object
from airledger.functions.times import is_in_timestamp_range
from airledger.schemas import CONCENTRATIONS, POLLUTANTS, ROW_VERSION, to_ddl

OK_STATUS = 200
# Gateway errors that trigger a retry.
RETRY_STATUSES = (502, 503, 504)
OUTCOMES = ("ok", "malformed", "retryable", "refused")
# Reject reason for a record whose time is outside the supported timestamp range.
TIME_OUT_OF_RANGE = "time_out_of_range"

# Schema of one element in a body's list. Integers are read as doubles, since JSON may encode 2 as 2.0.
RECORD_FIELDS = (
    f"dt double, main struct<aqi: double>, components struct<{to_ddl(CONCENTRATIONS)}>"
)


def parse_bodies(responses_df: DataFrame) -> DataFrame:
    """Add ``elements``, the typed list parsed from a valid body, and ``outcome``.

    The outcome is ``ok``, ``malformed`` (status 200 without a valid body), ``retryable`` or ``refused``.
    """
    status = F.col("status_code")
    outcome = (
        F.when(F.col("elements").isNotNull(), "ok")
        .when(status == OK_STATUS, "malformed")
        .when(status.isNull() | status.isin(*RETRY_STATUSES), "retryable")
        .otherwise("refused")
    )
    elements = F.when(status == OK_STATUS, _parse_list_elements(F.col("body")))
    return responses_df.withColumn("elements", evaluate_once(elements)).withColumn(
        "outcome", outcome
    )


def reject_reason() -> Column:
    """Return the reason a parsed response cannot be fully loaded (its outcome or an invalid key), or null."""
    return (
        F.when(F.col("outcome") != "ok", F.col("outcome"))
        .when(F.isnull("province_id"), "no province")
        .when(
            F.exists("elements", lambda element: _extract_epoch(element).isNull()),
            "element without time",
        )
        .when(
            F.exists("elements", lambda element: ~is_in_timestamp_range(element["dt"])),
            TIME_OUT_OF_RANGE,
        )
    )


def explode_response_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per timestamped list element: the response's columns, then ``dt``, ``aqi`` and the pollutants.

    Missing or non-numeric JSON fields become null. ``row_version`` orders records with the same
    location and time from oldest to newest.
    """
    metadata_columns = [
        name
        for name in parsed_df.columns
        if name not in ("body", "elements", "outcome")
    ]
    return (
        parsed_df.select(
            *metadata_columns, F.posexplode("elements").alias("position", "element")
        )
        .select(
            *metadata_columns,
            "position",
            _extract_epoch(F.col("element")).alias("dt"),
            _cast_if_integral(F.col("element.main.aqi"), "int").alias("aqi"),
            *(f"element.components.{name}" for name in POLLUTANTS),
            F.struct(
                "fetched_at", F.col("response_id").alias("landing_id"), "position"
            ).alias(ROW_VERSION),
        )
        .filter("dt IS NOT NULL")
    )


def _parse_list_elements(body: Column) -> Column:
    """Parse a body in one pass, falling back to per-element parsing if a non-object element makes that fail."""
    parsed_list = parse_json_object(body, f"list array<struct<{RECORD_FIELDS}>>")[
        "list"
    ]
    raw_elements = parse_json_object(body, "list array<string>")["list"]
    fallback_list = F.transform(
        raw_elements, lambda raw_element: parse_json_object(raw_element, RECORD_FIELDS)
    )
    return F.coalesce(
        parsed_list,
        F.transform(fallback_list, lambda element: element.dropFields("seal")),
    )


def _extract_epoch(element: Column) -> Column:
    return _cast_if_integral(element["dt"], "bigint")


def _cast_if_integral(number: Column, sql_type: str) -> Column:
    return F.when(number == F.rint(number), number.try_cast(sql_type))
