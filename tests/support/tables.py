"""Helpers for building small test tables. Columns omitted from a row default to null."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.schemas import (
    FEED,
    GAZETTEER,
    LIVE_RESPONSES,
    POPULATION,
    PROVINCES,
    READINGS,
    RESPONSES,
    RUN_LOG,
    WORKBOOKS,
    TableSpec,
)

POPULATION_SHEET = TableSpec(
    name="population_sheet",
    columns={
        "row_order": "bigint",
        **dict.fromkeys(("region", "province", "age_group"), "string"),
        **dict.fromkeys(("y2018", "y2020", "y2022"), "double"),
        "note": "string",
    },
    key=("row_order",),
)
ALL_TABLES = (
    READINGS,
    PROVINCES,
    POPULATION,
    RUN_LOG,
    RESPONSES,
    LIVE_RESPONSES,
    FEED,
    GAZETTEER,
    POPULATION_SHEET,
    WORKBOOKS,
)


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string into a naive datetime."""
    return datetime.fromisoformat(text)


def epoch(text: str) -> int:
    """Convert an ISO 8601 string, interpreted as UTC, to epoch seconds."""
    return int(parse_timestamp(text).replace(tzinfo=UTC).timestamp())


def make_arrow_table(spec: TableSpec, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table with the schema of ``spec`` from dicts or tuples in column order."""
    records = [
        row if isinstance(row, dict) else dict(zip(spec.columns, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(spec.ddl)))


def make_df(
    spark: SparkSession, spec: TableSpec, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from ``rows`` with the schema of ``spec``."""
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.ddl)


def write_tables(folder: Path, **rows: Iterable[dict | tuple]) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for spec in ALL_TABLES:
        pq.write_table(
            make_arrow_table(spec, rows.pop(spec.name, [])),
            folder / f"{spec.name}.parquet",
        )
    assert not rows, f"Unknown tables: {list(rows)}"
    return str(folder)


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def make_reading(province_id: int, time: str | datetime, **values: object) -> dict:
    """Build a row for the readings table."""
    date_time = parse_timestamp(time) if isinstance(time, str) else time
    return {
        "province_id": province_id,
        "date_time": date_time,
        "created_at": parse_timestamp("2024-05-01"),
        **values,
    }


def make_feed_record(
    record_id: int,
    province_id: int,
    time: str,
    fetched: str = "2024-06-01",
    aqi: int = 1,
    **components: float,
) -> dict:
    """Build a feed record in its own batch, using the record ID as the batch ID."""
    return {
        "record_id": record_id,
        "batch_id": record_id,
        "province_id": province_id,
        "fetched_at": parse_timestamp(fetched),
        "dt": epoch(time),
        "main": {"aqi": aqi},
        "components": components,
    }


def element(time: str, aqi: int = 1, **components: object) -> dict:
    """Build one element of the ``list`` array in a response body."""
    return {"dt": epoch(time), "main": {"aqi": aqi}, "components": components}


def body(*elements: object) -> str:
    """Build a JSON response body containing the given elements."""
    return json.dumps({"coord": {"lon": 100.0, "lat": 10.0}, "list": elements})


def make_response(
    response_id: int,
    body_text: str | None,
    fetched: str = "2024-06-01",
    **overrides: object,
) -> dict:
    """Build a raw API response row. Defaults to a successful first attempt at a history request for province 1."""
    return {
        "response_id": response_id,
        "request_id": response_id,
        "attempt": 1,
        "province_id": 1,
        "lat": 10.0,
        "long": 100.0,
        "endpoint": "history",
        "fetched_at": parse_timestamp(fetched),
        "status_code": 200,
        "body": body_text,
        **overrides,
    }
