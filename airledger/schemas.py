"""Schemas and primary keys of the warehouse tables and raw inputs."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

# Concentrations reported by the readings API, in micrograms per cubic metre, in column order.
POLLUTANTS = ("co", "no", "no2", "o3", "so2", "pm2_5", "nh3", "pm10")
INDEX = "air_quality_index"
MEASURES = (INDEX, *POLLUTANTS)

BEST_INDEX = 1
POOR_INDEX = 4
WORST_INDEX = 5

# Metadata columns that the warehouse stores alongside a table's declared columns.
PARTITION = "part"
ROW_VERSION = "row_version"
CHANGE_NUMBER = "change_number"

PROVINCE_MONTH = ("province_id", "year", "month")


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key and partitioning.

    Attributes:
        name: table name, also the base name of its file or directory.
        columns: mapping of column name to SQL type, in column order.
        key: primary key columns.
        period: integer SQL expression used to partition rows. It references only key columns,
            so a key never changes partition and an upsert can skip unaffected partitions.
        position: SQL expression over key columns, in [0, 1), used to split each period into
            buckets in a large warehouse.
        version: SQL type of the ``row_version`` metadata column, for tables whose rows can
            arrive out of order.
        has_more_columns: whether files have additional columns, such as one per year in a pivot table.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    period: str = "0"
    position: str = "0"
    version: str | None = None
    has_more_columns: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return to_ddl(self.columns)

    @property
    def values(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.columns if name not in self.key]


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a Spark DDL string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def uniform_fraction_sql(column: str) -> str:
    """Return a SQL expression that hashes a column's values uniformly into [0, 1)."""
    return f"pmod(xxhash64({column}), 1048576) / 1048576"


CONCENTRATIONS = dict.fromkeys(POLLUTANTS, "double")

READINGS = TableSpec(
    name="air_pollution",
    columns={
        "province_id": "bigint",
        INDEX: "int",
        **CONCENTRATIONS,
        "date_time": "timestamp_ntz",
        "created_at": "timestamp_ntz",
    },
    key=("province_id", "date_time"),
    period="year(date_time) * 100 + month(date_time)",
    # Bucket by day, then by province, because most loads contain the last few hours for all provinces.
    position=f"(day(date_time) - 1 + {uniform_fraction_sql('province_id')}) / 31",
    version="struct<fetched_at: timestamp_ntz, landing_id: bigint, position: int>",
)

PROVINCES = TableSpec(
    name="province",
    columns={
        "province_id": "bigint",
        "province_name": "string",
        "lat": "double",
        "long": "double",
    },
    key=("lat", "long"),
    position=uniform_fraction_sql("lat"),
)

POPULATION = TableSpec(
    name="population",
    columns={"province_id": "bigint", "year": "int", "num_population": "double"},
    key=("year", "province_id"),
    period="year",
    position=uniform_fraction_sql("province_id"),
)

RUN_LOG = TableSpec(
    name="run_log",
    columns={
        "job_name": "string",
        "run_id": "bigint",
        "logged_at": "string",
        "status": "string",
        "config": "string",
        "logs": "string",
    },
    key=("job_name", "run_id", "logged_at", "status"),
)

RESPONSES = TableSpec(
    name="api_responses",
    columns={
        "response_id": "bigint",
        "request_id": "bigint",
        "attempt": "int",
        "province_id": "bigint",
        "lat": "double",
        "long": "double",
        "endpoint": "string",
        "start_epoch": "bigint",
        "end_epoch": "bigint",
        "fetched_at": "timestamp_ntz",
        "status_code": "int",
        "body": "string",
    },
    key=("response_id",),
)

LIVE_RESPONSES = replace(RESPONSES, name="live_responses")

FEED = TableSpec(
    name="reading_feed",
    columns={
        "record_id": "bigint",
        "batch_id": "bigint",
        "province_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "dt": "bigint",
        "main": "struct<aqi: int>",
        "components": f"struct<{to_ddl(CONCENTRATIONS)}>",
    },
    key=("record_id",),
)

GAZETTEER = TableSpec(
    name="gazetteer",
    columns={
        "row_order": "bigint",
        **dict.fromkeys(
            ("tambon_e", "tambon_t", "amphoe_e", "changwat_e", "lat", "long", "remark"),
            "string",
        ),
    },
    key=("row_order",),
)

POPULATION_SHEET = TableSpec(
    name="population_sheet",
    columns={
        "row_order": "bigint",
        "region": "string",
        "province": "string",
        "age_group": "string",
    },
    key=("row_order",),
    has_more_columns=True,
)

WORKBOOKS = TableSpec(
    name="workbooks",
    columns={
        "workbook_id": "bigint",
        "file_path": "string",
        "modified_at": "timestamp_ntz",
        "content": "binary",
    },
    key=("workbook_id",),
)
