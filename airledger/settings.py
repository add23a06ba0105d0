"""Load job settings, read from a TOML file. Secrets come from the environment and are never logged."""

import json
import os
import tomllib
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Self

# Polling interval for readings.
REFRESH_SECONDS = 1_800
# Lookback window that each poll re-fetches.
LOOK_BACK_SECONDS = 86_400
# Rows per batch when writing to a relational database.
CHUNK_SIZE = 1_500
# Target date range of the warehouse and its date format.
START_DATE = "2023-01-01"
END_DATE = "2024-06-03"
DATE_FORMAT = "%Y-%m-%d"
# Days of history fetched per request.
SLICE_DAYS = 30

MATCH_COLUMNS = {"province_id": ("province_id",), "position": ("lat", "long")}


@dataclass(frozen=True)
class LoadSettings:
    """Source and target configuration for a load job.

    Attributes:
        job_name: name under which runs are numbered and logged.
        warehouse: warehouse directory, accessible from all executors.
        database: catalog database for the warehouse tables and views.
        buckets: number of partitions per month of readings in a new warehouse. If unset, it is derived
            from the size of the landed responses.
        gazetteer: CSV file or directory; required if the province table is empty.
        provinces_at_centroid: use the centroid of a province's sub-districts instead of the first one's coordinates.
        workbooks: .xlsx file, directory or Parquet archive; required if the population table is empty.
        responses: Parquet directory of landed responses. If unset, responses are fetched from the API.
        match_by: join key from landed responses to provinces: ``province_id`` or ``position`` (coordinates).
        service_url: HTTPS URL of the readings API.
        start_date, end_date: date range to load, interpreted as midnight in ``zone``. Optional for landed responses.
        province_ids: provinces to load; defaults to all.
        views: directory of SQL files to publish instead of the five monthly views.
        mirror_url: JDBC URL of a relational database to which loaded data and run logs are replicated.
        look_back_seconds: lookback window that each poll re-fetches to pick up corrections.
    """

    job_name: str
    warehouse: str
    database: str = "air_quality"
    buckets: int | None = None
    gazetteer: str | None = None
    provinces_at_centroid: bool = False
    workbooks: str | None = None
    responses: str | None = None
    match_by: str = "province_id"
    service_url: str | None = None
    max_concurrent_requests: int = 8
    max_requests_per_second: float = 10.0
    start_date: str | None = None
    end_date: str | None = None
    date_format: str = DATE_FORMAT
    zone: str = "UTC"
    slice_days: int = SLICE_DAYS
    province_ids: Sequence[int] | None = None
    views: str | None = None
    mirror_url: str | None = field(default=None, repr=False)
    chunk_size: int = CHUNK_SIZE
    refresh_seconds: int = REFRESH_SECONDS
    look_back_seconds: int = LOOK_BACK_SECONDS

    def __post_init__(self) -> None:
        if self.match_by not in MATCH_COLUMNS:
            raise ValueError(
                f"match_by must be one of {sorted(MATCH_COLUMNS)}, not {self.match_by!r}"
            )
        if (self.start_date is None) != (self.end_date is None):
            raise ValueError("Give both start_date and end_date, or neither")

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load settings from a TOML file whose keys match this class's attributes."""
        with open(path, "rb") as file:
            return cls(**tomllib.load(file))

    def required(self, name: str) -> str:
        """Return the value of an optional setting, raising ``ValueError`` if it is unset."""
        value = getattr(self, name)
        if value is None:
            raise ValueError(f"This load needs the setting {name}")
        return value

    def as_logged(self) -> str:
        """Serialize the settings to JSON for the run log, omitting URLs because they can embed credentials."""
        return json.dumps(
            {
                name: value
                for name, value in asdict(self).items()
                if not name.endswith("_url")
            }
        )


@dataclass(frozen=True, repr=False)
class Secrets:
    """Credentials for the readings API and the mirror database."""

    access_key: str | None = None
    mirror_user: str | None = None
    mirror_password: str | None = None

    @classmethod
    def from_environment(cls) -> Self:
        """Read ``AIRLEDGER_ACCESS_KEY``, ``AIRLEDGER_MIRROR_USER`` and ``AIRLEDGER_MIRROR_PASSWORD``."""
        return cls(
            access_key=os.environ.get("AIRLEDGER_ACCESS_KEY"),
            mirror_user=os.environ.get("AIRLEDGER_MIRROR_USER"),
            mirror_password=os.environ.get("AIRLEDGER_MIRROR_PASSWORD"),
        )

    @property
    def mirror_login(self) -> dict[str, str]:
        """The mirror database credentials as JDBC connection properties."""
        credentials = {"user": self.mirror_user, "password": self.mirror_password}
        return {name: value for name, value in credentials.items() if value is not None}
