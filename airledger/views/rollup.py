"""Monthly rollup of the readings, shared by all monthly views.

This is the only step that processes individual readings, and it partially aggregates before the shuffle.
Spark prunes unused columns, so each view reads only the measures it needs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.measures import finite_or_null_sql
from airledger.functions.times import year_and_month
from airledger.schemas import (
    INDEX,
    POLLUTANTS,
    PROVINCE_MONTH,
    READINGS,
    TableSpec,
    uniform_fraction_sql,
)
from airledger.sinks.warehouse import Warehouse
from airledger.workspace import checkpoint, prefilter_by_keys

MONTHLY_ROLLUP = TableSpec(
    name="stored_monthly_rollup",
    columns={
        "province_id": "bigint",
        "year": "int",
        "month": "int",
        "readings": "bigint",
        f"avg_{INDEX}": "double",
        f"highest_{INDEX}": "int",
        f"lowest_{INDEX}": "int",
        **{
            f"{statistic}_{name}": "double"
            for statistic in ("avg", "total")
            for name in POLLUTANTS
        },
    },
    key=PROVINCE_MONTH,
    period="year * 100 + month",
    position=uniform_fraction_sql("province_id"),
)


def _build_totals_sql(pollutant: str) -> tuple[str, str]:
    """Build SQL for a pollutant's order-independent sum to nine decimal places, as a double and as a decimal.

    Integer parts and fractional parts (scaled by 1e9) are summed separately as whole numbers, which is several
    times faster than casting every reading to decimal. The sum is exact up to 9e15; the decimal is null on overflow.
    """
    value = finite_or_null_sql(pollutant)
    integer_sum = f"sum(rint({value}))"
    fraction_sum = f"sum(bigint(rint(({value} - rint({value})) * 1e9)))"
    exact_sum = f"try_cast({integer_sum} AS decimal(28, 0)) + CAST({fraction_sum} AS decimal(19, 0)) * 0.000000001"
    return (
        f"coalesce(double({exact_sum}), {integer_sum}) AS total_{pollutant}",
        f"{exact_sum} AS exact_{pollutant}",
    )


EXACT_TOTAL_COLUMNS = tuple(f"exact_{name}" for name in POLLUTANTS)
_AGGREGATES = (
    "count(*) AS readings",
    f"avg({INDEX}) AS avg_{INDEX}",
    f"max({INDEX}) AS highest_{INDEX}",
    f"min({INDEX}) AS lowest_{INDEX}",
    *(f"avg({finite_or_null_sql(name)}) AS avg_{name}" for name in POLLUTANTS),
    *(total for name in POLLUTANTS for total in _build_totals_sql(name)),
)

ROLLUP_VIEW = "monthly_rollup"
ROLLUP_SQL = f"""
    SELECT province_id, year(date_time) AS year, month(date_time) AS month, {", ".join(_AGGREGATES)}
    FROM {READINGS.name}
    GROUP BY ALL
"""


def rollup_by_month(readings: DataFrame) -> DataFrame:
    """Compute count, averages, min/max index and exact totals per province and month, ignoring non-finite values."""
    return readings.groupBy("province_id", *year_and_month()).agg(
        *map(F.expr, _AGGREGATES)
    )


def get_affected_months(readings: DataFrame) -> DataFrame:
    """Return the distinct province-month keys in ``readings``."""
    return readings.select("province_id", *year_and_month()).distinct()


def refresh_rollup(warehouse: Warehouse, upserted: DataFrame) -> None:
    """Recompute the stored rollup for the province-months affected by the upserted readings.

    Each is fully re-aggregated rather than adjusted by a delta, because a correction can lower a maximum. Only
    affected months are read, and nearly all rows from other provinces are filtered out before aggregation.
    """
    affected_months = checkpoint(get_affected_months(upserted))
    days = F.expr(
        "explode(sequence(make_date(year, month, 1), last_day(make_date(year, month, 1))))"
    )
    month_readings = warehouse.table(READINGS).read_near(
        affected_months.select("province_id", days.alias("date_time"))
    )
    candidate_readings = prefilter_by_keys(
        month_readings.select("*", *year_and_month()), affected_months
    )
    rollup = rollup_by_month(candidate_readings).join(
        affected_months, list(PROVINCE_MONTH), "left_semi"
    )
    warehouse.table(MONTHLY_ROLLUP).upsert(rollup)


def build_refresh_report(warehouse: Warehouse, upserted: DataFrame) -> DataFrame:
    """Return the stored rollup's counts, index statistics and totals; ``refreshed`` flags rows affected by ``upserted``."""
    refresh_flags = get_affected_months(upserted).withColumn("refreshed", F.lit(True))
    rollup = (
        warehouse.table(MONTHLY_ROLLUP)
        .read()
        .drop(*(f"avg_{name}" for name in POLLUTANTS))
    )
    return rollup.join(refresh_flags, list(PROVINCE_MONTH), "left").fillna(
        {"refreshed": False}
    )
