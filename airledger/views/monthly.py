"""Evaluate the five monthly views as DataFrames or materialize them as tables.

Each view is defined once, in a SQL file in ``definitions/``. The same SQL is published to a warehouse
and evaluated here against arbitrary DataFrames.
"""

from collections.abc import Mapping
from functools import partial, reduce
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.sinks.warehouse import Warehouse
from airledger.sources.tables import table_path
from airledger.views.rollup import ROLLUP_VIEW, rollup_by_month
from airledger.workspace import run_concurrently, materialize

DEFINITIONS_DIR = files(__package__) / "definitions"

# For each view, the column summed by month as the control total for its materialized table.
CONTROL_COLUMNS = {
    "monthly_avg_pollutants_by_province": "avg_co",
    "monthly_regulation_by_province": "highest_air_quality_index",
    "monthly_rank_pollutants_by_provinces": "rank_nh3",
    "air_quality_trend_next_month": "air_quality_prev_month",
    "exposure_pollutants_by_population": "total_population",
}


def evaluate_view(name: str, rollup: DataFrame, **dimensions: DataFrame) -> DataFrame:
    """Evaluate a view against a monthly rollup and its dimension tables, passed by table name."""
    inputs = {ROLLUP_VIEW: rollup, **dimensions}
    ctes = ", ".join(f"{table} AS (SELECT * FROM {{{table}}})" for table in inputs)
    definition = (DEFINITIONS_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return rollup.sparkSession.sql(f"WITH {ctes} (\n{definition})", **inputs)


def materialize_views(
    warehouse: Warehouse,
    readings: DataFrame,
    provinces: DataFrame,
    population: DataFrame,
) -> dict[str, DataFrame]:
    """Write each view to a table of the same name, overwriting it, and return the stored tables.

    The readings are scanned once, so all five tables reflect the same snapshot even during a concurrent load.
    """
    rollup = materialize(rollup_by_month(readings))

    def write_table(name: str) -> None:
        view_df = evaluate_view(
            name, rollup, province=provinces, population=population
        ).hint("rebalance")
        writer = view_df.write.format("parquet").option(
            "path", table_path(warehouse.location, name)
        )
        writer.saveAsTable(warehouse.qualified(name), mode="overwrite")

    run_concurrently(
        warehouse.spark, *(partial(write_table, name) for name in CONTROL_COLUMNS)
    )
    return {
        name: warehouse.spark.table(warehouse.qualified(name))
        for name in CONTROL_COLUMNS
    }


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and control column sum for each materialized view and month."""
    control_dfs = [
        table.selectExpr(
            f"'{name}' AS table_name",
            "year",
            "month",
            f"double({CONTROL_COLUMNS[name]}) AS control",
        )
        for name, table in tables.items()
    ]
    return (
        reduce(DataFrame.unionByName, control_dfs)
        .groupBy("table_name", "year", "month")
        .agg(F.count("*").alias("row_count"), F.sum("control").alias("control_total"))
    )
