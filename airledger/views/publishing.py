"""Publish SQL files as catalog views that analysts can query by name."""

from pathlib import Path

from pyspark.sql import DataFrame

from airledger.sinks.warehouse import Warehouse
from airledger.views.monthly import DEFINITIONS_DIR
from airledger.views.rollup import ROLLUP_SQL, ROLLUP_VIEW
from airledger.workspace import generate_temp_path


def publish(
    warehouse: Warehouse, sql_dir: str | None = None, replace: bool = False
) -> list[str]:
    """Publish one view per ``.sql`` file in ``sql_dir``, named after the file's stem, and return the view names.

    The default directory contains the five monthly views. Files are processed in name order and may reference
    warehouse tables, the ``monthly_rollup`` view and views from earlier files. Existing views are
    kept unless ``replace`` is set. Views are not materialized, so they automatically reflect later loads.
    """
    entries = (Path(sql_dir) if sql_dir else DEFINITIONS_DIR).iterdir()
    definitions = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sorted(entries, key=lambda entry: entry.name)
        if file.name.endswith(".sql")
    }
    warehouse.define_views({ROLLUP_VIEW: ROLLUP_SQL, **definitions}, replace)
    return list(definitions)


def query_views(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a query that joins several published views, scanning the readings only once.

    Spark would otherwise repeat the aggregation for each view, so the monthly rollup is materialized first
    and the stored view definitions are evaluated against it.
    """
    rollup_path = generate_temp_path(warehouse.spark, "rollup")
    warehouse.sql(f"SELECT * FROM {ROLLUP_VIEW}").write.parquet(rollup_path)
    definitions = warehouse.view_definitions() | {
        ROLLUP_VIEW: f"SELECT * FROM parquet.`{rollup_path}`"
    }
    ctes = ", ".join(
        f"`{name}` AS (\n{view_sql.strip().rstrip(';')}\n)"
        for name, view_sql in definitions.items()
    )
    return warehouse.sql(f"WITH {ctes} (\n{query}\n)")
