"""The warehouse: a catalog database of keyed tables and views, stored under one directory."""

import json
import threading
from collections.abc import Mapping
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from airledger.functions.text import sql_literal
from airledger.schemas import TableSpec
from airledger.session import new_session
from airledger.sinks.keyed_table import LAYOUT_FILE, KeyedTable, read_table_layout
from airledger.sinks.rejects import RejectStore
from airledger.sources.tables import read_table, table_path
from airledger.workspace import (
    qualify_path,
    run_concurrently,
    list_dir,
    path_exists,
    read_text,
    get_shared_dir,
    split_count,
    generate_unique_name,
    write_text,
)

# With 128 MB splits, a bucket holds 64 GB, or about 1 GB per month over five years.
SPLITS_PER_BUCKET = 512
# Tables above this split count are copied without a shuffle, in splits small enough for a task to sort in memory.
_FEW_SPLITS, _COPY_SPLIT_SIZE = 4, "16m"
# All threads of a session share its current database.
_CURRENT_DATABASE_LOCK = threading.Lock()


def estimate_bucket_count(*scans: DataFrame) -> int:
    """Estimate the bucket count for tables loaded from these file scans."""
    return sum(map(split_count, scans)) // SPLITS_PER_BUCKET + 1


def _copy_into(table: KeyedTable, data_dir: str) -> None:
    source_df = read_table(table.spark, data_dir, table.spec)
    if split_count(source_df) <= _FEW_SPLITS:
        table.append(source_df)
        return
    session = new_session(table.spark)
    session.conf.set("spark.sql.files.maxPartitionBytes", _COPY_SPLIT_SIZE)
    table.append_scan(read_table(session, data_dir, table.spec))


class Warehouse:
    """A store of tables, views and rejected rows. Any report can read its location as a data directory.

    Table and view definitions are persisted in the same directory, so they outlive the application and its catalog.

    ``buckets`` sets the number of partitions per period in a new table; a month of readings is split by day
    and then by province. A refresh or a late correction then touches only a small part of its month.
    Aim for about 1 GB of readings per month and bucket. Use :meth:`KeyedTable.reorganise` to change the count later.
    """

    def __init__(
        self, spark: SparkSession, location: str, database: str, buckets: int = 1
    ) -> None:
        if not database.isidentifier():
            raise ValueError(f"Not a valid database name: {database!r}")
        self.spark = spark
        self.location = qualify_path(spark, location)
        self.database = database
        self.buckets = buckets
        self.rejects = RejectStore(spark, f"{self.location}/rejects")
        self._tables: dict[str, KeyedTable] = {}
        self._views_file = f"{self.location}/views.json"
        self._editions_file = f"{self.location}/editions.txt"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_literal(self.location)}"
        )
        self._switch_to_listed_editions()

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, database: str | None = None
    ) -> Self:
        """Open an existing warehouse, discovering its keyed tables and published views from its directory."""
        table_dirs = [
            path
            for path in list_dir(spark, location)
            if path.endswith((".parquet", ".parquet.ready"))
        ]
        warehouse = cls(spark, location, database or generate_unique_name("warehouse"))
        for table_dir in table_dirs:
            if path_exists(spark, f"{table_dir}/{LAYOUT_FILE}"):
                warehouse.table(read_table_layout(spark, table_dir)[0])
        warehouse._register_views(warehouse.view_definitions())
        return warehouse

    @classmethod
    def scratch(cls, spark: SparkSession, buckets: int = 1) -> Self:
        """Create an empty warehouse in the session's shared directory."""
        name = generate_unique_name("warehouse")
        return cls(spark, f"{get_shared_dir(spark)}/{name}", name, buckets)

    @classmethod
    def copy_of(
        cls,
        spark: SparkSession,
        data_dir: str,
        *specs: TableSpec,
        fed_by: TableSpec | None = None,
    ) -> Self:
        """Create a scratch warehouse seeded with tables from ``data_dir``, which is never modified.

        The bucket count is sized for those tables and for ``fed_by``, the input table that will be loaded later.
        """
        source_dfs = [read_table(spark, data_dir, spec) for spec in specs]
        incoming_dfs = [read_table(spark, data_dir, fed_by)] if fed_by else []
        warehouse = cls.scratch(
            spark, estimate_bucket_count(*source_dfs, *incoming_dfs)
        )
        run_concurrently(
            spark,
            *(partial(_copy_into, warehouse.table(spec), data_dir) for spec in specs),
        )
        return warehouse

    def table(self, spec: TableSpec) -> KeyedTable:
        """Get or create the table for ``spec``. An existing table is never altered."""
        if spec.name not in self._tables:
            table = KeyedTable(
                self.spark,
                spec,
                self.database,
                table_path(self.location, spec.name),
                self.buckets,
            )
            table.create()
            self._tables[spec.name] = table
        return self._tables[spec.name]

    def replace_together(self, *replacements: tuple[TableSpec, DataFrame]) -> None:
        """Replace tables that must stay consistent with each other.

        All new versions are staged and validated before any is swapped in. If the application crashes between
        swaps, the remaining ones are completed the next time the warehouse is opened.
        """
        staged_paths = [self.table(spec).prepare(df) for spec, df in replacements]
        write_text(
            self.spark,
            self._editions_file,
            "\n".join(path.rpartition("/")[2] for path in staged_paths),
        )
        self._switch_to_listed_editions()

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table or view in this warehouse."""
        return f"{self.database}.`{name}`"

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement, resolving unqualified names against this warehouse's database."""
        with _CURRENT_DATABASE_LOCK:
            previous_database = self.spark.catalog.currentDatabase()
            self.spark.catalog.setCurrentDatabase(self.database)
            try:
                return self.spark.sql(statement)
            finally:
                self.spark.catalog.setCurrentDatabase(previous_database)

    def view_definitions(self) -> dict[str, str]:
        """Return the SQL of each published view by name, in dependency order."""
        return (
            json.loads(read_text(self.spark, self._views_file))
            if path_exists(self.spark, self._views_file)
            else {}
        )

    def define_views(
        self, definitions: Mapping[str, str], replace: bool = False
    ) -> None:
        """Create views and persist their definitions. Existing definitions are kept unless ``replace`` is set."""
        existing = self.view_definitions()
        merged = existing | {
            name: query
            for name, query in definitions.items()
            if replace or name not in existing
        }
        self._register_views(merged)
        if merged != existing:
            write_text(self.spark, self._views_file, json.dumps(merged, indent=1))

    def _register_views(self, definitions: Mapping[str, str]) -> None:
        for name, definition in definitions.items():
            self.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS\n{definition}")

    def _switch_to_listed_editions(self) -> None:
        if not path_exists(self.spark, self._editions_file):
            return
        for name in read_text(self.spark, self._editions_file).splitlines():
            if path_exists(self.spark, staged_path := f"{self.location}/{name}"):
                self.table(read_table_layout(self.spark, staged_path)[0]).switch_to(
                    staged_path
                )
