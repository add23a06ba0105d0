"""Readers for a data directory: one Parquet file or directory per table, named ``<table>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airledger.operators.key_filter import KeyFilter
from airledger.schemas import CHANGE_NUMBER, PARTITION, ROW_VERSION, TableSpec
from airledger.workspace import path_exists

# Up to this many pending rows, the files are small enough for Spark to broadcast their keys automatically.
_SMALL_PENDING_THRESHOLD = 50_000


class SchemaMismatch(ValueError):
    """An input or stored table does not match its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def pending_path(location: str) -> str:
    """Return the path of a warehouse table's upserted rows that are not yet compacted into its partitions."""
    return f"{location}/_pending"


def build_merge_on_read_sql(
    columns: Sequence[str],
    key_columns: Sequence[str],
    base: str,
    pending: str | None,
    pending_count: int = 0,
) -> str:
    """Build SQL for a table's current rows: the latest pending row per key, plus the base rows of all other keys.

    ``pending_count`` only affects the query plan. With many pending rows, the base rows are scanned twice so that only
    those that may have been replaced are shuffled. Likewise, only pending rows whose key may be duplicated are ranked.
    """
    select_list, keys = (
        ", ".join(f"`{name}`" for name in names)
        for names in (columns, [PARTITION, *key_columns])
    )
    # Spark computes file size statistics only under a partition filter, and needs them to broadcast a small table.
    base_sql = f"SELECT {select_list} FROM {base} WHERE {PARTITION} IS NOT NULL"
    if pending is None:
        return base_sql
    passthrough_sql = (
        f"SELECT {select_list} FROM ({base_sql}) ANTI JOIN {pending} USING ({keys})"
    )
    dedup_source = pending
    if pending_count > _SMALL_PENDING_THRESHOLD:
        key_filter = KeyFilter(key_columns, pending_count)
        scan_sql = f"SELECT /*+ BROADCAST(_blocks) */ {select_list} FROM ({base_sql})"
        pending_filter = (
            f"({key_filter.blocks_sql(pending)}) AS _blocks ON {key_filter.match_sql()}"
        )
        repartitioned_keys_sql = f"SELECT {keys} FROM {pending} DISTRIBUTE BY {keys}"
        duplicate_keys_sql = f"(SELECT {keys} FROM ({repartitioned_keys_sql}) GROUP BY {keys} HAVING count(*) > 1)"
        duplicate_filter = f"({key_filter.blocks_sql(duplicate_keys_sql)}) AS _repeats ON {key_filter.match_sql()}"
        dedup_source = f"(SELECT /*+ BROADCAST(_repeats) */ * FROM {pending} SEMI JOIN {duplicate_filter})"
        passthrough_sql = f"""
            {scan_sql} ANTI JOIN {pending_filter}
            UNION ALL
            SELECT /*+ MERGE(_changed) */ {select_list}
            FROM ({scan_sql} SEMI JOIN {pending_filter}) ANTI JOIN {pending} AS _changed USING ({keys})
            UNION ALL
            SELECT /*+ BROADCAST(_repeats) */ {select_list} FROM {pending} ANTI JOIN {duplicate_filter}
        """
    return f"""
        {passthrough_sql}
        UNION ALL
        SELECT {select_list}
        FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {CHANGE_NUMBER} DESC) AS _age FROM {dedup_source})
        WHERE _age = 1
    """


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema and merge in its pending rows. Fails if the table is missing."""
    location = table_path(data_dir, spec.name)
    if not path_exists(spark, pending_path(location)):
        reader = spark.read if spec.has_more_columns else spark.read.schema(spec.ddl)
        return reader.parquet(location).drop(PARTITION)
    pending_df = spark.read.schema(
        f"{spec.ddl}, {PARTITION} bigint, {CHANGE_NUMBER} bigint"
    ).parquet(pending_path(location))
    return spark.sql(
        build_merge_on_read_sql(
            [*spec.columns, PARTITION],
            spec.key,
            "{settled}",
            "{pending}",
            pending_df.count(),
        ),
        settled=spark.read.schema(f"{spec.ddl}, {PARTITION} bigint").parquet(location),
        pending=pending_df,
    ).drop(PARTITION)


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read several tables."""
    return [read_table(spark, data_dir, spec) for spec in specs]


def read_verified_table(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Read a table after validating the schema of its files against the declared schema."""
    stored_df = spark.read.parquet(table_path(data_dir, spec.name)).drop(
        PARTITION, ROW_VERSION
    )
    validate_schema(stored_df.schema, spec.ddl, spec.name)
    return read_table(spark, data_dir, spec)


def validate_schema(schema: StructType, ddl: str, table_name: str) -> None:
    """Raise :class:`SchemaMismatch` unless ``schema`` has exactly the names and types in ``ddl``."""
    expected = {field.simpleString() for field in StructType.fromDDL(ddl)}
    actual = {field.simpleString() for field in schema}
    if actual != expected:
        raise SchemaMismatch(
            f"Table {table_name} lacks {sorted(expected - actual)} and has undeclared {sorted(actual - expected)}"
        )
