"""Parquet tables with primary keys, registered in the Spark catalog.

Parquet has no primary key constraints, so keys are validated on write. Each table is a merge-on-read view over a
partitioned base table (*settled* rows) and a change log appended by upserts (*pending* rows). Pending rows are
compacted into the base table once there are enough to justify the rewrite, which keeps amortized write amplification
low no matter how many partitions an upsert touches.

Spark stages new files and swaps them in on job commit, so a lost executor or a failed job leaves the data
unchanged. Each table supports only one writer at a time.
"""

import json
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import batched, pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.functions.text import sql_literal
from airledger.operators.key_filter import KeyFilter
from airledger.operators.latest import keep_last
from airledger.schemas import CHANGE_NUMBER, PARTITION, ROW_VERSION, TableSpec, to_ddl
from airledger.sources.tables import (
    build_merge_on_read_sql,
    pending_path,
    validate_schema,
)
from airledger.workspace import (
    BROADCAST_KEY_LIMIT,
    checkpoint,
    make_dirs,
    materialize,
    move,
    disable_broadcast,
    path_exists,
    read_text,
    generate_unique_name,
    write_text,
)

# Compact when changed rows reach this fraction of the base rows in the affected partitions.
COMPACTION_RATIO = 0.2
LAYOUT_FILE = "_layout.json"
_LISTED_PARTITIONS, _PARTITION_RANGES = 1_000, 50
# A partition this large fills its own files, so it can be rewritten without a shuffle.
_LARGE_PARTITION_ROWS = 200_000
_ROWS_PER_FILE = 1_500_000
_PARTITIONS_PER_WRITE = 100
# Below this average, the read overhead of small files outweighs the cost of a shuffle on write.
_MIN_ROWS_PER_FILE = 20_000


class KeyViolation(ValueError):
    """Raised when incoming rows have a null or duplicate key, or an insert conflicts with an existing key."""


@dataclass(frozen=True)
class _Batch:
    """Rows in a table's storage schema, with row counts per partition."""

    rows: DataFrame
    sizes: Counter
    may_broadcast: bool = True

    @property
    def is_small(self) -> bool:
        """Whether broadcasting is allowed and the key count is within the broadcast limit."""
        return self.may_broadcast and self.sizes.total() <= BROADCAST_KEY_LIMIT

    def broadcast_if_few(self, keys: DataFrame) -> DataFrame:
        """Broadcast ``keys`` for a small batch to avoid shuffling existing rows; otherwise disable broadcasting."""
        return F.broadcast(keys) if self.is_small else disable_broadcast(keys)

    def narrow(self, existing: DataFrame, key: list[str]) -> DataFrame:
        """Filter existing rows to this batch's keys without a shuffle. Large batches may yield false positives."""
        pruned = existing.filter(_build_partition_filter(self.sizes))
        keys = self.rows.select(*key)
        if self.is_small:
            return pruned.join(F.broadcast(keys), key, "left_semi")
        return KeyFilter(key, self.sizes.total()).candidates(pruned, keys)


def validate_keys(df: DataFrame, spec: TableSpec, buckets: int = 1) -> Counter:
    """Return the key count per partition, raising :class:`KeyViolation` on a null or duplicate key."""
    has_null = F.expr(" OR ".join(f"`{name}` IS NULL" for name in spec.key))
    partition_stats = (
        df.groupBy(*spec.key)
        .count()
        .groupBy(_partition_id(spec, buckets).alias(PARTITION))
        .agg(
            F.bool_or(has_null).alias("has_null"),
            F.sum("count").alias("rows"),
            F.count("*").alias("keys"),
        )
        .collect()
    )
    if any(stats.has_null for stats in partition_stats):
        raise KeyViolation(f"A row for {spec.name} has a null in its key {spec.key}")
    if any(stats.rows > stats.keys for stats in partition_stats):
        raise KeyViolation(f"Several rows for {spec.name} have the same key {spec.key}")
    return Counter({stats[PARTITION]: stats.keys for stats in partition_stats})


def read_table_layout(spark: SparkSession, location: str) -> tuple[TableSpec, int]:
    """Read the table spec and bucket count from a table's layout file."""
    layout = json.loads(read_text(spark, f"{location}/{LAYOUT_FILE}"))
    buckets = layout.pop("buckets")
    return TableSpec(**layout | {"key": tuple(layout["key"])}), buckets


def _partition_id(spec: TableSpec, buckets: int) -> Column:
    """Combine a row's period and bucket into a partition ID that increases with the period."""
    period_offset = F.expr(spec.period).cast("bigint") * buckets
    return (
        period_offset + F.floor(F.expr(spec.position) * buckets)
        if buckets > 1
        else period_offset
    )


def _count_rows_by_partition(df: DataFrame) -> Counter:
    return Counter(
        dict(
            df.filter(F.col(PARTITION).isNotNull()).groupBy(PARTITION).count().collect()
        )
    )


def _find_large_partitions(row_counts: Counter) -> list[int]:
    return sorted(
        partition
        for partition, count in row_counts.items()
        if count >= _LARGE_PARTITION_ROWS
    )


def _build_partition_filter(partitions: Collection[int]) -> str:
    """Build a partition predicate of bounded length. Long lists become ranges that exclude the widest gaps."""
    sorted_ids = sorted(partitions)
    if len(sorted_ids) <= _LISTED_PARTITIONS:
        return (
            f"{PARTITION} IN ({', '.join(map(str, sorted_ids))})"
            if sorted_ids
            else "false"
        )
    gaps = sorted(pairwise(sorted_ids), key=lambda gap: gap[0] - gap[1])[
        : _PARTITION_RANGES - 1
    ]
    bounds = sorted(
        [sorted_ids[0], sorted_ids[-1], *(bound for gap in gaps for bound in gap)]
    )
    return " OR ".join(
        f"{PARTITION} BETWEEN {low} AND {high}"
        for low, high in zip(bounds[::2], bounds[1::2], strict=True)
    )


class KeyedTable:
    """A Parquet table that stores the declared columns, the partition column and, if declared, ``row_version``.

    ``buckets`` applies only to new tables. An existing table keeps the bucket count in its layout file.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        database: str,
        location: str,
        buckets: int = 1,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.location = location
        self.buckets = buckets
        self.name = f"{database}.`{spec.name}`"
        self._settled, self._pending = (
            f"{database}.`{spec.name}_{state}`" for state in ("settled", "pending")
        )
        self._key = list(spec.key)
        self._stored_columns = {
            **spec.columns,
            **({ROW_VERSION: spec.version} if spec.version else {}),
        }
        self._ddl = to_ddl({**self._stored_columns, PARTITION: "bigint"})
        # Lazily cached base row counts per partition. They affect compaction timing and plan choice, never results.
        self._counted = Counter()

    def create(self) -> None:
        """Register the table in the catalog if it is missing, reusing any files from a previous application."""
        self._finish_switch()
        is_new = not path_exists(self.spark, self.location)
        if is_new:
            self._write_layout(self.location, self.buckets)
        stored_spec, self.buckets = read_table_layout(self.spark, self.location)
        if stored_spec != self.spec:
            validate_schema(
                StructType.fromDDL(stored_spec.ddl), self.spec.ddl, self.name
            )
            raise ValueError(
                f"Table {self.name} is stored with another key or partitioning than is declared"
            )
        if self.spark.catalog.tableExists(self._settled):
            return
        self.spark.sql(
            f"CREATE TABLE {self._settled} ({self._ddl}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic')"
            f" PARTITIONED BY ({PARTITION}) LOCATION {sql_literal(self.location)}"
        )
        if not is_new:
            self.spark.catalog.recoverPartitions(self._settled)
        self._define_view(self._pending_size())

    def read(self) -> DataFrame:
        """Read all rows, selecting only the declared columns."""
        return self._rows().select(*self.spec.columns)

    def read_with_versions(self) -> DataFrame:
        """Read all rows, including ``row_version`` if declared, for jobs that write them back."""
        return self._rows().select(*self._stored_columns)

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Read the partitions containing ``keys``, and possibly some between them. The rest are pruned before listing."""
        partitions = (
            self._placed(keys, self._key)
            .select(PARTITION)
            .na.drop()
            .distinct()
            .collect()
        )
        return (
            self._rows()
            .filter(_build_partition_filter([partition[0] for partition in partitions]))
            .select(*self.spec.columns)
        )

    def read_under(
        self, keys: DataFrame, include_superseded: bool = False
    ) -> DataFrame:
        """Read the rows matching ``keys``, with a few possible false positives, to keep a downstream join small.

        The result includes ``row_version``, if declared. Tasks hold only a Bloom filter of the keys.
        With ``include_superseded``, rows replaced by pending changes are also returned, which skips the merge.
        """
        keys_with_partition = self._placed(keys, self._key)
        batch = _Batch(
            keys_with_partition,
            _count_rows_by_partition(keys_with_partition),
            may_broadcast=False,
        )
        if include_superseded and self._has_pending():
            versions = self.spark.table(self._settled).unionByName(
                self.spark.table(self._pending).drop(CHANGE_NUMBER)
            )
            return batch.narrow(versions, self._key).select(*self._stored_columns)
        return self._stored_under(batch).select(*self._stored_columns)

    def read_across(self, keys: DataFrame) -> DataFrame:
        """Read all rows from the earliest to the latest period in ``keys``, inclusive."""
        period = F.expr(self.spec.period).cast("bigint")
        low, high = keys.agg(
            F.min(period) * self.buckets, (F.max(period) + 1) * self.buckets - 1
        ).first()
        return (
            self._rows()
            .filter(F.col(PARTITION).between(F.lit(low), F.lit(high)))
            .select(*self.spec.columns)
        )

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return self.read().isEmpty()

    def append(self, df: DataFrame) -> None:
        """Append rows without reading the table or validating keys. The caller must ensure that keys are valid."""
        self._write(self._as_stored(df), self._settled)

    def append_scan(self, source_df: DataFrame) -> None:
        """Like :meth:`append`, for a large file scan: each task sorts and writes its input without a shuffle.

        A first pass estimates the average rows per output file. If files would be too small, a shuffle is used instead.
        """
        df = self._as_stored(source_df)
        rows_per_file = (
            df.select(F.spark_partition_id().alias("task"), PARTITION)
            .groupBy("task", PARTITION)
            .count()
        )
        if (rows_per_file.agg(F.avg("count")).first()[0] or 0) < _MIN_ROWS_PER_FILE:
            self._write(df, self._settled)
        else:
            self._insert_into(
                df.sortWithinPartitions(PARTITION, *self._key), self._settled
            )

    def insert(self, df: DataFrame) -> None:
        """Add rows, or none of them if any key is null, repeated or already stored."""
        batch = self._check(df)
        incoming_keys = batch.broadcast_if_few(batch.rows.select(*self._key))
        if (
            self._stored_under(batch)
            .join(incoming_keys, self._key, "left_semi")
            .count()
            > 0
        ):
            raise KeyViolation(
                f"A row for {self.spec.name} has a key that is already stored"
            )
        if batch.sizes:
            self._write(batch.rows, self._settled)

    def upsert(
        self,
        df: DataFrame,
        only_newer: bool = False,
        conflict_filter: Column | bool = True,
    ) -> DataFrame:
        """Insert new rows and fully overwrite existing ones, including with nulls. Unchanged rows cause no write.

        With ``only_newer``, an existing row is kept if its ``row_version`` is at least the incoming one.
        This makes upserts idempotent and independent of batch order.

        Returns, for each incoming key, the resulting row, the ``previous`` values, and the ``action``:
        ``inserted``, or ``updated`` whether or not a value changed.

        ``conflict_filter`` selects the existing rows that may be at least as new as the incoming row: all (``True``),
        none (``False``), or those matching a predicate. Other rows are overwritten without a lookup. The final table is
        the same, but the result includes ``previous`` and ``action`` only when the filter is ``True``.
        """
        batch = self._check(df)
        existing = self._stored_under(batch, conflict_filter)
        columns_to_drop = () if conflict_filter is True else ("previous", "action")
        if not self._has_pending() and self._settled_in(batch.sizes).isEmpty():
            if batch.sizes:
                self._write(batch.rows, self._settled)
            return self._compare(batch, existing.limit(0), only_newer).drop(
                "differs", *columns_to_drop
            )
        if conflict_filter is False:
            if batch.sizes:
                self._apply(batch)
            return batch.rows
        merged = checkpoint(
            self._compare(batch, existing, only_newer).drop(*columns_to_drop)
        )
        changes = merged.filter("differs").select(*self._stored_columns, PARTITION)
        if row_counts := _count_rows_by_partition(changes):
            self._apply(_Batch(changes, row_counts))
        return merged.drop("differs")

    def upsert_with_audit(self, df: DataFrame) -> DataFrame:
        """Upsert and return the full table with ``previous`` values and ``action`` (``kept`` for keys not in ``df``)."""
        previous = F.when(
            F.col("action") == "updated",
            F.struct(*(f"previous.{name}" for name in self.spec.values)),
        )
        actions = self.upsert(df).select(
            *self._key, "action", previous.alias("previous")
        )
        audited = (
            self.read().join(actions, self._key, "left").fillna({"action": "kept"})
        )
        unchanged = F.when(F.col("action") == "kept", F.struct(*self.spec.values))
        return audited.withColumn("previous", F.coalesce("previous", unchanged))

    def fold(self) -> None:
        """Compact pending rows into the base table. Query results are unaffected, even if this is interrupted."""
        pending_counts, _ = self._backlog()
        if pending_counts:
            empty_base_sql = f"(SELECT * FROM {self._settled} WHERE false)"
            self._rewrite(
                _Batch(self.spark.sql(self._merged_sql(empty_base_sql)), pending_counts)
            )
            self._write(
                checkpoint(self.spark.table(self._pending).limit(0)),
                self._pending,
                overwrite=True,
            )
            self._define_view(0)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which is staged and validated before the swap.

        The previous files are retained in a sibling directory with ``retired`` in its name.
        """
        self.switch_to(self.prepare(df))

    def prepare(self, df: DataFrame) -> str:
        """Stage and validate a new snapshot without modifying the live table, and return the staging path."""
        staging_path, staged = self._write_edition(
            [self._clustered(self._as_stored(df))], self.buckets
        )
        validate_keys(staged, self.spec)
        return staging_path

    def switch_to(self, staging_path: str) -> None:
        """Promote a staged snapshot to the live table."""
        move(self.spark, staging_path, f"{self.location}.ready")
        self.create()

    def reorganise(
        self, buckets: int, group_by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Rebucket the table, verify its row count and checksum, and swap it in as :meth:`replace` does.

        Returns the old layout's ``row_count`` for each ``group_by`` group, computed during verification.
        """
        staging_path, staged = self._write_edition(self._regrouped(buckets), buckets)
        checksum = F.sum(F.xxhash64(*self._stored_columns).cast("decimal(38,0)"))
        fingerprint = F.count("*").alias("row_count"), checksum.alias("checksum")
        staged_stats = staged.agg(*fingerprint).first()
        group_stats = materialize(self._rows().groupBy(*group_by).agg(*fingerprint))
        if (
            staged_stats
            != group_stats.selectExpr(
                "coalesce(sum(row_count), 0)", "sum(checksum)"
            ).first()
        ):
            raise RuntimeError(
                f"Table {self.name} changed while it was being reorganised"
            )
        self.switch_to(staging_path)
        return group_stats.drop("checksum")

    def _rows(self) -> DataFrame:
        return self.spark.sql(self._merged_sql(self._settled, self._pending_size()))

    def _settled_in(self, partitions: Collection[int]) -> DataFrame:
        return self.spark.table(self._settled).filter(
            _build_partition_filter(partitions)
        )

    def _settled_size(self, partitions: Collection[int]) -> int:
        """Count the base rows in the given partitions. Counts are cached until the next write to the base table."""
        if uncached := set(partitions) - set(self._counted):
            row_counts = _count_rows_by_partition(self._settled_in(uncached))
            self._counted.update(
                {partition: row_counts[partition] for partition in uncached}
            )
        return sum(self._counted[partition] for partition in partitions)

    def _merged_sql(self, settled: str, pending_count: int = 0) -> str:
        pending = self._pending if self._has_pending() else None
        return build_merge_on_read_sql(
            [*self._stored_columns, PARTITION],
            self._key,
            settled,
            pending,
            pending_count,
        )

    def _pending_size(self) -> int:
        return self.spark.table(self._pending).count() if self._has_pending() else 0

    def _latest(self, pending: DataFrame) -> DataFrame:
        return keep_last(pending, self._key, [CHANGE_NUMBER]).drop(CHANGE_NUMBER)

    def _has_pending(self) -> bool:
        """Return whether the pending table exists, registering it in the catalog when its directory is first found."""
        path = pending_path(self.location)
        if not path_exists(self.spark, path):
            return False
        if not self.spark.catalog.tableExists(self._pending):
            columns = f"{self._ddl}, {CHANGE_NUMBER} bigint"
            self.spark.sql(
                f"CREATE TABLE {self._pending} ({columns}) USING parquet LOCATION {sql_literal(path)}"
            )
            self._define_view(self._pending_size())
        return True

    def _define_view(self, pending_count: int) -> None:
        columns = ", ".join(f"`{name}`" for name in self.spec.columns)
        merged_sql = self._merged_sql(self._settled, pending_count)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS SELECT {columns} FROM ({merged_sql})"
        )

    def _check(self, df: DataFrame) -> _Batch:
        incoming = checkpoint(self._as_stored(df))
        return _Batch(incoming, validate_keys(incoming, self.spec, self.buckets))

    def _stored_under(
        self, batch: _Batch, predicate: Column | bool = True
    ) -> DataFrame:
        """Return a superset of the current rows matching the batch's keys and ``predicate``, filtering before the merge."""
        settled = batch.narrow(
            self.spark.table(self._settled).filter(F.lit(predicate)), self._key
        )
        if not self._has_pending():
            return settled
        pending = self._latest(batch.narrow(self.spark.table(self._pending), self._key))
        pending_keys = batch.broadcast_if_few(pending.select(*self._key))
        return settled.join(pending_keys, self._key, "left_anti").unionByName(pending)

    def _compare(
        self, batch: _Batch, existing: DataFrame, only_newer: bool
    ) -> DataFrame:
        values = F.struct(
            *(name for name in self._stored_columns if name not in self._key)
        )
        incoming = batch.rows.select(*self._key, PARTITION, values.alias("offered"))
        joined = incoming.join(
            existing.select(*self._key, values.alias("previous")), self._key, "left"
        )
        is_stale = F.expr(
            f"offered.{ROW_VERSION} <= previous.{ROW_VERSION}"
            if only_newer
            else "false"
        )
        return joined.withColumn(
            "winner", F.when(is_stale, F.col("previous")).otherwise(F.col("offered"))
        ).selectExpr(
            *(f"`{name}`" for name in self._key),
            "winner.*",
            PARTITION,
            "previous",
            "if(previous IS NULL, 'inserted', 'updated') AS action",
            "winner IS DISTINCT FROM previous AS differs",
        )

    def _apply(self, changes: _Batch) -> None:
        """Append the changes to the pending table and compact if the threshold is reached."""
        pending_counts, last_change_number = self._backlog()
        row_counts = pending_counts + changes.sizes
        should_compact = row_counts.total() >= COMPACTION_RATIO * self._settled_size(
            row_counts
        )
        if should_compact and not pending_counts:
            self._rewrite(changes)
            return
        self._append_pending(changes, last_change_number + 1)
        self._define_view(row_counts.total())
        if should_compact:
            self.fold()

    def _append_pending(self, changes: _Batch, change_number: int) -> None:
        """Append changes to the pending table. It is unpartitioned, so large batches are written without a shuffle."""
        make_dirs(self.spark, pending_path(self.location))
        self._has_pending()
        df = changes.rows.withColumn(CHANGE_NUMBER, F.lit(change_number))
        if changes.is_small:
            self._write(df, self._pending)
        else:
            coalesced = df.coalesce(changes.sizes.total() // _MIN_ROWS_PER_FILE + 1)
            self._insert_into(
                coalesced.sortWithinPartitions(PARTITION, *self._key), self._pending
            )

    def _backlog(self) -> tuple[Counter, int]:
        """Return the pending row count per partition and the latest change number."""
        if not self._has_pending():
            return Counter(), 0
        stats = (
            self.spark.table(self._pending)
            .groupBy(PARTITION)
            .agg(F.count("*"), F.max(CHANGE_NUMBER))
            .collect()
        )
        return Counter({partition: count for partition, count, _ in stats}), max(
            (row[2] for row in stats), default=0
        )

    def _rewrite(self, changes: _Batch) -> None:
        """Merge the changes into the base table, overwriting the affected partitions in a single job.

        For large batches, large partitions shuffle only the rows that may be replaced.
        """
        settled = self._settled_in(changes.sizes)
        keys = changes.rows.select(*self._key)

        def merge_changes(existing: DataFrame) -> DataFrame:
            unchanged = existing.join(
                changes.broadcast_if_few(keys), self._key, "left_anti"
            )
            return unchanged.unionByName(changes.rows).hint("rebalance", PARTITION)

        if len(changes.sizes) > _LISTED_PARTITIONS:
            settled = settled.join(
                F.broadcast(changes.rows.select(PARTITION).distinct()),
                PARTITION,
                "left_semi",
            )
        row_counts = (
            Counter() if changes.is_small else _count_rows_by_partition(settled)
        )
        if large_partitions := _find_large_partitions(row_counts):
            key_filter = KeyFilter(self._key, changes.sizes.total())
            is_large = F.col(PARTITION).isin(large_partitions)
            candidates = key_filter.candidates(
                settled.filter(is_large), keys
            ).unionByName(settled.filter(~is_large))
            df = key_filter.others(
                self._in_shares(large_partitions, row_counts), keys
            ).unionByName(merge_changes(candidates))
        else:
            df = merge_changes(settled)
        self._insert_into(
            df.sortWithinPartitions(PARTITION, *self._key),
            self._settled,
            overwrite=True,
        )

    def _in_shares(self, partitions: Collection[int], row_counts: Counter) -> DataFrame:
        """Read large base partitions at about one output file per task, grouping them to cap the number of scans."""

        def scan_partitions(group: tuple[int, ...]) -> DataFrame:
            df = self.spark.table(self._settled).filter(F.col(PARTITION).isin(*group))
            # Use at least two tasks per scan, because Spark runs a union of single partitions as one task.
            return df.coalesce(
                sum(row_counts[partition] for partition in group) // _ROWS_PER_FILE + 2
            )

        return reduce(
            DataFrame.union,
            map(
                scan_partitions,
                batched(partitions, ceil(len(partitions) / _PARTITIONS_PER_WRITE)),
            ),
        )

    def _regrouped(self, buckets: int) -> Iterator[DataFrame]:
        """Yield all current rows in chunks, each partitioned and sorted for the new bucket count.

        A row's period never changes, so a large partition's files are merged and sorted by the tasks that read them.
        Only small partitions, pending rows and the base rows they may replace are shuffled.
        """

        def rebucket(df: DataFrame) -> DataFrame:
            return df.select(
                *self._stored_columns,
                _partition_id(self.spec, buckets).alias(PARTITION),
            )

        uncounted = self.spark.table(self._settled).filter(
            ~F.col(PARTITION).isin(list(self._counted))
        )
        row_counts, (pending_counts, _) = (
            self._counted + _count_rows_by_partition(uncounted),
            self._backlog(),
        )
        large_partitions = _find_large_partitions(row_counts)
        yield self._clustered(
            rebucket(self._rows().filter(~F.col(PARTITION).isin(large_partitions)))
        )
        for partitions in batched(large_partitions, _PARTITIONS_PER_WRITE):
            df = rebucket(self._in_shares(partitions, row_counts))
            if pending_count := sum(
                pending_counts[partition] for partition in partitions
            ):
                pending = self.spark.table(self._pending).filter(
                    _build_partition_filter(partitions)
                )
                key_filter = KeyFilter(self._key, pending_count)
                candidates = key_filter.candidates(
                    self._settled_in(partitions), pending
                )
                unchanged = candidates.join(
                    disable_broadcast(pending.select(*self._key)),
                    self._key,
                    "left_anti",
                )
                merged = rebucket(unchanged.unionByName(self._latest(pending))).hint(
                    "rebalance", PARTITION
                )
                df = key_filter.others(df, pending).unionByName(merged)
            yield df.sortWithinPartitions(PARTITION, *self._key)

    def _write_edition(
        self, chunks: Iterable[DataFrame], buckets: int
    ) -> tuple[str, DataFrame]:
        """Write a full snapshot to a staging directory next to the table, and return its path and contents."""
        staging_path = f"{self.location}.{generate_unique_name('edition')}"
        for df in chunks:
            df.write.mode("append").partitionBy(PARTITION).parquet(staging_path)
        self._write_layout(staging_path, buckets)
        return staging_path, self.spark.read.schema(self._ddl).parquet(staging_path)

    def _write_layout(self, path: str, buckets: int) -> None:
        if buckets < 1:
            raise ValueError("A table needs at least one bucket")
        write_text(
            self.spark,
            f"{path}/{LAYOUT_FILE}",
            json.dumps(asdict(self.spec) | {"buckets": buckets}),
        )

    def _finish_switch(self) -> None:
        """Swap in a staged snapshot that is marked ready, including one left by an interrupted application."""
        if not path_exists(self.spark, f"{self.location}.ready"):
            return
        self._counted.clear()
        for table in (self._settled, self._pending):
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        if path_exists(self.spark, self.location):
            move(
                self.spark,
                self.location,
                f"{self.location}.{generate_unique_name('retired')}",
            )
        move(self.spark, f"{self.location}.ready", self.location)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        if self.spec.version and ROW_VERSION not in df.columns:
            df = df.withColumn(ROW_VERSION, F.lit(None))
        return self._placed(df, list(self._stored_columns))

    def _placed(self, df: DataFrame, columns: list[str]) -> DataFrame:
        """Select ``columns`` cast to their declared types (hashes are type-sensitive) and add the partition column."""
        typed = df.selectExpr(
            *(
                f"CAST(`{name}` AS {self._stored_columns[name]}) AS `{name}`"
                for name in columns
            )
        )
        return typed.withColumn(PARTITION, _partition_id(self.spec, self.buckets))

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort by key. Rebalancing splits large partitions and coalesces small ones for even file sizes."""
        return df.hint("rebalance", PARTITION).sortWithinPartitions(
            PARTITION, *self._key
        )

    def _write(self, df: DataFrame, table: str, overwrite: bool = False) -> None:
        self._insert_into(self._clustered(df), table, overwrite)

    def _insert_into(self, df: DataFrame, table: str, overwrite: bool = False) -> None:
        if table == self._settled:
            self._counted.clear()
        df.select(*self.spark.table(table).columns).write.insertInto(table, overwrite)
        # A micro-batch DataFrame belongs to another session, so refresh to make its write visible in this one.
        self.spark.catalog.refreshTable(table)
