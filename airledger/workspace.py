"""Shared storage that survives executor loss, and helpers for running Spark tasks."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context

from py4j.java_gateway import JavaObject
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from airledger.operators.key_filter import KeyFilter

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
# About 50 MB as a hash table.
BROADCAST_KEY_LIMIT = 500_000
_SUCCESS_MARKER = "_finished"
_STAGES_TO_RELEASE: ContextVar[list[str]] = ContextVar("stages_to_release")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airledger-"))
    return sc.getCheckpointDir()


def generate_unique_name(prefix: str) -> str:
    """Return a unique name that is valid as both a directory name and a SQL identifier."""
    return f"{prefix}_{uuid.uuid4().hex}"


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{generate_unique_name(prefix)}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists. Works on any file system the session can access."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted paths of a directory's entries. Raises if the directory does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return sorted(status.getPath().toString() for status in fs.listStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    if path_exists(spark, target) or not fs.rename(
        source_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"Could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating its parent directory if needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog and file readers resolve relative paths differently."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    This truncates the lineage, survives executor loss, and gives downstream joins accurate size statistics.
    """
    spark = rows.sparkSession
    staging_dir = generate_temp_path(spark, "stage")
    rows.write.parquet(staging_dir)
    _STAGES_TO_RELEASE.get([]).append(staging_dir)
    return spark.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def releasing_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the staging directories that :func:`materialize` wrote inside the block.

    The block must write its results elsewhere, since DataFrames backed by those directories become unreadable.
    """
    staging_dirs: list[str] = []
    reset_token = _STAGES_TO_RELEASE.set(staging_dirs)
    try:
        yield
    finally:
        _STAGES_TO_RELEASE.reset(reset_token)
        for staging_dir in staging_dirs:
            fs, hadoop_path = _get_fs_and_path(spark, staging_dir)
            fs.delete(hadoop_path, True)


def write_once(
    spark: SparkSession, output_dir: str, build_df: Callable[[], DataFrame]
) -> str:
    """Idempotently write the result of ``build_df`` as Parquet under ``output_dir`` and return its path.

    Each attempt writes to its own directory and adds a success marker, so completed output is reused and partial
    output is never read. Staging directories created during the computation are deleted.
    """
    for attempt_dir in (
        list_dir(spark, output_dir) if path_exists(spark, output_dir) else []
    ):
        if path_exists(spark, f"{attempt_dir}/{_SUCCESS_MARKER}"):
            return attempt_dir
    attempt_dir = qualify_path(spark, f"{output_dir}/{generate_unique_name('attempt')}")
    with releasing_stages(spark):
        build_df().write.parquet(attempt_dir)
    write_text(spark, f"{attempt_dir}/{_SUCCESS_MARKER}", "")
    return attempt_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory. Spark can clean up the checkpoint once it is unused.

    This is faster than :func:`materialize`, but gives downstream joins no size statistics.
    """
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently so that small stages do not leave the cluster idle.

    Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    for future in futures:
        future.result()


def split_count(scan: DataFrame) -> int:
    """Return the number of partitions in a file scan without triggering a job."""
    return scan.rdd.getNumPartitions()


def spread(scan: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a file scan across all cores ahead of expensive per-row processing.

    Skips the shuffle if the scan already has enough partitions, as any large scan does.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan
        if split_count(scan) >= parallelism
        else scan.repartition(parallelism, partition_key)
    )


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame whose size Spark would badly underestimate.

    Spark bases its estimate on input file sizes, which is misleading for highly compressed keys and exploded rows.
    """
    return rows.hint("merge")


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows with no match in ``keys_df``. A few false positives remain if it is too large to broadcast.

    This keeps rows that are irrelevant to a batch out of a downstream aggregation, without shuffling them.
    """
    if (num_keys := keys_df.count()) > BROADCAST_KEY_LIMIT:
        return KeyFilter(keys_df.columns, num_keys).candidates(rows, keys_df)
    return rows.join(keys_df.hint("broadcast"), keys_df.columns, "left_semi")


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
