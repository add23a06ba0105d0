"""Quarantine for rows rejected during a load, retained for inspection instead of being dropped."""

import logging
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from airledger.workspace import generate_temp_path

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RejectStore:
    """A directory with one Parquet dataset per category of rejected rows. Rerunning a load appends duplicates."""

    spark: SparkSession
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create a store in a new temporary directory, for jobs that have no warehouse."""
        return cls(spark, generate_temp_path(spark, "rejects"))

    def add(self, category: str, df: DataFrame) -> None:
        """Append rejected rows, which by convention include a ``reason`` column."""
        df.write.mode("append").parquet(f"{self.folder}/{category}")
        logger.info(
            "Rejected %s, if any, are in %s/%s", category, self.folder, category
        )

    def read(self, category: str) -> DataFrame:
        """Read all rejected rows in the given category."""
        return self.spark.read.parquet(f"{self.folder}/{category}")
