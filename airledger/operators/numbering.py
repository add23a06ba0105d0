"""Running totals and row numbers over groups too large for one window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.workspace import materialize


def add_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``so_far``, the cumulative sum of ``weight`` within each group, and the group's ``total``.

    Rows are range-partitioned into similarly sized partitions regardless of group size. Each partition is summed
    independently, so the group-wide window only processes one subtotal per group and partition.
    ``keys`` must not be null, and ``order_by`` must be unique within a group.
    """
    weighted = df.withColumn("_weight", weight)
    partitioned = materialize(
        weighted.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    subtotal = F.sum("_weight")
    offsets = partitioned.groupBy(*keys, "_range").agg(
        (F.sum(subtotal).over(group_window.orderBy("_range")) - subtotal).alias(
            "_offset"
        ),
        F.sum(subtotal).over(group_window).alias("total"),
    )
    partition_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("_offset") + subtotal.over(partition_window)
    return partitioned.join(offsets, [*keys, "_range"]).select(
        *df.columns, running_total.alias("so_far"), "total"
    )


def add_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers 1..N within each group, or across the whole DataFrame if ``keys`` is empty."""
    return (
        add_running_total(df, keys, order_by, F.lit(1))
        .withColumnRenamed("so_far", output_column)
        .drop("total")
    )
