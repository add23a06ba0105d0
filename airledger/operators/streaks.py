"""Detection of streaks of consecutive rows (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airledger.functions.times import floor_div

_BLOCK_LENGTH = 4_096


def consecutive_group_id(keys: Sequence[str], period_column: str) -> Column:
    """Return an id shared by the rows of a group that have consecutive ``period_column`` values.

    Each group is processed in a single task, so use this only for bounded periods such as hours, days or months.
    """
    return F.col(period_column) - F.row_number().over(
        Window.partitionBy(*keys).orderBy(period_column)
    )


def streak_number(continues_streak: Column, window: WindowSpec) -> Column:
    """Number the streaks in an ordered window from 1. A row starts a new streak unless ``continues_streak`` is true."""
    return F.count_if(~continues_streak.eqNullSafe(True)).over(window)


def add_streak_length(
    df: DataFrame,
    keys: Sequence[str],
    sequence_column: str,
    condition: Column,
    output_column: str,
    block_length: int = _BLOCK_LENGTH,
) -> DataFrame:
    """Add the number of consecutive rows in the group that satisfy ``condition``, ending at the current row.

    Rows are ordered by ``sequence_column``, an integer that is unique within a group; gaps do not break a streak.
    Groups of any size are supported: the sequence is processed in blocks, and only block summaries are carried forward.
    """
    block_keys = [*keys, "_block"]
    block_window = Window.partitionBy(*block_keys).orderBy(sequence_column)
    numbered = (
        df.withColumn("_block", floor_div(F.col(sequence_column), block_length))
        .withColumn("_place", F.row_number().over(block_window))
        .withColumn(
            "_last_break", F.max(F.when(~condition, F.col("_place"))).over(block_window)
        )
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_break = F.max(F.col("_rows_before") + F.col("_last_break")).over(
        preceding_blocks
    )
    block_offsets = (
        numbered.groupBy(*block_keys)
        .agg(F.count("*").alias("_rows"), F.max("_last_break").alias("_last_break"))
        .withColumn(
            "_rows_before", F.coalesce(F.sum("_rows").over(preceding_blocks), F.lit(0))
        )
        .select(
            *block_keys,
            (F.col("_rows_before") - F.coalesce(previous_break, F.lit(0))).alias(
                "_carried"
            ),
        )
    )
    streak_length = F.expr("coalesce(_place - _last_break, _place + _carried)")
    return numbered.join(block_offsets, block_keys).select(
        *df.columns, streak_length.alias(output_column)
    )
