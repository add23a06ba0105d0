"""Process whole groups within tasks, with a size check that routes oversized groups to a distributed path."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.workspace import checkpoint, materialize, register_module_by_value

register_module_by_value(__name__)

# Maximum number of rows from a single group that a task may hold in memory.
GROUP_ROW_LIMIT = 200_000

Method = Callable[[DataFrame], DataFrame]
FrameFunction = Callable[[pd.DataFrame], pd.DataFrame]


def dispatch_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    small: Method,
    large: Method,
    limit: int = GROUP_ROW_LIMIT,
) -> DataFrame:
    """Apply ``small`` to groups of at most ``limit`` rows and ``large`` to the rest.

    Both must produce the same result: ``small`` may load a whole group into one task, while ``large``
    must not. ``keys`` must not be null.
    """
    oversized_keys = checkpoint(
        df.groupBy(*keys).count().where(F.col("count") > limit).drop("count")
    )
    if oversized_keys.isEmpty():
        return small(df)
    oversized_keys = materialize(oversized_keys)
    return small(df.join(oversized_keys, list(keys), "left_anti")).unionByName(
        large(df.join(oversized_keys, list(keys), "left_semi"))
    )


def map_whole_groups(
    df: DataFrame, keys: Sequence[str], function: FrameFunction, schema: str
) -> DataFrame:
    """Like ``applyInPandas``, but ``function`` receives many whole groups at once, sorted by key.

    Millions of tiny groups then cost one vectorised call per Arrow batch instead of one call each.
    The caller is responsible for bounding the group size.
    """
    clustered_df = df.repartition(*keys).sortWithinPartitions(*keys)
    return clustered_df.mapInPandas(
        partial(_apply_to_groups, list(keys), function), schema
    )


def _apply_to_groups(
    keys: list[str], function: FrameFunction, batches: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Apply ``function`` to complete groups, buffering each batch's last group as it may continue in the next."""
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        in_last_group = np.logical_and.reduce(
            [batch[key] == batch[key].iloc[-1] for key in keys]
        )
        if not in_last_group.all():
            yield function(
                pd.concat([*buffer, batch[~in_last_group]], ignore_index=True)
            )
            buffer = []
        buffer.append(batch[in_last_group])
    if buffer:
        yield function(pd.concat(buffer, ignore_index=True))
