"""Join helpers that handle key skew and avoid shuffling document text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.workspace import materialize, disable_broadcast

BROADCAST_ID_LIMIT = 1_000_000
_MIN_ROWS_PER_SALT = 100


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_max_rows_per_salt(df: DataFrame) -> int:
    """Return the row limit for one key in a task: half an average partition, but at least ``_MIN_ROWS_PER_SALT``."""
    return max(_MIN_ROWS_PER_SALT, df.count() // (2 * get_shuffle_partitions(df)))


def assign_salt(num_salts: Column, *salt_columns: str) -> Column:
    """Return the salt for a row on the skewed side of a join. It is deterministic across task retries."""
    return F.pmod(F.xxhash64(*salt_columns), num_salts)


def explode_salts(num_salts: Column) -> Column:
    """Replicate a row on the non-skewed side of a join once per salt."""
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of ``df`` with a hash of ``salt_columns``.

    A key is hot if its row count exceeds half an average partition, so at most about two keys per partition are
    broadcast. ``counts`` can supply a precomputed ``count`` for the frequent keys. ``df`` is evaluated more
    than once.
    """
    rows_per_salt = get_max_rows_per_salt(df)
    counts = df.groupBy(*keys).count() if counts is None else counts
    hot_keys_df = counts.filter(F.col("count") > rows_per_salt).select(
        *keys, F.ceil(F.col("count") / rows_per_salt).alias("_salts")
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(F.broadcast(hot_keys_df), list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_df = add_salt(df, assign_salt(num_salts, *salt_columns))
    replicated_df = add_salt(lookup_df, explode_salts(num_salts))
    return salted_df.join(disable_broadcast(replicated_df), [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_by_id(documents: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join a narrow table on ``doc_id``, broadcasting up to ``BROADCAST_ID_LIMIT`` rows to avoid shuffling text."""
    lookup_df = materialize(lookup_df)
    can_broadcast = lookup_df.count() <= BROADCAST_ID_LIMIT
    return documents.join(
        F.broadcast(lookup_df) if can_broadcast else disable_broadcast(lookup_df),
        "doc_id",
        how,
    )


def anti_join_by_id(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_df``, preserving column order."""
    return join_by_id(documents, excluded_df.select("doc_id"), "left_anti").select(
        *all_columns(documents)
    )


def all_columns(df: DataFrame) -> list[Column]:
    """Return every column of ``df``, quoting names so that special characters are safe."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and deduplicate by id, keeping the row whose text sorts first.

    Only the ids are read and shuffled unless there are duplicates.
    """
    valid_df = documents.filter(F.col("doc_id").isNotNull())
    if valid_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_df
    row_struct = F.struct(*all_columns(valid_df))
    first_row = F.min_by(
        row_struct, F.struct("text", F.xxhash64(F.to_json(row_struct)))
    )
    return valid_df.groupBy("doc_id").agg(first_row.alias("row")).select("row.*")
