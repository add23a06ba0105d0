"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition produces a run with one entry per distinct text. Runs are then merged along a binomial tree:
each round merges the runs whose ids differ only in their lowest bits. Runs are repartitioned by digest range
instead of being sent to a single task, so the data per task stays constant as runs become fewer and longer.
Each run is already deduplicated, which avoids skew: a merge sees at most one entry per input run, even for a
text that makes up a third of the corpus. The text itself is never shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.joins import salted_join, deduplicate_by_id, anti_join_by_id
from airledger.workspace import materialize

LEVELS_PER_ROUND = 4
_LEAF_SLICE_BITS = 8
_FINGERPRINT_COLUMNS = ["digest", "length", "checksum"]
# Single spaces are already normalised, and skipping them avoids nearly all replacements.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(text, 256))


def find_exact_duplicates(
    documents: DataFrame,
    levels_per_round: int = LEVELS_PER_ROUND,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return one row per document: doc_id, keep_id, group_size, kept and the binary ``digest`` of its normalised text.

    Texts are duplicates if they match after collapsing ASCII whitespace to single spaces. The smallest ``doc_id``
    in each group is kept. Digest matches are verified at every level by length and an independent 64-bit checksum,
    so a ``digest`` collision alone cannot cause a false match. Each round covers ``levels_per_round`` levels of
    the tree, giving a merge fan-in of ``2 ** levels_per_round``.

    Null text is treated as empty, and long texts are never truncated. Rows with a null id and extra columns are
    ignored, and rows are deduplicated by id. Empty input returns no rows.
    """
    return _find_duplicates(
        deduplicate_by_id(documents.select("doc_id", "text")), levels_per_round, digest
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return one row per document kept by :func:`find_exact_duplicates`, preserving all columns."""
    documents = deduplicate_by_id(documents)
    return anti_join_by_id(
        documents,
        _find_duplicates(documents, LEVELS_PER_ROUND, sha256).filter(~F.col("kept")),
    )


def _find_duplicates(
    documents: DataFrame, levels_per_round: int, digest: Callable[[Column], Column]
) -> DataFrame:
    if levels_per_round < 1:
        raise ValueError("levels_per_round must be at least 1")
    fingerprints = materialize(_compute_fingerprints(documents, digest))
    tree_height = (fingerprints.agg(F.max("run")).first()[0] or 0).bit_length()

    runs = fingerprints.groupBy("run", *_FINGERPRINT_COLUMNS).agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("count")
    )
    for level in range(0, tree_height, levels_per_round):
        runs = _merge_round(
            runs, levels_per_round, _LEAF_SLICE_BITS + level + levels_per_round
        )
    groups = materialize(runs.filter("count > 1").drop("run"))

    keep_id = F.coalesce("keep_id", "doc_id")
    return salted_join(
        fingerprints.drop("run"),
        groups,
        _FINGERPRINT_COLUMNS,
        ["doc_id"],
        "left",
        counts=groups,
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("count", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "digest",
    )


def _compute_fingerprints(
    documents: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    normalised = F.regexp_replace(
        F.coalesce("text", F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )
    return documents.select("doc_id", normalised.alias("text")).select(
        "doc_id",
        F.spark_partition_id().alias("run"),
        digest(F.col("text")).alias("digest"),
        F.octet_length("text").alias("length"),
        F.xxhash64("text").alias("checksum"),
    )


def _merge_round(runs: DataFrame, levels: int, slice_bits: int) -> DataFrame:
    """Merge sibling runs within each digest range, aggregating to one row per fingerprint."""
    digest_prefix = F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long")
    with_partition_keys = runs.withColumns(
        {
            "run": F.shiftright("run", levels),
            "slice": F.shiftright(digest_prefix, max(0, 56 - slice_bits)),
        }
    )
    slice_window = Window.partitionBy("run", "slice").orderBy(*_FINGERPRINT_COLUMNS)
    peer_window = slice_window.rangeBetween(Window.currentRow, Window.currentRow)
    merged = with_partition_keys.select(
        "run",
        *_FINGERPRINT_COLUMNS,
        F.min("keep_id").over(peer_window).alias("keep_id"),
        F.sum("count").over(peer_window).alias("count"),
        (F.row_number().over(slice_window) == F.rank().over(slice_window)).alias(
            "is_first"
        ),
    )
    return merged.filter("is_first").drop("is_first")
