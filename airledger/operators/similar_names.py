"""Fuzzy name matching by edit distance, without a cross join or false negatives.

Each name gets signatures (blocking keys) such that any two names within the maximum distance share at least one.
Short names use every variant with up to ``max_edits`` characters deleted. Long names would have too many variants,
so they are split into ``max_edits + 1`` segments, at least one of which must be unchanged. Names fall back to
deletion variants when a segment is so frequent that joining on it would cost more than generating them.
"""

import math
import unicodedata
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.workspace import disable_broadcast

_MAX_SHORT_NAME_LENGTH = 32


def normalize_name(name: Column) -> Column:
    """Normalize to Unicode NFD, strip combining marks and lowercase. Uses a UDF because Spark has no built-in NFD."""

    @F.pandas_udf("string")
    def normalize_nfd(names: pd.Series) -> pd.Series:
        return names.map(partial(unicodedata.normalize, "NFD"), na_action="ignore")

    return F.lower(F.regexp_replace(normalize_nfd(name), r"\p{M}", ""))


def find_similar_pairs(
    query_names: DataFrame, reference_names: DataFrame, max_edits: int
) -> DataFrame:
    """Return all query (``wanted``) and reference (``known``) name pairs with edit ``distance`` up to ``max_edits``.

    Each input must have a single string column. Names are deduplicated before the join.
    """
    query_names, reference_names = (
        names.toDF("name").na.drop().distinct()
        for names in (query_names, reference_names)
    )
    reference_segments = _hash_segments(reference_names, max_edits + 1, slack=0)
    estimated_variant_count = F.pow(
        F.max(F.length("name")), max_edits
    ) / math.factorial(max_edits)
    frequent_signatures = (
        reference_segments.groupBy("signature")
        .agg((F.count("*") > estimated_variant_count).alias("is_crowded"))
        .where("is_crowded")
    )

    def build_signatures(
        names: DataFrame, segments: DataFrame, max_short_name_length: int
    ) -> DataFrame:
        fallback_names = segments.join(
            frequent_signatures, "signature", "left_semi"
        ).select("name")
        names_to_expand = (
            names.where(F.length("name") <= max_short_name_length)
            .union(fallback_names)
            .distinct()
        )
        return _hash_deletion_variants(names_to_expand, max_edits).unionByName(
            segments.join(frequent_signatures, "signature", "left_anti")
        )

    reference_signatures = build_signatures(
        reference_names, reference_segments, _MAX_SHORT_NAME_LENGTH
    )
    query_signatures = build_signatures(
        query_names,
        _hash_segments(query_names, max_edits + 1, max_edits),
        _MAX_SHORT_NAME_LENGTH + max_edits,
    )
    return (
        query_signatures.toDF("wanted", "signature")
        .join(
            disable_broadcast(reference_signatures.toDF("known", "signature")),
            "signature",
        )
        .select("wanted", "known")
        .distinct()
        .withColumn("distance", F.levenshtein("wanted", "known", max_edits))
        .where("distance >= 0")
    )


def _hash_deletion_variants(names: DataFrame, max_deletions: int) -> DataFrame:
    """Hash every variant of each name formed by deleting up to ``max_deletions`` characters, from left to right."""
    variants = names.selectExpr("name", "name AS variant", "1 AS place")
    for _ in range(max_deletions):
        # Deleting at the position after the last character is a no-op.
        variants = variants.withColumn(
            "place", F.expr("explode(sequence(place, length(variant) + 1))")
        )
        variants = variants.withColumn(
            "variant", F.expr("overlay(variant PLACING '' FROM place FOR 1)")
        )
    return variants.select("name", F.xxhash64("variant").alias("signature"))


def _hash_segments(names: DataFrame, num_segments: int, slack: int) -> DataFrame:
    """Hash the segments of each long name, varying the name length and segment positions by up to ``slack``."""
    offsets = F.explode(F.sequence(F.lit(-slack), F.lit(slack)))
    start = f"size * piece DIV {num_segments}"
    end = f"size * (piece + 1) DIV {num_segments}"
    return (
        names.withColumn("stretch", offsets)
        .withColumn("size", F.length("name") + F.col("stretch"))
        .where(F.col("size") > _MAX_SHORT_NAME_LENGTH)
        .withColumn("piece", F.explode(F.lit(list(range(num_segments)))))
        .withColumn("shift", offsets)
        .selectExpr(
            "name",
            f"xxhash64(size, piece, substring(name, int({start} + shift + 1), int({end} - {start})))",
        )
        .toDF("name", "signature")
    )
