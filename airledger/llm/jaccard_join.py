"""Exact Jaccard similarity join on word shingles, using prefix filtering on token combinations.

Documents are converted to sets of weighted tokens (:mod:`shingles`) and joined on their prefix signatures
(:mod:`prefix_signatures`). Candidate pairs that pass the size, position and parity-sketch filters are verified by
their exact overlap.

Clustering does not need every edge. In each round, a few *pivots* per signature are verified against its other
sets and then removed from it, and sets that are already connected are not compared again. A signature is resolved
once all its remaining sets are connected. A large cluster of near-duplicates therefore costs a few comparisons per
document. The number of pivots grows each round, so every pair that could merge two clusters is eventually checked.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.components import connected_components
from airledger.llm.joins import salted_join, deduplicate_by_id, anti_join_by_id
from airledger.llm.prefix_signatures import SIGNATURE_SCHEMA, PrefixScheme
from airledger.llm.shingles import POSTINGS_PER_BUCKET, build_shingle_sets
from airledger.workspace import materialize, disable_broadcast

THRESHOLD, SHINGLE_WORDS = 0.8, 5
FREQUENCY_CLASS_LIMITS = (64, 64**2)
_FIRST_PIVOTS, _PIVOT_GROWTH = 16, 16


class JaccardJoin:
    """A similarity index over a corpus, for finding near-duplicate clusters or all matching pairs.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's set holds its distinct shingles of
    ``shingle_words`` words, or all its words as one shingle if it has fewer. Two documents match if the Jaccard
    similarity of their sets is at least ``threshold``, compared using integer arithmetic. Tokens in up to
    ``class_limits[0]`` sets are indexed individually, those in up to ``class_limits[1]`` in pairs, and so on.

    Null or blank text has an empty set and matches nothing. Long texts are never truncated. Rows with a null id
    are ignored, rows are deduplicated by id, and empty input returns no rows. Extra columns do not affect
    matching, regardless of name.
    """

    def __init__(
        self,
        documents: DataFrame,
        threshold: float = THRESHOLD,
        shingle_words: int = SHINGLE_WORDS,
        class_limits: Sequence[int] = FREQUENCY_CLASS_LIMITS,
        bucket_postings: int = POSTINGS_PER_BUCKET,
    ) -> None:
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingle_words at least 1"
            )
        scheme = PrefixScheme(
            Fraction(threshold).limit_denominator(), sorted(class_limits)
        )
        self._part, self._whole = scheme.threshold.as_integer_ratio()
        self._documents = deduplicate_by_id(documents)
        sets = build_shingle_sets(self._documents, shingle_words, bucket_postings)
        can_meet_threshold = (
            _sum_weights(F.col("tokens.weight")) * self._whole
            >= F.col("size") * self._part
        )
        self._members = sets.members
        self._sets = materialize(sets.shared.filter(can_meet_threshold))
        # Two sets can match only if the symmetric difference of their shared shingles is within their combined slack.
        slack = F.expr(
            f"shared - size * {2 * self._part} DIV {self._part + self._whole}"
        )
        entries = self._sets.mapInArrow(scheme.sign, SIGNATURE_SCHEMA)
        self._entries = materialize(
            entries.withColumns({"slack": slack, "label": F.col("set_id")})
        )

    def groups(self) -> DataFrame:
        """Return one row per document: doc_id, n_shingles, component_id and set_id.

        ``component_id`` is the smallest id in the document's connected component, and ``set_id`` is the smallest id
        with an identical shingle set.
        """
        labels = self._label_sets()
        return salted_join(
            self._members, labels, ["set_id"], ["doc_id"], "left"
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("label", "set_id").alias("component_id"),
            "set_id",
        )

    def first_of_each_group(self) -> DataFrame:
        """Return the row with the smallest id in each cluster, preserving all columns."""
        return anti_join_by_id(
            self._documents, self.groups().filter("doc_id <> component_id")
        )

    def links(self) -> DataFrame:
        """Return each matching pair of distinct sets once: set_id, other_id (the larger id) and similarity.

        The output is quadratic in the size of a near-duplicate cluster. Use :meth:`groups` to deduplicate.
        """
        pairs = _pairs(self._entries.withColumn("is_pivot", F.lit(True)))
        return self._verify(pairs).select("set_id", "other_id", "similarity")

    def _label_sets(self) -> DataFrame:
        labels = self._sets.select("set_id", F.col("set_id").alias("label"))
        entries, num_pivots = self._entries, _FIRST_PIVOTS
        while not (
            unresolved := materialize(_find_unresolved_signatures(entries))
        ).isEmpty():
            entries = materialize(_choose_pivots(entries, unresolved, num_pivots))
            edges = self._verify(_pairs(entries, unresolved))
            components = connected_components(
                edges.selectExpr("label AS node", "other_label AS neighbour")
            )
            joined = salted_join(
                labels,
                components.withColumnRenamed("node", "label"),
                ["label"],
                ["set_id"],
                "left",
            )
            labels = materialize(
                joined.select("set_id", F.coalesce("component", "label").alias("label"))
            )
            pending = entries.filter("waits").drop("label", "is_pivot", "waits")
            entries = materialize(pending.join(labels, "set_id"))
            num_pivots = num_pivots * _PIVOT_GROWTH
        return labels

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs whose exact ``similarity`` meets the threshold."""
        sets = self._sets.select(
            "set_id",
            "size",
            F.map_from_arrays("tokens.token", "tokens.weight").alias("weights"),
        )
        other_sets = sets.toDF("other_id", "other_size", "other_weights")
        with_other = salted_join(
            materialize(pairs), other_sets, ["other_id"], ["set_id"]
        )
        common = F.map_zip_with(
            "weights", "other_weights", lambda _, x, y: F.when(x == y, x).otherwise(0)
        )
        scored = with_other.join(disable_broadcast(sets), "set_id").withColumn(
            "overlap", _sum_weights(F.map_values(common))
        )
        union_size = F.col("size") + F.col("other_size") - F.col("overlap")
        is_match = (
            F.col("overlap") * (self._whole + self._part)
            >= (F.col("size") + F.col("other_size")) * self._part
        )
        return scored.filter(is_match).select(
            *pairs.columns, (F.col("overlap") / union_size).alias("similarity")
        )


def _find_unresolved_signatures(entries: DataFrame) -> DataFrame:
    """Return signatures that span multiple labels, with their set ``count``, most frequent label and size bounds.

    The ``leader`` is the set with the fewest shingles unique to it, i.e. the near-duplicate closest to the original.
    """
    unshared_count = (F.col("size") - F.col("shared")).alias("own")
    centrality = F.struct(
        unshared_count, (-F.col("largest_partner")).alias("narrowness"), "set_id"
    )
    by_label = entries.groupBy("signature", "label").agg(
        F.count("*").alias("count"),
        F.min(centrality).alias("central"),
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("largest"),
    )
    signatures = by_label.groupBy("signature").agg(
        F.sum("count").alias("count"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.max_by("label", "count").alias("main_label"),
        F.min("central")["set_id"].alias("leader"),
        F.min("smallest").alias("smallest"),
        F.max("largest").alias("largest"),
    )
    return signatures.filter("outsiders > 0 AND smallest <= largest")


def _choose_pivots(
    entries: DataFrame, unresolved: DataFrame, num_pivots: int
) -> DataFrame:
    """Flag up to about ``num_pivots`` sets per signature with ``is_pivot``, and deferred sets with ``waits``.

    Every cross-label pair includes a set outside the most frequent label. If there are few such sets, they become
    the pivots and resolve the signature. Otherwise the pivots are the leader and, from the second round on, sets
    sampled by a hash that favours the same sets across all signatures.
    """
    joined = salted_join(
        entries, unresolved, ["signature"], ["set_id"], counts=unresolved
    )
    is_final_round = F.col("outsiders") <= num_pivots
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64("set_id", F.lit(num_pivots)), 11) / 2.0**53
    )
    is_sampled = (F.col("set_id") == F.col("leader")) | (
        uniform_hash * F.col("count") < num_pivots // _FIRST_PIVOTS - 1
    )
    return joined.filter("smallest <= largest_partner AND size <= largest").select(
        *entries.columns,
        F.when(is_final_round, F.col("label") != F.col("main_label"))
        .otherwise(is_sampled)
        .alias("is_pivot"),
        (~is_final_round & ~is_sampled).alias("waits"),
    )


def _pairs(entries: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Return distinct (set, pivot) candidate pairs that share a signature, differ in label and pass all filters."""
    pivots = entries.filter("is_pivot").select(
        "signature", F.struct("*").alias("other")
    )
    joined = salted_join(entries, pivots, ["signature"], ["set_id"], counts=counts)
    hamming_distance = (
        "bit_count(low_bits ^ other.low_bits) + bit_count(high_bits ^ other.high_bits)"
    )
    candidates = (
        joined.filter(
            "label <> other.label AND (NOT is_pivot OR set_id < other.set_id)"
        )
        .filter("other.size <= largest_partner AND size <= other.largest_partner")
        .filter(f"{hamming_distance} <= slack + other.slack")
    )
    return candidates.selectExpr(
        "set_id", "label", "other.set_id AS other_id", "other.label AS other_label"
    ).distinct()


def _sum_weights(weights: Column) -> Column:
    return F.aggregate(
        weights, F.lit(0).cast("long"), lambda total, weight: total + weight
    )
