"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source that must supply 2.4 times its size contributes two guaranteed copies of every document, and a fixed-size
sample supplies the remainder. Each document is ranked by the odds of a uniform random draw divided by the odds of
its inclusion probability, and the lowest-ranked documents are selected.

Document lengths vary widely, so sampling a fixed number of documents could miss the target word count by a large
margin. Each source is therefore stratified by length, with a fixed sample size per stratum, which also preserves
its length distribution. Ranking uses range partitioning, so no source or stratum has to fit in a single task.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.joins import all_columns, join_by_id, salted_join, deduplicate_by_id
from airledger.operators.numbering import add_row_number
from airledger.schemas import to_ddl
from airledger.workspace import materialize, generate_unique_name

MAX_REPEATS = 3
_STRATA_PER_DOUBLING = 4
_STRATUM_KEYS = ["source_key", "size_class"]
_PLAN_COLUMN_TYPES = {
    "source_key": "string",
    **dict.fromkeys(
        ("size_class", "count", "source_size", "certain", "sample_size"), "long"
    ),
    **dict.fromkeys(("target", "slope", "top_importance"), "double"),
}


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows, repeating ``cycle`` over the sources in code point order, nulls last."""
    sources = (
        documents.select("source")
        .distinct()
        .withColumn("is_null", F.col("source").isNull())
    )
    numbered = add_row_number(sources, ["is_null", "source"], "number")
    return numbered.select(
        "source", F.lit(list(cycle))[(F.col("number") - 1) % len(cycle)].alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    importance: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document: doc_id, size, source_size, target, copies and sample inclusion ``probability``.

    Sizes are word counts, split on ASCII whitespace. A ``total_share`` fraction of all words is allocated to sources
    by ``weights`` (source, weight). Each target is capped at ``max_repeats`` times its source's size, and the excess
    is redistributed to the other sources. Within a stratum, inclusion probabilities are proportional to the column
    named by ``importance`` (size by default), are capped at 1 and sum to the sample size. The result is
    deterministic for the same data and ``seed``.

    A null source is treated as a separate source, and sources without a positive weight contribute nothing. Null or
    empty texts have size 0 and are never selected, and long texts are never truncated. Null or non-positive
    importance values are set to the minimum. Rows without an id and extra columns are ignored, rows are deduplicated
    by id, rank ties are broken by the smaller id, and empty input produces empty output.
    """
    required_columns = dict.fromkeys(["doc_id", "text", "source", importance or "text"])
    return _build_sampling_plan(
        deduplicate_by_id(documents.select(*required_columns)),
        weights,
        total_share,
        max_repeats,
        importance,
        seed,
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    importance: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each document, with all its columns, repeated as many times as :func:`plan_mix` specifies."""
    documents = deduplicate_by_id(documents)
    copies_col = generate_unique_name("copies")
    plan = _build_sampling_plan(
        documents, weights, total_share, max_repeats, importance, seed
    )
    selected = join_by_id(
        documents,
        plan.where("copies > 0").select("doc_id", F.col("copies").alias(copies_col)),
        "inner",
    )
    return selected.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).select(*all_columns(documents))


def _build_sampling_plan(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_repeats: int,
    importance: str | None,
    seed: int,
) -> DataFrame:
    units = materialize(_build_sampling_units(documents, importance))
    strata = materialize(
        units.groupBy(*_STRATUM_KEYS).agg(
            F.count("*").alias("count"),
            F.sum("size").alias("words"),
            F.sum("importance").cast("double").alias("importance_sum"),
            F.max("importance").cast("double").alias("top_importance"),
            F.sum(F.col("importance") * F.col("size").cast("int"))
            .cast("double")
            .alias("weighted_words"),
        )
    )
    targets = _compute_source_targets(strata, weights, total_share, max_repeats)
    strata = strata.join(targets, "source_key").withColumn(
        "rounding", _seeded_uniform(seed, *_STRATUM_KEYS)
    )
    plan = _redistribute_excess_probability(
        units,
        materialize(
            strata.groupBy("source_key").applyInPandas(
                _allocate_samples, to_ddl(_PLAN_COLUMN_TYPES)
            )
        ),
    )

    probability = F.expr("if(sample_size < count, least(1D, slope * importance), 1D)")
    random_draw = _seeded_uniform(seed, "doc_id")
    rank = F.try_divide(
        random_draw * (1 - F.col("probability")),
        (1 - random_draw) * F.col("probability"),
    )
    ranked = salted_join(
        units, plan, _STRATUM_KEYS, ["doc_id"], counts=plan
    ).withColumn("probability", probability)
    ranked = add_row_number(
        ranked.withColumn("rank", rank), ["rank", "doc_id"], "place", _STRATUM_KEYS
    )
    copies = F.col("certain") + (F.col("place") <= F.col("sample_size")).cast("long")
    return ranked.select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), "probability"
    )


def _build_sampling_units(documents: DataFrame, importance: str | None) -> DataFrame:
    """Compute each document's size, stratum and importance (a decimal, so that sums are order-independent)."""
    size = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")
    importance_columns = [F.col(importance).alias("given")] if importance else []
    with_size = documents.select(
        "doc_id", _source_key(), size.alias("size"), *importance_columns
    )
    weight = F.col("given" if importance else "size").try_cast("decimal(18,6)")
    return with_size.select(
        "doc_id",
        "source_key",
        "size",
        F.floor(F.log2(F.col("size") + 1) * _STRATA_PER_DOUBLING).alias("size_class"),
        F.greatest(weight, F.expr("0.000001")).alias("importance"),
    )


def _compute_source_targets(
    strata: DataFrame, weights: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Compute targets by water-filling: increase words per unit weight until uncapped sources cover the remainder."""
    weights = (
        weights.where("weight > 0")
        .groupBy(_source_key())
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = strata.groupBy("source_key").agg(F.sum("words").alias("source_size"))
    sources = materialize(
        sources.join(weights, "source_key", "left").fillna({"weight": 0.0})
    )

    max_words = F.col("source_size") * max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= F.col("weight") * words_per_weight
        remaining_words = F.sum("source_size") * total_share - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        uncapped_weight = F.sum(
            F.when(~is_capped, F.col("weight").cast("decimal(38,18)"))
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_words, uncapped_weight.cast("double"))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target",
                F.least(max_words.cast("double"), F.col("weight") * words_per_weight),
            )
        words_per_weight = next_words_per_weight


def _allocate_samples(strata: pd.DataFrame) -> pd.DataFrame:
    """Compute the guaranteed copies and per-stratum sample sizes for one source.

    A source has at most a few strata per doubling of length. Strata are processed from longest to shortest, and
    each compensates for the rounding error of the previous ones.
    """
    strata = strata.sort_values("size_class", ascending=False)
    available_words = strata["source_size"].iloc[0]
    guaranteed_copies, remaining_target = divmod(
        strata["target"].iloc[0], max(available_words, 1)
    )
    sample_sizes = np.zeros(len(strata), np.int64)
    for index, stratum in enumerate(strata[strata["words"] > 0].to_dict("records")):
        mean_size = stratum["weighted_words"] / stratum["importance_sum"]
        ideal_count = (
            np.clip(remaining_target / available_words, 0, 1) * stratum["count"]
        )
        available_words -= stratum["words"]
        # Use stochastic rounding, unless the shorter documents could not compensate for the error.
        candidates = np.array(
            [
                np.floor(ideal_count + stratum["rounding"]),
                np.floor(ideal_count),
                np.ceil(ideal_count),
            ]
        )
        residuals = remaining_target - np.minimum(
            candidates * mean_size, stratum["words"]
        )
        best_index = np.abs(residuals - np.clip(residuals, 0, available_words)).argmin()
        sample_sizes[index], remaining_target = (
            candidates[best_index],
            residuals[best_index],
        )
    plan = strata.assign(
        certain=int(guaranteed_copies) * (strata["words"] > 0), sample_size=sample_sizes
    )
    return plan.assign(slope=sample_sizes / strata["importance_sum"])[
        list(_PLAN_COLUMN_TYPES)
    ]


def _redistribute_excess_probability(units: DataFrame, plan: DataFrame) -> DataFrame:
    """Increase each stratum's ``slope`` until the probabilities ``min(1, slope * importance)`` sum to its sample size.

    Probabilities are capped at 1 and the excess is redistributed to the other documents. This can push others above
    1, so affected strata are reprocessed until the largest uncapped importance (``top_importance``) gives a
    probability of at most 1.
    """
    exceeds_cap = F.expr("sample_size < count AND slope * top_importance > 1")
    uncapped_importance = F.expr("if(slope * importance < 1, importance, NULL)")
    while not (
        pending_strata := plan.where(exceeds_cap).drop("top_importance")
    ).isEmpty():
        pending_units = salted_join(
            units, pending_strata, _STRATUM_KEYS, ["doc_id"], counts=plan
        )
        stratum_stats = pending_units.groupBy(*pending_strata.columns).agg(
            (
                (F.col("sample_size") - F.count_if(uncapped_importance.isNull()))
                / F.sum(uncapped_importance).cast("double")
            ).alias("raised"),
            F.coalesce(F.max(uncapped_importance).cast("double"), F.lit(0.0)).alias(
                "top_importance"
            ),
        )
        updated_strata = stratum_stats.withColumn(
            "slope", F.greatest("slope", "raised")
        ).drop("raised")
        plan = materialize(plan.where(~exceeds_cap).unionByName(updated_strata))
    return plan


def _source_key() -> Column:
    """Return the source as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")


def _seeded_uniform(seed: int, *columns: str) -> Column:
    """Return a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 12) + 0.5) / 2.0**52
