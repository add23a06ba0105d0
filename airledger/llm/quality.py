"""A document quality classifier based on word vectors learned by random indexing.

Every word has a fixed, sparse index vector with a few +1 and -1 entries derived from its hash. A word's learned
vector is the sum of the index vectors of its neighbours throughout the corpus (Sahlgren, "An introduction to random
indexing", 2005). Words are hashed into a fixed number of rows, so the model size is independent of the corpus.
A document's word vectors are pooled, and a two-layer network maps them to a calibrated probability.

Tokenization preserves case and treats runs of punctuation as words, since both are strong quality signals.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.network import Network, fit_network
from airledger.llm.texts import (
    Texts,
    TokenizedTexts,
    build_byte_class_table,
    list_array,
    apply_text_udf,
    concat_ranges,
    splitmix64,
    sanitised_text,
)

MAX_TRAINING_ROWS = 20_000
_WORD_BYTES = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]", rb"\S")
_INDEX_SIGNS = (1, -1, 1, -1)


@dataclass(frozen=True)
class QualityModel:
    """Hashed word vectors and the network that scores their pooled features."""

    word_vectors: np.ndarray
    network: Network


def learn_word_vectors(
    documents: DataFrame, rows: int = 1 << 15, dimensions: int = 48, window: int = 2
) -> np.ndarray:
    """Learn a ``rows`` by ``dimensions`` matrix of unit vectors from word co-occurrences within ``window``.

    The sums are integers, so the result does not depend on partitioning. Each vector is centred by subtracting the
    value expected from the word's frequency alone. Rows that no word hashes to are zero.
    """
    sum_cols = [f"sum_{dimension}" for dimension in range(dimensions)]
    schema = ", ".join(f"{name} long" for name in ["row", "neighbours", *sum_cols])
    partial_sums = documents.select(sanitised_text()).mapInArrow(
        partial(_sum_contexts, rows, dimensions, window), schema
    )
    totals = (
        partial_sums.groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in ["neighbours", *sum_cols]))
        .toArrow()
    )

    contexts = np.zeros((rows, dimensions))
    neighbour_counts = np.zeros((rows, 1))
    used_rows = totals["row"].to_numpy()
    contexts[used_rows] = np.column_stack(
        [totals[name].to_numpy() for name in sum_cols]
    )
    neighbour_counts[used_rows, 0] = totals["neighbours"].to_numpy()
    contexts -= neighbour_counts * contexts.sum(axis=0) / max(neighbour_counts.sum(), 1)
    return (
        contexts / np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1e-9)
    ).astype(np.float32)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    hidden_units: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Learn word vectors from all ``documents`` and train the network on ``labels`` (doc_id, quality as 0 or 1).

    The network is trained on at most ``max_training_rows`` labelled documents, sampled by a hash of doc_id. Null,
    conflicting and unmatched labels are ignored, and rows are deduplicated. With fewer than two classes, every text
    scores the smoothed positive rate, which is 0.5 when there are no labels.
    """
    word_vectors = learn_word_vectors(documents)

    def extract_features(texts: Texts) -> pa.Array:
        features = pool_features(texts, word_vectors)
        return list_array(
            np.arange(len(texts) + 1) * features.shape[1], features.ravel()
        )

    sampled = (
        _filter_valid_labels(documents, labels)
        .orderBy(F.xxhash64("doc_id", F.lit(seed)))
        .limit(max_training_rows)
    )
    labelled = documents.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    featurized = labelled.select(
        "doc_id",
        "quality",
        apply_text_udf(extract_features, "array<float>").alias("features"),
    )
    train_set = (
        featurized.groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        pc.list_flatten(train_set["features"])
        .to_numpy()
        .reshape(-1, _feature_count(word_vectors))
    )
    network = fit_network(
        features.astype(float), train_set["quality"].to_numpy(), hidden_units, seed
    )
    return QualityModel(word_vectors, network)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return doc_id and ``score``, the probability that the text is high quality, for each input row.

    The score depends only on the text, which is never truncated; other columns are ignored. A text that is null or
    has no words is scored from all-zero features. Null ids and duplicate rows are scored normally. Empty input
    returns no rows.
    """

    def score_batch(texts: Texts) -> pa.Array:
        return pa.array(
            model.network.probabilities(pool_features(texts, model.word_vectors))
        )

    return documents.select(
        "doc_id", apply_text_udf(score_batch, "double").alias("score")
    )


def pool_features(texts: Texts, word_vectors: np.ndarray) -> np.ndarray:
    """Return each text's word vector mean and standard deviation, the norm of the mean, and the log word count.

    Mean pooling does not capture repetition, so two more features are appended: the log of the average occurrences
    per distinct vector, and the fraction of words that repeat one of the previous two.
    """
    words = texts.words(_WORD_BYTES)
    rows, term_counts, bounds = words.bags(
        _rows(words.vocabulary_hashes(), len(word_vectors))
    )
    weights = (term_counts / np.repeat(words.counts, np.diff(bounds))).astype(
        np.float32
    )
    means, mean_squares = np.zeros((2, len(texts), word_vectors.shape[1]), np.float32)
    for i in range(len(texts)):
        text_slice = slice(bounds[i], bounds[i + 1])
        vectors = word_vectors.take(rows[text_slice], axis=0)
        means[i], mean_squares[i] = weights[text_slice] @ vectors, weights[
            text_slice
        ] @ np.square(vectors)
    stds = np.sqrt(np.maximum(mean_squares - np.square(means), 0))
    log_counts = np.log1p(words.counts)
    stats = [
        np.linalg.norm(means, axis=1),
        log_counts,
        log_counts - np.log1p(np.diff(bounds)),
        _repetition_ratios(words),
    ]
    return np.column_stack([means, stds, *stats]).astype(np.float32)


def _repetition_ratios(words: TokenizedTexts) -> np.ndarray:
    text_indices = words.owners()
    is_repeat = np.zeros(len(words.codes), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (words.codes[lag:] == words.codes[:-lag]) & (
            text_indices[lag:] == text_indices[:-lag]
        )
    return np.bincount(
        text_indices[is_repeat], minlength=len(words.counts)
    ) / np.maximum(words.counts, 1)


def _feature_count(word_vectors: np.ndarray) -> int:
    return 2 * word_vectors.shape[1] + 4


def _filter_valid_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    binary_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
        F.col("quality").isin(0, 1)
    )
    per_doc = binary_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("highest")
    )
    return (
        per_doc.filter("quality = highest")
        .drop("highest")
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )


def _rows(hashes: np.ndarray, rows: int) -> np.ndarray:
    return (hashes % np.uint64(rows)).astype(np.int64)


def _sum_contexts(
    rows: int, dimensions: int, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's context sums. The extra last row and column absorb the padding between texts."""
    contexts = np.zeros((rows + 1, dimensions + 1), np.int64)
    neighbour_counts = np.zeros(rows + 1, np.int64)
    for batch in batches:
        for texts in Texts.slices(batch.column(0)):
            _accumulate_contexts(
                texts.words(_WORD_BYTES), window, contexts, neighbour_counts
            )
    used_rows = np.flatnonzero(neighbour_counts[:-1])
    names = [
        "row",
        "neighbours",
        *(f"sum_{dimension}" for dimension in range(dimensions)),
    ]
    yield pa.record_batch(
        [used_rows, neighbour_counts[used_rows], *contexts[used_rows, :-1].T],
        names=names,
    )


def _accumulate_contexts(
    words: TokenizedTexts,
    window: int,
    contexts: np.ndarray,
    neighbour_counts: np.ndarray,
) -> None:
    rows = contexts.shape[0] - 1
    dimensions = contexts.shape[1] - 1
    hashes = words.vocabulary_hashes()
    padded_codes = np.full(len(words.codes) + window * len(words.counts), len(hashes))
    padded_codes[
        concat_ranges(
            words.bounds[:-1] + window * np.arange(len(words.counts)), words.counts
        )
    ] = words.codes
    row_starts = (np.append(_rows(hashes, rows), rows) * (dimensions + 1))[padded_codes]

    for sign in _INDEX_SIGNS:
        hashes = splitmix64(hashes)
        columns = np.append(_rows(hashes, dimensions), dimensions)[padded_codes]
        cooccurrences = np.zeros(contexts.size, np.int64)
        for distance in range(1, window + 1):
            np.add.at(cooccurrences, row_starts[:-distance] + columns[distance:], 1)
            np.add.at(cooccurrences, row_starts[distance:] + columns[:-distance], 1)
        contexts += sign * cooccurrences.reshape(contexts.shape)
    neighbour_counts += cooccurrences.reshape(contexts.shape)[:, :-1].sum(axis=1)
