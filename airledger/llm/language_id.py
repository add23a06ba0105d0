"""Language identification that models each document as a mixture of languages.

Each language is a distribution over hashed byte n-grams, and a word's likelihood is computed from its n-grams.
Expectation-maximisation (EM) estimates each document's mixture weights. Languages are then added by greedy forward
selection while each improves the log-likelihood by more than a penalty, so an isolated word does not add a language.
See Lui, Lau and Baldwin, "Automatic detection and language identification of multilingual documents", 2014.

The mixture includes a background component that is uniform over all n-grams. Without it, text in an unseen
script would be assigned to the closest trained language with full confidence, however poor the fit.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.texts import (
    SLICE_BYTES,
    Texts,
    TokenizedTexts,
    lengths_to_offsets,
    build_byte_class_table,
    list_array,
    apply_text_udf,
    concat_ranges,
    struct_array,
    sanitised_text,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
LANGUAGE_PENALTY = 10.0
_ORDERS, _BUCKET_BITS = 4, 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_BACKGROUND_LOG_PROB = -math.log(_NUM_BUCKETS)
_SMOOTHING = 0.01
_MIN_LIKELIHOOD = 1e-4
_TOLERANCE = 1e-3
_WORD_BYTES = build_byte_class_table(rb"[a-z\x80-\xff]")
_LETTER_PATTERN = r"\pL"
_RESULT_SCHEMA = "language string, score double, mixture array<struct<language string, share double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and a log-probability matrix with a row per n-gram bucket and a column per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_model(
    labelled_df: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Train a model by counting the n-grams in ``text`` for each ``lang``.

    Rows whose ``lang`` is null or ``und``, or whose text has no letters, are ignored. Duplicate rows all count.
    The model uses half a megabyte per language. Raises ``ValueError`` for more than ``max_languages`` languages.
    """
    training_df = labelled_df.filter(F.col("lang") != UNDETERMINED)
    if training_df.select("lang").distinct().count() > max_languages:
        raise ValueError(f"The lang column names more than {max_languages} languages")
    partial_counts_df = training_df.select("lang", sanitised_text()).mapInArrow(
        _count_ngrams, "lang string, bucket long, count long"
    )
    totals = (
        partial_counts_df.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = sorted(pc.unique(totals["lang"]).to_pylist())
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, totals["lang"].type)
    ).to_numpy()
    counts = np.zeros((_NUM_BUCKETS, len(languages)))
    counts[totals["bucket"].to_numpy(), language_indices] = totals["count"].to_numpy()
    # Use the same probability floor for all languages so that unseen n-grams do not favour those with little data.
    probabilities = (1 - _SMOOTHING) * counts / counts.sum(
        axis=0
    ) + _SMOOTHING / _NUM_BUCKETS
    return LanguageModel(tuple(languages), np.log(probabilities).astype(np.float32))


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = LANGUAGE_PENALTY
) -> DataFrame:
    """Return doc_id, language, score and ``mixture``, a list of (language, share) by descending share, for each row.

    ``language`` is the trained language with the largest share of words, with ties broken by name. ``score`` is that
    share times the posterior probability of the language given those words. Each additional language must improve
    the log-likelihood by ``penalty`` plus the log of the word count. Words that fit no language better than the
    background appear in the mixture as ``und``. A text with only such words gets the closest trained language
    and a score of 0.

    The whole text is used regardless of length, and other columns are ignored. Null texts and texts without letters
    get ``und``, a score of 0 and an empty mixture, as do all texts if the model has no languages.
    Null ids and duplicate rows are processed normally, and empty input gives empty output.
    """
    return documents.select(
        "doc_id", _predict_language(model, penalty).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Keep the rows whose :func:`identify_languages` score exceeds ``min_score``, preserving all columns.

    A model with no languages cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(sanitised_text().rlike(_LETTER_PATTERN))
    return documents.filter(
        _predict_language(model, LANGUAGE_PENALTY)["score"] > min_score
    )


def _predict_language(model: LanguageModel, penalty: float) -> Column:
    slice_bytes = 8 * SLICE_BYTES // max(8, len(model.languages))
    return apply_text_udf(
        lambda texts: _identify_batch(texts, model, penalty),
        _RESULT_SCHEMA,
        slice_bytes,
    )


def _tokenize(texts: Texts) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized texts and a mask of the vocabulary entries that contain a letter."""
    words = texts.lowered().words(_WORD_BYTES)
    return words, pc.match_substring_regex(words.vocabulary, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets and per-word n-gram counts for each n-gram order. Spaces mark word boundaries."""
    space = pa.scalar(" ", vocabulary.type)
    separator = pa.scalar("", vocabulary.type)
    padded = Texts.of(
        pc.binary_join_element_wise(
            space, pc.utf8_lower(vocabulary), space, space, separator
        )
    )
    data = np.frombuffer(padded.data + bytes(_ORDERS), np.uint8)
    codes = np.ones(len(padded.data), np.uint64)
    for order in range(1, _ORDERS + 1):
        codes = codes << 8 | data[order - 1 : order - 1 + len(codes)]
        counts = np.maximum(np.diff(padded.bounds) - order, 1)
        hashes = codes[concat_ranges(padded.bounds[:-1], counts)] * np.uint64(
            0x9E3779B97F4A7C15
        )
        yield (hashes >> (64 - _BUCKET_BITS)).view(np.int64), counts


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
    for languages, strings in (batch.columns for batch in batches):
        for language in pc.unique(languages).to_pylist():
            for texts in Texts.slices(strings.filter(pc.equal(languages, language))):
                words, has_letter = _tokenize(texts)
                term_frequencies = (
                    np.bincount(words.codes, minlength=len(has_letter)) * has_letter
                )
                for buckets, counts in _hash_ngrams(words.vocabulary):
                    np.add.at(
                        totals[language], buckets, np.repeat(term_frequencies, counts)
                    )
    for language, counts in totals.items():
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero_buckets)),
                "bucket": nonzero_buckets,
                "count": counts[nonzero_buckets],
            }
        )


@dataclass(frozen=True)
class Evidence:
    """Bag-of-words likelihoods for a batch of non-empty texts.

    ``likelihoods`` has a row per language and a column per distinct word in each text. ``repeats`` holds the term
    frequencies and ``lengths`` the number of columns per text. Mixture weights have shape (languages, texts).
    """

    likelihoods: np.ndarray
    repeats: np.ndarray
    lengths: np.ndarray

    def of(self, text_indices: np.ndarray) -> "Evidence":
        """Return the evidence for the texts at the given indices."""
        columns = concat_ranges(
            lengths_to_offsets(self.lengths)[text_indices], self.lengths[text_indices]
        )
        return Evidence(
            self.likelihoods.take(columns, axis=1),
            self.repeats[columns],
            self.lengths[text_indices],
        )

    def total(self, word_values: np.ndarray | float) -> np.ndarray:
        """Sum per-word values for each text, weighted by term frequency."""
        return np.add.reduceat(
            word_values * self.repeats, lengths_to_offsets(self.lengths)[:-1], axis=-1
        ).astype(float)

    def joint(self, weights: np.ndarray) -> np.ndarray:
        """Return the joint probability of each language and word."""
        return self.likelihoods * np.repeat(
            weights.astype(np.float32), self.lengths, axis=1
        )

    def log_likelihood(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each text under the given mixture weights."""
        return self.total(np.log(self.joint(weights).sum(axis=0)))


def estimate_mixture_weights(
    evidence: Evidence, initial_weights: np.ndarray
) -> np.ndarray:
    """Run EM until the mixture weights of every text converge. Weights initialised to 0 stay 0."""
    weights = initial_weights / initial_weights.sum(axis=0)
    active = np.arange(initial_weights.shape[1])
    while len(active):
        joint = evidence.joint(weights[:, active])
        new_weights = evidence.total(joint / joint.sum(axis=0))
        new_weights /= new_weights.sum(axis=0)
        unconverged = np.flatnonzero(
            np.abs(new_weights - weights[:, active]).max(axis=0) > _TOLERANCE
        )
        weights[:, active] = new_weights
        if len(unconverged) < len(active):
            active = active[unconverged]
            evidence = evidence.of(unconverged)
    return weights


def select_mixture(evidence: Evidence, penalty: float) -> np.ndarray:
    """Run forward selection from the best single language, trying the others by their weight in the full mixture."""
    monolingual_loglik = evidence.total(np.log(evidence.likelihoods))
    weights = np.eye(len(monolingual_loglik))[:, monolingual_loglik.argmax(axis=0)]
    best_loglik = monolingual_loglik.max(axis=0)
    full_weights = estimate_mixture_weights(evidence, np.ones_like(weights))
    full_loglik = evidence.log_likelihood(full_weights)
    min_gain = penalty + np.log(evidence.total(1.0))

    active = np.arange(len(best_loglik))
    for _ in range(len(monolingual_loglik) - 1):
        active = active[full_loglik[active] - best_loglik[active] > min_gain[active]]
        if not len(active):
            break
        is_selected = weights[:, active] > 0
        active_evidence = evidence.of(active)
        is_selected[
            np.where(is_selected, -1, full_weights[:, active]).argmax(axis=0),
            np.arange(len(active)),
        ] = True
        candidate_weights = estimate_mixture_weights(
            active_evidence, is_selected * (full_weights[:, active] + _TOLERANCE)
        )
        candidate_loglik = active_evidence.log_likelihood(candidate_weights)
        is_accepted = candidate_loglik - best_loglik[active] > min_gain[active]
        active = active[is_accepted]
        weights[:, active], best_loglik[active] = (
            candidate_weights[:, is_accepted],
            candidate_loglik[is_accepted],
        )
    return weights


def _select_primary_languages(
    evidence: Evidence, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and score of each text's primary language, excluding the background in row 0."""
    word_loglik = np.log(evidence.likelihoods)
    joint = evidence.joint(weights)
    primary = 1 + np.where(
        weights[1:].any(axis=0), weights[1:], evidence.total(word_loglik[1:])
    ).argmax(axis=0)
    responsibilities = joint[
        np.repeat(primary, evidence.lengths), np.arange(joint.shape[1])
    ] / joint.sum(axis=0)
    weighted_loglik = evidence.total(word_loglik * responsibilities)
    posterior = np.exp(
        weighted_loglik[primary, np.arange(len(primary))]
        - np.logaddexp.reduce(weighted_loglik, axis=0)
    )
    return primary, np.minimum(weights[1:].max(axis=0) * posterior, 1)


def _word_likelihoods(vocabulary: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return each word's likelihood under the background and each language, normalised by the word's maximum.

    N-grams of different orders overlap, so log-likelihoods are averaged across orders.
    """
    log_ratios = sum(
        np.add.reduceat(
            model.log_probabilities.take(buckets, axis=0) - _BACKGROUND_LOG_PROB,
            lengths_to_offsets(counts)[:-1],
        )
        for buckets, counts in _hash_ngrams(vocabulary)
    )
    word_loglik = np.zeros((1 + len(model.languages), len(vocabulary)), np.float32)
    word_loglik[1:] = log_ratios.T / _ORDERS
    return np.maximum(np.exp(word_loglik - word_loglik.max(axis=0)), _MIN_LIKELIHOOD)


def _identify_batch(
    texts: Texts, model: LanguageModel, penalty: float
) -> pa.StructArray:
    words, has_letter = _tokenize(texts)
    word_ids, term_frequencies, offsets = words.bags(
        np.where(has_letter, np.arange(len(has_letter)), -1)
    )
    labels = pa.array([UNDETERMINED, *model.languages])
    lengths = np.diff(offsets)
    weights = np.zeros((len(labels), len(texts)))
    primary = np.zeros(len(texts), int)
    scores = np.zeros(len(texts))
    if model.languages and len(word_ids):
        has_words = lengths > 0
        likelihoods = _word_likelihoods(words.vocabulary, model).take(word_ids, axis=1)
        evidence = Evidence(
            likelihoods, term_frequencies.astype(np.float32), lengths[has_words]
        )
        weights[:, has_words] = select_mixture(evidence, penalty)
        primary[has_words], scores[has_words] = _select_primary_languages(
            evidence, weights[:, has_words]
        )

    language_indices, text_indices = np.nonzero(weights)
    order = np.lexsort((-weights[language_indices, text_indices], text_indices))
    components = struct_array(
        language=labels.take(language_indices[order]),
        share=weights[language_indices, text_indices][order],
    )
    mixtures = list_array(
        lengths_to_offsets(np.count_nonzero(weights, axis=0)), components
    )
    return struct_array(language=labels.take(primary), score=scores, mixture=mixtures)
