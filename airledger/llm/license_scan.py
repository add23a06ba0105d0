"""Licence notice detection using a positional inverted index.

Each template is indexed by its anchors: the words with the highest inverse document frequency (IDF) across
templates. Each anchor found in a text votes for a start position of its template. Candidates with enough votes
are checked for the template's key phrases and scored by word coverage. The index is no larger than the templates
and is serialised with each task, so a scan is a single pass with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from airledger.llm.license_templates import MENTIONS, NOTICES, Template
from airledger.llm.texts import (
    Texts,
    TokenizedTexts,
    build_byte_class_table,
    list_array,
    apply_text_udf,
    concat_ranges,
    struct_array,
)

_WORD_BYTES = build_byte_class_table(rb"[0-9a-z\x80-\xff]")
_ANCHORS_PER_TEMPLATE = 6
_MIN_VOTE_FRACTION = 0.5
_UNKNOWN_WORD_ID = -1
_RESULT_SCHEMA = "n_words long, matches array<struct<label string, word long, coverage double, is_mention boolean>>"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = MENTIONS + NOTICES,
    min_coverage: float = 0.6,
    slack: int = 3,
) -> DataFrame:
    """Return doc_id, n_words and ``matches``, a list of (label, word, coverage, is_mention), for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Positions are
    zero-based. A mention matches wherever its words appear consecutively, including overlapping occurrences. A notice
    requires all its key phrases and an IDF-weighted ``min_coverage`` of its words, each within ``slack`` words of
    its expected position. ``word`` is the start position of the mention or first key phrase. Matches are sorted by
    that position, then by template order.

    Null or empty texts have no words or matches. Null ids and duplicate rows are processed normally, texts are
    never truncated, other columns are ignored, and empty input gives empty output.
    """
    index = TemplateIndex(templates, min_coverage, slack)
    return documents.select(
        "doc_id", apply_text_udf(index.scan, _RESULT_SCHEMA).alias("scan")
    ).select("doc_id", "scan.*")


@dataclass(frozen=True)
class _EncodedTemplate:
    """A template encoded as word ids, with normalised IDF weights and a slice for each key phrase."""

    words: np.ndarray
    weights: np.ndarray
    key_phrases: list[slice]
    slack: int

    def anchors(self) -> np.ndarray:
        """Return the positions of the words with the highest IDF."""
        return np.argsort(-self.weights, kind="stable")[:_ANCHORS_PER_TEMPLATE]

    def agreed_starts(self, starts: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the candidate starts whose total votes within ``slack`` words reach the threshold."""
        order = np.argsort(starts)
        starts = starts[order]
        cumulative_votes = np.concatenate([[0], np.cumsum(votes[order])])
        left = np.searchsorted(starts, starts - self.slack)
        right = np.searchsorted(starts, starts + self.slack, "right")
        return np.unique(
            starts[
                cumulative_votes[right] - cumulative_votes[left]
                >= _MIN_VOTE_FRACTION - 1e-6
            ]
        )

    def verified_starts(self, stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Align each start to the first key phrase, and keep those where all other phrases match within ``slack``."""
        first_phrase, *other_phrases = self.key_phrases
        starts = np.unique(starts[:, None] + np.arange(-self.slack, self.slack + 1))
        starts = starts[self._stands(stream, starts, first_phrase, 0)]
        for phrase in other_phrases:
            starts = starts[self._stands(stream, starts, phrase, self.slack)]
        return starts

    def coverage(self, stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the IDF-weighted fraction of words found within ``slack`` of their expected positions."""
        missing_weight = np.zeros(len(starts))
        for position, weight in enumerate(self.weights):
            missing_weight += weight * ~self._stands(
                stream, starts, slice(position, position + 1), self.slack
            )
        return 1 - missing_weight

    def _stands(
        self, stream: np.ndarray, starts: np.ndarray, phrase: slice, slack: int
    ) -> np.ndarray:
        phrase_word_ids = self.words[phrase]
        windows = sliding_window_view(stream, len(phrase_word_ids))
        offsets = range(phrase.start - slack, phrase.start + slack + 1)
        return np.any(
            [
                (windows[starts + offset] == phrase_word_ids).all(axis=1)
                for offset in offsets
            ],
            axis=0,
        )


class TemplateIndex:
    """An inverted index from anchor words to their templates and positions."""

    def __init__(
        self, templates: Sequence[Template], min_coverage: float, slack: int
    ) -> None:
        words = _tokenize([template.text for template in templates])
        if not templates or not words.counts.all():
            raise ValueError("A scan needs templates, and every template needs words")
        self._vocabulary = words.vocabulary
        self._min_coverage = min_coverage
        self._labels = pa.array([template.label for template in templates])
        self._is_mention = np.array(
            [not template.key_phrases for template in templates]
        )
        self._margin = words.counts.max() + 3 * slack

        document_frequencies = np.bincount(
            words.bags(np.arange(len(words.vocabulary)))[0]
        )
        idf = np.log1p(len(templates) / document_frequencies)
        self._wordings = [
            self._wording(template, word_ids, idf[word_ids], slack)
            for template, word_ids in zip(
                templates, np.split(words.codes, words.bounds[1:-1]), strict=True
            )
        ]
        postings = sorted(
            (
                encoded.words[position],
                template_id,
                position,
                encoded.weights[position] / encoded.weights[encoded.anchors()].sum(),
            )
            for template_id, encoded in enumerate(self._wordings)
            for position in encoded.anchors()
        )
        self._postings = np.array(
            postings,
            [("word", int), ("template", int), ("place", int), ("vote", float)],
        )

    def scan(self, texts: Texts) -> pa.StructArray:
        """Return the word count and template matches for each text."""
        words = texts.lowered().words(_WORD_BYTES)
        # Concatenate all texts into one stream, with enough padding that no match can span two texts.
        text_offsets = words.bounds + self._margin * np.arange(1, len(texts) + 2)
        stream = np.full(text_offsets[-1], _UNKNOWN_WORD_ID, np.int32)
        stream[concat_ranges(text_offsets[:-1], words.counts)] = self._numbers(words)

        positions, template_ids, coverage = self._matches(stream)
        text_indices = np.searchsorted(text_offsets, positions, "right") - 1
        matches = struct_array(
            label=self._labels.take(template_ids),
            word=positions - text_offsets[text_indices],
            coverage=coverage,
            is_mention=self._is_mention[template_ids],
        )
        return struct_array(
            n_words=words.counts,
            matches=list_array(np.searchsorted(positions, text_offsets), matches),
        )

    def _matches(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        anchor_words = self._postings["word"]
        anchor_positions = np.flatnonzero(np.isin(stream, anchor_words, kind="table"))
        left = np.searchsorted(anchor_words, stream[anchor_positions])
        right = np.searchsorted(anchor_words, stream[anchor_positions], "right")
        hits = self._postings[concat_ranges(left, right - left)]
        candidate_starts = np.repeat(anchor_positions, right - left) - hits["place"]

        matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for template_id in np.unique(hits["template"]):
            encoded = self._wordings[template_id]
            hit_mask = hits["template"] == template_id
            starts = encoded.verified_starts(
                stream,
                encoded.agreed_starts(
                    candidate_starts[hit_mask], hits["vote"][hit_mask]
                ),
            )
            coverage = encoded.coverage(stream, starts)
            is_match = coverage >= self._min_coverage
            positions = starts[is_match] + encoded.key_phrases[0].start
            matches.append(
                (positions, np.full(len(positions), template_id), coverage[is_match])
            )
        positions, template_ids, coverage = map(
            np.concatenate, zip(*matches, strict=True)
        )
        order = np.argsort(positions, kind="stable")
        return positions[order], template_ids[order], coverage[order]

    def _wording(
        self, template: Template, word_ids: np.ndarray, idf: np.ndarray, slack: int
    ) -> _EncodedTemplate:
        phrase_spans = []
        for phrase in template.key_phrases or (template.text,):
            phrase_word_ids = self._numbers(_tokenize([phrase]))
            candidate_spans = (
                slice(start, start + len(phrase_word_ids))
                for start in range(len(word_ids))
            )
            span = next(
                (
                    span
                    for span in candidate_spans
                    if np.array_equal(word_ids[span], phrase_word_ids)
                ),
                None,
            )
            if span is None or not len(phrase_word_ids):
                raise ValueError(
                    f"The key phrase {phrase!r} is not part of the template for {template.label}"
                )
            phrase_spans.append(span)
        return _EncodedTemplate(
            word_ids,
            idf / idf.sum(),
            phrase_spans,
            slack if template.key_phrases else 0,
        )

    def _numbers(self, words: TokenizedTexts) -> np.ndarray:
        return (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(_UNKNOWN_WORD_ID)
            .to_numpy()[words.codes]
        )


def _tokenize(texts: Sequence[str]) -> TokenizedTexts:
    return Texts.of(pa.array(texts, pa.string())).lowered().words(_WORD_BYTES)
