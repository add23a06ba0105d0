"""PII detection and redaction with a semi-Markov conditional random field.

Every span of bounded length that matches an entity type's candidate pattern is a candidate segment. Candidates are
scored on span-level features such as word shape, checksum validity and the preceding words, and Viterbi decoding
selects entity boundaries and types jointly. A rule-based pass then guarantees that no email address, IP address,
card number or phone number in its standard format is missed. The model is shipped in the task closure, so a scan
is a single pass with no shuffle.

Every entity type contains a digit or an at sign. Names and purely alphabetic secrets are not detected.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.pii_examples import Example, generate_annotated_examples
from airledger.llm.pii_kinds import ENTITY_TYPES, EntityType
from airledger.llm.semi_markov import Segment, Weights, viterbi_decode, fit_weights
from airledger.llm.texts import Texts, apply_text_udf

MAX_ENTITY_CHARACTERS = 96
MAX_TRAINING_EXAMPLES = 2_500
_CONTEXT_CHARACTERS = 24
_TRIGGER_PATTERN = re.compile(r"[0-9@\[(](?:(?<=[0-9@])[0-9]*|at[\])])")
_TOKEN_START_PATTERN = re.compile(r"(?<![^\W_])[^\W_]|[+(]")
_TOKEN_PATTERN = re.compile(r"([^\W_]+)\s*")
_ENTITY_TYPE_ORDER = {entity_type.name: i for i, entity_type in enumerate(ENTITY_TYPES)}
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "decoded": pa.bool_(),
        "standard": pa.bool_(),
    }
)
_SPANS_SCHEMA = "array<struct<kind string, start long, end long, decoded boolean, standard boolean>>"


class Span(NamedTuple):
    """A PII span. ``decoded`` is true if the model predicted it, and ``standard`` if the rule-based pass matched it."""

    kind: str
    start: int
    end: int
    decoded: bool
    standard: bool


def train_pii_model(
    examples: Iterable[Example] | None = None,
    max_examples: int = MAX_TRAINING_EXAMPLES,
    epochs: int = 3,
    seed: int = 0,
) -> Weights:
    """Fit the model weights on the first ``max_examples`` annotated texts, using synthetic examples by default."""
    examples = (
        generate_annotated_examples(max_examples, seed)
        if examples is None
        else islice(examples, max_examples)
    )
    lattices = [
        (
            candidates,
            [
                segment
                for segment in candidates
                if (segment.label, segment.start, segment.end) in gold_spans
            ],
        )
        for text, gold_spans in examples
        for candidates in _cluster_candidates(text)
    ]
    return fit_weights(lattices, epochs, seed)


def find_pii(documents: DataFrame, model: Weights) -> DataFrame:
    """Return doc_id and ``spans``, a list of :class:`Span` sorted by start and then entity type, for each input row.

    Offsets are in code points and ends are exclusive. Standard formats are matched per entity type, so matches of
    different types may overlap. A predicted span that overlaps such a match is dropped in favour of the match.

    A null or empty text has no spans. Null ids and duplicate rows are scanned normally, and other columns are
    ignored. Runtime is linear in the text length. Empty input returns no rows.
    """

    def detect_batch(texts: Texts) -> pa.Array:
        return pa.array(
            [detect_spans(texts[i], model) for i in range(len(texts))],
            pa.list_(_SPAN_ARROW_TYPE),
        )

    return documents.select(
        "doc_id", apply_text_udf(detect_batch, _SPANS_SCHEMA).alias("spans")
    )


def redact_pii(documents: DataFrame, model: Weights) -> DataFrame:
    """Replace each span found by :func:`find_pii` with a placeholder such as ``[EMAIL]``. A null text stays null."""

    def redact_batch(texts: Texts) -> pa.Array:
        return pa.array(
            [_redact(texts[i], model) for i in range(len(texts))], pa.string()
        )

    return documents.withColumn(
        "text",
        F.when(F.col("text").isNotNull(), apply_text_udf(redact_batch, "string")),
    )


def detect_spans(text: str, model: Weights) -> list[Span]:
    """Return the PII spans in a single text."""
    if not _TRIGGER_PATTERN.search(text):
        return []
    decoded = {
        (segment.label, segment.start, segment.end)
        for candidates in _cluster_candidates(text)
        for segment in viterbi_decode(candidates, model)
    }
    spans, rule_mask = [], np.zeros(len(text), bool)
    for entity_type in ENTITY_TYPES:
        for start, end in entity_type.standard_spans(text):
            spans.append(
                Span(
                    entity_type.name,
                    start,
                    end,
                    (entity_type.name, start, end) in decoded,
                    True,
                )
            )
            rule_mask[start:end] = True
    spans += [
        Span(label, start, end, True, False)
        for label, start, end in decoded
        if not rule_mask[start:end].any()
    ]
    return sorted(spans, key=lambda span: (span.start, _ENTITY_TYPE_ORDER[span.kind]))


def _redact(text: str, model: Weights) -> str:
    parts, position = [], 0
    for span in detect_spans(text, model):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join(parts) + text[position:]


def _cluster_candidates(text: str) -> Iterator[list[Segment]]:
    """Yield clusters of overlapping or adjacent candidates. Each cluster can be decoded independently."""
    cluster, cluster_end = [], 0
    for segment in _generate_candidates(text):
        if cluster and segment.start > cluster_end:
            yield cluster
            cluster = []
        cluster.append(segment)
        cluster_end = max(cluster_end, segment.resume)
    if cluster:
        yield cluster


def _generate_candidates(text: str) -> Iterator[Segment]:
    """Yield every token-aligned span within the length limit that matches an entity type's candidate pattern."""
    for start in _find_candidate_starts(text):
        max_end = start + MAX_ENTITY_CHARACTERS
        for entity_type in ENTITY_TYPES:
            if longest_match := entity_type.outline.match(text, start, max_end):
                for token in _TOKEN_PATTERN.finditer(text, start, max_end + 1):
                    end = token.end(1)
                    if end > longest_match.end():
                        break
                    if entity_type.outline.fullmatch(text, start, end):
                        yield Segment(
                            start,
                            end,
                            token.end(),
                            entity_type.name,
                            _extract_features(text, start, end, entity_type),
                        )


def _find_candidate_starts(text: str) -> Iterator[int]:
    """Yield token start offsets at most ``MAX_ENTITY_CHARACTERS`` before a digit or an at sign."""
    position = 0
    for trigger in _TRIGGER_PATTERN.finditer(text):
        for token in _TOKEN_START_PATTERN.finditer(
            text, max(position, trigger.start() - MAX_ENTITY_CHARACTERS), trigger.end()
        ):
            yield token.start()
        position = trigger.end()


def _extract_features(
    text: str, start: int, end: int, entity_type: EntityType
) -> tuple[str, ...]:
    span = text[start:end]
    left_context = text[max(0, start - _CONTEXT_CHARACTERS) : start]
    shape = _word_shape(span)
    is_valid = entity_type.check(span)
    left_shape = _word_shape(left_context[-2:])
    right_shape = _word_shape(text[end : end + 2])
    digit_group_lengths = [len(group) for group in re.findall("[0-9]+", span)]
    return (
        "any",
        f"valid={is_valid}",
        f"shape={shape}",
        f"valid={is_valid},shape={shape}",
        f"length={min(len(span), 48) // 4}",
        f"groups={'mixed' if 'x' in shape else digit_group_lengths}",
        f"left={left_shape}",
        f"right={right_shape}",
        f"next={right_shape[:1]}",
        f"previous={left_shape[-1:]}",
        *(f"cue={word}" for word in re.findall(r"[^\W_]+", left_context.lower())[-2:]),
    )


def _word_shape(span: str) -> str:
    """Replace each alphanumeric run with 9 (digits), a (letters) or x (mixed), leaving other characters unchanged."""
    return re.sub(
        r"[^\W_]+",
        lambda match: "9" if match[0].isdigit() else "a" if match[0].isalpha() else "x",
        span,
    )
