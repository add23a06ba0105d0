"""A semi-Markov conditional random field over candidate segments (Sarawagi and Cohen, 2004).

A segmentation selects non-overlapping labelled segments and labels the remaining text as outside. Its score is
the sum of each segment's feature weights and the transition weight from the directly preceding label. Dynamic
programming over (position, last label) states finds the best segmentation, or sums over all of them.
"""

import math
import random
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

OUTSIDE_LABEL = ""
_FIRST = (-1, OUTSIDE_LABEL)
_LAST = (math.inf, OUTSIDE_LABEL)

Weights = Mapping[tuple[str, str], float]


class Segment(NamedTuple):
    """A candidate span with its label and span-level features.

    ``resume`` is the earliest start of the next segment: ``end`` plus any trailing whitespace.
    """

    start: int
    end: int
    resume: int
    label: str
    features: tuple[str, ...]


class _Transition(NamedTuple):
    source: tuple[float, str]
    target: tuple[float, str]
    segment: Segment | None

    def keys(self) -> list[tuple[str, str]]:
        if self.segment is None:
            return []
        return [
            (self.segment.label, feature)
            for feature in (*self.segment.features, f"follows={self.source[1]}")
        ]

    def score(self, weights: Weights) -> float:
        return sum(weights.get(key, 0.0) for key in self.keys())


def viterbi_decode(candidates: Sequence[Segment], weights: Weights) -> list[Segment]:
    """Return the segments of the highest-scoring segmentation, in text order."""
    best: dict[tuple[float, str], tuple[float, _Transition | None]] = {
        _FIRST: (0.0, None)
    }
    for transition in _iter_transitions(candidates):
        score = best[transition.source][0] + transition.score(weights)
        if transition.target not in best or score > best[transition.target][0]:
            best[transition.target] = (score, transition)
    segments, transition = [], best[_LAST][1]
    while transition:
        if transition.segment:
            segments.append(transition.segment)
        transition = best[transition.source][1]
    return segments[::-1]


def expected_counts(candidates: Sequence[Segment], weights: Weights) -> Counter:
    """Compute expected feature counts over all segmentations with the forward-backward algorithm."""
    transitions = [
        (transition, transition.score(weights))
        for transition in _iter_transitions(candidates)
    ]
    forward = defaultdict(lambda: -math.inf, {_FIRST: 0.0})
    backward = defaultdict(lambda: -math.inf, {_LAST: 0.0})
    for transition, score in transitions:
        forward[transition.target] = _log_add_exp(
            forward[transition.target], forward[transition.source] + score
        )
    for transition, score in reversed(transitions):
        backward[transition.source] = _log_add_exp(
            backward[transition.source], backward[transition.target] + score
        )

    counts = Counter()
    for transition, score in transitions:
        probability = math.exp(
            forward[transition.source]
            + score
            + backward[transition.target]
            - forward[_LAST]
        )
        for key in transition.keys():
            counts[key] += probability
    return counts


def fit_weights(
    examples: Sequence[tuple[Sequence[Segment], Collection[Segment]]],
    epochs: int,
    seed: int,
    learning_rate: float = 0.5,
) -> dict[tuple[str, str], float]:
    """Maximise the conditional likelihood of (candidates, gold segments) examples with AdaGrad."""
    weights = defaultdict(float)
    squared_grad_sums = defaultdict(lambda: 1.0)
    rng = random.Random(seed)
    for _ in range(epochs):
        for candidates, gold_segments in rng.sample(examples, len(examples)):
            gradients = _observed_counts(gold_segments)
            gradients.subtract(expected_counts(candidates, weights))
            for key, grad in gradients.items():
                squared_grad_sums[key] += grad * grad
                weights[key] += learning_rate * grad / math.sqrt(squared_grad_sums[key])
    return dict(weights)


def _observed_counts(segments: Collection[Segment]) -> Counter:
    label_by_resume = {segment.resume: segment.label for segment in segments}
    counts = Counter()
    for segment in segments:
        source = (segment.start, label_by_resume.get(segment.start, OUTSIDE_LABEL))
        counts.update(
            _Transition(source, (segment.resume, segment.label), segment).keys()
        )
    return counts


def _iter_transitions(candidates: Sequence[Segment]) -> Iterator[_Transition]:
    """Yield all state transitions in text order. Each segmentation corresponds to exactly one path."""
    segments_by_start = defaultdict(list)
    last_labels = defaultdict(lambda: {OUTSIDE_LABEL})
    for segment in candidates:
        segments_by_start[segment.start].append(segment)
        last_labels[segment.resume].add(segment.label)
    for position, next_position in pairwise(
        sorted({_FIRST[0], _LAST[0], *segments_by_start, *last_labels})
    ):
        for label in sorted(last_labels[position]):
            yield _Transition((position, label), (next_position, OUTSIDE_LABEL), None)
            for segment in segments_by_start[position]:
                yield _Transition(
                    (position, label), (segment.resume, segment.label), segment
                )


def _log_add_exp(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))
