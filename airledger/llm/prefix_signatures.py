"""Prefix-filter signatures for set similarity joins: any two sufficiently similar sets share a signature.

With tokens sorted by ascending frequency, two similar sets share a token in their prefixes. Frequent tokens are not
selective on their own, so tokens are grouped into frequency classes, and class ``k`` is indexed by combinations of
``k`` tokens (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local similarity search for unstructured text", 2016).
A candidate that shares no combination may still share ``k - 1`` tokens, so the prefix is extended by that many.

Tokens are hashed into buckets, and combinations are formed within each bucket. Larger sets use more buckets, which
keeps the number of signatures linear in the prefix length. Two sets are matched using the buckets of the smaller
set's *tier*, the largest power of two that does not exceed its size.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa

from airledger.llm.texts import concat_ranges, splitmix64

_SIGNATURE_FIELDS = (
    "set_id",
    "size",
    "shared",
    "low_bits",
    "high_bits",
    "signature",
    "largest_partner",
)
SIGNATURE_SCHEMA = ", ".join(f"{name} long" for name in _SIGNATURE_FIELDS)
_SKETCH_BITS = 128


def parity_sketch(tokens: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a sketch of two 64-bit words in which each shared shingle flips one bit, capped per token.

    The Hamming distance between two sketches is a lower bound on the number of shared shingles the sets differ in.
    """
    flips = np.minimum(weights, _SKETCH_BITS)
    hashes = splitmix64(
        splitmix64(tokens).repeat(flips)
        + concat_ranges(np.zeros_like(flips), flips).astype(np.uint64)
    )
    parities = (
        np.bincount((hashes % _SKETCH_BITS).astype(np.int64), minlength=_SKETCH_BITS)
        % 2
    )
    return np.packbits(parities).view(np.int64)


@dataclass(frozen=True)
class PrefixScheme:
    """A signature scheme defined by a Jaccard threshold and the maximum token frequency of each class but the last."""

    threshold: Fraction
    class_limits: Sequence[int]

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Explode (set_id, size, tokens) rows into one ``SIGNATURE_SCHEMA`` row per signature."""
        for batch in batches:
            chunks = [np.empty((len(_SIGNATURE_FIELDS), 0), np.int64)]
            for set_id, size, token_list in zip(
                batch["set_id"], batch["size"], batch["tokens"], strict=True
            ):
                frequencies, tokens, weights = (
                    field.to_numpy() for field in token_list.values.flatten()
                )
                signatures = self.signatures(size.as_py(), frequencies, tokens, weights)
                set_fields = np.array(
                    [
                        set_id.as_py(),
                        size.as_py(),
                        weights.sum(),
                        *parity_sketch(tokens, weights),
                    ]
                )
                hashes = np.fromiter(signatures, np.uint64).view(np.int64)
                max_sizes = np.fromiter(signatures.values(), np.int64)
                chunks.append(
                    np.vstack(
                        [
                            set_fields[:, None].repeat(len(signatures), axis=1),
                            hashes,
                            max_sizes,
                        ]
                    )
                )
            yield pa.record_batch(
                list(np.hstack(chunks)), names=list(_SIGNATURE_FIELDS)
            )

    def signatures(
        self,
        size: int,
        frequencies: np.ndarray,
        tokens: np.ndarray,
        weights: np.ndarray,
    ) -> dict[int, int]:
        """Map each signature to the maximum size of a similar set for which it is the first common signature.

        ``tokens`` holds the shared tokens in global order. The rest of ``size`` is shingles unique to this set.
        """
        classes = np.searchsorted(self.class_limits, frequencies) + 1
        ordered_tokens = list(
            zip(
                classes.tolist(),
                splitmix64(tokens).tolist(),
                weights.tolist(),
                strict=True,
            )
        )
        min_candidate_size = math.ceil(self.threshold * size)
        max_size_by_signature = {}
        for bits in range(min_candidate_size.bit_length(), size.bit_length() + 1):
            for signature, max_candidate_size in self._walk(
                size, int(weights.sum()), ordered_tokens, 1 << (bits - 1)
            ):
                max_size_by_signature[signature] = max(
                    max_candidate_size, max_size_by_signature.get(signature, 0)
                )
        return max_size_by_signature

    def _walk(
        self, size: int, max_overlap: int, tokens: list[tuple[int, int, int]], tier: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (signature, maximum candidate size) pairs for one tier.

        The prefix is extended until ``max_overlap``, the largest possible overlap with a set that shares no
        signature so far, is too small to meet the threshold.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        min_candidate_size = max(tier, math.ceil(self.threshold * size))
        # Undetected overlap across all buckets is at most half the required overlap, so the tokens are never exhausted.
        undetected_per_bucket = sum(range(len(self.class_limits) + 1))
        num_buckets = (
            numerator * tier // (2 * denominator * max(1, undetected_per_bucket))
        )
        buckets = defaultdict(list)
        for k, token, weight in tokens:
            # A token that represents k or more shingles is already a full combination.
            is_standalone = weight >= k or not num_buckets
            for shingle_idx in range(1 if is_standalone else weight):
                max_candidate_size = (
                    max_overlap * (numerator + denominator) // numerator - size
                )
                if max_candidate_size < min_candidate_size:
                    return
                if is_standalone:
                    yield token, max_candidate_size
                    max_overlap -= weight
                    continue
                shingle = token * (2 * shingle_idx + 1)
                bucket = buckets[k, (token + shingle_idx) % num_buckets]
                for other_shingles in combinations(bucket, k - 1):
                    yield (shingle + sum(other_shingles)) % 2**64, max_candidate_size
                bucket.append(shingle)
                max_overlap -= len(bucket) >= k
