"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airledger.llm.texts import (
    Texts,
    lengths_to_offsets,
    build_byte_class_table,
    concat_ranges,
    sanitised_text,
)

_MAX_CACHED_IDS = 4_000_000
_WORDS_PER_CALL = 32
# Byte classes: ASCII alphanumerics, sentence punctuation, other printable ASCII, space and line feed, and the lead
# byte of a two-byte UTF-8 character that is never whitespace.
_ALPHANUMERIC, _MARK, _SYMBOL, _BLANK, _LEAD = range(1, 6)
_SPLIT_BYTE_CLASSES = build_byte_class_table(
    rb"[0-9A-Za-z]", rb"[.,;:!?]", rb"[!-~]", rb"[ \n]", rb"[\xc3-\xdf]"
)
_PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏΑ-Ρα-ωЀ-џ]+\z"
# The NUL byte and its representation in a byte-level vocabulary.
_SEPARATOR, _SEPARATOR_TOKEN = "\0", "Ā"


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, piece_tokens: int, end_id: int
) -> DataFrame:
    """Return one row per piece: doc_id, occurrence, piece (0-based), start, length and ``ids`` (little-endian uint32).

    Each document is encoded without added special tokens and terminated with ``end_id``. Only documents longer than
    ``piece_tokens`` are split: the first piece holds the remainder and the rest are full length. ``start`` is the
    piece's token offset within its document. ``tokenizer_file`` is read on the driver and broadcast.

    A null or empty text encodes to just ``end_id``. Every row is a separate document, even with a null or duplicate
    id, because data mixes deliberately repeat documents; ``occurrence`` uniquely identifies the input row. Empty
    input produces empty output.
    """
    if piece_tokens < 1:
        raise ValueError("piece_tokens must be at least 1")
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.monotonically_increasing_id().alias("occurrence"),
        sanitised_text().alias("text"),
    )
    return texts.mapInArrow(
        partial(_tokenize_batches, definition, piece_tokens, end_id),
        "doc_id long, occurrence long, piece int, start long, length long, ids binary",
    )


def create_encoder(definition: str) -> "Encoder":
    """Return the fastest encoder that produces the same ids as the tokenizer in the JSON ``definition``."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_plain_byte_level = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and [token for token in model["vocab"] if _SEPARATOR_TOKEN in token]
        == [_SEPARATOR_TOKEN]
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"]) and not token["rstrip"]
            for token in config["added_tokens"]
        )
    )
    return CachedWordEncoder(definition) if is_plain_byte_level else Encoder(definition)


class Encoder:
    """Encoder that passes each full text to the tokenizer."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        return self._encode_each(texts[index] for index in range(len(texts)))

    def _encode_each(self, strings: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = array("I"), []
        for string in strings:
            encoded_ids = self._tokenizer.encode_batch_fast(
                [string], add_special_tokens=False
            )[0].ids
            ids.extend(encoded_ids)
            lengths.append(len(encoded_ids))
        return np.array(ids, "<u4"), np.array(lengths, np.int64)


class CachedWordEncoder(Encoder):
    """Byte-level encoder that caches the token ids of each distinct word, which is several times faster.

    The pre-tokenizer never joins a visible character to following whitespace, or an alphanumeric to sentence
    punctuation. Texts can therefore be split at those boundaries and the parts encoded independently.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        byte_classes = texts.kinds(_SPLIT_BYTE_CLASSES)
        ends_visible_char = (byte_classes >= _ALPHANUMERIC) & (byte_classes <= _SYMBOL)
        ends_visible_char[1:] |= byte_classes[:-1] == _LEAD
        precedes_whitespace = ends_visible_char[:-1] & (byte_classes[1:] == _BLANK)
        parts = texts.cut(
            precedes_whitespace
            | (byte_classes[:-1] == _ALPHANUMERIC) & (byte_classes[1:] == _MARK)
        )

        if len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        cache_indices = self._learn(parts.vocabulary)[parts.codes]
        lengths = self._lengths[cache_indices]
        return self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[cache_indices], lengths)
        ], np.diff(lengths_to_offsets(lengths)[parts.bounds])

    def _learn(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode and cache any new vocabulary entries, and return the cache index of every entry."""
        cache_indices = (
            pc.index_in(vocabulary, self._parts).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_word = pc.match_substring_regex(
            vocabulary.take(misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for indices, encode in (
            (misses[is_word], self._encode_words),
            (misses[~is_word], self._encode_each),
        ):
            parts = vocabulary.take(indices)
            ids, lengths = encode(parts.to_numpy(zero_copy_only=False).tolist())
            cache_indices[indices] = len(self._parts) + np.arange(len(parts))
            self._parts = pa.concat_arrays([self._parts, parts])
            self._ids, self._lengths = np.append(self._ids, ids), np.append(
                self._lengths, lengths
            )
        return cache_indices

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Batch-encode plain words, which need no regex splitting, delimited by a byte that BPE never merges."""
        self._tokenizer.pre_tokenizer.use_regex = False
        ids, _ = self._encode_each(
            _SEPARATOR.join([*batch, ""]) for batch in batched(words, _WORDS_PER_CALL)
        )
        self._tokenizer.pre_tokenizer.use_regex = True
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR_TOKEN)
        return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1

    def _forget(self) -> None:
        self._parts, self._ids, self._lengths = (
            pa.array([], pa.large_string()),
            np.empty(0, "<u4"),
            np.empty(0, int),
        )


def _tokenize_batches(
    definition: Broadcast,
    piece_tokens: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = create_encoder(definition.value)
    for batch in batches:
        row_offset = 0
        for texts in Texts.slices(batch["text"]):
            ids, counts = encoder.encode(texts)
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1

            piece_counts = -(-counts // piece_tokens)
            doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
            piece_indices = concat_ranges(np.zeros(len(texts), int), piece_counts)
            ends = (
                counts[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * piece_tokens
            )
            starts = np.maximum(ends - piece_tokens, 0)
            offsets = (lengths_to_offsets(ends - starts) * ids.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_offset + doc_indices),
                    "occurrence": batch["occurrence"].take(row_offset + doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(doc_indices), buffers
                    ),
                }
            )
            row_offset += len(texts)
