"""Text batches stored as flat byte and word arrays for vectorised NumPy operators."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to fit in one slice, unless the session already configures a batch size.

    With Spark's default of 64 MB, each task holds several times that much memory, mostly off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, SLICE_BYTES // 2)


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte to the 1-based index of its first matching pattern, or 0 if none match."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.fullmatch(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``, as indices into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        word_bytes = self.vocabulary.view(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def bags(
        self, vocabulary_classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct word classes, their counts, and the per-text offsets into both arrays.

        ``vocabulary_classes`` maps each vocabulary entry to a class id. Words with a negative id are excluded.
        """
        word_classes = vocabulary_classes[self.codes]
        packed_keys, counts = np.unique(
            (self.owners() << 32 | word_classes)[word_classes >= 0], return_counts=True
        )
        return (
            packed_keys & 0xFFFFFFFF,
            counts,
            np.searchsorted(packed_keys, np.arange(len(self.bounds)) << 32),
        )


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts in one buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Create a batch from an Arrow string array, which must not contain nulls."""
        offsets, data = _get_string_buffers(strings)
        return cls(bytes(data[offsets[0] : offsets[-1]]), offsets - offsets[0])

    @classmethod
    def slices(
        cls, strings: pa.Array, slice_bytes: int = SLICE_BYTES
    ) -> Iterator["Texts"]:
        """Yield slices of at most ``slice_bytes`` to limit memory use. A longer text gets its own slice."""
        offsets, data = _get_string_buffers(strings)
        start = 0
        while start < len(strings):
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + slice_bytes, "right") - 1,
            )
            yield cls(
                bytes(data[offsets[start] : offsets[end]]),
                offsets[start : end + 1] - offsets[start],
            )
            start = end
        pa.default_memory_pool().release_unused()

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> str:
        return self.data[self.bounds[index] : self.bounds[index + 1]].decode()

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.bounds)

    def kinds(self, class_table: bytes) -> np.ndarray:
        """Look up each byte's class in a table from :func:`build_byte_class_table`."""
        return np.frombuffer(self.data.translate(class_table), np.uint8)

    def words(self, class_table: bytes) -> TokenizedTexts:
        """Tokenize the texts into maximal runs of same-class bytes. Class 0 bytes are delimiters and are dropped."""
        byte_classes = self.kinds(class_table)
        boundaries = self._edges(byte_classes[1:] != byte_classes[:-1])
        return self._encode(boundaries, byte_classes[boundaries[:-1]] > 0)

    def cut(self, split_mask: np.ndarray) -> TokenizedTexts:
        """Split the texts after each byte flagged in ``split_mask``, which has no entry for the last byte."""
        boundaries = self._edges(split_mask)
        return self._encode(boundaries, np.ones(len(boundaries) - 1, bool))

    def _edges(self, split_mask: np.ndarray) -> np.ndarray:
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[self.bounds] = True
        return np.flatnonzero(is_boundary)

    def _encode(self, boundaries: np.ndarray, keep_mask: np.ndarray) -> TokenizedTexts:
        parts = pa.LargeStringArray.from_buffers(
            len(keep_mask), pa.py_buffer(boundaries), pa.py_buffer(self.data)
        )
        encoded = parts.filter(pa.array(keep_mask)).dictionary_encode()
        return TokenizedTexts(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries[:-1][keep_mask], self.bounds),
        )


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def apply_text_udf(
    func: Callable[[Texts], pa.Array], result_type: str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to slices of the ``text`` column as an Arrow UDF. Other columns stay in the JVM."""

    @F.arrow_udf(result_type)
    def process_texts(strings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts) for texts in Texts.slices(strings, slice_bytes)]
        )

    return process_texts(sanitised_text())


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, memoryview]:
    large_strings = strings.cast(pa.large_string())
    _, offsets, data = large_strings.buffers()
    return np.frombuffer(offsets, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ], memoryview(data or b"")
