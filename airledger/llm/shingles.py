"""Compact word shingle sets for similarity joins.

Three reductions preserve every overlap. Documents with identical sets are deduplicated to one representative. A
shingle unique to one set counts towards its size but not towards any intersection. Shingles that occur in exactly
the same sets are interchangeable, so they are merged into one *token* weighted by their count: two versions of a long
text then share one high-weight token rather than thousands of shingles. Shingles and tokens are 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.joins import (
    salted_join,
    assign_salt,
    get_shuffle_partitions,
    anti_join_by_id,
)
from airledger.llm.texts import (
    Texts,
    lengths_to_offsets,
    build_byte_class_table,
    list_array,
    concat_ranges,
    splitmix64,
    sanitised_text,
)
from airledger.workspace import materialize

POSTINGS_PER_BUCKET = 1_000_000
MAX_HOT_SHINGLES = 1_000_000
# Partitioning a text slice into more rows than this would leave too few postings per row.
FAN_OUT = 5_000
_MIN_REPEATS_PER_SLICE = 4
_WORD_BYTES = build_byte_class_table(rb"[^\x20\x09-\x0D]")
_HASH_MULTIPLIER = np.uint64(0x9FB21C651E98DF25)
_POSTINGS_SCHEMA = "bucket long, shingles array<long>, id_steps array<long>"
_SET_TOKENS_SCHEMA = "set_id long, frequency long, token long, weight long"
_SHINGLE_STATS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "shingle": pa.int64(),
        "count": pa.int64(),
    }
)


@dataclass(frozen=True)
class ShingleSets:
    """A corpus represented as shingle sets.

    ``members`` has doc_id, ``size`` and ``set_id``, the smallest id among documents with the same non-empty set.
    ``shared`` has set_id, size and ``tokens``, a list of (frequency, token, weight) in ascending frequency, for each
    set that overlaps another.
    """

    members: DataFrame
    shared: DataFrame


def build_shingle_sets(
    documents: DataFrame, words: int, postings_per_bucket: int = POSTINGS_PER_BUCKET
) -> ShingleSets:
    """Build shingle sets in two passes: find duplicate sets and hot shingles, then index the distinct sets.

    Postings are shuffled in packed rows to buckets of about ``postings_per_bucket``, with an intermediate shuffle
    if there are more than ``FAN_OUT`` buckets. A hot shingle would skew its bucket, so its postings are partitioned
    by document and it remains a separate token. Document ids must be unique.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitised_text().alias("text")
    )
    stats_schema = "doc_id long, size long, digest binary, shingle long, count long"
    stats = materialize(
        texts.mapInArrow(partial(_compute_shingle_stats, words), stats_schema)
    )
    members = materialize(
        _group_equal_sets(
            stats.filter("doc_id IS NOT NULL").select("doc_id", "size", "digest")
        )
    )
    sizes = members.filter("doc_id = set_id").select("set_id", "size")

    num_postings = sizes.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(
        math.ceil(num_postings / postings_per_bucket),
        2 * get_shuffle_partitions(documents),
    )
    hot_broadcast = documents.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(stats, postings_per_bucket // 10)
    )
    stride = math.ceil(num_buckets / FAN_OUT)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes, counts in _sets(batches, words):
            yield _encode_postings(
                np.repeat(ids, counts),
                hashes,
                hot_broadcast.value[0],
                num_buckets,
                stride,
            )

    def rebucket_postings(table: pa.Table) -> pa.Table:
        return pa.table(
            _encode_postings(
                *_decode_postings(table), hot_broadcast.value[0], num_buckets, stride=1
            )
        )

    def merge_shingles(table: pa.Table) -> pa.Table:
        return _shared_tokens(*_decode_postings(table), *hot_broadcast.value)

    postings = anti_join_by_id(texts, members.filter("doc_id <> set_id")).mapInArrow(
        emit_postings, _POSTINGS_SCHEMA
    )
    if stride > 1:
        salted = postings.withColumn(
            "salt", assign_salt(F.lit(stride), "shingles", "id_steps")
        )
        postings = salted.groupBy("bucket", "salt").applyInArrow(
            rebucket_postings, _POSTINGS_SCHEMA
        )
    bucket_tokens = postings.groupBy("bucket").applyInArrow(
        merge_shingles, _SET_TOKENS_SCHEMA
    )
    tokens = bucket_tokens.groupBy("set_id", "frequency", "token").agg(
        F.sum("weight").alias("weight")
    )
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("frequency", "token", "weight"))
    )
    return ShingleSets(
        members,
        tokens.groupBy("set_id")
        .agg(sorted_tokens.alias("tokens"))
        .join(sizes, "set_id"),
    )


def distinct_shingles(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the hash count per text."""
    tokenized = texts.lowered().words(_WORD_BYTES)
    # Zero-pad each text so that one with too few words still produces a single shingle.
    padded_offsets = tokenized.bounds + words * np.arange(len(texts) + 1)
    word_hashes = np.zeros(padded_offsets[-1] + words, np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], tokenized.counts)] = (
        tokenized.vocabulary_hashes()[tokenized.codes]
    )
    rolling_hashes = word_hashes[:-words].copy()
    for shift in range(1, words):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += word_hashes[shift : shift - words]

    counts = np.maximum(tokenized.counts - words + 1, tokenized.counts > 0)
    hashes = splitmix64(
        rolling_hashes[concat_ranges(padded_offsets[:-1], counts)]
    ).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_new = np.append(_differs_from_previous(hashes), False)
    is_new[offsets] = True
    distinct_indices = np.flatnonzero(is_new[:-1])
    return hashes[distinct_indices], np.diff(np.searchsorted(distinct_indices, offsets))


def _sets(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for texts in Texts.slices(batch["text"]):
            yield ids[: len(texts)], *distinct_shingles(texts, words)
            ids = ids[len(texts) :]


def _compute_shingle_stats(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield two row types: set size and digest per document, and counts of frequent shingles per slice."""

    def build_batch(num_rows: int, **columns: object) -> pa.RecordBatch:
        return pa.record_batch(
            [
                columns.get(field.name, pa.nulls(num_rows, field.type))
                for field in _SHINGLE_STATS_SCHEMA
            ],
            _SHINGLE_STATS_SCHEMA,
        )

    for ids, hashes, sizes in _sets(batches, words):
        digests = [
            xxhash.xxh3_128_digest(doc_hashes)
            for doc_hashes in np.split(hashes, lengths_to_offsets(sizes)[1:-1])
        ]
        yield build_batch(len(ids), doc_id=ids, size=sizes, digest=digests)
        shingles, counts = np.unique(hashes, return_counts=True)
        is_frequent = counts >= _MIN_REPEATS_PER_SLICE
        yield build_batch(
            is_frequent.sum(), shingle=shingles[is_frequent], count=counts[is_frequent]
        )


def _group_equal_sets(sets: DataFrame) -> DataFrame:
    groups = (
        sets.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"), F.count("*").alias("count"))
    )
    groups = materialize(groups.filter("count > 1"))
    grouped = salted_join(
        sets.filter("size > 0"), groups, ["digest"], ["doc_id"], "left", counts=groups
    )
    all_documents = grouped.unionByName(
        sets.filter("size = 0"), allowMissingColumns=True
    )
    return all_documents.select(
        "doc_id", "size", F.coalesce("set_id", "doc_id").alias("set_id")
    )


def _find_hot_shingles(
    stats: DataFrame, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent shingles, sorted by hash, and their counts. A miss affects skew, not correctness."""
    counts = (
        stats.filter("shingle IS NOT NULL")
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
    )
    hot_shingles = (
        counts.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "shingle")
        .limit(MAX_HOT_SHINGLES)
    )
    table = hot_shingles.toArrow().sort_by("shingle")
    return table["shingle"].to_numpy(), table["count"].to_numpy()


def _encode_postings(
    set_ids: np.ndarray,
    shingles: np.ndarray,
    hot_shingles: np.ndarray,
    num_buckets: int,
    stride: int,
) -> pa.RecordBatch:
    """Pack postings into one row per ``stride`` buckets. Ids are delta-encoded so that they compress well."""
    partition_keys = shingles.view(np.uint64).copy()
    is_hot = _isin_sorted(shingles, hot_shingles)
    partition_keys[is_hot] = splitmix64(set_ids[is_hot])
    bucket_ids = (partition_keys % num_buckets // stride).astype(
        np.min_scalar_type(num_buckets // stride)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    set_ids = set_ids[order]

    starts = np.flatnonzero(_differs_from_previous(bucket_ids))
    deltas = np.diff(set_ids, prepend=0)
    deltas[starts] = set_ids[starts]
    offsets = np.append(starts, len(order))
    return pa.record_batch(
        {
            "bucket": bucket_ids[starts].astype(np.int64),
            "shingles": list_array(offsets, shingles[order]),
            "id_steps": list_array(offsets, deltas),
        }
    )


def _decode_postings(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed rows into the set id and shingle of each posting."""
    lengths = pc.list_value_length(table["id_steps"]).to_numpy()
    prefix_sums = lengths_to_offsets(pc.list_flatten(table["id_steps"]).to_numpy())
    set_ids = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths
    )
    return set_ids, pc.list_flatten(table["shingles"]).to_numpy()


def _shared_tokens(
    set_ids: np.ndarray,
    shingles: np.ndarray,
    hot_shingles: np.ndarray,
    hot_counts: np.ndarray,
) -> pa.Table:
    """Map a bucket's shared shingles to tokens by hashing their set ids, then count shingles per set and token."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = set_ids[order]

    starts = np.flatnonzero(_differs_from_previous(shingles))
    set_counts = np.diff(starts, append=len(shingles))
    is_shared = (set_counts > 1) | _isin_sorted(shingles[starts], hot_shingles)
    starts = starts[is_shared]
    set_counts = set_counts[is_shared]
    shingles = shingles[starts]
    set_ids = set_ids[concat_ranges(starts, set_counts)]

    tokens = np.add.reduceat(
        splitmix64(set_ids), lengths_to_offsets(set_counts)[:-1]
    ).view(np.int64)
    frequencies = set_counts.copy()
    is_hot = _isin_sorted(shingles, hot_shingles)
    tokens[is_hot], frequencies[is_hot] = (
        shingles[is_hot],
        hot_counts[np.searchsorted(hot_shingles, shingles[is_hot])],
    )
    set_tokens = pa.table(
        {
            "set_id": set_ids,
            "frequency": frequencies.repeat(set_counts),
            "token": tokens.repeat(set_counts),
        }
    )
    token_counts = set_tokens.group_by(
        set_tokens.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    return token_counts.rename_columns({"count_all": "weight"})


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    return sorted_keys.take(np.searchsorted(sorted_keys, values), mode="clip") == values
