"""Sequence packing with best-fit decreasing and a per-partition optimality check.

Pieces are hashed into partitions of bounded size, and each partition is packed in a task. Dual feasible functions
(Fekete and Schepers, "New classes of fast lower bounds for bin packing problems", 2001) give a lower bound on the
number of sequences a partition needs. A partition that meets the bound is certified optimal and finalized. The
others finalize their full sequences and reshuffle the rest into new partitions for another round. A new packing is
accepted only if it uses fewer sequences, so a round never makes the result worse. The rounds operate on keys and
lengths only.
"""

import math
from collections import defaultdict
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.joins import all_columns
from airledger.llm.tokenizing import tokenize_into_pieces
from airledger.workspace import materialize, disable_broadcast, generate_unique_name

SEQUENCE_TOKENS = 2048
PIECES_PER_PARTITION = 20_000
_MIN_IMPROVEMENT = 1e-4
_ROUNDING_STEPS = range(1, 11)
_NUM_THRESHOLDS = 128
_PLACEMENT_COLUMNS = ["sequence_id", "offset", "certified"]
_PACKED_SCHEMA = "key long, length long, sequence_id long, offset long, certified boolean, is_open boolean"


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize documents into pieces and pack them with :func:`pack_pieces`, keeping the token ids."""
    return pack_pieces(
        tokenize_into_pieces(documents, tokenizer_file, capacity, eos_token_id),
        capacity,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, partition_pieces: int = PIECES_PER_PARTITION
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` based on its ``length``, packing contiguously from 0.

    ``certified`` is true if the partition that produced the sequence was packed provably optimally. Repacking
    continues while a round eliminates more than 0.01% of its input sequences.

    Other columns pass through, and existing columns with these three names are overwritten. Duplicate rows are
    separate pieces, and ties in length are broken by input order. A length that is null or not between 1 and
    ``capacity`` gets a null placement. Empty input returns no rows.
    """
    key_col = generate_unique_name("key")
    pieces = pieces.drop(*_PLACEMENT_COLUMNS)
    keyed = materialize(pieces.withColumn(key_col, F.monotonically_increasing_id()))
    lengths = keyed.select(F.col(key_col).alias("key"), F.col("length").cast("long"))

    full = lengths.where(F.col("length") == capacity)
    placed = full.select("key", F.col("key"), F.lit(0).cast("long"), F.lit(True)).toDF(
        "key", *_PLACEMENT_COLUMNS
    )
    for packed in _pack_in_rounds(
        lengths.where(F.col("length").between(1, capacity - 1)),
        capacity,
        partition_pieces,
    ):
        placed = placed.union(packed.select("key", *_PLACEMENT_COLUMNS))
    joined = keyed.join(
        disable_broadcast(placed.withColumnRenamed("key", key_col)), key_col, "left"
    )
    return joined.select(*all_columns(pieces), *_PLACEMENT_COLUMNS)


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Return one row per sequence: sequence_id, the concatenated ``ids``, and the start ``offsets`` of its pieces."""
    grouped = placed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("all")
    )
    ids = F.aggregate(
        "all.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return grouped.select(
        "sequence_id", ids.alias("ids"), F.col("all.offset").alias("offsets")
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin id and offset. A bin is a sequence, identified by the index of its first piece."""
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    # Bit r of `space_mask` is set if some bin has exactly r tokens of free space.
    bins_by_space, space_mask = defaultdict(list), 0
    order = np.argsort(-lengths, kind="stable")
    for piece_idx, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        bin_id, free_space = piece_idx, capacity
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        bin_ids[piece_idx], offsets[piece_idx] = bin_id, capacity - free_space
        bins_by_space[free_space - length].append(bin_id)
        space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences in any packing.

    A dual feasible function transforms the lengths so that any feasible packing stays feasible, so the transformed
    total also gives a bound. One family rounds lengths near 0 down to 0 and lengths near the capacity up to it, and
    another rounds them to multiples of ``1 / k`` of the capacity. Their composition is also dual feasible.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.unique(
        np.linspace(0, capacity // 2, _NUM_THRESHOLDS + 1).astype(np.int64)
    )[:, None]
    sizes = np.where(
        sizes > capacity - thresholds, capacity, np.where(sizes < thresholds, 0, sizes)
    )
    bounds = [-(-(sizes @ counts).max() // capacity)]
    for k in _ROUNDING_STEPS:
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        bounds.append(
            -(
                -(np.where(remainder == 0, sizes * k, steps * capacity) @ counts).max()
                // (capacity * k)
            )
        )
    return int(max(bounds))


def _pack_in_rounds(
    pieces: DataFrame, capacity: int, partition_pieces: int
) -> list[DataFrame]:
    """Repack iteratively, starting from one sequence per piece, and return the placements finalized in each round."""

    def repack(partition: pd.DataFrame) -> pd.DataFrame:
        return _repack(partition, capacity)

    pending = pieces.withColumns(
        {"sequence_id": F.col("key"), "offset": F.lit(0).cast("long")}
    )
    num_pieces = num_input_sequences = pending.count()
    finalized = []
    for round_idx in count():
        partitioned = pending.withColumn(
            "partition",
            _assign_partition(math.ceil(num_pieces / partition_pieces), round_idx),
        )
        packed = materialize(
            partitioned.groupBy("partition").applyInPandas(repack, _PACKED_SCHEMA)
        )
        is_first_piece = F.col("offset") == 0
        num_sequences, num_pieces, num_open_sequences = packed.agg(
            F.count_if(is_first_piece),
            F.count_if("is_open"),
            F.count_if(is_first_piece & F.col("is_open")),
        ).first()
        if not num_pieces or num_sequences >= num_input_sequences * (
            1 - _MIN_IMPROVEMENT
        ):
            return [*finalized, packed]
        finalized.append(packed.where(~F.col("is_open")))
        pending = packed.where("is_open")
        num_input_sequences = num_open_sequences


def _assign_partition(num_partitions: int, salt: int) -> Column:
    return F.pmod(F.xxhash64("sequence_id", F.lit(salt)), F.lit(max(1, num_partitions)))


def _repack(partition: pd.DataFrame, capacity: int) -> pd.DataFrame:
    pieces = partition[["key", "length", "sequence_id", "offset"]].sort_values("key")
    lengths = pieces["length"].to_numpy()
    bin_ids, offsets = best_fit_decreasing(lengths, capacity)
    if (offsets == 0).sum() < (pieces["offset"] == 0).sum():
        pieces = pieces.assign(
            sequence_id=pieces["key"].to_numpy()[bin_ids], offset=offsets
        )
    certified = bool((pieces["offset"] == 0).sum() == lower_bound(lengths, capacity))
    has_free_space = pieces.groupby("sequence_id")["length"].transform("sum") < capacity
    return pieces.assign(certified=certified, is_open=has_free_space & (not certified))
