"""A split block Bloom filter stored as a small table, for key sets too large to broadcast directly.

Each key hashes to one row of the table (its block) and sets one bit in each of the block's words. A broadcast join
then separates definite non-matches from the few candidate rows that need an exact join, without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Gives a false positive rate of about 1%.
_WORDS, _KEYS_PER_BLOCK = 8, 48
# About 100 MB as a hash table. Beyond this cap the blocks saturate and more false positives reach the exact join.
_MAX_BLOCKS = 1_000_000


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter for about ``size`` values of the ``key`` columns. ``size`` affects speed, not correctness."""

    key: Sequence[str]
    size: int

    def candidates(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Return all rows whose key is in ``keys``, plus a few false positives."""
        return self._join(df, keys, "left_semi")

    def others(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Return the exact complement of :meth:`candidates`."""
        # Avoid an anti-join, which Spark would push down into every branch of a union.
        return self._join(df, keys, "left").filter("_block IS NULL").select(*df.columns)

    def blocks_sql(self, keys_relation: str) -> str:
        """Return the SQL query that builds the filter's block table from ``keys_relation``."""
        words = ", ".join(
            f"bit_or({_bit_mask_sql('_hash', word)}) AS _word_{word}"
            for word in range(_WORDS)
        )
        hashes = f"SELECT {self._hash} AS _hash, {self._block} AS _block FROM {keys_relation} DISTRIBUTE BY _block"
        return f"SELECT _block, {words} FROM ({hashes}) GROUP BY _block"

    def match_sql(self) -> str:
        """Return the SQL join condition that matches a candidate row to its block."""
        bit_checks = (
            f"(_word_{word} & {_bit_mask_sql(self._hash, word)}) <> 0"
            for word in range(_WORDS)
        )
        return " AND ".join([f"_block = {self._block}", *bit_checks])

    @property
    def _hash(self) -> str:
        return f"xxhash64({', '.join(f'`{name}`' for name in self.key)})"

    @property
    def _block(self) -> str:
        """SQL for a key's block index. An odd block count keeps it independent of the bit positions."""
        return (
            f"pmod({self._hash}, {min(self.size // _KEYS_PER_BLOCK, _MAX_BLOCKS) | 1})"
        )

    def _join(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        """Join ``df`` to the broadcast filter, first casting ``keys`` to match ``df`` as hashes depend on type."""
        cast_keys = keys.select(
            *(
                F.col(name).try_cast(df.schema[name].dataType).alias(name)
                for name in self.key
            )
        )
        blocks = keys.sparkSession.sql(self.blocks_sql("{keys}"), keys=cast_keys)
        return df.join(blocks.hint("broadcast"), F.expr(self.match_sql()), how)


def _bit_mask_sql(key_hash: str, word: int) -> str:
    return f"shiftleft(1L, int(shiftright({key_hash}, {6 * word}) & 63))"
