"""A Bloom filter for prefiltering joins whose lookup table is too large to broadcast.

The lookup's keys are hashed into a split-block Bloom filter, stored as a table of bit blocks. It uses a few bits per
key and never exceeds the broadcast limit. Spark only injects its own runtime filters for small lookups and keys
without nulls.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.plans.staging import Staged, get_broadcast_limit, materialize_small

# A key sets one bit in each of its block's 64-bit lanes. A broadcast block takes about BLOCK_BYTES.
LANES = 4
BLOCK_BYTES = 64

# The false positive rate is 1 in 300 at KEYS_PER_BLOCK, and over a third at MAX_KEYS_PER_BLOCK.
KEYS_PER_BLOCK = 16
MAX_KEYS_PER_BLOCK = 96


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter over the ``keys`` of a lookup table. Null is treated as a regular key value."""

    keys: tuple[str, ...]
    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, lookup: Staged, rows: DataFrame, keys: Sequence[str]) -> "Sieve | None":
        """Build and materialize a filter for ``rows``. Return None if it would be saturated or the key types differ."""
        bloom_filter = cls.unstaged(lookup, rows, keys)
        return bloom_filter and replace(
            bloom_filter, blocks=materialize_small(bloom_filter.blocks)
        )

    @classmethod
    def unstaged(
        cls, lookup: Staged, rows: DataFrame, keys: Sequence[str]
    ) -> "Sieve | None":
        """Like ``of``, but each query recomputes the filter, so it does not depend on a scratch folder."""
        block_count = min(
            lookup.row_count // KEYS_PER_BLOCK + 1,
            get_broadcast_limit(rows.sparkSession) // BLOCK_BYTES,
        )
        if lookup.row_count >= block_count * MAX_KEYS_PER_BLOCK:
            return None
        if rows.select(*keys).dtypes != lookup.rows.select(*keys).dtypes:
            return None
        lanes = (
            F.expr(f"bit_or({_bit_mask_sql(lane)}) AS _lane{lane}")
            for lane in range(LANES)
        )
        blocks = (
            _with_bloom_block(lookup.rows, keys, block_count)
            .groupBy("_block")
            .agg(*lanes)
        )
        return cls(tuple(keys), blocks, block_count)

    def possible(self, rows: DataFrame) -> DataFrame:
        """Return every row whose key is in the lookup, plus any false positives."""
        return self._where(rows, _might_contain())

    def impossible(self, rows: DataFrame) -> DataFrame:
        """Return the complement of ``possible``: rows whose key is definitely not in the lookup."""
        return self._where(rows, ~_might_contain())

    def _where(self, rows: DataFrame, condition: Column) -> DataFrame:
        joined = _with_bloom_block(rows, self.keys, self.block_count).join(
            F.broadcast(self.blocks), "_block", "left"
        )
        return joined.filter(condition).drop("_hash", *self.blocks.columns)


def _with_bloom_block(
    rows: DataFrame, keys: Sequence[str], block_count: int
) -> DataFrame:
    """Add the key hash and block index. The high 32 bits select the block, and the low 32 the bits within it."""
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    return hashed.withColumn("_block", F.shiftrightunsigned("_hash", 32) % block_count)


def _bit_mask_sql(lane: int) -> str:
    return f"shiftleft(1L, INT(shiftright(_hash, {6 * lane}) & 63))"


def _might_contain() -> Column:
    return F.expr(
        " AND ".join(
            f"coalesce(_lane{lane} & {_bit_mask_sql(lane)}, 0) != 0"
            for lane in range(LANES)
        )
    )
