"""Deduplication by key, optimized for data in which most keys are already unique."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.plans.joins import union_by_name
from tieout.plans.sieve import Sieve
from tieout.plans.staging import Staged, collect_stats

# Up to this many rows, a full shuffle is cheaper than detecting duplicates first.
FEW_ROWS = 500_000


def merge_duplicates(
    parts: Sequence[DataFrame],
    keys: Sequence[str],
    merge: Callable[[DataFrame], DataFrame],
    *,
    suspects: DataFrame | None = None,
    last_count: int | None = None,
) -> DataFrame:
    """Union ``parts`` and deduplicate with ``merge``, a per-key reduction that must leave unique-key rows unchanged.

    For rows with a unique key, only the key hash is shuffled. Hash collisions are treated as duplicates and resolved
    by ``merge``. Nothing is materialized, and the parts are scanned several times. Pass ``suspects``, a superset of
    the duplicate keys, to skip duplicate detection. Pass ``last_count``, the row count of the last part, to save
    a scan of that part.
    """
    rows = union_by_name(parts)
    key_hash = F.xxhash64(*_cast_keys_like(rows, keys))
    hashed_parts = [part.withColumn("_key_hash", key_hash) for part in parts]
    if suspects is None:
        row_count = (
            rows.count()
            if last_count is None
            else last_count + sum(part.count() for part in parts[:-1])
        )
        if row_count <= FEW_ROWS:
            return merge(rows)
        duplicate_hashes = (
            union_by_name(hashed_parts).groupBy("_key_hash").count().filter("count > 1")
        )
        candidate_hashes = Staged(
            duplicate_hashes, row_count // 2, size_bytes=0, figures={}
        )
    else:
        candidate_hashes = collect_stats(suspects.select(key_hash.alias("_key_hash")))
    bloom_filter = Sieve.unstaged(candidate_hashes, hashed_parts[0], ["_key_hash"])
    if not bloom_filter:
        return merge(rows)
    # A union copies every input row, so filter each part first.
    merged = merge(
        union_by_name(map(bloom_filter.possible, hashed_parts)).drop("_key_hash")
    )
    return merged.unionByName(
        union_by_name(map(bloom_filter.impossible, hashed_parts)).select(
            *merged.columns
        )
    )


def _cast_keys_like(rows: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Cast the keys to their types in ``rows``, because equal numbers of different types hash differently."""
    return [F.col(key).cast(rows.schema[key].dataType) for key in keys]
