"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.plans.groups import Groups, join_null_safe, get_shuffle_partitions
from tieout.plans.sieve import Sieve
from tieout.plans.staging import Staged, measure, collect_stats

# Join types that drop unmatched rows.
MATCHING_JOINS = ("inner", "left_semi")

# Up to this many keys, broadcasting them is cheaper than building a Bloom filter.
FEW_KEYS = 100_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame | Staged, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has one row per key, using null-safe equality.

    The lookup is materialized and measured first. If it fits the session's broadcast limit, it is broadcast and
    ``rows`` is not shuffled. Otherwise both sides are shuffled with the hot keys of ``rows`` salted,
    after a Bloom filter (``Sieve``) removes most rows that the join would drop.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    staged = lookup if isinstance(lookup, Staged) else measure(lookup)
    if staged.fits_in(1):
        return join_null_safe(rows, F.broadcast(staged.rows), keys, how)
    if how in MATCHING_JOINS and (bloom_filter := Sieve.of(staged, rows, keys)):
        rows = bloom_filter.possible(rows)
    # Without a hint, Spark picks the strategy from the file size, which compression can shrink a hundredfold.
    strategy = (
        "shuffle_hash" if staged.fits_in(get_shuffle_partitions(rows)) else "merge"
    )
    return salted_join(rows, staged.rows.hint(strategy), Groups.of(rows, keys), how)


def sifted_join(
    rows: DataFrame,
    other: DataFrame | Staged,
    keys: Sequence[str],
    how: str,
    *figures: Column,
    null_safe: bool = False,
) -> DataFrame:
    """Join a large keyed table to the keys of ``other``, prefiltering ``rows`` so few unmatched rows are shuffled.

    ``how`` is ``left_semi``, ``left_anti``, or ``left``, which adds the aggregates ``figures`` computed per key of
    ``other``. Nothing is materialized, and both inputs are scanned more than once. Without ``figures``, ``other`` may
    be the result of ``collect_key_stats``, which saves a scan.
    """
    key_stats = (
        other if isinstance(other, Staged) else collect_stats(other.select(*keys))
    )
    lookup = (
        other.groupBy(*keys).agg(*figures) if figures else key_stats.rows.distinct()
    )

    def join_on_keys(left: DataFrame, right: DataFrame) -> DataFrame:
        return (
            join_null_safe(left, right, keys, how)
            if null_safe
            else left.join(right, list(keys), how)
        )

    if key_stats.row_count <= FEW_KEYS and key_stats.fits_in(1):
        return join_on_keys(rows, F.broadcast(lookup))
    if key_stats.fits_in(get_shuffle_partitions(rows)):
        lookup = lookup.hint("shuffle_hash")
    bloom_filter = Sieve.unstaged(key_stats, rows, keys)
    if not bloom_filter:
        return join_on_keys(rows, lookup)
    joined = join_on_keys(bloom_filter.possible(rows), lookup)
    return (
        joined
        if how in MATCHING_JOINS
        else joined.unionByName(bloom_filter.impossible(rows), allowMissingColumns=True)
    )


def union_by_name(parts: Iterable[DataFrame]) -> DataFrame:
    """Union ``parts`` by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)


def prefilter_by_keys(
    parts: Sequence[DataFrame], lookup: DataFrame | Staged, keys: Sequence[str]
) -> DataFrame:
    """Filter ``parts`` to the keys in ``lookup`` without shuffling them. The result may include false positives.

    Rows with the same key are kept or dropped together. Unlike ``prefilter_by_groups``, this materializes nothing
    and allows duplicate keys in ``lookup``. All parts must have the same schema.
    """
    key_stats = (
        lookup if isinstance(lookup, Staged) else collect_stats(lookup.select(*keys))
    )
    if key_stats.row_count <= FEW_KEYS and key_stats.fits_in(1):
        return join_null_safe(
            union_by_name(parts),
            F.broadcast(key_stats.rows.distinct()),
            keys,
            "left_semi",
        )
    bloom_filter = Sieve.unstaged(key_stats, parts[0], keys)
    # A union copies every input row, so filter each part first.
    return union_by_name(map(bloom_filter.possible, parts) if bloom_filter else parts)


def prefilter_by_groups(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` to the groups in ``lookup``, whose keys must be unique. A few false positives may remain.

    Groups are kept or dropped whole. Use this to avoid the shuffle of an exact join when extra groups are harmless.
    """
    staged = measure(lookup)
    if not staged.fits_in(1) and (bloom_filter := Sieve.of(staged, rows, keys)):
        return bloom_filter.possible(rows)
    return lookup_join(rows, staged, keys, "left_semi")


def collect_key_stats(lookup: DataFrame | Staged, keys: Sequence[str]) -> Staged:
    """Collect the count, size and bounds of the keys in ``lookup`` in one pass. Return a ``Staged`` input unchanged."""
    if isinstance(lookup, Staged):
        return lookup
    # Collect the bounds as strings to avoid time zone conversion.
    bound_exprs = {
        key: f"struct(STRING(min({key})), STRING(max({key})), bool_or({key} IS NULL))"
        for key in keys
    }
    return collect_stats(lookup.select(*keys), **bound_exprs)


def within_key_bounds(lookup: DataFrame | Staged, keys: Sequence[str]) -> Column:
    """Build a range predicate covering every key in ``lookup``, enabling data skipping on tables sorted by key."""
    key_stats = collect_key_stats(lookup, keys)
    condition = F.lit(True)
    for key in keys:
        low, high, has_null = key_stats.figures[key]
        in_range = F.col(key).between(
            *(
                F.lit(bound).cast(key_stats.rows.schema[key].dataType)
                for bound in (low, high)
            )
        )
        condition &= in_range | F.isnull(key) if has_null else in_range
    return condition


def anti_join(rows: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key is not in ``existing``.

    Spark cannot broadcast the left side of an anti join. Reducing the existing keys with a semi join first avoids
    shuffling a large table when ``rows`` is small.
    """
    matched_keys = existing.select(*keys).join(
        rows.select(*keys).distinct(), list(keys), "left_semi"
    )
    return rows.join(matched_keys, list(keys), "left_anti")


def salted_join(
    rows: DataFrame, lookup: DataFrame, groups: Groups, how: str = "inner"
) -> DataFrame:
    """Join with hot keys salted across all partitions, replicating each hot key's lookup row for every salt."""
    if not groups.hot:
        return join_null_safe(rows, lookup, groups.keys, how)
    num_salts = get_shuffle_partitions(rows)
    # The salt is deterministic, so a retried task sends every row to the same partition.
    salt = F.when(
        groups.is_hot,
        F.pmod(F.hash(F.spark_partition_id(), *rows.columns), F.lit(num_salts)),
    ).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(groups.is_hot, num_salts - 1).otherwise(0))
    )
    salted_rows = rows.withColumn("_salt", salt)
    replicated_lookup = lookup.withColumn("_salt", all_salts)
    return join_null_safe(
        salted_rows, replicated_lookup, (*groups.keys, "_salt"), how
    ).drop("_salt")
