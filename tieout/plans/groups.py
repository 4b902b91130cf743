"""Skew-aware window aggregations for groups that may be too large for a single task.

A window sends each group to a single task. ``Groups`` first detects *hot* groups, which are larger than an
average shuffle partition. Their rows are range-partitioned into *slices*, the window runs within each slice,
and a small broadcast table supplies the aggregates of the preceding slices. All other groups use a regular
window. Hot key detection affects only performance, never the result.
"""

import operator
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.plans.staging import Staged, materialize, measure

SLICE = "_slice"

# A key is hot if it appears at least HOT_HITS times in a sample of HOT_HITS rows per shuffle partition.
# Rows are sampled at PROBE_RATE, so groups with fewer than about HOT_HITS / PROBE_RATE rows are never split.
HOT_HITS = 16
PROBE_RATE = 0.004
MIN_SAMPLE_ROWS = 256
MAX_SAMPLE_ROWS = 65_536

# Target rows per slice for hot groups. The slice count is capped at the session's number of shuffle partitions.
SLICE_ROWS = 100_000
MIN_SLICES = 16

# Rows a task can sort in a few hundred megabytes. Spark sizes tasks by compressed bytes, which would cause spills.
SORTED_TASK_ROWS = 400_000

# Maximum row count for sorting an entire table in a single task.
SMALL_TABLE_ROWS = 20_000

SortOrder = Sequence[Column | str]


class MergeableAggregate(NamedTuple):
    """An aggregate computed from partial results: ``finish`` finalizes each one and ``combine`` merges two."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda partial_result: partial_result


def sum_of(value: Column | str, kind: str = "bigint") -> MergeableAggregate:
    """Build a sum aggregate that is cast to the SQL type ``kind`` and defaults to 0 for empty or all-null input."""
    return MergeableAggregate(
        value, F.sum, operator.add, lambda total: F.coalesce(total, F.lit(0)).cast(kind)
    )


def count_of(condition: Column | None = None) -> MergeableAggregate:
    """Build an aggregate that counts all rows, or only those matching ``condition``."""
    return sum_of(F.lit(1) if condition is None else condition.cast("int"))


def min_of(value: Column | str) -> MergeableAggregate:
    """Build a min aggregate that ignores nulls."""
    return MergeableAggregate(value, F.min, F.least)


def max_of(value: Column | str) -> MergeableAggregate:
    """Build a max aggregate that ignores nulls. For a struct starting with the sort key, it selects the latest row."""
    return MergeableAggregate(value, F.max, F.greatest)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``rows``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(other.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


@dataclass(frozen=True)
class Groups:
    """A skew-aware grouping by ``keys``.

    Attributes:
        hot: SQL predicate on the keys that selects the hot groups, or None if there are none.
        hot_rows: Estimated row count of the hot groups.
        all_rows: Estimated row count of all groups, or 0 if unknown.
    """

    keys: tuple[str, ...]
    hot: str | None = None
    hot_rows: int = 0
    all_rows: int = field(default=0, compare=False)

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "Groups":
        """Sample ``rows`` to detect hot groups, reading only the keys and collecting at most MAX_SAMPLE_ROWS rows."""
        sample_size = _get_sample_size(rows)
        hash_sql = _hash_sql(keys)
        sample = (
            rows.select(*keys)
            .sample(PROBE_RATE, seed=1)
            .selectExpr(
                f"{hash_sql} AS key_hash",
                f"floor(rand(2) * {sample_size}) AS slot",
                "rand(3) AS draw",
            )
            .groupBy("slot")
            .agg(
                F.expr("min_by(key_hash, draw) AS key_hash"),
                F.expr("count(*) AS sampled"),
            )
            .collect()
        )
        key_counts = Counter(row.key_hash for row in sample)
        estimated_rows = sum(row.sampled for row in sample) / PROBE_RATE
        hot_sizes = {
            key_hash: count * estimated_rows / len(sample)
            for key_hash, count in key_counts.items()
            if count >= HOT_HITS
        }
        return replace(cls._with_hot(keys, hot_sizes), all_rows=int(estimated_rows))

    @classmethod
    def counted(
        cls, group_sizes: DataFrame, keys: Sequence[str]
    ) -> "tuple[Groups, Staged]":
        """Stage per-group row counts (``n_rows``) and use them to detect hot groups without sampling the data."""
        staged = measure(
            group_sizes,
            total="zeroifnull(sum(n_rows))",
            largest="zeroifnull(max(n_rows))",
        )
        hot_threshold = HOT_HITS * max(
            staged.figures["total"] / _get_sample_size(group_sizes), 1 / PROBE_RATE
        )
        if staged.figures["largest"] < hot_threshold:
            return cls(tuple(keys)), staged
        # Safe to collect: at most MAX_SAMPLE_ROWS / HOT_HITS groups can reach the threshold.
        hot_sizes = staged.rows.filter(F.col("n_rows") >= hot_threshold).selectExpr(
            _hash_sql(keys), "n_rows"
        )
        return cls._with_hot(keys, dict(hot_sizes.collect())), staged

    @classmethod
    def _with_hot(
        cls, keys: Sequence[str], row_counts_by_hash: dict[int, float]
    ) -> "Groups":
        if not row_counts_by_hash:
            return cls(tuple(keys))
        hashes = ", ".join(f"{key_hash}L" for key_hash in sorted(row_counts_by_hash))
        return cls(
            tuple(keys),
            f"{_hash_sql(keys)} IN ({hashes})",
            int(sum(row_counts_by_hash.values())),
        )

    @property
    def is_hot(self) -> Column:
        """Whether a row belongs to a hot group."""
        return F.expr(self.hot or "false")

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Return the rows of non-hot groups, repartitioned by key into enough partitions to sort in memory."""
        non_hot = rows.filter(~self.is_hot)
        num_partitions = (self.all_rows - self.hot_rows) // SORTED_TASK_ROWS
        is_large = num_partitions > rows.sparkSession.sparkContext.defaultParallelism
        return (
            non_hot.repartition(num_partitions, *self.keys)
            if is_large
            else non_hot.repartition(*self.keys)
        )

    def slices(self, rows: DataFrame, order: SortOrder) -> DataFrame:
        """Range-partition the rows of hot groups by key and ``order``, adding the partition ID as ``SLICE``."""
        num_slices = min(
            MIN_SLICES + self.hot_rows // SLICE_ROWS, get_shuffle_partitions(rows)
        )
        partitioned = rows.filter(self.is_hot).repartitionByRange(
            num_slices, *self.keys, *order
        )
        # Materialize because the range boundaries are sampled and would otherwise differ between evaluations.
        return materialize(partitioned.withColumn(SLICE, F.spark_partition_id()))

    def with_preceding(
        self, rows: DataFrame, order: SortOrder, /, **aggregates: MergeableAggregate
    ) -> DataFrame:
        """Add one column per aggregate, computed over the preceding rows in the group, excluding the current row."""
        if not self.hot:
            return rows.withColumns(
                _build_preceding_window_exprs(aggregates, self.keys, order)
            )

        slices = self.slices(rows, order)
        slice_key = (*self.keys, SLICE)
        non_hot = rows.filter(~self.is_hot).withColumn(SLICE, F.lit(0))
        windowed = non_hot.unionByName(slices).withColumns(
            _build_preceding_window_exprs(aggregates, slice_key, order)
        )

        prefix_cols = {name: f"_carried_{name}" for name in aggregates}
        slice_partials = slices.groupBy(*slice_key).agg(
            *(
                agg.aggregate(agg.value).alias(prefix_cols[name])
                for name, agg in aggregates.items()
            )
        )
        prefix_aggs = {
            prefix_cols[name]: agg._replace(value=prefix_cols[name])
            for name, agg in aggregates.items()
        }
        # Safe to broadcast: at most one row per shuffle partition plus one per hot group, regardless of data size.
        prefixes = F.broadcast(
            slice_partials.withColumns(
                _build_preceding_window_exprs(prefix_aggs, self.keys, [SLICE])
            )
        )

        combined = {
            name: agg.combine(agg.finish(F.col(prefix_cols[name])), F.col(name))
            for name, agg in aggregates.items()
        }
        return (
            join_null_safe(windowed, prefixes, slice_key, "left")
            .withColumns(combined)
            .drop(SLICE, *prefix_cols.values())
        )


def with_global_preceding_aggregates(
    rows: DataFrame, order: SortOrder, /, **aggregates: MergeableAggregate
) -> DataFrame:
    """Apply ``Groups.with_preceding`` to the whole table as one group, slicing it unless its measured size is small."""
    staged = measure(rows.withColumn("_table", F.lit(0)))
    is_small = staged.row_count <= SMALL_TABLE_ROWS and staged.fits_in(1)
    groups = Groups(("_table",), None if is_small else "true", staged.row_count)
    return groups.with_preceding(staged.rows, order, **aggregates).drop("_table")


def _get_sample_size(rows: DataFrame) -> int:
    return min(
        max(HOT_HITS * get_shuffle_partitions(rows), MIN_SAMPLE_ROWS), MAX_SAMPLE_ROWS
    )


def _hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _build_preceding_window_exprs(
    aggregates: dict[str, MergeableAggregate], keys: Sequence[str], order: SortOrder
) -> dict[str, Column]:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        name: agg.finish(agg.aggregate(agg.value).over(preceding_window))
        for name, agg in aggregates.items()
    }
