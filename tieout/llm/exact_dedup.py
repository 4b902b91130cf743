"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame operations.

A document's *content* is its text with whitespace removed, and its *key* is the content hash. The index has two tables:

- ``directory`` has one slot per key prefix, each pointing to a bucket. A bucket that exceeds its byte capacity is
  split on the next bit, and the directory doubles whenever a bucket's local depth would exceed the global depth.
- ``entries`` has one row per distinct content, with its bucket. Contents that share a key form a collision chain.

Each bucket is a key range processed by a single task, which compares contents byte by byte, so hash collisions never
affect the result. Splitting cannot help with a hot key whose duplicates alone exceed the bucket capacity. Those rows
are salted across overflow pages that are aggregated independently, and only the partial results are merged.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.llm.documents import (
    KEY,
    doc_sort_key,
    join_documents,
    select_deduplicated_rows,
    select_texts,
)
from tieout.plans.groups import get_shuffle_partitions
from tieout.plans.joins import lookup_join
from tieout.plans.staging import (
    materialize_with_cleanup,
    materialize_small,
    measure,
    new_scratch_path,
    collect_stats,
    write_and_read,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
KEY_BITS = 62

# Maximum bucket size in bytes. It is lowered if tasks would otherwise get fewer than BUCKETS_PER_TASK buckets each.
BUCKET_BYTES = 64 * 2**20
BUCKETS_PER_TASK = 4

# Per-row overhead added to the content size, so that large numbers of empty texts are also spread across tasks.
ENTRY_BYTES = 64

# Buckets stop splitting at this many prefix bits, which covers a petabyte of text at the default bucket size.
MAX_DEPTH = 24


@dataclass(frozen=True)
class HashIndex:
    """An extendible hash index stored at ``location``."""

    spark: SparkSession
    location: str

    @property
    def directory(self) -> DataFrame:
        """One row per ``slot``, with its ``bucket``, the bucket's ``local_depth``, ``global_depth`` and ``key_bits``."""
        return self.spark.read.parquet(f"{self.location}/directory")

    @property
    def entries(self) -> DataFrame:
        """One row per ``content``, with its ``bucket``, ``key``, ``chain_length``, ``group_size`` and ``keeper``."""
        primary_entries = (
            self.spark.read.parquet(f"{self.location}/pages")
            .filter("page = 0")
            .drop("page")
        )
        return primary_entries.unionByName(
            self.spark.read.parquet(f"{self.location}/overflow")
        )

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``keep_id`` and ``group_size``, which is 0 for content not in the index."""
        metadata = self.directory.first()
        bucketed_df = _assign_buckets(
            _hash_contents(docs, metadata.key_bits).drop("keeper"),
            self.directory,
            metadata.global_depth,
        )
        joined_df = lookup_join(
            bucketed_df, self.entries, ["bucket", "key", "content"], "left"
        )
        return joined_df.selectExpr(
            "doc_id",
            "keeper.id.doc_id AS keep_id",
            "coalesce(group_size, 0) AS group_size",
        )


def exact_duplicates(
    docs: DataFrame,
    location: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` flag and content digest ``text_sha256``.

    Each duplicate group keeps the text with the most code points, breaking ties by smallest id. Null, empty and blank
    texts form one group. Identical rows are all counted and returned, but at most one of them is kept.

    If ``location`` is given, it must be a new directory, and the index is persisted there for use with ``HashIndex``.
    ``bucket_bytes`` and ``key_bits`` affect only the index layout, never the result.
    """
    dedup_results = _mark_duplicates(docs, location, bucket_bytes, key_bits)
    exploded_df = dedup_results.withColumn(
        "repeat", F.explode(F.expr("sequence(1, n_rows)"))
    )
    return exploded_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept AND repeat = 1 AS kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``exact_duplicates`` flags as kept."""
    return select_deduplicated_rows(
        docs, _mark_duplicates(docs, None, BUCKET_BYTES, KEY_BITS)
    )


def _mark_duplicates(
    docs: DataFrame, location: str | None, bucket_bytes: int, key_bits: int
) -> DataFrame:
    spark = docs.sparkSession

    def compute_dedup_results() -> DataFrame:
        contents = _hash_contents(docs, key_bits)
        summary_cols = F.octet_length("content").alias("size"), F.sha2(
            "content", 256
        ).alias("text_sha256")
        doc_stats = contents.select(*KEY, "key", *summary_cols)
        doc_stats = materialize_small(
            doc_stats.groupBy(doc_stats.columns).agg(F.count("*").alias("n_rows"))
        )
        index = HashIndex(spark, location or new_scratch_path(spark, "index"))
        _build_index(index, contents, doc_stats, bucket_bytes, key_bits)
        canonical_key = F.coalesce("group.id", doc_sort_key())
        return _assign_duplicate_groups(index, contents, doc_stats).select(
            *KEY,
            "n_rows",
            canonical_key["doc_id"].alias("keep_id"),
            F.coalesce("group.group_size", F.lit(1)).alias("group_size"),
            canonical_key.eqNullSafe(doc_sort_key()).alias("kept"),
            "text_sha256",
        )

    return materialize_with_cleanup(spark, compute_dedup_results)


def _hash_contents(docs: DataFrame, key_bits: int) -> DataFrame:
    """Compute each row's content, its ``keeper`` ranking and a hash key that uses the leading ``key_bits`` bits."""
    key = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64("content"), 64 - key_bits), KEY_BITS - key_bits
    )
    rank_key = F.struct(
        (-F.length("text")).alias("shortness"), doc_sort_key().alias("id")
    )
    content = F.regexp_replace("text", WHITESPACE_PATTERN, "").cast("binary")
    return (
        select_texts(docs)
        .select(*KEY, rank_key.alias("keeper"), content.alias("content"))
        .withColumn("key", key)
    )


def _build_index(
    index: HashIndex,
    contents: DataFrame,
    doc_stats: DataFrame,
    bucket_bytes: int,
    key_bits: int,
) -> None:
    total_bytes = F.expr(f"sum(n_rows * (size + {ENTRY_BYTES})) AS load")
    key_sizes = measure(
        doc_stats.groupBy("key").agg(total_bytes, F.sum("n_rows").alias("n_rows")),
        total="coalesce(sum(load), 0)",
    )
    capacity = min(
        bucket_bytes,
        key_sizes.figures["total"]
        // (BUCKETS_PER_TASK * get_shuffle_partitions(doc_stats))
        + 1,
    )
    hot_keys = key_sizes.rows.filter(f"load > {capacity} AND n_rows > 1")

    directory, depth = _build_bucket_directory(
        key_sizes.rows.filter(F.col("load") <= capacity),
        capacity,
        min(key_bits, MAX_DEPTH),
    )
    directory = write_and_read(
        directory.withColumn("key_bits", F.lit(key_bits)), f"{index.location}/directory"
    )
    bucketed_df = lookup_join(
        _assign_buckets(contents, directory, depth),
        hot_keys.selectExpr("key", f"ceil(load / {capacity}) AS pages"),
        ["key"],
        "left",
    )
    page = F.coalesce(
        1 + F.pmod(F.xxhash64("doc_id", F.spark_partition_id()), F.col("pages")),
        F.lit(0),
    )
    salted_df = bucketed_df.select(
        "bucket",
        page.alias("page"),
        "key",
        "content",
        "keeper",
        F.lit(1).alias("group_size"),
    )
    pages = write_and_read(
        _aggregate_by_content(salted_df, ["bucket", "page"]),
        f"{index.location}/pages",
        "zstd",
    )
    _aggregate_by_content(pages.filter("page > 0"), ["bucket"]).write.parquet(
        f"{index.location}/overflow"
    )


def _build_bucket_directory(
    key_sizes: DataFrame, capacity: int, max_depth: int
) -> tuple[DataFrame, int]:
    """Split buckets that exceed ``capacity``, up to ``max_depth``, and return the directory and its global depth.

    A bucket id is a 1 bit followed by the key prefix, so the children of bucket n are 2n and 2n + 1. A single
    aggregation computes the size of every candidate bucket, so all splits happen at once. Each level of splits
    doubles the directory, along with the slot count of every bucket that was not split at that level.
    """
    sentinel = 1 << KEY_BITS
    candidate_buckets = F.array(
        *(
            F.shiftright(F.col("key") + sentinel, KEY_BITS - depth)
            for depth in range(max_depth)
        )
    )
    bucket_sizes = key_sizes.select(
        F.posexplode(candidate_buckets).alias("local_depth", "bucket"), "load"
    )
    bucket_sizes = bucket_sizes.groupBy("bucket", "local_depth").agg(
        F.sum("load").alias("load")
    )
    split_buckets = measure(
        bucket_sizes.filter(F.col("load") > capacity),
        depth="coalesce(max(local_depth) + 1, 0)",
    )
    depth = split_buckets.figures["depth"]

    child_buckets = split_buckets.rows.selectExpr(
        "explode(array(2 * bucket, 2 * bucket + 1))", "local_depth + 1"
    )
    all_buckets = key_sizes.sparkSession.sql(
        "SELECT 1L AS bucket, 0 AS local_depth"
    ).union(child_buckets)
    leaf_buckets = lookup_join(all_buckets, split_buckets, ["bucket"], "left_anti")
    start_slot, end_slot = (
        f"shiftleft({bucket_expr}, {depth} - local_depth) - {2**depth}"
        for bucket_expr in ("bucket", "bucket + 1")
    )
    slots = f"explode(sequence({start_slot}, {end_slot} - 1)) AS slot"
    return (
        leaf_buckets.selectExpr(
            slots, "bucket", "local_depth", f"{depth} AS global_depth"
        ),
        depth,
    )


def _assign_buckets(contents: DataFrame, directory: DataFrame, depth: int) -> DataFrame:
    contents_with_slot = contents.withColumn(
        "slot", F.shiftright("key", KEY_BITS - depth)
    )
    return lookup_join(
        contents_with_slot,
        collect_stats(directory.select("slot", "bucket")),
        ["slot"],
        "left",
    )


def _aggregate_by_content(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Merge rows with identical content and count the distinct contents per key, grouped by ``partition_cols``."""
    return (
        df.repartition(*partition_cols)
        .groupBy(*partition_cols, "key", "content")
        .agg(F.sum("group_size").alias("group_size"), F.min("keeper").alias("keeper"))
        .withColumn(
            "chain_length",
            F.count("*").over(Window.partitionBy(*partition_cols, "key")),
        )
    )


def _assign_duplicate_groups(
    index: HashIndex, contents: DataFrame, doc_stats: DataFrame
) -> DataFrame:
    """Add the ``group`` of each document that has duplicates. Text is reread only to resolve hash collisions."""
    groups = index.entries.filter("group_size > 1").withColumn(
        "group", F.struct("keeper.id", "group_size")
    )
    groups_by_key = measure(
        groups.select("key", "group", "chain_length"),
        longest="coalesce(max(chain_length), 1)",
    )
    joined_df = lookup_join(
        doc_stats,
        groups_by_key.narrowed(groups_by_key.rows.filter("chain_length = 1")),
        ["key"],
        "left",
    )
    if groups_by_key.figures["longest"] == 1:
        return joined_df
    collisions = groups.filter("chain_length > 1").selectExpr(
        "key", "content", "group AS chained"
    )
    resolved_df = (
        lookup_join(contents, collisions, ["key", "content"])
        .select(*KEY, "chained")
        .distinct()
    )
    return join_documents(joined_df, resolved_df, "left").withColumn(
        "group", F.coalesce("group", "chained")
    )
