"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

Two texts are connected by an edge if they share an LSH bucket in any band and their exact similarity meets the
threshold. Each connected component is a duplicate group. Every edge needed to connect two components is found,
regardless of bucket size, without expanding buckets into candidate pairs:

1. Texts with identical shingles are collapsed into one node, so extra copies add no comparisons.
2. Nodes are partitioned into blocks of bounded size by their *hub*, the smallest node ID they share a bucket with. One
   task finds the edges in each block. If a hub spans several blocks, the representatives of the resulting components
   are repartitioned into fewer blocks and compared again.
3. A bucket that still spans multiple components and blocks is resolved by comparing the blocks that contain nodes
   outside its largest component against its other blocks.

Tasks emit only the edges that merge components. Null, empty and blank texts form one group, and duplicate rows are
treated like any other copies. The smallest ``doc_id`` in each group is kept.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.batches import Columns, map_groups, map_chunks
from tieout.llm.documents import (
    KEY,
    doc_sort_key,
    join_documents,
    select_deduplicated_rows,
    select_texts,
)
from tieout.llm.minhash import (
    SimilarityBounds,
    compute_lsh_buckets,
    compute_shingles,
    probability_jaccard_similarity,
)
from tieout.plans.components import with_connected_component_from_edges
from tieout.plans.groups import get_shuffle_partitions
from tieout.plans.joins import lookup_join
from tieout.plans.staging import (
    Staged,
    materialize,
    materialize_with_cleanup,
    materialize_small,
    measure,
    collect_stats,
)

# The target block size is the number of nodes per shuffle partition, clamped to these limits.
MIN_BLOCK_NODES = 256
MAX_BLOCK_NODES = 1024
BLOCK_BYTES = 2 * 2**20

# Similarity is a floating-point sum, so a value equal to the threshold may round to slightly below it.
FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and LSH settings. With the defaults, LSH misses 1 in 17,000 pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6


def near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, and a ``kept`` flag."""
    exploded = _mark_duplicates(docs, config).withColumn(
        "repeat", F.explode(F.expr("sequence(1, n_rows)"))
    )
    return exploded.selectExpr(
        "doc_id", "keep_id", "group_size", "kept AND repeat = 1 AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row per near-duplicate group."""
    return select_deduplicated_rows(docs, _mark_duplicates(docs, config))


def _mark_duplicates(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    def assign_groups() -> DataFrame:
        schema = (
            "doc_id bigint, variant bigint, fingerprint binary, buckets array<bigint>"
        )
        sketches = map_chunks(
            select_texts(docs), partial(_compute_sketches, config), schema
        )
        # Materialize so the nondeterministic node IDs are stable across downstream reads.
        sketches = materialize(
            sketches.withColumn("node", F.monotonically_increasing_id())
        )
        representative = F.min(
            F.struct(doc_sort_key().alias("keeper"), "node", "buckets")
        )
        exact_groups = sketches.groupBy("fingerprint").agg(
            representative.alias("first"), F.count("*").alias("group_size")
        )
        nodes = materialize_small(
            exact_groups.select("fingerprint", "group_size", "first.*")
        )

        labelled_nodes = lookup_join(
            nodes,
            _find_components(_find_candidates(docs, nodes), config),
            ["node"],
            "left",
        )
        labelled_nodes = labelled_nodes.withColumn(
            "component", F.coalesce("component", "node")
        )
        groups = (
            labelled_nodes.groupBy("component")
            .agg(
                F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
            )
            .filter("group_size > 1")
        )
        group_lookup = lookup_join(
            labelled_nodes.select("fingerprint", "component"), groups, ["component"]
        )
        members = sketches.groupBy(*KEY, "fingerprint").agg(
            F.count("*").alias("n_rows")
        )
        canonical_key = F.coalesce("keeper", doc_sort_key())
        return lookup_join(members, group_lookup, ["fingerprint"], "left").select(
            *KEY,
            "n_rows",
            canonical_key["doc_id"].alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            canonical_key.eqNullSafe(doc_sort_key()).alias("kept"),
        )

    return materialize_with_cleanup(docs.sparkSession, assign_groups)


def _find_candidates(docs: DataFrame, nodes: DataFrame) -> Staged:
    """Return the nodes with ``shared`` buckets, with their text, hub and ``pull`` (total size of those buckets)."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("crowd")
    )
    candidates = measure(
        lookup_join(node_buckets, bucket_stats.filter("crowd > 1"), ["bucket"])
        .groupBy("node")
        .agg(
            F.min("hub").alias("hub"),
            F.sum("crowd").alias("pull"),
            F.collect_list("bucket").alias("shared"),
        )
        .withColumn("shared", F.sort_array("shared"))
        .join(
            nodes.select("node", "buckets", *(f"keeper.{name}" for name in KEY)), "node"
        )
    )
    with_text = (
        join_documents(select_texts(docs), candidates)
        .withColumn("size", F.octet_length("text"))
        .drop(*KEY)
    )
    staged = collect_stats(materialize(with_text))
    has_duplicate_rows = staged.row_count > candidates.row_count
    return (
        measure(staged.rows.dropDuplicates(["node"])) if has_duplicate_rows else staged
    )


def _find_components(candidates: Staged, config: NearDedupConfig) -> DataFrame:
    """Map each ``node`` to its connected ``component``, omitting the component representatives."""
    nodes_per_partition = candidates.row_count // get_shuffle_partitions(
        candidates.rows
    )
    edge_finder = _EdgeFinder(
        config, min(max(nodes_per_partition, MIN_BLOCK_NODES), MAX_BLOCK_NODES)
    )
    labels = materialize(edge_finder.within_hubs(candidates.rows))
    edges = edge_finder.across_blocks(labels, candidates.rows).selectExpr(
        "component AS a", "leader AS b"
    )
    components = with_connected_component_from_edges(
        labels.selectExpr("node AS member", "component AS node"), edges
    )
    return components.filter("member != component").selectExpr(
        "member AS node", "component"
    )


@dataclass(frozen=True)
class _EdgeFinder:
    """Finds similarity edges between candidates, in blocks of up to roughly ``block_nodes`` nodes."""

    nearness: NearDedupConfig
    block_nodes: int

    def within_hubs(self, candidates: DataFrame) -> DataFrame:
        """Label each node with a provisional ``component`` and its ``home`` block, which is fully resolved."""
        representatives, num_split_nodes = self._in_blocks(
            candidates.withColumn("component", F.col("node")), ["hub"]
        )
        labels = representatives.selectExpr(
            "node", "component", "block AS home", "hub", "size", "shared"
        )
        while True:
            merges = measure(
                self._links(representatives.withColumnRenamed("block", "tile"))
            )
            merged = lookup_join(labels, merges, ["component"], "left")
            labels = merged.withColumn(
                "component", F.coalesce("leader", "component")
            ).drop("leader")
            if not num_split_nodes:
                return labels
            # Only components that absorbed another continue, so their count at least halves on each iteration.
            merge_targets = merges.narrowed(
                merges.rows.selectExpr("leader AS component")
            )
            remaining = lookup_join(
                representatives.filter("parts > 1"),
                merge_targets,
                ["component"],
                "left_semi",
            )
            representatives, num_split_nodes = self._in_blocks(
                remaining.drop("block", "parts"), ["hub"]
            )

    def across_blocks(self, labels: DataFrame, candidates: DataFrame) -> DataFrame:
        """Find the cross-block edges that ``within_hubs`` left unresolved."""
        node_buckets = labels.withColumn("bucket", F.explode("shared")).drop("shared")
        unresolved_buckets = (
            node_buckets.groupBy("bucket", "component")
            .agg(
                F.count("*").alias("crowd"),
                F.min("home").alias("first"),
                F.max("home").alias("last"),
            )
            .groupBy("bucket")
            .agg(
                F.expr("max_by(component, struct(crowd, component)) AS largest"),
                F.expr("sum(crowd) AS crowd"),
                F.expr("count(*) > 1 AND min(first) != max(last) AS is_open"),
            )
        )
        unresolved_buckets = measure(
            unresolved_buckets.filter("is_open"), crowd="coalesce(max(crowd), 0)"
        )
        if not unresolved_buckets.row_count:
            return labels.selectExpr("component", "component AS leader").limit(0)
        pending = lookup_join(node_buckets, unresolved_buckets, ["bucket"])
        if unresolved_buckets.figures["crowd"] > MAX_BLOCK_NODES:
            pending = self._without_loners(pending, candidates.select("node", "text"))
        nodes = pending.groupBy("node", "component", "hub", "size").agg(
            F.expr(
                "sort_array(collect_list(struct(bucket, component != largest AS is_stray))) AS open"
            ),
            F.expr(
                "max_by(component != largest, struct(crowd, bucket)) AS is_mostly_stray"
            ),
        )
        blocks, _ = self._in_blocks(
            materialize_small(nodes), ["hub", "is_mostly_stray"]
        )

        block_buckets = measure(blocks.select("block", F.inline("open")).distinct())
        minority_blocks = block_buckets.narrowed(
            block_buckets.rows.filter("is_stray").selectExpr("bucket", "block AS other")
        )
        tiles = (
            lookup_join(block_buckets.rows, minority_blocks, ["bucket"])
            .groupBy(F.expr("sort_array(array_distinct(array(block, other))) AS tile"))
            .agg(F.sort_array(F.collect_set("bucket")).alias("meeting"))
            .withColumn("block", F.explode("tile"))
        )
        members = lookup_join(blocks, tiles, ["block"]).filter(
            "arrays_overlap(open.bucket, meeting)"
        )
        return self._links(
            members.select("tile", "node", "component").join(candidates, "node")
        )

    def _without_loners(self, pending: DataFrame, node_texts: DataFrame) -> DataFrame:
        """Prune nodes from oversized buckets when too much of their text is unique for them to match there.

        Similarity is bounded by the fraction of a text's shingle weight that the other text shares. This resolves in
        linear time the skewed buckets caused by many short texts with a common template.
        """
        is_oversized = F.col("crowd") > MAX_BLOCK_NODES
        oversized_bucket_texts = lookup_join(
            node_texts, pending.filter(is_oversized).select("node").distinct(), ["node"]
        )
        isolated_nodes = (
            map_chunks(
                oversized_bucket_texts,
                partial(_shingle_shares, self.nearness),
                "node bigint, shingle bigint, share double",
            )
            .groupBy("shingle")
            .agg(
                F.count("*").alias("holders"),
                F.min("node").alias("node"),
                F.min("share").alias("share"),
            )
            .filter("holders = 1")
            .groupBy("node")
            .agg(
                (F.sum("share") > 1 - self.nearness.threshold + FLOAT_TOLERANCE).alias(
                    "is_loner"
                )
            )
            .filter("is_loner")
        )
        return lookup_join(pending, isolated_nodes, ["node"], "left").filter(
            ~is_oversized | F.isnull("is_loner")
        )

    def _in_blocks(self, nodes: DataFrame, keys: list[str]) -> tuple[DataFrame, int]:
        """Assign each node a ``block`` by salting each ``keys`` group into as many ``parts`` as its size requires.

        Also return the number of nodes in groups that need more than one part.
        """
        num_parts = F.expr(
            f"ceil(greatest(count(*) / {self.block_nodes}, sum(size) / {BLOCK_BYTES})) AS parts"
        )
        split_groups = (
            nodes.groupBy(*keys)
            .agg(num_parts, F.count("*").alias("members"))
            .filter("parts > 1")
        )
        split_groups = measure(split_groups, members="coalesce(sum(members), 0)")
        with_parts = lookup_join(nodes, split_groups, keys, "left").drop("members")
        block_id = F.xxhash64(*keys, F.expr("pmod(xxhash64(node), parts)"))
        return with_parts.withColumn("block", block_id), split_groups.figures["members"]

    def _links(self, members: DataFrame) -> DataFrame:
        """Compare nodes within each ``tile`` (one or two blocks) and map each merged ``component`` to its ``leader``."""
        tiles = members.select("tile", "node", "component", "pull", "buckets", "text")
        return map_groups(
            tiles,
            "tile",
            partial(_find_tile_edges, self.nearness),
            "component bigint, leader bigint",
        )


def _compute_sketches(config: NearDedupConfig, batch: pa.RecordBatch) -> Columns:
    shingled = compute_shingles(batch["text"], config.shingle_words)
    return {
        "fingerprint": [
            xxhash.xxh3_128_digest(text.hashes.tobytes() + text.weights.tobytes())
            for text in shingled
        ],
        "buckets": list(compute_lsh_buckets(shingled, config.bands, config.band_slots)),
    }


def _shingle_shares(config: NearDedupConfig, batch: pa.RecordBatch) -> Columns:
    shingled = compute_shingles(batch["text"], config.shingle_words)
    return {
        "node": np.repeat(
            batch["node"].to_numpy(), [len(text.hashes) for text in shingled]
        ),
        "shingle": np.concatenate([text.hashes for text in shingled]).view(np.int64),
        "share": np.concatenate(
            [text.weights / text.weights.sum() for text in shingled]
        ),
    }


def _find_tile_edges(config: NearDedupConfig, tile: pa.Table) -> Columns:
    """Verify a tile's cross-component candidate pairs and merge matches. The highest-``pull`` node becomes the root."""
    tile = tile.sort_by([("pull", "descending"), ("node", "ascending")])
    shingled = compute_shingles(tile["text"], config.shingle_words)
    buckets = (
        tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    components = tile["component"].to_numpy()
    _, first_indices, inverse_indices = np.unique(
        components, return_index=True, return_inverse=True
    )
    roots = first_indices[inverse_indices]
    bounds = SimilarityBounds(shingled)
    min_similarity = config.threshold - FLOAT_TOLERANCE

    for i in range(len(tile)):
        candidates = i + np.flatnonzero(roots[i:] != roots[i])
        candidates = candidates[(buckets[candidates] == buckets[i]).any(axis=1)]
        for j in candidates[bounds.between(i, candidates) >= min_similarity]:
            if (
                roots[i] != roots[j]
                and probability_jaccard_similarity(shingled[i], shingled[j])
                >= min_similarity
            ):
                new_root, old_root = sorted((roots[i], roots[j]))
                roots[roots == old_root] = new_root
    merged_indices = first_indices[roots[first_indices] != first_indices]
    return {
        "component": components[merged_indices],
        "leader": components[roots[merged_indices]],
    }
