"""Cross-document passage deduplication using sparse suffix arrays.

A word is *repeated* if it falls in a window of ``min_words`` words that also occurs in another document, and *removed*
if such a window occurs in a document with a smaller ID. Words are split on whitespace and compared exactly.

1. Only suffixes at minimiser positions are retained (about one in sixteen), and a first pass counts their seeds.
2. Suffixes whose seed occurs in multiple documents are partitioned by seed, along with their surrounding words.
3. Each task sorts its suffixes, compares adjacent ones, and extends the matches left and right.

Skewed seeds with too many suffixes for one task are salted across several. Each of those tasks emits the hashes of its
distinct windows, and an extra shuffle compares them, so no match is missed however frequent a passage is.

Null, empty and short texts have no windows. Rows with the same ID and text count as one document and share its result.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.batches import Columns, sizes_to_offsets, map_groups, map_chunks
from tieout.llm.documents import KEY, doc_sort_key, join_documents, select_texts
from tieout.llm.intervals import merge_overlaps
from tieout.llm.spans import replace_spans
from tieout.llm.suffixes import Anchors, SuffixArray, minimisers
from tieout.llm.words import WordSpans
from tieout.plans.groups import get_shuffle_partitions
from tieout.plans.joins import lookup_join
from tieout.plans.staging import (
    materialize,
    materialize_with_cleanup,
    materialize_small,
    collect_stats,
)

MIN_WORDS = 50

# Seed length as a fraction of the window. Longer seeds retain more suffixes; shorter ones cause more chance matches.
SEED_FRACTION = 0.4

# Approximate number of suffixes per suffix array, and how many of them may share a seed.
SUFFIXES_PER_ARRAY = 16_384
SEED_SUFFIXES = 512
ARRAYS_PER_TASK = 8

_KEY_SCHEMA = "doc_id bigint, variant bigint"
_SUFFIXES_SCHEMA = f"{_KEY_SCHEMA}, seed bigint, parts bigint, first_word bigint, start bigint, lead bigint, context binary"
_MATCHES_SCHEMA = f"{_KEY_SCHEMA}, first_word bigint, end_word bigint, start bigint, end bigint, is_later boolean, digest binary"


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return the key and the ``repeated`` and ``removed`` spans of each document that shares a passage.

    Each span has word offsets (``first_word``, ``end_word``) and code point offsets (``start``, ``end``). Overlapping
    or adjacent spans are merged.
    """
    spark = docs.sparkSession

    def find_passages() -> DataFrame:
        shared_seeds = materialize_with_cleanup(
            spark, partial(_find_shared_seeds, docs, min_words)
        )
        shared_seeds = collect_stats(
            shared_seeds, suffixes="coalesce(sum(n_suffixes), 0)"
        )
        suffixes = map_chunks(
            join_documents(select_texts(docs), shared_seeds),
            partial(_extract_suffixes, min_words),
            _SUFFIXES_SCHEMA,
        )
        num_arrays = max(
            shared_seeds.figures["suffixes"] // SUFFIXES_PER_ARRAY,
            ARRAYS_PER_TASK * get_shuffle_partitions(docs),
        )
        salt = F.pmod(F.xxhash64(*KEY, "first_word"), F.col("parts"))
        bucketed = suffixes.withColumn(
            "array", F.pmod(F.xxhash64("seed", salt), F.lit(num_arrays))
        )
        return _merge_match_spans(
            _resolve_digest_matches(
                materialize_small(
                    map_groups(
                        bucketed,
                        "array",
                        partial(_find_suffix_matches, min_words),
                        _MATCHES_SCHEMA,
                    )
                )
            )
        )

    return materialize_with_cleanup(spark, find_passages)


def remove_repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return each row's ``doc_id``, its ``repeated`` and ``removed`` spans, and its ``text`` without the latter."""

    def remove_spans(batch: pa.RecordBatch) -> Columns:
        rows = zip(batch["text"].to_pylist(), batch["removed"].to_pylist())
        return {
            "text": [
                replace_spans(text, ((s["start"], s["end"], "") for s in spans))
                for text, spans in rows
            ]
        }

    with_spans = join_documents(
        select_texts(docs), collect_stats(repeated_passages(docs, min_words)), "left"
    ).selectExpr(
        "doc_id",
        "text",
        "coalesce(repeated, array()) AS repeated",
        "coalesce(removed, array()) AS removed",
    )
    return map_chunks(
        with_spans, remove_spans, ", ".join(map(" ".join, with_spans.dtypes))
    )


def _find_shared_seeds(docs: DataFrame, min_words: int) -> DataFrame:
    """Return each document's ``seeds`` that also occur in other documents.

    Salted seeds come first, and ``parts`` holds the partition counts for those seeds only.
    """
    seed_counts = map_chunks(
        select_texts(docs),
        partial(_count_seeds, min_words),
        f"{_KEY_SCHEMA}, seeds array<bigint>, counts array<bigint>",
    )
    seeds = materialize(seed_counts).selectExpr(
        *KEY, "inline(arrays_zip(seeds, counts)) AS (seed, count)"
    )
    totals = seeds.groupBy("seed").agg(
        F.count("*").alias("holders"), F.sum("count").alias("total")
    )
    shared = totals.filter("holders > 1").selectExpr(
        "seed", f"ceil(total / {SEED_SUFFIXES}) AS parts"
    )
    return (
        lookup_join(seeds, shared, ["seed"])
        .groupBy(*KEY)
        .agg(
            F.expr("sort_array(collect_set(struct(parts, seed)), false) AS own"),
            F.sum("count").alias("n_suffixes"),
        )
        .selectExpr(
            *KEY,
            "own.seed AS seeds",
            "array_remove(own.parts, 1L) AS parts",
            "n_suffixes",
        )
    )


def _resolve_digest_matches(matches: DataFrame) -> DataFrame:
    """Resolve the windows emitted with a ``digest``, keeping those that occur in multiple documents."""
    unresolved = matches.filter("digest IS NOT NULL")
    doc_ranges = unresolved.groupBy("digest").agg(
        F.min(doc_sort_key()).alias("first"), F.max(doc_sort_key()).alias("last")
    )
    matched = lookup_join(
        unresolved, doc_ranges.filter("first < last").drop("last"), ["digest"]
    )
    resolved = matched.withColumn("is_later", doc_sort_key() > F.col("first")).drop(
        "first"
    )
    return matches.filter("digest IS NULL").unionByName(resolved)


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    def collect_spans(condition: Column) -> Column:
        return F.sort_array(
            F.collect_list(
                F.when(condition, F.struct("first_word", "end_word", "start", "end"))
            )
        )

    flagged_spans = matches.repartition(*KEY).withColumn(
        "goes", F.explode(F.expr("array_distinct(array(false, is_later))"))
    )
    merged = merge_overlaps(
        flagged_spans,
        [*KEY, "goes"],
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    return merged.groupBy(*KEY).agg(
        collect_spans(~F.col("goes")).alias("repeated"),
        collect_spans(F.col("goes")).alias("removed"),
    )


def _extract_anchors(
    batch: pa.RecordBatch, min_words: int
) -> tuple[WordSpans, Anchors, list[np.ndarray]]:
    """Return a batch's word spans, its minimiser anchors, and their seeds grouped by document."""
    words = WordSpans(batch["text"])
    anchors = minimisers(words, min_words, max(round(min_words * SEED_FRACTION), 1))
    return (
        words,
        anchors,
        np.split(anchors.seed, np.searchsorted(anchors.word, words.bounds[1:-1])),
    )


def _count_seeds(min_words: int, batch: pa.RecordBatch) -> Columns:
    seeds, counts = zip(
        *(
            np.unique(doc_seeds, return_counts=True)
            for doc_seeds in _extract_anchors(batch, min_words)[2]
        )
    )
    return {"seeds": seeds, "counts": counts}


def _get_seed_partition_counts(
    seeds: np.ndarray, shared: pa.ListScalar, parts: pa.ListScalar
) -> np.ndarray:
    """Return the partition count for each of a document's seeds, or 0 if no other document has the seed."""
    indices = pc.index_in(seeds, shared.values).fill_null(len(shared)).to_numpy()
    return np.concatenate(
        [parts.values, np.ones(len(shared) - len(parts), np.int64), [0]]
    )[indices]


def _extract_suffixes(min_words: int, batch: pa.RecordBatch) -> Columns:
    words, anchors, seeds = _extract_anchors(batch, min_words)
    partition_counts = np.concatenate(
        list(map(_get_seed_partition_counts, seeds, batch["seeds"], batch["parts"]))
    )
    anchor_word, seed, first_word, end_word = (
        column[partition_counts > 0] for column in anchors
    )
    content = words.content.tobytes()
    return {
        **{name: batch[name].take(words.owners[anchor_word]) for name in KEY},
        "seed": seed,
        "parts": partition_counts[partition_counts > 0],
        "first_word": words.places[first_word],
        "start": words.code_points(first_word, words.starts),
        "lead": anchor_word - first_word,
        "context": [
            content[a:b]
            for a, b in zip(
                words.starts[first_word].tolist(), words.ends[end_word - 1].tolist()
            )
        ],
    }


def _find_suffix_matches(min_words: int, suffixes: pa.Table) -> Columns:
    """For each suffix, find the span shared with any other document and the span shared with an earlier one.

    Also emit digests for the windows that still need to be compared across tasks.
    """
    suffixes = suffixes.sort_by([(name, "ascending") for name in KEY])
    num_suffixes = len(suffixes)
    anchor_offsets = suffixes["lead"].to_numpy()
    is_salted = suffixes["parts"].to_numpy() > 1
    doc_keys = np.column_stack(
        [suffixes["doc_id"].is_null(), *(suffixes[name].fill_null(0) for name in KEY)]
    )
    doc_ranks = sizes_to_offsets((doc_keys[1:] != doc_keys[:-1]).any(axis=1))
    words = WordSpans(suffixes["context"])
    suffix_array = SuffixArray(words, anchor_offsets, min_words)

    # Window masks, indexed by suffix row and the window's starting word within that suffix's context.
    is_shared, is_later, is_unresolved = np.zeros(
        (3, num_suffixes, anchor_offsets.max() + 1), bool
    )
    for left_extension in range(anchor_offsets.max() + 1):
        rows, match_groups = suffix_array.matches(left_extension)
        first_doc = np.full(num_suffixes, num_suffixes)
        last_doc = np.zeros(num_suffixes, np.int64)
        np.minimum.at(first_doc, match_groups, doc_ranks[rows])
        np.maximum.at(last_doc, match_groups, doc_ranks[rows])
        windows = rows, anchor_offsets[rows] - left_extension
        is_shared[windows] = first_doc[match_groups] < last_doc[match_groups]
        is_later[windows] = first_doc[match_groups] < doc_ranks[rows]
        is_unresolved[windows] = is_salted[rows] & ~is_later[windows]

    shared, later, (unresolved_rows, unresolved_starts) = (
        _get_marked_window_bounds(is_shared),
        _get_marked_window_bounds(is_later),
        np.nonzero(is_unresolved),
    )
    rows, first_windows, last_windows = (
        np.concatenate(arrays)
        for arrays in zip(
            shared, later, (unresolved_rows, unresolved_starts, unresolved_starts)
        )
    )
    first_words = words.bounds[rows] + first_windows
    last_words = words.bounds[rows] + last_windows + min_words - 1
    match_types = np.repeat(
        ["shared", "later", "open"],
        [len(shared[0]), len(later[0]), len(unresolved_rows)],
    )
    digests = [
        xxhash.xxh3_128_digest(words.hashes[start : start + min_words])
        for start in first_words[match_types == "open"].tolist()
    ]
    word_offsets = suffixes["first_word"].to_numpy()[rows]
    char_offsets = suffixes["start"].to_numpy()[rows]
    return {
        **{name: suffixes[name].take(rows) for name in KEY},
        "first_word": word_offsets + first_windows,
        "end_word": word_offsets + last_windows + min_words,
        "start": char_offsets + words.code_points(first_words, words.starts),
        "end": char_offsets + words.code_points(last_words, words.ends),
        "is_later": match_types == "later",
        "digest": [None] * (len(rows) - len(digests)) + digests,
    }


def _get_marked_window_bounds(
    is_marked: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows with marked windows, and the index of the first and last marked window in each.

    All of a row's windows contain its seed, so they form one contiguous span.
    """
    rows = np.flatnonzero(is_marked.any(axis=1))
    return (
        rows,
        is_marked[rows].argmax(axis=1),
        is_marked.shape[1] - 1 - is_marked[rows, ::-1].argmax(axis=1),
    )
