"""Queries that run each operator on a ``Corpus`` folder and return metrics and digests for easy comparison.

Where a result can be expressed in DuckDB, the reference SQL is defined next to the query and the tests compare the two.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.corpus import (
    EOS_TOKEN_ID,
    HOLDOUT_CONDITION,
    SOURCE_WEIGHTS,
    Corpus,
    get_tokenizer_path,
)
from tieout.llm.decontamination import find_contamination
from tieout.llm.exact_dedup import exact_duplicates
from tieout.llm.mixing import plan_mix, round_robin_weights
from tieout.llm.near_dedup import near_duplicates
from tieout.llm.passages import remove_repeated_spans
from tieout.llm.personal_data import find_personal_data
from tieout.llm.quality import classify_quality
from tieout.llm.secret_scan import find_secrets
from tieout.llm.token_files import read_token_files, write_token_files
from tieout.plans.staging import new_scratch_path


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with at most 3 repetitions."""
    mix = plan_mix(
        Corpus(spark, corpus_dir).documents, round_robin_weights(SOURCE_WEIGHTS)
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four most common kinds."""
    return _summarise_findings(
        find_personal_data(Corpus(spark, corpus_dir).documents),
        ("email", "ip", "card", "phone"),
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    corpus = Corpus(spark, corpus_dir)
    scored = classify_quality(corpus.documents, corpus.training_labels)
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "CAST(kept AS int) AS predicted",
    )


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH contents AS (
    SELECT doc_id,
           length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       sha256(content) AS text_sha256
FROM contents
WINDOW best_first AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS LAST)
"""


def exact_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace."""
    return exact_duplicates(Corpus(spark, corpus_dir).documents)


def shared_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages shared with other documents, and return the deduplicated text."""

    def count_span_words(spans_col: str) -> Column:
        return F.expr(
            f"aggregate({spans_col}, 0L, (words, span) -> words + span.end_word - span.first_word)"
        )

    return remove_repeated_spans(Corpus(spark, corpus_dir).documents).select(
        "doc_id",
        count_span_words("repeated").alias("repeated_words"),
        count_span_words("removed").alias("removed_words"),
        (F.size("repeated") > 0).alias("has_repeats"),
        _serialise_spans(F.col("removed"), "start", "end").alias("removed_spans"),
        "text",
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the one kept from its near-duplicate group (similarity >= 0.8 on five-word shingles)."""
    return near_duplicates(Corpus(spark, corpus_dir).documents)


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), ahead AS (
    SELECT doc_id, item_id, len(words) AS n_words, unnest(range(len(words))) AS place,
           unnest([words[place + 1:place + 10] FOR place IN range(len(words))]) AS words
    FROM worded
), phrases AS (
    SELECT DISTINCT item_id, words FROM ahead WHERE item_id IS NOT NULL AND len(words) = least(n_words, 10)
), windows AS (
    SELECT doc_id, place, words[1:size] AS words
    FROM ahead JOIN (SELECT DISTINCT len(words) AS size FROM phrases) ON size <= len(words)
    WHERE doc_id IS NOT NULL
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(words))) AS hit FROM windows JOIN phrases USING (words)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    corpus = Corpus(spark, corpus_dir)
    return find_contamination(corpus.documents, corpus.benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def secrets(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest for the three most common kinds."""
    return _summarise_findings(
        find_secrets(Corpus(spark, corpus_dir).documents), ("assign", "access", "hex")
    )


def token_checksums(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Round-trip token files through a scratch directory and return each document's offset and checksum."""
    return export_tokens(
        Corpus(spark, corpus_dir).documents, new_scratch_path(spark, "tokens")
    )


def export_tokens(docs: DataFrame, output_path: str) -> DataFrame:
    """Write token files, then read back each document's ``start``, ``n_tokens`` and ``ids_crc32``."""
    write_token_files(docs, output_path, get_tokenizer_path(), EOS_TOKEN_ID)
    tokens = read_token_files(docs.sparkSession, output_path)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _summarise_findings(scan_results: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def filter_findings(*selected_kinds: str) -> Column:
        return F.filter(
            "findings", lambda finding: finding["kind"].isin(*selected_kinds)
        )

    return scan_results.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(
            _serialise_spans(filter_findings(*kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _serialise_spans(F.col("findings"), "kind", "start", "end").alias("spans"),
    )


def _serialise_spans(spans: Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )
