"""End-to-end tests for the corpus queries and pipeline. All texts and credentials are synthetic."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_same_rows, records, values
from tests.llm.building import (
    Doc,
    collect_docs,
    documents,
    replace_random_words,
    make_edge_case_docs,
    generate_text,
    recorded_plans,
    table,
)
from tests.llm.test_quality import DOCS, KNOWN, LABELS_SCHEMA, is_good
from tests.sizing import setting
from tieout.llm import queries
from tieout.llm.corpus import get_tokenizer_path
from tieout.llm.token_files import read_token_files
from tieout.plans.staging import BROADCAST_SETTING

QUERIES = [
    queries.source_mix,
    queries.personal_data,
    queries.quality_scores,
    queries.exact_duplicate_groups,
    queries.shared_passages,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.secrets,
    queries.token_checksums,
    corpus_pipeline.run,
]


def write_corpus(spark, data_dir: Path, docs=(), labels=(), items=()) -> str:
    table(spark, docs, "doc_id bigint, text string, source string").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, LABELS_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    table(spark, items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_duplicate_groups, queries.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["exact duplicates", "benchmark overlap"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement):
    data_dir = data_root / "sf0.001"
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_same_rows(
            query(spark, str(data_dir)), conn.sql(statement).to_arrow_table()
        )


def test_queries_and_pipeline_handle_empty_tables(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path)
    with ThreadPoolExecutor(5) as pool:
        assert list(
            pool.map(lambda query: query(spark, data_dir).collect(), QUERIES)
        ) == [[]] * len(QUERIES)


def test_prefiltered_joins_match_broadcast_joins(spark, data_root):
    lookup_queries = [
        queries.shared_passages,
        queries.near_duplicate_groups,
        queries.benchmark_overlap,
    ]

    def run_queries() -> list:
        with ThreadPoolExecutor(len(lookup_queries)) as pool:
            return list(
                pool.map(
                    lambda query: query(spark, str(data_root / "sf0.01")).toArrow(),
                    lookup_queries,
                )
            )

    with setting(spark, BROADCAST_SETTING, "4096"), recorded_plans() as plans:
        prefiltered_results = run_queries()
    assert any("_lane" in plan for plan in plans)
    for actual, expected in zip(prefiltered_results, run_queries()):
        assert_same_rows(actual, expected)


def test_pii_and_secret_queries_report_counts_spans_and_digests(spark, tmp_path):
    text = f"é a@1.2.3.4 SSN 123-45-6789 secret: {'0f' * 16} AKIA{'Z' * 12}"
    data_dir = write_corpus(spark, tmp_path, [Doc(1, text), Doc(2, None)])

    def hash_spans(spans: str) -> str:
        return hashlib.sha256(spans.encode()).hexdigest()

    pii_spans = "email:2:11,ip:4:11"
    secret_spans = "assign:28:68,hex:36:68,access:69:85"
    assert values(queries.personal_data(spark, data_dir)) == [
        (1, 1, 1, 0, 0, hash_spans(pii_spans), f"{pii_spans},ssn:16:27"),
        (2, 0, 0, 0, 0, hash_spans(""), ""),
    ]
    assert values(queries.secrets(spark, data_dir)) == [
        (1, 1, 1, 1, hash_spans(secret_spans), secret_spans),
        (2, 0, 0, 0, hash_spans(""), ""),
    ]


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    benchmark_text = generate_text("item", 25)
    duplicates = [
        Doc(301, DOCS[199].text),
        Doc(302, replace_random_words(DOCS[198].text, 1, 2)),
    ]
    contaminated_doc = Doc(303, f"{generate_text('before', 80)} {benchmark_text}")
    rare_doc = Doc(304, generate_text("rare", 90), "books")
    data_dir = write_corpus(spark, tmp_path, labels=KNOWN, items=[(1, benchmark_text)])

    docs_by_stage = [
        Counter(
            [*DOCS, *duplicates, contaminated_doc, rare_doc, *make_edge_case_docs()]
        )
    ]
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_by_stage.append(
            Counter(
                collect_docs(
                    stage(
                        spark, documents(spark, docs_by_stage[-1].elements()), data_dir
                    )
                )
            )
        )
    raw, filtered, deduplicated, decontaminated, mixed = docs_by_stage
    assert {doc for doc in raw - filtered if doc not in make_edge_case_docs()} == {
        d for d in DOCS if not is_good(d.doc_id)
    }
    assert {
        doc for doc in filtered - deduplicated if doc not in make_edge_case_docs()
    } == set(duplicates)
    assert max(deduplicated.values()) == 1
    assert deduplicated - decontaminated == {contaminated_doc: 1}
    assert set(mixed) < set(decontaminated) and mixed[rare_doc] == 3

    with setting(spark, corpus_pipeline.OUTPUT_SETTING, f"{tmp_path}/tokens"):
        checksums_df = corpus_pipeline.write_tokens(
            spark, documents(spark, mixed.elements()), data_dir
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoded = (
        (doc.doc_id, tokenizer.encode(doc.text, add_special_tokens=False).ids + [1])
        for doc in mixed.elements()
    )
    expected = Counter(
        (doc_id, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, token_ids in encoded
    )
    assert Counter(values(checksums_df, "doc_id", "n_tokens", "ids_crc32")) == expected
    assert len(records(read_token_files(spark, f"{tmp_path}/tokens"))) == mixed.total()
