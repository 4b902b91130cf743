"""Test the quality ranker on synthetic text and check its held-out accuracy on the sample corpus."""

import math
from collections import Counter

import pytest

from tests.comparing import records, values
from tests.llm.building import (
    Doc,
    collect_docs,
    documents,
    make_edge_case_docs,
    get_physical_plan,
    generate_text,
    table,
)
from tieout.llm import queries
from tieout.llm.quality import (
    classify_quality,
    drop_low_quality,
    fit_ranker,
    sample_preference_pairs,
    with_signals,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed: int) -> str:
    """Generate text degraded with all caps, repeated words or menu-style separators."""
    degrade = [
        lambda word: f"{word.upper()}!!",
        lambda word: " ".join([word] * 9),
        lambda word: f"{word} |",
    ][seed % 3]
    return " ".join(map(degrade, generate_text(seed, 40 + seed).split()))


def is_good(doc_id: int) -> bool:
    return doc_id % 5 > 0


DOCS = [
    Doc(
        doc_id,
        (
            generate_text(doc_id, 40 + doc_id)
            if is_good(doc_id)
            else generate_low_quality_text(doc_id)
        ),
    )
    for doc_id in range(200)
]
KNOWN = [(doc_id, int(is_good(doc_id))) for doc_id in range(100)]


def test_drops_unlabelled_low_quality_docs_and_handles_edge_cases(spark):
    edge_case_labels = [(None, 1), (150, None), (777, 0), KNOWN[0], (9021, 1)]
    docs_df = documents(spark, [*DOCS, *make_edge_case_docs()])
    retained = Counter(
        collect_docs(
            drop_low_quality(
                docs_df, table(spark, KNOWN + edge_case_labels, LABELS_SCHEMA)
            )
        )
    )
    assert [doc for doc in DOCS if retained[doc]] == [
        doc for doc in DOCS if is_good(doc.doc_id)
    ]
    assert all(
        retained[doc] == count
        for doc, count in Counter(make_edge_case_docs()[-7:]).items()
    )


def test_filter_matches_classification_without_shuffle(spark):
    args = (
        documents(spark, [*DOCS, *make_edge_case_docs()]),
        table(spark, KNOWN, LABELS_SCHEMA),
        0.5,
    )
    filtered_df = drop_low_quality(*args)
    assert (
        "Exchange" not in get_physical_plan(filtered_df)
        and get_physical_plan(filtered_df).count("mapped(") == 1
    )
    assert values(filtered_df.select("doc_id")) == values(
        classify_quality(*args).filter("kept"), "doc_id"
    )


def test_reject_share_applies_to_whole_corpus(spark):
    docs_df = documents(spark, [*DOCS, *make_edge_case_docs()])
    rows = records(
        classify_quality(docs_df, table(spark, KNOWN, LABELS_SCHEMA), reject_share=0.5)
    )
    assert len(rows) == docs_df.count()
    assert 0.47 < sum(not row["kept"] for row in rows) / len(rows) <= 0.5
    assert all(
        0 < row["score"] < 1 and row["kept"] == (row["score"] >= 0.5) for row in rows
    )
    logit_offsets = {
        round(row["strength"] - math.log(row["score"] / (1 - row["score"])), 6)
        for row in rows
    }
    assert len(logit_offsets) == 1


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_keeps_all_docs_without_preference_pairs(spark, labels):
    scored_df = classify_quality(
        documents(spark, DOCS[:6]), table(spark, labels, LABELS_SCHEMA)
    )
    assert values(scored_df, "score", "kept") == [(0.5, True)] * 6


def test_preference_pairs_are_capped_and_list_higher_quality_first(spark):
    pairs = values(
        sample_preference_pairs(table(spark, KNOWN, LABELS_SCHEMA), max_pairs=40)
    )
    assert 20 < len(pairs) <= 40
    assert all(is_good(winner) and not is_good(loser) for winner, loser in pairs)


def test_ranker_learns_order_from_pairwise_preferences(spark):
    words = generate_text("graded", 100).split()
    graded_docs = [
        Doc(n, " ".join(word + "!!" * (i < 10 * n) for i, word in enumerate(words)))
        for n in range(10)
    ]
    signals_df = with_signals(documents(spark, graded_docs))
    ranker = fit_ranker(
        signals_df,
        table(
            spark,
            [(0, 3), (2, 5), (4, 9), (4, 77), (None, 1)],
            "winner long, loser long",
        ),
    )
    assert [
        row.doc_id for row in signals_df.orderBy(ranker.strength.desc()).collect()
    ] == list(range(10))


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    data_dir = data_root / "sf0.1"
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = (
        queries.quality_scores(spark, str(data_dir))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(values(held_out_df, "quality", "predicted"))
    assert all(
        confusion_matrix[label, label] > 49 * confusion_matrix[label, 1 - label]
        for label in (0, 1)
    )
