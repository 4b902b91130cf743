"""Tests for source mixing against expected results computed in plain Python."""

from collections import Counter, defaultdict

import pytest

from tests import sizing
from tests.comparing import assert_same_rows, records
from tests.llm.building import (
    Doc,
    collect_docs,
    documents,
    make_edge_case_docs,
    get_physical_plan,
    generate_text,
)
from tieout.llm.mixing import mix_sources, named_weights, plan_mix, round_robin_weights
from tieout.plans import groups

SOURCE_SIZES = {"B": 300, "a": 4, "b": 40, "é": 30, None: 26}
DOCS = [
    Doc(
        1000 * source_idx + doc_idx,
        generate_text((source, doc_idx), 5 + 10 * (doc_idx % 2)),
        source,
    )
    for source_idx, (source, count) in enumerate(SOURCE_SIZES.items())
    for doc_idx in range(count)
]


@pytest.fixture(scope="module")
def mix(spark):
    mix_plan = plan_mix(documents(spark, DOCS), round_robin_weights([1, 2, 3]))
    return mix_plan.documents.toArrow(), sorted(
        records(mix_plan.schedule), key=lambda row: row["position"]
    )


def test_unused_budget_of_small_sources_is_redistributed(mix):
    # With a 4,000-word budget and weights 1, 2, 3, 1, 2, four sources hit the three-epoch cap, leaving 1,000 for "B".
    targets = {
        row["source"]: (row["source_size"], row["target"]) for row in records(mix[0])
    }
    assert targets == {
        "B": (3000, 1000),
        "a": (40, 120),
        "b": (400, 1200),
        "é": (300, 900),
        None: (260, 780),
    }


def test_each_source_is_near_target_and_sampled_evenly(mix):
    rows_by_source = defaultdict(list)
    for row in records(mix[0]):
        rows_by_source[row["source"]].append(row)
    for rows in rows_by_source.values():
        assert abs(sum(row["taken"] for row in rows) - rows[0]["target"]) <= 15
        copy_counts = [row["copies"] for row in rows]
        assert max(copy_counts) <= min(min(copy_counts) + 1, 3)
    assert 4000 - 15 < sum(row["taken"] for row in records(mix[0])) <= 4000


def test_schedule_is_ordered_by_virtual_finish_time(mix):
    targets = {row["source"]: row["target"] for row in records(mix[0])}
    cumulative_sizes = Counter()
    for position, row in enumerate(mix[1]):
        cumulative_sizes[row["source"]] += row["size"]
        assert (row["position"], row["finish"]) == (
            position,
            cumulative_sizes[row["source"]] / targets[row["source"]],
        )
    assert [row["finish"] for row in mix[1]] == sorted(row["finish"] for row in mix[1])
    source_doc_ids = [row["doc_id"] for row in mix[1] if row["source"] == "B"]
    assert source_doc_ids != sorted(source_doc_ids)


def test_mix_is_independent_of_skew_handling_and_row_order(spark, mix, monkeypatch):
    monkeypatch.setattr(groups, "SMALL_TABLE_ROWS", 10)
    with sizing.as_if_huge(spark):
        assert_same_rows(
            plan_mix(
                documents(spark, DOCS[::-1]), round_robin_weights([1, 2, 3])
            ).documents,
            mix[0],
        )


def test_rows_are_replicated_as_planned_without_shuffle(spark):
    docs = [
        *DOCS,
        *(Doc(None, generate_text(("unnamed", i), 8), "B") for i in range(20)),
    ]
    mix_args = documents(spark, docs), round_robin_weights([1, 2, 3]), 2500
    planned_copies = Counter()
    for row in records(plan_mix(*mix_args).documents):
        planned_copies[row["doc_id"], row["source"]] += row["copies"]
    assert set(planned_copies.values()) >= {0, 1, 2, 3}
    mixed_df = mix_sources(*mix_args)
    assert "partitioning" not in get_physical_plan(mixed_df)
    assert (
        Counter((doc.doc_id, doc.source) for doc in collect_docs(mixed_df))
        == planned_copies
    )


def test_edge_case_rows_when_budget_exceeds_available_data(spark):
    docs = [*make_edge_case_docs(), Doc(1, "not asked for", "other")]
    mixed_df = mix_sources(
        documents(spark, docs),
        named_weights({"web": 1, None: 5}),
        budget=10**9,
        max_epochs=2,
    )
    assert Counter(collect_docs(mixed_df)) == {
        doc: 2 for doc in docs if (doc.text or "").strip() and doc.source != "other"
    }
