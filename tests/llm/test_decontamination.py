"""Tests for benchmark decontamination against a brute-force n-gram search. The benchmark is synthetic."""

import re
from collections import Counter
from contextlib import nullcontext

import pytest

from tests import sizing
from tests.comparing import records, values
from tests.llm.building import (
    Doc,
    collect_docs,
    documents,
    make_edge_case_docs,
    generate_text,
    recorded_plans,
    table,
)
from tieout.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tieout.plans.staging import materialize

QUESTION = "Which of the 7 rivers runs through the old town of Émar in spring?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, "rivers runs through the old town of Émar in spring and autumn"),
    (2, "Zyx, wvu!"),
    (2, "qqq"),
    (3, None),
    (4, " ... "),
    (None, "an unnamed item"),
    (5, " ".join(generate_text("long", 30_000).split()[-12:])),
]
DOCS = [
    Doc(1, f"** Quiz: {QUESTION.upper()} Answer below."),
    Doc(2, "which-of_the 7 rivers\nruns through the old town"),
    Doc(3, "of the 7 rivers runs through the old town"),
    Doc(4, "the 7 rivers runs through the old town of émar in spring"),
    Doc(5, "zyx WVU, then qqq qqq and zyx"),
    Doc(5, "the same id, but clean"),
    Doc(None, "An unnamed item here"),
    Doc(6, "qqqq xqqq"),
    Doc(7, "qqq"),
    Doc(7, "qqq"),
    *make_edge_case_docs(),
]


def extract_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def by_brute_force(doc: Doc) -> tuple:
    words = extract_words(doc.text)
    hit_positions = set()
    item_ids = set()
    for item_id, text in BENCHMARK_ITEMS:
        ngram_size = min(len(item_words := extract_words(text)), 10)
        ngrams = [
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
            if ngram_size
        ]
        for start in (
            i for i in range(len(words)) if words[i : i + ngram_size] in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            item_ids.add(item_id)
    return (
        doc.doc_id,
        len(words),
        len(hit_positions),
        *sorted(map(str, item_ids - {None})),
    )


@pytest.fixture
def inputs(spark):
    return documents(spark, DOCS), table(
        spark, BENCHMARK_ITEMS, "item_id bigint, text string"
    )


@pytest.mark.parametrize("is_huge", [False, True])
def test_matches_brute_force_with_and_without_broadcast(spark, inputs, is_huge):
    with (
        sizing.as_if_huge(spark) if is_huge else nullcontext()
    ), recorded_plans() as plans:
        rows = records(materialize(find_contamination(*inputs)))
    actual = Counter(
        (row["doc_id"], row["n_words"], row["n_hit"], *row["item_ids"]) for row in rows
    )
    assert actual == Counter(map(by_brute_force, DOCS))
    assert (1, 17, 14, "10", "9") in actual and (4, 12, 0) in actual
    assert not re.search("Python|Pandas|Arrow", "".join(plans))
    assert ("BroadcastExchange" in "".join(plans)) != is_huge


def test_drops_contaminated_documents(inputs):
    assert Counter(collect_docs(drop_contaminated(*inputs))) == Counter(
        doc for doc in DOCS if not by_brute_force(doc)[2]
    )


def test_removes_only_contaminated_words(inputs):
    cleaned_rows = values(remove_contaminated_spans(*inputs))
    assert {
        (1, "** Quiz: Answer below."),
        (2, ""),
        (5, "then and zyx"),
        (None, "here"),
        (6, "qqqq xqqq"),
    } < set(cleaned_rows)
    expected_counts = Counter(
        (doc_id, n_words - n_hit)
        for doc_id, n_words, n_hit, *_ in map(by_brute_force, DOCS)
    )
    assert (
        Counter((doc_id, len(extract_words(text))) for doc_id, text in cleaned_rows)
        == expected_counts
    )


def test_empty_benchmark_keeps_all_documents(inputs):
    assert Counter(
        collect_docs(drop_contaminated(inputs[0], inputs[1].limit(0)))
    ) == Counter(DOCS)
