"""Test repeated-passage removal against a brute-force index of all sliding windows."""

import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import records
from tests.llm.building import (
    Doc,
    documents,
    id_rank,
    make_edge_case_docs,
    generate_text,
)
from tieout.llm import passages
from tieout.llm.passages import remove_repeated_spans
from tieout.llm.suffixes import minimisers
from tieout.llm.words import WordSpans


def brute_force_passages(docs: list[Doc], min_words: int) -> Counter:
    matches = {doc: list(re.finditer(r"\S+", doc.text or "", re.ASCII)) for doc in docs}
    words = {
        doc: [match[0] for match in doc_matches] for doc, doc_matches in matches.items()
    }
    windows = {
        doc: [tuple(seq[i : i + min_words]) for i in range(len(seq) - min_words + 1)]
        for doc, seq in words.items()
    }
    docs_by_window = defaultdict(set)
    for doc, doc_windows in windows.items():
        for window in doc_windows:
            docs_by_window[window].add(doc)

    def find_spans(doc: Doc, predicate) -> tuple:
        starts = (
            i
            for i, window in enumerate(windows[doc])
            if any(map(predicate, docs_by_window[window]))
        )
        covered = sorted({pos for i in starts for pos in range(i, i + min_words)})
        runs = [
            [pos for _, pos in run]
            for _, run in groupby(enumerate(covered), lambda pair: pair[1] - pair[0])
        ]
        return tuple(
            (
                run[0],
                run[-1] + 1,
                matches[doc][run[0]].start(),
                matches[doc][run[-1]].end(),
            )
            for run in runs
        )

    def build_expected_row(doc: Doc) -> tuple:
        removed = find_spans(
            doc, lambda other: id_rank(other.doc_id) < id_rank(doc.doc_id)
        )
        text = doc.text or ""
        for *_, start, end in reversed(removed):
            text = text[:start] + text[end:]
        return doc.doc_id, text, find_spans(doc, lambda other: other != doc), removed

    return Counter(map(build_expected_row, docs))


def collect_passages(spark, docs: list[Doc], min_words: int) -> Counter:
    def to_tuples(spans: list[dict]) -> tuple:
        return tuple(tuple(span.values()) for span in spans)

    rows = records(remove_repeated_spans(documents(spark, docs), min_words))
    return Counter(
        (
            row["doc_id"],
            row["text"],
            to_tuples(row["repeated"]),
            to_tuples(row["removed"]),
        )
        for row in rows
    )


def test_removes_fifty_word_passage_from_all_but_first_document(spark):
    def make_doc_with_passage(doc_id: int, passage: str) -> Doc:
        return Doc(
            doc_id,
            f"{generate_text(doc_id, doc_id)} in{doc_id}\n{passage} out{doc_id} {generate_text(-doc_id, 30)}",
        )

    at_threshold = generate_text("fifty", 50)
    below_threshold = generate_text("short", 49)
    docs = [
        make_doc_with_passage(3, at_threshold),
        make_doc_with_passage(2, at_threshold.replace(" ", " \n")),
        Doc(4, at_threshold),
        make_doc_with_passage(5, below_threshold),
        make_doc_with_passage(6, below_threshold),
        Doc(7, f"{generate_text('own', 60)} {generate_text('own', 60)}"),
        Doc(8, "ha " * 3000),
        Doc(9, "ha " * 55),
        Doc(10, generate_text("long", 30_000)[50_000:90_000]),
        *make_edge_case_docs(),
    ]
    actual = collect_passages(spark, docs, passages.MIN_WORDS)
    assert actual == brute_force_passages(docs, 50)
    assert {doc_id for doc_id, *_, removed in actual if removed} == {
        3,
        4,
        9,
        9006,
        None,
    }


@pytest.mark.parametrize("seed_suffixes", [passages.SEED_SUFFIXES, 3])
def test_finds_all_repeats_when_many_suffixes_share_a_prefix(
    spark, as_if_huge, monkeypatch, seed_suffixes
):
    monkeypatch.setattr(passages, "SEED_SUFFIXES", seed_suffixes)
    rng = random.Random(5)
    docs = [
        Doc(doc_id, " ".join(rng.choices(["a", "é"], k=rng.randint(5, 70))))
        for doc_id in range(60)
    ]
    assert collect_passages(spark, docs, 13) == brute_force_passages(docs, 13)


def test_minimisers_are_sparse_and_cover_every_window():
    anchors = minimisers(WordSpans(pa.array([generate_text("sparse", 20_000)])), 50, 20)
    assert len(anchors.word) < 20_000 / 14
    assert (anchors.first[0], anchors.end[-1]) == (0, 20_000)
    assert np.array_equal(anchors.first[1:], anchors.end[:-1] - 49)
