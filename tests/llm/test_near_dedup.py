"""Test near-duplicate detection against a brute-force comparison of all pairs."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tests.comparing import values
from tests.llm.building import (
    Doc,
    collect_docs,
    documents,
    replace_random_words,
    id_rank,
    make_edge_case_docs,
    generate_text,
)
from tieout.llm import near_dedup
from tieout.llm.minhash import (
    SimilarityBounds,
    compute_shingles,
    compute_signatures,
    probability_jaccard_similarity,
)
from tieout.llm.near_dedup import drop_near_duplicates, near_duplicates


def count_shingles(text: str | None, size: int = 5) -> Counter:
    words = re.findall(r"[^\t-\r -/:-@\[-`{-~]+", (text or "").lower()) or [
        "".join((text or "").split())
    ]
    return Counter(
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    )


def probability_jaccard(x: Counter, y: Counter) -> float:
    weights = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        frequency / sum(count * max(c / a, d / b) for (c, d), count in weights.items())
        for (a, b), frequency in weights.items()
        if a and b
    )


def group_near_duplicates(docs: list[Doc]) -> list[list[Doc]]:
    shingles, labels = [count_shingles(doc.text) for doc in docs], list(
        range(len(docs))
    )
    for (i, x), (j, y) in combinations(enumerate(shingles), 2):
        if (
            labels[i] != labels[j]
            and x.keys() & y.keys()
            and probability_jaccard(x, y) >= 0.8 - 1e-9
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    groups = (
        [doc for doc, label in zip(docs, labels) if label == group_label]
        for group_label in set(labels)
    )
    return [sorted(group, key=lambda doc: id_rank(doc.doc_id)) for group in groups]


def assert_expected_groups(spark, docs: list[Doc]) -> list[list[Doc]]:
    groups = group_near_duplicates(docs)
    expected = (
        (doc.doc_id, group[0].doc_id, len(group), i == 0)
        for group in groups
        for i, doc in enumerate(group)
    )
    assert Counter(values(near_duplicates(documents(spark, docs)))) == Counter(expected)
    return groups


def test_weighted_similarity_upper_bound_and_minhash_estimate():
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices("abcdef", [9, 5, 3, 1, 1, n], k=8 * n))
        for n in range(1, 9)
    ]
    shingles = compute_shingles(pa.array(texts), 2)
    signatures = compute_signatures(shingles, 4096)
    bounds = SimilarityBounds(shingles)
    for i, j in combinations(range(len(texts)), 2):
        expected = probability_jaccard(
            count_shingles(texts[i], 2), count_shingles(texts[j], 2)
        )
        assert probability_jaccard_similarity(
            shingles[i], shingles[j]
        ) == pytest.approx(expected)
        assert bounds.between(i, [j])[0] >= expected - 1e-12
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            expected, abs=0.035
        )


def test_signatures_are_independent_of_batching():
    shingles = compute_shingles(
        pa.array(["one", generate_text(1, 40), generate_text(2, 3000)]), 5
    )
    assert compute_signatures(shingles, 192).tolist() == [
        compute_signatures([doc], 192)[0].tolist() for doc in shingles
    ]


def test_dedup_handles_copies_transitive_matches_threshold_and_edge_cases(spark):
    chain = [generate_text("chain", 200)]
    numbered_words = [f"n{i}" for i in range(104)]
    for step in range(5):
        chain.append(replace_random_words(chain[-1], step, 4))
    docs = [
        *(Doc(10 - i, text) for i, text in enumerate(chain)),
        Doc(20, generate_text("case", 50)),
        Doc(21, generate_text("case", 50).upper().replace(".", " ;")),
        Doc(30, " ".join(numbered_words)),
        Doc(31, " ".join(numbered_words[:84])),
        Doc(32, " ".join(numbered_words[21:])),
        Doc(40, replace_random_words(generate_text("long", 30_000), 1, 300)),
        Doc(41, generate_text("long", 30_000)[:60_000]),
        *make_edge_case_docs(),
    ]
    groups = assert_expected_groups(spark, docs)
    duplicate_ids = {
        tuple(doc.doc_id for doc in group) for group in groups if len(group) > 1
    }
    assert duplicate_ids == {
        (5, 6, 7, 8, 9, 10),
        (20, 21),
        (30, 31),
        (40, 9006),
        (9000, 9001, 9002),
        (9020, 9020, None),
    }
    assert Counter(
        collect_docs(drop_near_duplicates(documents(spark, docs)))
    ) == Counter(group[0] for group in groups)


def test_finds_all_duplicates_when_buckets_exceed_block_size(
    spark, fixed_partitions, monkeypatch
):
    monkeypatch.setattr(near_dedup, "MAX_BLOCK_NODES", 8)
    rng = random.Random(3)
    variants = [generate_text("family", 120)]
    for seed in range(90):
        variants.append(
            replace_random_words(rng.choice(variants), seed, rng.randint(1, 4))
        )
    near_copies = [
        replace_random_words(generate_text("close", 150), seed, 1)
        for seed in range(200)
    ]
    templated = [
        f"{generate_text('template', 60)} {generate_text(seed % 35, 18)} {seed}"
        for seed in range(40)
    ]
    texts = variants + near_copies + templated
    rng.shuffle(texts)
    group_sizes = sorted(
        map(len, assert_expected_groups(spark, [Doc(*row) for row in enumerate(texts)]))
    )
    assert group_sizes[-1] == 200 and len(group_sizes) > 50 and group_sizes[-10] > 1
