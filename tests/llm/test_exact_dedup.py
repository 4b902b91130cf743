"""Tests for exact deduplication against a dict-based reference implementation, and for the hash index structure."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from tests.comparing import records, values
from tests.llm.building import (
    Doc,
    collect_docs,
    documents,
    id_rank,
    make_edge_case_docs,
    generate_text,
    recorded_plans,
)
from tieout.llm.exact_dedup import (
    KEY_BITS,
    HashIndex,
    drop_exact_duplicates,
    exact_duplicates,
)

DOCS = [
    *(Doc(i, generate_text(i, 12)) for i in range(120)),
    *(Doc(200 + i, generate_text("common", 12) + " " * (i % 7)) for i in range(90)),
    Doc(400, generate_text(3, 12).replace(" ", "")),
    Doc(401, generate_text(4, 12).replace(" ", "\r\n\x0b\x0c")),
    Doc(402, generate_text(5, 12).replace(" ", " ")),
    Doc(403, generate_text(6, 12).upper()),
    Doc(-1, generate_text(7, 12)),
    *make_edge_case_docs(),
]
BUCKET_BYTES = 2000


def group_exact_duplicates(docs: list[Doc]) -> dict[str, list[Doc]]:
    groups = defaultdict(list)
    for doc in sorted(
        docs, key=lambda doc: (-len(doc.text or ""), id_rank(doc.doc_id))
    ):
        groups[re.sub(r"\s", "", doc.text or "", flags=re.ASCII)].append(doc)
    return groups


EXPECTED_ROWS = Counter(
    (
        doc.doc_id,
        group[0].doc_id,
        len(group),
        rank == 0,
        hashlib.sha256(content.encode()).hexdigest(),
    )
    for content, group in group_exact_duplicates(DOCS).items()
    for rank, doc in enumerate(group)
)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    index = HashIndex(spark, str(tmp_path_factory.mktemp("exact") / "index"))
    with recorded_plans() as plans:
        return (
            index,
            values(
                exact_duplicates(documents(spark, DOCS), index.location, BUCKET_BYTES)
            ),
            plans,
        )


def test_maps_each_row_to_its_canonical_document(built):
    assert Counter(built[1]) == EXPECTED_ROWS


def test_plans_contain_no_python_udfs(built):
    assert built[2] and not re.search("Python|Pandas|Arrow", "".join(built[2]))


def test_hash_collisions_are_resolved_by_content(spark, as_if_huge):
    assert (
        Counter(
            values(
                exact_duplicates(
                    documents(spark, DOCS), bucket_bytes=BUCKET_BYTES, key_bits=4
                )
            )
        )
        == EXPECTED_ROWS
    )


def test_directory_doubles_until_no_bucket_exceeds_capacity(spark, built):
    directory = records(built[0].directory.orderBy("slot"))
    global_depth = directory[0]["global_depth"]
    assert [row["slot"] for row in directory] == list(range(2**global_depth))
    assert max(row["local_depth"] for row in directory) == global_depth > 3
    for row in directory:
        assert row["bucket"] == (2**global_depth + row["slot"]) >> (
            global_depth - row["local_depth"]
        )

    page_sizes = Counter()
    for entry in records(
        spark.read.parquet(f"{built[0].location}/pages").filter(
            "length(content) < 1000"
        )
    ):
        assert (
            entry["bucket"]
            == directory[entry["key"] >> (KEY_BITS - global_depth)]["bucket"]
        )
        page_sizes[entry["bucket"], entry["page"]] += entry["group_size"] * len(
            entry["content"]
        )
    assert max(page_sizes.values()) <= BUCKET_BYTES
    assert max(page for _, page in page_sizes) > 3


def test_looks_up_new_batch_in_persisted_index(spark, built):
    new_batch_df = documents(
        spark,
        [
            Doc(1, f" {generate_text('common', 12)}"),
            Doc(2, "never seen"),
            Doc(None, None),
        ],
    )
    assert values(built[0].look_up(new_batch_df)) == [
        (None, 9002, 3),
        (1, 206, 90),
        (2, None, 0),
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated = collect_docs(drop_exact_duplicates(documents(spark, DOCS)))
    assert Counter(deduplicated) == Counter(
        group[0] for group in group_exact_duplicates(DOCS).values()
    )
