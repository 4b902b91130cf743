"""Tests for joining per-document results back to their rows with broadcast, prefiltered and full shuffle joins."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.building import (
    Doc,
    collect_docs,
    documents,
    make_edge_case_docs,
    get_physical_plan,
    generate_text,
)
from tests.sizing import setting
from tieout.llm.documents import (
    KEY,
    join_documents,
    select_deduplicated_rows,
    select_texts,
)
from tieout.plans.groups import join_null_safe
from tieout.plans.staging import BROADCAST_SETTING, measure

DOCS = [
    *(Doc(i, generate_text(i, 5)) for i in range(600)),
    *make_edge_case_docs(),
    *[Doc(9999, "goes")] * 2,
]
BROADCAST_THRESHOLDS = {"broadcast": 2**20, "sifted": 2**10, "shuffled": 0}


@pytest.mark.parametrize("way", BROADCAST_THRESHOLDS)
def test_each_retained_document_appears_once(spark, way):
    docs_df = documents(spark, DOCS)
    decisions_df = (
        select_texts(docs_df)
        .groupBy(*KEY)
        .agg(F.count("*").alias("n_rows"), F.expr("NOT doc_id % 3 <=> 0 AS kept"))
    )
    with setting(spark, BROADCAST_SETTING, str(BROADCAST_THRESHOLDS[way])):
        deduplicated_df = select_deduplicated_rows(docs_df, decisions_df)
    assert ("_lane" in get_physical_plan(deduplicated_df)) == (way == "sifted")
    assert Counter(collect_docs(deduplicated_df)) == {
        doc: 1 for doc in DOCS if doc.doc_id is None or doc.doc_id % 3
    }


@pytest.mark.parametrize("how", ["inner", "left"])
def test_prefiltered_join_matches_plain_null_safe_join(spark, how):
    texts_df = select_texts(documents(spark, DOCS))
    subset_df = texts_df.filter("doc_id IS NULL OR doc_id % 10 = 0")
    lookup = measure(
        subset_df.selectExpr(*KEY, "array(length(text)) AS fact").distinct()
    )
    with setting(spark, BROADCAST_SETTING, str(BROADCAST_THRESHOLDS["sifted"])):
        joined_df = join_documents(texts_df, lookup, how)
    assert "_lane" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, join_null_safe(texts_df, lookup.rows, KEY, how))
