"""Test that the join pre-filter has no false negatives, few false positives, and fits the broadcast threshold."""

import pytest

from tests.comparing import assert_same_rows, values
from tests.sizing import setting
from tieout.plans.groups import join_null_safe
from tieout.plans.joins import lookup_join
from tieout.plans.sieve import BLOCK_BYTES, Sieve
from tieout.plans.staging import BROADCAST_SETTING, measure

KEYS = ["key", "name"]
LIMIT = 100 * BLOCK_BYTES


@pytest.fixture(scope="module")
def rows(spark):
    key_exprs = "nullif(id, 0) AS key", "nullif(STRING(id % 3), '0') AS name"
    return spark.range(40_000).selectExpr("id", *key_exprs, "1 AS `odd.name`")


@pytest.fixture(scope="module")
def lookup(rows):
    return measure(rows.filter("id % 20 = 0").selectExpr(*KEYS, "-id AS fact"))


def test_prefilter_splits_rows_without_false_negatives(spark, rows, lookup):
    with setting(spark, BROADCAST_SETTING, str(LIMIT)):
        assert not lookup.fits_in(1)
        prefilter = Sieve.of(lookup, rows, KEYS)
    candidate_ids = values(prefilter.possible(rows), "id")
    excluded_ids = values(prefilter.impossible(rows), "id")
    assert sorted(candidate_ids + excluded_ids) == values(rows, "id")
    assert all(row_id % 20 for (row_id,) in excluded_ids)
    assert len(candidate_ids) < lookup.row_count + 0.02 * len(excluded_ids)
    assert prefilter.blocks.count() * BLOCK_BYTES <= LIMIT


def test_prefilter_is_skipped_when_saturated_or_key_types_differ(spark, rows, lookup):
    assert Sieve.of(lookup, rows.selectExpr("INT(key) AS key", "name"), KEYS) is None
    with setting(spark, BROADCAST_SETTING, str(10 * BLOCK_BYTES)):
        assert Sieve.of(lookup, rows, KEYS) is None


@pytest.mark.parametrize("how", ["inner", "left_semi", "left", "left_anti"])
def test_lookup_join_above_broadcast_threshold_matches_null_safe_join(
    spark, rows, lookup, how
):
    with setting(spark, BROADCAST_SETTING, str(LIMIT)):
        assert_same_rows(
            lookup_join(rows, lookup, KEYS, how),
            join_null_safe(rows, lookup.rows, KEYS, how),
        )
