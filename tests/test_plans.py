"""Tests that skew handling is exact and balances partitions, and that the main queries have the expected plans."""

import random
import re
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import assert_same_rows, values
from tests.sizing import setting
from tieout.plans.components import with_connected_component
from tieout.plans.groups import (
    Groups,
    count_of,
    max_of,
    min_of,
    sum_of,
    with_global_preceding_aggregates,
)
from tieout.plans.joins import lookup_join, salted_join
from tieout.plans.quantiles import compute_weighted_quantiles
from tieout.plans.staging import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_with_cleanup,
    measure,
    new_scratch_path,
    scratch_scope,
    run_concurrently,
)
from tieout.queries import alerts, audits, breaks, matching, reports

ROWS = 60_000


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where a third of the rows have a null key and the rest form many small groups."""
    key_expr = "IF(id % 3 = 0, NULL, id % 1000) AS key"
    n_expr = "IF(id % 7 = 0, NULL, id % 10) AS n"
    return spark.range(ROWS).selectExpr("id", key_expr, n_expr)


def max_partition_fraction(df: DataFrame) -> float:
    return (
        df.groupBy(F.spark_partition_id())
        .count()
        .select(F.max("count") / F.sum("count"))
        .first()[0]
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_only_skewed_key_is_detected_as_hot(skewed):
    groups = Groups.of(skewed, ["key"])
    assert values(skewed.filter(groups.is_hot).select("key").distinct()) == [(None,)]
    assert Groups.of(skewed, ["id"]).hot is None


def test_exact_counts_and_sampling_detect_same_hot_key(skewed):
    group_sizes = skewed.groupBy("key").agg(F.count("*").alias("n_rows"))
    assert Groups.counted(group_sizes, ["key"])[0] == Groups(
        ("key",), Groups.of(skewed, ["key"]).hot, ROWS // 3
    )
    assert Groups.counted(group_sizes.dropna(), ["key"])[0].hot is None


def test_running_aggregates_over_split_hot_key_match_python_reference(
    skewed, fixed_partitions
):
    result_df = Groups.of(skewed, ["key"]).with_preceding(
        skewed,
        [F.desc("id")],
        rows=count_of(),
        total=sum_of("n"),
        low=min_of("id"),
        high=max_of("n"),
    )
    expected, state = [], {}
    for row_id, key, n in reversed(values(skewed)):
        row_count, total, min_id, max_n = state.get(key, (0, 0, None, None))
        expected.append((row_id, key, n, row_count, total, min_id, max_n))
        state[key] = (
            row_count + 1,
            total + (n or 0),
            row_id,
            max((v for v in (max_n, n) if v is not None), default=None),
        )
    assert values(result_df) == expected[::-1]
    assert max_partition_fraction(result_df) < 0.3


def test_global_running_aggregate_avoids_single_partition(
    skewed, as_if_huge, fixed_partitions
):
    result_df = with_global_preceding_aggregates(skewed, ["id"], before=sum_of("id"))
    assert values(result_df, "id", "before") == list(
        zip(range(ROWS), accumulate(range(ROWS), initial=0))
    )
    assert max_partition_fraction(result_df) < 0.6


def test_salted_join_distributes_hot_key_and_preserves_all_rows(
    skewed, as_if_huge, fixed_partitions
):
    lookup_df = skewed.filter("key IS NULL OR key < 500").groupBy("key").count()
    joined_df = salted_join(skewed, lookup_df, Groups(("key",), "key IS NULL"), "left")
    group_sizes = dict(values(lookup_df))
    assert values(joined_df) == [
        (*row, group_sizes.get(row[1])) for row in values(skewed)
    ]
    assert max_partition_fraction(joined_df) < 0.3


def test_lookup_is_broadcast_only_when_measured_size_is_small(spark, skewed, capsys):
    narrow_df = spark.range(800).selectExpr("id AS key", "'x' AS note")
    # This lookup table is tiny on disk but takes 80 MB in memory.
    wide_df = narrow_df.withColumn("note", F.repeat("note", 100_000))
    assert "BroadcastHashJoin" in get_query_plan(
        lookup_join(skewed, narrow_df, ["key"], "left"), capsys
    )
    assert "BroadcastHashJoin" not in get_query_plan(
        lookup_join(skewed, wide_df, ["key"], "left"), capsys
    )


def test_connected_components_handle_long_chains_and_high_degree_links(spark):
    chain = random.Random(1).sample(range(200), 200)
    links = [chain[i : i + 2] for i in range(199)] + [
        range(200, 400),
        [400],
        [401, 402],
        [402, 401],
    ]
    memberships = (
        {"node": node, "link": link}
        for link, nodes in enumerate(links)
        for node in nodes
    )
    nodes = spark.range(404).toDF("node")
    components = with_connected_component(
        nodes, make_df(spark, memberships, {"node": "bigint", "link": "bigint"})
    )
    members = values(
        components.groupBy("component").agg(
            F.sort_array(F.collect_list("node")).alias("nodes")
        ),
        "nodes",
    )
    assert [node_ids for (node_ids,) in members] == [
        list(range(200)),
        list(range(200, 400)),
        [400],
        [401, 402],
        [403],
    ]


def test_staging_uses_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "anything").startswith(checkpoint_dir)
    assert measure(spark.range(0), top="max(id)")[1:] == (0, 0, {"top": None})


def test_scratch_scope_deletes_only_files_staged_within_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        staged_dfs = run_concurrently(
            spark, lambda: materialize(outer_df), lambda: materialize(outer_df)
        )
        files = [
            Path(urlparse(uri).path) for df in staged_dfs for uri in df.inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


@pytest.mark.parametrize(
    "query",
    [
        reports.recon_report,
        reports.report_status,
        matching.fill_level_matching,
        matching.quantity_allocation,
    ],
)
def test_matching_plan_has_one_shuffle_and_no_join(spark, mixed_data, capsys, query):
    plan = get_query_plan(query(spark, mixed_data), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert not re.search("Join|Python|CartesianProduct", plan)


def test_summary_plan_prunes_id_columns_and_collect_list(spark, mixed_data, capsys):
    plan = get_query_plan(alerts.run_summary(spark, mixed_data), capsys)
    assert not re.search("trade_number|unique_id|collect_list", plan)


@pytest.mark.parametrize("query", [breaks.top_breaks, audits.audit_sample])
def test_top_n_limit_is_applied_before_shuffle(spark, mixed_data, capsys, query):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_query_plan(query(spark, mixed_data), capsys),
    )


def test_weighted_quantiles_are_exact_when_hot_keys_are_split(spark, as_if_huge):
    value_expr = "IF(id % 11 = 0, NULL, 1e6 + sqrt(id % 997)) AS value"
    df = spark.range(5000).selectExpr(
        "IF(id % 3 = 0, NULL, id % 7) AS key", value_expr, "1 + id % 4 AS times"
    )
    expected_df = df.groupBy("key").agg(
        *(F.percentile("value", quantile, F.col("times")) for quantile in (0.16, 0.5))
    )
    actual_df = compute_weighted_quantiles(
        df, ["key"], "value", "times", low=0.16, middle=0.5
    ).drop("total_weight")
    assert_same_rows(actual_df, expected_df.toDF(*actual_df.columns))


def test_materialize_with_cleanup_deletes_intermediate_files_and_coalesces_output(
    spark, fixed_partitions
):
    intermediate_files = []

    def build() -> DataFrame:
        staged_df = materialize(spark.range(1000))
        intermediate_files.extend(
            Path(urlparse(uri).path) for uri in staged_df.inputFiles()
        )
        return staged_df.distinct()

    with setting(spark, "spark.sql.shuffle.partitions", "50"):
        result_df = materialize_with_cleanup(spark, build)
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
    assert (result_df.count(), len(result_df.inputFiles())) == (
        1000,
        spark.sparkContext.defaultParallelism,
    )


def test_size_estimate_includes_array_elements(spark):
    df = spark.sql(
        "SELECT sequence(1L, 100) AS numbers, array(struct(repeat('x', 1000), array('y'))) AS nested"
    )
    assert 1800 < measure(df).size_bytes < 2000
