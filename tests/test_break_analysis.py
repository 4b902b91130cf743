"""Test offsetting breaks, balanced groups and estimates against brute-force results, invariants and error bounds."""

import itertools
import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests import sizing
from tests.building import DAY, fill, sides, make_transaction, write_dataset
from tests.comparing import (
    assert_same_rows,
    run_reference_query,
    records,
    run_sql,
    values,
)
from tieout.operators.estimates import (
    QUANTILES,
    estimate_distinct_trades,
    estimate_break_quantiles,
)
from tieout.operators.report import compare, build_entries
from tieout.operators.splits import find_balanced_groups
from tieout.queries import breaks, matching
from tieout.queries.expected import load_expected_sql


@pytest.fixture(scope="module")
def crowded_breaks(tmp_path_factory) -> str:
    """Write a dataset of similar-sized breaks so that most have several candidates at the tolerance limits."""
    rng = random.Random(1)
    fills, transactions = [], []
    keys = itertools.product(
        range(4), [None, None, *"ABCDEFGHIJ"], ("BUY", "SELL", "Buy")
    )
    for i, (day, counterparty, direction) in enumerate(keys):
        quantity = rng.choice(["1", "1", "1", "1.0001", "0.9999"])
        price = rng.choice(["0.01", "0.02", "0.0199", "0.03", "0.0301", "0", "-0.01"])
        key_fields = {"counterparty": counterparty, "direction": direction}
        if i // 3 % 2 if counterparty is None else rng.random() < 0.5:
            fills.append(
                fill(
                    f"T{i}",
                    1,
                    quantity,
                    price,
                    trade_date_aest=DAY + timedelta(day),
                    **key_fields,
                )
            )
        else:
            traded_at = datetime(2025, 1, 14 + day)
            transactions.append(
                make_transaction(
                    f"x{i}", quantity, price, trade_date_utc=traded_at, **key_fields
                )
            )
    return write_dataset(
        tmp_path_factory.mktemp("crowded"),
        clearing_trades=fills,
        exchange_trades=transactions,
    )


def test_offsetting_breaks_match_brute_force(spark, crowded_breaks):
    expected = run_reference_query("offsetting_break_pairs", crowded_breaks)
    assert max(expected["candidates"].to_pylist()) > 2
    assert_same_rows(matching.offsetting_break_pairs(spark, crowded_breaks), expected)


def test_offsetting_breaks_match_brute_force_when_hot_buckets_are_split(
    spark, crowded_breaks, as_if_huge
):
    actual_df = matching.offsetting_break_pairs(spark, crowded_breaks)
    assert_same_rows(
        actual_df, run_reference_query("offsetting_break_pairs", crowded_breaks)
    )


def test_matches_each_split_type_and_marks_remaining_rows_unbalanced(spark):
    fills = [
        fill("same", 1, 5, 10),
        *(
            fill("averaged", n, quantity, price)
            for n, (quantity, price) in enumerate([(1, 20), (3, 24)])
        ),
        fill("cut a", 1, 3, 30),
        fill("cut b", 1, 7, 30),
        fill("extra", 1, "0.5", 40),
        fill("pieces", 1, 9, 40),
        fill("unpriced", 1, 8, None),
    ]
    lots = {
        "x same": (5, 10),
        "x avg": (4, 23),
        "x c1": (4, 30),
        "x c2": (6, 30),
        "x p1": (2, 40),
        "x p2": (7, 40),
    }
    transactions = [
        make_transaction(unique_id, *lot) for unique_id, lot in lots.items()
    ]
    groups = defaultdict(set)
    for row in records(
        find_balanced_groups(build_entries(*sides(spark, fills, transactions)))
    ):
        groups[row["outcome"], row["group_id"]].add(row["source_id"])
    assert groups == {
        ("ONE TO ONE", "x same"): {"same", "x same"},
        ("WHOLE TRADE", "x avg"): {"averaged", "x avg"},
        ("RUNNING TOTAL", "x c2"): {"cut a", "cut b", "x c1", "x c2"},
        ("ALL BUT ONE", "x p1"): {"pieces", "x p1", "x p2"},
        ("UNBALANCED", None): {"extra", "unpriced"},
    }


def test_finds_two_to_one_matches_among_unmatched_rows(spark):
    fills = [
        fill(f"T{i}", 1, quantity, 1) for i, quantity in enumerate([100, 3, 7, 200])
    ]
    transactions = [
        make_transaction(f"y{i}", quantity, 2)
        for i, quantity in enumerate([50, 4, 90, 5])
    ]
    entries_df = build_entries(
        *sides(
            spark,
            [*fills, fill("U", 1, 9, 2)],
            [make_transaction("x", 10, 1), *transactions],
        )
    )
    actual = values(
        find_balanced_groups(entries_df).filter("outcome != 'UNBALANCED'"),
        "outcome",
        "group_id",
        "source_id",
    )
    expected_groups = {"x": ("T1", "T2", "x"), "y1": ("U", "y1", "y3")}
    assert actual == [
        ("TWO TO ONE", group, member)
        for group, members in expected_groups.items()
        for member in members
    ]


def test_groups_balance_and_each_break_row_appears_once(spark, mixed_data):
    actual = matching.split_fill_matching(spark, mixed_data).toArrow()
    break_rows = run_reference_query("break_drilldown", mixed_data)
    assert_same_rows(actual.select(break_rows.column_names), break_rows)

    key_columns = ("product", "counterparty", "trade_date", "direction", "recon_status")
    net_quantity = defaultdict(Decimal)
    net_value = defaultdict(Decimal)
    actual_gaps = defaultdict(Decimal)
    for row in records(actual):
        actual_gaps[tuple(row[name] for name in key_columns)] += row["gap_quantity"]
        if row["group_id"] is not None:
            sign = 1 if row["side"] == "BANK" else -1
            net_quantity[row["group_id"]] += sign * row["quantity"]
            net_value[row["group_id"]] += sign * row["amount"]
    assert set(net_quantity.values()) == {0}
    assert max(map(abs, net_value.values())) <= Decimal("0.01")
    expected_gaps = {
        row[:-1]: row[-1]
        for row in values(
            run_reference_query("recon_report", mixed_data),
            *key_columns,
            "quantity_diff",
        )
    }
    assert actual_gaps.items() <= expected_gaps.items()

    with sizing.as_if_huge(spark):
        assert_same_rows(matching.split_fill_matching(spark, mixed_data), actual)


def assert_quantiles_within_rank_error(
    actual: list[dict], gaps: dict[tuple, list[Decimal]]
) -> None:
    assert len(actual) == len(gaps)
    for row in actual:
        sorted_gaps = sorted(gaps[row["product"], row["recon_status"]])
        assert (row["breaks"], row["max_gap"]) == (len(sorted_gaps), sorted_gaps[-1])
        for name, quantile in QUANTILES.items():
            low = math.floor((quantile - 0.005) * len(sorted_gaps))
            high = math.ceil((quantile + 0.005) * len(sorted_gaps))
            assert (
                sorted_gaps[max(low, 1) - 1]
                <= row[name]
                <= sorted_gaps[min(high, len(sorted_gaps)) - 1]
            )


def test_gap_quantiles_for_small_groups_and_values_beyond_double_precision(
    spark, mixed_data
):
    gaps = defaultdict(list)
    for row in records(run_reference_query("risk_label", mixed_data)):
        gaps[row["product"], row["recon_status"]].append(row["value_diff"].copy_abs())
    assert_quantiles_within_rank_error(
        records(breaks.approx_gap_quantiles(spark, mixed_data)), gaps
    )


def test_gap_quantiles_for_group_larger_than_sketch(spark):
    report_df = spark.range(100_000).selectExpr(
        "'GAS' AS product",
        "'QTY MISMATCH' AS recon_status",
        "CAST(hash(id) / 7 AS DECIMAL(38,8)) AS value_diff",
    )
    gaps = {
        ("GAS", "QTY MISMATCH"): [
            abs(value) for (value,) in values(report_df, "value_diff")
        ]
    }
    assert_quantiles_within_rank_error(
        records(estimate_break_quantiles(report_df)), gaps
    )


def test_distinct_counts_are_within_five_percent(spark, mixed_data):
    exact_counts = run_sql(
        f"""SELECT product, date_trunc('month', trade_date)::DATE AS trade_month, count(*), count(DISTINCT source_id),
            count(DISTINCT counterparty), count(DISTINCT source_id) FILTER (is_break)
        FROM ({load_expected_sql("shared/reported_entries")}) WHERE side = 'BANK' GROUP BY product, ROLLUP (trade_month)""",
        mixed_data,
    )
    for actual, expected in zip(
        values(breaks.approx_distinct_trades(spark, mixed_data)),
        values(exact_counts),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert all(
            abs(estimate - count) <= min(count, max(2, 0.05 * count))
            for estimate, count in zip(actual[3:], expected[3:])
        )


def test_trade_spanning_months_counts_once_in_rollup(spark):
    template_df, empty_transactions_df = sides(spark, [fill()], [])
    ledger_df = template_df.drop("trade_number", "trade_date_aest").selectExpr(
        "*", "explode(sequence(0, 199999)) AS n"
    )
    ledger_df = ledger_df.selectExpr(
        "*",
        "STRING(n DIV 2) AS trade_number",
        "make_date(2025, n % 2 + 1, 1) AS trade_date_aest",
    )
    actual = values(
        estimate_distinct_trades(ledger_df, compare(ledger_df, empty_transactions_df)),
        "fills",
        "trades",
    )
    assert [fills for fills, _ in actual] == [100_000, 100_000, 200_000]
    assert [trades for _, trades in actual] == pytest.approx([100_000] * 3, rel=0.05)
