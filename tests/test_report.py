"""Test the reconciliation report and its derived outputs against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.building import fill, sides, make_transaction, write_parquet
from tests.comparing import values
from tieout import Rules, schemas
from tieout.jobs.views import parquet_table, publish_report
from tieout.operators.alerts import critical_alerts, summarize_report, summary_rows
from tieout.operators.breaks import attribute_value_diff
from tieout.operators.controls import compute_control_totals
from tieout.operators.report import (
    build_report,
    compare,
    compare_entries,
    build_entries,
    paginate_refs,
    report_sql,
)

RUN_TIME = datetime(2025, 12, 1, 8)


@pytest.fixture
def trading_day(spark):
    """Build a sample day with split fills, a signed sell, an unpriced fill, and trades after midnight in Sydney."""
    next_day = date(2025, 1, 15)
    afternoon = datetime(2025, 1, 14, 15)
    fills = [
        fill("T1", 1, 1, 30, counterparty="SPLIT"),
        fill("T1", 2, 2, 30, counterparty="SPLIT"),
        fill("T2", 1, 4, 50, counterparty="SELLER", direction="SELL"),
        fill("T3", 1, 1, 3, counterparty="LATE", trade_date_aest=next_day),
        fill("T4", 1, 2, 6, counterparty="LATER", trade_date_aest=next_day),
        fill("T5", 1, 9, None, counterparty="UNPRICED", trade_date_aest=next_day),
    ]
    transactions = [
        make_transaction("x1", 3, 30, counterparty="SPLIT"),
        make_transaction("x2", -4, 50, counterparty="SELLER", direction="SELL"),
        make_transaction("x3", 1, 3, counterparty="LATE", trade_date_utc=afternoon),
        make_transaction("x4", 2, 6, counterparty="LATER", trade_date_utc=afternoon),
    ]
    return sides(spark, fills, transactions)


def test_statuses_at_tolerance_boundaries(spark):
    # Each case: fill (quantity, price), transaction (quantity, price), expected status.
    cases = [
        (("1.0001", 0), (1, 0), "MATCHED"),
        (("1.0002", 0), (1, 0), "QTY MISMATCH"),
        ((1, "2.01"), (1, 2), "MATCHED"),
        (("0.0001", 0), ("0.0001", "100.0001"), "VALUE MISMATCH"),
        ((2, 9), (1, 2), "QTY MISMATCH"),
        ((5, None), (5, 10), "VALUE MISMATCH"),
        ((-5, 2), (-5, 2), "QTY MISMATCH"),
    ]
    fills = [fill(f"T{n}", 1, *case[0], product=str(n)) for n, case in enumerate(cases)]
    transactions = [
        make_transaction(f"x{n}", *case[1], product=str(n))
        for n, case in enumerate(cases)
    ]
    report = build_report(*sides(spark, fills, transactions))
    assert values(report, "product", "recon_status") == [
        (str(n), case[2]) for n, case in enumerate(cases)
    ]


def test_null_counterparties_never_match(spark):
    report = build_report(
        *sides(spark, [fill(counterparty=None)], [make_transaction(counterparty=None)])
    )
    assert values(report, "recon_status", "bank_refs", "exch_refs", "value_diff") == [
        ("MISSING IN BANK", None, "x1", -10),
        ("MISSING IN EXCHANGE", "T1-1", None, 10),
    ]


def test_fill_refs_are_sorted_by_trade_then_numeric_sequence(spark):
    input_dfs = sides(spark, [fill("T1", 10), fill("T1 A", 1), fill("T1", 2)], [])
    assert values(build_report(*input_dfs), "bank_refs") == [("T1-2, T1-10, T1 A-1",)]
    assert values(
        paginate_refs(build_entries(*input_dfs), page_size=2), "page_no", "refs"
    ) == [(1, "T1-2, T1-10"), (2, "T1 A-1")]


def test_view_reflects_current_table_data_on_each_read(spark, tmp_path):
    write_parquet(tmp_path / "ledger" / "1.parquet", [fill()], schemas.LEDGER_SCHEMA)
    write_parquet(tmp_path / "exchange" / "1.parquet", [], schemas.TRANSACTION_SCHEMA)
    publish_report(
        spark,
        parquet_table(f"{tmp_path}/ledger"),
        parquet_table(f"{tmp_path}/exchange"),
        name="live",
    )
    assert values(spark.sql("SELECT recon_status FROM live")) == [
        ("MISSING IN EXCHANGE",)
    ]
    write_parquet(
        tmp_path / "exchange" / "2.parquet",
        [make_transaction()],
        schemas.TRANSACTION_SCHEMA,
    )
    assert values(spark.sql("SELECT recon_status FROM live")) == [("MATCHED",)]


def test_alert_threshold_is_inclusive_and_missing_side_always_alerts(spark):
    prices = {"below": "299.99", "at": "300", "negative": "100"}
    fills = [
        fill(name, 1, 1, price, product=name)
        for name, price in (prices | {"worthless": "0"}).items()
    ]
    comparison = compare(
        *sides(
            spark,
            fills,
            [make_transaction(name, 1, 200, product=name) for name in prices],
        )
    )
    assert values(critical_alerts(comparison), "product", "amount_diff", "risk") == [
        ("at", 100, "Financial gap"),
        ("negative", -100, "Financial gap"),
        ("worthless", 0, "Overpayment"),
    ]
    assert values(
        critical_alerts(comparison, Rules(alert_threshold="100.01")), "product"
    ) == [("worthless",)]


def test_average_price_is_rounded_only_once(spark):
    # The exact average is 1.00004999995; rounding to six decimal places first would give 1.0001.
    transactions = [
        make_transaction("x1", "1000001", 1),
        make_transaction("x2", "999999", "1.0001"),
    ]
    attribution_df = attribute_value_diff(
        build_entries(*sides(spark, [fill(price=None)], transactions))
    )
    assert values(
        attribution_df,
        "exchange_price",
        "quantity_effect",
        "unvalued_effect",
        "price_effect",
    ) == [(1, -1999995, -5, Decimal("-99.9999"))]


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.filter("counterparty != 'UNPRICED'"),
        lambda df: df.withColumn("bank_value", F.col("bank_value") * 2),
        lambda df: df.withColumn("trade_date", F.add_months("trade_date", 1)),
    ],
    ids=["row lost", "value doubled", "month shifted"],
)
def test_control_totals_fail_on_corrupted_report(trading_day, damage):
    entries = build_entries(*trading_day)
    with pytest.raises(Exception, match="does not tie out"):
        compute_control_totals(entries, damage(compare_entries(entries))).count()


def test_view_aggregates_skewed_key_in_chunks_and_pushes_down_filters(
    spark, tmp_path, capsys
):
    fills = [fill(f"T{i % 3}", i) for i in range(9000)]
    ledger = parquet_table(
        write_parquet(tmp_path / "ledger.parquet", fills, schemas.LEDGER_SCHEMA)
    )
    exchange = parquet_table(
        write_parquet(
            tmp_path / "exchange.parquet",
            [make_transaction()],
            schemas.TRANSACTION_SCHEMA,
        )
    )
    statement = report_sql(ledger, exchange)
    sorted_keys = sorted((row["trade_number"], row["fill_sequence"]) for row in fills)
    assert values(spark.sql(statement), "bank_refs") == [
        (", ".join(f"{trade}-{seq}" for trade, seq in sorted_keys),)
    ]

    ctes = statement[: statement.rindex("SELECT product, ")]
    assert (
        spark.sql(f"{ctes} SELECT max(bank_records) FROM stretches").first()[0]
        < len(fills) / 5
    )
    spark.sql(statement).filter("product = 'OIL'").explain("formatted")
    assert capsys.readouterr().out.count("EqualTo(product,OIL)") == 2
