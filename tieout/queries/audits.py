"""Ledger integrity checks and audit controls for the reconciliation report."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import controls, prices, trades
from tieout.operators.report import compare, compare_entries, build_entries
from tieout.sources.dataset import Dataset


def ledger_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger rows whose derived columns or timestamps are inconsistent with their price, quantity and dates."""
    return controls.find_ledger_inconsistencies(Dataset(spark, data_dir).ledger)


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per side and month. Fails if the report dropped or duplicated any row or amount."""
    entries = build_entries(*Dataset(spark, data_dir).sides)
    return controls.compute_control_totals(entries, compare_entries(entries))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a sample of 25 report rows per month and status that an auditor can reproduce independently."""
    return controls.draw_audit_sample(compare(*Dataset(spark, data_dir).sides))


def trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fills by trade, showing trades with missing fills or multiple counterparties."""
    return trades.summarize_trades(Dataset(spark, data_dir).ledger)


def double_booking_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate bookings under different trade numbers, which the ledger's key cannot prevent."""
    ledger, transactions = Dataset(spark, data_dir).sides
    return trades.find_duplicate_bookings(ledger, compare(ledger, transactions))


def fee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum clearing fees by month, market and counterparty to check the bank's invoice. Matching ignores fees."""
    return trades.summarize_fees(Dataset(spark, data_dir).ledger)


def unpriced_fill_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value unpriced fills, which the report counts as zero, at the last known exchange price."""
    return prices.value_unpriced_fills(*Dataset(spark, data_dir).sides)


def off_market_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fills priced outside the exchange's price range around their trade date, suggesting a data entry error."""
    return prices.off_market_fills(*Dataset(spark, data_dir).sides)
