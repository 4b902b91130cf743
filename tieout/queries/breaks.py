"""Worklists and trend reports for break resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.jobs.export import export_breaks
from tieout.operators import breaks, cases, estimates, trends
from tieout.operators.report import compare, compare_entries, build_entries
from tieout.plans.staging import new_scratch_path
from tieout.sources.break_files import read_break_files
from tieout.sources.dataset import Dataset


def break_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the underlying fills and transactions of every break."""
    return breaks.build_drilldown(build_entries(*Dataset(spark, data_dir).sides))


def top_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ten largest breaks as a worklist for its desk."""
    return breaks.get_top_breaks(compare(*Dataset(spark, data_dir).sides))


def break_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each counterparty's breaks by age as of the latest trade date, so that the oldest can be escalated."""
    entries = build_entries(*Dataset(spark, data_dir).sides)
    return breaks.build_aging_report(
        compare_entries(entries), entries.select(F.max("trade_date")).scalar()
    )


def counterparty_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank counterparties by discrepancy amount, with their match rate, alerts and risk on each side."""
    return breaks.counterparty_scorecard(compare(*Dataset(spark, data_dir).sides))


def value_gap_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each mismatch's value difference to quantity, unvalued fills and price."""
    return breaks.attribute_value_diff(build_entries(*Dataset(spark, data_dir).sides))


def daily_break_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily breaks per product, with a rolling seven-day rate that shows when matching degrades."""
    return trends.compute_daily_trend(compare(*Dataset(spark, data_dir).sides))


def break_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and counterparties with breaks on consecutive trading days, suggesting a systematic issue."""
    return trends.find_break_streaks(compare(*Dataset(spark, data_dir).sides))


def position_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both sides' running net positions to distinguish persistent differences from those that reverse."""
    return trends.compute_position_drift(compare(*Dataset(spark, data_dir).sides))


def break_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group related breaks into cases, so that each root cause is handled by one analyst."""
    ledger, transactions = Dataset(spark, data_dir).sides
    return cases.break_cases(compare(ledger, transactions), ledger)


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate break size quantiles per product and status, to help tune alert thresholds."""
    return estimates.estimate_break_quantiles(compare(*Dataset(spark, data_dir).sides))


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of trades, counterparties and trades affected by breaks, per product."""
    ledger, transactions = Dataset(spark, data_dir).sides
    return estimates.estimate_distinct_trades(ledger, compare(ledger, transactions))


def break_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all breaks in the bank's CSV dialect and read the records back."""
    export_dir = new_scratch_path(spark, "export")
    export_breaks(compare(*Dataset(spark, data_dir).sides), export_dir)
    return read_break_files(spark, export_dir)
