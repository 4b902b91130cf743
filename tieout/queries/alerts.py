"""Queries for alerts, run summaries and the email digest."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions import text
from tieout.functions.trades import is_break
from tieout.jobs.reconcile import reconcile, store_digest
from tieout.operators import alerts, digest, variants
from tieout.operators.report import (
    build_report,
    compare,
    build_entries,
    build_alert_report,
)
from tieout.schemas import MATCH_KEY
from tieout.sources.database import get_session_database
from tieout.sources.dataset import Dataset
from tieout.sources.store import Store
from tieout.sources.tables import ALERTS, LEDGER, TRANSACTIONS

# Timestamp shown in digests. It is fixed to keep query results deterministic.
RUN_TIME = datetime(2025, 12, 1, 8, 0)


def reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full reconciliation, write the report, alerts and digest, and return the run summary."""
    dataset = Dataset(spark, data_dir)
    return reconcile(
        spark,
        dataset.path(LEDGER.name),
        dataset.path(TRANSACTIONS.name),
        dataset.new_store(),
        run_time=RUN_TIME,
    )


def database_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile copies of both sides in the session's database and return the stored alerts with their text."""
    dataset = Dataset(spark, data_dir)
    database = get_session_database(spark)
    location = dataset.new_store()
    with (
        database.temporary_copy(dataset.ledger, LEDGER) as ledger,
        database.temporary_copy(dataset.transactions, TRANSACTIONS) as exchange,
    ):
        reconcile(
            spark, ledger, exchange, location, database=database, run_time=RUN_TIME
        )
    return Store(spark, location).read(ALERTS)


def alert_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full report with its columns renamed to the alert column names."""
    return alerts.rename_to_alert_columns(build_report(*Dataset(spark, data_dir).sides))


def critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows that raise a critical alert, each with its business risk."""
    return alerts.critical_alerts(
        build_alert_report(build_entries(*Dataset(spark, data_dir).sides))
    )


def risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every break with its business risk, including breaks below the alert threshold."""
    breaks = compare(*Dataset(spark, data_dir).sides).filter(is_break())
    return breaks.select(
        *MATCH_KEY, "recon_status", "value_diff", alerts.risk().alias("risk")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alert volume at five thresholds with the breaks and amounts that each would suppress."""
    return variants.threshold_sweep(compare(*Dataset(spark, data_dir).sides))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's seven summary metrics without persisting anything."""
    return alerts.summarize_report(compare(*Dataset(spark, data_dir).sides))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count report rows in total and by status: matched, mismatched and missing on each side."""
    return run_summary(spark, data_dir).drop(
        "critical_alerts", "total_discrepancy_amount"
    )


def gross_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the absolute value differences between the two sides, so that opposite signs do not net out."""
    return run_summary(spark, data_dir).select("total_discrepancy_amount")


def summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the run summary into one labelled row per metric."""
    return alerts.summary_rows(run_summary(spark, data_dir))


def summary_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the run by product and month, with subtotals for each and a grand total."""
    return alerts.summary_subtotals(compare(*Dataset(spark, data_dir).sides))


def money_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the three amounts of every report row as they appear in alerts."""
    amounts = (
        text.money_text(name).alias(f"{name}_text")
        for name in ("bank_value", "exchange_value", "value_diff")
    )
    return compare(*Dataset(spark, data_dir).sides).select(
        *MATCH_KEY, "recon_status", *amounts
    )


def alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every critical alert for the log, the plain-text email and the HTML email."""
    return digest.alert_lines(
        alerts.critical_alerts(compare(*Dataset(spark, data_dir).sides))
    )


def digest_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the digest's subject line, or no rows if there are no alerts."""
    subject = digest.subject(
        F.col("critical_alerts"), F.col("total_discrepancy_amount")
    )
    return (
        run_summary(spark, data_dir)
        .filter("critical_alerts > 0")
        .select(subject.alias("subject"))
    )


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the digest's pages without persisting them."""
    comparison = compare(*Dataset(spark, data_dir).sides)
    return digest.digest(
        alerts.critical_alerts(comparison),
        alerts.summarize_report(comparison),
        RUN_TIME,
    )


def alert_digest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the alert email (subject, text body and HTML body) in pages of 500 alerts."""
    dataset = Dataset(spark, data_dir)
    return store_digest(compare(*dataset.sides), dataset.new_store(), RUN_TIME)
