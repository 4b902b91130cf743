"""Queries for the reconciliation report, its intermediate steps and its variants."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.reconcile import load_and_reconcile, reconcile_database
from tieout.jobs.refresh import refresh_report
from tieout.jobs.views import REPORT_VIEW, parquet_table, publish_report
from tieout.operators import report, timeline, variants
from tieout.operators.fills import accepted, validate_fills
from tieout.operators.messages import validate_messages
from tieout.plans.staging import materialize, run_concurrently
from tieout.queries.alerts import RUN_TIME
from tieout.queries.loads import restore_archived_files
from tieout.rules import BANK_ZONE, Rules
from tieout.schemas import MATCH_KEY, REPORT_METRICS_SCHEMA
from tieout.sources.database import get_session_database
from tieout.sources.dataset import Dataset
from tieout.sources.store import Store
from tieout.sources.tables import LEDGER, REPORT, TRANSACTIONS

MONTH_STARTS = tuple(date(2025, month, 1) for month in range(1, 13))


def recon_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report of differences between the bank and the exchange, and publish the ``recon_report`` view."""
    dataset = Dataset(spark, data_dir)
    _publish(dataset)
    return report.build_report(*dataset.sides)


def report_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report's SQL view and read the report through it."""
    _publish(Dataset(spark, data_dir))
    return spark.table(REPORT_VIEW)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of both stored tables in the common schema used by the report."""
    return report.build_entries(*Dataset(spark, data_dir).sides).drop("lone_side")


def bank_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ledger by match key, with references to the source fills."""
    return report.aggregate_bank_totals(Dataset(spark, data_dir).ledger)


def exchange_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exchange transactions by match key, with the source transaction IDs."""
    return report.aggregate_exchange_totals(Dataset(spark, data_dir).transactions)


def source_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source row references for each match key and side, in pages of 1,000."""
    return report.paginate_refs(report.build_entries(*Dataset(spark, data_dir).sides))


def match_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of both sides' totals, with null amounts and no records for a missing side."""
    return report.aggregate_totals(
        report.with_total_columns(report.build_entries(*Dataset(spark, data_dir).sides))
    ).drop("lone_side")


def report_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both sides' totals per match key and their differences (bank minus exchange)."""
    return report.compare(*Dataset(spark, data_dir).sides).select(
        *MATCH_KEY, *REPORT_METRICS_SCHEMA
    )


def report_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each match key, with the counts and differences that determine it."""
    comparison = report.compare(*Dataset(spark, data_dir).sides)
    status_input_columns = (
        "bank_records",
        "exchange_records",
        "quantity_diff",
        "value_diff",
    )
    return comparison.select(*MATCH_KEY, *status_input_columns, "recon_status")


def local_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with Sydney trade dates on both sides, removing breaks caused only by the exchange's UTC dates."""
    return report.build_report(
        *Dataset(spark, data_dir).sides, Rules(exchange_zone=BANK_ZONE)
    )


def normalized_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report on normalized names, so case and whitespace differences no longer split groups."""
    return variants.build_normalized_report(
        report.build_entries(*Dataset(spark, data_dir).sides)
    )


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report by month for the monthly statement."""
    return variants.build_monthly_report(
        report.compare(*Dataset(spark, data_dir).sides)
    )


def remedy_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the breaks that would be resolved by normalizing names, then matching by Sydney date, then by month."""
    return variants.build_remediation_waterfall(
        report.build_entries(*Dataset(spark, data_dir).sides)
    )


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how sixteen tolerance pairs would change the statuses, and the value difference each would accept."""
    return variants.tolerance_sweep(report.compare(*Dataset(spark, data_dir).sides))


def report_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report statuses as of the start of each month of 2025, excluding later fills and corrections."""
    dataset = Dataset(spark, data_dir)
    return timeline.get_statuses_as_of(
        *dataset.sides, *_materialize_valid_feeds(dataset), MONTH_STARTS
    )


def alert_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert with the dates the feeds raised and cleared it, to measure break resolution time."""
    dataset = Dataset(spark, data_dir)
    return timeline.compute_alert_lifetimes(
        timeline.replay_timeline(*dataset.sides, *_materialize_valid_feeds(dataset))
    )


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored report's rows and alerts that change when both feeds are loaded."""
    dataset = Dataset(spark, data_dir)
    return refresh_report(
        dataset.fill_feed, dataset.message_feed, dataset.new_store(LEDGER, TRANSACTIONS)
    )


def load_and_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job (load messages, files and fills, reconcile, raise alerts) and return the stored report."""
    dataset = Dataset(spark, data_dir)
    location = dataset.new_store(LEDGER, TRANSACTIONS)
    load_and_reconcile(
        spark,
        location,
        messages_path=dataset.path("exchange_feed"),
        files_path=restore_archived_files(dataset),
        fills_path=dataset.path("bank_fills"),
        run_time=RUN_TIME,
    )
    return Store(spark, location).read(REPORT)


def database_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy both sides to the session's database, reconcile the copies and return the totals by status."""
    dataset = Dataset(spark, data_dir)
    database = get_session_database(spark)
    with (
        database.temporary_copy(dataset.ledger, LEDGER) as ledger_table,
        database.temporary_copy(dataset.transactions, TRANSACTIONS) as exchange_table,
    ):
        return materialize(
            reconcile_database(
                spark,
                database,
                ledger_table=ledger_table,
                exchange_table=exchange_table,
            )
        )


def _materialize_valid_feeds(dataset: Dataset) -> list[DataFrame]:
    return run_concurrently(
        dataset.spark,
        lambda: materialize(accepted(validate_fills(dataset.fill_feed))),
        lambda: materialize(accepted(validate_messages(dataset.message_feed))),
    )


def _publish(dataset: Dataset) -> None:
    publish_report(
        dataset.spark,
        parquet_table(dataset.path(LEDGER.name)),
        parquet_table(dataset.path(TRANSACTIONS.name)),
    )
