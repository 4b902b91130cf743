"""Queries that replay recorded feeds through the streams, restarting after each chunk, and return the stored output."""

from pyspark.sql import DataFrame, SparkSession

from tieout.sources.archive import restore_fill_files
from tieout.sources.dataset import Dataset
from tieout.sources.store import Store
from tieout.sources.tables import ALERT_CHANGES, HOURLY_TOTALS, LEDGER, TRANSACTIONS
from tieout.streaming.alert_changes import close_days, start_alert_changes
from tieout.streaming.live_report import read_live_report, start_live_report
from tieout.streaming.loads import (
    start_exchange_load,
    start_file_ingest,
    start_fill_ingest,
)
from tieout.streaming.monitors import (
    read_episodes,
    start_hourly_totals,
    start_unpriced_watch,
)
from tieout.streaming.replay import RecordedFeed, replay


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest the bank's CSV files as they arrive and return the ledger."""
    dataset = Dataset(spark, data_dir)
    location = dataset.new_store(LEDGER)
    file_feed = RecordedFeed(dataset.file_archive, "file_id", restore_fill_files)
    replay(lambda input_path: start_file_ingest(spark, input_path, location), file_feed)
    return Store(spark, location).read(LEDGER)


def stream_fill_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the fill stream and return the ledger."""
    dataset = Dataset(spark, data_dir)
    location = dataset.new_store(LEDGER)
    replay(
        lambda input_path: start_fill_ingest(spark, input_path, location),
        RecordedFeed(dataset.fill_feed, "arrival_no"),
    )
    return Store(spark, location).read(LEDGER)


def stream_exchange_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that the message stream appended, each exactly once, with their source message numbers."""
    dataset = Dataset(spark, data_dir)
    location = dataset.new_store(TRANSACTIONS)
    replay(
        lambda input_path: start_exchange_load(spark, input_path, location),
        RecordedFeed(dataset.message_feed, "message_no"),
    )
    return (
        Store(spark, location)
        .read(TRANSACTIONS, bookkeeping=True)
        .filter("message_no IS NOT NULL")
    )


def stream_recon_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report, updated incrementally from streamed fills, corrections and messages."""
    dataset = Dataset(spark, data_dir)
    location = dataset.new_store(LEDGER, TRANSACTIONS)
    replay(
        lambda fills_path, messages_path: start_live_report(
            spark, fills_path, messages_path, location
        ),
        RecordedFeed(dataset.fill_feed, "arrival_no"),
        RecordedFeed(dataset.message_feed, "message_no"),
    )
    return read_live_report(Store(spark, location))


def stream_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the newly raised or cleared alerts for each received date."""
    dataset = Dataset(spark, data_dir)
    location = dataset.new_store(LEDGER, TRANSACTIONS)
    replay(
        lambda fills_path, messages_path: start_alert_changes(
            spark, fills_path, messages_path, location
        ),
        RecordedFeed(dataset.fill_feed, "received_at"),
        RecordedFeed(dataset.message_feed, "received_at"),
    )
    close_days(spark, location)
    return Store(spark, location).read(ALERT_CHANGES)


def stream_incomplete_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every interval during which a fill was unpriced, whether open or closed."""
    dataset = Dataset(spark, data_dir)
    location = dataset.new_store()
    replay(
        lambda input_path: start_unpriced_watch(spark, input_path, location),
        RecordedFeed(dataset.fill_feed, "arrival_no"),
    )
    return read_episodes(Store(spark, location))


def stream_exchange_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the exchange feed's volume, value, price range and late messages by product and trading hour."""
    dataset = Dataset(spark, data_dir)
    location = dataset.new_store()
    replay(
        lambda input_path: start_hourly_totals(spark, input_path, location),
        RecordedFeed(dataset.message_feed, "message_no"),
    )
    return Store(spark, location).read(HOURLY_TOTALS)
