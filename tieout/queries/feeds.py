"""Data quality audits of the incoming feeds."""

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.feeds import record_fill_history
from tieout.operators import feed_monitors, resends
from tieout.operators.fills import accepted, validate_fills
from tieout.operators.messages import validate_messages
from tieout.sources.dataset import Dataset
from tieout.sources.store import Store
from tieout.sources.tables import FILL_HISTORY, LEDGER


def batch_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, rejected, inserted, corrected or resent unchanged in each batch of fills."""
    dataset = Dataset(spark, data_dir)
    return resends.compute_batch_stats(
        dataset.ledger, validate_fills(dataset.fill_feed)
    )


def fill_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of each fill's price and quantity, which the upsert overwrites."""
    dataset = Dataset(spark, data_dir)
    location = dataset.new_store(LEDGER)
    record_fill_history(dataset.fill_feed, location)
    return Store(spark, location).read(FILL_HISTORY)


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resent fills that change a field the upsert never updates, and so need manual correction."""
    dataset = Dataset(spark, data_dir)
    return resends.ignored_corrections(
        dataset.ledger, accepted(validate_fills(dataset.fill_feed))
    )


def exchange_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exchange IDs that were resent with conflicting values, which the load drops silently."""
    dataset = Dataset(spark, data_dir)
    return resends.find_id_conflicts(
        dataset.transactions, accepted(validate_messages(dataset.message_feed))
    )


def fill_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of each field in the bank's feed by month."""
    return feed_monitors.profile_fields(Dataset(spark, data_dir).fill_feed)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each side's lag in days from trade date to first arrival, to decide when a daily report is final."""
    dataset = Dataset(spark, data_dir)
    fills = accepted(validate_fills(dataset.fill_feed))
    messages = accepted(validate_messages(dataset.message_feed))
    return feed_monitors.count_late_arrivals(*dataset.sides, fills, messages)
