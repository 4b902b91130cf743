"""Streaming ingestion into the ledger and exchange tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tieout.jobs.feeds import prepare_messages
from tieout.jobs.fill_files import build_file_load_writes
from tieout.operators.fills import accepted, validate_fills, check_records, rejected
from tieout.operators.ledger import upsert_out_of_order
from tieout.operators.messages import validate_messages
from tieout.plans.joins import collect_key_stats
from tieout.plans.staging import materialize
from tieout.schemas import FILL_FEED_SCHEMA, MESSAGE_FEED_SCHEMA
from tieout.sources.fill_files import FillFiles, parsing_settings, scan_lines
from tieout.sources.store import Store
from tieout.sources.tables import LEDGER, REJECTED_FILLS
from tieout.streaming.pieces import (
    DEFAULT_MICRO_BATCH_CONFIG,
    MicroBatchConfig,
    start_micro_batch_query,
    stream_feed,
)

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 2


def start_fill_ingest(
    spark: SparkSession,
    path: str,
    location: str,
    batch_config: MicroBatchConfig = DEFAULT_MICRO_BATCH_CONFIG,
) -> StreamingQuery:
    """Upsert the fills that arrive at ``path`` into the store's ledger, and quarantine the invalid ones.

    Versions of a fill are ordered by ``arrival_no``, so files may arrive out of order or be redelivered.
    """
    return start_micro_batch_query(
        stream_feed(spark, path, FILL_FEED_SCHEMA, batch_config),
        location,
        "fills",
        prepare_arrivals,
        batch_config,
    )


def start_exchange_load(
    spark: SparkSession,
    path: str,
    location: str,
    batch_config: MicroBatchConfig = DEFAULT_MICRO_BATCH_CONFIG,
) -> StreamingQuery:
    """Append the messages arriving at ``path`` in send order to the exchange table, deduplicated by ID."""
    messages = stream_feed(spark, path, MESSAGE_FEED_SCHEMA, batch_config)
    return start_micro_batch_query(
        messages, location, "messages", prepare_raw_messages, batch_config
    )


def start_file_ingest(
    spark: SparkSession,
    path: str,
    location: str,
    batch_config: MicroBatchConfig = DEFAULT_MICRO_BATCH_CONFIG,
) -> StreamingQuery:
    """Ingest each CSV file that arrives under ``path`` once, with the same semantics as ``ingest_fill_files``.

    Spark would launch one task per file in a micro-batch just to get its size, so this caps the session's file
    listing parallelism at a few tasks per core, unless it is already configured.
    """
    if not spark.conf.get(LISTING_TASKS_SETTING, None):
        spark.conf.set(
            LISTING_TASKS_SETTING,
            LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        )

    def prepare_batch(store: Store, lines_df: DataFrame) -> None:
        # A micro-batch has its own session, but its scan uses the config of the session that started the stream.
        with parsing_settings(spark):
            validated_df = FillFiles(lines_df).records(check_records)
        store.prepare(
            *build_file_load_writes(store, validated_df, accepted(validated_df))
        )

    return start_micro_batch_query(
        scan_lines(batch_config.reader(spark), path),
        location,
        "files",
        prepare_batch,
        batch_config,
    )


def prepare_arrivals(store: Store, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prepare the upsert of a micro-batch of fills, and return the replaced and newly written ledger rows."""
    validated_df = materialize(validate_fills(feed))
    fills = accepted(validated_df)
    key_stats = collect_key_stats(fills, LEDGER.key)
    replaced_df = materialize(store.look_up(LEDGER, key_stats))
    merged_df = upsert_out_of_order(
        replaced_df, fills, staged=True, fill_count=key_stats.row_count
    )
    written_df, _ = store.prepare(
        LEDGER.upsert(merged_df), REJECTED_FILLS.upsert(rejected(validated_df))
    )
    return replaced_df, written_df


def prepare_raw_messages(store: Store, feed: DataFrame) -> DataFrame:
    """Validate a micro-batch of exchange messages, prepare it for the next commit, and return the new transactions."""
    return prepare_messages(store, materialize(validate_messages(feed)))
