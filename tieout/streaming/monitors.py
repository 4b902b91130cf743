"""Streaming monitors that each process a single feed without modifying the bank or exchange side."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tieout.operators.feed_monitors import update_hourly_totals, find_unpriced_intervals
from tieout.operators.fills import accepted, validate_fills
from tieout.operators.messages import validate_messages, get_new_transactions
from tieout.plans.joins import within_key_bounds
from tieout.plans.staging import materialize
from tieout.schemas import FILL_FEED_SCHEMA, FILL_KEY, MESSAGE_FEED_SCHEMA
from tieout.sources.store import Store
from tieout.sources.tables import (
    CLOSED_EPISODES,
    HOURLY_TOTALS,
    OPEN_EPISODES,
    SEEN_IDS,
)
from tieout.streaming.pieces import (
    DEFAULT_MICRO_BATCH_CONFIG,
    MicroBatchConfig,
    start_micro_batch_query,
    stream_feed,
)


def start_unpriced_watch(
    spark: SparkSession,
    path: str,
    store_path: str,
    config: MicroBatchConfig = DEFAULT_MICRO_BATCH_CONFIG,
) -> StreamingQuery:
    """Start a query that tracks unpriced episodes: the intervals during which a fill has no price.

    Fills must arrive at ``path`` in order. Only open episodes are kept as state between micro-batches;
    closed episodes are appended and never read again by the query.
    """

    def prepare_batch(store: Store, batch_df: DataFrame) -> None:
        fills = materialize(
            accepted(validate_fills(batch_df)).select(
                *FILL_KEY, "arrival_no", "received_at", "price"
            )
        )
        episodes = materialize(
            find_unpriced_intervals(fills, store.read(OPEN_EPISODES))
        )
        store.prepare(
            OPEN_EPISODES.replace(episodes.filter("closed_at IS NULL")),
            CLOSED_EPISODES.append(episodes.filter("closed_at IS NOT NULL")),
        )

    return start_micro_batch_query(
        stream_feed(spark, path, FILL_FEED_SCHEMA, config),
        store_path,
        "unpriced_watch",
        prepare_batch,
        config,
    )


def read_episodes(store: Store) -> DataFrame:
    """Return all unpriced episodes, both closed and open."""
    return store.read(CLOSED_EPISODES).union(store.read(OPEN_EPISODES))


def start_hourly_totals(
    spark: SparkSession,
    path: str,
    store_path: str,
    config: MicroBatchConfig = DEFAULT_MICRO_BATCH_CONFIG,
) -> StreamingQuery:
    """Start a query that updates ``hourly_totals`` from messages arriving in order at ``path``, deduplicated by ID."""

    def prepare_batch(store: Store, batch_df: DataFrame) -> None:
        messages = materialize(
            accepted(validate_messages(batch_df)).select(*MESSAGE_FEED_SCHEMA)
        )
        seen_ids = store.read(SEEN_IDS).filter(
            within_key_bounds(messages, SEEN_IDS.key)
        )
        new_transactions = materialize(get_new_transactions(seen_ids, messages))
        store.prepare(
            SEEN_IDS.append(new_transactions),
            HOURLY_TOTALS.upsert(
                update_hourly_totals(store.read(HOURLY_TOTALS), new_transactions)
            ),
        )

    return start_micro_batch_query(
        stream_feed(spark, path, MESSAGE_FEED_SCHEMA, config),
        store_path,
        "hourly_totals",
        prepare_batch,
        config,
    )
