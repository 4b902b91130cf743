"""Helpers for committing each micro-batch of a stream to a store exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tieout.plans.staging import scratch_scope
from tieout.rules import BANK, EXCHANGE
from tieout.schemas import FILL_FEED_SCHEMA, MESSAGE_FEED_SCHEMA, Schema, to_ddl
from tieout.sources.store import Store


@dataclass(frozen=True)
class MicroBatchConfig:
    """Trigger and batch size settings for a streaming query.

    Attributes:
        interval: The trigger interval, such as ``"5 minutes"``. If None, the query processes all available
            files and stops.
        max_piece_bytes: The maximum input size per micro-batch. A batch always includes at least one file.
    """

    interval: str | None = None
    max_piece_bytes: int = 64 * 2**30

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that reads new files, oldest first, with the configured batch size limit."""
        # By default Spark would silently skip a file that is a week older than the newest it has seen.
        return spark.readStream.options(
            maxBytesPerTrigger=self.max_piece_bytes, maxFileAge="36500d"
        )


DEFAULT_MICRO_BATCH_CONFIG = MicroBatchConfig()


def stream_feed(
    spark: SparkSession, path: str, schema: Schema, config: MicroBatchConfig
) -> DataFrame:
    """Read the Parquet files arriving in the directory ``path`` as a stream with an explicit schema."""
    return config.reader(spark).schema(to_ddl(schema)).parquet(path)


def stream_both_feeds(
    spark: SparkSession, fills_path: str, messages_path: str, config: MicroBatchConfig
) -> DataFrame:
    """Union both feeds into one stream, tagged with a ``side`` column, so that the store has a single writer."""
    fills = stream_feed(spark, fills_path, FILL_FEED_SCHEMA, config).withColumn(
        "side", F.lit(BANK)
    )
    messages = stream_feed(
        spark, messages_path, MESSAGE_FEED_SCHEMA, config
    ).withColumn("side", F.lit(EXCHANGE))
    return fills.unionByName(messages, allowMissingColumns=True)


def split_feeds(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch from ``stream_both_feeds`` into fills and messages."""
    side = F.col("side")
    return batch_df.filter(side == BANK).select(*FILL_FEED_SCHEMA), batch_df.filter(
        side == EXCHANGE
    ).select(*MESSAGE_FEED_SCHEMA)


def start_micro_batch_query(
    stream: DataFrame,
    store_path: str,
    name: str,
    prepare_batch: Callable[[Store, DataFrame], object],
    config: MicroBatchConfig,
) -> StreamingQuery:
    """Start a query that writes each micro-batch to the store with ``prepare_batch`` and commits it with its batch ID.

    If the query stops between the store commit and Spark's own checkpoint, Spark replays the batch; the stored
    batch ID shows that it is already committed. The checkpoint is kept inside the store, since neither is valid
    without the other.
    """
    spark = stream.sparkSession
    batch_id_key = f"{name}_piece"

    def commit_batch_if_new(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(spark, store_path)
        if batch_id > store.notes.get(batch_id_key, -1):
            with scratch_scope(spark):
                prepare_batch(store, batch_df)
            store.commit(notes={batch_id_key: batch_id})

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    checkpoint_path = f"{store_path.rstrip('/')}/streams/{name}"
    return (
        stream.writeStream.foreachBatch(commit_batch_if_new)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_path)
    )
