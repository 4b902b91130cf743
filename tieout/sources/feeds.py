"""Readers for the fill and exchange message feeds, stored as Parquet with unparsed string fields."""

from pyspark.sql import DataFrame, SparkSession

from tieout.filesystem import FileSystem
from tieout.schemas import FILL_FEED_SCHEMA, MESSAGE_FEED_SCHEMA, to_ddl

# Roughly ten thousand fills, the minimum input size that justifies a separate task.
MIN_TASK_BYTES = 128 * 2**10


def read_fill_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the fills at ``path``. Fails if the path is missing.

    Parsing fills costs far more than shuffling them, so an input too small for Spark to split across most of its
    cores is repartitioned first. A large input keeps its original partitioning.
    """
    feed = spark.read.schema(to_ddl(FILL_FEED_SCHEMA)).parquet(path)
    num_partitions = feed.rdd.getNumPartitions()
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * num_partitions > parallelism:
        return feed
    target_partitions = min(
        parallelism, FileSystem(spark, path).size(path) // MIN_TASK_BYTES
    )
    return (
        feed.repartition(target_partitions, "arrival_no")
        if target_partitions > num_partitions
        else feed
    )


def read_message_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the exchange messages at ``path``. Fails if the path is missing."""
    return spark.read.schema(to_ddl(MESSAGE_FEED_SCHEMA)).parquet(path)
