"""Making small data behave like large data."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from tieout.plans import groups, staging


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change a setting of the session for the length of a block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def disable_partition_coalescing(spark: SparkSession) -> AbstractContextManager:
    """Keep Spark from merging small partitions."""
    return setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false")


@contextmanager
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Broadcast no lookup, and let modest groups count as hot."""
    with (
        disable_partition_coalescing(spark),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, staging.BROADCAST_SETTING, "-1"),
        patch.multiple(groups, PROBE_RATE=1.0, HOT_HITS=1),
    ):
        yield
