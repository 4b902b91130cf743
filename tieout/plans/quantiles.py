"""Exact quantiles of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.plans.groups import Groups, sum_of
from tieout.plans.joins import lookup_join
from tieout.plans.staging import materialize


def compute_weighted_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, weight: str = "1", **shares: float
) -> DataFrame:
    """Per group with a ``value``, its ``total_weight`` and the named quantiles, interpolated as by ``percentile``.

    That aggregate holds all distinct values of a group in memory. Here a running count, sliced for hot groups, finds
    the values at the two nearest ranks. Unlike a sketch's, the outcome does not depend on the partitioning.
    """
    weighed = rows.selectExpr(
        *keys, f"DOUBLE({value}) AS value", f"{weight} AS weight"
    ).filter("value IS NOT NULL")
    counted = materialize(
        weighed.groupBy(*keys, "value").agg(F.sum("weight").alias("weight"))
    )
    running = Groups.of(counted, keys).with_preceding(
        counted, ["value"], weight_below=sum_of("weight")
    )
    totals = counted.groupBy(*keys).agg(F.sum("weight").alias("total_weight"))

    def quantile(share: float) -> Column:
        rank = share * (F.col("total_weight") - 1)
        reached = F.col("weight_below") + F.col("weight")
        low, high = (
            F.min(F.when(reached > nearest(rank), F.col("value")))
            for nearest in (F.floor, F.ceil)
        )
        return low + (high - low) * (rank - F.floor(rank))

    named = (quantile(share).alias(name) for name, share in shares.items())
    return lookup_join(running, totals, keys).groupBy(*keys, "total_weight").agg(*named)
