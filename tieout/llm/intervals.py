"""Merge overlapping word spans within a document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_overlaps(
    spans: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge each group of overlapping or adjacent spans into one row, computing any extra ``aggregates`` over it.

    Spans are half-open intervals ``[first_word, end_word)``. ``keys`` must identify a single document, so that the
    work per task is bounded by document length.
    """
    window_spec = Window.partitionBy(*keys).orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("first_word") > prev_max_end)
        .withColumn("chain", F.count_if("opens").over(window_spec))
        .groupBy(*keys, "chain")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("end_word").alias("end_word"),
            *aggregates
        )
        .drop("chain")
    )
