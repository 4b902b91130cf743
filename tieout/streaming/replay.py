"""Replay recorded feeds through a streaming query to backfill its tables or to test it."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tieout.plans.staging import new_scratch_path, run_concurrently

DEFAULT_NUM_BATCHES = 3

# A batch comes from only a few of the feed's files. Small row groups let all cores read them in parallel.
ROW_GROUP_ROWS = 50_000


def append_parquet(rows: DataFrame, path: str) -> None:
    """Append feed rows to ``path`` as Parquet files."""
    rows.write.mode("append").option(
        "parquet.block.row.count.limit", ROW_GROUP_ROWS
    ).parquet(path)


class RecordedFeed(NamedTuple):
    """A feed's ``rows``, their ordering column, and the function that writes them to a directory."""

    rows: DataFrame
    order: str
    deliver: Callable[[DataFrame, str], None] = append_parquet


def replay(
    start_query: Callable[..., StreamingQuery],
    *feeds: RecordedFeed,
    pieces: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Write the feeds to input directories in consecutive batches, running ``start_query`` on them after each batch.

    The query is stopped while a batch is written, so it sees all of the batch's files at once and in order.
    Every run after the first resumes from the store.
    """
    spark = feeds[0].rows.sparkSession
    input_dirs = [new_scratch_path(spark, "inbox") for _ in feeds]
    batches_by_feed = run_concurrently(
        spark, *(partial(cut, feed.rows, feed.order, pieces) for feed in feeds)
    )
    for batch_dfs in zip(*batches_by_feed):
        write_tasks = (
            partial(feed.deliver, batch_df, input_dir)
            for feed, batch_df, input_dir in zip(feeds, batch_dfs, input_dirs)
        )
        run_concurrently(spark, *write_tasks)
        start_query(*input_dirs).awaitTermination()


def cut(rows: DataFrame, order_col: str, pieces: int) -> list[DataFrame]:
    """Split ``rows`` into consecutive ranges of ``order_col`` with roughly equal row counts."""
    percentiles = [i / pieces for i in range(1, pieces + 1)]
    # Collect the bounds as strings so that time zone conversion cannot shift them.
    upper_bounds = (
        rows.select(
            F.percentile_approx(order_col, percentiles).cast("array<string>")
        ).first()[0]
        or [None] * pieces
    )
    order_type = rows.schema[order_col].dataType
    bound_conditions = [
        F.lit(False),
        *(
            F.col(order_col) <= F.lit(bound).cast(order_type)
            for bound in upper_bounds[:-1]
        ),
        F.lit(True),
    ]
    return [
        rows.filter(~previous & current)
        for previous, current in pairwise(bound_conditions)
    ]
