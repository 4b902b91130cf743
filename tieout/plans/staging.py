"""Materialization of intermediate results in the cluster's shared checkpoint folder, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from tieout.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maximum bytes that one task may hold in memory. Unlike Spark's own threshold, this applies to uncompressed size.
BROADCAST_SETTING = "spark.tieout.broadcastLimitBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Approximate sizes of a field in a Spark row (excluding string contents) and of an integer array element.
FIELD_BYTES = 16
PACKED_ITEM_BYTES = 8

# A small table is repartitioned before writing if it would otherwise produce more files per core than this.
FILES_PER_CORE = 4
_AQE_COALESCE_SETTINGS = ("enabled", "coalescePartitions.enabled")

_application_folders: dict[tuple[str, str | None], TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_folder", default=None
)


class Staged(NamedTuple):
    """A materialized result with its row count, size and any additional aggregates (``figures``)."""

    rows: DataFrame
    row_count: int
    size_bytes: int
    figures: dict[str, Any]

    def fits_in(self, num_tasks: int) -> bool:
        """Return whether the rows fit in memory when split across ``num_tasks`` tasks."""
        return self.size_bytes <= num_tasks * get_broadcast_limit(
            self.rows.sparkSession
        )

    def narrowed(self, rows: DataFrame) -> "Staged":
        """Return a copy wrapping ``rows``, which must be no larger than the original. The size becomes an upper bound."""
        return self._replace(rows=rows)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast limit in uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def get_application_folder(spark: SparkSession) -> TemporaryFolder:
    """Return the application's subfolder of the shared checkpoint folder, which must be set except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    cache_key = (context.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        if not checkpoint_dir and not context.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        _application_folders[cache_key] = TemporaryFolder(
            spark, checkpoint_dir or f"file:{tempfile.gettempdir()}"
        )
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, valid until the application or ``scratch_scope`` ends."""
    folder = _scoped_folder.get() or get_application_folder(spark)
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged within the block on exit, so that a long-running application does not fill the disk."""
    folder = TemporaryFolder(spark, get_application_folder(spark).path)
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, rows_per_row_group: int | None = None) -> DataFrame:
    """Checkpoint ``rows`` as Parquet, giving readers a truncated lineage, column pruning and accurate size statistics.

    A row group cannot be split across tasks, so ``rows_per_row_group`` sets the granularity of read splits.
    """
    options = (
        {"parquet.block.row.count.limit": rows_per_row_group}
        if rows_per_row_group
        else {}
    )
    return write_and_read(rows, new_scratch_path(rows.sparkSession, "stage"), **options)


def materialize_small(rows: DataFrame) -> DataFrame:
    """Materialize a small result, such as keys or counts, without writing one file per shuffle partition."""
    return materialize(_coalesce_small_output(rows))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` like ``materialize_small``, then delete the intermediate data it staged."""
    path = new_scratch_path(spark, "result")
    with scratch_scope(spark):
        return write_and_read(_coalesce_small_output(build()), path)


def write_and_read(
    rows: DataFrame, path: str, compression: str | None = None, **options: int
) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and read them back."""
    rows.write.options(**options).parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def measure(rows: DataFrame, **figures: str) -> Staged:
    """Materialize ``rows`` and run ``collect_stats`` on the result."""
    return collect_stats(materialize_small(rows), **figures)


def collect_stats(rows: DataFrame, **figures: str) -> Staged:
    """Collect the row count, uncompressed size and SQL aggregates ``figures`` of materialized ``rows``."""
    row_size_sql = " + ".join(
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    # An Observation would save this scan, but it waits for a listener event, which a busy cluster may drop.
    [(row_count, size, *agg_values)] = rows.selectExpr(
        "count(*)", f"sum({row_size_sql})", *figures.values()
    ).collect()
    return Staged(rows, row_count, size or 0, dict(zip(figures, agg_values)))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results. Waits for all, even if one fails."""
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on an expensive computed column while preventing predicate pushdown.

    Catalyst would push an ordinary filter below the projection and re-evaluate the projection's expressions for each
    reference in the condition. A generator that yields zero or one row is not pushed down.
    """
    return rows.withColumn(
        "_kept", F.explode(F.when(condition, F.expr("array(true)")))
    ).drop("_kept")


def _coalesce_small_output(rows: DataFrame) -> DataFrame:
    """Repartition to avoid many small files when AQE partition coalescing is disabled."""
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    aqe_coalesces = all(
        spark.conf.get(f"spark.sql.adaptive.{name}") == "true"
        for name in _AQE_COALESCE_SETTINGS
    )
    too_many_files = (
        not aqe_coalesces
        and int(spark.conf.get("spark.sql.shuffle.partitions")) > FILES_PER_CORE * cores
    )
    return rows.repartition(cores) if too_many_files else rows


def _byte_size_sql(column: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            _byte_size_sql(f"{column}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        is_packed = isinstance(data_type.elementType, IntegralType)
        item_bytes = (
            PACKED_ITEM_BYTES
            if is_packed
            else _byte_size_sql("item", data_type.elementType)
        )
        return f"{FIELD_BYTES}L + coalesce(aggregate({column}, 0L, (bytes, item) -> bytes + {item_bytes}), 0)"
    if isinstance(data_type, MapType):
        return f"{FIELD_BYTES}L * coalesce(octet_length(to_json({column})), 1)"
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{FIELD_BYTES}L + coalesce(octet_length({column}), 0)"
    return f"{FIELD_BYTES}L"
