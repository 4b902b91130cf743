"""Helpers for running Python functions on executors over size-bounded Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib.resources import files
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.plans.staging import get_application_folder

# Intermediate arrays use tens of times the chunk size. Each row adds ROW_BYTES to account for its per-row arrays.
CHUNK_BYTES = 2 * 2**20
ROW_BYTES = 1024

# By default Spark sends batches of up to 64 MB and holds several off-heap buffers of that size per task.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

Columns = Mapping[str, Any]

_shipped_app_ids: set[str] = set()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition. It must yield the ``schema`` columns keyed by name."""
    prepare_workers(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(dict(columns), schema=arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    payload_col: str = "text",
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks holding about ``piece_bytes`` bytes of ``payload_col``. Rows are never split.

    Columns in ``schema`` that ``func`` does not return are passed through from the input.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, stop in iter_chunk_ranges(
                pc.binary_length(batch[payload_col]).to_numpy() + ROW_BYTES, piece_bytes
            ):
                chunk = batch.slice(start, stop - start)
                yield {**dict(zip(chunk.schema.names, chunk.columns)), **func(chunk)}

    return map_partitions(df, process_partition, schema)


def with_mapped_column(
    df: DataFrame,
    output_col: str,
    func: Callable[[pa.Array], Iterable[Any]],
    data_type: str,
    input_col: str = "text",
) -> DataFrame:
    """Add a ``data_type`` column by applying ``func`` to chunks of ``input_col``. No other column is sent to Python."""
    prepare_workers(df.sparkSession)
    arrow_type = ddl_to_arrow_schema(f"{output_col} {data_type}").field(0).type

    @F.arrow_udf(data_type)
    def process_batch(batch: pa.Array) -> pa.Array:
        chunk_ranges = iter_chunk_ranges(
            pc.binary_length(batch).to_numpy() + ROW_BYTES, CHUNK_BYTES
        )
        return pa.array(
            [
                value
                for start, stop in chunk_ranges
                for value in func(batch[start:stop])
            ],
            arrow_type,
        )

    return df.withColumn(output_col, process_batch(input_col))


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group as one Arrow table. The caller must bound the group size."""
    prepare_workers(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(dict(func(group)), schema=arrow_schema)

    return df.groupBy(key).applyInArrow(process_group, schema)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def sizes_to_offsets(sizes: Any) -> np.ndarray:
    """Return the start offset of each item in a contiguous buffer, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def iter_chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ``(start, stop)`` ranges that exceed ``target_size`` by at most their last item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def unpack_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, which are measured in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Zip and distribute this library so executors can import it even if it is only installed on the driver."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        directories = [("tieout", files("tieout"))]
        for prefix, directory in directories:
            for entry in directory.iterdir():
                if entry.is_dir():
                    directories.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    app_dir = get_application_folder(spark)
    zip_path = f"{app_dir.path}/tieout-{uuid.uuid4().hex}.zip"
    app_dir.publish(zip_path, zip_buffer.getvalue())
    sc.addPyFile(app_dir.absolute(zip_path))
    _shipped_app_ids.add(sc.applicationId)
