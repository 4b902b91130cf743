"""Store token ids in compact binary files that a training job can read with only numpy.

Ids are replaced by their corpus-wide frequency rank, so the 256 most common take one byte, and the ranks are encoded
with Stream VByte. Integers are little-endian. The output directory contains:

- ``ids_by_rank.u32``: the lookup table from rank to token id.
- ``shard-*.svb``: ``MAGIC``, an 8-byte document count, one ``INDEX_ENTRY`` per document, all control bytes, then all
  data bytes. Each document is padded to a control byte boundary, so it can be decoded independently.
- ``manifest``: a Parquet table of the shards in ascending ``doc_id`` order, each with its global token offset.
  It is written last, and only the shards it lists belong to the corpus.

Null or empty text is encoded as just the end-of-document token. Null document ids sort last, and duplicate rows are
preserved. Empty input produces an empty manifest.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.filesystem import FileSystem
from tieout.llm import stream_vbyte
from tieout.llm.batches import (
    CHUNK_BYTES,
    Columns,
    sizes_to_offsets,
    map_partitions,
    map_chunks,
    pack_binary,
    iter_chunk_ranges,
    unpack_binary,
)
from tieout.llm.stream_vbyte import GROUP_SIZE
from tieout.llm.tokenizing import TokenizedDocuments, tokenize
from tieout.plans.groups import (
    get_shuffle_partitions,
    sum_of,
    with_global_preceding_aggregates,
)
from tieout.plans.staging import new_scratch_path, scratch_scope, write_and_read

MAGIC = b"TOKSVB01"
INDEX_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("is_unnamed", "?"), ("n_tokens", "<u4"), ("data_bytes", "<u4")]
)
RANKS_FILE = "ids_by_rank.u32"
SHARD_BYTES = 32 * 2**20

_ENCODED_SCHEMA = "doc_id bigint, variant bigint, row_no bigint, n_tokens bigint, control binary, data binary"
_SHARDS_SCHEMA = "file string, n_docs bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write each row's token ids, followed by ``end_id``, to a new directory at ``location`` and return the manifest.

    Executors write the shards through ``pyarrow.fs``, so the directory must be on a mounted file system, HDFS, S3 or GCS.
    """
    spark = docs.sparkSession
    fs = FileSystem(spark, location)
    if fs.exists(location):
        raise FileExistsError(location)
    with scratch_scope(spark):
        tokenized = tokenize(docs, tokenizer_path, end_id)
        numbered = tokenized.rows.withColumn("row_no", F.monotonically_increasing_id())
        tokenized = tokenized._replace(
            rows=write_and_read(numbered, new_scratch_path(spark, "ids"), "zstd")
        )
        ids_by_rank = _sort_ids_by_frequency(tokenized)
        fs.publish(f"{location}/{RANKS_FILE}", ids_by_rank.tobytes())

        encode_batch = partial(
            _encode_token_batch,
            np.argsort(ids_by_rank).astype("<u4"),
            tokenized.id_type,
        )
        sort_keys = [F.asc_nulls_last("doc_id"), "variant", "row_no"]
        encoded = (
            map_chunks(tokenized.rows, encode_batch, _ENCODED_SCHEMA, "ids")
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        shards = map_partitions(
            encoded,
            partial(_write_shards, fs.absolute(location), shard_bytes),
            _SHARDS_SCHEMA,
        )
        manifest = with_global_preceding_aggregates(
            shards, ["file"], start=sum_of("n_tokens")
        )
        return write_and_read(manifest, f"{location}/manifest")


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (packed uint32)."""
    directory = FileSystem(spark, location).absolute(location)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            yield from read_shard(directory, shard["file"], shard["start"])

    manifest = spark.read.schema(f"{_SHARDS_SCHEMA}, start bigint").parquet(
        f"{location}/manifest"
    )
    repartitioned = manifest.repartitionByRange(
        get_shuffle_partitions(manifest), "file"
    )
    return map_partitions(
        repartitioned,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def read_shard(
    directory: str, filename: str, start_offset: int = 0
) -> Iterator[Columns]:
    """Yield one shard's documents in batches, with the columns of ``read_token_files``. Requires no Spark session."""
    ids_by_rank = np.frombuffer(_read(f"{directory}/{RANKS_FILE}"), "<u4")
    content = _read(f"{directory}/{filename}")
    if not content.startswith(MAGIC):
        raise ValueError(f"{filename} is not a token shard")
    index = np.frombuffer(
        content, INDEX_ENTRY, int.from_bytes(content[8:16], "little"), 16
    )
    token_counts = index["n_tokens"].astype(np.int64)
    token_offsets = sizes_to_offsets(token_counts)
    control_offsets = sizes_to_offsets(-(-token_counts // GROUP_SIZE))
    data_offsets = sizes_to_offsets(index["data_bytes"])
    control = np.frombuffer(content, np.uint8, control_offsets[-1], 16 + index.nbytes)
    data = np.frombuffer(
        content, np.uint8, data_offsets[-1], 16 + index.nbytes + control.nbytes
    )

    for start, stop in iter_chunk_ranges(token_counts, CHUNK_BYTES // 4):
        ranks = stream_vbyte.decode(
            control[control_offsets[start] : control_offsets[stop]],
            data[data_offsets[start] : data_offsets[stop]],
        )
        padding = _get_padding_positions(token_counts[start:stop])
        yield {
            "doc_id": pa.array(
                index["doc_id"][start:stop].copy(),
                mask=index["is_unnamed"][start:stop].copy(),
            ),
            "start": start_offset + token_offsets[start:stop],
            "n_tokens": token_counts[start:stop],
            "ids": pack_binary(
                ids_by_rank.take(np.delete(ranks, padding + np.arange(len(padding)))),
                sizes_to_offsets(token_counts[start:stop]),
            ),
        }


def _sort_ids_by_frequency(tokenized: TokenizedDocuments) -> np.ndarray:
    """Return all vocabulary ids sorted by descending frequency, breaking ties by ascending id."""
    df, id_type, vocab_size = tokenized

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids = unpack_binary(batch["ids"])[0].view(id_type)
            for start in range(0, len(ids), CHUNK_BYTES):
                counts += np.bincount(
                    ids[start : start + CHUNK_BYTES], minlength=vocab_size
                )
        yield {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}

    partial_counts = map_partitions(
        df.select("ids"), count_tokens, "id bigint, uses bigint"
    )
    frequencies = dict(partial_counts.groupBy("id").sum("uses").collect())
    return np.argsort(
        [-frequencies.get(token_id, 0) for token_id in range(vocab_size)], kind="stable"
    ).astype("<u4")


def _get_padding_positions(token_counts: np.ndarray) -> np.ndarray:
    """Return the insertion indices that pad each concatenated document to a multiple of ``GROUP_SIZE`` tokens."""
    return np.repeat(np.cumsum(token_counts), -token_counts % GROUP_SIZE)


def _encode_token_batch(
    ranks_by_id: np.ndarray, id_type: str, batch: pa.RecordBatch
) -> Columns:
    content, byte_offsets = unpack_binary(batch["ids"])
    ids = content.view(id_type)
    token_counts = np.diff(byte_offsets) // ids.itemsize
    control, data = stream_vbyte.encode(
        np.insert(ranks_by_id.take(ids), _get_padding_positions(token_counts), 0)
    )
    control_offsets = sizes_to_offsets(-(-token_counts // GROUP_SIZE))
    data_offsets = sizes_to_offsets(stream_vbyte.GROUP_BYTES.take(control))[
        control_offsets
    ]
    return {
        "n_tokens": token_counts,
        "control": pack_binary(control, control_offsets),
        "data": pack_binary(data, data_offsets),
    }


def _write_shards(
    directory: str, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Write a partition's shards. File names depend only on the partition and its rows, so retries are idempotent."""
    for shard_id, shard_batches in groupby(
        _split_batches_by_shard(batches, shard_bytes), itemgetter(0)
    ):
        docs = pa.Table.from_batches(batch for _, batch in shard_batches)
        (control, _), (data, data_offsets) = unpack_binary(
            docs["control"]
        ), unpack_binary(docs["data"])
        columns = [
            docs["doc_id"].fill_null(0),
            docs["doc_id"].is_null(),
            docs["n_tokens"],
            np.diff(data_offsets),
        ]
        index = np.rec.fromarrays(columns, INDEX_ENTRY)
        filename = f"shard-{TaskContext.get().partitionId():07d}-{shard_id:07d}.svb"
        _write(
            f"{directory}/{filename}",
            [MAGIC, len(docs).to_bytes(8, "little"), index.tobytes(), control, data],
        )
        yield {
            "file": [filename],
            "n_docs": [len(docs)],
            "n_tokens": [pc.sum(docs["n_tokens"]).as_py()],
        }


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at shard boundaries and yield (shard id, batch slice) pairs."""
    total_bytes = 0
    for batch in batches:
        row_bytes = (
            sum(
                pc.binary_length(batch[name]).to_numpy() for name in ("control", "data")
            )
            + INDEX_ENTRY.itemsize
        )
        offsets = total_bytes + sizes_to_offsets(row_bytes)
        for shard_id, first_row, row_count in zip(
            *np.unique(
                offsets[:-1] // shard_bytes, return_index=True, return_counts=True
            )
        ):
            yield shard_id, batch.slice(first_row, row_count)
        total_bytes = offsets[-1]


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return pyarrow.fs.LocalFileSystem(), rest or path
    return pyarrow.fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)


def _read(path: str) -> bytes:
    fs, fs_path = _resolve_filesystem(path)
    with fs.open_input_file(fs_path) as stream:
        return stream.read()


def _write(path: str, buffers: Iterable[bytes | np.ndarray]) -> None:
    fs, fs_path = _resolve_filesystem(path)
    temp_path = f"{fs_path}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.writelines(buffers)
    fs.move(temp_path, fs_path)
