"""Atomic writes across multiple Parquet tables.

Plain Parquet supports neither transactions nor ``MERGE``, so every write goes to a new folder, and a job ends by
publishing one small *commit* file that lists the folders of each table::

    <location>/commits/3.json
    <location>/clearing_trades/1_5f0c2a9e/            the table's base data
    <location>/clearing_trades/3_b41d77e0/            the rows upserted by commit 3
    <location>/clearing_trades/3_b41d77e0_replaced/   the keys that it updated rather than inserted

Readers use the latest commit, so partial writes from a failed job are never visible, and a load writes only
the affected rows. Nothing is overwritten or deleted. Each location supports a single writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any, Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.filesystem import FileSystem
from tieout.plans.groups import join_null_safe, get_shuffle_partitions
from tieout.plans.joins import (
    prefilter_by_keys,
    sifted_join,
    collect_key_stats,
    union_by_name,
    within_key_bounds,
)
from tieout.plans.repeats import merge_duplicates
from tieout.plans.staging import Staged, run_concurrently
from tieout.schemas import IS_NEW, Schema, conform_to_schema, to_ddl, select_fields

# Fan-in for tiered compaction: this many small writes merge into one part, this many such parts into one, and so on.
# Each row is therefore rewritten a logarithmic number of times. Base data is rewritten only by ``compact``.
MERGED_PARTS = 8

# One callback per session that has published views, called with the store location after every commit.
post_commit_hooks: dict[SparkSession, Callable[[str], None]] = {}


@dataclass(frozen=True)
class Table:
    """A stored table. ``key`` identifies a row for upserts; ``bookkeeping`` columns are hidden from readers."""

    name: str
    schema: Schema
    key: tuple[str, ...] = ()
    bookkeeping: Schema = field(default_factory=dict)
    key_has_nulls: bool = False

    @property
    def stored_schema(self) -> Schema:
        """The physical schema, including bookkeeping columns."""
        return {**self.schema, **self.bookkeeping}

    def replace(self, rows: DataFrame) -> "Write":
        """Return a write that overwrites the table with ``rows``."""
        return Write(self, rows, "replace")

    def append(self, rows: DataFrame) -> "Write":
        """Return a write that appends ``rows``, whose keys must not already exist in the table."""
        return Write(self, rows, "append")

    def upsert(self, rows: DataFrame) -> "Write":
        """Return a write that upserts ``rows``, which must be unique by key.

        If ``rows`` has an ``IS_NEW`` column, readers skip looking for older versions of rows where it is true.
        """
        if not self.key:
            raise ValueError(f"{self.name} has no key to upsert by")
        return Write(self, rows, "upsert")


class Write(NamedTuple):
    """A write to a single table within a commit."""

    table: Table
    rows: DataFrame
    mode: Literal["replace", "append", "upsert"]


class _TableManifest(NamedTuple):
    """A table's entry in a commit file. ``buckets`` is 0 unless the base data (``bulk``) is bucketed by key.

    ``append_count`` and ``upsert_count`` count the writes since the base data, including those already merged.
    """

    bulk: str | None = None
    buckets: int = 0
    appends: Sequence[str] = ()
    upserts: Sequence[str] = ()
    append_count: int = 0
    upsert_count: int = 0
    written_in: int = 0


class Store:
    """The tables at ``location`` as of its latest commit.

    ``notes`` holds small metadata values, such as a stream's position, that must be updated atomically with the
    tables. Like prepared writes, changes to them take effect on the next commit.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._files = FileSystem(spark, location)
        version = _find_last_sequence_number(
            lambda number: self._files.exists(self._commit_path(number))
        )
        commit = (
            json.loads(self._files.read_text(self._commit_path(version)))
            if version
            else {}
        )
        self.version = version
        self.notes: dict[str, Any] = commit.get("notes", {})
        self._committed = {
            name: _TableManifest(**entry)
            for name, entry in commit.get("tables", {}).items()
        }
        self._prepared: dict[str, _TableManifest] = {}

    def written_in(self, table: Table) -> int:
        """Return the version of the last commit that wrote rows to the table, or 0 if it is not in the store."""
        return self._folders(table).written_in

    def read(self, table: Table, *, bookkeeping: bool = False) -> DataFrame:
        """Read the table's committed rows. A table that was never written is empty."""
        output_schema = table.stored_schema if bookkeeping else table.schema
        return self._rows(table, self._folders(table)).selectExpr(*output_schema)

    def read_unmerged(self, table: Table) -> DataFrame:
        """Read the committed rows, including those superseded by upserts. Avoids a join; useful for estimates."""
        return union_by_name(self._parts(table, self._folders(table))).selectExpr(
            *table.schema
        )

    def read_prepared(self, table: Table) -> DataFrame:
        """Read the table, including writes prepared for the next commit."""
        return self._rows(
            table, self._prepared.get(table.name, self._folders(table))
        ).selectExpr(*table.schema)

    def look_up(
        self, table: Table, lookup_keys: DataFrame | Staged, *, exact: bool = True
    ) -> DataFrame:
        """Return the committed rows whose key is in ``lookup_keys``, including bookkeeping columns.

        Files are sorted by key, so the scan skips data outside the range of the lookup keys. With ``exact=False``
        the result may also contain rows for other keys, which saves a join.
        ``lookup_keys`` may be the result of ``collect_key_stats``, if the caller also needs those statistics.
        """
        manifest = self._folders(table)
        if not manifest.bulk:
            return self._originals(table, manifest)
        # Filter by key before deduplicating versions, so only the matching rows are aggregated.
        keys = collect_key_stats(lookup_keys, table.key)
        in_bounds = within_key_bounds(keys, table.key)
        parts = _add_part_numbers(
            [part.filter(in_bounds) for part in self._parts(table, manifest)]
        )
        if exact or manifest.buckets:
            matched_df = _join_on_key(
                union_by_name(parts), keys, table, manifest, "left_semi"
            )
        else:
            matched_df = prefilter_by_keys(parts, keys, table.key)
        return (
            _latest(matched_df, table.key) if manifest.upserts else matched_df
        ).selectExpr(*table.stored_schema)

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet data as a new table on the next commit, without moving or modifying it."""
        fs = FileSystem(self.spark, path)
        if not fs.exists(path):
            raise FileNotFoundError(path)
        if self.written_in(table):
            raise ValueError(f"{self.location} already holds {table.name}")
        self._set(table, _TableManifest(fs.absolute(path), written_in=self.version + 1))

    def drop(self, table: Table) -> None:
        """Drop a table on the next commit, leaving its files in place."""
        self._set(table, _TableManifest())

    def prepare(self, *writes: Write) -> list[DataFrame]:
        """Run writes concurrently for the next commit, and return the written rows for downstream use."""
        return run_concurrently(
            self.spark, *(partial(self._write, write) for write in writes)
        )

    def commit(self, *writes: Write, notes: Mapping[str, Any] | None = None) -> None:
        """Run ``writes``, then atomically commit them along with ``notes`` and all prepared changes.

        Raises ``FileExistsError`` if another job has committed since this store was opened.
        """
        self.prepare(*writes)
        self.notes.update(notes or {})
        manifests = self._committed | self._prepared
        entries = {
            name: manifest._asdict()
            for name, manifest in manifests.items()
            if manifest.bulk
        }
        content = json.dumps({"tables": entries, "notes": self.notes}, indent=1)
        self._files.publish(self._commit_path(self.version + 1), content.encode())
        self.version, self._committed, self._prepared = self.version + 1, manifests, {}
        for session, hook in list(post_commit_hooks.items()):
            if session.sparkContext is self.spark.sparkContext:
                hook(self._files.absolute(self.location))

    def compact(self, table: Table) -> None:
        """Rewrite a keyed table in full, with one bucket per shuffle partition. Takes effect on the next commit.

        Subsequent loads and reads shuffle only the changes, however large, and never the base data.
        Spark stores bucketing metadata in its catalog, so an external table is registered there.
        """
        if not table.key:
            raise ValueError(f"{table.name} has no key to bucket by")
        if not self.written_in(table):
            return
        folder = self.new_folder(table.name)
        rows = self.read(table, bookkeeping=True)
        num_buckets = get_shuffle_partitions(rows)
        writer = (
            rows.repartition(num_buckets, *table.key)
            .write.bucketBy(num_buckets, *table.key)
            .sortBy(*table.key)
        )
        writer.saveAsTable(
            _get_catalog_name(folder),
            format="parquet",
            path=self._files.absolute(self._path(folder)),
        )
        self._set(
            table,
            _TableManifest(folder, num_buckets, written_in=self.written_in(table)),
        )

    def new_folder(self, name: str) -> str:
        """Return a unique folder path, relative to the store location, for data to publish in the next commit."""
        return f"{name}/{self.version + 1}_{uuid.uuid4().hex[:12]}"

    def _write(self, write: Write) -> DataFrame:
        table, rows, mode = write
        folder = self._save(table, rows)
        manifest = self._folders(table)
        if mode == "replace" or not manifest.bulk:
            manifest = _TableManifest(folder)
        elif mode == "append":
            count = manifest.append_count + 1
            parts = self._merged(
                table,
                [*manifest.appends, folder],
                count,
                lambda folders: self._scan(table, *folders),
            )
            manifest = manifest._replace(appends=parts, append_count=count)
        else:
            if IS_NEW in rows.columns:
                self._save_replaced_keys(table, folder)
            count = manifest.upsert_count + 1
            parts = self._merged(
                table,
                [*manifest.upserts, folder],
                count,
                partial(self._latest_of, table),
            )
            manifest = manifest._replace(upserts=parts, upsert_count=count)
        self._set(table, manifest._replace(written_in=self.version + 1))
        return self._scan(table, folder)

    def _merged(
        self,
        table: Table,
        parts: list[str],
        write_count: int,
        read_parts: Callable[[list[str]], DataFrame],
    ) -> list[str]:
        """Merge the latest parts whenever ``write_count`` fills a compaction tier, so similar-sized parts merge together."""
        merge_count = 1
        while write_count % MERGED_PARTS == 0:
            merge_count = merge_count + MERGED_PARTS - 1
            write_count = write_count // MERGED_PARTS
        return (
            parts
            if merge_count == 1
            else [
                *parts[:-merge_count],
                self._save(table, read_parts(parts[-merge_count:])),
            ]
        )

    def _latest_of(self, table: Table, parts: list[str]) -> DataFrame:
        return _latest(
            union_by_name(
                _add_part_numbers([self._scan(table, part) for part in parts])
            ),
            table.key,
        )

    def _save(self, table: Table, rows: DataFrame) -> str:
        missing_cols = {
            name: F.lit(None) for name in table.bookkeeping if name not in rows.columns
        }
        folder = self.new_folder(table.name)
        is_new_field = {IS_NEW: "boolean"} if IS_NEW in rows.columns else {}
        rows = conform_to_schema(
            rows.withColumns(missing_cols), {**table.stored_schema, **is_new_field}
        )
        (rows.sortWithinPartitions(*table.key) if table.key else rows).write.parquet(
            self._path(folder)
        )
        return folder

    def _save_replaced_keys(self, table: Table, upsert_folder: str) -> None:
        upsert_df = self.spark.read.schema(
            to_ddl({**table.stored_schema, IS_NEW: "boolean"})
        ).parquet(self._path(upsert_folder))
        upsert_df.filter(f"{IS_NEW} IS NOT TRUE").select(*table.key).write.parquet(
            self._replaced_path(upsert_folder)
        )

    def _replaced_keys(self, table: Table, upsert_folder: str) -> DataFrame | None:
        """Return the keys an upsert may have updated, or None if it did not distinguish updates from inserts."""
        path = self._replaced_path(upsert_folder)
        schema = select_fields(table.stored_schema, table.key)
        return (
            self.spark.read.schema(to_ddl(schema)).parquet(path)
            if self._files.exists(path)
            else None
        )

    def _set(self, table: Table, manifest: _TableManifest) -> None:
        if self._prepared.setdefault(table.name, manifest) is not manifest:
            raise ValueError(f"A commit can write {table.name} only once")

    def _rows(self, table: Table, manifest: _TableManifest) -> DataFrame:
        rows = self._originals(table, manifest)
        upserts = self._upserts(table, manifest)
        if not upserts:
            return rows
        versions = _add_part_numbers(upserts)
        recorded_keys = [
            self._replaced_keys(table, folder) for folder in manifest.upserts
        ]
        replaced_keys = [
            df.select(*table.key) if keys is None else keys
            for df, keys in zip(upserts, recorded_keys)
        ]
        unchanged_df = _join_on_key(
            rows, union_by_name(replaced_keys), table, manifest, "left_anti"
        )
        if len(upserts) == 1:
            return unchanged_df.unionByName(upserts[0])
        # Without recorded keys, all of an upsert's keys would be candidates, so detecting duplicates is more selective.
        candidate_keys = (
            None
            if any(keys is None for keys in recorded_keys[1:])
            else union_by_name(replaced_keys[1:])
        )
        latest_df = merge_duplicates(
            versions,
            table.key,
            partial(_latest, key=table.key),
            suspects=candidate_keys,
        )
        return unchanged_df.unionByName(latest_df)

    def _parts(self, table: Table, manifest: _TableManifest) -> list[DataFrame]:
        return [self._originals(table, manifest), *self._upserts(table, manifest)]

    def _originals(self, table: Table, manifest: _TableManifest) -> DataFrame:
        """Read the base data and appended rows, without applying upserts."""
        schema = table.stored_schema
        if not manifest.bulk:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in schema.items()
            )
            return self.spark.range(1).filter("false").selectExpr(*null_exprs)
        base_df = (
            self._bucketed(table, manifest)
            if manifest.buckets
            else self._scan(table, manifest.bulk)
        )
        return (
            base_df.unionByName(self._scan(table, *manifest.appends))
            if manifest.appends
            else base_df
        )

    def _bucketed(self, table: Table, manifest: _TableManifest) -> DataFrame:
        name = _get_catalog_name(manifest.bulk)
        path = self._files.absolute(self._path(manifest.bulk))
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({to_ddl(table.stored_schema)}) USING parquet
            CLUSTERED BY ({", ".join(table.key)}) INTO {manifest.buckets} BUCKETS LOCATION {{path}}""",
            path=path,
        )
        return self.spark.table(name)

    def _upserts(self, table: Table, manifest: _TableManifest) -> list[DataFrame]:
        return [self._scan(table, folder) for folder in manifest.upserts]

    def _scan(self, table: Table, *folders: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(table.stored_schema)).parquet(
            *map(self._path, folders)
        )

    def _folders(self, table: Table) -> _TableManifest:
        return self._committed.get(table.name, _TableManifest())

    def _path(self, folder: str) -> str:
        """Resolve a folder path. Paths registered by ``adopt`` are absolute; all others are relative to the location."""
        return folder if ":/" in folder else f"{self.location}/{folder}"

    def _replaced_path(self, upsert_folder: str) -> str:
        return self._path(f"{upsert_folder}_replaced")

    def _commit_path(self, number: int) -> str:
        return self._path(f"commits/{number}.json")


def _get_catalog_name(folder: str) -> str:
    return "tieout_" + folder.replace("/", "_")


def _join_on_key(
    rows: DataFrame,
    keys: DataFrame | Staged,
    table: Table,
    manifest: _TableManifest,
    how: str,
) -> DataFrame:
    if not manifest.buckets:
        return sifted_join(rows, keys, table.key, how, null_safe=table.key_has_nulls)
    keys = keys.rows if isinstance(keys, Staged) else keys
    # Repartition the keys to match the buckets; Spark picks the join strategy based on their size.
    # Only lookup keys can have unbounded duplicates, so only the semi join deduplicates them.
    keys = (keys.distinct() if how == "left_semi" else keys).repartition(
        manifest.buckets, *table.key
    )
    return (
        join_null_safe(rows, keys, table.key, how)
        if table.key_has_nulls
        else rows.join(keys, list(table.key), how)
    )


def _add_part_numbers(parts: list[DataFrame]) -> list[DataFrame]:
    return [
        part.selectExpr("*", f"{number} AS _part_no")
        for number, part in enumerate(parts)
    ]


def _latest(versions_df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    value_cols = ", ".join(
        name for name in versions_df.columns if name not in (*key, "_part_no")
    )
    return (
        versions_df.groupBy(*key)
        .agg(F.expr(f"max_by(struct({value_cols}), _part_no) AS latest"))
        .select(*key, "latest.*")
    )


def _find_last_sequence_number(exists: Callable[[int], bool]) -> int:
    """Return the last existing number in the gapless sequence 1, 2, ..., or 0. Binary search avoids a directory listing."""
    low, high = 0, 1
    while exists(high):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if exists(mid) else (low, mid)
    return low
