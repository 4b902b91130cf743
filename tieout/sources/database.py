"""JDBC access to the ledger and transaction tables in a relational database."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tieout.plans.staging import run_concurrently
from tieout.schemas import NON_NULLABLE_COLUMNS, conform_to_schema
from tieout.sources.store import Table

URL_SETTING = "spark.tieout.jdbc.url"
CONNECTIONS_SETTING = "spark.tieout.jdbc.connections"
DEFAULT_CONNECTIONS = 8
EMBEDDED_URL = "jdbc:derby:memory:tieout;create=true"

DEFAULT_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}

# By default Spark stores strings as large objects (CLOBs), which the database can neither sort nor index.
KEY_TEXT_TYPE = "VARCHAR(32672)"
MAX_COPY_ATTEMPTS = 3

# Derby ignores trailing spaces when comparing strings, so its primary keys must also include this column.
KEY_LENGTH = "key_length"


class DatabaseTable(NamedTuple):
    """A reference to the database table that holds one side.

    Attributes:
        predicates: SQL predicates that together cover every row exactly once, such as the table's partitions; each
            is read by one task. Defaults to key ranges with equal row counts.
        has_repeats: Whether the table lacks a primary key and may contain duplicate rows.
    """

    name: str
    predicates: Sequence[str] = ()
    has_repeats: bool = False


@dataclass(frozen=True)
class Database:
    """A database at a JDBC ``url``. ``options``, such as user and password, are passed to Spark's JDBC source.

    Each table is read or written over at most ``connections`` connections.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    def read(
        self, spark: SparkSession, table: Table, source: DatabaseTable
    ) -> DataFrame:
        """Read all rows of ``source``, deduplicating if it may contain duplicates. Fails if the table cannot be read."""
        predicates = list(source.predicates) or self._key_ranges(
            spark, table, source.name
        )
        raw_df = spark.read.jdbc(
            self.url, source.name, predicates=predicates, properties=self._properties
        )
        df = conform_to_schema(raw_df, table.schema)
        return df.distinct() if source.has_repeats else df

    def create(self, df: DataFrame, table: Table, table_name: str) -> DatabaseTable:
        """Write ``df`` to a new database table. Fails if the table exists."""
        partitioned_df = conform_to_schema(df, table.schema).repartition(
            self.connections, *table.key
        )
        key_types = ", ".join(
            f"{column} {KEY_TEXT_TYPE}"
            for column in table.key
            if table.schema[column] == "string"
        )
        partitioned_df.write.option("createTableColumnTypes", key_types).jdbc(
            self.url, table_name, properties=self._properties
        )
        # A task that is lost just after committing is retried, which writes duplicate rows.
        return DatabaseTable(
            table_name,
            has_repeats=self._count(df.sparkSession, table_name) > df.count(),
        )

    @contextmanager
    def temporary_copy(self, df: DataFrame, table: Table) -> Iterator[DatabaseTable]:
        """Copy ``df`` to a new, randomly named table that is dropped when the context exits."""
        temp_table = self.create(df, table, f"{table.name}_{uuid.uuid4().hex[:12]}")
        try:
            yield temp_table
        finally:
            self._execute(df.sparkSession, f"DROP TABLE {temp_table.name}")

    @contextmanager
    def keyed_copy(self, df: DataFrame, table: Table) -> Iterator[DatabaseTable]:
        """Yield a ``temporary_copy`` with primary key and NOT NULL constraints, for a dry run of a load."""
        with self._exact_copy(df, table) as temp_table:
            quoted = self._column_names(df.sparkSession, temp_table.name)
            key_columns = [quoted[column] for column in table.key]
            alter = f"ALTER TABLE {temp_table.name}"
            ddl = [
                f"{alter} ALTER COLUMN {quoted[column]} SET NOT NULL"
                for column in quoted
                if column in NON_NULLABLE_COLUMNS
            ]
            if self._is_derby:
                ddl.append(f"{alter} ADD COLUMN {KEY_LENGTH} INT NOT NULL DEFAULT 0")
                ddl.append(
                    f"UPDATE {temp_table.name} SET {KEY_LENGTH} = LENGTH({key_columns[0]})"
                )
                key_columns.append(KEY_LENGTH)
            self._execute(
                df.sparkSession,
                *ddl,
                f"{alter} ADD PRIMARY KEY ({', '.join(key_columns)})",
            )
            yield temp_table

    def merge(
        self,
        df: DataFrame,
        table: Table,
        target: DatabaseTable,
        update_columns: Sequence[str] = (),
    ) -> None:
        """Upsert ``df``, which must have one row per key, into an existing table. Matched rows update only ``update_columns``.

        Executors write a staging table in parallel, and a single transaction then applies it atomically.
        """
        spark = df.sparkSession
        target_columns = self._column_names(spark, target.name)
        with self._exact_copy(df, table) as staging:
            source_columns = {
                name: f"s.{quoted}"
                for name, quoted in self._column_names(spark, staging.name).items()
            }
            key_condition = " AND ".join(
                f"t.{target_columns[name]} = {source_columns[name]}"
                for name in table.key
            )
            target_length = f"LENGTH(t.{target_columns[table.key[0]]})"
            source_length = f"LENGTH({source_columns[table.key[0]]})"
            if KEY_LENGTH in target_columns:
                source_columns[KEY_LENGTH] = source_length
            on_clause = f"ON {key_condition} AND {target_length} = {source_length}"
            updates = ", ".join(
                f"{target_columns[name]} = {source_columns[name]}"
                for name in update_columns
            )
            columns = ", ".join(map(target_columns.get, source_columns))
            values = ", ".join(source_columns.values())
            merge = f"MERGE INTO {target.name} t USING {staging.name} s {on_clause}"
            if updates:
                merge += f" WHEN MATCHED THEN UPDATE SET {updates}"
            if self._is_derby:
                # Derby's MERGE enforces the table's check constraints only on the last row it inserts.
                insert = f"""INSERT INTO {target.name} ({columns}) SELECT {values}
                    FROM {staging.name} s LEFT JOIN {target.name} t {on_clause} WHERE t.{target_columns[table.key[0]]} IS NULL"""
                statements = [merge, insert] if updates else [insert]
            else:
                statements = [
                    f"{merge} WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({values})"
                ]
            self._execute(spark, *statements)

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @property
    def _properties(self) -> dict[str, str]:
        return DEFAULT_OPTIONS | dict(self.options)

    @contextmanager
    def _exact_copy(self, df: DataFrame, table: Table) -> Iterator[DatabaseTable]:
        """Yield a ``temporary_copy``, recreating it if a task retry wrote duplicate rows."""
        for _ in range(MAX_COPY_ATTEMPTS):
            with self.temporary_copy(df, table) as temp_table:
                if not temp_table.has_repeats:
                    yield temp_table
                    return
        raise RuntimeError(
            f"Retried tasks doubled rows in {MAX_COPY_ATTEMPTS} copies of {table.name} in a row"
        )

    def _execute(self, spark: SparkSession, *statements: str) -> None:
        """Run the statements in one transaction."""
        properties = spark._jvm.java.util.Properties()
        properties.update(self.options)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _ask(self, spark: SparkSession, query: str) -> DataFrame:
        return spark.read.jdbc(
            self.url, f"({query}) asked", properties=self._properties
        )

    def _count(self, spark: SparkSession, table_name: str) -> int:
        return self._ask(
            spark, f"SELECT COUNT(*) AS row_count FROM {table_name}"
        ).first()[0]

    def _column_names(self, spark: SparkSession, table_name: str) -> dict[str, str]:
        """Map lowercase column names to quoted SQL identifiers, since the database may have changed their case."""
        columns = spark.read.jdbc(
            self.url, table_name, properties=self._properties
        ).columns
        return {
            column.lower(): self._dialect(spark).quoteIdentifier(column)
            for column in columns
        }

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _key_ranges(
        self, spark: SparkSession, table: Table, table_name: str
    ) -> list[str]:
        """Build predicates for evenly sized key ranges in the database's sort order, regardless of data skew."""
        row_count = self._count(spark, table_name)
        quoted = self._column_names(spark, table_name)
        dialect = self._dialect(spark)
        key_columns = [quoted[column] for column in table.key]
        sorted_keys_query = f"SELECT {', '.join(key_columns)} FROM {table_name} ORDER BY {', '.join(key_columns)}"

        def build_lower_bound_predicate(offset: int) -> str:
            boundary_row = self._ask(
                spark,
                f"{sorted_keys_query} OFFSET {offset} ROWS FETCH NEXT 1 ROWS ONLY",
            ).first()
            *key_prefix, (column, value) = zip(
                key_columns, map(dialect.compileValue, boundary_row)
            )
            predicate = f"{column} >= {value}"
            for column, value in reversed(key_prefix):
                predicate = (
                    f"{column} >= {value} AND ({column} > {value} OR {predicate})"
                )
            return predicate

        offsets = sorted(
            {
                row_count * partition // self.connections
                for partition in range(self.connections)
            }
            - {0}
        )
        bounds = run_concurrently(
            spark, *(partial(build_lower_bound_predicate, offset) for offset in offsets)
        )
        key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
        first, *rest = (
            f"{key_not_null} AND {lower} AND NOT ({upper})"
            for lower, upper in pairwise(["1 = 1", *bounds, "1 = 0"])
        )
        return [f"{first} OR NOT ({key_not_null})", *rest]


def get_session_database(spark: SparkSession) -> Database:
    """Return the database configured by the session's ``spark.tieout.jdbc.url`` and ``spark.tieout.jdbc.connections``.

    If the URL is unset, a local session falls back to Spark's bundled Derby, embedded in memory. That database is
    not visible to other processes, so the URL is required on a cluster.
    """
    connections = int(spark.conf.get(CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS)))
    if url := spark.conf.get(URL_SETTING, None):
        return Database(url, connections=connections)
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            f"Set {URL_SETTING} to a database that all executors can reach"
        )
    # Prevent Derby from writing its log to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(EMBEDDED_URL, connections=connections)
