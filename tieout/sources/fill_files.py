"""Reader for the bank's CSV files: ``;``-delimited, with a header in every file and columns in any order.

Spark's CSV source applies one schema to all files by position and does not number rows, but here every file has
its own header and later records correct earlier ones. The files are therefore read as text, which lets Spark
split a large file across tasks, and each line is parsed independently and mapped using its own file's header.
There is no schema inference: the result always has the declared fill fields, as strings.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tieout.filesystem import list_input_files
from tieout.plans.joins import lookup_join
from tieout.plans.staging import materialize, measure
from tieout.schemas import FILL_FIELDS

SEPARATOR = ";"
CSV_DIALECT = {"sep": SEPARATOR, "quote": '"', "escape": '"'}

# Matches a quoted field (inner quotes escaped by doubling), or else everything up to the next separator.
FIELD_PATTERN = f'("(?:[^"]++|"")*+"|[^{SEPARATOR}]*+){SEPARATOR}'

# Minimum number of lines that justifies a separate task.
MIN_TASK_LINES = 5_000

# Small row groups let the materialized lines be split evenly across cores.
ROW_GROUP_LINES = 10_000

PARSING_SETTINGS = {
    # Opening a file costs about as much as parsing this many bytes. Spark's 4 MB default packs too few files per task.
    "spark.sql.files.openCostInBytes": 4 * 2**10,
    # The JVM does not JIT-compile methods above this size, so have Spark generate smaller ones instead.
    "spark.sql.codegen.hugeMethodLimit": 8000,
}

# The file ID and receipt time come from a directory named delivery=<file_id>@<received_at>, or from a file name with
# that prefix followed by another @. Other files fall back to their modification time.
DELIVERY_FOLDER_PATTERN = "/delivery=(-?[0-9]+)@([0-9T_.-]+)[/@]"
_DELIVERY_ID_SQL = (
    f"TRY_CAST(regexp_extract(file_path, '{DELIVERY_FOLDER_PATTERN}', 1) AS BIGINT)"
)
_DELIVERY_TIME_SQL = f"TRY_CAST(translate(regexp_extract(file_path, '{DELIVERY_FOLDER_PATTERN}', 2), 'T_', ' :') AS TIMESTAMP_NTZ)"

_FILE_BLOCK_KEY = ("file_path", "file_block_start")
_RECORD_POSITION_COLUMNS = ("file_id", "file_path", "path_no", "record_no")


class FillFiles:
    """A set of fill files. ``lines_df`` must be the unmodified output of ``scan_lines``."""

    def __init__(self, lines_df: DataFrame) -> None:
        self._scan = lines_df
        # Materialize once for all later passes: opening files is expensive, and line IDs are not stable across scans.
        with parsing_settings(lines_df.sparkSession):
            self._lines = materialize(
                lines_df.withColumn("line_id", F.monotonically_increasing_id()),
                ROW_GROUP_LINES,
            )
        self._layouts = measure(
            _layouts(_get_block_metadata(self._lines)),
            all_lines="zeroifnull(sum(line_count))",
            most_lines="zeroifnull(max(line_count))",
        )

    def records(
        self, validate: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return one row per record, with fields mapped by header name, materialized once after ``validate``.

        The columns are ``file_id``, ``file_path`` and ``record_no`` (together the arrival order), ``received_at``,
        the raw ``line``, ``is_corrupt``, and the fill fields. A record is corrupt, with all fields null, if it does not
        match its header or the header lacks a fill field. ``validate`` must preserve every row and its other columns.
        ``path_no`` ranks the paths that share a ``file_id``, giving the same order with a much smaller sort key.
        """
        with parsing_settings(self._lines.sparkSession):
            return materialize(validate(self._bound_lines()))

    def listing(self) -> DataFrame:
        """Return ``file_id``, ``file_path`` and ``has_header`` for every file, including empty ones."""
        non_empty_df = self._layouts.rows.selectExpr(
            "file_path", "file_id", "true AS has_header"
        ).distinct()
        empty_df = list_input_files(self._scan).join(
            non_empty_df, "file_path", "left_anti"
        )
        return non_empty_df.union(
            empty_df.selectExpr("file_path", _DELIVERY_ID_SQL, "false")
        )

    def _bound_lines(self) -> DataFrame:
        return (
            lookup_join(self._balanced_lines(), self._layouts, _FILE_BLOCK_KEY, "left")
            .withColumn("record_no", F.expr("line_id + id_to_record_no"))
            .filter("record_no > 0")
            .withColumn("fields", _fields("line"))
            .withColumn("is_corrupt", F.expr("NOT size(fields) <=> field_count"))
            .withColumns(
                {
                    field: F.expr(f"IF(is_corrupt, NULL, get(fields, {field}_index))")
                    for field in FILL_FIELDS
                }
            )
            .select(
                *_RECORD_POSITION_COLUMNS,
                "received_at",
                "line",
                "is_corrupt",
                *map(_unquote_column, FILL_FIELDS),
            )
        )

    def _balanced_lines(self) -> DataFrame:
        """Return the lines, repartitioned if block sizes are skewed enough to cause a straggler task."""
        stats = self._layouts.figures
        parallelism = self._lines.sparkSession.sparkContext.defaultParallelism
        is_skewed = stats["most_lines"] > 2 * max(
            stats["all_lines"] / parallelism, MIN_TASK_LINES
        )
        return (
            self._lines.repartition(parallelism, "line_id")
            if is_skewed
            else self._lines
        )


def read_fill_files(spark: SparkSession, path: str) -> FillFiles:
    """Read the file at ``path``, or all files under it. Fails if the path does not exist."""
    return FillFiles(scan_lines(spark.read, path))


@contextmanager
def parsing_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``PARSING_SETTINGS`` not already set on the session. They only affect performance."""
    unset_keys = [
        name for name in PARSING_SETTINGS if spark.conf.get(name, None) is None
    ]
    for name in unset_keys:
        spark.conf.set(name, PARSING_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the non-empty lines of the files under ``path``, as a batch or streaming DataFrame."""
    return (
        reader.text(path, lineSep="\n", recursiveFileLookup=True)
        .selectExpr(
            r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
            "_metadata.file_path",
            "_metadata.file_block_start",
            "unix_micros(_metadata.file_modification_time) AS modified_micros",
        )
        .filter("line != ''")
    )


def format_delivery_partition(file_id: Column | str, received_at: Column) -> Column:
    """Encode a file's ID and receipt time as a value of the ``delivery`` partition column."""
    return F.concat(
        file_id, F.lit("@"), F.translate(received_at.cast("string"), " :", "T_")
    )


def _get_block_metadata(lines_df: DataFrame) -> DataFrame:
    """Return one row per non-empty block, with its file's ``header`` and the offset from line ID to record number.

    The header is null unless the file's first line contains every field name. Only candidate header lines are
    retained, sorted or shuffled.
    """
    modified_at_sql = (
        "TIMESTAMP_NTZ '1970-01-01' + modified_micros * INTERVAL '0.000001' SECOND"
    )
    contains_all_fields = " AND ".join(
        f"contains(line, '{field}')" for field in FILL_FIELDS
    )
    file_window = "OVER (PARTITION BY file_path ORDER BY file_block_start)"
    return (
        lines_df.groupBy(
            *_FILE_BLOCK_KEY,
            "modified_micros",
            F.expr(f"IF({contains_all_fields}, line, NULL) AS header"),
        )
        .agg(F.expr("count(*) AS line_count"), F.expr("min(line_id) AS first_id"))
        .groupBy(*_FILE_BLOCK_KEY, "modified_micros")
        .agg(
            F.expr("min_by(header, first_id) AS header"),
            F.expr("sum(line_count) AS line_count"),
            F.expr("min(first_id) AS first_id"),
        )
        .selectExpr(
            *_FILE_BLOCK_KEY,
            "line_count",
            f"first(header) {file_window} AS header",
            f"sum(line_count) {file_window} - line_count - first_id AS id_to_record_no",
            f"coalesce({_DELIVERY_ID_SQL}, modified_micros) AS file_id",
            f"coalesce({_DELIVERY_TIME_SQL}, {modified_at_sql}) AS received_at",
        )
        .withColumn(
            "path_no",
            F.expr("dense_rank() OVER (PARTITION BY file_id ORDER BY file_path)"),
        )
    )


def _layouts(headers_df: DataFrame) -> DataFrame:
    """Add the column index of each fill field. ``field_count`` is null if the header is missing any of them."""
    indexes = {
        f"{field}_index": F.expr(f"INT(array_position(names, '{field}')) - 1")
        for field in FILL_FIELDS
    }
    return (
        headers_df.withColumn("names", F.transform(_fields("header"), _unquote_field))
        .withColumns(indexes)
        .withColumn("field_count", F.when(F.least(*indexes) >= 0, F.size("names")))
        .drop("header", "names")
    )


def _fields(line_col: str) -> Column:
    """Split a line into a variable-length array of fields, preserving quotes."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(line_col, F.lit(SEPARATOR)), F.lit(FIELD_PATTERN)
    )
    return F.when(F.col(line_col).contains('"'), quote_aware_split).otherwise(
        F.split(line_col, SEPARATOR)
    )


def _unquote_field(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _unquote_column(name: str) -> Column:
    return _unquote_field(F.col(name)).alias(name)
