"""Read and write break files in the bank's CSV dialect, partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.text import comma_number
from tieout.sources.fill_files import CSV_DIALECT

# Keeps each file small enough to open in a spreadsheet and to read in full in a single task.
MAX_RECORDS_PER_FILE = 100_000
MIN_SPLITS_PER_MONTH = 16

DECIMAL_PLACES = {
    "bank_quantity": 4,
    "exchange_quantity": 4,
    "bank_value": 4,
    "exchange_value": 8,
    "value_diff": 8,
}

# A record ends at the first unquoted line feed.
RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'


def write_break_files(breaks: DataFrame, path: str) -> None:
    """Write report rows as UTF-8 CSV files with headers under ``path/trade_month=yyyy-MM``. The path must not exist."""
    year = F.year("trade_date")
    month = F.month("trade_date")
    day = F.day("trade_date")
    records = breaks.select(
        F.format_string("%04d-%02d", year, month).alias("trade_month"),
        F.format_string("%02d/%02d/%04d", day, month, year).alias("trade_date"),
        "product",
        "counterparty",
        "direction",
        "recon_status",
        *(
            comma_number(name, scale).alias(name)
            for name, scale in DECIMAL_PLACES.items()
        ),
    )
    # Rebalancing coalesces a small month into few files and splits a large one across as many tasks as needed.
    salt = F.pmod(
        F.hash("trade_date", "product", "counterparty"), F.lit(MIN_SPLITS_PER_MONTH)
    )
    (
        records.withColumn("share", salt)
        .hint("rebalance", "trade_month", "share")
        .drop("share")
        .write.partitionBy("trade_month")
        .options(**CSV_DIALECT, maxRecordsPerFile=MAX_RECORDS_PER_FILE)
        .csv(
            path,
            header=True,
            encoding="UTF-8",
            lineSep="\n",
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    )


def read_break_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``trade_month`` and raw text (``csv_line``) of every record under ``path``, skipping headers."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    month = F.regexp_extract(
        "_metadata.file_path", "/trade_month=([^/]+)/[^/]+$", 1
    ).alias("trade_month")
    records = F.posexplode(F.regexp_extract_all("value", F.lit(RECORD_PATTERN))).alias(
        "position", "csv_line"
    )
    return (
        files.select(month, "value")
        .select("trade_month", records)
        .filter("position > 0")
        .drop("position")
    )
