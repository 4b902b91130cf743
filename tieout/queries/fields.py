"""Individual fields as parsed by the loads and the report, for tracing an unexpected value back to its raw input."""

from pyspark.sql import DataFrame, SparkSession

from tieout.functions import parsing, trades
from tieout.operators.fills import NUMBER_FIELDS, validate_fills, cast_fill_fields
from tieout.operators.report import to_exchange_entries
from tieout.schemas import FILL_FIELDS, FILL_KEY
from tieout.sources.dataset import Dataset


def fill_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every incoming fill, valid or not, and add its reference, completeness flag, value and UTC timestamp."""
    return validate_fills(Dataset(spark, data_dir).fill_feed).select(
        "arrival_no",
        trades.fill_ref().alias("fill_ref"),
        "trade_date_aest",
        "trade_date_utc",
        *NUMBER_FIELDS,
        "is_complete",
        "total_value",
    )


def missing_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw fields of every incoming fill, with missing-value tokens replaced by null."""
    fields = (parsing.missing_to_null(name).alias(name) for name in FILL_FIELDS)
    return Dataset(spark, data_dir).fill_feed.select("arrival_no", *fields)


def decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each incoming fill's three numeric fields from decimal-comma strings, to seven decimal places."""
    return cast_fill_fields(Dataset(spark, data_dir).fill_feed).select(
        "arrival_no", *NUMBER_FIELDS
    )


def day_first_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each incoming fill's trade date from day/month/year format."""
    return cast_fill_fields(Dataset(spark, data_dir).fill_feed).select(
        "arrival_no", "trade_date_aest"
    )


def local_midnight_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the start of each incoming fill's trade date from Sydney time to UTC."""
    return fill_transform(spark, data_dir).select(
        "arrival_no", "trade_date_aest", "trade_date_utc"
    )


def completeness_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each incoming fill has both a price and a quantity."""
    return fill_transform(spark, data_dir).select("arrival_no", "is_complete")


def fill_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price times quantity for each incoming fill."""
    return fill_transform(spark, data_dir).select(
        "arrival_no", "quantity", "price", "total_value"
    )


def fill_ref(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference that identifies each ledger fill in reports and warnings."""
    return Dataset(spark, data_dir).ledger.select(
        *FILL_KEY, trades.fill_ref().alias("fill_ref")
    )


def exchange_trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade date that the report assigns to each transaction."""
    entries = to_exchange_entries(Dataset(spark, data_dir).transactions)
    return entries.selectExpr(
        "source_id AS unique_id", "traded_at AS trade_date_utc", "trade_date"
    )


def unsigned_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's quantity and notional as used in the report, without the negative sign on sells."""
    entries = to_exchange_entries(Dataset(spark, data_dir).transactions)
    return entries.selectExpr(
        "source_id AS unique_id", "quantity", "amount AS notional"
    )
