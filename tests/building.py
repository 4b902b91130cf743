"""Builders for test rows and small datasets. All names, IDs and amounts are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timezone
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tieout import schemas
from tieout.rules import BANK_ZONE
from tieout.schemas import FILL_FIELDS, Schema

DAY = date(2025, 1, 14)
LOADED_AT = datetime(2025, 1, 14, 18)
BOM = "\N{BYTE ORDER MARK}"
HEADER = ";".join(FILL_FIELDS)

DATASET_SCHEMAS = {
    "clearing_trades": schemas.LEDGER_SCHEMA,
    "exchange_trades": schemas.TRANSACTION_SCHEMA,
    "bank_fills": schemas.FILL_FEED_SCHEMA,
    "fill_files": schemas.FILE_ARCHIVE_SCHEMA,
    "exchange_feed": schemas.MESSAGE_FEED_SCHEMA,
    "break_reviews": schemas.REVIEW_SCHEMA,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.AMOUNT_TYPE: pa.decimal128(15, 4),
}

Number = Decimal | str | int
Rows = Iterable[Mapping]


def fill(
    trade_number: str = "T1",
    sequence: int = 1,
    quantity: Number = 5,
    price: Number | None = 2,
    **other,
) -> dict:
    """Build a valid ledger row, applying any column overrides in ``other``."""
    trade_date = other.get("trade_date_aest", DAY)
    day_start_utc = datetime.combine(
        trade_date, time(), ZoneInfo(BANK_ZONE)
    ).astimezone(timezone.utc)
    price = None if price is None else Decimal(price)
    total_value = (
        None
        if price is None
        else (price * Decimal(quantity)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    )
    return {
        "trade_number": trade_number,
        "fill_sequence": sequence,
        "product": "GAS",
        "market": "MX",
        "direction": "BUY",
        "quantity": Decimal(quantity),
        "price": price,
        "counterparty": "ACME",
        "fee": Decimal(1),
        "trade_date_aest": trade_date,
        "trade_date_utc": day_start_utc.replace(tzinfo=None),
        "is_complete": price is not None,
        "total_value": total_value,
        "created_at": LOADED_AT,
        "updated_at": LOADED_AT,
    } | other


def make_transaction(
    unique_id: str = "x1", quantity: Number = 5, price: Number = 2, **other
) -> dict:
    """Build an exchange transaction row that matches ``fill`` by default."""
    return {
        "unique_id": unique_id,
        "product": "GAS",
        "trade_type": "FUT",
        "direction": "BUY",
        "quantity": Decimal(quantity),
        "trade_price": Decimal(price),
        "counterparty": "ACME",
        "trade_date_utc": datetime.combine(DAY, time(10)),
        "created_at": LOADED_AT,
        "updated_at": LOADED_AT,
    } | other


def make_feed_fill(arrival_no: int = 1, **other) -> dict:
    """Build a valid fill feed row that is a redelivery of the ``fill`` row by default."""
    raw_values = (
        "14/01/2025",
        "T1",
        "1",
        "GAS",
        "MX",
        "BUY",
        "5",
        "2,00",
        "ACME",
        "1,00",
    )
    envelope = {
        "arrival_no": arrival_no,
        "batch_id": 1,
        "received_at": datetime(2025, 2, 1, 18),
    }
    return envelope | dict(zip(FILL_FIELDS, raw_values)) | other


def make_message(message_no: int = 1, **other) -> dict:
    """Build a valid exchange feed row that is a redelivery of the ``make_transaction`` row by default."""
    raw_values = ("x1", "GAS", "FUT", "BUY", "5", "2.00", "ACME", "2025-01-14 10:00:00")
    envelope = {"message_no": message_no, "received_at": datetime(2025, 2, 1, 18)}
    return envelope | dict(zip(schemas.MESSAGE_FIELDS, raw_values)) | other


def csv_line(**other: str) -> str:
    """Format a ``make_feed_fill`` row as a CSV line in ``HEADER`` column order."""
    return ";".join(make_feed_fill(**other)[field] for field in FILL_FIELDS)


def make_arrow_table(rows: Rows, schema: Schema) -> pa.Table:
    """Create an Arrow table from the rows."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(spark: SparkSession, rows: Rows, schema: Schema) -> DataFrame:
    """Create a DataFrame from the rows."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schemas.to_ddl(schema))


def sides(
    spark: SparkSession, fills: Rows, transactions: Rows
) -> tuple[DataFrame, DataFrame]:
    """Create the ledger and exchange transaction DataFrames."""
    return make_df(spark, fills, schemas.LEDGER_SCHEMA), make_df(
        spark, transactions, schemas.TRANSACTION_SCHEMA
    )


def write_parquet(path: Path, rows: Rows, schema: Schema) -> str:
    """Write the rows as one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_dataset(data_dir: Path, **tables: Rows) -> str:
    """Write a dataset directory and return its path. Omitted tables are written empty."""
    for name, schema in DATASET_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, ()), schema)
    return str(data_dir)
