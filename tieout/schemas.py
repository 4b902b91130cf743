"""Column names and Spark SQL types for the inputs, the ledger and transaction tables, and the report."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

AMOUNT_TYPE = "decimal(15,4)"
PARSED_AMOUNT_TYPE = "decimal(18,7)"
AMOUNT_TOTAL_TYPE = "decimal(25,4)"
NOTIONAL_TYPE = "decimal(31,8)"
# One digit below Spark's maximum precision, so subtracting it from a bank total preserves the scale of 8.
NOTIONAL_TOTAL_TYPE = "decimal(37,8)"
QUANTITY_DIFF_TYPE = "decimal(26,4)"
VALUE_DIFF_TYPE = "decimal(38,8)"

FILL_KEY = ("trade_number", "fill_sequence")
MATCH_KEY = ("product", "counterparty", "trade_date", "direction")
# Rows without a counterparty never match across sides. lone_side holds their side and is null for all other rows.
REPORT_KEY = (*MATCH_KEY, "lone_side")

# Optional upsert flag column indicating that a row's key is not stored yet, so the row is a plain insert.
IS_NEW = "is_new_key"

# Fill and exchange message fields, as named by the source systems.
FILL_FIELDS = (
    "trade_date_aest",
    "trade_number",
    "fill_sequence",
    "product",
    "market",
    "direction",
    "quantity",
    "price",
    "counterparty",
    "fee",
)
MESSAGE_FIELDS = (
    "unique_id",
    "product",
    "trade_type",
    "direction",
    "quantity",
    "trade_price",
    "counterparty",
    "trade_date_utc",
)

RAW_FILL_SCHEMA: Schema = dict.fromkeys(FILL_FIELDS, "string")
RAW_MESSAGE_SCHEMA: Schema = dict.fromkeys(MESSAGE_FIELDS, "string")

FILL_FEED_SCHEMA: Schema = {
    "arrival_no": "bigint",
    "batch_id": "bigint",
    "received_at": "timestamp_ntz",
    **RAW_FILL_SCHEMA,
}
MESSAGE_FEED_SCHEMA: Schema = {
    "message_no": "bigint",
    "received_at": "timestamp_ntz",
    **RAW_MESSAGE_SCHEMA,
}
FILE_ARCHIVE_SCHEMA: Schema = {
    "file_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp_ntz",
    "file_text": "string",
}

LEDGER_SCHEMA: Schema = {
    "trade_number": "string",
    "fill_sequence": "int",
    "product": "string",
    "market": "string",
    "direction": "string",
    "quantity": AMOUNT_TYPE,
    "price": AMOUNT_TYPE,
    "counterparty": "string",
    "fee": AMOUNT_TYPE,
    "trade_date_aest": "date",
    "trade_date_utc": "timestamp_ntz",
    "is_complete": "boolean",
    "total_value": AMOUNT_TYPE,
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}

TRANSACTION_SCHEMA: Schema = {
    "unique_id": "string",
    "product": "string",
    "trade_type": "string",
    "direction": "string",
    "quantity": AMOUNT_TYPE,
    "trade_price": AMOUNT_TYPE,
    "counterparty": "string",
    "trade_date_utc": "timestamp_ntz",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}

# Required columns. Each applies only to the sides whose schema includes it.
NON_NULLABLE_COLUMNS = (
    *FILL_KEY,
    *(
        "unique_id",
        "product",
        "direction",
        "quantity",
        "trade_price",
        "trade_date_aest",
        "trade_date_utc",
    ),
)

MATCH_KEY_SCHEMA: Schema = {
    "product": "string",
    "counterparty": "string",
    "trade_date": "date",
    "direction": "string",
}

REVIEW_SCHEMA: Schema = {
    "review_id": "bigint",
    **MATCH_KEY_SCHEMA,
    "cause": "string",
    "reviewed_at": "timestamp_ntz",
}

REPORT_METRICS_SCHEMA: Schema = {
    "bank_quantity": AMOUNT_TOTAL_TYPE,
    "exchange_quantity": AMOUNT_TOTAL_TYPE,
    "quantity_diff": QUANTITY_DIFF_TYPE,
    "bank_value": AMOUNT_TOTAL_TYPE,
    "exchange_value": NOTIONAL_TOTAL_TYPE,
    "value_diff": VALUE_DIFF_TYPE,
}

REPORT_SCHEMA: Schema = {
    **MATCH_KEY_SCHEMA,
    **REPORT_METRICS_SCHEMA,
    "bank_refs": "string",
    "exch_refs": "string",
    "recon_status": "string",
}

# The report schema with record counts instead of source reference lists, so row size is independent of group size.
COMPARISON_SCHEMA: Schema = {
    **MATCH_KEY_SCHEMA,
    **REPORT_METRICS_SCHEMA,
    "bank_records": "bigint",
    "exchange_records": "bigint",
    "recon_status": "string",
}

# Maps report column names to alert column names.
ALERT_COLUMN_MAPPING = {
    "bank_value": "trade_total",
    "exchange_value": "invoice_total",
    "value_diff": "amount_diff",
    "recon_status": "status",
}
ALERT_SCHEMA: Schema = {
    **{
        ALERT_COLUMN_MAPPING.get(name, name): data_type
        for name, data_type in REPORT_SCHEMA.items()
    },
    "risk": "string",
}

SUMMARY_SCHEMA: Schema = {
    "total_contracts": "bigint",
    "matched": "bigint",
    "discrepancies": "bigint",
    "missing_trades": "bigint",
    "missing_invoices": "bigint",
    "critical_alerts": "bigint",
    "total_discrepancy_amount": VALUE_DIFF_TYPE,
}


def select_fields(schema: Schema, names: Iterable[str]) -> Schema:
    """Return a schema containing only the named columns."""
    return {name: schema[name] for name in names}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )
