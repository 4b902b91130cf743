"""Definitions of all tables that the jobs persist in a store."""

from pyspark.sql import DataFrame, SparkSession

from tieout import schemas
from tieout.rules import Rules
from tieout.schemas import (
    AMOUNT_TYPE,
    AMOUNT_TOTAL_TYPE,
    FILL_KEY,
    MATCH_KEY_SCHEMA,
    NOTIONAL_TOTAL_TYPE,
    QUANTITY_DIFF_TYPE,
    REPORT_KEY,
    VALUE_DIFF_TYPE,
    conform_to_schema,
    select_fields,
)
from tieout.sources.store import Store, Table

_FILL_KEY_COLUMNS = select_fields(schemas.LEDGER_SCHEMA, FILL_KEY)
_RECORD_COLUMNS = {
    "file_id": "bigint",
    "file_path": "string",
    "record_no": "bigint",
    "received_at": "timestamp_ntz",
}
_RECORD_KEY = ("file_id", "file_path", "record_no")
_ARRIVAL_COLUMNS = {"first_arrival_no": "bigint", "last_arrival_no": "bigint"}
_LONE_SIDE_COLUMNS = {"lone_side": "string"}

# The bank and exchange sides. Streams record each row's lineage in the bookkeeping columns.
LEDGER = Table("clearing_trades", schemas.LEDGER_SCHEMA, FILL_KEY, _ARRIVAL_COLUMNS)
TRANSACTIONS = Table(
    "exchange_trades",
    schemas.TRANSACTION_SCHEMA,
    ("unique_id",),
    {"message_no": "bigint"},
)

# Quarantined rows and data quality warnings. The keys make reloading a row idempotent.
REJECTED_FILLS = Table(
    "rejected_fills", {**schemas.FILL_FEED_SCHEMA, "reasons": "string"}, ("arrival_no",)
)
REJECTED_MESSAGES = Table(
    "rejected_messages",
    {**schemas.MESSAGE_FEED_SCHEMA, "reasons": "string", "deliveries": "bigint"},
    ("message_no",),
)
REJECTED_RECORDS = Table(
    "rejected_records",
    {**_RECORD_COLUMNS, "line": "string", "reasons": "string"},
    _RECORD_KEY,
)
INCOMPLETE_RECORDS = Table(
    "incomplete_records",
    {
        **_RECORD_COLUMNS,
        "fill_ref": "string",
        "missing_price": "boolean",
        "missing_quantity": "boolean",
        "warning": "string",
    },
    _RECORD_KEY,
)
WORK_LIST = Table(
    "work_list",
    {
        "side": "string",
        "row_no": "bigint",
        "received_at": "timestamp_ntz",
        "source_id": "string",
        "fill_sequence": "int",
        "outcome": "string",
        "raw_fields": "string",
        "reasons": "string",
    },
)

# Load audit and history tables.
FILE_RUNS = Table(
    "file_runs",
    {
        "file_id": "bigint",
        "file_path": "string",
        "record_count": "bigint",
        "first_bad_record": "bigint",
        "chunks_committed": "bigint",
        "rows_committed": "bigint",
        "rows_inserted": "bigint",
        "ledger_rows": "bigint",
        "status": "string",
    },
)
FILL_RECEIPTS = Table(
    "fill_receipts",
    {
        "arrival_no": "bigint",
        **_FILL_KEY_COLUMNS,
        "is_applied": "boolean",
        "run_no": "int",
    },
    ("arrival_no",),
)
FILL_HISTORY = Table(
    "fill_history",
    {
        **_FILL_KEY_COLUMNS,
        "version_no": "bigint",
        "quantity": AMOUNT_TYPE,
        "price": AMOUNT_TYPE,
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
)

# Reconciliation outputs.
REPORT = Table(
    "report", schemas.REPORT_SCHEMA, REPORT_KEY, _LONE_SIDE_COLUMNS, key_has_nulls=True
)
REPORT_REFS = Table(
    "report_refs",
    {
        **MATCH_KEY_SCHEMA,
        "side": "string",
        "page_no": "bigint",
        "ref_count": "bigint",
        "refs": "string",
    },
)
ALERTS = Table(
    "critical_alerts",
    {**schemas.ALERT_SCHEMA, "log_text": "string", "risk_text": "string"},
)
SUMMARY = Table("summary", schemas.SUMMARY_SCHEMA)
DIGEST = Table(
    "digest",
    {
        "page_no": "bigint",
        "subject": "string",
        "page_alerts": "bigint",
        "details": "string",
        "text_body": "string",
        "html_body": "string",
    },
)
REPORT_CHANGES = Table(
    "report_changes",
    {
        **MATCH_KEY_SCHEMA,
        "old_status": "string",
        "new_status": "string",
        "old_quantity_diff": QUANTITY_DIFF_TYPE,
        "new_quantity_diff": QUANTITY_DIFF_TYPE,
        "old_value_diff": VALUE_DIFF_TYPE,
        "new_value_diff": VALUE_DIFF_TYPE,
        "alert_change": "string",
    },
)

# Streaming outputs.
LIVE_REPORT = Table(
    "live_report",
    schemas.COMPARISON_SCHEMA,
    REPORT_KEY,
    _LONE_SIDE_COLUMNS,
    key_has_nulls=True,
)
ALERT_CHANGES = Table(
    "alert_changes",
    {
        "change_date": "date",
        **MATCH_KEY_SCHEMA,
        "recon_status": "string",
        "alert_change": "string",
        "value_diff": VALUE_DIFF_TYPE,
    },
)
CLOSED_EPISODES = Table(
    "closed_episodes",
    {
        "opened_no": "bigint",
        **_FILL_KEY_COLUMNS,
        "opened_at": "timestamp_ntz",
        "closed_at": "timestamp_ntz",
        "wait_seconds": "bigint",
        "unpriced_rows": "bigint",
    },
)
OPEN_EPISODES = Table("open_episodes", CLOSED_EPISODES.schema)
HOURLY_TOTALS = Table(
    "hourly_totals",
    {
        "product": "string",
        "hour_start": "timestamp_ntz",
        "transactions": "bigint",
        "volume": AMOUNT_TOTAL_TYPE,
        "notional": NOTIONAL_TOTAL_TYPE,
        "low_price": AMOUNT_TYPE,
        "high_price": AMOUNT_TYPE,
        "late_transactions": "bigint",
    },
    ("product", "hour_start"),
)

# Streaming state persisted between micro-batches.
SEEN_IDS = Table("seen_ids", {"unique_id": "string"}, ("unique_id",))
WAITING_FILLS = Table("waiting_fills", schemas.FILL_FEED_SCHEMA)
WAITING_MESSAGES = Table("waiting_messages", schemas.MESSAGE_FEED_SCHEMA)

# Model predictions, and evaluation metrics on held-out data.
BREAK_CAUSES = Table(
    "break_causes",
    {
        **MATCH_KEY_SCHEMA,
        "recon_status": "string",
        "reviewed_cause": "string",
        "is_training": "boolean",
        "predicted_cause": "string",
        "confidence": "double",
    },
)
BREAK_RISKS = Table(
    "break_risks",
    {
        **MATCH_KEY_SCHEMA,
        "fills": "bigint",
        "is_break": "boolean",
        "risk_score": "double",
    },
)
EXPECTED_FEES = Table(
    "expected_fees",
    {
        **_FILL_KEY_COLUMNS,
        "fee": AMOUNT_TYPE,
        "is_training": "boolean",
        "expected_fee": "double",
    },
)
MODEL_SCORES = Table(
    "model_scores",
    {
        "model": "string",
        "metric": "string",
        "held_out_rows": "bigint",
        "score": "double",
        "baseline_score": "double",
    },
    ("model",),
)

# Tables that batch loads and streams use for key lookups or small incremental updates.
COMPACTED_TABLES = (
    LEDGER,
    TRANSACTIONS,
    REPORT,
    LIVE_REPORT,
    HOURLY_TOTALS,
    SEEN_IDS,
    FILL_RECEIPTS,
    REJECTED_FILLS,
    REJECTED_MESSAGES,
    REJECTED_RECORDS,
    INCOMPLETE_RECORDS,
)


def read_table(
    spark: SparkSession, location: str, table: Table, *, merged: bool = True
) -> DataFrame:
    """Read a table from the store or plain Parquet data at ``location``. Fails if it is not found.

    With ``merged=False``, the result includes rows superseded by upserts.
    """
    store = Store(spark, location)
    if not store.version:
        return conform_to_schema(spark.read.parquet(location), table.schema)
    if not store.written_in(table):
        raise FileNotFoundError(f"The store at {location} does not hold {table.name}")
    return store.read(table) if merged else store.read_unmerged(table)


def build_report_rules_metadata(
    report_table: Table, rules: Rules | None
) -> dict[str, str | None]:
    """Build commit metadata recording that a report reflects its own store's source tables under ``rules``.

    Pass None if the report may not reflect them.
    """
    return {f"{report_table.name}_rules": rules and repr(rules)}


def is_current(store: Store, report_table: Table, rules: Rules) -> bool:
    """Return whether a stored report was built with ``rules`` and neither source table has been written since."""
    latest_source_version = max(
        store.written_in(LEDGER), store.written_in(TRANSACTIONS)
    )
    return (
        build_report_rules_metadata(report_table, rules).items() <= store.notes.items()
        and store.written_in(report_table) >= latest_source_version
    )
