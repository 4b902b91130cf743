"""Emit each day's newly raised and cleared alerts exactly once.

A receipt day is *closed* once both feeds have advanced past it. Until then its rows are buffered in the store,
so the results do not depend on micro-batch boundaries or on which feed is ahead.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tieout.jobs.feeds import prepare_messages
from tieout.operators.fills import accepted, validate_fills, rejected
from tieout.operators.messages import validate_messages
from tieout.operators.report import aggregate_totals
from tieout.operators.timeline import (
    MESSAGE_RECEIPT_ORDER,
    alert_changes,
    build_ledger_snapshots,
    period_movements,
    build_report_timeline,
)
from tieout.plans.staging import materialize, run_concurrently
from tieout.rules import BANK, DEFAULT_RULES, EXCHANGE, Rules
from tieout.schemas import REPORT_KEY
from tieout.sources.store import Store
from tieout.sources.tables import (
    ALERT_CHANGES,
    LEDGER,
    LIVE_REPORT,
    REJECTED_FILLS,
    WAITING_FILLS,
    WAITING_MESSAGES,
)
from tieout.streaming.live_report import (
    HAS_RECORDS_FILTER,
    rebuild_live_report_if_stale,
)
from tieout.streaming.pieces import (
    DEFAULT_MICRO_BATCH_CONFIG,
    MicroBatchConfig,
    start_micro_batch_query,
    split_feeds,
    stream_both_feeds,
)

# Commit metadata stores dates as days since the epoch, as Spark does.
EPOCH = date(1970, 1, 1)
MIN_EPOCH_DAY = (date.min - EPOCH).days
LATEST_DAYS_METADATA_KEY = "latest_day_of_receipt"
OPEN_DAY_METADATA_KEY = "first_open_day"


def start_alert_changes(
    spark: SparkSession,
    fills_path: str,
    messages_path: str,
    location: str,
    rules: Rules = DEFAULT_RULES,
    batch_config: MicroBatchConfig = DEFAULT_MICRO_BATCH_CONFIG,
) -> StreamingQuery:
    """Ingest both feeds and append to ``alert_changes`` as days close. Each feed must arrive in receipt order."""

    def prepare_batch(store: Store, batch_df: DataFrame) -> None:
        rebuild_live_report_if_stale(store, rules)
        fills, messages = split_feeds(batch_df)
        pending_dfs = store.read(WAITING_FILLS).union(fills), store.read(
            WAITING_MESSAGES
        ).union(messages)
        _process_closed_days(
            _update_watermark_day(store, batch_df), store, *pending_dfs, rules
        )

    feeds = stream_both_feeds(spark, fills_path, messages_path, batch_config)
    return start_micro_batch_query(
        feeds, location, "alert_changes", prepare_batch, batch_config
    )


def close_days(
    spark: SparkSession,
    location: str,
    rules: Rules = DEFAULT_RULES,
    through: date | None = None,
) -> None:
    """Close all days up to and including ``through`` (default: the latest seen) without waiting for both feeds.

    Call this between runs of the stream: at the end of the input, or nightly if a feed can go idle.
    """
    store = Store(spark, location)
    if LATEST_DAYS_METADATA_KEY not in store.notes:
        return
    rebuild_live_report_if_stale(store, rules)
    last_day = (
        (through - EPOCH).days
        if through
        else max(store.notes[LATEST_DAYS_METADATA_KEY].values())
    )
    pending_dfs = store.read(WAITING_FILLS), store.read(WAITING_MESSAGES)
    _process_closed_days(last_day + 1, store, *pending_dfs, rules)
    store.commit()


def _update_watermark_day(store: Store, batch_df: DataFrame) -> int:
    """Record each feed's latest receipt day in the commit metadata, and return the earlier one as the watermark."""
    latest_days = store.notes.setdefault(
        LATEST_DAYS_METADATA_KEY, dict.fromkeys((BANK, EXCHANGE), MIN_EPOCH_DAY)
    )
    for side, day in (
        batch_df.groupBy("side").agg(F.max(_to_epoch_day("received_at"))).collect()
    ):
        latest_days[side] = max(latest_days[side], day)
    return min(latest_days.values())


def _process_closed_days(
    open_day: int, store: Store, fills: DataFrame, messages: DataFrame, rules: Rules
) -> None:
    """Apply all rows received before ``open_day`` in a single pass, and buffer the rest."""
    previous_open_day = store.notes.get(OPEN_DAY_METADATA_KEY, MIN_EPOCH_DAY)
    store.notes[OPEN_DAY_METADATA_KEY] = max(open_day, previous_open_day)

    def to_effective_date(timestamp_col: str) -> Column:
        # Late rows whose day is already closed are assigned to the first open day.
        return F.date_from_unix_date(
            F.greatest(_to_epoch_day(timestamp_col), F.lit(previous_open_day))
        )

    is_day_closed = F.unix_date(to_effective_date("received_at")) < open_day

    def materialize_fills() -> tuple[DataFrame, DataFrame]:
        validated_df = materialize(validate_fills(fills.filter(is_day_closed)))
        accepted_df = accepted(validated_df).withColumn(
            "period", to_effective_date("received_at")
        )
        return validated_df, materialize(
            build_ledger_snapshots(
                store.look_up(LEDGER, accepted_df, exact=False), accepted_df
            )
        )

    def prepare_transactions() -> DataFrame:
        validated_df = materialize(validate_messages(messages.filter(is_day_closed)))
        return prepare_messages(store, validated_df, MESSAGE_RECEIPT_ORDER).withColumn(
            "period", to_effective_date("created_at")
        )

    (validated_fills, fills_by_day), transactions = run_concurrently(
        store.spark, materialize_fills, prepare_transactions
    )
    # Aggregate to one row per key and day and materialize, since the key lookup makes several passes.
    deltas_df = materialize(
        aggregate_totals(
            period_movements(fills_by_day, transactions, rules), (*REPORT_KEY, "period")
        )
    )
    initial_state_df = store.look_up(LIVE_REPORT, deltas_df, exact=False).filter(
        HAS_RECORDS_FILTER
    )
    # Filter out the extra keys returned by the inexact lookup, which have only an initial state.
    has_deltas = "period IS NOT NULL OR next_period IS NOT NULL"
    timeline_df = materialize(
        build_report_timeline(initial_state_df, deltas_df, rules, reduced=True).filter(
            has_deltas
        )
    )
    store.prepare(
        LEDGER.upsert(fills_by_day.filter("is_latest")),
        REJECTED_FILLS.upsert(rejected(validated_fills)),
        LIVE_REPORT.upsert(timeline_df.filter("next_period IS NULL")),
        ALERT_CHANGES.append(alert_changes(timeline_df, rules)),
        WAITING_FILLS.replace(fills.filter(~is_day_closed)),
        WAITING_MESSAGES.replace(messages.filter(~is_day_closed)),
    )


def _to_epoch_day(timestamp_col: str) -> Column:
    return F.unix_date(F.col(timestamp_col).cast("date"))
