"""Incrementally update the reconciliation report from both streaming feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tieout.operators.report import aggregate_totals, compare
from tieout.operators.timeline import compute_load_deltas, apply_deltas
from tieout.plans.staging import materialize, run_concurrently
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sources.store import Store
from tieout.sources.tables import (
    LEDGER,
    LIVE_REPORT,
    TRANSACTIONS,
    build_report_rules_metadata,
    is_current,
)
from tieout.streaming.loads import prepare_arrivals, prepare_raw_messages
from tieout.streaming.pieces import (
    DEFAULT_MICRO_BATCH_CONFIG,
    MicroBatchConfig,
    start_micro_batch_query,
    split_feeds,
    stream_both_feeds,
)

HAS_RECORDS_FILTER = "bank_records + exchange_records > 0"


def start_live_report(
    spark: SparkSession,
    fills_path: str,
    messages_path: str,
    location: str,
    rules: Rules = DEFAULT_RULES,
    batch_config: MicroBatchConfig = DEFAULT_MICRO_BATCH_CONFIG,
) -> StreamingQuery:
    """Ingest both feeds as they arrive, and update ``live_report`` in the same commit as each micro-batch.

    Each micro-batch retracts the old values of corrected fills and adds the new ones, so it aggregates and writes
    only the affected rows, regardless of the size or age of their groups.
    """

    def prepare_batch(store: Store, batch_df: DataFrame) -> None:
        rebuild_live_report_if_stale(store, rules)
        fills, messages = split_feeds(batch_df)
        (old_fills, new_fills), transactions = run_concurrently(
            spark,
            lambda: prepare_arrivals(store, fills),
            lambda: prepare_raw_messages(store, messages),
        )
        # Aggregate to one row per key and materialize, since the key lookup makes several passes.
        deltas_df = materialize(
            aggregate_totals(
                compute_load_deltas(old_fills, new_fills, transactions, rules)
            )
        )
        store.prepare(
            LIVE_REPORT.upsert(
                apply_deltas(store.look_up(LIVE_REPORT, deltas_df), deltas_df, rules)
            )
        )

    feeds = stream_both_feeds(spark, fills_path, messages_path, batch_config)
    return start_micro_batch_query(
        feeds, location, "live_report", prepare_batch, batch_config
    )


def read_live_report(store: Store) -> DataFrame:
    """Read the live report, excluding groups left empty by an out-of-order version of their only fill."""
    return store.read(LIVE_REPORT).filter(HAS_RECORDS_FILTER)


def rebuild_live_report_if_stale(store: Store, rules: Rules) -> None:
    """Fully rebuild the live report if it is missing, used different rules, or predates another job's load."""
    if not is_current(store, LIVE_REPORT, rules):
        report_df = compare(store.read(LEDGER), store.read(TRANSACTIONS), rules)
        store.commit(
            LIVE_REPORT.replace(report_df),
            notes=build_report_rules_metadata(LIVE_REPORT, rules),
        )
