"""Track how the report changes as fills, corrections and messages arrive.

Incoming records are converted to *deltas*: signed amounts added to the totals of a report key. A cumulative sum of
the deltas gives the report at the end of every period in a single pass, instead of one rebuild per period. All
windows in this module run over rows pre-aggregated to one per key and period.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.trades import gap, is_critical
from tieout.operators.ledger import (
    UPDATABLE_COLUMNS,
    IMMUTABLE_COLUMNS,
    merge_versions,
    with_audit_timestamps,
    get_existing_fills,
)
from tieout.operators.messages import get_new_transactions
from tieout.operators.report import (
    TOTAL_COLUMNS,
    aggregate_totals,
    with_total_columns,
    to_bank_entries,
    classify_totals,
    build_entries,
    to_exchange_entries,
)
from tieout.plans.groups import join_null_safe
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import (
    COMPARISON_SCHEMA,
    FILL_KEY,
    MATCH_KEY,
    REPORT_METRICS_SCHEMA,
    REPORT_KEY,
)

RAISED = "RAISED"
CLEARED = "CLEARED"
STILL_OPEN = "STILL OPEN"

MESSAGE_RECEIPT_ORDER = ("received_at", "message_no")


def build_ledger_snapshots(existing_fills: DataFrame, fills: DataFrame) -> DataFrame:
    """Return each fill's ledger row at the end of every ``period`` it was sent in, applying updates in receipt order.

    ``existing_fills`` holds the ledger rows for these fills; other rows are ignored. ``was`` holds a fill's quantity
    and value before the period (null for a new fill), and ``is_latest`` flags its latest snapshot.
    """
    receipt_order = F.struct("received_at", "arrival_no")
    updates = merge_versions(
        with_audit_timestamps(fills),
        (*FILL_KEY, "period"),
        receipt_order,
        receipt_order,
    )
    period_window = Window.partitionBy(*FILL_KEY).orderBy("period")
    return (
        existing_fills.unionByName(updates, allowMissingColumns=True)
        .select(
            *FILL_KEY,
            "period",
            *UPDATABLE_COLUMNS,
            F.first(F.struct(*IMMUTABLE_COLUMNS)).over(period_window).alias("fixed"),
            F.lag(F.struct("quantity", "total_value")).over(period_window).alias("was"),
            F.lead("period").over(period_window).isNull().alias("is_latest"),
        )
        .filter("period IS NOT NULL")
        .select("*", "fixed.*")
        .drop("fixed")
    )


def period_movements(
    ledger_snapshots: DataFrame, transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute deltas from the output of ``build_ledger_snapshots`` and new transactions with a ``period`` column."""
    bank_deltas = with_total_columns(
        to_bank_entries(ledger_snapshots, keep=("period", "was"))
    ).withColumns(
        {
            "bank_quantity": F.expr("quantity - coalesce(was.quantity, 0)"),
            "bank_value": F.expr("coalesce(amount, 0) - coalesce(was.total_value, 0)"),
            "bank_records": F.expr("IF(was IS NULL, 1, 0)"),
        }
    )
    return _union_totals(
        bank_deltas,
        with_total_columns(to_exchange_entries(transactions, rules, keep=("period",))),
    )


def compute_load_deltas(
    old_fills: DataFrame,
    new_fills: DataFrame,
    transactions: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the deltas for a load that replaced ledger rows and inserted transactions."""
    reversals = with_total_columns(to_bank_entries(old_fills)).withColumns(
        {name: -F.col(name) for name in TOTAL_COLUMNS}
    )
    return _union_totals(
        reversals, with_total_columns(build_entries(new_fills, transactions, rules))
    )


def apply_deltas(
    comparison: DataFrame, deltas: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply deltas to a comparison, or to just its affected rows, and reclassify the totals."""
    return classify_totals(aggregate_totals(_union_totals(comparison, deltas)), rules)


def build_report_timeline(
    opening_totals: DataFrame,
    deltas: DataFrame,
    rules: Rules = DEFAULT_RULES,
    *,
    reduced: bool = False,
) -> DataFrame:
    """Return every version of each report row, valid from ``period`` (null for the opening state) to ``next_period``.

    Set ``reduced`` to skip aggregation when the inputs already have one row per key and period.
    """
    period_window = Window.partitionBy(*REPORT_KEY).orderBy("period")
    running_totals = {
        name: F.sum(name).over(period_window).cast(COMPARISON_SCHEMA[name])
        for name in TOTAL_COLUMNS
    }
    totals = _union_totals(opening_totals, deltas)
    period_totals = (
        totals if reduced else aggregate_totals(totals, (*REPORT_KEY, "period"))
    )
    return classify_totals(
        period_totals.withColumns(
            running_totals | {"next_period": F.lead("period").over(period_window)}
        ),
        rules,
    )


def replay_timeline(
    ledger: DataFrame,
    transactions: DataFrame,
    fills: DataFrame,
    messages: DataFrame,
    rules: Rules = DEFAULT_RULES,
    date_to_period: Callable[[Column], Column] = lambda day: day,
) -> DataFrame:
    """Build a timeline by replaying both feeds' valid rows onto the stored data, by receipt date or coarser period."""

    def with_period(df: DataFrame, timestamp_col: str) -> DataFrame:
        return df.withColumn(
            "period", date_to_period(F.col(timestamp_col).cast("date"))
        )

    deltas = period_movements(
        build_ledger_snapshots(
            get_existing_fills(ledger, fills), with_period(fills, "received_at")
        ),
        with_period(
            get_new_transactions(transactions, messages, MESSAGE_RECEIPT_ORDER),
            "created_at",
        ),
        rules,
    )
    return build_report_timeline(
        with_total_columns(build_entries(ledger, transactions, rules)), deltas, rules
    )


def alert_changes(timeline: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the timeline rows where a critical alert was raised or cleared, with the period as ``change_date``."""
    transitions = _get_alert_transitions(timeline, rules).filter("period IS NOT NULL")
    return transitions.select(
        F.col("period").alias("change_date"),
        *MATCH_KEY,
        "recon_status",
        "alert_change",
        "value_diff",
    )


def compute_alert_lifetimes(
    timeline: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per interval in which a report row was critical, with its initial status and value difference.

    ``raised_on`` is null for alerts already open at the start, and ``cleared_on`` is null for alerts still open.
    """
    return (
        _get_alert_transitions(timeline, rules)
        .withColumn(
            "cleared_on",
            F.lead("period").over(Window.partitionBy(*REPORT_KEY).orderBy("period")),
        )
        .filter(F.col("alert_change") == RAISED)
        .select(
            *MATCH_KEY,
            "recon_status",
            "value_diff",
            F.col("period").alias("raised_on"),
            "cleared_on",
        )
        .withColumn("days_open", F.datediff("cleared_on", "raised_on"))
    )


def report_changes(
    old_report: DataFrame, new_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``new_rows`` that are missing from the old report or whose metrics or status changed."""
    state = F.struct(
        *REPORT_METRICS_SCHEMA,
        "recon_status",
        is_critical(rules.alert_threshold).alias("critical"),
    )
    old_states = old_report.select(*REPORT_KEY, state.alias("old"))
    joined = join_null_safe(
        new_rows.select(*REPORT_KEY, state.alias("new")), old_states, REPORT_KEY, "left"
    )
    output_columns = {
        "status": "recon_status",
        "quantity_diff": "quantity_diff",
        "value_diff": "value_diff",
    }
    return joined.filter("NOT old <=> new").select(
        *MATCH_KEY,
        *(
            F.expr(f"{version}.{column} AS {version}_{name}")
            for name, column in output_columns.items()
            for version in ("old", "new")
        ),
        _classify_alert_change(
            F.expr("old.critical IS TRUE"), F.col("new.critical")
        ).alias("alert_change"),
    )


def get_statuses_as_of(
    ledger: DataFrame,
    transactions: DataFrame,
    fills: DataFrame,
    messages: DataFrame,
    dates: Sequence[date],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Summarize the report by status as of each date, using only the valid rows received before that date."""
    cutoffs = F.array(*map(F.lit, sorted(set(dates))))

    def get_next_cutoff(day: Column) -> Column:
        return F.get(F.filter(cutoffs, lambda cutoff: cutoff > day), 0)

    before_last_cutoff = F.col("received_at").cast("date") < max(dates)
    feeds = fills.filter(before_last_cutoff), messages.filter(before_last_cutoff)
    timeline = replay_timeline(ledger, transactions, *feeds, rules, get_next_cutoff)
    start, end = F.col("period"), F.col("next_period")
    as_of_dates = F.filter(
        cutoffs,
        lambda cutoff: (start.isNull() | (start <= cutoff))
        & (end.isNull() | (cutoff < end)),
    )
    return (
        timeline.withColumn("as_of", F.explode(as_of_dates))
        .groupBy("as_of", "recon_status")
        .agg(
            F.count("*").alias("contracts"),
            F.count_if(is_critical(rules.alert_threshold)).alias("critical_alerts"),
            F.sum("value_diff").alias("net_diff"),
            F.sum(gap()).alias("gross_diff"),
        )
    )


def _get_alert_transitions(timeline: DataFrame, rules: Rules) -> DataFrame:
    critical = is_critical(rules.alert_threshold)
    was_critical = F.lag(critical, default=False).over(
        Window.partitionBy(*REPORT_KEY).orderBy("period")
    )
    changes = timeline.withColumn(
        "alert_change", _classify_alert_change(was_critical, critical)
    )
    return changes.filter(F.col("alert_change").isin(RAISED, CLEARED))


def _classify_alert_change(was_critical: Column, critical: Column) -> Column:
    return (
        F.when(critical & was_critical, STILL_OPEN)
        .when(critical, RAISED)
        .when(was_critical, CLEARED)
    )


def _union_totals(*totals: DataFrame) -> DataFrame:
    """Union DataFrames of totals, keeping the report key, the total columns and ``period`` where present."""
    columns = (*REPORT_KEY, "period", *TOTAL_COLUMNS)
    projected = (
        df.select(*(name for name in columns if name in df.columns)) for df in totals
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), projected
    )
