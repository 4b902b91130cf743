"""Feed monitoring: field-level data quality, late arrivals, unpriced fills and hourly activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.dates import hour_start, month_start, whole_seconds_between
from tieout.functions.faults import MALFORMED, MISSING, OUT_OF_RANGE
from tieout.functions.parsing import missing_to_null, cast_to_amount
from tieout.functions.trades import total
from tieout.operators.fills import NUMBER_FIELDS, FIELD_PARSERS, field_fault_sql
from tieout.operators.report import to_exchange_entries
from tieout.plans.groups import Groups, min_of
from tieout.plans.joins import anti_join
from tieout.plans.staging import materialize
from tieout.rules import BANK, EXCHANGE
from tieout.schemas import FILL_FIELDS, FILL_KEY

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"


def profile_fields(feed: DataFrame) -> DataFrame:
    """Count missing, malformed, out-of-range and distinct values per received month and fill field."""
    unpivoted = feed.select(
        month_start(F.col("received_at").cast("date")).alias("received_month"),
        *(missing_to_null(name).alias(name) for name in FILL_FIELDS),
    ).unpivot("received_month", list(FILL_FIELDS), "field_name", "text")
    # Aggregate first so that each distinct value is parsed only once.
    value_counts = unpivoted.groupBy("received_month", "field_name", "text").agg(
        F.count("*").alias("occurrences")
    )
    error_type = F.col("fault")
    return (
        _with_validation_error(value_counts)
        .groupBy("received_month", "field_name")
        .agg(
            total("occurrences").alias("row_count"),
            total("occurrences", error_type == MISSING).alias("missing_count"),
            total("occurrences", error_type == MALFORMED).alias("malformed_count"),
            total("occurrences", error_type == OUT_OF_RANGE).alias(
                "out_of_range_count"
            ),
            F.count("text").alias("distinct_count"),
            F.max(F.length("text")).alias("max_length"),
        )
    )


def count_validation_errors(
    validated_fills: DataFrame, validated_messages: DataFrame
) -> DataFrame:
    """Count rows per side, field and validation error type."""
    reasons_by_side = validated_fills.select(
        F.lit(BANK).alias("side"), "reasons"
    ).union(validated_messages.select(F.lit(EXCHANGE), "reasons"))
    return (
        reasons_by_side.selectExpr(
            "side", "explode(str_to_map(reasons)) AS (field_name, fault)"
        )
        .groupBy("side", "field_name", "fault")
        .agg(F.count("*").alias("row_count"))
    )


def count_late_arrivals(
    ledger: DataFrame, transactions: DataFrame, fills: DataFrame, messages: DataFrame
) -> DataFrame:
    """Count the new records in the valid feeds by side and by lag in days from trade date to first arrival."""

    def compute_lags(
        side: str,
        incoming: DataFrame,
        existing: DataFrame,
        keys: list[str],
        order_col: str,
        date_col: str,
    ) -> DataFrame:
        first_arrivals = incoming.groupBy(*keys).agg(
            F.expr(
                f"min_by(datediff(DATE(received_at), DATE({date_col})), {order_col}) AS lag_days"
            )
        )
        return anti_join(materialize(first_arrivals), existing, keys).select(
            F.lit(side).alias("side"), "lag_days"
        )

    counts = (
        compute_lags(
            BANK, fills, ledger, list(FILL_KEY), "arrival_no", "trade_date_aest"
        )
        .union(
            compute_lags(
                EXCHANGE,
                messages,
                transactions,
                ["unique_id"],
                "message_no",
                "trade_date_utc",
            )
        )
        .groupBy("side", "lag_days")
        .agg(F.count("*").alias("row_count"))
    )
    # After aggregation each side has one row per lag, so the date range bounds partition size.
    side_window = Window.partitionBy("side")
    running_total = F.sum("row_count").over(side_window.orderBy("lag_days"))
    return counts.withColumn(
        "cumulative_share", running_total / F.sum("row_count").over(side_window)
    )


def find_unpriced_intervals(
    fills: DataFrame, open_intervals: DataFrame | None = None
) -> DataFrame:
    """Find the intervals in which a fill had no price, from its first unpriced row to its next priced row.

    ``open_intervals`` are carried over from the rows preceding ``fills`` and are either extended or closed.
    """
    events = fills.selectExpr(
        *FILL_KEY,
        "arrival_no",
        "received_at",
        "IF(price IS NULL, 1L, 0L) AS unpriced_rows",
    )
    if open_intervals is not None:
        events = events.union(
            open_intervals.select(*FILL_KEY, "opened_no", "opened_at", "unpriced_rows")
        )
    priced_arrival = F.when(
        F.col("unpriced_rows") == 0, F.struct("arrival_no", "received_at")
    )
    return (
        Groups.of(events, FILL_KEY)
        .with_preceding(events, [F.desc("arrival_no")], closing=min_of(priced_arrival))
        .filter("unpriced_rows > 0")
        .groupBy(*FILL_KEY, "closing")
        .agg(
            F.min("arrival_no").alias("opened_no"),
            F.min_by("received_at", "arrival_no").alias("opened_at"),
            F.sum("unpriced_rows").alias("unpriced_rows"),
        )
        .select(
            "opened_no",
            *FILL_KEY,
            "opened_at",
            F.col("closing.received_at").alias("closed_at"),
            whole_seconds_between(
                F.col("opened_at"), F.col("closing.received_at")
            ).alias("wait_seconds"),
            "unpriced_rows",
        )
    )


def update_hourly_totals(
    hourly_totals: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Merge new ``transactions`` into the totals per product and trading hour, returning only the affected rows."""
    keys = ["product", "hour_start"]
    increments = to_exchange_entries(transactions, keep=("created_at",)).select(
        "product",
        hour_start(F.col("traded_at")).alias("hour_start"),
        F.lit(1).alias("transactions"),
        F.col("quantity").alias("volume"),
        F.col("amount").alias("notional"),
        F.col("price").alias("low_price"),
        F.col("price").alias("high_price"),
        F.expr(
            f"INT(created_at > traded_at + {LATENESS_THRESHOLD}) AS late_transactions"
        ),
    )
    agg_funcs = {name: F.sum for name in increments.columns[len(keys) :]} | {
        "low_price": F.min,
        "high_price": F.max,
    }
    affected_totals = hourly_totals.join(
        increments.select(*keys).distinct(), keys, "left_semi"
    )
    return (
        affected_totals.unionByName(increments)
        .groupBy(*keys)
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
    )


def _with_validation_error(field_values: DataFrame) -> DataFrame:
    """Validate each ``text`` for its ``field_name`` and add the error as ``fault``. All fields are treated as required."""
    parsed_columns = {
        name: F.when(F.col("field_name") == name, parser("text"))
        for name, parser in FIELD_PARSERS.items()
    }
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {field_fault_sql(name, 'text', name, required=True)}"
        for name in FIELD_PARSERS
    )
    return (
        field_values.withColumns(parsed_columns)
        .withColumns({name: cast_to_amount(name) for name in NUMBER_FIELDS})
        .withColumn(
            "fault",
            F.expr(
                f"CASE field_name {when_clauses} ELSE IF(text IS NULL, '{MISSING}', NULL) END"
            ),
        )
    )
