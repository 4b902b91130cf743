"""Break and position trends over time.

All windows in this module run over daily aggregates, so partition size is bounded by the number of days,
regardless of a product's or counterparty's trading volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.trades import gap, is_break, total
from tieout.rules import DEFAULT_RULES, Rules

POSITION_TYPE = "decimal(36,4)"
PRODUCT_COUNTERPARTY_KEY = ("product", "counterparty")


def compute_daily_trend(report: DataFrame) -> DataFrame:
    """Compute daily and rolling 7-day break metrics for every calendar day in each product's trade date range."""
    metrics = {
        "contracts": F.count("*"),
        "breaks": F.count_if(is_break()),
        "gross_diff": F.sum(gap()),
    }
    daily_totals = report.groupBy(
        "product", F.col("trade_date").alias("traded_on")
    ).agg(*(metric.alias(name) for name, metric in metrics.items()))
    next_trading_day = F.lead("traded_on").over(
        Window.partitionBy("product").orderBy("traded_on")
    )
    calendar_days = (
        daily_totals.withColumn(
            "quiet_until", F.coalesce(F.date_sub(next_trading_day, 1), "traded_on")
        )
        .withColumn(
            "trade_date",
            F.expr("explode(sequence(unix_date(traded_on), unix_date(quiet_until)))"),
        )
        .selectExpr(
            "product",
            "date_from_unix_date(trade_date) AS trade_date",
            *(
                f"IF(trade_date = unix_date(traded_on), {name}, 0) AS {name}"
                for name in metrics
            ),
        )
    )
    rolling_window = (
        Window.partitionBy("product")
        .orderBy("trade_date")
        .rowsBetween(-6, Window.currentRow)
    )
    rolling_totals = calendar_days.withColumns(
        {f"{name}_7d": F.sum(name).over(rolling_window) for name in metrics}
    )
    return rolling_totals.withColumn(
        "break_rate_7d", F.try_divide("breaks_7d", "contracts_7d")
    )


def find_break_streaks(report: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of consecutive trading days with a break for each product and counterparty."""
    daily_totals = (
        report.filter("counterparty IS NOT NULL")
        .groupBy(*PRODUCT_COUNTERPARTY_KEY, "trade_date")
        .agg(
            F.count_if(is_break()).alias("breaks"),
            total(gap(), is_break()).alias("gross_diff"),
        )
    )
    date_window = Window.partitionBy(*PRODUCT_COUNTERPARTY_KEY).orderBy("trade_date")
    # Gaps and islands: all days in a streak share the same running count of break-free days.
    with_streak_ids = daily_totals.withColumns(
        {
            "clean_days": F.count_if(F.col("breaks") == 0).over(date_window),
            "is_last": F.lead("trade_date").over(date_window).isNull(),
        }
    )
    return (
        with_streak_ids.filter("breaks > 0")
        .groupBy(*PRODUCT_COUNTERPARTY_KEY, "clean_days")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            F.count("*").alias("trading_days"),
            F.sum("breaks").alias("breaks"),
            F.sum("gross_diff").alias("gross_diff"),
            F.bool_or("is_last").alias("is_open"),
        )
        .filter(F.col("trading_days") >= min_days)
        .drop("clean_days")
    )


def compute_position_drift(
    report: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each side's running net position by product and counterparty, the drift, and when they last agreed."""

    def sum_net_quantity(side: str) -> Column:
        signed_sql = f"CASE direction WHEN 'BUY' THEN {side}_quantity WHEN 'SELL' THEN -{side}_quantity ELSE 0 END"
        return F.expr(f"CAST(sum({signed_sql}) AS {POSITION_TYPE}) AS {side}_net")

    sides = ("bank", "exchange")
    date_window = Window.partitionBy(*PRODUCT_COUNTERPARTY_KEY).orderBy("trade_date")
    agreed_date = F.when(
        F.abs("drift") <= rules.quantity_tolerance, F.col("trade_date")
    )
    return (
        report.groupBy(*PRODUCT_COUNTERPARTY_KEY, "trade_date")
        .agg(*map(sum_net_quantity, sides))
        .withColumns(
            {
                f"{side}_position": F.sum(f"{side}_net")
                .over(date_window)
                .cast(POSITION_TYPE)
                for side in sides
            }
        )
        .withColumn("drift", F.col("bank_position") - F.col("exchange_position"))
        .withColumn("last_agreed_date", F.max(agreed_date).over(date_window))
    )
