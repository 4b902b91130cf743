"""What needs attention: the critical rows of a report, their business risk, and the summary of a run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.dates import month_start
from tieout.functions.text import plain_number
from tieout.functions.trades import gap, has_status, is_critical, is_mismatch, total
from tieout.rules import (
    DEFAULT_RULES,
    MATCHED,
    MISSING_IN_BANK,
    MISSING_IN_EXCHANGE,
    Rules,
)
from tieout.schemas import (
    ALERT_SCHEMA,
    ALERT_COLUMN_MAPPING,
    AMOUNT_TOTAL_TYPE,
    NOTIONAL_TOTAL_TYPE,
    SUMMARY_SCHEMA,
    VALUE_DIFF_TYPE,
)

# The business risk of a break: a trade that was never booked, a booking without a trade, or a wrong amount.
REVENUE_LEAKAGE = "Revenue leakage"
OVERPAYMENT = "Overpayment"
FINANCIAL_GAP = "Financial gap"

SUMMARY_LINE_FORMAT = "%-25s: %s"


def risk() -> Column:
    """The business risk of a report row; null if it is matched."""
    return (
        F.when(has_status(MISSING_IN_BANK), REVENUE_LEAKAGE)
        .when(has_status(MISSING_IN_EXCHANGE), OVERPAYMENT)
        .when(is_mismatch(), FINANCIAL_GAP)
    )


def rename_to_alert_columns(report: DataFrame) -> DataFrame:
    """The report under the column names that alerts use."""
    return report.withColumnsRenamed(ALERT_COLUMN_MAPPING)


def critical_alerts(report: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The rows of a report or comparison that raise an alert, each with its ``risk``."""
    alerts = rename_to_alert_columns(
        report.filter(is_critical(rules.alert_threshold)).withColumn("risk", risk())
    )
    return alerts.select(*(name for name in ALERT_SCHEMA if name in alerts.columns))


def build_summary_aggregates(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """The aggregates that summarize report rows. The amount covers all rows, not just the critical ones."""
    return [
        F.count("*").alias("total_contracts"),
        F.count_if(has_status(MATCHED)).alias("matched"),
        F.count_if(is_mismatch()).alias("discrepancies"),
        F.count_if(has_status(MISSING_IN_BANK)).alias("missing_trades"),
        F.count_if(has_status(MISSING_IN_EXCHANGE)).alias("missing_invoices"),
        F.count_if(is_critical(rules.alert_threshold)).alias("critical_alerts"),
        total(gap()).alias("total_discrepancy_amount"),
    ]


def summarize_report(report: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The summary of a report: exactly one row, all zeros if the report is empty."""
    return report.agg(*build_summary_aggregates(rules))


def summary_rows(summary: DataFrame) -> DataFrame:
    """The summary as one labelled line per figure."""

    def line(row_no: int, field: str) -> Column:
        label = F.lit(field.replace("_", " ").title())
        text = (
            plain_number(field, 1, 8)
            if SUMMARY_SCHEMA[field] == VALUE_DIFF_TYPE
            else F.col(field).cast("string")
        )
        return F.struct(
            F.lit(row_no).alias("row_no"),
            label.alias("label"),
            F.col(field).cast(VALUE_DIFF_TYPE).alias("figure"),
            F.format_string(SUMMARY_LINE_FORMAT, label, text).alias("summary_line"),
        )

    return summary.select(
        F.inline(
            F.array(
                *(line(row_no, field) for row_no, field in enumerate(SUMMARY_SCHEMA, 1))
            )
        )
    )


def summary_subtotals(report: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The summary per product and month, per product, per month and in total, told apart by ``grain``."""
    cells = report.groupBy(
        "product", month_start("trade_date").alias("trade_month")
    ).agg(*build_summary_aggregates(rules))
    grains = cells.selectExpr(
        """stack(4, 'PRODUCT_MONTH', product, trade_month, 'PRODUCT', product, NULL,
                    'MONTH', NULL, trade_month, 'TOTAL', NULL, NULL) AS (grain, product, trade_month)""",
        *SUMMARY_SCHEMA,
    )
    # The summary of no rows is all zeros, which gives even an empty report its total.
    zeros = summarize_report(report.filter("false"), rules).withColumn(
        "grain", F.lit("TOTAL")
    )
    return (
        grains.unionByName(zeros, allowMissingColumns=True)
        .groupBy("grain", "product", "trade_month")
        .agg(*(F.sum(field).alias(field) for field in SUMMARY_SCHEMA))
    )


def aggregate_by_status(comparison: DataFrame) -> DataFrame:
    """The number of report rows, source rows and the money in each status."""
    return comparison.groupBy("recon_status").agg(
        F.count("*").alias("contracts"),
        F.sum("bank_records").alias("bank_records"),
        F.sum("exchange_records").alias("exchange_records"),
        F.sum("bank_value").cast(AMOUNT_TOTAL_TYPE).alias("bank_value"),
        F.sum("exchange_value").cast(NOTIONAL_TOTAL_TYPE).alias("exchange_value"),
        F.sum(gap()).alias("gross_diff"),
    )
