"""Report variants that use alternative match keys, tolerances and alert thresholds."""

from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.dates import local_date_sql, month_start
from tieout.functions.text import clean_name
from tieout.functions.trades import (
    gap,
    has_status,
    is_break,
    is_critical,
    is_missing,
    total,
)
from tieout.operators.report import (
    aggregate_totals,
    with_total_columns,
    classify_totals,
    status_sql,
)
from tieout.rules import (
    BANK_ZONE,
    DEFAULT_RULES,
    MATCHED,
    QTY_MISMATCH,
    VALUE_MISMATCH,
    Rules,
)
from tieout.schemas import AMOUNT_TYPE, MATCH_KEY, REPORT_METRICS_SCHEMA, REPORT_KEY

QUANTITY_TOLERANCES = ("0", "0.0001", "0.01", "1")
VALUE_TOLERANCES = ("0", "0.01", "1", "100")
ALERT_THRESHOLDS = ("1", "10", "100", "1000", "10000")

AS_BOOKED = "AS BOOKED"
CLEAN_NAMES = "CLEAN NAMES"
BANK_DAY = "BANK DAY"
WHOLE_MONTH = "WHOLE MONTH"
REMEDIATIONS = (AS_BOOKED, CLEAN_NAMES, BANK_DAY, WHOLE_MONTH)

Amounts = Iterable[Decimal | str | int]


def build_normalized_report(
    entries: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the report on normalized names, with the number of raw ``spellings`` merged into each row."""
    # Aggregate by raw key first so that names are normalized once per group instead of once per row.
    spelling_totals = aggregate_totals(
        with_total_columns(_separate_blank_counterparties(entries))
    ).withColumns(_build_normalized_name_exprs())
    merged = aggregate_totals(
        spelling_totals, REPORT_KEY, F.count("*").alias("spellings")
    )
    return classify_totals(merged, rules).select(
        *MATCH_KEY, *REPORT_METRICS_SCHEMA, "recon_status", "spellings"
    )


def build_monthly_report(
    comparison: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the report by month so that timing differences net out, counting each row's ``daily_breaks``."""
    key = ("product", "counterparty", "trade_month", "direction")
    daily_totals = comparison.withColumn("trade_month", month_start("trade_date"))
    monthly_totals = aggregate_totals(
        daily_totals, (*key, "lone_side"), F.count_if(is_break()).alias("daily_breaks")
    )
    return classify_totals(monthly_totals, rules).select(
        *key, *REPORT_METRICS_SCHEMA, "recon_status", "daily_breaks"
    )


def build_remediation_waterfall(
    entries: DataFrame, rules: Rules = DEFAULT_RULES, bank_zone: str = BANK_ZONE
) -> DataFrame:
    """Apply ``REMEDIATIONS`` cumulatively and summarize the breaks remaining after each step to show its impact."""
    bank_day = F.expr(f"coalesce({local_date_sql('traded_at', bank_zone)}, trade_date)")
    base_totals = aggregate_totals(
        with_total_columns(_separate_blank_counterparties(entries)).withColumn(
            "bank_day", bank_day
        ),
        (*REPORT_KEY, "bank_day"),
    )

    def apply_remediation(
        remediation: str, remediated: Column, original: Column | str
    ) -> Column:
        original_col = F.col(original) if isinstance(original, str) else original
        return F.when(
            F.col("step_no") >= REMEDIATIONS.index(remediation), remediated
        ).otherwise(original_col)

    key_exprs = {
        name: apply_remediation(CLEAN_NAMES, normalized, name)
        for name, normalized in _build_normalized_name_exprs().items()
    }
    key_exprs["lone_side"] = F.when(
        key_exprs["counterparty"].isNull(), F.col("lone_side")
    )
    day = apply_remediation(BANK_DAY, F.col("bank_day"), "trade_date")
    key_exprs["trade_date"] = apply_remediation(
        WHOLE_MONTH, month_start("bank_day"), day
    )

    steps = base_totals.select(
        "*", F.posexplode(F.lit(list(REMEDIATIONS))).alias("step_no", "remedy")
    ).withColumns(key_exprs)
    return (
        classify_totals(
            aggregate_totals(steps, ("step_no", "remedy", *REPORT_KEY)), rules
        )
        .groupBy("step_no", "remedy")
        .agg(
            F.count("*").alias("contracts"),
            F.count_if(is_break()).alias("breaks"),
            F.count_if(is_critical(rules.alert_threshold)).alias("critical_alerts"),
            F.sum(gap()).alias("gross_diff"),
        )
    )


def tolerance_sweep(
    comparison: DataFrame,
    quantity_tolerances: Amounts = QUANTITY_TOLERANCES,
    value_tolerances: Amounts = VALUE_TOLERANCES,
) -> DataFrame:
    """Return status counts and the value difference waived in matched rows for each pair of tolerances."""
    settings = {
        "quantity_tolerance": quantity_tolerances,
        "value_tolerance": value_tolerances,
    }
    status = F.when(F.isnotnull("value_diff"), F.expr(status_sql(*settings)))
    return (
        _cross_join_settings(comparison, settings)
        .withColumn("recon_status", status)
        .groupBy(*settings)
        .agg(
            F.count_if(has_status(MATCHED)).alias("matched"),
            F.count_if(has_status(QTY_MISMATCH)).alias("qty_mismatches"),
            F.count_if(has_status(VALUE_MISMATCH)).alias("value_mismatches"),
            F.count_if(is_missing()).alias("missing"),
            total(gap(), has_status(MATCHED)).alias("waived_amount"),
        )
    )


def threshold_sweep(
    report: DataFrame, thresholds: Amounts = ALERT_THRESHOLDS
) -> DataFrame:
    """Return the counts and amounts of alerted and unalerted breaks for each alert threshold."""
    is_alert = is_critical(F.col("threshold"))
    is_unalerted_break = is_break() & ~is_alert
    return (
        _cross_join_settings(report, {"threshold": thresholds})
        .groupBy("threshold")
        .agg(
            F.count_if(is_alert).alias("alerts"),
            F.count_if(is_alert & ~is_missing()).alias("mismatch_alerts"),
            total(gap(), is_alert).alias("alerted_amount"),
            F.count_distinct(F.when(is_alert, F.col("counterparty"))).alias(
                "counterparties"
            ),
            F.count_if(is_unalerted_break).alias("silent_breaks"),
            total(gap(), is_unalerted_break).alias("silent_amount"),
        )
    )


def _build_normalized_name_exprs() -> dict[str, Column]:
    normalized = {
        name: clean_name(name) for name in ("product", "counterparty", "direction")
    }
    return normalized | {
        "counterparty": F.nullif(normalized["counterparty"], F.lit(""))
    }


def _separate_blank_counterparties(entries: DataFrame) -> DataFrame:
    """Key blank counterparties by side. They normalize to null, so the two sides must not be aggregated together."""
    return entries.withColumn(
        "lone_side", F.expr("IF(trim(counterparty) = '', side, lone_side)")
    )


def _cross_join_settings(
    report: DataFrame, settings: Mapping[str, Amounts]
) -> DataFrame:
    """Repeat each row for every combination of settings, adding an all-null row so they appear even for empty input."""
    expanded = report.unionByName(
        report.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
    for name, amounts in settings.items():
        amounts_sql = ", ".join(
            f"CAST({amount:f} AS {AMOUNT_TYPE})"
            for amount in sorted({Decimal(str(a)) for a in amounts})
        )
        expanded = expanded.withColumn(name, F.expr(f"explode(array({amounts_sql}))"))
    return expanded
