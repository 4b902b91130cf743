"""Break analysis: drill-down to source rows, attribution of differences, and prioritization."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.trades import (
    gap,
    has_status,
    is_break,
    is_critical,
    is_mismatch,
    total,
)
from tieout.operators.report import (
    aggregate_totals,
    with_total_columns,
    classify_totals,
    compare_entries,
)
from tieout.plans.groups import sum_of, with_global_preceding_aggregates
from tieout.plans.joins import lookup_join
from tieout.plans.staging import materialize
from tieout.rules import DEFAULT_RULES, MISSING_IN_BANK, MISSING_IN_EXCHANGE, Rules
from tieout.schemas import (
    AMOUNT_TYPE,
    AMOUNT_TOTAL_TYPE,
    MATCH_KEY,
    REPORT_KEY,
    VALUE_DIFF_TYPE,
)

# Inclusive maximum age in days for each bucket; older breaks fall into OLDEST_AGE_BUCKET.
AGE_BUCKETS = {"0-1": 1, "2-7": 7, "8-30": 30, "31-90": 90}
OLDEST_AGE_BUCKET = "91+"


def get_break_entries(entries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the entries that belong to a break, each with that break's ``recon_status`` and ``value_diff``."""
    breaks = (
        compare_entries(entries, rules)
        .filter(is_break())
        .select(*REPORT_KEY, "recon_status", "value_diff")
    )
    return lookup_join(entries, breaks, REPORT_KEY)


def build_drilldown(entries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the source fills and transactions for every break."""
    return get_break_entries(entries, rules).select(
        "side",
        "source_id",
        "fill_sequence",
        *MATCH_KEY,
        "recon_status",
        "value_diff",
        "quantity",
        "price",
        "amount",
    )


def get_top_breaks(report: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest breaks per product, each with its share of the product's gross difference."""
    breaks = report.filter(is_break())
    rank_window = Window.partitionBy("product").orderBy(
        gap().desc(), *MATCH_KEY[1:], "recon_status"
    )
    # Spark pushes the row_number filter down as a per-task limit, so no single task sorts a whole product.
    top_breaks = breaks.withColumn(
        "break_rank", F.row_number().over(rank_window)
    ).filter(F.col("break_rank") <= top_n)
    return top_breaks.join(
        breaks.groupBy("product").agg(F.sum(gap()).alias("product_gap")), "product"
    ).select(
        "product",
        "break_rank",
        *MATCH_KEY[1:],
        "recon_status",
        "quantity_diff",
        "value_diff",
        F.expr(
            "try_divide(DOUBLE(abs(value_diff)), DOUBLE(product_gap)) AS share_of_product"
        ),
    )


def build_aging_report(
    report: DataFrame, as_of_date: Column, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate breaks by counterparty and age bucket, with ages measured at ``as_of_date``."""
    when_clauses = " ".join(
        f"WHEN age <= {max_age} THEN '{bucket}'"
        for bucket, max_age in AGE_BUCKETS.items()
    )
    return (
        report.filter(is_break())
        .withColumn("age", F.datediff(as_of_date, "trade_date"))
        .groupBy(
            "counterparty",
            F.expr(f"CASE {when_clauses} ELSE '{OLDEST_AGE_BUCKET}' END AS age_band"),
        )
        .agg(
            F.count("*").alias("breaks"),
            F.count_if(is_critical(rules.alert_threshold)).alias("critical_alerts"),
            F.sum(gap()).alias("gross_diff"),
            F.max("age").alias("max_age_days"),
        )
    )


def counterparty_scorecard(
    report: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each counterparty's match rate, alerts and exposure, ranked by gross difference. Ties share a rank."""
    scorecards = materialize(
        report.groupBy("counterparty").agg(
            F.count("*").alias("contracts"),
            F.count_if(is_break()).alias("breaks"),
            F.count_if(is_critical(rules.alert_threshold)).alias("critical_alerts"),
            (F.count_if(~is_break()) / F.count("*")).alias("match_rate"),
            total(gap(), has_status(MISSING_IN_BANK)).alias("leakage_amount"),
            total(gap(), has_status(MISSING_IN_EXCHANGE)).alias("overpayment_amount"),
            total(gap()).alias("gross_diff"),
            F.min(F.when(is_break(), F.col("trade_date"))).alias("oldest_break_date"),
        )
    )
    tie_counts = scorecards.groupBy("gross_diff").count()
    ranks = with_global_preceding_aggregates(
        tie_counts, [F.desc("gross_diff")], ahead=sum_of("count")
    )
    return lookup_join(
        scorecards,
        ranks.selectExpr("gross_diff", "ahead + 1 AS gross_rank"),
        ["gross_diff"],
    )


def attribute_value_diff(entries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Decompose each mismatch's value difference exactly into quantity, unvalued-fill and price effects.

    Quantities are valued at the exchange's average price; the residual is attributed to price.
    """
    unvalued_quantity = (
        total("quantity", F.isnull("amount"))
        .cast(AMOUNT_TOTAL_TYPE)
        .alias("unvalued_quantity")
    )
    mismatches = classify_totals(
        aggregate_totals(with_total_columns(entries), REPORT_KEY, unvalued_quantity),
        rules,
    ).filter(is_mismatch())
    # Decimal division would round to six places first. Truncating to five by integer division avoids double rounding.
    avg_price_sql = f"CAST((exchange_value DIV (exchange_quantity * 0.00001)) * 0.00001 AS {AMOUNT_TYPE})"

    # Cast to a lower precision to preserve a scale of 8: Spark reduces the scale once precision exceeds 38.
    def build_value_sql(quantity_sql: str) -> str:
        return f"CAST({quantity_sql} AS DECIMAL(21,4)) * exchange_price"

    return mismatches.withColumn(
        "exchange_price", F.expr(f"IF(exchange_quantity = 0, 0, {avg_price_sql})")
    ).selectExpr(
        *MATCH_KEY,
        "recon_status",
        "value_diff",
        "exchange_price",
        "unvalued_quantity",
        f"CAST({build_value_sql('quantity_diff')} AS {VALUE_DIFF_TYPE}) AS quantity_effect",
        f"CAST({build_value_sql('-unvalued_quantity')} AS {VALUE_DIFF_TYPE}) AS unvalued_effect",
        f"CAST(value_diff AS DECIMAL(37,8)) - {build_value_sql('quantity_diff - unvalued_quantity')} AS price_effect",
    )
