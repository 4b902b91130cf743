"""Approximate quantiles and distinct counts, using sketches with bounded memory per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.dates import month_start
from tieout.functions.trades import gap, is_break
from tieout.operators.report import REF_ORDER, to_bank_entries
from tieout.plans.joins import lookup_join
from tieout.plans.staging import materialize
from tieout.schemas import REPORT_KEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# 2^15 registers give distinct counts a standard error of 0.6%.
HLL_LG_CONFIG_K = 15


def estimate_break_quantiles(report: DataFrame) -> DataFrame:
    """Compute the exact count, exact maximum and approximate quantiles of break amounts per product and status."""
    group_keys = ("product", "recon_status")
    gaps = materialize(
        report.filter(is_break()).select(*group_keys, gap().alias("gap"))
    )
    gap_as_double = F.col("gap").cast("double")
    estimates = F.percentile_approx(
        gap_as_double, list(QUANTILES.values()), PERCENTILE_ACCURACY
    )
    approx_quantiles = gaps.groupBy(*group_keys).agg(estimates.alias("at"))
    # The sketch stores doubles. A second pass maps each estimate back to its original decimal value.
    decimal_quantiles = (
        F.min(F.when(gap_as_double >= F.col("at")[i], F.col("gap"))).alias(name)
        for i, name in enumerate(QUANTILES)
    )
    aggregates = (
        F.count("*").alias("breaks"),
        *decimal_quantiles,
        F.max("gap").alias("max_gap"),
    )
    return (
        lookup_join(gaps, approx_quantiles, group_keys)
        .groupBy(*group_keys)
        .agg(*aggregates)
    )


def estimate_distinct_trades(ledger: DataFrame, comparison: DataFrame) -> DataFrame:
    """Count fills and estimate distinct trades, counterparties and broken trades per product, monthly and overall."""
    breaks = comparison.filter(is_break()).selectExpr(*REPORT_KEY, "true AS is_broken")
    fills = lookup_join(
        to_bank_entries(ledger).select(*REPORT_KEY, *REF_ORDER),
        breaks,
        REPORT_KEY,
        "left",
    )
    distinct_exprs = {
        "trades": "source_id",
        "counterparties": "counterparty",
        "broken_trades": "IF(is_broken, source_id, NULL)",
    }
    monthly_sketches = fills.groupBy(
        "product", month_start("trade_date").alias("trade_month")
    ).agg(
        F.count("*").alias("fills"),
        *(
            _build_hll_sketch(value_sql).alias(name)
            for name, value_sql in distinct_exprs.items()
        ),
    )
    # Merge the monthly sketches for the overall counts to avoid rescanning the fills.
    return (
        monthly_sketches.withColumn(
            "trade_month", F.expr("explode(array(trade_month, NULL))")
        )
        .groupBy("product", "trade_month")
        .agg(
            F.sum("fills").alias("fills"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_exprs
            ),
        )
    )


def _build_hll_sketch(value_sql: str) -> Column:
    # Hash the value first because the sketch ignores empty strings.
    return F.expr(
        f"hll_sketch_agg(IF({value_sql} IS NULL, NULL, xxhash64({value_sql})), {HLL_LG_CONFIG_K})"
    )
