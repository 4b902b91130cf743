"""Estimate the bank's fee schedule from historical fills: a flat fee plus a per-unit rate for each market.

Some historical fees are wrong, and least squares is sensitive to such outliers. Each line is instead anchored at the
median fee of the most common size, using the median slope to all other fills. The fit is exact if most fees are correct.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.plans.joins import lookup_join
from tieout.plans.quantiles import compute_weighted_quantiles
from tieout.plans.staging import materialize, measure
from tieout.schemas import FILL_KEY

# Fee schedule lookup scopes, in fallback order. The product is a proxy for the market when a fill has none.
SCOPES = {"market": "market", "product": "product", "all": "''"}

_FEE_SCHEDULE_KEY = ("scope", "scope_value")


def fit_fee_schedules(fills: DataFrame) -> DataFrame:
    """Fit ``flat_fee`` and ``unit_fee`` per market, per product and globally, from fills that have a fee."""
    scopes = ", ".join(f"'{scope}', {value}" for scope, value in SCOPES.items())
    fee_counts = materialize(
        fills.selectExpr(
            f"stack({len(SCOPES)}, {scopes}) AS (scope, scope_value)",
            "abs(quantity) AS size",
            "fee",
        )
        .filter("scope_value IS NOT NULL")
        .groupBy(*_FEE_SCHEDULE_KEY, "size", "fee")
        .count()
    )
    modal_sizes = (
        fee_counts.groupBy(*_FEE_SCHEDULE_KEY, "size")
        .agg(F.sum("count").alias("fills"))
        .groupBy(*_FEE_SCHEDULE_KEY)
        .agg(F.expr("max_by(size, struct(fills, size)) AS size"))
    )
    modal_size_fees = lookup_join(
        fee_counts, modal_sizes, (*_FEE_SCHEDULE_KEY, "size"), "left_semi"
    )
    medians = compute_weighted_quantiles(
        modal_size_fees, (*_FEE_SCHEDULE_KEY, "size"), "fee", "count", anchor_fee=0.5
    )
    anchors = measure(
        medians.selectExpr(*_FEE_SCHEDULE_KEY, "size AS anchor_size", "anchor_fee")
    )
    slope_sql = "try_divide(fee - anchor_fee, size - anchor_size)"
    slopes = compute_weighted_quantiles(
        lookup_join(fee_counts, anchors, _FEE_SCHEDULE_KEY),
        _FEE_SCHEDULE_KEY,
        slope_sql,
        "count",
        unit_fee=0.5,
    )
    fitted_lines = anchors.rows.join(slopes, list(_FEE_SCHEDULE_KEY), "left").fillna(
        0, ["unit_fee"]
    )
    return fitted_lines.selectExpr(
        *_FEE_SCHEDULE_KEY,
        "anchor_fee - unit_fee * anchor_size AS flat_fee",
        "unit_fee",
    )


def predict_fees(ledger: DataFrame, cutoff: date) -> DataFrame:
    """Predict each fill's ``expected_fee`` from the fees before ``cutoff``; null only if there is no training data."""
    fills = ledger.withColumn(
        "is_training", F.isnotnull("fee") & (F.col("trade_date_aest") < cutoff)
    )
    schedules = measure(fit_fee_schedules(fills.filter("is_training")))
    fee_terms = F.struct("flat_fee", "unit_fee")

    def get_schedules(scope: str) -> DataFrame:
        return schedules.rows.filter(F.col("scope") == scope)

    enriched = fills.select(
        *FILL_KEY, "fee", "is_training", "market", "product", "quantity"
    )
    for scope in ("market", "product"):
        schedule_lookup = get_schedules(scope).select(
            F.col("scope_value").alias(scope), fee_terms.alias(f"{scope}_tariff")
        )
        enriched = lookup_join(
            enriched, schedules.narrowed(schedule_lookup), [scope], "left"
        )
    schedule = F.coalesce(
        "market_tariff",
        "product_tariff",
        get_schedules("all").select(fee_terms).scalar(),
    )
    return enriched.withColumn("tariff", schedule).selectExpr(
        *FILL_KEY,
        "fee",
        "is_training",
        "round(tariff.flat_fee + tariff.unit_fee * abs(quantity), 6) AS expected_fee",
    )


def evaluate_fees(predictions: DataFrame) -> DataFrame:
    """Compute the median absolute error on held-out fees, for the model and for a median-fee baseline."""
    median_fee = (
        predictions.filter("is_training")
        .selectExpr("percentile_approx(DOUBLE(fee), 0.5)")
        .scalar()
    )
    return (
        predictions.filter("fee IS NOT NULL AND NOT is_training")
        .withColumn("usual_fee", median_fee)
        .selectExpr(
            "'expected_fee' AS model",
            "'median_absolute_error' AS metric",
            "count(*) AS held_out_rows",
            "percentile_approx(abs(fee - expected_fee), 0.5) AS score",
            "percentile_approx(abs(fee - usual_fee), 0.5) AS baseline_score",
        )
    )
