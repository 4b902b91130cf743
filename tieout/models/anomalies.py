"""Score how anomalous each fill is for its counterparty, regardless of whether it reconciles with the exchange.

A counterparty's profile consists of its product mix and the median and spread of its fill sizes and market-relative
prices. Medians make the profile robust to the outliers being detected, and profiles of counterparties with little
history are shrunk towards the global ledger profile.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.models.features import with_price_premium
from tieout.operators.report import to_bank_entries
from tieout.plans.joins import lookup_join
from tieout.plans.quantiles import compute_weighted_quantiles
from tieout.plans.staging import materialize

# Weight of the global prior, as a pseudo-count of fills.
PRIOR_FILLS = 20

# Profiled measures and their minimum spreads, so low-variance counterparties are not flagged for tiny deviations.
MIN_SPREADS = {"log_size": 0.25, "premium": 0.005}

# Quantiles at -1, 0 and +1 standard deviations from the mean of a normal distribution.
QUANTILES = {"low": 0.16, "middle": 0.5, "high": 0.84}


def score_fill_anomalies(ledger: DataFrame) -> DataFrame:
    """Return each fill with a ``product_score``, ``size_score`` and ``price_score``, in units of standard deviation.

    ``anomaly_score`` is their root sum of squares and ``main_reason`` names the largest. ``usual_quantity`` and
    ``usual_price`` hold the expected values. An unpriced fill has a price score of 0.
    """
    fills = materialize(
        with_price_premium(to_bank_entries(ledger)).selectExpr(
            "source_id AS trade_number",
            "fill_sequence",
            "counterparty",
            "product",
            "trade_date AS trade_date_aest",
            "quantity",
            "price",
            "usual_price",
            "premium",
            "log1p(abs(quantity)) AS log_size",
        )
    )
    profiled = lookup_join(fills, _build_counterparty_profiles(fills), ["counterparty"])
    scored = lookup_join(
        profiled, _score_product_rarity(fills), ["counterparty", "product"]
    ).withColumns(
        {
            "size_score": F.expr("abs(log_size - log_size_middle) / log_size_spread"),
            "price_score": F.expr(
                "coalesce(abs(premium - premium_middle) / premium_spread, 0)"
            ),
        }
    )
    reasons = ("product", "size", "price")
    score_structs = ", ".join(
        f"named_struct('score', {reason}_score, 'reason', '{reason}')"
        for reason in reasons
    )
    return scored.selectExpr(
        *fills.drop("usual_price", *MIN_SPREADS).columns,
        "round(expm1(log_size_middle), 4) AS usual_quantity",
        "usual_price",
        *(f"round({reason}_score, 4) AS {reason}_score" for reason in reasons),
        "round(hypot(product_score, hypot(size_score, price_score)), 4) AS anomaly_score",
        f"greatest({score_structs}).reason AS main_reason",
    )


def _build_counterparty_profiles(fills: DataFrame) -> DataFrame:
    """Compute the smoothed median (``_middle``) and spread (``_spread``) of each measure per counterparty."""
    stack_args = ", ".join(f"'{name}', DOUBLE({name})" for name in MIN_SPREADS)
    measures = fills.selectExpr(
        "counterparty", f"stack({len(MIN_SPREADS)}, {stack_args}) AS (measure, value)"
    )
    scope_expr = "stack(2, true, counterparty, false, NULL) AS (is_own, counterparty)"
    scoped_measures = measures.selectExpr("measure", "value", scope_expr)
    quantiles = compute_weighted_quantiles(
        scoped_measures, ["is_own", "counterparty", "measure"], "value", **QUANTILES
    )
    stats = F.first(F.struct("total_weight", *QUANTILES), ignorenulls=True)
    profiles = materialize(
        quantiles.groupBy("is_own", "counterparty")
        .pivot("measure", list(MIN_SPREADS))
        .agg(stats)
    )
    global_profile = (
        profiles.filter("NOT is_own").select(F.struct(*MIN_SPREADS)).scalar()
    )

    def smooth_quantile(name: str, quantile: str) -> str:
        weighted_sum = f"zeroifnull({name}.{quantile} * {name}.total_weight) + overall.{name}.{quantile} * {PRIOR_FILLS}"
        return f"({weighted_sum}) / (zeroifnull({name}.total_weight) + {PRIOR_FILLS})"

    spreads = (
        f"greatest(({smooth_quantile(name, 'high')} - {smooth_quantile(name, 'low')}) / 2, {min_spread}) AS {name}_spread"
        for name, min_spread in MIN_SPREADS.items()
    )
    medians = (
        f"{smooth_quantile(name, 'middle')} AS {name}_middle" for name in MIN_SPREADS
    )
    return (
        profiles.filter("is_own")
        .withColumn("overall", global_profile)
        .selectExpr("counterparty", *medians, *spreads)
    )


def _score_product_rarity(fills: DataFrame) -> DataFrame:
    """Score each product's rarity for a counterparty, relative to the products it typically trades.

    Counts distinct trades rather than fills and gives the scored trade half weight, so that a single outlier cannot
    mask itself. Rarity is converted to the scale of the other scores using the normal density.
    """
    trade_counts = materialize(
        fills.groupBy("counterparty", "product").agg(
            F.count_distinct("trade_number").alias("trades")
        )
    )
    baselines = trade_counts.groupBy("counterparty").agg(
        F.expr("sum(trades * ln(trades - 0.5)) / sum(trades) AS typical_log_trades")
    )
    return lookup_join(trade_counts, baselines, ["counterparty"]).selectExpr(
        "counterparty",
        "product",
        "sqrt(2 * greatest(typical_log_trades - ln(trades - 0.5), 0)) AS product_score",
    )
