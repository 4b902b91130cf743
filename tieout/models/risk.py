"""Predict the probability that a group of fills will break, before the exchange data arrives.

A logistic regression combines the historical break rates of the group's counterparty, product and direction, the
inverse frequency of those values, and risk indicators derived from the group's own fills.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.trades import is_break
from tieout.models.features import repeated_quantity, with_price_premium
from tieout.operators.report import to_bank_entries
from tieout.plans.groups import join_null_safe, sum_of, with_global_preceding_aggregates
from tieout.plans.joins import lookup_join
from tieout.plans.staging import materialize
from tieout.schemas import MATCH_KEY, REPORT_KEY

REGRESSION_PARAMS = {"regParam": 0.001, "maxIter": 25, "tol": 1e-4}

CATEGORICAL_COLUMNS = ("counterparty", "product", "direction")

# Smooth each category's break rate with this many pseudo-observations at the overall rate, to stabilize small samples.
PRIOR_GROUPS = 10

RISK_INDICATORS = {
    "no_counterparty": "counterparty IS NULL",
    "has_unvalued": "bool_or(amount IS NULL)",
    "has_misvalued": "bool_or(abs(amount - price * quantity) > 0.01)",
    "has_negative": "bool_or(quantity < 0)",
    "odd_price": "max(abs(premium))",
    "size": "ln(count(*))",
}
FEATURES = (
    *RISK_INDICATORS,
    "has_repeats",
    *(
        f"{name}_{feature}"
        for name in CATEGORICAL_COLUMNS
        for feature in ("odds", "rarity")
    ),
)

# Floating-point sums depend on task completion order. Round the fitted coefficients to keep them deterministic.
COEFFICIENT_DECIMALS = 3


def score_break_risk(
    ledger: DataFrame, comparison: DataFrame, cutoff: date
) -> DataFrame:
    """Return each bank group on or after ``cutoff``, with its ``is_break`` label and its ``risk_score``.

    Scores use only the ledger and the labels of groups before ``cutoff``, so later transactions cannot leak in.
    """
    groups = materialize(
        _build_labeled_groups(ledger, comparison).withColumn(
            "is_training", F.col("trade_date") < cutoff
        )
    )
    training_count, break_count = (
        groups.filter("is_training")
        .selectExpr("count(*)", "count_if(is_break)")
        .first()
    )
    overall_rate = (break_count + 1) / (training_count + 2)

    if 0 < break_count < training_count:
        features = materialize(_with_target_encoding(groups, overall_rate))
        score = _fit_probability_expr(features.filter("is_training"))
    else:
        features, score = groups, F.lit(overall_rate)
    return features.filter("NOT is_training").select(
        *MATCH_KEY, "fills", "is_break", score.alias("risk_score")
    )


def evaluate_risk(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that a break scores higher than a matched group, with ties counting half."""
    score_counts = scores.groupBy("risk_score").agg(
        F.expr("count_if(is_break) AS breaks"),
        F.expr("count_if(NOT is_break) AS matches"),
    )
    return with_global_preceding_aggregates(
        score_counts, ["risk_score"], matches_below=sum_of("matches")
    ).selectExpr(
        "'break_risk' AS model",
        "'area_under_roc' AS metric",
        "coalesce(sum(breaks + matches), 0) AS held_out_rows",
        "try_divide(sum(breaks * (matches_below + matches / 2)), DOUBLE(sum(breaks)) * sum(matches)) AS score",
        "0.5D AS baseline_score",
    )


def _fit_probability_expr(training: DataFrame) -> Column:
    """Fit the regression and return it as a column expression, so that scoring needs no feature vectors."""
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        training
    )
    model = LogisticRegression(**REGRESSION_PARAMS).fit(
        vectors.selectExpr("features", "DOUBLE(is_break) AS label")
    )
    *weights, intercept = (
        round(float(w), COEFFICIENT_DECIMALS)
        for w in (*model.coefficients.toArray(), model.intercept)
    )
    log_odds = sum(
        (F.col(name) * weight for name, weight in zip(FEATURES, weights)),
        F.lit(intercept),
    )
    return 1 / (1 + F.exp(-log_odds))


def _build_labeled_groups(ledger: DataFrame, comparison: DataFrame) -> DataFrame:
    fills = to_bank_entries(ledger)
    indicators = (
        F.expr(f"coalesce(DOUBLE({sql}), 0) AS {name}")
        for name, sql in RISK_INDICATORS.items()
    )
    groups = (
        with_price_premium(fills)
        .groupBy(*REPORT_KEY)
        .agg(F.count("*").alias("fills"), *indicators)
    )
    duplicates = repeated_quantity(fills).selectExpr(*REPORT_KEY, "1D AS has_repeats")
    breaks = comparison.filter(is_break()).selectExpr(*REPORT_KEY, "true AS is_break")
    joined = join_null_safe(
        join_null_safe(groups, duplicates, REPORT_KEY, "left"),
        breaks,
        REPORT_KEY,
        "left",
    )
    return joined.fillna({"has_repeats": 0.0, "is_break": False})


def _with_target_encoding(groups: DataFrame, overall_rate: float) -> DataFrame:
    """Add each category's leave-one-out log odds of a break in the training set, and its inverse frequency."""
    rate_sql = f"""(name_broken - INT(is_training AND is_break) + {PRIOR_GROUPS * overall_rate}D)
        / (name_seen - INT(is_training) + {PRIOR_GROUPS})"""
    encoded = groups
    for name in CATEGORICAL_COLUMNS:
        category_stats = groups.groupBy(name).agg(
            F.expr("count(*) AS name_groups"),
            F.expr("count_if(is_training) AS name_seen"),
            F.expr("count_if(is_training AND is_break) AS name_broken"),
        )
        encoded = lookup_join(encoded, category_stats, [name]).selectExpr(
            *encoded.columns,
            f"ln({rate_sql}) - ln(1 - {rate_sql}) AS {name}_odds",
            f"1 / name_groups AS {name}_rarity",
        )
    return encoded
