"""The likely cause of each break, learnt from the causes that analysts gave to earlier ones.

Each cause leaves its own trace: a wrong counterparty has a mirror image under another name, a timing difference
vanishes on the bank's calendar, a double booking repeats fills, and so on. A random forest weighs these traces,
and its averaging keeps the odd wrong label from mattering.
"""

from dataclasses import replace
from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.trades import is_break
from tieout.models.features import repeated_quantity
from tieout.operators.offsets import OFFSET_KINDS, find_offsetting_breaks
from tieout.operators.report import (
    aggregate_totals,
    with_total_columns,
    compare,
    build_entries,
    is_fill,
)
from tieout.plans.groups import join_null_safe
from tieout.plans.joins import lookup_join
from tieout.plans.staging import materialize, measure, run_concurrently
from tieout.rules import BANK_ZONE, DEFAULT_RULES, Rules
from tieout.schemas import MATCH_KEY, REPORT_KEY

RANDOM_FOREST_PARAMS = {
    "numTrees": 30,
    "maxDepth": 8,
    "minInstancesPerNode": 2,
    "featureSubsetStrategy": "0.5",
    "seed": 1,
}
MIN_PARTITIONS = 4
ROWS_PER_PARTITION = 100_000

# Evidence that is absent counts as 0.
FEATURES = {
    "no_fills": "bank_records = 0",
    "no_transactions": "exchange_records = 0",
    "no_counterparty": "counterparty IS NULL",
    "quantity_sign": "sign(quantity_diff)",
    "quantity_gap": "try_divide(quantity_diff, abs(bank_quantity) + exchange_quantity)",
    "value_gap": "try_divide(value_diff, abs(bank_value) + abs(exchange_value))",
    "has_unpriced": "unpriced_levels > 0",
    "has_bank_only_price": "bank_only_levels > 0",
    "has_exchange_only_price": "exchange_only_levels > 0",
    "has_uneven_price": "uneven_levels > 0",
    "gap_is_repeated": "quantity_diff > 0 AND repeated_quantity >= quantity_diff",
    "gap_is_one_trade": "trades_like_gap > 0",
    "shrinks_on_bank_day": "abs(coalesce(bank_day_diff, 0)) < abs(quantity_diff)",
    **{
        f"offset_by_{kind.lower()}": f"array_contains(offset_kinds, '{kind}')"
        for kind in OFFSET_KINDS
    },
}


def predict_causes(
    ledger: DataFrame,
    transactions: DataFrame,
    reviews: DataFrame,
    cutoff: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Each break with its ``reviewed_cause``, if any, and a ``predicted_cause`` with its ``confidence``.

    Only the reviewed breaks that were traded before ``cutoff`` are learnt from; without any, nothing is predicted.
    """
    causes = (
        reviews.filter("cause IS NOT NULL")
        .groupBy(*MATCH_KEY)
        .agg(
            F.max_by("cause", F.struct("reviewed_at", "review_id")).alias(
                "reviewed_cause"
            )
        )
    )
    breaks = materialize(
        build_break_features(ledger, transactions, rules)
        .join(causes, list(MATCH_KEY), "left")
        .withColumn(
            "is_training",
            F.isnotnull("reviewed_cause") & (F.col("trade_date") < cutoff),
        )
    )
    known = (*MATCH_KEY, "recon_status", "reviewed_cause", "is_training")
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        breaks
    )
    training = rows.filter("is_training")
    training_rows = training.count()
    if not training_rows:
        return breaks.selectExpr(
            *known, "STRING(NULL) AS predicted_cause", "DOUBLE(NULL) AS confidence"
        )

    labels = StringIndexer(
        inputCol="reviewed_cause", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training)
    # Rows are placed and sorted by key, so that the forest's random draws do not depend on how they were read.
    partitions = MIN_PARTITIONS + training_rows // ROWS_PER_PARTITION
    examples = (
        labels.transform(training)
        .repartition(partitions, *REPORT_KEY)
        .sortWithinPartitions(*REPORT_KEY)
    )
    # The copy sheds the training summary, which holds the session and so cannot be sent to executors.
    forest = RandomForestClassifier(**RANDOM_FOREST_PARAMS).fit(examples).copy()
    naming = IndexToString(
        inputCol="prediction", outputCol="predicted_cause", labels=labels.labels
    )
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    return naming.transform(forest.transform(rows)).select(
        *known, "predicted_cause", confidence
    )


def evaluate_causes(predictions: DataFrame) -> DataFrame:
    """Accuracy on the reviewed breaks outside training, beside that of guessing each status's commonest cause."""
    guesses = (
        predictions.filter("is_training")
        .groupBy("recon_status")
        .agg(F.mode("reviewed_cause", deterministic=True).alias("guessed_cause"))
    )
    # There is one guess per status.
    held_out = predictions.filter(
        "reviewed_cause IS NOT NULL AND NOT is_training"
    ).join(F.broadcast(guesses), "recon_status", "left")
    return held_out.selectExpr(
        "'break_cause' AS model",
        "'accuracy' AS metric",
        "count(*) AS held_out_rows",
        "avg(INT(predicted_cause <=> reviewed_cause)) AS score",
        "avg(INT(guessed_cause <=> reviewed_cause)) AS baseline_score",
    )


def build_break_features(
    ledger: DataFrame, transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """One row per break with its key, its status and the ``FEATURES``. No review plays any part in them."""
    breaks = measure(compare(ledger, transactions, rules).filter(is_break()))
    entries, offsets = run_concurrently(
        ledger.sparkSession,
        lambda: materialize(
            lookup_join(
                build_entries(ledger, transactions, rules),
                breaks,
                REPORT_KEY,
                "left_semi",
            )
        ),
        lambda: find_offsetting_breaks(breaks.rows, shortfalls_too=True),
    )
    fills = entries.filter(is_fill())
    on_bank_day = compare(
        ledger, transactions, replace(rules, exchange_zone=BANK_ZONE)
    ).filter(is_break())
    evidence = [
        _build_price_level_features(entries),
        repeated_quantity(fills),
        on_bank_day.selectExpr(*REPORT_KEY, "quantity_diff AS bank_day_diff"),
        _count_trades_by_quantity(fills),
        offsets.groupBy(*MATCH_KEY, "quantity_diff").agg(
            F.collect_set("kind").alias("offset_kinds")
        ),
    ]
    described = breaks.rows
    for part in evidence:
        shared = [name for name in part.columns if name in breaks.rows.columns]
        described = join_null_safe(described, part, shared, "left")
    features = (
        f"coalesce(DOUBLE({sql}), 0) AS {name}" for name, sql in FEATURES.items()
    )
    return described.selectExpr(*REPORT_KEY, "recon_status", *features)


def _build_price_level_features(entries: DataFrame) -> DataFrame:
    """How many of each group's prices are absent, occur on one side only, or carry different quantities."""
    levels = aggregate_totals(with_total_columns(entries), (*REPORT_KEY, "price"))
    return levels.groupBy(*REPORT_KEY).agg(
        F.expr("count_if(price IS NULL) AS unpriced_levels"),
        F.expr("count_if(exchange_records = 0) AS bank_only_levels"),
        F.expr("count_if(bank_records = 0) AS exchange_only_levels"),
        F.expr("count_if(bank_quantity != exchange_quantity) AS uneven_levels"),
    )


def _count_trades_by_quantity(fills: DataFrame) -> DataFrame:
    """How many of each group's trades would, taken alone, account for a given ``quantity_diff``."""
    trades = fills.groupBy(*REPORT_KEY, "source_id").agg(
        F.sum("quantity").alias("quantity_diff")
    )
    return trades.groupBy(*REPORT_KEY, "quantity_diff").agg(
        F.count("*").alias("trades_like_gap")
    )
