"""Model training jobs. Each stores its predictions, and logs its holdout score and writes it to ``model_scores``."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.models.causes import evaluate_causes, predict_causes
from tieout.models.fees import evaluate_fees, predict_fees
from tieout.models.risk import evaluate_risk, score_break_risk
from tieout.operators.report import compare
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sources.store import Store, Write
from tieout.sources.tables import (
    BREAK_CAUSES,
    BREAK_RISKS,
    EXPECTED_FEES,
    LEDGER,
    MODEL_SCORES,
    TRANSACTIONS,
)

log = logging.getLogger(__name__)


def train_cause_model(
    reviews: DataFrame, location: str, cutoff: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Train on analyst ``reviews``, then write and return ``break_causes`` for the store's ledger and transactions."""
    store = Store(reviews.sparkSession, location)
    predictions = predict_causes(
        store.read(LEDGER), store.read(TRANSACTIONS), reviews, cutoff, rules
    )
    return _publish_predictions(
        store, BREAK_CAUSES.replace(predictions), evaluate_causes
    )


def train_risk_model(
    spark: SparkSession, location: str, cutoff: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Train the risk model, then write and return ``break_risks`` for match groups on or after ``cutoff``."""
    store = Store(spark, location)
    ledger = store.read(LEDGER)
    scores = score_break_risk(
        ledger, compare(ledger, store.read(TRANSACTIONS), rules), cutoff
    )
    return _publish_predictions(store, BREAK_RISKS.replace(scores), evaluate_risk)


def train_fee_model(spark: SparkSession, location: str, cutoff: date) -> DataFrame:
    """Train the fee model, then write and return ``expected_fees`` for the store's ledger."""
    store = Store(spark, location)
    return _publish_predictions(
        store,
        EXPECTED_FEES.replace(predict_fees(store.read(LEDGER), cutoff)),
        evaluate_fees,
    )


def _publish_predictions(
    store: Store, write: Write, evaluate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    [predictions] = store.prepare(write)
    [evaluation] = store.prepare(MODEL_SCORES.upsert(evaluate(predictions)))
    store.commit()
    log.info(
        "%(model)s: %(metric)s is %(score)s on %(held_out_rows)d held-out rows; the baseline's is %(baseline_score)s",
        evaluation.first().asDict(),
    )
    return predictions
