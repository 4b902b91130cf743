"""Queries that return model predictions and scores."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.training import train_cause_model, train_fee_model, train_risk_model
from tieout.models.anomalies import score_fill_anomalies
from tieout.plans.staging import run_concurrently
from tieout.sources.dataset import Dataset
from tieout.sources.store import Store
from tieout.sources.tables import LEDGER, MODEL_SCORES, TRANSACTIONS

# Models are trained on trade dates before this cutoff.
CUTOFF = date(2024, 10, 1)


def break_cause_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cause of each break with a model trained on analyst-labeled causes."""
    dataset = Dataset(spark, data_dir)
    return train_cause_model(
        dataset.reviews, dataset.new_store(LEDGER, TRANSACTIONS), CUTOFF
    )


def break_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the break probability of each bank group from the cutoff onward, without exchange-side features."""
    return train_risk_model(
        spark, Dataset(spark, data_dir).new_store(LEDGER, TRANSACTIONS), CUTOFF
    )


def expected_fee_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the expected fee for each fill, to estimate missing fees and detect overcharges."""
    return train_fee_model(spark, Dataset(spark, data_dir).new_store(LEDGER), CUTOFF)


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout score of each of the three models alongside a naive baseline."""
    dataset = Dataset(spark, data_dir)
    # A store supports only one writer at a time, so each training run gets its own.
    locations = cause_location, risk_location, fee_location = [
        dataset.new_store(LEDGER, TRANSACTIONS) for _ in range(3)
    ]
    run_concurrently(
        spark,
        lambda: train_cause_model(dataset.reviews, cause_location, CUTOFF),
        lambda: train_risk_model(spark, risk_location, CUTOFF),
        lambda: train_fee_model(spark, fee_location, CUTOFF),
    )
    return reduce(
        DataFrame.union,
        (Store(spark, location).read(MODEL_SCORES) for location in locations),
    )


def fill_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each fill's product, size and price are for its counterparty."""
    return score_fill_anomalies(Dataset(spark, data_dir).ledger)
