"""Tests that the models outperform naive baselines on held-out rows, without data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from tests.building import DAY, fill, make_df, sides, make_transaction
from tests.comparing import assert_same_rows, records, values
from tieout import schemas
from tieout.models.anomalies import score_fill_anomalies
from tieout.models.causes import evaluate_causes, predict_causes
from tieout.models.fees import evaluate_fees, predict_fees
from tieout.models.risk import evaluate_risk, score_break_risk
from tieout.operators.report import compare
from tieout.plans.staging import run_concurrently
from tieout.queries import models
from tieout.queries.models import CUTOFF
from tieout.sources.dataset import Dataset


@pytest.fixture
def sample(spark, data_root) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.01"))


def test_cause_model_beats_majority_class_baseline_without_leakage(spark, sample):
    altered_reviews = sample.reviews.withColumn(
        "cause", F.expr(f"IF(trade_date < '{CUTOFF}', cause, 'other')")
    )
    predictions, altered_predictions = run_concurrently(
        spark,
        lambda: models.break_cause_model(spark, sample.folder),
        lambda: predict_causes(*sample.sides, altered_reviews, CUTOFF),
    )
    rows = records(predictions)
    cause_counts = defaultdict(Counter)
    for row in rows:
        if row["is_training"]:
            cause_counts[row["recon_status"]][row["reviewed_cause"]] += 1
    held_out = [row for row in rows if row["reviewed_cause"] and not row["is_training"]]
    accuracy = mean(row["predicted_cause"] == row["reviewed_cause"] for row in held_out)
    baseline = mean(
        cause_counts[row["recon_status"]].most_common(1)[0][0] == row["reviewed_cause"]
        for row in held_out
    )
    assert len(held_out) >= 50 and accuracy >= baseline + 0.1
    assert all(0 <= row["confidence"] <= 1 for row in rows)
    assert values(evaluate_causes(predictions))[0][2:] == pytest.approx(
        (len(held_out), accuracy, baseline)
    )

    assert_same_rows(
        altered_predictions.drop("reviewed_cause"), predictions.drop("reviewed_cause")
    )


def test_cause_model_uses_latest_labeled_review_and_never_matches_null_counterparty(
    spark,
):
    def make_review(
        review_id: int, counterparty: str | None, cause: str | None
    ) -> dict:
        key = {
            "product": "GAS",
            "counterparty": counterparty,
            "trade_date": DAY,
            "direction": "BUY",
        }
        return key | {
            "review_id": review_id,
            "cause": cause,
            "reviewed_at": fill()["created_at"],
        }

    input_dfs = sides(spark, [fill(), fill("T2", counterparty=None)], [])
    labeled_reviews = [
        make_review(1, "ACME", "timing"),
        make_review(2, "ACME", "no_price"),
        make_review(4, None, "timing"),
    ]
    reviews = make_df(
        spark, [*labeled_reviews, make_review(3, "ACME", None)], schemas.REVIEW_SCHEMA
    )
    columns = (
        "counterparty",
        "reviewed_cause",
        "is_training",
        "predicted_cause",
        "confidence",
    )
    assert values(
        predict_causes(*input_dfs, reviews, DAY + timedelta(1)), *columns
    ) == [
        (None, None, False, "no_price", 1.0),
        ("ACME", "no_price", True, "no_price", 1.0),
    ]
    assert (
        values(predict_causes(*input_dfs, reviews, DAY), *columns[2:])
        == [(False, None, None)] * 2
    )


def test_risk_model_ranks_breaks_above_matches_without_leakage(spark, sample):
    pre_cutoff_df = sample.transactions.filter(
        F.col("trade_date_utc").cast("date") < CUTOFF
    )
    scores, scores_without_held_out = run_concurrently(
        spark,
        lambda: models.break_risk_model(spark, sample.folder),
        lambda: score_break_risk(
            sample.ledger, compare(sample.ledger, pre_cutoff_df), CUTOFF
        ),
    )
    rows = values(scores, "is_break", "risk_score")
    break_scores, match_scores = (
        [score for is_break, score in rows if is_break == label]
        for label in (True, False)
    )
    auc = sum((b > m) + (b == m) / 2 for b in break_scores for m in match_scores) / (
        len(break_scores) * len(match_scores)
    )
    assert min(len(break_scores), len(match_scores)) >= 100 and auc >= 0.65
    assert (
        0 <= min(break_scores + match_scores) and max(break_scores + match_scores) <= 1
    )
    assert values(evaluate_risk(scores))[0][2:] == pytest.approx((len(rows), auc, 0.5))

    assert_same_rows(scores_without_held_out.drop("is_break"), scores.drop("is_break"))


def test_risk_score_defaults_to_one_half_without_training_data(spark):
    ledger, transactions = sides(
        spark, [fill(), fill("T2", price=None, counterparty=None)], [make_transaction()]
    )
    scores = score_break_risk(ledger, compare(ledger, transactions), DAY)
    assert values(scores, "counterparty", "is_break", "risk_score") == [
        (None, True, 0.5),
        ("ACME", False, 0.5),
    ]


def test_fee_model_halves_baseline_error_without_leakage(spark, sample):
    altered_ledger = sample.ledger.withColumn(
        "fee", F.when(F.col("trade_date_aest") < CUTOFF, F.col("fee")).otherwise(99)
    )
    predictions, altered_predictions = run_concurrently(
        spark,
        lambda: models.expected_fee_model(spark, sample.folder),
        lambda: predict_fees(altered_ledger, CUTOFF),
    )
    rows = [row for row in records(predictions) if row["fee"] is not None]
    median_fee = median(float(row["fee"]) for row in rows if row["is_training"])
    held_out = [
        (float(row["fee"]), row["expected_fee"])
        for row in rows
        if not row["is_training"]
    ]
    error = median(abs(fee - expected_fee) for fee, expected_fee in held_out)
    baseline = median(abs(fee - median_fee) for fee, _ in held_out)
    assert len(held_out) >= 100 and error <= baseline / 2
    assert values(evaluate_fees(predictions))[0][2:] == pytest.approx(
        (len(held_out), error, baseline), abs=0.01
    )

    assert_same_rows(altered_predictions.drop("fee"), predictions.drop("fee"))


def test_fee_model_recovers_schedule_despite_outliers_and_handles_unseen_markets(spark):
    pre_cutoff = {"trade_date_aest": date(2024, 1, 2)}
    sizes = [1] * 5 + list(range(2, 20))
    training = [
        fill("old", n, size, fee=2 + 3 * size if n % 5 else 1000, **pre_cutoff)
        for n, size in enumerate(sizes)
    ]
    held_out = [
        fill("new", 1, -100, None, fee=None),
        fill("new", 2, 10, market=None),
        fill("new", 3, 0, market="UNSEEN", product="UNSEEN"),
    ]
    predictions = predict_fees(
        make_df(spark, training + held_out, schemas.LEDGER_SCHEMA), CUTOFF
    ).filter("NOT is_training")
    assert values(predictions, "fill_sequence", "expected_fee") == [
        (1, 302.0),
        (2, 32.0),
        (3, 2.0),
    ]
    assert (
        values(
            predict_fees(make_df(spark, held_out, schemas.LEDGER_SCHEMA), CUTOFF),
            "expected_fee",
        )
        == [(None,)] * 3
    )


def test_fee_model_recovers_large_flat_fee_and_small_rate_to_the_cent(spark):
    def make_training_fill(sequence: int, size: int) -> dict:
        fee = Decimal("1234.56") + Decimal("0.05") * size
        return fill("old", sequence, size, fee=fee, trade_date_aest=date(2024, 1, 2))

    fills = [
        *(make_training_fill(*args) for args in enumerate([1, 1, 1, *range(2, 100)])),
        fill("new", 1, 1000),
    ]
    predictions = predict_fees(
        make_df(spark, fills, schemas.LEDGER_SCHEMA), CUTOFF
    ).filter("NOT is_training")
    assert values(predictions, "expected_fee") == [(1284.56,)]


def test_per_counterparty_outliers_get_highest_anomaly_scores(spark):
    rng = random.Random(1)

    def make_typical_fills(
        counterparty: str, product: str, size: int, price: int
    ) -> list[dict]:
        fields = {"counterparty": counterparty, "product": product}
        return [
            fill(
                f"{counterparty}{n}",
                1,
                size * rng.randint(2, 4),
                f"{price * rng.uniform(0.99, 1.01):.2f}",
                **fields,
            )
            for n in range(300)
        ]

    outliers = [
        fill("product", 1, 3, 80, counterparty="SMALL", product="OIL"),
        fill("size", 1, 300, 20, counterparty="SMALL"),
        fill("price", 1, 300, 800, counterparty="LARGE", product="OIL"),
    ]
    ledger = (
        make_typical_fills("SMALL", "GAS", 1, 20)
        + make_typical_fills("LARGE", "OIL", 100, 80)
        + outliers
    )
    scores = score_fill_anomalies(make_df(spark, ledger, schemas.LEDGER_SCHEMA))
    ranked = sorted(records(scores), key=lambda row: -row["anomaly_score"])
    reasons = {row["trade_number"]: row["main_reason"] for row in ranked[:3]}
    assert reasons == {"product": "product", "size": "size", "price": "price"}
    assert ranked[2]["anomaly_score"] > 3 > ranked[3]["anomaly_score"]


def test_every_fill_gets_finite_anomaly_score_on_edge_case_data(spark, mixed_data):
    scores = values(
        models.fill_anomaly_scores(spark, mixed_data),
        *schemas.FILL_KEY,
        "anomaly_score",
    )
    assert [row[:2] for row in scores] == values(
        Dataset(spark, mixed_data).ledger, *schemas.FILL_KEY
    )
    assert all(math.isfinite(score) and score >= 0 for *_, score in scores)


def test_scorecard_covers_every_model_on_edge_case_data(spark, mixed_data):
    scorecard = records(models.model_scorecard(spark, mixed_data))
    assert {row["model"] for row in scorecard} == {
        "break_cause",
        "break_risk",
        "expected_fee",
    }
    assert all(
        row["held_out_rows"] and math.isfinite(row["score"] + row["baseline_score"])
        for row in scorecard
    )
