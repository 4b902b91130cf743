"""Document quality classifier based on a Bradley-Terry ranking model.

A document's *strength* is a weighted sum of its text signals. The probability that one document is preferred to another
is the logistic function of their strength difference, and the weights minimise logistic loss over preference pairs.
Strengths are only relative, so the rejection threshold is a quantile of the strengths across the whole corpus.

Scores depend only on the text, and null and empty texts are scored too. Duplicate rows get the same result. Labels and
preferences that are null or match no document are ignored. If no training data remains, every score is 0.5 and nothing
is rejected. Documents of equal strength are always kept or rejected together.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.batches import sizes_to_offsets, with_mapped_column
from tieout.llm.documents import (
    select_keyed_rows,
    restore_original_rows,
    select_with_original_row,
    select_texts,
)
from tieout.llm.signals import SIGNALS, text_signals
from tieout.plans.staging import (
    filter_without_pushdown,
    materialize,
    materialize_with_cleanup,
    materialize_small,
    measure,
    scratch_scope,
)

# Maximum number of preference pairs used to fit the weights. All other steps use every row.
MAX_PAIRS = 100_000

# Maximum number of times each labelled document can be sampled for a pair.
SAMPLING_ROUNDS = 8

L2_PENALTY = 1e-3
NEWTON_STEPS = 50

# Number of histogram bins across the strength range. The quantile falls on a bin edge.
HISTOGRAM_RESOLUTION = 4096


class Ranker(NamedTuple):
    """Linear ranking model with one weight per entry in ``SIGNALS``."""

    weights: tuple[float, ...]

    @property
    def strength(self) -> Column:
        """Column expression for the weighted sum of a row's ``signals``."""
        return sum(
            F.col("signals")[index] * weight
            for index, weight in enumerate(self.weights)
        )


class Classifier(NamedTuple):
    """A ranker and the strength threshold (``cut``) below which documents are rejected."""

    ranker: Ranker
    cut: float

    def judge(self, signals: DataFrame) -> DataFrame:
        """Add ``strength``, ``score`` and ``kept`` columns computed from the ``signals`` column."""
        scored = signals.withColumn("strength", self.ranker.strength)
        scored = scored.withColumn(
            "score", 1 / (1 + F.exp(self.cut - F.col("strength")))
        )
        return scored.withColumn("kept", F.col("score") >= 0.5)

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that meet the threshold. Scoring is map-only, with no join or shuffle."""
        return restore_original_rows(
            filter_without_pushdown(
                self.judge(_add_signals_column(select_keyed_rows(docs))), F.col("kept")
            ),
            docs,
        )


def with_signals(docs: DataFrame) -> DataFrame:
    """Return each row's key and the quality ``signals`` computed from its text."""
    return _add_signals_column(select_texts(docs)).drop("text")


def sample_preference_pairs(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Sample up to ``max_pairs`` pairs of a ``winner`` (``quality`` 1) and a ``loser`` (``quality`` 0).

    Each sampling round hashes the documents into buckets and pairs one document of each label per bucket.
    """
    minority_count = labels.selectExpr(
        "least(count_if(quality = 1), count_if(quality = 0))"
    ).first()[0]
    num_rounds = min(SAMPLING_ROUNDS, max_pairs)
    num_buckets = max(min(minority_count, max_pairs // num_rounds), 1)
    return (
        labels.withColumn("draw", F.explode(F.expr(f"sequence(1, {num_rounds})")))
        .withColumn("ticket", F.xxhash64("draw", "doc_id"))
        .groupBy("draw", F.pmod("ticket", F.lit(num_buckets)))
        .agg(
            F.expr("min_by(doc_id, ticket) FILTER (WHERE quality = 1) AS winner"),
            F.expr("min_by(doc_id, ticket) FILTER (WHERE quality = 0) AS loser"),
        )
        .select("winner", "loser")
        .dropna()
    )


def fit_ranker(
    signals: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit a ranker on ``winner`` and ``loser`` ID pairs, downsampled by hash to at most ``max_pairs``."""
    hashed_pairs = measure(
        preferences.select("winner", "loser")
        .dropna()
        .withColumn("ticket", F.xxhash64("winner", "loser"))
    )
    # This prefilter is only an optimisation, to avoid sorting most of a very large table.
    prefiltered = hashed_pairs.rows.filter(
        F.col("ticket") / 2.0**64 + 0.5
        <= 2 * max_pairs / max(hashed_pairs.row_count, 1)
    )
    pairs = prefiltered.orderBy("ticket").limit(max_pairs)

    sampled_ids = F.broadcast(pairs.selectExpr("stack(2, winner, loser) AS doc_id"))
    sampled_signals = (
        signals.join(sampled_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min_by("signals", "variant"))
    )
    signals_by_id = {
        doc_id: np.array(values) for doc_id, values in sampled_signals.collect()
    }
    differences = [
        signals_by_id[winner] - signals_by_id[loser]
        for winner, loser, _ in pairs.collect()
        if winner in signals_by_id and loser in signals_by_id
    ]
    return Ranker(
        tuple(_minimise_loss(np.array(differences)).tolist())
        if differences
        else (0.0,) * len(SIGNALS)
    )


def fit_classifier(
    signals: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> Classifier:
    """Fit on ``labels`` (``doc_id``, ``quality``) and set the threshold at a strength quantile over all ``signals``."""
    valid_labels = (
        select_with_original_row(labels, doc_id="bigint", quality="int")
        .drop("row")
        .dropna()
        .distinct()
    )
    labelled = materialize_small(signals.join(valid_labels, "doc_id"))
    ranker = fit_ranker(
        labelled, sample_preference_pairs(labelled, max_pairs), max_pairs
    )
    return Classifier(
        ranker,
        _compute_rejection_threshold(signals, labelled, ranker.strength, reject_share),
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Fit on ``labels`` (``doc_id``, ``quality``) and return each row's key, ``strength``, ``score`` and ``kept`` flag.

    The score is the probability of being preferred to a document at the ``reject_share`` quantile, so a row is kept
    exactly when it scores at least 0.5. By default, the quantile is chosen to minimise misclassified labels.
    """

    def classify() -> DataFrame:
        signals = materialize(with_signals(docs))
        return (
            fit_classifier(signals, labels, reject_share, max_pairs)
            .judge(signals)
            .drop("signals")
        )

    return materialize_with_cleanup(docs.sparkSession, classify)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Return the rows of ``docs`` that ``classify_quality`` keeps. Rows are rescored to avoid shuffling the text."""
    with scratch_scope(docs.sparkSession):
        classifier = fit_classifier(
            materialize(with_signals(docs)), labels, reject_share, max_pairs
        )
    return classifier.filter(docs)


def _add_signals_column(df: DataFrame) -> DataFrame:
    return with_mapped_column(df, "signals", text_signals, "array<float>")


def _minimise_loss(differences: np.ndarray) -> np.ndarray:
    """Minimise the mean of log(1 + exp(-weights . difference)) plus an L2 penalty using Newton's method."""
    weights = np.zeros(differences.shape[1])
    for _ in range(NEWTON_STEPS):
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = L2_PENALTY * weights - differences.T @ error_probs / len(differences)
        hessian = (
            (differences.T * (error_probs * (1 - error_probs)))
            @ differences
            / len(differences)
        )
        step = np.linalg.solve(hessian + L2_PENALTY * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _compute_rejection_threshold(
    signals: DataFrame,
    labelled: DataFrame,
    strength: Column,
    reject_share: float | None,
) -> float:
    """Compute the strength at the ``reject_share`` quantile from an exact histogram of bounded size."""
    min_strength, max_strength = signals.agg(F.min(strength), F.max(strength)).first()
    if min_strength == max_strength:
        return min_strength or 0.0
    bin_width = (max_strength - min_strength) / HISTOGRAM_RESOLUTION
    bin_col = F.floor((strength - min_strength) / bin_width).alias("step")
    # Rejecting a positive example adds one classification error, and rejecting a negative example removes one.
    binned = signals.select(
        bin_col, F.lit(1).alias("documents"), F.lit(0).alias("mistakes")
    ).union(
        labelled.select(
            bin_col,
            F.lit(0),
            F.expr("CASE quality WHEN 1 THEN 1 WHEN 0 THEN -1 ELSE 0 END"),
        )
    )
    histogram = np.zeros((2, HISTOGRAM_RESOLUTION + 1), np.int64)
    for bin_index, *counts in (
        binned.groupBy("step").sum("documents", "mistakes").collect()
    ):
        histogram[:, bin_index] = counts

    cdf = sizes_to_offsets(histogram[0]) / histogram[0].sum()
    cumulative_errors = sizes_to_offsets(histogram[1])
    if reject_share is None:
        reject_share = cdf[_middle(cumulative_errors == cumulative_errors.min())]
    return min_strength + bin_width * _middle(cdf == cdf[cdf <= reject_share].max())


def _middle(is_best: np.ndarray) -> int:
    """Return the middle index among tied bin edges, to leave the widest margin on both sides."""
    edges = np.flatnonzero(is_best)
    return int(edges[len(edges) // 2])
