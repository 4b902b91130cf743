"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents in a new random order for every epoch. A document's virtual finish time is its
source's cumulative word count through that document, divided by the source's target. All queues are merged by finish
time and truncated at the budget, so every prefix of the mix also preserves the source proportions.

Only ids and sizes are shuffled, and both running sums use range partitioning, so even a very large source is never
processed by a single task. Null is a valid source. Rows with the same id, source and text count as one document.
Documents with no words are never sampled, and ties are broken by a seeded hash, so results are deterministic.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.documents import (
    KEY,
    select_deduplicated_rows,
    select_keyed_rows,
    restore_original_rows,
    select_texts,
)
from tieout.plans.groups import (
    Groups,
    count_of,
    join_null_safe,
    sum_of,
    with_global_preceding_aggregates,
)
from tieout.plans.joins import lookup_join
from tieout.plans.staging import Staged, materialize_with_cleanup, measure

WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"
QUEUE_ORDER = ("epoch", "draw", *KEY)

# Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns.
Weighting = Callable[[DataFrame], DataFrame]


class MixPlan(NamedTuple):
    """The sampling plan for a data mix.

    Attributes:
        documents: One row per document, with its ``size`` in words, its ``source``, the source's ``source_size`` and
            ``target``, the number of ``copies`` sampled and their total word count ``taken``.
        schedule: One row per sampled copy, with its ``epoch``, ``finish`` time and ``position`` in the mix.
    """

    documents: DataFrame
    schedule: DataFrame


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    weight_exprs = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*weight_exprs, F.lit(0.0))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` to sources round-robin, in code point order with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        indexed_df = with_global_preceding_aggregates(
            sources, [F.asc_nulls_last("source")], number=count_of()
        )
        weight_expr = F.lit([float(weight) for weight in weights])[
            F.col("number") % len(weights)
        ]
        return indexed_df.withColumn("weight", weight_expr).drop("number")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` words across the ``source`` values of ``docs``. The default is their total word count.

    Each document is sampled at most ``max_epochs`` times. Any share that a source cannot fill is redistributed to the
    others by weight. The mix contains only whole documents and never exceeds the budget.
    """
    word_counts = select_texts(docs, "source").select(
        *KEY,
        "source",
        F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    staged = measure(
        word_counts.groupBy(word_counts.columns).agg(F.count("*").alias("n_rows")),
        words="coalesce(sum(size), 0)",
    )
    budget = staged.figures["words"] if budget is None else budget
    sources = weighting(
        staged.rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    documents = lookup_join(
        staged.rows, _allocate_word_budget(sources, budget, max_epochs), ["source"]
    )

    schedule = materialize_with_cleanup(
        docs.sparkSession, partial(_build_schedule, documents, budget, max_epochs, seed)
    )
    docs_with_copies = join_null_safe(
        documents, schedule.groupBy(*KEY).agg(F.count("*").alias("copies")), KEY, "left"
    )
    return MixPlan(
        docs_with_copies.fillna({"copies": 0}).withColumn(
            "taken", F.col("copies") * F.col("size")
        ),
        schedule,
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs``, each repeated as many times as ``plan_mix`` samples it.

    The mix uses a prefix of every queue, so a row's copy count follows from its source's last sampled position. The
    texts are joined only to that one cutoff row per source, so they are not shuffled regardless of their volume.
    """
    plan = plan_mix(docs, weighting, budget, max_epochs, seed)
    queue_positions = plan.schedule.withColumn("draw", _shuffle_key(seed))
    cutoffs = queue_positions.groupBy("source").agg(
        F.max(F.struct(*QUEUE_ORDER)).alias("last")
    )
    unique_docs = select_deduplicated_rows(
        docs, plan.documents.withColumn("kept", F.lit(True)), "source"
    )
    df = lookup_join(
        select_keyed_rows(unique_docs, "source").filter(
            F.col("text").rlike(WORD_PATTERN)
        ),
        cutoffs,
        ["source"],
    )
    df = df.withColumn("epoch", F.col("last.epoch")).withColumn(
        "draw", _shuffle_key(seed)
    )
    copies = F.col("epoch") + (F.struct(*QUEUE_ORDER) <= F.col("last")).cast("int")
    return restore_original_rows(
        df.select("row", F.explode(F.array_repeat(F.lit(True), copies.cast("int")))),
        docs,
    )


def _shuffle_key(seed: int) -> Column:
    """Return a seeded hash that randomizes the order of a source's documents within an ``epoch``."""
    return F.xxhash64(F.lit(seed), "epoch", *KEY)


def _allocate_word_budget(sources: DataFrame, budget: int, max_epochs: int) -> Staged:
    """Compute each source's target word count: its weight times a common scale factor, capped at its supply.

    Sources are exhausted in order of supply / weight. Removing an exhausted source raises the scale factor for the
    remaining sources, while removing any other lowers it, so the correct factor is the maximum over that sequence.
    """
    supply_df = sources.withColumn("supply", F.col("source_size") * max_epochs)
    staged = measure(
        supply_df.withColumn("weight", F.greatest("weight", F.lit(0.0))),
        weight="sum(weight)",
    )
    running_totals = with_global_preceding_aggregates(
        staged.rows.filter("weight > 0"),
        [F.col("supply") / F.col("weight"), "source"],
        spent=sum_of("supply"),
        weight_spent=sum_of("weight", "double"),
    )
    candidate_factors = F.try_divide(
        budget - F.col("spent"), F.lit(staged.figures["weight"]) - F.col("weight_spent")
    )
    scale_factor = running_totals.agg(F.max(candidate_factors)).first()[0] or 0.0
    target = F.least("supply", F.col("weight") * scale_factor)
    return staged.narrowed(
        staged.rows.select("source", "source_size", target.alias("target"))
    )


def _build_schedule(
    documents: DataFrame, budget: int, max_epochs: int, seed: int
) -> DataFrame:
    last_epoch = F.least(
        F.floor(F.col("target") / F.col("source_size")), F.lit(max_epochs - 1)
    )
    queue_df = (
        documents.filter("size > 0 AND target > 0")
        .select(
            *KEY,
            "source",
            "size",
            "target",
            F.explode(F.sequence(F.lit(0), last_epoch)).alias("epoch")
        )
        .withColumn("draw", _shuffle_key(seed))
    )
    running_totals = Groups.of(queue_df, ["source"]).with_preceding(
        queue_df, QUEUE_ORDER, sent=sum_of("size")
    )
    finish_times = running_totals.withColumn(
        "finish", (F.col("sent") + F.col("size")) / F.col("target")
    ).drop("sent", "target")
    merged_df = with_global_preceding_aggregates(
        finish_times,
        ["finish", "draw", *KEY],
        position=count_of(),
        spent=sum_of("size"),
    )
    return merged_df.filter(F.col("spent") + F.col("size") <= budget).drop(
        "draw", "spent"
    )
