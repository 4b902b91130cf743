"""Audit the applied and ignored changes from resent fills and messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.ledger import get_existing_fills
from tieout.plans.groups import Groups, count_of, max_of, min_of
from tieout.plans.joins import lookup_join
from tieout.plans.staging import materialize
from tieout.schemas import FILL_KEY, MESSAGE_FIELDS

IMMUTABLE_FIELDS = (
    "product",
    "market",
    "direction",
    "counterparty",
    "fee",
    "trade_date_aest",
)

# Existing ledger rows have a null arrival_no, so they sort before all incoming fills.
_VERSION = "struct(arrival_no, quantity, price)"
_IS_UNCHANGED = "previous.quantity <=> quantity AND previous.price <=> price"


def compute_batch_stats(ledger: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Count the read, incomplete, rejected, inserted, changed and unchanged fills in each batch."""
    stats_cols = ("batch_id", "received_at", "is_complete", "reasons")
    incoming_df = validated_df.select(
        *FILL_KEY, "arrival_no", "quantity", "price", *stats_cols
    )
    existing_df = get_existing_fills(ledger, validated_df).select(
        *FILL_KEY, "quantity", "price"
    )
    combined_df = incoming_df.unionByName(existing_df, allowMissingColumns=True)
    valid_version = F.expr(f"IF(reasons IS NULL, {_VERSION}, NULL)")
    outcome_sql = f"""CASE WHEN reasons IS NOT NULL THEN 'rejected' WHEN previous IS NULL THEN 'inserted'
        WHEN {_IS_UNCHANGED} THEN 'unchanged' ELSE 'changed' END"""
    outcomes = ("rejected", "inserted", "changed", "unchanged")
    return (
        Groups.of(validated_df, FILL_KEY)
        .with_preceding(combined_df, ["arrival_no"], previous=max_of(valid_version))
        .filter("arrival_no IS NOT NULL")
        .withColumn("outcome", F.expr(outcome_sql))
        .groupBy("batch_id")
        .agg(
            F.expr("min(received_at) AS received_at"),
            F.expr("count(*) AS rows_read"),
            F.expr("count_if(NOT is_complete) AS rows_incomplete"),
            *(
                F.expr(f"count_if(outcome = '{name}') AS rows_{name}")
                for name in outcomes
            ),
        )
    )


def build_version_history(ledger: DataFrame, fills: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each fill's price and quantity, with ``valid_from`` and ``valid_to`` timestamps."""
    existing_df = ledger.select(
        *FILL_KEY, "quantity", "price", F.col("updated_at").alias("valid_from")
    )
    incoming_df = fills.select(
        *FILL_KEY,
        "quantity",
        "price",
        F.col("received_at").alias("valid_from"),
        "arrival_no",
    )
    groups = Groups.of(incoming_df, FILL_KEY)

    combined_df = incoming_df.unionByName(
        get_existing_fills(existing_df, incoming_df), allowMissingColumns=True
    )
    versions_df = (
        groups.with_preceding(
            combined_df, ["arrival_no"], previous=max_of(F.expr(_VERSION))
        )
        .filter(f"previous IS NULL OR NOT ({_IS_UNCHANGED})")
        .drop("previous")
    )
    numbered_df = groups.with_preceding(versions_df, ["arrival_no"], earlier=count_of())
    history_df = groups.with_preceding(
        numbered_df,
        [F.desc("arrival_no")],
        successor=min_of(F.struct("arrival_no", "valid_from")),
    )
    # Most ledger rows are never resent, so they can skip the sort.
    not_resent_df = existing_df.join(
        incoming_df.select(*FILL_KEY).distinct(), list(FILL_KEY), "left_anti"
    )
    return history_df.unionByName(not_resent_df, allowMissingColumns=True).selectExpr(
        *FILL_KEY,
        "coalesce(earlier, 0) + 1 AS version_no",
        "quantity",
        "price",
        "valid_from",
        "successor.valid_from AS valid_to",
        "successor IS NULL AS is_current",
    )


def ignored_corrections(ledger: DataFrame, fills: DataFrame) -> DataFrame:
    """Return the changes to immutable fields that the upsert ignores, one row per valid fill and field."""
    stack_args = ", ".join(
        f"'{name}', STRING(kept.{name}), STRING({name})" for name in IMMUTABLE_FIELDS
    )
    return (
        _find_conflicting_rows(ledger, fills, FILL_KEY, "arrival_no", IMMUTABLE_FIELDS)
        .selectExpr(
            "arrival_no",
            *FILL_KEY,
            f"stack({len(IMMUTABLE_FIELDS)}, {stack_args}) AS (field_name, kept_value, sent_value)",
        )
        .filter("NOT kept_value <=> sent_value")
        .select("arrival_no", "field_name", *FILL_KEY, "kept_value", "sent_value")
    )


def find_id_conflicts(transactions: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per exchange id that was resent with conflicting values, which the load discards."""
    fields = [name for name in MESSAGE_FIELDS if name != "unique_id"]
    differing_fields_sql = ", ".join(
        f"IF(bool_and(kept.{name} <=> {name}), NULL, '{name}')" for name in fields
    )
    return (
        _find_conflicting_rows(
            transactions, messages, ["unique_id"], "message_no", fields
        )
        .groupBy("unique_id", "is_stored")
        .agg(
            F.count_distinct("message_no").alias("conflicts"),
            F.min("message_no").alias("first_message_no"),
            F.expr(f"concat_ws(',', {differing_fields_sql}) AS differing_fields"),
        )
    )


def _find_conflicting_rows(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: Sequence[str],
    order_col: str,
    fields: Sequence[str],
) -> DataFrame:
    """Return incoming rows whose ``fields`` differ from ``kept``: the key's existing row, or else its first incoming row."""
    incoming_df = materialize(incoming_df.select(*key, order_col, *fields))
    matched_df = existing_df.select(*key, *fields).join(
        incoming_df.select(*key).distinct(), list(key), "left_semi"
    )
    payload = F.struct(*fields)
    conflicts_df = (
        incoming_df.unionByName(matched_df, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            F.min_by(payload, F.struct(order_col)).alias("kept"),
            F.bool_or(F.isnull(order_col)).alias("is_stored"),
            (F.min(payload) != F.max(payload)).alias("is_disputed"),
        )
        .filter("is_disputed")
    )
    return lookup_join(incoming_df, conflicts_df, key).filter(payload != F.col("kept"))
