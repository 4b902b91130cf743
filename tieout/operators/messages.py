"""Parse, validate and deduplicate incoming exchange messages to produce new transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.faults import field_error_sql, reasons
from tieout.functions.parsing import DOT_DECIMAL_PATTERN, dot_decimal, zoneless_time
from tieout.operators.fills import rejected
from tieout.operators.ledger import with_audit_timestamps
from tieout.plans.joins import anti_join, lookup_join, sifted_join, collect_key_stats
from tieout.plans.repeats import merge_duplicates
from tieout.plans.staging import Staged
from tieout.schemas import MESSAGE_FEED_SCHEMA, MESSAGE_FIELDS, TRANSACTION_SCHEMA

REQUIRED_FIELDS = (
    "unique_id",
    "product",
    "direction",
    "quantity",
    "trade_price",
    "trade_date_utc",
)
NUMBER_FIELDS = ("quantity", "trade_price")
FIELD_PARSERS = {"trade_date_utc": zoneless_time} | dict.fromkeys(
    NUMBER_FIELDS, dot_decimal
)


def validate_messages(raw_df: DataFrame) -> DataFrame:
    """Parse message fields into the exchange table's types and record any validation errors.

    No rows are dropped. ``reasons`` is null for valid messages; invalid ones keep their raw text in the ``sent`` struct.
    Only null counts as missing: an empty string from the exchange is treated as a value.
    """
    error_exprs = {
        name: field_error_sql(
            f"sent.{name}",
            name,
            number_format=DOT_DECIMAL_PATTERN if name in NUMBER_FIELDS else None,
        )
        for name in REQUIRED_FIELDS
    }
    return (
        raw_df.withColumns(
            {"sent": F.struct(*MESSAGE_FIELDS)}
            | {name: parse(name) for name, parse in FIELD_PARSERS.items()}
        )
        .withColumn("reasons", reasons(error_exprs))
        .withColumn("sent", F.expr("IF(reasons IS NULL, NULL, sent)"))
    )


def rejected_messages(validated_df: DataFrame) -> DataFrame:
    """Return the distinct invalid messages with their raw values, ``reasons`` and ``deliveries`` count."""
    return (
        rejected(validated_df)
        .groupBy(*MESSAGE_FEED_SCHEMA, "reasons")
        .agg(F.count("*").alias("deliveries"))
    )


def first_messages(
    messages: DataFrame, order_by: Sequence[str] = ("message_no",)
) -> DataFrame:
    """Deduplicate valid ``messages``, keeping the first per id. Partial aggregation runs before the shuffle."""
    payload = F.struct(*(name for name in MESSAGE_FEED_SCHEMA if name != "unique_id"))
    deduplicated_df = messages.groupBy("unique_id").agg(
        F.min_by(payload, F.struct(*order_by)).alias("first")
    )
    return deduplicated_df.select("unique_id", "first.*")


def get_new_transactions(
    existing_df: DataFrame,
    messages: DataFrame,
    order_by: Sequence[str] = ("message_no",),
    *,
    staged: bool = False,
    ids: Staged | None = None,
) -> DataFrame:
    """Return transactions from valid ``messages`` whose ids are not in ``existing_df``, with their ``message_no``.

    If the messages are ``staged`` (cheap to re-read) and few of their ids already exist, only the ids are shuffled.
    Pass precomputed ``ids`` from ``collect_key_stats`` to avoid an extra scan.
    """
    join_keys = ["unique_id"]
    if staged:
        ids = ids or collect_key_stats(messages, join_keys)
        existing_ids_df = sifted_join(
            existing_df.select(*join_keys), ids, join_keys, "left_semi"
        ).distinct()
        deduplicated_df = merge_duplicates(
            [messages],
            join_keys,
            lambda df: first_messages(df, order_by),
            last_count=ids.row_count,
        )
        new_df = lookup_join(deduplicated_df, existing_ids_df, join_keys, "left_anti")
    else:
        new_df = anti_join(first_messages(messages, order_by), existing_df, join_keys)
    return with_audit_timestamps(new_df).select(*TRANSACTION_SCHEMA, "message_no")


def insert_if_absent(transactions: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the exchange table plus the first of the valid ``messages`` per new id. Existing rows are never updated."""
    return transactions.unionByName(
        get_new_transactions(transactions, messages).drop("message_no")
    )
