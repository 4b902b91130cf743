"""Upsert fills into the clearing ledger.

A fill's first version sets its immutable columns, such as product, counterparty and trade date. A resend updates only
price, quantity, value and completeness, even to null. Each key's history therefore reduces to its first and last
versions, and that aggregation runs map-side before the shuffle, however often a fill is resent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.plans.joins import union_by_name
from tieout.plans.repeats import merge_duplicates
from tieout.schemas import FILL_KEY, IS_NEW, LEDGER_SCHEMA

UPDATABLE_COLUMNS = ("quantity", "price", "total_value", "is_complete", "updated_at")
IMMUTABLE_COLUMNS = tuple(
    name for name in LEDGER_SCHEMA if name not in FILL_KEY + UPDATABLE_COLUMNS
)


def with_audit_timestamps(rows: DataFrame) -> DataFrame:
    """Add audit timestamps, using ``received_at`` rather than processing time so that loads are reproducible."""
    return rows.withColumns(
        dict.fromkeys(("created_at", "updated_at"), F.col("received_at"))
    )


def get_existing_fills(ledger: DataFrame, fills: DataFrame) -> DataFrame:
    """Return the ledger rows whose key appears in ``fills``."""
    return ledger.join(fills.select(*FILL_KEY).distinct(), list(FILL_KEY), "left_semi")


def upsert(
    ledger: DataFrame,
    fills: DataFrame,
    order_cols: Sequence[str] = ("arrival_no",),
    *,
    only_touched: bool = False,
    staged: bool = False,
    fill_count: int | None = None,
    mark_new: bool = False,
) -> DataFrame:
    """Upsert valid ``fills`` into the ledger, ordered by ``order_cols``. ``only_touched`` returns just the upserted rows.

    If both inputs are ``staged``, and therefore cheap to rescan, keys with a single version skip the shuffle.
    Passing ``fill_count`` then saves a scan. ``mark_new`` adds ``IS_NEW``, true only for keys not in ``ledger``.
    """
    incoming = with_audit_timestamps(fills).select(
        *LEDGER_SCHEMA, *order_cols, F.lit(True).alias("_is_sent")
    )
    # Existing rows have no ordering columns, and a struct of nulls sorts before every incoming fill.
    sort_key = F.struct(*order_cols)
    flag_columns = {IS_NEW: F.isnotnull(order_cols[0])} if mark_new else {}
    versions = [ledger.select(*LEDGER_SCHEMA), incoming.withColumns(flag_columns)]

    def merge(rows: DataFrame) -> DataFrame:
        return merge_versions(
            rows,
            FILL_KEY,
            sort_key,
            sort_key,
            also_first=tuple(flag_columns),
            also_last=("_is_sent",),
        )

    merged = (
        merge_duplicates(versions, FILL_KEY, merge, last_count=fill_count)
        if staged
        else merge(union_by_name(versions))
    )
    return (merged.filter("_is_sent") if only_touched else merged).select(
        *LEDGER_SCHEMA, *flag_columns
    )


def upsert_out_of_order(
    existing: DataFrame,
    fills: DataFrame,
    *,
    staged: bool = False,
    fill_count: int | None = None,
) -> DataFrame:
    """Upsert fills as ``upsert`` does, tolerating duplicate and out-of-order delivery.

    Each row tracks its ``first_arrival_no`` and ``last_arrival_no``, null for data that predates all arrivals.
    Only an earlier fill overwrites the immutable columns, and only a later fill overwrites the updatable ones.
    """
    arrival_cols = ("first_arrival_no", "last_arrival_no")
    incoming = (
        with_audit_timestamps(fills)
        .withColumns(dict.fromkeys(arrival_cols, F.col("arrival_no")))
        .select(*LEDGER_SCHEMA, *arrival_cols)
    )
    first_col, last_col = arrival_cols
    versions = [existing, incoming]

    def merge(rows: DataFrame) -> DataFrame:
        return merge_versions(
            rows,
            FILL_KEY,
            F.struct(first_col),
            F.struct(last_col),
            (first_col,),
            (last_col,),
        )

    return (
        merge_duplicates(versions, FILL_KEY, merge, last_count=fill_count)
        if staged
        else merge(union_by_name(versions))
    )


def merge_versions(
    versions: DataFrame,
    keys: Sequence[str],
    first_sort_key: Column,
    last_sort_key: Column,
    also_first: Sequence[str] = (),
    also_last: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key, with immutable columns from its first version and updatable columns from its last."""
    return (
        versions.groupBy(*keys)
        .agg(
            F.min_by(F.struct(*IMMUTABLE_COLUMNS, *also_first), first_sort_key).alias(
                "first"
            ),
            F.max_by(F.struct(*UPDATABLE_COLUMNS, *also_last), last_sort_key).alias(
                "last"
            ),
        )
        .select(*keys, "first.*", "last.*")
    )
