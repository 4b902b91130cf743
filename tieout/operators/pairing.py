"""Match individual fills to individual transactions.

Rows with the same key are numbered on each side and the k-th fill is matched to the k-th transaction. This avoids
a many-to-many join: n fills and m transactions with the same key require n + m rows instead of n * m.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.dates import local_date_sql
from tieout.operators.report import BOOKING_ORDER, is_fill
from tieout.plans.groups import Groups, count_of, max_of, sum_of
from tieout.plans.joins import lookup_join
from tieout.plans.staging import materialize
from tieout.rules import BANK_ZONE
from tieout.schemas import AMOUNT_TYPE, AMOUNT_TOTAL_TYPE, MATCH_KEY

EXACT_KEY = (*MATCH_KEY, "quantity", "price")

# A match rule adds a ``link`` column: the transaction id shared by matched entries, or null if unmatched.
MatchRule = Callable[[DataFrame], DataFrame]


def pair_up(entries: DataFrame, keys: Sequence[str] = EXACT_KEY) -> DataFrame:
    """Match fills to transactions one-to-one on ``keys``, in booking order. Null keys never match."""
    is_bank = is_fill()
    numbered_df = Groups.of(entries, keys).with_preceding(
        entries,
        BOOKING_ORDER,
        _fills=count_of(is_bank),
        _transactions=count_of(~is_bank),
    )
    pair_window = Window.partitionBy(
        *keys, F.when(is_bank, F.col("_fills")).otherwise(F.col("_transactions"))
    )
    is_paired = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys)) & (
        F.count("*").over(pair_window) == 2
    )
    link = F.when(
        is_paired, F.max(F.when(~is_bank, F.col("source_id"))).over(pair_window)
    )
    return numbered_df.select(*entries.columns, link.alias("link"))


def pair_up_trades(entries: DataFrame) -> DataFrame:
    """Match like ``pair_up``, after summing fill quantities per trade, match key and price."""
    group_keys = ("side", "source_id", *MATCH_KEY, "price")
    aggregated_df = entries.groupBy(*group_keys).agg(
        F.sum("quantity").alias("quantity"),
        *(F.min(name).alias(name) for name in ("traded_at", "fill_sequence")),
    )
    return match_entry_groups(entries, aggregated_df, group_keys)


def match_entry_groups(
    entries: DataFrame, aggregated_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Match the groups in ``aggregated_df``, then join each group's ``link`` back to its entries on ``group_keys``."""
    matched_df = (
        pair_up(aggregated_df).filter("link IS NOT NULL").select(*group_keys, "link")
    )
    return lookup_join(entries, matched_df, group_keys, "left")


def apply_match_rules(entries: DataFrame, rules: Sequence[MatchRule]) -> DataFrame:
    """Apply each rule in order to the remaining unmatched entries, adding ``link`` and the rule's ``pass_no``."""
    matched_dfs = []
    for pass_no, rule in enumerate(rules, 1):
        result_df = materialize(rule(entries))
        matched_dfs.append(
            result_df.filter("link IS NOT NULL").withColumn("pass_no", F.lit(pass_no))
        )
        entries = result_df.filter("link IS NULL").drop("link")
    return reduce(DataFrame.unionByName, matched_dfs).unionByName(
        entries, allowMissingColumns=True
    )


def match_one_to_one(entries: DataFrame) -> DataFrame:
    """Return one row per exact match, unmatched fill and unmatched transaction."""
    is_bank = is_fill()
    is_paired = F.isnotnull("link")
    return (
        pair_up(entries)
        .filter(is_bank | ~is_paired)
        .select(
            F.when(is_bank, F.col("source_id")).alias("trade_number"),
            "fill_sequence",
            F.when(is_bank, F.col("link"))
            .otherwise(F.col("source_id"))
            .alias("unique_id"),
            F.when(is_paired, "PAIRED")
            .when(is_bank, "BANK ONLY")
            .otherwise("EXCHANGE ONLY")
            .alias("outcome"),
            *EXACT_KEY,
        )
    )


def match_multi_pass(entries: DataFrame, bank_zone: str = BANK_ZONE) -> DataFrame:
    """Return each fill with its matched transaction and the pass that matched it.

    The passes are: (1) exact match; (2) exact match on a trade's aggregated fills; (3) exact match using the
    transaction's date in the bank's time zone; (4) match on everything except price.
    """

    def match_on_bank_date(df: DataFrame) -> DataFrame:
        bank_day = F.expr(
            f"coalesce({local_date_sql('traded_at', bank_zone)}, trade_date)"
        )
        keys = ["bank_day" if name == "trade_date" else name for name in EXACT_KEY]
        return pair_up(df.withColumn("bank_day", bank_day), keys).drop("bank_day")

    def match_ignoring_price(df: DataFrame) -> DataFrame:
        return pair_up(df, (*MATCH_KEY, "quantity"))

    result_df = apply_match_rules(
        entries.drop("amount", "lone_side"),
        [pair_up, pair_up_trades, match_on_bank_date, match_ignoring_price],
    )
    fills = result_df.filter(is_fill())
    return fills.selectExpr(
        "source_id AS trade_number", "fill_sequence", "pass_no", "link AS unique_id"
    )


def with_cumulative_quantity_range(entries: DataFrame, groups: Groups) -> DataFrame:
    """Add ``start`` and ``end``: the cumulative quantity before and after each entry, per group and side."""
    is_bank, quantity = is_fill(), F.col("quantity")
    cumulative_df = groups.with_preceding(
        entries,
        BOOKING_ORDER,
        _bank=sum_of(F.when(is_bank, quantity), AMOUNT_TOTAL_TYPE),
        _exchange=sum_of(F.when(~is_bank, quantity), AMOUNT_TOTAL_TYPE),
    )
    start = F.when(is_bank, F.col("_bank")).otherwise(F.col("_exchange"))
    return cumulative_df.select(
        *entries.columns, start.alias("start"), (start + quantity).alias("end")
    )


def allocate_quantities(entries: DataFrame) -> DataFrame:
    """Allocate fills to transactions in FIFO order within each match key.

    The overlap of two cumulative quantity ranges begins at the later start. Scanning the starts in order while tracking
    the latest fill and transaction therefore finds every overlap exactly once, without joining fills to transactions.
    """
    lots = entries.filter("counterparty IS NOT NULL AND quantity > 0").drop(
        "amount", "lone_side"
    )
    groups = Groups.of(lots, MATCH_KEY)
    is_bank = is_fill()
    lot = F.struct("end", "source_id", "fill_sequence", "price")
    windowed_df = groups.with_preceding(
        with_cumulative_quantity_range(lots, groups),
        ["start", "side"],
        fill=max_of(F.when(is_bank, lot)),
        trade=max_of(F.when(~is_bank, lot)),
    )
    current_lot_cols = {
        "fill": F.coalesce(F.when(is_bank, lot), "fill"),
        "trade": F.coalesce(F.when(~is_bank, lot), "trade"),
    }
    return (
        windowed_df.withColumns(current_lot_cols)
        .filter("fill.end > start AND trade.end > start")
        .withColumn(
            "allocated_quantity",
            F.expr(f"CAST(least(fill.end, trade.end) - start AS {AMOUNT_TYPE})"),
        )
        .selectExpr(
            "fill.source_id AS trade_number",
            "fill.fill_sequence",
            "trade.source_id AS unique_id",
            "allocated_quantity",
            "allocated_quantity * (fill.price - trade.price) AS value_gap",
        )
    )
