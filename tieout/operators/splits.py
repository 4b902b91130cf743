"""Match split fills and transactions within each break and identify the unmatched rows that cause the difference.

An exhaustive subset search is infeasible for large breaks, so five rules cover the ways trades are split in
practice. Each rule uses sorts or aggregations and works the same way regardless of the size of the break.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.trades import is_mismatch
from tieout.operators.breaks import get_break_entries
from tieout.operators.pairing import (
    EXACT_KEY,
    with_cumulative_quantity_range,
    apply_match_rules,
    match_entry_groups,
    pair_up,
)
from tieout.operators.report import BOOKING_ORDER, is_fill
from tieout.plans.groups import Groups, max_of, min_of
from tieout.plans.joins import lookup_join
from tieout.plans.staging import materialize
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import AMOUNT_TYPE, MATCH_KEY

UNBALANCED = "UNBALANCED"

PRICE_LEVEL_KEY = (*MATCH_KEY, "price")


def find_balanced_groups(entries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per fill or transaction in a break, with its ``group_id`` and match ``outcome``.

    Both sides of a group have the same quantity and price, and the group ID is one of its transaction IDs.

    - ``ONE TO ONE``: a fill and a transaction match exactly.
    - ``WHOLE TRADE``: one transaction matches a trade's remaining fills at their average price.
    - ``RUNNING TOTAL``: within a price level, both sides reach the same cumulative quantity in booking order.
    - ``ALL BUT ONE``: within a price level, the remaining rows balance after excluding a single row.
    - ``TWO TO ONE``: within a price level, two rows adjacent by booking order or quantity sum to an opposite-side row.
    - ``UNBALANCED``: the row is unmatched. The ``gap_quantity`` and ``gap_value`` of these rows sum to the
      break's differences, except for rounding in the stored values of the matched fills.
    """
    match_rules = {
        "ONE TO ONE": pair_up,
        "WHOLE TRADE": partial(_match_whole_trades, rules=rules),
        "RUNNING TOTAL": _match_running_totals,
        "ALL BUT ONE": _match_all_but_one,
        "TWO TO ONE": _match_two_to_one,
    }
    break_entries = materialize(get_break_entries(entries, rules))
    # A fill with no price, or a stored value other than price * quantity, is itself a cause of the break.
    is_valid = F.expr(
        f"(quantity > 0 AND abs(amount - price * quantity) <= {rules.value_tolerance:f}) IS TRUE"
    )
    is_matchable = is_mismatch() & is_valid
    match_results = apply_match_rules(
        break_entries.filter(is_matchable), list(match_rules.values())
    )

    sign = (
        F.when(F.isnotnull("link"), 0)
        .when(is_fill(), 1)
        .otherwise(-1)
        .cast("decimal(1,0)")
    )
    return match_results.unionByName(
        break_entries.filter(~is_matchable), allowMissingColumns=True
    ).select(
        *MATCH_KEY,
        "recon_status",
        "value_diff",
        "side",
        "source_id",
        "fill_sequence",
        "quantity",
        "price",
        "amount",
        F.col("link").alias("group_id"),
        F.coalesce(
            F.element_at(F.lit(list(match_rules)), F.col("pass_no")), F.lit(UNBALANCED)
        ).alias("outcome"),
        (sign * F.col("quantity")).alias("gap_quantity"),
        (sign * F.coalesce("amount", F.lit(0))).alias("gap_value"),
    )


def _match_whole_trades(entries: DataFrame, rules: Rules) -> DataFrame:
    trade_key = ("side", "source_id", *MATCH_KEY)
    trade_totals = (
        entries.groupBy(*trade_key)
        .agg(
            *(F.sum(name).alias(name) for name in ("quantity", "amount")),
            *(F.min(name).alias(name) for name in ("traded_at", "fill_sequence")),
            F.expr(
                f"CAST(sum(price * quantity) / sum(quantity) AS {AMOUNT_TYPE}) AS price"
            ),
        )
        .filter(F.expr("abs(amount - price * quantity)") <= rules.value_tolerance)
    )
    return match_entry_groups(entries, trade_totals, trade_key)


def _match_running_totals(entries: DataFrame) -> DataFrame:
    """Assign each entry to the group ending at the next cumulative quantity shared by a fill and a transaction."""
    groups = Groups.of(entries, PRICE_LEVEL_KEY)
    end_window = Window.partitionBy(*PRICE_LEVEL_KEY, "end")
    closing_id = F.max(F.when(~is_fill(), F.col("source_id"))).over(end_window)
    boundary = F.when(
        F.count("*").over(end_window) == 2, F.struct("end", closing_id.alias("link"))
    )
    with_boundaries = with_cumulative_quantity_range(entries, groups).withColumn(
        "meeting", boundary
    )
    backfilled = groups.with_preceding(
        with_boundaries, [F.desc("end"), "side"], later_meeting=min_of("meeting")
    )
    return backfilled.select(
        *entries.columns, F.coalesce("meeting.link", "later_meeting.link").alias("link")
    )


def _match_all_but_one(entries: DataFrame) -> DataFrame:
    """Match price levels whose sides differ by exactly one row's quantity, excluding the last such row."""
    signed_quantity = F.when(is_fill(), F.col("quantity")).otherwise(-F.col("quantity"))
    transaction_id = F.when(~is_fill(), F.col("source_id"))
    price_levels = entries.groupBy(*PRICE_LEVEL_KEY).agg(
        F.sum(signed_quantity).alias("level_gap"),
        F.count("*").alias("level_rows"),
        F.min(transaction_id).alias("first_id"),
        F.max(transaction_id).alias("last_id"),
    )
    booking_key = F.struct(*BOOKING_ORDER)
    excluded = (
        lookup_join(entries, price_levels.filter("level_rows > 2"), PRICE_LEVEL_KEY)
        .filter(signed_quantity == F.col("level_gap"))
        .groupBy(*PRICE_LEVEL_KEY, "first_id", "last_id")
        .agg(F.max(booking_key).alias("odd"))
        .selectExpr(
            *PRICE_LEVEL_KEY,
            "odd",
            "IF(odd.source_id = first_id, last_id, first_id) AS link",
        )
    )
    group_id = F.when(booking_key != F.col("odd"), F.col("link"))
    return lookup_join(entries, excluded, PRICE_LEVEL_KEY, "left").select(
        *entries.columns, group_id.alias("link")
    )


def _match_two_to_one(entries: DataFrame) -> DataFrame:
    """Match two rows to one opposite-side row, pairing only adjacent rows to keep the candidate count linear.

    A row in several candidate matches is assigned to the first. A match is kept only if it retains all three rows.
    """
    side_key = (*PRICE_LEVEL_KEY, "side")
    booking_key = F.struct(*BOOKING_ORDER)
    groups = Groups.of(entries, side_key)

    def build_adjacent_pairs(*order: str) -> DataFrame:
        previous = max_of(
            F.struct(
                F.struct(*order).alias("place"), booking_key.alias("row"), "quantity"
            )
        )
        paired = groups.with_preceding(entries, order, previous=previous).filter(
            "previous IS NOT NULL"
        )
        pair_keys = F.sort_array(F.array("previous.row", booking_key))
        return paired.select(
            *side_key,
            F.expr("quantity + previous.quantity AS quantity"),
            pair_keys.alias("rows"),
        )

    pairs = (
        build_adjacent_pairs(*BOOKING_ORDER)
        .union(build_adjacent_pairs("quantity", *BOOKING_ORDER))
        .groupBy(*side_key, "quantity", F.col("rows")[0])
        .agg(F.min("rows").alias("rows"))
        .select(*EXACT_KEY, "rows", is_fill().alias("splits_fills"))
    )
    singles = entries.select(*EXACT_KEY, F.array(booking_key), ~is_fill())
    candidates = (
        pairs.union(singles)
        .withColumn("first", F.col("rows")[0])
        .select("*", "first.*")
    )
    complete_matches = (
        pair_up(materialize(candidates), (*EXACT_KEY, "splits_fills"))
        .filter("link IS NOT NULL")
        .select(F.inline("rows"), F.struct("link", "quantity").alias("match"))
        .groupBy(*BOOKING_ORDER)
        .agg(F.min("match").alias("match"))
        .withColumn("claimed", F.count("*").over(Window.partitionBy("match")))
        .filter("claimed = 3")
    )
    return lookup_join(
        entries,
        complete_matches.select(*BOOKING_ORDER, "match.link"),
        BOOKING_ORDER,
        "left",
    )
