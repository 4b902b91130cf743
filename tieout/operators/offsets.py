"""Detect offsetting errors within a matched group or between two breaks."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.trades import is_break
from tieout.operators.report import (
    aggregate_totals,
    with_total_columns,
    classify_totals,
    compare_entries,
)
from tieout.plans.groups import Groups, count_of, min_of
from tieout.plans.joins import lookup_join
from tieout.plans.staging import materialize, measure
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import MATCH_KEY, REPORT_KEY

DAY = "DAY"
COUNTERPARTY = "COUNTERPARTY"
DIRECTION = "DIRECTION"
OFFSET_KINDS = (DAY, COUNTERPARTY, DIRECTION)

# Maximum absolute net difference of an offsetting pair. The quantity tolerance is the smallest quantity increment.
QUANTITY_TOLERANCE = Decimal("0.0001")
VALUE_TOLERANCE = Decimal("0.01")
BUCKET_WIDTH = 2 * VALUE_TOLERANCE

_AMOUNT_KEY = ("product", "on_quantity", "bucket")
_SEARCH_KEY = (
    *_AMOUNT_KEY,
    "kind",
    "on_counterparty",
    "on_date",
    "on_direction",
    "sweep",
)


def find_hidden_offsets(entries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the price levels within matched groups where bank and exchange quantities differ."""
    price_levels_df = classify_totals(
        aggregate_totals(with_total_columns(entries), (*REPORT_KEY, "price")), rules
    )
    mismatched_df = price_levels_df.filter(
        F.abs("quantity_diff") > rules.quantity_tolerance
    )
    break_keys_df = (
        compare_entries(entries, rules).filter(is_break()).select(*REPORT_KEY)
    )
    return lookup_join(mismatched_df, break_keys_df, REPORT_KEY, "left_anti").select(
        *MATCH_KEY, "price", "bank_quantity", "exchange_quantity", "quantity_diff"
    )


def find_offsetting_breaks(
    report: DataFrame, *, shortfalls_too: bool = False
) -> DataFrame:
    """For each bank surplus and ``kind``, find the offsetting breaks that differ only in that key column.

    Returns the candidate count and the first candidate. If ``shortfalls_too`` is set, also finds offsets for bank
    shortfalls.

    Many counterparties can have the same difference on one day, so this avoids a pairwise join. Values are bucketed
    by the width of the tolerance range, so each range covers the top of one bucket and the bottom of the next.
    A running count and minimum from each end of a bucket then resolve all of its range lookups.
    """
    # With a null counterparty, the bank and exchange rows share a match key and must not offset each other.
    match_key_window = Window.partitionBy(*MATCH_KEY)
    has_same_key_offset = (
        F.abs(F.sum("quantity_diff").over(match_key_window)) <= QUANTITY_TOLERANCE
    ) & (F.abs(F.sum("value_diff").over(match_key_window)) <= VALUE_TOLERANCE)
    breaks = materialize(
        report.filter(is_break()).select(
            *MATCH_KEY,
            "quantity_diff",
            "value_diff",
            F.expr("CAST(value_diff AS DECIMAL(35,8)) AS value"),
            has_same_key_offset.cast("int").alias("twins"),
        )
    )
    break_quantity = (
        F.abs("quantity_diff") if shortfalls_too else F.col("quantity_diff")
    )
    candidates = _with_value_bucket(
        breaks.withColumn("on_quantity", F.col("quantity_diff")), "value"
    )
    lookups = _build_range_lookups(breaks.filter(break_quantity > QUANTITY_TOLERANCE))
    # Few breaks have an offsetting amount, so filter to those before exploding by kind.
    shared_amount_keys = measure(
        candidates.select(*_AMOUNT_KEY).intersect(lookups.select(*_AMOUNT_KEY))
    )
    search_df = _build_candidate_rows(
        lookup_join(candidates, shared_amount_keys, _AMOUNT_KEY, "left_semi")
    ).unionByName(
        _build_lookup_rows(
            lookup_join(lookups, shared_amount_keys, _AMOUNT_KEY, "left_semi")
        ),
        allowMissingColumns=True,
    )

    # Candidates sort before lookups at the same position. The tie-breakers allow a skewed position to be sliced.
    order_by = ["position", F.isnull("candidate"), "candidate", *MATCH_KEY[1:]]
    groups = Groups.of(search_df, _SEARCH_KEY)
    windowed_df = groups.with_preceding(
        search_df,
        order_by,
        found=count_of(F.isnotnull("candidate")),
        first=min_of("candidate"),
    )
    # Track the second-smallest candidate as a fallback for when the smallest shares the lookup's match key.
    non_min_candidate = F.expr(
        "IF(candidate IS NULL OR first IS NULL, NULL, greatest(candidate, first))"
    )
    windowed_df = groups.with_preceding(
        windowed_df, order_by, second=min_of(non_min_candidate)
    )

    return (
        windowed_df.filter("candidate IS NULL AND found > 0")
        .groupBy(*MATCH_KEY, "kind", "quantity_diff", "value_diff")
        .agg(
            F.expr(f"sum(found) - max(IF(kind = '{DAY}', 0, twins)) AS candidates"),
            F.expr(
                "min(IF(first = struct(trade_date, counterparty, direction), second, first)) AS other"
            ),
        )
        .filter("candidates > 0")
        .withColumns(
            {f"other_{name}": F.col(f"other.{name}") for name in MATCH_KEY[1:]}
        )
        .drop("other")
    )


def _build_range_lookups(breaks: DataFrame) -> DataFrame:
    """Explode each break by offsetting quantity and value range bound (``sweep`` is 1 for upper, -1 for lower)."""
    quantities_sql = f"array(-quantity_diff - {QUANTITY_TOLERANCE}, -quantity_diff, -quantity_diff + {QUANTITY_TOLERANCE})"
    bounds_df = _explode_sweep_directions(
        breaks.selectExpr("*", f"explode({quantities_sql}) AS on_quantity")
    )
    return _with_value_bucket(bounds_df, f"sweep * {VALUE_TOLERANCE} - value")


def _with_value_bucket(df: DataFrame, value_sql: str) -> DataFrame:
    """Add a value's ``bucket`` and ``offset`` within it. Wide decimal keys are cast to strings, which sort faster."""
    return df.withColumn(
        "offset", F.expr(f"pmod({value_sql}, {BUCKET_WIDTH})")
    ).withColumns(
        {
            "bucket": F.expr(f"STRING({value_sql} - offset)"),
            "on_quantity": F.expr("STRING(on_quantity)"),
        }
    )


def _explode_sweep_directions(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "explode(array(1, -1)) AS sweep")


def _build_candidate_rows(candidates: DataFrame) -> DataFrame:
    exploded_df = _explode_search_keys(
        _explode_sweep_directions(candidates), [(kind, 0) for kind in OFFSET_KINDS]
    )
    return exploded_df.selectExpr(
        *_SEARCH_KEY,
        "position",
        "struct(trade_date, counterparty, direction) AS candidate",
    )


def _build_lookup_rows(lookups: DataFrame) -> DataFrame:
    exploded_df = _explode_search_keys(
        lookups, [(DAY, -1), (DAY, 1), (COUNTERPARTY, 0), (DIRECTION, 0)]
    )
    return exploded_df.select(
        *_SEARCH_KEY, "position", *MATCH_KEY[1:], "quantity_diff", "value_diff", "twins"
    )


def _explode_search_keys(
    df: DataFrame, kind_shifts: list[tuple[str, int]]
) -> DataFrame:
    """Explode each row by (kind, day shift), setting any key column that the kind ignores to null."""
    stack_args = ", ".join(f"'{kind}', {shift}" for kind, shift in kind_shifts)
    return df.selectExpr(
        "*", f"stack({len(kind_shifts)}, {stack_args}) AS (kind, shift)"
    ).selectExpr(
        "*",
        f"IF(kind = '{COUNTERPARTY}', NULL, counterparty) AS on_counterparty",
        "date_add(trade_date, shift) AS on_date",
        f"IF(kind = '{DIRECTION}', NULL, direction) AS on_direction",
        "IF(sweep = 1, offset, -offset) AS position",
    )
