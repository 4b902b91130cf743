"""Reconcile bank and exchange data by product, counterparty, trade date and direction.

Fills and transactions are normalized to a common schema, *entries*, and aggregated together. This is equivalent to
a full outer join of both sides' totals but needs only one shuffle. Because totals are additive, monthly, historical and
streaming reports all apply the same two steps, ``aggregate_totals`` and ``classify_totals``, to different inputs.

The steps are SQL expressions so that the DataFrame functions and the SQL view share one definition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.dates import local_date_sql
from tieout.functions.trades import is_critical
from tieout.plans.groups import SLICE, Groups, count_of
from tieout.plans.joins import lookup_join
from tieout.rules import (
    BANK,
    DEFAULT_RULES,
    EXCHANGE,
    MATCHED,
    MISSING_IN_BANK,
    MISSING_IN_EXCHANGE,
    QTY_MISMATCH,
    VALUE_MISMATCH,
    Rules,
)
from tieout.schemas import (
    COMPARISON_SCHEMA,
    MATCH_KEY,
    NOTIONAL_TYPE,
    REPORT_SCHEMA,
    REPORT_KEY,
)

REF_SEPARATOR = ", "
REF_ORDER = ("source_id", "fill_sequence")
# Fills have no timestamp, so they sort by trade and sequence. Transactions sort by timestamp and id.
BOOKING_ORDER = ("side", "traded_at", *REF_ORDER)

# Both ref lists of a report row must fit in one Spark row, which is limited to just under 2 GB.
MAX_REF_LIST_BYTES = 2**31 - 2**20
REF_LIST_TOO_LONG_ERROR = "A match key has more source rows than one report row can list; reconcile with paged_refs instead"

# The view splits the source rows into at most 2**VIEW_SLICE_BITS slices.
VIEW_SLICE_BITS = 8

_BANK_ENTRY_EXPRS = {
    "side": f"'{BANK}'",
    "source_id": "trade_number",
    "fill_sequence": "fill_sequence",
    "product": "product",
    "counterparty": "counterparty",
    "trade_date": "trade_date_aest",
    "direction": "direction",
    "lone_side": f"IF(counterparty IS NULL, '{BANK}', NULL)",
    "traded_at": "CAST(NULL AS TIMESTAMP_NTZ)",
    "quantity": "quantity",
    "price": "price",
    "amount": f"CAST(total_value AS {NOTIONAL_TYPE})",
}

# Each entry's contribution to its group's totals.
_ENTRY_TOTAL_EXPRS = {
    "bank_quantity": f"IF(side = '{BANK}', quantity, NULL)",
    "exchange_quantity": f"IF(side = '{EXCHANGE}', quantity, NULL)",
    "bank_value": f"IF(side = '{BANK}', amount, NULL)",
    "exchange_value": f"IF(side = '{EXCHANGE}', amount, NULL)",
    "bank_records": f"IF(side = '{BANK}', 1, 0)",
    "exchange_records": f"IF(side = '{EXCHANGE}', 1, 0)",
}
TOTAL_COLUMNS = tuple(_ENTRY_TOTAL_EXPRS)

_SUM_EXPRS = {
    name: f"CAST(sum({name}) AS {COMPARISON_SCHEMA[name]})" for name in TOTAL_COLUMNS
}

_METRIC_EXPRS = {
    "bank_quantity": "coalesce(bank_quantity, 0)",
    "exchange_quantity": "coalesce(exchange_quantity, 0)",
    "quantity_diff": "coalesce(bank_quantity, 0) - coalesce(exchange_quantity, 0)",
    "bank_value": "coalesce(bank_value, 0)",
    "exchange_value": "coalesce(exchange_value, 0)",
    "value_diff": "coalesce(bank_value, 0) - coalesce(exchange_value, 0)",
}


def to_bank_entries(ledger: DataFrame, *, keep: Sequence[str] = ()) -> DataFrame:
    """Convert fills to entries, using the bank's trade date, signed quantity and stored value."""
    return ledger.selectExpr(*_to_aliased_exprs(_BANK_ENTRY_EXPRS), *keep)


def to_exchange_entries(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES, *, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert transactions to entries with absolute quantities (exchange sells are negative) and unrounded values."""
    return transactions.selectExpr(
        *_to_aliased_exprs(_build_exchange_entry_exprs(rules)), *keep
    )


def build_entries(
    ledger: DataFrame, transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Union the bank and exchange entries."""
    return to_bank_entries(ledger).union(to_exchange_entries(transactions, rules))


def is_fill() -> Column:
    """Return a predicate that is true for bank entries."""
    return F.col("side") == BANK


def with_total_columns(entries: DataFrame) -> DataFrame:
    """Add each entry's contribution to the ``TOTAL_COLUMNS``."""
    return entries.selectExpr("*", *_to_aliased_exprs(_ENTRY_TOTAL_EXPRS))


def aggregate_totals(
    totals_df: DataFrame, keys: Sequence[str] = REPORT_KEY, *extra_aggs: Column
) -> DataFrame:
    """Sum the ``TOTAL_COLUMNS`` and compute any ``extra_aggs`` per key."""
    return totals_df.groupBy(*keys).agg(
        *map(F.expr, _to_aliased_exprs(_SUM_EXPRS)), *extra_aggs
    )


def classify_totals(totals_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace null totals with 0, then add the differences (bank minus exchange) and ``recon_status``."""
    metrics_df = totals_df.withColumns(
        {name: F.expr(sql) for name, sql in _METRIC_EXPRS.items()}
    )
    return metrics_df.withColumn("recon_status", F.expr(_status_sql_from_rules(rules)))


def status_sql(quantity_tolerance: str, value_tolerance: str) -> str:
    """Build the SQL for a row's status. Both tolerances are SQL expressions, and the first matching condition applies."""
    return f"""CASE
        WHEN bank_records = 0 THEN '{MISSING_IN_BANK}'
        WHEN exchange_records = 0 THEN '{MISSING_IN_EXCHANGE}'
        WHEN abs(quantity_diff) > {quantity_tolerance} THEN '{QTY_MISMATCH}'
        WHEN abs(value_diff) > {value_tolerance} THEN '{VALUE_MISMATCH}'
        ELSE '{MATCHED}' END"""


def compare_entries(entries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the *comparison* from entries: the report with record counts instead of source ref lists."""
    return classify_totals(aggregate_totals(with_total_columns(entries)), rules)


def compare(
    ledger: DataFrame, transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare bank and exchange totals. Partial aggregation in each task makes this insensitive to key skew."""
    return compare_entries(build_entries(ledger, transactions, rules), rules)


def build_report_from_entries(
    entries: DataFrame, rules: Rules = DEFAULT_RULES, groups: Groups | None = None
) -> DataFrame:
    """Build the report from entries, including ``lone_side`` to complete the report key."""
    return classify_totals(aggregate_totals_with_refs(entries, groups), rules).select(
        *REPORT_SCHEMA, "lone_side"
    )


def build_report(
    ledger: DataFrame, transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the report: one row per match key with both sides' totals, differences, source refs and a status."""
    return build_report_from_entries(
        build_entries(ledger, transactions, rules), rules
    ).drop("lone_side")


def aggregate_totals_with_refs(
    entries: DataFrame, groups: Groups | None = None
) -> DataFrame:
    """Aggregate totals per report key, with ``bank_refs`` and ``exch_refs`` listing every source row in order.

    Refs for hot keys are sorted and concatenated per slice, so only the final merge runs in a single task.
    Lists are never truncated: exceeding the row size limit fails the job. ``paginate_refs`` has no such limit.
    Hot keys are detected by probing the entries unless ``groups`` is provided.
    """
    ref_aggs = [F.expr(sql) for sql in _to_aliased_exprs(_build_ref_list_aggregates())]
    groups = groups or Groups.of(entries, REPORT_KEY)
    # Partial aggregation does not shrink lists, so shuffle the rows of non-skewed groups directly by key.
    partitioned_df = with_total_columns(groups.gathered(entries))
    # Spark sorts rows to collect them, which is only fast with a selective first key, so lead with a hash, not product.
    hashed_df = partitioned_df.withColumn("_key_hash", F.xxhash64(*REPORT_KEY))
    non_skewed_df = aggregate_totals(
        hashed_df, ("_key_hash", *REPORT_KEY), *ref_aggs
    ).drop("_key_hash")
    if not groups.hot:
        return non_skewed_df

    slice_totals_df = aggregate_totals(
        with_total_columns(groups.slices(entries, REF_ORDER)),
        (*REPORT_KEY, SLICE),
        *ref_aggs,
    )
    return non_skewed_df.union(
        aggregate_totals(
            slice_totals_df,
            REPORT_KEY,
            *map(F.expr, _to_aliased_exprs(_build_ref_merge_aggregates())),
        )
    )


def build_alert_report(entries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build only the report rows that trigger an alert, without collecting ref lists for other keys."""
    critical_df = compare_entries(entries, rules).filter(
        is_critical(rules.alert_threshold)
    )
    group_sizes_df = critical_df.selectExpr(
        *REPORT_KEY, "bank_records + exchange_records AS n_rows"
    )
    groups, alert_keys = Groups.counted(group_sizes_df, REPORT_KEY)
    return build_report_from_entries(
        lookup_join(entries, alert_keys, REPORT_KEY, "left_semi"), rules, groups
    )


def paginate_refs(entries: DataFrame, page_size: int = 1000) -> DataFrame:
    """Split the source refs for each match key and side into pages of ``page_size`` to keep row size bounded."""
    keys = (*MATCH_KEY, "side")
    refs_df = entries.select(*keys, *REF_ORDER)
    return (
        Groups.of(refs_df, keys)
        .with_preceding(refs_df, REF_ORDER, refs_before=count_of())
        .groupBy(*keys, F.expr(f"refs_before DIV {page_size:d} + 1 AS page_no"))
        .agg(
            F.count("*").alias("ref_count"),
            F.coalesce(*map(F.expr, _build_ref_list_aggregates().values())).alias(
                "refs"
            ),
        )
    )


def aggregate_bank_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate ledger totals per match key. Unpriced fills contribute quantity but no value."""
    return aggregate_totals_with_refs(to_bank_entries(ledger)).selectExpr(
        *MATCH_KEY,
        "bank_quantity AS bank_qty",
        "bank_value",
        "bank_records AS bank_record_count",
        "bank_refs",
    )


def aggregate_exchange_totals(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate exchange totals per match key."""
    return aggregate_totals_with_refs(
        to_exchange_entries(transactions, rules)
    ).selectExpr(
        *MATCH_KEY,
        "exchange_quantity AS exch_qty",
        "exchange_value AS exch_value",
        "exchange_records AS exch_record_count",
        "exch_refs",
    )


def report_sql(
    ledger_table: str, transactions_table: str, rules: Rules = DEFAULT_RULES
) -> str:
    """Build the report as a single Spark SQL query over the two named tables.

    A view cannot probe for hot keys, so every group is sliced at the same boundary ids, sampled by hash from all rows.
    Large groups are sorted and concatenated per slice, and only the final merge runs in a single task. The query is
    deterministic, so filters on the view are still pushed down to the scans.
    """

    def to_select_list(*expr_maps: Mapping[str, str]) -> str:
        return ", ".join(
            column for expr_map in expr_maps for column in _to_aliased_exprs(expr_map)
        )

    key_sql = ", ".join(REPORT_KEY)
    ref_sql = f"struct({', '.join(REF_ORDER)})"
    return f"""
        WITH entries AS (
            SELECT {to_select_list(_BANK_ENTRY_EXPRS)} FROM {ledger_table}
            UNION ALL
            SELECT {to_select_list(_build_exchange_entry_exprs(rules))} FROM {transactions_table}),
        refs AS (SELECT {ref_sql} AS ref, xxhash64({ref_sql}) AS ticket FROM entries),
        drawn AS (
            SELECT min_by(ref, ticket) AS ref FROM refs WHERE ticket % {2**VIEW_SLICE_BITS} = 0
            GROUP BY pmod(ticket, {2**VIEW_SLICE_BITS - 1})),
        cuts AS (SELECT sort_array(collect_list(ref)) FROM drawn),
        shares AS (SELECT *, {to_select_list(_ENTRY_TOTAL_EXPRS, _build_slice_search_exprs(ref_sql, "(SELECT * FROM cuts)"))} FROM entries),
        stretches AS (SELECT {key_sql}, {SLICE}, {to_select_list(_SUM_EXPRS, _build_ref_list_aggregates())} FROM shares GROUP BY {key_sql}, {SLICE}),
        totals AS (SELECT {key_sql}, {to_select_list(_SUM_EXPRS, _build_ref_merge_aggregates())} FROM stretches GROUP BY {key_sql}),
        figures AS (SELECT {key_sql}, {to_select_list(_METRIC_EXPRS)}, bank_records, exchange_records, bank_refs, exch_refs FROM totals)
        SELECT {", ".join(REPORT_SCHEMA)} FROM (SELECT *, {_status_sql_from_rules(rules)} AS recon_status FROM figures)"""


def _build_slice_search_exprs(value_sql: str, boundaries_sql: str) -> Mapping[str, str]:
    """Build chained SQL columns that binary search the sorted array ``boundaries_sql``. The last column is ``SLICE``."""
    exprs, lower_bound = {}, "0"
    for bit in reversed(range(VIEW_SLICE_BITS)):
        name = f"{SLICE}{bit or ''}"
        exprs[name] = (
            f"{lower_bound} + IF(get({boundaries_sql}, {lower_bound} + {2**bit - 1}) <= {value_sql}, {2**bit}, 0)"
        )
        lower_bound = name
    return exprs


def _build_exchange_entry_exprs(rules: Rules) -> Mapping[str, str]:
    return _BANK_ENTRY_EXPRS | {
        "side": f"'{EXCHANGE}'",
        "source_id": "unique_id",
        "fill_sequence": "CAST(NULL AS INT)",
        "trade_date": local_date_sql("trade_date_utc", rules.exchange_zone),
        "lone_side": f"IF(counterparty IS NULL, '{EXCHANGE}', NULL)",
        "traded_at": "trade_date_utc",
        "quantity": "abs(quantity)",
        "price": "trade_price",
        "amount": "trade_price * abs(quantity)",
    }


def _status_sql_from_rules(rules: Rules) -> str:
    return status_sql(f"{rules.quantity_tolerance:f}", f"{rules.value_tolerance:f}")


def _to_aliased_exprs(columns: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in columns.items()]


def _concat_refs_sql(condition: str, array_sql: str) -> str:
    """Build SQL that concatenates an aggregated string array into a ref list, or null if no row meets the condition."""
    return f"IF(bool_or({condition}), array_join({array_sql}, '{REF_SEPARATOR}'), NULL)"


def _build_ref_merge_aggregates() -> Mapping[str, str]:
    """Build SQL aggregates that concatenate each side's partial ref lists in slice order."""
    total_bytes_sql = " + ".join(
        f"zeroifnull(sum(octet_length({name})))"
        for name in _build_ref_list_aggregates()
    )

    def build_merge_sql(name: str) -> str:
        concat_sql = _concat_refs_sql(
            f"{name} IS NOT NULL",
            f"sort_array(collect_list(struct({SLICE}, {name}))).{name}",
        )
        return f"IF({total_bytes_sql} > {MAX_REF_LIST_BYTES}, raise_error('{REF_LIST_TOO_LONG_ERROR}'), {concat_sql})"

    return {name: build_merge_sql(name) for name in _build_ref_list_aggregates()}


def _build_ref_list_aggregates() -> Mapping[str, str]:
    """Build SQL aggregates that list each side's source refs in sorted order."""
    is_bank = f"side = '{BANK}'"
    is_exchange = f"side = '{EXCHANGE}'"
    sorted_fills_sql = f"sort_array(collect_list(IF({is_bank}, struct(source_id, fill_sequence), NULL)))"
    return {
        "bank_refs": _concat_refs_sql(
            is_bank,
            f"transform({sorted_fills_sql}, fill -> fill.source_id || '-' || fill.fill_sequence)",
        ),
        "exch_refs": _concat_refs_sql(
            is_exchange, f"sort_array(collect_list(IF({is_exchange}, source_id, NULL)))"
        ),
    }
