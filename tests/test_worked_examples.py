"""Test each query on a small synthetic dataset against hand-calculated results.

By default, each row is a purchase of 5 GAS at 2 from ACME on 14 January 2025.
"""

import hashlib
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal as D
from typing import NamedTuple

import pytest

from tests.building import (
    LOADED_AT,
    fill,
    make_message,
    make_feed_fill,
    make_transaction,
    write_dataset,
)
from tests.comparing import values
from tieout.queries import alerts, audits, breaks, feeds, loads, matching, reports
from tieout.rules import (
    BANK,
    EXCHANGE,
    MATCHED,
    MISSING_IN_BANK,
    MISSING_IN_EXCHANGE,
    QTY_MISMATCH,
    VALUE_MISMATCH,
)


class Example(NamedTuple):
    """A query, its input rows, and the expected values (``due``) of ``columns``, sorted ascending with nulls first."""

    query: Callable
    columns: str
    due: list[tuple]
    clearing_trades: Sequence[dict] = ()
    exchange_trades: Sequence[dict] = ()
    bank_fills: Sequence[dict] = ()
    exchange_feed: Sequence[dict] = ()


def jan(day: int, hour: int | None = None) -> date:
    return date(2025, 1, day) if hour is None else datetime(2025, 1, day, hour)


def feb(day: int, hour: int | None = None) -> date:
    return date(2025, 2, day) if hour is None else datetime(2025, 2, day, hour)


MATCHING_EXAMPLES = [
    Example(
        matching.fill_level_matching,
        "trade_number fill_sequence unique_id outcome",
        [
            (None, None, "n", "EXCHANGE ONLY"),
            ("T1", 2, "z", "PAIRED"),
            ("T1", 10, "a", "PAIRED"),
            ("T2", 1, None, "BANK ONLY"),
            ("T3", 1, None, "BANK ONLY"),
        ],
        [fill("T1", 10), fill("T1", 2), fill("T2"), fill("T3", counterparty=None)],
        [
            make_transaction("a"),
            make_transaction("z", -5, trade_date_utc=jan(14, 9)),
            make_transaction("n", counterparty=None),
        ],
    ),
    Example(
        matching.multi_pass_matching,
        "trade_number pass_no unique_id",
        [
            ("A", 1, "a"),
            ("B", 2, "b"),
            ("B", 2, "b"),
            ("C", 3, "c"),
            ("D", 4, "d"),
            ("E", None, None),
        ],
        [
            fill("A"),
            fill("B", 1, 3),
            fill("B", 2, 4),
            fill("C", 1, 8),
            fill("D", 1, 9, None),
            fill("E"),
        ],
        [
            make_transaction("a"),
            make_transaction("b", 7),
            make_transaction("c", 8, trade_date_utc=jan(13, 13)),
            make_transaction("d", 9),
        ],
    ),
    Example(
        matching.quantity_allocation,
        "trade_number unique_id allocated_quantity value_gap",
        [("A", "x", 3, 3), ("A", "y", 2, -2), ("C", "y", 4, None)],
        [fill("A"), fill("B", 1, -1), fill("C", 1, 4, None), fill("D")],
        [make_transaction("x", 3, 1), make_transaction("y", -6, 3)],
    ),
    Example(
        matching.hidden_offsets,
        "price bank_quantity exchange_quantity quantity_diff",
        [(1, 5, 0, 5), (2, 0, 10, -10), (3, 5, 0, 5)],
        [
            fill("A", price=1),
            fill("B", price=3),
            fill("C", 1, 1, 9),
            fill("C", 2, 1, 9),
            fill("D", product="OIL"),
        ],
        [make_transaction("x", 10), make_transaction("y", 2, 9)],
    ),
    Example(
        matching.offsetting_break_pairs,
        "kind candidates other_counterparty other_trade_date other_direction",
        [("COUNTERPARTY", 2, None, jan(14), "BUY"), ("DAY", 2, "ACME", jan(13), "BUY")],
        [fill()],
        [
            *(
                make_transaction(f"d{day}", trade_date_utc=jan(day, 1))
                for day in (13, 15, 16)
            ),
            *(
                make_transaction(f"c{name}", counterparty=name)
                for name in ("BETA", None)
            ),
            make_transaction("too dear", price="2.01", direction="SELL"),
        ],
    ),
    Example(
        matching.counterparty_alias_groups,
        "counterparty bank_rows exchange_rows proposed_name group_size",
        [
            (" acme", 2, 0, "ACMES", 3),
            ("ACMES", 0, 1, "ACMES", 3),
            ("ACNES", 1, 0, "ACMES", 3),
            ("AM", 1, 0, "AM", 1),
        ],
        [
            fill("T", i, counterparty=name)
            for i, name in enumerate([" acme", " acme", "ACNES", "AM", None])
        ],
        [make_transaction(counterparty="ACMES")],
    ),
]

# Value differences of 0, 0.5, -20 and 200, plus an unmatched fill worth 10 and an unmatched transaction worth 4.
SIX_KEYS = (
    [
        fill("T1", counterparty="A"),
        fill("T2", price="2.1", counterparty="B"),
        fill("T3", counterparty="C"),
        fill("T4", price=42, counterparty="D"),
        fill("T5", counterparty="A", product="OIL"),
    ],
    [
        *(
            make_transaction(name, 15 if name == "C" else 5, counterparty=name)
            for name in "ABCD"
        ),
        make_transaction("late", 2, counterparty="A", trade_date_utc=feb(13, 1)),
    ],
)

# A stored fill is matched at midnight on 1 February, then a correction in March raises its value by 100.
RESOLVED_AND_NEW_BREAKS = {
    "clearing_trades": [fill()],
    "bank_fills": [make_feed_fill(price="22", received_at=datetime(2025, 3, 5, 9))],
    "exchange_feed": [make_message(received_at=feb(1, 0))],
}

REPORT_EXAMPLES = [
    Example(
        reports.report_as_of,
        "as_of recon_status critical_alerts net_diff",
        [
            (jan(1), MISSING_IN_EXCHANGE, 1, 10),
            (feb(1), MISSING_IN_EXCHANGE, 1, 10),
            (date(2025, 3, 1), MATCHED, 0, 0),
            *((date(2025, month, 1), VALUE_MISMATCH, 1, 100) for month in range(4, 13)),
        ],
        **RESOLVED_AND_NEW_BREAKS,
    ),
    Example(
        reports.alert_lifetimes,
        "raised_on cleared_on recon_status value_diff",
        [
            (None, feb(1), MISSING_IN_EXCHANGE, 10),
            (date(2025, 3, 5), None, VALUE_MISMATCH, 100),
        ],
        **RESOLVED_AND_NEW_BREAKS,
    ),
    Example(
        reports.monthly_report,
        "counterparty trade_month recon_status value_diff daily_breaks",
        [
            (None, jan(1), MISSING_IN_BANK, -10, 1),
            (None, jan(1), MISSING_IN_EXCHANGE, 10, 1),
        ]
        + [("ACME", jan(1), MATCHED, 0, 2)],
        [fill(), fill("T2", counterparty=None)],
        [
            make_transaction(trade_date_utc=jan(31, 23)),
            make_transaction("x2", counterparty=None),
        ],
    ),
    Example(
        reports.normalized_key_report,
        "counterparty recon_status spellings",
        [
            (None, MISSING_IN_EXCHANGE, 2),
            ("E CO", MISSING_IN_BANK, 1),
            ("É CO", MATCHED, 2),
        ],
        [
            fill("T", n, counterparty=name, product="gas")
            for n, name in enumerate([" é   co ", " ", None])
        ],
        [
            make_transaction(counterparty="É CO"),
            make_transaction("x2", counterparty="E CO"),
        ],
    ),
    Example(
        reports.remedy_waterfall,
        "step_no contracts breaks gross_diff",
        [(0, 6, 6, 60), (1, 5, 4, 40), (2, 4, 2, 20), (3, 3, 0, 0)],
        [fill(name, counterparty=name) for name in ("case", "EVENING", "WEEK")],
        [
            make_transaction(name, counterparty=name, trade_date_utc=trade_time)
            for name, trade_time in {
                "CASE": jan(14, 1),
                "EVENING": jan(13, 14),
                "WEEK": jan(21, 1),
            }.items()
        ],
    ),
    Example(
        reports.tolerance_sweep,
        "value_tolerance matched qty_mismatches value_mismatches missing waived_amount",
        [(0, 1, 1, 2, 2, 0)] * 4
        + [(D("0.01"), 1, 1, 2, 2, 0)] * 4
        + [(1, 2, 1, 1, 2, D("0.5"))] * 4
        + [(100, 2, 1, 1, 2, D("0.5"))] * 4,
        *SIX_KEYS,
    ),
    Example(
        alerts.threshold_sweep,
        "threshold alerts mismatch_alerts alerted_amount counterparties silent_breaks silent_amount",
        [
            (1, 4, 2, 234, 3, 1, D("0.5")),
            (10, 4, 2, 234, 3, 1, D("0.5")),
            (100, 3, 1, 214, 2, 2, D("20.5")),
            (1000, 2, 0, 14, 1, 3, D("220.5")),
            (10000, 2, 0, 14, 1, 3, D("220.5")),
        ],
        *SIX_KEYS,
    ),
    Example(
        alerts.summary_subtotals,
        "grain product trade_month total_contracts discrepancies critical_alerts total_discrepancy_amount",
        [
            ("MONTH", None, jan(1), 5, 3, 2, D("230.5")),
            ("MONTH", None, feb(1), 1, 0, 1, 4),
            ("PRODUCT", "GAS", None, 5, 3, 2, D("224.5")),
            ("PRODUCT", "OIL", None, 1, 0, 1, 10),
            ("PRODUCT_MONTH", "GAS", jan(1), 4, 3, 1, D("220.5")),
            ("PRODUCT_MONTH", "GAS", feb(1), 1, 0, 1, 4),
            ("PRODUCT_MONTH", "OIL", jan(1), 1, 0, 1, 10),
            ("TOTAL", None, None, 6, 3, 3, D("234.5")),
        ],
        *SIX_KEYS,
    ),
]

# Breaks on the 1st, 2nd, 4th and 9th, and a match on the 3rd. Cumulative positions agree again on the 4th.
NINE_DAYS = (
    [fill("T", day, trade_date_aest=jan(day)) for day in (1, 2, 3)],
    [
        make_transaction("x3", trade_date_utc=jan(3, 1)),
        make_transaction("x4", 10, trade_date_utc=jan(4, 1)),
        make_transaction("x9", -1, direction="SELL", trade_date_utc=jan(9, 1)),
    ],
)

BREAK_EXAMPLES = [
    Example(
        breaks.break_drilldown,
        "side source_id recon_status value_diff quantity amount",
        [
            (BANK, "T1", QTY_MISMATCH, -6, 5, None),
            (BANK, "T3", MISSING_IN_EXCHANGE, 10, 5, 10),
            (EXCHANGE, "x1", QTY_MISMATCH, -6, 3, 6),
            (EXCHANGE, "x3", MISSING_IN_BANK, -10, 5, 10),
        ],
        [
            fill("T1", price=None),
            fill("T2", product="OIL"),
            fill("T3", counterparty=None),
        ],
        [
            make_transaction("x1", -3),
            make_transaction("x2", product="OIL"),
            make_transaction("x3", counterparty=None),
        ],
    ),
    Example(
        breaks.top_breaks,
        "break_rank counterparty share_of_product",
        [
            (1, "Z", 0.25),
            (2, None, 0.0625),
            *((rank, name, 0.0625) for rank, name in enumerate("ABCDEFGH", 3)),
        ],
        [
            fill("T", i, counterparty=name)
            for i, name in enumerate([*"KJIHGFEDCBA", None])
        ],
        [make_transaction(quantity=20, counterparty="Z")],
    ),
    Example(
        breaks.break_aging,
        "counterparty age_band critical_alerts gross_diff max_age_days",
        [
            ("A", "0-1", 1, 4, 0),
            ("A", "8-30", 1, 10, 30),
            ("B", "8-30", 0, D("0.5"), 30),
            ("C", "8-30", 0, 20, 30),
            ("D", "8-30", 1, 200, 30),
        ],
        *SIX_KEYS,
    ),
    Example(
        breaks.counterparty_scorecard,
        "gross_rank counterparty contracts breaks match_rate leakage_amount overpayment_amount oldest_break_date",
        [
            (1, "D", 1, 1, 0.0, 0, 0, jan(14)),
            (2, None, 1, 1, 0.0, 0, 20, jan(14)),
            (2, "C", 1, 1, 0.0, 0, 0, jan(14)),
            (4, "A", 3, 2, 1 / 3, 4, 10, jan(14)),
            (5, "B", 1, 1, 0.0, 0, 0, jan(14)),
        ],
        [*SIX_KEYS[0], fill("T6", price=4, counterparty=None)],
        SIX_KEYS[1],
    ),
    Example(
        breaks.daily_break_trend,
        "trade_date breaks contracts_7d gross_diff_7d break_rate_7d",
        [
            (jan(1), 1, 1, 10, 1.0),
            (jan(2), 1, 2, 20, 1.0),
            (jan(3), 0, 3, 20, 2 / 3),
            (jan(4), 1, 4, 40, 0.75),
            *((jan(day), 0, 4, 40, 0.75) for day in (5, 6, 7)),
            (jan(8), 0, 3, 30, 2 / 3),
            (jan(9), 1, 3, 22, 2 / 3),
        ],
        *NINE_DAYS,
    ),
    Example(
        breaks.break_streaks,
        "start_date end_date trading_days gross_diff is_open",
        [(jan(1), jan(2), 2, 20, False), (jan(4), jan(9), 2, 22, True)],
        *NINE_DAYS,
    ),
    Example(
        breaks.position_drift,
        "trade_date bank_position exchange_position drift last_agreed_date",
        [
            (jan(1), 5, 0, 5, None),
            (jan(2), 10, 0, 10, None),
            (jan(3), 15, 5, 10, None),
            (jan(4), 15, 15, 0, jan(4)),
            (jan(9), 15, 14, 1, jan(4)),
        ],
        *NINE_DAYS,
    ),
    Example(
        breaks.break_cases,
        "trade_date product case_product case_trade_date case_breaks case_net_diff",
        [
            (jan(2), "OIL", "OIL", jan(2), 3, 10),
            (jan(14), "GAS", "OIL", jan(2), 3, 10),
            (jan(15), "GAS", "OIL", jan(2), 3, 10),
            (jan(17), "GAS", "GAS", jan(17), 1, -10),
        ],
        [
            fill("T1", 1),
            fill("T1", 2, product="OIL", trade_date_aest=jan(2)),
            fill("T1", 3, counterparty=None),
        ],
        [
            make_transaction(f"x{day}", direction="SELL", trade_date_utc=jan(day, 1))
            for day in (15, 17)
        ],
    ),
]

# Four resends of the stored fill (unchanged, unpriced, invalid, original price restored), followed by a new fill.
RESENDS = [
    make_feed_fill(1, price="2,00004", received_at=feb(1, 0)),
    make_feed_fill(2, price="", received_at=feb(2, 0)),
    make_feed_fill(3, quantity="", fee="1.5", received_at=feb(3, 0)),
    make_feed_fill(4, batch_id=2, received_at=feb(4, 0)),
    make_feed_fill(5, batch_id=2, trade_number="T2", received_at=feb(5, 0)),
]

FEED_EXAMPLES = [
    Example(
        feeds.batch_load_stats,
        "received_at rows_read rows_incomplete rows_rejected rows_inserted rows_changed rows_unchanged",
        [(feb(1, 0), 3, 2, 1, 0, 1, 1), (feb(4, 0), 2, 0, 0, 1, 1, 0)],
        [fill()],
        bank_fills=RESENDS,
    ),
    Example(
        feeds.fill_version_history,
        "trade_number version_no price valid_from valid_to is_current",
        [
            ("T1", 1, 2, LOADED_AT, feb(2, 0), False),
            ("T1", 2, None, feb(2, 0), feb(4, 0), False),
            ("T1", 3, 2, feb(4, 0), None, True),
            ("T2", 1, 2, feb(5, 0), None, True),
        ],
        [fill()],
        bank_fills=RESENDS,
    ),
    Example(
        feeds.ignored_corrections,
        "arrival_no field_name kept_value sent_value",
        [
            (2, "fee", "1.0000", "0.5000"),
            (2, "market", "MX", None),
            (4, "trade_date_aest", "2025-01-15", "2025-01-14"),
        ],
        [fill()],
        bank_fills=[
            make_feed_fill(1, trade_date_aest="14/1/2025", price="9"),
            make_feed_fill(2, fee="0,5", market="N/A"),
            make_feed_fill(3, trade_number="T2", trade_date_aest="15/01/2025"),
            make_feed_fill(4, trade_number="T2"),
            make_feed_fill(5, product="OIL", quantity="x"),
        ],
    ),
    Example(
        feeds.exchange_id_conflicts,
        "unique_id is_stored conflicts first_message_no differing_fields",
        [
            ("x1", True, 2, 2, "product,quantity,counterparty"),
            ("x2", False, 1, 6, "trade_price"),
        ],
        exchange_trades=[make_transaction()],
        exchange_feed=[
            make_message(1, quantity="5.00004"),
            *[make_message(2, counterparty=None, quantity="-5")] * 2,
            make_message(3, product="gas"),
            make_message(4, unique_id="x2", quantity="five"),
            make_message(5, unique_id="x2", trade_price="3"),
            make_message(6, unique_id="x2"),
        ],
    ),
    Example(
        feeds.fill_field_profile,
        "field_name missing_count malformed_count out_of_range_count distinct_count max_length",
        [
            ("counterparty", 0, 0, 0, 2, 5),
            ("direction", 0, 0, 0, 1, 3),
            ("fee", 0, 1, 0, 2, 4),
            ("fill_sequence", 0, 0, 0, 2, 3),
            ("market", 2, 0, 0, 0, None),
            ("price", 1, 0, 1, 1, 12),
            ("product", 0, 0, 0, 1, 3),
            ("quantity", 0, 0, 0, 1, 1),
            ("trade_date_aest", 0, 1, 0, 2, 10),
            ("trade_number", 0, 0, 0, 1, 2),
        ],
        bank_fills=[
            make_feed_fill(1, market="", price="NaN", fee="1.5", fill_sequence="001"),
            make_feed_fill(
                2,
                market=None,
                price="1" + "0" * 11,
                trade_date_aest="30/2/2025",
                counterparty="ÄCME ",
            ),
        ],
    ),
    Example(
        feeds.late_arrival_profile,
        "side lag_days row_count cumulative_share",
        [(BANK, -1, 1, 0.5), (BANK, 22, 1, 1.0), (EXCHANGE, 18, 1, 1.0)],
        [fill()],
        [make_transaction()],
        [
            *RESENDS,
            make_feed_fill(6, trade_number="T2"),
            make_feed_fill(7, trade_number="T3", received_at=jan(13, 23)),
        ],
        [
            make_message(1),
            make_message(2, unique_id="x2"),
            make_message(2, unique_id="x2"),
        ],
    ),
    Example(
        loads.constraint_check,
        "side field_name fault row_count",
        [
            (BANK, "fee", "malformed", 1),
            (BANK, "quantity", "missing", 1),
            (EXCHANGE, "trade_price", "range", 1),
        ],
        bank_fills=RESENDS,
        exchange_feed=[
            make_message(1, product=""),
            make_message(2, trade_price="1" + "0" * 11),
        ],
    ),
]

THIRTY_FIRMS = [f"F{i}" for i in range(30)]


def ticket(counterparty: str) -> str:
    return hashlib.sha256(
        f"audit|GAS|{counterparty}|2025-01-14|BUY".encode()
    ).hexdigest()


AUDIT_EXAMPLES = [
    Example(
        audits.ledger_integrity_audit,
        "trade_number finding",
        [
            ("B", "value"),
            ("C", "completeness"),
            ("C", "value_presence"),
            ("D", "utc_time"),
            ("E", "stamps"),
        ],
        [
            fill("A", total_value=D("10.01")),
            fill("B", total_value=D("10.0101")),
            fill("C", price=None, is_complete=True, total_value=D(0)),
            fill("D", trade_date_utc=jan(13, 14)),
            fill("E", updated_at=jan(14, 17)),
        ],
    ),
    Example(
        audits.audit_sample,
        "stratum_rows ticket weight",
        [
            (1, ticket(""), 1.0),
            *(
                (30, key_hash, 1.2)
                for key_hash in sorted(map(ticket, THIRTY_FIRMS))[:25]
            ),
        ],
        [fill(name, counterparty=name) for name in THIRTY_FIRMS],
        [make_transaction(counterparty=None)],
    ),
    Example(
        audits.trade_summary,
        "trade_number unpriced_fills counterparties quantity total_value average_price missing_fills first_missing",
        [("01", 1, 2, 7, -4, 4.0, 2, 2), ("1", 1, 0, 5, None, None, 0, None)],
        [
            fill("01", 1, 3),
            fill("01", 3, -1, 10, counterparty="BETA"),
            fill("01", 5, price=None),
            fill("1", 0, price=None, counterparty=None),
        ],
    ),
    Example(
        audits.double_booking_suspects,
        "trade_number original_trade copies fills total_value bank_surplus",
        [("B", "A", 2, 2, 20, True), ("O2", "O1", 2, 1, 10, False)],
        [
            *(
                fill(name, sequence, market=name)
                for name in "AB"
                for sequence in (1, 2)
            ),
            *(fill("C", sequence) for sequence in (1, 3)),
            *(fill(name, product="OIL") for name in ("O1", "O2")),
        ],
        [make_transaction(quantity=10, product="OIL")],
    ),
    Example(
        audits.fee_summary,
        "market fills fills_without_fee charges rebates net_fee billed_quantity fee_per_unit",
        [(None, 1, 1, 0, 0, 0, 0, None), ("MX", 4, 1, 4, -1, 3, 15, 0.2)],
        [
            fill("N", market=None, fee=None),
            *(fill("T", n, -5, fee=fee) for n, fee in enumerate([4, -1, 0, None])),
        ],
    ),
    Example(
        audits.unpriced_fill_valuation,
        "trade_number mark_id estimated_value",
        [("A", "b", -15), ("B", None, None)],
        [
            fill("A", 1, -5, None),
            fill("B", price=None, trade_date_aest=jan(1)),
            fill("C"),
        ],
        [
            make_transaction("a", price=1),
            make_transaction("b", price=3, counterparty="BETA"),
            *(
                make_transaction(f"z{day}", trade_date_utc=jan(day, 0))
                for day in (2, 15)
            ),
        ],
    ),
    Example(
        audits.off_market_fills,
        "price low_price high_price transactions distance",
        [(1, 2, 4, 2, -1), (7, 2, 4, 2, 3)],
        [fill("T", i, price=price) for i, price in enumerate([1, 2, 4, 7, None])],
        [
            make_transaction(f"x{day}", 5, price, trade_date_utc=jan(day, 1))
            for day, price in enumerate([0, 2, 4, 9], 12)
        ],
    ),
]

EXAMPLES = {
    example.query.__name__: example
    for example in (
        *MATCHING_EXAMPLES,
        *REPORT_EXAMPLES,
        *BREAK_EXAMPLES,
        *FEED_EXAMPLES,
        *AUDIT_EXAMPLES,
    )
}


@pytest.fixture(scope="module")
def worked(request, spark, tmp_path_factory):
    """Return a future per selected example. They run concurrently because such small jobs spend most time waiting."""
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if "worked" in test.fixturenames
    ]
    root = tmp_path_factory.mktemp("worked")

    def run_example(name: str) -> list[tuple]:
        query, columns, _, *tables = EXAMPLES[name]
        dataset_dir = write_dataset(
            root / name, **dict(zip(Example._fields[3:], tables))
        )
        return values(query(spark, dataset_dir), *columns.split())

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_example, name) for name in names}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(worked, name):
    assert worked[name].result() == EXAMPLES[name].due
