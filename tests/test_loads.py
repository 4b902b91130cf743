"""Tests for the fill and message loads: validation, merge rules, idempotency and recovery."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.building import (
    fill,
    make_df,
    make_message,
    make_feed_fill,
    make_transaction,
    write_parquet,
)
from tests.comparing import assert_same_rows, run_reference_query, records, values
from tieout.filesystem import FileSystem
from tieout.jobs.feeds import (
    ledger_with_receipts,
    load_fills,
    load_messages,
    resume_fill_load,
)
from tieout.operators.fills import accepted, validate_fills
from tieout.operators.ledger import upsert
from tieout.operators.messages import validate_messages, insert_if_absent
from tieout.schemas import FILL_FEED_SCHEMA, MESSAGE_FEED_SCHEMA
from tieout.sources.dataset import Dataset
from tieout.sources.feeds import read_fill_feed
from tieout.sources.store import Store
from tieout.sources.tables import (
    LEDGER,
    REJECTED_FILLS,
    REJECTED_MESSAGES,
    TRANSACTIONS,
)

RESENT_AT = datetime(2025, 2, 1, 18)


def test_fill_validation_reports_all_errors_in_field_order(spark):
    # Synthetic records with deliberately corrupted fields.
    cases = {
        None: {
            "price": "",
            "market": "",
            "counterparty": "NA",
            "fee": None,
            "direction": "odd",
            "quantity": "-0",
        },
        "trade_date_aest:malformed,quantity:missing,fee:malformed": {
            "fee": "abc",
            "quantity": "NaN",
            "trade_date_aest": "31/02/2025",
        },
        "fill_sequence:malformed": {"fill_sequence": "2147483648"},
        "quantity:range": {"quantity": "99999999999,99995", "price": "0"},
        "total_value:range": {"quantity": "1000000", "price": "100000"},
    }
    feed = make_df(
        spark,
        (make_feed_fill(n, **fields) for n, fields in enumerate(cases.values())),
        FILL_FEED_SCHEMA,
    )
    assert values(validate_fills(feed), "arrival_no", "reasons") == list(
        enumerate(cases)
    )


def test_total_value_is_computed_from_unrounded_inputs(spark):
    feed = make_df(
        spark,
        [
            make_feed_fill(1, price="1,76"),
            make_feed_fill(2, quantity="1000", price="1,00004"),
        ],
        FILL_FEED_SCHEMA,
    )
    assert values(validate_fills(feed), "arrival_no", "price", "total_value") == [
        (1, Decimal("1.76"), Decimal("8.8")),
        (2, 1, Decimal("1000.04")),
    ]


@pytest.mark.parametrize("sent_price, price", [("3,5", "3.5"), ("", None)])
def test_upsert_updates_only_price_quantity_and_derived_columns(
    spark, sent_price, price
):
    ignored_fields = {
        "counterparty": "OTHER",
        "fee": "9",
        "trade_date_aest": "15/01/2025",
        "market": "NEW",
    }
    feed = make_df(
        spark,
        [
            make_feed_fill(9, price=sent_price, quantity="7", **ignored_fields),
            make_feed_fill(2, price="8"),
        ],
        FILL_FEED_SCHEMA,
    )
    merged_df = upsert(
        make_df(spark, [fill(market=None)], LEDGER.schema),
        accepted(validate_fills(feed)),
    )
    assert records(merged_df) == [
        fill(quantity=7, price=price, market=None, updated_at=RESENT_AT)
    ]


def test_insert_if_absent_keeps_existing_rows_and_adds_first_valid_message(spark):
    feed = [
        make_message(1, quantity="99"),
        make_message(2, unique_id="x2", quantity="1,5"),
        make_message(4, unique_id="x2", quantity="4"),
        make_message(3, unique_id="x2", quantity="-3", counterparty=None),
    ]
    messages = accepted(validate_messages(make_df(spark, feed, MESSAGE_FEED_SCHEMA)))
    result_df = insert_if_absent(
        make_df(spark, [make_transaction()], TRANSACTIONS.schema), messages
    )
    inserted_row = make_transaction(
        "x2", -3, counterparty=None, created_at=RESENT_AT, updated_at=RESENT_AT
    )
    assert records(result_df.orderBy("unique_id")) == [make_transaction(), inserted_row]


def test_small_single_file_feed_is_read_into_multiple_partitions(spark, tmp_path):
    rows = [make_feed_fill(n, trade_number=f"T{n}") for n in range(40_000)]
    feed = read_fill_feed(
        spark, write_parquet(tmp_path / "fills.parquet", rows, FILL_FEED_SCHEMA)
    )
    assert feed.rdd.getNumPartitions() > 1
    assert values(feed, "arrival_no") == [(n,) for n in range(40_000)]


def test_loads_are_idempotent(spark, mixed_data):
    dataset = Dataset(spark, mixed_data)
    location = dataset.new_store(LEDGER, TRANSACTIONS)
    for _ in range(2):
        fill_counts = load_fills(dataset.fill_feed, location)
        load_messages(dataset.message_feed, location)
    store = Store(spark, location)
    assert_same_rows(
        store.read(LEDGER), run_reference_query("ledger_upsert", mixed_data)
    )
    assert_same_rows(
        store.read(TRANSACTIONS), run_reference_query("exchange_load_job", mixed_data)
    )
    assert (
        store.read(REJECTED_MESSAGES).count()
        == run_reference_query("rejected_exchange_rows", mixed_data).num_rows
    )
    quarantined_df = store.read(REJECTED_FILLS).drop("reasons")
    assert (
        quarantined_df.count()
        == quarantined_df.intersect(dataset.fill_feed).count()
        == fill_counts.rejected
    )


def test_load_resumes_after_failed_commit_without_data_loss_or_duplicates(
    spark, location, monkeypatch
):
    initial_rows = [make_feed_fill(5, price="1"), make_feed_fill(6, quantity="")]
    full_feed = make_df(
        spark,
        [
            *initial_rows,
            make_feed_fill(7, price="2"),
            make_feed_fill(1, trade_number="LATE"),
        ],
        FILL_FEED_SCHEMA,
    )
    resume_fill_load(make_df(spark, initial_rows, FILL_FEED_SCHEMA), location)

    def fail_publish(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(FileSystem, "publish", fail_publish)
        resume_fill_load(full_feed, location)
    assert values(Store(spark, location).read(LEDGER), "trade_number", "price") == [
        ("T1", 1)
    ]

    assert resume_fill_load(full_feed, location).read == 2
    assert resume_fill_load(full_feed, location).read == 0
    store = Store(spark, location)
    assert store.version == 2
    assert values(
        ledger_with_receipts(store), "trade_number", "price", "rows_applied", "last_run"
    ) == [
        ("LATE", 2, 1, 2),
        ("T1", 2, 2, 2),
    ]
    assert values(store.read(REJECTED_FILLS), "arrival_no") == [(6,)]
