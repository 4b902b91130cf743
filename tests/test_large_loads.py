"""Tests that large loads produce the same tables as small loads with minimal data movement. All data is synthetic."""

import os

import pytest
from pyspark.sql import functions as F

from tests.building import (
    HEADER,
    csv_line,
    fill,
    make_df,
    make_message,
    make_feed_fill,
    sides,
    make_transaction,
    write_dataset,
)
from tests.comparing import assert_same_rows, run_reference_query, values
from tieout.jobs.feeds import load_fills, load_messages
from tieout.jobs.fill_files import ingest_fill_files, build_file_load_writes
from tieout.operators import ledger, messages
from tieout.operators.fills import check_records
from tieout.operators.report import build_report
from tieout.plans import groups, joins, repeats
from tieout.queries import loads, reports
from tieout.schemas import FILE_ARCHIVE_SCHEMA, FILL_FEED_SCHEMA, MESSAGE_FEED_SCHEMA
from tieout.sources import store
from tieout.sources.dataset import Dataset
from tieout.sources.fill_files import FillFiles, read_fill_files, scan_lines
from tieout.sources.store import Store
from tieout.sources.tables import LEDGER, TRANSACTIONS
from tieout.streaming.loads import prepare_arrivals

ROWS = 200


@pytest.fixture(autouse=True)
def no_load_is_small(monkeypatch):
    monkeypatch.setattr(repeats, "FEW_ROWS", 0)
    monkeypatch.setattr(joins, "FEW_KEYS", 0)


@pytest.fixture
def rows_given_to(monkeypatch):
    """Return a helper that patches a function to record the row count of its first argument on each call."""

    def spy_on(module, name: str) -> list[int]:
        original, row_counts = getattr(module, name), []

        def wrapper(df, *args, **kwargs):
            row_counts.append(df.count())
            return original(df, *args, **kwargs)

        monkeypatch.setattr(module, name, wrapper)
        return row_counts

    return spy_on


@pytest.fixture
def book(spark, tmp_path) -> str:
    """Return the location of a store seeded with one transaction and the fills of trade OLD."""
    fills = [fill("OLD", sequence) for sequence in range(ROWS)]
    folder = write_dataset(
        tmp_path / "data",
        clearing_trades=fills,
        exchange_trades=[make_transaction("old")],
    )
    return Dataset(spark, folder).new_store(LEDGER, TRANSACTIONS)


def new_fills(trade_number: str) -> list[dict]:
    return [
        make_feed_fill(n, trade_number=trade_number, fill_sequence=str(n))
        for n in range(ROWS)
    ]


def make_correction(trade_number: str) -> dict:
    return make_feed_fill(
        ROWS, trade_number=trade_number, price="3", counterparty="OTHER"
    )


def read_corrected_fills(spark, location: str) -> list[tuple]:
    return values(
        Store(spark, location).read(LEDGER).filter("price = 3"),
        "trade_number",
        "counterparty",
    )


def test_merges_only_fills_with_multiple_versions(spark, book, rows_given_to):
    merge_row_counts = rows_given_to(ledger, "merge_versions")
    load_fills(
        make_df(
            spark,
            [*new_fills("NEW"), make_correction("NEW"), make_correction("OLD")],
            FILL_FEED_SCHEMA,
        ),
        book,
    )
    assert merge_row_counts == [4]
    assert read_corrected_fills(spark, book) == [("NEW", "ACME"), ("OLD", "ACME")]
    assert Store(spark, book).read(LEDGER).count() == 2 * ROWS


def test_deduplicates_only_messages_with_repeated_ids(spark, book, rows_given_to):
    dedup_row_counts = rows_given_to(messages, "first_messages")
    ids = [*map(str, range(ROWS)), "7", "old"]
    load_messages(
        make_df(
            spark,
            [make_message(n, unique_id=uid) for n, uid in enumerate(ids)],
            MESSAGE_FEED_SCHEMA,
        ),
        book,
    )
    assert dedup_row_counts == [2]
    stored_df = Store(spark, book).read(TRANSACTIONS, bookkeeping=True)
    assert values(stored_df, "message_no") == [(None,), *((n,) for n in range(ROWS))]


def test_large_refresh_detects_all_changes(spark, mixed_data):
    assert_same_rows(
        reports.report_refresh(spark, mixed_data),
        run_reference_query("report_refresh", mixed_data),
    )


def test_report_sort_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(groups, "PROBE_RATE", 1.0)
    monkeypatch.setattr(groups, "SORTED_TASK_ROWS", 10)
    report = build_report(
        *sides(spark, [fill(sequence=n, product=str(n)) for n in range(ROWS)], [])
    )
    assert (report.rdd.getNumPartitions(), report.count()) == (ROWS // 10, ROWS)


def test_read_deduplicates_only_keys_written_by_multiple_loads(
    spark, book, rows_given_to
):
    load_fills(make_df(spark, new_fills("A"), FILL_FEED_SCHEMA), book)
    load_fills(
        make_df(spark, [*new_fills("B"), make_correction("A")], FILL_FEED_SCHEMA), book
    )
    dedup_row_counts = rows_given_to(store, "_latest")
    assert read_corrected_fills(spark, book) == [("A", "ACME")]
    assert dedup_row_counts == [2]


def test_large_resumed_load_applies_each_fill_exactly_once(spark, mixed_data):
    assert_same_rows(
        loads.ingest_restart_job(spark, mixed_data),
        run_reference_query("ingest_restart_job", mixed_data),
    )


def test_files_are_scanned_only_once(spark, tmp_path):
    lines_scanned = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda line: lines_scanned.add(1) or line).asNondeterministic()
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, csv_line(), csv_line(trade_number="T2")])
    )
    files = FillFiles(
        scan_lines(spark.read, str(tmp_path)).withColumn("line", counting_udf("line"))
    )
    assert values(files.records(), "record_no", "trade_number") == [
        (1, "T1"),
        (2, "T2"),
    ]
    assert lines_scanned.value == 3


def test_micro_batch_merges_only_fills_with_multiple_versions(
    spark, book, rows_given_to
):
    merge_row_counts = rows_given_to(ledger, "merge_versions")
    batch_df = make_df(
        spark, [*new_fills("NEW"), make_correction("OLD")], FILL_FEED_SCHEMA
    )
    replaced_df, written_df = prepare_arrivals(Store(spark, book), batch_df)
    assert merge_row_counts == [2]
    assert values(replaced_df, "trade_number", "price") == [("OLD", 2)]
    assert values(written_df, "first_arrival_no", "last_arrival_no") == [
        (None, ROWS),
        *((n, n) for n in range(ROWS)),
    ]


def test_file_load_skips_join_and_writes_only_incoming_fills(
    spark, book, tmp_path, rows_given_to, as_if_huge
):
    join_row_counts = rows_given_to(store, "sifted_join")
    lines = (
        csv_line(
            trade_number="OLD", fill_sequence=sequence, price="3", counterparty="OTHER"
        )
        for sequence in "19"
    )
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *lines]))
    validated_df = read_fill_files(spark, str(tmp_path / "a.csv")).records(
        check_records
    )
    ledger_write, *_ = build_file_load_writes(
        Store(spark, book), validated_df, validated_df
    )
    assert values(ledger_write.rows, "fill_sequence", "price", "counterparty") == [
        (1, 3, "ACME"),
        (9, 3, "ACME"),
    ]
    assert not join_row_counts


def test_initial_load_skips_lookup_and_breaks_mtime_ties_by_file_name(
    spark, tmp_path, location, rows_given_to
):
    lookup_row_counts = rows_given_to(store, "within_key_bounds")
    for name, price in (("b", "2"), ("c", "3"), ("a", "1")):
        (tmp_path / name).write_text(
            f"{HEADER}\n{csv_line(price=price, counterparty=name)}"
        )
        os.utime(tmp_path / name, (0, 60))
    ingest_fill_files(spark, str(tmp_path), location)
    assert read_corrected_fills(spark, location) == [("T1", "a")]
    assert not lookup_row_counts
