"""Tests for the stored outputs and failure handling of the reconciliation jobs."""

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.building import (
    fill,
    make_df,
    make_message,
    make_feed_fill,
    sides,
    write_dataset,
)
from tests.comparing import assert_same_rows, run_reference_query, records, values
from tieout.jobs.export import export_breaks
from tieout.jobs.feeds import follow_up_quarantine, load_fills, load_messages
from tieout.jobs.views import REPORT_VIEW, publish_store
from tieout.operators.report import build_report, compare
from tieout.queries.alerts import critical_alerts
from tieout.schemas import FILL_FEED_SCHEMA, MESSAGE_FEED_SCHEMA
from tieout.sources.database import get_session_database
from tieout.sources.dataset import Dataset
from tieout.sources.store import Store
from tieout.sources.tables import (
    ALERTS,
    DIGEST,
    LEDGER,
    REPORT,
    SUMMARY,
    TRANSACTIONS,
    WORK_LIST,
)

RESULT_TABLES = {
    "recon_report": REPORT,
    "database_alert_job": ALERTS,
    "reconcile_job": SUMMARY,
    "alert_digest_job": DIGEST,
}
RUN_TIME = datetime(2025, 12, 1, 8)


def get_input_paths(folder: str) -> tuple[str, str]:
    return f"{folder}/clearing_trades.parquet", f"{folder}/exchange_trades.parquet"


def assert_results_stored(spark, location: str, folder: str) -> None:
    for name, table in RESULT_TABLES.items():
        assert_same_rows(
            Store(spark, location).read(table), run_reference_query(name, folder)
        )


def test_published_view_reflects_subsequent_loads(spark, location, tmp_path):
    publish_store(spark, location)
    assert spark.table(REPORT_VIEW).isEmpty()
    load_fills(
        make_df(spark, [make_feed_fill()], FILL_FEED_SCHEMA), f"file:{location}/"
    )
    assert values(spark.table(REPORT_VIEW), "recon_status") == [
        ("MISSING IN EXCHANGE",)
    ]
    load_messages(make_df(spark, [make_message()], MESSAGE_FEED_SCHEMA), location)
    load_messages(
        make_df(spark, [make_message(unique_id="elsewhere")], MESSAGE_FEED_SCHEMA),
        str(tmp_path / "other"),
    )
    assert values(spark.sql("SELECT exch_refs, recon_status FROM recon_report")) == [
        ("x1", "MATCHED")
    ]


def test_rejected_rows_stay_on_work_list_until_resent(spark, tmp_path):
    location = Dataset(
        spark, write_dataset(tmp_path, clearing_trades=[fill()])
    ).new_store(LEDGER, TRANSACTIONS)
    fills = [
        make_feed_fill(1, fill_sequence="one"),
        make_feed_fill(2, fill_sequence="01", price="1.5"),
        make_feed_fill(3, trade_number="T2", quantity=""),
    ]
    messages = make_df(
        spark,
        [make_message(1), *[make_message(2, quantity=None)] * 2],
        MESSAGE_FEED_SCHEMA,
    )
    outcomes = follow_up_quarantine(
        make_df(spark, fills, FILL_FEED_SCHEMA), messages, location
    )
    actual = values(outcomes, "side", "row_no", "outcome")
    assert [outcome for *_, outcome in actual] == [
        "UNIDENTIFIED",
        "KNOWN",
        "OUTSTANDING",
        "KNOWN",
    ]

    fills += [
        make_feed_fill(9, trade_number="T2"),
        make_feed_fill(7, trade_number="T2"),
    ]
    outcomes = follow_up_quarantine(
        make_df(spark, fills, FILL_FEED_SCHEMA), messages, location
    )
    assert values(outcomes.filter("row_no = 3"), "outcome", "resent_no") == [
        ("RESENT", 7)
    ]
    work_list = values(
        Store(spark, location).read(WORK_LIST),
        "side",
        "row_no",
        "reasons",
        "raw_fields",
    )
    assert [row[2] for row in work_list] == [
        "fill_sequence:malformed",
        "price:malformed",
        "quantity:missing",
    ]
    assert json.loads(work_list[1][3])["price"] == "1.5"


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        export_breaks(compare(*sides(spark, [fill()], [])), str(tmp_path))


def test_export_fully_overwrites_previous_export(spark, location):
    export_breaks(
        compare(*sides(spark, [fill(trade_date_aest=date(2024, 12, 31))], [])), location
    )
    export_breaks(
        compare(*sides(spark, [fill(quantity="-0.5", counterparty=' É;"x" ')], [])),
        location,
    )
    assert spark.read.csv(location, sep=";", header=True).count() == 1
    [file] = Path(location).rglob("*.csv")
    assert file.parent.name == "trade_month=2025-01"
    assert file.read_text(encoding="utf-8").splitlines() == [
        "trade_date;product;counterparty;direction;recon_status;"
        "bank_quantity;exchange_quantity;bank_value;exchange_value;value_diff",
        '14/01/2025;GAS;" É;""x"" ";BUY;MISSING IN EXCHANGE;-0,5000;0,0000;-1,0000;0,00000000;-1,00000000',
    ]


def test_database_round_trip_preserves_rows(spark, mixed_data):
    dataset = Dataset(spark, mixed_data)
    database = get_session_database(spark)
    long_name_df, _ = sides(spark, [fill("long", counterparty="電" * 40_000)], [])
    for table, df in (
        (LEDGER, dataset.ledger.union(long_name_df)),
        (TRANSACTIONS, dataset.transactions),
    ):
        actual_df = database.read(
            spark, table, database.create(df, table, f"{table.name}_passage")
        )
        assert actual_df.rdd.getNumPartitions() > 1
        assert_same_rows(actual_df, df)


def test_jdbc_read_partitions_skewed_data_evenly_across_connections(spark):
    ledger, _ = sides(
        spark,
        [
            *(fill("O'Hot", sequence) for sequence in range(70)),
            *map(fill, "ABCDEVWXYZ"),
        ],
        [],
    )
    database = get_session_database(spark)
    with database.temporary_copy(ledger, LEDGER) as temp_table:
        partition_counts = (
            database.read(spark, LEDGER, temp_table)
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert values(partition_counts, "count") == [(10,)] * database.connections


@pytest.mark.parametrize("refused", ["T2", "T3", "T4"])
def test_merge_rolls_back_when_any_insert_violates_constraint(spark, refused):
    # Use a single connection so that the write order is deterministic.
    database = replace(get_session_database(spark), connections=1)
    initial_df, _ = sides(spark, [fill()], [])
    batch_df, _ = sides(
        spark,
        [
            fill(name, price=100 if name == refused else 3)
            for name in ("T1", "T2", "T3", "T4")
        ],
        [],
    )
    with database.keyed_copy(initial_df, LEDGER) as ledger:
        database._execute(spark, f'ALTER TABLE {ledger.name} ADD CHECK ("price" < 100)')
        with pytest.raises(Exception, match="check constraint"):
            database.merge(batch_df, LEDGER, ledger, ["price"])
        assert_same_rows(database.read(spark, LEDGER, ledger), initial_df)


def test_jdbc_read_deduplicates_rows_from_retried_write_tasks(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer: DataFrameWriter, *args, **kwargs) -> None:
        original_jdbc(writer, *args, **kwargs)
        original_jdbc(writer, *args, mode="append", **kwargs)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    ledger, _ = sides(spark, [fill(), fill("T2")], [])
    database = get_session_database(spark)
    with database.temporary_copy(ledger, LEDGER) as temp_table:
        assert_same_rows(database.read(spark, LEDGER, temp_table), ledger)
