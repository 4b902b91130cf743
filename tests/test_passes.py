"""Tests that batch loads and streams avoid redundant scans and recomputation. All data is synthetic."""

from datetime import date, datetime
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import (
    HEADER,
    csv_line,
    fill,
    make_df,
    make_message,
    make_feed_fill,
    make_transaction,
    write_dataset,
    write_parquet,
)
from tests.comparing import values
from tieout.jobs import feeds as feed_jobs
from tieout.jobs.feeds import load_fills
from tieout.jobs.fill_files import ingest_fill_files
from tieout.plans import joins
from tieout.schemas import FILL_FEED_SCHEMA, MESSAGE_FEED_SCHEMA
from tieout.sources import store as store_module
from tieout.sources.dataset import Dataset
from tieout.sources.store import Store, Table
from tieout.sources.tables import ALERT_CHANGES, LEDGER, LIVE_REPORT, TRANSACTIONS
from tieout.streaming import alert_changes, loads
from tieout.streaming.live_report import read_live_report, start_live_report
from tieout.streaming.loads import prepare_arrivals

NEXT_DAY = {"received_at": datetime(2025, 2, 2, 9)}


class RowCounter:
    """Counts the rows Spark evaluates, including recomputations, for DataFrames wrapped with `watch`."""

    def __init__(self, spark: SparkSession) -> None:
        self._count = spark.sparkContext.accumulator(0)

    @property
    def rows(self) -> int:
        return self._count.value

    def watch(self, df: DataFrame) -> DataFrame:
        accumulator = self._count
        return df.filter(
            F.udf(lambda: accumulator.add(1) or True, "boolean").asNondeterministic()()
        )


@pytest.fixture
def computed_of(spark, monkeypatch):
    """Return a helper that patches a function to count row evaluations of the DataFrames it returns."""

    def spy_on(module, name: str) -> RowCounter:
        original = getattr(module, name)
        counter = RowCounter(spark)
        monkeypatch.setattr(module, name, lambda *args: counter.watch(original(*args)))
        return counter

    return spy_on


@pytest.fixture
def book(spark, tmp_path) -> str:
    """Return the location of a store where GAS and OIL match and HAY (null counterparty) is in the ledger twice."""
    unmatched_fill = fill("T2", product="HAY", counterparty=None)
    fills = [
        fill("T1"),
        unmatched_fill,
        unmatched_fill,
        fill("T3", product="OIL"),
        fill("T21", product="ICE"),
    ]
    transactions = [make_transaction("x1"), make_transaction("x3", product="OIL")]
    folder = write_dataset(
        tmp_path / "data", clearing_trades=fills, exchange_trades=transactions
    )
    return Dataset(spark, folder).new_store(LEDGER, TRANSACTIONS)


@pytest.fixture
def inboxes(tmp_path):
    """Return a helper that writes one Parquet file per feed and returns the two input directories."""

    def write_feeds(fills: list[dict], messages: list[dict]) -> tuple[str, str]:
        write_parquet(tmp_path / "fills" / "1.parquet", fills, FILL_FEED_SCHEMA)
        write_parquet(
            tmp_path / "messages" / "1.parquet", messages, MESSAGE_FEED_SCHEMA
        )
        return str(tmp_path / "fills"), str(tmp_path / "messages")

    return write_feeds


def read_last_written_products(store: Store, table: Table) -> list[str]:
    files = (
        path
        for path in store.read_unmerged(table).inputFiles()
        if f"/{table.name}/{store.version}_" in path
    )
    return sorted(
        product
        for path in files
        for product in pq.read_table(path)["product"].to_pylist()
    )


def test_alert_stream_computes_movements_once_per_micro_batch(
    spark, book, inboxes, computed_of
):
    movement_counter = computed_of(alert_changes, "period_movements")
    feed_dirs = inboxes(
        [make_feed_fill(1, price="500"), make_feed_fill(2, **NEXT_DAY)],
        [make_message(**NEXT_DAY)],
    )
    alert_changes.start_alert_changes(spark, *feed_dirs, book).awaitTermination()
    assert values(
        Store(spark, book).read(ALERT_CHANGES), "product", "alert_change"
    ) == [("GAS", "RAISED")]
    assert movement_counter.rows == 1


def test_alert_stream_handles_nulls_and_duplicates_and_writes_only_affected_keys(
    spark, book, inboxes, as_if_huge
):
    null_counterparty_msg = make_message(
        1, unique_id="x2", product="HAY", counterparty=None
    )
    fills = [
        make_feed_fill(1, price="500"),
        make_feed_fill(2, trade_number="T3", price=None),
        make_feed_fill(3, trade_number=None),
    ]
    feed_dirs = inboxes(
        [*fills, make_feed_fill(4, **NEXT_DAY)],
        [
            null_counterparty_msg,
            null_counterparty_msg,
            make_message(2, unique_id=None, **NEXT_DAY),
        ],
    )
    alert_changes.start_alert_changes(spark, *feed_dirs, book).awaitTermination()
    store = Store(spark, book)
    assert values(
        store.read(ALERT_CHANGES),
        "change_date",
        "product",
        "recon_status",
        "value_diff",
    ) == [
        (date(2025, 2, 1), "GAS", "VALUE MISMATCH", 2490),
        (date(2025, 2, 1), "HAY", "MISSING IN BANK", -10),
    ]
    assert read_last_written_products(store, LEDGER) == ["GAS", "OIL"]
    assert read_last_written_products(store, LIVE_REPORT) == ["GAS", "HAY", "OIL"]


def test_read_looks_up_previous_versions_only_for_updated_fills(
    spark, book, tmp_path, monkeypatch
):
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, *(csv_line(trade_number=name) for name in ("T1", "A", "B"))])
    )
    ingest_fill_files(spark, str(tmp_path / "a.csv"), book)
    load_fills(
        make_df(
            spark,
            [make_feed_fill(1, trade_number="A"), make_feed_fill(2, trade_number="C")],
            FILL_FEED_SCHEMA,
        ),
        book,
    )
    join_spy = Mock(wraps=store_module.sifted_join)
    monkeypatch.setattr(store_module, "sifted_join", join_spy)
    assert Store(spark, book).read(LEDGER).count() == 8
    assert values(join_spy.call_args.args[1], "trade_number") == [("A",), ("T1",)]


def test_ledger_stays_consistent_across_batch_and_streaming_loads_with_edge_cases(
    spark, book, monkeypatch
):
    def make_feed(*rows: dict) -> DataFrame:
        return make_df(spark, rows, FILL_FEED_SCHEMA)

    def read_prices() -> list[tuple]:
        return values(Store(spark, book).read(LEDGER), "trade_number", "price")

    monkeypatch.setattr(joins, "FEW_KEYS", 0)
    monkeypatch.setattr(store_module, "MERGED_PARTS", 3)
    unchanged_prices = [("T2", 2), ("T2", 2), ("T21", 2), ("T3", 2)]
    load_fills(
        make_feed(
            make_feed_fill(None),
            make_feed_fill(1, trade_number="A"),
            make_feed_fill(2, trade_number=None),
        ),
        book,
    )
    load_fills(make_feed(), book)
    assert read_prices() == [("A", 2), ("T1", 2), *unchanged_prices]

    store = Store(spark, book)
    prepare_arrivals(
        store,
        make_feed(
            make_feed_fill(3, trade_number="A", price="3"),
            make_feed_fill(4, trade_number="B"),
        ),
    )
    store.commit()
    duplicate_fill = make_feed_fill(5, trade_number="C")
    load_fills(
        make_feed(
            duplicate_fill,
            duplicate_fill,
            make_feed_fill(6, trade_number="B", price=None),
            make_feed_fill(7, trade_number="T2"),
        ),
        book,
    )
    assert read_prices() == [
        ("A", 3),
        ("B", None),
        ("C", 2),
        ("T1", 2),
        *unchanged_prices[1:],
    ]


def test_live_report_scans_valid_rows_once_each_for_stats_lookup_and_merge(
    spark, book, inboxes, computed_of
):
    fill_counter = computed_of(loads, "accepted")
    message_counter = computed_of(feed_jobs, "accepted")
    start_live_report(
        spark, *inboxes([make_feed_fill(price="3")], [make_message()]), book
    ).awaitTermination()
    assert values(
        read_live_report(Store(spark, book)).filter("product = 'GAS'"), "value_diff"
    ) == [(5,)]
    assert (fill_counter.rows, message_counter.rows) == (3, 3)


@pytest.mark.parametrize("has_valid_rows", [False, True])
def test_live_report_handles_null_keys_and_duplicate_ids(
    spark, book, inboxes, has_valid_rows
):
    fills = [make_feed_fill(1, trade_number=None)]
    messages = [make_message(1, unique_id=None), make_message(2, quantity="")]
    if has_valid_rows:
        fills += 2 * [
            make_feed_fill(
                2, trade_number="T4", product="HAY", counterparty=None, price=None
            )
        ]
        messages += 2 * [
            make_message(3, unique_id="", product="HAY", counterparty=None),
            make_message(4, quantity="9"),
        ]
    start_live_report(spark, *inboxes(fills, messages), book).awaitTermination()
    null_key_counts = (
        [("HAY", 0, 1), ("HAY", 3, 0)] if has_valid_rows else [("HAY", 2, 0)]
    )
    counts = values(
        read_live_report(Store(spark, book)),
        "product",
        "bank_records",
        "exchange_records",
    )
    assert counts == [("GAS", 1, 1), *null_key_counts, ("ICE", 1, 0), ("OIL", 1, 1)]
