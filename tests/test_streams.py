"""Test that streaming results are unaffected by micro-batch boundaries, duplicate input and restarts."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import make_message, make_feed_fill, write_parquet
from tests.comparing import values
from tieout.schemas import FILL_FEED_SCHEMA, MESSAGE_FEED_SCHEMA, Schema
from tieout.sources.store import Store
from tieout.sources.tables import ALERT_CHANGES, HOURLY_TOTALS, LEDGER, REJECTED_FILLS
from tieout.streaming.alert_changes import close_days, start_alert_changes
from tieout.streaming.live_report import read_live_report, start_live_report
from tieout.streaming.loads import start_fill_ingest
from tieout.streaming.monitors import (
    read_episodes,
    start_hourly_totals,
    start_unpriced_watch,
)
from tieout.streaming.pieces import MicroBatchConfig

FILE_BY_FILE = MicroBatchConfig(max_piece_bytes=1)


class Inbox:
    """A streaming source directory that receives feed files one at a time."""

    def __init__(self, source_dir: Path, schema: Schema) -> None:
        source_dir.mkdir()
        self.path = str(source_dir)
        self._schema = schema
        self._count = 0

    def deliver(self, *rows: dict, days_old: int = 0) -> None:
        self._count += 1
        # Write to a hidden path, then rename, so a running stream never reads a partial file.
        staging_path = write_parquet(Path(self.path) / "_arriving", rows, self._schema)
        os.utime(staging_path, (0, (365 - days_old) * 86_400 + 60 * self._count))
        os.rename(staging_path, f"{self.path}/{self._count}.parquet")


@pytest.fixture
def fills(tmp_path) -> Inbox:
    return Inbox(tmp_path / "fills", FILL_FEED_SCHEMA)


@pytest.fixture
def messages(tmp_path) -> Inbox:
    return Inbox(tmp_path / "messages", MESSAGE_FEED_SCHEMA)


def received_on(day: int, hour: int = 12) -> dict:
    return {"received_at": datetime(2025, 2, day, hour)}


def test_ingest_handles_out_of_order_and_duplicate_fills(spark, fills, location):
    earlier_fills = make_feed_fill(
        1, price="1", counterparty="FIRST", **received_on(1)
    ), make_feed_fill(2, quantity="")
    fills.deliver(make_feed_fill(3, price="", counterparty="LAST", **received_on(3)))
    fills.deliver(*earlier_fills)
    fills.deliver(*earlier_fills)
    start_fill_ingest(spark, fills.path, location, FILE_BY_FILE).awaitTermination()
    store = Store(spark, location)
    assert store.version == 3
    assert values(
        store.read(LEDGER), "counterparty", "price", "created_at", "updated_at"
    ) == [("FIRST", None, datetime(2025, 2, 1, 12), datetime(2025, 2, 3, 12))]
    assert values(store.read(REJECTED_FILLS), "arrival_no") == [(2,)]


@pytest.mark.parametrize("stops_after_commit", [False, True])
def test_micro_batch_is_applied_exactly_once_after_failure(
    spark, fills, location, monkeypatch, stops_after_commit
):
    original_commit = Store.commit

    def failing_commit(store: Store, *writes, **options) -> None:
        if stops_after_commit:
            original_commit(store, *writes, **options)
        raise OSError("power cut")

    fills.deliver(
        make_feed_fill(1, price="", **received_on(1)),
        make_feed_fill(2, price="", **received_on(1)),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "commit", failing_commit)
        start_unpriced_watch(spark, fills.path, location).awaitTermination()

    fills.deliver(
        make_feed_fill(3, price="0", **received_on(2)),
        make_feed_fill(4, price="", **received_on(3)),
    )
    start_unpriced_watch(spark, fills.path, location).awaitTermination()
    episodes = read_episodes(Store(spark, location))
    assert values(episodes, "opened_no", "unpriced_rows", "wait_seconds") == [
        (1, 2, 86_400),
        (4, 1, None),
    ]


def test_running_stream_updates_totals_after_each_micro_batch(
    spark, messages, location
):
    def read_hourly_totals() -> list[tuple]:
        totals = Store(spark, location).read(HOURLY_TOTALS)
        return values(
            totals, "transactions", "volume", "high_price", "late_transactions"
        )

    stream = start_hourly_totals(
        spark, messages.path, location, MicroBatchConfig(interval="100 milliseconds")
    )
    try:
        messages.deliver(make_message(1, received_at=datetime(2025, 1, 14, 11)))
        stream.processAllAvailable()
        assert read_hourly_totals() == [(1, 5, 2, 0)]
        resent = make_message(2, quantity="99")
        new = make_message(3, unique_id="x2", quantity="-1", trade_price="3")
        messages.deliver(resent, new, days_old=30)
        stream.processAllAvailable()
        assert read_hourly_totals() == [(2, 6, 3, 1)]
    finally:
        stream.stop()


def test_live_report_updates_when_first_fill_version_arrives_late(
    spark, fills, messages, location
):
    def run_live_report() -> list[tuple]:
        start_live_report(spark, fills.path, messages.path, location).awaitTermination()
        report = read_live_report(Store(spark, location))
        return values(
            report, "counterparty", "bank_value", "bank_records", "recon_status"
        )

    fills.deliver(make_feed_fill(2, counterparty="TYPO"))
    assert run_live_report() == [("TYPO", 10, 1, "MISSING IN EXCHANGE")]
    fills.deliver(make_feed_fill(1, price="7"))
    messages.deliver(make_message(), make_message())
    assert run_live_report() == [("ACME", 10, 1, "MATCHED")]


def test_daily_alert_changes_are_emitted_once_after_both_feeds_pass_the_day(
    spark, fills, messages, location
):
    def read_alert_changes() -> list[tuple]:
        return values(
            Store(spark, location).read(ALERT_CHANGES),
            "change_date",
            "product",
            "alert_change",
        )

    # The GAS fill is matched on the same day, but the matching message only arrives in the second micro-batch.
    fills.deliver(
        make_feed_fill(1, **received_on(1, 9)),
        make_feed_fill(2, trade_number="T2", product="OIL", **received_on(1, 9)),
        make_feed_fill(3, price="500", **received_on(3)),
    )
    messages.deliver(make_message(1, quantity="", **received_on(1, 8)))
    start_alert_changes(spark, fills.path, messages.path, location).awaitTermination()
    assert read_alert_changes() == []

    messages.deliver(
        make_message(2, **received_on(1, 23)),
        make_message(3, unique_id="x2", product="OIL", **received_on(2)),
    )
    start_alert_changes(spark, fills.path, messages.path, location).awaitTermination()
    assert read_alert_changes() == [(date(2025, 2, 1), "OIL", "RAISED")]

    close_days(spark, location)
    close_days(spark, location, through=date.max)
    assert read_alert_changes()[1:] == [
        (date(2025, 2, 2), "OIL", "CLEARED"),
        (date(2025, 2, 3), "GAS", "RAISED"),
    ]
