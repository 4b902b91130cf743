"""Test that the CLI dispatches each command to its job with the given arguments."""

from datetime import date
from unittest.mock import patch

import pytest

from tests.building import HEADER, csv_line, make_message, write_parquet
from tieout import Rules, cli
from tieout.cli import main
from tieout.schemas import MESSAGE_FEED_SCHEMA
from tieout.sources.database import Database
from tieout.sources.store import Store
from tieout.sources.tables import HOURLY_TOTALS, LEDGER, SEEN_IDS, TRANSACTIONS


def test_cli_runs_daily_pipeline_on_empty_store(spark, tmp_path, location, capsys):
    fills_path = tmp_path / "fills.csv"
    fills_path.write_text(f"{HEADER}\n{csv_line(price='3')}\n")
    messages_path = write_parquet(
        tmp_path / "messages.parquet", [make_message()], MESSAGE_FEED_SCHEMA
    )
    input_args = ["--files", str(fills_path), "--messages", messages_path]
    assert (
        main(["daily", "--store", location, *input_args, "--alert-threshold", "5"]) == 0
    )
    assert "Critical Alerts          : 1" in capsys.readouterr().out

    assert main(["compact", "--store", location]) == 0
    assert main(["export", "--store", location, "--output", f"{tmp_path}/breaks"]) == 0
    assert "VALUE MISMATCH" in next(tmp_path.glob("breaks/*/*.csv")).read_text()

    fills_path.write_text(f"{HEADER}\n{csv_line(quantity='')}\n")
    assert (
        main(
            [
                "ingest-files",
                "--store",
                location,
                "--input",
                str(fills_path),
                "--strict",
            ]
        )
        == 1
    )


def test_adopt_compact_and_stream_commands_update_store(
    spark, mixed_data, tmp_path, location
):
    ledger_path = f"{mixed_data}/clearing_trades.parquet"
    exchange_path = f"{mixed_data}/exchange_trades.parquet"
    write_parquet(
        tmp_path / "inbox" / "1.parquet",
        [make_message(1), make_message(2, unique_id="w1")],
        MESSAGE_FEED_SCHEMA,
    )
    assert (
        main(
            [
                "adopt",
                "--store",
                location,
                "--ledger",
                ledger_path,
                "--exchange",
                exchange_path,
            ]
        )
        == 0
    )
    assert (
        main(["stream", "hourly", "--store", location, "--input", f"{tmp_path}/inbox"])
        == 0
    )
    assert main(["compact", "--store", location]) == 0
    assert (
        main(
            ["stream", "messages", "--store", location, "--input", f"{tmp_path}/inbox"]
        )
        == 0
    )
    store = Store(spark, location)
    assert store.read(LEDGER).count() == spark.read.parquet(ledger_path).count()
    assert (
        store.read(TRANSACTIONS).count()
        == spark.read.parquet(exchange_path).count() + 1
    )
    assert (store.read(SEEN_IDS).count(), store.read(HOURLY_TOTALS).count()) == (2, 1)


@pytest.mark.parametrize(
    "command, job, argument",
    [
        ("load-fills --store s --input {fills} --strict", "load_fills", True),
        ("resume-fills --store s --input {fills}", "resume_fill_load", "s"),
        ("load-messages --store s --input {messages}", "load_messages", False),
        (
            "refresh --store s --fills {fills} --messages {messages}",
            "refresh_report",
            Rules(alert_threshold=7),
        ),
        (
            "reconcile-database --url jdbc:somewhere",
            "reconcile_database",
            Database("jdbc:somewhere"),
        ),
        (
            "load-database --url jdbc:x --store s --connections 3",
            "load_into_database",
            Database("jdbc:x", {}, 3),
        ),
        (
            "follow-up --store s --fills {fills} --messages {messages}",
            "follow_up_quarantine",
            "s",
        ),
        ("close-days --store s --through 2025-02-01", "close_days", date(2025, 2, 1)),
    ],
)
def test_command_forwards_arguments_to_job(
    spark, empty_data, monkeypatch, command, job, argument
):
    monkeypatch.setenv("ALERT_THRESHOLD", "7")
    feed_paths = {
        "fills": f"{empty_data}/bank_fills.parquet",
        "messages": f"{empty_data}/exchange_feed.parquet",
    }
    with patch.object(cli, job, autospec=True) as mock_job:
        assert main([arg.format(**feed_paths) for arg in command.split()]) == 0
    assert argument in (*mock_job.call_args.args, *mock_job.call_args.kwargs.values())
