"""Run a job or a stream on a store. Exits with 1 if input was refused; any other failure raises."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.jobs.checks import InvalidInputError
from tieout.jobs.database import load_into_database
from tieout.jobs.export import export_breaks
from tieout.jobs.feeds import (
    follow_up_quarantine,
    load_fills,
    load_messages,
    resume_fill_load,
)
from tieout.jobs.fill_files import ingest_fill_files, ingest_in_chunks
from tieout.jobs.reconcile import load_and_reconcile, reconcile, reconcile_database
from tieout.jobs.refresh import refresh_report
from tieout.operators.alerts import summary_rows
from tieout.operators.chunks import CHUNK_SIZE, FAILED
from tieout.rules import Rules
from tieout.session import create_local_session
from tieout.sources.database import DEFAULT_CONNECTIONS, Database, DatabaseTable
from tieout.sources.feeds import read_fill_feed, read_message_feed
from tieout.sources.store import Store
from tieout.sources.tables import (
    COMPACTED_TABLES,
    LEDGER,
    REPORT,
    TRANSACTIONS,
    read_table,
)
from tieout.streaming.alert_changes import close_days, start_alert_changes
from tieout.streaming.live_report import start_live_report
from tieout.streaming.loads import (
    start_exchange_load,
    start_file_ingest,
    start_fill_ingest,
)
from tieout.streaming.monitors import start_hourly_totals, start_unpriced_watch
from tieout.streaming.pieces import MicroBatchConfig

log = logging.getLogger(__name__)

ONE_FEED_STREAMS = {
    "files": start_file_ingest,
    "fills": start_fill_ingest,
    "messages": start_exchange_load,
    "unpriced": start_unpriced_watch,
    "hourly": start_hourly_totals,
}
TWO_FEED_STREAMS = {"report": start_live_report, "alerts": start_alert_changes}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the command line, run the command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tieout").setLevel(logging.INFO)
    # If this port is set, spark-submit has already started the JVM with the cluster configuration.
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.getOrCreate()
        if is_spark_submit
        else create_local_session()
    )
    try:
        args.run(spark, args)
    except InvalidInputError as error:
        log.error("%s", error)
        return 1
    return 0


def _init_store(spark: SparkSession, args: Arguments) -> None:
    """Start a store from an existing Parquet ledger and exchange table, without copying them."""
    store = Store(spark, args.store)
    for table, path in ((LEDGER, args.ledger), (TRANSACTIONS, args.exchange)):
        # Validate the schema up front so that a missing column fails here instead of producing nulls later.
        read_table(spark, path, table)
        store.adopt(table, path)
    store.commit()


def _ingest_files(spark: SparkSession, args: Arguments) -> None:
    """Load the bank's CSV files into the ledger."""
    ingest_fill_files(spark, args.input, args.store, strict=args.strict)


def _ingest_chunks(spark: SparkSession, args: Arguments) -> None:
    """Load the bank's CSV files chunk by chunk, stopping each at its first bad chunk."""
    runs = ingest_in_chunks(spark, args.input, args.store, args.chunk_size)
    if (
        first_failed_path := runs.filter(F.col("status") == FAILED)
        .select(F.min("file_path"))
        .first()[0]
    ):
        raise InvalidInputError(
            f"Not all files were loaded to their end, among them {first_failed_path}"
        )


def _load_fills(spark: SparkSession, args: Arguments) -> None:
    """Load a Parquet feed of fills into the ledger."""
    load_fills(read_fill_feed(spark, args.input), args.store, strict=args.strict)


def _resume_fills(spark: SparkSession, args: Arguments) -> None:
    """Load those rows of a growing Parquet feed of fills that have not been loaded yet."""
    resume_fill_load(read_fill_feed(spark, args.input), args.store)


def _load_messages(spark: SparkSession, args: Arguments) -> None:
    """Load a Parquet feed of exchange messages into the exchange table."""
    load_messages(read_message_feed(spark, args.input), args.store, strict=args.strict)


def _reconcile(spark: SparkSession, args: Arguments) -> None:
    """Match the two sides, store report, alerts, summary and digest, and print the summary."""
    locations = args.ledger or args.store, args.exchange or args.store, args.store
    _print_summary(
        reconcile(
            spark,
            *locations,
            _rules(args),
            run_time=args.run_time,
            paged_refs=args.paged_refs,
        )
    )


def _daily(spark: SparkSession, args: Arguments) -> None:
    """Load whichever inputs are given, then reconcile."""
    inputs = {
        "messages_path": args.messages,
        "files_path": args.files,
        "fills_path": args.fills,
    }
    options = {"run_time": args.run_time, "paged_refs": args.paged_refs}
    _print_summary(
        load_and_reconcile(spark, args.store, _rules(args), **inputs, **options)
    )


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Load both feeds and update only the affected rows of the stored report."""
    feeds = read_fill_feed(spark, args.fills), read_message_feed(spark, args.messages)
    refresh_report(*feeds, args.store, _rules(args))


def _export(spark: SparkSession, args: Arguments) -> None:
    """Replace the content of a folder with the stored report's breaks, as CSV files for the bank."""
    export_breaks(read_table(spark, args.store, REPORT), args.output)


def _store_unresolved_rejects(spark: SparkSession, args: Arguments) -> None:
    """Store as a work list the refused rows of both feeds that no valid resend has replaced."""
    follow_up_quarantine(
        read_fill_feed(spark, args.fills),
        read_message_feed(spark, args.messages),
        args.store,
    )


def _reconcile_database(spark: SparkSession, args: Arguments) -> None:
    """Match two sides that live in a database. With a store, do the whole run; else print the totals by status."""
    database = _build_database(args)
    ledger = args.ledger_table
    exchange = args.exchange_table
    if args.store:
        options = {
            "database": database,
            "run_time": args.run_time,
            "paged_refs": args.paged_refs,
        }
        _print_summary(
            reconcile(spark, ledger, exchange, args.store, _rules(args), **options)
        )
    else:
        totals = reconcile_database(
            spark, database, _rules(args), ledger_table=ledger, exchange_table=exchange
        )
        totals.show(truncate=False)


def _load_database(spark: SparkSession, args: Arguments) -> None:
    """Load messages and CSV files into the existing tables of a database. The store takes the invalid rows."""
    inputs = {"messages_path": args.messages, "files_path": args.files}
    tables = {"ledger_table": args.ledger_table, "exchange_table": args.exchange_table}
    load_into_database(spark, _build_database(args), args.store, **inputs, **tables)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Write the keyed tables whole again, bucketed and sorted by key, so that loads no longer shuffle them."""
    store = Store(spark, args.store)
    for table in COMPACTED_TABLES:
        store.compact(table)
    store.commit()


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Load or monitor one input folder as a stream."""
    ONE_FEED_STREAMS[args.kind](
        spark, args.input, args.store, MicroBatchConfig(args.interval)
    ).awaitTermination()


def _stream_both_feeds(spark: SparkSession, args: Arguments) -> None:
    """Load both feeds as a stream that keeps the report, or the daily alert changes, current."""
    start_query = TWO_FEED_STREAMS[args.kind]
    start_query(
        spark,
        args.fills,
        args.messages,
        args.store,
        _rules(args),
        MicroBatchConfig(args.interval),
    ).awaitTermination()


def _close_days(spark: SparkSession, args: Arguments) -> None:
    """Announce the alert changes of the days for which the alerts stream is still waiting."""
    close_days(spark, args.store, _rules(args), args.through)


def _rules(args: Arguments) -> Rules:
    return Rules(**{rule.name: getattr(args, rule.name) for rule in fields(Rules)})


def _build_database(args: Arguments) -> Database:
    return Database(args.url, connections=args.connections)


def _print_summary(summary: DataFrame) -> None:
    for row in sorted(summary_rows(summary).collect()):
        print(row.summary_line)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tieout", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Arguments], None],
        arguments: dict[str, dict],
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, options in arguments.items():
            subparser.add_argument(flag, **options)

    def path_args(*names: str, required: bool = True) -> dict[str, dict]:
        return {
            f"--{name}": {"required": required, "metavar": "PATH"} for name in names
        }

    def env_option(env_var: str, default: object, **options: object) -> dict:
        return {
            "default": os.environ.get(env_var, default),
            "help": f"default: ${env_var}, or {default}",
            **options,
        }

    strict_args = {
        "--strict": {
            "action": "store_true",
            "help": "store nothing if any row is invalid",
        }
    }
    interval_args = {
        "--interval": {
            "help": "keep running, with this time between pieces, such as '5 minutes'"
        }
    }
    chunk_args = {"--chunk-size": env_option("INGEST_CHUNK_SIZE", CHUNK_SIZE, type=int)}
    rule_args = {
        f"--{rule.name.replace('_', '-')}": env_option(rule.name.upper(), rule.default)
        for rule in fields(Rules)
    }
    reconcile_args = rule_args | {
        "--run-time": {
            "type": datetime.fromisoformat,
            "help": "the time that the digest shows; default: now",
        },
        "--paged-refs": {
            "action": "store_true",
            "help": "list source rows in report_refs instead of the report",
        },
    }
    database_args = {
        "--url": {"required": True, "help": "a JDBC address"},
        "--connections": {
            "default": DEFAULT_CONNECTIONS,
            "type": int,
            "help": "how many tasks share one table",
        },
        "--ledger-table": {"default": LEDGER.name, "type": DatabaseTable},
        "--exchange-table": {"default": TRANSACTIONS.name, "type": DatabaseTable},
    }
    input_args = path_args("store", "input")
    two_feed_args = path_args("store", "fills", "messages")

    add_command("adopt", _init_store, path_args("store", "ledger", "exchange"))
    add_command("ingest-files", _ingest_files, input_args | strict_args)
    add_command("ingest-chunks", _ingest_chunks, input_args | chunk_args)
    add_command("load-fills", _load_fills, input_args | strict_args)
    add_command("resume-fills", _resume_fills, input_args)
    add_command("load-messages", _load_messages, input_args | strict_args)
    add_command(
        "reconcile",
        _reconcile,
        path_args("store")
        | path_args("ledger", "exchange", required=False)
        | reconcile_args,
    )
    add_command(
        "reconcile-database",
        _reconcile_database,
        database_args | path_args("store", required=False) | reconcile_args,
    )
    add_command(
        "load-database",
        _load_database,
        database_args
        | path_args("store")
        | path_args("messages", "files", required=False),
    )
    add_command(
        "daily",
        _daily,
        path_args("store")
        | path_args("messages", "files", "fills", required=False)
        | reconcile_args,
    )
    add_command("refresh", _refresh, two_feed_args | rule_args)
    add_command("follow-up", _store_unresolved_rejects, two_feed_args)
    add_command("export", _export, path_args("store", "output"))
    add_command("compact", _compact, path_args("store"))
    add_command(
        "stream",
        _stream,
        {"kind": {"choices": ONE_FEED_STREAMS}} | input_args | interval_args,
    )
    add_command(
        "stream-both",
        _stream_both_feeds,
        {"kind": {"choices": TWO_FEED_STREAMS}}
        | two_feed_args
        | interval_args
        | rule_args,
    )
    add_command(
        "close-days",
        _close_days,
        path_args("store") | {"--through": {"type": date.fromisoformat}} | rule_args,
    )
    return parser
