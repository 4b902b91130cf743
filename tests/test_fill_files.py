"""Test reading and ingesting raw CSV files from disk. The malformed lines are synthetic."""

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.building import BOM, HEADER, csv_line
from tests.comparing import assert_same_rows, values
from tests.sizing import setting
from tieout.jobs.fill_files import ingest_fill_files, ingest_in_chunks
from tieout.sources.fill_files import read_fill_files
from tieout.sources.store import Store
from tieout.sources.tables import INCOMPLETE_RECORDS, LEDGER, REJECTED_RECORDS


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes inbox files with mtimes one minute apart and returns the inbox path."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_file(name: str, *lines: str, ending: str = "\n") -> str:
        (inbox / name).write_bytes(ending.join(lines).encode())
        os.utime(inbox / name, (0, 60 * len(list(inbox.iterdir()))))
        return str(inbox)

    return write_file


def test_each_file_is_parsed_using_its_own_header(spark, deliver):
    def reverse_fields(line: str) -> str:
        return ";".join(reversed(line.split(";")))

    deliver(
        "a.csv",
        BOM + HEADER,
        "",
        csv_line(trade_number="007", counterparty='"A;""B"""'),
        ending="\r\n",
    )
    deliver(
        "b.csv",
        "remark;" + reverse_fields(HEADER),
        "x;" + reverse_fields(csv_line(counterparty=" é\uffff ")),
        csv_line(),
    )
    inbox = deliver("c.csv", HEADER.replace("price", "Price"), csv_line())
    records_df = read_fill_files(spark, inbox).records()
    actual = values(
        records_df, "file_id", "record_no", "is_corrupt", "trade_number", "counterparty"
    )
    assert [row[1:] for row in actual] == [
        (1, False, "007", 'A;"B"'),
        (1, False, "T1", " é\uffff "),
        (2, True, None, None),
        (1, True, None, None),
    ]


def test_line_with_too_many_fields_is_marked_corrupt(spark, deliver):
    inbox = deliver("a.csv", HEADER, ";" * 50_000, csv_line())
    assert values(
        read_fill_files(spark, inbox).records(), "record_no", "is_corrupt"
    ) == [(1, True), (2, False)]


def test_very_wide_file_loads_without_affecting_other_files(spark, deliver):
    deliver(
        "wide.csv",
        "extra;" * 25_000 + HEADER,
        '"";' * 25_000 + csv_line(counterparty="WIDE"),
        csv_line(),
    )
    inbox = deliver(
        "plain.csv",
        HEADER,
        csv_line(),
        csv_line(counterparty='"' + ';""' * 25_000 + '"'),
    )
    actual = values(
        read_fill_files(spark, inbox).records(),
        "file_id",
        "record_no",
        "is_corrupt",
        "counterparty",
    )
    assert [row[2:] for row in actual] == [
        (False, "WIDE"),
        (True, None),
        (False, "ACME"),
        (False, ';"' * 25_000),
    ]


def test_only_first_line_is_treated_as_header(spark, deliver):
    deliver("late.csv", "a note", HEADER, csv_line())
    inbox = deliver("twice.csv", HEADER, "remark;" + HEADER, csv_line())
    actual = values(
        read_fill_files(spark, inbox).records(), "file_id", "record_no", "is_corrupt"
    )
    assert [row[1:] for row in actual] == [(1, True), (2, True), (1, True), (2, False)]


def test_reused_file_name_keeps_bad_records_from_both_loads(spark, deliver, location):
    for day, trade_number in enumerate(("MON", "TUE"), 1):
        inbox = deliver(
            "today.csv",
            HEADER,
            f"broken on {trade_number}",
            csv_line(trade_number=trade_number, price=""),
        )
        os.utime(f"{inbox}/today.csv", (0, 86_400 * day))
        ingest_fill_files(spark, inbox, location)
    store = Store(spark, location)
    assert values(store.read(REJECTED_RECORDS), "line") == [
        ("broken on MON",),
        ("broken on TUE",),
    ]
    assert values(store.read(INCOMPLETE_RECORDS), "fill_ref") == [
        ("MON-1",),
        ("TUE-1",),
    ]


def test_record_numbers_are_preserved_across_input_splits(spark, deliver):
    inbox = deliver(
        "large.csv",
        HEADER,
        *(csv_line(fill_sequence=str(n)) + "\n" * (n % 2) for n in range(1, 2001)),
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "8k"):
        records_df = read_fill_files(spark, inbox).records()
    assert values(records_df, "record_no", "fill_sequence") == [
        (n, str(n)) for n in range(1, 2001)
    ]


def test_single_large_file_is_parsed_in_parallel(spark, deliver):
    inbox = deliver(
        "long.csv", HEADER, *(csv_line(fill_sequence=str(n)) for n in range(1, 12_001))
    )
    records_df = read_fill_files(spark, inbox).records(
        lambda df: df.withColumn("task", F.spark_partition_id())
    )
    assert (
        records_df.select("task").distinct().count()
        == spark.sparkContext.defaultParallelism
    )
    assert records_df.filter("record_no = fill_sequence").count() == 12_000


def test_ingest_upserts_in_mtime_order_quarantines_bad_records_and_is_idempotent(
    spark, deliver, location
):
    bad_line = csv_line(trade_number="T3", price="1.5")
    deliver(
        "z first.csv",
        HEADER,
        csv_line(price="1"),
        csv_line(price="2"),
        csv_line(trade_number="T2", price=""),
    )
    inbox = deliver(
        "a later.csv",
        HEADER,
        csv_line(price="3", counterparty="OTHER"),
        bad_line,
        "short;line",
    )

    assert ingest_fill_files(spark, inbox, location) == (6, 2, 1)
    first_load_df = Store(spark, location).read(LEDGER)
    first_mtime = datetime(1970, 1, 1, 0, 1)
    second_mtime = datetime(1970, 1, 1, 0, 2)
    assert values(
        first_load_df,
        "trade_number",
        "price",
        "counterparty",
        "created_at",
        "updated_at",
    ) == [
        ("T1", 3, "ACME", first_mtime, second_mtime),
        ("T2", None, "ACME", first_mtime, first_mtime),
    ]

    ingest_fill_files(spark, inbox, location)
    store = Store(spark, location)
    assert_same_rows(store.read(LEDGER), first_load_df)
    assert values(store.read(REJECTED_RECORDS), "record_no", "line", "reasons") == [
        (2, bad_line, "price:malformed"),
        (3, "short;line", "record:corrupt"),
    ]
    assert values(store.read(INCOMPLETE_RECORDS), "warning") == [
        ("ALERT: Incomplete trade T2-1 missing price/qty",)
    ]


def test_missing_input_path_raises(spark, tmp_path, location):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest_fill_files(spark, str(tmp_path / "absent"), location)


def test_chunks_before_first_invalid_chunk_are_committed(spark, deliver, location):
    def make_fill_lines(trade_number: str, invalid_sequence: int = 0) -> list[str]:
        quantities = {
            str(n): "" if n == invalid_sequence else "1" for n in range(1, 11)
        }
        return [
            csv_line(trade_number=trade_number, fill_sequence=n, quantity=quantity)
            for n, quantity in quantities.items()
        ]

    deliver("bad.csv", HEADER, *make_fill_lines("B", invalid_sequence=6))
    deliver("empty.csv")
    inbox = deliver("good.csv", HEADER, *make_fill_lines("G"))
    runs_df = ingest_in_chunks(spark, inbox, location, chunk_size=3)
    actual = values(runs_df.drop("file_id", "rows_inserted", "ledger_rows"))
    assert [(Path(path).name, *outcome) for path, *outcome in actual] == [
        ("bad.csv", 10, 6, 1, 3, "FAILED"),
        ("empty.csv", 0, None, 0, 0, "FAILED"),
        ("good.csv", 10, None, 4, 10, "COMPLETE"),
    ]
    stored_keys = values(
        Store(spark, location).read(LEDGER), "trade_number", "fill_sequence"
    )
    assert stored_keys == [("B", n) for n in range(1, 4)] + [
        ("G", n) for n in range(1, 11)
    ]
