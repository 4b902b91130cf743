"""Queries that ingest fills and exchange messages into the ledger and exchange tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout import schemas
from tieout.jobs import feeds
from tieout.jobs.database import load_into_database
from tieout.jobs.fill_files import ingest_fill_files, ingest_in_chunks
from tieout.operators.feed_monitors import count_validation_errors
from tieout.operators.fills import (
    accepted,
    validate_fills,
    get_incomplete_fills,
    cast_fill_fields,
)
from tieout.operators.ledger import with_audit_timestamps, upsert
from tieout.operators.messages import validate_messages, insert_if_absent
from tieout.plans.staging import materialize, new_scratch_path
from tieout.rules import BANK, EXCHANGE
from tieout.sources.archive import restore_fill_files
from tieout.sources.database import get_session_database
from tieout.sources.dataset import Dataset
from tieout.sources.fill_files import read_fill_files
from tieout.sources.store import Store
from tieout.sources.tables import (
    LEDGER,
    REJECTED_FILLS,
    REJECTED_MESSAGES,
    TRANSACTIONS,
)

# Cutoff at which the first run stops when simulating a restart.
RESTART_AT = "2025-06-01 00:00:00"


def restore_archived_files(dataset: Dataset) -> str:
    """Restore the dataset's archived fill files to a scratch folder and return its path."""
    restore_dir = new_scratch_path(dataset.spark, "deliveries")
    restore_fill_files(dataset.file_archive, restore_dir)
    return restore_dir


def fill_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bank's CSV files into typed records, numbered per file, with columns mapped by header name."""
    records = read_fill_files(
        spark, restore_archived_files(Dataset(spark, data_dir))
    ).records()
    return cast_fill_fields(
        records.select("file_id", "record_no", "is_corrupt", *schemas.FILL_FIELDS)
    )


def fill_file_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bank's files and return the updated ledger."""
    dataset = Dataset(spark, data_dir)
    location = dataset.new_store(LEDGER)
    ingest_fill_files(spark, restore_archived_files(dataset), location)
    return Store(spark, location).read(LEDGER)


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bank's files into an empty ledger and return the counts of input records and stored fills."""
    dataset = Dataset(spark, data_dir)
    location = dataset.new_store()
    counts = ingest_fill_files(spark, restore_archived_files(dataset), location)
    count_cols = (
        F.lit(count).cast("bigint").alias(f"records_{name}")
        for name, count in counts._asdict().items()
    )
    return (
        Store(spark, location)
        .read(LEDGER)
        .select(*count_cols, F.count("*").alias("ledger_rows"))
    )


def strict_chunk_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each file in 1,000-record chunks, stopping at its first invalid chunk, and report what was committed."""
    dataset = Dataset(spark, data_dir)
    return ingest_in_chunks(
        spark, restore_archived_files(dataset), dataset.new_store(LEDGER)
    ).drop("file_path")


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fill feed and return the updated ledger."""
    dataset = Dataset(spark, data_dir)
    location = dataset.new_store(LEDGER)
    feeds.load_fills(dataset.fill_feed, location)
    return Store(spark, location).read(LEDGER)


def ledger_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger row count and value visible to a reader after a load writes its rows, and after it commits."""
    dataset = Dataset(spark, data_dir)
    writer = Store(spark, dataset.new_store(LEDGER))

    def read_ledger_totals(phase: str) -> DataFrame:
        ledger = Store(spark, writer.location).read(LEDGER)
        return ledger.selectExpr(
            f"'{phase}' AS moment",
            "count(*) AS ledger_rows",
            "sum(total_value) AS total_value",
        )

    feeds.prepare_fills(writer, materialize(validate_fills(dataset.fill_feed)))
    pre_commit_totals = read_ledger_totals("written")
    writer.commit()
    return pre_commit_totals.union(read_ledger_totals("committed"))


def audit_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fill's created and updated timestamps after upserting the fill feed."""
    dataset = Dataset(spark, data_dir)
    merged = upsert(dataset.ledger, accepted(validate_fills(dataset.fill_feed)))
    return merged.select(*schemas.FILL_KEY, "created_at", "updated_at")


def ingest_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted and resumed load, and return the ledger with what each run applied to each fill."""
    dataset = Dataset(spark, data_dir)
    location = dataset.new_store(LEDGER)
    feeds.resume_fill_load(
        dataset.fill_feed.filter(f"received_at < TIMESTAMP_NTZ '{RESTART_AT}'"),
        location,
        run_no=1,
    )
    feeds.resume_fill_load(dataset.fill_feed, location, run_no=2)
    return feeds.ledger_with_receipts(Store(spark, location))


def incomplete_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a warning for every incoming fill with a missing price or quantity."""
    warnings = get_incomplete_fills(validate_fills(Dataset(spark, data_dir).fill_feed))
    return warnings.select(
        "arrival_no", "fill_ref", "missing_price", "missing_quantity", "warning"
    )


def rejected_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine incoming fills that fail validation and return them with all rejection reasons."""
    dataset = Dataset(spark, data_dir)
    location = dataset.new_store()
    feeds.quarantine_invalid_fills(dataset.fill_feed, location)
    return (
        Store(spark, location)
        .read(REJECTED_FILLS)
        .select("arrival_no", "batch_id", *schemas.FILL_KEY, "reasons")
    )


def exchange_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct valid exchange messages in the exchange table's schema, without checking for existing IDs."""
    messages = accepted(validate_messages(Dataset(spark, data_dir).message_feed))
    return (
        with_audit_timestamps(messages)
        .select("message_no", *schemas.TRANSACTION_SCHEMA)
        .distinct()
    )


def exchange_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the exchange table with the feed's new IDs inserted, without persisting it."""
    dataset = Dataset(spark, data_dir)
    return insert_if_absent(
        dataset.transactions, accepted(validate_messages(dataset.message_feed))
    )


def exchange_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the feed's messages with new IDs and return the updated exchange table."""
    dataset = Dataset(spark, data_dir)
    location = dataset.new_store(TRANSACTIONS)
    feeds.load_messages(dataset.message_feed, location)
    return Store(spark, location).read(TRANSACTIONS)


def rejected_exchange_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine exchange messages that fail validation and return them with all rejection reasons."""
    dataset = Dataset(spark, data_dir)
    location = dataset.new_store()
    feeds.quarantine_invalid_messages(dataset.message_feed, location)
    return (
        Store(spark, location)
        .read(REJECTED_MESSAGES)
        .select("message_no", "unique_id", "deliveries", "reasons")
    )


def quarantine_followup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every rejected row in both feeds, and write those with no valid resend to a worklist."""
    dataset = Dataset(spark, data_dir)
    outcomes = feeds.follow_up_quarantine(
        dataset.fill_feed, dataset.message_feed, dataset.new_store(LEDGER, TRANSACTIONS)
    )
    return outcomes.drop("raw_fields", "reasons")


def database_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files and messages into keyed copies of both sides in the session's database, and return their union."""
    dataset = Dataset(spark, data_dir)
    database = get_session_database(spark)
    with (
        database.keyed_copy(dataset.ledger, LEDGER) as ledger,
        database.keyed_copy(dataset.transactions, TRANSACTIONS) as exchange,
    ):
        inputs = {
            "files_path": restore_archived_files(dataset),
            "messages_path": dataset.path("exchange_feed"),
        }
        load_into_database(
            spark,
            database,
            dataset.new_store(),
            **inputs,
            ledger_table=ledger,
            exchange_table=exchange,
        )
        fills = database.read(spark, LEDGER, ledger).withColumnRenamed(
            "trade_number", "source_id"
        )
        column_mapping = {"unique_id": "source_id", "trade_price": "price"}
        transactions = database.read(spark, TRANSACTIONS, exchange).withColumnsRenamed(
            column_mapping
        )
        combined = fills.withColumn("side", F.lit(BANK)).unionByName(
            transactions.withColumn("side", F.lit(EXCHANGE)), True
        )
        leading_cols = [
            "side",
            "source_id",
            "fill_sequence",
            "product",
            "market",
            "trade_type",
        ]
        return materialize(
            combined.select(*leading_cols, *combined.drop(*leading_cols).columns)
        )


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors by feed, field and rule."""
    dataset = Dataset(spark, data_dir)
    return count_validation_errors(
        validate_fills(dataset.fill_feed), validate_messages(dataset.message_feed)
    )
