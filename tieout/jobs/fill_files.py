"""Jobs that load the bank's CSV files into the ledger."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.jobs.checks import LoadCounts, count_checked
from tieout.operators.chunks import (
    CHUNK_SIZE,
    FAILED,
    RECORD_ORDER,
    committed_records,
    file_outcomes,
    file_runs,
)
from tieout.operators.fills import (
    accepted,
    check_records,
    get_incomplete_fills,
    rejected,
)
from tieout.operators.ledger import upsert
from tieout.plans.staging import materialize, measure
from tieout.sources.fill_files import read_fill_files
from tieout.sources.store import Store, Write
from tieout.sources.tables import (
    FILE_RUNS,
    INCOMPLETE_RECORDS,
    LEDGER,
    REJECTED_RECORDS,
)

log = logging.getLogger(__name__)


def ingest_fill_files(
    spark: SparkSession, input_path: str, location: str, *, strict: bool = False
) -> LoadCounts:
    """Upsert valid records from the files at ``input_path`` into the ledger of the store at ``location``.

    The same commit writes invalid records to ``rejected_records`` and lists incomplete ones in ``incomplete_records``.
    With ``strict``, any invalid record fails the entire load instead. Fails if the input path does not exist.
    Reloading the same files is idempotent.
    """
    validated = read_fill_files(spark, input_path).records(check_records)
    counts = count_checked(validated, "records", strict=strict)
    store = Store(spark, location)
    store.commit(*build_file_load_writes(store, validated, accepted(validated)))
    return counts


def ingest_in_chunks(
    spark: SparkSession, input_path: str, location: str, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Load each file in chunks of ``chunk_size`` records, stopping at its first chunk with an invalid record.

    Earlier chunks of a failed file are kept, and later files are still loaded. Whether a chunk commits depends only
    on its own file, so files are processed in parallel with the same result as a sequential run. Returns the stored
    ``file_runs`` table, with one row per file and a ``status`` column that identifies failed runs.
    """
    files = read_fill_files(spark, input_path)
    validated = files.records(check_records)
    outcomes = measure(file_outcomes(validated, chunk_size))
    committed = committed_records(validated, outcomes.rows)
    # If there are too many files to broadcast, materialize so that each consumer does not repeat the shuffle.
    if not outcomes.fits_in(1):
        committed = materialize(committed)

    store = Store(spark, location)
    runs = file_runs(files.listing(), outcomes.rows, committed, store.read(LEDGER))
    store.commit(
        *build_file_load_writes(store, validated, committed), FILE_RUNS.replace(runs)
    )
    stored_runs = store.read(FILE_RUNS)
    if failed_count := stored_runs.filter(F.col("status") == FAILED).count():
        log.warning(
            "%d files failed; see %s and %s",
            failed_count,
            FILE_RUNS.name,
            REJECTED_RECORDS.name,
        )
    return stored_runs


def build_file_load_writes(
    store: Store, validated: DataFrame, updates: DataFrame
) -> list[Write]:
    """Build the writes that upsert ``updates`` and record the rejected and incomplete rows of ``validated``."""
    existing = store.look_up(LEDGER, updates, exact=False)
    return [
        LEDGER.upsert(
            upsert(existing, updates, RECORD_ORDER, only_touched=True, mark_new=True)
        ),
        REJECTED_RECORDS.upsert(rejected(validated)),
        INCOMPLETE_RECORDS.upsert(get_incomplete_fills(validated)),
    ]
