"""Jobs that load the fill and exchange feeds. ``feed`` is a DataFrame from ``tieout.sources.feeds``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.jobs.checks import LoadCounts, stage_checked
from tieout.operators.fills import accepted, validate_fills, rejected
from tieout.operators.ledger import upsert
from tieout.operators.messages import (
    validate_messages,
    get_new_transactions,
    rejected_messages,
)
from tieout.operators.quarantine import RESENT, follow_up
from tieout.operators.resends import build_version_history
from tieout.plans.joins import (
    anti_join,
    lookup_join,
    sifted_join,
    collect_key_stats,
    within_key_bounds,
)
from tieout.plans.staging import materialize
from tieout.schemas import FILL_KEY
from tieout.sources.store import Store
from tieout.sources.tables import (
    FILL_HISTORY,
    FILL_RECEIPTS,
    LEDGER,
    REJECTED_FILLS,
    REJECTED_MESSAGES,
    TRANSACTIONS,
    WORK_LIST,
)

LOAD_RUNS_METADATA_KEY = "fill_load_runs"


def load_fills(feed: DataFrame, location: str, *, strict: bool = False) -> LoadCounts:
    """Upsert valid fills into the store's ledger in arrival order and quarantine invalid ones.

    With ``strict``, any invalid fill fails the entire load instead. Reloading the same feed is idempotent.
    """
    validated, counts = stage_checked(validate_fills(feed), "fills", strict=strict)
    store = Store(feed.sparkSession, location)
    prepare_fills(store, validated)
    store.commit()
    return counts


def load_messages(
    feed: DataFrame, location: str, *, strict: bool = False
) -> LoadCounts:
    """Append valid messages with new IDs to the store's exchange table and quarantine invalid ones.

    With ``strict``, any invalid message fails the entire load instead. Reloading the same feed is idempotent.
    """
    validated, counts = stage_checked(
        validate_messages(feed), "messages", strict=strict
    )
    store = Store(feed.sparkSession, location)
    prepare_messages(store, validated)
    store.commit()
    return counts


def resume_fill_load(
    feed: DataFrame, location: str, *, run_no: int | None = None
) -> LoadCounts:
    """Load fills incrementally: like ``load_fills``, but skip rows processed by earlier runs of this job.

    The ledger and a receipt for each row are committed atomically, so an interrupted run can safely be restarted.
    Unlike a high-water mark on ``arrival_no``, receipts also handle late-arriving rows. Each receipt records
    ``run_no``, which defaults to one more than that of the last run that wrote data.
    """
    store = Store(feed.sparkSession, location)
    validated, counts = stage_checked(
        validate_fills(get_unprocessed_fills(store, feed)), "new fills"
    )
    if counts.read:
        run_no = run_no or store.notes.get(LOAD_RUNS_METADATA_KEY, 0) + 1
        receipts = validated.withColumns(
            {"is_applied": F.isnull("reasons"), "run_no": F.lit(run_no)}
        )
        prepare_fills(store, validated)
        store.commit(
            FILL_RECEIPTS.append(receipts), notes={LOAD_RUNS_METADATA_KEY: run_no}
        )
    return counts


def get_unprocessed_fills(store: Store, feed: DataFrame) -> DataFrame:
    """Return the feed rows that have no receipt. Rows outside the receipts' key range skip the join."""
    if not store.written_in(FILL_RECEIPTS):
        return feed
    key = FILL_RECEIPTS.key
    receipts = store.read(FILL_RECEIPTS).filter(within_key_bounds(feed, key))
    in_range = within_key_bounds(receipts, key).eqNullSafe(True)
    candidates = feed.filter(in_range)
    # Anti-join only the keys, so the other feed columns are shuffled only if many rows arrived late.
    late_keys = anti_join(candidates.select(*key), receipts, key)
    return feed.filter(~in_range).unionByName(
        lookup_join(candidates, late_keys, key, "left_semi")
    )


def ledger_with_receipts(store: Store) -> DataFrame:
    """Return the ledger with each fill's count of feed rows applied by resumable loads, and the latest such run."""
    applied_receipts = store.read(FILL_RECEIPTS).filter("is_applied")
    aggregations = F.count("*").alias("rows_applied"), F.max("run_no").alias("last_run")
    return sifted_join(
        store.read(LEDGER), applied_receipts, FILL_KEY, "left", *aggregations
    ).fillna(0, ["rows_applied"])


def quarantine_invalid_fills(feed: DataFrame, location: str) -> None:
    """Validate a feed and quarantine its invalid fills without loading the valid ones."""
    Store(feed.sparkSession, location).commit(
        REJECTED_FILLS.upsert(rejected(validate_fills(feed)))
    )


def quarantine_invalid_messages(feed: DataFrame, location: str) -> None:
    """Validate a feed and quarantine its invalid messages without loading the valid ones."""
    Store(feed.sparkSession, location).commit(
        REJECTED_MESSAGES.upsert(rejected_messages(validate_messages(feed)))
    )


def follow_up_quarantine(
    fills: DataFrame, messages: DataFrame, location: str
) -> DataFrame:
    """Return the outcome of every rejected row in both feeds, and write the unresolved ones to ``work_list``."""
    store = Store(fills.sparkSession, location)
    validated_feeds = validate_fills(fills), validate_messages(messages)
    outcomes = materialize(
        follow_up(store.read(LEDGER), store.read(TRANSACTIONS), *validated_feeds)
    )
    store.commit(WORK_LIST.replace(outcomes.filter(F.col("outcome") != RESENT)))
    return outcomes


def record_fill_history(feed: DataFrame, location: str) -> None:
    """Write to ``fill_history`` the version history that loading ``feed`` next would produce for the store's fills."""
    valid_fills = materialize(accepted(validate_fills(feed)))
    store = Store(feed.sparkSession, location)
    store.commit(
        FILL_HISTORY.replace(build_version_history(store.read(LEDGER), valid_fills))
    )


def prepare_fills(store: Store, validated: DataFrame) -> DataFrame:
    """Stage validated fills for the store's next commit and return the upserted ledger rows."""
    valid_fills = accepted(validated)
    key_stats = collect_key_stats(valid_fills, LEDGER.key)
    existing = materialize(store.look_up(LEDGER, key_stats, exact=False))
    upserted = upsert(
        existing,
        valid_fills,
        only_touched=True,
        staged=True,
        fill_count=key_stats.row_count,
        mark_new=True,
    )
    return store.prepare(
        LEDGER.upsert(upserted), REJECTED_FILLS.upsert(rejected(validated))
    )[0]


def prepare_messages(
    store: Store, validated: DataFrame, order_by: tuple[str, ...] = ("message_no",)
) -> DataFrame:
    """Stage validated messages for the store's next commit and return the new transactions."""
    valid_messages = accepted(validated)
    key_stats = collect_key_stats(valid_messages, TRANSACTIONS.key)
    existing = store.read(TRANSACTIONS).filter(
        within_key_bounds(key_stats, TRANSACTIONS.key)
    )
    new_transactions = get_new_transactions(
        existing, valid_messages, order_by, staged=True, ids=key_stats
    )
    return store.prepare(
        TRANSACTIONS.append(new_transactions),
        REJECTED_MESSAGES.upsert(rejected_messages(validated)),
    )[0]
