"""Load the feeds and refresh the stored report incrementally, recomputing only the affected match keys."""

from pyspark.sql import DataFrame

from tieout.jobs.checks import stage_checked
from tieout.jobs.feeds import prepare_fills, prepare_messages
from tieout.operators.fills import validate_fills
from tieout.operators.messages import validate_messages
from tieout.operators.report import build_entries, build_report_from_entries
from tieout.operators.timeline import report_changes
from tieout.plans.groups import Groups
from tieout.plans.joins import prefilter_by_groups
from tieout.plans.staging import run_concurrently
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import REPORT_KEY
from tieout.sources.store import Store
from tieout.sources.tables import (
    LEDGER,
    REPORT,
    REPORT_CHANGES,
    TRANSACTIONS,
    build_report_rules_metadata,
    is_current,
)


def refresh_report(
    fills: DataFrame, messages: DataFrame, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load both feeds and upsert the affected rows into the stored report in a single commit.

    Returns the stored ``report_changes`` table: the rows whose values or status changed, and the resulting alert
    changes. The refreshed report is identical to a full rebuild. If the stored report is missing or stale,
    it is fully rebuilt first.
    """
    spark = fills.sparkSession
    store = Store(spark, location)
    if not is_current(store, REPORT, rules):
        full_report = build_report_from_entries(
            build_entries(store.read(LEDGER), store.read(TRANSACTIONS), rules), rules
        )
        store.commit(
            REPORT.replace(full_report),
            notes=build_report_rules_metadata(REPORT, rules),
        )

    upserted_fills, new_transactions = run_concurrently(
        spark,
        lambda: prepare_fills(store, stage_checked(validate_fills(fills), "fills")[0]),
        lambda: prepare_messages(
            store, stage_checked(validate_messages(messages), "messages")[0]
        ),
    )
    # A load never changes a fill's match key, so the written rows cover every affected key.
    changed_entries = build_entries(upserted_fills, new_transactions, rules)
    affected_keys = changed_entries.select(*REPORT_KEY).distinct()
    entries = build_entries(
        store.read_prepared(LEDGER), store.read_prepared(TRANSACTIONS), rules
    )
    # A union of old and new rows is enough to detect skewed keys, so there is no need to merge them first.
    groups = Groups.of(
        build_entries(store.read(LEDGER), store.read(TRANSACTIONS), rules).union(
            changed_entries
        ),
        REPORT_KEY,
    )
    # The stored report is current, so any unaffected key that passes the prefilter is recomputed to the same result.
    recomputed = build_report_from_entries(
        prefilter_by_groups(entries, affected_keys, REPORT_KEY), rules, groups
    )

    [new_rows] = store.prepare(REPORT.upsert(recomputed))
    store.commit(
        REPORT_CHANGES.replace(
            report_changes(store.look_up(REPORT, new_rows), new_rows, rules)
        )
    )
    return store.read(REPORT_CHANGES)
