"""Tests that every query with an exact SQL equivalent matches its DuckDB reference query."""

import importlib
import pkgutil
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

import tieout.queries
from tests import sizing
from tests.comparing import assert_same_rows, run_reference_query
from tieout.queries.expected import list_queries_with_sql

# Queries that use a different code path for hot keys or lookup tables too large to broadcast.
SIZE_AWARE_QUERIES = [
    "recon_report",
    "report_view",
    "critical_alerts",
    "load_and_reconcile_job",
    "quarantine_followup_job",
    "source_refs",
    "strict_chunk_ingest_job",
    "batch_load_stats",
    "fill_version_history",
    "ignored_corrections",
    "alert_digest_job",
    "break_drilldown",
    "counterparty_scorecard",
    "multi_pass_matching",
    "quantity_allocation",
    "double_booking_suspects",
    "off_market_fills",
    "break_cases",
    "counterparty_alias_groups",
    "stream_incomplete_watch",
]

# Queries that produce output for empty input or branch on intermediate results.
EMPTY_INPUT_QUERIES = [
    "reconcile_job",
    "summary_rows",
    "summary_subtotals",
    "tolerance_sweep",
    "threshold_sweep",
    "alert_digest_job",
    "strict_chunk_ingest_job",
    "database_reconcile_job",
    "database_load_job",
    "break_file_export",
    "break_cases",
    "stream_alert_changes",
]


def query(name: str) -> Callable:
    module_infos = pkgutil.iter_modules(tieout.queries.__path__, "tieout.queries.")
    modules = (importlib.import_module(info.name) for info in module_infos)
    return next(getattr(module, name) for module in modules if hasattr(module, name))


def run_selected_queries(
    request: pytest.FixtureRequest, spark, folder: str
) -> dict[str, Future]:
    """Run the queries of all selected tests that use the requesting fixture.

    The queries run in a thread pool because they spend most of their time waiting on small datasets.
    """
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query_fn: query_fn(spark, folder).toArrow(), query(name)
            )
            for name in names
        }


@pytest.fixture(scope="module")
def results(request, spark, mixed_data):
    return run_selected_queries(request, spark, mixed_data)


@pytest.fixture(scope="module")
def results_as_if_huge(request, spark, mixed_data):
    with sizing.as_if_huge(spark):
        return run_selected_queries(request, spark, mixed_data)


@pytest.fixture(scope="module")
def results_on_nothing(request, spark, empty_data):
    return run_selected_queries(request, spark, empty_data)


@pytest.mark.parametrize("name", list_queries_with_sql())
def test_query_matches_reference_sql(results, mixed_data, name):
    expected = run_reference_query(name, mixed_data)
    assert expected.num_rows
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", SIZE_AWARE_QUERIES)
def test_query_matches_reference_sql_with_skew_handling(
    results_as_if_huge, mixed_data, name
):
    assert_same_rows(
        results_as_if_huge[name].result(), run_reference_query(name, mixed_data)
    )
