"""Expose the tables and the report as SQL views."""

from pyspark.sql import SparkSession

from tieout.filesystem import FileSystem
from tieout.operators.report import report_sql
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sources.store import Store, post_commit_hooks
from tieout.sources.tables import LEDGER, TRANSACTIONS

REPORT_VIEW = "recon_report"


def parquet_table(path: str) -> str:
    """Return the SQL table identifier for the Parquet data at ``path``."""
    return f"parquet.`{path.replace('`', '``')}`"


def publish_report(
    spark: SparkSession,
    ledger_table: str = LEDGER.name,
    transactions_table: str = TRANSACTIONS.name,
    rules: Rules = DEFAULT_RULES,
    *,
    name: str = REPORT_VIEW,
    temporary: bool = True,
) -> None:
    """Register the report over the two tables as a temporary or catalog view called ``name``.

    Spark stores the view as SQL text and resolves both table names on every query, so the view always reflects
    their current contents.
    """
    view_type = "TEMPORARY VIEW" if temporary else "VIEW"
    spark.sql(
        f"CREATE OR REPLACE {view_type} {name} AS {report_sql(ledger_table, transactions_table, rules)}"
    )


def publish_store(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Register temporary views for a store's ledger and transactions, under their table names, and for the report.

    The table views are refreshed whenever a job or stream in this application commits to the store. Call this
    again to pick up commits from another application.
    """
    store_path = FileSystem(spark, location).absolute(location)

    def refresh_table_views(committed_path: str) -> None:
        if committed_path == store_path:
            store = Store(spark, store_path)
            for table in (LEDGER, TRANSACTIONS):
                store.read(table).createOrReplaceTempView(table.name)

    refresh_table_views(store_path)
    post_commit_hooks[spark] = refresh_table_views
    publish_report(spark, rules=rules)
