"""Connected-component clustering of related breaks and of counterparty aliases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.text import clean_name
from tieout.functions.trades import is_break
from tieout.operators.report import to_bank_entries, is_fill
from tieout.plans.components import with_connected_component
from tieout.plans.joins import lookup_join
from tieout.plans.staging import materialize
from tieout.schemas import MATCH_KEY


def break_cases(report: DataFrame, ledger: DataFrame) -> DataFrame:
    """Assign each break that has a counterparty to a case, adding the case's first member, size and net difference.

    Breaks are linked if they have the same product and counterparty on the same or consecutive days, or if they contain
    fills of the same trade. Consecutive days are collapsed into one node first, so shared trades are the only edges.
    """
    # Each product and counterparty has at most one break per day and direction, so the date range bounds partition size.
    date_window = Window.partitionBy("product", "counterparty").orderBy(
        "trade_date", "direction"
    )
    is_consecutive = (
        F.datediff("trade_date", F.lag("trade_date").over(date_window)) <= 1
    )
    breaks = materialize(
        report.filter(is_break() & F.isnotnull("counterparty"))
        .withColumn(
            "run_start", F.when(is_consecutive, None).otherwise(F.col("trade_date"))
        )
        .withColumn("run_start", F.max("run_start").over(date_window))
        .select(
            *MATCH_KEY,
            "value_diff",
            F.struct("product", "counterparty", "run_start").alias("node"),
        )
    )
    fills = to_bank_entries(ledger).select(
        *MATCH_KEY, F.col("source_id").alias("link"), "fill_sequence"
    )
    trade_links = materialize(
        lookup_join(fills, breaks.drop("value_diff"), MATCH_KEY)
        .select("node", "link")
        .distinct()
    )

    members = materialize(with_connected_component(breaks, trade_links))
    cases = members.groupBy("component").agg(
        F.min(F.struct("trade_date", "product", "counterparty", "direction")).alias(
            "first"
        ),
        F.count("*").alias("case_breaks"),
        F.sum("value_diff").alias("case_net_diff"),
    )
    return lookup_join(members, cases, ["component"]).selectExpr(
        *MATCH_KEY,
        *(f"first.{name} AS case_{name}" for name in MATCH_KEY),
        "case_breaks",
        "case_net_diff",
    )


def cluster_counterparty_aliases(entries: DataFrame) -> DataFrame:
    """Return each counterparty spelling with its row counts, cluster size and proposed canonical name.

    Two spellings are linked if their normalized forms are within edit distance 1. This holds if and only if both match
    *prefix, optional character, suffix* for the same prefix and suffix. Using each name's (prefix, suffix) pairs as
    blocking keys therefore finds all links without pairwise comparison.
    """
    names = materialize(
        entries.filter("counterparty IS NOT NULL")
        .groupBy("counterparty")
        .agg(
            F.count_if(is_fill()).alias("bank_rows"),
            F.count_if(~is_fill()).alias("exchange_rows"),
        )
        .withColumn("cleaned", clean_name("counterparty"))
        .withColumn("node", F.expr("unhex(sha2(cleaned, 256))"))
    )
    blocking_keys = (
        names.selectExpr(
            "node", "cleaned", "explode(sequence(0, length(cleaned))) AS head_length"
        )
        .selectExpr("*", "explode(array(0, 1)) AS skipped")
        .selectExpr(
            "node",
            """unhex(sha2(
                concat(head_length, ':', left(cleaned, head_length), substr(cleaned, head_length + skipped + 1)), 256
            )) AS link""",
        )
    )
    members = materialize(with_connected_component(names, blocking_keys))
    clusters = members.groupBy("component").agg(
        F.expr(
            "min_by(counterparty, struct(-exchange_rows, -bank_rows, counterparty)) AS proposed_name"
        ),
        F.expr("count(*) AS group_size"),
    )
    return lookup_join(members, clusters, ["component"]).select(
        "counterparty", "bank_rows", "exchange_rows", "proposed_name", "group_size"
    )
