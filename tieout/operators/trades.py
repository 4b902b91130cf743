"""Trade summaries, duplicate booking detection and fee summaries for the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.dates import month_start
from tieout.functions.trades import total
from tieout.operators.report import to_bank_entries
from tieout.plans.joins import lookup_join
from tieout.plans.staging import materialize
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import AMOUNT_TOTAL_TYPE, MATCH_KEY, REPORT_KEY


def summarize_trades(ledger: DataFrame) -> DataFrame:
    """Return each trade's totals, average price, counterparty count and fill sequence gaps."""
    priced_quantity = "sum(IF(price IS NULL, NULL, abs(quantity)))"
    metrics = {
        "fills": "count(*)",
        "unpriced_fills": "count_if(price IS NULL)",
        "first_date": "min(trade_date_aest)",
        "last_date": "max(trade_date_aest)",
        "counterparties": "count(DISTINCT counterparty)",
        "quantity": "sum(quantity)",
        "total_value": "sum(total_value)",
        "fees": "sum(fee)",
        "average_price": f"try_divide(DOUBLE(sum(price * abs(quantity))), DOUBLE({priced_quantity}))",
        "missing_fills": "greatest(max(fill_sequence), 0) - count_if(fill_sequence >= 1)",
    }
    trades = ledger.groupBy("trade_number").agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
    )
    return trades.join(
        _find_first_unused_sequence(ledger), "trade_number", "left"
    ).selectExpr(
        "trade_number",
        *metrics,
        "IF(missing_fills > 0, INT(first_unused), NULL) AS first_missing",
    )


def find_duplicate_bookings(
    ledger: DataFrame, comparison: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find trades whose fills duplicate a lower-numbered trade's, and flag whether the report shows a bank surplus.

    A trade's fingerprint is the sum of its fills' SHA-256 digests, each truncated to 180 bits. Sums support partial
    aggregation, so no task needs all of a trade's fills, and grouping by fingerprint avoids pairwise comparison.
    """
    surpluses = comparison.filter(F.col("quantity_diff") > rules.quantity_tolerance)
    surplus_keys = surpluses.selectExpr(*REPORT_KEY, "true AS in_surplus")
    fills = lookup_join(to_bank_entries(ledger), surplus_keys, REPORT_KEY, "left")
    digest = F.sha2(
        F.to_json(F.struct("fill_sequence", *MATCH_KEY, "quantity", "price")), 256
    )
    digest_sums = (
        f"sum(CAST(conv(substr(digest, {start}, 15), 16, 10) AS DECIMAL(19,0)))"
        for start in (1, 16, 31)
    )
    trades = materialize(
        fills.withColumn("digest", digest)
        .groupBy(F.col("source_id").alias("trade_number"))
        .agg(
            F.expr(f"struct({', '.join(digest_sums)}) AS fingerprint"),
            F.count("*").alias("fills"),
            total("amount").cast(AMOUNT_TOTAL_TYPE).alias("total_value"),
            F.expr("count(in_surplus) > 0 AS bank_surplus"),
        )
    )
    fingerprint_groups = trades.groupBy("fingerprint").agg(
        F.min("trade_number").alias("original_trade"), F.count("*").alias("copies")
    )
    return (
        lookup_join(trades, fingerprint_groups.filter("copies > 1"), ["fingerprint"])
        .filter("trade_number != original_trade")
        .select(
            "trade_number",
            "original_trade",
            "copies",
            "fills",
            "total_value",
            "bank_surplus",
        )
    )


def summarize_fees(ledger: DataFrame) -> DataFrame:
    """Return charges, rebates and the fee per unit by month, market and counterparty."""
    fee = F.col("fee")
    return (
        ledger.groupBy(
            month_start("trade_date_aest").alias("trade_month"),
            "market",
            "counterparty",
        )
        .agg(
            F.count("*").alias("fills"),
            F.count_if(fee.isNull()).alias("fills_without_fee"),
            total(fee, fee > 0).alias("charges"),
            total(fee, fee < 0).alias("rebates"),
            total(fee).alias("net_fee"),
            total(F.abs("quantity"), fee.isNotNull()).alias("billed_quantity"),
        )
        .withColumn(
            "fee_per_unit",
            F.expr("try_divide(DOUBLE(net_fee), DOUBLE(billed_quantity))"),
        )
    )


def _find_first_unused_sequence(ledger: DataFrame) -> DataFrame:
    """Find each trade's smallest unused positive fill sequence number, using 32-bit bitmaps to avoid a sort."""
    # When a word's last bit is set, the first unused number may be in the next word, so emit an empty bitmap for it.
    bitmasks = (
        ledger.filter("fill_sequence >= 1")
        .selectExpr(
            "trade_number",
            "(fill_sequence - 1) DIV 32 AS word",
            "(fill_sequence - 1) & 31 AS bit",
        )
        .selectExpr("*", "explode(IF(bit = 31, array(0, 1), array(0))) AS ahead")
        .selectExpr(
            "trade_number",
            "word + ahead AS word",
            "IF(ahead = 0, shiftleft(1L, bit), 0L) AS bits",
        )
    )
    bitmaps = bitmasks.groupBy("trade_number", "word").agg(
        F.expr("bit_or(bits) AS bits")
    )
    first_unused_sql = "IF(leading_used < 32, word * 32 + leading_used + 1, NULL)"
    return (
        bitmaps.withColumn("leading_used", F.expr("bit_count(bits ^ (bits + 1)) - 1"))
        .groupBy("trade_number")
        .agg(F.expr(f"IF(min(word) > 0, 1, min({first_unused_sql})) AS first_unused"))
    )
