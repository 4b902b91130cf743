"""Audit controls: ledger consistency checks, control totals for report completeness, and audit sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.dates import midnight_in_utc, month_start
from tieout.functions.trades import is_break, total
from tieout.rules import BANK, BANK_ZONE, DEFAULT_RULES, EXCHANGE, Rules
from tieout.schemas import FILL_KEY, MATCH_KEY, NOTIONAL_TOTAL_TYPE


def find_ledger_inconsistencies(
    ledger: DataFrame, rules: Rules = DEFAULT_RULES, bank_zone: str = BANK_ZONE
) -> DataFrame:
    """Check derived columns and audit timestamps for consistency, returning one ``finding`` per row and failed check."""
    checks = {
        "completeness": F.expr("NOT is_complete <=> (price IS NOT NULL)"),
        "value_presence": F.expr("(price IS NULL) != (total_value IS NULL)"),
        "value": F.expr("abs(total_value - price * quantity)") > rules.value_tolerance,
        "utc_time": F.col("trade_date_utc")
        != midnight_in_utc(F.col("trade_date_aest"), bank_zone),
        "stamps": F.expr("(created_at <= updated_at) IS NOT TRUE"),
    }
    findings = F.array(*(F.when(failed, name) for name, failed in checks.items()))
    return ledger.select(*FILL_KEY, F.explode(findings).alias("finding")).filter(
        "finding IS NOT NULL"
    )


def compute_control_totals(entries: DataFrame, comparison: DataFrame) -> DataFrame:
    """Compute source totals and the comparison's matched and break totals, per side and month.

    Evaluating the result raises an error if the comparison dropped or duplicated any row, quantity or value.
    """
    join_keys = ["side", "trade_month"]
    month = month_start("trade_date").alias("trade_month")
    source_totals = entries.groupBy("side", month).agg(
        F.count("*").alias("source_rows"),
        total("quantity").alias("source_quantity"),
        total("amount").alias("source_value"),
    )
    unpivot_sql = f"""stack(2,
        '{BANK}', bank_records, bank_quantity, CAST(bank_value AS {NOTIONAL_TOTAL_TYPE}),
        '{EXCHANGE}', exchange_records, exchange_quantity, exchange_value) AS (side, records, quantity, amount)"""
    reported_totals = (
        comparison.select(month, "recon_status", F.expr(unpivot_sql))
        .filter("records != 0 OR quantity != 0 OR amount != 0")
        .groupBy(*join_keys)
        .agg(
            total("records", ~is_break()).alias("matched_rows"),
            total("amount", ~is_break()).alias("matched_value"),
            total("records", is_break()).alias("break_rows"),
            total("amount", is_break()).alias("break_value"),
            total("records").alias("reported_rows"),
            total("quantity").alias("reported_quantity"),
            total("amount").alias("reported_value"),
        )
    )
    metrics = ("rows", "quantity", "value")
    totals_match = F.expr(
        " AND ".join(f"reported_{name} = source_{name}" for name in metrics)
    )
    error_message = F.format_string(
        "The report does not tie out for %s in %s",
        "side",
        F.col("trade_month").cast("string"),
    )
    # Apply the assertion as a filter so that column pruning cannot remove it.
    validated = source_totals.join(reported_totals, join_keys, "full").filter(
        F.assert_true(totals_match, error_message).isNull()
    )
    return validated.drop(*(f"reported_{name}" for name in metrics))


def build_sampling_hash(salt: str) -> Column:
    """Build a reproducible sampling hash: the SHA-256 of the salt and the report row's match key."""
    key_parts = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in MATCH_KEY
    )
    return F.sha2(F.concat_ws("|", F.lit(salt), *key_parts), 256)


def draw_audit_sample(
    report: DataFrame, per_stratum: int = 25, salt: str = "audit"
) -> DataFrame:
    """Draw a stratified sample of the lowest-hash rows per month and status, each with its sampling ``weight``."""
    stratum_keys = ["trade_month", "recon_status"]
    population = report.withColumn("trade_month", month_start("trade_date"))
    sample_rank = F.row_number().over(
        Window.partitionBy(*stratum_keys).orderBy("ticket", *MATCH_KEY)
    )
    # Spark pushes the row_number filter down as a per-task limit, so no single task sorts a whole stratum.
    sample = (
        population.withColumn("ticket", build_sampling_hash(salt))
        .withColumn("draw", sample_rank)
        .filter(F.col("draw") <= per_stratum)
    )
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_rows")
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(per_stratum))
    return sample.join(stratum_sizes, stratum_keys).select(
        *MATCH_KEY,
        "recon_status",
        "value_diff",
        "ticket",
        "stratum_rows",
        weight.alias("weight"),
    )
