"""Derived columns for fills, transactions and report rows."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.parsing import cast_to_amount
from tieout.rules import MATCHED, MISSING_IN_BANK, MISSING_IN_EXCHANGE


def fill_ref(
    trade_number: Column | str = "trade_number",
    fill_sequence: Column | str = "fill_sequence",
) -> Column:
    """Build a fill reference such as ``T001-2``; null if either component is null."""
    return F.concat(trade_number, F.lit("-"), fill_sequence)


def fill_value(price: str = "price", quantity: str = "quantity") -> Column:
    """Compute a fill's ledger value as price times quantity, ignoring fee and direction."""
    return cast_to_amount(f"{price} * {quantity}")


def has_status(*statuses: str) -> Column:
    """Return whether a report row has one of the given statuses."""
    return F.col("recon_status").isin(*statuses)


def is_break() -> Column:
    """Return whether a report row has any status other than matched."""
    return F.col("recon_status") != MATCHED


def is_missing() -> Column:
    """Return whether a report row is missing its bank or exchange side."""
    return has_status(MISSING_IN_BANK, MISSING_IN_EXCHANGE)


def is_mismatch() -> Column:
    """Return whether both sides of a report row are present but do not match."""
    return ~has_status(MATCHED, MISSING_IN_BANK, MISSING_IN_EXCHANGE)


def gap() -> Column:
    """Return the absolute difference in value between the two sides of a report row."""
    return F.abs("value_diff")


def is_critical(threshold: Decimal | Column) -> Column:
    """Return whether a report row triggers an alert: a side is missing or ``gap()`` is at least ``threshold``."""
    return is_missing() | (gap() >= threshold)


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum ``amount``, optionally only over rows matching ``condition``. Returns 0 if there are no values to sum."""
    filtered_amount = (
        amount
        if condition is None
        else F.when(condition, F.col(amount) if isinstance(amount, str) else amount)
    )
    return F.coalesce(F.sum(filtered_amount), F.lit(0))
