"""Parse the ten string fields of incoming fills into typed rows, compute their value and validate them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.dates import midnight_in_utc
from tieout.functions.faults import OUT_OF_RANGE, field_error_sql, reasons
from tieout.functions.parsing import (
    COMMA_DECIMAL_PATTERN,
    comma_decimal,
    day_first_date,
    missing_to_null,
    cast_to_amount,
    whole_number,
)
from tieout.functions.trades import fill_ref, fill_value
from tieout.plans.staging import filter_without_pushdown
from tieout.rules import BANK_ZONE
from tieout.schemas import FILL_FIELDS

REQUIRED_FIELDS = (
    "trade_date_aest",
    "trade_number",
    "fill_sequence",
    "product",
    "direction",
    "quantity",
)
NUMBER_FIELDS = ("quantity", "price", "fee")
FIELD_PARSERS = {
    "trade_date_aest": day_first_date,
    "fill_sequence": whole_number,
    **dict.fromkeys(NUMBER_FIELDS, comma_decimal),
}

CORRUPT_RECORD = "record:corrupt"
INCOMPLETE_WARNING = "ALERT: Incomplete trade %s missing price/qty"


def cast_fill_fields(raw: DataFrame) -> DataFrame:
    """Cast each fill field independently, numbers to seven decimal places. Values that cannot be stored become null."""
    in_range_numbers = {
        name: F.when(cast_to_amount(name).isNotNull(), F.col(name))
        for name in NUMBER_FIELDS
    }
    return _parse_fields(raw).withColumns(in_range_numbers).select(*raw.columns)


def validate_fills(raw: DataFrame, bank_zone: str = BANK_ZONE) -> DataFrame:
    """Cast the fill fields to their ledger types and record any validation errors.

    Preserves all rows and all other columns. Adds ``trade_date_utc``, ``is_complete``, ``total_value``,
    ``missing_price``, ``missing_quantity`` and ``reasons``, which is null for a valid fill. An invalid fill also
    keeps its raw values in the struct ``sent``.
    """
    # Compute total_value from the parsed numbers, before they are reduced to the four stored decimal places.
    amounts = {name: cast_to_amount(name) for name in NUMBER_FIELDS} | {
        "total_value": fill_value()
    }
    has_price_and_quantity = "price IS NOT NULL AND quantity IS NOT NULL"
    field_errors = {
        name: field_fault_sql(name, _text(name), name, required=name in REQUIRED_FIELDS)
        for name in FILL_FIELDS
        if name in REQUIRED_FIELDS + NUMBER_FIELDS
    }
    field_errors["total_value"] = (
        f"IF({has_price_and_quantity} AND total_value IS NULL, '{OUT_OF_RANGE}', NULL)"
    )
    derived_columns = {
        "trade_date_utc": midnight_in_utc(F.col("trade_date_aest"), bank_zone),
        "is_complete": F.expr(
            f"{_text('price')} IS NOT NULL AND {_text('quantity')} IS NOT NULL"
        ),
        "total_value": F.expr(f"IF({has_price_and_quantity}, total_value, NULL)"),
        "missing_price": F.isnull(_text("price")),
        "missing_quantity": F.isnull(_text("quantity")),
        "reasons": reasons(field_errors),
    }
    return (
        _parse_fields(raw.withColumn("sent", F.struct(*FILL_FIELDS)))
        .withColumns(amounts)
        .withColumns(derived_columns)
        .withColumn("sent", F.expr("IF(reasons IS NULL, NULL, sent)"))
        .drop(*map(_text, FILL_FIELDS))
    )


def check_records(records: DataFrame, bank_zone: str = BANK_ZONE) -> DataFrame:
    """Apply ``validate_fills`` to file records. An invalid record keeps its raw ``line`` instead of ``sent``.

    The fields of a corrupt record are unknown, so it has a single rejection reason and ``is_complete`` is null.
    """
    overrides = {
        "reasons": F.expr(f"IF(is_corrupt, '{CORRUPT_RECORD}', reasons)"),
        "is_complete": F.expr("IF(is_corrupt, NULL, is_complete)"),
        "line": F.expr("IF(reasons IS NULL, NULL, line)"),
    }
    return validate_fills(records, bank_zone).withColumns(overrides).drop("sent")


def field_fault_sql(
    field: str, raw_col: str, parsed_col: str, *, required: bool
) -> str:
    """Build the SQL expression for a fill field's validation error from its raw and parsed columns."""
    return field_error_sql(
        raw_col,
        parsed_col,
        required=required,
        number_format=COMMA_DECIMAL_PATTERN if field in NUMBER_FIELDS else None,
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the fills, records or messages that passed validation."""
    return filter_without_pushdown(validated, F.isnull("reasons"))


def rejected(validated: DataFrame) -> DataFrame:
    """Return the fills, records or messages that failed validation, restoring raw values from ``sent`` if present."""
    invalid_rows = filter_without_pushdown(validated, F.isnotnull("reasons"))
    if "sent" not in invalid_rows.columns:
        return invalid_rows
    return (
        invalid_rows.drop(*invalid_rows.schema["sent"].dataType.names)
        .select("*", "sent.*")
        .drop("sent")
    )


def get_incomplete_fills(validated: DataFrame) -> DataFrame:
    """Return the fills missing a price or quantity, valid or not, each with a ``fill_ref`` and a ``warning``."""
    return (
        validated.filter("NOT is_complete")
        .withColumn("fill_ref", fill_ref())
        .withColumn(
            "warning",
            F.when(
                F.isnotnull("fill_ref"), F.format_string(INCOMPLETE_WARNING, "fill_ref")
            ),
        )
    )


def _text(field: str) -> str:
    return f"_{field}_text"


def _parse_fields(raw: DataFrame) -> DataFrame:
    """Parse each field in place, keeping its raw text in a helper column that is null for missing values."""
    with_raw_text = raw.withColumns(
        {_text(name): missing_to_null(name) for name in FILL_FIELDS}
    )
    return with_raw_text.withColumns(
        {name: FIELD_PARSERS.get(name, F.col)(_text(name)) for name in FILL_FIELDS}
    )
