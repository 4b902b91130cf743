"""Parse raw feed strings into typed values. Each function takes a column name and returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.schemas import AMOUNT_TYPE, PARSED_AMOUNT_TYPE

# Null placeholders that spreadsheets and export tools write to empty fill fields.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Spark's casts accept padding, exponents and partial dates, so values are validated against these patterns first.
COMMA_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:,[0-9]+)?\z"
DOT_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DAY_FIRST_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def missing_to_null(text: str) -> Column:
    """Replace missing-value tokens with null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return F.expr(f"IF({text} IN ({tokens}), NULL, {text})")


def comma_decimal(text: str) -> Column:
    """Parse ``1,76`` as 1.76, to seven decimal places. Thousands separators are unsupported, so ``1.76`` is invalid."""
    return _read(
        text, COMMA_DECIMAL_PATTERN, PARSED_AMOUNT_TYPE, f"replace({text}, ',', '.')"
    )


def dot_decimal(text: str) -> Column:
    """Parse a decimal such as ``1.76`` as ``AMOUNT_TYPE``."""
    return _read(text, DOT_DECIMAL_PATTERN, AMOUNT_TYPE)


def whole_number(text: str) -> Column:
    """Parse a 32-bit integer, allowing leading zeros (``002`` is 2)."""
    return _read(text, INTEGER_PATTERN, "int")


def day_first_date(text: str) -> Column:
    """Parse a day/month/year date, with or without zero padding."""
    return _read(
        text,
        DAY_FIRST_DATE_PATTERN,
        "date",
        f"regexp_replace({text}, r'{DAY_FIRST_DATE_PATTERN}', '$3-$2-$1')",
    )


def zoneless_time(text: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``."""
    return _read(text, TIMESTAMP_PATTERN, "timestamp_ntz")


def cast_to_amount(numeric_sql: str) -> Column:
    """Cast a number to four decimal places, rounding half away from zero; null on overflow."""
    return F.expr(f"TRY_CAST({numeric_sql} AS {AMOUNT_TYPE})")


def _read(
    text: str, pattern: str, data_type: str, normalized_sql: str | None = None
) -> Column:
    return F.expr(
        f"IF({text} RLIKE r'{pattern}', TRY_CAST({normalized_sql or text} AS {data_type}), NULL)"
    )
