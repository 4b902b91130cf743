"""Field-level validation errors: ``missing``, ``malformed`` or out of ``range``."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "missing"
MALFORMED = "malformed"
OUT_OF_RANGE = "range"


def field_error_sql(
    raw_col: str,
    parsed_col: str,
    *,
    required: bool = True,
    number_format: str | None = None,
) -> str:
    """Return SQL for the error code of a field parsed from ``raw_col`` into ``parsed_col``; null if it is valid.

    A raw value that matches ``number_format`` but fails to parse is out of range. Any other parse failure
    is reported as malformed.
    """
    missing_error_sql = f"'{MISSING}'" if required else "NULL"
    overflow_condition = (
        f"{raw_col} RLIKE r'{number_format}'" if number_format else "false"
    )
    return f"""CASE WHEN {raw_col} IS NULL THEN {missing_error_sql}
        WHEN {parsed_col} IS NULL THEN IF({overflow_condition}, '{OUT_OF_RANGE}', '{MALFORMED}') END"""


def reasons(error_sql_by_field: Mapping[str, str]) -> Column:
    """Concatenate a row's validation errors as ``field:error,field:error``; null if the row is valid."""
    error_exprs = ", ".join(
        f"'{field}:' || {error_sql}" for field, error_sql in error_sql_by_field.items()
    )
    return F.expr(f"nullif(concat_ws(',', {error_exprs}), '')")
