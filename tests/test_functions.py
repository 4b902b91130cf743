"""Test column expressions against hand-computed expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import values
from tieout import Rules
from tieout.functions import dates, parsing
from tieout.rules import BANK_ZONE


@pytest.fixture
def check(spark):
    """Provide a function that asserts an expression maps each value of column ``text`` to its expected result."""

    def check_cases(expression: Column, cases: dict) -> None:
        df = make_df(spark, ({"text": case} for case in cases), {"text": "string"})
        assert dict(values(df.select("text", expression.alias("result")))) == cases

    return check_cases


def test_missing_to_null_requires_exact_match(check):
    check(
        parsing.missing_to_null("text"),
        {"": None, "N/A": None, "nan": None, " ": " ", "NAN": "NAN", "0": "0"},
    )


def test_comma_decimal(check):
    valid = {
        "1,76": "1.76",
        "-3": "-3",
        "+007,5": "7.5",
        "0,00000005": "0.0000001",
        "-0,00000005": "-0.0000001",
    }
    invalid = ["1.76", "1 000", "1,", ",5", "1e3", "1\n", "١", "1" + "0" * 11, None]
    check(
        parsing.comma_decimal("text"),
        {t: Decimal(n) for t, n in valid.items()} | dict.fromkeys(invalid),
    )


def test_dot_decimal_is_rounded_once(check):
    check(
        parsing.dot_decimal("text"),
        {
            "1.00004996": Decimal(1),
            "-1.00005": Decimal("-1.0001"),
            "1,5": None,
            "99999999999.99995": None,
        },
    )


def test_whole_number(check):
    valid = {"002": 2, "-2147483648": -(2**31)}
    check(
        parsing.whole_number("text"), valid | dict.fromkeys(["2147483648", "1.0", " 1"])
    )


def test_day_first_date(check):
    valid = {
        "4/1/2025": date(2025, 1, 4),
        "29/02/2024": date(2024, 2, 29),
        "1/1/0001": date.min,
    }
    invalid = ["29/02/2025", "01/14/2025", "1/1/25", "2025-01-04"]
    check(parsing.day_first_date("text"), valid | dict.fromkeys(invalid))


def test_zoneless_time_ignores_session_time_zone(check):
    valid = {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)}
    check(
        parsing.zoneless_time("text"),
        valid | dict.fromkeys(["2025-03-09", "2025-03-09 23:59:60"]),
    )


def test_sydney_midnight_follows_daylight_saving(check):
    check(
        dates.midnight_in_utc(F.col("text").cast("date"), BANK_ZONE),
        {
            "2025-01-14": datetime(2025, 1, 13, 13),
            "2025-04-06": datetime(2025, 4, 5, 13),
            "2025-04-07": datetime(2025, 4, 6, 14),
            "2025-10-05": datetime(2025, 10, 4, 14),
            "2025-10-06": datetime(2025, 10, 5, 13),
        },
    )


def test_seconds_are_rounded_down(check):
    check(
        dates.whole_seconds_between(
            F.expr("TIMESTAMP_NTZ '2025-03-09 01:00:00'"),
            F.col("text").cast("timestamp_ntz"),
        ),
        {"2025-03-09 04:00:00.9": 3 * 3600, "2025-03-09 00:59:59.9": -1, None: None},
    )


def test_rules_store_amounts_as_exact_decimals():
    assert Rules(value_tolerance=0.01, alert_threshold="100.0") == Rules()
    assert repr(Rules(alert_threshold=100.0)) == repr(Rules())


@pytest.mark.parametrize(
    "setting",
    [{"alert_threshold": -1}, {"value_tolerance": "nan"}, {"exchange_zone": "U'TC"}],
)
def test_rules_reject_invalid_settings(setting):
    with pytest.raises(ValueError):
        Rules(**setting)
