"""Settings that determine which trades match and which breaks raise an alert."""

import re
from dataclasses import dataclass
from decimal import Decimal

BANK_ZONE = "Australia/Sydney"

BANK = "BANK"
EXCHANGE = "EXCHANGE"

# Report row statuses. A row with any status other than MATCHED is a *break*.
MATCHED = "MATCHED"
MISSING_IN_BANK = "MISSING IN BANK"
MISSING_IN_EXCHANGE = "MISSING IN EXCHANGE"
QTY_MISMATCH = "QTY MISMATCH"
VALUE_MISMATCH = "VALUE MISMATCH"


@dataclass(frozen=True)
class Rules:
    """Settings for reconciling the bank and exchange sides.

    Attributes:
        quantity_tolerance: The maximum quantity difference that still counts as a match.
        value_tolerance: The maximum value difference that still counts as a match.
        alert_threshold: The minimum value difference that raises an alert. A missing side always raises one.
        exchange_zone: The time zone used to derive an exchange transaction's trade date.

    Amounts may be numbers or strings. They are stored as decimals so that a difference exactly equal to the
    tolerance or threshold compares correctly.
    """

    quantity_tolerance: Decimal = Decimal("0.0001")
    value_tolerance: Decimal = Decimal("0.01")
    alert_threshold: Decimal = Decimal("100")
    exchange_zone: str = "UTC"

    def __post_init__(self) -> None:
        for name in ("quantity_tolerance", "value_tolerance", "alert_threshold"):
            amount = Decimal(str(getattr(self, name)))
            if not amount.is_finite() or amount < 0:
                raise ValueError(
                    f"{name} must be a finite amount of at least 0, not {amount}"
                )
            object.__setattr__(self, name, Decimal(f"{amount.normalize():f}"))
        if not re.fullmatch(r"[\w/:+-]+", self.exchange_zone):
            raise ValueError(f"{self.exchange_zone!r} is not the name of a time zone")


DEFAULT_RULES = Rules()
