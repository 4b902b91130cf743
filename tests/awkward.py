"""Edge-case rows, sampled from small value sets so that key collisions, ties and boundary values are frequent.

All data is synthetic, and the malformed text is intentional.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from tests.building import (
    BOM,
    HEADER,
    csv_line,
    fill,
    make_message,
    make_feed_fill,
    make_transaction,
)
from tieout.schemas import FILL_FIELDS

PRODUCTS = ["GAS"] * 6 + ["gas ", 'OIL;"X"']
# The emoji sorts after the full-width letter by code point, but before it in UTF-16.
COUNTERPARTIES = (
    ["ACME"] * 5
    + [None] * 3
    + ["", " ", "ACNE", "acne  ", "ACN", "A&B <x>", "A\r\nB", "Ａ", "😀", "é", "É"]
)
DIRECTIONS = ["BUY"] * 4 + ["SELL"] * 3 + ["Buy"]
# Daylight saving starts in New York on 10 March and ends in Sydney on 7 April.
DAYS = [
    date(2024, 3, 10),
    date(2024, 3, 31),
    date(2024, 4, 1),
    date(2024, 4, 6),
    date(2024, 4, 7),
]
TIMES = [time(0), time(2, 30), time(2, 30), time(12, 59, 59), time(13), time(14)]
QUANTITIES = ["1", "1", "1", "2", "2", "3", "1.0001", "0.9999", "0", "-1"]
PRICES = ["100", "100", "100", "100.01", "99.99", "100.0101", "50", "0", "-0.005"]
MANUAL_OVERRIDES = [
    {"total_value": None},
    {"total_value": Decimal(7)},
    {"is_complete": None, "updated_at": None},
]

VALID_NUMBER_STRINGS = [
    "1",
    "2",
    "+3",
    "100,00",
    "-0",
    "1,00005",
    "1,00004996",
    "007,5",
    "99999999999,9999",
    "0," + "3" * 60,
]
INVALID_NUMBER_STRINGS = [
    None,
    "",
    "NaN",
    "1.5",
    " 1",
    "1\n",
    "1,",
    ",5",
    "1e3",
    "١",
    "99999999999,99995",
    "9" * 60,
]
INVALID_FILL_VALUES = {
    "trade_date_aest": [
        None,
        "n/a",
        "29/02/2025",
        "1/1/25",
        "2025-01-14",
        "14/01/2025 ",
        "00/01/2025",
        "1/1/0000",
    ],
    "trade_number": [None, "", "NULL"],
    "fill_sequence": [None, "#N/A", "1,0", "1.0", " 1", "2147483648", "1" * 30],
    "product": [None, "None"],
    "direction": [None, "<NA>"],
    **dict.fromkeys(("quantity", "price", "fee"), INVALID_NUMBER_STRINGS),
}
INVALID_MESSAGE_VALUES = {
    **dict.fromkeys(("unique_id", "product", "direction"), [None]),
    **dict.fromkeys(
        ("quantity", "trade_price"),
        [None, "", "1,5", "1.", "1e3", "1\n", "99999999999.99995", "9" * 60],
    ),
    "trade_date_utc": [
        None,
        "",
        "2025-02-30 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01T10:00:00",
        "2025-1-1 1:00",
    ],
}

# These fall on both sides of month ends and of the restart, and in New York's daylight saving gap on 9 March.
RECEIVED_TIMESTAMPS = [
    datetime(2024, 12, 30, 5),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 3, 0, 0, 500_000),
    datetime(2025, 5, 31, 23, 59, 59, 999_999),
    datetime(2025, 6, 1),
    datetime(2025, 12, 5, 1),
]


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for five tables. Their keys do not collide with the sample data, so the two can be combined."""
    rng = random.Random(seed)
    return {
        "clearing_trades": _random_ledger_rows(rng),
        "exchange_trades": _transactions(rng),
        "bank_fills": [
            _random_feed_fill(rng, arrival_no)
            for arrival_no in rng.sample(range(-500, 5000), 700)
        ],
        "exchange_feed": _random_messages(rng),
        "fill_files": _files(rng),
    }


def _random_key_fields(rng: random.Random) -> dict:
    return {
        "product": rng.choice(PRODUCTS),
        "counterparty": rng.choice(COUNTERPARTIES),
        "direction": rng.choice(DIRECTIONS),
    }


def _random_ledger_rows(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(130):
        key_fields = _random_key_fields(rng) | {"trade_date_aest": rng.choice(DAYS)}
        for sequence in rng.choice(
            [[1], [1], [1], [1, 2], [1, 2, 10], [0, 2], [-1], [1, 2**31 - 1]]
        ):
            if rng.random() < 0.15:
                key_fields |= _random_key_fields(rng)
            overrides = rng.choice([{}] * 12 + MANUAL_OVERRIDES)
            extras = {
                "market": rng.choice(["MX", None]),
                "fee": rng.choice([None, *map(Decimal, (0, 1, -1))]),
            }
            quantity = rng.choice(QUANTITIES)
            price = rng.choice([*PRICES, None])
            rows.append(
                fill(
                    f"W{i}" if i else "",
                    sequence,
                    quantity,
                    price,
                    **key_fields,
                    **extras,
                    **overrides,
                )
            )
    for trade_number, sequences in {
        "W-32": range(1, 33),
        "W-gap": [*range(1, 65), 97],
        "W-late": [40, 41],
    }.items():
        rows += [
            fill(trade_number, sequence, 1, 100, trade_date_aest=DAYS[1])
            for sequence in sequences
        ]
    return [*rows, fill("W-huge", 1, "99999999999.9999", 1, product="HUGE")]


def _transactions(rng: random.Random) -> list[dict]:
    rows = [
        make_transaction(
            f"w{i}" if i else "",
            rng.choice(QUANTITIES),
            rng.choice(PRICES),
            trade_date_utc=datetime.combine(rng.choice(DAYS), rng.choice(TIMES)),
            **_random_key_fields(rng),
        )
        for i in range(200)
    ]
    hot_key_ts = datetime.combine(DAYS[1], time(3))
    rows += [
        make_transaction(
            f"w-busy{i}", rng.choice("1123"), 100, trade_date_utc=hot_key_ts
        )
        for i in range(55)
    ]
    return [
        *rows,
        make_transaction(
            "w-huge", "-99999999999.9998", "99999999999.9999", product="HUGE"
        ),
    ]


def _random_feed_fill(rng: random.Random, arrival_no: int) -> dict:
    day = rng.choice(DAYS)
    row = make_feed_fill(
        arrival_no,
        batch_id=rng.randrange(5),
        received_at=rng.choice(RECEIVED_TIMESTAMPS),
        trade_date_aest=rng.choice(
            [f"{day:%d/%m/%Y}", f"{day.day}/{day.month}/{day.year}"]
        ),
        trade_number=rng.choice(
            ["W1", f"W{rng.randrange(100, 160)}", f"W{rng.randrange(100, 160)}"]
        ),
        fill_sequence=rng.choice(["1", "1", "001", "+2", "-1"]),
        market=rng.choice(["MX", "NA"]),
        quantity=rng.choice(VALID_NUMBER_STRINGS[:3] + VALID_NUMBER_STRINGS),
        price=rng.choice([*VALID_NUMBER_STRINGS, "", "null", None]),
        fee=rng.choice([*VALID_NUMBER_STRINGS, ""]),
        **_random_key_fields(rng),
    )
    return row | {
        field: rng.choice(values)
        for field, values in INVALID_FILL_VALUES.items()
        if rng.random() < 0.05
    }


def _random_messages(rng: random.Random) -> list[dict]:
    rows = []
    for message_no in rng.sample(range(-500, 5000), 400):
        traded_at = datetime.combine(rng.choice(DAYS), rng.choice(TIMES))
        row = make_message(
            message_no,
            received_at=rng.choice(
                [
                    *RECEIVED_TIMESTAMPS,
                    traded_at + timedelta(hours=1),
                    traded_at + timedelta(seconds=3601),
                ]
            ),
            unique_id=rng.choice(
                [
                    "w-resent",
                    f"w{rng.randrange(180, 330)}",
                    f"w{rng.randrange(180, 330)}",
                ]
            ),
            trade_type=rng.choice(["FUT", "FUT", "", None]),
            quantity=rng.choice([*QUANTITIES, "+1.00005", "-1.00004996"]),
            trade_price=rng.choice(PRICES),
            trade_date_utc=str(traded_at),
            **_random_key_fields(rng),
        )
        row |= {
            field: rng.choice(values)
            for field, values in INVALID_MESSAGE_VALUES.items()
            if rng.random() < 0.05
        }
        rows += [row] * rng.choice([1, 1, 1, 3])
    return rows


def _files(rng: random.Random) -> list[dict]:
    def format_csv_field(text: str | None) -> str:
        text = (text or "").replace("\r\n", "\r").replace("\n", "")
        return (
            '"' + text.replace('"', '""') + '"'
            if rng.random() < 0.2 or set(text) & set(';"')
            else text
        )

    def make_random_csv() -> str:
        columns = rng.sample(FILL_FIELDS, len(FILL_FIELDS)) + rng.choice(
            [[], ["remark"], ["price", ""]]
        )
        lines = [";".join(map(format_csv_field, columns))]
        for _ in range(25):
            row = _random_feed_fill(rng, 0)
            fields = [row[column] for column in columns[: len(FILL_FIELDS)]] + ["x"] * (
                len(columns) - len(FILL_FIELDS)
            )
            lines.append(
                ";".join(
                    map(
                        format_csv_field,
                        rng.choice([fields] * 12 + [fields[1:], [*fields, ""]]),
                    )
                )
            )
            lines += rng.choice(
                [[]] * 12 + [[""], [" "], [BOM + ";" * (len(columns) - 1)]]
            )
        line_sep = rng.choice(["\n", "\r\n"])
        return (
            rng.choice(["", BOM, BOM + line_sep])
            + line_sep.join(lines)
            + rng.choice(["", line_sep])
        )

    def make_large_csv(trade_number: str, bad_row_no: int) -> str:
        lines = (
            csv_line(
                trade_number=trade_number,
                fill_sequence=str(n % 700),
                quantity="" if n == bad_row_no else str(n),
            )
            for n in range(1, 2101)
        )
        return "\n".join([HEADER, *lines])

    missing_fee_csv = f"{HEADER.replace('fee', 'fees')}\n{csv_line()}\n"
    file_texts = [
        "",
        BOM,
        "\r\n\n",
        HEADER,
        "no header\n",
        missing_fee_csv,
        *(make_random_csv() for _ in range(8)),
    ]
    file_texts += [make_large_csv("W-long", 2000), file_texts[-1]]
    return [
        {
            "file_id": file_id,
            "file_name": "fills.csv",
            "received_at": rng.choice(RECEIVED_TIMESTAMPS),
            "file_text": text,
        }
        for file_id, text in zip(
            rng.sample(range(-5, 200), len(file_texts)), file_texts
        )
    ]
