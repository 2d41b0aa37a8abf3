"""Small synthetic input tables with many ties, nulls, duplicates and boundary amounts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import ACCOUNTS, day, make_movement, make_sale, make_weekday_calendar

NAMES = [
    "Sur",
    "Sur|1",
    "Sur 2",
    "sur",
    "Súr ",
    "Norte",
    "Este",
    "Oeste",
    "Centro",
    "",
    "Lago",
]
ALIASES = ["Z Sur", "Z Norte", "Z Este", "Z Nortee"]
PLATFORMS = ["ZARPIX"] * 12 + ["KOMELU", "KOMELU", "NUBEKO", "Zarpix ", None]
PAYOUTS = [
    "100",
    "100",
    "50",
    "113.92",
    "127.84",
    "0.005",
    "-100",
    "-25.5",
    "0",
    "900",
    None,
]
OFFSETS = [
    "0",
    "0",
    "0.004",
    "0.01",
    "0.02",
    "13.16",
    "13.17",
    "13.92",
    "14.67",
    "14.68",
    "800",
]
AMOUNT_TEXTS = [
    "100",
    " 1e2\t",
    "5.",
    ".5",
    "-INF",
    "NaN",
    "1d",
    "$1,250.50",
    "12,50",
    " ",
    None,
]
DESCRIPTIONS = [
    "Renta",
    " RENTA\n",
    "\xa0renta\x1f",
    "AÑO  Uno",
    "a<b & c",
    "",
    " ",
    None,
]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    choice = random.Random(seed).choice
    start_dates = [day("2023-11-30"), day("2023-12-28"), day("01-11"), day("02-27")]
    dates = [str(start + timedelta(n)) for start in start_dates for n in range(7)] + [
        None
    ]
    load_times = [datetime(2024, month, 1) for month in (1, 2, 3)] + [
        datetime(2024, 2, 29, 23, 59)
    ]
    branch_names = [*NAMES, *ALIASES, None]

    orders = [
        make_sale(
            choice(range(700)),
            choice(dates),
            choice(branch_names),
            choice(PAYOUTS),
            choice(PLATFORMS),
            choice(load_times),
        )
        for _ in range(700)
    ]
    orders += [
        *orders[:20],
        make_sale(1000, "2031-02-11", "Sur", 5),
        make_sale(1001, "01-12", "Sur", 90000),
    ]
    orders += [
        make_sale(2**63 - 1, "9999-12-30", "Sur", 1),
        make_sale(-(2**63), "0001-01-02", "Sur", 1),
    ]

    def generate_total() -> Decimal:
        base = Decimal(
            choice(["100", "100", "200", "150", "50", "213.92", "-100", "0", "1000"])
        )
        return base + choice([1, -1, 0]) * Decimal(choice(OFFSETS))

    movements = [
        make_movement(
            bank_id,
            choice(dates),
            None if bank_id % 50 == 7 else generate_total(),
            choice(PLATFORMS),
            choice([None, *(f"T{n}" for n in range(12))]),
            choice([None, "pago Sur 2", "TRF Z NORTE"]),
            choice(load_times),
        )
        for bank_id in range(-20, 480)
    ]
    movements += [
        make_movement(900, "0001-01-01", 4, ref="T1"),
        make_movement(901, "9999-12-31", 4, ref="T1"),
    ]
    branches = [
        (
            choice([1, 2, 3, 4, 5, 6, 7, None]),
            choice([*NAMES[:8], None]),
            choice(["A", "B", None]),
            choice([*ALIASES, "Sur", "", None]),
            choice(["1", "1", "1", "1", "0", " 1", None]),
        )
        for _ in range(14)
    ]
    calendar = [row for row in make_weekday_calendar() if row[0] != day("02-28")]
    calendar += [
        (day("01-16"), 1),
        (day("01-13"), 2),
        (day("01-02"), 0),
        (day("01-15"), None),
    ]
    payment_ids = [*range(1, 9), None]
    return {
        "platform_orders": orders,
        "bank_movements": movements,
        "branches": branches + branches[:2],
        "treasury_calendar": calendar,
        "ledger_accounts": [
            *ACCOUNTS,
            ("KOMELU", "1151", "First", 1),
            ("komelu", "1152", None, 1),
            ("\tZARPIX", "1153", "Imported", 1),
            ("bank", "1021", "Trial", 1),
            (None, "0000", "Unkeyed", None),
        ],
        "match_reviews": [
            (
                n,
                choice(range(80)),
                choice(branch_names),
                day(choice(dates[14:16])),
                choice([1, 1, 0, 2, None]),
            )
            for n in range(200)
        ],
        "payments": [
            (
                choice(["a.xlsx", "B.xlsx"]),
                2 * n,
                choice(payment_ids),
                choice(DESCRIPTIONS),
                choice(AMOUNT_TEXTS),
            )
            for n in range(1, 300)
        ],
        "payment_catalog": [
            (
                choice([*payment_ids[2:], 20]),
                choice(["renta", "Renta ", 'a, "b"', None]),
            )
            for _ in range(12)
        ],
    }
