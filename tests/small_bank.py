"""Synthetic bank data small enough to check by hand, with expected results for days 1 to 4."""

from ledgermill.functions.accounts import ACTIVE, PASSIVE
from ledgermill.period import Period
from ledgermill.schema import (
    ACCOUNTS,
    CHART,
    CURRENCIES,
    POSTINGS,
    RATES,
    SUPPLIED_BALANCES,
)
from tests.support import FOREVER, LONG_AGO, jan

PERIOD = Period(jan(1), jan(4))

_CHART_ENTRY = {
    "ledger_account": 30102,
    "start_date": LONG_AGO,
    "ledger_account_name": "nostro",
}

TABLES = {
    POSTINGS: [
        (jan(1), 2, 1, 2.0, 100.0),
        (jan(1), 2, 1, 1.0, 50.0),
        (jan(2), 1, 2, 60.0, 1.0),
        (jan(2), 6, 3, 7.0, 7.0),
        (jan(2), 99, 4, 5.0, 5.0),
        (jan(3), 5, 4, 9.0, 9.0),
        (jan(3), 2, 1, None, 10.0),
        (jan(4), 1, 1, 3.0, 3.0),
    ],
    # Account 6 has no balance, and account 99 is missing from the accounts table.
    SUPPLIED_BALANCES: [
        (jan(0), account, None, balance)
        for account, balance in {
            1: 1000.0,
            2: 10.0,
            3: 100.0,
            4: 200.0,
            5: 300.0,
            99: 1.0,
        }.items()
    ],
    # Account 3 has a Latin "A" as its char_type, so it is treated as passive.
    ACCOUNTS: [
        (
            LONG_AGO,
            FOREVER,
            account,
            f"30102{account:015}",
            char_type,
            currency,
            f"0{currency}",
        )
        for account, char_type, currency in [
            (1, ACTIVE, 10),
            (2, PASSIVE, 20),
            (3, "A", 10),
            (4, ACTIVE, 30),
            (5, ACTIVE, 40),
            (6, PASSIVE, 10),
        ]
    ],
    # Currency 30 has a one-day validity gap, and currency 40 is never valid.
    CURRENCIES: [
        (10, LONG_AGO, FOREVER, "643", "RUB"),
        (20, LONG_AGO, FOREVER, "020", "AAA"),
        (30, LONG_AGO, jan(1), "030", "BBB"),
        (30, jan(3), FOREVER, "030", "BBB"),
        (40, LONG_AGO, None, "040", "CCC"),
    ],
    RATES: [(jan(0), jan(1), 20, 50.0, "020"), (jan(2), jan(2), 20, 60.0, "020")],
    CHART: [tuple(_CHART_ENTRY.get(column) for column in CHART.columns)],
}

EXPECTED_TURNOVER = [
    (jan(1), 1, 0, 0, 150, 150),
    (jan(1), 2, 3, 150, 0, 0),
    (jan(2), 1, 60, 60, 0, 0),
    (jan(2), 2, 0, 0, 1, 60),
    (jan(2), 3, 0, 0, 7, 7),
    (jan(2), 6, 7, 7, 0, 0),
    (jan(3), 1, 0, 0, 10, 10),
    (jan(3), 2, None, None, 0, 0),
    (jan(3), 4, 0, 0, 9, 9),
    (jan(4), 1, 3, 3, 3, 3),
]

EXPECTED_BALANCES = [
    (jan(day), account, float(balance), float(balance_rub))
    for account, daily_balances in {
        1: [(1000, 1000), (1150, 1150), (1090, 1090), (1100, 1100), (1100, 1100)],
        2: [(10, 500), (13, 650), (12, 600), (12, 720), (12, 12)],
        3: [(100, 100), (100, 100), (93, 93), (93, 93), (93, 93)],
        4: [(200, 200), (200, 200), (200, 200)],
    }.items()
    for day, (balance, balance_rub) in enumerate(daily_balances)
]


def feed_files(tables: dict = TABLES) -> dict[str, str]:
    """Serialize tables to feed file text, keyed by feed name. Defaults to the bank's six tables."""
    return {
        table.name: "".join(
            ";".join("" if value is None else str(value) for value in row) + "\n"
            for row in [table.columns, *rows]
        )
        for table, rows in tables.items()
    }
