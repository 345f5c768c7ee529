"""A small, randomized test ledger with frequent edge cases. All data is synthetic.

Validity intervals overlap, nest, leave gaps and end before they start. Amounts can be null or
negative, or have more than two decimal places. One skewed account appears on a third of all legs,
and deliveries and feed files contain many invalid records.
"""

from __future__ import annotations

from datetime import date
from random import Random

from ledgermill.functions.accounts import ACTIVE, PASSIVE
from ledgermill.schema import (
    ACCOUNTS,
    CHART,
    CURRENCIES,
    DELIVERIES,
    FEED_LINES,
    POSTINGS,
    RATES,
    SUPPLIED_BALANCES,
    Table,
)
from tests.support import FOREVER, LONG_AGO, file_lines, jan

_ACCOUNTS = range(-2, 60)
_SKEWED_ACCOUNT = 7
_CURRENCIES = range(1, 9)
_LEDGERS = (10101, 20202, 30303, 40404, 505)
_DELIVERY_DAYS = [jan(day) for day in range(43, 50)]
_BAD_DATES = (
    "31.02.2018",
    "2018-1-5",
    "2018-01-05 10:00",
    "",
    "20180105",
    "00.00.0000",
    None,
)


class _DataGenerator:
    def __init__(self, seed: int, high_precision: bool):
        self.random = Random(seed)
        self.fine_amounts = high_precision

    def one_of(self, *choices):
        return self.random.choice(choices)

    def day(self) -> date:
        return jan(self.random.randint(-20, 40))

    def days(self, count: int) -> list[date]:
        return [jan(day) for day in self.random.sample(range(-20, 40), count)]

    def amount(self) -> float | None:
        scale = self.one_of(2, 2, 5, 8) if self.fine_amounts else 2
        value = round(self.random.lognormvariate(4, 2), scale)
        return self.one_of(
            value, value, value, value, 10.0, 10.0, 0.1, -value, 0.0, None
        )

    def account_key(self) -> int:
        return self.one_of(
            _SKEWED_ACCOUNT, self.random.randint(0, 9), self.random.randint(-3, 63)
        )

    def posting(self) -> tuple:
        credit = self.amount()
        debit = self.one_of(credit, credit, self.amount())
        return self.day(), self.account_key(), self.account_key(), credit, debit

    def account(self, key: int, start: date) -> tuple:
        number = (
            f"{self.one_of(*_LEDGERS, 99999)}{self.one_of('0' * 15, '0' * 15, '7')}"
        )
        char_type = self.one_of(ACTIVE, ACTIVE, PASSIVE, PASSIVE, "A", "")
        currency = self.one_of(1, 1, *_CURRENCIES, 99)
        return (
            start,
            self.one_of(FOREVER, self.day()),
            key,
            number,
            char_type,
            currency,
            "643",
        )

    def accounts(self) -> list[tuple]:
        return [
            self.account(key, start)
            for key in _ACCOUNTS
            for start in self.one_of([LONG_AGO], [LONG_AGO], *map(self.days, (1, 2, 6)))
        ]

    def rate(self, currency: int, start: date, end: date | None) -> tuple:
        rate = round(self.random.uniform(0.01, 90), 9 if self.fine_amounts else 4)
        return start, end, currency, self.one_of(rate, rate, rate, rate, None), "036"

    def rates(self) -> list[tuple]:
        sequential_rates = [
            self.rate(
                currency,
                jan(day),
                self.one_of(jan(day + 2), jan(day + 2), jan(day), None),
            )
            for currency in _CURRENCIES[1:-1]
            for day in range(-20, 40, 3)
        ]
        return sequential_rates + [
            self.rate(_CURRENCIES[-1], start, self.day()) for start in self.days(12)
        ]

    def balance(self, key: int, day: date) -> tuple:
        return day, key, self.one_of(1, 2, None), self.amount()

    def balance_days(self) -> list[date]:
        return sorted(
            {*self.days(self.one_of(0, 2, 5)), *self.one_of([jan(0)], [jan(0)], [])}
        )

    def balances(self) -> list[tuple]:
        return [
            self.balance(key, day)
            for key in range(0, 63)
            for day in self.balance_days()
        ]

    def chart_entry(self, code: int, start: date) -> tuple:
        values = {
            "chapter": self.one_of("A", None),
            "chapter_name": self.one_of("assets", None),
            "section_number": self.one_of(1, 2, None),
            "ledger1_account": self.one_of(code // 100, None),
            "ledger_account": code,
            "ledger_account_name": self.one_of('cash; "petty"', "я" * 153, None),
            "characteristic": self.one_of(ACTIVE, PASSIVE, None),
            "start_date": start,
            "end_date": self.one_of(self.day(), None),
        }
        return tuple(values.get(column) for column in CHART.columns)

    def chart(self) -> list[tuple]:
        rows = [
            self.chart_entry(code, day)
            for code in _LEDGERS
            for day in (LONG_AGO, self.day())
        ]
        return rows[1:]

    def spelled(self, row: tuple) -> tuple:
        formats = "%Y-%m-%d", "%d.%m.%Y", " %d.%m.%Y  "
        return tuple(
            v.strftime(self.one_of(*formats)) if isinstance(v, date) else v for v in row
        )

    def delivery(self, table: Table) -> list[dict]:
        keys = self.random.sample(_ACCOUNTS, 25)
        rows = {
            POSTINGS: [self.posting() for _ in range(400)],
            SUPPLIED_BALANCES: [
                self.balance(key, self.one_of(jan(0), jan(5))) for key in keys
            ],
            ACCOUNTS: [
                self.account(key, self.one_of(LONG_AGO, jan(5))) for key in keys
            ],
            RATES: [
                self.rate(self.one_of(2, 3), start, self.day())
                for start in self.days(10)
            ],
            CHART: [
                self.chart_entry(code, self.one_of(LONG_AGO, jan(5)))
                for code in _LEDGERS
            ],
        }[table]
        staged_rows = [dict(zip(table.columns, self.spelled(row))) for row in rows]
        for row in staged_rows[::2]:
            for field in table.loaded_fields:
                if field.length and row[field.name] is not None:
                    suffix = (
                        "   " if field.strict else self.one_of("   ", "\U0001d538" * 30)
                    )
                    row[field.name] = self.one_of("", row[field.name] + suffix)
                elif field.type == "int":
                    row[field.name] = self.one_of(0.5, 1.5, 2.5, -2.7)
        return staged_rows + staged_rows[:3]

    def spoiled(self, table: Table, row: dict) -> dict:
        """Return a corrupted copy of a staged row that causes its delivery to be rejected."""
        date_column = table.key[1] if table.key else "oper_date"
        corruptions = [{date_column: self.one_of(*_BAD_DATES)}]
        if table.key:
            corruptions += [{date_column: f" {row[date_column]}"}, {table.key[0]: None}]
        if table == CHART:
            corruptions.append({"ledger_account": 1, "ledger_account_name": "я" * 154})
        return row | self.one_of(*corruptions)

    def deliveries(self, table: Table) -> list[dict]:
        rejected_days = {_DELIVERY_DAYS[1], self.one_of(*_DELIVERY_DAYS[3:])}
        staged_rows = []
        for day in _DELIVERY_DAYS:
            rows = self.delivery(table)
            if day in rejected_days:
                rows += [self.spoiled(table, row) for row in rows[: self.one_of(1, 4)]]
            staged_rows += [row | {"delivery_date": day} for row in rows]
        return staged_rows


_CURRENCY_ROWS = [
    (1, LONG_AGO, FOREVER, "643", "RUB"),
    (2, LONG_AGO, jan(9), "036", "AAA"),
    (2, jan(10), FOREVER, "036", "AAB"),
    (3, LONG_AGO, jan(4), None, "BBB"),
    (3, jan(6), jan(13), "003", None),
    (3, jan(19), jan(30), "003", "BBB"),
    (4, LONG_AGO, jan(0), "004", "CCC"),
    (4, jan(2), FOREVER, "643", "CCC"),
    (5, LONG_AGO, None, "005", "DDD"),
    (5, jan(-3), jan(-9), "005", "DDD"),
    (5, jan(1), FOREVER, "005", "DDD"),
    (6, LONG_AGO, jan(-4), "006", "EEE"),
    (6, jan(0), FOREVER, "006", "EEE"),
    (7, LONG_AGO, FOREVER, "007", "FFF"),
    (7, jan(8), jan(16), "643", "FFG"),
    (8, LONG_AGO, date.max, "008", "GGG"),
]

_INACTIVE_ACCOUNTS = [
    (LONG_AGO, FOREVER, key, "99999", PASSIVE, 1, "643") for key in range(7001, 7005)
]
_INACTIVE_ACCOUNT_POSTINGS = [
    (jan(day), key, 1, None, 1.0) for day, key in ((1, 7001), (2, 7002), (32, 7003))
]

_FEED_FILES = (
    (
        "ft_posting_f",
        '\ufeffDebet_Amount;"OPER_DATE";credit_account_rk;debet_account_rk;credit_amount;Заметка\n'
        "1.5;2018-01-05;1;2;1.5;a\n"
        '1.50;2018-01-05;1.0;"2";15e-1;"a"\n'
        "1.5;2018-01-05;1;2;1.5;b\n"
        "\n"
        "1.5;05.01.2018;1;2;1.5;a\n"
        'NA;2018-01-05;9007199254740993;2;"";"x;""y"""\n'
        'null;2018-01-05;9007199254740992;2;;"x;""y"""\n'
        "one; NA ;99999999999999999999\n"
        "uno; NA ;99999999999999999999",
    ),
    ("ft_posting_f", "\n\noper_date;credit_account_rk\n2018-01-05; +1 \n2018-01-05;1"),
    ("ft_balance_f", "\ufeff\nON_DATE;ACCOUNT_RK"),
    ("md_account_d", "\n"),
    (
        "md_currency_d",
        b"currency_rk;currency_code\n1;036\n1;36\n;\xd0\x90\n2;\x98\xe9\x80",
    ),
    ("FT_POSTING_F", "a;b\n1;2;3"),
)


def generate_edge_case_tables(
    seed: int, high_precision: bool = True
) -> dict[Table, list]:
    """Generate rows for all twelve tables of an extract."""
    generator = _DataGenerator(seed, high_precision)
    postings = [generator.posting() for _ in range(2500)]
    return {
        POSTINGS: postings + postings[:40] * 2 + _INACTIVE_ACCOUNT_POSTINGS,
        SUPPLIED_BALANCES: generator.balances(),
        ACCOUNTS: generator.accounts() + _INACTIVE_ACCOUNTS,
        CURRENCIES: _CURRENCY_ROWS,
        RATES: generator.rates(),
        CHART: generator.chart(),
        FEED_LINES: file_lines(*_FEED_FILES)[::-1],
        **{
            staging: generator.deliveries(table)
            for table, staging in DELIVERIES.items()
        },
    }
