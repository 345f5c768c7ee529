"""Business date ranges."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``. Empty if ``first`` is after ``last``."""

    first: date
    last: date

    def __str__(self) -> str:
        return f"{self.first}/{self.last}"

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a range such as ``2018-01-01/2018-01-31``, or a single ISO date."""
        first, _, last = text.partition("/")
        return cls(date.fromisoformat(first), date.fromisoformat(last or first))

    @classmethod
    def of_day(cls, day: date) -> Period:
        """Return a single-day period."""
        return cls(day, day)

    @classmethod
    def ending_on(cls, day: date, num_days: int) -> Period:
        """Return the period of ``num_days`` days ending on ``day``."""
        return cls(day - timedelta(days=num_days - 1), day)

    @classmethod
    def after(cls, day: date, num_days: int) -> Period:
        """Return the period of ``num_days`` days immediately after ``day``."""
        return cls(day + timedelta(days=1), day + timedelta(days=num_days))

    @property
    def days(self) -> list[date]:
        """All dates in the period, in ascending order."""
        return [
            self.first + timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        ]

    @property
    def eve(self) -> date:
        """The day before the period, whose closing balances are the period's opening balances."""
        return self.first - timedelta(days=1)

    def holds(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether ``date_expr`` falls within the period."""
        return f"({date_expr} BETWEEN DATE'{self.first}' AND DATE'{self.last}')"


# Default reporting period and date for the built-in queries.
JANUARY = Period(date(2018, 1, 1), date(2018, 1, 31))
MID_JANUARY = date(2018, 1, 15)
