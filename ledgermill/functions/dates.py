"""SQL expressions for parsing, comparing and generating dates."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

_ISO_DATE = r"^ *(?!0000)\d{4}-\d\d-\d\d *\z"
_DOTTED_DATE = r"^ *\d\d\.\d\d\.(?!0000)\d{4} *\z"


def parse_date(text: str) -> str:
    """Parse ``yyyy-MM-dd`` or ``dd.MM.yyyy``, ignoring surrounding spaces; null if invalid."""
    day, month, year = (
        f"substr(trim({text}), {span})" for span in ("1, 2", "4, 2", "7, 4")
    )
    return f"""try_cast(CASE
        WHEN {text} RLIKE r'{_ISO_DATE}' THEN {text}
        WHEN {text} RLIKE r'{_DOTTED_DATE}' THEN concat({year}, '-', {month}, '-', {day})
    END AS date)"""


def covers_day(day: str) -> str:
    """Check that ``day`` is in a version's inclusive validity range. Null bounds never match."""
    return f"({day} BETWEEN data_actual_date AND data_actual_end_date)"


def is_in_days(day: str, days: Iterable[date]) -> str:
    """Check that ``day`` is in ``days``, which may be empty."""
    date_literals = ", ".join(f"DATE'{value}'" for value in sorted(days))
    return f"({day} IN ({date_literals}))" if date_literals else "false"


def date_range(start: str, end: str) -> str:
    """Build an inclusive date array; empty if either bound is null or ``start > end``."""
    return f"IF({start} <= {end}, sequence({start}, {end}), array())"


def week_start(day: str) -> str:
    """Return the Monday on or before ``day``."""
    return f"date_sub({day}, weekday({day}))"
