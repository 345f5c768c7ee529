"""Constants and SQL expressions for account attributes."""

from __future__ import annotations

# The two char_type values are Cyrillic. Latin homoglyphs match neither and are treated as passive.
ACTIVE = "\N{CYRILLIC CAPITAL LETTER A}"
PASSIVE = "\N{CYRILLIC CAPITAL LETTER PE}"

# ISO 4217 numeric code of the base currency.
ROUBLE_CODE = "643"


def debit_sign(char_type: str) -> str:
    """Return 1 for an active account (debits increase its balance) and -1 otherwise."""
    return f"IF({char_type} = '{ACTIVE}', 1, -1)"


def signed_amount(net_debit: str, sign: str) -> str:
    """Convert debits minus credits to a balance change using the account's debit sign."""
    return f"IF({sign} > 0, {net_debit}, -({net_debit}))"


def ledger_code(account_number: str) -> str:
    """Extract the chart-of-accounts code from an account number, as a string."""
    return f"left({account_number}, 5)"
