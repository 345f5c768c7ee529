"""Exact arithmetic on amounts and rates.

Both are stored as doubles and interpreted by their decimal string representation. Floating-point
sums are order-dependent, so these expressions use decimal arithmetic at scale 8, with ties rounded
away from zero. NaN, infinity and overflow fail the job.
"""

from __future__ import annotations

from ledgermill.schema import TOTAL

# Spark gives the product of either pair of types scale 8, so it is rounded exactly once. The second
# pair is for amounts of 1e15 or more, where the smaller scale loses none of a double's digits.
_AMOUNT_FACTOR = "decimal(33,18)"
_RATE_FACTOR = "decimal(32,18)"
_LARGE_AMOUNT_FACTOR = "decimal(22,2)"
_SMALL_RATE_FACTOR = "decimal(27,18)"


def _to_decimal(number: str, decimal_type: str) -> str:
    """Cast to ``decimal_type``, raising on NaN and infinity, which Spark would cast to null."""
    return f"""CASE WHEN ({number}) IS NOT NULL THEN coalesce(
        CAST({number} AS {decimal_type}),
        raise_error(concat({number}, ' does not fit {decimal_type}'))
    ) END"""


def fits_scale(number: str, scale: int) -> str:
    """Check that a double fits in 15 digits of precision with ``scale`` decimal places."""
    return (
        f"(abs({number}) < 1e{15 - scale}"
        f" AND rint(({number}) * 1e{scale}) / 1e{scale} = ({number}))"
    )


def to_scaled_integer(number: str, scale: int) -> str:
    """Convert a double satisfying :func:`fits_scale` to an integer in units of ``10**-scale``."""
    return f"bigint(rint(({number}) * 1e{scale}))"


def to_exact_decimal(amount: str) -> str:
    """Convert a double to a decimal with scale 8."""
    return _to_decimal(amount, TOTAL)


def exact_sum(amount: str) -> str:
    """Sum doubles exactly, ignoring nulls. The result is null if all inputs are null.

    Thousands, kopecks and millionths of a kopeck are summed as three integers, which is several
    times faster than summing decimals and covers the full range of the result type. Only very large
    amounts and those with sub-kopeck precision are converted to decimal.
    """
    use_fast_path = fits_scale(amount, 2)
    kopecks = to_scaled_integer(amount, 2)
    decimal = to_exact_decimal(amount)
    parts = {
        "1000BD": f"IF({use_fast_path}, {kopecks} div 100000, {decimal} div 1000)",
        "0.01": f"IF({use_fast_path}, {kopecks} % 100000, bigint({decimal} % 1000 * 100))",
        "0.00000001": f"IF({use_fast_path}, 0, bigint({decimal} % 0.01 * 100000000))",
    }
    return f"CAST({' + '.join(f'sum({part}) * {unit}' for unit, part in parts.items())} AS {TOTAL})"


def exact_sum_or_zero(amount: str) -> str:
    """Sum doubles exactly, treating nulls as 0."""
    return f"coalesce({exact_sum(amount)}, 0)"


def total(decimal: str) -> str:
    """Sum decimals, treating nulls as 0.

    The cast keeps the precision low enough for downstream arithmetic to retain scale 8.
    """
    return f"CAST(coalesce(sum({decimal}), 0) AS {TOTAL})"


def rate_or_one(rate: str) -> str:
    """Return the exchange rate, defaulting to 1 if it is null."""
    return f"coalesce({rate}, 1D)"


def rate_factor(rate: str) -> str:
    """Cast a rate to decimal for :func:`in_roubles`. Apply on the rate table, not once per leg."""
    return f"try_cast({rate} AS {_RATE_FACTOR})"


def in_roubles(amount: str, rate: str, factor: str, result_type: str = TOTAL) -> str:
    """Multiply ``amount`` by ``rate``, rounding to scale 8. A null rate defaults to 1.

    ``factor`` is the rate's :func:`rate_factor`. A rate that cannot be cast raises only when used.
    """
    multiplier = f"coalesce({factor}, {_to_decimal(rate, _RATE_FACTOR)}, 1)"
    default_product = f"{_to_decimal(amount, _AMOUNT_FACTOR)} * {multiplier}"
    narrowed_multiplier = f"CAST({multiplier} AS {_SMALL_RATE_FACTOR})"
    large_product = (
        f"{_to_decimal(amount, _LARGE_AMOUNT_FACTOR)} * {narrowed_multiplier}"
    )
    return f"CAST(IF(abs({amount}) < 1e15, {default_product}, {large_product}) AS {result_type})"
