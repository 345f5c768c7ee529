"""Score postings for anomalies relative to the debited account's other postings.

Each score is the negative log-likelihood of the posting's amount, weekday or counterparty. Scoring
uses leave-one-out statistics, so an outlier cannot mask itself. Estimates for accounts with little
history are smoothed towards their peer group: the accounts with the same ledger account and
currency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgermill.functions import named_columns
from ledgermill.functions.accounts import ledger_code
from ledgermill.operators.history import History
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.sizing import estimate_size_bytes
from ledgermill.schema import POSTINGS
from ledgermill.session import materialize

# Weight of the peer group prior, as an equivalent number of the account's own postings.
_PEER_WEIGHT = 3
# Variance floor for log amounts, for accounts that always pay the same amount.
_MIN_VARIANCE = 0.05
# Variance assumed when there is no history. It decays as the peer posting count grows.
_PRIOR_VARIANCE = 10

_LOG_AMOUNT = "(signum(debet_amount) * log1p(abs(debet_amount)))"
_WEEKDAYS = [f"on_weekday_{day}" for day in range(7)]
_PROFILE_AGGREGATES = {
    "postings": "count(*)",
    "sized": f"count({_LOG_AMOUNT})",
    "sizes": f"coalesce(sum({_LOG_AMOUNT}), 0)",
    "squares": f"coalesce(sum(pow({_LOG_AMOUNT}, 2)), 0)",
    **{
        name: f"count_if(weekday(oper_date) = {day})"
        for day, name in enumerate(_WEEKDAYS)
    },
}


def _build_profiles(postings: DataFrame, accounts: History) -> DataFrame:
    """Aggregate statistics per debited account, with peer group totals as ``peer_<stat>``."""
    peer_groups = accounts.newest().selectExpr(
        "account_rk AS debet_account_rk",
        f"concat({ledger_code('account_number')}, '/', currency_rk) AS peers",
    )
    account_stats = materialize(
        postings.groupBy("debet_account_rk")
        .agg(*named_columns(**_PROFILE_AGGREGATES))
        .join(peer_groups, "debet_account_rk", "left")
        .fillna("unknown", "peers")
    )
    peer_sums = {f"peer_{stat}": f"sum({stat})" for stat in _PROFILE_AGGREGATES}
    peer_stats = account_stats.groupBy("peers").agg(*named_columns(**peer_sums))
    return materialize(
        lookup_join(
            account_stats,
            peer_stats,
            ["peers"],
            table_size=estimate_size_bytes(account_stats),
        )
    )


def _smoothed_mean(
    account_sum: str, account_count: str, current_value: str, peer_mean: str
) -> str:
    """Build SQL for the account's mean excluding ``current_value``, smoothed towards the peer mean."""
    weighted_sum = f"{account_sum} - {current_value} + {_PEER_WEIGHT} * {peer_mean}"
    return f"(({weighted_sum}) / ({account_count} - 1 + {_PEER_WEIGHT}))"


def _amount_score() -> str:
    """Build SQL scoring the log amount under a t-distribution; more history gives lighter tails."""

    def expected_value(stat: str, current_value: str) -> str:
        peer_mean = f"coalesce(try_divide(peer_{stat} - {current_value}, peer_sized - 1), {current_value})"
        return _smoothed_mean(stat, "sized", current_value, peer_mean)

    mean = expected_value("sizes", _LOG_AMOUNT)
    mean_square = expected_value("squares", f"pow({_LOG_AMOUNT}, 2)")
    observed_variance = f"greatest({mean_square} - pow({mean}, 2), {_MIN_VARIANCE}D)"
    variance = f"({observed_variance} + {_PRIOR_VARIANCE} / greatest(peer_sized, 1))"
    degrees_of_freedom = f"(sized - 1 + {_PEER_WEIGHT})"
    z_squared = f"pow({_LOG_AMOUNT} - {mean}, 2) / {variance}"
    return f"coalesce(({degrees_of_freedom} + 1) / 2 * log1p({z_squared} / {degrees_of_freedom}), 0)"


def _day_score() -> str:
    """Build SQL for the weekday's negative log-likelihood, with add-one smoothing of peer counts."""
    account_count, peer_count = (
        f"array({', '.join(prefix + name for name in _WEEKDAYS)})[weekday(oper_date)]"
        for prefix in ("", "peer_")
    )
    return f"-ln({_smoothed_mean(account_count, 'postings', '1', f'{peer_count} / (peer_postings + 6)')})"


def anomaly_scores(postings: DataFrame, accounts: History) -> DataFrame:
    """Return every posting with its amount, day and counterparty scores, and their sum."""
    pair_keys = ["debet_account_rk", "credit_account_rk"]
    pair_counts = postings.groupBy(pair_keys).agg(
        *named_columns(pair_postings="count(*)")
    )
    enriched = lookup_join(postings, pair_counts, pair_keys)
    enriched = lookup_join(
        enriched,
        _build_profiles(postings, accounts),
        ["debet_account_rk"],
        key_source=postings,
    )
    return enriched.selectExpr(
        *POSTINGS.columns,
        f"{_amount_score()} AS amount_score",
        f"{_day_score()} AS day_score",
        "ln(postings / pair_postings) AS counterparty_score",
    ).selectExpr("*", "amount_score + day_score + counterparty_score AS anomaly_score")
