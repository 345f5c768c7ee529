"""Read access to the tables used by checks and reports, backed by an extract or a warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgermill.functions.dates import is_in_days
from ledgermill.operators.balances import BalanceDimensions, seed_and_roll
from ledgermill.operators.chart import build_chart_history
from ledgermill.operators.history import Dimensions, History
from ledgermill.operators.turnover import daily_turnover
from ledgermill.period import Period
from ledgermill.plans.carrying import carried_to
from ledgermill.plans.run_log import get_remaining_period
from ledgermill.schema import (
    ACCOUNTS,
    BALANCES,
    CHART,
    CURRENCIES,
    POSTINGS,
    RATES,
    SUPPLIED_BALANCES,
    TURNOVER,
    Table,
)
from ledgermill.session import materialize
from ledgermill.sources.extract import Extract
from ledgermill.sources.warehouse import Warehouse


class MartNotFilledError(Exception):
    """Raised when a stored mart has not been populated for the requested dates."""


@dataclass(frozen=True)
class Ledger:
    """Detail tables and marts. Marts are read from a warehouse or computed from an extract."""

    source: Extract | Warehouse

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Ledger:
        """Open the ledger in ``folder``, which is either a warehouse root or an extract."""
        warehouse = Warehouse(spark, folder)
        return cls(warehouse if warehouse.table_names() else Extract(spark, folder))

    @cached_property
    def postings(self) -> DataFrame:
        """All postings."""
        return self.source.read(POSTINGS)

    @cached_property
    def supplied_balances(self) -> DataFrame:
        """The closing balances supplied by the bank."""
        return self.source.read(SUPPLIED_BALANCES)

    @cached_property
    def accounts(self) -> History:
        """The account dimension history."""
        return History.of_accounts(self.source.read(ACCOUNTS))

    @cached_property
    def currencies(self) -> History:
        """The currency dimension history."""
        return History.of_currencies(self.source.read(CURRENCIES))

    @cached_property
    def rates(self) -> History:
        """The exchange rate history."""
        return History.of_rates(self.source.read(RATES))

    @cached_property
    def chart(self) -> History:
        """The chart of accounts."""
        return build_chart_history(self.source.read(CHART))

    @cached_property
    def dimensions(self) -> Dimensions:
        """The account, currency and exchange rate dimensions."""
        return Dimensions(self.accounts, self.currencies, self.rates)

    def writable(self) -> Warehouse:
        """Return the output warehouse: the source itself, or a scratch warehouse for an extract."""
        return (
            self.source
            if isinstance(self.source, Warehouse)
            else self.source.warehouse()
        )

    def turnover(self, period: Period) -> DataFrame:
        """Return the turnover mart rows for the period. A stored mart must cover the period."""
        if isinstance(self.source, Warehouse):
            return self._stored(TURNOVER, period, period.days)
        return daily_turnover(self.postings, self.dimensions, period)

    def balances(self, period: Period) -> DataFrame:
        """Return the balance mart rows for the period. A stored mart must cover the period."""
        if isinstance(self.source, Warehouse):
            return self._stored(BALANCES, period, period.days)
        return self._rolled(self.turnover(period), period).filter(
            period.holds("on_date")
        )

    def marts(
        self,
        period: Period,
        days: Sequence[date] | None = None,
        with_last_before: date | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the balance mart and the period's turnover, computing turnover at most once.

        A computed balance mart is returned in full. A stored one is pruned to the requested dates.

        Args:
            days: The dates to read balances for. Defaults to every date in the period.
            with_last_before: If set, also include each account's latest balance before this date.
        """
        if isinstance(self.source, Extract):
            turnover = materialize(self.turnover(period))
            return self._rolled(turnover, period), turnover
        days = period.days if days is None else days
        balances = self._stored(BALANCES, period, days)
        if with_last_before:
            prior_df = carried_to(self.source, with_last_before)
            balances = balances.unionByName(
                prior_df.filter(f"NOT {is_in_days('on_date', days)}")
            )
        return balances, self.turnover(period)

    def _rolled(self, turnover: DataFrame, period: Period) -> DataFrame:
        return seed_and_roll(
            self.supplied_balances,
            turnover,
            BalanceDimensions.of(self.dimensions),
            period,
        )

    def _stored(self, mart: Table, period: Period, days: Sequence[date]) -> DataFrame:
        if missing_period := get_remaining_period(self.source, mart, period):
            raise MartNotFilledError(
                f"{mart} has not been filled for {missing_period.first}"
            )
        return self.source.read(mart, days)
