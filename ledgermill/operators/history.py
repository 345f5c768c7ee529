"""Point-in-time lookups of accounts, currencies and exchange rates.

A range join on key and date compares each row with every version of its key. For keys with many
versions, dates are therefore assigned round-robin to buckets (slots). Each version is replicated
to the buckets of the dates it covers, and a row is compared only with the versions in its bucket.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame

from ledgermill.functions.dates import covers_day
from ledgermill.operators import intervals
from ledgermill.operators.intervals import END, START
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.merge import get_latest_records
from ledgermill.operators.sizing import fits_broadcast, estimate_size_bytes
from ledgermill.schema import ACCOUNTS, CURRENCIES, RATES, Table

_SLOTS = 128
_FEW_VERSIONS_THRESHOLD = 16
_MAX_SLOTTED_KEYS = 10_000


@dataclass(frozen=True)
class History:
    """The effective-dated versions of each ``key`` in a dimension.

    Attributes:
        size: Upper bound on the size of ``versions`` in bytes, used to decide whether to broadcast.
        slotted: SQL predicate selecting the bucketed keys, with a ``{key}`` column placeholder.
    """

    versions: DataFrame
    key: str
    size: int
    slotted: str | None = None

    @classmethod
    def of_accounts(cls, accounts: DataFrame) -> History:
        """Build a history from account table rows."""
        return cls(accounts, "account_rk", estimate_size_bytes(accounts))

    @classmethod
    def of_currencies(cls, currencies: DataFrame) -> History:
        """Build a history from currency table rows."""
        return cls(currencies, "currency_rk", estimate_size_bytes(currencies))

    @classmethod
    def of_rates(cls, rates: DataFrame) -> History:
        """Build a history from rate table rows, bucketing every key as rates may change daily."""
        return cls(rates, "currency_rk", estimate_size_bytes(rates), slotted="true")

    def newest(self) -> DataFrame:
        """Return the version with the latest start date per key, regardless of its end date."""
        return get_latest_records(self.versions, [self.key], START)

    def as_of(self, day: date) -> DataFrame:
        """Return the version valid on ``day`` for each key, preferring the latest start date."""
        return get_latest_records(
            self.versions.filter(covers_day(f"DATE'{day}'")), [self.key], START
        )

    def without_overlaps(self) -> History:
        """Return the history with overlaps resolved in favour of the latest start date."""
        resolved_df = intervals.resolve_overlaps(self.versions, self.key)
        return replace(self, versions=resolved_df, size=2 * self.size)

    def coverage(self) -> History:
        """Return a history with one version per contiguous validity interval of each key."""
        return replace(self, versions=intervals.spans(self.versions, [self.key]))

    def indexed(self) -> History:
        """Return the history with bucketing enabled for the keys that have the most versions.

        Finding those keys scans the versions, which pays off before joining unaggregated postings.
        """
        version_counts = (
            self.versions.groupBy(self.key)
            .count()
            .filter(f"count > {_FEW_VERSIONS_THRESHOLD}")
        )
        top_key_counts = version_counts.orderBy("count", ascending=False).take(
            _MAX_SLOTTED_KEYS
        )
        key_literals = ", ".join(f"{key}L" for key, _ in top_key_counts)
        return (
            replace(self, slotted=f"{{key}} IN ({key_literals})")
            if key_literals
            else self
        )

    def _slots_of(self, key: str) -> str:
        return f"IF({self.slotted.format(key=key)}, {_SLOTS}, 1)"

    @cached_property
    def _listed_size(self) -> int:
        """Upper bound on the size in bytes after replicating each version to its buckets.

        The replication factor is measured only if worst-case replication is all that would
        prevent a broadcast.
        """
        spark = self.versions.sparkSession
        worst_case_bytes = self.size * (_SLOTS if self.slotted else 1)
        if fits_broadcast(spark, worst_case_bytes) or not fits_broadcast(
            spark, self.size
        ):
            return worst_case_bytes
        replication_expr = f"ceil(avg(least(datediff({END}, {START}) + 1, {self._slots_of(self.key)})))"
        return self.size * (
            intervals.drop_empty_intervals(self.versions)
            .selectExpr(replication_expr)
            .first()[0]
            or 0
        )

    def attach(
        self,
        df: DataFrame,
        date_expr: str,
        *columns: str,
        how: str = "inner",
        key: str | None = None,
        skewed: bool = True,
        key_source: DataFrame | None = None,
    ) -> DataFrame:
        """Join each row to every version of its key that is valid on ``date_expr``.

        Args:
            columns: SQL expressions over the version's columns to add to the result.
            key: The join key column in ``df``, if its name differs from the history's key.
            how, skewed, key_source: See :func:`ledgermill.operators.joins.lookup_join`.
        """
        key = key or self.key
        condition = f"{date_expr} BETWEEN _from AND _to"
        lookup_df = intervals.drop_empty_intervals(self.versions).selectExpr(
            f"{self.key} AS {key}", f"{START} AS _from", f"{END} AS _to", *columns
        )
        if self.slotted:
            num_slots = self._slots_of(key)
            offsets = f"sequence(0, least(datediff(_to, _from), {num_slots} - 1))"
            slot_ids = f"transform({offsets}, step -> pmod(unix_date(_from) + step, {num_slots}))"
            lookup_df = lookup_df.selectExpr(
                "*", f"explode({slot_ids}) AS _listed_slot"
            )
            df = df.selectExpr(
                "*", f"pmod(unix_date({date_expr}), {num_slots}) AS _slot"
            )
            condition += " AND _slot = _listed_slot"
        return lookup_join(
            df,
            lookup_df,
            [key],
            how,
            condition=condition,
            table_size=self._listed_size,
            skewed=skewed,
            key_source=key_source,
        ).drop("_from", "_to", "_slot", "_listed_slot")


class TableSource(Protocol):
    """A source of tables, such as a warehouse or an extract."""

    def read(self, table: Table) -> DataFrame:
        """Read the table as a DataFrame."""


@dataclass(frozen=True)
class Dimensions:
    """The account, currency and rate histories used to value turnover and balances."""

    accounts: History
    currencies: History
    rates: History

    @classmethod
    def read_from(cls, source: TableSource) -> Dimensions:
        """Read the dimension histories from ``source``."""
        return cls(
            History.of_accounts(source.read(ACCOUNTS)),
            History.of_currencies(source.read(CURRENCIES)),
            History.of_rates(source.read(RATES)),
        )
