"""A PySpark bank ledger warehouse that builds daily turnover and balances from feed files."""

from ledgermill.period import Period
from ledgermill.sources.warehouse import Warehouse

__all__ = ["Period", "Warehouse"]
