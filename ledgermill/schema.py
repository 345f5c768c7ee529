"""Warehouse table definitions: columns, keys, string lengths and partitioning.

Spellings such as ``debet``, ``reduced_cource`` and ``charasteristic`` come from the bank's
feeds and reports, and must not be changed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

STAGE = "stage"
DETAIL = "ds"
MART = "dm"
LOGS = "logs"

MONEY = "decimal(23,8)"
TOTAL = "decimal(28,8)"

# Staging stores dates as raw strings, and ints as doubles that are rounded on load.
_STAGED_TYPES = {"date": "string", "int": "double"}


@dataclass(frozen=True)
class Field:
    """A column definition and the rules for loading its staged values.

    Strings longer than ``length`` are silently truncated, unless the field is ``strict``, in which
    case the load is rejected. ``padded`` strings are space-padded to ``length``. A field that is
    not ``loaded`` keeps its stored value on update and is null on insert.
    """

    name: str
    type: str
    length: int | None = None
    required: bool = False
    strict: bool = False
    padded: bool = False
    loaded: bool = True


@dataclass(frozen=True)
class Table:
    """A table definition in a warehouse layer. ``day`` is its date partition column, if any."""

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    day: str | None = None

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def loaded_fields(self) -> list[Field]:
        """The fields populated by a load."""
        return [field for field in self.fields if field.loaded]

    @property
    def staged_fields(self) -> tuple[Field, ...]:
        """The staging fields, with no constraints or length limits and with dates as strings."""
        return tuple(
            Field(f.name, _STAGED_TYPES.get(f.type, f.type)) for f in self.fields
        )


POSTINGS = Table(
    DETAIL,
    "ft_posting_f",
    (
        Field("oper_date", "date", required=True),
        Field("credit_account_rk", "bigint", required=True),
        Field("debet_account_rk", "bigint", required=True),
        Field("credit_amount", "double"),
        Field("debet_amount", "double"),
    ),
    day="oper_date",
)

SUPPLIED_BALANCES = Table(
    DETAIL,
    "ft_balance_f",
    (
        Field("on_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("currency_rk", "bigint"),
        Field("balance_out", "double"),
    ),
    key=("account_rk", "on_date"),
    day="on_date",
)

ACCOUNTS = Table(
    DETAIL,
    "md_account_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("account_number", "string", 20, required=True),
        Field("char_type", "string", 1, required=True),
        Field("currency_rk", "bigint", required=True),
        Field("currency_code", "string", 3, required=True),
    ),
    key=("account_rk", "data_actual_date"),
)

CURRENCIES = Table(
    DETAIL,
    "md_currency_d",
    (
        Field("currency_rk", "bigint", required=True),
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date"),
        Field("currency_code", "string", 3),
        Field("code_iso_char", "string", 3),
    ),
    key=("currency_rk", "data_actual_date"),
)

RATES = Table(
    DETAIL,
    "md_exchange_rate_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date"),
        Field("currency_rk", "bigint", required=True),
        Field("reduced_cource", "double"),
        Field("code_iso_num", "string", 3),
    ),
    key=("currency_rk", "data_actual_date"),
)

CHART = Table(
    DETAIL,
    "md_ledger_account_s",
    (
        Field("chapter", "string", 1, loaded=False),
        Field("chapter_name", "string", 16),
        Field("section_number", "int"),
        Field("section_name", "string", 22),
        Field("subsection_name", "string", 21),
        Field("ledger1_account", "int"),
        Field("ledger1_account_name", "string", 47),
        Field("ledger_account", "bigint", required=True),
        Field("ledger_account_name", "string", 153, strict=True),
        Field("characteristic", "string", 1, padded=True),
        Field("is_resident", "int", loaded=False),
        Field("is_reserve", "int", loaded=False),
        Field("is_reserved", "int", loaded=False),
        Field("is_loan", "int", loaded=False),
        Field("id_reserved_assets", "int", loaded=False),
        Field("id_overdue", "int", loaded=False),
        Field("is_interest", "int", loaded=False),
        Field("pair_account", "string", 5, loaded=False),
        Field("start_date", "date", required=True),
        Field("end_date", "date"),
        Field("is_rub_only", "int", loaded=False),
        Field("mit_term", "string", 1, loaded=False),
        Field("min_term_measure", "string", 1, loaded=False),
        Field("max_term", "string", 1, loaded=False),
        Field("max_term_measure", "string", 1, loaded=False),
        Field("ledger_acc_ful_name_tarnsit", "string", 1, loaded=False),
        Field("is_revaluation", "string", 1, loaded=False),
        Field("is_correct", "string", 1, loaded=False),
    ),
    key=("ledger_account", "start_date"),
)

DETAIL_TABLES = (POSTINGS, SUPPLIED_BALANCES, ACCOUNTS, CURRENCIES, RATES, CHART)

FEED_LINES = Table(
    STAGE,
    "feed_lines",
    (
        Field("feed", "string"),
        Field("file_id", "bigint"),
        Field("line_no", "bigint"),
        Field("raw_line", "binary"),
    ),
)

# Feed files for multiple nightly batches. ``night`` is the last business day that a batch closes.
FEED_NIGHTS = Table(STAGE, "feed_nights", (*FEED_LINES.fields, Field("night", "date")))

# Staging table for each detail table's feed records. ``unreadable`` holds the parse error for an
# invalid number or malformed record, and ``<column>_read`` holds each date column's parsed value.
# ``cells`` holds the raw record, if staging was configured to retain it.
STAGED_FEEDS = {
    table: Table(
        STAGE,
        table.name,
        (
            Field("file_id", "bigint"),
            Field("line_no", "bigint"),
            *(
                staged
                for staged, field in zip(table.staged_fields, table.fields)
                if field.loaded
            ),
            Field("unreadable", "string"),
            *(
                Field(f"{f.name}_read", "date")
                for f in table.loaded_fields
                if f.type == "date"
            ),
            Field("cells", "array<string>"),
        ),
    )
    for table in DETAIL_TABLES
}

# Quarantine table for each detail table, holding staged records from rejected nightly batches.
REJECTED_FEEDS = {
    table: Table(
        STAGE,
        f"{table.name}_rejected",
        (*staging.fields, Field("night", "date")),
        day="night",
    )
    for table, staging in STAGED_FEEDS.items()
}

# Staging table for each detail table's backlog of dated, already parsed deliveries.
DELIVERIES = {
    table: Table(STAGE, name, (*table.staged_fields, Field("delivery_date", "date")))
    for table, name in (
        (POSTINGS, "stg_posting"),
        (SUPPLIED_BALANCES, "stg_balance"),
        (ACCOUNTS, "stg_account"),
        (RATES, "stg_exchange_rate"),
        (CHART, "stg_ledger_account"),
    )
}

TURNOVER_MEASURES = (
    "credit_amount",
    "credit_amount_rub",
    "debet_amount",
    "debet_amount_rub",
)

TURNOVER = Table(
    MART,
    "account_turnover_f",
    (
        Field("on_date", "date"),
        Field("account_rk", "bigint"),
        *(Field(measure, MONEY) for measure in TURNOVER_MEASURES),
    ),
    key=("on_date", "account_rk"),
    day="on_date",
)

# The same turnover table with a ``stale`` flag for rows not produced by their day's latest refresh.
FLAGGED_TURNOVER = replace(
    TURNOVER, fields=(*TURNOVER.fields, Field("stale", "boolean"))
)

BALANCES = Table(
    MART,
    "account_balance_f",
    (
        Field("on_date", "date"),
        Field("account_rk", "bigint"),
        Field("balance_out", "double"),
        Field("balance_out_rub", "double"),
    ),
    key=("on_date", "account_rk"),
    day="on_date",
)

# Each account's latest balance mart row before ``carried_to``, the start date of a roll-forward.
CARRIED_BALANCES = Table(
    MART,
    "carried_balances",
    (*BALANCES.fields, Field("carried_to", "date")),
    key=("account_rk",),
    day="carried_to",
)

# Supplied balances not yet merged into the balance mart. New or changed rows (``is_new``) are
# upserted; the others are inserted only if the mart has no matching row.
PENDING_BALANCES = Table(
    MART,
    "pending_balances",
    (*BALANCES.fields[:3], Field("is_new", "boolean")),
    key=BALANCES.key,
)

AMBIGUOUS_ACCOUNTS = Table(
    MART,
    "ambiguous_accounts",
    (Field("account_rk", "bigint"), Field("reason", "string")),
    key=("account_rk",),
)

FORM_101_FIGURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
FORM_101_PARTS = ("rub", "val", "total")

FORM_101 = Table(
    MART,
    "dm_f101_round_f",
    (
        Field("from_date", "date"),
        Field("to_date", "date"),
        Field("chapter", "string"),
        Field("ledger_account", "string"),
        Field("charasteristic", "string"),
        *(
            Field(f"{prefix}{measure}_{suffix}", TOTAL)
            for measure in FORM_101_FIGURES
            for suffix in FORM_101_PARTS
            for prefix in ("", "r_")
        ),
    ),
    key=("from_date", "to_date", "ledger_account", "charasteristic"),
    day="from_date",
)

RUN_LOG = Table(
    LOGS,
    "log_stg",
    (
        Field("schema_name", "string"),
        Field("table_name", "string"),
        Field("status", "string"),
        Field("message", "string"),
        Field("start_etl", "timestamp"),
        Field("end_etl", "timestamp"),
    ),
)

# Each feed's currently staged files or, if it has no staging table, the files from its last load.
CONSUMED_FILES = Table(
    LOGS,
    "consumed_files",
    (
        Field("feed", "string"),
        Field("file_id", "bigint"),
        Field("encoding", "string"),
        Field("digest", "bigint"),
        Field("night", "date"),
    ),
    key=("feed", "file_id"),
)

# Tables created by a warehouse reset. The balance mart is excluded because seeding creates it.
INITIAL_TABLES = (*DETAIL_TABLES, TURNOVER, FORM_101, RUN_LOG, CONSUMED_FILES)
