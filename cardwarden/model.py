"""Schema definitions for all input and warehouse tables."""

from collections.abc import Sequence
from dataclasses import dataclass, field

# Sentinel end date for the current version of a record.
OPEN_END = "5999-12-31 00:00:00"


@dataclass(frozen=True)
class Table:
    """A table's name, DDL schema and date partition column.

    If ``day_column`` is not in the schema, it only partitions the files and is hidden from readers.
    """

    name: str
    schema: str
    day_column: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split(" ", 1) for column in self.schema.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def only(self, columns: Sequence[str]) -> "Table":
        """Return a table definition with only the given columns."""
        return Table(
            self.name, ", ".join(f"{name} {self.types[name]}" for name in columns)
        )


# Source files delivered by the offices, with fields in file order.

TRANSACTION_FILE = Table(
    "transactions",
    "transaction_id string, transaction_date string, amount string, card_num string, "
    "oper_type string, oper_result string, terminal string",
)
TERMINAL_FILE = Table(
    "terminals",
    "terminal_id string, terminal_type string, terminal_city string, terminal_address string",
)
BLACKLIST_FILE = Table("passport_blacklist", "entry_dt date, passport_num string")

# Input batches stored as Parquet; batch_dt is the business date that a row was delivered for.

_AUDIT_SCHEMA = "create_dt timestamp_ntz, update_dt timestamp_ntz, batch_dt date"
_CLIENT_SCHEMA = (
    "client_id string, last_name string, first_name string, patronymic string, "
    "date_of_birth date, passport_num string, passport_valid_to date, phone string"
)

TXN_DROPS = Table("txn_drops", f"{TRANSACTION_FILE.schema}, batch_dt date")
TERMINAL_DROPS = Table("terminal_drops", f"{TERMINAL_FILE.schema}, batch_dt date")
BLACKLIST_DROPS = Table("blacklist_drops", f"{BLACKLIST_FILE.schema}, batch_dt date")
CARD_SOURCE = Table("card_source", f"card_num string, account string, {_AUDIT_SCHEMA}")
ACCOUNT_SOURCE = Table(
    "account_source", f"account string, valid_to date, client string, {_AUDIT_SCHEMA}"
)
CLIENT_SOURCE = Table("client_source", f"{_CLIENT_SCHEMA}, {_AUDIT_SCHEMA}")
INBOX_FILES = Table(
    "inbox_files", "file_path string, arrived_at timestamp_ntz, file_bytes binary"
)
HEAD_OFFICE_FILES = Table("head_office_files", INBOX_FILES.schema)
DISPUTES = Table(
    "disputes",
    "dispute_id bigint, transaction_id string, opened_at timestamp_ntz, outcome string",
)

# Warehouse tables.

FACT_SCHEMA = (
    "trans_id bigint, trans_date timestamp_ntz, card_num string, oper_type string, "
    "amt decimal(10,2), oper_result string, terminal string"
)
FACT_COLUMNS = Table("fact", FACT_SCHEMA).columns
ERROR_FLAGS_SCHEMA = "bad_id boolean, bad_date boolean, bad_amount boolean"
VALIDITY_SCHEMA = (
    "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"
)

FACTS = Table("fact_transactions", f"{FACT_SCHEMA}, batch_dt date", "batch_dt")
QUARANTINE = Table(
    "quarantine_transactions", f"{TXN_DROPS.schema}, {ERROR_FLAGS_SCHEMA}", "batch_dt"
)
BLACKLIST = Table(
    "fact_blacklist", "passport_num string, entry_dt date, batch_dt date", "batch_dt"
)
WATERMARKS = Table(
    "load_marks", "schema_name string, table_name string, last_update_dt timestamp_ntz"
)
REPORT = Table(
    "fraud_report",
    "event_dt timestamp_ntz, passport string, fio string, phone string, event_type string, "
    "report_dt date",
    "report_dt",
)

# This warehouse's schema_name in the watermark table, which may be shared with other users.
WATERMARK_SCHEMA_NAME = "dwh"


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 history table and its source. The first history column is the business key."""

    history: Table
    source: Table
    renames: dict[str, str] = field(default_factory=dict, compare=False)

    @property
    def name(self) -> str:
        return self.history.name

    @property
    def key(self) -> str:
        return self.history.columns[0]

    @property
    def attributes(self) -> list[str]:
        """The history columns, excluding the key and the three validity columns."""
        return self.history.columns[1:-3]

    def source_name(self, column: str) -> str:
        """Return the source column name for a history column."""
        return {new: old for old, new in self.renames.items()}.get(column, column)


def _make_history_table(name: str, columns_ddl: str) -> Table:
    """Define an SCD Type 2 table, partitioned by the date each version became immutable."""
    return Table(name, f"{columns_ddl}, {VALIDITY_SCHEMA}", day_column="settled_dt")


# The history partitions that a merge reads and overwrites: only rows with a null settled_dt.
ACTIVE_PARTITIONS = (None,)

TERMINALS = Dimension(
    _make_history_table("dim_terminals", TERMINAL_FILE.schema), TERMINAL_DROPS
)
CARDS = Dimension(
    _make_history_table("dim_cards", "card_num string, account_num string"),
    CARD_SOURCE,
    renames={"account": "account_num"},
)
ACCOUNTS = Dimension(
    _make_history_table(
        "dim_accounts", "account_num string, valid_to date, client string"
    ),
    ACCOUNT_SOURCE,
    renames={"account": "account_num"},
)
CLIENTS = Dimension(_make_history_table("dim_clients", _CLIENT_SCHEMA), CLIENT_SOURCE)

# Dimensions whose source rows have audit timestamps.
AUDITED_DIMENSIONS = (CARDS, ACCOUNTS, CLIENTS)
DIMENSIONS = (TERMINALS, *AUDITED_DIMENSIONS)

# State inherited from the legacy loader.

STORED_CARDS = Table("stored_card_hist", CARDS.history.schema)
STORED_TERMINALS = Table("stored_terminal_hist", TERMINALS.history.schema)
STORED_WATERMARKS = Table("stored_marks", WATERMARKS.schema)
