"""Discover, validate and read the file drops in a table of inbox files."""

from pyspark.sql import DataFrame, SparkSession

from cardwarden.model import (
    BLACKLIST_FILE,
    INBOX_FILES,
    TERMINAL_FILE,
    TRANSACTION_FILE,
    Table,
)
from cardwarden.session import materialize
from cardwarden.sources import inbox
from cardwarden.sources.delimited import IS_UTF8, parse_fields, get_malformed_lines
from cardwarden.sources.deliveries import read_table
from cardwarden.sources.store import Store
from cardwarden.sources.workbooks import cast_cells_to_schema, find_unreadable_workbooks


def _read_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return inbox.discover_dated_drops(read_table(spark, data_dir, INBOX_FILES))


def inbox_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the three kinds of file drop by filename and parse each batch date from the name."""
    return inbox.discover_drops(read_table(spark, data_dir, INBOX_FILES)).selectExpr(
        "file_path",
        "folder",
        "kind",
        "batch_dt",
        "bigint(length(file_bytes)) as size_bytes",
    )


def inbox_day_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each branch has exactly one readable file of each kind per day."""
    drops_df = _read_drops(spark, data_dir)
    sheets_df = inbox.decode_sheets(drops_df)
    text_files_df = inbox.filter_by_kind(drops_df, TRANSACTION_FILE)
    return inbox.check_day_readiness(
        drops_df, inbox.find_unreadable_drops(sheets_df, text_files_df, IS_UTF8)
    )


def inbox_transactions_read(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Read all transaction files as text and quarantine lines that do not have seven fields."""
    lines_df = inbox.split_transaction_lines(_read_drops(spark, data_dir))
    Store(spark, root).save(
        inbox.BAD_LINES, get_malformed_lines(lines_df, TRANSACTION_FILE)
    )
    parsed_df = parse_fields(lines_df, TRANSACTION_FILE)
    return parsed_df.select("file_path", "batch_dt", *TRANSACTION_FILE.columns)


def _read_workbooks(
    spark: SparkSession, data_dir: str, layout: Table, root: str | None
) -> DataFrame:
    workbooks_df = inbox.filter_by_kind(_read_drops(spark, data_dir), layout)
    sheets_df = materialize(inbox.decode_sheets(workbooks_df), "sheets")
    Store(spark, root).save(
        inbox.get_workbook_quarantine_table(layout),
        find_unreadable_workbooks(sheets_df),
    )
    parsed_df = cast_cells_to_schema(sheets_df, layout)
    return parsed_df.select("file_path", "sheet_row", "batch_dt", *layout.columns)


def inbox_terminals_read(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Read the first sheet of every terminal workbook and quarantine unreadable files."""
    return _read_workbooks(spark, data_dir, TERMINAL_FILE, root)


def inbox_blacklist_read(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Read every blacklist workbook, cast date cells to dates and quarantine unreadable files."""
    return _read_workbooks(spark, data_dir, BLACKLIST_FILE, root)
