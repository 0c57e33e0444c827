"""Discover and read the file drops in an inbox, and check each daily batch for completeness."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cardwarden.functions.measures import count_where
from cardwarden.functions.text import parse_date
from cardwarden.model import BLACKLIST_FILE, TERMINAL_FILE, TRANSACTION_FILE, Table
from cardwarden.operators.transactions import (
    ERROR_NAMES_SQL,
    get_malformed_transactions,
    parse_transactions,
)
from cardwarden.session import materialize, run_concurrently
from cardwarden.sources.delimited import (
    parse_fields,
    split_into_blocks,
    get_malformed_lines,
    split_lines,
)
from cardwarden.sources.files import archive_files, list_files, with_content
from cardwarden.sources.store import Store
from cardwarden.sources.workbooks import decode_workbooks, find_unreadable_workbooks

# Drop file names start with the file type and end with _DDMMYYYY and this extension.
EXTENSIONS = {TRANSACTION_FILE: ".csv", TERMINAL_FILE: ".xlsx", BLACKLIST_FILE: ".xlsx"}

BAD_LINES = Table(
    "quarantine_lines",
    "file_path string, line_number bigint, line string, reason string, batch_dt date",
    "batch_dt",
)
TO_ARCHIVE = Table("files_to_archive", "file_path string")


def get_workbook_quarantine_table(file_type: Table) -> Table:
    """Return the quarantine table for unreadable workbooks of the given type."""
    return Table(
        f"quarantine_{file_type.name}_files",
        "file_path string, batch_dt date, error string",
    )


def discover_drops(files: DataFrame) -> DataFrame:
    """Match drops by file name, adding ``folder``, ``kind`` and ``batch_dt`` (null if undated)."""
    when_clauses = " ".join(
        f"when startswith(name, '{file_type.name}') and endswith(name, '{extension}') then '{file_type.name}'"
        for file_type, extension in EXTENSIONS.items()
    )
    parsed_paths = files.selectExpr(
        "*",
        "substring_index(file_path, '/', -1) as name",
        r"regexp_extract(file_path, r'_(\d{8})\.[a-z]+\z') as stamp",
    )
    batch_date = parse_date(
        "concat_ws('-', substr(stamp, 5), substr(stamp, 3, 2), substr(stamp, 1, 2))"
    )
    return parsed_paths.select(
        *files.columns,
        expr("left(file_path, length(file_path) - length(name) - 1) as folder"),
        expr(f"case {when_clauses} end as kind"),
        batch_date.alias("batch_dt"),
    ).filter("kind is not null")


def discover_dated_drops(files: DataFrame) -> DataFrame:
    return discover_drops(files).filter("batch_dt is not null")


def filter_by_kind(drops: DataFrame, *file_types: Table) -> DataFrame:
    return drops.filter(col("kind").isin([file_type.name for file_type in file_types]))


def split_transaction_lines(drops: DataFrame) -> DataFrame:
    return split_lines(filter_by_kind(drops, TRANSACTION_FILE))


def parse_transaction_lines(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into transaction facts, keeping the file metadata columns."""
    return parse_transactions(parse_fields(lines, TRANSACTION_FILE))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines rejected by ``parse_transaction_lines``, with a ``reason`` column."""
    malformed_lines = get_malformed_lines(lines, TRANSACTION_FILE)
    malformed_txns = get_malformed_transactions(parse_fields(lines, TRANSACTION_FILE))
    return malformed_lines.union(
        malformed_txns.selectExpr(*malformed_lines.columns[:-1], ERROR_NAMES_SQL)
    )


def decode_sheets(drops: DataFrame) -> DataFrame:
    """Decode the terminal and blacklist workbooks into cells."""
    workbooks = filter_by_kind(drops, TERMINAL_FILE, BLACKLIST_FILE).drop("arrived_at")
    return decode_workbooks(workbooks, width=len(TERMINAL_FILE.columns))


def find_unreadable_drops(
    sheets: DataFrame, text_files: DataFrame, is_utf8: str = "is_utf8"
) -> DataFrame:
    """Return the workbooks that could not be decoded and the text files that are not UTF-8."""
    columns = ["folder", "batch_dt", "file_path"]
    non_utf8_files = text_files.filter(f"not {is_utf8}").select(*columns).distinct()
    return find_unreadable_workbooks(sheets).select(*columns).union(non_utf8_files)


@dataclass(frozen=True)
class PendingDrops:
    """A folder's dated ``drops``, with their text file ``blocks`` and decoded ``sheets``."""

    folder: str
    drops: DataFrame
    blocks: DataFrame
    sheets: DataFrame

    def unreadable(self) -> DataFrame:
        return find_unreadable_drops(self.sheets, self.blocks)


def inspect_folder(spark: SparkSession, folder: str) -> PendingDrops:
    """List and validate a folder's drops once, so files arriving mid-run do not affect the load."""
    drops = materialize(discover_dated_drops(list_files(spark, folder)), "drops")
    workbooks = with_content(
        filter_by_kind(drops, TERMINAL_FILE, BLACKLIST_FILE), folder
    )
    actions = [
        lambda: materialize(
            split_into_blocks(filter_by_kind(drops, TRANSACTION_FILE), folder), "blocks"
        ),
        lambda: materialize(decode_sheets(workbooks), "sheets"),
    ]
    return PendingDrops(folder, drops, *run_concurrently(spark, actions))


def check_day_readiness(drops: DataFrame, unreadable_drops: DataFrame) -> DataFrame:
    """Check that each folder and batch date has exactly one drop of each type, all readable."""
    arrivals = drops.select("folder", "batch_dt", "kind", "arrived_at")
    unreadable_flags = unreadable_drops.selectExpr(
        "folder", "batch_dt", "true as unreadable"
    )
    count_columns = {
        "transaction_files": TRANSACTION_FILE,
        "terminal_files": TERMINAL_FILE,
        "blacklist_files": BLACKLIST_FILE,
    }
    return (
        arrivals.unionByName(unreadable_flags, allowMissingColumns=True)
        .groupBy("folder", "batch_dt")
        .agg(
            *[
                count_where(f"kind = '{file_type.name}'").alias(name)
                for name, file_type in count_columns.items()
            ],
            count_where("unreadable").alias("unreadable_files"),
            expr("max(arrived_at) as last_arrived_at"),
        )
        .selectExpr(
            "* except (last_arrived_at)",
            f"{' and '.join(f'{name} = 1' for name in count_columns)} and unreadable_files = 0 as ready",
            "last_arrived_at",
        )
    )


def archive_committed(store: Store, inbox_dir: str, archive_dir: str) -> None:
    """Archive the files that the latest commit lists in ``TO_ARCHIVE``, and clear the list.

    A load commits that list atomically with the files' rows, so a file is never archived before it
    is loaded. After a crash, the next run archives the remaining files instead of reloading them.
    """
    draft = store.begin()
    if draft.has(TO_ARCHIVE):
        archive_files(draft.read(TO_ARCHIVE), inbox_dir, archive_dir)
        draft.forget(TO_ARCHIVE)
        draft.commit()
