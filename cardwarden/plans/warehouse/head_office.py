"""Daily pipeline that reads head office files and the bank's live source tables directly."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr

from cardwarden.model import (
    BLACKLIST_FILE,
    HEAD_OFFICE_FILES,
    REPORT,
    TERMINAL_FILE,
    TRANSACTION_FILE,
    Dimension,
    Table,
)
from cardwarden.plans.warehouse.loader import Warehouse, late_days, loaded_days
from cardwarden.plans.warehouse.publishing import get_export_folder
from cardwarden.session import run_concurrently, create_work_folder
from cardwarden.sources import inbox
from cardwarden.sources.delimited import parse_fields, get_malformed_lines, read_lines
from cardwarden.sources.deliveries import (
    SOURCE_TABLES,
    AuditedSource,
    DayInputs,
    Deliveries,
    filter_by_batch_date,
    read_table,
)
from cardwarden.sources.export import read_text_export
from cardwarden.sources.files import list_files, write_files
from cardwarden.sources.folders import Folder
from cardwarden.sources.store import Snapshot
from cardwarden.sources.workbooks import cast_cells_to_schema

HELD_DAYS = Table("held_days", "batch_dt date, reason string")

# Returns the source tables as of a given day.
SourceProvider = Callable[[date], Mapping[Dimension, AuditedSource]]


def _get_readiness_errors(pending: inbox.PendingDrops) -> dict[date, str]:
    """Map each day with pending files, oldest first, to an error message (empty if ready)."""
    summary = (
        pending.drops.select("batch_dt", "kind")
        .unionByName(pending.unreadable(), allowMissingColumns=True)
        .groupBy("batch_dt")
        .agg(collect_set("kind"), F.min("file_path"))
    )
    errors = {}
    for day, kinds, unreadable in sorted(summary.collect()):
        missing = [
            f"no {kind.name} file"
            for kind in inbox.EXTENSIONS
            if kind.name not in kinds
        ]
        errors[day] = "; ".join(
            missing + [f"{unreadable} cannot be read"] * bool(unreadable)
        )
    return errors


def _get_held_days(state: Snapshot, errors: dict[date, str]) -> dict[date, str]:
    held_days, blocked_by = {}, None
    loaded = loaded_days(state)
    late = late_days(state, errors)
    for day, error in errors.items():
        if day in loaded:
            held_days[day] = "the day was loaded before these files came"
        elif day in late:
            held_days[day] = "the day was never loaded, but later days were"
        elif error or blocked_by:
            held_days[day] = error or f"waits for {blocked_by}"
            blocked_by = blocked_by or day
    return held_days


def _run_day(
    warehouse: Warehouse,
    pending: inbox.PendingDrops,
    day: date,
    sources: SourceProvider,
) -> None:
    lines = read_lines(filter_by_batch_date(pending.blocks, day), pending.folder)
    transactions = parse_fields(lines, TRANSACTION_FILE).select(
        *TRANSACTION_FILE.columns
    )
    terminals, blacklist = (
        cast_cells_to_schema(
            inbox.filter_by_kind(filter_by_batch_date(pending.sheets, day), kind), kind
        ).select(*kind.columns)
        for kind in (TERMINAL_FILE, BLACKLIST_FILE)
    )
    load = warehouse.begin_day(
        DayInputs(day, transactions, terminals, blacklist, sources(day))
    )
    steps = [
        partial(warehouse.write_day, load),
        partial(
            load.draft.append,
            inbox.BAD_LINES,
            get_malformed_lines(lines, TRANSACTION_FILE),
        ),
        partial(
            load.draft.append,
            inbox.TO_ARCHIVE,
            filter_by_batch_date(pending.drops, day),
        ),
    ]
    run_concurrently(load.draft.spark, steps)
    load.commit()


def run_drops(
    warehouse: Warehouse, inbox_dir: str, archive_dir: str, sources: SourceProvider
) -> dict[date, str]:
    """Load each new day in the inbox, oldest first, and archive its files.

    A delivery may be split into several parts. A day with a missing file type or an unreadable
    file is put on hold before any of its data is written. So are all later days, and any day on or
    before the latest loaded day. Files for held days stay in the inbox. The held days are stored
    and returned with their reasons.
    """
    store = warehouse.store
    inbox.archive_committed(store, inbox_dir, archive_dir)
    pending = inbox.inspect_folder(store.spark, inbox_dir)
    errors = _get_readiness_errors(pending)
    held_days = _get_held_days(store.snapshot(), errors)
    for day in errors:
        if day not in held_days:
            _run_day(warehouse, pending, day, sources)
            inbox.archive_committed(store, inbox_dir, archive_dir)

    draft = warehouse.begin()
    previous_rows = draft.control_rows(HELD_DAYS)
    draft.replace_control_rows(HELD_DAYS, held_days.items())
    if draft.control_rows(HELD_DAYS) != previous_rows:
        draft.commit()
    return held_days


def head_office_day_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Extract head office files from a table, load the ready days and return the exported report.

    Files archived by an earlier run are skipped. Daily snapshots of the source tables are used in
    place of the live tables.
    """
    inbox_dir = create_work_folder(spark, "inbox")
    warehouse = Warehouse(spark, root, export_dir=export_dir)
    archive_dir = Folder(spark, f"{warehouse.store.root}/archive").create()
    archived = list_files(spark, archive_dir).selectExpr("file_path as backup_path")
    files = read_table(spark, data_dir, HEAD_OFFICE_FILES)
    write_files(
        files.join(archived, expr("file_path || '.backup' = backup_path"), "left_anti"),
        inbox_dir,
    )
    deliveries = Deliveries(spark, data_dir, SOURCE_TABLES)
    run_drops(
        warehouse, inbox_dir, archive_dir, lambda day: deliveries.inputs(day).sources
    )
    state = warehouse.store.snapshot()
    folder = get_export_folder(state)
    return read_text_export(spark, folder) if folder else state.read(REPORT)
