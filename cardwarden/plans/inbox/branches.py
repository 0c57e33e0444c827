"""Load each branch's file drops into that branch's warehouse.

The warehouses share their tables, with ``folder`` as part of every key, so one set of Spark jobs
loads all ready days for all branches.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cardwarden.functions.measures import count_where, sum_amount_where
from cardwarden.functions.text import empty_to_null
from cardwarden.functions.times import midnight
from cardwarden.model import (
    BLACKLIST,
    BLACKLIST_FILE,
    FACTS,
    INBOX_FILES,
    WATERMARKS,
    TERMINAL_FILE,
    TERMINALS,
    Table,
)
from cardwarden.operators.calendars import (
    is_after_watermark,
    on_sender_days,
    build_sender_calendars,
)
from cardwarden.operators.marks import advance_marks
from cardwarden.operators.snapshots import merge_sender_snapshots
from cardwarden.session import materialize, run_concurrently, create_work_folder
from cardwarden.sources import inbox
from cardwarden.sources.delimited import read_lines
from cardwarden.sources.deliveries import read_table
from cardwarden.sources.files import write_files
from cardwarden.sources.store import Draft, Store
from cardwarden.sources.workbooks import cast_cells_to_schema

_BRANCH_DAY_KEYS = ["folder", "batch_dt"]


def _make_branch_table(table: Table, day_column: str | None = None) -> Table:
    return Table(f"branch_{table.name}", f"folder string, {table.schema}", day_column)


BRANCH_FACTS = _make_branch_table(FACTS, "batch_dt")
BRANCH_BLACKLIST = _make_branch_table(BLACKLIST, "batch_dt")
BRANCH_TERMINALS = _make_branch_table(TERMINALS.history)
BRANCH_WATERMARKS = Table("branch_load_marks", WATERMARKS.schema)
LOAD_LOG = Table(
    "branch_load_log",
    "folder string, batch_dt date, status string, fact_rows bigint, total_amt decimal(20,2), "
    "blacklist_rows bigint, versions_opened bigint, versions_deleted bigint",
)


def _get_branch_watermarks(
    watermarks_df: DataFrame, table: Table, alias: str
) -> DataFrame:
    """Return each branch's watermark for a table. ``schema_name`` holds the branch's folder."""
    table_watermarks_df = watermarks_df.filter(col("table_name") == table.name)
    return table_watermarks_df.selectExpr(
        "schema_name as folder", f"last_update_dt as {alias}"
    )


def schedule_days(readiness_df: DataFrame, watermarks_df: DataFrame) -> DataFrame:
    """Flag each branch's new days as ``due``, stopping before the first one that is not ready."""
    window_sql = "over (partition by folder order by batch_dt)"
    return (
        readiness_df.join(
            _get_branch_watermarks(watermarks_df, TERMINALS.history, "resume_at"),
            "folder",
            "left",
        )
        .selectExpr(
            *_BRANCH_DAY_KEYS, "ready", "(batch_dt < resume_at) is not true as is_new"
        )
        .selectExpr(
            *_BRANCH_DAY_KEYS,
            f"is_new and every(ready or not is_new) {window_sql} as due",
        )
    )


def _get_new_blacklist_entries(
    blacklist_df: DataFrame, watermarks_df: DataFrame
) -> DataFrame:
    entry_timestamp = midnight("entry_dt")
    calendar_df = (
        build_sender_calendars(blacklist_df, "folder", entry_timestamp)
        .join(
            _get_branch_watermarks(watermarks_df, BLACKLIST, "stored_dt"),
            "folder",
            "left",
        )
        .selectExpr(*_BRANCH_DAY_KEYS, "greatest(mark_dt, stored_dt) as mark_dt")
    )
    new_entries_df = on_sender_days(blacklist_df, calendar_df, "folder").filter(
        is_after_watermark(entry_timestamp)
    )
    return new_entries_df.withColumn("passport_num", empty_to_null("passport_num"))


def _compute_daily_totals(
    due_days_df: DataFrame,
    facts_df: DataFrame,
    blacklist_df: DataFrame,
    terminals_df: DataFrame,
) -> DataFrame:
    """Compute load metrics and the latest event and entry times for each branch's due days."""
    dfs = [
        due_days_df.selectExpr(*_BRANCH_DAY_KEYS, "true as is_due"),
        facts_df.selectExpr(*_BRANCH_DAY_KEYS, "true as is_fact", "amt", "trans_date"),
        blacklist_df.selectExpr(*_BRANCH_DAY_KEYS, "entry_dt"),
        terminals_df.selectExpr(
            "folder", "cast(effective_from as date) as batch_dt", "deleted_flg"
        ),
    ]
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
        .groupBy(*_BRANCH_DAY_KEYS)
        .agg(
            expr("if(any(is_due), 'LOADED', null) as status"),
            count_where("is_fact").alias("fact_rows"),
            sum_amount_where().alias("total_amt"),
            expr("count(entry_dt) as blacklist_rows"),
            count_where("deleted_flg = 'N'").alias("versions_opened"),
            count_where("deleted_flg = 'Y'").alias("versions_deleted"),
            expr("max(trans_date) as last_event"),
            expr("max(entry_dt) as last_entry"),
        )
        .filter("status is not null")
    )


def _load_days(
    draft: Draft, pending: inbox.PendingDrops, due_days_df: DataFrame
) -> None:
    drops_df, blocks_df, sheets_df = (
        on_sender_days(df, due_days_df, "folder")
        for df in (pending.drops, pending.blocks, pending.sheets)
    )
    lines_df = read_lines(blocks_df, pending.folder)
    watermarks_df = draft.read(BRANCH_WATERMARKS)
    snapshots_df, blacklist_df = (
        cast_cells_to_schema(inbox.filter_by_kind(sheets_df, layout), layout)
        for layout in (TERMINAL_FILE, BLACKLIST_FILE)
    )
    history_df = draft.read(BRANCH_TERMINALS)
    merged_df = merge_sender_snapshots(
        history_df, snapshots_df, TERMINALS, due_days_df, "folder"
    )
    facts_df, new_entries_df, terminals_df, *_ = run_concurrently(
        draft.spark,
        [
            lambda: draft.append(BRANCH_FACTS, inbox.parse_transaction_lines(lines_df)),
            lambda: draft.append(
                BRANCH_BLACKLIST,
                _get_new_blacklist_entries(blacklist_df, watermarks_df),
            ),
            lambda: draft.replace(BRANCH_TERMINALS, merged_df),
            lambda: draft.append(inbox.BAD_LINES, inbox.get_rejected_lines(lines_df)),
            lambda: draft.replace(inbox.TO_ARCHIVE, drops_df),
        ],
    )
    totals_df = _compute_daily_totals(
        due_days_df, facts_df, new_entries_df, terminals_df
    )
    new_watermarks_df = totals_df.selectExpr(
        "folder as schema_name",
        f"""stack(3,
            '{FACTS.name}', last_event,
            '{BLACKLIST.name}', cast(last_entry as timestamp_ntz),
            '{TERMINALS.name}', cast(batch_dt + 1 as timestamp_ntz)
        ) as (table_name, last_update_dt)""",
    )
    run_concurrently(
        draft.spark,
        [
            lambda: draft.append(LOAD_LOG, totals_df),
            lambda: draft.replace(
                BRANCH_WATERMARKS, advance_marks(watermarks_df, new_watermarks_df)
            ),
        ],
    )


def load_inbox(store: Store, inbox_dir: str, archive_dir: str) -> DataFrame:
    """Load each branch's ready days in order, archive their files and return each day's status.

    Loading stops before a branch's first day with a missing, duplicate or unreadable file. That day
    and all later ones are HELD: nothing is written and their files stay in the inbox, as do files
    dated before the branch's watermark. Days loaded by this or any earlier run are marked LOADED.
    """
    inbox.archive_committed(store, inbox_dir, archive_dir)
    pending = inbox.inspect_folder(store.spark, inbox_dir)
    draft = store.begin()
    readiness_df = inbox.check_day_readiness(pending.drops, pending.unreadable())
    schedule_df = materialize(
        schedule_days(readiness_df, draft.read(BRANCH_WATERMARKS)), "days"
    )
    due_days_df = schedule_df.filter("due").select(*_BRANCH_DAY_KEYS)
    if not due_days_df.isEmpty():
        _load_days(draft, pending, due_days_df)
        draft.commit()
        inbox.archive_committed(store, inbox_dir, archive_dir)
    loaded_df = draft.read(LOAD_LOG)
    held_df = schedule_df.join(loaded_df, _BRANCH_DAY_KEYS, "left_anti").selectExpr(
        *_BRANCH_DAY_KEYS, "'HELD' as status"
    )
    return loaded_df.unionByName(held_df, allowMissingColumns=True)


def inbox_to_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Unpack a table of inbox files into folders, then load and archive each branch's drops."""
    inbox_dir = create_work_folder(spark, "inbox")
    write_files(read_table(spark, data_dir, INBOX_FILES), inbox_dir)
    store = Store(spark, root)
    return load_inbox(store, inbox_dir, f"{store.root}/archive")
