"""Streaming loads for transaction facts, terminal history and hourly aggregates.

``sittings`` is the maximum number of streaming runs that ``replay`` splits the input across.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cardwarden.functions.measures import REJECTED, SUCCEEDED, sum_amount_where
from cardwarden.functions.times import cast_to_date, moment, start_of_hour
from cardwarden.model import (
    FACT_COLUMNS,
    FACT_SCHEMA,
    INBOX_FILES,
    TERMINAL_DROPS,
    TERMINALS,
    TRANSACTION_FILE,
    TXN_DROPS,
    ACTIVE_PARTITIONS,
    Table,
)
from cardwarden.operators.calendars import collect_distinct_days
from cardwarden.operators.history import finalize_versions, format_validity_dates
from cardwarden.operators.skew import join_null_safe
from cardwarden.operators.snapshots import merge_snapshots
from cardwarden.operators.transactions import parse_transactions
from cardwarden.plans.warehouse.loader import late_days, loaded_days, record_loaded_day
from cardwarden.session import listing_in_few_tasks, materialize, run_concurrently
from cardwarden.sources import inbox
from cardwarden.sources.delimited import split_into_blocks, read_lines
from cardwarden.sources.deliveries import read_table
from cardwarden.sources.files import list_files, write_files
from cardwarden.sources.folders import Folder
from cardwarden.sources.store import Draft, Store
from cardwarden.streaming.runner import replay, start_stream

FILE_FACTS = Table(
    "file_transactions", f"file_path string, batch_dt date, {FACT_SCHEMA}", "batch_dt"
)
DISTINCT_FACTS = Table(
    "distinct_transactions",
    f"{FACT_SCHEMA}, first_batch_dt date, event_day date",
    "event_day",
)
TERMINAL_HOURS = Table(
    "terminal_hours",
    "terminal string, hour_start timestamp_ntz, txn_count bigint, reject_count bigint, "
    "success_amt decimal(20,2), event_day date",
    "event_day",
)

LOADED_FILES = Table("loaded_files", "file_path string, batch_dt date", "batch_dt")
LATE_SNAPSHOTS = Table("late_terminal_snapshots", TERMINAL_DROPS.schema, "batch_dt")

FILES_PER_BATCH = 10_000


def append_files(inbox_dir: str, draft: Draft, files: DataFrame) -> None:
    """Append facts and rejected lines from new transaction files and queue the files for archiving.

    A file redelivered under an already loaded path is skipped and stays in the inbox.
    """
    txn_files_df = materialize(
        inbox.filter_by_kind(inbox.discover_dated_drops(files), TRANSACTION_FILE),
        "drops",
    )
    loaded_files_df = draft.read(
        LOADED_FILES, collect_distinct_days(txn_files_df, "batch_dt")
    )
    new_files_df = txn_files_df.join(loaded_files_df, "file_path", "left_anti")
    if new_files_df.isEmpty():
        return
    lines_df = read_lines(
        materialize(split_into_blocks(new_files_df, inbox_dir), "blocks"), inbox_dir
    )
    outputs = {
        FILE_FACTS: inbox.parse_transaction_lines(lines_df),
        inbox.BAD_LINES: inbox.get_rejected_lines(lines_df),
        LOADED_FILES: new_files_df,
        inbox.TO_ARCHIVE: new_files_df,
    }
    run_concurrently(
        draft.spark, [partial(draft.append, *entry) for entry in outputs.items()]
    )


def ingest_drops(
    store: Store,
    inbox_dir: str,
    archive_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Load each transaction file in the inbox directory tree exactly once, then archive it.

    The stream reads only file metadata, in bounded batches, and tracks seen files for a week. It
    ignores older files and directories whose names start with ``_`` or ``.``, so a final batch
    pass lists the remaining files and loads them with the same handler.
    """
    location = Folder(store.spark, inbox_dir).location
    handler = partial(append_files, inbox_dir)
    archive_files = partial(inbox.archive_committed, store, inbox_dir, archive_dir)
    archive_files()
    with listing_in_few_tasks(store.spark):
        files_df = store.spark.readStream.load(
            location,
            format="binaryFile",
            schema="path string, modificationTime timestamp, length bigint, content binary",
            recursiveFileLookup=True,
            pathGlobFilter=f"{TRANSACTION_FILE.name}*{inbox.EXTENSIONS[TRANSACTION_FILE]}",
            maxFilesPerTrigger=files_per_batch,
        ).selectExpr(
            f"substring(path, {len(location) + 2}) as file_path", "length as size_bytes"
        )
        start_stream(
            files_df, store, handler, after_commit=archive_files
        ).awaitTermination()

    draft = store.begin()
    handler(draft, list_files(store.spark, inbox_dir))
    if draft.has(inbox.TO_ARCHIVE):
        draft.commit()
        archive_files()


def stream_inbox_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Replay the inbox files into a landing directory and return the ingested facts.

    The stream stops at the midpoint of the arrival times and resumes from its checkpoint.
    """
    files_df = read_table(spark, data_dir, INBOX_FILES)
    store = Store(spark, root)
    first_arrival, last_arrival = files_df.selectExpr(
        "min(arrived_at)", "max(arrived_at)"
    ).collect()[0]
    if first_arrival is not None:
        in_first_half = col("arrived_at") <= moment(
            first_arrival + (last_arrival - first_arrival) / 2
        )
        for arrival_filter in (in_first_half, ~in_first_half):
            write_files(files_df.filter(arrival_filter), f"{store.root}/landing")
            ingest_drops(store, f"{store.root}/landing", f"{store.root}/archive")
    return store.read(FILE_FACTS)


def append_unseen(draft: Draft, raw: DataFrame) -> None:
    """Deduplicate the transactions and append those not already stored.

    Duplicates share an event date, so only the batch's event-date partitions are read.
    """
    facts_df = parse_transactions(raw).withColumn(
        "event_day", cast_to_date("trans_date")
    )
    stored_df = draft.read(DISTINCT_FACTS, collect_distinct_days(facts_df, "event_day"))
    deduped_df = facts_df.groupBy(*FACT_COLUMNS, "event_day").agg(
        expr("min(batch_dt) as first_batch_dt")
    )
    draft.append(
        DISTINCT_FACTS, join_null_safe(deduped_df, stored_df, FACT_COLUMNS, "left_anti")
    )


def stream_transaction_dedup(
    spark: SparkSession, data_dir: str, root: str | None = None, sittings: int = 2
) -> DataFrame:
    """Drop resent transactions from the stream, however late they come, and keep corrections."""
    store = Store(spark, root)
    replay(read_table(spark, data_dir, TXN_DROPS), store, append_unseen, sittings)
    return store.read(DISTINCT_FACTS).drop("event_day")


def add_to_hours(draft: Draft, raw: DataFrame) -> None:
    """Add transactions to their terminals' hourly counts, rewriting only the days concerned."""
    increments_df = (
        parse_transactions(raw)
        .dropna(subset=["terminal", "trans_date"])
        .withColumns(
            {
                "hour_start": start_of_hour("trans_date"),
                "event_day": cast_to_date("trans_date"),
            }
        )
        .selectExpr(
            "terminal",
            "hour_start",
            "1 as txn_count",
            f"if({REJECTED}, 1, 0) as reject_count",
            f"if({SUCCEEDED}, amt, null) as success_amt",
            "event_day",
        )
    )
    updated_df = (
        increments_df.unionByName(
            draft.read(
                TERMINAL_HOURS, collect_distinct_days(increments_df, "event_day")
            )
        )
        .groupBy("terminal", "hour_start", "event_day")
        .agg(
            expr("sum(txn_count) as txn_count"),
            expr("sum(reject_count) as reject_count"),
            sum_amount_where("success_amt").alias("success_amt"),
        )
    )
    draft.replace_days(TERMINAL_HOURS, updated_df)


def stream_terminal_rejects(
    spark: SparkSession, data_dir: str, root: str | None = None, sittings: int = 2
) -> DataFrame:
    """Keep each terminal's transactions, rejects and turnover per clock hour up to date."""
    store = Store(spark, root)
    replay(read_table(spark, data_dir, TXN_DROPS), store, add_to_hours, sittings)
    return store.read(TERMINAL_HOURS).drop("event_day")


def merge_arrived_snapshots(draft: Draft, snapshots: DataFrame) -> None:
    """Merge full daily snapshots in date order, skipping dates that are already loaded.

    Late snapshots for skipped dates can no longer be merged and are written to ``LATE_SNAPSHOTS``.
    """
    batch_days = collect_distinct_days(snapshots, "batch_dt")
    if late_batch_days := late_days(draft, batch_days):
        draft.replace_days(
            LATE_SNAPSHOTS, snapshots.filter(col("batch_dt").isin(late_batch_days))
        )
    if new_days := sorted(
        set(batch_days) - set(late_batch_days) - set(loaded_days(draft))
    ):
        history_df = draft.read(TERMINALS.history, ACTIVE_PARTITIONS)
        new_df = snapshots.filter(col("batch_dt").isin(new_days))
        merged_df = finalize_versions(
            merge_snapshots(history_df, new_df, TERMINALS, new_days),
            max(new_days),
            datetime.max,
        )
        draft.replace_days(TERMINALS.history, merged_df, ACTIVE_PARTITIONS)
        for day in new_days:
            record_loaded_day(draft, day, state_file=None)


def stream_terminal_history(
    spark: SparkSession, data_dir: str, root: str | None = None, sittings: int = 2
) -> DataFrame:
    """Maintain terminal history as snapshots arrive, one or more days at a time."""
    store = Store(spark, root)
    snapshots_df = read_table(spark, data_dir, TERMINAL_DROPS)
    replay(snapshots_df, store, merge_arrived_snapshots, sittings)
    return format_validity_dates(store.read(TERMINALS.history))
