"""Incremental and bulk warehouse loads over all delivered batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardwarden.model import (
    BLACKLIST,
    DIMENSIONS,
    FACTS,
    REPORT,
    TXN_DROPS,
    Dimension,
    Table,
)
from cardwarden.operators.history import finalize_versions
from cardwarden.operators.report import sort_report
from cardwarden.operators.rules import RULE_INPUT_COLUMNS
from cardwarden.plans.warehouse.bulk import BulkLoad
from cardwarden.plans.warehouse.loader import Warehouse, loaded_days, record_loaded_day
from cardwarden.plans.warehouse.publishing import publish_export, stage_export
from cardwarden.plans.warehouse.stored import (
    WATERMARKED_TABLES,
    store_transactions,
    count_table_rows,
)
from cardwarden.plans.warehouse.view import WITHOUT_REPORT
from cardwarden.session import prefer_hash_joins, run_concurrently
from cardwarden.sources.deliveries import Deliveries
from cardwarden.sources.frames import constant_frame
from cardwarden.sources.mark_table import upsert_watermarks, read_watermark
from cardwarden.sources.store import commit_file_path

WATERMARK_LOG = Table(
    "mark_log", "batch_dt date, table_name string, last_update_dt timestamp_ntz"
)


def daily_warehouse_run(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load all pending daily batches and return the cumulative fraud report.

    Each daily run appends the facts, merges the four dimension histories, advances the watermarks
    and adds its rule hits to the report, evaluated on the data loaded through that day. It then
    exports the full report.
    """
    return Warehouse(spark, root).catch_up(Deliveries(spark, data_dir)).read(REPORT)


def warehouse_bulk_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Bulk load all delivered batches into an empty warehouse and return row counts per table.

    The tables, watermarks and report match those of a day-by-day load, and daily runs can resume
    from them. Each dimension history is written once rather than once per day.
    """
    bulk = BulkLoad(spark, data_dir)
    draft = Warehouse(spark, root).begin()
    if draft.version > 0:
        raise ValueError(
            f"{draft.store.root} is not empty; continue it with daily runs"
        )
    days, watermarks = bulk.run_days(), bulk.marks()
    if not days:
        return count_table_rows(draft)

    def write_history(dimension: Dimension) -> None:
        versions = finalize_versions(
            bulk.history(dimension), days[-1], watermarks[dimension.name]
        )
        draft.replace(dimension.history, versions)

    watermarks[FACTS.name] = store_transactions(draft, bulk.delivered(TXN_DROPS), days)
    with prefer_hash_joins(spark):
        facts = draft.read(FACTS).select(*RULE_INPUT_COLUMNS, "batch_dt")
        report = bulk.with_stored_facts(facts).published_hits()
        run_concurrently(
            spark,
            [
                partial(draft.replace, REPORT, sort_report(report)),
                partial(draft.replace, BLACKLIST, bulk.blacklist),
                *[partial(write_history, dimension) for dimension in DIMENSIONS],
            ],
        )
    upsert_watermarks(draft, watermarks)
    stage_export(draft, draft.read(REPORT))
    for day in days:
        record_loaded_day(draft, day, commit_file_path(1) if day == days[-1] else None)
    return count_table_rows(publish_export(draft.commit()))


def load_marks_advance(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the pending batches and return a log of the six watermarks after each batch.

    Watermarks are committed with their batch, so the log is complete even after interrupted runs.
    """
    warehouse = Warehouse(spark, root, report=None, purpose=WITHOUT_REPORT)
    commit_paths = loaded_days(warehouse.catch_up(Deliveries(spark, data_dir)))
    snapshots = {
        day: warehouse.store.recorded(path) for day, path in commit_paths.items()
    }
    log_rows = [
        (day, table.name, read_watermark(snapshot, table.name))
        for day, snapshot in snapshots.items()
        for table in WATERMARKED_TABLES
    ]
    return constant_frame(spark, WATERMARK_LOG, log_rows)
