"""Build, backfill, export and compare the cumulative fraud report."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cardwarden.functions.times import end_of_day
from cardwarden.model import REPORT, TERMINAL_DROPS, TXN_DROPS, Table
from cardwarden.operators.bitmaps import build_bitmap, filter_maybe_in_bitmap
from cardwarden.operators.calendars import collect_distinct_days
from cardwarden.operators.report import (
    get_lookback_start,
    fraud_report,
    hits,
    sort_report,
)
from cardwarden.operators.rules import judge, with_labels
from cardwarden.operators.skew import join_null_safe
from cardwarden.operators.transactions import filter_raw_by_time
from cardwarden.plans.warehouse.bulk import BulkLoad, open_warehouse
from cardwarden.plans.warehouse.loader import default_report
from cardwarden.plans.warehouse.publishing import (
    get_export_folder,
    publish_export,
    stage_export,
)
from cardwarden.plans.warehouse.stored import store_report
from cardwarden.plans.warehouse.view import StoredView
from cardwarden.session import materialize, run_concurrently
from cardwarden.sources.export import read_text_export, read_workbook_export
from cardwarden.sources.store import Store

LEGACY_REPORT = Table("fraud_report_literal", REPORT.schema, "report_dt")
BACKFILL = Table(
    "fraud_report_backfill",
    f"trans_id bigint, card_num string, {REPORT.schema}",
    "report_dt",
)
CORRECTIONS = Table(
    "fraud_report_corrections",
    "trans_id bigint, trans_date timestamp_ntz, card_num string, batch_dt date, "
    "published_type string, restated_type string",
)


def fraud_report_daily(
    spark: SparkSession, data_dir: str, root: str | None = None, day: date | None = None
) -> DataFrame:
    """Build the report for one day (the latest by default) and add it to the stored report.

    If a warehouse is loaded at ``root``, only the data relevant to that day is read. Otherwise the
    tables are derived from the raw deliveries, with transactions limited to the day and its
    lookback window. A rerun overwrites that day's partition even if it finds no hits, and leaves
    other days unchanged.
    """
    view = open_warehouse(spark, data_dir, root)
    draft = Store(spark, root).begin()
    day = day or view.last_day(TERMINAL_DROPS)
    if day is None:
        return draft.read(REPORT, days=[])
    if isinstance(view, BulkLoad):
        view.narrow(
            TXN_DROPS,
            lambda raw_df: filter_raw_by_time(
                raw_df, get_lookback_start(day), end_of_day(day)
            ),
        )
        report_df = fraud_report(view.tables(), day)
    else:
        report_df = default_report(draft, day)
    stored_df = store_report(draft, report_df, day)
    draft.commit()
    return stored_df


def fraud_report_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the report with hindsight, late transactions included, and return its rows.

    Every stored day for which a transaction was delivered is replaced, even if it has no hit left.
    """
    view = open_warehouse(spark, data_dir, root)
    draft = Store(spark, root).begin()
    if draft.has(BACKFILL):
        report_days_df = view.facts.selectExpr(
            "cast(trans_date as date) + 1 as report_dt"
        )
        draft.forget_days(BACKFILL, collect_distinct_days(report_days_df, "report_dt"))
    stored_df = draft.append(BACKFILL, hits(judge(view.suspects())))
    draft.commit()
    return stored_df


def fraud_report_literal(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reproduce every day's legacy report, quirks included, for parity during a migration."""
    bulk_load = BulkLoad(spark, data_dir)
    draft = Store(spark, root).begin()
    report_df = with_labels(bulk_load.literal_report())
    report_days = [
        day + timedelta(days=1) for day in bulk_load.calendar(TERMINAL_DROPS)
    ]
    draft.replace_days(LEGACY_REPORT, report_df, report_days)
    return draft.commit().read(LEGACY_REPORT)


def _export_report(
    store: Store, data_dir: str, file_format: str, export_dir: str | None
) -> str:
    draft = store.begin()
    has_stored_report = StoredView.fits(draft) and draft.has(REPORT)
    report_df = (
        draft.read(REPORT)
        if has_stored_report
        else BulkLoad(store.spark, data_dir).published_hits()
    )
    stage_export(draft, report_df, file_format, export_dir)
    return get_export_folder(publish_export(draft.commit()))


def fraud_report_export(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Export the daily runs' cumulative report as labelled CSV files, and read them back."""
    return read_text_export(
        spark, _export_report(Store(spark, root), data_dir, "csv", export_dir)
    )


def fraud_report_workbooks(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Export the daily runs' cumulative report as labelled XLSX workbooks, and read them back."""
    return read_workbook_export(
        spark, _export_report(Store(spark, root), data_dir, "xlsx", export_dir)
    )


def report_restatement(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """List the transactions whose published label changes with hindsight.

    The corrections are stored beside the published report, which is never changed. A store that has
    no report yet first gets the one that the daily runs publish.
    """
    bulk_load = BulkLoad(spark, data_dir)
    draft = Store(spark, root).begin()
    bulk_load.prepare_screening()
    # Facts that match on these columns get the same labels.
    join_keys = ["card_num", "trans_date", "terminal", "amt", "oper_result", "batch_dt"]
    published_df, restated_df = run_concurrently(
        spark,
        [
            lambda: materialize(
                bulk_load.published_hits().select(*join_keys, *REPORT.columns), "hits"
            ),
            lambda: materialize(
                hits(judge(bulk_load.suspects())).select(*join_keys, "event_type"),
                "hits",
            ),
        ],
    )
    if not draft.has(REPORT):
        draft.replace(REPORT, sort_report(published_df))
    changed_df = (
        published_df.selectExpr(
            *join_keys, "event_type as published_type", "null as restated_type"
        )
        .union(restated_df.selectExpr(*join_keys, "null", "event_type"))
        .groupBy(*join_keys)
        .agg(
            *[
                F.max(label).alias(label)
                for label in ("published_type", "restated_type")
            ]
        )
        .filter("published_type is distinct from restated_type")
    )
    changed_df = materialize(changed_df, "changed")
    facts_df = filter_maybe_in_bitmap(
        bulk_load.facts, "card_num", build_bitmap(changed_df, "card_num")
    )
    draft.replace(CORRECTIONS, join_null_safe(facts_df, changed_df, join_keys, "inner"))
    return draft.commit().read(CORRECTIONS)


def report_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per day and rule in the corrected report, the legacy report and their overlap."""
    bulk_load = BulkLoad(spark, data_dir)
    default_df = bulk_load.published_hits().selectExpr(
        *REPORT.columns, "true as is_default"
    )
    legacy_df = bulk_load.literal_report().selectExpr(
        *REPORT.columns, "false as is_default"
    )
    return (
        default_df.union(legacy_df)
        .groupBy(*REPORT.columns)
        .agg(
            expr("count_if(is_default) as ours"),
            expr("count_if(not is_default) as theirs"),
        )
        .groupBy("report_dt", "event_type")
        .agg(
            expr("sum(ours) as default_rows"),
            expr("sum(theirs) as literal_rows"),
            expr("sum(least(ours, theirs)) as shared_rows"),
        )
    )
