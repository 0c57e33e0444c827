"""Checks for records skipped by watermark-based loads and the resulting warehouse drift."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, expr

from cardwarden.functions.times import change_time, midnight
from cardwarden.model import (
    AUDITED_DIMENSIONS,
    BLACKLIST_DROPS,
    CLIENT_SOURCE,
    Dimension,
    Table,
)
from cardwarden.operators.calendars import is_after_watermark
from cardwarden.operators.history import get_current_versions
from cardwarden.operators.snapshots import diff_snapshots
from cardwarden.plans.warehouse.bulk import BulkLoad
from cardwarden.session import run_concurrently
from cardwarden.sources.deliveries import filter_by_batch_date


def _get_latest_snapshot(bulk: BulkLoad, source: Table) -> DataFrame:
    return filter_by_batch_date(bulk.delivered(source), bulk.last_day(source))


def _check_each_source(
    spark: SparkSession, check: Callable[[Dimension], DataFrame]
) -> DataFrame:
    results = run_concurrently(
        spark, [partial(check, dimension) for dimension in AUDITED_DIMENSIONS]
    )
    tagged_results = [
        df.selectExpr(f"'{dimension.source.name}' as source_table", "*")
        for dimension, df in zip(AUDITED_DIMENSIONS, results)
    ]
    return reduce(DataFrame.union, tagged_results)


def missed_source_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source changes skipped because their timestamp is null or not after the watermark."""
    bulk = BulkLoad(spark, data_dir)

    def find_missed_changes(dimension: Dimension) -> DataFrame:
        snapshots = bulk.dated(dimension.source).withColumnsRenamed(dimension.renames)
        return (
            diff_snapshots(snapshots, [dimension.key], dimension.attributes)
            .filter(
                expr("change_type != 'REMOVED'") & ~is_after_watermark(change_time())
            )
            .withColumn("change_dt", change_time())
            .selectExpr(
                f"{dimension.key} as source_key",
                "batch_dt",
                "change_dt",
                "mark_dt",
                "case when change_dt is null then 'NO_TIME'"
                " when change_dt = mark_dt then 'AT_MARK' else 'BEFORE_MARK' end as reason",
            )
        )

    return _check_each_source(spark, find_missed_changes)


def missed_blacklist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blacklisted passports never loaded into the blacklist facts, and count their holders."""
    bulk = BulkLoad(spark, data_dir)
    client_counts = (
        _get_latest_snapshot(bulk, CLIENT_SOURCE)
        .groupBy("passport_num")
        .agg(expr("count(*) as client_count"))
    )
    return (
        bulk.dated(BLACKLIST_DROPS)
        .filter("passport_num != ''")
        .groupBy("passport_num")
        .agg(
            expr("min(batch_dt) as first_batch_dt"),
            expr("min(entry_dt) as entry_dt"),
            expr("count(distinct batch_dt) as days_listed"),
            bool_or(is_after_watermark(midnight("entry_dt"))).alias("loaded"),
        )
        .filter("not loaded")
        .drop("loaded")
        .join(client_counts, "passport_num", "left")
        .fillna(0, subset="client_count")
    )


def history_source_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current source keys that are MISSING, DELETED or STALE in the warehouse."""
    bulk = BulkLoad(spark, data_dir)

    def find_drift(dimension: Dimension) -> DataFrame:
        current_versions = get_current_versions(bulk.history(dimension)).selectExpr(
            f"{dimension.key} as source_key", "struct(*) as stored"
        )
        column_diffs_sql = ", ".join(
            f"if({name} is distinct from stored.{column}, '{name}', null)"
            for name, column in sorted(
                (dimension.source_name(c), c) for c in dimension.attributes
            )
        )
        return (
            _get_latest_snapshot(bulk, dimension.source)
            .withColumnRenamed(dimension.source_name(dimension.key), "source_key")
            .join(current_versions, "source_key", "left")
            .selectExpr(
                "source_key",
                "case stored.deleted_flg when 'N' then 'STALE' when 'Y' then 'DELETED'"
                " else 'MISSING' end as drift",
                f"if(stored.deleted_flg = 'N', concat_ws(',', {column_diffs_sql}), null)"
                " as differing_columns",
            )
            .filter("differing_columns is distinct from ''")
        )

    return _check_each_source(spark, find_drift)
