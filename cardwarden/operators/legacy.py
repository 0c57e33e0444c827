"""Dimension history in the legacy loader's format, for consumers that still depend on it.

The legacy loader closes a version one day before the next starts, dates terminal versions from the
day after their snapshot, and lets a deletion overlap the deleted version by a day. Its tables may
violate any SCD Type 2 invariant, so the merges modify only open rows and pass the rest through.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from cardwarden.functions.times import OPEN_END_SQL, end_of_day, moment
from cardwarden.model import Dimension
from cardwarden.operators.history import (
    find_changed_rows,
    get_current_versions,
    find_new_keys,
    open_versions,
)
from cardwarden.operators.skew import spread_join
from cardwarden.operators.temporal import get_next_start_dates


def _close_open_versions(
    history: DataFrame, source_keys: DataFrame, key: str, day: date
) -> DataFrame:
    """Close superseded or deleted open rows, and add a ``'Y'`` soft-delete row per deletion.

    ``source_keys`` has one row per live key, with ``superseded_at`` set where a new version starts.
    """
    open_rows = spread_join(
        get_current_versions(history),
        source_keys.selectExpr("*", "true as _listed"),
        key,
        "effective_from",
    )
    is_deleted = expr(f"_listed is null and {key} is not null and deleted_flg = 'N'")
    effective_to = (
        when(is_deleted, moment(end_of_day(day)))
        .when(
            expr("effective_from < superseded_at"),
            expr("superseded_at - interval 1 day"),
        )
        .otherwise(col("effective_to"))
    )
    existing = _validity_struct(col("effective_from"), effective_to, col("deleted_flg"))
    soft_delete = _validity_struct(moment(day), expr(OPEN_END_SQL), lit("Y"))
    updated_rows = open_rows.select(
        *history.columns[:-3],
        inline(
            when(is_deleted, array(existing, soft_delete)).otherwise(array(existing))
        ),
    )
    return history.filter(f"effective_to != {OPEN_END_SQL}").unionByName(updated_rows)


def _validity_struct(start: Column, end: Column, deleted_flag: Column) -> Column:
    return struct(
        start.alias("effective_from"),
        end.alias("effective_to"),
        deleted_flag.alias("deleted_flg"),
    )


def merge_changes(
    history: DataFrame,
    changes: DataFrame,
    live_keys: DataFrame,
    dimension: Dimension,
    day: date,
) -> DataFrame:
    """Merge one day of an audited source. Only rows with an ``update_dt`` close older versions."""
    join_key = dimension.source_name(dimension.key)
    source_keys = live_keys.join(changes, join_key, "left").selectExpr(
        f"{join_key} as {dimension.key}", "update_dt as superseded_at"
    )
    updated_history = _close_open_versions(history, source_keys, dimension.key, day)
    return updated_history.unionByName(open_versions(changes, dimension))


def merge_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    dimension: Dimension,
    day: date,
    tracked_sql: str,
) -> DataFrame:
    """Merge one cleaned snapshot. Only a new key or a change in ``tracked_sql`` opens a version."""
    key = dimension.key
    new_versions = (
        find_new_keys(snapshot, history, key)
        .unionByName(find_changed_rows(snapshot, history, key, tracked_sql))
        .withColumn("effective_from", moment(end_of_day(day)))
        .selectExpr("*", f"{OPEN_END_SQL} as effective_to", "'N' as deleted_flg")
        .selectExpr(*history.columns)
    )
    source_keys = snapshot.select(key).join(
        new_versions.selectExpr(key, "effective_from as superseded_at"), key, "left"
    )
    return _close_open_versions(history, source_keys, key, day).unionByName(
        new_versions
    )


def audit_history(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that violate an SCD Type 2 invariant, with row counts per violation type."""
    version_keys = [*keys, "effective_from"]
    return (
        history.groupBy(*version_keys, "effective_to")
        .agg(expr("count(*) as copies"))
        .join(get_next_start_dates(history, keys), version_keys)
        .groupBy(*keys)
        .agg(
            expr("sum(copies) as version_rows"),
            expr(f"sum(if(effective_to = {OPEN_END_SQL}, copies, 0)) as open_rows"),
            expr("sum(if(effective_to < effective_from, copies, 0)) as reversed_rows"),
            expr("sum(copies) - count(distinct effective_from) as repeated_starts"),
            expr("sum(if(effective_to > next_from, copies, 0)) as overlapping_rows"),
        )
        .filter(
            "open_rows != 1 or reversed_rows + repeated_starts + overlapping_rows > 0"
        )
    )


def repair_history(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Rebuild the end dates so that exactly one version is valid at any time.

    Rows with the same key and start are deduplicated, preferring soft deletes and then the greatest
    attribute values, compared from the last attribute to the first.
    """
    version_keys = [dimension.key, "effective_from"]
    attributes = reversed(dimension.attributes)
    return (
        history.groupBy(*version_keys)
        .agg(expr(f"max(struct(deleted_flg, {', '.join(attributes)})) as winner"))
        .join(get_next_start_dates(history, [dimension.key]), version_keys)
        .selectExpr(
            *version_keys,
            "winner.*",
            f"coalesce(next_from, {OPEN_END_SQL}) as effective_to",
        )
        .selectExpr(*dimension.history.columns)
    )
