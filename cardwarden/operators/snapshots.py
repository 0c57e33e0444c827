"""SCD Type 2 history built by diffing full snapshots to detect changes and deletions.

A cleaned snapshot has one row per key, so each key's window partition has at most one row per day.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwarden.functions.text import empty_to_null
from cardwarden.functions.times import OPEN_END_SQL
from cardwarden.model import Dimension
from cardwarden.operators.calendars import (
    on_sender_days,
    build_sender_calendars,
    with_calendar,
)
from cardwarden.operators.history import (
    unpack_attributes,
    close_versions,
    get_current_versions,
)

# Sentinel batch date given to stored versions during a merge; it sorts before any real batch date.
_BASELINE_DATE_SQL = f"date'{date.min}'"


def clean_snapshots(
    snapshots: DataFrame, dimension: Dimension, scope_keys: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate string-typed snapshots to one row per key and ``batch_dt``.

    Empty strings become null and rows with a null key are dropped. Among duplicates, the greatest
    row is kept, comparing attributes from last to first.
    """
    string_columns = [dimension.key, *dimension.attributes]
    return (
        snapshots.withColumns(
            {column: empty_to_null(column) for column in string_columns}
        )
        .filter(f"{dimension.key} is not null")
        .groupBy(*scope_keys, dimension.key, "batch_dt")
        .agg(expr(f"max(struct({', '.join(reversed(dimension.attributes))})) as state"))
        .selectExpr(
            *scope_keys,
            dimension.key,
            *unpack_attributes("state", dimension),
            "batch_dt",
        )
    )


def diff_snapshots(
    dated_snapshots: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Compare each dated full snapshot with the previous one.

    Return one row per changed key and ``batch_dt``. ``change_type`` is NEW, RETURNED, CHANGED or
    REMOVED. The ``old`` and ``new`` structs hold the attributes and are null when the key is absent
    from that snapshot. Other columns come from the key's most recent snapshot row.
    """
    window = f"over (partition by {', '.join(keys)} order by batch_dt)"
    passthrough_columns = [
        column
        for column in dated_snapshots.columns
        if column not in (*attributes, "batch_dt")
    ]
    return (
        dated_snapshots.selectExpr(
            *passthrough_columns,
            "batch_dt",
            f"struct({', '.join(attributes)}) as state",
        )
        .selectExpr(
            "*",
            f"lag(next_batch_dt) {window} = batch_dt as stayed",
            f"lag(state) {window} as previous",
            f"lead(batch_dt) {window} is distinct from next_batch_dt as vanishes",
        )
        .selectExpr(
            *passthrough_columns,
            """stack(2,
                batch_dt,
                case when stayed is null then 'NEW'
                     when not stayed then 'RETURNED'
                     when previous != state then 'CHANGED' end,
                if(stayed, previous, null),
                state,
                next_batch_dt, if(vanishes, 'REMOVED', null), state, null
            ) as (batch_dt, change_type, old, new)""",
        )
        .filter("change_type is not null")
    )


def build_versions_from_snapshots(
    dated_snapshots: DataFrame, dimension: Dimension, scope_keys: Sequence[str] = ()
) -> DataFrame:
    """Build a version, without ``effective_to``, for each change between consecutive snapshots."""
    return diff_snapshots(
        dated_snapshots, [*scope_keys, dimension.key], dimension.attributes
    ).selectExpr(
        *scope_keys,
        dimension.key,
        *unpack_attributes("coalesce(new, old)", dimension),
        "cast(batch_dt as timestamp_ntz) as effective_from",
        "if(change_type = 'REMOVED', 'Y', 'N') as deleted_flg",
        "batch_dt",
    )


def _merge_snapshots(
    history: DataFrame,
    snapshots: DataFrame,
    dimension: Dimension,
    add_dates: Callable[[DataFrame], DataFrame],
    scope_keys: Sequence[str] = (),
) -> DataFrame:
    """Merge snapshots into the history, treating its active versions as the oldest snapshot.

    If a legacy version starts after a snapshot's date, the new version replaces it.
    """
    running_window = f"over (partition by {', '.join([*scope_keys, dimension.key])} order by batch_dt)"
    cleaned_snapshots = clean_snapshots(snapshots, dimension, scope_keys)
    current_versions = get_current_versions(history).selectExpr(
        "*", f"{_BASELINE_DATE_SQL} as batch_dt"
    )
    active_versions = current_versions.filter("deleted_flg = 'N'").selectExpr(
        *cleaned_snapshots.columns
    )
    versions = (
        build_versions_from_snapshots(
            add_dates(active_versions.union(cleaned_snapshots)), dimension, scope_keys
        )
        .filter(f"batch_dt > {_BASELINE_DATE_SQL}")
        .unionByName(current_versions.drop("effective_to"))
        .withColumn("effective_from", expr(f"max(effective_from) {running_window}"))
    )
    merged = close_versions(versions, [*scope_keys, dimension.key]).drop("batch_dt")
    return history.filter(f"effective_to != {OPEN_END_SQL}").unionByName(merged)


def merge_snapshots(
    history: DataFrame,
    snapshots: DataFrame,
    dimension: Dimension,
    days: Collection[date],
) -> DataFrame:
    """Merge one or more daily full snapshots in one pass. They must not predate the history.

    A day with no rows soft-deletes every key. Re-merging the latest day is idempotent.
    """
    add_dates = partial(with_calendar, calendar=dict.fromkeys([date.min, *days]))
    return _merge_snapshots(history, snapshots, dimension, add_dates)


def merge_sender_snapshots(
    history: DataFrame,
    snapshots: DataFrame,
    dimension: Dimension,
    days: DataFrame,
    sender: str,
) -> DataFrame:
    """Merge like ``merge_snapshots`` for many senders, each with its own history and batch days."""
    days = days.selectExpr(
        sender, f"explode(array({_BASELINE_DATE_SQL}, batch_dt)) as batch_dt"
    )
    add_dates = partial(
        on_sender_days, days=build_sender_calendars(days, sender), sender=sender
    )
    return _merge_snapshots(history, snapshots, dimension, add_dates, [sender])
