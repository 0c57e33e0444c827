"""Slowly changing dimension (SCD) Type 2 history with soft deletes.

A version is valid from ``effective_from`` (inclusive) to ``effective_to`` (exclusive), which is the
start of the key's next version. A deletion is stored as a separate version, flagged ``'Y'``.

A source yields at most one version per key and day, so a key's window partition grows with the
number of days rather than with the size of the source.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, struct, when

from cardwarden.functions.times import (
    OPEN_END_SQL,
    change_time,
    date_literal,
    moment,
    start_of_day,
    format_timestamp,
)
from cardwarden.model import Dimension
from cardwarden.operators.bitmaps import (
    build_bitmap,
    filter_maybe_in_bitmap,
    filter_not_in_bitmap,
)
from cardwarden.operators.calendars import is_after_watermark
from cardwarden.session import materialize

# Below this row count, a full merge is faster than finding the affected keys first.
MIN_SIFTED_VERSIONS = 50_000


def unpack_attributes(struct_column: str, dimension: Dimension) -> list[str]:
    """Return SQL expressions that unpack a dimension's attributes from a struct."""
    return [f"{struct_column}.{column} as {column}" for column in dimension.attributes]


def get_current_versions(history: DataFrame, live_only: bool = False) -> DataFrame:
    """Return the open versions, excluding soft deletes if ``live_only`` is set."""
    current = history.filter(f"effective_to = {OPEN_END_SQL}")
    return current.filter("deleted_flg = 'N'") if live_only else current


def format_validity_dates(history: DataFrame) -> DataFrame:
    """Format validity dates as strings for consumers that cannot hold the open-end timestamp."""
    return history.withColumns(
        {
            column: format_timestamp(column)
            for column in ("effective_from", "effective_to")
        }
    )


def find_new_keys(snapshot: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return the snapshot rows whose key is not in the history."""
    return snapshot.join(history.select(key).distinct(), key, "left_anti")


def find_changed_rows(
    snapshot: DataFrame, history: DataFrame, key: str, tracked_sql: str
) -> DataFrame:
    """Return the snapshot rows whose ``tracked_sql`` value differs from that of an open version.

    A null on either side does not count as a change; track a ``struct(...)`` for a null-safe
    comparison. A value differs from some open version if and only if it differs from their minimum
    or maximum.
    """
    bounds = (
        get_current_versions(history)
        .groupBy(key)
        .agg(
            expr(f"min({tracked_sql}) as _least"),
            expr(f"max({tracked_sql}) as _greatest"),
        )
    )
    return (
        snapshot.join(bounds, key)
        .filter(f"{tracked_sql} != _least or {tracked_sql} != _greatest")
        .selectExpr(*snapshot.columns)
    )


def find_deleted_keys(history: DataFrame, live_keys: DataFrame, key: str) -> DataFrame:
    """Return the open, non-deleted versions whose key is no longer in the source."""
    active = get_current_versions(history, live_only=True).filter(f"{key} is not null")
    return active.join(live_keys.select(key), key, "left_anti")


def close_versions(
    versions: DataFrame, keys: Sequence[str], sequence_column: str = "batch_dt"
) -> DataFrame:
    """Close each version at the next one's start, keeping the latest of any with equal starts."""
    version_window = (
        f"partition by {', '.join(keys)} order by effective_from, {sequence_column}"
    )
    return (
        versions.selectExpr(
            "*", f"lead(effective_from) over ({version_window}) as _next"
        )
        .filter("_next is distinct from effective_from")
        .withColumn("effective_to", expr(f"coalesce(_next, {OPEN_END_SQL})"))
        .drop("_next")
    )


def open_versions(changes: DataFrame, dimension: Dimension) -> DataFrame:
    """Build an open, non-deleted version per extracted row, even if no attribute changed."""
    return (
        changes.withColumnsRenamed(dimension.renames)
        .withColumn("effective_from", change_time())
        .selectExpr("*", f"{OPEN_END_SQL} as effective_to", "'N' as deleted_flg")
        .selectExpr(*dimension.history.columns)
    )


def build_soft_deletes(
    history: DataFrame, live_keys: DataFrame, key: str, day: date
) -> DataFrame:
    """Copy each deleted key's last version as ``'Y'``, from the later of ``day`` and its start."""
    return find_deleted_keys(history, live_keys, key).withColumns(
        {
            "effective_from": greatest("effective_from", moment(day)),
            "deleted_flg": lit("Y"),
        }
    )


def merge_changes(
    history: DataFrame,
    changes: DataFrame,
    live_keys: DataFrame,
    dimension: Dimension,
    day: date,
) -> DataFrame:
    """Merge one day's extracted rows and deletions into the history. The merge is idempotent."""
    live_keys = live_keys.withColumnsRenamed(dimension.renames)
    ordered_inputs = [
        history,
        open_versions(changes, dimension),
        build_soft_deletes(history, live_keys, dimension.key, day),
    ]
    versions = [
        df.selectExpr("*", f"{sequence} as made")
        for sequence, df in enumerate(ordered_inputs)
    ]
    merged = close_versions(
        reduce(DataFrame.unionByName, versions), [dimension.key], "made"
    )
    return merged.drop("made")


def merge_touched(
    history: DataFrame,
    changes: DataFrame,
    live_keys: DataFrame,
    dimension: Dimension,
    day: date,
) -> DataFrame:
    """Apply ``merge_changes`` to affected keys only. The history must have no gaps or overlaps."""
    if history.count() < MIN_SIFTED_VERSIONS:
        return merge_changes(history, changes, live_keys, dimension, day)
    key = dimension.key
    live_keys = live_keys.withColumnsRenamed(dimension.renames)
    deleted_keys = find_deleted_keys(history, live_keys, key).select(key)
    changed_keys = open_versions(changes, dimension).select(key)
    affected_bitmap = materialize(
        build_bitmap(deleted_keys.union(changed_keys), key), "touched"
    )
    merged = merge_changes(
        filter_maybe_in_bitmap(history, key, affected_bitmap),
        changes,
        filter_maybe_in_bitmap(live_keys, key, affected_bitmap),
        dimension,
        day,
    )
    return filter_not_in_bitmap(history, key, affected_bitmap).unionByName(merged)


def finalize_versions(
    history: DataFrame, day: date, watermark: datetime | None
) -> DataFrame:
    """Set ``settled_dt`` to ``day`` for the versions that no later merge can change.

    A version is final if it ended by both the start of the day and the watermark, after which all
    new versions start. Merges can skip final versions, so their cost does not grow with the age of
    the history.
    """
    cutoff = min(start_of_day(day), watermark or datetime.min)
    return history.withColumn(
        "settled_dt", when(col("effective_to") <= moment(cutoff), date_literal(day))
    )


def _build_change_events(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the days on which a key gets a new ``version`` or is missing from the next batch."""
    version = struct(change_time().alias("effective_from"), *dimension.attributes)
    next_seen_sql = (
        f"lead(batch_dt) over (partition by {dimension.key} order by batch_dt)"
    )
    return (
        snapshots.withColumnsRenamed(dimension.renames)
        .withColumn("version", when(is_after_watermark(change_time()), version))
        .selectExpr(
            dimension.key,
            "batch_dt",
            "next_batch_dt",
            "version",
            f"{next_seen_sql} is distinct from next_batch_dt as vanishes",
        )
        .filter("version is not null or vanishes")
    )


def _with_deletions(events: DataFrame, key: str) -> DataFrame:
    """Add ``deleted``, the version to soft-delete when a key goes missing, and ``deleted_from``.

    Only a key's first absence after an extraction can produce a deletion. If the version starts
    before the key's latest deletion, that deletion stays in effect and no new one is produced. The
    ``aggregate`` expression tracks the latest deletion.
    """
    batch_window = f"partition by {key} order by batch_dt"
    candidate_sql = (
        f"coalesce(version, lag(if(vanishes, null, version)) over ({batch_window}))"
    )
    deleted_from_sql = (
        "greatest(exposed.effective_from, cast(next_batch_dt as timestamp_ntz))"
    )
    latest_deletion_sql = f"""aggregate(
        collect_list(if(exposed is null, null, struct(exposed.effective_from, deleted_from)))
            over ({batch_window} rows between unbounded preceding and 1 preceding),
        cast(null as timestamp_ntz),
        (latest, earlier) -> if(earlier.effective_from < latest, latest, earlier.deleted_from)
    )"""
    return (
        events.selectExpr("*", f"if(vanishes, {candidate_sql}, null) as exposed")
        .selectExpr("*", f"{deleted_from_sql} as deleted_from")
        .selectExpr(
            "*",
            f"if(exposed.effective_from < {latest_deletion_sql}, null, exposed) deleted",
        )
    )


def versions_from_audit_dates(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Build every version that ``merge_changes`` would derive from daily snapshots, in one shuffle.

    The versions are not closed yet, and ``batch_dt`` is the date of the batch that created each.
    """
    key = dimension.key
    attributes = unpack_attributes("state", dimension)
    return (
        _with_deletions(_build_change_events(snapshots, dimension), key)
        .selectExpr(
            key,
            """stack(2,
                version, version.effective_from, 'N', batch_dt,
                deleted, deleted_from, 'Y', next_batch_dt
            ) as (state, effective_from, deleted_flg, batch_dt)""",
        )
        .filter("state is not null")
        .selectExpr(key, *attributes, "effective_from", "deleted_flg", "batch_dt")
    )


def as_published(versions: DataFrame, key: str) -> DataFrame:
    """Return the history as known to each day's report, without backdating late-arriving versions.

    A version takes effect at its start or its batch date, whichever is later, and ends when a
    version with a later start takes effect.
    """
    descending_window = (
        f"partition by {key} order by effective_from desc, batch_dt desc"
    )
    later_versions_window = (
        f"{descending_window} rows between unbounded preceding and 1 preceding"
    )
    return (
        versions.selectExpr(
            "*", "greatest(effective_from, cast(batch_dt as timestamp_ntz)) _from"
        )
        .selectExpr(
            "*",
            f"coalesce(min(_from) over ({later_versions_window}), {OPEN_END_SQL}) as effective_to",
        )
        .filter("_from < effective_to")
        .drop("effective_from", "batch_dt")
        .withColumnRenamed("_from", "effective_from")
    )


def as_stored(versions: DataFrame, key: str) -> DataFrame:
    """Date each version by system time (when it was in the table) instead of valid time."""
    same_start_window = f"partition by {key}, effective_from order by batch_dt"
    return versions.withColumns(
        {
            "effective_to": expr(
                f"coalesce(cast(lead(batch_dt) over ({same_start_window}) as timestamp_ntz), {OPEN_END_SQL})"
            ),
            "effective_from": expr("cast(batch_dt as timestamp_ntz)"),
        }
    ).drop("batch_dt")
