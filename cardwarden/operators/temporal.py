"""Joins and windows over validity periods."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cardwarden.functions.times import MIN_TIMESTAMP_SQL, moment
from cardwarden.operators.skew import HotKeys, spread_join

VALIDITY_COLUMNS = ("effective_from", "effective_to")
_VALIDITY_ALIASES = {"effective_from": "_from", "effective_to": "_to"}


def filter_overlapping_versions(
    history: DataFrame, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Return the versions whose validity period overlaps ``[start, end)``."""
    return history.filter(
        (col("effective_from") < moment(end)) & (col("effective_to") > moment(start))
    )


def join_as_of(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    hot: HotKeys | None = None,
    at: str = "trans_date",
) -> DataFrame:
    """Join each fact to its key's version as of ``at``; attributes are null if none was valid."""
    return spread_join(
        facts,
        history.withColumnsRenamed(_VALIDITY_ALIASES),
        key,
        spread_by="trans_date, trans_id" if "trans_id" in facts.columns else "*",
        hot=hot,
        condition=expr(f"_from <= {at} and {at} < _to"),
    ).drop(*_VALIDITY_ALIASES.values())


def prepend_null_versions(history: DataFrame, key: str) -> DataFrame:
    """Prepend a version with null attributes for each key, so its history covers all time."""
    attributes = [
        column for column in history.columns if column not in (key, *VALIDITY_COLUMNS)
    ]
    row_number_sql = f"row_number() over (partition by {key} order by effective_from)"
    return (
        history.selectExpr("*", f"{row_number_sql} = 1 as _first")
        .selectExpr(
            "*", "explode(if(_first, array(true, false), array(false))) as _before"
        )
        .selectExpr(
            key,
            *[f"if(_before, null, {column}) as {column}" for column in attributes],
            f"if(_before, {MIN_TIMESTAMP_SQL}, effective_from) as effective_from",
            "if(_before, effective_from, effective_to) as effective_to",
        )
    )


def join_overlapping_periods(
    periods: DataFrame, history: DataFrame, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Join periods to overlapping versions of their key, splitting them at version boundaries.

    ``history`` must cover all time for each of its keys; see ``prepend_null_versions``.
    """
    joined = spread_join(
        periods,
        history.withColumnsRenamed(_VALIDITY_ALIASES),
        key,
        spread_by=periods.columns[0],
        hot=hot,
        condition=expr("greatest(effective_from, _from) < least(effective_to, _to)"),
    )
    return joined.withColumns(
        {
            "effective_from": expr("greatest(effective_from, _from)"),
            "effective_to": expr("least(effective_to, _to)"),
        }
    ).drop(*_VALIDITY_ALIASES.values())


def merge_adjacent_periods(
    periods: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Merge contiguous periods with identical attributes, counting them in ``version_count``."""
    window_spec = f"partition by {key} order by effective_from"
    attribute_struct = f"struct({', '.join(attributes)})"
    extends_previous = (
        f"lag(effective_to) over ({window_spec}) = effective_from"
        f" and lag({attribute_struct}) over ({window_spec}) = {attribute_struct}"
    )
    return (
        periods.selectExpr("*", f"if({extends_previous}, 0, 1) as _starts_run")
        .selectExpr(
            "*",
            f"sum(_starts_run) over ({window_spec} rows unbounded preceding) as _run",
        )
        .groupBy(key, "_run", *attributes)
        .agg(
            expr("min(effective_from) as effective_from"),
            expr("max(effective_to) as effective_to"),
            expr("count(*) as version_count"),
        )
        .drop("_run")
    )


def with_latest_change(
    history: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Add the time and columns of the latest tracked change, or nulls if there is none yet."""
    window = f"over (partition by {key} order by effective_from)"
    changed_columns_sql = ", ".join(
        f"if(lag(struct({column})) {window} != struct({column}), '{column}', null)"
        for column in tracked_columns
    )
    change_struct = (
        "struct(effective_from as changed_dt, _differing as changed_columns)"
    )
    return (
        history.selectExpr("*", f"concat_ws(',', {changed_columns_sql}) as _differing")
        .selectExpr(
            "*", f"max(if(_differing != '', {change_struct}, null)) {window} as _latest"
        )
        .selectExpr(*history.columns, "_latest.*")
    )


def get_next_start_dates(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's distinct ``effective_from`` values, with the next one as ``next_from``.

    Intended for legacy tables, where one key may have any number of rows. To limit skew, start
    times are sorted within each day, and only one row per day is sorted across the whole key.
    """
    keys_sql = ", ".join(keys)
    start_times = (
        history.select(*keys, "effective_from")
        .distinct()
        .selectExpr("*", "cast(effective_from as date) as _day")
    )
    next_day_starts = (
        start_times.groupBy(*keys, "_day")
        .agg(expr("min(effective_from) as effective_from"))
        .withColumn(
            "_day", expr(f"lag(_day) over (partition by {keys_sql} order by _day)")
        )
        .filter("_day is not null")
    )
    daily_window_spec = f"partition by {keys_sql}, _day order by effective_from"
    return (
        start_times.unionByName(next_day_starts)
        .selectExpr(
            "*", f"lead(effective_from) over ({daily_window_spec}) as next_from"
        )
        .filter("cast(effective_from as date) = _day")
        .drop("_day")
    )
