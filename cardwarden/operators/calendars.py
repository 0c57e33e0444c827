"""Batch calendars let a job process many days in one pass with the same result as daily loads.

The calendar columns are ``next_batch_dt``, the sender's next batch date, and ``mark_dt``, the
high watermark from the sender's earlier batches.
"""

from datetime import date, datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from cardwarden.operators.skew import spread_join

# Maps each batch date to the latest timestamp in that batch.
BatchCalendar = dict[date, datetime | None]


def collect_distinct_days(rows: DataFrame, column: str) -> list[date | None]:
    """Collect the distinct dates in a column. The result does not grow with the row count."""
    return [day for (day,) in rows.select(column).distinct().collect()]


def _latest(timestamp: Column | None) -> Column:
    return F.max(
        lit(None).cast("timestamp_ntz") if timestamp is None else timestamp
    ).alias("latest")


def collect_calendar(rows: DataFrame, timestamp: Column | None = None) -> BatchCalendar:
    return dict(rows.groupBy("batch_dt").agg(_latest(timestamp)).collect())


def get_final_watermark(calendar: BatchCalendar) -> datetime | None:
    """Return the watermark after all batches in the calendar."""
    return max(filter(None, calendar.values()), default=None)


def with_calendar(rows: DataFrame, calendar: BatchCalendar) -> DataFrame:
    """Add calendar columns for one sender. The calendar is small, so it is inlined in the plan."""
    days = sorted(calendar)
    watermarks = accumulate(
        map(calendar.get, days), lambda a, b: max(a, b) if a and b else a or b
    )

    def lookup_sql(entries: zip, data_type: str) -> str:
        pairs = ", ".join(
            f"date'{day}', {data_type}'{value}'" for day, value in entries if value
        )
        return f"map({pairs})[batch_dt]" if pairs else f"cast(null as {data_type})"

    return rows.selectExpr(
        "*",
        f"{lookup_sql(zip(days, days[1:]), 'date')} as next_batch_dt",
        f"{lookup_sql(zip(days[1:], watermarks), 'timestamp_ntz')} as mark_dt",
    )


def build_sender_calendars(
    rows: DataFrame, sender: str, timestamp: Column | None = None
) -> DataFrame:
    """Compute calendar columns for any number of senders, one row per sender and ``batch_dt``."""
    window_spec = f"partition by {sender} order by batch_dt"
    return (
        rows.groupBy(sender, "batch_dt")
        .agg(_latest(timestamp))
        .selectExpr(
            sender,
            "batch_dt",
            f"lead(batch_dt) over ({window_spec}) as next_batch_dt",
            f"max(latest) over ({window_spec} rows between unbounded preceding and 1 preceding) mark_dt",
        )
    )


def on_sender_days(rows: DataFrame, days: DataFrame, sender: str) -> DataFrame:
    """Inner join ``rows`` to ``days`` on the sender and ``batch_dt``."""
    return spread_join(rows, days, sender, "*", how="inner", also_equal=["batch_dt"])


def is_after_watermark(timestamp: Column) -> Column:
    """Return whether a daily load would treat a row as new, based on ``mark_dt``. Never null."""
    return timestamp.isNotNull() & coalesce(timestamp > col("mark_dt"), lit(True))
