"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

Spark's ``unix_timestamp``, ``date_trunc`` and ``date_format`` interpret these values in the session
time zone, which shifts times that fall in a daylight-saving gap. These helpers are independent of
the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cardwarden.model import OPEN_END

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# SQL literals for the lower and upper sentinel timestamps.
MIN_TIMESTAMP_SQL = "timestamp_ntz'0000-01-01 00:00:00'"
OPEN_END_SQL = f"timestamp_ntz'{OPEN_END}'"

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def start_of_day(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def end_of_day(day: date) -> datetime:
    """Return the exclusive end of a day, which is the start of the next day."""
    return start_of_day(day) + timedelta(days=1)


def moment(value: date | datetime) -> Column:
    """Return a timestamp literal. A date is converted to the start of that day."""
    return expr(f"timestamp_ntz'{value.isoformat()}'")


def date_literal(day: date | None) -> Column:
    return expr(f"date'{day.isoformat()}'" if day else "date(null)")


def midnight(day: str) -> Column:
    return expr(f"cast({day} as timestamp_ntz)")


def cast_to_date(ts: str) -> Column:
    return expr(f"cast({ts} as date)")


def epoch_second(ts: str) -> Column:
    return expr(f"cast({ts} - {_EPOCH} as bigint)")


def time_bucket(ts: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket that contains the timestamp."""
    return expr(f"floor(cast({ts} - {_EPOCH} as bigint) / {bucket_seconds})")


def from_epoch_second(seconds: str) -> Column:
    return expr(f"{_EPOCH} + cast({seconds} as interval second)")


def start_of_hour(ts: str) -> Column:
    return expr(
        f"cast(cast({ts} as date) as timestamp_ntz) + interval 1 hour * hour({ts})"
    )


def format_timestamp(ts: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return expr(f"left(cast({ts} as string), 19)")


def change_time() -> Column:
    """Return a source row's last-modified time from its audit columns."""
    return expr("coalesce(update_dt, create_dt)")
