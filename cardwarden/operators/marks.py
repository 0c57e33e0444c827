"""High watermarks for selecting new rows and tracking incremental load progress.

A row is new only if its timestamp is strictly after the watermark. Backdated rows are therefore
skipped; ``cardwarden.plans.quality`` reports them.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cardwarden.functions.times import change_time, moment


def filter_after_watermark(
    df: DataFrame, time_col: Column, watermark: datetime | None
) -> DataFrame:
    """Return rows strictly after the watermark, or all rows with a timestamp if it is None."""
    return df.filter(
        time_col.isNotNull() if watermark is None else time_col > moment(watermark)
    )


def extract_changes(source: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return source rows whose audit columns show an insert or update after the watermark."""
    return filter_after_watermark(source, change_time(), watermark)


def get_high_watermark(df: DataFrame, time_col: Column | str) -> datetime | None:
    """Return the maximum timestamp, or None if there are no non-null timestamps."""
    return df.agg(F.max(time_col)).collect()[0][0]


def advance_marks(watermarks: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert watermarks. They never decrease, and a null in ``updates`` keeps the old value."""
    return (
        watermarks.unionByName(updates)
        .groupBy("schema_name", "table_name")
        .agg(expr("max(last_update_dt) as last_update_dt"))
    )
