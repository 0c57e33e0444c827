"""Daily batch inputs, and a reader that loads them from a folder of Parquet deliveries."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import cached_property, reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardwarden.functions.times import date_literal
from cardwarden.model import (
    AUDITED_DIMENSIONS,
    BLACKLIST_DROPS,
    TERMINAL_DROPS,
    TXN_DROPS,
    Dimension,
    Table,
)
from cardwarden.operators.marks import extract_changes

SOURCE_TABLES = tuple(dimension.source for dimension in AUDITED_DIMENSIONS)
DAILY_TABLES = (TXN_DROPS, TERMINAL_DROPS, BLACKLIST_DROPS, *SOURCE_TABLES)


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(table.schema).parquet(f"{folder}/{table.name}.parquet")


def filter_by_batch_date(df: DataFrame, batch_date: date | None) -> DataFrame:
    """Return the rows for one batch date, or no rows if the date is None."""
    return df.filter(col("batch_dt") == date_literal(batch_date))


def last_day(df: DataFrame) -> date | None:
    return df.selectExpr("max(batch_dt)").collect()[0][0]


class AuditedSource(Protocol):
    """A mutable source table with audit timestamps, keyed by its first column."""

    def changes(self, watermark: datetime | None) -> DataFrame:
        """Return the rows created or updated after the watermark."""

    def live_keys(self) -> DataFrame:
        """Return all current keys. A missing key indicates a deleted row."""


@dataclass(frozen=True)
class SnapshotSource:
    """An audited source backed by a full snapshot."""

    rows: DataFrame

    def changes(self, watermark: datetime | None) -> DataFrame:
        return extract_changes(self.rows, watermark)

    def live_keys(self) -> DataFrame:
        return self.rows.select(self.rows.columns[0])


@dataclass(frozen=True)
class DayInputs:
    """The inputs delivered for one business day. An omitted input is a no-op."""

    day: date
    transactions: DataFrame | None = None
    terminals: DataFrame | None = None
    blacklist: DataFrame | None = None
    sources: Mapping[Dimension, AuditedSource] = field(default_factory=dict)


class Deliveries:
    """Reader for some or all of the six daily inputs, each a Parquet table with ``batch_dt``."""

    def __init__(
        self, spark: SparkSession, folder: str, tables: Collection[Table] = DAILY_TABLES
    ):
        self._rows = {table: read_table(spark, folder, table) for table in tables}

    @cached_property
    def _delivered(self) -> set[tuple[str, date]]:
        batch_date_dfs = [
            df.selectExpr(f"'{table.name}'", "batch_dt")
            for table, df in self._rows.items()
        ]
        return {
            tuple(row)
            for row in reduce(DataFrame.union, batch_date_dfs).distinct().collect()
        }

    def days(self) -> list[date]:
        """Return the batch dates with at least one delivery, oldest first."""
        return sorted({batch_date for _, batch_date in self._delivered})

    def inputs(self, batch_date: date) -> DayInputs:
        batch_dfs = {
            table: filter_by_batch_date(df, batch_date).drop("batch_dt")
            for table, df in self._rows.items()
            if (table.name, batch_date) in self._delivered
        }
        return DayInputs(
            batch_date,
            transactions=batch_dfs.get(TXN_DROPS),
            terminals=batch_dfs.get(TERMINAL_DROPS),
            blacklist=batch_dfs.get(BLACKLIST_DROPS),
            sources={
                dimension: SnapshotSource(batch_dfs[dimension.source])
                for dimension in AUDITED_DIMENSIONS
                if dimension.source in batch_dfs
            },
        )
