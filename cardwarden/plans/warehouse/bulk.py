"""Bulk computation of the warehouse tables from all delivered batches in a single pass."""

from collections.abc import Callable
from datetime import date, datetime
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, least, sequence

from cardwarden.functions.text import empty_to_null, parse_id, parse_timestamp
from cardwarden.functions.times import change_time, date_literal, end_of_day, midnight
from cardwarden.model import (
    ACCOUNTS,
    AUDITED_DIMENSIONS,
    BLACKLIST,
    BLACKLIST_DROPS,
    CARDS,
    CLIENTS,
    DIMENSIONS,
    DISPUTES,
    TERMINAL_DROPS,
    TERMINALS,
    TXN_DROPS,
    Dimension,
    Table,
)
from cardwarden.operators import history, screening
from cardwarden.operators.calendars import (
    BatchCalendar,
    get_final_watermark,
    is_after_watermark,
    collect_calendar,
    with_calendar,
)
from cardwarden.operators.lookback import add_burst_key
from cardwarden.operators.report import (
    LOOKBACK,
    RUN_KEYS,
    hits,
    apply_legacy_rules,
    select_legacy_report_facts,
)
from cardwarden.operators.rules import WarehouseTables, judge
from cardwarden.operators.skew import HotKeys, find_hot_keys
from cardwarden.operators.snapshots import (
    clean_snapshots,
    build_versions_from_snapshots,
)
from cardwarden.operators.transactions import parse_transactions
from cardwarden.plans.warehouse.view import RULE_JOIN_KEYS, StoredView, WarehouseView
from cardwarden.session import materialize, run_concurrently
from cardwarden.sources.deliveries import DAILY_TABLES, SOURCE_TABLES, read_table
from cardwarden.sources.store import Store

# Maps each join key to its (referencing, referenced) source tables.
_JOIN_KEY_TABLES = {
    "terminal": (TXN_DROPS, TERMINAL_DROPS),
    "burst": (TXN_DROPS, TXN_DROPS),
    "card_num": (TXN_DROPS, CARDS.source),
    "account_num": (CARDS.source, ACCOUNTS.source),
    "client": (ACCOUNTS.source, CLIENTS.source),
    "passport_num": (CLIENTS.source, BLACKLIST_DROPS),
    "trans_id": (TXN_DROPS, DISPUTES),
}

# The timestamp expression compared against the watermark, for each source table that has one.
_WATERMARK_EXPRESSIONS: dict[Table, Callable[[], Column]] = {
    BLACKLIST_DROPS: partial(midnight, "entry_dt"),
    **dict.fromkeys(SOURCE_TABLES, change_time),
}


class BulkLoad(WarehouseView):
    """Warehouse tables as lazy DataFrames over a directory of source data.

    The tables match the daily run's output row for row, without repeating the work for each day.
    This suits initial loads, backfills and analyses. Source tables are read on demand.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._delivered: dict[Table, DataFrame] = {}
        self._versions: dict[Dimension, DataFrame] = {}
        self._calendars: dict[Table, BatchCalendar] = {}
        self._hot: dict = {}
        self._written = False
        self._facts_stored = False

    def delivered(self, table: Table) -> DataFrame:
        if table not in self._delivered:
            self._delivered[table] = read_table(self.spark, self.data_dir, table)
        return self._delivered[table]

    def narrow(
        self, table: Table, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> "BulkLoad":
        """Filter a source table so that later scans and samples skip the excluded rows."""
        self._delivered[table] = filter_fn(self.delivered(table))
        return self

    def with_stored_facts(self, facts: DataFrame) -> "BulkLoad":
        """Reuse stored facts to avoid parsing and writing them again."""
        self.facts, self._facts_stored = facts, True
        return self

    def calendar(self, table: Table) -> BatchCalendar:
        if table not in self._calendars:
            timestamp = (
                _WATERMARK_EXPRESSIONS[table]()
                if table in _WATERMARK_EXPRESSIONS
                else None
            )
            self._calendars[table] = collect_calendar(self.delivered(table), timestamp)
        return self._calendars[table]

    def last_day(self, table: Table) -> date | None:
        return max(self.calendar(table), default=None)

    def run_days(self) -> list[date]:
        """Return the batch dates found in any daily table, in ascending order."""
        return sorted({day for table in DAILY_TABLES for day in self.calendar(table)})

    def dated(self, table: Table) -> DataFrame:
        """Return a source table with ``next_batch_dt`` and ``mark_dt`` added."""
        return with_calendar(self.delivered(table), self.calendar(table))

    def marks(self) -> dict[str, datetime | None]:
        """Return the final watermarks of the blacklist and the four dimension histories."""
        last_snapshot_date = self.last_day(TERMINAL_DROPS)
        return {
            BLACKLIST.name: get_final_watermark(self.calendar(BLACKLIST_DROPS)),
            TERMINALS.name: last_snapshot_date and end_of_day(last_snapshot_date),
            **{
                dim.name: get_final_watermark(self.calendar(dim.source))
                for dim in AUDITED_DIMENSIONS
            },
        }

    def _with_join_keys(self, table: Table) -> DataFrame:
        """Add join keys to source rows, which are cheaper to sample than the derived tables."""
        df = self.delivered(table)
        if table != TXN_DROPS:
            return df.withColumnsRenamed(CARDS.renames)
        parsed_columns = {
            "trans_id": parse_id("transaction_id"),
            "trans_date": parse_timestamp("transaction_date"),
        }
        return add_burst_key(df.withColumns(parsed_columns))

    def prepare_joins(self, *keys: str) -> HotKeys:
        """Find hot keys and collect the joined tables' calendars as concurrent small jobs."""
        if new_keys := [key for key in keys if key not in self._hot]:
            get_keyed_source = cache(self._with_join_keys)
            samples = {
                key: get_keyed_source(_JOIN_KEY_TABLES[key][0]) for key in new_keys
            }
            tables = {table for key in new_keys for table in _JOIN_KEY_TABLES[key]}
            jobs = [
                partial(self.versions, dim)
                for dim in DIMENSIONS
                if dim.source in tables
            ]
            jobs += [
                partial(self.calendar, table) for table in tables & {BLACKLIST_DROPS}
            ]
            hot_keys, *_ = run_concurrently(
                self.spark, [partial(find_hot_keys, **samples), *jobs]
            )
            self._hot.update(hot_keys)
        return self._hot

    @cached_property
    def facts(self) -> DataFrame:
        return parse_transactions(self.delivered(TXN_DROPS))

    @cached_property
    def blacklist(self) -> DataFrame:
        return (
            self.dated(BLACKLIST_DROPS)
            .filter(is_after_watermark(midnight("entry_dt")))
            .withColumn("passport_num", empty_to_null("passport_num"))
            .selectExpr(*BLACKLIST.columns)
        )

    def terminal_snapshots(self) -> DataFrame:
        """Return one cleaned row per terminal and day, with the batch calendar columns."""
        snapshots = clean_snapshots(self.delivered(TERMINAL_DROPS), TERMINALS)
        return with_calendar(snapshots, self.calendar(TERMINAL_DROPS))

    def versions(self, dimension: Dimension) -> DataFrame:
        """Return all dimension versions, with their originating ``batch_dt`` and no end date."""
        if dimension not in self._versions:
            if dimension == TERMINALS:
                versions = build_versions_from_snapshots(
                    self.terminal_snapshots(), dimension
                )
            else:
                versions = history.versions_from_audit_dates(
                    self.dated(dimension.source), dimension
                )
            self._versions[dimension] = versions
        return self._versions[dimension]

    def history(self, dimension: Dimension) -> DataFrame:
        closed_versions = history.close_versions(
            self.versions(dimension), [dimension.key]
        )
        return closed_versions.selectExpr(*dimension.history.columns)

    def _written_facts(self) -> DataFrame:
        return self.facts if self._facts_stored else materialize(self.facts, "facts")

    def prepare_screening(self) -> bool:
        """Return whether the volume warrants prefiltering; if so, materialize facts and versions."""
        self.prepare_joins(*RULE_JOIN_KEYS)
        if (
            not self._written
            and self.delivered(TXN_DROPS).count() >= screening.MIN_SCREENED_FACTS
        ):
            jobs = [self._written_facts]
            jobs += [
                partial(materialize, self.versions(dim), "versions")
                for dim in DIMENSIONS
            ]
            self.facts, *versions = run_concurrently(self.spark, jobs)
            self._versions.update(zip(DIMENSIONS, versions))
            self._written = True
        return self._written

    def suspect_cards(self) -> DataFrame | None:
        return super().suspect_cards() if self.prepare_screening() else None

    def published_hits(self) -> DataFrame:
        """Return the hits that daily runs report, each evaluated on data loaded as of its date.

        A fact is included in the run for its transaction date. Facts from the last hour of a day
        also serve as lookback for the next day's pattern rules. In both cases, the fact must have
        been delivered by the run date.
        """
        hot_keys = self.prepare_joins(*RULE_JOIN_KEYS)
        should_prefilter = self.prepare_screening()
        run_dates_sql = (
            f"array(date(trans_date), date(trans_date + interval {LOOKBACK} seconds))"
        )
        facts = self.facts.selectExpr(
            "*", f"explode(array_distinct({run_dates_sql})) as run_dt"
        )
        tables = WarehouseTables(
            facts.filter(
                expr("batch_dt <= run_dt") & col("run_dt").isin(self.run_days())
            ),
            self.blacklist.withColumn("entry_dt", expr("greatest(entry_dt, batch_dt)")),
            *[history.as_published(self.versions(dim), dim.key) for dim in DIMENSIONS],
            hot_keys,
        )
        candidates = screening.prefilter_tables(tables) if should_prefilter else tables
        return hits(judge(candidates, RUN_KEYS).filter("run_dt = date(trans_date)"))

    def literal_report(self) -> DataFrame:
        """Return the legacy report for each terminal snapshot date, with rule codes as types.

        A fact is included in every run from its batch date through its transaction date, which is
        usually a single run.
        """
        hot_keys = self.prepare_joins(*RULE_JOIN_KEYS)
        days = list(self.calendar(TERMINAL_DROPS))
        last_run_dt = least(
            expr("date(trans_date)"), date_literal(self.last_day(TERMINAL_DROPS))
        )
        facts = self.facts.filter(col("batch_dt") <= last_run_dt).withColumn(
            "run_dt", explode(sequence("batch_dt", last_run_dt))
        )
        tables = WarehouseTables(
            materialize(
                select_legacy_report_facts(facts.filter(col("run_dt").isin(days))),
                "reported",
            ),
            self.blacklist.withColumn("entry_dt", col("batch_dt")),
            *[history.as_stored(self.versions(dim), dim.key) for dim in DIMENSIONS],
            hot_keys,
        )
        return apply_legacy_rules(tables)


def open_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> WarehouseView:
    """Return the stored tables if ``root`` is a loaded warehouse, else derive them from source."""
    snapshot = Store(spark, root).snapshot() if root else None
    return (
        StoredView(snapshot)
        if snapshot and StoredView.fits(snapshot)
        else BulkLoad(spark, data_dir)
    )
