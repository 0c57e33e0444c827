"""Incremental load of one business day into the warehouse."""

import logging
from collections.abc import Callable, Iterable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardwarden.functions.text import empty_to_null
from cardwarden.functions.times import (
    change_time,
    date_literal,
    end_of_day,
    midnight,
    start_of_day,
)
from cardwarden.model import (
    BLACKLIST,
    FACTS,
    REPORT,
    TERMINALS,
    ACTIVE_PARTITIONS,
    Dimension,
)
from cardwarden.operators import history, legacy, snapshots
from cardwarden.operators.marks import get_high_watermark, filter_after_watermark
from cardwarden.operators.report import (
    get_lookback_start,
    fraud_report,
    build_legacy_report,
)
from cardwarden.plans.warehouse.publishing import publish_export, stage_export
from cardwarden.plans.warehouse.stored import (
    store_report,
    store_transactions,
    read_warehouse_tables,
)
from cardwarden.plans.warehouse.view import ALL_TABLES
from cardwarden.session import prefer_hash_joins, run_concurrently
from cardwarden.sources.deliveries import DayInputs, Deliveries
from cardwarden.sources.mark_table import upsert_watermarks, read_watermark
from cardwarden.sources.store import Draft, Snapshot, Store, commit_file_path

# Builds one day's report rows from the stored tables.
ReportBuilder = Callable[[Snapshot, date], DataFrame]


class LateDayError(RuntimeError):
    """Raised when a new day arrives after a later day was loaded; see ``recover_late_days``."""


def loaded_days(state: Snapshot) -> dict[date, str | None]:
    """Map each loaded day to the warehouse state file as of that day, or None if it has none."""
    state_files = state.progress.get("loaded_days", {})
    return {date.fromisoformat(day): path for day, path in sorted(state_files.items())}


def record_loaded_day(draft: Draft, day: date, state_file: str | None) -> None:
    draft.progress.setdefault("loaded_days", {})[day.isoformat()] = state_file
    draft.progress["loaded_through"] = max(draft.progress["loaded_days"])


def late_days(state: Snapshot, days: Iterable[date]) -> list[date]:
    """Return the given days that were never loaded and precede the latest loaded day."""
    loaded = loaded_days(state)
    return sorted(
        day for day in set(days) - set(loaded) if day < max(loaded, default=date.min)
    )


def default_report(state: Snapshot, day: date) -> DataFrame:
    since = get_lookback_start(day)
    return fraud_report(
        read_warehouse_tables(state, facts_since=since, versions_since=since), day
    )


def literal_report(state: Snapshot, day: date) -> DataFrame:
    return build_legacy_report(
        read_warehouse_tables(state, facts_since=start_of_day(day)), day
    )


class DayLoad:
    """An in-progress daily load. Writes go to a draft, invisible to readers until ``commit``."""

    def __init__(self, draft: Draft, inputs: DayInputs, legacy_dates: bool = False):
        self.draft = draft
        self.inputs = inputs
        self.day = inputs.day
        self.legacy_dates = legacy_dates
        self.reached: dict[str, datetime | None] = {}

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn("batch_dt", date_literal(self.day))

    def load_transactions(self) -> None:
        raw = self._dated(self.inputs.transactions)
        self.reached[FACTS.name] = store_transactions(self.draft, raw, [self.day])

    def load_blacklist(self) -> None:
        """Append only the entries after the watermark, since the blacklist is cumulative."""
        entry_ts = midnight("entry_dt")
        watermark = read_watermark(self.draft, BLACKLIST.name)
        added = self._dated(
            filter_after_watermark(self.inputs.blacklist, entry_ts, watermark)
        )
        added = added.withColumn("passport_num", empty_to_null("passport_num"))
        self.reached[BLACKLIST.name] = get_high_watermark(
            self.draft.append(BLACKLIST, added), entry_ts
        )

    def load_terminals(self) -> None:
        """Merge the full terminal snapshot, diffing against history to find changes and deletes."""
        existing = self.draft.read(TERMINALS.history, ACTIVE_PARTITIONS)
        incoming = self._dated(self.inputs.terminals)
        if self.legacy_dates:
            incoming = snapshots.clean_snapshots(incoming, TERMINALS)
            merged = legacy.merge_snapshot(
                existing, incoming, TERMINALS, self.day, "terminal_address"
            )
        else:
            merged = snapshots.merge_snapshots(
                existing, incoming, TERMINALS, [self.day]
            )
        self.draft.replace_days(
            TERMINALS.history, self._settled(merged, datetime.max), ACTIVE_PARTITIONS
        )
        self.reached[TERMINALS.name] = end_of_day(self.day)

    def load_dimension(self, dimension: Dimension) -> None:
        """Merge changes after the watermark, detecting deletes from the current source keys."""
        source = self.inputs.sources[dimension]
        watermark = read_watermark(self.draft, dimension.name)
        existing = self.draft.read(dimension.history, ACTIVE_PARTITIONS)
        changes = source.changes(watermark)
        merge = legacy.merge_changes if self.legacy_dates else history.merge_touched
        merged = merge(existing, changes, source.live_keys(), dimension, self.day)
        versions = self._settled(merged, watermark)
        _, self.reached[dimension.name] = run_concurrently(
            self.draft.spark,
            [
                lambda: self.draft.replace_days(
                    dimension.history, versions, ACTIVE_PARTITIONS
                ),
                lambda: get_high_watermark(changes, change_time()),
            ],
        )

    def _settled(self, merged: DataFrame, watermark: datetime | None) -> DataFrame:
        # A legacy key may have no open version, so keep closed versions in the active partitions.
        return history.finalize_versions(
            merged, self.day, None if self.legacy_dates else watermark
        )

    def load_tables(self) -> None:
        """Load all delivered inputs. The tables are independent, so they load concurrently."""
        inputs_by_step = {
            self.load_transactions: self.inputs.transactions,
            self.load_blacklist: self.inputs.blacklist,
            self.load_terminals: self.inputs.terminals,
        }
        steps = [step for step, df in inputs_by_step.items() if df is not None]
        steps += [
            partial(self.load_dimension, dimension) for dimension in self.inputs.sources
        ]
        with prefer_hash_joins(self.draft.spark):
            run_concurrently(self.draft.spark, steps)

    def advance_marks(self) -> None:
        upsert_watermarks(self.draft, self.reached)

    def commit(self) -> Snapshot:
        record_loaded_day(
            self.draft, self.day, commit_file_path(self.draft.version + 1)
        )
        return publish_export(self.draft.commit())


class Warehouse:
    """Facts, dimension histories, watermarks and the cumulative report in a single store.

    Set ``report`` to None to load without reporting. With ``legacy_dates``, histories follow the
    legacy loader's date convention; they have gaps and overlaps, so they support only the legacy
    report (``literal_report``). The first load fixes a store's date convention and ``purpose``,
    because jobs loading different tables would otherwise mistake each other's loaded days for
    their own. ``export_dir`` defaults to the previous export location, or ``export`` in the store.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        report: ReportBuilder | None = default_report,
        legacy_dates: bool = False,
        export_format: str = "csv",
        purpose: str = ALL_TABLES,
        export_dir: str | None = None,
    ):
        if legacy_dates and report is default_report:
            raise ValueError(
                "the default report needs histories without gaps or overlaps"
            )
        self.store = Store(spark, root)
        self.report = report
        self.export_format = export_format
        self.export_dir = export_dir
        self.legacy_dates = legacy_dates
        self.purpose = f"{purpose} with legacy dates" if legacy_dates else purpose

    def loaded_through(self) -> date | None:
        """Return the latest fully loaded day."""
        day = self.store.snapshot().progress.get("loaded_through")
        return day and date.fromisoformat(day)

    def begin(self) -> Draft:
        draft = self.store.begin()
        if (
            stored_purpose := draft.progress.setdefault("purpose", self.purpose)
        ) != self.purpose:
            raise ValueError(
                f"{self.store.root} is kept for {stored_purpose}, not for {self.purpose}"
            )
        publish_export(draft)
        return draft

    def begin_day(self, inputs: DayInputs) -> DayLoad | None:
        """Start a daily load. Return None if already loaded; raise ``LateDayError`` if late."""
        draft = self.begin()
        if late_days(draft, [inputs.day]):
            raise LateDayError(f"{inputs.day} was never loaded, but later days were")
        if inputs.day in loaded_days(draft):
            return None
        return DayLoad(draft, inputs, self.legacy_dates)

    def write_tables(self, load: DayLoad) -> None:
        """Write a day's facts, histories, watermarks and report."""
        load.load_tables()
        load.advance_marks()
        if self.report:
            with prefer_hash_joins(load.draft.spark):
                store_report(load.draft, self.report(load.draft, load.day), load.day)

    def write_export(self, draft: Draft) -> None:
        if self.report:
            stage_export(draft, draft.read(REPORT), self.export_format, self.export_dir)

    def write_day(self, load: DayLoad) -> None:
        """Write a day's tables and stage the export without committing."""
        self.write_tables(load)
        self.write_export(load.draft)

    def run_day(self, inputs: DayInputs) -> Snapshot:
        """Load, report and export one day atomically.

        Idempotent: a failed day can be retried, and rerunning a completed day is a no-op.
        """
        load = self.begin_day(inputs)
        if load is None:
            return self.store.snapshot()
        self.write_day(load)
        return load.commit()

    def pending_days(self, deliveries: Deliveries) -> list[date]:
        """Return the delivered days after the last committed day, including any interrupted day."""
        loaded_through = self.begin().progress.get("loaded_through", "")
        return [day for day in deliveries.days() if day.isoformat() > loaded_through]

    def late_days(self, deliveries: Deliveries) -> list[date]:
        return late_days(self.store.snapshot(), deliveries.days())

    def catch_up(self, deliveries: Deliveries, through: date = date.max) -> Snapshot:
        """Load the pending days, oldest first. Late-arriving days are logged and skipped."""
        for day in self.late_days(deliveries):
            logging.getLogger(__name__).warning(
                "%s was never loaded and needs a recovery", day
            )
        for day in self.pending_days(deliveries):
            if day <= through:
                self.run_day(deliveries.inputs(day))
        return self.store.snapshot()
