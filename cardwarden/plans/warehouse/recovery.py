"""Backfill days that arrive after later days have been committed."""

from copy import deepcopy
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwarden.model import (
    BLACKLIST,
    DIMENSIONS,
    FACTS,
    WATERMARKS,
    QUARANTINE,
    REPORT,
    Table,
)
from cardwarden.plans.warehouse.loader import (
    DayLoad,
    Warehouse,
    loaded_days,
    record_loaded_day,
)
from cardwarden.plans.warehouse.publishing import publish_export
from cardwarden.sources.deliveries import Deliveries
from cardwarden.sources.store import Draft, Snapshot, Store

REPORT_CHANGES = Table(
    "fraud_report_recovered_changes",
    f"{REPORT.schema}, rows_before bigint, rows_after bigint",
    "report_dt",
)


def _get_state_before(store: Store, day: date) -> tuple[date, Snapshot]:
    """Return the latest day before ``day`` that has a state file, along with its snapshot.

    Fall back to ``date.min`` and the snapshot from before the first load.
    """
    state_files = loaded_days(store.snapshot())
    if earlier_days := [
        loaded for loaded, path in state_files.items() if path and loaded < day
    ]:
        return earlier_days[-1], store.recorded(state_files[earlier_days[-1]])
    version = 0
    while not loaded_days(store.snapshot(version + 1)):
        version += 1
    return date.min, store.snapshot(version)


def _roll_back_days(draft: Draft, base_state: Snapshot, days: list[date]) -> None:
    """Roll back days in a draft. No data is copied, as the base state's folders still exist."""
    for table in (FACTS, QUARANTINE, BLACKLIST):
        draft.forget_days(table, days)
    for dimension in DIMENSIONS:
        draft.folders[dimension.name] = deepcopy(
            base_state.folders.get(dimension.name, [])
        )
    draft.replace_control_rows(WATERMARKS, base_state.control_rows(WATERMARKS))


def diff_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct report row whose count changed, with its before and after counts."""
    return (
        before.selectExpr("*", "true as is_old")
        .union(after.selectExpr("*", "false"))
        .groupBy(*REPORT.columns)
        .agg(
            expr("count_if(is_old) as rows_before"),
            expr("count_if(not is_old) as rows_after"),
        )
        .filter("rows_before != rows_after")
    )


def recover_late_days(warehouse: Warehouse, deliveries: Deliveries) -> DataFrame:
    """Backfill late-arriving days and return the resulting report diff.

    The warehouse is rolled back to before the first late day and replayed from there, so the result
    matches an in-order load. The replay, the diff and a new export form a single commit. If there
    are no late days, nothing is written and the previous recovery's diff is returned.
    """
    published = warehouse.store.snapshot()
    late = warehouse.late_days(deliveries)
    if not late:
        return published.read(REPORT_CHANGES)
    base_day, base_state = _get_state_before(warehouse.store, late[0])
    replay_days = sorted(
        day for day in (*late, *loaded_days(published)) if day > base_day
    )
    if missing := sorted(set(replay_days) - set(deliveries.days())):
        raise ValueError(f"{missing[0]} must be run again, but its deliveries are gone")

    draft = warehouse.begin()
    _roll_back_days(draft, base_state, replay_days)
    for day in replay_days:
        warehouse.write_tables(
            DayLoad(draft, deliveries.inputs(day), warehouse.legacy_dates)
        )
        record_loaded_day(draft, day, draft.record_state())
    report_days = [day + timedelta(days=1) for day in replay_days]
    before, after = (state.read(REPORT, report_days) for state in (published, draft))
    draft.replace(REPORT_CHANGES, diff_reports(before, after))
    warehouse.write_export(draft)
    return publish_export(draft.commit()).read(REPORT_CHANGES)
