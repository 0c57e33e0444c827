"""Test the daily run's guarantees about persisted warehouse state."""

import csv
import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardwarden.catalog import discover_jobs
from cardwarden.model import (
    CARDS,
    FACTS,
    WATERMARKS,
    QUARANTINE,
    REPORT,
    STORED_WATERMARKS,
    TRANSACTION_FILE,
)
from cardwarden.operators.insights import sessionize_hits
from cardwarden.operators.rules import judge, with_labels
from cardwarden.plans.fraud.audit import report_audit_trail
from cardwarden.plans.fraud.reports import (
    CORRECTIONS,
    fraud_report_daily,
    report_restatement,
)
from cardwarden.plans.warehouse.daily import load_marks_advance, warehouse_bulk_load
from cardwarden.plans.warehouse.drills import daily_run_atomic_commit
from cardwarden.plans.warehouse.histories import card_history_load
from cardwarden.plans.warehouse.inherited import card_history_merge
from cardwarden.plans.warehouse.loader import LateDayError, Warehouse
from cardwarden.plans.warehouse.publishing import get_export_folder
from cardwarden.plans.warehouse.recovery import recover_late_days
from cardwarden.plans.warehouse.stored import WATERMARKED_TABLES, read_warehouse_tables
from cardwarden.plans.warehouse.view import WITHOUT_REPORT
from cardwarden.sources.deliveries import (
    DAILY_TABLES,
    DayInputs,
    Deliveries,
    read_table,
)
from cardwarden.sources.export import read_text_export
from cardwarden.sources.store import Store
from tests.awkward import DAYS
from tests.support import parse_ts, to_multiset, run_sql_definition, create_df

ALL_TABLES = (*WATERMARKED_TABLES, QUARANTINE, WATERMARKS, REPORT)


def power_cut(state, day):
    raise InterruptedError


def read_exported_rows(state):
    return to_multiset(read_text_export(state.spark, f"{state.store.root}/export"))


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir, tmp_path_factory):
    """Load the same deliveries four ways; return each snapshot and the row counts read during the daily load."""
    scenarios = ("daily", "interrupted", "bulk", "recovered")
    roots = {scenario: str(tmp_path_factory.mktemp(scenario)) for scenario in scenarios}
    deliveries = Deliveries(spark, awkward_dir)

    def load_with_interruption():
        warehouse = Warehouse(spark, roots["interrupted"])
        before = warehouse.catch_up(deliveries, through=DAYS[1])
        with pytest.raises(InterruptedError):
            Warehouse(spark, roots["interrupted"], report=power_cut).catch_up(
                deliveries
            )
        assert warehouse.store.snapshot().record == before.record
        assert warehouse.pending_days(deliveries) == DAYS[2:]
        assert read_exported_rows(before) == to_multiset(
            with_labels(before.read(REPORT))
        )
        after = warehouse.catch_up(deliveries)
        assert set(before.folders[FACTS.name]) < set(after.folders[FACTS.name])

    def load_bulk_then_daily(bulk_dir):
        for name in (f"{table.name}.parquet" for table in DAILY_TABLES):
            rows = pq.read_table(
                f"{awkward_dir}/{name}", filters=[("batch_dt", "<=", DAYS[2])]
            )
            pq.write_table(rows, bulk_dir / name)
        warehouse_bulk_load(spark, str(bulk_dir), roots["bulk"])
        Warehouse(spark, roots["bulk"]).catch_up(deliveries)

    def load_with_late_day():
        warehouse = Warehouse(spark, roots["recovered"])
        for day in (*DAYS[:2], *DAYS[3:]):
            published = warehouse.run_day(deliveries.inputs(day))
        assert warehouse.late_days(deliveries) == [DAYS[2]]
        with pytest.raises(LateDayError):
            warehouse.run_day(deliveries.inputs(DAYS[2]))
        with pytest.raises(InterruptedError):
            recover_late_days(
                Warehouse(spark, roots["recovered"], report=power_cut), deliveries
            )
        assert warehouse.store.snapshot().record == published.record
        recover_late_days(warehouse, deliveries)

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(daily_run_atomic_commit, spark, awkward_dir, roots["daily"]),
            pool.submit(load_bulk_then_daily, tmp_path_factory.mktemp("first_days")),
            pool.submit(load_with_interruption),
            pool.submit(load_with_late_day),
        ]
    row_counts_df, *_ = (future.result() for future in futures)
    return {
        scenario: Store(spark, root).snapshot() for scenario, root in roots.items()
    } | {"seen": row_counts_df}


@pytest.mark.parametrize("table", ALL_TABLES, ids=lambda table: table.name)
def test_interrupted_bulk_and_recovered_loads_match_daily_load(loaded, table):
    expected = to_multiset(loaded["daily"].read(table))
    assert expected
    assert to_multiset(loaded["interrupted"].read(table)) == expected
    assert to_multiset(loaded["bulk"].read(table)) == expected
    assert to_multiset(loaded["recovered"].read(table)) == expected


def test_recovery_reports_changes_and_preserves_earlier_partitions(
    spark, awkward_dir, loaded
):
    recovered = loaded["recovered"]
    warehouse = Warehouse(spark, loaded["recovered"].store.root)
    published = warehouse.store.snapshot(recovered.version - 1)
    before = to_multiset(published.read(REPORT))
    after = to_multiset(recovered.read(REPORT))
    expected = [
        (*row, before[row], after[row])
        for row in before | after
        if before[row] != after[row]
    ]

    changes_df = recover_late_days(warehouse, Deliveries(spark, awkward_dir))
    assert expected and to_multiset(changes_df) == to_multiset(expected)
    assert warehouse.store.version() == recovered.version
    assert recovered.changed_days(FACTS, since=published) == recovered.days(
        FACTS
    ) - set(DAYS[:2])
    assert read_exported_rows(recovered) == read_exported_rows(loaded["daily"])


def test_recovered_warehouse_can_be_audited_without_deliveries(
    spark, awkward_dir, loaded
):
    audit_df = report_audit_trail(
        spark, "no deliveries", loaded["recovered"].store.root
    )
    assert to_multiset(audit_df) == to_multiset(
        run_sql_definition(awkward_dir, "report_audit_trail")
    )


@pytest.mark.parametrize(
    "name",
    [
        "fraud_report_daily",
        "fraud_report_backfill",
        "rule_city",
        "rule_amount",
        "expiry_watchlist",
    ],
)
def test_reports_and_rules_run_without_deliveries(
    spark, awkward_dir, loaded, tmp_path, name
):
    shutil.copytree(loaded["daily"].store.root.removeprefix("file:"), tmp_path / "copy")
    result_df = discover_jobs()[name](spark, "no deliveries", str(tmp_path / "copy"))
    assert to_multiset(result_df) == to_multiset(run_sql_definition(awkward_dir, name))


def test_watermark_log_is_complete_after_resume(spark, awkward_dir, store):
    warehouse = Warehouse(spark, store.root, report=None, purpose=WITHOUT_REPORT)
    warehouse.catch_up(Deliveries(spark, awkward_dir), through=DAYS[2])
    log_df = load_marks_advance(spark, awkward_dir, store.root)
    assert to_multiset(log_df) == to_multiset(
        run_sql_definition(awkward_dir, "load_marks_advance")
    )


def test_uncommitted_rows_are_not_visible_to_readers(loaded):
    row_counts = loaded["seen"].collect()
    assert all(row.rows_while_loading == row.rows_before > 0 for row in row_counts)
    assert sum(row.rows_after > row.rows_before for row in row_counts) >= 5
    assert loaded["daily"].version == len(DAYS)


@pytest.mark.parametrize("way", ["daily", "bulk"])
def test_rerunning_completed_day_is_a_no_op(spark, awkward_dir, loaded, way):
    warehouse = Warehouse(spark, loaded[way].store.root)
    deliveries = Deliveries(spark, awkward_dir)
    version = warehouse.store.version()
    assert [warehouse.run_day(deliveries.inputs(day)).version for day in DAYS] == [
        version
    ] * 5


def test_bulk_load_rejects_non_empty_warehouse(spark, awkward_dir, loaded):
    with pytest.raises(ValueError, match="not empty"):
        warehouse_bulk_load(spark, awkward_dir, loaded["daily"].store.root)


def test_store_cannot_be_shared_between_load_types(spark, awkward_dir, loaded):
    with pytest.raises(ValueError, match="kept for all tables"):
        card_history_load(spark, awkward_dir, loaded["daily"].store.root)


def test_closed_history_versions_are_not_rewritten(loaded):
    latest = loaded["daily"]
    previous = loaded["daily"].store.snapshot(len(DAYS) - 1)
    assert len(previous.days(CARDS.history)) > 1
    assert latest.changed_days(CARDS.history, since=previous) == {None, DAYS[-1]}


def test_analyses_run_on_stored_tables(awkward_dir, loaded):
    cases_df = sessionize_hits(judge(read_warehouse_tables(loaded["daily"])))
    assert to_multiset(cases_df) == to_multiset(
        run_sql_definition(awkward_dir, "fraud_cases")
    )


def test_full_report_is_exported_with_headers_in_event_time_order(
    spark, awkward_dir, loaded
):
    export_dir = get_export_folder(loaded["daily"])
    expected = run_sql_definition(awkward_dir, "fraud_report_export")
    assert to_multiset(read_text_export(spark, export_dir)) == to_multiset(expected)
    files = list(Path(export_dir.removeprefix("file:")).glob("report_dt=*/*.csv"))
    assert len(files) == len(DAYS)
    for file in files:
        with file.open(encoding="utf-8", newline="") as lines:
            event_times = [
                row["event_dt"] for row in csv.DictReader(lines, delimiter=";")
            ]
        assert event_times == sorted(event_times)


def test_stored_report_files_are_sorted_by_event_time(loaded):
    for file in loaded["daily"].read(REPORT).inputFiles():
        event_times = (
            pq.ParquetFile(file.removeprefix("file://")).read()["event_dt"].to_pylist()
        )
        assert event_times == sorted(event_times)


def test_rebuilding_report_day_overwrites_only_its_partition(
    spark, awkward_dir, loaded
):
    store = loaded["bulk"].store
    report_dt = DAYS[1] + timedelta(days=1)
    before = store.snapshot()
    rebuilt_df = fraud_report_daily(spark, awkward_dir, store.root, DAYS[1])

    assert store.snapshot().changed_days(REPORT, since=before) == {report_dt}
    assert store.snapshot().days(REPORT) == before.days(REPORT)
    assert to_multiset(store.snapshot().read(REPORT, [report_dt])) == to_multiset(
        rebuilt_df
    )


def test_corrections_are_stored_without_rewriting_published_report(
    spark, awkward_dir, loaded
):
    published = loaded["interrupted"]
    report_restatement(spark, awkward_dir, published.store.root)
    state = published.store.snapshot()
    assert (
        state.has(CORRECTIONS)
        and state.folders[REPORT.name] == published.folders[REPORT.name]
    )


def test_fact_read_prunes_batches_outside_report_window(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), report=None)
    event_times = ["2024-03-12 09:00:00", "2024-03-09 23:59:59", "2024-03-11 23:30:00"]
    for day, event_time in zip(DAYS, event_times):
        raw_df = create_df(
            spark, TRANSACTION_FILE, [("1", event_time, "1", "card", "", "", "")]
        )
        state = warehouse.run_day(DayInputs(day, transactions=raw_df))
    batch_dates_df = read_warehouse_tables(
        state, facts_since=parse_ts("2024-03-11 23:00:00")
    ).facts.select("batch_dt")
    assert to_multiset(batch_dates_df) == to_multiset([(DAYS[0],), (DAYS[2],)])


def test_merge_into_legacy_history_advances_only_its_own_watermark(
    spark, awkward_dir, store
):
    merged_rows = to_multiset(card_history_merge(spark, awkward_dir, store.root))
    advanced_watermarks = to_multiset(store.read(WATERMARKS)) - to_multiset(
        read_table(spark, awkward_dir, STORED_WATERMARKS)
    )
    assert [row[:2] for row in advanced_watermarks] == [("dwh", "dim_cards")]
    assert (
        to_multiset(card_history_merge(spark, awkward_dir, store.root)) == merged_rows
    )
