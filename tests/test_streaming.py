import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from cardwarden.model import FACTS, TERMINAL_DROPS, TERMINALS, TXN_DROPS, Table
from cardwarden.sources import inbox
from cardwarden.sources.deliveries import read_table
from cardwarden.sources.store import Store
from cardwarden.streaming import alerts, loads
from cardwarden.streaming.runner import start_stream
from tests.drops import (
    write_daily_drops,
    list_relative_paths,
    read_lines,
    read_sample_drops,
)
from tests.support import to_multiset, run_sql_definition, write_table

NUMBERS_TABLE = Table("numbers", "value bigint")


@pytest.mark.parametrize("crash_point", ["before the commit", "after the commit"])
def test_batch_is_committed_exactly_once_after_crash(
    spark, tmp_path, store, crash_point
):
    pending_crashes = {crash_point}
    write_table(tmp_path / "landing", NUMBERS_TABLE, [(1,), (2,)])
    stream_df = spark.readStream.schema(NUMBERS_TABLE.schema).parquet(
        str(tmp_path / "landing")
    )

    def maybe_crash(point):
        if point in pending_crashes:
            pending_crashes.clear()
            raise InterruptedError

    def process_batch(txn, batch_df):
        txn.append(NUMBERS_TABLE, batch_df)
        maybe_crash("before the commit")

    def run_stream():
        query = start_stream(
            stream_df,
            store,
            process_batch,
            after_commit=lambda: maybe_crash("after the commit"),
        )
        query.awaitTermination()

    with pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()
    assert to_multiset(store.read(NUMBERS_TABLE)) == to_multiset([(1,), (2,)])


def test_replay_is_idempotent(spark, awkward_dir, tmp_path):
    first_result = to_multiset(
        loads.stream_terminal_rejects(spark, awkward_dir, str(tmp_path), sittings=1)
    )
    assert (
        to_multiset(loads.stream_terminal_rejects(spark, awkward_dir, str(tmp_path)))
        == first_result
    )


def test_redelivered_snapshots_leave_history_unchanged(spark, awkward_dir, store):
    txn = store.begin()
    snapshots_df = read_table(spark, awkward_dir, TERMINAL_DROPS)
    loads.merge_arrived_snapshots(txn, snapshots_df)
    folders_before = list(txn.folders[TERMINALS.name])
    loads.merge_arrived_snapshots(txn, snapshots_df.filter("batch_dt < '2024-03-10'"))
    assert txn.folders[TERMINALS.name] == folders_before


def test_files_are_archived_after_ingestion(tmp_path, store):
    inbox_dir = tmp_path / "inbox"
    archive_dir = tmp_path / "archive"
    for day in (1, 2):
        write_daily_drops(
            inbox_dir / "branch",
            date(2024, 1, day),
            [f"{day};;;;;;", "made-up bad line"],
        )
        (inbox_dir / f"transactions {day}.csv").write_text("header\n9;;;;;;")
        loads.ingest_drops(store, str(inbox_dir), str(archive_dir))

    assert to_multiset(store.read(loads.FILE_FACTS).select("trans_id")) == to_multiset(
        [(1,), (2,)]
    )
    assert store.read(inbox.BAD_LINES).count() == 2
    assert list_relative_paths(archive_dir) == {
        f"branch/transactions_0{n}012024.csv.backup" for n in (1, 2)
    }
    assert len(list_relative_paths(inbox_dir)) == 6


def test_hidden_folders_and_old_files_are_ingested_exactly_once(tmp_path, store):
    inbox_dir = tmp_path / "inbox"
    folders = ["b1", "_b2", ".b3", "b 4"]
    for batch_folders in (folders, ["b1", "_b2", "ancient"]):
        for folder in batch_folders:
            write_daily_drops(inbox_dir / folder, date(2024, 1, 1), ["1;;;;;;"])
        for old_file in inbox_dir.glob("ancient/*"):
            os.utime(old_file, (0, 0))
        loads.ingest_drops(
            store, str(inbox_dir), str(tmp_path / "archive"), files_per_batch=1
        )
    expected = [
        (f"{folder}/transactions_01012024.csv",) for folder in [*folders, "ancient"]
    ]
    assert to_multiset(store.read(loads.FILE_FACTS).select("file_path")) == to_multiset(
        expected
    )


def test_late_snapshot_is_quarantined(spark, awkward_dir, store):
    txn = store.begin()
    snapshots_df = read_table(spark, awkward_dir, TERMINAL_DROPS)
    loads.merge_arrived_snapshots(txn, snapshots_df.filter("batch_dt != '2024-03-09'"))
    loads.merge_arrived_snapshots(txn, snapshots_df)
    assert txn.days(loads.LATE_SNAPSHOTS) == {date(2024, 3, 9)}


def test_ingested_sample_facts_match_sql_definition(spark, sample_dir, tmp_path):
    drops = read_sample_drops(sample_dir, r"transactions.*_(\d{8})\.csv")
    raw_rows = [
        (*line, day) for _, day, content in drops for line in read_lines(content)
    ]
    write_table(tmp_path, TXN_DROPS, raw_rows)
    facts_df = loads.stream_inbox_ingest(spark, sample_dir).select(*FACTS.columns)
    assert to_multiset(facts_df) == to_multiset(
        run_sql_definition(str(tmp_path), "transaction_fact_load")
    )


def test_stream_does_not_launch_one_task_per_file(spark, tmp_path):
    session = spark.newSession()
    sc = spark.sparkContext
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    session.conf.set(conf_key, "10000")
    for branch in range(60):
        write_daily_drops(tmp_path / f"inbox/{branch}", date(2024, 1, 1), ["1;;;;;;"])
    store = Store(session, str(tmp_path / "store"))
    tracker = sc.statusTracker()
    queries = []

    def start_stream_spy(*args, **kwargs):
        queries.append(start_stream(*args, **kwargs))
        return queries[-1]

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(loads, "start_stream", start_stream_spy)
        loads.ingest_drops(store, str(tmp_path / "inbox"), str(tmp_path / "archive"))
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(queries[0].runId))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < 60
    assert (
        store.read(loads.FILE_FACTS).count() == 60
        and session.conf.get(conf_key) == "10000"
    )
