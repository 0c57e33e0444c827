"""Test ingestion of branch folders. All file drops are synthetic."""

from datetime import date
from itertools import groupby, takewhile
from operator import attrgetter
from posixpath import dirname

import pytest

from cardwarden.model import BLACKLIST_DROPS, INBOX_FILES, TERMINAL_DROPS, TXN_DROPS
from cardwarden.plans.inbox import reading
from cardwarden.plans.inbox.branches import BRANCH_FACTS, inbox_to_warehouse, load_inbox
from cardwarden.sources import inbox
from cardwarden.sources.files import write_files
from tests.drops import write_daily_drops, list_relative_paths
from tests.support import to_multiset, run_sql_definition, create_df, write_table

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))
TRANSACTION_LINE = "1;2024-01-01 10:00:00;1,50;card;PAYMENT;SUCCESS;T1"
HELD = ("HELD", None, None, None, None, None)


def test_branches_load_in_date_order_and_resume_independently(tmp_path, store):
    inbox_dir = tmp_path / "in box"
    archive_dir = tmp_path / "archive"
    north = inbox_dir / "north"
    south = inbox_dir / "deep" / "south"
    t1 = ["T1", "POS", "a", "x"]
    t2 = ["T2", "POS", "a", "y"]
    t1_relocated = ["T1", "POS", "b", "x"]
    blacklist = [[MONDAY, "p1"], [TUESDAY, "p2"], [None, "p3"], [WEDNESDAY, "p4"]]
    write_daily_drops(
        north,
        MONDAY,
        [TRANSACTION_LINE, TRANSACTION_LINE, "short;line", "x" + TRANSACTION_LINE],
        [t1, t2],
        blacklist[:3],
    )
    write_daily_drops(north, TUESDAY, [TRANSACTION_LINE], [t1_relocated], blacklist)
    write_daily_drops(north, WEDNESDAY, [], [], blacklist)
    write_daily_drops(south, MONDAY, [], [t1], blacklist[:1])
    write_daily_drops(south, TUESDAY, [], [t1], blacklist[:2])
    write_daily_drops(south, WEDNESDAY, [TRANSACTION_LINE], [t1], blacklist)
    late_file = north / "terminals_02012024.xlsx"
    full_content = late_file.read_bytes()
    late_file.write_bytes(full_content[:100])
    (south / "transactions_01012024.csv").write_bytes(b"")
    (south / "terminals_again_03012024.xlsx").write_bytes(b"")
    (north / "notes.txt").write_text("unrelated")
    delivered_paths = list_relative_paths(inbox_dir)
    initial_results = [
        ("north", MONDAY, "LOADED", 2, 3, 2, 2, 0),
        ("deep/south", MONDAY, "LOADED", 0, 0, 1, 1, 0),
        ("deep/south", TUESDAY, "LOADED", 0, 0, 1, 0, 0),
        ("deep/south", WEDNESDAY, *HELD),
    ]

    def run_load():
        return to_multiset(load_inbox(store, str(inbox_dir), str(archive_dir)))

    assert run_load() == to_multiset(
        [*initial_results, ("north", TUESDAY, *HELD), ("north", WEDNESDAY, *HELD)]
    )
    assert len(list_relative_paths(archive_dir)) == 9
    assert list_relative_paths(archive_dir) == {
        f"{path}.backup" for path in delivered_paths - list_relative_paths(inbox_dir)
    }
    assert to_multiset(
        store.read(inbox.BAD_LINES).select("line_number", "reason")
    ) == to_multiset([(4, "bad_field_count"), (5, "bad_id")])

    late_file.write_bytes(full_content)
    resumed_results = [
        ("north", TUESDAY, "LOADED", 1, 1.5, 1, 1, 1),
        ("north", WEDNESDAY, "LOADED", 0, 0, 0, 0, 1),
    ]
    assert run_load() == to_multiset(initial_results + resumed_results)
    assert list_relative_paths(north) == {"notes.txt"}

    write_daily_drops(north, MONDAY, [TRANSACTION_LINE], [t1], blacklist)
    version = store.version()
    assert run_load() == to_multiset(initial_results + resumed_results)
    assert store.version() == version and len(list_relative_paths(north)) == 4


def test_retry_after_crash_before_archiving_loads_no_duplicates(
    tmp_path, store, monkeypatch
):
    inbox_dir = tmp_path / "inbox"
    archive_dir = tmp_path / "archive"
    write_daily_drops(inbox_dir, MONDAY, [TRANSACTION_LINE])
    archive_dir.mkdir()
    (archive_dir / "transactions_01012024.csv.backup").write_text("an earlier file")

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(inbox, "archive_files", simulate_crash)
        load_inbox(store, str(inbox_dir), str(archive_dir))
    assert len(list_relative_paths(inbox_dir)) == 3

    assert load_inbox(store, str(inbox_dir), str(archive_dir)).count() == 1
    assert store.read(BRANCH_FACTS).count() == 1
    assert not list_relative_paths(
        inbox_dir
    ) and "transactions_01012024.csv.1.backup" in list_relative_paths(archive_dir)
    assert (
        archive_dir / "transactions_01012024.csv.backup"
    ).read_text() == "an earlier file"


def test_multi_branch_load_matches_loading_each_branch_separately(
    spark, sample_dir, tmp_path
):
    readers = {
        TXN_DROPS: reading.inbox_transactions_read,
        TERMINAL_DROPS: reading.inbox_terminals_read,
        BLACKLIST_DROPS: reading.inbox_blacklist_read,
    }
    rows_by_table = {
        table: read(spark, sample_dir).collect() for table, read in readers.items()
    }
    readiness = sorted(reading.inbox_day_readiness(spark, sample_dir).collect())
    expected = {(batch.folder, batch.batch_dt): HELD for batch in readiness}
    for folder, batches in groupby(readiness, attrgetter("folder")):
        ready_days = [
            batch.batch_dt for batch in takewhile(attrgetter("ready"), batches)
        ]
        for table, rows in rows_by_table.items():
            branch_rows = [
                r
                for r in rows
                if dirname(r.file_path) == folder and r.batch_dt in ready_days
            ]
            write_table(
                tmp_path,
                table,
                [[row[name] for name in table.columns] for row in branch_rows],
            )
        facts, blacklist, terminal_versions = (
            run_sql_definition(str(tmp_path), name).to_pylist()
            for name in (
                "transaction_fact_load",
                "blacklist_fact_load",
                "terminal_history",
            )
        )
        for day in ready_days:
            amounts = [fact["amt"] or 0 for fact in facts if fact["batch_dt"] == day]
            deleted_flags = [
                v["deleted_flg"]
                for v in terminal_versions
                if v["effective_from"].date() == day
            ]
            blacklist_count = sum(entry["batch_dt"] == day for entry in blacklist)
            metrics = (
                len(amounts),
                sum(amounts),
                blacklist_count,
                deleted_flags.count("N"),
                deleted_flags.count("Y"),
            )
            expected[folder, day] = ("LOADED", *metrics)

    assert {outcome[0] for outcome in expected.values()} == {"LOADED", "HELD"}
    result_df = inbox_to_warehouse(spark, sample_dir)
    assert to_multiset(result_df) == to_multiset(
        batch_key + outcome for batch_key, outcome in expected.items()
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="leads out of its folder"):
        write_files(
            create_df(spark, INBOX_FILES, [("a/../../b", None, b"")]),
            str(tmp_path / "inbox"),
        )
    assert not list_relative_paths(tmp_path)
