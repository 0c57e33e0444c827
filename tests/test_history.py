import random
from datetime import date, datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardwarden.functions.times import change_time, start_of_day
from cardwarden.model import CARDS, WATERMARKS, STORED_CARDS, TERMINALS
from cardwarden.operators import history
from cardwarden.operators.calendars import collect_calendar, with_calendar
from cardwarden.operators.legacy import audit_history, repair_history
from cardwarden.operators.marks import advance_marks, extract_changes
from cardwarden.operators.snapshots import merge_snapshots
from cardwarden.plans.warehouse.inherited import card_history_takeover
from cardwarden.sources.deliveries import read_table
from tests.support import (
    OPEN_END_TS,
    parse_ts,
    to_multiset,
    run_sql_definition,
    create_df,
    run_query,
)

DAYS = [date(2024, 1, day) for day in range(1, 8)]
FIRST, SECOND, THIRD = map(start_of_day, DAYS[:3])


def reference_audited_load(snapshot_rows, initial_history=(), watermark=datetime.min):
    """Yield the expected SCD2 versions from audit timestamps, processing one day and key at a time."""
    versions = {}
    for key, value, start, _, deleted_flag in initial_history:
        versions.setdefault(key, {})[parse_ts(start)] = (value, deleted_flag)
    for day in sorted({row[-1] for row in snapshot_rows}):
        snapshot = {
            row[0]: (row[1], row[3] or row[2])
            for row in snapshot_rows
            if row[-1] == day
        }
        for key, (value, changed_at) in snapshot.items():
            if changed_at and changed_at > watermark:
                versions.setdefault(key, {})[changed_at] = (value, "N")
        for key in versions.keys() - snapshot.keys():
            start, (value, deleted_flag) = max(versions[key].items())
            if deleted_flag == "N":
                versions[key][max(start, start_of_day(day))] = (value, "Y")
        watermark = max(
            [
                watermark,
                *(changed_at for _, changed_at in snapshot.values() if changed_at),
            ]
        )
    for key, versions_by_start in versions.items():
        starts = sorted(versions_by_start)
        for start, end in zip(starts, [*starts[1:], OPEN_END_TS]):
            yield key, versions_by_start[start][0], start, end, versions_by_start[
                start
            ][1]


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    steps=st.lists(st.integers(0, 4), min_size=7, max_size=7), seed=st.integers(0, 99)
)
def test_single_pass_matches_daily_load_under_source_clock_drift(spark, steps, seed):
    rng = random.Random(seed)
    source_time = FIRST - timedelta(days=2)
    snapshot_rows = []
    for day, step in zip(DAYS, steps):
        source_time += timedelta(hours=12 * step)
        for key in range(300):
            if rng.random() < 0.55:
                changed_at = rng.choice(
                    [source_time, source_time, source_time - timedelta(hours=12), None]
                )
                snapshot_rows.append((str(key), str(day), None, changed_at, day))
    source_df = create_df(spark, CARDS.source, snapshot_rows)

    with_calendar_df = with_calendar(
        source_df, collect_calendar(source_df, change_time())
    )
    history_df = history.close_versions(
        history.versions_from_audit_dates(with_calendar_df, CARDS), [CARDS.key]
    )

    assert to_multiset(history_df.select(*CARDS.history.columns)) == to_multiset(
        reference_audited_load(snapshot_rows)
    )


def test_migration_resumes_from_repaired_history_and_watermark(spark, awkward_dir):
    snapshot_rows = list(to_multiset(run_query(awkward_dir, "FROM card_source")))
    [(*_, watermark)] = to_multiset(
        run_query(awkward_dir, "FROM stored_marks WHERE schema_name = 'dwh'")
    )
    versions = reference_audited_load(
        snapshot_rows,
        to_multiset(run_sql_definition(awkward_dir, "history_repair")),
        watermark,
    )
    expected = [
        (key, value, str(start), str(end), deleted_flag)
        for key, value, start, end, deleted_flag in versions
    ]
    assert to_multiset(card_history_takeover(spark, awkward_dir)) == to_multiset(
        expected
    )


def test_merge_changes_is_idempotent(spark):
    stored = [
        (key, "old", FIRST, OPEN_END_TS, "N") for key in ("kept", "updated", "deleted")
    ]
    stored += [
        ("back", "old", FIRST, SECOND, "N"),
        ("back", "old", SECOND, OPEN_END_TS, "Y"),
    ]
    source_df = create_df(
        spark,
        CARDS.source,
        [
            ("kept", "dated at the mark", FIRST, SECOND, DAYS[2]),
            ("updated", "new", FIRST, THIRD, DAYS[2]),
            ("back", "new", THIRD, None, DAYS[2]),
            ("undated", "new", None, None, DAYS[2]),
        ],
    )
    expected = [
        ("kept", "old", FIRST, OPEN_END_TS, "N"),
        ("updated", "old", FIRST, THIRD, "N"),
        ("updated", "new", THIRD, OPEN_END_TS, "N"),
        ("deleted", "old", FIRST, THIRD, "N"),
        ("deleted", "old", THIRD, OPEN_END_TS, "Y"),
        ("back", "old", FIRST, SECOND, "N"),
        ("back", "old", SECOND, THIRD, "Y"),
        ("back", "new", THIRD, OPEN_END_TS, "N"),
    ]
    changes_df = extract_changes(source_df, SECOND)
    keys_df = source_df.select("card_num")
    for initial_rows in (stored, expected):
        history_df = create_df(spark, CARDS.history, initial_rows)
        merged_df = history.merge_changes(
            history_df, changes_df, keys_df, CARDS, DAYS[2]
        )
        assert to_multiset(merged_df) == to_multiset(expected)


def test_merge_snapshots_is_idempotent_and_empty_snapshot_soft_deletes_all(spark):
    def make_version(terminal, city, start, end, deleted_flag="N"):
        return terminal, "POS", city, "street", start, end, deleted_flag

    def merge(stored, terminal_cities, day):
        rows = [
            (terminal, "POS", city, "street", day) for terminal, city in terminal_cities
        ]
        snapshot_df = create_df(spark, TERMINALS.source, rows)
        history_df = create_df(spark, TERMINALS.history, stored)
        return to_multiset(merge_snapshots(history_df, snapshot_df, TERMINALS, [day]))

    stored = [
        make_version("same", "a", FIRST, OPEN_END_TS),
        make_version("moved", "a", FIRST, OPEN_END_TS),
    ]
    merged = [
        stored[0],
        make_version("moved", "a", FIRST, SECOND),
        make_version("moved", None, SECOND, OPEN_END_TS),
    ]
    for initial_rows in (stored, merged):
        assert merge(
            initial_rows, [("same", "a"), ("moved", "")], DAYS[1]
        ) == to_multiset(merged)
    deleted = [
        make_version("same", "a", FIRST, THIRD),
        make_version("same", "a", THIRD, OPEN_END_TS, "Y"),
    ]
    assert merge(stored[:1], [], DAYS[2]) == to_multiset(deleted)


def test_repair_history_passes_audit_and_is_idempotent(spark, awkward_dir):
    legacy_df = read_table(spark, awkward_dir, STORED_CARDS)
    repaired_df = create_df(
        spark, CARDS.history, repair_history(legacy_df, CARDS).collect()
    )

    assert not audit_history(legacy_df, [CARDS.key]).isEmpty()
    assert audit_history(repaired_df, [CARDS.key]).isEmpty()
    assert to_multiset(repair_history(repaired_df, CARDS)) == to_multiset(repaired_df)


def test_watermarks_never_decrease(spark):
    stored = [
        ("a", "up", FIRST),
        ("a", "stays", SECOND),
        ("a", "idle", FIRST),
        ("b", "up", None),
    ]
    incoming = [
        ("a", "up", THIRD),
        ("a", "stays", FIRST),
        ("a", "idle", None),
        ("a", "new", FIRST),
    ]
    advanced_df = advance_marks(
        create_df(spark, WATERMARKS, stored), create_df(spark, WATERMARKS, incoming)
    )
    assert to_multiset(advanced_df) == to_multiset(
        [incoming[0], *stored[1:], incoming[3]]
    )
