"""Test legacy history migration against a day-by-day reference and hand-computed cases."""

from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from cardwarden.functions.times import start_of_day
from cardwarden.model import CARD_SOURCE, OPEN_END, STORED_CARDS, STORED_WATERMARKS
from cardwarden.plans.warehouse.inherited import (
    UNKEYED_TERMINALS,
    card_history_takeover,
    terminal_history_takeover,
)
from tests.support import OPEN_END_TS, parse_ts, to_multiset, write_table


def read_cleaned_rows(data_dir, table_name):
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return [[value or None for value in row.values()] for row in rows]


def precedence(state):
    return [value or "" for value in reversed(state)]


def reference_terminal_history(data_dir):
    versions = defaultdict(dict)
    snapshots = defaultdict(dict)
    for key, *state, start, _, deleted_flag in read_cleaned_rows(
        data_dir, "stored_terminal_hist"
    ):
        candidates = [[*state, deleted_flag], versions[key].get(start, [])]
        versions[key][start] = max(candidates, key=precedence)
    for key, *state, day in read_cleaned_rows(data_dir, "terminal_drops"):
        snapshots[day][key] = max(
            [*state, "N"], snapshots[day].get(key, []), key=precedence
        )
    for day, snapshot in sorted(snapshots.items()):
        for key in {*versions, *snapshot}:
            start = max(versions[key], default=start_of_day(day))
            current_state = versions[key].get(start)
            if (
                new_state := snapshot.get(key) or [*current_state[:-1], "Y"]
            ) != current_state:
                versions[key][max(start, start_of_day(day))] = new_state
    for key in versions.keys() - {None}:
        starts = sorted(versions[key])
        for start, end in zip(starts, [*starts[1:], OPEN_END_TS]):
            *state, deleted_flag = versions[key][start]
            yield key, *state, str(start), str(end), deleted_flag


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_terminal_migration_repairs_history_and_applies_snapshots(
    request, spark, store, data
):
    data_dir = request.getfixturevalue(data)
    history = to_multiset(terminal_history_takeover(spark, data_dir, store.root))
    assert history == to_multiset(reference_terminal_history(data_dir))
    null_key_rows = [
        row
        for row in read_cleaned_rows(data_dir, "stored_terminal_hist")
        if row[0] is None
    ]
    assert to_multiset(store.read(UNKEYED_TERMINALS)) == to_multiset(null_key_rows)

    version = store.version()
    assert (
        to_multiset(terminal_history_takeover(spark, data_dir, store.root)) == history
    )
    assert store.version() == version


def test_card_migration_closes_gaps_and_resumes_from_watermark(spark, tmp_path):
    active_card = "kept".ljust(20)
    deleted_card = "gone".ljust(20)
    day = date(2024, 3, 1)
    january = parse_ts("2024-01-01")
    february = parse_ts("2024-02-01")
    legacy_rows = [
        (active_card, "A", january, parse_ts("2024-01-31"), "N"),
        (active_card, "B", february, OPEN_END_TS, "N"),
        (deleted_card, "C", january, OPEN_END_TS, "N"),
    ]
    write_table(tmp_path, STORED_CARDS, legacy_rows)
    write_table(tmp_path, STORED_WATERMARKS, [("dwh", "dim_cards", february)])
    write_table(
        tmp_path,
        CARD_SOURCE,
        [(active_card, "D", january, parse_ts("2024-03-01 12:00"), day)],
    )

    assert to_multiset(card_history_takeover(spark, str(tmp_path))) == to_multiset(
        [
            (active_card, "A", "2024-01-01 00:00:00", "2024-02-01 00:00:00", "N"),
            (active_card, "B", "2024-02-01 00:00:00", "2024-03-01 12:00:00", "N"),
            (active_card, "D", "2024-03-01 12:00:00", OPEN_END, "N"),
            (deleted_card, "C", "2024-01-01 00:00:00", "2024-03-01 00:00:00", "N"),
            (deleted_card, "C", "2024-03-01 00:00:00", OPEN_END, "Y"),
        ]
    )
