from datetime import date

import pytest
from pyspark.errors import PySparkException

from cardwarden.model import WATERMARKS, Table
from cardwarden.session import materialize
from cardwarden.sources.mark_table import (
    import_watermarks,
    upsert_watermarks,
    read_watermark,
)
from cardwarden.sources.store import ConcurrentCommitError
from tests.support import parse_ts, to_multiset, create_df, get_physical_plan

UNPARTITIONED_TABLE = Table("plain", "value bigint")
PARTITIONED_TABLE = Table("daily", "value bigint, day date", "day")
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def test_commit_is_atomic_and_snapshots_are_isolated(spark, store):
    store.save(UNPARTITIONED_TABLE, create_df(spark, UNPARTITIONED_TABLE, [(1,)]))
    snapshot, txn = store.snapshot(), store.begin()
    txn.replace(
        UNPARTITIONED_TABLE,
        txn.read(UNPARTITIONED_TABLE).selectExpr("value + 1 as value"),
    )
    txn.append(PARTITIONED_TABLE, create_df(spark, PARTITIONED_TABLE, [(3, MONDAY)]))
    assert (
        to_multiset(store.read(UNPARTITIONED_TABLE)),
        to_multiset(store.read(PARTITIONED_TABLE)),
    ) == (to_multiset([(1,)]), to_multiset([]))

    txn.commit(step="done")

    assert (
        to_multiset(store.read(UNPARTITIONED_TABLE)),
        to_multiset(store.read(PARTITIONED_TABLE)),
    ) == (to_multiset([(2,)]), to_multiset([(3, MONDAY)]))
    assert store.snapshot().progress == {"step": "done"}
    assert (
        to_multiset(snapshot.read(UNPARTITIONED_TABLE))
        == to_multiset(store.snapshot(1).read(UNPARTITIONED_TABLE))
        == to_multiset([(1,)])
    )
    assert store.unused_folders() == [snapshot.location(UNPARTITIONED_TABLE.name)]


def test_failed_write_preserves_previous_state(spark, store):
    store.save(UNPARTITIONED_TABLE, create_df(spark, UNPARTITIONED_TABLE, [(1,)]))
    with pytest.raises(PySparkException, match="disk full"):
        store.save(
            UNPARTITIONED_TABLE,
            store.read(UNPARTITIONED_TABLE).selectExpr(
                "bigint(raise_error('disk full')) as value"
            ),
        )
    assert to_multiset(store.read(UNPARTITIONED_TABLE)) == to_multiset([(1,)])


def test_concurrent_commit_is_rejected(store):
    first_txn = store.begin()
    second_txn = store.begin()
    first_txn.commit(writer=1)
    with pytest.raises(ConcurrentCommitError):
        second_txn.commit(writer=2)
    assert store.snapshot().progress == {"writer": 1}


def test_version_tracks_latest_commit(store):
    for expected_version in range(1, 12):
        store.begin().commit()
        assert store.version() == expected_version


def test_replace_days_overwrites_only_target_partitions_even_with_empty_input(
    spark, store
):
    txn = store.begin()
    txn.append(
        PARTITIONED_TABLE,
        create_df(spark, PARTITIONED_TABLE, [(1, MONDAY), (2, TUESDAY), (3, None)]),
    )
    txn.replace_days(
        PARTITIONED_TABLE, create_df(spark, PARTITIONED_TABLE, [(4, MONDAY)])
    )
    txn.replace_days(
        PARTITIONED_TABLE, create_df(spark, PARTITIONED_TABLE, []), [TUESDAY]
    )
    snapshot = txn.commit()

    assert to_multiset(snapshot.read(PARTITIONED_TABLE)) == to_multiset(
        [(4, MONDAY), (3, None)]
    )
    assert to_multiset(
        snapshot.read(PARTITIONED_TABLE, days=[None, TUESDAY])
    ) == to_multiset([(3, None)])
    assert "PartitionFilters: [isnull(day" in get_physical_plan(
        snapshot.read(PARTITIONED_TABLE).filter("day is null")
    )


def test_upsert_only_advances_specified_warehouse_watermarks(spark, store):
    early = parse_ts("2024-03-10 02:30:00")
    late = parse_ts("2024-03-11 00:00:00.250")
    legacy_rows = [
        ("dwh", "a", early),
        ("dwh", "b", late),
        ("dwh", "c", early),
        ("other", "a", None),
    ]
    txn = store.begin()
    import_watermarks(txn, create_df(spark, WATERMARKS, legacy_rows))
    upsert_watermarks(txn, {"a": late, "b": early, "c": None, "d": None})
    txn.commit()

    assert to_multiset(store.read(WATERMARKS)) == to_multiset(
        [("dwh", "a", late), *legacy_rows[1:], ("dwh", "d", None)]
    )
    assert [read_watermark(store.snapshot(), name) for name in "acde"] == [
        late,
        early,
        None,
        None,
    ]


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = materialize(session.range(3), "numbers").inputFiles()
    assert files and all(str(tmp_path) in file for file in files)
