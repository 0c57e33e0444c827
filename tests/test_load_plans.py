"""Tests for the sorts and source scans in warehouse load plans. All card data is synthetic."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from cardwarden.model import FACTS, REPORT
from cardwarden.operators import screening
from cardwarden.plans.warehouse.daily import warehouse_bulk_load
from cardwarden.plans.warehouse.loader import Warehouse
from cardwarden.sources.deliveries import Deliveries
from cardwarden.sources.frames import empty_frame
from tests.support import to_multiset, run_sql_definition, get_physical_plan
from tests.test_plans import find_transaction_scans, written_plans

DAY = date(2024, 3, 12)
MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def test_daily_report_uses_shuffled_hash_join_for_small_partitions(wide, awkward_dir):
    plans = []

    def capture_join_plan(state, day):
        joined_df = state.read(FACTS).join(
            state.read(FACTS).select("trans_id"), "trans_id"
        )
        assert joined_df.collect()
        plans.append(get_physical_plan(joined_df).partition("Initial Plan")[0])
        return empty_frame(wide, REPORT)

    original_conf = wide.conf.getAll
    Warehouse(wide, report=capture_join_plan).run_day(
        Deliveries(wide, awkward_dir).inputs(DAY)
    )
    assert "ShuffledHashJoin" in plans[0] and "Sort" not in plans[0]
    assert wide.conf.getAll == original_conf


@pytest.mark.parametrize(("chosen", "used"), [(None, "0"), ("0", "0")])
def test_load_does_not_enable_concurrent_writers(
    spark, awkward_dir, monkeypatch, chosen, used
):
    """A load keeps the session's writer setting, since history writes can fail with concurrent writers."""
    session = spark.newSession()
    original_write = DataFrameWriter.parquet
    observed_settings = set()
    if chosen:
        session.conf.set(MAX_WRITERS_CONF, chosen)

    def write_spy(writer, *args, **kwargs):
        observed_settings.add(session.conf.get(MAX_WRITERS_CONF))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    Warehouse(session, report=None).run_day(
        Deliveries(session, awkward_dir).inputs(DAY)
    )
    assert (
        observed_settings == {used}
        and session.conf.get(MAX_WRITERS_CONF, None) == chosen
    )


def test_bulk_load_parses_and_writes_facts_once(spark, awkward_dir, store, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    monkeypatch.setattr(screening, "MIN_SCREENED_FACTS", 0)
    with written_plans(monkeypatch) as plans:
        warehouse_bulk_load(session, awkward_dir, store.root)
    assert len(find_transaction_scans("\n".join(plans))) == 1
    assert to_multiset(store.read(REPORT)) == to_multiset(
        run_sql_definition(awkward_dir, "daily_warehouse_run")
    )
