"""Tests for the scans and shuffles across all queries run by the report and rule jobs."""

import re
from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from cardwarden.catalog import discover_jobs
from cardwarden.operators.skew import find_hot_keys
from cardwarden.plans.warehouse import bulk
from tests.support import get_physical_plan


@contextmanager
def written_plans(monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with monkeypatch.context() as patcher:
        patcher.setattr(DataFrameWriter, "parquet", write_spy)
        yield plans


@pytest.fixture
def plan_of(spark, awkward_dir, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def capture_job_plans(job_name, **kwargs):
        with written_plans(monkeypatch) as plans:
            result_df = discover_jobs()[job_name](session, awkward_dir, **kwargs)
        return "\n".join([*plans, get_physical_plan(result_df)])

    return capture_job_plans


def find_transaction_scans(plan):
    return re.findall(r"FileScan .*txn_drops.*", plan)


@pytest.mark.parametrize(
    ("name", "exchanges"),
    [
        ("fraud_report_backfill", 29),
        ("fraud_report_literal", 30),
        ("rule_city", 8),
        ("rule_amount", 9),
    ],
)
def test_transactions_are_parsed_once(plan_of, name, exchanges):
    plan = plan_of(name)
    assert len(find_transaction_scans(plan)) == 1
    assert len(re.findall(r"- Exchange ", plan)) == exchanges


def test_daily_report_pushes_down_date_range_filter(plan_of):
    (scan,) = find_transaction_scans(
        plan_of("fraud_report_daily", day=date(2024, 3, 12))
    )
    assert "GreaterThanOrEqual(transaction_date,2024-03-11 23:00:00)" in scan
    assert "LessThan(transaction_date,2024-03-13 00:00:00)" in scan


def test_batches_with_stored_sketches_are_not_rescanned_or_resampled(
    plan_of, store, monkeypatch
):
    plan_of("approx_active_cards", root=store.root)
    sampled_row_counts = []

    def find_hot_keys_spy(**dfs_by_column):
        sampled_row_counts.extend(df.count() for df in dfs_by_column.values())
        return find_hot_keys(**dfs_by_column)

    monkeypatch.setattr(bulk, "find_hot_keys", find_hot_keys_spy)
    (scan,) = find_transaction_scans(plan_of("approx_active_cards", root=store.root))
    assert "Not(In(batch_dt" in scan and sampled_row_counts == [0]
