"""Crash recovery and atomic commit drills for the daily run, on a deployment's own storage."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardwarden.functions.times import date_literal
from cardwarden.plans.warehouse.loader import DayLoad, Warehouse
from cardwarden.plans.warehouse.stored import count_table_rows
from cardwarden.sources.deliveries import Deliveries
from cardwarden.sources.store import Store


def _begin_last_day(warehouse: Warehouse, deliveries: Deliveries) -> DayLoad | None:
    """Load all pending days except the last, then begin the last day's load."""
    pending_days = warehouse.pending_days(deliveries)
    if not pending_days:
        return None
    warehouse.catch_up(deliveries, through=pending_days[-1] - timedelta(days=1))
    return warehouse.begin_day(deliveries.inputs(pending_days[-1]))


def daily_run_restart(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Simulate recovery from a mid-load failure and return row counts of the recovered tables.

    The last day's load is interrupted after its facts and histories are written but before its
    watermarks advance. A new loader, given only the warehouse root, detects the incomplete day and
    loads it. The day is then rerun to exercise idempotency.
    """
    deliveries = Deliveries(spark, data_dir)
    warehouse = Warehouse(spark, root)
    if interrupted_load := _begin_last_day(warehouse, deliveries):
        interrupted_load.load_tables()

        restarted = Warehouse(spark, warehouse.store.root)
        restarted.catch_up(deliveries)
        restarted.run_day(deliveries.inputs(interrupted_load.day))
    return count_table_rows(warehouse.store.snapshot())


def daily_run_atomic_commit(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load all days and return the per-table row counts seen by a concurrent reader.

    The reader takes a snapshot before the last day's load, after all tables are written but not
    yet committed, and after the commit. The first two counts are always equal.
    """
    warehouse = Warehouse(spark, root)
    load = _begin_last_day(warehouse, Deliveries(spark, data_dir))
    reader = Store(spark, warehouse.store.root)
    snapshots = dict.fromkeys(
        ["rows_before", "rows_while_loading", "rows_after"], reader.snapshot()
    )
    if load:
        warehouse.write_day(load)
        snapshots["rows_while_loading"] = reader.snapshot()
        load.commit()
        snapshots["rows_after"] = reader.snapshot()
    counts = [
        count_table_rows(snapshot).withColumn("moment", lit(phase))
        for phase, snapshot in snapshots.items()
    ]
    return (
        reduce(DataFrame.union, counts)
        .groupBy("table_name")
        .pivot("moment", list(snapshots))
        .sum("row_count")
        .withColumn("loaded_through", date_literal(warehouse.loaded_through()))
    )
