"""Build an audit trail linking each published report row to its source records."""

from dataclasses import replace
from datetime import date
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from cardwarden.model import REPORT, Table
from cardwarden.operators.report import find_daily_hits, get_lookback_start
from cardwarden.operators.rules import HIT_COLUMNS
from cardwarden.operators.temporal import VALIDITY_COLUMNS, join_as_of
from cardwarden.plans.warehouse.loader import Warehouse, loaded_days
from cardwarden.plans.warehouse.recovery import diff_reports
from cardwarden.plans.warehouse.stored import read_warehouse_tables
from cardwarden.session import run_concurrently
from cardwarden.sources.deliveries import Deliveries
from cardwarden.sources.store import Snapshot

AUDIT_TRAIL = Table(
    "report_audit_trail",
    "event_dt timestamp_ntz, event_type string, report_dt date, trans_id bigint, card_num string, "
    "terminal string, batch_dt date, rules_held string, account_num string, client string, "
    "card_from timestamp_ntz, account_from timestamp_ntz, client_from timestamp_ntz, "
    "terminal_from timestamp_ntz, listed_dt date, passport string, fio string, phone string",
    "report_dt",
)
DAYS_PER_BATCH = 8


def trace_day(state: Snapshot, day: date) -> DataFrame:
    """Re-evaluate the rules on a day's end-of-day snapshot and return its audit trail rows."""
    lookback_start = get_lookback_start(day)
    effective_from = col("effective_from")
    tables = read_warehouse_tables(
        state, facts_since=lookback_start, versions_since=lookback_start
    )
    audit_tables = replace(
        tables,
        cards=tables.cards.withColumn("card_from", effective_from),
        accounts=tables.accounts.withColumn("account_from", effective_from),
        clients=tables.clients.withColumn("client_from", effective_from),
    )
    terminal_versions_df = tables.terminals.selectExpr(
        "terminal_id terminal", "effective_from terminal_from", *VALIDITY_COLUMNS
    )
    matched_rules = concat_ws(
        ",", *(when(col(flag), code) for code, flag in HIT_COLUMNS.items())
    )
    audit_df = join_as_of(
        find_daily_hits(audit_tables, day), terminal_versions_df, "terminal", tables.hot
    )
    return audit_df.withColumn("rules_held", matched_rules).select(*AUDIT_TRAIL.columns)


def report_audit_trail(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Trace each report row to its transaction, matched rules and dimension versions.

    The warehouse at ``root`` is loaded first only if it is empty. Each day is evaluated against
    its own recorded snapshot, so later loads cannot change the audit trail. The trail is committed
    alongside the report only if it reconciles exactly with the report's rows.
    """
    warehouse = Warehouse(spark, root)
    if warehouse.loaded_through() is None:
        warehouse.catch_up(Deliveries(spark, data_dir))
    draft = warehouse.begin()
    snapshot_names = loaded_days(draft)
    if days_without_snapshot := [
        day for day, name in snapshot_names.items() if name is None
    ]:
        raise ValueError(
            f"{days_without_snapshot[0]} was loaded in bulk, which keeps no state of single days"
        )
    draft.forget(AUDIT_TRAIL)
    for batch in batched(snapshot_names.items(), DAYS_PER_BATCH):
        tasks = [
            partial(trace_day, warehouse.store.recorded(name), day)
            for day, name in batch
        ]
        draft.append(
            AUDIT_TRAIL, reduce(DataFrame.union, run_concurrently(spark, tasks))
        )
    audit_df = draft.read(AUDIT_TRAIL).select(*REPORT.columns)
    if mismatch := diff_reports(draft.read(REPORT), audit_df).first():
        raise RuntimeError(
            f"the report of {mismatch.report_dt} is not what that day's tables give"
        )
    return draft.commit().read(AUDIT_TRAIL).drop("passport", "fio", "phone")
