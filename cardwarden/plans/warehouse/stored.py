"""Write warehouse tables to a store and read them back with partition pruning."""

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cardwarden.functions.times import OPEN_END_SQL, start_of_day
from cardwarden.model import BLACKLIST, DIMENSIONS, FACTS, QUARANTINE, REPORT, Table
from cardwarden.operators.calendars import get_final_watermark, collect_calendar
from cardwarden.operators.lookback import add_burst_key
from cardwarden.operators.report import sort_report
from cardwarden.operators.rules import WarehouseTables
from cardwarden.operators.skew import find_hot_keys
from cardwarden.operators.transactions import parse_and_flag_transactions
from cardwarden.sources.store import Days, Draft, Snapshot

WATERMARKED_TABLES = (
    FACTS,
    BLACKLIST,
    *(dimension.history for dimension in DIMENSIONS),
)


def store_transactions(
    draft: Draft, raw: DataFrame, days: Days = ()
) -> datetime | None:
    """Overwrite the days' fact and quarantine partitions and return the latest event time.

    Rows are parsed once for both tables. The commit also records each batch's latest event time,
    so later reports can skip the batch.
    """
    target_table = when(col("malformed"), QUARANTINE.name).otherwise(FACTS.name)
    parsed = parse_and_flag_transactions(raw).withColumn("target", target_table)
    facts, _ = draft.split_days([FACTS, QUARANTINE], parsed, days)
    latest_events = collect_calendar(facts, col("trans_date"))
    stats = {
        day.isoformat(): (ts or datetime.min).isoformat()
        for day, ts in latest_events.items()
    }
    draft.progress.setdefault("latest_events", {}).update(stats)
    return get_final_watermark(latest_events)


def store_report(draft: Draft, report: DataFrame, day: date) -> DataFrame:
    """Overwrite a day's report partition, whose ``report_dt`` is the following day."""
    return draft.replace_days(REPORT, sort_report(report), [day + timedelta(days=1)])


def read_warehouse_tables(
    state: Snapshot,
    facts_since: datetime = datetime.min,
    versions_since: datetime = datetime.min,
) -> WarehouseTables:
    """Read the fraud rules' input tables, pruning partitions known to end before the cutoffs."""
    latest_events = state.progress.get("latest_events", {})
    batches = [
        date.fromisoformat(batch)
        for batch, latest_ts in latest_events.items()
        if datetime.fromisoformat(latest_ts) >= facts_since
    ]

    def read_history(table: Table) -> DataFrame:
        days = [
            day
            for day in state.days(table)
            if not day or start_of_day(day) > versions_since
        ]
        return state.read(table, days)

    facts = state.read(FACTS, batches)
    terminals, cards, accounts, clients = (
        read_history(dim.history) for dim in DIMENSIONS
    )
    hot_keys = find_hot_keys(
        **dict.fromkeys(["terminal", "burst", "card_num"], add_burst_key(facts)),
        account_num=cards,
        client=accounts,
        passport_num=clients,
    )
    return WarehouseTables(
        facts, state.read(BLACKLIST), terminals, cards, accounts, clients, hot_keys
    )


def count_table_rows(state: Snapshot) -> DataFrame:
    """Return row counts per table, plus open and soft-deleted version counts for histories."""

    def count_rows(table: Table) -> DataFrame:
        count_exprs = [
            f"count_if(effective_to = {OPEN_END_SQL})",
            "count_if(deleted_flg = 'Y')",
        ]
        if "deleted_flg" not in table.columns:
            count_exprs = ["bigint(null)", "bigint(null)"]
        return state.read(table).selectExpr(f"'{table.name}'", "count(*)", *count_exprs)

    counts = reduce(DataFrame.union, map(count_rows, (*WATERMARKED_TABLES, REPORT)))
    return counts.toDF("table_name", "row_count", "open_rows", "deleted_rows")
