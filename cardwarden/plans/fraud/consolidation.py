"""Detect fraud bank-wide, including cross-office patterns that no single warehouse reveals."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cardwarden.model import AUDITED_DIMENSIONS, BLACKLIST, FACTS, TERMINALS, Table
from cardwarden.operators.lookback import add_burst_key
from cardwarden.operators.report import hits
from cardwarden.operators.rules import (
    HIT_COLUMNS,
    WarehouseTables,
    classify,
    flag_passport,
    flag_patterns,
    judge_located,
)
from cardwarden.operators.screening import prefilter_tables
from cardwarden.operators.skew import find_hot_keys, spread_join
from cardwarden.plans.inbox import branches
from cardwarden.plans.warehouse.loader import Warehouse
from cardwarden.plans.warehouse.view import WITHOUT_REPORT, StoredView
from cardwarden.session import materialize, run_concurrently
from cardwarden.sources.deliveries import Deliveries
from cardwarden.sources.store import Draft, Snapshot, Store

BANK_REPORT = Table(
    "bank_fraud_report",
    "office string, trans_id bigint, card_num string, event_dt timestamp_ntz, passport string, "
    "fio string, phone string, event_type string, local_type string, report_dt date",
    "report_dt",
)

# Maps each head office table to the corresponding branch table.
_OFFICE_TABLES = {
    FACTS: branches.BRANCH_FACTS,
    BLACKLIST: branches.BRANCH_BLACKLIST,
    TERMINALS.history: branches.BRANCH_TERMINALS,
}

# Head office rows have a null office. This key is never null, and no key is a prefix of another.
_OFFICE_KEY = "coalesce(length(office) || ':' || office, '-')"


def _consolidate_table(
    draft: Draft, head_office: Snapshot, others: Snapshot, table: Table
) -> DataFrame:
    branch_table = _OFFICE_TABLES[table]
    bank_table = Table(
        f"bank_{table.name}", f"office string, {table.schema}", branch_table.day_column
    )
    branch_df = others.read(branch_table).withColumnRenamed("folder", "office")
    consolidated_df = draft.replace(
        bank_table,
        branch_df.unionByName(head_office.read(table), allowMissingColumns=True),
    )
    return consolidated_df.withColumn("office_key", expr(_OFFICE_KEY))


def _with_local_event_type(
    hits_df: DataFrame, located_df: DataFrame, tables: WarehouseTables
) -> DataFrame:
    """Add ``local_type`` by re-evaluating each bank-wide hit on its own office's data.

    Only existing hits need checking, because a subset of the data cannot produce new ones.
    """
    blacklist_df = tables.blacklist.groupBy(
        "office_key", col("passport_num").alias("passport")
    ).agg(expr("min(entry_dt) as listed_dt"))
    flagged_df = flag_patterns(
        hits_df, ["card_num", "office_key"], tables.hot, steps=located_df
    )
    hot_keys = find_hot_keys(passport=hits_df)
    joined_df = spread_join(
        flagged_df, blacklist_df, "passport", "*", hot_keys, also_equal=["office_key"]
    )
    return flag_passport(joined_df).withColumn("local_type", classify(HIT_COLUMNS))


def consolidate_offices(
    store: Store, head_office: Snapshot, others: Snapshot
) -> DataFrame:
    """Write the consolidated tables and bank-wide report without modifying the source stores."""
    draft = store.begin()
    facts_df, blacklist_df, terminals_df = run_concurrently(
        store.spark,
        [
            partial(_consolidate_table, draft, head_office, others, t)
            for t in _OFFICE_TABLES
        ],
    )
    # Terminal ids are only unique within an office, so prefix them with the office key.
    facts_df = facts_df.withColumn("terminal", expr("office_key || terminal"))
    terminals_df = terminals_df.withColumn(
        "terminal_id", expr("office_key || terminal_id")
    )
    shared_view = StoredView(head_office)
    hot_keys = {
        **find_hot_keys(
            **dict.fromkeys(["terminal", "burst", "card_num"], add_burst_key(facts_df))
        ),
        **shared_view.prepare_joins("account_num", "client", "passport_num"),
    }
    tables = prefilter_tables(
        WarehouseTables(
            facts_df,
            blacklist_df,
            terminals_df,
            *map(shared_view.history, AUDITED_DIMENSIONS),
            hot_keys,
        )
    )

    located_df = tables.located()
    bank_wide_columns = (
        "listed_dt",
        "blacklisted",
        "expired",
        "passport_hit",
        "city_hit",
        "amount_hit",
    )
    hits_df = materialize(
        hits(judge_located(located_df, tables)).drop(*bank_wide_columns), "hits"
    )
    draft.replace(BANK_REPORT, _with_local_event_type(hits_df, located_df, tables))
    return draft.commit().read(BANK_REPORT)


def branch_consolidation(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    head_office_root: str | None = None,
    branches_root: str | None = None,
) -> DataFrame:
    """Report fraud across all offices, including how each hit's own office would classify it.

    Patterns may span offices, and every office's blacklist applies. The head office and branch
    warehouses are read from the given directories. If a directory is omitted, that warehouse is
    loaded under ``root``.
    """
    store = Store(spark, root)

    def load_head_office() -> Snapshot:
        if head_office_root:
            return Store(spark, head_office_root).snapshot()
        warehouse = Warehouse(
            spark, f"{store.root}/head_office", report=None, purpose=WITHOUT_REPORT
        )
        return warehouse.catch_up(Deliveries(spark, data_dir))

    def load_branches() -> Snapshot:
        if not branches_root:
            branches.inbox_to_warehouse(spark, data_dir, f"{store.root}/branches")
        return Store(spark, branches_root or f"{store.root}/branches").snapshot()

    return consolidate_offices(
        store, *run_concurrently(spark, [load_head_office, load_branches])
    )
