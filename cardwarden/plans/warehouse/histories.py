"""Load jobs for the four SCD Type 2 dimensions, and their derived views and change feeds."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardwarden.functions.times import change_time
from cardwarden.model import (
    ACCOUNTS,
    AUDITED_DIMENSIONS,
    CARDS,
    CLIENTS,
    TERMINALS,
    Dimension,
    Table,
)
from cardwarden.operators.calendars import is_after_watermark
from cardwarden.operators.enrichment import build_cardholder_timeline
from cardwarden.operators.history import (
    close_versions,
    get_current_versions,
    format_validity_dates,
)
from cardwarden.operators.skew import spread_join
from cardwarden.operators.snapshots import diff_snapshots, build_versions_from_snapshots
from cardwarden.operators.temporal import VALIDITY_COLUMNS, merge_adjacent_periods
from cardwarden.plans.warehouse.bulk import BulkLoad
from cardwarden.plans.warehouse.loader import Warehouse
from cardwarden.plans.warehouse.view import WarehouseView
from cardwarden.session import run_concurrently
from cardwarden.sources.deliveries import Deliveries
from cardwarden.sources.store import Store

COMPACTED_CLIENTS = Table(
    "dim_clients_compacted", f"{CLIENTS.history.schema}, version_count bigint"
)
REBUILT_ACCOUNTS = Table("dim_accounts_rebuilt", ACCOUNTS.history.schema)
CHANGE_FEED_SCHEMA = (
    "source_key string, batch_dt date, change_type string, change_dt timestamp_ntz"
)


def load_history(
    spark: SparkSession, data_dir: str, dimension: Dimension, root: str | None = None
) -> DataFrame:
    """Merge a dimension's pending days into its stored history, one commit per day."""
    deliveries = Deliveries(spark, data_dir, [dimension.source])
    state = Warehouse(spark, root, report=None, purpose=dimension.name).catch_up(
        deliveries
    )
    return format_validity_dates(state.read(dimension.history))


def terminal_history_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load terminal history from daily full snapshots, soft-deleting missing terminals."""
    return load_history(spark, data_dir, TERMINALS, root)


def card_history_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load card history from rows changed after the watermark and the current source keys."""
    return load_history(spark, data_dir, CARDS, root)


def account_history_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load account history from rows changed after the watermark and the current source keys."""
    return load_history(spark, data_dir, ACCOUNTS, root)


def client_history_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load client history from rows changed after the watermark and the current source keys."""
    return load_history(spark, data_dir, CLIENTS, root)


def history_compaction(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a compacted client history, merging consecutive versions with identical attributes."""
    versions = BulkLoad(spark, data_dir).history(CLIENTS)
    compacted = merge_adjacent_periods(
        versions, CLIENTS.key, [*CLIENTS.attributes, "deleted_flg"]
    )
    return format_validity_dates(Store(spark, root).save(COMPACTED_CLIENTS, compacted))


def history_rebuild_from_copies(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild account history by diffing daily snapshots, including changes with no timestamp."""
    snapshots = BulkLoad(spark, data_dir).dated(ACCOUNTS.source)
    versions = build_versions_from_snapshots(
        snapshots.withColumnsRenamed(ACCOUNTS.renames), ACCOUNTS
    )
    rebuilt = close_versions(versions, [ACCOUNTS.key])
    return format_validity_dates(Store(spark, root).save(REBUILT_ACCOUNTS, rebuilt))


def terminal_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terminals added, changed, removed or restored between consecutive snapshots."""
    snapshots = BulkLoad(spark, data_dir).terminal_snapshots()
    return diff_snapshots(snapshots, [TERMINALS.key], TERMINALS.attributes).selectExpr(
        "terminal_id",
        "batch_dt",
        "change_type",
        *[
            f"change_type = 'CHANGED' and old.terminal_{attr} is distinct from new.terminal_{attr}"
            f" as {attr}_changed"
            for attr in ("type", "city", "address")
        ],
        "old.terminal_address as old_address",
        "new.terminal_address as new_address",
    )


def change_feed(snapshots: DataFrame) -> DataFrame:
    """Build a change data capture (CDC) feed from daily snapshots.

    Rows changed after the watermark become INSERT or UPDATE events; removed keys become DELETE.
    """
    keyed = snapshots.withColumnRenamed(snapshots.columns[0], "source_key")
    upserts = keyed.filter(is_after_watermark(change_time())).select(
        "source_key",
        "batch_dt",
        expr("if(update_dt is null, 'INSERT', 'UPDATE') as change_type"),
        change_time().alias("change_dt"),
    )
    snapshot_keys = keyed.selectExpr(
        "source_key", "batch_dt", "next_batch_dt", "true as listed"
    )
    deletes = (
        diff_snapshots(snapshot_keys, ["source_key"], ["listed"])
        .filter("change_type = 'REMOVED'")
        .selectExpr(
            "source_key", "batch_dt", "'DELETE'", "cast(batch_dt as timestamp_ntz)"
        )
    )
    return upserts.union(deletes)


def source_change_feed(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the card, account and client change feeds, partitioned by source table and day."""
    bulk = BulkLoad(spark, data_dir)
    draft = Store(spark, root).begin()

    def write_feed(source: Table) -> DataFrame:
        table = Table(f"change_feed/{source.name}", CHANGE_FEED_SCHEMA, "batch_dt")
        feed = draft.replace(table, change_feed(bulk.dated(source)))
        return feed.selectExpr(f"'{source.name}' as source_table", "*")

    feeds = run_concurrently(
        spark, [partial(write_feed, dim.source) for dim in AUDITED_DIMENSIONS]
    )
    draft.commit()
    return reduce(DataFrame.union, feeds)


def get_active_card_holders(view: WarehouseView) -> DataFrame:
    """Left-join each active card to its active account and client.

    Columns are null from the first unmatched join onward.
    """
    hot_keys = view.prepare_joins("account_num", "client")
    cards, accounts, clients = (
        get_current_versions(view.history(dimension), live_only=True)
        for dimension in AUDITED_DIMENSIONS
    )
    owners = spread_join(
        accounts.selectExpr("account_num", "valid_to", "client"),
        clients.selectExpr(
            "client_id as client", "passport_num", "passport_valid_to", "phone"
        ),
        "client",
        spread_by="account_num",
        hot=hot_keys,
    )
    cards = cards.selectExpr(
        "rtrim(card_num) card_num", "effective_from card_since", "account_num"
    )
    return spread_join(cards, owners, "account_num", spread_by="card_num", hot=hot_keys)


def current_card_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every currently active card with its active account and client."""
    return get_active_card_holders(BulkLoad(spark, data_dir))


def card_ownership_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's contiguous periods with the same account, client and passport."""
    bulk = BulkLoad(spark, data_dir)
    hot_keys = bulk.prepare_joins("account_num", "client")

    def nullify_if_deleted(dimension: Dimension, column: str) -> DataFrame:
        value_expr = f"if(deleted_flg = 'N', {column}, null) as {column}"
        return bulk.history(dimension).selectExpr(
            dimension.key, value_expr, *VALIDITY_COLUMNS
        )

    timeline = build_cardholder_timeline(
        bulk.history(CARDS).filter("deleted_flg = 'N'"),
        nullify_if_deleted(ACCOUNTS, "client"),
        nullify_if_deleted(CLIENTS, "passport_num"),
        hot_keys,
    )
    owner_columns = ["account_num", "client", "passport_num"]
    return format_validity_dates(
        merge_adjacent_periods(timeline, "card_num", owner_columns)
    ).selectExpr(
        "card_num",
        "effective_from as period_from",
        "effective_to as period_to",
        *owner_columns,
    )
