"""Load jobs for the transaction and blacklist fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from cardwarden.model import (
    BLACKLIST,
    BLACKLIST_DROPS,
    FACTS,
    QUARANTINE,
    TXN_DROPS,
    Table,
)
from cardwarden.operators.transactions import (
    deduplicate_transactions,
    get_malformed_transactions,
    parse_transactions,
)
from cardwarden.plans.warehouse.loader import Warehouse
from cardwarden.plans.warehouse.stored import store_transactions
from cardwarden.session import materialize
from cardwarden.sources.deliveries import Deliveries, filter_by_batch_date, read_table
from cardwarden.sources.store import Store

LATEST_FACTS = Table("latest_transactions", f"{FACTS.schema}, first_batch_dt date")


def transaction_fact_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Type the delivered transactions, store them by day and return the fact table.

    Malformed rows go to the quarantine. Days do not depend on each other, so all are written in
    one pass, each replacing only what an earlier load stored for that same day.
    """
    draft = Store(spark, root).begin()
    store_transactions(draft, read_table(spark, data_dir, TXN_DROPS))
    return draft.commit().read(FACTS)


def transaction_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store and return the transactions that cannot be typed, with the fields at fault."""
    draft = Store(spark, root).begin()
    malformed = get_malformed_transactions(read_table(spark, data_dir, TXN_DROPS))
    draft.replace_days(
        QUARANTINE, malformed, Deliveries(spark, data_dir, [TXN_DROPS]).days()
    )
    return draft.commit().read(QUARANTINE)


def upsert_facts(store: Store, facts: DataFrame) -> None:
    """Upsert facts into the latest-transactions table, keyed by ``trans_id``.

    Each file holds a sorted range of IDs, so the lookup reads only IDs within the incoming range.
    Only files that contain a matching ID are rewritten.
    """
    draft = store.begin()
    incoming = facts.filter("trans_id is not null").selectExpr(
        "*", "batch_dt as first_batch_dt"
    )
    incoming = materialize(deduplicate_transactions(incoming), "incoming")
    min_id, max_id = incoming.selectExpr("min(trans_id)", "max(trans_id)").first()
    if min_id is None:
        return
    matched = (
        draft.read(LATEST_FACTS)
        .filter(col("trans_id").between(min_id, max_id))
        .selectExpr("trans_id", "substring_index(input_file_name(), '/', -2) as file")
        .join(incoming, "trans_id", "left_semi")
    )
    files_to_rewrite = matched.agg(collect_set("file")).first()[0]
    combined = draft.scan(LATEST_FACTS, files_to_rewrite).unionByName(incoming)
    draft.forget_files(LATEST_FACTS, files_to_rewrite)
    merged = deduplicate_transactions(combined.repartitionByRange("trans_id"))
    draft.append(LATEST_FACTS, merged.sortWithinPartitions("trans_id"))
    draft.commit()


def transaction_fact_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert each batch by transaction ID, so resent and corrected rows replace earlier ones."""
    store = Store(spark, root)
    raw = read_table(spark, data_dir, TXN_DROPS)
    for day in Deliveries(spark, data_dir, [TXN_DROPS]).days():
        upsert_facts(store, parse_transactions(filter_by_batch_date(raw, day)))
    return store.read(LATEST_FACTS)


def blacklist_fact_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the month-to-date blacklist incrementally by watermark and return all entries."""
    deliveries = Deliveries(spark, data_dir, [BLACKLIST_DROPS])
    warehouse = Warehouse(spark, root, report=None, purpose=BLACKLIST.name)
    return warehouse.catch_up(deliveries).read(BLACKLIST)
