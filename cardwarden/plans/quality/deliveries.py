"""Control totals and link checks for the delivered transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardwarden.functions.measures import count_where, sum_amount_where
from cardwarden.functions.times import MIN_TIMESTAMP_SQL, OPEN_END_SQL
from cardwarden.model import ACCOUNTS, CARDS, CLIENTS, TERMINALS, TXN_DROPS, Dimension
from cardwarden.operators.temporal import (
    VALIDITY_COLUMNS,
    prepend_null_versions,
    join_as_of,
    join_overlapping_periods,
)
from cardwarden.operators.transactions import (
    IS_MALFORMED_SQL,
    validate_transactions,
    find_corrections,
)
from cardwarden.plans.warehouse.bulk import BulkLoad
from cardwarden.sources.deliveries import read_table


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered, loaded, quarantined, late, early, undated and resent rows per batch."""
    validated = validate_transactions(
        read_table(spark, data_dir, TXN_DROPS)
    ).selectExpr(
        "*", f"not {IS_MALFORMED_SQL} as loaded", "cast(trans_date as date) as txn_day"
    )
    totals = validated.groupBy("batch_dt").agg(
        expr("count(*) as delivered_rows"),
        count_where("loaded").alias("loaded_rows"),
        count_where("not loaded").alias("quarantined_rows"),
        sum_amount_where(where="loaded").alias("total_amt"),
        count_where("loaded and txn_day < batch_dt").alias("late_rows"),
        count_where("loaded and txn_day > batch_dt").alias("early_rows"),
        count_where("loaded and txn_day is null").alias("undated_rows"),
        count_where("loaded and trans_id is not null").alias("identified_rows"),
    )
    new_id_counts = (
        validated.filter("loaded and trans_id is not null")
        .groupBy("trans_id")
        .agg(expr("min(batch_dt) as batch_dt"))
        .groupBy("batch_dt")
        .agg(expr("count(*) as new_ids"))
    )
    return (
        totals.join(new_id_counts, "batch_dt", "left")
        .fillna(0, subset="new_ids")
        .selectExpr(
            "* except (identified_rows)", "identified_rows - new_ids as resent_rows"
        )
    )


def transaction_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions that were sent again with other values, and what changed in them."""
    return find_corrections(BulkLoad(spark, data_dir).facts)


def _build_reference_states(
    bulk: BulkLoad, dimension: Dimension, join_key: str, *extra_columns: str
) -> DataFrame:
    """Return a dimension history covering all time, keyed by ``join_key``, with a state column."""
    full_history = prepend_null_versions(bulk.history(dimension), dimension.key)
    key = "rtrim(card_num)" if dimension == CARDS else dimension.key
    state = "case deleted_flg when 'N' then 'OK' when 'Y' then 'DELETED' else 'NO_VERSION' end"
    return full_history.selectExpr(
        f"{key} as {join_key}",
        *extra_columns,
        f"{state} as {join_key}_state",
        *VALIDITY_COLUMNS,
    )


def reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, link and status: the transactions whose card, account, client or terminal is amiss.

    The status is NO_KEY without a referring value, UNKNOWN if the history has never had it,
    NO_VERSION if none is valid at the transaction's time, DELETED or OK. An account or client is
    checked only where the link before it found a version.
    """
    bulk = BulkLoad(spark, data_dir)
    hot_keys = bulk.prepare_joins("terminal", "card_num", "account_num", "client")
    accounts = _build_reference_states(bulk, ACCOUNTS, "account_num", "client")
    account_owners = join_overlapping_periods(
        accounts, _build_reference_states(bulk, CLIENTS, "client"), "client", hot_keys
    )
    cards = _build_reference_states(bulk, CARDS, "card_num", "account_num")
    cardholders = join_overlapping_periods(
        cards, account_owners, "account_num", hot_keys
    )

    # Map null or out-of-range timestamps to the period before the key's first version.
    as_of_sql = f"if(trans_date < {OPEN_END_SQL}, trans_date, {MIN_TIMESTAMP_SQL})"
    joined = join_as_of(
        bulk.facts,
        _build_reference_states(bulk, TERMINALS, "terminal"),
        "terminal",
        hot_keys,
        as_of_sql,
    )
    joined = join_as_of(joined, cardholders, "card_num", hot_keys, as_of_sql)

    def build_check_sql(name: str, join_key: str, depends_on: str | None = None) -> str:
        status = (
            f"if({join_key} is null, 'NO_KEY', coalesce({join_key}_state, 'UNKNOWN'))"
        )
        if depends_on:
            status = f"if({depends_on}_state in ('OK', 'DELETED'), {status}, null)"
        return f"'{name}', {status}, {join_key}"

    checks = [
        build_check_sql("CARD", "card_num"),
        build_check_sql("ACCOUNT", "account_num", depends_on="card_num"),
        build_check_sql("CLIENT", "client", depends_on="account_num"),
        build_check_sql("TERMINAL", "terminal"),
    ]
    return (
        joined.selectExpr(
            "batch_dt", f"stack(4, {', '.join(checks)}) as (link, status, value)"
        )
        .filter("status is not null")
        .groupBy("batch_dt", "link", "status")
        .agg(expr("count(*) as txn_count"), expr("count(distinct value) as key_count"))
    )
