"""Retrospective fraud analytics over the full transaction history.

Jobs read the warehouse at ``root`` if one is loaded there, and fall back to the raw deliveries.
Disputes are not stored in the warehouse and are always read from ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr

from cardwarden.functions.measures import SUCCEEDED, count_where, sum_amount_where
from cardwarden.functions.times import date_literal
from cardwarden.model import ACCOUNTS, CARDS, CLIENTS, DISPUTES
from cardwarden.operators import insights
from cardwarden.operators.disputes import find_terminals_used_before_fraud
from cardwarden.operators.enrichment import build_cardholder_timeline
from cardwarden.operators.temporal import join_as_of, with_latest_change
from cardwarden.plans.warehouse.bulk import open_warehouse
from cardwarden.plans.warehouse.histories import get_active_card_holders
from cardwarden.plans.warehouse.view import HOLDER_JOIN_KEYS, RULE_JOIN_KEYS
from cardwarden.sources.deliveries import read_table


def fraud_rate_rollup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute turnover and hit rate by day and city, with daily subtotals and a grand total."""
    return insights.compute_rates_by_day_and_city(
        open_warehouse(spark, data_dir, root).judged()
    )


def rule_overlap(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count how often each combination of rules fires, revealing hits masked by rule priority."""
    return insights.count_rule_combinations(
        open_warehouse(spark, data_dir, root).judged()
    )


def rule_precision(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute per-rule and overall precision and recall against confirmed disputes."""
    view = open_warehouse(spark, data_dir, root)
    hot_keys = view.prepare_joins(*RULE_JOIN_KEYS, "trans_id")
    return insights.compute_precision_recall(
        view.judged(), read_table(spark, data_dir, DISPUTES), hot_keys
    )


def repeat_offenders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return passports reported on multiple days, with their longest streak of consecutive days."""
    return insights.find_recurring_passports(
        open_warehouse(spark, data_dir, root).judged()
    )


def riskiest_terminals(
    spark: SparkSession, data_dir: str, root: str | None = None, per_city: int = 10
) -> DataFrame:
    """Rank the terminals with the most hits in each city."""
    return insights.rank_terminals(
        open_warehouse(spark, data_dir, root).judged(), per_city
    )


def fraud_cases(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sessionize each card's hits into investigation cases, using a one-hour inactivity gap."""
    return insights.sessionize_hits(open_warehouse(spark, data_dir, root).judged())


def common_points_of_purchase(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find potentially compromised terminals: those that many cards used before being defrauded."""
    view = open_warehouse(spark, data_dir, root)
    hot_keys = view.prepare_joins("trans_id")
    return find_terminals_used_before_fraud(
        view.facts, read_table(spark, data_dir, DISPUTES), hot_keys
    )


def blacklist_exposure(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Summarize card activity per blacklisted passport in use, before and since its listing."""
    view = open_warehouse(spark, data_dir, root)
    blacklisted_df = view.holders().filter("listed_dt is not null")
    since_listing_sql = "cast(trans_date as date) >= listed_dt"
    return (
        join_as_of(
            view.facts,
            blacklisted_df,
            "card_num",
            view.prepare_joins(*HOLDER_JOIN_KEYS),
        )
        .filter("listed_dt is not null")
        .groupBy("passport_num", "listed_dt")
        .agg(
            expr("count(distinct client) as client_count"),
            expr("count(distinct card_num) as card_count"),
            count_where(f"not {since_listing_sql}").alias("txns_before"),
            count_where(since_listing_sql).alias("txns_since"),
            sum_amount_where(where=f"{since_listing_sql} and {SUCCEEDED}").alias(
                "success_amt_since"
            ),
        )
    )


def spending_after_detail_change(
    spark: SparkSession, data_dir: str, root: str | None = None, hours: int = 24
) -> DataFrame:
    """Aggregate each client's card spending within ``hours`` after a phone or passport change.

    Account takeovers often start with such a change. Each transaction is attributed to the latest
    preceding change.
    """
    view = open_warehouse(spark, data_dir, root)
    hot_keys = view.prepare_joins("card_num", "account_num", "client")
    clients_df = with_latest_change(
        view.history(CLIENTS), CLIENTS.key, ["passport_num", "phone"]
    )
    holders_df = build_cardholder_timeline(
        view.history(CARDS), view.history(ACCOUNTS), clients_df, hot_keys
    )
    window_end_sql = f"changed_dt + interval {hours} hours"
    return (
        join_as_of(
            view.facts,
            holders_df.filter(f"effective_from < {window_end_sql}"),
            "card_num",
            hot_keys,
        )
        .filter(f"trans_date < {window_end_sql}")
        .groupBy("client", "changed_dt", "changed_columns")
        .agg(
            expr("min(trans_date) as first_use_dt"),
            expr("count(distinct card_num) as card_count"),
            expr("count(*) as txn_count"),
            sum_amount_where(where=f"{SUCCEEDED} and oper_type = 'PAYMENT'").alias(
                "paid_amt"
            ),
            sum_amount_where(where=f"{SUCCEEDED} and oper_type = 'WITHDRAW'").alias(
                "withdrawn_amt"
            ),
        )
    )


def expiry_watchlist(
    spark: SparkSession, data_dir: str, root: str | None = None, horizon_days: int = 30
) -> DataFrame:
    """List cards in use whose contract or holder's passport expires soon, before they raise hits."""
    view = open_warehouse(spark, data_dir, root)
    holders_df = get_active_card_holders(view)
    as_of_date = date_literal(view.last_day(CARDS.source))
    usage_df = view.facts.groupBy("card_num").agg(
        expr("count(*) as txn_count"), expr("max(trans_date) as last_used_dt")
    )
    unpivot_sql = "stack(2, 'CONTRACT', valid_to, 'PASSPORT', passport_valid_to) as (reason, expires_on)"
    return (
        holders_df.selectExpr("*", unpivot_sql)
        .withColumn("days_left", datediff("expires_on", as_of_date))
        .filter(col("days_left").between(0, horizon_days))
        .selectExpr("card_num", "reason", "expires_on", "days_left", "client", "phone")
        .join(usage_df, "card_num")
    )
