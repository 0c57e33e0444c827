"""Run individual fraud rules over the full history and extract the evidence for their hits.

Jobs read the warehouse at ``root`` if one is loaded there, and fall back to the raw deliveries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardwarden.functions.times import MINUTE, from_epoch_second
from cardwarden.model import ACCOUNTS, AUDITED_DIMENSIONS, CARDS
from cardwarden.operators.amount_triples import amount_hits
from cardwarden.operators.city_pairs import city_hits, with_partner_summary
from cardwarden.operators.enrichment import (
    enrich_transactions,
    build_cardholder_timeline,
)
from cardwarden.operators.lookback import with_velocity
from cardwarden.operators.rules import flag_contract, flag_passport
from cardwarden.operators.temporal import join_as_of
from cardwarden.plans.warehouse.bulk import open_warehouse
from cardwarden.plans.warehouse.view import HOLDER_JOIN_KEYS, WarehouseView
from cardwarden.session import materialize

TRANSACTION_COLUMNS = ("trans_id", "trans_date", "card_num")


def _get_city_rule_input(view: WarehouseView) -> DataFrame:
    """Materialize parsed facts with their city, since sequence rules scan their input repeatedly."""
    return materialize(
        view.located().select(*TRANSACTION_COLUMNS, "terminal", "city"), "places"
    )


def _get_amount_rule_input(view: WarehouseView) -> DataFrame:
    return view.typed(*TRANSACTION_COLUMNS, "amt", "oper_result")


def transactions_enriched(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Enrich each transaction with its card's account and client as of the transaction time."""
    view = open_warehouse(spark, data_dir, root)
    hot_keys = view.prepare_joins("card_num", "account_num", "client")
    timeline_df = build_cardholder_timeline(
        *map(view.history, AUDITED_DIMENSIONS), hot_keys
    )
    holder_columns = (
        "account_num",
        "valid_to",
        "client",
        "passport",
        "passport_valid_to",
        "fio",
        "phone",
    )
    return enrich_transactions(view.facts, timeline_df, hot_keys).selectExpr(
        *TRANSACTION_COLUMNS, *holder_columns
    )


def rule_passport(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """The transactions made with a passport that was blacklisted or had expired by that day."""
    view = open_warehouse(spark, data_dir, root)
    enriched_df = enrich_transactions(
        view.facts, view.holders(), view.prepare_joins(*HOLDER_JOIN_KEYS)
    )
    hits_df = flag_passport(enriched_df).filter("passport_hit")
    return hits_df.selectExpr(
        *TRANSACTION_COLUMNS, "passport", "blacklisted", "expired"
    )


def rule_contract(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """The transactions made on an account whose contract had ended, and by how many days."""
    view = open_warehouse(spark, data_dir, root)
    hot_keys = view.prepare_joins("card_num", "account_num")
    timeline_df = build_cardholder_timeline(
        view.history(CARDS), view.history(ACCOUNTS), hot=hot_keys
    )
    return (
        flag_contract(join_as_of(view.facts, timeline_df, "card_num", hot_keys))
        .filter("contract_hit")
        .selectExpr(
            *TRANSACTION_COLUMNS,
            "account_num",
            "valid_to",
            "datediff(cast(trans_date as date), valid_to) as days_lapsed",
        )
    )


def rule_city(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The transactions made less than an hour after the card was used in another city."""
    view = open_warehouse(spark, data_dir, root)
    hot_keys = view.prepare_joins("terminal", "burst")
    return city_hits(_get_city_rule_input(view), hot=hot_keys).selectExpr(
        *TRANSACTION_COLUMNS, "terminal", "city"
    )


def rule_amount(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return successful transactions after two declines at decreasing amounts within 20 minutes."""
    view = open_warehouse(spark, data_dir, root)
    hot_keys = view.prepare_joins("burst")
    return amount_hits(_get_amount_rule_input(view), hot=hot_keys).selectExpr(
        *TRANSACTION_COLUMNS, "amt"
    )


def city_pair_evidence(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Summarize the earlier transactions behind each different-city hit: count, cities and times."""
    view = open_warehouse(spark, data_dir, root)
    hot_keys = view.prepare_joins("terminal", "burst")
    return with_partner_summary(_get_city_rule_input(view), hot=hot_keys).selectExpr(
        *TRANSACTION_COLUMNS,
        "city",
        "partner_count",
        "partner_cities",
        "earliest_partner_dt",
        "latest_partner_dt",
        "latest_partner_city",
    )


def amount_triple_evidence(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each amount-guessing hit with the two declines in its shortest matching sequence."""
    view = open_warehouse(spark, data_dir, root)
    return amount_hits(
        _get_amount_rule_input(view), hot=view.prepare_joins("burst")
    ).select(
        *TRANSACTION_COLUMNS,
        "amt",
        from_epoch_second("attempt.began").alias("first_dt"),
        expr("amount_gap as span_seconds"),
        expr("attempt.first_amt as first_amt"),
        from_epoch_second("attempt.ended").alias("second_dt"),
        expr("attempt.last_amt as second_amt"),
    )


def _count_alerts_by_limit(
    hits_df: DataFrame, rule_code: str, gap_col: str, limits: tuple[int, ...]
) -> DataFrame:
    """Count alerts and affected cards per time limit in minutes, including limits with no alerts."""
    card_counts_df = hits_df.groupBy("card_num").agg(
        *[
            expr(f"count_if({gap_col} < {limit * MINUTE}) as within_{limit}")
            for limit in limits
        ]
    )
    totals_sql = ", ".join(
        f"struct({limit}, coalesce(sum(within_{limit}), 0), count_if(within_{limit} > 0))"
        for limit in limits
    )
    return card_counts_df.selectExpr(f"array({totals_sql}) as totals").selectExpr(
        f"'{rule_code}' as event_type",
        "inline(totals) as (limit_minutes, hit_count, card_count)",
    )


def rule_limit_sweep(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    city_minutes: tuple[int, ...] = (15, 30, 60, 120),
    amount_minutes: tuple[int, ...] = (5, 10, 20, 40),
) -> DataFrame:
    """Backtest the sequence rules by counting alerts and affected cards for each time limit.

    Each rule runs once with its longest limit. Counts for the shorter limits are derived from each
    hit's shortest matching sequence.
    """
    view = open_warehouse(spark, data_dir, root)
    hot_keys = view.prepare_joins("terminal", "burst")
    located_df = materialize(view.located(), "located")
    city_hits_df = city_hits(located_df, max(city_minutes) * MINUTE, hot_keys)
    amount_hits_df = amount_hits(located_df, max(amount_minutes) * MINUTE, hot_keys)
    return _count_alerts_by_limit(city_hits_df, "CITY", "city_gap", city_minutes).union(
        _count_alerts_by_limit(amount_hits_df, "AMOUNT", "amount_gap", amount_minutes)
    )


def card_velocity(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute trailing-hour card velocity features per transaction, for new rules and scores."""
    view = open_warehouse(spark, data_dir, root)
    facts_df = _get_amount_rule_input(view).dropna(subset=["card_num", "trans_date"])
    return with_velocity(facts_df, hot=view.prepare_joins("burst")).selectExpr(
        *TRANSACTION_COLUMNS,
        "recent_txns as txns_1h",
        "recent_amt as amt_1h",
        "recent_rejects as rejects_20m",
        "idle_seconds",
    )
