"""Point-in-time enrichment of transactions with cardholder details and terminal location."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwarden.functions.text import full_name
from cardwarden.operators.skew import HotKeys, spread_join
from cardwarden.operators.temporal import (
    VALIDITY_COLUMNS,
    prepend_null_versions,
    join_as_of,
    join_overlapping_periods,
)


def get_earliest_blacklist_entries(blacklist: DataFrame) -> DataFrame:
    """Return one row per blacklisted passport, with its earliest entry date as ``listed_dt``."""
    return (
        blacklist.filter("passport_num is not null")
        .groupBy("passport_num")
        .agg(expr("min(entry_dt) as listed_dt"))
    )


def flag_blacklisted(
    clients: DataFrame, blacklist: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add ``listed_dt`` to client versions. Multiple blacklist entries do not duplicate rows."""
    return spread_join(
        clients,
        get_earliest_blacklist_entries(blacklist),
        "passport_num",
        "client_id",
        hot,
    )


def build_cardholder_timeline(
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join the card, account and client histories into periods with one version of each.

    Pre-joining the histories means the much larger fact table is joined once instead of three
    times. Soft-deleted versions are included, and card numbers are right-trimmed.
    """
    account_timeline = prepend_null_versions(
        accounts.drop("deleted_flg"), "account_num"
    )
    if clients is not None:
        client_versions = clients.drop("deleted_flg").withColumnRenamed(
            "client_id", "client"
        )
        account_timeline = join_overlapping_periods(
            account_timeline,
            prepend_null_versions(client_versions, "client"),
            "client",
            hot,
        )
    trimmed_cards = cards.drop("deleted_flg").withColumn(
        "card_num", expr("rtrim(card_num)")
    )
    return join_overlapping_periods(trimmed_cards, account_timeline, "account_num", hot)


def enrich_transactions(
    facts: DataFrame,
    timeline: DataFrame,
    hot: HotKeys | None = None,
    at: str = "trans_date",
) -> DataFrame:
    """Add cardholder columns to each fact, including ``passport`` and the full name ``fio``."""
    enriched = join_as_of(facts, timeline, "card_num", hot, at)
    return enriched.withColumnRenamed("passport_num", "passport").withColumn(
        "fio", full_name()
    )


def attach_city(
    facts: DataFrame,
    terminals: DataFrame,
    hot: HotKeys | None = None,
    at: str = "trans_date",
) -> DataFrame:
    """Add the ``city`` of each fact's terminal, or null if no version was valid at that time."""
    terminal_cities = terminals.selectExpr(
        "terminal_id as terminal", "terminal_city as city", *VALIDITY_COLUMNS
    )
    return join_as_of(facts, terminal_cities, "terminal", hot, at)
