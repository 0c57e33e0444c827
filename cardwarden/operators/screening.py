"""Prefilters that drop cards that cannot match a rule before their wide rows are shuffled.

Screening may let false positives through, which the rules then eliminate. It therefore affects
only performance, never results.
"""

import math
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from cardwarden.functions.measures import REJECTED
from cardwarden.functions.times import HOUR, MINUTE, date_literal, time_bucket
from cardwarden.operators.amount_triples import AMOUNT_WINDOW_SECONDS
from cardwarden.operators.bitmaps import (
    build_bitmap,
    hash_code_sql,
    flag_maybe_in_bitmap,
    filter_maybe_in_bitmap,
    filter_not_in_bitmap,
    aggregate_bitmap,
)
from cardwarden.operators.city_pairs import CITY_WINDOW_SECONDS
from cardwarden.operators.enrichment import attach_city
from cardwarden.operators.rules import IN_SUSPECT_WINDOW, WarehouseTables, judge
from cardwarden.operators.skew import find_hot_keys
from cardwarden.session import materialize

# Below this row count, evaluating the rules directly is faster than screening first.
MIN_SCREENED_FACTS = 250_000


def _find_invalid_holder_cards(
    tables: WarehouseTables, last_day: date | None
) -> DataFrame:
    """Return hash codes of cards that may match the passport or contract rule.

    A card qualifies if any version links it to a blacklisted passport, or to a passport or
    contract that expired before ``last_day``.
    """
    blacklisted_clients = filter_maybe_in_bitmap(
        tables.clients, "passport_num", build_bitmap(tables.blacklist, "passport_num")
    )
    clients = blacklisted_clients.union(
        tables.clients.filter(col("passport_valid_to") < date_literal(last_day))
    )
    client_accounts = filter_maybe_in_bitmap(
        tables.accounts, "client", build_bitmap(clients, "client_id")
    )
    accounts = client_accounts.union(
        tables.accounts.filter(col("valid_to") < date_literal(last_day))
    )
    cards = filter_maybe_in_bitmap(
        tables.cards, "account_num", build_bitmap(accounts, "account_num")
    )
    return cards.selectExpr(f"{hash_code_sql('rtrim(card_num)')} as code")


def _filter_rapid_uses(
    transactions: DataFrame, within: int, changed_column: str | None = None
) -> DataFrame:
    """Find transactions less than ``within`` seconds after the previous one for the same card hash.

    Times are compared by minute, rounding outwards so that no match is missed.
    """
    window = "over (partition by code order by minute)"
    is_rapid = f"(minute - lag(minute) {window} - 1) * {MINUTE} < {within}"
    if changed_column:
        is_rapid += f" and lag({changed_column}) {window} != {changed_column}"
    with_minute = transactions.withColumn("minute", time_bucket("trans_date", MINUTE))
    hour_sql = f"floor(minute / {HOUR // MINUTE}) as hour"
    return (
        with_minute.selectExpr("*", f"{is_rapid} as close")
        .filter("close")
        .selectExpr("code", hour_sql)
    )


def _get_last_screened_day(facts: DataFrame) -> date | None:
    """Return the latest transaction date, or None if there are too few facts to screen."""
    row_count, last_day = facts.selectExpr("count(*)", "date(max(trans_date))").first()
    return last_day if row_count >= MIN_SCREENED_FACTS else None


def _build_suspect_bitmaps(tables: WarehouseTables, at: str) -> dict[str, DataFrame]:
    """Build the screening bitmaps, or return an empty dict if there are too few facts.

    ``cards`` holds all suspect cards, ``faulty`` those that may match the passport or contract
    rule, and ``spells`` the suspect time windows.

    Every city pair implies a city change between consecutive transactions, and every amount triple
    has two rejects in quick succession. A suspect window covers the card's hours around such a
    signal, so it contains the whole pattern. Hot cards are always treated as suspects, which
    avoids sorting their rows.
    """
    if not (last_day := _get_last_screened_day(tables.facts)):
        return {}
    hot_cards_known = tables.hot and "card_num" in tables.hot
    hot = tables.hot if hot_cards_known else find_hot_keys(card_num=tables.facts)
    is_hot = xxhash64("card_num").isin(list(hot["card_num"]))
    facts = tables.facts.dropna(subset=["card_num", "trans_date"])
    facts = facts.withColumn("code", expr(hash_code_sql("card_num")))
    non_hot_facts = facts.filter(~is_hot).selectExpr(
        "code", "terminal", "trans_date", f"{at} as as_of"
    )
    if at == "trans_date":
        facts_with_city = attach_city(
            non_hot_facts.drop("as_of"), tables.terminals, tables.hot
        )
    else:
        facts_with_city = attach_city(
            non_hot_facts, tables.terminals, tables.hot, "as_of"
        )
    signals = (
        facts.filter(is_hot)
        .select("code", time_bucket("trans_date", HOUR).alias("hour"))
        .union(
            _filter_rapid_uses(
                facts_with_city.filter("city is not null"), CITY_WINDOW_SECONDS, "city"
            )
        )
        .union(
            _filter_rapid_uses(
                facts.filter(~is_hot).filter(REJECTED), AMOUNT_WINDOW_SECONDS
            )
        )
    )
    padding_hours = math.ceil(max(CITY_WINDOW_SECONDS, AMOUNT_WINDOW_SECONDS) / HOUR)
    hour_entries = [
        f"'spells', {hash_code_sql(f'code, hour + {offset}')}"
        for offset in range(-padding_hours, padding_hours + 1)
    ]
    stack_sql = f"stack({len(hour_entries) + 1}, 'cards', code, {', '.join(hour_entries)}) as (kind, code)"
    invalid_holder_codes = _find_invalid_holder_cards(tables, last_day).selectExpr(
        "stack(2, 'cards', code, 'faulty', code)"
    )
    bitmap_words = materialize(
        aggregate_bitmap(
            signals.selectExpr(stack_sql).union(invalid_holder_codes), "kind"
        ),
        "suspects",
    )
    kinds = ("cards", "faulty", "spells")
    return {
        kind: bitmap_words.filter(col("kind") == kind).drop("kind") for kind in kinds
    }


def suspect_cards(tables: WarehouseTables, at: str = "trans_date") -> DataFrame | None:
    """Return a bitmap of all cards that may match a rule, or None with too few facts to screen."""
    return _build_suspect_bitmaps(tables, at).get("cards")


def build_invalid_holder_bitmap(tables: WarehouseTables) -> DataFrame | None:
    """Build a bitmap like ``suspect_cards``, but only for the passport and contract rules."""
    last_day = _get_last_screened_day(tables.facts)
    return last_day and materialize(
        aggregate_bitmap(_find_invalid_holder_cards(tables, last_day)), "faulty"
    )


def filter_by_card_bitmap(
    tables: WarehouseTables, bitmap: DataFrame | None
) -> WarehouseTables:
    """Filter facts and histories to the cards in a bitmap and their accounts and clients."""
    if bitmap is None:
        return tables
    cards = filter_maybe_in_bitmap(tables.cards, "rtrim(card_num)", bitmap)
    accounts = filter_maybe_in_bitmap(
        tables.accounts, "account_num", build_bitmap(cards, "account_num")
    )
    clients = filter_maybe_in_bitmap(
        tables.clients, "client_id", build_bitmap(accounts, "client")
    )
    facts = filter_maybe_in_bitmap(tables.facts, "card_num", bitmap)
    return replace(tables, facts=facts, cards=cards, accounts=accounts, clients=clients)


def prefilter_tables(tables: WarehouseTables) -> WarehouseTables:
    """Prune the tables without changing the rule hits. The inputs are scanned several times.

    For cards with a valid passport and contract, only facts in suspect windows are kept.
    """
    if not (bitmaps := _build_suspect_bitmaps(tables, "trans_date")):
        return tables
    suspect_tables = filter_by_card_bitmap(tables, bitmaps["cards"])
    facts = suspect_tables.facts.withColumn("_hour", time_bucket("trans_date", HOUR))
    facts = flag_maybe_in_bitmap(
        facts,
        f"{hash_code_sql('card_num')}, _hour",
        bitmaps["spells"],
        IN_SUSPECT_WINDOW,
    )
    facts = flag_maybe_in_bitmap(facts, "card_num", bitmaps["faulty"], "_faulty")
    return replace(
        suspect_tables,
        facts=facts.filter(f"_faulty or {IN_SUSPECT_WINDOW}").drop("_faulty", "_hour"),
    )


def label_facts(tables: WarehouseTables, suspect_bitmap: DataFrame | None) -> DataFrame:
    """Add ``city`` and ``event_type`` to every fact, joining cardholders only for suspect cards."""
    classified_facts = judge(filter_by_card_bitmap(tables, suspect_bitmap)).select(
        *tables.facts.columns, "city", "event_type"
    )
    if suspect_bitmap is None:
        return classified_facts
    non_suspect_facts = attach_city(
        filter_not_in_bitmap(tables.facts, "card_num", suspect_bitmap),
        tables.terminals,
        tables.hot,
    )
    return classified_facts.unionByName(non_suspect_facts, allowMissingColumns=True)
