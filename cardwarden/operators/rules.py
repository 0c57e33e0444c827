"""The four fraud rules and their order of priority."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, when

from cardwarden.functions.measures import SUCCEEDED
from cardwarden.functions.times import MINUTE, epoch_second
from cardwarden.operators.amount_triples import (
    AMOUNT_WINDOW_SECONDS,
    group_attempts_by_bucket,
    continued_attempt_sql,
    find_decreasing_pairs,
)
from cardwarden.operators.city_pairs import build_paired_second_masks
from cardwarden.operators.enrichment import (
    attach_city,
    enrich_transactions,
    flag_blacklisted,
    build_cardholder_timeline,
)
from cardwarden.operators.lookback import CARD, with_slot_start, join_summaries
from cardwarden.operators.skew import HotKeys
from cardwarden.session import materialize

# Rule codes in priority order, mapped to the labels that report consumers expect.
LABELS = {
    "PASSPORT": "Совершение операции при просроченном или заблокированном паспорте",
    "CONTRACT": "Совершение операции при недействующем договоре",
    "CITY": "Совершение операции в разных городах в течение одного часа",
    "AMOUNT": "Попытка подбора суммы",
}
HIT_COLUMNS = {code: f"{code.lower()}_hit" for code in LABELS}

# Fact columns required by the rules.
RULE_INPUT_COLUMNS = ("card_num", "trans_date", "terminal", "amt", "oper_result")

# Flag column added by screening. If false, the fact cannot be part of any pattern.
IN_SUSPECT_WINDOW = "in_spell"


@dataclass(frozen=True)
class WarehouseTables:
    """Rule inputs: two fact tables, four dimension history tables and any known hot keys."""

    facts: DataFrame
    blacklist: DataFrame
    terminals: DataFrame
    cards: DataFrame
    accounts: DataFrame
    clients: DataFrame
    hot: HotKeys | None = None

    def with_histories(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> "WarehouseTables":
        table_names = ("terminals", "cards", "accounts", "clients")
        return replace(
            self, **{name: transform(getattr(self, name)) for name in table_names}
        )

    def located(self) -> DataFrame:
        """Return facts with their city, materialized so the casts and city lookup run only once."""
        return materialize(attach_city(self.facts, self.terminals, self.hot), "located")

    def holders(self) -> DataFrame:
        """Build the cardholder timeline, including the date each passport was blacklisted."""
        clients = flag_blacklisted(self.clients, self.blacklist, self.hot)
        return build_cardholder_timeline(self.cards, self.accounts, clients, self.hot)


def classify(rules: Mapping[str, Column | str]) -> Column:
    """Return the name of the first rule whose condition is true, treating null as false."""
    return coalesce(
        *[
            when(expr(condition) if isinstance(condition, str) else condition, name)
            for name, condition in rules.items()
        ]
    )


def with_labels(report: DataFrame) -> DataFrame:
    """Replace the rule codes in ``event_type`` with their report labels."""
    return report.replace(LABELS, subset="event_type")


def flag_passport(enriched: DataFrame) -> DataFrame:
    """Add ``blacklisted``, ``expired`` and ``passport_hit``. Validity includes the expiry date."""
    return enriched.selectExpr(
        "*",
        "(listed_dt <= cast(trans_date as date)) is true as blacklisted",
        "(passport_valid_to < cast(trans_date as date)) is true as expired",
    ).selectExpr("*", "blacklisted or expired as passport_hit")


def flag_contract(enriched: DataFrame) -> DataFrame:
    """Add ``contract_hit``. The end date is inclusive, and a null end date means no expiry."""
    return enriched.selectExpr(
        "*", "(valid_to < cast(trans_date as date)) is true as contract_hit"
    )


def flag_patterns(
    located: DataFrame,
    keys: Sequence[str] = CARD,
    hot: HotKeys | None = None,
    steps: DataFrame | None = None,
) -> DataFrame:
    """Add ``city_hit`` and ``amount_hit`` to flag transactions that complete each pattern.

    A pattern's earlier transactions come from ``steps`` (``located`` by default) and must match on
    ``keys``. Both rules are aggregated per card and minute, so the rows are shuffled only once.
    """
    steps = located if steps is None else steps
    attempts = group_attempts_by_bucket(
        find_decreasing_pairs(steps, keys=keys, hot=hot),
        AMOUNT_WINDOW_SECONDS,
        keys,
        MINUTE,
    )
    minute_summaries = attempts.join(
        build_paired_second_masks(steps, keys), [*keys, "slot_start"], "full"
    )
    timed_facts = with_slot_start(
        located.withColumn("second", epoch_second("trans_date")), MINUTE
    )
    return join_summaries(
        timed_facts, minute_summaries, keys, hot, second="slot_start"
    ).selectExpr(
        *located.columns,
        "getbit(paired[city], int(second - slot_start)) <=> 1 as city_hit",
        f"{continued_attempt_sql(AMOUNT_WINDOW_SECONDS, SUCCEEDED)} is not null as amount_hit",
    )


def judge_located(
    located: DataFrame, tables: WarehouseTables, keys: Sequence[str] = CARD
) -> DataFrame:
    """Add cardholder columns, the four ``*_hit`` flags and ``event_type`` to city-enriched facts.

    The wide cardholder columns are joined last to keep them out of the pattern-detection shuffles.
    """
    if IN_SUSPECT_WINDOW in located.columns:
        evaluated_facts = flag_patterns(
            located.filter(IN_SUSPECT_WINDOW).drop(IN_SUSPECT_WINDOW), keys, tables.hot
        )
        skipped_facts = located.filter(f"not {IN_SUSPECT_WINDOW}").drop(
            IN_SUSPECT_WINDOW
        )
        facts_with_flags = evaluated_facts.unionByName(
            skipped_facts.selectExpr("*", "false city_hit", "false amount_hit")
        )
    else:
        facts_with_flags = flag_patterns(located, keys, tables.hot)
    enriched = enrich_transactions(facts_with_flags, tables.holders(), tables.hot)
    return flag_contract(flag_passport(enriched)).withColumn(
        "event_type", classify(HIT_COLUMNS)
    )


def judge(tables: WarehouseTables, keys: Sequence[str] = CARD) -> DataFrame:
    """Return every fact with its city, cardholder, four ``*_hit`` flags and ``event_type``."""
    return judge_located(tables.located(), tables, keys)
