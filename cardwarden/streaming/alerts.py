"""The fraud rules on a stream of transactions."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, sequence, xxhash64

from cardwarden.functions.times import DAY, cast_to_date, time_bucket
from cardwarden.model import TERMINALS, TXN_DROPS, Table
from cardwarden.operators.amount_triples import AMOUNT_WINDOW_SECONDS, amount_hits
from cardwarden.operators.city_pairs import CITY_WINDOW_SECONDS, city_hits
from cardwarden.operators.enrichment import attach_city, enrich_transactions
from cardwarden.operators.lookback import add_burst_key
from cardwarden.operators.report import hits
from cardwarden.operators.rules import classify, flag_contract, flag_passport
from cardwarden.operators.skew import (
    HotKeys,
    find_hot_keys,
    join_null_safe,
    spread_join,
)
from cardwarden.operators.transactions import parse_transactions
from cardwarden.plans.warehouse.bulk import BulkLoad
from cardwarden.session import materialize
from cardwarden.sources.store import Draft, Store
from cardwarden.streaming.runner import replay

_TRANSACTION_SCHEMA = "trans_id bigint, trans_date timestamp_ntz, card_num string"

HOLDER_ALERTS = Table(
    "holder_alerts",
    "trans_id bigint, card_num string, event_dt timestamp_ntz, passport string, fio string, "
    "phone string, event_type string",
)


def _make_event_day_table(name: str, columns: str) -> Table:
    return Table(name, f"{_TRANSACTION_SCHEMA}, {columns}, event_day date", "event_day")


@dataclass(frozen=True)
class PatternDetector:
    """Evaluate a sequence rule on a stream whose events may be out of order or arbitrarily late.

    All card activity is persisted. Any new match includes an event from the current micro-batch,
    so the rule runs only on the batch's cards near the batch's event times. Additional activity
    never invalidates a match, so new alerts are the matches not yet stored, plus any newly arrived
    duplicates of stored ones.
    """

    rule: Callable[[DataFrame, int, HotKeys], DataFrame]
    within: int
    activity: Table
    alerts: Table

    def _days_in_reach(
        self, stored_days: set[date], changed_days: set[date]
    ) -> list[date]:
        max_gap = timedelta(days=math.ceil(self.within / DAY))
        return [
            day
            for day in stored_days
            if any(abs(day - other) <= max_gap for other in changed_days)
        ]

    def _surroundings(self, stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return stored activity for each new event's card in the same or adjacent time buckets."""
        bucket = time_bucket("trans_date", self.within)
        join_key = xxhash64("card_num", "slot")
        nearby_buckets_df = new_df.select(
            "card_num", explode(sequence(bucket - 1, bucket + 1)).alias("slot")
        )
        bucketed_df, lookup_keys_df = (
            df.withColumn("period", join_key)
            for df in (
                stored_df.withColumn("slot", bucket),
                nearby_buckets_df.distinct(),
            )
        )
        matched_df = spread_join(
            bucketed_df,
            lookup_keys_df,
            "period",
            "*",
            how="left_semi",
            also_equal=nearby_buckets_df.columns,
        )
        return matched_df.drop("slot", "period")

    def observe(self, draft: Draft, facts_df: DataFrame) -> None:
        """Append the transactions to the activity table and alert on the patterns they complete."""
        snapshot = draft.store.snapshot(draft.version)
        required_columns = [
            column for column in self.activity.columns if column != "trans_id"
        ]
        events_df = facts_df.withColumn("event_day", cast_to_date("trans_date")).dropna(
            subset=required_columns
        )
        new_df = draft.append(self.activity, events_df)

        changed_days = draft.changed_days(self.activity, since=snapshot)
        days = self._days_in_reach(snapshot.days(self.activity), changed_days)
        stored_df = self._surroundings(snapshot.read(self.activity, days), new_df)
        activity_df = new_df.selectExpr("*", "true as is_new").union(
            stored_df.selectExpr("*", "false")
        )

        hits_df = self.rule(
            activity_df, self.within, find_hot_keys(burst=add_burst_key(new_df))
        )
        stored_alerts_df = snapshot.read(self.alerts, days).distinct()
        new_alerts_df = join_null_safe(
            hits_df,
            stored_alerts_df,
            stored_alerts_df.columns,
            "left_anti",
            condition="not is_new",
        )
        draft.append(self.alerts, new_alerts_df)


CITY_DETECTOR = PatternDetector(
    city_hits,
    CITY_WINDOW_SECONDS,
    activity=_make_event_day_table("city_activity", "terminal string, city string"),
    alerts=_make_event_day_table("city_alerts", "terminal string, city string"),
)
AMOUNT_DETECTOR = PatternDetector(
    amount_hits,
    AMOUNT_WINDOW_SECONDS,
    activity=_make_event_day_table(
        "amount_activity", "amt decimal(10,2), oper_result string"
    ),
    alerts=_make_event_day_table("amount_alerts", "amt decimal(10,2)"),
)


def alert_on_cities(terminals: DataFrame, draft: Draft, raw: DataFrame) -> None:
    enriched_df = attach_city(
        parse_transactions(raw), terminals, find_hot_keys(terminal=raw)
    )
    CITY_DETECTOR.observe(draft, enriched_df)


def alert_on_amounts(draft: Draft, raw: DataFrame) -> None:
    AMOUNT_DETECTOR.observe(draft, parse_transactions(raw))


def alert_on_holders(holders: DataFrame, draft: Draft, raw: DataFrame) -> None:
    """Append passport and contract alerts using cardholder data as of each transaction's time."""
    enriched_df = enrich_transactions(
        parse_transactions(raw), holders, find_hot_keys(card_num=raw)
    )
    event_type = classify({"PASSPORT": "passport_hit", "CONTRACT": "contract_hit"})
    classified_df = flag_contract(flag_passport(enriched_df)).withColumn(
        "event_type", event_type
    )
    draft.append(HOLDER_ALERTS, hits(classified_df))


def stream_holder_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None, num_runs: int = 2
) -> DataFrame:
    """Raise passport and contract alerts on the stream, using the fully loaded history tables."""
    bulk_load = BulkLoad(spark, data_dir)
    store = Store(spark, root)
    handler = partial(alert_on_holders, materialize(bulk_load.holders(), "holders"))
    replay(bulk_load.delivered(TXN_DROPS), store, handler, num_runs)
    return store.read(HOLDER_ALERTS)


def stream_city_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None, num_runs: int = 2
) -> DataFrame:
    """Alert on a card used in two cities within an hour, as soon as both transactions arrive."""
    bulk_load = BulkLoad(spark, data_dir)
    store = Store(spark, root)
    handler = partial(
        alert_on_cities, materialize(bulk_load.history(TERMINALS), "terminals")
    )
    replay(bulk_load.delivered(TXN_DROPS), store, handler, num_runs)
    return store.read(CITY_DETECTOR.alerts).drop("event_day")


def stream_amount_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None, num_runs: int = 2
) -> DataFrame:
    """Alert on amount guessing once both rejected transactions and the successful one arrive."""
    store = Store(spark, root)
    raw_df = BulkLoad(spark, data_dir).delivered(TXN_DROPS)
    replay(raw_df, store, alert_on_amounts, num_runs)
    return store.read(AMOUNT_DETECTOR.alerts).drop("event_day")
