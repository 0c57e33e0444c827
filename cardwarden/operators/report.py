"""The daily fraud report, in both its corrected and exact legacy versions."""

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from cardwarden.functions.measures import SUCCEEDED
from cardwarden.functions.times import (
    MIN_TIMESTAMP_SQL,
    OPEN_END_SQL,
    date_literal,
    end_of_day,
    epoch_second,
    moment,
    start_of_day,
)
from cardwarden.model import REPORT
from cardwarden.operators.amount_triples import (
    AMOUNT_WINDOW_SECONDS,
    with_latest_triple,
)
from cardwarden.operators.bitmaps import build_bitmap, flag_maybe_in_bitmap
from cardwarden.operators.calendars import collect_distinct_days
from cardwarden.operators.city_pairs import CITY_WINDOW_SECONDS, find_latest_partners
from cardwarden.operators.enrichment import attach_city, enrich_transactions
from cardwarden.operators.rules import (
    RULE_INPUT_COLUMNS,
    WarehouseTables,
    classify,
    judge,
    with_labels,
)
from cardwarden.operators.screening import (
    build_invalid_holder_bitmap,
    filter_by_card_bitmap,
    prefilter_tables,
    suspect_cards,
)
from cardwarden.operators.skew import HotKeys
from cardwarden.operators.temporal import filter_overlapping_versions
from cardwarden.session import materialize

# Maximum number of seconds before midnight that a pattern ending on the report day can start.
LOOKBACK = max(CITY_WINDOW_SECONDS, AMOUNT_WINDOW_SECONDS)

# When several days are reported in one pass, run_dt identifies the daily run a fact belongs to.
RUN_KEYS = ("card_num", "run_dt")
_RUN_START = "cast(run_dt as timestamp_ntz)"
_RUN_EVENING = f"{_RUN_START} + interval 22 hours"


def get_lookback_start(day: date) -> datetime:
    """Return the earliest time at which a fact or version can affect the day's report."""
    return start_of_day(day) - timedelta(seconds=LOOKBACK)


def filter_report_window(facts: DataFrame, start: datetime, end: datetime) -> DataFrame:
    event_time = col("trans_date")
    return facts.filter((event_time >= moment(start)) & (event_time < moment(end)))


def hits(classified_facts: DataFrame) -> DataFrame:
    """Return facts that match a rule, adding ``event_dt`` and ``report_dt`` (the next day)."""
    return classified_facts.filter("event_type is not null").selectExpr(
        "*", "trans_date as event_dt", "cast(trans_date as date) + 1 as report_dt"
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Sort the report oldest first. Range partitioning splits a large day across many files.

    Sampling the range boundaries means the input is read twice. Shuffling the small set of hits
    first avoids recomputing the joins over all facts.
    """
    return (
        report.selectExpr(*REPORT.columns)
        .hint("rebalance")
        .orderBy("report_dt", "event_dt")
    )


def find_daily_hits(tables: WarehouseTables, day: date) -> DataFrame:
    """The day's suspicious transactions, with all that they were judged on.

    Only the day's facts, the hour before them and the versions valid then are screened, and only
    those of suspect cards are shuffled whole.
    """
    start = get_lookback_start(day)
    end = end_of_day(day)
    filtered_tables = tables.with_histories(
        lambda history: filter_overlapping_versions(history, start, end)
    )
    classified_facts = judge(
        prefilter_tables(
            replace(
                filtered_tables, facts=filter_report_window(tables.facts, start, end)
            )
        )
    )
    return hits(filter_report_window(classified_facts, start_of_day(day), end))


def fraud_report(tables: WarehouseTables, day: date) -> DataFrame:
    """Return one row per suspicious transaction on the day, with its highest-priority rule."""
    pruned_tables = replace(tables, facts=tables.facts.select(*RULE_INPUT_COLUMNS))
    return find_daily_hits(pruned_tables, day).selectExpr(*REPORT.columns)


def build_legacy_report(tables: WarehouseTables, day: date) -> DataFrame:
    """Build a day's legacy report from the current table contents; see ``apply_legacy_rules``."""
    unbounded_validity = {
        "effective_from": expr(MIN_TIMESTAMP_SQL),
        "effective_to": expr(OPEN_END_SQL),
    }
    legacy_tables = replace(
        tables.with_histories(lambda history: history.withColumns(unbounded_validity)),
        facts=select_legacy_report_facts(
            tables.facts.withColumn("run_dt", date_literal(day))
        ),
        blacklist=tables.blacklist.withColumn("entry_dt", date_literal(day)),
    )
    return with_labels(apply_legacy_rules(legacy_tables))


def select_legacy_report_facts(facts: DataFrame) -> DataFrame:
    """Select the legacy report's input: all facts strictly after the start of ``run_dt``."""
    return facts.select("run_dt", *RULE_INPUT_COLUMNS).filter(
        f"trans_date > {_RUN_START}"
    )


def latest_first_steps(
    facts: DataFrame, facts_with_city: DataFrame, hot: HotKeys | None
) -> DataFrame:
    """Return each pattern type's latest start (epoch second) across all cards, per ``run_dt``.

    Only the minimum successful amount per card and second is checked: if any success in that
    second completes a triple, the smallest one does too.
    """
    city_starts = find_latest_partners(facts_with_city, keys=RUN_KEYS).selectExpr(
        "run_dt", "first_second city_second"
    )
    grouped_successes = facts.filter(SUCCEEDED).groupBy(
        *RUN_KEYS, "trans_date", "oper_result"
    )
    min_amounts = grouped_successes.agg(expr("min(amt) as amt"))
    amount_starts = with_latest_triple(
        min_amounts, keys=RUN_KEYS, hot=hot, steps=facts
    ).selectExpr("run_dt", "attempt.began as amount_second")
    return (
        city_starts.unionByName(amount_starts, allowMissingColumns=True)
        .groupBy("run_dt")
        .agg(
            expr("max(city_second) city_second"),
            expr("max(amount_second) amount_second"),
        )
    )


def _find_first_steps(steps: DataFrame, tables: WarehouseTables) -> DataFrame:
    steps_with_city = attach_city(steps, tables.terminals, tables.hot, at=_RUN_START)
    return latest_first_steps(steps, steps_with_city, tables.hot)


def _find_first_steps_evening_first(tables: WarehouseTables) -> DataFrame:
    """Compute ``latest_first_steps`` for all facts, searching from the evening cutoff first.

    A pattern that starts at or after the cutoff lies entirely in that range and supersedes any
    earlier one. Runs missing either pattern type in that range fall back to a full search.
    """
    evening_facts = tables.facts.filter(f"trans_date >= {_RUN_EVENING}")
    evening_starts = materialize(
        _find_first_steps(evening_facts, tables).dropna(), "seconds"
    )
    fallback_facts = tables.facts.filter(
        ~col("run_dt").isin(collect_distinct_days(evening_starts, "run_dt"))
    )
    if fallback_facts.isEmpty():
        return evening_starts
    fallback_tables = replace(tables, facts=fallback_facts)
    steps = filter_by_card_bitmap(
        fallback_tables, suspect_cards(fallback_tables, at=_RUN_START)
    ).facts
    return evening_starts.union(
        materialize(_find_first_steps(steps, tables), "seconds")
    )


def apply_legacy_rules(tables: WarehouseTables) -> DataFrame:
    """Build legacy-compatible report rows for each ``run_dt`` in ``select_legacy_report_facts``.

    The legacy system reports everything after the start of the day, with no upper bound. It joins
    every stored version regardless of validity dates, compares expiry with the run date, and does
    not flag a blacklisted passport that has no expiry date. For each pattern type, it takes the
    latest start and flags every transaction in that second, on any card.

    The histories' validity periods and the blacklist's ``entry_dt`` must represent system time,
    i.e. when a row was present in the table. A pattern that started before the reporting period
    cannot flag anything in it, so older facts are not searched. Cardholders are looked up only for
    cards that may match the passport or contract rule and for facts in a flagged second. The facts
    are scanned several times.
    """
    invalid_holder_bitmap = build_invalid_holder_bitmap(tables)
    if invalid_holder_bitmap is None:
        daily_pattern_starts = _find_first_steps(tables.facts, tables)
    else:
        daily_pattern_starts = _find_first_steps_evening_first(tables)
        flagged_seconds = [
            second
            for row in daily_pattern_starts.drop("run_dt").collect()
            for second in row
        ]
        in_flagged_second = epoch_second("trans_date").isin(flagged_seconds)
        card_bitmap = invalid_holder_bitmap.union(
            build_bitmap(tables.facts.filter(in_flagged_second), "card_num")
        )
        facts = flag_maybe_in_bitmap(
            tables.facts, "card_num", invalid_holder_bitmap, "faulty"
        ).filter(col("faulty") | in_flagged_second)
        tables = replace(
            filter_by_card_bitmap(tables, card_bitmap), facts=facts.drop("faulty")
        )
    event_type = classify(
        {
            "PASSPORT": "passport_valid_to < run_dt"
            " or (passport_valid_to is not null and listed_dt <= run_dt)",
            "CONTRACT": "valid_to < run_dt",
            "CITY": epoch_second("trans_date") == col("city_second"),
            "AMOUNT": epoch_second("trans_date") == col("amount_second"),
        }
    )
    return (
        enrich_transactions(tables.facts, tables.holders(), tables.hot, at=_RUN_START)
        .join(broadcast(daily_pattern_starts), "run_dt", "left")
        .withColumn("event_type", event_type)
        .filter("event_type is not null")
        .selectExpr("*", "trans_date as event_dt", "run_dt + 1 as report_dt")
        .selectExpr(*REPORT.columns)
    )
