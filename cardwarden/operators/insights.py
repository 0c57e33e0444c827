"""Aggregate metrics on fraud rule hits, for risk managers and investigators.

``rule_results`` is the output of ``cardwarden.operators.rules.judge``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cardwarden.functions.measures import SUCCEEDED, count_where, sum_amount_where
from cardwarden.functions.times import HOUR, cast_to_date, time_bucket
from cardwarden.operators.disputes import flag_confirmed
from cardwarden.operators.report import hits
from cardwarden.operators.rules import HIT_COLUMNS
from cardwarden.operators.skew import HotKeys

_IS_HIT = "event_type is not null"


def compute_rates_by_day_and_city(rule_results: DataFrame) -> DataFrame:
    """Compute turnover and hit rate at the CITY, DAY and ALL grains.

    The facts are aggregated once, and only that small result is rolled up.
    """
    by_city = (
        rule_results.filter("trans_date is not null")
        .groupBy(cast_to_date("trans_date").alias("txn_day"), "city")
        .agg(
            expr("count(*) as txns"),
            count_where(_IS_HIT).alias("hits"),
            sum_amount_where(where=SUCCEEDED).alias("turnover"),
            sum_amount_where(where=f"{SUCCEEDED} and {_IS_HIT}").alias("hit_turnover"),
        )
    )
    grain_sql = "case grouping_id() when 0 then 'CITY' when 1 then 'DAY' else 'ALL' end"
    # Spark's rollup returns no rows for empty input, so add a zero row to guarantee a grand total.
    zero_row = rule_results.sparkSession.sql("select 0L as txns, 0L as hits")
    padded = by_city.unionByName(zero_row, allowMissingColumns=True)
    totals = padded.rollup("txn_day", "city").agg(
        expr(f"{grain_sql} as grain"),
        expr("sum(txns) as txn_count"),
        expr("sum(hits) as hit_count"),
        sum_amount_where("turnover").alias("success_amt"),
        sum_amount_where("hit_turnover").alias("hit_success_amt"),
    )
    return totals.filter("txn_count > 0 or grain = 'ALL'").selectExpr(
        "grain", "* except (grain)", "try_divide(hit_count, txn_count) as hit_rate"
    )


def count_rule_combinations(rule_results: DataFrame) -> DataFrame:
    """Count transactions and distinct cards for each combination of triggered rules."""
    return rule_results.groupBy(*HIT_COLUMNS.values(), "event_type").agg(
        expr("count(*) as txn_count"), expr("count(distinct card_num) as card_count")
    )


def compute_precision_recall(
    rule_results: DataFrame, disputes: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Compute precision and recall against confirmed disputes, per rule and overall (ANY)."""
    counts_sql = ", ".join(
        f"struct('{code}', count_if({flag}), count_if(confirmed and {flag}))"
        for code, flag in (HIT_COLUMNS | {"ANY": _IS_HIT}).items()
    )
    return (
        flag_confirmed(rule_results, disputes, hot)
        .selectExpr(f"array({counts_sql}) as counts", "count_if(confirmed) as frauds")
        .selectExpr(
            "inline(counts) as (event_type, hit_count, confirmed_hits)", "frauds"
        )
        .selectExpr(
            "* except (frauds)",
            "try_divide(confirmed_hits, hit_count) as precision_rate",
            "try_divide(confirmed_hits, frauds) as recall_rate",
        )
    )


def find_recurring_passports(rule_results: DataFrame) -> DataFrame:
    """Return the passports with hits on multiple report days, with their longest daily streak."""
    # Gaps and islands: in a sorted array, day minus position is constant across consecutive days.
    streak_ids_sql = "transform(days, (day, position) -> day - position)"
    streak_lengths_sql = (
        "transform(runs, (run, position) -> position + 2 - array_position(runs, run))"
    )
    return (
        hits(rule_results)
        .filter("passport is not null")
        .groupBy("passport")
        .agg(
            expr("count(*) as hit_count"),
            expr("sort_array(collect_set(report_dt)) as days"),
            expr("count(distinct card_num) as card_count"),
            expr("bigint(size(collect_set(event_type))) as rule_count"),
            expr("min(event_dt) as first_event_dt"),
            expr("max(event_dt) as last_event_dt"),
        )
        .filter("size(days) >= 2")
        .selectExpr("*", f"{streak_ids_sql} as runs")
        .selectExpr(
            "passport",
            "hit_count",
            "bigint(size(days)) as report_days",
            "card_count",
            "rule_count",
            "first_event_dt",
            "last_event_dt",
            f"array_max({streak_lengths_sql}) as longest_streak",
        )
    )


def rank_terminals(rule_results: DataFrame, top_n: int) -> DataFrame:
    """Return each city's ``top_n`` terminals by hit count, breaking ties by fewest transactions.

    Spark applies the per-city limit in each task before the shuffle, so large cities cause no skew.
    """
    rank_window = "partition by city order by hit_count desc, txn_count, terminal"
    return (
        rule_results.filter("city is not null")
        .groupBy("city", "terminal")
        .agg(
            expr("count(*) as txn_count"),
            count_where(_IS_HIT).alias("hit_count"),
            expr(f"count(distinct if({_IS_HIT}, card_num, null)) as hit_cards"),
        )
        .filter("hit_count > 0")
        .selectExpr(
            "city", f"row_number() over ({rank_window}) as city_rank", "* except (city)"
        )
        .filter(col("city_rank") <= top_n)
    )


def sessionize_hits(rule_results: DataFrame, gap_seconds: int = HOUR) -> DataFrame:
    """Sessionize each card's hits into cases that close after ``gap_seconds`` without a hit.

    Hits in the same time bucket of that length always belong to one case. They are pre-aggregated,
    so the window sorts only one row per card and bucket, regardless of the card's hit count.
    """
    buckets = (
        hits(rule_results)
        .groupBy("card_num", time_bucket("event_dt", gap_seconds).alias("slot"))
        .agg(
            expr("min(event_dt) as opened_dt"),
            expr("max(event_dt) as closed_dt"),
            expr("count(*) as hits"),
            sum_amount_where(where=SUCCEEDED).alias("turnover"),
            *[
                expr(f"any(event_type = '{code}') as {flag}")
                for code, flag in HIT_COLUMNS.items()
            ],
        )
    )
    card_window = "partition by card_num order by slot"
    starts_case_sql = f"opened_dt - lag(closed_dt) over ({card_window}) >= interval {gap_seconds} seconds"
    codes_sql = ", ".join(
        f"if(any({flag}), '{code}', null)" for code, flag in HIT_COLUMNS.items()
    )
    return (
        buckets.selectExpr("*", f"{starts_case_sql} as starts_case")
        .selectExpr("*", f"count_if(starts_case) over ({card_window}) as case_number")
        .groupBy("card_num", "case_number")
        .agg(
            expr("min(opened_dt) as opened_dt"),
            expr("max(closed_dt) as closed_dt"),
            expr("sum(hits) as hit_count"),
            expr(f"concat_ws(',', {codes_sql}) as event_types"),
            sum_amount_where("turnover").alias("success_amt"),
        )
        .drop("case_number")
    )
