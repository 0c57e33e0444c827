"""Detect use of a card in two cities within a time window, without enumerating the pairs.

A *partner* of a transaction is a transaction on the same card in another city, more than 0 and
less than ``within`` seconds earlier. The number of pairs is quadratic in a card's transactions, so
this module uses running window aggregates over one row per card, second and city; see
``cardwarden.operators.lookback``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cardwarden.functions.times import HOUR, MINUTE, epoch_second, from_epoch_second
from cardwarden.operators.lookback import (
    CARD,
    block_id_sql,
    assign_lookback_blocks,
    with_slot_start,
    join_summaries,
)
from cardwarden.operators.skew import HotKeys

CITY_WINDOW_SECONDS = HOUR


def _uses_with_latest_partner(
    located: DataFrame, within: int, keys: Sequence[str]
) -> DataFrame:
    """Return the card uses in multi-city blocks, each with its latest ``partner`` or null.

    The candidate partner is the last use in an earlier second or, if that was in the same city,
    the last use before the card moved to that city.
    """
    card_uses = (
        located.dropna(subset=[*keys, "trans_date", "city"])
        .groupBy(*keys, epoch_second("trans_date").alias("second"), "city")
        .agg(expr("count(*) as txns"))
    )
    block_partition = f"partition by {', '.join(keys)}, block"
    time_window = f"{block_partition} order by second, city desc"
    over_block = (
        f"over ({time_window} rows between unbounded preceding and unbounded following)"
    )
    over_running = f"over ({time_window} rows unbounded preceding)"
    over_preceding = f"over ({block_partition} order by second range between unbounded preceding and 1 preceding)"
    origin_sql = "if(previous.city != city, previous, null)"
    return (
        assign_lookback_blocks(card_uses, within)
        .selectExpr("*", f"min(city) {over_block} != max(city) {over_block} as travels")
        .filter("travels")
        .selectExpr("*", "struct(second, city) as here")
        .selectExpr(
            "*",
            f"row_number() over ({time_window}) as position",
            f"lag(here) over ({time_window}) as previous",
        )
        .selectExpr("*", f"last({origin_sql}) ignore nulls {over_running} as origin")
        .selectExpr(
            "*", f"max_by(struct(here, origin), position) {over_preceding} as before"
        )
        .selectExpr(
            "*", "if(before.here.city != city, before.here, before.origin) as other"
        )
        .selectExpr(
            *card_uses.columns,
            "block",
            f"if(second - other.second < {within}, other, null) as partner",
        )
    )


def find_latest_partners(
    located: DataFrame, within: int = CITY_WINDOW_SECONDS, keys: Sequence[str] = CARD
) -> DataFrame:
    """Return the latest partner's epoch second per card, ``second`` and ``city`` that has one."""
    return (
        _uses_with_latest_partner(located, within, keys)
        .filter(f"partner is not null and block = {block_id_sql('second', within)}")
        .selectExpr(*keys, "second", "city", "partner.second as first_second")
    )


def build_paired_second_masks(
    located: DataFrame, keys: Sequence[str] = CARD
) -> DataFrame:
    """Build ``paired`` per card and minute: a map from city to a bitmask of seconds with a partner.

    A minute never spans two blocks, so these aggregations need no extra shuffle.
    """
    paired_in_own_block = (
        f"partner is not null and block = {block_id_sql('second', CITY_WINDOW_SECONDS)}"
    )
    minute_keys = [*keys, "block", "slot_start"]
    return (
        with_slot_start(
            _uses_with_latest_partner(located, CITY_WINDOW_SECONDS, keys).filter(
                paired_in_own_block
            ),
            MINUTE,
        )
        .groupBy(*minute_keys, "city")
        .agg(expr("bit_or(shiftleft(1L, int(second - slot_start))) as seconds"))
        .groupBy(*minute_keys)
        .agg(expr("map_from_entries(collect_list(struct(city, seconds))) as paired"))
        .drop("block")
    )


def with_city_gap(
    located: DataFrame,
    within: int = CITY_WINDOW_SECONDS,
    keys: Sequence[str] = CARD,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``city_gap``, the seconds since the latest partner, or null if there is none."""
    transactions = located.withColumn("second", epoch_second("trans_date"))
    joined = join_summaries(
        transactions, find_latest_partners(located, within, keys), [*keys, "city"], hot
    )
    return joined.selectExpr(*located.columns, "second - first_second as city_gap")


def city_hits(
    located: DataFrame, within: int = CITY_WINDOW_SECONDS, hot: HotKeys | None = None
) -> DataFrame:
    """The transactions that have a partner. Several partners never multiply a row."""
    return with_city_gap(located, within, hot=hot).filter("city_gap is not null")


def with_partner_summary(
    located: DataFrame, within: int = CITY_WINDOW_SECONDS, hot: HotKeys | None = None
) -> DataFrame:
    """The transactions that have partners, with how many, where and when.

    Each use enters the look-back period once and leaves it once. The partners are all that is in
    the period less what is in the transaction's own city, and the earliest is the next to leave.
    """
    block_partition = "partition by card_num, block"
    descending_window = f"{block_partition} order by second desc, city desc"
    city_window = f"{block_partition}, city order by moment"
    preceding_frame = "range between unbounded preceding and 1 preceding"
    over_preceding = f"over ({block_partition} order by moment {preceding_frame})"
    entry_exit_sql = f"stack(2, second, txns, second + {within - 1}, -txns)"
    # moves_on is the first second, at or after a use, in which the card is used in another city.
    events = (
        _uses_with_latest_partner(located, within, CARD)
        .selectExpr(
            "*", f"lag(struct(second, city)) over ({descending_window}) as following"
        )
        .selectExpr(
            "*",
            "min(if(following.city != city, following.second, null))"
            f" over ({descending_window} rows unbounded preceding) as moves_on",
        )
        .selectExpr("*", f"{entry_exit_sql} as (moment, change)")
    )
    earliest_partner_sql = "if(oldest.city != city, oldest.second, oldest.moves_on)"
    # present counts a city's uses in the window; the city is a partner city while it is non-zero.
    summaries = (
        events.selectExpr(
            "*",
            f"sum(change) over ({city_window} rows unbounded preceding) as present",
            f"coalesce(sum(change) over ({city_window} {preceding_frame}), 0) as at_home",
        )
        .selectExpr(
            "*",
            f"sum(change) {over_preceding} - at_home as partner_count",
            f"sum(int(present > 0) - int(present - change > 0)) {over_preceding} - int(at_home > 0)"
            " as partner_cities",
        )
        .selectExpr(
            "*",
            "min(if(change < 0, struct(second, city, moves_on), null))"
            f" over ({block_partition} order by moment desc) as oldest",
        )
        .filter(
            f"change > 0 and partner is not null and block = {block_id_sql('second', within)}"
        )
        .select(
            "card_num",
            "second",
            "city",
            "partner_count",
            "partner_cities",
            from_epoch_second(earliest_partner_sql).alias("earliest_partner_dt"),
            from_epoch_second("partner.second").alias("latest_partner_dt"),
            col("partner.city").alias("latest_partner_city"),
        )
    )
    transactions = located.withColumn("second", epoch_second("trans_date"))
    return join_summaries(transactions, summaries, [*CARD, "city"], hot, "inner").drop(
        "second"
    )
