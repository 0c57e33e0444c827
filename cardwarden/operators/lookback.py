"""Per-card lookback metrics that avoid putting a hot card's whole history in one partition.

One card may account for a third of all transactions, so a window partitioned by card is too skewed.
Transactions are pre-aggregated to one row per card and second, then partitioned into time blocks.
Each block also includes the preceding lookback period, so it can be processed independently. Block
size is bounded by duration, regardless of transaction volume. Times are compared in whole seconds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.measures import REJECTED, count_where, sum_amount_where
from cardwarden.functions.times import HOUR, MINUTE, epoch_second
from cardwarden.operators.skew import HotKeys, is_balanced, spread_join

# Default key columns that all transactions in a pattern must share. Callers may pass more.
CARD = ("card_num",)

# Block length in lookback periods. With N periods, about 1/N of rows are copied to the next block.
PERIODS_PER_BLOCK = 8

# A burst is one card's activity within a time bucket of this length.
BURST_SECONDS = 10 * MINUTE


def block_id_sql(second: str, lookback_seconds: int) -> str:
    """Return a SQL expression for the ID of the block containing an epoch second."""
    return f"floor(({second}) / {PERIODS_PER_BLOCK * lookback_seconds})"


def assign_lookback_blocks(df: DataFrame, lookback_seconds: int) -> DataFrame:
    """Add ``block``, replicating a row into the next block if it falls in that block's lookback."""
    first_block = block_id_sql("second", lookback_seconds)
    last_block = block_id_sql(f"second + {lookback_seconds}", lookback_seconds)
    return df.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) as block"
    )


def with_slot_start(df: DataFrame, slot_seconds: int) -> DataFrame:
    """Add ``slot_start``, the first second of the row's fixed-width time bucket."""
    return df.selectExpr(
        "*", f"floor(second / {slot_seconds}) * {slot_seconds} as slot_start"
    )


def _with_burst(df: DataFrame, second: str) -> DataFrame:
    burst_sql = f"xxhash64(card_num, floor({second} / {BURST_SECONDS}))"
    return df.selectExpr(
        "*", f"if(card_num is null or {second} is null, null, {burst_sql}) as burst"
    )


def add_burst_key(facts: DataFrame) -> DataFrame:
    """Add the ``burst`` key to the facts for use with ``find_hot_keys``."""
    return _with_burst(facts.withColumn("second", epoch_second("trans_date")), "second")


def join_summaries(
    transactions: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    hot: HotKeys | None,
    how: str = "left",
    second: str = "second",
) -> DataFrame:
    """Give transactions the summary for their keys and their second.

    Time alone spreads a busy card over the tasks. Only a hot burst needs a salt: a flood of copies
    of one row, say, or an attack that lasts a minute. Its rows are told apart by all their columns.
    """
    left = _with_burst(transactions, second)
    right = _with_burst(summaries, second)
    return spread_join(left, right, "burst", "*", hot, how, [*keys, second]).drop(
        "burst"
    )


def _velocity_by_card(
    timed_facts: DataFrame, within: int, rejects_within: int
) -> DataFrame:
    """Compute the velocity metrics in one shuffle, using differences of running totals."""

    def window_sql(offset_seconds: int) -> str:
        frame = f"range between unbounded preceding and {offset_seconds} preceding"
        return f"over (partition by card_num order by second {frame})"

    def rolling_total_sql(agg_sql: str, window_seconds: int) -> str:
        return f"coalesce({agg_sql} {window_sql(1)}, 0) - coalesce({agg_sql} {window_sql(window_seconds)}, 0)"

    metrics = {
        "recent_txns": rolling_total_sql("count(*)", within),
        "recent_amt": f"cast({rolling_total_sql('sum(amt)', within)} as decimal(20,2))",
        "recent_rejects": rolling_total_sql(f"count_if({REJECTED})", rejects_within),
        "idle_seconds": f"second - max(second) {window_sql(1)}",
    }
    has_null_key = "card_num is null or second is null"
    return timed_facts.selectExpr(
        "* except (second)",
        *[
            f"if({has_null_key}, null, {expr}) as {name}"
            for name, expr in metrics.items()
        ],
    )


def with_velocity(
    facts: DataFrame,
    within: int = HOUR,
    rejects_within: int = 20 * MINUTE,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add velocity metrics computed from each card's strictly earlier transactions.

    ``recent_txns`` and ``recent_amt`` look back less than ``within`` seconds, ``recent_rejects``
    less than ``rejects_within``, and ``idle_seconds`` is unbounded. All are null if the card or
    timestamp is null.

    Each per-second aggregate is added to the running totals once and subtracted once, which keeps
    the cost linear; a sliding frame would re-aggregate the whole window for every row. Time blocks
    are skipped if no card is hot.
    """
    lookback_seconds = max(within, rejects_within)
    timed_facts = facts.withColumn("second", epoch_second("trans_date"))
    if is_balanced("card_num", hot):
        return _velocity_by_card(timed_facts, within, rejects_within)
    valid_facts = timed_facts.filter("card_num is not null and second is not null")
    per_second_totals = valid_facts.groupBy("card_num", "second").agg(
        F.expr("count(*) as txns"),
        sum_amount_where().alias("total"),
        count_where(REJECTED).alias("rejects"),
    )
    deltas = (
        assign_lookback_blocks(per_second_totals, lookback_seconds)
        .selectExpr(
            "card_num",
            "block",
            f"""stack(3,
                second, true, txns, total, rejects,
                second + {within - 1}, false, -txns, -total, null,
                second + {rejects_within - 1}, false, null, null, -rejects
            ) as (second, used, txns, total, rejects)""",
        )
        .filter("txns != 0 or rejects != 0")
    )
    last_txn_before_block = (
        valid_facts.groupBy(
            "card_num", F.expr(block_id_sql("second", lookback_seconds)).alias("block")
        )
        .agg(F.expr("max(second) as latest"))
        .selectExpr(
            "card_num",
            "block",
            "lag(latest) over (partition by card_num order by block) as second",
            "true as used",
        )
        .filter("second is not null")
    )
    preceding_window = (
        "over (partition by card_num, block order by second"
        " range between unbounded preceding and 1 preceding)"
    )
    velocity = (
        deltas.unionByName(last_txn_before_block, allowMissingColumns=True)
        .selectExpr(
            "card_num",
            "second",
            f"used and block = {block_id_sql('second', lookback_seconds)} as wanted",
            f"coalesce(sum(txns) {preceding_window}, 0) as recent_txns",
            f"cast(coalesce(sum(total) {preceding_window}, 0) as decimal(20,2)) as recent_amt",
            f"coalesce(sum(rejects) {preceding_window}, 0) as recent_rejects",
            f"second - max(if(used, second, null)) {preceding_window} as idle_seconds",
        )
        .filter("wanted")
    )
    return join_summaries(timed_facts, velocity, CARD, hot).drop("second", "wanted")
