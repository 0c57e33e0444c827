"""Detect amount guessing without enumerating every triple.

A *triple* is two rejects followed by a success on the same card, with strictly increasing times
and strictly decreasing amounts, all in less than ``within`` seconds. Other transactions may occur
between the steps.

The same lookup runs twice: among the earlier attempts that ended on a larger amount, find the one
with the latest start. Applied to each reject it yields the decreasing pairs, and applied to each
success against those pairs it yields the triples. Only the largest reject in each second can start
a pair, and the latest-starting pairs form properly nested intervals, so a card has at most two
attempts per elapsed second regardless of its volume. Times are compared in whole seconds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cardwarden.functions.measures import REJECTED, SUCCEEDED
from cardwarden.functions.times import MINUTE, epoch_second
from cardwarden.operators.lookback import CARD, with_slot_start, join_summaries
from cardwarden.operators.skew import HotKeys

AMOUNT_WINDOW_SECONDS = 20 * MINUTE

# More buckets per window mean shorter arrays to scan but more replication of each attempt. Single
# rejects are common and few rows scan them; pairs are rare and every success scans them.
REJECT_BUCKETS_PER_WINDOW = 2
PAIR_BUCKETS_PER_WINDOW = 10


def group_attempts_by_bucket(
    attempts: DataFrame, within: int, keys: Sequence[str], bucket_seconds: int
) -> DataFrame:
    """Collect the attempts that can still be continued, per card and time bucket, newest first.

    Attempts have ``began``, ``first_amt``, ``ended`` and ``last_amt``. An attempt is pruned if a
    newer one ended before the bucket on an equal or larger amount, since that one always takes
    precedence.
    """
    buckets_sql = f"sequence(floor((ended + 1) / {bucket_seconds}), floor((began + {within - 1}) / {bucket_seconds}))"
    return (
        attempts.filter(f"ended + 1 < began + {within}")
        .selectExpr("*", f"explode({buckets_sql}) as slot")
        .groupBy(*keys, expr(f"slot * {bucket_seconds} as slot_start"))
        .agg(expr("collect_list(struct(began, last_amt, ended, first_amt)) as found"))
        .selectExpr(
            *keys,
            "slot_start",
            """aggregate(
                sort_array(found, false),
                struct(slice(found, 1, 0) as kept, cast(null as decimal(10,2)) as ceiling),
                (best, a) -> if(a.last_amt <= best.ceiling, best, struct(
                    concat(best.kept, array(a)) as kept,
                    if(a.ended < slot_start, a.last_amt, best.ceiling) as ceiling)),
                best -> best.kept
            ) as attempts""",
        )
    )


def continued_attempt_sql(within: int, condition: str) -> str:
    """Return SQL for the latest-starting attempt that a row matching ``condition`` continues."""
    is_continued = (
        f"a.ended < second and second - a.began < {within} and a.last_amt > amt"
    )
    return f"if({condition}, get(filter(attempts, a -> {is_continued}), 0), null)"


def _with_latest_attempt(
    df: DataFrame,
    attempts: DataFrame,
    within: int,
    keys: Sequence[str],
    hot: HotKeys | None,
    buckets_per_window: int,
    condition: str = "true",
) -> DataFrame:
    """Add ``attempt``: the latest-starting one that each row matching ``condition`` continues."""
    bucket_seconds = max(within // buckets_per_window, 1)
    bucketed_attempts = group_attempts_by_bucket(attempts, within, keys, bucket_seconds)
    return join_summaries(
        with_slot_start(df, bucket_seconds),
        bucketed_attempts,
        keys,
        hot,
        second="slot_start",
    ).selectExpr(*df.columns, f"{continued_attempt_sql(within, condition)} as attempt")


def find_decreasing_pairs(
    facts: DataFrame,
    within: int = AMOUNT_WINDOW_SECONDS,
    keys: Sequence[str] = CARD,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Pair each reject with the latest larger one before it; one row per start and end second."""
    rejects = (
        facts.filter(REJECTED)
        .select(*keys, epoch_second("trans_date").alias("second"), "amt")
        .dropna()
        .distinct()
    )
    first_steps = (
        rejects.groupBy(*keys, "second")
        .agg(expr("max(amt) as first_amt"))
        .selectExpr(
            *keys,
            "second as began",
            "first_amt",
            "second as ended",
            "first_amt last_amt",
        )
    )
    return (
        _with_latest_attempt(
            rejects, first_steps, within, keys, hot, REJECT_BUCKETS_PER_WINDOW
        )
        .selectExpr(*keys, "second", "amt", "inline(array_compact(array(attempt)))")
        .groupBy(*keys, "began", "first_amt", col("second").alias("ended"))
        .agg(expr("max(amt) as last_amt"))
    )


def with_latest_triple(
    facts: DataFrame,
    within: int = AMOUNT_WINDOW_SECONDS,
    keys: Sequence[str] = CARD,
    hot: HotKeys | None = None,
    steps: DataFrame | None = None,
) -> DataFrame:
    """Add the latest-starting triple that each transaction completes, or nulls if there is none.

    ``amount_gap`` is the number of seconds since the first reject. The ``attempt`` struct describes
    the two rejects with ``began``, ``first_amt``, ``ended`` and ``last_amt``; times are in epoch
    seconds. Rejects are read from ``steps``, which defaults to ``facts``.
    """
    pairs = find_decreasing_pairs(facts if steps is None else steps, within, keys, hot)
    with_epoch = facts.withColumn("second", epoch_second("trans_date"))
    with_attempt = _with_latest_attempt(
        with_epoch, pairs, within, keys, hot, PAIR_BUCKETS_PER_WINDOW, SUCCEEDED
    )
    return with_attempt.selectExpr(
        *facts.columns, "attempt", "second - attempt.began as amount_gap"
    )


def amount_hits(
    facts: DataFrame, within: int = AMOUNT_WINDOW_SECONDS, hot: HotKeys | None = None
) -> DataFrame:
    """The transactions that complete a triple. Several triples never multiply a row."""
    successes = with_latest_triple(
        facts.filter(SUCCEEDED), within, hot=hot, steps=facts
    )
    return successes.filter("amount_gap is not null")
