"""How unusual a transaction is for its card, learned from the card's other transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.skew import HotKeys, is_balanced, spread_join

LOG_AMOUNT = "log1p(abs(double(amt)))"
HOURS_PER_BAND = 6

# Variance prior for cards with few transactions, and its weight as a transaction pseudo-count.
PRIOR_VARIANCE = 1.0
PRIOR_WEIGHT = 3

# SQL for one transaction's contribution to each per-card total.
_SUMMANDS = {
    "txns": "1",
    "amounts": "int(log_amt is not null)",
    "total": "log_amt",
    "squares": "log_amt * log_amt",
}


def _with_habit_features(located: DataFrame) -> DataFrame:
    return located.selectExpr(
        "*",
        f"{LOG_AMOUNT} as log_amt",
        "coalesce(city, '') as place",
        f"coalesce(hour(trans_date) div {HOURS_PER_BAND}, -1) as band",
    )


def _with_totals(partial_sums: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    """Total the partial sums per card, and ``txns`` per card and place and per card and band."""
    over_card = "over (partition by card_num)"
    return partial_sums.selectExpr(
        *passthrough_columns,
        *[f"sum({name}) {over_card} as {name}" for name in _SUMMANDS],
        "sum(txns) over (partition by card_num, place) as place_txns",
        "sum(txns) over (partition by card_num, band) as band_txns",
    )


def with_habits(
    located: DataFrame, hot: HotKeys | None = None, baseline: DataFrame | None = None
) -> DataFrame:
    """Add ``amount_z``, ``hour_surprise`` and ``city_surprise``, each 0 where data is missing.

    ``amount_z`` is the z-score of the log amount for the card. Each surprise is the negative log of
    the smoothed share of the card's transactions in that six-hour band or city. Baselines are
    leave-one-out, so an outlier cannot mask itself.

    A card's profile has one row per city and band, regardless of its transaction volume. Profiles
    are computed from ``baseline`` if the caller has a cheaper source of the same transactions. If
    no card is a hot key, the totals are computed with windows directly over the input rows, which
    takes one shuffle and no join.
    """
    features = _with_habit_features(located)
    summands = {name: F.expr(summand) for name, summand in _SUMMANDS.items()}
    if is_balanced("card_num", hot):
        with_stats = _with_totals(features.withColumns(summands), features.columns)
    else:
        keys = ["card_num", "place", "band"]
        partial_sums = (
            (features if baseline is None else _with_habit_features(baseline))
            .filter("card_num is not null")
            .groupBy(*keys)
            .agg(*[F.sum(summand).alias(name) for name, summand in summands.items()])
        )
        profiles = _with_totals(partial_sums, keys)
        with_stats = spread_join(
            features, profiles, "card_num", "trans_date", hot, also_equal=keys[1:]
        )
    squared_deviations_sql = (
        "squares - log_amt * log_amt - (amounts - 1) * usual * usual"
    )
    variance_sql = f"({squared_deviations_sql} + {PRIOR_WEIGHT * PRIOR_VARIANCE}) / (amounts - 1 + {PRIOR_WEIGHT})"
    score_exprs = {
        "amount_z": f"(log_amt - usual) / sqrt({variance_sql})",
        "hour_surprise": "if(band >= 0, ln(txns / band_txns), null)",
        "city_surprise": "if(place != '', ln(txns / place_txns), null)",
    }
    return with_stats.selectExpr(
        "*", "try_divide(total - log_amt, amounts - 1) as usual"
    ).selectExpr(
        *located.columns,
        *[
            f"coalesce(if(card_num is null, null, {expr}), 0) as {name}"
            for name, expr in score_exprs.items()
        ],
    )
