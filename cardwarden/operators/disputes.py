"""Cardholders' disputes as labels for transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cardwarden.functions.text import parse_id
from cardwarden.operators.skew import HotKeys, spread_join
from cardwarden.session import materialize


def flag_confirmed(
    facts: DataFrame, disputes: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add ``confirmed``, true if any dispute was resolved as fraud, without duplicating rows."""
    fraud_labels = (
        disputes.filter("outcome = 'FRAUD'")
        .select(parse_id("transaction_id").alias("trans_id"))
        .distinct()
        .selectExpr("trans_id", "true as confirmed")
    )
    flagged = spread_join(facts, fraud_labels, "trans_id", "trans_date", hot)
    return flagged.fillna(False, subset="confirmed")


def find_terminals_used_before_fraud(
    facts: DataFrame, disputes: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return the terminals with a *victim*: a card used there before its first confirmed fraud.

    ``expected_victims`` is the terminal's card count times the overall victim rate. ``excess`` is
    the Poisson z-score of the observed victim count; a high value suggests a skimmer.
    """
    card_terminal_usage = materialize(
        flag_confirmed(facts.dropna(subset=["card_num", "trans_date"]), disputes, hot)
        .groupBy("card_num", "terminal")
        .agg(
            expr("min(trans_date) as first_use_dt"),
            expr("min(if(confirmed, trans_date, null)) as fraud_dt"),
        ),
        "visits",
    )
    first_fraud_by_card = (
        card_terminal_usage.filter("fraud_dt is not null")
        .groupBy("card_num")
        .agg(expr("min(fraud_dt) as defrauded_dt"))
    )
    terminal_counts = materialize(
        spread_join(
            card_terminal_usage.filter("terminal is not null"),
            first_fraud_by_card,
            "card_num",
            "terminal",
            hot,
        )
        .groupBy("terminal")
        .agg(
            expr("count(*) as card_count"),
            expr("count_if(first_use_dt < defrauded_dt) as victim_count"),
        ),
        "terminals",
    )
    overall_rate = terminal_counts.selectExpr(
        "sum(victim_count) / sum(card_count)"
    ).scalar()
    return (
        terminal_counts.filter("victim_count > 0")
        .withColumn("expected_victims", col("card_count") * overall_rate)
        .selectExpr(
            "*", "(victim_count - expected_victims) / sqrt(expected_victims) as excess"
        )
    )
