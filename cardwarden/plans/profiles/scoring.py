"""Supervised fraud scores and behavioural anomaly scores for cases the fixed rules miss."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardwarden.functions.measures import REJECTED
from cardwarden.functions.times import date_literal
from cardwarden.model import DISPUTES, TXN_DROPS, Table
from cardwarden.operators.disputes import flag_confirmed
from cardwarden.operators.habits import with_habits
from cardwarden.operators.lookback import add_burst_key, with_velocity
from cardwarden.operators.skew import (
    HotKeys,
    find_hot_keys,
    process_hot_keys_separately,
    spread_join,
)
from cardwarden.plans.warehouse.bulk import BulkLoad, open_warehouse
from cardwarden.session import materialize, run_concurrently
from cardwarden.sources.store import Store

FRAUD_MODEL = "fraud_model"
SIGNAL_TABLE = Table("fraud_model_signals", "question string")

# A signal is a binary feature defined by a SQL predicate. Binning captures nonlinear effects.
FIXED_SIGNALS = (
    *[f"hour(trans_date) div 3 = {bucket}" for bucket in range(7)],
    *[f"oper_type = '{oper_type}'" for oper_type in ("WITHDRAW", "DEPOSIT", "REFUND")],
    REJECTED,
    "amt % 100 = 0",
)
NUMERIC_FEATURES = (
    "abs(amt)",
    "amount_z",
    "city_surprise",
    "idle_seconds",
    "recent_txns",
    "recent_rejects",
)
THRESHOLD_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.97)
MAX_SIGNALS = len(FIXED_SIGNALS) + len(NUMERIC_FEATURES) * len(THRESHOLD_QUANTILES)


def with_numeric_features(
    transactions: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add velocity and behavioural features, which share one shuffle except for hot cards."""

    def add_features(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        return with_habits(with_velocity(df, hot=hot_keys), hot_keys, baseline=df)

    if hot_keys is None or "card_num" not in hot_keys:
        hot_keys = {**(hot_keys or {}), **find_hot_keys(card_num=transactions)}
    return process_hot_keys_separately(transactions, "card_num", hot_keys, add_features)


def derive_signals(training: DataFrame) -> list[str]:
    """Return the fixed signals plus quantile thresholds per numeric feature. Uses no labels."""
    features = training.selectExpr(
        *[f"double({expr}) as m{i}" for i, expr in enumerate(NUMERIC_FEATURES)]
    )
    quantiles = features.approxQuantile(
        features.columns, list(THRESHOLD_QUANTILES), 1e-4
    )
    predicates = (
        f"{expr} > {split:.3g}"
        for expr, splits in zip(NUMERIC_FEATURES, quantiles)
        for split in splits
    )
    return [*FIXED_SIGNALS, *dict.fromkeys(predicates)]


def with_signals(features: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Add ``signals``, a bitmask with one bit per signal predicate."""
    bitmask_sql = " + ".join(
        f"if({signal}, {1 << bit}L, 0)" for bit, signal in enumerate(signals)
    )
    return features.withColumn("signals", F.expr(bitmask_sql))


def _with_feature_vector(df: DataFrame) -> DataFrame:
    bits_sql = ", ".join(
        f"double(getbit(signals, {bit}))" for bit in range(MAX_SIGNALS)
    )
    return df.withColumn("features", array_to_vector(F.expr(f"array({bits_sql})")))


def train_fraud_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression of ``confirmed`` on ``signals``.

    Transactions with the same signals and label are aggregated into one weighted example. This
    gives the same fit with a single pass over the full data, as the optimizer only iterates over
    distinct combinations. A pseudocount of 0.5 is added per label so that training succeeds even
    when the data contains no fraud.
    """
    prior = labelled.sparkSession.range(2, numPartitions=1).selectExpr(
        "0L", "double(id)", "0.5D"
    )
    examples = (
        labelled.selectExpr("signals", "double(confirmed) as label", "1D as weight")
        .union(prior)
        .groupBy("signals", "label")
        .agg(F.expr("sum(weight) as weight"))
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-4, maxIter=30, tol=1e-4
    )
    return estimator.fit(_with_feature_vector(materialize(examples, "examples")))


def score_transactions(
    model: LogisticRegressionModel, transactions: DataFrame
) -> DataFrame:
    """Add ``score``, the probability of fraud, to transactions with ``signals``."""
    scored = model.transform(_with_feature_vector(transactions))
    return scored.select(
        *transactions.columns, vector_to_array("probability")[1].alias("score")
    )


def fraud_score_model(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Train on earlier batches labelled by disputes, save the model, and score the latest batch."""
    bulk = BulkLoad(spark, data_dir)
    draft = Store(spark, root).begin()
    transactions = materialize(bulk.located(), "located")
    disputes = bulk.delivered(DISPUTES)
    hot_keys = find_hot_keys(
        **dict.fromkeys(["card_num", "trans_id", "burst"], add_burst_key(transactions))
    )
    is_latest = col("batch_dt") == date_literal(bulk.last_day(TXN_DROPS))

    def train() -> None:
        training = materialize(
            with_numeric_features(transactions.filter(~is_latest), hot_keys), "earlier"
        )
        signals = derive_signals(training)
        draft.replace_control_rows(SIGNAL_TABLE, zip(signals))
        labelled = flag_confirmed(with_signals(training, signals), disputes, hot_keys)
        train_fraud_model(labelled).save(draft.new_folder(FRAUD_MODEL))

    def compute_latest_features() -> DataFrame:
        return materialize(
            with_numeric_features(transactions, hot_keys).filter(is_latest), "latest"
        )

    _, latest = run_concurrently(spark, [train, compute_latest_features])
    snapshot = draft.commit()
    model = LogisticRegressionModel.load(snapshot.location(FRAUD_MODEL))
    latest = with_signals(
        latest, [signal for (signal,) in snapshot.control_rows(SIGNAL_TABLE)]
    )
    return flag_confirmed(
        score_transactions(model, latest), disputes, hot_keys
    ).selectExpr("trans_id", "trans_date", "card_num", "confirmed", "score")


def _with_batch_rank(scored: DataFrame) -> DataFrame:
    """Rank each batch by descending score without a single-task sort. Ties share a rank.

    Scores have six decimal places. Cumulative counts are computed within buckets of width 0.01,
    so the batch-wide window only processes one row per bucket.
    """

    def count_higher_sql(partition_by: str, order_by: str) -> str:
        return f"sum(count) over (partition by {partition_by} order by {order_by} desc) - count"

    score_counts = scored.groupBy("batch_dt", "anomaly_score").count()
    score_counts = score_counts.withColumn("band", F.expr("floor(anomaly_score * 100)"))
    bucket_offsets = (
        score_counts.groupBy("batch_dt", "band")
        .agg(F.expr("sum(count) as count"))
        .selectExpr(
            "batch_dt",
            "band",
            f"{count_higher_sql('batch_dt', 'band')} as in_higher_bands",
        )
    )
    ranks = score_counts.join(bucket_offsets, ["batch_dt", "band"]).selectExpr(
        "batch_dt",
        "anomaly_score",
        f"1 + in_higher_bands + {count_higher_sql('batch_dt, band', 'anomaly_score')} as batch_rank",
    )
    return spread_join(scored, ranks, "anomaly_score", "*", also_equal=["batch_dt"])


def transaction_anomaly_scores(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Score and rank, per batch, every transaction that triggers none of the four fraud rules.

    Scoring is unsupervised. ``anomaly_score`` sums the surprisal of the amount, time of day and
    city for the card, and ``main_reason`` names the largest component. Transactions without a
    card score 0.
    """
    output_columns = ("batch_dt", "trans_id", "trans_date", "card_num", "amt", "city")
    evaluated = (
        open_warehouse(spark, data_dir, root)
        .labelled()
        .selectExpr(*output_columns, "event_type")
    )
    evaluated = materialize(evaluated, "judged")
    scored = (
        process_hot_keys_separately(
            evaluated, "card_num", find_hot_keys(card_num=evaluated), with_habits
        )
        .filter("event_type is null")
        .selectExpr("*", "pow(amount_z, 2) / 2 as amount_surprise")
        .selectExpr(
            *output_columns,
            "amount_z",
            "hour_surprise",
            "city_surprise",
            "round(amount_surprise + hour_surprise + city_surprise, 6) as anomaly_score",
            "case greatest(amount_surprise, hour_surprise, city_surprise)"
            " when amount_surprise then 'AMOUNT' when city_surprise then 'CITY' else 'HOUR' end"
            " as main_reason",
        )
    )
    return _with_batch_rank(materialize(scored, "scored"))
