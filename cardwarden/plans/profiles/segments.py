"""Behavioural segmentation of cards using k-means clustering."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from cardwarden.functions.measures import REJECTED
from cardwarden.operators.habits import LOG_AMOUNT
from cardwarden.plans.warehouse.bulk import BulkLoad
from cardwarden.session import materialize, run_concurrently
from cardwarden.sources.store import Store

SEGMENT_MODEL = "segment_model"

SEGMENT_FEATURES = {
    "log_amt": f"avg({LOG_AMOUNT})",
    "cash_share": "count_if(oper_type = 'WITHDRAW') / count(*)",
    "reject_share": f"count_if({REJECTED}) / count(*)",
    "night_share": "count_if(hour(trans_date) < 6) / count(*)",
}


def compute_card_features(facts: DataFrame) -> DataFrame:
    """One row per card, describing its transactions that have a time and an amount."""
    return (
        facts.dropna(subset=["card_num", "trans_date", "amt"])
        .groupBy("card_num")
        .agg(
            *[
                expr(f"{agg_sql} as {name}")
                for name, agg_sql in SEGMENT_FEATURES.items()
            ]
        )
    )


def learn_segments(
    cards: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> PipelineModel:
    """Fit k-means on standardised features with several seeds and keep the lowest-cost model."""
    assembler = VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="measures")
    assembled = assembler.transform(cards)
    scaler = StandardScaler(inputCol="measures", outputCol="features").fit(assembled)
    scaled = scaler.transform(assembled)
    estimators = [
        KMeans(k=num_segments, seed=seed, predictionCol="segment")
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        cards.sparkSession, [partial(kmeans.fit, scaled) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return PipelineModel([assembler, scaler, best_model])


def assign_segments(store: Store, cards: DataFrame) -> DataFrame:
    """Predict each card's ``segment`` with the saved model, including previously unseen cards."""
    model = PipelineModel.load(store.snapshot().location(SEGMENT_MODEL))
    return model.transform(cards).select(*cards.columns, "segment")


def card_behaviour_segments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Train and save a four-segment model, and return each card's features and segment."""
    cards = materialize(compute_card_features(BulkLoad(spark, data_dir).facts), "cards")
    if cards.isEmpty():
        return cards.withColumn("segment", lit(0))
    draft = Store(spark, root).begin()
    learn_segments(cards).save(draft.new_folder(SEGMENT_MODEL))
    draft.commit()
    return assign_segments(draft.store, cards)
