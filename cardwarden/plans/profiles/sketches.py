"""Approximate aggregates from fixed-size sketches that are built per task and then merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, hll_sketch_agg

from cardwarden.model import TXN_DROPS, Table
from cardwarden.plans.warehouse.bulk import BulkLoad
from cardwarden.sources.store import Store

CARD_SKETCHES = Table(
    "card_sketches", "city string, cards binary, batch_dt date", "batch_dt"
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000
# This many counters keep the frequency error below 0.05% of the total row count.
TRACKED_VALUES = 4000
# Number of per-task sketches combined in each intermediate merge.
MERGE_FAN_IN = 256


def approx_active_cards(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate the distinct card count per city, both per batch and cumulatively.

    One sketch is stored per city and batch. Batches with stored sketches are skipped, and the
    cumulative counts come from unions of the stored sketches.
    """
    bulk = BulkLoad(spark, data_dir)
    draft = Store(spark, root).begin()
    has_sketch = col("batch_dt").isin(draft.days(CARD_SKETCHES))
    sketches = (
        bulk.narrow(TXN_DROPS, lambda raw: raw.filter(~has_sketch))
        .located()
        .dropna(subset=["card_num", "city"])
        .groupBy("city", "batch_dt")
        .agg(hll_sketch_agg("card_num", REGISTER_BITS).alias("cards"))
    )
    draft.append(CARD_SKETCHES, sketches)
    cumulative_sketch_sql = (
        "hll_union_agg(cards) over (partition by city order by batch_dt)"
    )
    return (
        draft.commit()
        .read(CARD_SKETCHES)
        .selectExpr(
            "city",
            "batch_dt",
            "hll_sketch_estimate(cards) as day_cards",
            f"hll_sketch_estimate({cumulative_sketch_sql}) as cards_to_date",
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 amounts per city and operation type, for setting limits."""
    quantiles_sql = (
        f"percentile_approx(amt, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        BulkLoad(spark, data_dir)
        .located()
        .dropna(subset=["amt", "oper_type", "city"])
        .groupBy("city", "oper_type")
        .agg(expr("count(*) as txn_count"), expr(f"{quantiles_sql} as q"))
        .selectExpr(
            "* except (q)", "q[0] as p50_amt", "q[1] as p95_amt", "q[2] as p99_amt"
        )
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.003
) -> DataFrame:
    """Spot the cards and terminals with about the given share of a day's transactions, or more.

    Frequent-item sketches cross the shuffle in place of one count per card.
    """
    keys = (
        BulkLoad(spark, data_dir)
        .facts.selectExpr(
            "batch_dt",
            f"spark_partition_id() div {MERGE_FAN_IN} as merger",
            "stack(2, 'CARD', card_num, 'TERMINAL', terminal) as (key_type, key_value)",
        )
        .filter("key_value is not null")
    )
    # k bounds the number of values that can reach min_share, even if all are overestimated.
    top_k_sql = (
        f"approx_top_k_estimate(sketch, {min(int(2 / min_share), TRACKED_VALUES)})"
    )
    return (
        keys.groupBy("batch_dt", "key_type", "merger")
        .agg(
            expr(f"approx_top_k_accumulate(key_value, {TRACKED_VALUES}) as sketch"),
            expr("count(*) as total_count"),
        )
        .groupBy("batch_dt", "key_type")
        .agg(
            expr(f"approx_top_k_combine(sketch, {TRACKED_VALUES}) as sketch"),
            expr("sum(total_count) as total_count"),
        )
        .selectExpr("batch_dt", "key_type", f"inline({top_k_sql})", "total_count")
        .withColumnsRenamed({"item": "key_value", "count": "approx_count"})
        .filter(col("approx_count") >= min_share * col("total_count"))
    )
