"""Validate approximate aggregates against exact results, and models against held-out labels."""

import shutil
from bisect import bisect_left, bisect_right
from decimal import Decimal
from math import log, sqrt

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from cardwarden.definitions import build_definition_sql
from cardwarden.operators.habits import with_habits
from cardwarden.plans.profiles import scoring, segments, sketches
from cardwarden.sources.store import Store
from tests.support import parse_ts, to_multiset, create_df, run_query


def over(input_dir, definition_name, sql):
    """Run SQL with the named definition's result available as the ``source`` CTE."""
    return list(
        to_multiset(
            run_query(
                input_dir,
                f"WITH source AS ({build_definition_sql(definition_name)}) {sql}",
            )
        ).elements()
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_card_estimates_are_within_five_percent(spark, data_dir, tmp_path):
    count_rows = over(
        data_dir,
        "located_facts",
        """SELECT city, batch_dt, count(DISTINCT card_num) OVER (PARTITION BY city, batch_dt),
            count(DISTINCT card_num) OVER (PARTITION BY city ORDER BY batch_dt)
        FROM source WHERE city IS NOT NULL AND card_num IS NOT NULL""",
    )
    exact_counts = {row[:2]: row[2:] for row in count_rows}
    estimates = sketches.approx_active_cards(spark, data_dir, str(tmp_path)).collect()

    assert to_multiset(row[:2] for row in estimates) == to_multiset(exact_counts)
    for row in estimates:
        assert row[2:] == pytest.approx(exact_counts[row[:2]], rel=0.05, abs=2)

    initial_snapshot = Store(spark, str(tmp_path)).snapshot()
    assert to_multiset(
        sketches.approx_active_cards(spark, data_dir, str(tmp_path))
    ) == to_multiset(estimates)
    assert initial_snapshot.store.snapshot().folders == initial_snapshot.folders


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    amounts_by_group = {}
    facts = over(data_dir, "located_facts", "SELECT city, oper_type, amt FROM source")
    for city, oper_type, amt in facts:
        if None not in (city, oper_type, amt):
            amounts_by_group.setdefault((city, oper_type), []).append(amt)
    estimates = sketches.approx_amount_quantiles(spark, data_dir).collect()

    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        (*key, len(v)) for key, v in amounts_by_group.items()
    )
    for row in estimates:
        amounts = sorted(amounts_by_group[row[:2]])
        tolerance = 0.002 * row.txn_count + 1
        for quantile, amount in zip((0.5, 0.95, 0.99), row[3:]):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.txn_count
                <= max_rank + tolerance
            )


def test_reports_all_heavy_hitters_and_no_infrequent_keys(spark, data_dir):
    exact_counts = over(
        data_dir,
        "transaction_fact_load",
        """SELECT batch_dt, kind, key, count(*), sum(count(*)) OVER (PARTITION BY batch_dt, kind)
        FROM (UNPIVOT source ON card_num AS 'CARD', terminal AS 'TERMINAL' INTO NAME kind VALUE key)
        GROUP BY batch_dt, kind, key""",
    )
    heavy_hitters = {
        row[:3]: row[3:]
        for row in sketches.approx_heavy_keys(spark, data_dir).collect()
    }

    assert heavy_hitters.keys() <= {row[:3] for row in exact_counts}
    for *key, count, total in exact_counts:
        if estimate := heavy_hitters.get(tuple(key)):
            assert count >= total / 500 and abs(estimate[0] - count) <= total / 500
            assert estimate[1] == total
        else:
            assert count < total / 250


def test_fraud_model_meets_auc_threshold_on_held_out_day(spark, sample_dir):
    scored_table = scoring.fraud_score_model(spark, sample_dir).toArrow()
    expected = over(
        sample_dir,
        "transaction_fact_load",
        f"""SELECT trans_id, trans_date, card_num,
            coalesce(trans_id IN ({build_definition_sql("confirmed_frauds")}), false)
        FROM source QUALIFY batch_dt = max(batch_dt) OVER ()""",
    )
    assert to_multiset(scored_table.drop(["score"])) == to_multiset(expected)

    scored_pdf = scored_table.to_pandas()
    num_positives = scored_pdf.confirmed.sum()
    num_negatives = (~scored_pdf.confirmed).sum()
    u_statistic = (
        scored_pdf.score.rank()[scored_pdf.confirmed].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert scored_pdf.score.between(0, 1).all()
    assert u_statistic / (num_positives * num_negatives) >= 0.8


def test_fraud_model_handles_empty_training_set(spark):
    empty_df = spark.range(0).selectExpr("id as signals", "false as confirmed")
    model = scoring.train_fraud_model(empty_df)
    scored_df = scoring.score_transactions(
        model, spark.range(1).selectExpr("5L as signals")
    )
    assert scored_df.first().score == pytest.approx(0.5)


def test_segments_explain_feature_variance_and_apply_to_new_cards(
    spark, sample_dir, tmp_path
):
    cards_df = segments.card_behaviour_segments(spark, sample_dir, str(tmp_path))
    expected = over(
        sample_dir,
        "transaction_fact_load",
        """SELECT card_num, avg(ln(1 + abs(amt))),
            avg(coalesce(oper_type = 'WITHDRAW', false)::INT),
            avg(coalesce(oper_result = 'REJECT', false)::INT), avg((hour(trans_date) < 6)::INT)
        FROM source WHERE card_num IS NOT NULL AND trans_date IS NOT NULL AND amt IS NOT NULL
        GROUP BY card_num""",
    )
    assert to_multiset(cards_df.drop("segment")) == to_multiset(expected)

    cards_pdf = cards_df.toArrow().to_pandas()
    features = cards_pdf[list(segments.SEGMENT_FEATURES)]
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(cards_pdf.segment).transform("mean")
    assert set(cards_pdf.segment) == {0, 1, 2, 3}
    assert (residuals**2).sum().sum() <= 0.6 * (scaled**2).sum().sum()

    new_cards_df = cards_df.withColumnRenamed("segment", "learned").withColumn(
        "card_num", lit("new")
    )
    assigned_df = segments.assign_segments(Store(spark, str(tmp_path)), new_cards_df)
    assert assigned_df.where("segment != learned").isEmpty()


def test_anomaly_scores_cover_unflagged_transactions_and_rank_fraud_highly(
    spark, sample_dir
):
    scored_df = scoring.transaction_anomaly_scores(spark, sample_dir)
    top_anomalies = scored_df.where("batch_rank <= 50").collect()
    scored_pdf = scored_df.toArrow().to_pandas()
    unflagged_rows = over(
        sample_dir,
        "judged_facts",
        f"""SELECT trans_id, coalesce(trans_id IN ({build_definition_sql("confirmed_frauds")}), false)
        FROM source WHERE event_type IS NULL""",
    )
    fraud_labels = dict(unflagged_rows)

    assert to_multiset(scored_df.select("trans_id")) == to_multiset(
        row[:1] for row in unflagged_rows
    )
    expected_ranks = scored_pdf.groupby("batch_dt").anomaly_score.rank(
        method="min", ascending=False
    )
    assert (scored_pdf.batch_rank == expected_ranks).all()
    base_rate = sum(fraud_labels.values()) / len(fraud_labels)
    assert (
        sum(fraud_labels[row.trans_id] for row in top_anomalies) / len(top_anomalies)
        > 5 * base_rate
    )


def test_behaviour_features_use_leave_one_out_baseline(spark):
    noon = parse_ts("2024-01-01 12:00:00")
    night = parse_ts("2024-01-01 03:00:00")
    typical = ("card", noon, Decimal(9), "home")
    outlier = ("card", night, Decimal(-999), "away")
    zero_score_rows = [
        ("card", None, None, None),
        ("new", noon, Decimal(5), "home"),
        (None, *typical[1:]),
    ]
    schema = "card_num string, trans_date timestamp_ntz, amt decimal(10,2), city string"
    transactions_df = create_df(
        spark, schema, [typical, typical, typical, outlier, *zero_score_rows]
    )
    scores = {row[:4]: row[4:] for row in to_multiset(with_habits(transactions_df))}

    # The three typical amounts have zero variance, so only the prior variance remains: 3 / (3 + 3).
    assert scores[outlier] == pytest.approx((log(100) / sqrt(0.5), log(5), log(5)))
    assert scores[typical][1:] == pytest.approx((log(5 / 3), log(5 / 3)))
    assert {scores[row] for row in zero_score_rows} == {(0, 0, 0)}


def test_scored_day_ids_and_disputes_do_not_leak_into_scores(
    spark, awkward_dir, tmp_path
):
    shutil.copytree(awkward_dir, tmp_path, dirs_exist_ok=True)
    is_last_day = "batch_dt = (SELECT max(batch_dt) FROM txn_drops)"
    is_valid_id = "regexp_full_match(transaction_id, '[0-9]{1,18}')"
    replacement_id_expr = (
        f"if({is_last_day} AND {is_valid_id}, '99999', transaction_id)"
    )
    override_queries = {
        "txn_drops": f"SELECT * REPLACE ({replacement_id_expr} AS transaction_id) FROM txn_drops",
        "disputes": "FROM disputes UNION ALL SELECT -1, '99999', NULL, 'FRAUD'",
    }
    for name, sql in override_queries.items():
        pq.write_table(run_query(awkward_dir, sql), tmp_path / f"{name}.parquet")

    scores_before, scores_after = (
        sorted(
            row.score for row in scoring.fraud_score_model(spark, input_dir).collect()
        )
        for input_dir in (awkward_dir, str(tmp_path))
    )
    assert (
        scores_after == pytest.approx(scores_before)
        and 0 < scores_before[0] < scores_before[-1] < 1
    )
