from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from cardwarden.model import BLACKLIST, DIMENSIONS
from cardwarden.operators.amount_triples import with_latest_triple
from cardwarden.operators.city_pairs import with_city_gap
from cardwarden.operators.habits import with_habits
from cardwarden.operators.lookback import with_velocity
from cardwarden.operators.rules import WarehouseTables, flag_patterns, judge
from cardwarden.operators.skew import find_hot_keys, join_null_safe, spread_join
from cardwarden.plans.profiles.scoring import with_numeric_features
from tests.support import (
    OPEN_END_TS,
    parse_ts,
    to_multiset,
    create_df,
    get_physical_plan,
)

NUM_ROWS = 60_000


def get_partition_sizes(df):
    """Return row counts per partition, collecting all columns so no join is optimized away."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return Counter(partition_ids.to_pylist()).values()


@pytest.mark.parametrize(
    ("hot_key", "hot_payload"),
    [("'7'", "id"), ("'7'", "0"), ("null", "id")],
    ids=["one key", "copies of one row", "no key"],
)
def test_salted_join_matches_plain_join_and_balances_partitions(
    wide, hot_key, hot_payload
):
    left_df = wide.range(NUM_ROWS, numPartitions=24).selectExpr(
        f"if(id % 2 = 0, {hot_key}, string(id % 5000)) as key",
        f"if(id % 2 = 0, {hot_payload}, id) as payload",
    )
    right_df = wide.range(4000).selectExpr("string(id div 2) as key", "id as version")

    joined_df = spread_join(left_df, right_df, "key", spread_by="payload")

    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key", "left"))
    sizes = get_partition_sizes(joined_df)
    assert max(sizes) < 0.3 * sum(sizes)


def test_uniform_keys_are_not_salted(spark):
    uniform_df = spark.range(NUM_ROWS).selectExpr("id % 1000 as key")
    assert find_hot_keys(key=uniform_df, id=spark.range(0)) == {"key": {}, "id": {}}


def make_skewed_facts(session):
    """Build facts where two thirds of the rows share the same card, timestamp, city and amount."""
    base_df = session.range(NUM_ROWS, numPartitions=24).selectExpr(
        "id", "if(id % 3 > 0, 0, id) as n"
    )
    return base_df.selectExpr(
        "xxhash64(id) as trans_id",
        "string(n % 500) as card_num",
        "timestamp_ntz'2024-01-01' + cast(n div 30 as interval second) as trans_date",
        "string(n % 7) as city",
        "cast(pmod(hash(n), 100) as decimal(10,2)) as amt",
        "if(n % 11 < 6, 'SUCCESS', 'REJECT') as oper_result",
    )


@pytest.fixture(params=[4, 8, 32])
def tasks(request, wide):
    wide.conf.set("spark.sql.shuffle.partitions", request.param)
    yield
    wide.conf.set("spark.sql.shuffle.partitions", 8)


def judged(facts):
    session = facts.sparkSession
    facts = facts.withColumnRenamed("city", "terminal")
    history_dfs = [
        create_df(
            session,
            dim.history,
            [
                (
                    "0",
                    *[None] * len(dim.attributes),
                    parse_ts("2020-01-01"),
                    OPEN_END_TS,
                    "N",
                )
            ],
        )
        for dim in DIMENSIONS
    ]
    return judge(
        WarehouseTables(facts, create_df(session, BLACKLIST, []), *history_dfs)
    )


@pytest.mark.parametrize(
    "operator",
    [with_city_gap, with_latest_triple, with_velocity, flag_patterns, judged],
)
def test_single_second_burst_is_balanced_across_partitions(wide, tasks, operator):
    sizes = get_partition_sizes(operator(make_skewed_facts(wide)))
    assert sum(sizes) == NUM_ROWS and max(sizes) < 0.3 * NUM_ROWS


def test_hot_key_in_small_table_is_detected_alongside_large_table(spark):
    large_df = spark.range(10 * NUM_ROWS).selectExpr("id % 300 as card")
    small_df = spark.range(3000).selectExpr("if(id % 2 = 0, 0, id) as account")
    hot_keys = find_hot_keys(card=large_df, account=small_df)
    assert (len(hot_keys["card"]), len(hot_keys["account"])) == (0, 1)


def test_aqe_splits_skewed_partitions_in_null_safe_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.5")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = make_skewed_facts(session)
    join_keys = ["card_num", "trans_date"]
    joined_df = join_null_safe(
        facts_df, facts_df.groupBy(*join_keys).count(), join_keys, "left"
    )
    assert joined_df.toArrow().num_rows == NUM_ROWS
    assert "skew=true" in get_physical_plan(joined_df)


def test_numeric_features_match_operators_and_shuffle_once_without_hot_keys(wide):
    null_intervals = {"card_num": 17, "trans_date": 13, "city": 11, "amt": 7}
    facts_df = wide.range(400).selectExpr(
        "id as trans_id",
        "string(id % 5) as card_num",
        "timestamp_ntz'2024-01-01 05:00' + interval 10 minutes * pmod(hash(id), 20) as trans_date",
        "string(id % 3) as city",
        "cast(pmod(hash(id, 1), 100) as decimal(10,2)) as amt",
        "if(id % 4 = 0, 'REJECT', 'SUCCESS') as oper_result",
    )
    for column, interval in null_intervals.items():
        facts_df = facts_df.withColumn(
            column, expr(f"if(trans_id % {interval} = 0, null, {column})")
        )
    hot_keys = {
        "burst": {},
        "card_num": {wide.sql("select xxhash64('0')").first()[0]: 4},
    }

    def to_rounded_multiset(df):
        return to_multiset(df.withColumn("amount_z", F.round("amount_z", 6)))

    expected_df = with_habits(with_velocity(facts_df, hot=hot_keys), hot_keys)
    assert to_rounded_multiset(
        with_numeric_features(facts_df, hot_keys)
    ) == to_rounded_multiset(expected_df)
    unsalted_df = with_numeric_features(facts_df, {"burst": {}, "card_num": {}})
    assert get_physical_plan(unsalted_df).count("Exchange") == 1
