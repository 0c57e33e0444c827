import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, spark_partition_id

from cardwarden.llm.tables import filter_groups, salted_join, with_group_totals

NUM_ROWS = 60_000


@pytest.fixture
def half_on_one_key(wide) -> DataFrame:
    session = wide.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session.range(NUM_ROWS).selectExpr("id", "if(id % 2 = 0, 0, id) as key")


def max_partition_size(df: DataFrame) -> int:
    return max(row[1] for row in df.groupBy(spark_partition_id()).count().collect())


def test_group_totals_avoid_partition_skew_on_hot_key(half_on_one_key):
    totals_df = with_group_totals(half_on_one_key, ["key"], ["id"], size=count("*"))
    assert dict(totals_df.groupBy("size").count().collect()) == {
        1: NUM_ROWS // 2,
        NUM_ROWS // 2: NUM_ROWS // 2,
    }
    assert max_partition_size(totals_df) < 0.15 * NUM_ROWS


def test_salted_join_avoids_partition_skew_on_hot_key(half_on_one_key):
    lookup_df = half_on_one_key.sparkSession.range(10).selectExpr(
        "id as key", "true as known"
    )
    joined_df = salted_join(half_on_one_key, lookup_df, ["key"], ["id"], "left")
    assert (joined_df.count(), joined_df.filter("known").count()) == (
        NUM_ROWS,
        NUM_ROWS // 2 + 5,
    )
    assert max_partition_size(joined_df) < 0.15 * NUM_ROWS


def test_filter_groups_keeps_complete_groups_with_more_salts_than_bits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "150")
    df = session.range(3_000).selectExpr("id", "greatest(id, 1999) as key")
    filtered_df = filter_groups(df, "key", ["id"], count("*") > 1)
    assert sorted(row.id for row in filtered_df.collect()) == list(range(2_000))
