"""Link analysis over shared passports, phones and terminals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardwarden.model import BLACKLIST_DROPS, CLIENT_SOURCE
from cardwarden.operators.amount_triples import amount_hits
from cardwarden.operators.graph import (
    connected_components,
    find_nearest_seeds,
    personalized_pagerank,
)
from cardwarden.operators.skew import find_hot_keys, spread_join
from cardwarden.plans.warehouse.bulk import BulkLoad
from cardwarden.session import materialize
from cardwarden.sources.deliveries import read_table

# A node ID is a one-letter type prefix followed by the entity's key.
_CLIENT_NODE = "'C' || client_id"
_node_key_sql = "substring({}, 2)".format


def build_shared_identifier_edges(clients: DataFrame) -> DataFrame:
    """Build edges from each client to every passport and phone that another client has also had.

    Identifiers are modelled as nodes, so a placeholder value shared by millions of clients
    produces one edge per client rather than one per pair.
    """
    client_identifiers = clients.selectExpr(
        f"{_CLIENT_NODE} as a", "explode(array('P' || passport_num, 'T' || phone)) as b"
    ).filter("length(b) > 1")
    edges = client_identifiers.distinct()
    shared_identifiers = edges.groupBy("b").count().filter("count > 1")
    hot_keys = find_hot_keys(b=client_identifiers)
    return materialize(
        spread_join(edges, shared_identifiers, "b", "a", hot_keys, "left_semi"),
        "identifiers",
    )


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into connected components linked by shared passports or phones."""
    clients = read_table(spark, data_dir, CLIENT_SOURCE)
    members = (
        connected_components(build_shared_identifier_edges(clients))
        .filter("startswith(node, 'C')")
        .selectExpr(f"{_node_key_sql('node')} as client_id", "component")
    )
    groups = members.groupBy("component").agg(
        expr("min(client_id) as group_id"), expr("count(*) as group_size")
    )
    return (
        clients.select("client_id")
        .distinct()
        .join(
            spread_join(members, groups, "component", "client_id"), "client_id", "left"
        )
        .selectExpr(
            "client_id",
            "coalesce(group_id, client_id) as group_id",
            "coalesce(group_size, 1) as group_size",
        )
    )


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-identifier hops from each client to the nearest blacklisted client."""
    clients = read_table(spark, data_dir, CLIENT_SOURCE)
    blacklist = read_table(spark, data_dir, BLACKLIST_DROPS).filter(
        "passport_num != ''"
    )
    passports = blacklist.select("passport_num").distinct()
    blacklisted = spread_join(
        clients, passports, "passport_num", "client_id", how="left_semi"
    )
    seeds = blacklisted.selectExpr(f"{_CLIENT_NODE} as node").distinct()
    # One hop between clients spans two edges: client -> shared identifier -> client.
    return (
        find_nearest_seeds(build_shared_identifier_edges(clients), seeds)
        .filter("distance > 0 and startswith(node, 'C')")
        .union(seeds.selectExpr("node", "0", "node"))
        .selectExpr(
            f"{_node_key_sql('node')} as client_id",
            "int(distance / 2) as hops",
            f"{_node_key_sql('seed')} as nearest_listed",
        )
    )


def terminal_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cards and terminals by personalized PageRank, seeded with amount-guessing cards."""
    bulk = BulkLoad(spark, data_dir)
    facts = bulk.facts
    hot_keys = bulk.prepare_joins("burst")
    edges = (
        facts.selectExpr("'C' || card_num as a", "'T' || terminal as b")
        .dropna()
        .distinct()
    )
    seeds = amount_hits(facts, hot=hot_keys).selectExpr("'C' || card_num as node")
    return personalized_pagerank(materialize(edges, "uses"), seeds).selectExpr(
        "if(startswith(node, 'C'), 'CARD', 'TERMINAL') as node_type",
        f"{_node_key_sql('node')} as node_id",
        "degree",
        "score",
    )
