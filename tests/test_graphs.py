"""Tests for shortest paths and connected components, using breadth-first search as the reference."""

from collections import defaultdict
from random import Random

import pytest

from cupel.operators import graphs
from cupel.operators.graphs import (
    connected_components,
    shortest_paths_from,
    shortest_paths,
)
from cupel.plans.links import identity_clusters
from cupel.queries.profiles import customer_identity_clusters
from cupel.sources.scratch import store
from tests.comparing import assert_rows, connect


def distances(edges, start):
    distance_by_node, frontier = {start: 0}, [start]
    for node in frontier:
        for source, target in edges:
            if source == node and target not in distance_by_node:
                distance_by_node[target] = distance_by_node[node] + 1
                frontier.append(target)
    return distance_by_node


def reference_clusters(customer_emails):
    ids_by_email = defaultdict(set)
    for customer_id, email in customer_emails:
        if customer_id is not None and "@" in (email or ""):
            ids_by_email[email.strip(" ").encode().lower()].add(customer_id)
    edges = {
        (source, target)
        for ids in ids_by_email.values()
        if len(ids) <= 20
        for source in ids
        for target in ids
    }
    reachable = {
        node: distances(edges, node) for node, _ in customer_emails if node is not None
    }
    return [(node, min(cluster), len(cluster)) for node, cluster in reachable.items()]


def test_shortest_paths_handle_chains_and_cycles_per_group(spark):
    rng = Random(2)
    edges_by_graph = {
        "chain": [(node, node + 1) for node in range(17)],
        "ring": [(0, 1), (1, 2), (2, 0), (2, 0), (1, 1)],
        "tangle": [(rng.randrange(25), rng.randrange(25)) for _ in range(40)],
    }
    edge_rows = [
        (name, *edge) for name, edges in edges_by_graph.items() for edge in edges
    ] + [("ring", None, 1)]
    expected = [
        (name, start, end, distance)
        for name, edges in edges_by_graph.items()
        for start in range(25)
        for end, distance in distances(edges, start).items()
        if distance
    ]
    assert_rows(
        shortest_paths(
            spark.createDataFrame(edge_rows, "g string, a int, b int"), ["g"], "a", "b"
        ),
        expected,
    )


def test_connected_components_of_long_chain_and_star(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(300)]
    star = [("hub", f"s{n}") for n in range(300)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *star, ("self", "self"), (None, "hub")], "a string, b string"
    )
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(edges_df, "a", "b").collect():
        nodes_by_component[component].append(node)
    expected = [
        sorted({node for edge in subgraph for node in edge})
        for subgraph in (chain, star)
    ]
    assert sorted(map(sorted, nodes_by_component.values())) == expected


def test_identity_clusters_link_shared_emails_except_placeholders(spark, strained):
    # All email addresses are synthetic.
    customer_emails = [
        *((n, "twenty@example.com") for n in range(100, 120)),
        *((n, "placeholder@example.com") for n in range(119, 140)),
        *[
            (1, " A@example.com "),
            (2, "a@EXAMPLE.com"),
            (2, "b@example.com"),
            (-3, "b@example.com"),
        ]
        * 30,
        *[
            (4, "å@example.com"),
            (5, "Å@example.com"),
            (6, "\ta@example.com"),
            (None, "a@example.com"),
        ],
        *[(7, "no-at-sign"), (8, "no-at-sign"), (9, None)],
    ]
    clusters = identity_clusters(
        spark.createDataFrame(
            customer_emails, "customer_id long, customer_email string"
        )
    ).collect()
    assert_rows(clusters, reference_clusters(customer_emails))
    assert {
        row.cluster_id: row.cluster_size for row in clusters if row.cluster_size > 1
    } == {-3: 3, 100: 20}


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_identity_clusters_match_reference_on_full_tables(
    spark, sample_root, odd_dir, data
):
    data_dir = odd_dir if data == "odd" else str(sample_root / "sf0.001")
    emails_sql = "SELECT customer_id, customer_email FROM (FROM raw_customers UNION ALL BY NAME FROM customer_cdc_feed)"
    with connect(data_dir) as connection:
        assert_rows(
            customer_identity_clusters(spark, data_dir),
            reference_clusters(connection.sql(emails_sql).fetchall()),
        )


def test_single_source_search_does_not_materialize_all_pairs_through_hub(
    spark, monkeypatch
):
    hub_edges = [
        *((node, 0) for node in range(1, 1001)),
        *((0, node) for node in range(1001, 2001)),
    ]
    edges = [*hub_edges, *((node, node + 1) for node in range(2000, 2004)), (2004, 1)]
    materialized = []
    monkeypatch.setattr(
        graphs, "store", lambda df: materialized.append(store(df)) or materialized[-1]
    )
    paths_df = shortest_paths_from(
        spark.sql("SELECT 1 AS a"),
        spark.createDataFrame(edges, "a int, b int"),
        [],
        "a",
        "b",
    )
    assert_rows(
        paths_df,
        [
            (1, node, distance)
            for node, distance in distances(edges, 1).items()
            if distance
        ],
    )
    assert max(result.rows for result in materialized) <= len(edges)


def test_shortest_paths_from_traverses_long_chain(spark):
    chain_df = spark.range(30).selectExpr("'g' AS g", "id AS a", "id + 1 AS b")
    paths_df = shortest_paths_from(
        chain_df.filter("a IN (0, 7)"), chain_df, ["g"], "a", "b"
    )
    assert_rows(
        paths_df,
        [
            ("g", start, end, end - start)
            for start in (0, 7)
            for end in range(start + 1, 31)
        ],
    )
