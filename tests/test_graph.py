"""Test graph traversal and connected components against plain Python implementations."""

from random import Random

from caserelay.operators.graph import connected_components, follow_links
from tests.rows import values


def test_follow_links_matches_sequential_traversal(spark, as_if_huge):
    links = {node: node + 1 for node in range(70)}
    links |= {node: 35 for node in range(100, 200)}
    links |= {200: 200, 201: 202, 202: 203, 203: 201, 204: 201, 205: 204}

    def traverse(start: int) -> tuple:
        node = start
        for hops in range(1, len(links) + 1):
            if links[node] not in links:
                return start, links[node], node, hops
            node = links[node]
        return start, None, None, None

    paths_df = follow_links(spark.createDataFrame(links.items(), "id int, target int"))
    assert values(paths_df, "id", "end", "before_end", "hops") == sorted(
        map(traverse, links)
    )


def test_connected_components_on_long_path_star_and_random_graphs(spark):
    rng = Random(3)
    edges = [(node, node + 1) for node in range(150)]
    edges += [(399, node) for node in range(300, 399)]
    edges += [(rng.randrange(500, 700), rng.randrange(700, 800)) for _ in range(150)]

    expected_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = expected_by_node[a] | expected_by_node[b]
        expected_by_node |= dict.fromkeys(merged, merged)

    labels_df = connected_components(
        spark.createDataFrame([*edges, (900, 900)], "a int, b int")
    )
    actual = {}
    for node, component in values(labels_df):
        actual.setdefault(component, set()).add(node)
    assert set(map(frozenset, actual.values())) == set(expected_by_node.values())
