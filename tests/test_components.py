import random
from collections import defaultdict

from faultlake.operators.components import connected_components
from tests.builders import make_df


def compute_components(spark, edges: list[tuple[int, int]]) -> set[frozenset[int]]:
    nodes_by_component = defaultdict(set)
    for node, component_id in connected_components(
        make_df(spark, edges, source="bigint", target="bigint")
    ).collect():
        nodes_by_component[component_id].add(node)
    assert all(root in nodes for root, nodes in nodes_by_component.items())
    return {frozenset(nodes) for nodes in nodes_by_component.values()}


def test_random_graph_components_match_brute_force(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(600), rng.randrange(600)) for _ in range(330)]
    expected: list[set[int]] = []
    for edge in map(set, edges):
        overlapping = [component for component in expected if component & edge]
        expected = [component for component in expected if not component & edge] + [
            edge.union(*overlapping)
        ]
    assert compute_components(spark, edges) == {
        frozenset(component) for component in expected if len(component) > 1
    }


def test_converges_on_long_chain_and_large_star(spark):
    chain = [(node, node + 1) for node in range(30_000)]
    star = [(-1, -node) for node in range(2, 10_000)]
    assert compute_components(spark, chain + star) == {
        frozenset(range(30_001)),
        frozenset(range(-9999, 0)),
    }


def test_self_loops_are_ignored(spark):
    assert compute_components(spark, [(1, 1)]) == set()
