import random

import pytest

from bedledger.operators.graph import find_terminal_nodes, connected_components
from tests.support import assert_same_rows, make_df


def collect_components(components_df) -> set[frozenset]:
    nodes_by_component = {}
    for node, component in components_df.collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert all(len(nodes) == len(set(nodes)) for nodes in nodes_by_component.values())
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    return set(map(frozenset, nodes_by_component.values()))


def reference_components(edges) -> set[frozenset]:
    components = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return {component for component in components if len(component) > 1}


@pytest.mark.parametrize("in_many_tasks", [False, True])
def test_connected_components_of_chains_hubs_and_random_edges(
    spark, as_if_large, configure, in_many_tasks
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", not in_many_tasks)
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(40)] + [
        (100, leaf) for leaf in range(101, 160)
    ]
    edges += [(rng.randrange(200, 280), rng.randrange(200, 280)) for _ in range(50)]
    edges += [(300, 300), (301, 302), (302, 301)]
    components_df = connected_components(make_df(spark, "a int, b int", edges))
    assert collect_components(components_df) == reference_components(edges)


def test_finds_terminal_node_of_each_chain(spark, as_if_large):
    successors = {node: node + 1 for node in range(70)} | {
        leaf: 33 for leaf in range(100, 150)
    }
    successors[200] = 201

    def walk_to_terminal(node, hops=0):
        return (
            walk_to_terminal(successors[node], hops + 1)
            if node in successors
            else (node, hops)
        )

    terminals_df = find_terminal_nodes(
        make_df(spark, "node int, next int", successors.items())
    )
    assert_same_rows(
        terminals_df, [(node, *walk_to_terminal(node)) for node in successors]
    )


def test_find_terminal_nodes_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        find_terminal_nodes(make_df(spark, "node int, next int", [(1, 2), (2, 1)]))
