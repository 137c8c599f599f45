"""Test root finding and connected components against pure Python reference implementations."""

import random

import pytest

from crisol.operators.graph import connected_components, find_roots
from tests.support import to_dicts, make_dataframe


def find_root_and_depth(parents, node):
    seen = []
    while parents[node] is not None:
        if node in seen:
            return None, None
        seen.append(node)
        node = parents[node]
    return node, len(seen)


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    parents = {0: None, **{node: node - 1 for node in range(1, 70)}}
    parents |= {100: 101, 101: 102, 102: 100, 103: 102, 110: 111, 111: 110, 120: None}
    edges_df = make_dataframe(
        spark, ({"node": node, "parent": parent} for node, parent in parents.items())
    )
    actual = {
        row["node"]: (row["end"], row["steps"])
        for row in to_dicts(find_roots(edges_df))
    }
    assert actual == {node: find_root_and_depth(parents, node) for node in parents}


def reference_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


@pytest.mark.parametrize("shape", ["path", "sparse"])
def test_components_are_labelled_by_minimum_node_id(spark, shape):
    rng = random.Random(3)
    nodes = rng.sample(range(200), 200)
    edges = {
        "path": list(zip(nodes, nodes[1:])),
        "sparse": [(5, 5), (7, 9), (9, 7), *(rng.sample(nodes, 2) for _ in range(110))],
    }[shape]
    components_df = connected_components(
        make_dataframe(spark, ({"a": a, "b": b} for a, b in edges))
    )
    pairs = [(row["node"], row["component"]) for row in to_dicts(components_df)]
    assert sorted(pairs) == sorted(reference_components(edges).items())
