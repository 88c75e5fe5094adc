"""Test connected components against a reference implementation with numeric and string node IDs."""

import random

import pytest

from retailrec.operators.graph import connected_components
from tests.support import make_dataframe, collect_sorted_rows


def reference_connected_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return sorted((node, root) for node, root in roots.items() if node != root)


@pytest.mark.parametrize(("kind", "name"), [("long", int), ("string", str)])
def test_components_match_reference_on_random_graph_with_duplicate_edges(
    spark, kind, name
):
    rng = random.Random(3)
    edges = [(name(rng.randrange(300)), name(rng.randrange(300))) for _ in range(200)]
    components = connected_components(
        make_dataframe(spark, f"a {kind}, b {kind}", edges * 2)
    )
    assert collect_sorted_rows(components) == reference_connected_components(edges)
