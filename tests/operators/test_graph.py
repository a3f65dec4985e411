import random

import pytest

from millrace.operators.graph import NodePattern, compute_depths, match_edges
from tests.support import create_df, rows


def traverse_ancestors(parents, node):
    visited = set()
    while node in parents and parents[node] is not None:
        if node in visited:
            return None, False
        visited.add(node)
        node = parents[node]
    return len(visited), node in parents


@pytest.mark.parametrize("large", [False, True])
def test_compute_depths_matches_ancestor_traversal(request, spark, large):
    if large:
        request.getfixturevalue("as_if_large")
    chain = {node: node - 1 for node in range(1, 70)}
    cycles = {100: 100, 101: 102, 102: 103, 103: 101}
    parents = {0: None, 70: -1, 71: 70, **chain, **cycles}
    rng = random.Random(6)
    for node in range(200, 800):
        parents[node] = rng.choice([3, rng.choice(list(parents))])
    depths_df = compute_depths(create_df(spark, "id int, parent int", parents.items()))
    assert rows(depths_df) == [
        (node, *traverse_ancestors(parents, node)) for node in sorted(parents)
    ]


def test_match_edges_filters_both_endpoints_and_counts_parallel_edges(spark):
    nodes_df = create_df(
        spark,
        "id int, labels array<string>, name string",
        [(1, ["Author"], "one"), (2, [], "two"), (3, ["Author"], None)],
    )
    follows = [(1, 2), (1, 2), (1, 1), (1, 3), (2, 1), (1, 9)]
    edge_rows = [(*pair, "F") for pair in follows] + [(3, 2, "B")]
    edges_df = create_df(
        spark, "source_id int, target_id int, edge_type string", edge_rows
    )
    matched_df = match_edges(
        nodes_df, edges_df, NodePattern("Author"), "F", NodePattern(where="name != ''")
    )
    assert rows(matched_df, "source.id", "target.name", "n_edges") == [
        (1, "one", 1),
        (1, "two", 2),
    ]
