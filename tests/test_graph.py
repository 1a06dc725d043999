import random
from itertools import pairwise

from lotwise.operators.graph import connected_components, find_roots
from tests.support import assert_same_rows, make_df


def test_find_roots_handles_any_depth_and_detects_cycles(spark):
    rng = random.Random(8)
    parents = {node + 1: node for node in range(700)}
    parents |= dict.fromkeys(range(1000, 1300), 350)
    parents |= {node: rng.randrange(2000, 2105) for node in range(2000, 2100)}
    parents |= {3000: 3001, 3001: 3000, 3002: 3002} | {
        node + 1: node for node in range(3002, 3100)
    }

    def traverse_to_root(start: int) -> tuple:
        node = start
        for depth in range(len(parents) + 1):
            if node not in parents:
                return start, node, depth
            node = parents[node]
        return start, None, None

    assert_same_rows(
        find_roots(make_df(spark, "node bigint, parent bigint", parents.items())),
        map(traverse_to_root, parents),
    )


def test_connected_components_match_min_label_propagation(spark):
    rng = random.Random(9)
    edges = list(pairwise(rng.sample(range(300), 300)))
    edges += [(1999, node) for node in range(1000, 1200)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]
    edges += [*edges[:20], (5000, 5000)]

    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unconverged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])

    expected = [(node, label) for node, label in labels.items() if node != label]
    assert_same_rows(
        connected_components(make_df(spark, "node bigint, other bigint", edges)),
        expected,
    )
