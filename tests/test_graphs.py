import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from lendhouse.operators.graphs import find_connected_components, page_rank
from lendhouse.session import ROWS_PER_TASK_SETTING
from tests.support import (
    to_multiset,
    make_df,
    count_rows_shuffled_and_written,
    settings,
)


def solve_exact_pagerank(nodes, edges):
    """Compute exact PageRank scores by solving the linear system."""
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        adjacency[nodes.index(target), nodes.index(source)] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0), teleport
    )
    return dict(zip(nodes, scores))


def test_connected_components_with_long_chain_hub_and_self_loop(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *[(999, spoke) for spoke in range(200, 260)],
        (500, 500),
        (999, 200),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in [*range(201, 260), 999]
    ]
    assert to_multiset(
        find_connected_components(make_df(spark, "a bigint, b bigint", edges))
    ) == to_multiset(expected)


def test_page_rank_with_cycle_dangling_node_and_isolated_node(spark):
    nodes = [1, 2, 3, 4, 5]
    edges = [(1, 2), (2, 1), (3, 1), (3, 4)]
    edges_df = make_df(
        spark,
        "source int, target int, share double",
        [(1, 2, 1.0), (2, 1, 1.0), (3, 1, 0.5), (3, 4, 0.5)],
    )
    scores = page_rank(
        make_df(spark, "node int", [(node,) for node in nodes]), edges_df
    )
    assert dict(scores.collect()) == pytest.approx(
        solve_exact_pagerank(nodes, edges), rel=0.001
    )


def test_page_rank_does_not_reshuffle_edges_each_iteration(spark):
    nodes = list(range(60))
    edges = [
        (source, target)
        for source in nodes
        for target in nodes
        if target < source or target == source + 1
    ]
    out_degrees = Counter(source for source, _ in edges)
    edges_df = make_df(
        spark,
        "source int, target int, share double",
        [(*edge, 1 / out_degrees[edge[0]]) for edge in edges],
    )
    # Split each edge into parallel edges so edge rows outnumber the score rows shuffled across all iterations.
    parallel_edges_df = edges_df.crossJoin(spark.range(50)).select(
        "source", "target", (edges_df.share / 50).alias("share")
    )
    scores = {}
    edge_count = parallel_edges_df.count()
    nodes_df = make_df(spark, "node int", [(node,) for node in nodes])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows_shuffled, _ = count_rows_shuffled_and_written(
            spark,
            lambda: scores.update(page_rank(nodes_df, parallel_edges_df).collect()),
        )
    assert scores == pytest.approx(solve_exact_pagerank(nodes, edges), rel=0.001)
    assert rows_shuffled < 1.5 * edge_count


def test_page_rank_with_hub_edges_split_across_tasks(spark):
    nodes = list(range(6))
    edges = [(0, spoke) for spoke in range(1, 6)]
    edges_df = make_df(
        spark, "source int, target int, share double", [(*edge, 0.2) for edge in edges]
    )
    with settings(spark, {ROWS_PER_TASK_SETTING: "3"}):
        scores = page_rank(
            make_df(spark, "node int", [(node,) for node in nodes]), edges_df
        )
    assert dict(scores.collect()) == pytest.approx(
        solve_exact_pagerank(nodes, edges), rel=0.001
    )
