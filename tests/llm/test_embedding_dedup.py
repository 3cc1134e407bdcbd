import numpy as np
import pytest

from lendhouse.llm import cover_tree, embedding_dedup
from lendhouse.llm.cover_tree import CoverTree, find_close_pairs
from tests.llm.corpus import (
    find_connected_components,
    get_group_min_ids,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df


def table(spark, rows):
    return with_conflicting_columns(
        make_df(
            spark, "vec_id long, embedding array<double>, label int", rows
        ).repartition(3)
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_clustered_vectors(count, dimensions, seed):
    """Generate clustered vectors with enough noise that many pairs fall on either side of the similarity threshold."""
    rng = np.random.default_rng(seed)
    centres = normalize_vectors(rng.normal(size=(6, dimensions)))[
        rng.choice(6, count, p=[0.5] + [0.1] * 5)
    ]
    return normalize_vectors(
        centres
        + rng.normal(size=(count, dimensions))
        * rng.uniform(0, 0.3, (count, 1))
        / dimensions**0.5
    )


def find_pairs_brute_force(rows):
    valid_vectors = {
        index: normalize_vectors(np.array(vector) / np.abs(vector).max())
        for index, (_, vector, label) in enumerate(rows)
        if label is not None
        and vector
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    }
    return [
        (i, j)
        for i, left in valid_vectors.items()
        for j, right in valid_vectors.items()
        if i < j
        and rows[i][2] == rows[j][2]
        and len(left) == len(right)
        and left @ right >= 0.98
    ]


def make_edge_case_vectors():
    vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]] * 2
    vectors += [
        [3.0, 4.0],
        [3e300, 4e300],
        [3e-320, 4e-320],
        [-3.0, -4.0],
        [3.0, 4.0, 0.0],
        [1.7e308, 1.7e308],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors, 5_000)]
    rows += [(6_000, [3.0, 4.0], None), (6_001, [3.0, 4.1], 0)] * 2
    return rows + [(None, [3.1, 4.0], 0), (None, None, 0)]


@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_dual_tree_traversal_matches_brute_force(dimensions):
    left, right = np.split(
        np.repeat(
            generate_clustered_vectors(700, dimensions, seed=1),
            [40] + [1] * 699,
            axis=0,
        ),
        [400],
    )
    batches = find_close_pairs(CoverTree(left), CoverTree(right), 0.98)
    pairs = [
        pair
        for left_indices, right_indices, _ in batches
        for pair in zip(left_indices, right_indices)
    ]
    assert pairs and sorted(pairs) == list(zip(*np.nonzero(left @ right.T >= 0.98)))


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(generate_clustered_vectors(900, 3, seed=2))
    for node in np.flatnonzero(~tree.is_leaf):
        children = tree.children(np.array([node]))
        scale = 2 ** np.floor(np.log2(tree.radii[node] - cover_tree.DISTANCE_TOLERANCE))
        distances = np.linalg.norm(
            tree.centres(children)[:, None] - tree.centres(children), axis=2
        )
        assert (
            tree.members(children).tolist() == tree.members(np.array([node])).tolist()
        )
        assert (
            tree.radii[children].max()
            <= scale
            < distances[np.triu_indices(len(children), 1)].min()
        )


def test_prunes_most_pairs_in_low_dimensions(monkeypatch):
    comparison_counts = []

    def count_comparisons(left, left_leaves, right, right_leaves, _):
        comparison_counts.append(
            len(left.members(left_leaves)) * len(right.members(right_leaves))
        )
        return []

    monkeypatch.setattr(cover_tree, "_compare", count_comparisons)
    tree = CoverTree(
        normalize_vectors(np.random.default_rng(3).normal(size=(4_000, 3)))
    )
    list(find_close_pairs(tree, tree, 0.9999))
    assert 0 < sum(comparison_counts) < 0.05 * 4_000**2


@pytest.mark.parametrize("cell_points", [70, 4_096])
def test_degrees_and_components_match_brute_force(spark, cell_points):
    rows = [
        (i, vector.tolist(), i % 4 // 3)
        for i, vector in enumerate(generate_clustered_vectors(320, 8, seed=4))
    ]
    rows += [(1_000 + i, rows[7][1], 0) for i in range(120)] + make_edge_case_vectors()
    edges = find_pairs_brute_force(rows)
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    components = get_group_min_ids(ids, find_connected_components(len(rows), edges))
    assert to_multiset(
        embedding_dedup.near_duplicates(table(spark, rows), cell_points=cell_points)
    ) == to_multiset(
        [
            (vec_id, degree, min_id, vec_id == min_id)
            for vec_id, degree, min_id in zip(ids, degrees, components)
        ]
    )


def test_similar_pairs_use_representatives_and_inclusive_threshold(spark):
    vectors = [[1.0, 0, 0, 0], [49.0, 9, 3, 3], [2.0, 0, 0, 0], [49.0, -9, -3, -3.01]]
    pairs, members = embedding_dedup.find_similar_pairs(
        table(spark, [(i, vector, 1) for i, vector in enumerate(vectors)])
    )
    assert to_multiset(pairs) == {(0, 1, 0.98): 1}
    assert to_multiset(members) == to_multiset([(0, 0), (1, 1), (2, 0), (3, 3)])


def test_empty_input_returns_no_rows(spark):
    assert embedding_dedup.near_duplicates(table(spark, [])).isEmpty()
