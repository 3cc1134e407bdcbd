"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Vectors with the same direction are deduplicated into a single point. Spark builds the upper levels of one tree per
label until every cell fits in a task, and traverses that tree against itself, pruning cell pairs by their covering
radii. Each remaining cell pair (a tile) becomes a task, which continues the search locally with `cover_tree`.

The result is exact on any data. Pruning efficiency depends on the data's intrinsic dimension: if vectors are spread
evenly over many dimensions, every pair of cells within a label must be compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    forall,
    greatest,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    rint,
    size,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from lendhouse.llm.columns import let
from lendhouse.llm.components import UnionFind, compute_component_min
from lendhouse.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    cosine_to_distance,
    find_close_pairs,
)
from lendhouse.llm.workers import prepare_session
from lendhouse.operators.tables import skew_aware_join, union_all, with_computed_once
from lendhouse.runtime import materialize

MAX_CHILDREN = 32
CENTRE_CANDIDATES = 512

# Allow for floating-point rounding error so that a pair exactly at the threshold still matches.
_COSINE_TOLERANCE = 1e-14


@dataclass(frozen=True)
class _PartitionTree:
    """Deduplicated `points` (`node`, `vec_id`, `weight`, `digest`) and `tiles`, the points of each cell pair to compare."""

    points: DataFrame
    tiles: DataFrame


def near_duplicates(
    vectors: DataFrame, min_cosine: float = 0.98, cell_points: int = 4_096
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row of `vec_id`, `embedding` and `label`.

    Two rows match if they have the same label and dimension and a cosine similarity of at least `min_cosine`, in
    double precision. `n_links` counts the other rows matched directly, `component_id` is the minimum id in the
    connected component, and `kept` is true if that is the row's own id. A row never matches if its label is null, or
    if its vector is null, zero or contains a null or non-finite value. Duplicate rows match each other. Null ids are
    ignored when choosing the component id.

    `cell_points` limits the number of points on each side of a task and does not affect the result.
    """

    def summarize_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        weights = tile["weight"].to_numpy()
        union_find = UnionFind(len(nodes))
        link_counts = np.zeros(len(nodes), np.int64)
        for left, right, _ in _find_tile_pairs(tile, min_cosine):
            union_find.link(left, right)
            np.add.at(link_counts, left, weights[right])
            np.add.at(link_counts, right, weights[left])
        return pa.table(
            {"node": nodes, "root": nodes[union_find.roots], "links": link_counts}
        ).filter(link_counts > 0)

    members = _directions(vectors)
    tree = _grow(members, min_cosine, cell_points)
    tile_summaries = materialize(
        tree.tiles.groupBy("tile").applyInArrow(
            summarize_tile, "node long, root long, links long"
        )
    )
    point_summaries = (
        tree.points.join(
            compute_component_min(
                tree.points, tile_summaries.select("node", "root"), "vec_id"
            ),
            "node",
        )
        .join(
            tile_summaries.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .select(
            "digest", "lowest", (zeroifnull("links") + col("weight") - 1).alias("links")
        )
    )
    component_id = coalesce("lowest", "vec_id")
    return _join_points(members, point_summaries).select(
        "vec_id",
        zeroifnull("links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def find_similar_pairs(
    vectors: DataFrame, min_cosine: float = 0.98, cell_points: int = 4_096
) -> tuple[DataFrame, DataFrame]:
    """Return the matching pairs (`left_id`, `right_id`, `cosine`) and a `vec_id` to `representative_id` mapping.

    Matching follows `near_duplicates`. Rows with the same label and direction are represented by their minimum
    id, and only representatives are paired.
    """

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        ids = tile["vec_id"].combine_chunks()
        for left, right, cosines in _find_tile_pairs(tile, min_cosine):
            yield pa.record_batch(
                {"one": ids.take(left), "other": ids.take(right), "cosine": cosines}
            )

    members = _directions(vectors)
    tree = _grow(members, min_cosine, cell_points)
    pairs = tree.tiles.groupBy("tile").applyInArrow(
        generate_pairs, "one long, other long, cosine double"
    )
    with_representatives = _join_points(
        members, tree.points.select("digest", col("vec_id").alias("lowest"))
    )
    return (
        pairs.select(
            least("one", "other").alias("left_id"),
            greatest("one", "other").alias("right_id"),
            "cosine",
        ),
        with_representatives.select(
            "vec_id", coalesce("lowest", "vec_id").alias("representative_id")
        ),
    )


def _directions(vectors: DataFrame) -> DataFrame:
    """Return each `vec_id` with its root `cell`, `unit` vector and a 128-bit `digest` of both (null for invalid rows)."""

    def l2_normalize(values: Column) -> Column:
        norm_expr = sqrt(
            aggregate(values, lit(0.0), lambda acc, value: acc + value * value)
        )
        return let(
            norm_expr, lambda norm: transform(values, lambda value: value / norm)
        )

    def to_unit_vector(values: Column) -> Column:
        is_finite = forall(values, lambda value: F.abs(value) < float("inf"))
        max_abs = array_max(transform(values, lambda value: F.abs(value)))
        # Dividing by a power of two is exact, and keeps the squares from overflowing or underflowing.
        scaled = let(
            F.pow(2, floor(log2(max_abs) / 2) * 2),
            lambda scale: transform(values, lambda v: v / scale),
        )
        return when(is_finite & (max_abs > 0), let(scaled, l2_normalize))

    with_root_cells = vectors.select(
        col("vec_id").cast("long"),
        to_json(struct("label", size("embedding").alias("length"))).alias("cell"),
        when(col("label").isNotNull(), col("embedding").cast("array<double>")).alias(
            "values"
        ),
    )
    normalized = with_computed_once(
        with_root_cells, unit=let(col("values"), to_unit_vector)
    ).drop("values")
    digest = let(
        transform("unit", lambda value: rint(value * 2.0**52).cast("long")),
        lambda quantized: struct(
            *[
                xxhash64(lit(half), "cell", quantized).alias(half)
                for half in ("high", "low")
            ]
        ),
    )
    return with_computed_once(normalized, digest=when(col("unit").isNotNull(), digest))


def _join_points(members: DataFrame, points: DataFrame) -> DataFrame:
    return members.select("vec_id", "digest").join(points, "digest", "left")


def _grow(members: DataFrame, min_cosine: float, cell_points: int) -> _PartitionTree:
    """Build the partition tree by splitting oversized cells level by level, keeping cell pairs that may contain a match."""
    prepare_session(members.sparkSession)
    by_direction = members.where(col("digest").isNotNull()).groupBy("digest", "cell")
    deduplicated = by_direction.agg(
        count("*").alias("weight"),
        *[F.min(name).alias(name) for name in ("vec_id", "unit")],
    )
    points = materialize(deduplicated.withColumn("node", monotonically_increasing_id()))

    root_ball = struct(
        "cell", array().cast("array<double>").alias("centre"), lit(2.0).alias("radius")
    )
    pairs = (
        points.select("cell")
        .distinct()
        .select(root_ball.alias("left"), root_ball.alias("right"))
    )
    pending, finalized = points.drop("digest"), []
    while not (
        child_centres := materialize(
            _select_child_centres(pending, cell_points, level=len(finalized))
        )
    ).isEmpty():
        finalized.append(pending.join(child_centres, "cell", "left_anti"))
        assigned = materialize(
            _assign_to_nearest_centre(pending.join(child_centres, "cell"))
        )
        pairs = materialize(
            _descend(
                pairs, assigned, cosine_to_distance(min_cosine) + DISTANCE_TOLERANCE
            )
        )
        pending = assigned.select(*pending.columns)

    cells = array_distinct(array("left.cell", "right.cell"))
    sides = pairs.select(cells.alias("tile"), posexplode(cells).alias("side", "cell"))
    return _PartitionTree(
        points, union_all(*finalized, pending).join(sides, "cell").drop("cell")
    )


def _select_child_centres(points: DataFrame, cell_points: int, level: int) -> DataFrame:
    """Select child `centres` for each oversized `cell` from a bounded sample of its points."""

    def select_farthest_first(sample: pa.Table) -> pa.Table:
        """Add the farthest candidate until the radius has halved, or there are enough children for the points."""
        candidates = _to_matrix(sample.sort_by("lot")["unit"])
        max_centres = min(
            -(-2 * pc.sum(sample["count"]).as_py() // cell_points), MAX_CHILDREN
        )
        centres = [candidates[0]]
        distances = np.linalg.norm(candidates - candidates[0], axis=1)
        half_radius = distances.max() / 2
        while len(centres) < max_centres and distances.max() > half_radius:
            centres.append(candidates[distances.argmax()])
            distances = np.minimum(
                distances, np.linalg.norm(candidates - centres[-1], axis=1)
            )
        return pa.table(
            {"cell": sample["cell"][:1], "centres": [np.array(centres).tolist()]}
        )

    oversized_cells = (
        points.groupBy("cell").count().where(col("count") > cell_points).select("cell")
    )
    bucket = pmod(xxhash64(lit(level), "node"), lit(CENTRE_CANDIDATES)).alias("lot")
    by_bucket = skew_aware_join(points, oversized_cells, "cell").groupBy("cell", bucket)
    sample = by_bucket.agg(
        count("*").alias("count"), min_by("unit", F.hash("node")).alias("unit")
    )
    return sample.groupBy("cell").applyInArrow(
        select_farthest_first, "cell string, centres array<array<double>>"
    )


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _assign_to_nearest_centre(points: DataFrame) -> DataFrame:
    """Assign each point to the child cell with the nearest of its `centres`, recording the `parent` and `distance`."""
    with_distances = with_computed_once(
        points,
        distances=transform(
            "centres", lambda centre: _euclidean_distance(col("unit"), centre)
        ),
    )
    min_distance = array_min("distances")
    child_cell = concat_ws("/", "cell", array_position("distances", min_distance))
    assigned = with_distances.withColumns(
        {"parent": col("cell"), "cell": child_cell, "distance": min_distance}
    )
    return assigned.drop("centres", "distances")


def _descend(pairs: DataFrame, assigned: DataFrame, max_distance: float) -> DataFrame:
    """Replace split cells with their children, and prune pairs whose bounding balls are over `max_distance` apart."""
    ball = struct(
        "cell",
        min_by("unit", "distance").alias("centre"),
        F.max("distance").alias("radius"),
    )
    children = assigned.groupBy("parent", "cell").agg(ball.alias("child")).drop("cell")
    pairs = pairs.withColumn("was_one_cell", col("left.cell") == col("right.cell"))
    for side in ("left", "right"):
        with_children = skew_aware_join(
            pairs.withColumn("parent", col(f"{side}.cell")), children, "parent", "left"
        )
        pairs = with_children.withColumn(side, coalesce("child", side)).drop(
            "parent", "child"
        )
    gap = (
        _euclidean_distance(col("left.centre"), col("right.centre"))
        - col("left.radius")
        - col("right.radius")
    )
    is_mirrored = col("was_one_cell") & (col("left.cell") > col("right.cell"))
    return pairs.where(~is_mirrored & (gap <= float(max_distance))).select(
        "left", "right"
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _find_tile_pairs(
    tile: pa.Table, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each matching row pair once, comparing a tile's two sides or self-joining it if it has only one."""
    points = _to_matrix(tile["unit"])
    sides = tile["side"].to_numpy()
    rows_by_side = [np.flatnonzero(sides == side) for side in np.unique(sides)]
    trees = [CoverTree(points[rows]) for rows in rows_by_side]
    for left, right, cosines in find_close_pairs(
        trees[0], trees[-1], min_cosine - _COSINE_TOLERANCE
    ):
        is_canonical = (left < right) | (len(trees) > 1)
        yield rows_by_side[0][left[is_canonical]], rows_by_side[-1][
            right[is_canonical]
        ], cosines[is_canonical]
