"""Iterative graph algorithms. Each pass is written to a scratch table, so a lost executor costs at most one pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from lendhouse.operators.tables import skew_aware_join
from lendhouse.runtime import cached, discard, materialize, shuffles_released
from lendhouse.session import rows_per_task, estimate_task_count

ITERATIONS_PER_PASS = 5

# A score whose relative change is below this threshold has converged, regardless of its magnitude.
_EPSILON = 1e-7


def find_connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each connected `node` to its `root`, the minimum node in its component. Roots have no row of their own.

    `node_pairs` is a two-column edge list. Edges are rewired until every component is a star. The number of passes is
    roughly logarithmic in the longest path (Kiveris et al., "Connected Components in MapReduce and Beyond").
    """
    src_col, dst_col = node_pairs.columns
    oriented = node_pairs.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = materialize(oriented.where(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_compress_paths(_merge_roots(edges)))
        discard(previous_edges)
    return edges


def _min_root_per_node(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("node").alias(node_alias)).agg(
        F.min("root").alias("lowest")
    )


def _merge_roots(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum root, and link its other roots to that root."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    with_min_root = skew_aware_join(edges, _min_root_per_node(edges, "node"), "node")
    return with_min_root.select(
        new_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Link each node to the minimum root of its current root."""
    with_min_root = skew_aware_join(
        edges, _min_root_per_node(edges, "root"), "root", "left"
    )
    return with_min_root.select(
        "node", coalesce("lowest", "root").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("degree")
    )
    return degrees.where((col("has_root") == 1) & (col("degree") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank `score` of each `node`, normalized so the scores sum to 1.

    `edges` has `source`, `target` and the transition probability `share`, and must not contain self-loops. Dangling
    nodes teleport uniformly. Every score is within the relative `tolerance` of its limit.
    """
    by_source = edges.groupBy(col("source").alias("node"))
    outgoing = by_source.agg(
        F.sum("share").alias("passed_on"), count("*").alias("degree")
    )
    initial_scores = materialize(
        skew_aware_join(nodes.select("node"), outgoing, "node", "left").withColumn(
            "score", lit(1.0)
        )
    )
    # Zero-weight self-loops keep every node in each iteration's output and carry its previous score forward.
    self_loops = initial_scores.select(
        col("node").alias("source"),
        col("node").alias("target"),
        lit(0.0).alias("share"),
        "passed_on",
    )
    transitions = materialize(edges.unionByName(self_loops, allowMissingColumns=True))
    salt_count = _source_salt_count(initial_scores)

    # Edges far outnumber nodes, so partition the edges once and shuffle the scores to them in each iteration.
    salted_edges = transitions.withColumn("part", pmod(xxhash64("target"), salt_count))
    # Use at least two partitions, because a join would reshuffle a single one.
    num_partitions = max(
        estimate_task_count(transitions.sparkSession, transitions.count()), 2
    )
    with cached(
        salted_edges.repartition(num_partitions, "source", "part")
    ) as partitioned_edges:
        # Populate the cache first; the planner does not know its partitioning until then.
        partitioned_edges.count()
        scores = _iterate_until_converged(
            partitioned_edges, salt_count, initial_scores, damping, tolerance
        )
    discard(transitions)
    return scores


def _source_salt_count(degrees: DataFrame) -> Column:
    """Return the number of salt buckets per `source`. Only hubs whose edges exceed one task's rows get several."""
    max_rows = rows_per_task(degrees.sparkSession)
    hubs = (
        degrees.where(col("degree") > max_rows)
        .select("node", ceil(col("degree") / max_rows))
        .collect()
    )
    salt_count = (
        create_map(*[lit(value) for hub in hubs for value in hub])[col("source")]
        if hubs
        else lit(None)
    )
    return coalesce(salt_count, lit(1)).cast("long")


def _iterate_until_converged(
    edges: DataFrame, parts: Column, scores: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    # Any constant teleport term converges to a multiple of the true scores. Choosing the one that preserves their
    # total converges faster. Each score's relative error is bounded by the maximum delta divided by the teleport term.
    # Normalizing may double that error, and the last third of the tolerance covers negligible changes.
    teleport = 1 - damping
    while True:
        previous_scores = scores
        for _ in range(ITERATIONS_PER_PASS):
            scores = _run_page_rank_iteration(edges, parts, scores, damping, teleport)
        with shuffles_released(edges.sparkSession):
            scores = materialize(scores)
        discard(previous_scores)
        total, max_delta, next_teleport = scores.agg(
            F.sum("score"),
            F.max(F.abs(col("score") - col("former_score")) - _EPSILON * col("score")),
            avg(col("score") * (1 - damping * coalesce("passed_on", lit(0.0)))),
        ).first()
        if total is None or max_delta / teleport <= tolerance / 3:
            return scores.select("node", (col("score") / lit(total)).alias("score"))
        teleport = next_teleport


def _run_page_rank_iteration(
    edges: DataFrame, parts: Column, scores: DataFrame, damping: float, teleport: float
) -> DataFrame:
    source_scores = scores.select(col("node").alias("source"), "score")
    salted_scores = source_scores.withColumn(
        "part", explode(sequence(lit(0), parts - 1))
    )
    contributions = edges.join(salted_scores.hint("shuffle_hash"), ["source", "part"])
    return contributions.groupBy(col("target").alias("node")).agg(
        (teleport + damping * F.sum(col("score") * col("share"))).alias("score"),
        F.max(when(col("source") == col("target"), col("score"))).alias("former_score"),
        F.max("passed_on").alias("passed_on"),
    )
