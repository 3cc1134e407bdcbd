"""An exact Jaccard self-join on word shingles, using the size-aware heavy-light method (Deng, Tao and Li, "Overlap Set
Similarity Joins with Theoretical Guarantees").

1. Deduplicate documents with identical shingle sets, and filter out sets that provably have no match (`shingles`).
2. Truncate each set to a prefix of its rarest shingles, just long enough that any two matching sets share two prefix
   shingles. This turns the Jaccard threshold into a fixed overlap threshold.
3. Generate candidates. Light sets, which have short prefixes, enumerate their two-element subsets and join on them.
   Heavy sets scan the inverted lists of their shingles and count hits. The size boundary minimizes the total cost.
4. Verify the candidates on their full sets.

The inverted lists reference clusters of similar sets (the `family` column) instead of individual sets, and a set is
verified against one bounded partition of a cluster at a time. A large group of near-duplicates is therefore never
expanded into pairs.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from lendhouse.llm.arrays import factorize
from lendhouse.llm.columns import let, row_key, sanitized_text
from lendhouse.llm.components import UnionFind, compute_component_min
from lendhouse.llm.shingles import (
    SimilarityConfig,
    fingerprint_sets,
    find_candidate_sets,
)
from lendhouse.operators.graphs import find_connected_components
from lendhouse.operators.tables import (
    broadcast_if_small,
    skew_aware_join,
    union_all,
    with_computed_once,
)
from lendhouse.runtime import discard, materialize

PREFIX_OVERLAP = 2
NUM_ANCHORS = 4

# Approximate limits for a cluster partition: the number of sets, and the shingle budget per set.
SETS_PER_PARTITION = 512
SHINGLES_PER_SET = 1_024

_MATMUL_BATCH_COLUMNS = 4_096
_EDGE_SCHEMA = "one long, other long, shared long, total long"


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    part_sets: int = SETS_PER_PARTITION,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component.

    A text that is null or has no words has no shingles and never matches. The component id is null only if every id
    in the component is null. `part_sets` limits the work per task and does not affect the result.
    """
    return _assign_groups(docs, similarity, part_sets).select(
        col("key.doc_id"),
        col("size").alias("n_shingles"),
        col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each group from `find_near_duplicate_groups`, with its columns unchanged.

    Rows with the same id and text are also deduplicated, even if the text is empty.
    """
    by_key = _assign_groups(docs, similarity, SETS_PER_PARTITION).groupBy(
        "key", (col("key") == col("keeper")).alias("stays")
    )
    affected_keys = materialize(
        by_key.count().where(~col("stays") | (col("count") > 1))
    )
    keyed_rows = docs.select(row_key().alias("key"), struct("*").alias("row"))
    deduplicated = keyed_rows.join(
        broadcast_if_small(affected_keys), "key", "left_anti"
    )
    if not (repeated_keys := affected_keys.where("stays")).isEmpty():
        deduplicated = deduplicated.union(
            keyed_rows.join(
                broadcast_if_small(repeated_keys), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    part_sets: int = SETS_PER_PARTITION,
) -> tuple[DataFrame, DataFrame]:
    """Return the matching pairs (`left_id`, `right_id`, `jaccard`) and a `doc_id` to `representative_id` mapping.

    Documents with identical shingle sets are represented by their minimum id, and only representatives are paired.
    """
    members, sets = _build_members_and_sets(docs, similarity)
    clusters = _assign_clusters(
        materialize(_build_prefixes(sets, similarity)).withColumn("root", lit(None)),
        part_sets,
    )
    pairs = _verify_candidates(
        _generate_candidates(clusters), sets, similarity, spanning_only=False
    )
    for endpoint in ("one", "other"):
        pairs = pairs.join(
            sets.select(
                col("node").alias(endpoint), col("key").alias(f"{endpoint}_key")
            ),
            endpoint,
        )
    return (
        pairs.select(
            least("one_key", "other_key")["doc_id"].alias("left_id"),
            greatest("one_key", "other_key")["doc_id"].alias("right_id"),
            (col("shared") / col("total")).alias("jaccard"),
        ),
        members.select(
            col("key.doc_id"), col("representative.doc_id").alias("representative_id")
        ),
    )


def _build_members_and_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key`, `size` and `representative`, and the sets of the representatives that may have a match."""
    texts = docs.select(row_key().alias("key"), sanitized_text().alias("text"))
    fingerprints = materialize(fingerprint_sets(texts, similarity))
    by_set = fingerprints.where(col("size") > 0).groupBy("digest", "check", "size")
    distinct_sets = materialize(by_set.agg(F.min("key").alias("key")))
    members = fingerprints.join(
        distinct_sets.withColumnRenamed("key", "lowest"),
        ["digest", "check", "size"],
        "left",
    )
    return (
        members.select(
            "key", "size", coalesce("lowest", "key").alias("representative")
        ),
        find_candidate_sets(texts, distinct_sets, similarity),
    )


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, part_sets: int
) -> DataFrame:
    """Return each row's `key` and `size`, with the minimum key of its group as `keeper`."""
    members, sets = _build_members_and_sets(docs, similarity)
    prefixes = materialize(_build_prefixes(sets, similarity))
    leader_components = find_connected_components(
        _find_leader_edges(prefixes, sets, similarity, part_sets)
    )
    node_roots = leader_components.union(
        leader_components.select("root", "root").distinct()
    )
    clusters = _assign_clusters(prefixes.join(node_roots, "node", "left"), part_sets)
    edges = (
        _verify_candidates(
            _generate_candidates(clusters), sets, similarity, spanning_only=True
        )
        .select("one", "other")
        .union(leader_components)
    )
    representatives = sets.select("node", col("key").alias("representative"))
    component_keys = materialize(
        representatives.join(compute_component_min(sets, edges, "key"), "node")
    )
    for intermediate in (sets, prefixes, clusters):
        discard(intermediate)
    canonical_key = coalesce("lowest", "representative").alias("keeper")
    return members.join(component_keys, "representative", "left").select(
        "key", "size", canonical_key
    )


def _build_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each `node` that can still match, with its `size`, `prefix`, `anchors` and `oddities` count.

    Shingles unique to a set are omitted from its prefix but still count toward the prefix length. `oddities` counts
    the shingles whose frequency is far below the set's median, and the remaining shingles form the set's core. The
    anchors are the smallest hashes in the core, which near-duplicates almost always share. They only affect which
    sets are verified together.
    """
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    shared_shingles = postings.groupBy("shingle").count().where(col("count") > 1)
    by_set = skew_aware_join(postings, shared_shingles, "shingle").groupBy(
        "node", "size"
    )
    ranked = by_set.agg(
        sort_array(collect_list(struct("count", "shingle"))).alias("ranked")
    )

    prefix_length = (
        similarity.slack(col("size")) + PREFIX_OVERLAP - (col("size") - size("ranked"))
    ).cast("int")
    median_expr = col("ranked")[expr("int(size(ranked) div 2)")]["count"]
    core = let(
        median_expr,
        lambda median: F.filter("ranked", lambda entry: 2 * entry["count"] > median),
    )
    with_core = with_computed_once(
        ranked.where(least(prefix_length, size("ranked")) >= PREFIX_OVERLAP),
        core=core["shingle"],
    )
    return with_core.select(
        "node",
        "size",
        F.slice("ranked.shingle", 1, prefix_length).alias("prefix"),
        F.slice(sort_array("core"), 1, NUM_ANCHORS).alias("anchors"),
        (col("size") - size("core")).alias("oddities"),
    )


def _find_leader_edges(
    prefixes: DataFrame, sets: DataFrame, similarity: SimilarityConfig, part_sets: int
) -> DataFrame:
    """Return verified edges between the sets sharing a high-frequency anchor and that anchor's leader.

    The leader is the set with the fewest rare shingles. This connects a large group of near-duplicates in linear time,
    so its members need no pairwise comparison.
    """
    anchor_postings = prefixes.select(
        "node", "oddities", explode("anchors").alias("anchor")
    )
    leaders = anchor_postings.groupBy("anchor").agg(
        count("*").alias("count"),
        F.min(struct("oddities", "node"))["node"].alias("leader"),
    )
    with_leaders = skew_aware_join(
        anchor_postings, leaders.where(col("count") > part_sets), "anchor"
    )
    pairs = materialize(with_leaders.select("node", "leader").distinct())
    leader_sets = sets.select(
        col("node").alias("leader"), col("shingles").alias("leading")
    )
    leader_sets = leader_sets.join(broadcast_if_small(pairs), "leader", "left_semi")
    set_pairs = skew_aware_join(
        sets.join(broadcast_if_small(pairs), "node"), leader_sets, "leader"
    )
    intersection_size = size(array_intersect("shingles", "leading")).cast("long")
    with_overlap = with_computed_once(
        set_pairs, shared=intersection_size, sizes=col("size") + size("leading")
    )
    return with_overlap.where(similarity.holds(col("shared"), col("sizes"))).select(
        "node", "leader"
    )


def _assign_clusters(prefixes: DataFrame, part_sets: int) -> DataFrame:
    """Assign each `node` and its `prefix` to a cluster by its `root`, falling back to its first anchor.

    The `family` struct holds the cluster's `id`, its partition count (`parts`) and whether it is already `connected`.
    """
    root = col("root")
    with_cluster_ids = prefixes.withColumns(
        {"id": coalesce(root, col("anchors")[0]), "connected": root.isNotNull()}
    )
    load = greatest(count("*"), F.sum("size") / SHINGLES_PER_SET)
    partition_counts = with_cluster_ids.groupBy("id", "connected").agg(
        ceil(load / part_sets).cast("int").alias("parts")
    )
    cluster = struct("id", "connected", "parts").alias("family")
    return materialize(
        skew_aware_join(with_cluster_ids, partition_counts, ["id", "connected"]).select(
            "node", "size", "prefix", cluster
        )
    )


def _generate_candidates(clusters: DataFrame) -> DataFrame:
    """Pair each `node` and its `family` with every `other` cluster that may contain a match, in both directions."""

    def build_postings(sets: DataFrame, signatures: Column) -> DataFrame:
        return sets.select(
            "node", "size", "family", explode(signatures).alias("signature")
        )

    def hash_shingle_pairs(shingle: Column, index: Column) -> Column:
        return transform(
            F.slice("prefix", 1, index), lambda earlier: xxhash64(earlier, shingle)
        )

    is_light = size("prefix") < size_boundary(clusters)
    light = clusters.where(is_light)
    heavy = clusters.where(~is_light)
    subset_postings = build_postings(
        light, flatten(transform("prefix", hash_shingle_pairs))
    )
    light_postings, heavy_postings, all_postings = (
        build_postings(sets, col("prefix")) for sets in (light, heavy, clusters)
    )
    hits = union_all(
        _probe_signature_index(subset_postings, subset_postings).withColumn(
            "overlap", lit(PREFIX_OVERLAP)
        ),
        _probe_signature_index(heavy_postings, all_postings).withColumn(
            "overlap", lit(1)
        ),
        _probe_signature_index(light_postings, heavy_postings).withColumn(
            "overlap", lit(1)
        ),
    )
    overlaps = hits.groupBy("node", "family", "other").agg(
        F.sum("overlap").alias("overlap")
    )
    return overlaps.where(col("overlap") >= PREFIX_OVERLAP).drop("overlap")


def size_boundary(clusters: DataFrame) -> int:
    """Return the minimum prefix length at which a set is treated as heavy.

    A light set's cost is its number of subsets, and a heavy set's is the number of inverted list entries it scans.
    Both are summed over geometrically growing length buckets, so at most a few dozen rows are collected to the driver.
    """
    length = size("prefix").alias("length")
    postings = clusters.select("family", length, explode("prefix").alias("shingle"))
    list_sizes = (
        postings.select("shingle", "family").distinct().groupBy("shingle").count()
    )
    by_length_bucket = skew_aware_join(postings, list_sizes, "shingle").groupBy(
        floor(log(1.2, "length"))
    )
    costs = by_length_bucket.agg(
        F.max("length"), F.sum((col("length") - 1) / 2), F.sum("count")
    )
    boundary, saving, best_saving = 0, 0.0, 0.0
    for _, max_length, subset_cost, scan_cost in sorted(costs.collect()):
        saving += scan_cost - subset_cost
        if saving > best_saving:
            boundary, best_saving = max_length + 1, saving
    return boundary


def _probe_signature_index(
    probe_postings: DataFrame, indexed_postings: DataFrame
) -> DataFrame:
    """Join each probe to every `other` cluster with its `signature`, skipping its own cluster if already connected."""
    inverted_index = indexed_postings.select(
        "signature", col("family").alias("other")
    ).distinct()
    is_already_connected = col("family.connected") & (col("family") == col("other"))
    return (
        skew_aware_join(probe_postings, inverted_index, "signature")
        .where(~is_already_connected)
        .select("node", "family", "other")
    )


def _verify_candidates(
    candidates: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    spanning_only: bool,
) -> DataFrame:
    """Return the verified edges among the candidates or, with `spanning_only`, enough edges to preserve connectivity.

    A tile is a pair of cluster partitions. Each set is replicated to the tiles that pair its own partition with each
    partition of its candidate clusters.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        left, right, intersection_sizes, union_sizes = _find_tile_edges(
            tile, similarity
        )
        if spanning_only and len(left) >= len(nodes):
            union_find = UnionFind(len(nodes))
            union_find.link(left, right)
            left = np.arange(len(nodes))
            right = union_find.roots
            intersection_sizes = union_sizes = pa.nulls(len(nodes), pa.int64())
        return pa.table(
            {
                "one": nodes[left],
                "other": nodes[right],
                "shared": intersection_sizes,
                "total": union_sizes,
            }
        )

    partition_index = pmod(xxhash64("node"), col("family.parts")).cast("int")
    source_partition = struct(col("family"), partition_index.alias("number"))
    target_partition = struct(col("other").alias("family"), col("number"))
    tile_assignments = candidates.withColumn(
        "number", explode(sequence(lit(0), col("other.parts") - 1))
    ).select(
        "node",
        least(source_partition, target_partition).alias("left"),
        greatest(source_partition, target_partition).alias("right"),
        (source_partition <= target_partition).alias("is_left"),
        (source_partition >= target_partition).alias("is_right"),
    )
    tiles = tile_assignments.join(sets.select("node", "shingles"), "node")
    return tiles.groupBy("left", "right").applyInArrow(verify_tile, _EDGE_SCHEMA)


def _find_tile_edges(
    tile: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, ...]:
    """Match a tile's sides by multiplying incidence matrices. Return the row pairs with intersection and union sizes."""
    is_left = tile["is_left"].to_numpy()
    is_right = tile["is_right"].to_numpy()
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(is_right)
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    codes, _ = factorize(pc.list_flatten(tile["shingles"]).to_numpy())
    is_shared = np.bincount(codes) > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared[codes]]
    batch_ids, columns = np.divmod(
        (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]], _MATMUL_BATCH_COLUMNS
    )

    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        in_batch = batch_ids == batch_id
        incidence = np.zeros((len(sizes), columns[in_batch].max() + 1), np.float32)
        incidence[rows[in_batch], columns[in_batch]] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)

    size_sums = sizes[left, None] + sizes[right]
    is_canonical = (left[:, None] < right) | ~is_right[left, None]
    left_idx, right_idx = np.nonzero(
        similarity.holds(intersection_sizes, size_sums) & is_canonical
    )
    return (
        left[left_idx],
        right[right_idx],
        intersection_sizes[left_idx, right_idx],
        (size_sums - intersection_sizes)[left_idx, right_idx],
    )
