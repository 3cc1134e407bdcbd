import random
from itertools import combinations

import pytest

from lendhouse.llm import jaccard
from lendhouse.llm.shingles import SimilarityConfig
from tests.llm.corpus import (
    make_documents_df,
    find_connected_components,
    get_group_min_ids,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import to_multiset, make_df


def get_shingles(text, shingle_size):
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def find_pairs_brute_force(shingle_sets, threshold_percent):
    return [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
    ]


def cluster_brute_force(rows, similarity):
    doc_ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [get_shingles(text, similarity.words) for _, text in rows]
    components = find_connected_components(
        len(rows), find_pairs_brute_force(shingle_sets, similarity.percent)
    )
    return list(
        zip(doc_ids, map(len, shingle_sets), get_group_min_ids(doc_ids, components))
    )


def corpus():
    """Generate (doc_id, text) rows for near-duplicate detection.

    Includes copies above and below the similarity threshold, chains of successive edits,
    one large cluster, and texts built from shared passages.
    """
    rng = random.Random(12)

    def apply_random_edits(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = [
                generate_text(rng, 1)
            ] * rng.randint(len(words) < 2, 1)
        return " ".join(words)

    texts = []
    for num_words in (2, 4, 9, 12, 20, 35, 60, 100, 200, 700) * 2:
        texts.append(original := generate_text(rng, num_words))
        texts += [
            apply_random_edits(original, rng.randint(0, 1 + num_words // 25))
            for _ in range(5)
        ] + [original.upper()]
        for _ in range(5):
            texts.append(apply_random_edits(texts[-1], 1 + num_words // 80))
    cluster_text = generate_text(rng, 90)
    passages = [generate_text(rng, rng.choice([3, 50])) for _ in range(6)]
    texts += [apply_random_edits(cluster_text, rng.randint(0, 3)) for _ in range(150)]
    texts += [" ".join(rng.sample(passages, rng.randint(1, 5))) for _ in range(80)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("similarity", "part_sets"),
    [(SimilarityConfig(3, 90), 8), (SimilarityConfig(5, 80), 512)],
)
def test_near_duplicate_groups_match_brute_force(spark, similarity, part_sets):
    rows = (
        corpus()
        + make_edge_case_rows()
        + [(None, corpus()[0][1]), (-9, make_edge_case_rows()[12][1] + " more")]
    )
    groups_df = jaccard.find_near_duplicate_groups(
        make_documents_df(spark, rows), similarity, part_sets
    )
    assert to_multiset(groups_df) == to_multiset(cluster_brute_force(rows, similarity))


@pytest.mark.parametrize("boundary", [0, 9, 1_000])
def test_finds_all_similar_pairs_for_any_size_boundary(spark, monkeypatch, boundary):
    monkeypatch.setattr(jaccard, "size_boundary", lambda families_df: boundary)
    shingle_sets = [get_shingles(text, 2) for _, text in corpus()]
    pairs_df, members_df = jaccard.find_similar_pairs(
        make_documents_df(spark, corpus()), SimilarityConfig(2, 80), part_sets=16
    )
    assert to_multiset(members_df) == to_multiset(
        [
            (doc_id, shingle_sets.index(shingles))
            for doc_id, shingles in enumerate(shingle_sets)
        ]
    )
    assert to_multiset(pairs_df) == to_multiset(
        [
            (
                i,
                j,
                len(shingle_sets[i] & shingle_sets[j])
                / len(shingle_sets[i] | shingle_sets[j]),
            )
            for i, j in find_pairs_brute_force(shingle_sets, 80)
            if shingle_sets.index(shingle_sets[i]) == i
            and shingle_sets.index(shingle_sets[j]) == j
        ]
    )


def test_size_boundary_separates_short_frequent_prefixes_from_long_prefixes(spark):
    short_prefixes = [(family_id, [1, 2, 3]) for family_id in range(50)]
    long_prefixes = [
        (family_id, list(range(1_000 * family_id, 1_000 * family_id + 200)))
        for family_id in range(50, 55)
    ]
    assert (
        jaccard.size_boundary(
            make_df(
                spark, "family long, prefix array<long>", short_prefixes + long_prefixes
            )
        )
        == 4
    )


def test_deduplication_keeps_one_row_per_group_with_inclusive_threshold(spark):
    def make_numbered_text(prefix, num_words):
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    # The "a" pair shares 8 of 10 shingles (at the threshold); the "b" pair shares 7 of 10.
    rows = [
        (2, make_numbered_text("a", 14)),
        (1, make_numbered_text("a", 12)),
        (3, make_numbered_text("b", 14)),
        (4, make_numbered_text("b", 11)),
    ]
    docs_df = make_documents_df(
        spark, rows + make_edge_case_rows() + [(None, rows[2][1])]
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        list({*rows[1:], *make_edge_case_rows()})
    )


def test_empty_input_returns_no_groups(spark):
    assert jaccard.find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
