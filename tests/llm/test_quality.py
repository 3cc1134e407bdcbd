import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendhouse.llm import quality
from lendhouse.llm.boosting import fit_trees
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    split_words,
)
from tests.support import to_multiset, make_df

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counted_by_hand(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_labelled_rows(num_rows, seed):
    """Generate (doc_id, text) rows, corrupting every third text in a way the heuristic rules do not detect."""
    rng = random.Random(seed)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text.replace(" ", "!! "),
    ]
    texts = [generate_text(rng, rng.randint(60, 300)) for _ in range(num_rows)]
    return [
        (doc_id, text if doc_id % 3 else rng.choice(corruptions)(text))
        for doc_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (10**6, 0),
    ]
    docs_df = make_documents_df(
        spark, generate_labelled_rows(300, seed=1) + make_edge_case_rows()
    )
    return quality.fit_quality_model(
        docs_df,
        make_df(spark, "doc_id long, quality int", labels),
        max_training_rows=200,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("ab #\n\r\x0bé ", max_size=40) | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        min_size=1,
        max_size=6,
    )
)
def test_text_statistics_match_reference(texts):
    stats = quality.compute_text_statistics(pa.array(["sliced off", *texts])[1:])
    assert list(zip(*[stats[name] for name in COUNT_COLUMNS])) == list(
        map(counted_by_hand, texts)
    )


def test_classifies_held_out_documents_correctly(spark, model):
    assessed_df = quality.assess_quality(
        make_documents_df(spark, generate_labelled_rows(150, seed=2)), model
    )
    assert get_executed_plan(assessed_df).count("ArrowEvalPython") == 1
    assert all(
        row.kept == (row.doc_id % 3 > 0) and not row.base_failed
        for row in assessed_df.collect()
    )


def test_heuristic_rules_at_boundary_values(spark, model):
    def make_text(num_words, num_repeated):
        return " ".join(
            ["x"] * num_repeated + [f"w{i}" for i in range(num_words - num_repeated)]
        )

    rows = list(
        enumerate(
            [make_text(49, 0), make_text(50, 0), make_text(100, 50), make_text(100, 51)]
        )
    )
    assessments = (
        quality.assess_quality(make_documents_df(spark, rows), model, min_score=0)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        [row.base_failed for row in assessments]
        == [not row.kept for row in assessments]
        == [True, False, False, True]
    )


def test_statistics_and_filtering_on_edge_case_rows(spark, model):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    assessed_df = quality.assess_quality(docs_df, model)
    assert to_multiset(assessed_df.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        [(doc_id, *counted_by_hand(text)) for doc_id, text in make_edge_case_rows()]
    )
    filtered_df = quality.filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        [row for row in make_edge_case_rows() if len(split_words(row[1])) >= 50]
    )


def test_only_heuristic_rules_apply_without_labels(spark):
    empty_df = make_documents_df(spark, [])
    untrained_model = quality.fit_quality_model(
        empty_df, make_df(spark, "doc_id long, quality int", [])
    )
    assert quality.assess_quality(empty_df, untrained_model).isEmpty()
    assert (
        quality.filter_by_quality(
            make_documents_df(
                spark, generate_labelled_rows(6, seed=3) + [(9, "short")]
            ),
            untrained_model,
        ).count()
        == 6
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3_000, 3))
    labels = (
        np.sin(9 * features[:, 0])
        + np.sin(9 * features[:, 1])
        + 2 * (features @ [1, -1, 1])
        > 1
    )
    constrained, unconstrained = (
        fit_trees(features, labels, np.array(constraints))
        for constraints in ([1, -1, 0], [0, 0, 0])
    )
    assert np.mean((unconstrained.probability(features) > 0.5) == labels) > 0.95

    def get_min_signed_delta(trees, feature_index, direction):
        perturbed = (
            features + 0.1 * rng.random((len(features), 1)) * np.eye(3)[feature_index]
        )
        return (
            direction * (trees.probability(perturbed) - trees.probability(features))
        ).min()

    for feature_index, direction in [(0, 1), (1, -1)]:
        assert (
            get_min_signed_delta(constrained, feature_index, direction)
            >= -1e-12
            > get_min_signed_delta(unconstrained, feature_index, direction)
        )
