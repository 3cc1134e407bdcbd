import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from lendhouse.llm import suffix_tree
from lendhouse.llm.suffix_tree import SuffixTreeConfig, fit_suffix_tree, score_documents
from tests.llm.corpus import make_documents_df, make_edge_case_rows, split_words
from tests.support import to_multiset, count_rows_shuffled_and_written

EOS_TOKEN = "\n"
GROWTH = SuffixTreeConfig(max_depth=3, min_share=0.002, min_divergence=8)


def get_token_contexts(text, depth):
    """Return a (context, token) pair for each token, with the context ordered most recent first.

    The initial context is an EOS token, padded with None.
    """
    tokens = [None] * (depth - 1) + [
        EOS_TOKEN,
        *split_words(text, lower=True),
        EOS_TOKEN,
    ]
    return [
        (tuple(reversed(tokens[i - depth : i])), tokens[i])
        for i in range(depth, len(tokens))
    ]


class ReferenceSuffixTree:
    """Dictionary-based reference implementation of the suffix tree model."""

    def __init__(self, texts, config):
        self.growth = config
        self.after = defaultdict(Counter)
        for context, token in (
            pair
            for text in texts
            for pair in get_token_contexts(text, config.max_depth)
        ):
            for depth in range(config.max_depth + 1):
                self.after[context[:depth]][token] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.after.items()}
        )
        frequent_contexts = [
            context
            for context, total in self.totals.items()
            if context and total >= config.min_count
        ]
        self.states = {
            context
            for context in frequent_contexts
            if self.divergence(context) >= config.min_divergence
        }

    def chance(self, context, token, held_out_count=0):
        count = self.after[context][token] - held_out_count
        total = self.totals[context] - held_out_count
        if not context:
            return (count + 0.5) / (total + 0.5 * (len(self.after[()]) + 1))
        backoff_mass = self.growth.discount * (
            len(self.after[context]) - (held_out_count and count == 0)
        )
        return (
            max(count - self.growth.discount, 0)
            + backoff_mass * self.chance(context[:-1], token, held_out_count)
        ) / total

    def divergence(self, context):
        return sum(
            count
            * math.log2(
                self.chance(context, token, 1) / self.chance(context[:-1], token, 1)
            )
            for token, count in self.after[context].items()
        )

    def state(self, context):
        return (
            context
            if not context or context in self.states
            else self.state(context[:-1])
        )

    def result(self, text):
        token_contexts = get_token_contexts(text, self.growth.max_depth)
        return (
            len(token_contexts),
            sum(token in self.after[()] for _, token in token_contexts),
            sum(math.log10(self.chance((), token)) for _, token in token_contexts),
            sum(
                math.log10(self.chance(self.state(context), token))
                for context, token in token_contexts
            ),
        )


def generate_markov_text(rng):
    """Generate random text in which the word after "to the" depends on the word before that phrase."""
    phrases = [
        "walk to the park",
        "sail to the coast",
        "Fly to the moon",
        "the end",
        *(f"w{i}" for i in range(30)),
    ]
    return " ".join(
        rng.choices(phrases, k=rng.randint(5, 60)) + [f"rare{rng.randrange(400)}"]
    )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(6)
    return [
        (doc_id, generate_markov_text(rng)) for doc_id in range(400)
    ] + make_edge_case_rows(long_words=3_000)


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_suffix_tree(make_documents_df(spark, training), GROWTH)


def test_scores_match_reference_implementation(spark, training, model):
    rng = random.Random(7)
    reference = ReferenceSuffixTree([text for _, text in training], GROWTH)
    assert (
        model.states.count() == len(reference.states)
        and model.train_tokens == reference.totals[()]
    )
    rows = [
        (doc_id, generate_markov_text(rng)) for doc_id in range(50)
    ] + make_edge_case_rows()
    actual_rows = sorted(
        map(
            tuple,
            score_documents(
                make_documents_df(spark, rows, partitions=5), model
            ).collect(),
        ),
        key=in_order,
    )
    expected_rows = sorted(
        [(doc_id, *reference.result(text)) for doc_id, text in rows], key=in_order
    )
    for actual, expected in zip(actual_rows, expected_rows, strict=True):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(expected[3:])


def in_order(row):
    return str(row[0]), round(row[3], 3)


@pytest.mark.parametrize("min_share", [1e-9, 0.05, 1.0])
def test_broadcast_threshold_does_not_affect_scores(spark, training, model, min_share):
    docs_df = make_documents_df(spark, training)
    refitted_model = fit_suffix_tree(docs_df, replace(GROWTH, min_share=min_share))
    assert sorted(
        score_documents(docs_df, refitted_model).collect(), key=repr
    ) == sorted(score_documents(docs_df, model).collect(), key=repr)


def test_saturated_state_filter_does_not_affect_scores(spark, training, model):
    docs_df = make_documents_df(spark, training)
    saturated_model = replace(
        model, shortcuts=replace(model.shortcuts, state_filter=np.array([-1]))
    )
    assert to_multiset(score_documents(docs_df, saturated_model)) == to_multiset(
        score_documents(docs_df, model)
    )


def test_batch_and_branch_sizes_do_not_affect_scores(
    spark, training, model, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "_TOKENS_OF_ONE_WAVE", model.train_tokens // 3)
    monkeypatch.setattr(suffix_tree, "_TOKENS_PER_BRANCH", model.train_tokens // 20)
    batched_model = fit_suffix_tree(make_documents_df(spark, training), GROWTH)
    rng = random.Random(9)
    docs_df = make_documents_df(
        spark,
        [(doc_id, generate_markov_text(rng)) for doc_id in range(100)]
        + make_edge_case_rows(),
    )
    assert len(batched_model.waves) == 2 and to_multiset(
        batched_model.states
    ) == to_multiset(model.states)
    assert Counter(score_documents(docs_df, batched_model).collect()) == Counter(
        score_documents(docs_df, model).collect()
    )


def test_counting_and_scoring_rare_contexts_avoids_per_token_shuffle(spark):
    rng = random.Random(10)
    vocabulary = [f"w{i}" for i in range(12)]
    docs_df = make_documents_df(
        spark,
        [(doc_id, " ".join(rng.choices(vocabulary, k=1_000))) for doc_id in range(50)],
    )
    rows_shuffled, _ = count_rows_shuffled_and_written(
        spark,
        lambda: score_documents(
            docs_df, fit_suffix_tree(docs_df, replace(GROWTH, min_share=1.0))
        ).collect(),
    )
    assert rows_shuffled < 5_000


def test_aggregating_shared_contexts_avoids_shuffling_a_row_per_word_per_branch(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(10_000)]
    docs_df = make_documents_df(
        spark,
        [(doc_id, " ".join(rng.choices(vocabulary, k=1_000))) for doc_id in range(50)],
    )
    assert docs_df.count() == 50
    rows_shuffled, rows_written = count_rows_shuffled_and_written(
        spark, lambda: fit_suffix_tree(docs_df, replace(GROWTH, min_share=1.0))
    )
    assert rows_shuffled < 1_000 and rows_written < 1_000


@pytest.mark.parametrize("max_depth", [1, 5])
def test_handles_block_vocabulary_exceeding_16_bits_at_any_depth(
    spark, training, max_depth
):
    texts = [text for _, text in training] + [" ".join(f"v{i}" for i in range(70_000))]
    config = replace(GROWTH, max_depth=max_depth)
    docs_df = make_documents_df(spark, list(enumerate(texts)), partitions=1)
    reference = ReferenceSuffixTree(texts, config)
    scores_df = score_documents(docs_df, fit_suffix_tree(docs_df, config))
    for actual, text in zip(scores_df.orderBy("doc_id").collect(), texts, strict=True):
        assert actual[1:] == pytest.approx(reference.result(text))


def test_uninformative_contexts_are_pruned_and_probabilities_sum_to_one(training):
    reference = ReferenceSuffixTree([text for _, text in training], GROWTH)
    assert ("the", "to", "sail") in reference.states and ("sail",) in reference.states
    assert not any(
        context[:1] == ("w1",) and len(context) > 1 for context in reference.states
    )
    for state in [(), ("sail",), ("the", "to", "sail")]:
        assert sum(
            reference.chance(state, token) for token in [*reference.after[()], "unseen"]
        ) == pytest.approx(1)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    rng = random.Random(8)
    words = " ".join(generate_markov_text(rng) for _ in range(10)).split()
    rows = [(1, " ".join(words)), (2, " ".join(rng.sample(words, len(words))))]
    original, shuffled = (
        score_documents(make_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert original.score > original.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < shuffled.base_score


def test_zero_depth_tree_returns_unigram_scores(spark, training, model):
    docs_df = make_documents_df(spark, training)
    unigram_scores_df = score_documents(
        docs_df, fit_suffix_tree(docs_df, replace(GROWTH, max_depth=0))
    )
    assert to_multiset(unigram_scores_df) == to_multiset(
        score_documents(docs_df, model).withColumn("score", col("base_score"))
    )


def test_handles_empty_scoring_and_training_input(spark, model):
    assert score_documents(make_documents_df(spark, []), model).isEmpty()
    untrained_model = fit_suffix_tree(make_documents_df(spark, []))
    assert to_multiset(
        score_documents(make_documents_df(spark, [(1, "a b")]), untrained_model)
    ) == {(1, 3, 0, 0.0, 0.0): 1}
