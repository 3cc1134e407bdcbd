import random
import string

import numpy as np
import pyarrow as pa
import pytest

from lendhouse.llm import language
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset


def generate_labelled_rows(num_rows, seed, words=(20, 200)):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [20, 4, 1], k=num_rows)
    return [
        (doc_id, generate_text(rng, rng.randint(*words), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


def fit_model(spark, rows, partitions=3):
    return language.fit_language_model(
        make_documents_df(spark, rows, partitions),
        language.TrainingConfig(max_rows=450),
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(
        spark, generate_labelled_rows(1_500, seed=1) + make_edge_case_rows()
    )


def test_identifies_language_of_held_out_documents_from_text_only(spark, model):
    rows = [
        (doc_id, text, "misleading", lang)
        for doc_id, text, lang in generate_labelled_rows(400, seed=2, words=(3, 60))
    ]
    predictions = language.identify_language(
        make_documents_df(spark, rows), model
    ).collect()
    assert all(
        row.lang_pred == row.source and 0.9 < row.score <= 1 and not row.rejected
        for row in predictions
    )


def test_model_is_independent_of_partitioning(spark, model):
    refitted_model = fit_model(
        spark,
        (generate_labelled_rows(1_500, seed=1) + make_edge_case_rows())[::-1],
        partitions=7,
    )
    assert (
        np.array_equal(refitted_model.embeddings, model.embeddings)
        and refitted_model.sharpness == model.sharpness
    )


def test_training_uses_every_sampled_text_regardless_of_step_count(spark):
    rows = [
        (doc_id, 5 * letter, letter)
        for doc_id, letter in enumerate(string.ascii_lowercase)
    ]
    model = language.fit_language_model(
        make_documents_df(spark, rows), language.TrainingConfig(steps=1, batch_size=4)
    )
    # No two texts share a subword, so any text skipped during training would have all-zero logits.
    logits, _ = model.logits(pa.array([text for _, text, _ in rows]))
    assert logits.any(axis=1).all()


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rng = random.Random(3)
    text = generate_text(rng, 3_000, "aa") + " " + generate_text(rng, 30_000, "bb")
    assert (
        language.identify_language(make_documents_df(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "bb"
    )


def test_scores_are_calibrated_and_ambiguous_predictions_are_rejected(spark):
    def add_ambiguous_labels(rows):
        return [
            (doc_id, text, "twin" if lang == "aa" and doc_id % 2 else lang)
            for doc_id, text, lang in rows
        ]

    ambiguous_model = fit_model(
        spark, add_ambiguous_labels(generate_labelled_rows(1_500, seed=4))
    )
    predictions = language.identify_language(
        make_documents_df(
            spark, add_ambiguous_labels(generate_labelled_rows(600, seed=5))
        ),
        ambiguous_model,
    ).toPandas()
    assert (
        abs(
            predictions.score.mean()
            - (predictions.lang_pred == predictions.lang).mean()
        )
        < 0.08
    )
    assert predictions.rejected[predictions.lang == "twin"].mean() > 0.8
    assert not predictions.rejected[predictions.lang == "bb"].any()


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    predictions = language.identify_language(docs_df, model).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    filtered_df = language.filter_by_language_confidence(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        [(row.doc_id, row.text) for row in predictions if not row.rejected]
    )


def test_handles_empty_and_minimal_datasets(spark, model):
    docs_df = make_documents_df(spark, [(1, "word", "xx"), (2, "42", "yy")])
    for training_df, expected in [
        (docs_df.limit(0), ("und", 0.0, False)),
        (docs_df, ("xx", 1.0, False)),
    ]:
        predictions_df = language.identify_language(
            docs_df, language.fit_language_model(training_df)
        )
        assert to_multiset(
            predictions_df.select("lang_pred", "score", "rejected")
        ) == to_multiset([expected, ("und", 0.0, True)])
    assert language.identify_language(make_documents_df(spark, []), model).isEmpty()
