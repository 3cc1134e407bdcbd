"""Validate sketches against exact counts and models against held-out rows."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from lendhouse.models import durations, recommendations, scores, segments
from lendhouse.plans import definitions, reports, streams
from tests.support import to_multiset, connect_duckdb, make_df


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["exported", "odd"])
def any_folder(request, folder, odd_dir):
    return {"exported": folder, "odd": odd_dir}[request.param]


def table(folder, name):
    relation = connect_duckdb(folder).sql(
        definitions.build_sql(name)
        if name in definitions.list_definitions()
        else f"FROM {name}"
    )
    return pd.DataFrame(relation.fetchall(), columns=list(relation.columns))


def root_mean_square(errors):
    return np.sqrt(np.mean(errors**2))


def test_approx_reader_counts_are_within_five_percent(spark, any_folder):
    exact_counts = connect_duckdb(any_folder).sql(f"""
        SELECT month_start, genre, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, date_trunc('month', event_ts)::DATE AS month_start FROM ({definitions.build_sql("book_loans")}))
        WHERE genre IS NOT NULL
        GROUP BY CUBE (month_start, genre)
        """)
    estimates = {
        tuple(row[:3]): row[3]
        for row in reports.approx_active_readers(spark, any_folder).collect()
    }
    assert estimates == pytest.approx(
        {tuple(row[:3]): row[3] for row in exact_counts.fetchall()}, rel=0.05, abs=2
    )


def test_duration_percentile_rank_error_is_within_half_a_percent(spark, any_folder):
    loans = (
        table(any_folder, "loan_ledger")
        .merge(table(any_folder, "dim_book"))
        .query("returned_at >= loaned_at")
    )
    loans["hours"] = (loans.returned_at - loans.loaned_at) // pd.Timedelta(hours=1)
    groups = loans.fillna({"genre": ""}).groupby(["genre", "interlibrary"]).hours
    estimates = reports.approx_duration_percentiles(spark, any_folder).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        hours = groups.get_group((row.genre or "", row.interlibrary))
        assert row.loan_count == len(hours)
        for quantile, estimate in [
            (0.5, row.p50_hours),
            (0.9, row.p90_hours),
            (0.99, row.p99_hours),
        ]:
            assert estimate in set(hours)
            assert (
                (hours < estimate).mean() - 0.005
                <= quantile
                <= (hours <= estimate).mean() + 0.005
            )


def test_review_model_does_not_truncate_large_vocabulary(spark):
    words = map("".join, product("abcdefghijkl", repeat=4))
    reviews = make_df(
        spark,
        "review string, score int",
        [(word, 1 + i % 10) for i, word in enumerate(words)],
    )
    predictions = scores.predict_from_reviews(reviews, reviews).toPandas()
    assert len(predictions) > 20_000
    assert (
        root_mean_square(predictions.predicted_score - predictions.score)
        < 0.3 * predictions.score.std()
    )


def test_review_model_handles_long_text_and_negation(spark):
    training = make_df(
        spark,
        "review string, score int",
        [("gut", 9), ("nicht gut", 2), ("lau", 5)] * 9,
    )
    unscored = make_df(
        spark, "review string", [("bla " * 20_000 + "Gut!",), ("Kaum  gut",), ("???",)]
    )
    positive, negative, unknown = [
        row.predicted_score
        for row in scores.predict_from_reviews(training, unscored).collect()
    ]
    assert positive > 8 and negative < 3 and negative < unknown < positive


def test_recommends_remaining_unread_books_to_heavy_readers(spark, thin_slices):
    unread = {17: {0, 23, 39}, 18: set(), 19: set(range(1, 40))}
    loans = [
        (reader, book, [None, "Roman"][book % 2])
        for reader in unread
        for book in set(range(40)) - unread[reader]
    ]
    book_loans = make_df(spark, "customer_id int, book_id int, genre string", loans)
    recommended = recommendations.recommend_books(book_loans).collect()
    assert {row.book_id for row in recommended if row.customer_id == 17} == unread[17]
    assert to_multiset([row[:1] for row in recommended]) == {(17,): 3, (19,): 10}


def test_segmentation_separates_readers_by_rare_genres(spark):
    common_loans = [
        (reader, f"common {genre}") for reader in range(900) for genre in range(300)
    ]
    rare_loans = [(1_000 + reader, f"rare {reader // 2}") for reader in range(14)] * 5
    readers = segments.segment_readers(
        make_df(spark, "customer_id long, genre string", common_loans + rare_loans)
    ).toPandas()
    assert readers.segment.nunique() == 8 and readers.centre_distance.max() < 1e-6


def test_popular_books_sketch_is_exact_within_capacity(spark, odd_dir):
    loans = table(odd_dir, "book_loans")
    exact_counts = [
        (book, count, len(loans))
        for book, count in loans.book_id.value_counts().items()
    ]
    assert to_multiset(streams.approx_popular_books(spark, odd_dir)) == to_multiset(
        exact_counts
    )


def test_models_handle_empty_or_minimal_training_data(spark):
    rating = make_df(
        spark,
        "customer_id int, book_id int, score int, review string",
        [(7, 3, 8, "gut")],
    )
    assert (
        scores.predict_ratings(rating.limit(0), rating).first().predicted_score
        == scores.MIDDLE_SCORE
    )
    assert (
        scores.predict_from_reviews(rating.limit(0), rating).first().predicted_score
        == scores.MIDDLE_SCORE
    )
    assert scores.predict_from_reviews(rating, rating).first().predicted_score == 8

    loan = make_df(
        spark,
        "loan_kind string, age_band int, customer_id int, duration_days int",
        [(None, None, 7, 3)],
    )
    prediction = durations.predict_durations(loan.limit(0), loan).first()
    assert prediction.predicted_days == pytest.approx(durations.PRIOR_DAYS)

    single_reader = make_df(spark, "customer_id int, genre string", [(7, "Roman")] * 5)
    assert to_multiset(segments.segment_readers(single_reader)) == {(7, 5, 0, 0.0): 1}
    assert segments.segment_readers(single_reader.limit(4)).isEmpty()
