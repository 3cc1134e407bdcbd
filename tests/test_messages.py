import pytest

from lendhouse import schemas
from lendhouse.operators import cleansing, feeds, messages
from lendhouse.plans.exports import Exports
from tests.support import (
    to_multiset,
    day,
    make_df,
    make_log_df,
    make_messages_df,
    parse_loan_events,
    make_transaction_message,
)


def test_encode_decode_round_trip_with_customer_id_zero(spark):
    log = make_log_df(spark, parse_loan_events("L1 R4", customer_id=0))
    inventory = make_df(
        spark,
        schemas.INVENTORY,
        [dict(row_no=1, copy_id=41, title="Hafen, Band 2", pub_year="-551.0")],
    )
    messages_df = feeds.build_transaction_feed(log, inventory)
    assert to_multiset(
        cleansing.extract_circulation_events(messages_df)
    ) == to_multiset(log)
    book_fields = cleansing.transactions_of(messages_df).select(
        "title", "author", "pub_year"
    )
    assert to_multiset(book_fields) == {("Hafen, Band 2", None, -551): 2}


def test_copy_first_layout_swaps_customer_and_copy_ids(spark):
    messages_df = make_messages_df(
        spark, [make_transaction_message(row) for row in parse_loan_events("L1")]
    )
    assert to_multiset(
        messages.decode(messages_df, messages.TRANSACTIONS).select(*schemas.PAIR_KEY)
    ) == {("7", "41"): 1}
    assert to_multiset(
        messages.decode(messages_df, messages.COPY_FIRST_TRANSACTIONS).select(
            *schemas.PAIR_KEY
        )
    ) == {("41", "7"): 1}


def test_long_review_preserves_semicolons_and_newlines(spark):
    review = "gut; sehr gut\n" * 5_000
    messages_df = make_messages_df(
        spark, [(1, day(0), "Bewertung", None, f"Bewertung; 7; 3; 11; {review}")]
    )
    assert to_multiset(cleansing.ratings_of(messages_df).select("score", "review")) == {
        (11, review): 1
    }


def test_every_message_is_either_accepted_or_rejected(spark, odd_dir):
    messages_df = Exports(spark, odd_dir).messages
    routes = [
        cleansing.transactions_of,
        cleansing.ratings_of,
        cleansing.registrations_of,
        messages.rejects,
    ]
    routed = [
        row for route in routes for row in route(messages_df).select("seq").collect()
    ]
    assert to_multiset(routed) == to_multiset(
        messages_df.where(messages_df.topic.isin(*messages.TOPICS)).select("seq")
    )
    assert {row.reason for row in messages.rejects(messages_df).collect()} == {
        "no_value",
        "field_count",
        "bad_id",
        "bad_time",
    }


def test_unknown_feed_mode_raises(spark):
    with pytest.raises(ValueError, match="feed mode"):
        feeds.build_rating_feed(make_df(spark, schemas.BOOK_RATINGS, []), "rb")


def test_availability_payload_is_a_plain_number(spark):
    assert to_multiset(
        feeds.build_availability_feed(make_df(spark, "availability double", [(0.75,)]))
    ) == {("availability", "0.75"): 1}
