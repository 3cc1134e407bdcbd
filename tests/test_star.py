from datetime import date

import pytest
from pyspark.errors import PySparkException

from lendhouse import schemas
from lendhouse.jobs.star import DIM_BOOK_VIOLATIONS, rebuild_star, get_or_create_star
from lendhouse.operators import cleansing, core, star
from tests.support import (
    to_multiset,
    with_task_failure,
    make_df,
    make_log_df,
    make_messages_df,
    make_registration_message,
    parse_loan_events,
    make_transaction_message,
)

# Synthetic customer record for the tests.
CUSTOMER = dict(row_no=1, customer_id=7, birth_date="1.1.1990", postcode="80331")


def build_stored_star(spark, warehouse, log_rows):
    customer_file = make_df(spark, schemas.EXISTING_CUSTOMERS, [CUSTOMER])
    stock = make_df(spark, schemas.INVENTORY, [])
    return get_or_create_star(
        warehouse, make_log_df(spark, log_rows), customer_file, stock, date(2024, 10, 1)
    )


@pytest.mark.parametrize(
    ("owner", "step"),
    [(star, "dim_book"), (star.DateDimension, "describe"), (star, "keyed_facts")],
)
def test_failed_rebuild_or_refresh_leaves_star_schema_unchanged(
    spark, warehouse, monkeypatch, owner, step
):
    def query_star():
        from_clause = "fact_loan NATURAL JOIN dim_age NATURAL JOIN dim_location NATURAL JOIN dim_date"
        return to_multiset(
            warehouse.sql(
                f"SELECT age, postcode, loan_month, duration_days FROM {from_clause}"
            )
        )

    job = build_stored_star(spark, warehouse, parse_loan_events("L1 R4"))
    original_step = getattr(owner, step)
    updated_customer = dict(CUSTOMER, birth_date="1.1.2010", postcode="1067")
    customers = cleansing.clean_customers(
        make_df(spark, schemas.EXISTING_CUSTOMERS, [updated_customer])
    )
    stock = make_df(spark, schemas.INVENTORY, [dict(copy_id=41, book_id=1)])
    events = core.split_event_time(make_log_df(spark, parse_loan_events("L40")))
    new_messages = make_messages_df(
        spark, [make_transaction_message(row) for row in parse_loan_events("L40 R41")]
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            owner, step, lambda *args: with_task_failure(original_step(*args))
        )
        with pytest.raises(PySparkException):
            rebuild_star(warehouse, events, customers, stock, stock, date.max)
        if step != "dim_book":
            with pytest.raises(PySparkException):
                job.merge_messages(new_messages)
    assert query_star() == {(34, "80331", 1, 3): 1}
    job.merge_messages(new_messages)
    assert query_star() == {(34, "80331", 2, 1): 1}


def test_rebuild_replaces_star_schema_and_quarantines_ambiguous_copies(
    spark, warehouse
):
    events = core.split_event_time(make_log_df(spark, parse_loan_events("L1 R4")))
    customers = cleansing.clean_customers(
        make_df(spark, schemas.EXISTING_CUSTOMERS, [CUSTOMER])
    )
    stock_rows = [
        (41, 1, None),
        (42, 2, "Roman"),
        (43, 2, None),
        (44, 1, None),
        (44, 3, "Technik"),
        (None, 1, None),
    ]
    stock = make_df(spark, "copy_id bigint, book_id bigint, genre string", stock_rows)

    rebuild_star(warehouse, events, customers, stock, stock, date(2020, 1, 1))
    facts = rebuild_star(warehouse, events, customers, stock, stock, date(2024, 1, 1))

    assert to_multiset(facts.select("copy_id", "age", "duration_days")) == {
        (41, 34, 3): 1
    }
    assert to_multiset(warehouse.read("dim_age")) == {(1, 34): 1}
    assert to_multiset(warehouse.read("dim_book")) == {(41, 1, None): 1}
    assert to_multiset(
        warehouse.read(DIM_BOOK_VIOLATIONS).select("copy_id", "violation")
    ) == {
        (42, "several_genres"): 1,
        (43, "several_genres"): 1,
        (44, "several_books"): 2,
        (None, "no_copy_id"): 1,
    }


def test_refresh_preserves_surrogate_keys_and_assigns_new_ones_sequentially(
    spark, warehouse
):
    def read_facts():
        return to_multiset(job.read().select(*schemas.FACT_LOAN.schema.names))

    log_rows = (
        parse_loan_events("L5")
        + parse_loan_events("L6", customer_id=8, first_seq=1)
        + parse_loan_events("R3", copy_id=42, first_seq=2)
    )
    job = build_stored_star(spark, warehouse, log_rows)
    assert read_facts() == {(7, 41, 1, 1, 1, None): 1}

    new_messages = [
        make_transaction_message(row)
        for row in parse_loan_events("R9")
        + parse_loan_events("L1", copy_id=42, first_seq=1)
    ]
    new_messages.append(
        make_registration_message(2, 8, birth_date="1.1.2010", postcode="1067")
    )
    for _ in range(2):
        job.merge_messages(make_messages_df(spark, new_messages))
        assert read_facts() == to_multiset(
            [(7, 41, 1, 1, 1, 4), (7, 42, 1, 1, 3, 2), (8, 41, 2, 2, 2, None)]
        )
