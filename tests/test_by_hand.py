"""Report tests on a synthetic dataset of four copies and three customers that covers every rule's boundary case.

The expected rows are calculated by hand, so they do not inherit a misinterpreted rule from the SQL definitions.
"""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from lendhouse import schemas
from lendhouse.plans.catalogue import discover_queries
from lendhouse.schemas import LOAN, RENEWAL, RETURN
from tests.support import make_arrow_table, to_multiset

at = datetime.fromisoformat
on = date.fromisoformat
PAYMENT_DATE = on("2024-01-01")

INPUT_TABLES = {
    schemas.INVENTORY: [
        (1, 1, 10, "Hafen", "Ida", "Nord", "1987.0", "Roman"),
        (2, 2, 10, "Hafen, neu", "Ida", "Nord", " 1987", "Roman"),
        (3, 3, 20, "Zahnrad", "Max", None, "um 1850", "Technik"),
        (4, 4, 20, "Zahnrad", "Max", "Süd", "nan", "Technik"),
    ],
    # Customer 7 turns thirty on the as-of date, and customer 8 a day later.
    schemas.EXISTING_CUSTOMERS: [
        dict(row_no=1, customer_id=7, birth_date="1.10.1994", postcode="1067"),
        dict(row_no=2, customer_id=8, birth_date="2.10.1994", postcode="04109"),
        dict(row_no=3, customer_id=9, birth_date="31.2.1990", postcode="nan"),
    ],
    schemas.LOAN_TRANSACTIONS: [
        # Copy 3 is returned a second before the one-year lookback window starts, and copy 4 exactly at its start.
        (1, LOAN, at("2023-09-01"), True, 7, 3),
        (2, RETURN, at("2023-09-30 23:59:59"), None, 7, 3),
        (3, LOAN, at("2023-09-30 12:00"), False, 8, 4),
        (4, RETURN, at("2023-10-01"), None, 8, 4),
        # Copy 1 is returned and loaned to another customer at the same timestamp, exactly 28 days before the as-of date.
        (5, LOAN, at("2024-09-01"), False, 7, 1),
        (6, RETURN, at("2024-09-03"), None, 7, 1),
        (7, LOAN, at("2024-09-03"), True, 8, 1),
        # Copy 2 has been on loan a second longer, and is loaned again without a return.
        (8, LOAN, at("2024-09-02 23:59:59"), False, 7, 2),
        (9, RENEWAL, at("2024-09-20"), None, 7, 2),
        (10, LOAN, at("2024-09-10"), False, 9, 2),
    ],
    schemas.BOOK_RATINGS: [
        (1, 7, 10, 2, "alt"),
        (2, 7, 10, 10, "gut"),
        (3, 7, 10, 11, "x"),
        (4, 5, 10, 1, " nan "),
    ],
    schemas.SHIPMENTS: [
        *[(1, 1, "P1", on("2023-09-30"), on("2023-09-30"), Decimal("4.50"))] * 2,
        (2, 1, "P2", on("2023-09-30"), on("2023-09-29"), None),
        (3, 2, "P3", on("2023-10-01"), None, Decimal(1)),
    ],
    schemas.LOAN_RECEIPTS: [
        *[(1, 1, PAYMENT_DATE, Decimal("4.50"), "Versand")] * 2,
        (2, 8, PAYMENT_DATE, Decimal("2.50"), "Mahnung"),
    ],
    schemas.FEE_RECEIPTS: [
        *[(1, 7, PAYMENT_DATE, Decimal(24))] * 2,
        (2, 7, PAYMENT_DATE, Decimal(-4)),
    ],
    schemas.TIER_PRICES: [
        (1, "Standard", Decimal(24), Decimal("2.50")),
        (2, "Plus", Decimal(40), None),
    ],
    schemas.MEMBERSHIPS: [
        (7, 1, on("2022-12-31"), on("2024-10-01")),
        (7, 2, on("2023-01-01"), on("2023-01-01")),
        (8, 2, on("2024-10-01"), None),
    ],
    schemas.BOOK_HOLDS: [
        (1, 7, 10, at("2024-09-01"), None),
        (2, 7, 10, at("2024-09-01 00:00:01"), at("2024-09-02 23:59:59")),
        (3, 8, 10, at("2024-09-01"), at("2024-09-02 23:59:59")),
        (4, 9, 20, at("2024-09-30 22:30"), None),
        (5, 9, 20, at("2024-09-02"), at("2024-09-01")),
    ],
}

# Keys are query names, followed by a colon and a filter condition if only a subset of the rows is listed.
EXPECTED = {
    "report_book_status": [(10, "on_loan", 2), (20, "available", 2)],
    "report_genre_status": [("Roman", "on_loan", 2, 1), ("Technik", "available", 2, 1)],
    "report_geography": [
        (1, "0", 5, 2, (29 + 0 + 2) / 3),
        (2, "01", 3, 1, 15.5),
        (2, "04", 2, 1, 0),
        (5, "01067", 3, 1, 15.5),
        (5, "04109", 2, 1, 0),
    ],
    "report_popularity": [(1, "Roman", 4, 3), (2, "Technik", 2, 2)],
    "report_popular_books": [(1, 10, "Hafen", 4, 3), (2, 20, "Zahnrad", 2, 2)],
    "report_popular_genres": [
        (30, "Roman", 2, 2 / 3, 1),
        (30, "Technik", 1, 1 / 3, 2),
        (20, "Roman", 1, 0.5, 1),
        (20, "Technik", 1, 0.5, 1),
        (None, "Roman", 1, 1, 1),
    ],
    "report_popular_authors": [
        (on("2023-07-01"), 1, "Max", 2, 2),
        (on("2024-07-01"), 1, "Ida", 4, 3),
    ],
    "report_loan_cube: summed_over IN (7, 11, 15)": [
        (7, "Roman", None, None, None, 3, 2),
        (7, "Technik", None, None, None, 2, 14.5),
        (11, None, 30, None, None, 3, 15.5),
        (11, None, 20, None, None, 2, 0),
        (15, None, None, None, None, 5, 31 / 3),
    ],
    "report_monthly_circulation": [
        (on("2023-09-01"), 2, 1, 1, 2, 1, None),
        (on("2023-10-01"), 0, 1, 0, 0, 0, None),
        (on("2024-09-01"), 4, 1, 1, 3, 3, 2),
    ],
    "report_book_ratings": [(10, 2, 5.5, 5.5, 1, 1)],
    "report_shipments": [
        (on("2023-09-01"), "0", 2, 0, 4.5, 0),
        (on("2023-10-01"), None, 1, 1, 1, None),
    ],
    "postage_reconciliation": [
        (1, 7, 2, 4.5, 4.5, "covered"),
        (2, None, 1, 1, 0, "unknown_loan"),
        (7, 8, 0, 0, 0, "not_shipped"),
    ],
    "concurrent_loans": [(10, 2, 9, at("2024-09-10"), 1)],
    "book_peak_demand": [
        (10, 2, 3, at("2024-09-10")),
        (20, 2, 2, at("2023-09-30 12:00")),
    ],
    "idle_stock": [(3, 20, "Technik", 1, at("2023-09-01"), 1)],
    "availability_mart: genre = 'Technik' AND snapshot_date IN ('2023-08-31', '2023-09-30', '2023-10-01')": [
        (on("2023-08-31"), "Technik", 2, 0, 1),
        (on("2023-09-30"), "Technik", 2, 1, 0.5),
        (on("2023-10-01"), "Technik", 2, 0, 1),
    ],
    "payment_mart": [
        ("fee", 1, "Beitrag", 7, PAYMENT_DATE, 24, 30, "01067"),
        ("fee", 2, "Beitrag", 7, PAYMENT_DATE, -4, 30, "01067"),
        ("loan", 1, "Versand", 7, PAYMENT_DATE, 4.5, 30, "01067"),
        ("loan", 2, "Mahnung", 7, PAYMENT_DATE, 2.5, 30, "01067"),
    ],
    "fee_balances": [(7, 24 + 40 + 24, 20, 68), (8, 0, 0, 0)],
    "overdue_reminders": [(7, 1, at("2024-09-02 23:59:59"), 2.5)],
    "customer_memberships": [
        (7, 1, "Standard", on("2022-12-31"), on("2024-10-01"), True),
        (8, 2, "Plus", on("2024-10-01"), None, True),
        (9, None, None, None, None, False),
    ],
    "reader_retention": [
        (on("2023-09-01"), 0, 2, 2, 1),
        (on("2023-09-01"), 12, 2, 2, 1),
        (on("2024-09-01"), 0, 1, 1, 1),
    ],
    "core_authors": [(0, "Ida", "Nord"), (1, "Max", None), (2, "Max", "Süd")],
    "core_books": [
        (0, 10, "Hafen", 1987, "Roman"),
        (0, 10, "Hafen, neu", 1987, "Roman"),
        (1, 20, "Zahnrad", None, "Technik"),
        (2, 20, "Zahnrad", None, "Technik"),
    ],
    "loan_statuses: copy_id = 2": [
        (8, 7, 2, at("2024-09-02 23:59:59"), None, False, 1, 1),
        (10, 9, 2, at("2024-09-10"), None, False, 0, 0),
    ],
    "cleansing_audit: missing_count < 3": [
        ("postcode", 1, 1, 1, 0),
        ("birth_date", 0, 2, 0, 1),
    ],
    "hold_waits": [
        (1, 7, 10, at("2024-09-01"), at("2024-09-01"), "picked_up", 0),
        (
            2,
            7,
            10,
            at("2024-09-01 00:00:01"),
            at("2024-09-02 23:59:59"),
            "picked_up",
            47,
        ),
        (3, 8, 10, at("2024-09-01"), None, "cancelled", 47),
        (4, 9, 20, at("2024-09-30 22:30"), None, "waiting", 1),
        (5, 9, 20, at("2024-09-02"), None, "cancelled", None),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    for table, rows in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(table.schema, rows), data_dir / f"{table.name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.partition(":")[0])
def test_query_returns_expected_rows(spark, folder, case):
    name, _, condition = case.partition(":")
    assert to_multiset(
        discover_queries()[name](spark, folder).where(condition or "true")
    ) == to_multiset(EXPECTED[case])
