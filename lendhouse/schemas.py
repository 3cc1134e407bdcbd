"""Schema definitions for all inputs and warehouse tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(18, 2)
TEXT = StringType()
TIME = TimestampNTZType()

# Circulation action types and payment types, as spelled in the operational system.
LOAN = "Leihe"
RETURN = "Rückgabe"
RENEWAL = "Verlängerung"
MEMBERSHIP_FEE = "Beitrag"
REMINDER_FEE = "Mahnung"
POSTAGE = "Versand"

# Composite key used to match returns to loans.
PAIR_KEY = ["customer_id", "copy_id"]


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, key columns and non-nullable columns."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()


# Manually entered customer fields, in the order used by the customer file and the registration message.
CUSTOMER_TEXT_COLUMNS = (
    "customer_no",
    "first_name",
    "middle_name",
    "last_name",
    "salutation",
    "postcode",
    "street",
    "house_number",
    "email",
    "phone",
    "gender",
    "birth_date",
    "occupation",
    "honorific",
    "id_card_no",
    "id_card_valid_to",
)

# Copy attributes included in a transaction message.
CATALOGUE_TEXT_COLUMNS = (
    "title",
    "author",
    "pub_year",
    "genre",
    "copy_label",
    "copy_location",
)

_STOCK_FIELDS = dict(
    copy_id=BIGINT,
    book_id=BIGINT,
    title=TEXT,
    author=TEXT,
    origin=TEXT,
    pub_year=TEXT,
    genre=TEXT,
    copy_label=TEXT,
    copy_location=TEXT,
    copy_condition=TEXT,
)
_TRANSACTION_FIELDS = dict(
    seq=BIGINT,
    action_type=TEXT,
    event_ts=TIME,
    interlibrary=BOOLEAN,
    customer_id=BIGINT,
    copy_id=BIGINT,
)
_CUSTOMER_FIELDS = dict(
    customer_id=BIGINT,
    tier_id=BIGINT,
    customer_no=BIGINT,
    first_name=TEXT,
    middle_name=TEXT,
    last_name=TEXT,
    salutation=TEXT,
    honorific=TEXT,
    postcode=TEXT,
    street=TEXT,
    house_number=INT,
    email=TEXT,
    phone=TEXT,
    gender=TEXT,
    birth_date=DATE,
    occupation=TEXT,
    id_card_no=TEXT,
    id_card_valid_to=DATE,
    member_since=DATE,
    member_until=DATE,
)
_LOAN_FIELDS = dict(
    customer_id=BIGINT,
    copy_id=BIGINT,
    loaned_at=TIME,
    returned_at=TIME,
    renewal_status=INT,
    reminder_status=INT,
    interlibrary=BOOLEAN,
)
_RATING_FIELDS = dict(customer_id=BIGINT, book_id=BIGINT, score=INT, review=TEXT)
_SOURCE_FIELDS = dict(source_kind=TEXT, source_pos=BIGINT)
_FACT_FIELDS = dict(
    customer_id=BIGINT,
    copy_id=BIGINT,
    age_id=BIGINT,
    location_id=BIGINT,
    date_id=BIGINT,
    duration_days=BIGINT,
)

# Inputs

LOAN_TRANSACTIONS = Table("loan_transactions", columns(**_TRANSACTION_FIELDS))
TOPIC_MESSAGES = Table(
    "topic_messages",
    columns(seq=BIGINT, arrived_at=TIME, topic=TEXT, msg_key=TEXT, msg_value=TEXT),
)
INVENTORY = Table("inventory", columns(row_no=BIGINT, **_STOCK_FIELDS))
EXISTING_CUSTOMERS = Table(
    "existing_customers",
    columns(
        row_no=BIGINT, customer_id=BIGINT, **dict.fromkeys(CUSTOMER_TEXT_COLUMNS, TEXT)
    ),
)
BOOK_RATINGS = Table("book_ratings", columns(row_no=BIGINT, **_RATING_FIELDS))
CSV_LINES = Table(
    "csv_lines", columns(line_id=BIGINT, file_name=TEXT, line_bytes=BINARY)
)
TIER_PRICES = Table(
    "tier_prices",
    columns(tier_id=BIGINT, tier_name=TEXT, annual_fee=MONEY, reminder_fee=MONEY),
)
MEMBERSHIPS = Table(
    "memberships",
    columns(customer_id=BIGINT, tier_id=BIGINT, member_since=DATE, member_until=DATE),
)
FEE_RECEIPTS = Table(
    "fee_receipts",
    columns(payment_id=BIGINT, customer_id=BIGINT, paid_on=DATE, amount=MONEY),
)
LOAN_RECEIPTS = Table(
    "loan_receipts",
    columns(
        payment_id=BIGINT,
        loan_seq=BIGINT,
        paid_on=DATE,
        amount=MONEY,
        payment_kind=TEXT,
    ),
)
SHIPMENTS = Table(
    "shipments",
    columns(
        shipment_id=BIGINT,
        loan_seq=BIGINT,
        tracking_no=TEXT,
        shipped_on=DATE,
        delivered_on=DATE,
        shipping_cost=MONEY,
    ),
)
BOOK_HOLDS = Table(
    "book_holds",
    columns(
        hold_id=BIGINT,
        customer_id=BIGINT,
        book_id=BIGINT,
        placed_at=TIME,
        cancelled_at=TIME,
    ),
)

STOCK_FILE = columns(**{**_STOCK_FIELDS, "pub_year": INT})
CUSTOMER_FILE = columns(
    customer_id=BIGINT, **dict.fromkeys(CUSTOMER_TEXT_COLUMNS, TEXT)
)

# Core

CUSTOMERS = Table("customers", columns(**_CUSTOMER_FIELDS))
CUSTOMER_RECORDS = Table(
    "customer_records", columns(**_SOURCE_FIELDS, **_CUSTOMER_FIELDS)
)
RATINGS = Table("ratings", columns(seq=BIGINT, **_RATING_FIELDS))
LOAN_EVENTS = Table("loan_events", columns(event_id=BIGINT, **_LOAN_FIELDS))
FEE_PAYMENTS = Table("fee_payments", FEE_RECEIPTS.schema)
MEMBERSHIP_TIERS = Table(
    "membership_tiers",
    columns(tier_id=BIGINT, name=TEXT, annual_fee=MONEY, reminder_fee=MONEY),
)
COPIES = Table(
    "copies",
    columns(
        copy_id=BIGINT,
        book_id=BIGINT,
        copy_label=TEXT,
        copy_location=TEXT,
        copy_condition=TEXT,
    ),
)
AUTHORS = Table("authors", columns(author_id=BIGINT, author=TEXT, origin=TEXT))
BOOKS = Table(
    "books",
    columns(author_id=BIGINT, book_id=BIGINT, title=TEXT, pub_year=INT, genre=TEXT),
)
REJECTS = Table(
    "rejects",
    columns(seq=BIGINT, topic=TEXT, msg_key=TEXT, msg_value=TEXT, reason=TEXT),
)
RECOVERED_TRANSACTIONS = Table(
    "recovered_transactions",
    columns(
        **_TRANSACTION_FIELDS,
        **dict.fromkeys(CATALOGUE_TEXT_COLUMNS, TEXT) | {"pub_year": INT}
    ),
)

# Ledger

# `loan_id` is unique on its own. The key includes customer and copy so filters on either push down to the change log.
_LOAN_KEY = (*PAIR_KEY, "loan_id")
LOAN_LEDGER = Table(
    "loan_ledger",
    columns(loan_id=BIGINT, loan_seq=BIGINT, **_LOAN_FIELDS),
    _LOAN_KEY,
    not_null=_LOAN_KEY,
)
LEDGER_ANOMALIES = Table(
    "ledger_anomalies",
    columns(
        seq=BIGINT,
        customer_id=BIGINT,
        copy_id=BIGINT,
        event_ts=TIME,
        outcome=TEXT,
        open_count=BIGINT,
    ),
)
LEDGER_CHANGES = Table(
    "ledger_changes",
    columns(
        seq=BIGINT,
        customer_id=BIGINT,
        copy_id=BIGINT,
        event_ts=TIME,
        outcome=TEXT,
        loan_seq=BIGINT,
        open_count=BIGINT,
    ),
)
LEDGER_REJECTS = Table("ledger_rejects", columns(**_TRANSACTION_FIELDS, reason=TEXT))
OPEN_PAIRS = columns(
    customer_id=BIGINT,
    copy_id=BIGINT,
    open_count=BIGINT,
    seq=BIGINT,
    event_ts=TIME,
    interlibrary=BOOLEAN,
    loan_id=BIGINT,
)

# Master data maintained by upsert

STOCK = Table("stock", COPIES.schema, key=("copy_id",))
CURRENT_RATINGS = Table(
    "current_ratings",
    columns(**_RATING_FIELDS, source_kind=TEXT, version_count=BIGINT),
    key=("customer_id", "book_id"),
)
ADDRESS_HISTORY = Table(
    "address_history",
    columns(
        customer_id=BIGINT,
        version_no=INT,
        postcode=TEXT,
        street=TEXT,
        house_number=INT,
        valid_from=TIME,
        valid_to=TIME,
        is_current=BOOLEAN,
    ),
    key=("customer_id", "version_no"),
)

# Loan star schema

DIM_BOOK = Table(
    "dim_book", columns(copy_id=BIGINT, book_id=BIGINT, genre=TEXT), key=("copy_id",)
)
DIM_AGE = Table(
    "dim_age", columns(age_id=BIGINT, age=INT), key=("age_id",), not_null=("age",)
)
DIM_LOCATION = Table(
    "dim_location", columns(location_id=BIGINT, postcode=TEXT), key=("location_id",)
)
DIM_DATE = Table(
    "dim_date",
    columns(
        date_id=BIGINT,
        loaned_at=TIME,
        loan_month=INT,
        month_name=TEXT,
        loan_quarter=INT,
        loan_year=INT,
    ),
    key=("date_id",),
    not_null=("loaned_at",),
)
FACT_LOAN = Table("fact_loan", columns(**_FACT_FIELDS))

# To support incremental refresh, the persisted star schema stores each fact's customer record ID and source rows.
_RECORD_ID_FIELDS = dict(record_batch=BIGINT, record_no=BIGINT)
KEYED_FACT_LOAN = Table(
    "fact_loan",
    columns(**_FACT_FIELDS, **_RECORD_ID_FIELDS),
    key=(*PAIR_KEY, *_RECORD_ID_FIELDS),
    not_null=(*PAIR_KEY, *_RECORD_ID_FIELDS),
)
STAR_PAIRS = Table(
    "star_pairs",
    columns(customer_id=BIGINT, copy_id=BIGINT, loaned_at=TIME, returned_at=TIME),
)
STAR_CUSTOMERS = Table(
    "star_customers",
    columns(**_RECORD_ID_FIELDS, customer_id=BIGINT, age=INT, postcode=TEXT),
)
