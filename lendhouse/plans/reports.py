"""Dashboard and front-office reports, and data quality audits of their sources."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lendhouse import schemas
from lendhouse.operators import cleansing, core, ledger
from lendhouse.plans.exports import AS_OF, LAST_DAY, Exports
from lendhouse.reports import accounts, audits, circulation, popularity, stock
from lendhouse.sources.warehouse import Warehouse


def report_book_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of on-loan and available copies of each book."""
    exports = Exports(spark, data_dir)
    return stock.book_status(exports.inventory, exports.open_loans)


def report_genre_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of on-loan and available copies and books per genre."""
    exports = Exports(spark, data_dir)
    return stock.genre_status(exports.dim_book, exports.open_loans)


def report_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loans by postcode prefix at three levels of granularity."""
    return circulation.geography(Exports(spark, data_dir).loan_facts)


def report_popularity(
    spark: SparkSession, data_dir: str, by: str = "genre", places: int = 10
) -> DataFrame:
    """Return the top values of the `by` column (genre by default), ranked by loan count."""
    return popularity.most_borrowed(Exports(spark, data_dir).book_loans, by, places)


def report_popular_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 books by loan count."""
    exports = Exports(spark, data_dir)
    return popularity.popular_books(exports.book_loans, exports.inventory)


def report_popular_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the genres within each age band."""
    exports = Exports(spark, data_dir)
    return popularity.popular_genres(
        exports.book_loans, exports.latest_customers("age")
    )


def report_popular_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 authors by loan count for each quarter."""
    exports = Exports(spark, data_dir)
    return popularity.popular_authors(ledger.loans(exports.log), exports.inventory)


def report_loan_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute loan counts and durations for every combination of genre, age band, region and year."""
    exports = Exports(spark, data_dir)
    return circulation.loan_cube(exports.loan_facts, exports.dim_book)


def report_monthly_circulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly loans, returns, remote loans and borrowers, with a year-over-year comparison."""
    return circulation.monthly_circulation(Exports(spark, data_dir).log)


def report_book_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each book's ratings and count the raters who have borrowed it."""
    exports = Exports(spark, data_dir)
    return popularity.book_ratings(exports.ratings, exports.book_loans)


def report_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipment volume, cost and delivery time by month and region."""
    exports = Exports(spark, data_dir)
    return accounts.shipment_summary(
        exports.read(schemas.SHIPMENTS),
        exports.log,
        exports.latest_customers("postcode"),
    )


def postage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile remote loans with shipments and postage payments to find unshipped or underpaid loans."""
    exports = Exports(spark, data_dir)
    shipments = exports.read(schemas.SHIPMENTS)
    receipts = exports.read(schemas.LOAN_RECEIPTS)
    return accounts.postage_reconciliation(exports.log, shipments, receipts)


def hold_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hold's wait time until pickup or cancellation."""
    exports = Exports(spark, data_dir)
    return circulation.hold_waits(
        exports.read(schemas.BOOK_HOLDS), exports.log, exports.dim_book, AS_OF
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loans, ratings and fees in one row per customer."""
    exports = Exports(spark, data_dir)
    return accounts.customer_profiles(
        exports.customer_file,
        exports.ledger,
        exports.dim_book,
        exports.ratings,
        exports.read(schemas.FEE_RECEIPTS),
    )


def fee_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile membership fees due with fees paid for each customer."""
    read_table = Exports(spark, data_dir).read
    return accounts.fee_balances(
        read_table(schemas.MEMBERSHIPS),
        read_table(schemas.TIER_PRICES),
        read_table(schemas.FEE_RECEIPTS),
        LAST_DAY,
    )


def customer_memberships(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Look up each customer's tier and membership dates, which are not populated in the customer table."""
    read_table = Exports(spark, data_dir).read
    return accounts.customer_memberships(
        read_table(schemas.EXISTING_CUSTOMERS),
        read_table(schemas.MEMBERSHIPS),
        read_table(schemas.TIER_PRICES),
        as_of,
    )


def overdue_reminders(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    loan_period: timedelta = accounts.LOAN_PERIOD,
) -> DataFrame:
    """Return customers with overdue loans and the reminder fees charged by their membership tier."""
    exports = Exports(spark, data_dir)
    return accounts.overdue_reminders(
        exports.ledger,
        exports.read(schemas.MEMBERSHIPS),
        exports.read(schemas.TIER_PRICES),
        as_of,
        loan_period,
    )


def reader_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reader retention for cohorts defined by month of first loan."""
    return circulation.reader_retention(ledger.loans(Exports(spark, data_dir).log))


def approx_active_readers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store HyperLogLog sketches per month and genre, then estimate distinct borrowers, including totals."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sketches = circulation.reader_sketches(Exports(spark, data_dir).book_loans)
    return circulation.active_readers(warehouse.replace("reader_sketches", sketches))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate loan duration percentiles by genre, for local and remote loans."""
    exports = Exports(spark, data_dir)
    return circulation.duration_percentiles(exports.ledger, exports.dim_book)


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order transactions in the log. The ledger uses arrival order and does not detect them."""
    return circulation.late_transactions(Exports(spark, data_dir).log)


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the foreign keys of the data model, which no source enforces."""
    return audits.integrity_audit(Exports(spark, data_dir).read)


def fact_loan_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report (customer, copy) pairs that are dropped or duplicated in the loan fact table, with the reason."""
    exports = Exports(spark, data_dir)
    return audits.fact_losses(exports.loan_events, exports.customers)


def swapped_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the customer ID and copy ID are swapped in transaction messages."""
    exports = Exports(spark, data_dir)
    customers = core.build_customer_records(exports.customer_file, exports.messages)
    return audits.swapped_id_audit(
        cleansing.transactions_of(exports.messages), customers, exports.inventory
    )


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify people with multiple customer IDs."""
    exports = Exports(spark, data_dir)
    return accounts.duplicate_customers(
        core.build_customer_records(exports.customer_file, exports.messages)
    )
