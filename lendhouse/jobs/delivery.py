"""Load a library branch's delivery folder into tables."""

import hashlib
import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit, posexplode, when
from pyspark.sql.types import StructType

from lendhouse import schemas
from lendhouse.operators.tables import conform_to_schema, empty_table, union_all
from lendhouse.runtime import cached, run_concurrently
from lendhouse.schemas import BIGINT, INT, TEXT, Table
from lendhouse.sources import delimited
from lendhouse.sources.delimited import DeliveredFile, Dialect, ParsedFile
from lendhouse.sources.warehouse import Warehouse, is_identifier

logger = logging.getLogger(__name__)

# File name that the branches use for stock deliveries.
STOCK_FILE = "Bestand.csv"

STOCK_DIALECT = Dialect(";", delimited.LATIN_1)
CUSTOMER_DIALECT = Dialect(",", delimited.LATIN_1)

COLUMN_REPORT_SCHEMA = schemas.columns(
    table_name=TEXT,
    column_no=INT,
    column_name=TEXT,
    column_type=TEXT,
    null_count=BIGINT,
    delimiter=TEXT,
    encoding=TEXT,
    row_count=BIGINT,
    rejected_count=BIGINT,
)
VALUE_COUNTS_SCHEMA = schemas.columns(
    file_name=TEXT, column_no=INT, column_name=TEXT, cell_text=TEXT, cell_count=BIGINT
)


@dataclass(frozen=True)
class LoadedFile:
    """Result of loading one file. `error` holds the error message if the table write failed."""

    stem: str
    table: str
    dialect: Dialect
    header: tuple[str, ...]
    rejected_count: int
    error: str | None = None


def profile_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Return value counts for every column of the folder's CSV files."""
    files = delimited.list_csv_files(spark, folder)
    parsed_files = run_concurrently(
        spark, *[partial(delimited.parse, spark, file) for file in files]
    )
    return union_all(
        empty_table(spark, VALUE_COUNTS_SCHEMA),
        *[delimited.value_counts(file) for file in parsed_files],
    )


def bulk_load(warehouse: Warehouse, folder: str) -> list[LoadedFile]:
    """Overwrite one table per CSV file, inferring the delimiter, encoding and schema.

    Malformed lines go to `<table>__rejects`. Write failures are logged and reported without blocking the other
    files. Read failures raise.
    """
    files = delimited.list_csv_files(warehouse.spark, folder)
    tables = _table_names([file.name.removesuffix(".csv") for file in files])
    return run_concurrently(
        warehouse.spark,
        *[partial(_load_file, warehouse, *job) for job in zip(files, tables)],
    )


def get_rejects_table_name(table: str) -> str:
    """Return the name of the table that stores malformed source lines for `table`."""
    return f"{table}__rejects"


def _table_names(stems: Sequence[str]) -> list[str]:
    """Derive table names from file stems. Invalid or potentially colliding names are sanitized and hash-suffixed."""
    lowercase_stems = [stem.lower() for stem in stems]

    def to_table_name(stem: str) -> str:
        if (
            is_identifier(stem)
            and lowercase_stems.count(stem.lower()) == 1
            and "__" not in stem
        ):
            return stem
        words = re.findall("[A-Za-z0-9]+", stem)
        return "_".join([*words, hashlib.sha256(stem.encode()).hexdigest()[:8]])

    return [to_table_name(stem) for stem in stems]


def _load_file(warehouse: Warehouse, file: DeliveredFile, table: str) -> LoadedFile:
    parsed = delimited.parse(warehouse.spark, file)
    # The raw text is only needed for rejected lines.
    parsed = replace(
        parsed,
        lines=parsed.lines.withColumn(
            "line", when(col("fields").isNull(), col("line"))
        ),
    )
    error = None
    with cached(parsed.lines):
        df, rejected_count = delimited.infer_table(parsed)
        try:
            with warehouse.replacement() as staging:
                staging.write(table, df)
                staging.write(
                    get_rejects_table_name(table),
                    parsed.rejects if rejected_count else parsed.rejects.limit(0),
                )
        except (PySparkException, Py4JJavaError, OSError) as exc:
            error = str(exc)
            logger.error("Could not write %s to table %s: %s", file.name, table, error)
    return LoadedFile(
        file.name.removesuffix(".csv"),
        table,
        parsed.dialect,
        parsed.header,
        rejected_count,
        error,
    )


def build_column_report(
    warehouse: Warehouse, results: Sequence[LoadedFile]
) -> DataFrame:
    """Return one row per loaded column, with types and counts read from the stored tables."""
    reports = [
        _profile_columns(warehouse.read(result.table), result)
        for result in results
        if result.error is None
    ]
    return union_all(empty_table(warehouse.spark, COLUMN_REPORT_SCHEMA), *reports)


def _profile_columns(df: DataFrame, file: LoadedFile) -> DataFrame:
    column_names = [f"column_{index}" for index in range(len(file.header))]
    counts = df.toDF(*column_names).agg(
        count("*").alias("row_count"),
        array(*[count_if(col(name).isNull()) for name in column_names]).alias(
            "null_counts"
        ),
    )
    column_counts = counts.select(
        "row_count", posexplode("null_counts").alias("column_no", "null_count")
    )
    profile = column_counts.withColumns(
        {
            "table_name": lit(file.stem),
            "column_name": lit(list(file.header))[col("column_no")],
            "column_type": lit([column_type for _, column_type in df.dtypes])[
                col("column_no")
            ],
            "delimiter": lit(file.dialect.delimiter),
            "encoding": lit(file.dialect.encoding),
            "rejected_count": lit(file.rejected_count),
        }
    )
    return conform_to_schema(profile, COLUMN_REPORT_SCHEMA)


def find_stock_file(spark: SparkSession, folder: str) -> ParsedFile | None:
    """Parse the stock file with its known dialect, or return None if absent. See `schemas.STOCK_FILE` for its fields."""
    for file in delimited.list_csv_files(spark, folder):
        if file.name == STOCK_FILE:
            return delimited.parse(
                spark, file, STOCK_DIALECT, width=len(schemas.STOCK_FILE)
            )
    return None


def stage_master_files(
    warehouse: Warehouse, stock_file: str, customer_file: str
) -> list[DataFrame]:
    """Stage the stock and customer files as tables. Each file is read only if its table does not exist yet."""

    def stage_file(
        table: Table, path: str, dialect: Dialect, schema: StructType
    ) -> DataFrame:
        def load_records() -> DataFrame:
            records, rejects = delimited.read_csv(
                warehouse.spark, path, dialect, schema
            )
            warehouse.replace(get_rejects_table_name(table.name), rejects)
            return records

        return warehouse.write_if_absent(table, load_records)

    return [
        stage_file(schemas.INVENTORY, stock_file, STOCK_DIALECT, schemas.STOCK_FILE),
        stage_file(
            schemas.EXISTING_CUSTOMERS,
            customer_file,
            CUSTOMER_DIALECT,
            schemas.CUSTOMER_FILE,
        ),
    ]


def load_sample(
    warehouse: Warehouse, table: str, df: DataFrame, row_count: int = 5
) -> DataFrame:
    """Overwrite a table with the first rows of a file and read them back, as a smoke test before a full load."""
    return warehouse.replace(table, df.orderBy("row_no").limit(row_count))
