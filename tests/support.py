"""Helpers for building small test tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendhouse import schemas
from lendhouse.schemas import LOAN, RETURN


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    schema = (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else getattr(schema, "schema", schema)
    )
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def to_multiset(rows):
    """Convert a DataFrame or list of rows to a multiset, rounding floats to ten significant digits."""
    rows = rows if isinstance(rows, list) else rows.collect()
    return Counter(
        tuple(
            float(f"{cell:.10g}") if isinstance(cell, float) else cell for cell in row
        )
        for row in rows
    )


def with_task_failure(df):
    """Add a filter that fails any task that evaluates a row of the DataFrame."""
    return df.where(
        "assert_true(monotonically_increasing_id() < 0, 'a failure made up for the test') IS NULL"
    )


def count_rows_shuffled_and_written(spark, action):
    """Count the rows shuffled and written across all stages of an action, using Spark's task metrics."""
    return _collect_task_metrics(spark, action)[1:]


def count_rows_read(spark, action):
    """Count the rows read from files across all stages of an action. A cached batch counts as one row."""
    return _collect_task_metrics(spark, action)[0]


def _collect_task_metrics(spark, action):
    def iter_stage_metrics():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = context.statusStore().stageList(
            None, False, False, no_quantiles, spark._jvm.java.util.ArrayList()
        )
        stages_newest_first = stages.iterator()
        while stages_newest_first.hasNext():
            stage = stages_newest_first.next()
            yield stage.stageId(), stage.inputRecords(), stage.shuffleWriteRecords(), stage.outputRecords()

    last_stage_id = next(iter_stage_metrics())[0]
    action()
    _, rows_read, rows_shuffled, rows_written = map(
        sum,
        zip(*takewhile(lambda stage: stage[0] > last_stage_id, iter_stage_metrics())),
    )
    return rows_read, rows_shuffled, rows_written


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


@contextmanager
def settings(spark, values):
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def day(number):
    return datetime(2024, 1, 1, 9) + timedelta(days=number)


def parse_loan_events(events, customer_id=7, copy_id=41, first_seq=0):
    """Parse a string such as `L1 R4` (a loan on day 1, then a return on day 4) into log rows."""
    return [
        (
            first_seq + position,
            LOAN if event[0] == "L" else RETURN,
            day(int(event[1:])),
            False,
            customer_id,
            copy_id,
        )
        for position, event in enumerate(events.split())
    ]


def make_log_df(spark, rows):
    return make_df(spark, schemas.LOAN_TRANSACTIONS, rows)


def make_transaction_message(log_row):
    seq, action, event_time, flag, customer_id, copy_id = log_row
    value = f"{action}; {event_time}; {flag}; {customer_id}; {copy_id}; Ein Titel; Ida Beispiel; 1987.0; Roman; abC1; xyZ2"
    return seq, event_time or day(0), "Transaktion", str(copy_id), value


def make_registration_message(seq, customer_id, arrived_at=day(0), **text_fields):
    fields = [
        "Neukunde",
        customer_id,
        1,
        *[text_fields.get(name) for name in schemas.CUSTOMER_TEXT_COLUMNS],
    ]
    return seq, arrived_at, "Neukunden", str(customer_id), "; ".join(map(str, fields))


def make_messages_df(spark, rows):
    return make_df(spark, schemas.TOPIC_MESSAGES, rows)
