"""Run the lending warehouse's jobs and queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lendhouse import schemas
from lendhouse.jobs import delivery, publishing, quarantine
from lendhouse.jobs.ledger import get_open_loans, rebuild_ledger
from lendhouse.jobs.star import rebuild_star_from_core
from lendhouse.operators import feeds
from lendhouse.operators.messages import TOPICS
from lendhouse.plans.catalogue import discover_queries
from lendhouse.session import build_session
from lendhouse.sources import delimited
from lendhouse.sources.database import Database
from lendhouse.sources.topics import FolderTopics, KafkaTopics, Topics
from lendhouse.sources.warehouse import Warehouse
from lendhouse.streaming.ingest import (
    create_database_sink,
    refresh_warehouse,
    start_deduplication,
    start_journaled_ingest,
    start_takeover,
)
from lendhouse.streaming.runner import DEFAULT_CYCLE_LIMIT, StreamRun

KAFKA_SCHEME = "kafka://"

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def load(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Load each CSV file in a delivery folder into its own table."""
    return _report_load_results(
        delivery.bulk_load(_create_warehouse(spark, arguments), arguments.delivery)
    )


def publish(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Load a delivery folder, then publish it and the circulation log to the three topics."""
    warehouse = _create_warehouse(spark, arguments)
    topics = _create_topics_client(spark, arguments.topics, arguments)
    return _report_load_results(
        publishing.load_and_publish(
            warehouse,
            arguments.delivery,
            _read_transaction_log(spark, arguments),
            topics,
            arguments.feed_mode,
        )
    )


def deduplicate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Copy the three topics, deduplicating resent messages."""
    messages = _create_topics_client(spark, arguments.topics, arguments).subscribe(
        TOPICS
    )
    run_config = StreamRun(arguments.progress, arguments.every)
    start_deduplication(
        _create_topics_client(spark, arguments.to_topics, arguments),
        messages,
        run_config,
    ).awaitTermination()


def ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest the three topics into the core tables and the ledger, recording each micro-batch in a journal."""
    warehouse = _create_warehouse(spark, arguments)
    master_dfs = delivery.stage_master_files(
        warehouse, arguments.stock_file, arguments.customer_file
    )
    messages = _create_topics_client(spark, arguments.topics, arguments).subscribe(
        TOPICS
    )
    run_config = StreamRun(arguments.progress, arguments.every, arguments.limit)
    extra_sinks = (
        [create_database_sink(warehouse, _create_database_client(spark, arguments))]
        if arguments.database
        else []
    )
    start_journaled_ingest(
        warehouse, *master_dfs, messages, run_config, *extra_sinks
    ).awaitTermination()


def takeover(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Backfill the ledger and the star schema from a circulation log once, then stream the topics into both."""
    warehouse = _create_warehouse(spark, arguments)
    master_dfs = delivery.stage_master_files(
        warehouse, arguments.stock_file, arguments.customer_file
    )
    messages = _create_topics_client(spark, arguments.topics, arguments).subscribe(
        TOPICS
    )
    run_config = StreamRun(arguments.progress, arguments.every, arguments.limit)
    start_takeover(
        warehouse,
        _read_transaction_log(spark, arguments),
        *master_dfs,
        arguments.as_of,
        messages,
        run_config,
    ).awaitTermination()


def recover(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Recover transactions that the consumer rejected only because of a semicolon in the title."""
    warehouse = _create_warehouse(spark, arguments)
    quarantine.recover_transactions(warehouse, warehouse.read(schemas.INVENTORY.name))


def desk(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Look up the open loans of a customer or a copy in the stored ledger."""
    warehouse = _create_warehouse(spark, arguments)
    _show_or_export(
        get_open_loans(warehouse, arguments.as_of, arguments.customer, arguments.copy),
        arguments,
    )


def star(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rebuild the loan star from the core tables."""
    warehouse = _create_warehouse(spark, arguments)
    rebuild_star_from_core(warehouse, warehouse, arguments.as_of)


def refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest all available messages from the topics, then rebuild the loan star schema."""
    warehouse = _create_warehouse(spark, arguments)
    topics = _create_topics_client(spark, arguments.topics, arguments)
    master_dfs = delivery.stage_master_files(
        warehouse, arguments.stock_file, arguments.customer_file
    )
    run_config = StreamRun(arguments.progress, limit=arguments.limit)
    refresh_warehouse(warehouse, *master_dfs, topics, run_config, arguments.as_of)


def ledger(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rebuild the ledger from a full circulation log."""
    rebuild_ledger(
        _create_warehouse(spark, arguments), _read_transaction_log(spark, arguments)
    )


def pull(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Overwrite a warehouse table with the database table of the same name."""
    df = _create_database_client(spark, arguments).read(
        arguments.table, arguments.split_by
    )
    _create_warehouse(spark, arguments).replace(arguments.table, df)


def push(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Overwrite a database table with the warehouse table of the same name, for downstream dashboards."""
    _create_database_client(spark, arguments).replace(
        arguments.table, _create_warehouse(spark, arguments).read(arguments.table)
    )


def sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a SQL query against the warehouse tables."""
    _show_or_export(
        _create_warehouse(spark, arguments).sql(arguments.question), arguments
    )


def query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of exported tables."""
    _show_or_export(
        discover_queries()[arguments.name](spark, arguments.data), arguments
    )


def store(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a predefined query and write its tables to a warehouse. If it has none, save its result under its name."""
    query_fn = discover_queries()[arguments.name]
    warehouse = _create_warehouse(spark, arguments)
    if "warehouse" in inspect.signature(query_fn).parameters:
        query_fn(spark, arguments.data, warehouse=warehouse)
    else:
        warehouse.replace(arguments.name, query_fn(spark, arguments.data))


_ARGUMENT_SPECS = {
    "name": dict(
        choices=list(discover_queries()),
        metavar="NAME",
        help="one of those that 'list' shows",
    ),
    "table": dict(help="the table's name on both sides"),
    "question": dict(help="the SQL text"),
    "--data": dict(required=True, help="folder of exported tables"),
    "--delivery": dict(required=True, help="folder of delivered CSV files"),
    "--log": dict(required=True, help="Parquet table of the circulation log"),
    "--stock-file": dict(
        required=True, help="CSV file of the stock, read on the first run only"
    ),
    "--customer-file": dict(
        required=True,
        help="CSV file of the existing customers, read on the first run only",
    ),
    "--namespace": dict(required=True, help="the warehouse's name in the catalog"),
    "--location": dict(
        help="folder of the warehouse's tables; by default the namespace's own"
    ),
    "--topics": dict(required=True, help=f"a folder, or {KAFKA_SCHEME}host:port"),
    "--to-topics": dict(
        required=True, help="where the output goes, in the same form as --topics"
    ),
    "--kafka-option": dict(
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="option of the Kafka connector",
    ),
    "--database": dict(required=True, help="JDBC URL"),
    "--also-to": dict(
        dest="database",
        help="JDBC URL of a database that gets every cycle's core rows too",
    ),
    "--jdbc-options": dict(
        type=Path,
        metavar="FILE",
        help="lines of NAME=VALUE, such as the user and password",
    ),
    "--split-by": dict(
        help="a numeric or time column by whose ranges the table is read in parallel"
    ),
    "--progress": dict(
        required=True, help="folder in which the stream keeps its progress"
    ),
    "--every": dict(
        help="keep running at an interval such as '1 minute', instead of stopping when caught up"
    ),
    "--limit": dict(
        type=int,
        default=DEFAULT_CYCLE_LIMIT,
        help="the most messages of a topic in one cycle",
    ),
    "--customer": dict(type=int, help="a customer id"),
    "--copy": dict(type=int, help="a copy id"),
    "--feed-mode": dict(
        choices=feeds.FEED_MODES,
        default=feeds.REVIEWS_WITH_SCORES,
        help="which ratings to send",
    ),
    "--as-of": dict(
        type=date.fromisoformat,
        default=date.today(),
        help="the day on which ages are taken",
    ),
    "--output": dict(
        help="folder for the whole result as CSV; without it, the first rows are shown"
    ),
}
_WAREHOUSE_ARGS = ("--namespace", "--location")
_TOPIC_ARGS = ("--topics", "--kafka-option")
_CONSUMER_ARGS = (
    *_TOPIC_ARGS,
    "--stock-file",
    "--customer-file",
    *_WAREHOUSE_ARGS,
    "--progress",
    "--limit",
)
_COMMANDS: dict[Command, tuple[str, ...]] = {
    load: ("--delivery", *_WAREHOUSE_ARGS),
    publish: ("--delivery", "--log", *_WAREHOUSE_ARGS, *_TOPIC_ARGS, "--feed-mode"),
    deduplicate: (*_TOPIC_ARGS, "--to-topics", "--progress", "--every"),
    ingest: (*_CONSUMER_ARGS, "--every", "--also-to", "--jdbc-options"),
    takeover: (*_CONSUMER_ARGS, "--log", "--every", "--as-of"),
    recover: _WAREHOUSE_ARGS,
    desk: (*_WAREHOUSE_ARGS, "--customer", "--copy", "--as-of", "--output"),
    star: (*_WAREHOUSE_ARGS, "--as-of"),
    refresh: (*_CONSUMER_ARGS, "--as-of"),
    ledger: ("--log", *_WAREHOUSE_ARGS),
    pull: ("table", "--database", "--jdbc-options", "--split-by", *_WAREHOUSE_ARGS),
    push: ("table", "--database", "--jdbc-options", *_WAREHOUSE_ARGS),
    sql: ("question", *_WAREHOUSE_ARGS, "--output"),
    query: ("name", "--data", "--output"),
    store: ("name", "--data", *_WAREHOUSE_ARGS),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command is None:
        for name, query_fn in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")
        return 0
    return arguments.command(spark or build_session(), arguments) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lendhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENT_SPECS[name])
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def _create_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, arguments.namespace, arguments.location)


def _create_topics_client(
    spark: SparkSession, address: str, arguments: argparse.Namespace
) -> Topics:
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopics(spark, address)
    return KafkaTopics(
        spark, address.removeprefix(KAFKA_SCHEME), _options(arguments.kafka_option)
    )


def _create_database_client(
    spark: SparkSession, arguments: argparse.Namespace
) -> Database:
    lines = (
        arguments.jdbc_options.read_text(encoding="utf-8").splitlines()
        if arguments.jdbc_options
        else []
    )
    return Database(spark, arguments.database, _options(lines))


def _options(assignments: Sequence[str]) -> dict[str, str]:
    return dict(assignment.split("=", 1) for assignment in assignments if assignment)


def _read_transaction_log(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    return spark.read.schema(schemas.LOAN_TRANSACTIONS.schema).parquet(arguments.log)


def _report_load_results(results: Sequence[delivery.LoadedFile]) -> int:
    for result in results:
        print(
            f"{result.table}: failed, {result.error}"
            if result.error
            else f"{result.table}: {result.rejected_count} rejected"
        )
    return int(any(result.error for result in results))


def _show_or_export(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        print(delimited.export_csv(df, arguments.output))
    else:
        df.show()
