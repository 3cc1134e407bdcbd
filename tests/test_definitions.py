"""Check that each deterministic query matches its SQL definition and keeps the schema and unique key users rely on.

`result_shapes.txt` lists each query followed by its columns as `name:type`, with key columns prefixed by `*`.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from inspect import signature
from pathlib import Path

import pytest

from lendhouse.operators.ordering import MIN_SLICE_ROWS_SETTING
from lendhouse.plans import definitions
from lendhouse.plans.catalogue import discover_queries
from lendhouse.sources.warehouse import Warehouse
from tests.support import to_multiset, connect_duckdb

QUERIES = discover_queries()
QUERIES_WITH_DEFINITIONS = [
    name for name in QUERIES if name in definitions.list_definitions()
]
WAREHOUSE_QUERIES = [
    name
    for name in QUERIES_WITH_DEFINITIONS
    if "warehouse" in signature(QUERIES[name]).parameters
]
SHAPES = {
    entry.split()[0]: entry.split()[1:]
    for entry in re.split(
        r"\n(?=\S)", Path(__file__).with_name("result_shapes.txt").read_text()
    )
}


def on_exported_tables(spark, query, exported_dir, odd_dir):
    return exported_dir, query(spark, exported_dir)


def on_odd_rows_with_hot_groups_sliced(spark, query, exported_dir, odd_dir):
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "2")
    return odd_dir, query(spark, odd_dir)


def on_a_second_run_into_the_same_warehouse(spark, query, exported_dir, odd_dir):
    warehouse = Warehouse.scratch(spark)
    query(spark, odd_dir, warehouse=warehouse)
    return odd_dir, query(spark, odd_dir, warehouse=warehouse)


CASES = [
    *[(name, on_exported_tables) for name in QUERIES_WITH_DEFINITIONS],
    *[(name, on_odd_rows_with_hot_groups_sliced) for name in QUERIES_WITH_DEFINITIONS],
    *[(name, on_a_second_run_into_the_same_warehouse) for name in WAREHOUSE_QUERIES],
]


@pytest.fixture(scope="module")
def runs(request, spark, data_root, odd_dir):
    """Run the selected cases concurrently in separate sessions, since one small query leaves most cores idle."""

    def run_case(name, scenario):
        data_dir, result_df = scenario(
            spark.newSession(), QUERIES[name], str(data_root / "sf0.001"), odd_dir
        )
        return data_dir, result_df.dtypes, to_multiset(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["scenario"]): pool.submit(run_case, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "scenario"), CASES)
def test_query_matches_sql_definition(runs, name, scenario):
    data_dir, dtypes, rows = runs[name, scenario].result()
    expected = connect_duckdb(data_dir).sql(definitions.build_sql(name))
    assert [column for column, _ in dtypes] == list(expected.columns)
    assert rows == to_multiset(expected.fetchall())
    assert (
        rows or scenario is on_exported_tables
    ), "the odd library should give every query some rows"
    if name in SHAPES:
        assert [":".join(column) for column in dtypes] == [
            column.lstrip("*") for column in SHAPES[name]
        ]
        key_indices = [
            i for i, column in enumerate(SHAPES[name]) if column.startswith("*")
        ]
        assert (
            not key_indices
            or len({tuple(row[i] for i in key_indices) for row in rows}) == rows.total()
        )
