"""Check that every query with a plain SQL definition returns the same rows and schema as that SQL in DuckDB."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

import dockscout
from dockscout.catalog import get_all_queries
from tests.helpers import also_on_odd_city, assert_same_rows

QUERIES = get_all_queries()
SQL_DEFINITIONS = {
    name.lower(): statement
    for module in pkgutil.walk_packages(dockscout.__path__, "dockscout.")
    if module.name.endswith("_sql")
    for name, statement in vars(importlib.import_module(module.name)).items()
    if name.lower() in QUERIES
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Map each selected query to a future of its schema and rows.

    Small queries leave most cores idle, so they run concurrently.
    """

    def run_query(name):
        df = QUERIES[name](spark, data_dir)
        return df.schema, df.collect()

    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(selected)}


@also_on_odd_city
@pytest.mark.parametrize("name", sorted(SQL_DEFINITIONS))
def test_query_matches_sql_definition(results, duck, name):
    (schema, rows), expected = (
        results[name].result(),
        duck.sql(SQL_DEFINITIONS[name]).to_arrow_table(),
    )
    assert (
        schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_same_rows(rows, [row.values() for row in expected.to_pylist()])
