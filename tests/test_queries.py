"""Test every built-in query on the sample tables plus edge-case rows, and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest

from stackmine.queries import sql
from stackmine.queries.catalog import all_queries
from stackmine.sources.tables import SCHEMAS
from tests import brute_force
from tests.brute_force.data import InputTables
from tests.compare import assert_same_rows
from tests.tables import write_tables

IMPORT_BASED_REFERENCES = {
    "dependency_closure": "closure_of_imports",
    "install_order": "install_order_of_imports",
    "infer_with_added_systems": "conda_dockerfiles_of_imports",
}


@pytest.fixture(scope="module")
def database(data):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data.folder}/{table}.parquet").create_view(table)
        project_ids, module_names, _ = zip(*brute_force.inference.project_imports(data))
        connection.register(
            "parsed_imports",
            pa.table({"project_id": project_ids, "module_name": module_names}),
        )
        yield connection


@pytest.fixture(scope="module")
def no_data(tmp_path_factory):
    return InputTables(write_tables(tmp_path_factory.mktemp("empty"), {}))


def _prefetch_query_results(request, spark, data):
    """Submit the query of each selected test that uses the requesting fixture to a thread pool, and return futures by name."""

    def run_query(name):
        return all_queries()[name](spark, data.folder).toArrow()

    selected_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    request.addfinalizer(lambda: pool.shutdown(cancel_futures=True))
    return {
        name: pool.submit(run_query, name)
        for name in (test.callspec.params["name"] for test in selected_tests)
    }


@pytest.fixture(scope="module")
def results(request, spark, data):
    return _prefetch_query_results(request, spark, data)


@pytest.fixture(scope="module")
def empty_results(request, spark, no_data):
    return _prefetch_query_results(request, spark, no_data)


@pytest.mark.parametrize("name", all_queries())
def test_query_matches_brute_force_and_reference_sql(data, database, results, name):
    result = results[name].result()
    assert result.num_rows
    brute_force.check(name, data, result)
    if (statement_name := IMPORT_BASED_REFERENCES.get(name, name)) in sql.names():
        expected = database.sql(sql.build_statement(statement_name))
        assert expected.columns == result.column_names
        assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize("name", all_queries())
def test_query_handles_empty_tables(no_data, empty_results, name):
    brute_force.check(name, no_data, empty_results[name].result())
