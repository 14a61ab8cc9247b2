"""Test the built-in queries against their reference SQL and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.helpers import assert_same_rows
from tests.result_columns import RESULT_COLUMNS
from tests.statements import QUERIES, STATEMENTS, run_sql

REPORTS = ("market_report", "collect_enrich_report")


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Yield query futures for the selected tests. Small jobs mostly wait, so run them concurrently."""

    def run_query(name, dataset):
        return QUERIES[name](spark, folders[dataset]).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.parent is request.node
    ]
    pool = ThreadPoolExecutor(6)
    unique_cases = dict.fromkeys((case["name"], case["tables"]) for case in cases)
    yield {case: pool.submit(run_query, *case) for case in unique_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, folders, name, tables):
    result = results[name, tables].result()
    expected = run_sql(folders[tables], STATEMENTS[name])
    assert result.column_names == expected.column_names
    assert expected.num_rows > 0 or tables == "empty"
    assert_same_rows(result, expected.to_pylist())


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - {*STATEMENTS, *REPORTS}))
def test_empty_input_returns_no_rows(results, name, tables):
    assert results[name, tables].result().num_rows == 0


@pytest.mark.parametrize(("name", "tables"), [(name, "empty") for name in REPORTS])
def test_report_on_empty_input_has_only_fixed_panels(results, name, tables):
    panels = set(results[name, tables].result()["panel"].to_pylist())
    assert panels == {"null_profile", "experience_counts", "salary_box_by_experience"}


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", RESULT_COLUMNS)
def test_result_has_expected_schema(results, name, tables):
    schema = from_arrow_schema(results[name, tables].result().schema)
    actual_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
    assert actual_ddl == RESULT_COLUMNS[name]
