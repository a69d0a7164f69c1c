"""Check that each query with a SQL definition matches that definition's results on sample, edge-case and empty inputs."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from importlib import import_module
from pathlib import Path

import pyarrow as pa
import pytest

from mintmark.definitions import render_definition, statement_files
from tests.markets import awkward_market
from tests.support import assert_same_rows, run_sql, write_inputs

PACKAGES = ("plans", "models", "quality", "reports", "analytics", "streaming")
QUERIES = {
    name: query
    for package in PACKAGES
    for name, query in inspect.getmembers(
        import_module(f"mintmark.{package}.queries"), inspect.isfunction
    )
    if name in statement_files()
}
RESULT_TYPES = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_types.txt").open()
    if ": " in line
)


@pytest.fixture(scope="module")
def folders(sample_folder, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_folder,
        "awkward": write_inputs(tmp_path_factory.mktemp("awkward"), **awkward_market()),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future for each selected test case. Queries run concurrently because small jobs leave most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_its_statement
    ]

    def run_query(name: str, inputs: str) -> pa.Table:
        result_df = QUERIES[name](spark, folders[inputs])
        assert [dtype for _, dtype in result_df.dtypes] == RESULT_TYPES[name].split()
        return result_df.toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["inputs"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("inputs", ["sample", "awkward", "empty"])
def test_query_matches_its_statement(results, folders, name, inputs):
    assert_same_rows(
        results.pop((name, inputs)).result(),
        run_sql(render_definition(name), folders[inputs]),
    )


@pytest.mark.parametrize(
    ("actual", "expected"),
    [
        ([1, 1, 2], [1, 2, 2]),
        ([1.0], [1.000001]),
        ([0.0, None], [0.0, 0.0]),
        ([Decimal("1e-18")], [Decimal("2e-18")]),
    ],
)
def test_assert_same_rows_detects_small_differences(actual, expected):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"x": actual}), pa.table({"x": expected}))
