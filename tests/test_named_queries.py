"""Compare each named query with its reference SQL statement, where one exists."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from earnlens.plans import sql
from earnlens.plans.catalog import NAMED_QUERIES
from tests.support import assert_results_equal, get_data_folder, run_sql

STATEMENTS = {name: name for name in NAMED_QUERIES if name in sql.names()}
STATEMENTS["stream_monthly_bars"] = "monthly_ohlcv"


@pytest.fixture(scope="module")
def started(spark, request):
    """Yield a future per selected query, run concurrently because none saturates the Spark session."""
    selected_tests = (
        item for item in request.session.items if "started" in item.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(NAMED_QUERIES[name], spark, get_data_folder("sf0.01"))
            for name in (item.callspec.params["name"] for item in selected_tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(started, name):
    expected = run_sql(get_data_folder("sf0.01"), sql.statement(STATEMENTS[name]))
    assert expected.num_rows > 0
    assert_results_equal(started[name].result(), expected)


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in NAMED_QUERIES.values())


@pytest.mark.parametrize("document", ["README.md", "docs/queries.md"])
def test_documentation_lists_every_query(document):
    text = (Path(__file__).parent.parent / document).read_text(encoding="utf-8")
    assert [name for name in NAMED_QUERIES if f"`{name}`" not in text] == []
