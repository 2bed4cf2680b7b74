"""Every query that has a reference SQL statement must return exactly the same result as that statement."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from speclink.jobs import queries as jobs
from speclink.plans.intake import queries as intake
from speclink.plans.linkage import queries as linkage
from speclink.plans.master import queries as master
from speclink.plans.reports import queries as reports
from speclink.plans.specimens import queries as specimens
from speclink.plans.studies import queries as studies
from speclink.statements import Statements
from tests.support import assert_same_rows, to_multiset

QUERIES = {
    name: query
    for module in (intake, specimens, linkage, master, reports, studies, jobs)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
QUERIES_WITH_SQL = [name for name in QUERIES if name in Statements()]


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures of the selected queries' columns and rows, run concurrently as each mostly idles on small data."""

    def run_query(name):
        df = QUERIES[name](spark, data_dir)
        return df.columns, to_multiset(df)

    selected_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in selected_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, results, sql):
    columns, rows = results[name].result()
    assert sorted(columns) == sorted(sql.table(name).columns)
    assert rows, "the test data should give every query something to return"
    assert_same_rows(rows, to_multiset(sql.rows(name, *columns)))
