"""Tests that compare query results with independently written reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest

from lakeworks.cli import get_public_functions
from lakeworks.plans.atm import queries as atm
from lakeworks.plans.atm import sql as atm_sql
from lakeworks.plans.clicks import queries as clicks
from lakeworks.plans.clicks import sql as clicks_sql
from lakeworks.plans.retail import queries as retail
from lakeworks.plans.retail import sql as retail_sql
from lakeworks.plans.rides import queries as rides
from lakeworks.plans.rides import sql as rides_sql
from lakeworks.workspace import as_table, materialize
from tests.support.comparison import assert_matches_sql

_PACKAGES = [
    (atm, atm_sql),
    (rides, rides_sql),
    (clicks, clicks_sql),
    (retail, retail_sql),
]
# A query's reference SQL, if any, is the constant with the same name in upper case.
QUERIES = {
    name: (query, getattr(sql_module, name.upper(), None))
    for query_module, sql_module in _PACKAGES
    for name, query in get_public_functions(query_module).items()
}
QUERIES_WITH_REFERENCE_SQL = [
    name for name, (_, reference_sql) in QUERIES.items() if reference_sql
]


def assert_efficient_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def with_plan_check(action):
    def wrapper(df, *args, **kwargs):
        assert_efficient_plan(df)
        return action(df, *args, **kwargs)

    return wrapper


def check(spark, name, data_dir):
    query, reference_sql = QUERIES[name]
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, reference_sql, data_dir)
    assert_efficient_plan(result_df)


@pytest.fixture(scope="module", autouse=True)
def inner_plans(spark):
    """Check the physical plan of each intermediate DataFrame that a query checkpoints or writes."""
    df_class = type(spark.range(0))
    checkpoint, write = map(with_plan_check, (df_class.checkpoint, df_class.write.fget))
    with patch.multiple(df_class, checkpoint=checkpoint, write=property(write)):
        yield


def test_plan_check_detects_materialized_cross_join(spark):
    for materialize_fn in (materialize, as_table):
        with pytest.raises(AssertionError):
            materialize_fn(spark.range(2).crossJoin(spark.range(2).toDF("other")))


@pytest.fixture(scope="module")
def checks(request, spark, data):
    """Run the selected comparisons on four threads, as one query this small leaves cores idle."""
    selected_items = [
        item for item in request.session.items if "checks" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, dataset): pool.submit(check, spark, name, data[dataset])
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sf0.01", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(checks, name, tables):
    checks[name, tables].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_REFERENCE_SQL]
)
def test_models_and_estimates_return_no_rows_for_empty_input(spark, data, name):
    query, _ = QUERIES[name]
    assert query(spark, data["empty"]).collect() == []
