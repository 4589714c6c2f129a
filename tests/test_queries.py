"""Test the catalog queries against their reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom.plans import reports
from orderloom.plans.catalog import get_all_queries, get_reference_sql
from tests.support import assert_matches_sql, run_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

TIMELINE_QUERIES = [
    "csv_file_validation",
    "customer_address_history",
    "delivery_time_by_city",
    "scd2_apply",
    "scd2_apply_batches",
    "scd2_interval_audit",
    "scd2_point_in_time",
    "scd2_repair",
    "scd3_apply",
    "status_transitions",
    "stream_scd2_history",
    "stream_stalled_orders",
]


@pytest.fixture(scope="module")
def comparisons():
    """Cache completed comparison futures by test function and query name."""
    return {}


@pytest.fixture
def check(request, spark, comparisons):
    """Return a function that compares a query with its reference SQL on a data directory.

    Spark is mostly idle on small tables, so the first parametrized case of a test runs all of its
    selected cases in a thread pool. Each case then reports its own result.
    """
    test_func = request.function

    def compare(name, data_dir):
        query = QUERIES[name]
        assert_matches_sql(
            query(spark, str(data_dir)), data_dir, get_reference_sql(query)
        )

    def check_query(name, data_dir):
        if test_func not in comparisons:
            cases = [
                item for item in request.session.items if item.function is test_func
            ]
            names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(6) as pool:
                comparisons[test_func] = {
                    n: pool.submit(compare, n, data_dir) for n in names
                }
        comparisons[test_func][name].result()

    return check_query


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(name, check, data_root):
    check(name, data_root / "sf0.01")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables(name, check, awkward_dir):
    check(name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_empty_tables(name, check, empty_dir):
    check(name, empty_dir)


@pytest.mark.parametrize("slicing", ["sliced"], indirect=True)
@pytest.mark.parametrize("name", TIMELINE_QUERIES)
def test_splitting_skewed_keys_preserves_results(name, check, awkward_dir, slicing):
    check(name, awkward_dir)


@pytest.mark.parametrize(
    "query, sort_columns",
    [
        (reports.top_customers, ["number", "customer_name"]),
        (reports.top_payment_methods, ["total", "payment_method"]),
        (reports.revenue_by_city, ["total"]),
        (reports.orders_by_year, ["order_by_year"]),
        (reports.orders_by_hour, ["hour_order"]),
        (reports.orders_by_month_year_sum, ["month_order"]),
        (reports.orders_by_calendar_month, ["orders_per_month"]),
    ],
)
def test_report_sort_order_matches_sql(query, sort_columns, spark, awkward_dir):
    actual = [
        tuple(row[c] for c in sort_columns)
        for row in query(spark, awkward_dir).collect()
    ]
    assert (
        actual
        == run_sql(awkward_dir, get_reference_sql(query))
        .select(*sort_columns)
        .fetchall()
    )
