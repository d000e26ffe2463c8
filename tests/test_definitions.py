"""Test that every named query with a SQL definition returns exactly the same rows as that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from patronage.catalog import discover_queries, sql_definitions
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
SQL_DEFINED_QUERIES = [name for name in QUERIES if name in sql_definitions()]
RANGE_PARTITIONED_QUERIES = [
    "late_transactions",
    "segment_value_profile",
    "quantile_rfm_scores",
    "revenue_concentration",
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward):
    """Run the selected comparisons concurrently, since a query on tiny tables uses only one core."""

    def compare(name):
        assert_matches_sql(QUERIES[name](spark.newSession(), awkward), name, awkward)

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in selected_names}


@pytest.mark.parametrize("name", SQL_DEFINED_QUERIES)
def test_matches_sql_on_edge_case_tables(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name", ["customer_analysis", "rfm_segments", *RANGE_PARTITIONED_QUERIES]
)
def test_matches_sql_on_sample_data_with_many_partitions(
    spark, small, like_a_cluster, name
):
    assert_matches_sql(QUERIES[name](spark, small), name, small)


def test_every_query_has_docstring_and_requires_only_spark_and_input_root():
    for query in QUERIES.values():
        required = [
            p.name
            for p in inspect.signature(query).parameters.values()
            if p.default is p.empty
        ]
        assert required == ["spark", "input_root"]
        assert inspect.getdoc(query)
