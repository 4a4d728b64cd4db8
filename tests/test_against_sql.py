"""Verify that each query with a reference SQL statement returns the same columns, types and rows.

On the messy dataset, every query reads the raw extracts. On the sample and empty datasets,
queries that support a materialized star schema read from it instead.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from lanewise.commands import commands
from lanewise.jobs.star_schema import run_star_schema_job
from lanewise.sources.raw import raw_path, read_raw
from tests.comparing import STATEMENTS, assert_matches_sql

COMMANDS = commands()


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """Run the selected comparisons concurrently, since Spark overhead dominates on tables this small."""
    test_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    raw_dirs = {
        case["data"]: request.getfixturevalue(case["data"]) for case in test_cases
    }
    star_dirs = {
        data: str(tmp_path_factory.mktemp(data) / "star")
        for data in raw_dirs.keys() - {"messy"}
    }
    for data, star_dir in star_dirs.items():
        read_raw(spark, raw_dirs[data], "dashboard_filters").write.parquet(
            raw_path(star_dir, "dashboard_filters")
        )
        run_star_schema_job(spark, raw_dirs[data], star_dir)

    def run_comparison(query, data):
        session = spark.newSession()
        session.sql(f"CREATE DATABASE {data}_{query}")
        session.catalog.setCurrentDatabase(f"{data}_{query}")
        use_star_schema = (
            data in star_dirs
            and "data_dir" in inspect.signature(COMMANDS[query]).parameters
        )
        result_df = COMMANDS[query](
            session, star_dirs[data] if use_star_schema else raw_dirs[data]
        )
        assert_matches_sql(result_df, query, raw_dirs[data])

    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["data"]): pool.submit(run_comparison, **case)
        for case in test_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["messy", "empty", "small"])
@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_its_sql(comparisons, query, data):
    comparisons[query, data].result()
