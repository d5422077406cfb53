"""Test that every job with a SQL specification returns exactly the same rows as the SQL.

Also check that no job's plan uses a Cartesian product or sorts all rows in a single partition.
"""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from coachyard.catalog import has_sql, jobs, load_sql
from tests.support import assert_same_rows, run_sql, sample_folder

JOBS_WITH_SQL_SPEC = [name for name in jobs() if has_sql(name)]
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|FlatMapGroups"
    r"|Sort \[.*\n.*Exchange SinglePartition"
)


def assert_scalable(df: DataFrame) -> None:
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    assert not UNSCALABLE_PLAN_PATTERN.search(plan.getvalue())


@pytest.fixture
def run(spark, monkeypatch):
    """Provide a job runner that asserts the job's writes and result have scalable plans."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def patched_init(writer: DataFrameWriter, df: DataFrame) -> None:
        written_dfs.append(df)
        original_init(writer, df)

    def run_job(name: str, source: str) -> DataFrame:
        result_df = jobs()[name](spark, source)
        for df in (*written_dfs, result_df):
            assert_scalable(df)
        return result_df

    monkeypatch.setattr(DataFrameWriter, "__init__", patched_init)
    return run_job


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT rank() OVER (ORDER BY -id) FROM range(9)",
        "SELECT * FROM range(9), range(9)",
    ],
)
def test_detects_unscalable_plan(spark, sql):
    with pytest.raises(AssertionError):
        assert_scalable(spark.sql(sql))


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_matches_sql_on_sample_data(run, name):
    source = sample_folder("sf0.01")
    assert_same_rows(run(name, source), run_sql(source, load_sql(name)))


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_matches_sql_on_edge_cases_with_large_scale_plan(
    run, awkward, configure, small_slices, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    expected = run_sql(awkward, load_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(run(name, awkward), expected)


@pytest.mark.parametrize("name", jobs())
def test_handles_empty_input(run, make_station, name):
    source = make_station()
    result_df = run(name, source)
    if has_sql(name):
        assert_same_rows(result_df, run_sql(source, load_sql(name)))
    else:
        assert result_df.isEmpty()
