"""Helpers for running SQL over the input tables and for comparing results."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from starmatch.plans.staging import (
    literal_table,
    new_scratch_path,
    scratch_scope,
    get_shared_folder,
)
from starmatch.queries.evaluation_sql import HELD_OUT
from starmatch.queries.shared_sql import USABLE_RATINGS
from starmatch.sources.tables import SCHEMAS

# Thresholds low enough that a few dozen rows exercise every code path for hubs and hot keys.
FORCE_SKEW_CONFIG = {
    "spark.starmatch.hubDegree": 8,
    "spark.starmatch.hotKeyRows": 20,
    "spark.starmatch.taskRows": 5_000,
}
# Matches joins without a join key, row-at-a-time Python UDFs, and single-partition windows or sorts.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Sort \[.*\n.*Exchange SinglePartition"
)


def parametrize_slow_queries(
    queries: Iterable[Callable], *always_run: str
) -> pytest.MarkDecorator:
    """Parametrize a test by ``query``. Without ``--slow``, it runs only for the queries named in ``always_run``."""
    marks = {
        query: [] if query.__name__ in always_run else [pytest.mark.slow]
        for query in queries
    }
    return pytest.mark.parametrize(
        "query",
        [pytest.param(query, id=query.__name__, marks=marks[query]) for query in marks],
    )


def get_data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(tables_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for name in SCHEMAS:
            path = Path(tables_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
):
    """Assert that the rows match in any order. Floats may differ by ``tolerance``, but an expected zero must be exact."""
    actual = to_tuples(actual) if isinstance(actual, (DataFrame, pa.Table)) else actual
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    mismatches = [
        (got, want)
        for got, want in zip(actual, expected)
        if not _values_match(got, want, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ ({len(expected)} expected), first {mismatches[:3]}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, tables_dir: str, statement: str) -> int:
    """Assert that the column names, types and rows match the SQL result, and return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(tables_dir, statement)
    assert _describe_schema(actual) == _describe_schema(expected)
    assert_rows_equal(actual, to_tuples(expected))
    return actual.num_rows


def make_ratings_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Raw ratings from ``(user_id, business_id, stars)``, numbered in the order given."""
    return literal_table(
        spark,
        [(rating_id, *row) for rating_id, row in enumerate(rows, 1)],
        SCHEMAS["ratings"],
    )


def make_requests_df(spark: SparkSession, pairs: Sequence[tuple]) -> DataFrame:
    rows = [(request_id, *pair) for request_id, pair in enumerate(pairs, 1)]
    return literal_table(
        spark, rows, "request_id BIGINT, user_id STRING, business_id STRING"
    )


def rmse(pairs: Iterable[tuple[float, float]]) -> float:
    squared_errors = [(predicted - actual) ** 2 for predicted, actual in pairs]
    return math.sqrt(sum(squared_errors) / len(squared_errors))


def load_held_out_stars(tables_dir: str) -> dict[int, float]:
    return dict(to_tuples(run_sql(tables_dir, HELD_OUT)))


def compute_relative_rmse(predictions: Mapping[int, float], tables_dir: str) -> float:
    """Return the RMSE of ``predictions`` (keyed by request ID) divided by the RMSE of a global-mean baseline."""
    ((mean,),) = to_tuples(
        run_sql(tables_dir, f"SELECT avg(stars) FROM ({USABLE_RATINGS})")
    )
    actual = load_held_out_stars(tables_dir)
    pairs = [
        (prediction, actual[request_id])
        for request_id, prediction in predictions.items()
        if request_id in actual
    ]
    assert len(pairs) >= 1_000
    return rmse(pairs) / rmse((mean, stars) for _, stars in pairs)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def count_staged_rows(spark: SparkSession, step: Callable[[], object]) -> int:
    """Run ``step`` and count the rows in all tables it leaves in the scratch folder."""
    with scratch_scope(spark):
        step()
        folder = Path(new_scratch_path(spark, "any").removeprefix("file://")).parent
        return sum(
            pq.read_metadata(file).num_rows for file in folder.rglob("part-*.parquet")
        )


def count_scratch_rows(spark: SparkSession) -> int:
    """Count the rows in all tables currently in the shared folder."""
    folder = Path(get_shared_folder(spark).removeprefix("file://"))
    return sum(
        pq.read_metadata(file).num_rows for file in folder.rglob("part-*.parquet")
    )


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all cached blocks and shuffle outputs to simulate losing every executor."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _describe_schema(table: pa.Table) -> list[tuple[str, str]]:
    def describe_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, describe_type(field.type)) for field in table.schema]


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float) and expected != 0:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
