"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

import inspect

import pytest

from keyedflow.plans import reference_sql, reference_sql_names
from keyedflow.plans.catalog import BATCH_JOBS
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

NAMES = reference_sql_names()


def _run(spark, name, tables_dir, rows_per_block=None):
    fn = BATCH_JOBS[name]
    if rows_per_block and "rows_per_block" in inspect.signature(fn).parameters:
        return fn(spark, tables_dir, rows_per_block=rows_per_block)
    return fn(spark, tables_dir)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_dir, name):
    cols, want = duckdb_rows(small_dir, reference_sql(name))
    df = _run(spark, name, small_dir)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), want, name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables_in_small_blocks(spark, odd_dir, name):
    """Nulls, copies and repeated keys, with the block-split scans forced on."""
    _, want = duckdb_rows(odd_dir, reference_sql(name))
    df = _run(spark, name, odd_dir, rows_per_block=500)
    assert_same_rows(spark_rows(df), want, name)
