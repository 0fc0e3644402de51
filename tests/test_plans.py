"""Plan shape: built-in jobs stay on the JVM, spread over partitions and push filters to the scan."""

import re

import pytest

from keyedflow.plans.catalog import BATCH_JOBS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_high_route_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(BATCH_JOBS["select_high"](spark, small_dir))
    assert "PushedFilters: [IsNotNull(temperature), GreaterThan(temperature,30.0)]" in plan


def test_projection_reads_only_needed_columns(spark, small_dir):
    plan = _plan(BATCH_JOBS["project_id_temperature"](spark, small_dir))
    assert "ReadSchema: struct<seq:bigint,id:string,temperature:double>" in plan


def test_outliers_count_the_readings_once(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shows in the plan which shuffles are shared
    try:
        plan = _plan(BATCH_JOBS["outlier_readings_job"](spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    # One read for the medians and one for the rows to return.
    assert plan.count("FileScan parquet") == 2
    assert len(re.findall(r"[+:]- Exchange ", plan)) < 20
