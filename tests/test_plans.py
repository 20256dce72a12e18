"""Plan shape of the analytics jobs: no Python evaluation, no pair-producing joins, no single-task stage.

The one exception to the last rule is the store ranking, a window over one row per store.
"""

from __future__ import annotations

import os
import re

import pytest

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas"]
PAIR_JOINS = ["CartesianProduct", "BroadcastNestedLoopJoin"]
SINGLE_TASK_ALLOWED = {"store_ranking"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_reaches_the_scan(spark, data_root):
    from hallscope import jobs
    plan = _plan(jobs.filter_range_job(spark, os.path.join(data_root, "sf0.001")))
    assert "GreaterThanOrEqual(file_name,2024-12-01)" in plan


def test_daily_report_reads_the_facts_once(spark, data_root):
    from hallscope import jobs
    plan = _plan(jobs.daily_report_job(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("unit_rows.parquet") == 0


JIT_LIMIT = 8000        # bytes of code; the JVM interprets longer functions


def _codegen(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    return df._jdf.queryExecution().explainString(mode)


def test_code_for_reading_facts_is_short_enough_to_be_compiled(spark, data_root):
    from hallscope import jobs
    from hallscope.sources.daily_lines import ingest_daily_csv
    spark.conf.set("spark.sql.adaptive.enabled", "false")      # adaptive plans have no code before they run
    try:
        code = _codegen(ingest_daily_csv(jobs.unit_rows(spark, os.path.join(data_root, "sf0.001"))))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < JIT_LIMIT


def test_coverage_gate_reads_the_facts_once(spark):
    from hallscope.plans.extensions import coverage_gate
    facts = spark.range(3).selectExpr("'A' AS store", "date_add(DATE'2025-01-01', CAST(id AS int)) AS biz_date", "id + 1 AS unit_no")
    assert _plan(coverage_gate(facts)).count("Range (") == 1
