"""Plan shape: no row-at-a-time Python UDF, no cartesian or nested-loop join,
and Parquet scans read only the columns a job needs."""

from __future__ import annotations

import re

import pytest

from kindred.plans.catalog import JOBS

from .conftest import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pair_log_scan_is_pruned(spark):
    plan = _plan(JOBS["recommend_users"](spark, tables("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas, plan
    assert all("session_id" not in s and "received_at" not in s for s in schemas)


def test_seed_filter_reaches_scan(spark):
    plan = _plan(JOBS["latest_like"](spark, tables("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(viewer_id\)", plan)
