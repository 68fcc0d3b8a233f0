"""Approximate jobs stay within their stated error bounds of the exact answers computed with Spark."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from enrichgate.plans import access
from enrichgate.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.01")


def _within(est, exact):
    return est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact


def test_distinct_callers(spark, folder):
    got = {(r["day"], r["operation"]): r["est_callers"] for r in access.approx_distinct_callers(spark, folder).collect()}
    audited = access.audited_requests(spark, folder, user_columns=()).where(F.col("status") == "ok")
    exact = {
        (r["day"], r["operation"]): r["n"]
        for r in audited.groupBy(F.to_date("ts").alias("day"), "operation")
        .agg(F.countDistinct("username").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)
