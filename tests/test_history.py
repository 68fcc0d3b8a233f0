"""Account history, daily balances and changes between exports, compared with SQL and with one run over everything."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from enrichgate.plans import history
from enrichgate.session import work_folder
from enrichgate.sources.tables import read_table
from tests.conftest import duckdb_views, row_bag

JOBS = {
    "account_history": (history.account_history, history.ACCOUNT_HISTORY_SQL),
    "balances_daily": (history.balances_daily, history.BALANCES_DAILY_SQL),
    "export_updates": (history.export_updates, history.EXPORT_UPDATES_SQL),
}


@pytest.mark.parametrize("folder", ["small_folder", "odd_folder"])
@pytest.mark.parametrize("job", JOBS)
def test_jobs_equal_their_sql(spark, job, folder, request):
    folder = request.getfixturevalue(folder)
    run, sql = JOBS[job]
    got, want = run(spark, folder).toPandas(), duckdb_views(folder).execute(sql).df()
    assert len(got) and list(got.columns) == list(want.columns)
    assert row_bag(got, got.columns) == row_bag(want, got.columns)


def test_history_grows_by_late_and_repeated_changes(spark, odd_folder):
    accounts, changes = (read_table(spark, odd_folder, t) for t in ("accounts", "account_changes"))
    path = work_folder(spark, "history-test")
    late = F.pmod(F.xxhash64("version"), F.lit(3)) == 0
    history.update_history(accounts, changes.where(~late), path, buckets=8)
    grown = sorted(map(str, history.update_history(accounts, changes.where(late), path, buckets=8).collect()))
    assert grown == sorted(map(str, history.account_periods(accounts, changes).collect()))
    assert grown == sorted(map(str, history.update_history(accounts, changes, path, buckets=8).collect()))


def test_periods_do_not_depend_on_blocks(spark, odd_folder):
    accounts, changes = (read_table(spark, odd_folder, t) for t in ("accounts", "account_changes"))
    whole, cut = (sorted(map(str, history.account_periods(accounts, changes, n).collect())) for n in (10**9, 1000))
    assert whole == cut


def test_day_blocks_cover_each_day_once(spark):
    spans = spark.range(20).selectExpr("cast(id as int) a").join(spark.range(21).selectExpr("cast(id as int) b"), F.lit(True))
    for a, b, blocks in spans.select("a", "b", history.day_blocks(F.col("a"), F.col("b"), 5)).collect():
        days = [d for level, block in blocks for d in range(block << level, (block + 1) << level)]
        assert sorted(days) == list(range(a, b))
