"""Account changes applied to the account table and to exported key files."""

from __future__ import annotations

import pytest

from enrichgate.plans import changes
from enrichgate.session import work_folder
from tests.conftest import duckdb_views, row_bag


def test_refresh_twice_gives_the_same_table(spark, small_folder):
    path = work_folder(spark, "refresh-test")
    first = sorted(map(str, changes.accounts_refresh(spark, small_folder, path).collect()))
    assert sorted(map(str, changes.accounts_refresh(spark, small_folder, path).collect())) == first


def test_second_run_exports_nothing(spark, small_folder):
    out = work_folder(spark, "reprocessing-test")
    assert changes.upload_reprocessing(spark, small_folder, out).count() > 0
    assert changes.upload_reprocessing(spark, small_folder, out).count() == 0


def test_an_export_is_one_file(spark, tmp_path):
    rows = spark.range(4000).repartition(8).selectExpr("id", "concat('f', id % 5) AS source_file", "id % 5 + 7 AS account_version")
    for _ in range(2):
        changes.write_exports(rows, f"{tmp_path}/rows")
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 4000
    assert len(list(tmp_path.glob("rows/*/*/*.parquet"))) == 5


@pytest.mark.parametrize("folder", ["small_folder", "odd_folder"])
def test_exports_are_rebuilt_as_of_their_version(spark, folder, request):
    folder = request.getfixturevalue(folder)
    got = changes.exports_as_of(spark, folder).toPandas()
    want = duckdb_views(folder).execute(changes.EXPORTS_AS_OF_SQL).df()
    assert row_bag(got, got.columns) == row_bag(want, got.columns)


def test_states_are_carried_over_blocks_of_versions(spark):
    feed = "version bigint, server string, login bigint, deleted boolean, group string, name string, currency string, balance double, equity double"
    history = [(v, "a", 1, v == 13, None, f"v{v}", "USD", 1.0, None) for v in (3, 4, 13, 31, 31)]
    asked = spark.createDataFrame([("a", 1, v) for v in (2, 3, 9, 12, 14, 29, 31, 99)], "server string, login bigint, account_version bigint")
    got = changes.states_as_of(asked, spark.createDataFrame(history, feed), block_versions=5).collect()
    names = {r["account_version"]: r["state"] and r["state"]["name"] for r in got}
    assert names == {2: None, 3: "v3", 9: "v4", 12: "v4", 14: "v13", 29: "v13", 31: "v31", 99: "v31"}


def test_shards_without_accounts_are_emptied(spark, tmp_path):
    """Accounts and changes are made up for the test; one shard has an empty name."""
    columns = "login bigint, group string, name string, currency string, balance double, equity double, leverage int, country string, regdate timestamp"
    values = (None, None, "USD", 1.0, None, 1, None, None)
    accounts = spark.createDataFrame([(s, 1, *values) for s in ("007", "", "b")], f"server string, {columns}")
    accounts.write.parquet(f"{tmp_path}/accounts.parquet")
    feed = f"version bigint, changed_at timestamp, server string, login bigint, deleted boolean, {columns.split(', ', 1)[1]}"
    table, path = f"{tmp_path}/account_changes.parquet", str(tmp_path / "current")
    for gone, left in (["c"], ["", "007", "b"]), (["007"], ["", "b"]), (["007", ""], ["b"]):
        changes_now = [(k, None, s, 1, True, *[None] * 8) for k, s in enumerate(gone)]
        spark.createDataFrame(changes_now, feed).write.mode("overwrite").parquet(table)
        assert sorted(r.server for r in changes.accounts_refresh(spark, str(tmp_path), path).collect()) == left
