"""Keys, tokens, passwords and files with endings or characters that readers tend to overlook; all are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from enrichgate.functions.keys import coerce_login, coerce_signed_login
from enrichgate.functions.tokens import is_base64url_segment
from enrichgate.operators.joins import skew_safe_left_join


def test_final_line_breaks_are_refused(spark):
    df = spark.createDataFrame([("123",), ("123\n",), ("123\r\n",)], "t string")
    cells = df.select(coerce_login(F.col("t")), coerce_signed_login(F.col("t")), is_base64url_segment(F.col("t"))).collect()
    assert [tuple(r)[:2] for r in cells] == [(123, 123), (None, None), (None, None)]
    assert [r[2] for r in cells] == [True, False, False]


def test_null_keys_and_hot_keys_join_as_usual(spark):
    left = spark.createDataFrame([(None, k) for k in range(50)] + [(1, k) for k in range(50)] + [(2, 0)], "k int, v int")
    right = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "k int, w string")
    for hot in (10, 1000):
        got = skew_safe_left_join(left, right, ["k"], hot_key_rows=hot, rows_per_salt=5)
        assert sorted(map(str, got.collect())) == sorted(map(str, left.join(right, "k", "left").collect()))


def inbox_files(spark, contents: dict[str, bytes]):
    rows = [(path, len(data), data) for path, data in contents.items()]
    return spark.createDataFrame(rows, "path string, length bigint, content binary")
