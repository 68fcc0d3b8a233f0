"""Session reports against plain Python over a made-up directory and made-up logs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from enrichgate.functions.tokens import sign_token
from enrichgate.operators.graph import core_links

START = dt.datetime(2026, 3, 1, 22)
KEY = "made-up key for the test"


def sign_ins(n: int) -> list[tuple]:
    """Attempts over two days, close together, from a few addresses, some of them logged twice."""
    draw = random.Random(2)
    rows = [
        (k, START + dt.timedelta(seconds=draw.randint(0, 90_000), microseconds=draw.choice([0, 1, 999_999])), draw.choice(["ann", "ann", "bob", "zed", None]),
         draw.choice(["pw", "pw", "no"]), f"10.0.0.{draw.randint(1, 9)}")
        for k in range(n)
    ]
    return rows + rows[:20]


ATTEMPTS = "attempt_id long, ts timestamp_ntz, username string, password string, client_ip string"


def requests(spark, rows: list[tuple]):
    log = spark.createDataFrame(rows, "request_id long, ts timestamp_ntz, operation string, caller string, client_ip string")
    expiry = F.lit(int(dt.datetime(2027, 1, 1, tzinfo=dt.UTC).timestamp()))
    return log.withColumn("token", sign_token(F.col("caller"), expiry, KEY)).drop("caller")


GRANTS = [("export", "admin"), ("lookup", "admin"), ("lookup", "read"), ("lookup", "basic"), ("list", "read")]


def plain_core(links: set, k: int) -> set:
    while True:
        few = {(side, n) for side in (0, 1) for n in {x[side] for x in links} if sum(x[side] == n for x in links) < k}
        left = {x for x in links if (0, x[0]) not in few and (1, x[1]) not in few}
        if left == links:
            return left
        links = left


@pytest.mark.parametrize("task_links", [0, 30, 10**6])
def test_core_of_links_equals_repeated_removal(spark, task_links):
    draw = random.Random(8)
    links = {(f"u{draw.randint(0, 30)}", f"a{draw.randint(0, 30)}") for _ in range(75)}
    rows = [*links, *list(links)[:9], (None, "a1"), ("u1", None)]
    for k in (1, 2, 3):
        got = core_links(spark.createDataFrame(rows, "username string, client_ip string"), k, task_links).collect()
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_core(links, k)
