"""Operators checked against brute-force Python on small rows built here.

The rows are made up for the tests and include odd cases: nulls, padding,
repeated rows, repeated keys and one key that holds most of the rows.
"""

from __future__ import annotations

import base64
import hashlib
import hmac
import json
import random
import re

from pyspark.sql import functions as F

from enrichgate.functions import tokens
from enrichgate.functions.keys import coerce_login
from enrichgate.operators.graph import connected_components
from enrichgate.operators.joins import skew_safe_left_join
from enrichgate.operators.ordering import index_in_order
from enrichgate.operators.sketches import heavy_hitters
from tests.conftest import row_bag


def _login_rule(text):
    """The key rule written out plainly: trim spaces/tabs, digits, optional '.' and zeros, 64-bit."""
    if text is None:
        return None
    t = text.strip(" \t")
    head, dot, tail = t.partition(".")
    if not head or not all("0" <= ch <= "9" for ch in head):
        return None
    if dot and (not tail or set(tail) != {"0"}):
        return None
    value = int(head)
    return value if value < 2**63 else None


def test_key_coercion_matches_rule(spark):
    cells = [
        "20001234", " 20001234 ", "\t7\t", "20001234.0", "20001234.000", "20001234.", "12.5", "1.5e7",
        "NA", "abc", "", "   ", None, "２０００１", "-5", "+5", "007", "9223372036854775807",
        "9223372036854775808", "1 2", "0.0", ".0", "20001234.0 ",
    ]
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    got = {r["cell"]: r["login"] for r in df.select("cell", coerce_login(F.col("cell")).alias("login")).collect()}
    assert got == {c: _login_rule(c) for c in cells}


def _b64(data: bytes) -> str:
    return base64.urlsafe_b64encode(data).rstrip(b"=").decode()


def _python_token(sub, exp, key):
    head = _b64(b'{"alg":"HS256","typ":"JWT"}')
    body = _b64(json.dumps({"sub": sub, "exp": exp}, separators=(",", ":")).encode())
    sig = hmac.new(key.encode(), f"{head}.{body}".encode(), hashlib.sha256).digest()
    return f"{head}.{body}.{_b64(sig)}"


def test_sign_token_matches_hmac(spark):
    key = "made-up-test-key"
    subs = [("alice", 1780000000), ("bob ü", 1), ("x" * 300, 1780000123), ("q\"\\😀é", 5)]
    df = spark.createDataFrame(subs, "sub string, exp bigint")
    got = [r[0] for r in df.select(tokens.sign_token(F.col("sub"), F.col("exp"), key)).collect()]
    assert got == [_python_token(s, e, key) for s, e in subs]


def test_a_filter_on_token_checks_repeats_no_signature(spark):
    df = spark.range(1).select(F.col("id").alias("at"), F.col("id").cast("string").alias("token"))
    checked = tokens.with_token_checks(df, "token", "at", "made-up-key").where("tok_reason is null and tok_signed")
    plan = checked.select("tok_sub")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sha2(") == 2  # the two hashes of one signature


def test_token_checks_reject_bad_tokens(spark):
    # Tokens below are made up for the test; some are corrupted on purpose.
    key = "made-up-test-key"
    good = _python_token("alice", 2000, key)
    head, body, _ = good.split(".")
    none_alg = _b64(b'{"alg":"none","typ":"JWT"}') + "." + body + "."
    with_aud_body = _b64(b'{"sub":"alice","exp":2000,"aud":"x"}')
    with_aud = f"{head}.{with_aud_body}." + _b64(
        hmac.new(key.encode(), f"{head}.{with_aud_body}".encode(), hashlib.sha256).digest()
    )
    cases = [
        (good, 1000, True),
        (good, 2000, True),
        (good, 2001, False),
        (_python_token("alice", 2000, "other-key"), 1000, False),
        (none_alg, 1000, False),
        (f"{head}.{body}", 1000, False),
        ("", 1000, False),
        (None, 1000, False),
        (f"{head}.{body}!.abc", 1000, False),
        (with_aud, 1000, False),
        (_python_token(12345, 2000, key), 1000, False),
    ]
    df = spark.createDataFrame([(t, at) for t, at, _ in cases], "token string, at bigint")
    checked = tokens.with_token_checks(df, "token", "at", key).select(F.col("tok_reason").isNull().alias("ok"))
    assert [r["ok"] for r in checked.collect()] == [ok for _, _, ok in cases]


def _sequential_inserts(rows, taken_names, taken_emails):
    names, emails, accepted = set(taken_names), set(taken_emails), []
    for seq, name, email in sorted(rows):
        if name in names or (email is not None and email in emails):
            continue
        accepted.append(seq)
        names.add(name)
        if email is not None:
            emails.add(email)
    return sorted(accepted)


def test_skew_safe_join_equals_plain_join(spark):
    left_rows = [("hot", i % 5, f"n{i}") for i in range(400)] + [("cold", 1, "c"), (None, 1, "nullkey")]
    left_rows += [("hot", 0, "n0")] * 3
    right_rows = [("hot", 0, "a"), ("hot", 0, "b"), ("hot", 1, "c"), ("cold", 1, "d"), (None, 1, "e")]
    left = spark.createDataFrame(left_rows, "k string, j int, payload string")
    right = spark.createDataFrame(right_rows, "k string, j int, value string")
    got = skew_safe_left_join(left, right, ["k", "j"], hot_key_rows=20, rows_per_salt=7).toPandas()
    want = left.join(right, ["k", "j"], "left").toPandas()
    cols = ["k", "j", "payload", "value"]
    assert row_bag(got, cols) == row_bag(want, cols)


def test_index_in_order_numbers_each_group(spark):
    rows = [("f1", line, "x") for line in range(1, 50)] + [("f1", 7, "x")] * 4 + [("f2", 3, None), ("f2", 1, "y")]
    df = spark.createDataFrame(rows, "f string, line bigint, v string")
    out = index_in_order(df, "f", "line", block_lines=8, chunk_rows=2).toPandas()
    assert len(out) == len(rows)
    for f, group in out.groupby("f"):
        assert sorted(group["row_index"]) == list(range(len(group)))
        ordered = group.sort_values("row_index")["line"].tolist()
        assert ordered == sorted(ordered)


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"n{rnd.randint(0, 80)}", f"v{rnd.randint(0, 50)}") for _ in range(120)] + [("n0", "v0")] * 2
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for n, v in edges:
        parent[find(("n", n))] = find(("v", v))
    groups = {}
    for n, _ in edges:
        groups.setdefault(find(("n", n)), set()).add(n)
    want = {n: min(members) for members in groups.values() for n in members}
    df = spark.createDataFrame(edges, "node string, value string")
    got = {r["node"]: r["component"] for r in connected_components(df, "node", "value").collect()}
    assert got == want


def test_heavy_hitters_find_every_heavy_key(spark):
    rows = [("eu_main", 1)] * 300 + [("eu_main", 2)] * 40 + [(None, 3)] * 25 + [("x", i) for i in range(5, 640)]
    df = spark.createDataFrame(rows, "server string, login bigint").repartition(4)
    got = {(r["server"], r["login"]): r["est_share"] for r in heavy_hitters(df, ["server", "login"]).collect()}
    total = len(rows)
    exact = {("eu_main", 1): 300 / total, ("eu_main", 2): 40 / total, (None, 3): 25 / total}
    assert set(got) == set(exact)
    for k, share in exact.items():
        assert abs(got[k] - share) <= 0.0005 + 1e-12
