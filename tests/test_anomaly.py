"""Anomaly features checked against plain pandas on made-up sign-ins and requests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd

from enrichgate.operators.anomaly import caller_day_scores, signin_scores


def _attempts():
    rnd = random.Random(11)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(400):
        user = rnd.choice(["svc", "svc", "svc", "ann", "bob", None, "", " ann"])
        ip = rnd.choice(["10.0.0.1", "10.0.0.2", "10.9.9.9"])
        rows.append((i, base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 3)), user, "pw", ip))
    rows += [rows[5]] * 2
    return rows


def test_signin_features_match_pandas(spark):
    rows = _attempts()
    df = spark.createDataFrame(rows, "attempt_id bigint, ts timestamp_ntz, username string, password string, client_ip string")
    got = signin_scores(df).toPandas().set_index("attempt_id").sort_index()
    p = pd.DataFrame(rows, columns=["attempt_id", "ts", "username", "password", "client_ip"]).drop_duplicates("attempt_id")
    p["user"] = p["username"].fillna("<no user>")
    p["hour"] = p["ts"].dt.hour
    p["bucket"] = p["ts"].dt.floor("10min")
    p["day"] = p["ts"].dt.date

    def share(row, col):
        before = p[(p["user"] == row["user"]) & (p["day"] < row["day"])]
        return (before[col] == row[col]).mean() if len(before) else math.nan

    p["address_share"] = [share(r, "client_ip") for _, r in p.iterrows()]
    p["hour_share"] = [share(r, "hour") for _, r in p.iterrows()]
    p["attempts_10min"] = p.groupby(["user", "client_ip", "bucket"])["attempt_id"].transform("count")
    named = p[p["username"].notna()]
    spray = named.groupby(["client_ip", "day"])["username"].nunique().rename("address_users_day")
    p = p.join(spray, on=["client_ip", "day"]).set_index("attempt_id").sort_index()
    for col in ["address_share", "hour_share", "attempts_10min", "address_users_day"]:
        assert got[col].astype(float).round(9).fillna(-1).tolist() == p[col].astype(float).round(9).fillna(-1).tolist(), col
    assert got["score"].between(0, 1).all()


def test_caller_day_baseline_leaves_the_day_out(spark):
    base = dt.datetime(2026, 3, 1, 12)
    counts = {0: 3, 1: 5, 2: 4, 3: 40}
    rows = []
    rid = 0
    for day, n in counts.items():
        for k in range(n):
            rid += 1
            status = "forbidden" if day == 3 and k % 2 else "ok"
            op = "export_all" if day == 3 and k == 0 else "read_me"
            rows.append((rid, base + dt.timedelta(days=day, seconds=k), "carol", op, status, "10.0.0.1"))
    rows.append((rid + 1, base, None, "read_me", "unauthenticated", "10.0.0.2"))
    df = spark.createDataFrame(rows, "request_id bigint, ts timestamp_ntz, username string, operation string, status string, client_ip string")
    got = {r["day"].day - 1: r for r in caller_day_scores(df).collect()}
    assert set(got) == set(counts)
    others = [counts[d] for d in counts if d != 3]
    mean = sum(others) / 3
    std = math.sqrt(sum(x * x for x in others) / 3 - mean * mean)
    assert math.isclose(got[3]["baseline_mean"], mean)
    assert math.isclose(got[3]["z_requests"], (40 - mean) / max(std, 1.0))
    assert got[3]["new_operations"] == 1 and got[0]["new_operations"] == 0
    assert got[3]["flagged"] and not got[1]["flagged"]
    assert math.isclose(got[3]["forbidden_share"], 20 / 40)


def test_an_attack_from_a_new_address_is_flagged_and_normal_sign_ins_are_not(spark):
    base = dt.datetime(2026, 3, 1, 9)
    usual = [(k, base + dt.timedelta(days=k, minutes=7 * k), "ann", "pw", "10.0.0.1") for k in range(20)]
    attack = [(100 + k, base + dt.timedelta(days=19, hours=5, seconds=k // 4), "ann", "guess", "10.9.9.9") for k in range(1000)]
    df = spark.createDataFrame(usual + attack, "attempt_id bigint, ts timestamp_ntz, username string, password string, client_ip string")
    flagged = {r["attempt_id"] for r in signin_scores(df).where("flagged").collect()}
    assert flagged == {r[0] for r in attack}


def test_an_operation_is_new_on_its_first_day_only(spark):
    base = dt.datetime(2026, 3, 1, 12)
    rows = [(d, base + dt.timedelta(days=d), "carol", "export_all" if d >= 3 else "read_me", "ok", "10.0.0.1") for d in range(6)]
    df = spark.createDataFrame(rows, "request_id bigint, ts timestamp_ntz, username string, operation string, status string, client_ip string")
    assert {r["day"].day: r["new_operations"] for r in caller_day_scores(df).collect()} == {1: 0, 2: 0, 3: 0, 4: 1, 5: 0, 6: 0}


def test_a_rate_far_above_earlier_ones_is_enough(spark):
    """Made-up attacks: on a first day from one address, and from a new address for each attempt; a busy service isn't one."""
    base = dt.datetime(2026, 3, 1, 9)
    first_day = [(k, base + dt.timedelta(seconds=k // 4), "ann", "guess", "10.9.9.9") for k in range(1000)]
    spread = [(2000 + k, base + dt.timedelta(days=3, seconds=k // 4), "bob", "guess", f"10.9.{k // 250}.{k % 250}") for k in range(1000)]
    usual = [(4000 + k, base + dt.timedelta(days=k // 400, seconds=k % 400), "svc", "pw", "10.0.0.1") for k in range(2000)]
    usual += [(9000 + k, base + dt.timedelta(days=k), "bob", "pw", "10.0.0.2") for k in range(3)]
    df = spark.createDataFrame(first_day + spread + usual, "attempt_id bigint, ts timestamp_ntz, username string, password string, client_ip string")
    flagged = {r["attempt_id"] for r in signin_scores(df).where("flagged").collect()}
    # The service has no earlier day to compare with on its first one.
    assert {k for k in flagged if not 4000 <= k < 4400} == {r[0] for r in first_day + spread}


def test_volume_alone_is_flagged_against_earlier_days_only(spark):
    base = dt.datetime(2026, 3, 1, 1)
    counts = {0: 5, 1: 6, 2: 5, 3: 3000, 4: 5}
    rows = [(d * 10_000 + k, base + dt.timedelta(days=d, seconds=k), "carol", "read_me", "ok", "10.0.0.1") for d, n in counts.items() for k in range(n)]
    df = spark.createDataFrame(rows, "request_id bigint, ts timestamp_ntz, username string, operation string, status string, client_ip string")
    got = {r["day"].day - 1: r for r in caller_day_scores(df).collect()}
    assert [d for d in sorted(got) if got[d]["flagged"]] == [3]
    assert math.isclose(got[2]["baseline_mean"], 5.5) and got[1]["baseline_mean"] is None and got[4]["days_active"] == 5
