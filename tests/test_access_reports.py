"""Access-log reports checked against plain Python on small tables built here.

The users, tokens, addresses and requests are made up for the tests.  They
include odd cases: a request delivered twice, a token used after it expired,
a token whose subject is not in the directory, a token with a bad signature,
and two addresses tied for the most requests.
"""

from __future__ import annotations

import base64
import collections
import datetime
import hashlib
import hmac
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from enrichgate.plans import access

KEY = "made-up-test-key"
BASE = datetime.datetime(2024, 3, 1, 12, 0, 0)
EPOCH = datetime.datetime(1970, 1, 1)


def _b64(data: bytes) -> str:
    return base64.urlsafe_b64encode(data).rstrip(b"=").decode()


def _token(sub: str, exp: int, key: str = KEY) -> str:
    head = _b64(b'{"alg":"HS256","typ":"JWT"}')
    body = _b64(json.dumps({"sub": sub, "exp": exp}, separators=(",", ":")).encode())
    sig = hmac.new(key.encode(), f"{head}.{body}".encode(), hashlib.sha256).digest()
    return f"{head}.{body}.{_b64(sig)}"


def _epoch(ts: datetime.datetime) -> int:
    return int((ts - EPOCH).total_seconds())


LATER = _epoch(BASE) + 86_400
ALICE = _token("alice", LATER)
BOB = _token("bob", LATER)
DANA = _token("dana", LATER)
GHOST = _token("ghost", LATER)
SHORT = _token("alice", _epoch(BASE) + 3_600)
FORGED = _token("alice", LATER, key="some-other-key")

USERS = [
    ("alice", "alice@example.test", "h", False, "admin"),
    ("bob", "bob@example.test", "h", False, "guest"),
    ("dana", None, "h", False, "read"),
]

# (request_id, minutes after BASE, operation, token, alias, target, client_ip)
REQUESTS = [
    (1, 0, "read_me", ALICE, None, None, "10.0.0.1"),
    (1, 0, "read_me", ALICE, None, None, "10.0.0.1"),  # delivered twice
    (2, 5, "account_lookup", ALICE, "EU", "1001", "10.0.0.1"),
    (3, 6, "read_me", ALICE, None, None, "10.0.0.2"),
    (4, 7, "account_lookup", ALICE, "EU", "9999", "10.0.0.2"),
    (5, 1, "read_me", BOB, None, None, "10.0.0.3"),
    (6, 2, "account_lookup", BOB, "EU", "1001", "10.0.0.3"),
    (7, 3, "read_me", GHOST, None, None, "10.0.0.4"),
    (8, 4, "read_me", GHOST, None, None, "10.0.0.5"),
    (9, 10, "read_me", SHORT, None, None, "10.0.0.1"),
    (10, 180, "read_me", SHORT, None, None, "10.0.0.6"),  # after expiry
    (11, 1, "read_me", FORGED, None, None, "10.0.0.7"),
    (12, 2, "read_me", FORGED, None, None, "10.0.0.8"),
    (13, 1, "read_me", DANA, None, None, "10.0.0.9"),
    (14, 2, "read_me", DANA, None, None, "10.0.0.9"),
    (15, 3, "read_me", DANA, None, None, "10.0.0.9"),
    (16, 4, "account_lookup", DANA, "EU2", "2002", "10.0.0.10"),
    (17, 5, "account_lookup", DANA, "XX", "2002", "10.0.0.11"),
    (18, 6, "account_lookup", DANA, "EU", "n/a", "10.0.0.11"),
]

ACCOUNTS = [
    ("eu_main", 1001, "g1", "First", "EUR", 10.0, 10.0, 100, "DE", BASE),
    ("eu_main", 1001, "g2", "First again", "EUR", 5.0, 5.0, 100, "DE", BASE),
    ("eu_second", 2002, "g1", "Second", "USD", 1.0, 1.0, 50, "FR", BASE),
]


def _write(folder, name, schema, rows):
    table = pa.Table.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema=schema)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def folder():
    out = tempfile.mkdtemp(prefix="access-reports-")
    ts = pa.timestamp("us")
    _write(out, "users", pa.schema([("username", pa.string()), ("email", pa.string()),
                                    ("hashed_password", pa.string()), ("disabled", pa.bool_()),
                                    ("permissions", pa.string())]), USERS)
    _write(out, "role_grants", pa.schema([("operation", pa.string()), ("permissions", pa.string())]),
           [("account_lookup", "admin"), ("account_lookup", "read"), ("create_user", "admin")])
    _write(out, "shard_aliases", pa.schema([("alias", pa.string()), ("server", pa.string())]),
           [("EU", "eu_main"), ("EU2", "eu_second")])
    log_schema = pa.schema([("request_id", pa.int64()), ("ts", ts), ("received_at", ts), ("operation", pa.string()),
                            ("token", pa.string()), ("server", pa.string()), ("target", pa.string()),
                            ("client_ip", pa.string())])
    log = [(rid, BASE + datetime.timedelta(minutes=m), BASE + datetime.timedelta(minutes=m), op, tok, alias, tgt, ip)
           for rid, m, op, tok, alias, tgt, ip in REQUESTS]
    _write(out, "access_log", log_schema, log)
    acc_schema = pa.schema([("server", pa.string()), ("login", pa.int64()), ("group", pa.string()),
                            ("name", pa.string()), ("currency", pa.string()), ("balance", pa.float64()),
                            ("equity", pa.float64()), ("leverage", pa.int32()), ("country", pa.string()),
                            ("regdate", ts)])
    _write(out, "accounts", acc_schema, ACCOUNTS)
    return out


def _valid(token: str, at: datetime.datetime) -> str | None:
    """The subject of a correctly signed, unexpired token naming a directory user, else None."""
    head, body, sig = token.split(".")
    want = hmac.new(KEY.encode(), f"{head}.{body}".encode(), hashlib.sha256).digest()
    if _b64(want) != sig:
        return None
    claims = json.loads(base64.urlsafe_b64decode(body + "=" * (-len(body) % 4)))
    known = {u[0] for u in USERS}
    if claims["exp"] < _epoch(at) or claims["sub"] not in known:
        return None
    return claims["sub"]


def test_token_reuse_matches_python(spark, folder):
    distinct = {r[0]: r for r in REQUESTS}.values()
    per_token = collections.defaultdict(collections.Counter)
    for _rid, m, _op, tok, _alias, _tgt, ip in distinct:
        if _valid(tok, BASE + datetime.timedelta(minutes=m)):
            per_token[tok][ip] += 1
    want = {}
    for tok, by_ip in per_token.items():
        if len(by_ip) >= 2:
            top = min(by_ip, key=lambda ip: (-by_ip[ip], ip))
            want[tok] = (len(by_ip), sum(by_ip.values()), top, by_ip[top])
    got = {
        r["token"]: (r["n_addresses"], r["n_requests"], r["top_address"], r["top_address_requests"])
        for r in access.token_reuse_across_addresses(spark, folder, KEY).collect()
    }
    assert got == want
    assert set(got) == {ALICE, DANA}
    assert got[ALICE] == (2, 4, "10.0.0.1", 2)
    assert got[DANA] == (3, 6, "10.0.0.9", 3)


def test_lookup_trail_returns_rows_only_to_allowed_callers(spark, folder):
    rows = access.account_lookup_trail(spark, folder, KEY).collect()
    by_request = collections.defaultdict(list)
    for r in rows:
        by_request[r["request_id"]].append(r)
    assert sorted(by_request) == [2, 4, 6, 16, 17, 18]
    assert sorted(r["name"] for r in by_request[2]) == ["First", "First again"]
    assert {(r["caller"], r["status"]) for r in by_request[2]} == {("alice", "ok")}
    assert [(r["status"], r["name"], r["login"]) for r in by_request[4]] == [("not_found", None, 9999)]
    # bob is authenticated, but the role "guest" holds no grant: the lookup is refused and returns nothing.
    assert [(r["caller"], r["status"], r["name"], r["login"]) for r in by_request[6]] == [
        ("bob", "forbidden", None, 1001)
    ]
    assert [(r["server"], r["name"], r["status"]) for r in by_request[16]] == [("eu_second", "Second", "ok")]
    assert [(r["server"], r["status"]) for r in by_request[17]] == [(None, "invalid")]
    assert [(r["login"], r["status"]) for r in by_request[18]] == [(None, "invalid")]


def test_role_grant_usage_counts_allowed_requests_per_grant(spark, folder):
    got = {
        (r["operation"], r["permissions"]): (r["n_requests"], r["n_callers"], r["first_ts"], r["last_ts"])
        for r in access.role_grant_usage(spark, folder, KEY).collect()
    }

    def at(minutes):
        return BASE + datetime.timedelta(minutes=minutes)

    assert got == {
        ("account_lookup", "admin"): (2, 1, at(5), at(7)),
        ("account_lookup", "read"): (3, 1, at(4), at(6)),
        ("create_user", "admin"): (0, 0, None, None),
    }


def test_account_lookup_rate_per_caller_hour(spark, folder):
    got = {
        (r["caller"], r["hour"]): (r["n_lookups"], r["n_refused"], r["n_accounts"])
        for r in access.account_lookup_rate(spark, folder, KEY).collect()
    }
    # dana's lookup of 'n/a' names no account; the unknown alias 'XX' still names one.
    assert got == {
        ("alice", BASE): (2, 0, 2),
        ("bob", BASE): (1, 1, 1),
        ("dana", BASE): (3, 0, 2),
    }
