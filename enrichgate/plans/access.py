"""Access jobs: token audits, access decisions and request-log reports.

Each function takes ``(spark, folder)``; ``folder`` holds ``access_log``,
``users`` and ``role_grants`` as Parquet.  Every report starts from one row
per distinct request id, since the log may deliver a request twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichgate.functions.keys import coerce_signed_login
from enrichgate.functions.tokens import claimed_subject
from enrichgate.operators import access as A
from enrichgate.operators.joins import skew_safe_left_join
from enrichgate.sources.tables import ACCOUNT_COLUMNS, read_table

# Signing key of the bundled sample tables; callers pass their own key.
DEFAULT_SIGNING_KEY = "local-test-signing-key-7f3a"
PUBLIC_USER_COLUMNS = ["username", "email", "disabled", "permissions"]


def _log(
    spark: SparkSession, folder: str, operation: str | None = None, exclude: tuple[str, ...] = ()
) -> DataFrame:
    """Distinct requests of the log, optionally of one operation only or without some operations.

    Repeated deliveries of a request are identical copies, so the operation
    filters are exact before the dedup; placed there they reach the Parquet
    scan and the dedup shuffle moves only the rows that are kept.
    """
    log = read_table(spark, folder, "access_log")
    if operation is not None:
        log = log.where(F.col("operation") == operation)
    if exclude:
        log = log.where(~F.col("operation").isin(*exclude))
    return A.distinct_requests(log)


def audited_requests(
    spark: SparkSession, folder: str, key: str = DEFAULT_SIGNING_KEY, user_columns=("permissions", "disabled")
) -> DataFrame:
    """Distinct requests with their token audit and the caller's directory columns."""
    users = read_table(spark, folder, "users")
    return A.audit_tokens(_log(spark, folder), users, key, user_columns=list(user_columns))


def decided_requests(
    spark: SparkSession, folder: str, key: str = DEFAULT_SIGNING_KEY, deny_disabled: bool = False
) -> DataFrame:
    grants = read_table(spark, folder, "role_grants")
    return A.decide(audited_requests(spark, folder, key), grants, deny_disabled=deny_disabled)


def token_audit(spark: SparkSession, folder: str, key: str = DEFAULT_SIGNING_KEY) -> DataFrame:
    """Audit every distinct request's token as of its own time."""
    out = audited_requests(spark, folder, key, user_columns=())
    return out.select("request_id", "ts", "operation", "username", "status", "reason")


def access_decisions(
    spark: SparkSession, folder: str, key: str = DEFAULT_SIGNING_KEY, deny_disabled: bool = False
) -> DataFrame:
    """Label every distinct request ok, unauthenticated or forbidden."""
    out = decided_requests(spark, folder, key, deny_disabled)
    return out.select("request_id", "ts", "operation", "username", "permissions", "disabled", "status")


def principal_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each token's claimed subject to its public record, without verifying it."""
    log = _log(spark, folder).withColumn("claimed_sub", claimed_subject(F.col("token")))
    users = read_table(spark, folder, "users").select(
        F.col("username").alias("claimed_sub"), F.col("username"), "email", "disabled", "permissions"
    )
    joined = skew_safe_left_join(log.select("request_id", "claimed_sub"), users, ["claimed_sub"])
    return joined.withColumn(
        "status", F.when(F.col("username").isNotNull(), "ok").otherwise("unauthenticated")
    ).select("request_id", "claimed_sub", *PUBLIC_USER_COLUMNS, "status")


def current_user_view(spark: SparkSession, folder: str, key: str = DEFAULT_SIGNING_KEY) -> DataFrame:
    """The caller's public record for every read_me request; never the hash."""
    users = read_table(spark, folder, "users")
    log = _log(spark, folder, "read_me")
    out = A.audit_tokens(log, users, key, user_columns=["email", "disabled", "permissions"])
    return out.select("request_id", *PUBLIC_USER_COLUMNS, "status")


def user_profile_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every read_user request with the public record, 'not_found' or 'invalid'."""
    log = _log(spark, folder, "read_user").select("request_id", "target")
    users = read_table(spark, folder, "users").select(
        F.col("username").alias("target"), "username", "email", "disabled", "permissions"
    )
    joined = skew_safe_left_join(log, users, ["target"])
    status = (
        F.when(F.col("target").isNull(), "invalid")
        .when(F.col("username").isNotNull(), "ok")
        .otherwise("not_found")
    )
    return joined.withColumn("status", status).select("request_id", "target", *PUBLIC_USER_COLUMNS, "status")


def missing_usernames(spark: SparkSession, folder: str) -> DataFrame:
    """Usernames looked up in the log that the directory does not hold, with counts."""
    log = (
        _log(spark, folder, "read_user")
        .where(F.col("target").isNotNull())
        .groupBy("target")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )
    users = read_table(spark, folder, "users").select(F.col("username").alias("target"))
    return log.join(users, ["target"], "left_anti")


def identifier_validation(
    spark: SparkSession, folder: str, min_length: int = 2, max_length: int = 50, prefix: str = "path"
) -> DataFrame:
    """Validate the identifier of every read_item request: length bounds and prefix."""
    log = _log(spark, folder, "read_item")
    t = F.col("target")
    ok = t.isNotNull() & F.char_length(t).between(min_length, max_length) & t.startswith(prefix)
    return log.select("request_id", "target", F.when(ok, "ok").otherwise("invalid").alias("status"))


def expired_token_use(spark: SparkSession, folder: str, key: str = DEFAULT_SIGNING_KEY) -> DataFrame:
    """Requests made with an otherwise valid token after it expired, and how late."""
    out = audited_requests(spark, folder, key, user_columns=())
    return out.where(F.col("expired_use")).select(
        "request_id", F.col("sub").alias("username"), "operation", "seconds_late"
    )


def unknown_subjects(spark: SparkSession, folder: str, key: str = DEFAULT_SIGNING_KEY) -> DataFrame:
    """Correctly signed, unexpired tokens whose subject is not in the directory."""
    out = audited_requests(spark, folder, key, user_columns=())
    return (
        out.where(F.col("reason") == "unknown_user")
        .groupBy("sub")
        .agg(F.count(F.lit(1)).alias("n_requests"), F.max("ts").alias("last_ts"))
    )


def token_sessions(spark: SparkSession, folder: str, key: str = DEFAULT_SIGNING_KEY) -> DataFrame:
    """Per valid token: who, how many authenticated requests, first and last use, expiry."""
    out = audited_requests(spark, folder, key, user_columns=())
    return (
        out.where(F.col("status") == "ok")
        .groupBy("token")
        .agg(
            F.first("username").alias("username"),
            F.count(F.lit(1)).alias("n_requests"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.first("exp").alias("exp"),
        )
    )


def token_reuse_across_addresses(spark: SparkSession, folder: str, key: str = DEFAULT_SIGNING_KEY) -> DataFrame:
    """Valid bearer tokens used from more than one client address while they were valid.

    A token replayed from several addresses within its lifetime points to a
    leaked credential.  Authenticated requests are first counted per token and
    address, then per token: the map-side partial aggregation of both steps
    keeps a token that carries a large share of the log from landing whole on
    one task, and the second shuffle moves only distinct token-address pairs.
    ``top_address`` is the address with the most requests, the smallest on ties.
    """
    out = audited_requests(spark, folder, key, user_columns=())
    per_address = (
        out.where(F.col("status") == "ok")
        .groupBy("token", "client_ip")
        .agg(
            F.first("username").alias("username"),
            F.first("exp").alias("exp"),
            F.count(F.lit(1)).alias("n"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    per_token = per_address.groupBy("token").agg(
        F.first("username").alias("username"),
        F.count(F.lit(1)).alias("n_addresses"),
        F.sum("n").alias("n_requests"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.first("exp").alias("exp"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("client_ip").alias("ip"))).alias("top"),
    )
    return per_token.where(F.col("n_addresses") >= 2).select(
        "token",
        "username",
        "n_addresses",
        "n_requests",
        "first_ts",
        "last_ts",
        "exp",
        F.col("top.ip").alias("top_address"),
        (-F.col("top.neg_n")).alias("top_address_requests"),
    )


def role_grant_usage(spark: SparkSession, folder: str, key: str = DEFAULT_SIGNING_KEY) -> DataFrame:
    """How much each role grant is used: allowed requests, distinct callers, first and last use.

    One row per (operation, permissions) grant; a grant no allowed request
    relied on keeps zero counts, a candidate for removal under least privilege.
    Only requests that needed a grant count (not public or self-service
    operations).  The usage is aggregated per grant before it meets the grant
    table, so it holds at most one row per grant, a bound the grant table
    already checks, and is broadcast.
    """
    log = _log(spark, folder, exclude=(*A.PUBLIC_OPERATIONS, *A.AUTHENTICATED_ONLY))
    users = read_table(spark, folder, "users")
    audited = A.audit_tokens(log, users, key, user_columns=["permissions", "disabled"])
    decided = A.decide(audited, read_table(spark, folder, "role_grants"))
    used = (
        decided.where((F.col("status") == "ok") & (F.col("auth_status") == "ok"))
        .groupBy("operation", "permissions")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.countDistinct("username").alias("n_callers"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    grants = A.grant_table(read_table(spark, folder, "role_grants")).drop("__granted")
    out = grants.join(used, ["operation", "permissions"], "left")
    return out.select(
        "operation",
        "permissions",
        F.coalesce(F.col("n_requests"), F.lit(0)).alias("n_requests"),
        F.coalesce(F.col("n_callers"), F.lit(0)).alias("n_callers"),
        "first_ts",
        "last_ts",
    )


def account_lookup_rate(spark: SparkSession, folder: str, key: str = DEFAULT_SIGNING_KEY) -> DataFrame:
    """Account lookups per authenticated caller and hour: how many, how many refused, how many distinct accounts.

    A caller who walks through many distinct accounts within an hour is
    scraping the account tables.  An account is a (shard, account
    number) pair, whichever alias names the shard, and an unknown alias stands for a shard of
    its own; lookups without an integer number count as lookups but name no account.  Only lookup requests are read (the filter reaches the
    scan); the counts are partially aggregated per (caller, hour), so a busy
    caller's rows spread over its hours and map-side combining.
    """
    log = _log(spark, folder, "account_lookup")
    users = read_table(spark, folder, "users")
    audited = A.audit_tokens(log, users, key, user_columns=["permissions", "disabled"])
    decided = A.decide(audited, read_table(spark, folder, "role_grants")).withColumnRenamed("server", "alias")
    decided = decided.join(alias_table(read_table(spark, folder, "shard_aliases")), "alias", "left")
    decided = decided.withColumn("server", F.coalesce("server", "alias"))
    login = coerce_signed_login(F.col("target"))
    account = F.when(login.isNotNull() & F.col("server").isNotNull(), F.struct(F.col("server"), login))
    return (
        decided.where(F.col("username").isNotNull())
        .groupBy(F.col("username").alias("caller"), F.date_trunc("hour", F.col("ts")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n_lookups"),
            F.count(F.when(F.col("status") != "ok", True)).alias("n_refused"),
            F.countDistinct(account).alias("n_accounts"),
        )
    )


def forbidden_callers(spark: SparkSession, folder: str, key: str = DEFAULT_SIGNING_KEY) -> DataFrame:
    """Authenticated users refused at least once, with counts and refused operations."""
    out = decided_requests(spark, folder, key).where(F.col("auth_status") == "ok")
    per_user = out.groupBy("username").agg(
        F.sum(F.when(F.col("status") == "forbidden", 1).otherwise(0)).cast("bigint").alias("n_forbidden"),
        F.count(F.lit(1)).alias("n_authenticated"),
        F.array_sort(F.collect_set(F.when(F.col("status") == "forbidden", F.col("operation")))).alias(
            "operations"
        ),
    )
    return per_user.where(F.col("n_forbidden") > 0)


def disabled_user_activity(spark: SparkSession, folder: str, key: str = DEFAULT_SIGNING_KEY) -> DataFrame:
    """Disabled users whose authenticated requests were still allowed."""
    out = decided_requests(spark, folder, key).where(
        (F.col("auth_status") == "ok") & (F.col("status") == "ok") & F.coalesce(F.col("disabled"), F.lit(False))
    )
    return out.groupBy("username").agg(
        F.count(F.lit(1)).alias("n_ok"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def decision_summary_daily(spark: SparkSession, folder: str, key: str = DEFAULT_SIGNING_KEY) -> DataFrame:
    """Requests per UTC day, operation and decision."""
    out = decided_requests(spark, folder, key)
    return out.groupBy(F.to_date("ts").alias("day"), "operation", "status").agg(
        F.count(F.lit(1)).alias("n_requests")
    )


def approx_distinct_callers(spark: SparkSession, folder: str, key: str = DEFAULT_SIGNING_KEY) -> DataFrame:
    """Estimated distinct authenticated callers per UTC day and operation (HLL sketch).

    Sketches merge on the map side, so each task ships one small sketch per
    group instead of the usernames.  Small counts are exact.
    """
    out = audited_requests(spark, folder, key, user_columns=()).where(F.col("status") == "ok")
    return out.groupBy(F.to_date("ts").alias("day"), "operation").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("username", 14))).cast("double").alias("est_callers")
    )


def shard_alias_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Map the alias of every logged account lookup to its shard, or mark it invalid."""
    log = _log(spark, folder, "account_lookup").select(
        "request_id", F.col("server").alias("alias")
    )
    aliases = alias_table(read_table(spark, folder, "shard_aliases"))
    out = log.join(aliases, ["alias"], "left")
    return out.select(
        "request_id", "alias", "server", F.when(F.col("server").isNotNull(), "ok").otherwise("invalid").alias("status")
    )


def alias_table(shard_aliases: DataFrame) -> DataFrame:
    """The alias → shard map; Spark broadcasts it while it is small."""
    return shard_aliases.select("alias", "server").where(F.col("alias").isNotNull())


def _answer_lookups(spark: SparkSession, folder: str, requests: DataFrame, answered: F.Column) -> DataFrame:
    """Join lookup requests (``alias``, ``target``) to the account rows they name.

    Adds ``server``, ``login``, the account columns and ``status``: 'invalid'
    for an unknown alias or a login that is not an integer, else 'ok' or
    'not_found'.  Requests where ``answered`` is false are not joined, so no
    account row is attached to them; their status is left to the caller.
    """
    aliases = alias_table(read_table(spark, folder, "shard_aliases"))
    requests = (
        requests.join(aliases, ["alias"], "left")
        .withColumn("login", coerce_signed_login(F.col("target")))
        .withColumn("__probe", F.when(answered, F.col("login")))
    )
    accounts = read_table(spark, folder, "accounts").withColumnRenamed("login", "__probe")
    accounts = accounts.withColumn("__matched", F.lit(True))
    joined = skew_safe_left_join(requests, accounts, ["server", "__probe"])
    status = (
        F.when(F.col("server").isNull() | F.col("login").isNull(), "invalid")
        .when(F.col("__matched").isNotNull(), "ok")
        .otherwise("not_found")
    )
    return joined.withColumn("status", status).drop("__probe", "__matched")


def account_lookup_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every logged single-account lookup with the account rows or a status."""
    log = _log(spark, folder, "account_lookup").select(
        "request_id", F.col("server").alias("alias"), "target"
    )
    joined = _answer_lookups(spark, folder, log, F.lit(True))
    cols = [c for c in ACCOUNT_COLUMNS if c not in ("server", "login")]
    return joined.select("request_id", "alias", "server", "login", *cols, "status")


def account_lookup_trail(spark: SparkSession, folder: str, key: str = DEFAULT_SIGNING_KEY) -> DataFrame:
    """Who looked at which account: every logged account lookup with its caller and the rows returned.

    One row per account row a lookup returned, or one row for a lookup that
    returned none.  Only lookups the access rules allowed are joined to the
    accounts; a refused lookup keeps the login it asked for and takes its
    access decision ('unauthenticated' or 'forbidden') as its status.  Only
    lookup requests go through the token audit and the grant join.
    """
    log = _log(spark, folder, "account_lookup")
    users = read_table(spark, folder, "users")
    grants = read_table(spark, folder, "role_grants")
    decided = A.decide(A.audit_tokens(log, users, key, user_columns=["permissions", "disabled"]), grants)
    requests = decided.select(
        "request_id",
        "ts",
        "client_ip",
        F.col("username").alias("caller"),
        F.col("status").alias("decision"),
        F.col("server").alias("alias"),
        "target",
    )
    allowed = F.col("decision") == "ok"
    joined = _answer_lookups(spark, folder, requests, allowed)
    status = F.when(~F.col("decision").eqNullSafe("ok"), F.col("decision")).otherwise(F.col("status"))
    return joined.select(
        "request_id", "ts", "client_ip", "caller", "alias", "server", "login", "name", status.alias("status")
    )


# Reference SQL (DuckDB) for the access jobs, used by the tests.  The audit
# CTE decodes and checks every distinct request's token independently of
# the Spark expressions: base64url segments, JSON header and payload, the
# HMAC-SHA256 signature as nested sha256 calls, and the claim rules.
def _pads(key: str) -> tuple[str, str]:
    raw = key.encode().ljust(64, b"\x00")
    return bytes(b ^ 0x36 for b in raw).hex(), bytes(b ^ 0x5C for b in raw).hex()


def _b64(seg: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({seg}, '[A-Za-z0-9_-]*') AND length({seg}) % 4 <> 1 "
        f"THEN TRY(from_base64(replace(replace({seg}, '-', '+'), '_', '/') "
        f"|| repeat('=', (4 - length({seg}) % 4) % 4))) END"
    )


def _obj(seg: str) -> str:
    text = f"TRY(decode({_b64(seg)}))"
    return f"CASE WHEN json_valid({text}) AND json_type({text}) = 'OBJECT' THEN {text} END"


_IPAD, _OPAD = _pads(DEFAULT_SIGNING_KEY)
_NUMERIC = "('BIGINT', 'UBIGINT', 'DOUBLE')"

AUDITED_REQUESTS_SQL = f"""
d AS (SELECT * FROM access_log QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
t AS (
  SELECT d.*, string_split(token, '.') AS parts, epoch_us(ts) // 1000000 AS at_s FROM d),
s AS (
  SELECT t.*, parts[1] AS s0, parts[2] AS s1, parts[3] AS s2,
         coalesce(len(parts) = 3, false) AS three FROM t),
j AS (
  SELECT s.*, {_obj('s0')} AS h, {_obj('s1')} AS p, {_b64('s2')} AS sig,
         unhex(sha256(unhex('{_OPAD}') || unhex(sha256(unhex('{_IPAD}') || encode(s0 || '.' || s1))))) AS mac
  FROM s),
c AS (
  SELECT j.*,
    three AND h IS NOT NULL AND p IS NOT NULL
      AND coalesce(json_type(h, '$.alg') = 'VARCHAR' AND json_extract_string(h, '$.alg') = 'HS256', false)
      AND coalesce(sig = mac, false)
      AND coalesce(json_type(p, '$.sub') = 'VARCHAR', false)
      AND json_extract(p, '$.aud') IS NULL
      AND (json_type(p, '$.nbf') IS NULL OR coalesce(json_type(p, '$.nbf') IN {_NUMERIC}
           AND CAST(json_extract(p, '$.nbf') AS DOUBLE) <= at_s, false)) AS claims_ok,
    json_type(p, '$.exp') IS NULL
      OR coalesce(json_type(p, '$.exp') IN {_NUMERIC} AND CAST(json_extract(p, '$.exp') AS DOUBLE) >= at_s, false)
      AS exp_ok,
    CASE WHEN coalesce(json_type(p, '$.sub') = 'VARCHAR', false) THEN json_extract_string(p, '$.sub') END AS sub,
    CASE WHEN json_type(p, '$.exp') IN {_NUMERIC} THEN CAST(json_extract(p, '$.exp') AS BIGINT) END AS exp,
    CASE WHEN token IS NULL OR token = '' THEN 'missing_token'
         WHEN NOT three THEN 'malformed'
         WHEN NOT (regexp_full_match(s0, '[A-Za-z0-9_-]*') AND length(s0) % 4 <> 1
                   AND regexp_full_match(s1, '[A-Za-z0-9_-]*') AND length(s1) % 4 <> 1
                   AND regexp_full_match(s2, '[A-Za-z0-9_-]*') AND length(s2) % 4 <> 1) THEN 'bad_encoding'
         WHEN h IS NULL THEN 'bad_header'
         WHEN NOT coalesce(json_type(h, '$.alg') = 'VARCHAR' AND json_extract_string(h, '$.alg') = 'HS256', false)
              THEN 'bad_alg'
         WHEN NOT coalesce(sig = mac, false) THEN 'bad_signature'
         WHEN p IS NULL THEN 'bad_payload'
         WHEN NOT coalesce(json_type(p, '$.sub') = 'VARCHAR', false) THEN 'bad_subject'
         WHEN json_extract(p, '$.aud') IS NOT NULL THEN 'audience'
         WHEN NOT (json_type(p, '$.nbf') IS NULL OR coalesce(json_type(p, '$.nbf') IN {_NUMERIC}
                   AND CAST(json_extract(p, '$.nbf') AS DOUBLE) <= at_s, false)) THEN 'not_yet_valid'
         WHEN NOT (json_type(p, '$.exp') IS NULL OR coalesce(json_type(p, '$.exp') IN {_NUMERIC}
                   AND CAST(json_extract(p, '$.exp') AS DOUBLE) >= at_s, false)) THEN 'expired'
    END AS check_reason
  FROM j),
a AS (
  SELECT c.*, u.username AS known, u.permissions AS u_permissions, u.disabled AS u_disabled,
         u.email AS u_email,
         claims_ok AND exp_ok AND u.username IS NOT NULL AS authed
  FROM c LEFT JOIN users u ON u.username = c.sub),
r AS (
  SELECT a.*,
    CASE WHEN operation IN ('read_user', 'read_item') THEN 'ok'
         WHEN NOT authed THEN 'unauthenticated'
         WHEN operation = 'read_me' THEN 'ok'
         WHEN EXISTS (SELECT 1 FROM role_grants g WHERE g.operation = a.operation
                      AND g.permissions = a.u_permissions) THEN 'ok'
         ELSE 'forbidden' END AS decision
  FROM a)
"""

TOKEN_AUDIT_SQL = f"""
WITH {AUDITED_REQUESTS_SQL}
SELECT request_id, ts, operation, CASE WHEN authed THEN sub END AS username,
       CASE WHEN authed THEN 'ok' ELSE 'unauthenticated' END AS status,
       coalesce(check_reason, CASE WHEN known IS NULL THEN 'unknown_user' END) AS reason
FROM r
"""

ACCESS_DECISIONS_SQL = f"""
WITH {AUDITED_REQUESTS_SQL}
SELECT request_id, ts, operation, CASE WHEN authed THEN sub END AS username,
       CASE WHEN authed THEN u_permissions END AS permissions,
       CASE WHEN authed THEN u_disabled END AS disabled, decision AS status
FROM r
"""

CURRENT_USER_VIEW_SQL = f"""
WITH {AUDITED_REQUESTS_SQL}
SELECT request_id, CASE WHEN authed THEN sub END AS username, CASE WHEN authed THEN u_email END AS email,
       CASE WHEN authed THEN u_disabled END AS disabled, CASE WHEN authed THEN u_permissions END AS permissions,
       CASE WHEN authed THEN 'ok' ELSE 'unauthenticated' END AS status
FROM r WHERE operation = 'read_me'
"""

EXPIRED_TOKEN_USE_SQL = f"""
WITH {AUDITED_REQUESTS_SQL}
SELECT request_id, sub AS username, operation, at_s - exp AS seconds_late
FROM r
WHERE three AND h IS NOT NULL AND p IS NOT NULL
  AND json_extract_string(h, '$.alg') = 'HS256' AND json_type(h, '$.alg') = 'VARCHAR'
  AND sig = mac AND json_type(p, '$.sub') = 'VARCHAR' AND known IS NOT NULL
  AND json_extract(p, '$.aud') IS NULL
  AND json_type(p, '$.exp') IN {_NUMERIC} AND CAST(json_extract(p, '$.exp') AS DOUBLE) < at_s
"""

UNKNOWN_SUBJECTS_SQL = f"""
WITH {AUDITED_REQUESTS_SQL}
SELECT sub, count(*) AS n_requests, max(ts) AS last_ts
FROM r WHERE claims_ok AND exp_ok AND known IS NULL GROUP BY sub
"""

TOKEN_SESSIONS_SQL = f"""
WITH {AUDITED_REQUESTS_SQL}
SELECT token, any_value(sub) AS username, count(*) AS n_requests, min(ts) AS first_ts,
       max(ts) AS last_ts, any_value(exp) AS exp
FROM r WHERE authed GROUP BY token
"""

TOKEN_REUSE_ACROSS_ADDRESSES_SQL = f"""
WITH {AUDITED_REQUESTS_SQL},
pa AS (
  SELECT token, client_ip, any_value(sub) AS username, any_value(exp) AS exp, count(*) AS n,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM r WHERE authed GROUP BY token, client_ip),
ranked AS (
  SELECT pa.*, row_number() OVER (PARTITION BY token ORDER BY n DESC, client_ip) AS rk FROM pa)
SELECT token, any_value(username) AS username, count(*) AS n_addresses, sum(n) AS n_requests,
       min(first_ts) AS first_ts, max(last_ts) AS last_ts, any_value(exp) AS exp,
       max(client_ip) FILTER (WHERE rk = 1) AS top_address, max(n) AS top_address_requests
FROM ranked GROUP BY token HAVING count(*) >= 2
"""

ACCOUNT_LOOKUP_TRAIL_SQL = f"""
WITH {AUDITED_REQUESTS_SQL},
l AS (
  SELECT r.request_id, r.ts, r.client_ip, CASE WHEN authed THEN sub END AS caller, decision,
         r.server AS alias, s.server,
         CASE WHEN regexp_full_match(trim(r.target, ' ' || chr(9)), '-?[0-9]+')
              THEN TRY_CAST(trim(r.target, ' ' || chr(9)) AS BIGINT) END AS login
  FROM r LEFT JOIN shard_aliases s ON s.alias = r.server
  WHERE r.operation = 'account_lookup')
SELECT l.request_id, l.ts, l.client_ip, l.caller, l.alias, l.server, l.login, a.name,
       CASE WHEN l.decision <> 'ok' THEN l.decision
            WHEN l.server IS NULL OR l.login IS NULL THEN 'invalid'
            WHEN a.login IS NOT NULL THEN 'ok' ELSE 'not_found' END AS status
FROM l LEFT JOIN accounts a ON l.decision = 'ok' AND a.server = l.server AND a.login = l.login
"""

ROLE_GRANT_USAGE_SQL = f"""
WITH {AUDITED_REQUESTS_SQL},
used AS (
  SELECT operation, u_permissions AS permissions, count(*) AS n, count(DISTINCT sub) AS callers,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM r
  WHERE authed AND decision = 'ok' AND operation NOT IN ('read_user', 'read_item', 'read_me')
  GROUP BY 1, 2),
g AS (SELECT DISTINCT operation, permissions FROM role_grants)
SELECT g.operation, g.permissions, coalesce(used.n, 0) AS n_requests, coalesce(used.callers, 0) AS n_callers,
       used.first_ts, used.last_ts
FROM g LEFT JOIN used ON used.operation = g.operation AND used.permissions = g.permissions
"""

ACCOUNT_LOOKUP_RATE_SQL = f"""
WITH {AUDITED_REQUESTS_SQL},
l AS (
  SELECT sub AS caller, date_trunc('hour', ts) AS hour, decision, server AS alias,
         CASE WHEN regexp_full_match(trim(target, ' ' || chr(9)), '-?[0-9]+')
              THEN TRY_CAST(trim(target, ' ' || chr(9)) AS BIGINT) END AS login
  FROM r WHERE authed AND operation = 'account_lookup')
SELECT caller, hour, count(*) AS n_lookups, count(*) FILTER (WHERE decision <> 'ok') AS n_refused,
       count(DISTINCT coalesce(a.server, alias) || ':' || login) AS n_accounts
FROM l LEFT JOIN shard_aliases a USING (alias) GROUP BY caller, hour
"""

FORBIDDEN_CALLERS_SQL = f"""
WITH {AUDITED_REQUESTS_SQL}
SELECT sub AS username, count(*) FILTER (WHERE decision = 'forbidden') AS n_forbidden,
       count(*) AS n_authenticated,
       list_sort(list_distinct(list(operation) FILTER (WHERE decision = 'forbidden'))) AS operations
FROM r WHERE authed GROUP BY sub HAVING count(*) FILTER (WHERE decision = 'forbidden') > 0
"""

DISABLED_USER_ACTIVITY_SQL = f"""
WITH {AUDITED_REQUESTS_SQL}
SELECT sub AS username, count(*) AS n_ok, min(ts) AS first_ts, max(ts) AS last_ts
FROM r WHERE authed AND decision = 'ok' AND u_disabled GROUP BY sub
"""

DECISION_SUMMARY_DAILY_SQL = f"""
WITH {AUDITED_REQUESTS_SQL}
SELECT CAST(ts AS DATE) AS day, operation, decision AS status, count(*) AS n_requests
FROM r GROUP BY ALL
"""

PRINCIPAL_RESOLVE_SQL = f"""
WITH {AUDITED_REQUESTS_SQL}
SELECT request_id, sub AS claimed_sub, u.username, u.email, u.disabled, u.permissions,
       CASE WHEN u.username IS NOT NULL THEN 'ok' ELSE 'unauthenticated' END AS status
FROM (SELECT request_id, CASE WHEN json_type(p, '$.sub') = 'VARCHAR' THEN json_extract_string(p, '$.sub') END AS sub
      FROM r) x
LEFT JOIN users u ON u.username = x.sub
"""

_DISTINCT_LOG = "(SELECT * FROM access_log QUALIFY row_number() OVER (PARTITION BY request_id) = 1)"

USER_PROFILE_LOOKUP_SQL = f"""
SELECT l.request_id, l.target, u.username, u.email, u.disabled, u.permissions,
       CASE WHEN l.target IS NULL THEN 'invalid' WHEN u.username IS NOT NULL THEN 'ok' ELSE 'not_found' END AS status
FROM {_DISTINCT_LOG} l LEFT JOIN users u ON u.username = l.target
WHERE l.operation = 'read_user'
"""

MISSING_USERNAMES_SQL = f"""
SELECT target, count(*) AS n_requests FROM {_DISTINCT_LOG} l
WHERE operation = 'read_user' AND target IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.username = l.target)
GROUP BY target
"""

IDENTIFIER_VALIDATION_SQL = f"""
SELECT request_id, target,
       CASE WHEN target IS NOT NULL AND length(target) BETWEEN 2 AND 50 AND starts_with(target, 'path')
            THEN 'ok' ELSE 'invalid' END AS status
FROM {_DISTINCT_LOG} WHERE operation = 'read_item'
"""

SHARD_ALIAS_DECODE_SQL = f"""
SELECT l.request_id, l.server AS alias, s.server,
       CASE WHEN s.server IS NOT NULL THEN 'ok' ELSE 'invalid' END AS status
FROM {_DISTINCT_LOG} l LEFT JOIN shard_aliases s ON s.alias = l.server
WHERE l.operation = 'account_lookup'
"""

ACCOUNT_LOOKUP_BATCH_SQL = f"""
WITH l AS (
  SELECT l.request_id, l.server AS alias, s.server,
         CASE WHEN regexp_full_match(trim(l.target, ' ' || chr(9)), '-?[0-9]+')
              THEN TRY_CAST(trim(l.target, ' ' || chr(9)) AS BIGINT) END AS login
  FROM {_DISTINCT_LOG} l LEFT JOIN shard_aliases s ON s.alias = l.server
  WHERE l.operation = 'account_lookup')
SELECT l.request_id, l.alias, l.server, l.login, a."group", a.name, a.currency, a.balance, a.equity,
       a.leverage, a.country, a.regdate,
       CASE WHEN l.server IS NULL OR l.login IS NULL THEN 'invalid'
            WHEN a.login IS NOT NULL THEN 'ok' ELSE 'not_found' END AS status
FROM l LEFT JOIN accounts a ON a.server = l.server AND a.login = l.login
"""
