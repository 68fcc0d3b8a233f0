"""Access decisions over request logs and sign-in attempts.

Every logged request carries a bearer token.  :func:`audit_tokens` checks it
as of the request time and resolves its subject to a current directory user;
:func:`decide` applies the role grants.  The caller's role is read from the
directory, never from the token.  The directory's ``disabled`` flag is
carried, and refused only when asked (``deny_disabled``).

Joins to the directory are shuffle joins on the username, with hot callers
(a service account making a large share of requests) spread over several
tasks; the grants table is configuration and is broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichgate.functions import bcrypt, tokens
from enrichgate.operators.joins import HOT_KEY_ROWS, skew_safe_left_join

PUBLIC_OPERATIONS = ("read_user", "read_item")
AUTHENTICATED_ONLY = ("read_me",)
# Share of log rows sampled to find hot callers.
# Tasks over which equal pairs of username and password are spread.
PAIR_TASKS = 8
PROBE_FRACTION = 0.02


def distinct_requests(log: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request id; repeated deliveries are identical copies."""
    return log.dropDuplicates([key])


def audit_tokens(
    log: DataFrame,
    users: DataFrame,
    key: str | bytes,
    *,
    user_columns: Sequence[str] = (),
    token_col: str = "token",
    ts_col: str = "ts",
    hot_key_rows: int = HOT_KEY_ROWS,
    skew_safe: bool = True,
) -> DataFrame:
    """Add ``sub``, ``exp``, ``reason``, ``status`` and ``username`` to each log row.

    ``status`` is 'ok' when the token is valid as of ``ts`` and its subject is
    a directory username (exact match), else 'unauthenticated'.  ``reason``
    names the first failing check.  ``user_columns`` of the directory are
    added for authenticated rows (null otherwise).

    A log of fewer than ``hot_key_rows`` rows has no hot callers; a caller that knows this passes ``skew_safe=False``.
    """
    staged = tokens.with_token_checks(
        log.withColumn("__at", tokens.epoch_second(F.col(ts_col))), token_col, "__at", key
    )
    # A token that passes every check but has expired: kept for expiry reports.
    expired = (
        F.col("tok_signed") & F.col("tok_sub_ok") & F.col("tok_aud_ok") & F.col("tok_exp_numeric")
        & (F.col("tok_exp_value") < F.col("__at"))
    )
    checked = staged.withColumns(
        {
            "sub": F.col("tok_sub"),
            "exp": F.col("tok_exp"),
            "reason": F.col("tok_reason"),
            "__expired_only": expired,
            "seconds_late": F.when(expired, F.col("__at") - F.col("tok_exp")),
        }
    ).drop(*[c for c in staged.columns if c.startswith("tok_")], "__at")
    directory = users.select(
        F.col("username").alias("sub"), *user_columns, F.lit(True).alias("__known")
    )
    if skew_safe:
        # Hot callers are found on a small sample of the raw log, so the token
        # checks run on the whole log only once.
        sample = log.sample(fraction=PROBE_FRACTION, seed=17)
        probe = tokens.with_token_checks(
            sample.withColumn("__at", tokens.epoch_second(F.col(ts_col))), token_col, "__at", key
        ).select(F.col("tok_sub").alias("sub"))
        joined = skew_safe_left_join(
            checked, directory, ["sub"], hot_key_rows=hot_key_rows, probe=probe, probe_fraction=PROBE_FRACTION
        )
    else:
        joined = checked.join(directory, ["sub"], "left")
    reason = F.coalesce(F.col("reason"), F.when(F.col("__known").isNull(), F.lit("unknown_user")))
    ok = reason.isNull()
    joined = joined.withColumn(
        "expired_use", F.col("__expired_only") & F.col("__known").isNotNull()
    ).withColumn("seconds_late", F.when(F.col("expired_use"), F.col("seconds_late")))
    out = joined.withColumn("reason", reason).withColumn(
        "status", F.when(ok, "ok").otherwise("unauthenticated")
    ).withColumn("username", F.when(ok, F.col("sub")))
    for c in user_columns:
        out = out.withColumn(c, F.when(ok, F.col(c)))
    return out.drop("__known", "__expired_only")


def grant_table(grants: DataFrame) -> DataFrame:
    """The distinct (operation, permissions) grants, marked; Spark broadcasts them while they are small."""
    return grants.select("operation", "permissions").distinct().withColumn("__granted", F.lit(True))


def decide(audited: DataFrame, grants: DataFrame, *, deny_disabled: bool = False) -> DataFrame:
    """Label audited requests 'ok', 'unauthenticated' or 'forbidden'.

    ``audited`` comes from :func:`audit_tokens` with ``permissions`` and
    ``disabled`` among its user columns.  Public operations are always 'ok';
    ``read_me`` needs authentication only; every other operation needs an
    exact (operation, permissions) grant.
    """
    with_grant = audited.join(grant_table(grants), ["operation", "permissions"], "left")
    authed = F.col("status") == "ok"
    granted = F.coalesce(F.col("__granted"), F.lit(False))
    decision = (
        F.when(F.col("operation").isin(*PUBLIC_OPERATIONS), "ok")
        .when(~authed, "unauthenticated")
        .when(F.col("operation").isin(*AUTHENTICATED_ONLY), "ok")
        .when(granted, "ok")
        .otherwise("forbidden")
    )
    if deny_disabled:
        needs_auth = ~F.col("operation").isin(*PUBLIC_OPERATIONS)
        decision = F.when(
            needs_auth & (decision == "ok") & F.coalesce(F.col("disabled"), F.lit(False)), "forbidden"
        ).otherwise(decision)
    return with_grant.withColumn("auth_status", F.col("status")).withColumn("status", decision).drop("__granted")


def role_allowed(permissions_col: str, roles: Sequence[str]) -> F.Column:
    """Exact membership in an allow-list; a null role is not allowed."""
    return F.coalesce(F.col(permissions_col).isin(list(roles)), F.lit(False))


def login_outcomes(
    attempts: DataFrame, users: DataFrame, *, deduplicate: bool = True, skew_safe: bool = True
) -> DataFrame:
    """Label each distinct sign-in attempt 'ok' or 'unauthenticated'.

    Only attempts that name an existing user with a usable bcrypt hash and
    carry a password reach the (costly) hash check; everything else is
    refused on the JVM side first.  Unknown users and wrong passwords get the
    same status.

    A caller that has left out repeated attempts itself passes ``deduplicate=False``.
    Finding hot usernames needs a finished input, and pays only when there can be some: streams and callers with fewer
    than ``HOT_KEY_ROWS`` attempts pass ``skew_safe=False``.
    """
    distinct = attempts.dropDuplicates(["attempt_id"]) if deduplicate else attempts
    directory = users.select(
        F.col("username"), F.col("hashed_password").alias("__hash"), F.lit(True).alias("__known")
    )
    if skew_safe:
        # Busy usernames show in a sample of the raw log, which needs no deduplication.
        sample = attempts.sample(fraction=PROBE_FRACTION, seed=17)
        joined = skew_safe_left_join(distinct, directory, ["username"], probe=sample, probe_fraction=PROBE_FRACTION)
    else:
        joined = distinct.join(directory, ["username"], "left")
    if not joined.isStreaming:
        # Attempts with one name and password meet in a few tasks, where they are
        # checked once; a busy account is still spread over several.
        spread = F.xxhash64("username", "password", F.pmod(F.xxhash64("attempt_id"), F.lit(PAIR_TASKS)))
        joined = joined.repartition(bcrypt.hashing_partitions(joined.sparkSession), spread)
    candidate = F.col("__known").isNotNull() & F.col("password").isNotNull() & bcrypt.usable_hash(F.col("__hash"))
    # Rows that cannot verify pass a null hash, so Python returns at once for
    # them and only real candidates pay for a bcrypt round.
    checked = joined.withColumn(
        "__ok", bcrypt.bcrypt_check(F.col("password"), F.when(candidate, F.col("__hash")))
    )
    return checked.withColumn("status", F.when(F.col("__ok"), "ok").otherwise("unauthenticated")).drop(
        "__hash", "__known", "__ok"
    )


def issue_tokens(
    successes: DataFrame,
    key: str | bytes,
    *,
    lifetime_minutes: int | None = 30,
    ts_col: str = "ts",
    sub_col: str = "username",
) -> DataFrame:
    """Add ``exp``, ``access_token`` and ``token_type`` for successful sign-ins.

    The lifetime defaults to 30 minutes; a missing or zero lifetime means 15.
    Expiry is counted from the row's own time, so reruns give the same tokens.
    """
    minutes = lifetime_minutes if lifetime_minutes else 15
    exp = tokens.epoch_second(F.col(ts_col)) + F.lit(minutes * 60)
    return (
        successes.withColumn("exp", exp.cast("bigint"))
        .withColumn("access_token", tokens.sign_token(F.col(sub_col), F.col("exp"), key))
        .withColumn("token_type", F.lit("bearer"))
    )
