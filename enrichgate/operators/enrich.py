"""Account enrichment: join uploaded key rows to the account table.

A key row names an account by ``(server, login)``.  A login is not unique
across shards, so every join uses both keys.  Unmatched and invalid rows are
kept once with null account columns; repeated rows on either side multiply,
as a plain left join does.  Nothing is deduplicated.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichgate.functions.keys import coerce_login
from enrichgate.operators.joins import skew_safe_left_join
from enrichgate.operators.ordering import index_in_order
from enrichgate.sources.tables import ENRICH_COLUMNS

KEYS = ["server", "login"]
MATCHED = "__matched"
# Rows of a hot key that the sample which finds such keys should hold.
SAMPLED_ROWS = 2_000


def with_account_keys(key_rows: DataFrame, login_col: str = "login", out_col: str = "login") -> DataFrame:
    """Replace the login text by the coerced account number (null when invalid)."""
    return key_rows.withColumn(out_col, coerce_login(F.col(login_col)))


def key_coercion(key_rows: DataFrame) -> DataFrame:
    """Per key row: original cell text, account number and 'ok' or 'invalid'."""
    return key_rows.select(
        "source_file",
        "line_no",
        F.col("login").alias("login_text"),
        coerce_login(F.col("login")).alias("login"),
    ).withColumn("status", F.when(F.col("login").isNull(), "invalid").otherwise("ok"))


def restrict_to_shards(accounts: DataFrame, shards: Iterable[str] | None) -> DataFrame:
    """Keep only the rows of the listed shards (a literal list, so partitions prune)."""
    if shards is None:
        return accounts
    return accounts.where(F.col("server").isin(list(shards)))


def enrich_left_join(
    requests: DataFrame,
    accounts: DataFrame,
    *,
    columns: Sequence[str] = ENRICH_COLUMNS,
    shards: Iterable[str] | None = None,
    hot_key_rows: int = 200_000,
    rows_per_salt: int = 100_000,
) -> DataFrame:
    """Left-join key rows (with a coerced ``login``) to accounts on server and login.

    Adds the account ``columns`` and a boolean ``__matched``.  Accounts on
    shards outside ``shards`` never match.  Null keys never match.
    """
    right = restrict_to_shards(accounts, shards).select(*KEYS, *columns).withColumn(MATCHED, F.lit(True))
    fraction = min(1.0, SAMPLED_ROWS / hot_key_rows)
    joined = skew_safe_left_join(
        requests, right, KEYS, hot_key_rows=hot_key_rows, rows_per_salt=rows_per_salt,
        probe=requests if fraction == 1 else requests.sample(fraction=fraction, seed=17), probe_fraction=fraction,
    )
    return joined.withColumn(MATCHED, F.coalesce(F.col(MATCHED), F.lit(False)))


def enrichment_status(df: DataFrame) -> DataFrame:
    """'invalid' for a bad key, 'ok' when matched, else 'not_found'."""
    return df.withColumn(
        "status",
        F.when(F.col("login").isNull(), "invalid").when(F.col(MATCHED), "ok").otherwise("not_found"),
    )


def enrich(
    key_rows: DataFrame,
    accounts: DataFrame,
    shards: Iterable[str],
    *,
    carry: Sequence[str] = ("note",),
    hot_key_rows: int = 200_000,
    rows_per_salt: int = 100_000,
) -> DataFrame:
    """Key rows with the accounts of the configured ``shards`` and their status, not numbered."""
    requests = with_account_keys(key_rows.select("source_file", "line_no", "server", "login", *carry))
    joined = enrich_left_join(
        requests, accounts, shards=shards, hot_key_rows=hot_key_rows, rows_per_salt=rows_per_salt
    )
    return enrichment_status(joined).drop(MATCHED)


def batch_enrich(
    key_rows: DataFrame,
    accounts: DataFrame,
    shards: Iterable[str],
    *,
    carry: Sequence[str] = ("note",),
    hot_key_rows: int = 200_000,
    rows_per_salt: int = 100_000,
) -> DataFrame:
    """Enrich key rows from the configured ``shards`` and number them per file.

    Output: ``source_file, line_no, server, login, *carry, group, name,
    currency, balance, equity, status, row_index``.  ``row_index`` numbers a
    file's output rows from 0 in line order.
    """
    labelled = enrich(
        key_rows, accounts, shards, carry=carry, hot_key_rows=hot_key_rows, rows_per_salt=rows_per_salt
    )
    return index_in_order(labelled, "source_file", "line_no", "row_index")


def valid_requested_keys(key_rows: DataFrame) -> DataFrame:
    """(server, login) of key rows with a valid login, one row per key row."""
    return with_account_keys(key_rows.select("server", "login")).where(F.col("login").isNotNull())


def accounts_semi_join(accounts: DataFrame, key_rows: DataFrame) -> DataFrame:
    """Account rows that some key row asks for, each kept as often as it occurs."""
    wanted = valid_requested_keys(key_rows).where(F.col("server").isNotNull()).dropDuplicates(KEYS)
    return accounts.join(wanted, KEYS, "left_semi")


def missing_keys(accounts: DataFrame, key_rows: DataFrame) -> DataFrame:
    """Requested keys with a valid login that match no account, with request counts."""
    counts = valid_requested_keys(key_rows).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_requests"))
    present = accounts.select(*KEYS).dropDuplicates(KEYS)
    return counts.join(present, KEYS, "left_anti")


def account_lookup(accounts: DataFrame, shard: str, login: int) -> DataFrame:
    """Every account row with one login on one shard (filters push into the scan)."""
    return accounts.where((F.col("server") == F.lit(shard)) & (F.col("login") == F.lit(login).cast("bigint")))


def account_in_list(accounts: DataFrame, logins: Iterable[int | None]) -> DataFrame:
    """Account rows whose login is in a literal list, on every shard; nulls match nothing."""
    wanted = [int(x) for x in logins if x is not None]
    return accounts.where(F.col("login").isin(wanted))


def account_projection(accounts: DataFrame) -> DataFrame:
    """The six enrichment columns plus the shard name."""
    return accounts.select(*KEYS, *ENRICH_COLUMNS)


def distinct_shards(key_rows: DataFrame) -> DataFrame:
    """Distinct server text named by key rows (null counts as one value)."""
    return key_rows.select("server").distinct()
