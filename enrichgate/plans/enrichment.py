"""Enrichment jobs over a folder of tables.

Each function takes ``(spark, folder)``; ``folder`` holds ``accounts``,
``key_requests`` and ``shard_aliases`` as Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichgate.operators import enrich as E
from enrichgate.operators.ordering import index_in_order
from enrichgate.session import work_folder
from enrichgate.sinks.records import json_records as to_json_records
from enrichgate.sources import shards as S
from enrichgate.sources.tables import read_table

ENRICHED_COLUMNS = [
    "source_file", "line_no", "server", "login", "note",
    "group", "name", "currency", "balance", "equity",
]


def _tables(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, "key_requests"),
        read_table(spark, folder, "accounts"),
        read_table(spark, folder, "shard_aliases"),
    )


def batch_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich every key row from the configured shards, with status and row_index."""
    keys, accounts, aliases = _tables(spark, folder)
    shards = S.configured_shards(aliases)
    out = E.batch_enrich(keys, accounts, shards)
    return out.select(*ENRICHED_COLUMNS, "status", "row_index")


def enrich_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left join of every key row to all account rows of every shard."""
    keys, accounts, _ = _tables(spark, folder)
    requests = E.with_account_keys(keys.select("source_file", "line_no", "server", "login", "note"))
    return E.enrich_left_join(requests, accounts).select(*ENRICHED_COLUMNS)


def accounts_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Account rows that some valid key row asks for, repeats kept."""
    keys, accounts, _ = _tables(spark, folder)
    return E.accounts_semi_join(accounts, keys)


def missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Requested (server, login) keys with a valid login that match no account, with request counts."""
    keys, accounts, _ = _tables(spark, folder)
    return E.missing_keys(accounts, keys).select("server", "login", "n_requests")


def key_coercion(spark: SparkSession, folder: str) -> DataFrame:
    """Every key row with its login text, the account number it coerces to, and ok or invalid."""
    return E.key_coercion(read_table(spark, folder, "key_requests"))


def upload_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Number each file's key rows from 0 in line order."""
    keys = read_table(spark, folder, "key_requests").select("source_file", "line_no")
    return index_in_order(keys, "source_file", "line_no", "row_index")


def account_lookup(spark: SparkSession, folder: str, shard: str = "eu_main", login: int = 1000001) -> DataFrame:
    """Every account row with one login on one shard."""
    return E.account_lookup(read_table(spark, folder, "accounts"), shard, login)


def account_in_list(
    spark: SparkSession, folder: str, logins: Sequence[int | None] = (1000001, 20000003, 20000007)
) -> DataFrame:
    """Account rows whose login is in a literal list, on every shard."""
    return E.account_in_list(read_table(spark, folder, "accounts"), logins)


def account_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Every account row as the six enrichment columns tagged with its shard."""
    return E.account_projection(read_table(spark, folder, "accounts"))


def shard_scan(spark: SparkSession, folder: str, shard: str = "eu_main") -> DataFrame:
    """Every row of one named shard with all its columns."""
    return S.shard_scan(read_table(spark, folder, "accounts"), shard)


def shard_union(spark: SparkSession, folder: str) -> DataFrame:
    """The enrichment projection of every configured shard, stacked and tagged by shard."""
    _, accounts, aliases = _tables(spark, folder)
    return S.shard_union(accounts, S.configured_shards(aliases))


def shard_ingest(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Load every configured shard into one table partitioned by shard."""
    _, accounts, aliases = _tables(spark, folder)
    target = path or work_folder(spark, "accounts_by_shard")
    shards = S.configured_shards(aliases)
    return S.write_shards(accounts.where(F.col("server").isin(shards)), target, shards)


def distinct_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct server texts named by the key rows (null counts as one)."""
    return E.distinct_shards(read_table(spark, folder, "key_requests"))


def json_records(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every account row as a JSON object that keeps null members.

    The objects are written as JSON lines to ``path``, by default a fresh folder of the shared work folder.
    """
    path = path or work_folder(spark, "json-records")
    to_json_records(read_table(spark, folder, "accounts")).write.mode("overwrite").text(path)
    return spark.read.text(path).withColumnRenamed("value", "record")


# Reference SQL (DuckDB) for the enrichment jobs, used by the tests to check
# the Spark plans.  COERCED_KEYS turns login text into an account number.
COERCED_KEYS_SQL = r"""
SELECT *, CASE WHEN regexp_matches(trim(login, ' ' || chr(9)), '^[0-9]+(\.0+)?$')
               THEN TRY_CAST(regexp_extract(trim(login, ' ' || chr(9)), '^([0-9]+)', 1) AS BIGINT)
          END AS login_n
FROM key_requests
"""

BATCH_ENRICH_SQL = f"""
WITH k AS ({COERCED_KEYS_SQL}),
a AS (SELECT * FROM accounts WHERE server IN (SELECT server FROM shard_aliases)),
j AS (
  SELECT k.source_file, k.line_no, k.server, k.login_n AS login, k.note,
         a."group", a.name, a.currency, a.balance, a.equity,
         CASE WHEN k.login_n IS NULL THEN 'invalid'
              WHEN a.login IS NOT NULL THEN 'ok' ELSE 'not_found' END AS status
  FROM k LEFT JOIN a ON k.server = a.server AND k.login_n = a.login)
SELECT *, row_number() OVER (
         PARTITION BY source_file
         ORDER BY line_no, server NULLS FIRST, login NULLS FIRST, note NULLS FIRST, "group" NULLS FIRST,
                  name NULLS FIRST, currency NULLS FIRST, balance NULLS FIRST, equity NULLS FIRST,
                  status NULLS FIRST) - 1 AS row_index
FROM j
"""

ENRICH_LEFT_JOIN_SQL = f"""
WITH k AS ({COERCED_KEYS_SQL})
SELECT k.source_file, k.line_no, k.server, k.login_n AS login, k.note,
       a."group", a.name, a.currency, a.balance, a.equity
FROM k LEFT JOIN accounts a ON k.server = a.server AND k.login_n = a.login
"""

ACCOUNTS_SEMI_JOIN_SQL = f"""
WITH k AS ({COERCED_KEYS_SQL})
SELECT a.* FROM accounts a
WHERE EXISTS (SELECT 1 FROM k WHERE k.server = a.server AND k.login_n = a.login)
"""

MISSING_KEYS_SQL = f"""
WITH k AS ({COERCED_KEYS_SQL})
SELECT k.server, k.login_n AS login, count(*) AS n_requests
FROM k WHERE k.login_n IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.server = k.server AND a.login = k.login_n)
GROUP BY k.server, k.login_n
"""

KEY_COERCION_SQL = f"""
SELECT source_file, line_no, login AS login_text, login_n AS login,
       CASE WHEN login_n IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM ({COERCED_KEYS_SQL})
"""

UPLOAD_ROW_INDEX_SQL = """
SELECT source_file, line_no,
       row_number() OVER (PARTITION BY source_file ORDER BY line_no) - 1 AS row_index
FROM key_requests
"""

ACCOUNT_LOOKUP_SQL = "SELECT * FROM accounts WHERE server = 'eu_main' AND login = 1000001"

ACCOUNT_IN_LIST_SQL = "SELECT * FROM accounts WHERE login IN (1000001, 20000003, 20000007)"

ACCOUNT_PROJECTION_SQL = 'SELECT server, login, "group", name, currency, balance, equity FROM accounts'

SHARD_SCAN_SQL = "SELECT * FROM accounts WHERE server = 'eu_main'"

SHARD_UNION_SQL = """
SELECT server, login, "group", name, currency, balance, equity FROM accounts
WHERE server IN (SELECT server FROM shard_aliases)
"""

SHARD_INGEST_SQL = "SELECT * FROM accounts WHERE server IN (SELECT server FROM shard_aliases)"

DISTINCT_SHARDS_SQL = "SELECT DISTINCT server FROM key_requests"
