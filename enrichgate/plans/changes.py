"""Jobs on the feed of account changes: a current account table, exports that are out of date, and exports as they were."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichgate.operators.enrich import KEYS, MATCHED, enrich, enrichment_status, with_account_keys
from enrichgate.operators.joins import skew_safe_left_join
from enrichgate.plans.enrichment import ENRICHED_COLUMNS
from enrichgate.session import work_folder
from enrichgate.sources.shards import configured_shards, shard_folder, write_shards, written_shards
from enrichgate.sources.tables import ACCOUNT_COLUMNS, ENRICH_COLUMNS, read_if_written, read_table

EXPORTS = "source_file string, account_version bigint"
# Consecutive versions of one account that one task orders; an account that changes all the time has many such blocks.
BLOCK_VERSIONS = 1_000_000


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change with the highest version of each account: its key, version, ``deleted`` and values."""
    values = [c for c in changes.columns if c not in KEYS]
    last = changes.groupBy(*KEYS).agg(F.max_by(F.struct(*values), "version").alias("last"))
    return last.select(*KEYS, "last.*")


def current_accounts(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """The account table after all changes: one row for each changed account unless deleted, all other rows as they are."""
    latest = latest_changes(changes)
    unchanged = accounts.select(*ACCOUNT_COLUMNS).join(latest.select(*KEYS), KEYS, "left_anti").select(*ACCOUNT_COLUMNS)
    return unchanged.union(latest.where(~F.coalesce("deleted", F.lit(False))).select(*ACCOUNT_COLUMNS))


def accounts_refresh(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Apply the change feed to the account table and write it to ``path``, partitioned by shard.

    Shards that ``path`` holds already and that no change names are left as they are.  The table follows from the
    accounts and the whole feed, so a repeated or resumed run writes the same.
    """
    path = path or work_folder(spark, "accounts")
    accounts, changes = read_table(spark, folder, "accounts"), read_table(spark, folder, "account_changes")
    changed = changes.select("server").distinct()
    unwritten = accounts.select("server", shard_folder(F.col("server")).alias("shard")).distinct()
    unwritten = unwritten.join(written_shards(spark, path), "shard", "left_anti").select("server")
    due = changed.union(unwritten).distinct()
    table = current_accounts(accounts, changes).join(due, "server", "left_semi").select(*ACCOUNT_COLUMNS)
    return write_shards(table, path, due)


def outdated_exports(requests: DataFrame, changes: DataFrame, exports: DataFrame) -> DataFrame:
    """``source_file`` and ``account_version`` of exported files that name an account changed since."""
    versions = changes.groupBy(*KEYS).agg(F.max("version").alias("version"))
    named = requests.select("source_file", *KEYS).distinct().join(versions, KEYS)
    newest = named.groupBy("source_file").agg(F.max("version").alias("account_version"))
    known = exports.groupBy("source_file").agg(F.max("account_version").alias("exported"))
    return newest.join(known, "source_file").where("account_version > exported").drop("exported")


def write_exports(rows: DataFrame, path: str) -> None:
    """Write each key file's rows under its name and ``account_version``, in place of what that export held before.

    The rows of a key file meet in one task, or a few when they are many, so that each export is few files.
    """
    named = rows.withColumns({"file": F.col("source_file"), "version": F.col("account_version")}).hint("rebalance", "file")
    named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file", "version").parquet(path)


def upload_reprocessing(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Enrich again every exported key file whose accounts changed since, each row with the new ``account_version``.

    Rows are written under their file and version in ``out``, and then the new exports are recorded there, so the
    next run leaves these files out.  A run that was stopped has recorded nothing and is done again.
    """
    out = out or work_folder(spark, "reprocessing")
    shards = configured_shards(read_table(spark, folder, "shard_aliases"))
    keys, changes = read_table(spark, folder, "key_requests"), read_table(spark, folder, "account_changes")
    exports = read_table(spark, folder, "upload_exports").select("source_file", "account_version")
    exports = exports.union(read_if_written(spark, f"{out}/exports", EXPORTS))
    requests = with_account_keys(keys).where(F.col("server").isin(shards))
    outdated_exports(requests, changes, exports).write.mode("overwrite").parquet(f"{out}/due")
    due = spark.read.schema(EXPORTS).parquet(f"{out}/due")

    accounts = current_accounts(read_table(spark, folder, "accounts"), changes)
    rows = enrich(keys.join(due, "source_file", "left_semi"), accounts, shards).join(due, "source_file")
    rows.select(*ENRICHED_COLUMNS, "status", "account_version").write.mode("overwrite").parquet(f"{out}/last")
    rows = spark.read.parquet(f"{out}/last")
    write_exports(rows, f"{out}/rows")
    due.write.mode("append").parquet(f"{out}/exports")
    return rows


def states_as_of(asked: DataFrame, changes: DataFrame, block_versions: int = BLOCK_VERSIONS) -> DataFrame:
    """``asked`` (server, login, account_version, all distinct) with ``state``, the latest change up to that version.

    ``state`` holds ``deleted`` and the enrichment columns; it is null for accounts without a change so far.  Versions
    are cut into blocks: a window finds the latest change inside a block, and the last change of each earlier block
    is carried over, so the history of one busy account is ordered by many tasks.
    """
    state = F.struct("deleted", *ENRICH_COLUMNS).alias("state")
    events = changes.select(*KEYS, F.col("version").alias("account_version"), state, F.lit(False).alias("is_asked"))
    points = asked.select(*KEYS, "account_version", F.lit(None).alias("state"), F.lit(True).alias("is_asked"))
    block = F.floor(F.col("account_version") / block_versions).alias("block")
    both = events.union(points).select("*", block)
    in_block = Window.partitionBy(*KEYS, "block").orderBy("account_version")  # a change counts at its own version
    seen = both.withColumn("state", F.last("state", ignorenulls=True).over(in_block)).where("is_asked")

    latest = F.max_by("state", F.when(~F.col("is_asked"), F.col("account_version"))).alias("state")
    earlier = Window.partitionBy(*KEYS).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(*KEYS, "block").agg(latest).select(
        *KEYS, "block", F.last("state", ignorenulls=True).over(earlier).alias("before")
    )
    joined = seen.join(carried.where("before is not null"), [*KEYS, "block"], "left")
    return joined.select(*KEYS, "account_version", F.coalesce("state", "before").alias("state"))


def exported_rows(keys: DataFrame, exports: DataFrame, accounts: DataFrame, changes: DataFrame, shards: list[str]) -> DataFrame:
    """Enriched rows of every export in ``exports``, over the accounts as they stood at its ``account_version``."""
    logged = exports.select("source_file", "export_id", "account_version")
    rows = skew_safe_left_join(
        with_account_keys(keys.select("source_file", "line_no", "server", "login", "note")), logged, ["source_file"]
    ).where("export_id is not null")
    # Several steps read these rows and the states, so both are computed once and written.
    spark, staged = keys.sparkSession, work_folder(keys.sparkSession, "exported-rows")
    rows.write.parquet(f"{staged}/rows")
    rows = spark.read.parquet(f"{staged}/rows")
    at = [*KEYS, "account_version"]
    asked = rows.where(F.col("login").isNotNull() & F.col("server").isin(shards)).select(*at).distinct()
    states_as_of(asked, changes.where(F.col("server").isin(shards))).write.parquet(f"{staged}/states")
    states = spark.read.parquet(f"{staged}/states")
    changed = states.where(~F.coalesce("state.deleted", F.lit(False)) & F.col("state").isNotNull())
    untouched = states.where("state is null").select(*at).join(accounts.select(*KEYS, *ENRICH_COLUMNS), KEYS)
    then = changed.select(*at, *[F.col("state")[c].alias(c) for c in ENRICH_COLUMNS]).union(
        untouched.select(*at, *ENRICH_COLUMNS)
    )
    joined = skew_safe_left_join(rows, then.withColumn(MATCHED, F.lit(True)), at)
    return enrichment_status(joined.withColumn(MATCHED, F.coalesce(MATCHED, F.lit(False))))


def exports_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """What every past export of a key file showed, rebuilt from the accounts of that time for audits and disputes."""
    tables = (read_table(spark, folder, t) for t in ("key_requests", "upload_exports", "accounts", "account_changes"))
    rows = exported_rows(*tables, configured_shards(read_table(spark, folder, "shard_aliases")))
    return rows.select("export_id", *ENRICHED_COLUMNS, "status")


ACCOUNTS_REFRESH_SQL = """
WITH c AS (
  SELECT * FROM account_changes
  QUALIFY row_number() OVER (PARTITION BY server, login ORDER BY version DESC) = 1)
SELECT server, login, "group", name, currency, balance, equity, leverage, country, regdate
FROM accounts a WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.server = a.server AND c.login = a.login)
UNION ALL
SELECT server, login, "group", name, currency, balance, equity, leverage, country, regdate
FROM c WHERE NOT deleted
"""

UPLOAD_REPROCESSING_SQL = """
WITH c AS (
  SELECT * FROM account_changes
  QUALIFY row_number() OVER (PARTITION BY server, login ORDER BY version DESC) = 1),
now AS (
  SELECT server, login, "group", name, currency, balance, equity FROM accounts a
  WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.server = a.server AND c.login = a.login)
  UNION ALL
  SELECT server, login, "group", name, currency, balance, equity FROM c WHERE NOT deleted),
k AS (
  SELECT source_file, line_no, server, note,
         TRY_CAST(regexp_extract(trim(login, ' ' || chr(9)), '^([0-9]+)([.]0+)?$', 1) AS BIGINT) AS login
  FROM key_requests),
due AS (
  SELECT source_file, max(version) AS account_version FROM k JOIN c USING (server, login)
  WHERE server IN (SELECT server FROM shard_aliases) GROUP BY source_file
  HAVING max(version) > (SELECT max(account_version) FROM upload_exports e WHERE e.source_file = k.source_file))
SELECT k.source_file, line_no, k.server, k.login, note, n."group", n.name, currency, balance, equity,
       CASE WHEN k.login IS NULL THEN 'invalid' WHEN n.login IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       account_version
FROM k JOIN due USING (source_file)
LEFT JOIN now n ON n.server = k.server AND n.login = k.login AND n.server IN (SELECT server FROM shard_aliases)
"""

EXPORTS_AS_OF_SQL = """
WITH k AS (
  SELECT source_file, line_no, server, note,
         TRY_CAST(regexp_extract(trim(login, ' ' || chr(9)), '^([0-9]+)([.]0+)?$', 1) AS BIGINT) AS login
  FROM key_requests),
r AS (SELECT export_id, account_version, k.* FROM k JOIN upload_exports USING (source_file)),
asked AS (SELECT DISTINCT server, login, account_version FROM r WHERE server IN (SELECT server FROM shard_aliases)),
c AS (SELECT * FROM account_changes QUALIFY row_number() OVER (PARTITION BY version) = 1),
v AS (
  SELECT s.server, s.login, account_version, max(version) AS version
  FROM asked s LEFT JOIN c ON c.server = s.server AND c.login = s.login AND version <= account_version GROUP BY ALL),
a AS (
  SELECT server, login, account_version, "group", name, currency, balance, equity
  FROM v JOIN c USING (server, login, version) WHERE NOT deleted
  UNION ALL
  SELECT server, login, account_version, "group", name, currency, balance, equity
  FROM v JOIN accounts USING (server, login) WHERE version IS NULL)
SELECT export_id, source_file, line_no, r.server, r.login, note, "group", name, currency, balance, equity,
       CASE WHEN r.login IS NULL THEN 'invalid' WHEN a.login IS NULL THEN 'not_found' ELSE 'ok' END AS status
FROM r LEFT JOIN a ON a.server = r.server AND a.login = r.login AND a.account_version = r.account_version
"""
