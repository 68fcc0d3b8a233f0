"""Jobs on the past of accounts: every state with its period, balances at the end of each day, and what changed between exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrichgate.operators.enrich import KEYS, with_account_keys
from enrichgate.plans.changes import BLOCK_VERSIONS, states_as_of
from enrichgate.session import work_folder
from enrichgate.sources.shards import configured_shards
from enrichgate.sources.tables import ACCOUNT_COLUMNS, ENRICH_COLUMNS, read_if_written, read_table

VALUES = [c for c in ACCOUNT_COLUMNS if c not in KEYS]
# Parts of the history that are written anew on their own; the number stays the same for one history.
BUCKETS = 32


def with_neighbour(changes: DataFrame, value: Column, block_versions: int, *, ahead: bool = False) -> DataFrame:
    """Add ``beside``: ``value`` of the same account's change just before, or just after with ``ahead``; null if none.

    Versions are cut into blocks.  A window finds neighbours inside a block, and the change at the edge of the nearest
    other block is carried over, so many tasks order the changes of one busy account.  ``value`` is never null.
    """
    order, nearest = (F.desc, F.min_by) if ahead else (F.asc, F.max_by)
    rows = changes.withColumn("block", F.floor(F.col("version") / block_versions))
    inside = Window.partitionBy(*KEYS, "block").orderBy(order("version"))
    across = Window.partitionBy(*KEYS).orderBy(order("block"))
    edges = rows.groupBy(*KEYS, "block").agg(nearest(value, "version").alias("edge"))
    edges = edges.select(*KEYS, "block", F.lag("edge").over(across).alias("edge"))
    both = rows.withColumn("beside", F.lag(value).over(inside)).join(edges, [*KEYS, "block"])
    return both.withColumn("beside", F.coalesce("beside", "edge")).drop("edge", "block")


def account_periods(accounts: DataFrame, changes: DataFrame, block_versions: int = BLOCK_VERSIONS) -> DataFrame:
    """Every state of every account with the versions and times between which it held.

    ``accounts`` holds the rows before any change.  A change that alters no value of the account's only row is left
    out, so the state before it goes on.
    """
    values = F.struct(*VALUES)
    feed = changes.dropDuplicates([*KEYS, "version"]).withColumn("gone", F.coalesce("deleted", F.lit(False)))
    single = accounts.groupBy(*KEYS).agg(F.count("*").alias("n"), F.any_value(values).alias("single")).where("n = 1").drop("n")
    seen = with_neighbour(feed, F.struct("gone", values.alias("values")), block_versions).join(single, KEYS, "left")
    before = F.when(F.col("beside").isNull(), F.col("single")).when(~F.col("beside.gone"), F.col("beside.values"))
    altering = seen.where(F.col("gone") | ~before.eqNullSafe(values)).drop("beside", "single")
    staged = work_folder(accounts.sparkSession, "altering-changes")
    altering.write.parquet(staged)
    altering = accounts.sparkSession.read.parquet(staged)

    point = F.struct("version", "changed_at")
    first = altering.groupBy(*KEYS).agg(F.min_by(point, "version").alias("beside"))
    start = F.lit(None).cast(T.StructType([altering.schema["version"], altering.schema["changed_at"]]))
    initial = accounts.join(first, KEYS, "left").withColumn("start", start)
    later = with_neighbour(altering, point, block_versions, ahead=True).where("not gone").withColumn("start", point)
    columns = [
        *ACCOUNT_COLUMNS, F.col("start.version").alias("from_version"), F.col("beside.version").alias("to_version"),
        F.col("start.changed_at").alias("valid_from"), F.col("beside.changed_at").alias("valid_to"),
    ]
    return initial.select(columns).union(later.select(columns))


def update_history(accounts: DataFrame, changes: DataFrame, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Bring the history at ``path`` up to date with ``changes`` and return all of it.

    ``changes`` may hold the whole feed or only what is new, in any order.  Changes known already are skipped, and only
    the buckets of accounts with new changes are written again.  New changes are recorded last, so a run that was
    stopped is done again in full.
    """
    spark = accounts.sparkSession
    bucket = F.pmod(F.xxhash64(*KEYS), F.lit(buckets)).cast("int")
    with_bucket = T.StructType([*changes.schema.fields, T.StructField("bucket", T.IntegerType())])
    known = read_if_written(spark, f"{path}/changes", with_bucket)
    staged = work_folder(spark, "new-changes")
    fresh = changes.dropDuplicates(["version"]).join(known.select("version"), "version", "left_anti")
    fresh.select(*changes.columns, bucket.alias("bucket")).write.parquet(staged)
    fresh = spark.read.schema(with_bucket).parquet(staged)

    written = {r.bucket for r in read_if_written(spark, f"{path}/periods", "bucket int").distinct().collect()}
    due = {r.bucket for r in fresh.select("bucket").distinct().collect()} | set(range(buckets)) - written
    if due:
        feed = known.where(F.col("bucket").isin(due)).union(fresh)
        periods = account_periods(accounts.where(bucket.isin(due)), feed.drop("bucket"))
        # Rebalancing gives each bucket few files and splits a bucket that holds a busy account.
        periods.withColumn("bucket", bucket).hint("rebalance", "bucket").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("bucket").parquet(f"{path}/periods")
        fresh.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(f"{path}/changes")
    version, at = changes.schema["version"].dataType, changes.schema["changed_at"].dataType
    schema = T.StructType([accounts.schema[c] for c in ACCOUNT_COLUMNS])
    schema = schema.add("from_version", version).add("to_version", version).add("valid_from", at).add("valid_to", at)
    return spark.read.schema(schema).parquet(f"{path}/periods").select(schema.fieldNames())


def account_history(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The full history of every account, kept at ``path``, for reports on any past time."""
    path = path or work_folder(spark, "account-history")
    return update_history(read_table(spark, folder, "accounts"), read_table(spark, folder, "account_changes"), path)


def day_blocks(start: Column, end: Column, levels: int) -> Column:
    """The days from ``start`` up to ``end`` (numbers from 0, ``end`` left out) as few blocks (``level``, ``block``).

    Block b of level k covers the 2^k days from b * 2^k on.
    """
    found = []
    for k in range(levels):
        a, b = F.shiftright(start + F.lit((1 << k) - 1), k), F.shiftright(end, k)
        for edge, block in ((a, a), (b, b - 1)):
            found.append(F.when((a < b) & (edge % 2 == 1), F.struct(F.lit(k).alias("level"), block.alias("block"))))
    return F.array_compact(F.array(*found))


def daily_balances(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Accounts and their summed balance and equity at the end of each UTC day, by server, group and currency.

    Each state of an account holds for a span of days.  Sums are taken over blocks of days first, so a state counts in a
    few blocks and not once for every day.  Results are rounded to six decimals, so that the order of adding up doesn't
    show.  Without changes there are no days.
    """
    spark = accounts.sparkSession
    first, last = changes.agg(F.min(F.to_date("changed_at")), F.max(F.to_date("changed_at"))).first()
    n_days = (last - first).days + 1 if first else 0
    levels = max(n_days.bit_length(), 1)
    day = F.datediff(F.to_date("changed_at"), F.lit(first).cast("date")).alias("day")

    measured = ["group", "currency", "balance", "equity"]
    state = F.struct("version", F.coalesce("deleted", F.lit(False)).alias("gone"), *measured)
    ends = changes.groupBy(*KEYS, day).agg(F.max_by(state, "version").alias("state"))
    in_order = Window.partitionBy(*KEYS).orderBy("day")
    known = F.max("state.version").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # A day whose changes all arrived with lower versions than an earlier day's leaves the account as it was.
    newer = ends.withColumn("known", known).where("known is null or state.version > known")
    newer = newer.withColumn("until", F.coalesce(F.lead("day").over(in_order), F.lit(n_days))).where("not state.gone")
    touched = ends.groupBy(*KEYS).agg(F.min("day").alias("until"))
    initial = accounts.select(*ACCOUNT_COLUMNS).distinct().join(touched, KEYS, "left")
    spans = newer.select("server", *(F.col("state")[c].alias(c) for c in measured), "day", "until").union(
        initial.select("server", *measured, F.lit(0), F.coalesce("until", F.lit(n_days)))
    )

    by = ["server", "group", "currency"]
    pieces = spans.select("*", F.inline(day_blocks(F.col("day"), F.col("until"), levels)))
    sums = pieces.groupBy(*by, "level", "block").agg(
        F.count("*").alias("n_accounts"), F.sum("balance").alias("balance"), F.sum("equity").alias("equity")
    )
    number = F.col("id").cast("int")
    covers = F.array(*(F.struct(F.lit(k).alias("level"), F.shiftright(number, k).alias("block")) for k in range(levels)))
    days = spark.range(n_days).select(F.date_add(F.lit(first).cast("date"), number).alias("day"), F.inline(covers))
    return sums.join(days, ["level", "block"]).groupBy("day", *by).agg(
        F.sum("n_accounts").alias("n_accounts"), F.round(F.sum("balance"), 6).alias("balance"), F.round(F.sum("equity"), 6).alias("equity")
    )


def balances_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Client balances at the end of every day per shard, account group and currency."""
    return daily_balances(read_table(spark, folder, "accounts"), read_table(spark, folder, "account_changes"))


def changed_between_exports(keys: DataFrame, exports: DataFrame, accounts: DataFrame, changes: DataFrame, shards: list[str]) -> DataFrame:
    """Accounts of each key file that differ between an export of the file and the one before.

    ``change`` is ``added``, ``removed`` or ``changed``; the account columns hold the values as of the later export.
    Only accounts in the change feed are looked at.
    """
    spark, staged = keys.sparkSession, work_folder(keys.sparkSession, "export-updates")
    by_file = Window.partitionBy("source_file").orderBy("account_version", "export_id")
    pairs = exports.select("source_file", "export_id", "account_version").distinct().select(
        "*", F.lag("export_id").over(by_file).alias("previous_export_id"), F.lag("account_version").over(by_file).alias("previous_version")
    ).where("previous_version < account_version")
    named = with_account_keys(keys.select("source_file", "server", "login")).where(F.col("server").isin(shards))
    named = named.select("source_file", *KEYS).distinct().join(changes.select(*KEYS).distinct(), KEYS, "left_semi")
    named.join(pairs, "source_file").write.parquet(f"{staged}/asked")
    asked = spark.read.parquet(f"{staged}/asked")

    versions = F.explode(F.array("previous_version", "account_version")).alias("account_version")
    states_as_of(asked.select(*KEYS, versions).distinct(), changes).write.parquet(f"{staged}/states")
    states = spark.read.parquet(f"{staged}/states")
    earlier = states.select(*KEYS, F.col("account_version").alias("previous_version"), F.col("state").alias("old"))
    values = F.struct(*ENRICH_COLUMNS)
    initial = accounts.join(asked.select(*KEYS).distinct(), KEYS, "left_semi").groupBy(*KEYS).agg(
        F.count("*").alias("n_initial"), F.any_value(values).alias("initial")
    )
    both = asked.join(states.where("state is not null"), [*KEYS, "account_version"]).join(earlier, [*KEYS, "previous_version"])
    both = both.join(initial, KEYS, "left")

    def present(state: str) -> Column:
        return ~F.coalesce(F.col(state)["deleted"], F.lit(False))

    def columns(state: str) -> Column:
        return F.struct(*(F.col(state)[c].alias(c) for c in ENRICH_COLUMNS))

    untouched = F.col("old").isNull()
    n_old = F.when(untouched, F.coalesce("n_initial", F.lit(0))).otherwise(present("old").cast("int"))
    old = F.when(untouched, F.col("initial")).otherwise(columns("old"))
    change = (
        F.when((n_old == 0) & present("state"), "added")
        .when((n_old > 0) & ~present("state"), "removed")
        .when((n_old > 0) & ((n_old > 1) | ~old.eqNullSafe(columns("state"))), "changed")
    )
    return both.withColumn("change", change).where("change is not null").select(
        "export_id", "source_file", "previous_export_id", *KEYS, "change",
        *(F.when(present("state"), F.col("state")[c]).alias(c) for c in ENRICH_COLUMNS),
    )


def export_updates(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """What changed in a key file's accounts since its previous export, written to ``out`` by file and export."""
    out = out or work_folder(spark, "export-updates-out")
    tables = (read_table(spark, folder, t) for t in ("key_requests", "upload_exports", "accounts", "account_changes"))
    rows = changed_between_exports(*tables, configured_shards(read_table(spark, folder, "shard_aliases")))
    rows.write.mode("overwrite").parquet(f"{out}/last")
    rows = spark.read.parquet(f"{out}/last")
    rows.withColumns({"file": F.col("source_file"), "export": F.col("export_id")}).hint("rebalance", "file", "export").write.mode(
        "overwrite"
    ).option("partitionOverwriteMode", "dynamic").partitionBy("file", "export").parquet(f"{out}/rows")
    return rows


ACCOUNT_HISTORY_SQL = """
WITH c AS (
  SELECT *, row("group", name, currency, balance, equity, leverage, country, regdate) AS v FROM account_changes
  QUALIFY row_number() OVER (PARTITION BY version) = 1),
single AS (
  SELECT server, login, any_value(row("group", name, currency, balance, equity, leverage, country, regdate)) AS v
  FROM accounts GROUP BY ALL HAVING count(*) = 1),
seen AS (
  SELECT c.*, lag(version) OVER w AS last_version, lag(deleted) OVER w AS was_deleted, lag(v) OVER w AS last_v
  FROM c WINDOW w AS (PARTITION BY server, login ORDER BY version)),
k AS (
  SELECT s.*, lead(version) OVER w AS to_version, lead(changed_at) OVER w AS valid_to,
         row_number() OVER w AS n
  FROM seen s LEFT JOIN single USING (server, login)
  WHERE deleted OR CASE WHEN last_version IS NULL THEN single.v IS NULL OR single.v IS DISTINCT FROM s.v
                        ELSE was_deleted OR last_v IS DISTINCT FROM s.v END
  WINDOW w AS (PARTITION BY server, login ORDER BY version))
SELECT a.*, NULL AS from_version, k.version AS to_version, NULL AS valid_from, k.changed_at AS valid_to
FROM accounts a LEFT JOIN k ON k.server = a.server AND k.login = a.login AND n = 1
UNION ALL
SELECT server, login, "group", name, currency, balance, equity, leverage, country, regdate,
       version, to_version, changed_at, valid_to
FROM k WHERE NOT deleted
"""

BALANCES_DAILY_SQL = """
WITH days AS (
  SELECT CAST(unnest(generate_series(min(changed_at)::DATE, max(changed_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
  FROM account_changes),
c AS (SELECT * FROM account_changes QUALIFY row_number() OVER (PARTITION BY version) = 1),
l AS (
  SELECT day, server, login, max(version) AS version
  FROM days JOIN c ON changed_at < day + INTERVAL 1 DAY GROUP BY ALL),
r AS (
  SELECT day, c.server, "group", currency, balance, equity FROM l JOIN c USING (version) WHERE NOT deleted
  UNION ALL
  SELECT days.day, a.server, "group", currency, balance, equity
  FROM days CROSS JOIN (SELECT DISTINCT * FROM accounts) a
  LEFT JOIN l ON l.day = days.day AND l.server = a.server AND l.login = a.login WHERE l.version IS NULL)
SELECT day, server, "group", currency, count(*) AS n_accounts,
       round(sum(balance), 6) AS balance, round(sum(equity), 6) AS equity
FROM r GROUP BY ALL
"""

EXPORT_UPDATES_SQL = """
WITH p AS (
  SELECT source_file, export_id, account_version AS new_version,
         lag(export_id) OVER w AS previous_export_id, lag(account_version) OVER w AS old_version
  FROM upload_exports WINDOW w AS (PARTITION BY source_file ORDER BY account_version, export_id)),
k AS (
  SELECT DISTINCT source_file, server,
         TRY_CAST(regexp_extract(trim(login, ' ' || chr(9)), '^([0-9]+)([.]0+)?$', 1) AS BIGINT) AS login
  FROM key_requests WHERE server IN (SELECT server FROM shard_aliases)),
r AS (SELECT * FROM k JOIN p USING (source_file) WHERE login IS NOT NULL AND previous_export_id IS NOT NULL),
asked AS (SELECT server, login, old_version AS as_of FROM r UNION SELECT server, login, new_version FROM r),
c AS (SELECT * FROM account_changes QUALIFY row_number() OVER (PARTITION BY version) = 1),
v AS (
  SELECT s.server, s.login, as_of, max(version) AS version
  FROM asked s LEFT JOIN c ON c.server = s.server AND c.login = s.login AND version <= as_of GROUP BY ALL),
a AS (
  SELECT v.server, v.login, as_of, row("group", name, currency, balance, equity) AS s FROM v JOIN c USING (version) WHERE NOT deleted
  UNION ALL
  SELECT server, login, as_of, row("group", name, currency, balance, equity)
  FROM v JOIN accounts USING (server, login) WHERE version IS NULL),
g AS (SELECT server, login, as_of, list(s ORDER BY s) AS s FROM a GROUP BY ALL)
SELECT export_id, source_file, previous_export_id, r.server, r.login,
       CASE WHEN o.s IS NULL THEN 'added' WHEN n.s IS NULL THEN 'removed' ELSE 'changed' END AS change,
       n.s[1][1] AS "group", n.s[1][2] AS name, n.s[1][3] AS currency, n.s[1][4] AS balance, n.s[1][5] AS equity
FROM r
LEFT JOIN g o ON o.server = r.server AND o.login = r.login AND o.as_of = old_version
LEFT JOIN g n ON n.server = r.server AND n.login = r.login AND n.as_of = new_version
WHERE o.s IS DISTINCT FROM n.s
"""
