"""The upload inbox from raw files to exports: admit, parse, enrich, write, report, and resume after a stop."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichgate.functions.keys import coerce_login
from enrichgate.operators.enrich import enrich_left_join, enrichment_status
from enrichgate.operators.ordering import index_in_order
from enrichgate.sources.shards import configured_shards
from enrichgate.session import work_folder
from enrichgate.sinks.workbooks import export_workbooks, write_files
from enrichgate.sources import folders
from enrichgate.sources import uploads as U
from enrichgate.sources.tables import ENRICH_COLUMNS, read_if_written, read_table

REPORT = "path string, run int, n_rows bigint, status string, reason string"
KEY_ROWS = (
    "source_file string, line_no bigint, server string, login bigint, note string, group string, name string, "
    "currency string, balance double, equity double, status string"
)
ROWS = "source_file string, line_no bigint, status string, record string, row_index bigint, run int"


def json_value(c: Column) -> Column:
    """JSON text of one value, ``null`` included."""
    whole = F.to_json(F.struct(c.alias("v")), {"ignoreNullFields": "false"})
    return F.substring(whole, F.lit(len('{"v":') + 1), F.length(whole) - len('{"v":}'))


def enriched_records(parsed: DataFrame, accounts: DataFrame, shards: Iterable[str]) -> DataFrame:
    """``source_file, line_no, status, record`` for each key row and matching account, one row when none matches."""
    joined = enrich_left_join(parsed.withColumn("login", coerce_login(F.col("login"))), accounts, shards=shards)
    added: list[Column] = []
    for c in ENRICH_COLUMNS:
        added += [F.when(F.array_contains("clashes", c), f', "{c}_y": ').otherwise(f', "{c}": '), json_value(F.col(c))]
    record = F.concat("before", F.coalesce(F.col("login").cast("string"), F.lit("null")), "after", *added, F.lit("}"))
    return enrichment_status(joined).select("source_file", "line_no", "status", record.alias("record"))


def report(spark: SparkSession, out: str) -> DataFrame:
    """Every file handled so far: its run, number of key rows (null if rejected), status and reason."""
    return read_if_written(spark, f"{out}/report", REPORT)


def export_inbox(files: DataFrame, accounts: DataFrame, shards: Iterable[str], out: str) -> DataFrame:
    """Handle every file of the inbox that ``out`` doesn't report yet, and return the rows of all runs.

    The report of a run comes last: a run that was stopped has none, so the next run has the same number
    and replaces what it left.
    """
    spark = files.sparkSession
    done = report(spark, out)
    run = done.agg(F.coalesce(F.max("run") + 1, F.lit(0))).first()[0]
    export_files(files.join(done.select("path"), "path", "left_anti"), accounts, shards, out, run)
    return exported_rows(spark, out)


def exported_rows(spark: SparkSession, out: str) -> DataFrame:
    """The enriched rows of every run so far."""
    return read_if_written(spark, f"{out}/rows", ROWS)


def export_files(files: DataFrame, accounts: DataFrame, shards: Iterable[str], out: str, run: int) -> None:
    """Enrich all of ``files`` as run number ``run``; the same run done again replaces what it wrote.

    A run writes rows (``rows``), JSON lines in a folder for each file (``records``), a workbook for each file
    (``workbooks``) and a report with the reason for every file that was rejected or couldn't be read.
    """
    spark = files.sparkSession
    parts = f"{out}/parsed/run={run}"
    U.parse_whole_rows(files, ENRICH_COLUMNS).write.mode("overwrite").parquet(parts)
    parsed = spark.read.parquet(parts)
    rows = enriched_records(parsed.where("line_no is not null"), accounts, shards)
    target = f"{out}/rows/run={run}"
    index_in_order(rows, "source_file", "line_no", "row_index").write.mode("overwrite").parquet(target)
    rows = spark.read.parquet(target)
    rows.select("source_file", "record").write.mode("overwrite").partitionBy("source_file").text(f"{out}/records/run={run}")
    write_files(export_workbooks(rows, None), f"{out}/workbooks")

    counted = parsed.groupBy(F.col("source_file").alias("path")).agg(F.count("line_no").alias("n"), F.max("reason").alias("unread"))
    told = U.triage(files).join(counted, "path", "left")
    why = F.coalesce("reason", "unread")
    told.select(
        "path", F.when(why.isNull(), F.coalesce("n", F.lit(0))).alias("n_rows"),
        F.when(why.isNull(), "ok").otherwise("invalid").alias("status"), why.alias("reason"),
    ).write.mode("overwrite").parquet(f"{out}/report/run={run}")


def enrich_upload_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Take the whole inbox from raw bytes to exports in ``out``, by default a fresh folder of the shared work folder."""
    shards = configured_shards(read_table(spark, folder, "shard_aliases"))
    files, accounts = read_table(spark, folder, "upload_files"), read_table(spark, folder, "accounts")
    rows = export_inbox(files, accounts, shards, out or work_folder(spark, "inbox"))
    return rows.select("source_file", "line_no", "status", "record")


def enrich_new_key_files(spark: SparkSession, files: str, accounts: DataFrame, shards: Iterable[str], out: str) -> DataFrame:
    """Enrich every file in the folder ``files`` that ``out`` doesn't report yet; return the rows of all runs.

    Each run writes its rows and then its report: path, number of key rows (null if rejected), status and reason.
    A run that was stopped has no report, so the next one has the same number and replaces what it left.
    """
    done = report(spark, out)
    run = done.agg(F.coalesce(F.max("run") + 1, F.lit(0))).first()[0]
    new = folders.list_files(spark, files).join(done.select("path"), "path", "left_anti")
    told = U.triage(new, max_bytes=None)
    paths = [r["path"] for r in told.where("status = 'ok'").select("path").collect()]  # names only, as Spark lists them
    parsed_path = f"{out}/parsed/run={run}"
    folders.read_key_folder(spark, files, paths=paths).write.mode("overwrite").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    joined = enrich_left_join(parsed.withColumn("login", coerce_login(F.col("login"))), accounts, shards=shards)
    columns = [part.split()[0] for part in KEY_ROWS.split(", ")]
    enrichment_status(joined).select(*columns).write.mode("overwrite").parquet(f"{out}/rows/run={run}")

    counted = parsed.groupBy(F.col("source_file").alias("path")).agg(F.count("*").alias("n"))
    told = told.join(counted, "path", "left")
    if any(p.endswith(".xlsx") for p in paths):
        books = U.count_upload_rows(folders.workbooks(spark, files, paths), max_bytes=None)
        told = told.join(books.select("path", F.col("reason").alias("unread")), "path", "left")
    else:
        told = told.withColumn("unread", F.lit(None).cast("string"))
    why = F.coalesce("reason", "unread")
    told.select(
        "path", F.when(why.isNull() | (why == "empty"), F.coalesce("n", F.lit(0))).alias("n_rows"),
        F.when(why.isNull(), "ok").otherwise("invalid").alias("status"), why.alias("reason"),
    ).write.mode("overwrite").parquet(f"{out}/report/run={run}")
    return read_if_written(spark, f"{out}/rows", KEY_ROWS)


def enrich_key_folder(spark: SparkSession, folder: str, files: str, out: str | None = None) -> DataFrame:
    """Enrich all key files in the folder ``files``, of any size, with the accounts in the table folder ``folder``.

    One row for each key row and matching account, or one with null account values.  Called again with the same
    ``out``, it takes only files that landed since.
    """
    shards = configured_shards(read_table(spark, folder, "shard_aliases"))
    return enrich_new_key_files(spark, files, read_table(spark, folder, "accounts"), shards, out or work_folder(spark, "key-folder"))
