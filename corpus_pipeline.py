"""From raw documents to training tokens: filter by quality, drop near duplicates and leaked benchmark questions,
remove secrets, encode.

Each stage takes the documents that the one before kept and returns documents with the same columns; the last one
returns tokens.  Documents with a null text count as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichgate.llm import bpe, decontaminate, jobs, near_duplicates, quality, secrets
from enrichgate.session import work_folder
from enrichgate.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels in ``folder``."""
    score = quality.scorer(docs, jobs.quality_model(spark, folder))
    return docs.where(score(docs["text"]) >= quality.GOOD)


def named(docs: DataFrame) -> DataFrame:
    """The documents with ``key``: their id, or for a null id one from the text, above all usual ids."""
    own = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("text"), 2)
    return docs.withColumn("key", F.coalesce(F.col("doc_id").cast("long"), own))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each class of near duplicates the document with the least id.

    Rows that repeat both id and text stay once.  Documents without an id are compared like all others.
    """
    rows = named(docs)
    classes = near_duplicates.near_duplicates(rows.select(F.col("key").alias("doc_id"), "text"))
    others = classes.where("doc_id <> class_id").select(F.col("doc_id").alias("key"))
    kept = rows.join(others, "key", "left_anti").withColumn("text_hash", F.xxhash64("text"))
    return kept.dropDuplicates(["key", "text_hash"]).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no question of the benchmark in ``folder``."""
    rows = named(docs)
    leaks = decontaminate.leaked_questions(rows.select(F.col("key").alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with each secret replaced by a mark and ``n_chars`` brought up to date."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` of every document."""
    tokens = bpe.encode(docs, jobs.tokenizer_content())
    return tokens.select("doc_id", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaks),
    ("secrets", remove_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; what each returns is written to the shared work folder."""
    out = work_folder(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
